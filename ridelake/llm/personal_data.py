"""Personal data in texts: patterns propose spans, checksums confirm them, and nearby words adjust their scores."""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

#: In this order spans are reported.
KINDS = ("email", "ip", "card", "phone", "iban", "local_phone")

_LOCAL, _DOMAIN = r"[A-Za-z0-9._%+-]++", r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+"
_EMAIL_HERE = re.compile(_LOCAL + _DOMAIN)
_EMAIL = re.compile(r"(?<![A-Za-z0-9._%+-])" + _LOCAL + _DOMAIN)
_IP = re.compile(r"(?<![0-9])([0-9]++)\.([0-9]++)\.([0-9]++)\.([0-9]++)")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_IBAN = re.compile(r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b")
_LOCAL_PHONE = re.compile(r"(?<![0-9+(.-])(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![0-9.-])")

#: Words near a span that make it likelier to be what it looks like.
CONTEXT = {
    "email": r"e-?mail|contact|write to|reach",
    "ip": r"\bip\b|address|host|server|login",
    "card": r"card|visa|mastercard|credit|payment",
    "phone": r"phone|call|tel\b|mobile|fax",
    "iban": r"iban|account|bank|transfer",
    "local_phone": r"phone|call|tel\b|mobile|fax",
}
_CONTEXT = {kind: re.compile(words, re.IGNORECASE) for kind, words in CONTEXT.items()}
#: Score without and with such a word. A local number has no country code or checksum and needs the word.
SCORES = {"email": (0.9, 1.0), "ip": (0.7, 0.9), "card": (0.9, 1.0), "phone": (0.7, 0.9), "iban": (0.9, 1.0), "local_phone": (0.3, 0.7)}
#: Characters on each side in which context words count.
NEAR = 40


class Span(NamedTuple):
    """A piece of personal data: code points from start up to end."""

    kind: str
    start: int
    end: int
    score: float


def luhn(digits: str) -> bool:
    """Whether the last digit is the right check digit."""
    total = sum(int(d) for d in digits[-1::-2]) + sum((0, 2, 4, 6, 8, 1, 3, 5, 7, 9)[int(d)] for d in digits[-2::-2])
    return total % 10 == 0


def mod_97(iban: str) -> bool:
    """Whether an account number's check digits are right."""
    return int("".join(str(int(c, 36)) for c in iban[4:] + iban[:4])) % 97 == 1


def _digits(text: str) -> str:
    return "".join(c for c in text if c in "0123456789")


def _emails(text: str) -> Iterator[tuple[int, int]]:
    # An address begins where a run of its characters begins, or right after the address before.
    at = 0
    while match := _EMAIL_HERE.match(text, at) or _EMAIL.search(text, at):
        yield match.span()
        at = match.end()


def _proposed(text: str) -> Iterator[tuple[str, int, int]]:
    if "@" in text:
        yield from (("email", *span) for span in _emails(text))
    for m in _IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in m.groups()):
            yield "ip", *m.span()
    for m in _CARD.finditer(text):
        if 16 <= m.end() - m.start() <= 37 and 16 <= len(digits := _digits(m[0])) <= 19 and luhn(digits):
            yield "card", *m.span()
    if "+" in text:
        for m in _PHONE.finditer(text):
            if 8 <= len(_digits(m[0])) <= 15:
                yield "phone", *m.span()
    for m in _IBAN.finditer(text):
        if 15 <= len(plain := m[0].replace(" ", "")) <= 34 and mod_97(plain):
            yield "iban", *m.span()
    for m in _LOCAL_PHONE.finditer(text):
        yield "local_phone", *m.span()


def personal_spans(text: str, least: float = 0.5) -> list[Span]:
    """All spans with a score of at least `least`, by kind, then start.

    Spans of one kind don't overlap. An international number, a card or an address is never dropped for its context.
    A local telephone number counts only where a word such as "call" is near and no span of another kind covers it.
    """
    found: list[Span] = []
    for kind, start, end in _proposed(text):
        near = f"{text[max(0, start - NEAR) : start]} {text[end : end + NEAR]}"
        score = SCORES[kind][bool(_CONTEXT[kind].search(near))]
        covered = kind == "local_phone" and any(s.start < end and start < s.end for s in found)
        if score >= least and not covered:
            found.append(Span(kind, start, end, score))
    return found


def mask(text: str) -> str:
    """The text with every span replaced by its kind in angle brackets; overlapping spans become one."""
    parts, at = [], 0
    for span in sorted(personal_spans(text), key=lambda s: (s.start, -s.end)):
        if span.start >= at:
            parts += [text[at : span.start], f"<{span.kind}>"]
        at = max(at, span.end)
    return "".join([*parts, text[at:]])


_SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("value", pa.string()), ("score", pa.float64())]))


def find_personal_data(documents: DataFrame) -> DataFrame:
    """doc_id and spans, an array of (kind, start, end, value, score), for every row of (doc_id, text).

    Positions count code points; end is exclusive. A null or empty text has an empty array. Repeated rows are kept
    and other columns are ignored.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").to_pylist()
            spans = [[(s.kind, s.start, s.end, t[s.start : s.end], s.score) for s in personal_spans(t)] if t else [] for t in texts]
            yield pa.record_batch([batch.column("doc_id"), pa.array(spans, _SPANS)], ["doc_id", "spans"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        find, "doc_id long, spans array<struct<kind: string, start: long, end: long, value: string, score: double>>"
    )


def mask_personal_data(documents: DataFrame) -> DataFrame:
    """The same rows and columns, with personal data in `text` replaced by its kind, such as <email>.

    A null text stays null. An n_chars column, if there is one, gets the new length.
    """

    def replace(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.schema.get_field_index("text")
            texts = [None if t is None else mask(t) for t in batch.column(at).to_pylist()]
            yield batch.set_column(at, "text", pa.array(texts, pa.string()))

    masked = documents.mapInArrow(replace, documents.schema)
    if "n_chars" in documents.columns:
        masked = masked.withColumn("n_chars", F.length("text").cast(documents.schema["n_chars"].dataType))
    return masked
