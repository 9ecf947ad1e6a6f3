"""Language identification with a bit-sliced Bloom filter of four-byte n-grams.

Each slot of the filter holds one bit for every language. One lookup gives the set of all languages that use an
n-gram; counting each language's bits over a text, corrected for the share that would hit by chance, decides.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from ridelake.llm import words

#: An n-gram belongs to a language if it makes up this share of the language's n-grams; at most 100,000 can.
LEAST_SHARE = 1e-5
#: ... and this part of its share in the language that uses it most.
LEAST_OF_TOP = 0.2
HASHES = (0x9E3779B1, 0x85EBCA6B)
UNDETERMINED = "und"


def _letters() -> np.ndarray:
    table = np.where(words.NOT_WORD, ord(" "), words.LOWER).astype(np.uint8)
    table[ord("0") : ord("9") + 1] = ord(" ")
    return table


#: Letters in lower case; every other ASCII character becomes a blank.
LETTERS = _letters()


def _ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The n-grams of all texts, each as a number, and where each text's begin, with the total last."""
    data, at = words.text_bytes(texts)
    folded = LETTERS[data].astype(np.uint32)
    if len(folded) < 4:
        return np.empty(0, np.uint32), np.zeros(len(at), np.int64)
    grams = folded[:-3] | folded[1:-2] << np.uint32(8) | folded[2:-1] << np.uint32(16) | folded[3:] << np.uint32(24)
    inside = np.ones(len(data), bool)
    inside[-3:] = False
    for back in (1, 2, 3):  # no n-gram reaches into the next text
        ends = at[1:] - back
        inside[ends[ends >= 0]] = False
    first = np.concatenate(([0], np.cumsum(inside)))[at]
    return grams[inside[:-3]], first


class LanguageFilter(NamedTuple):
    """slots: for each slot a bit for every language, 64 to a column; chance: how often an unknown n-gram hits."""

    languages: list[str]
    slots: np.ndarray
    chance: np.ndarray

    @classmethod
    def build(cls, entries: list[tuple[str, int]], languages: list[str]) -> LanguageFilter:
        """languages: the commonest first; it is the answer where nothing else decides."""
        most = max(Counter(language for language, _ in entries).values(), default=1)
        slots = np.zeros((1 << max(10, (16 * most).bit_length()), -(-len(languages) // 64) or 1), np.uint64)
        for i, language in enumerate(languages):
            grams = np.array([g for name, g in entries if name == language], np.int64).astype(np.uint32)
            for at in cls._places(grams, len(slots)):
                slots[at, i // 64] |= np.uint64(1 << i % 64)
        share = [np.mean(slots[:, i // 64] >> np.uint64(i % 64) & np.uint64(1)) for i in range(len(languages))]
        return cls(languages, slots, np.array(share) ** len(HASHES))

    @staticmethod
    def _places(grams: np.ndarray, size: int) -> list[np.ndarray]:
        shift = np.uint32(32 - (size.bit_length() - 1))
        return [(grams ^ grams >> np.uint32(15)) * np.uint32(h) >> shift for h in HASHES]

    def shares(self, texts: pa.Array) -> np.ndarray:
        """For each text and language the share of n-grams that the language uses, without the hits by chance."""
        grams, first = _ngrams(texts)
        counts = np.diff(first)
        result = np.zeros((len(texts), len(self.languages)))
        if not len(grams) or not self.languages:
            return result
        places = self._places(grams, len(self.slots))
        full = np.flatnonzero(counts)
        for column in range(self.slots.shape[1]):
            bits = self.slots[places[0], column]
            for at in places[1:]:
                bits &= self.slots[at, column]
            for i in range(64 * column, min(64 * column + 64, len(self.languages))):
                hits = np.add.reduceat((bits >> np.uint64(i % 64) & np.uint64(1)).astype(np.uint8), first[full], dtype=np.int64)
                result[full, i] = hits / counts[full]
        return np.clip((result - self.chance) / np.maximum(1 - self.chance, 1e-9), 0, 1)


def learn_languages(examples: DataFrame) -> LanguageFilter:
    """A filter from the texts of (text, lang), over all rows in which both are set.

    The n-grams are counted where the texts are read; only those that a language uses often come to the driver, at
    most 100,000 for each language.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[str, tuple[np.ndarray, np.ndarray]] = {}
        for batch in batches:
            for part in words.slices(batch):
                langs = np.array(part.column("lang").to_pylist(), object)
                for lang in set(langs.tolist()):
                    grams, counts = np.unique(_ngrams(part.column("text").filter(pa.array(langs == lang)))[0], return_counts=True)
                    if lang in seen:
                        both = np.concatenate((seen[lang][0], grams))
                        grams, where = np.unique(both, return_inverse=True)
                        counts = np.bincount(where, np.concatenate((seen[lang][1], counts)), len(grams))
                    seen[lang] = grams, counts
        for lang, (grams, counts) in seen.items():
            yield pa.record_batch([pa.array([lang] * len(grams), pa.string()), pa.array(grams.astype(np.int64)), pa.array(counts.astype(np.int64))], ["lang", "gram", "n"])

    counts = examples.select("text", "lang").dropna().mapInArrow(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    totals = counts.groupBy("lang").agg(F.sum("n").alias("total"))
    shares = counts.join(F.broadcast(totals), "lang").withColumn("share", F.col("n") / F.col("total"))
    chosen = shares.where(F.col("share") >= LEAST_SHARE).withColumn("top", F.max("share").over(Window.partitionBy("gram")))
    entries = chosen.where(F.col("share") >= LEAST_OF_TOP * F.col("top")).select("lang", "gram", "total").toArrow()
    total = dict(zip(entries.column("lang").to_pylist(), entries.column("total").to_pylist(), strict=True))
    pairs = list(zip(entries.column("lang").to_pylist(), entries.column("gram").to_pylist(), strict=True))
    return LanguageFilter.build(pairs, sorted(total, key=lambda lang: (-total[lang], lang)))


def identify_languages(documents: DataFrame, learned: LanguageFilter) -> DataFrame:
    """doc_id, lang_pred and score (0 to 1) for every row of (doc_id, text).

    The language with the largest corrected share of n-grams wins and that share is the score; ties go to the
    language with more text to learn from. A text with letters but no known n-gram gets the commonest language and a
    score of 0. A null text, or one without any letter, is `und` with a score of 0. Other columns are ignored.
    """
    shared = documents.sparkSession.sparkContext.broadcast(learned)

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            for part in words.slices(batch):
                shares = model.shares(part.column("text"))
                best = shares.argmax(axis=1) if model.languages else np.zeros(len(shares), int)
                letters = part.column("letters").to_pylist()
                known = [bool(ok) and bool(model.languages) for ok in letters]
                yield pa.record_batch(
                    [
                        part.column("doc_id"),
                        pa.array([model.languages[b] if ok else UNDETERMINED for b, ok in zip(best.tolist(), known, strict=True)], pa.string()),
                        pa.array([float(shares[i, b]) if ok else 0.0 for i, (b, ok) in enumerate(zip(best.tolist(), known, strict=True))], pa.float64()),
                    ],
                    ["doc_id", "lang_pred", "score"],
                )

    texts = documents.select(F.col("doc_id").cast("long"), "text", F.col("text").rlike(r"\p{L}").alias("letters"))
    return texts.mapInArrow(identify, "doc_id long, lang_pred string, score double")
