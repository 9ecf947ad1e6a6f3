"""Document fingerprints from spots: common words that anchor chains of the content words after them.

A signature is an anchor with the next two content words. Articles and prepositions are spread through running text
but rare in menus and lists, so the signatures follow what a document says. A fingerprint is the set of signatures.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ridelake.llm import words

#: Common words of English, German, French and Spanish.
ANCHORS = (
    "a an and are as at be but by for from had has have in is it of on or that the this to was were which will with "
    "als auf aus bei das dem den der des die ein eine für ich im ist mit nicht sich sie und von war zu "
    "au avec ce dans de des du elle en est et il la le les ne pas pour que qui se sur un une "
    "como con del el en es lo los las no para por que se su una y"
).split()
#: Content words in a signature.
CHAIN = 2


def _anchor_hashes() -> np.ndarray:
    data, at = words.text_bytes(pa.array([" ".join(sorted(set(ANCHORS)))]))
    return np.sort(words.hash_spans(data, *words.word_spans(data, at)[:2]))


_ANCHORS = _anchor_hashes()
_ANCHOR_BITS = np.zeros(1 << 16, bool)
_ANCHOR_BITS[_ANCHORS >> np.uint64(48)] = True


def signatures(texts: pa.Array) -> list[np.ndarray]:
    """For every text the sorted distinct signatures, 32 bits each.

    Near its end a text may lack words for a whole chain; such anchors give no signature. In a text without any
    signature every word is an anchor and the chain may be short. A text of other characters only has one signature
    for all its characters; a null or empty one has none.
    """
    data, at = words.text_bytes(texts)
    starts, ends, first = words.word_spans(data, at, words.NOT_WORD)
    hashes = words.hash_spans(data, starts, ends)
    anchor = _ANCHOR_BITS[hashes >> np.uint64(48)]
    maybe = np.flatnonzero(anchor)
    anchor[maybe] = np.isin(hashes[maybe], _ANCHORS)
    content = hashes[~anchor]
    before = np.concatenate(([0], np.cumsum(~anchor)))  # content words before each word
    spots = np.flatnonzero(anchor)
    text_end = before[np.repeat(first[1:], np.diff(first))[spots]]
    whole = before[spots] + CHAIN <= text_end
    spots = spots[whole]
    found = hashes[spots]
    for k in range(CHAIN):
        found = words.mix(found * np.uint64(3) + content[before[spots] + k])
    found = (found >> np.uint64(32)).astype(np.uint32)
    cuts = np.searchsorted(spots, first).tolist()
    result = []
    for i, (a, b) in enumerate(zip(cuts[:-1], cuts[1:], strict=True)):
        own = found[a:b]
        if a == b and first[i + 1] > first[i]:
            text = hashes[first[i] : first[i + 1]]
            own = (words.chains(text, min(len(text), CHAIN + 1)) >> np.uint64(32)).astype(np.uint32)
        elif a == b and at[i + 1] > at[i]:
            own = (words.hash_spans(data, at[i : i + 1], at[i + 1 : i + 2]) >> np.uint64(32)).astype(np.uint32)
        own = np.sort(own)
        result.append(own[np.append(True, own[1:] != own[:-1])] if len(own) else own)
    return result


def likeness(a: np.ndarray, b: np.ndarray, least: float = 0.0) -> float:
    """Jaccard similarity of two signature sets, or 0 where it is below `least`; two empty sets are equal.

    The sets' sizes bound it, so pairs of too different sizes are not compared.
    """
    if not len(a) or not len(b):
        return float(len(a) == len(b))
    if min(len(a), len(b)) < least * max(len(a), len(b)):
        return 0.0
    both = np.sort(np.concatenate((a, b)))
    shared = int((both[1:] == both[:-1]).sum())
    value = shared / (len(both) - shared)
    return value if value >= least else 0.0


def with_fingerprints(rows: DataFrame, texts: dict[str, str], likenesses: dict[str, tuple[str, str]] | None = None) -> DataFrame:
    """The rows with fingerprints in place of their text columns.

    texts names the fingerprint column for each text column. A fingerprint is the hexadecimal form of the sorted
    signatures, eight digits each; equal texts have equal fingerprints, and a null or empty text an empty one.
    likenesses names new columns for the similarity (0 to 1) of two text columns. All other columns are kept.
    """
    likenesses = likenesses or {}
    kept = [f for f in rows.schema if f.name not in texts]
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in kept), *(f"`{n}` string" for n in texts.values()), *(f"`{n}` double" for n in likenesses)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, 512):
                part = batch.slice(first, 512)
                found = {name: [s for piece in words.slices(part, name) for s in signatures(piece.column(name))] for name in texts}
                columns = [part.column(f.name) for f in kept]
                columns += [pa.array([s.astype(">u4").tobytes().hex() for s in found[name]], pa.string()) for name in texts]
                columns += [pa.array([likeness(a, b) for a, b in zip(found[x], found[y], strict=True)], pa.float64()) for x, y in likenesses.values()]
                yield pa.record_batch(columns, [*(f.name for f in kept), *texts.values(), *likenesses])

    return rows.mapInArrow(run, schema)
