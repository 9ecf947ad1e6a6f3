"""Words of a batch of texts as 64-bit hashes, computed with array operations instead of per word.

A word's hash depends only on its bytes, so equal words have equal hashes in every task and run.
Distinct words collide with a chance of about 2^-64 per pair.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Bytes hashed at a time; bounds the temporary arrays.
BLOCK_BYTES = 1 << 20

_random = np.random.default_rng(20240229)
_BYTE_VALUES = _random.integers(1, 2**64, 256, dtype=np.uint64, endpoint=False)
_STEP = int(_random.integers(1, 2**63)) * 2 + 1
_MIXERS = _random.integers(1, 2**63, 16, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_powers: list[np.ndarray] = []


def _lower_case() -> np.ndarray:
    table = np.arange(256, dtype=np.uint8)
    table[ord("A") : ord("Z") + 1] += 32
    return table


#: Byte to byte, with A-Z in lower case.
LOWER = _lower_case()
#: The ASCII white space: blank, tab, line feed, vertical tab, form feed, carriage return.
BLANKS = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
#: Every ASCII character but letters and digits.
NOT_WORD = np.array([c < 128 and not chr(c).isalnum() for c in range(256)])


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts, and the offset at which each text starts, with the end last.

    A null text has no bytes.
    """
    texts = texts.cast(pa.large_string())
    if texts.null_count:
        texts = texts.fill_null("")
    if not len(texts):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    whole = np.frombuffer(data, np.uint8) if data is not None and data.size else np.empty(0, np.uint8)
    return whole[at[0] : at[-1]], at - at[0]


def slices(batch: pa.RecordBatch, column: str = "text", most: int = 4 * BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """The batch in runs of whole rows with about `most` bytes of text each; a longer text comes alone."""
    _, at = text_bytes(batch.column(column))
    first = 0
    while first < batch.num_rows:
        last = max(first + 1, int(np.searchsorted(at, at[first] + most, "right")) - 1)
        yield batch.slice(first, last - first)
        first = last


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over all bits of the result."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _step_powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the step and of its inverse modulo 2^64."""
    if not _powers or len(_powers[0]) < n:
        steps = []
        for base in (_STEP, pow(_STEP, -1, 2**64)):
            row = np.full(max(n, BLOCK_BYTES), base, np.uint64)
            row[0] = 1
            steps.append(np.cumprod(row))
        if n > 4 * BLOCK_BYTES:
            return steps[0], steps[1]
        _powers[:] = steps
    return _powers[0], _powers[1]


def word_spans(data: np.ndarray, at: np.ndarray, separators: np.ndarray = BLANKS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word, and for each text the index of its first word, with the total last."""
    if not len(data):
        return np.empty(0, np.int64), np.empty(0, np.int64), np.zeros(len(at), np.int64)
    inside = ~separators[data]
    before = np.empty_like(inside)
    before[0] = False
    before[1:] = inside[:-1]
    before[at[:-1][at[:-1] < len(data)]] = False
    starts = np.flatnonzero(inside & ~before)
    after = np.empty_like(inside)
    after[-1] = False
    after[:-1] = inside[1:]
    after[at[1:][at[1:] > 0] - 1] = False
    ends = np.flatnonzero(inside & ~after) + 1
    return starts, ends, np.searchsorted(starts, at)


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, fold: np.ndarray = LOWER) -> np.ndarray:
    """A 64-bit hash of the bytes of every span, after mapping each byte by `fold`; spans must not overlap."""
    hashes = np.empty(len(starts), np.uint64)
    values = _BYTE_VALUES[fold]
    first = 0
    while first < len(starts):
        base = starts[first]
        last = max(first + 1, int(np.searchsorted(ends, base + BLOCK_BYTES, "right")))
        block = data[base : ends[last - 1]]
        up, down = _step_powers(len(block) + 1)
        sums = np.zeros(len(block) + 1, np.uint64)
        np.cumsum(values[block] * up[: len(block)], out=sums[1:])
        a, b = starts[first:last] - base, ends[first:last] - base
        hashes[first:last] = (sums[b] - sums[a]) * down[a]
        first = last
    return mix(hashes)


def words(texts: pa.Array, separators: np.ndarray = BLANKS) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and for each text the index of its first word, with the total last."""
    data, at = text_bytes(texts)
    starts, ends, first = word_spans(data, at, separators)
    return hash_spans(data, starts, ends), first


def chains(hashes: np.ndarray, n: int) -> np.ndarray:
    """A hash for every run of n neighbouring words; the i-th starts at word i. Runs may cross texts."""
    if len(hashes) < n:
        return np.empty(0, np.uint64)
    size = len(hashes) - n + 1
    total = np.zeros(size, np.uint64)
    for k in range(n):
        total += hashes[k : k + size] * _MIXERS[k]
    return mix(total)


def shingle_sets(texts: pa.Array, n: int) -> Iterator[np.ndarray]:
    """For every text the sorted distinct hashes of its runs of n words.

    A text with fewer words has one shingle, its whole sequence; a text without words has none.
    """
    hashes, first = words(texts)
    runs = chains(hashes, n)
    for a, b in zip(first[:-1].tolist(), first[1:].tolist(), strict=True):
        if b - a >= n:
            run = np.sort(runs[a : b - n + 1])
            yield run[np.concatenate(([True], run[1:] != run[:-1]))]
        elif b > a:
            yield chains(hashes[a:b], b - a)
        else:
            yield runs[:0]
