"""Passages of benchmark items inside documents, found even if some words were changed, added or left out.

Texts are compared as sequences of words, without case and punctuation; in scripts written without blanks each
character is a word. A random walk reads a sequence and copies
each word a random number of times, the same number for the same word at the same step; two sequences at a small
edit distance then agree in many places of their copies. A few sampled places form a key. Windows of a document's
words, as long as an item, are looked up by many such keys, and every match is verified by its exact edit distance.

Windows that share too few word pairs with the items as a whole can't be within the allowed distance of any of them;
they are left out before the walk. No window that holds an item is.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from ridelake.llm import words

#: Shorter items are no passages.
LEAST_WORDS = 5
SIMILARITY = 0.8
#: Pairs of words looked back at for repeats.
REPEATS = 4
#: Random walks, and keys taken from each.
WALKS = 8
KEYS = 6
#: Bytes of items searched for in one reading of the documents; each item counts ITEM_BYTES besides its text.
BYTES_AT_ONCE = 64 << 20
ITEM_BYTES = 1000
#: Scripts written without blanks, as ranges of code points: Thai and Lao, Myanmar, Khmer, Japanese kana, Han.
UNSPACED = [(0x0E00, 0x0EFF), (0x1000, 0x109F), (0x1780, 0x17FF), (0x3005, 0x3007), (0x3040, 0x30FF), (0x3400, 0x9FFF), (0xF900, 0xFAFF), (0x20000, 0x3FFFF)]
#: Their punctuation.
MARKS = [(0x3000, 0x3004), (0x3008, 0x303F), (0xFF00, 0xFF0F), (0xFF1A, 0xFF20), (0xFF3B, 0xFF40), (0xFF5B, 0xFF65)]

_random = np.random.default_rng(31)
_TURNS = _random.integers(1, 2**63, (WALKS, 1024), dtype=np.uint64) * np.uint64(2) + np.uint64(1)
#: Where each key samples its walk, as parts of the walk's length.
_PLACES = np.sort(_random.random((WALKS, KEYS, 2)), axis=2)


def word_spans(data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word, and for each text the index of its first word, with the total last."""
    starts, ends, first = words.word_spans(data, at, words.NOT_WORD)
    lead = np.flatnonzero(data >= 0xE0)
    if not len(lead):
        return starts, ends, first
    size = np.where(data[lead] >= 0xF0, 4, 3)
    code = np.where(size == 4, data[lead] & 7, data[lead] & 15).astype(np.int64)
    for k in (1, 2, 3):
        code = np.where(k < size, code << 6 | data[np.minimum(lead + k, len(data) - 1)] & 63, code)
    among = lambda ranges: np.any([(code >= low) & (code <= high) for low, high in ranges], axis=0)
    mark = among(MARKS)
    single = mark | among(UNSPACED)
    cuts = np.unique(np.concatenate((lead[single], (lead + size)[single])))
    word = np.searchsorted(starts, cuts, "right") - 1
    cuts = cuts[(starts[word] < cuts) & (cuts < ends[word])]
    starts, ends = np.sort(np.concatenate((starts, cuts))), np.sort(np.concatenate((ends, cuts)))
    kept = ~np.isin(starts, lead[mark])
    return starts[kept], ends[kept], np.searchsorted(starts[kept], at)


def walk_keys(hashes: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """A row for each window of words, a column for each key: a hash of the words at two steps of a random walk.

    At each step the walk copies the word it is at and then stays or moves on, as word and step decide. It takes two
    steps for a word on average.
    """
    keys = np.empty((len(starts), WALKS * KEYS), np.uint64)
    steps = 2 * int(lengths.max(initial=0))
    rows = np.arange(len(starts))
    trace = np.empty((steps, len(starts)), np.uint64)
    for w in range(WALKS):
        at = starts.copy()
        for step in range(steps):
            word = trace[step] = hashes[np.minimum(at, len(hashes) - 1)]
            at += (word * _TURNS[w, step % 1024] >> np.uint64(63)).astype(np.int64)
        for k in range(KEYS):
            key = lengths.astype(np.uint64) * np.uint64(WALKS * KEYS) + np.uint64(w * KEYS + k)
            for place in _PLACES[w, k]:
                key = words.mix(key ^ trace[(place * 2 * lengths).astype(np.int64), rows])
            keys[:, w * KEYS + k] = key
    return keys


def _new_pairs(pairs: np.ndarray) -> np.ndarray:
    """Which pairs of neighbouring words differ from each of the REPEATS before them."""
    new = np.ones(len(pairs), bool)
    for back in range(1, REPEATS + 1):
        new[back:] &= pairs[back:] != pairs[:-back]
    return new


def best_match(item: np.ndarray, text: np.ndarray) -> tuple[int, int, int]:
    """The smallest edit distance between the item and any stretch of the text, and where that stretch lies."""
    steps = np.arange(len(text) + 1)
    row, begin = np.zeros(len(text) + 1, np.int64), steps.copy()
    for i, word in enumerate(item.tolist(), 1):
        change = np.append(i, row[:-1] + (text != word))
        change_begin = np.append(0, begin[:-1])
        drop = row + 1 < change
        new = np.where(drop, row + 1, change)
        new_begin = np.where(drop, begin, change_begin)
        least = np.minimum.accumulate(new - steps)  # words of the text that the item lacks
        source = np.maximum.accumulate(np.where(new - steps == least, steps, 0))
        row, begin = least + steps, new_begin[source]
    end = int(row.argmin())
    return int(row[end]), int(begin[end]), end


class Items(NamedTuple):
    """Benchmark items as word hashes.

    pairs: all their pairs of neighbouring words; own_pairs: those of each item; least_pairs: by length, the fewest
    that a match must share; in_lengths: for each pair the lengths of the items it occurs in, as places in least_pairs,
    one pair after another, and first_length: where each pair's begin; keys and owners: the walk keys of all items, sorted,
    and the items they belong to.
    """

    ids: list[int]
    hashes: list[np.ndarray]
    own_pairs: list[np.ndarray]
    pairs: np.ndarray
    pair_filter: np.ndarray
    least_pairs: dict[int, int]
    in_lengths: np.ndarray
    first_length: np.ndarray
    keys: np.ndarray
    owners: np.ndarray
    similarity: float

    @classmethod
    def build(cls, ids: list[int], texts: pa.Array, similarity: float, least_words: int = LEAST_WORDS) -> Items:
        data, at = words.text_bytes(texts)
        starts, ends, first = word_spans(data, at)
        hashes = words.hash_spans(data, starts, ends)
        found = [(i, hashes[a:b]) for i, a, b in zip(ids, first[:-1], first[1:], strict=True) if b - a >= least_words]
        own_pairs = [np.unique(words.chains(h, 2)) for _, h in found]
        pairs = np.unique(np.concatenate(own_pairs or [np.empty(0, np.uint64)]))
        pair_filter = np.zeros(1 << 20, bool)
        pair_filter[pairs >> np.uint64(44)] = True
        least: dict[int, int] = {}
        for (_, h), own in zip(found, own_pairs, strict=True):
            # An edit changes two pairs at most.
            least[len(h)] = min(least.get(len(h), len(h)), len(own) - 2 * _allowed(len(h), similarity))
        lengths = np.array([len(h) for _, h in found], np.int64)
        column = {n: c for c, n in enumerate(least)}
        cells = [np.searchsorted(pairs, own) * len(least) + column[len(h)] for (_, h), own in zip(found, own_pairs, strict=True)]
        cells = np.unique(np.concatenate(cells or [np.empty(0, np.int64)]))
        first_length = np.searchsorted(cells, np.arange(len(pairs) + 1) * len(least))
        table = walk_keys(np.concatenate([h for _, h in found] or [hashes[:0]]), np.cumsum(lengths) - lengths, lengths)
        order = np.argsort(table, axis=None, kind="stable")
        return cls([i for i, _ in found], [h for _, h in found], own_pairs, pairs, pair_filter, least, cells % max(1, len(least)), first_length, table.ravel()[order], order // (WALKS * KEYS), similarity)

    def windows(self, hashes: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Starts and lengths of all windows that share enough pairs with the items of their length."""
        pairs = words.chains(hashes, 2)
        maybe = np.flatnonzero(self.pair_filter[pairs >> np.uint64(44)])
        place = np.minimum(np.searchsorted(self.pairs, pairs[maybe]), len(self.pairs) - 1)
        known = self.pairs[place] == pairs[maybe]
        maybe, place = maybe[known], place[known]
        low = self.first_length[place]
        size = self.first_length[place + 1] - low
        columns = self.in_lengths[np.repeat(low - np.cumsum(size) + size, size) + np.arange(size.sum())]
        order = np.argsort(columns, kind="stable")
        by_length = np.repeat(maybe, size)[order]
        cuts = np.searchsorted(columns[order], np.arange(len(self.least_pairs) + 1)).tolist()
        new = _new_pairs(pairs)
        last = np.repeat(first[1:], np.diff(first))
        found = [(np.empty(0, np.int64), np.empty(0, np.int64))]
        for column, (n, least) in enumerate(self.least_pairs.items()):
            k, least = _allowed(n, self.similarity), max(1, least)
            at = by_length[cuts[column] : cuts[column + 1]]
            if len(at) < least:
                continue
            new_at = at[new[at]]
            low, high = at[least - 1 :] - (n + k - 2), at[: max(0, len(at) - least + 1)]
            close = low <= high  # so many pairs lie in one window; it starts from low to high
            low, high = np.maximum(low[close], 0), high[close]
            if not len(low):
                continue
            low[1:] = np.maximum(low[1:], np.maximum.accumulate(high)[:-1] + 1)
            counts = np.maximum(high - low + 1, 0)
            ends = np.cumsum(counts)
            starts = np.arange(ends[-1]) + np.repeat(low - ends + counts, counts)
            starts = starts[last[starts] - starts >= n - k]
            # The first of equal pairs in a window is new, unless one just before the window hides it: REPEATS at most.
            distinct = np.searchsorted(new_at, starts + n + k - 1) - np.searchsorted(new_at, starts)
            starts = starts[distinct >= least - REPEATS]
            found.append((starts, np.full(len(starts), n)))
        return np.concatenate([f[0] for f in found]), np.concatenate([f[1] for f in found])

    def search(self, hashes: np.ndarray, first: np.ndarray) -> Iterator[tuple[int, int, int, int, int]]:
        """Text, item, edits, and first and last word in the text (end exclusive), for the best place of each item."""
        if not self.ids or len(hashes) < 2:
            return
        starts, lengths = self.windows(hashes, first)
        places: dict[tuple[int, int], set[int]] = {}
        for a in range(0, len(starts), 8192):
            table = walk_keys(hashes, starts[a : a + 8192], lengths[a : a + 8192]).ravel()
            low = np.searchsorted(self.keys, table)
            hits = np.flatnonzero(self.keys[np.minimum(low, len(self.keys) - 1)] == table)
            for start, i, key in zip(starts[a + hits // (WALKS * KEYS)].tolist(), low[hits].tolist(), table[hits], strict=True):
                while i < len(self.keys) and self.keys[i] == key:
                    places.setdefault((int(np.searchsorted(first, start, "right")) - 1, int(self.owners[i])), set()).add(start)
                    i += 1
        for (text, item), found in sorted(places.items()):
            own, best, covered = self.hashes[item], None, -1
            n = len(own)
            k = _allowed(n, self.similarity)
            for start in sorted(found):
                if start <= covered:
                    continue
                low, high = max(int(first[text]), start - k), min(int(first[text + 1]), start + 2 * n + k)
                near = hashes[low:high]
                covered = high - n - 2 * k  # stretches that begin up to here lie in what is compared now
                if np.isin(self.own_pairs[item], words.chains(near, 2)).sum() < len(self.own_pairs[item]) - 2 * k:
                    continue
                edits, a, b = best_match(own, near)
                if edits <= k and (best is None or edits < best[0]):
                    best = edits, low + a - int(first[text]), low + b - int(first[text])
            if best:
                yield text, item, *best


def _allowed(n: int, similarity: float) -> int:
    """Edits that an item of n words may have."""
    return int((1 - similarity) * n + 1e-9)


_OUT = {"doc_id": pa.int64(), "item_id": pa.int64(), "edits": pa.int64(), "item_words": pa.int64(), "start": pa.int64(), "end": pa.int64()}


def find_benchmark_passages(documents: DataFrame, benchmark: DataFrame, similarity: float = SIMILARITY, least_words: int = LEAST_WORDS) -> DataFrame:
    """A row for every document of (doc_id, text) and item of benchmark (item_id, text) that it holds.

    A document holds an item if some stretch of its words is within an edit distance of (1 - similarity) times the
    item's words. Columns: doc_id, item_id, edits, item_words, and the code points start and end (exclusive) of the
    best stretch; the first of equally good ones.

    Items with fewer than least_words words (two at least) and null texts are left out: a word or two would occur in many
    clean documents. Null or empty documents hold nothing. Repeated rows count each; other columns are ignored. Empty
    tables give no rows. Items are searched in blocks of 64 MB, each in one reading of the documents without a shuffle.
    """
    if least_words < 2:
        raise ValueError("least_words must be at least 2")
    spark = documents.sparkSession
    items = benchmark.select(F.col("item_id").cast("long"), "text").dropna()
    size = items.agg(F.sum(F.octet_length("text") + ITEM_BYTES)).first()[0] or 0
    blocks = max(1, -(-size // BYTES_AT_ONCE))
    texts = documents.select(F.col("doc_id").cast("long"), "text")

    def search_block(block: int) -> DataFrame:
        own = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).toArrow().combine_chunks()
        batch = own.column("text").combine_chunks()
        built = Items.build(own.column("item_id").to_pylist(), batch if isinstance(batch, pa.Array) else pa.array([], pa.string()), similarity, least_words)
        shared = spark.sparkContext.broadcast(built)

        def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            found = shared.value
            for batch in batches:
                for part in words.slices(batch):
                    data, at = words.text_bytes(part.column("text"))
                    starts, ends, first = word_spans(data, at)
                    ids, rows = part.column("doc_id").to_pylist(), []
                    for t, item, edits, a, b in found.search(words.hash_spans(data, starts, ends), first):
                        low, high = int(starts[first[t] + a]), int(ends[first[t] + b - 1])
                        start = len(data[at[t] : low].tobytes().decode())
                        end = start + len(data[low:high].tobytes().decode())
                        rows.append((ids[t], found.ids[item], edits, len(found.hashes[item]), start, end))
                    columns = zip(*rows, strict=True) if rows else [[] for _ in _OUT]
                    yield pa.record_batch([pa.array(c, kind) for c, kind in zip(columns, _OUT.values(), strict=True)], list(_OUT))

        return texts.mapInArrow(search, "doc_id long, item_id long, edits long, item_words long, start long, end long")

    result = search_block(0)
    for block in range(1, blocks):
        result = result.union(search_block(block))
    return result
