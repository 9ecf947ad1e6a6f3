"""Near-duplicate documents by a grouped prefix join over word shingles.

Two documents link when the Jaccard similarity of their shingle sets reaches a threshold. Every link between
different sets is found; the result is exact.

1. Documents with equal sets form one class.
2. Shingles are dealt out by hash and counted. A shingle of a single class can't be shared, so only repeated
   shingles travel on, back to their classes.
3. Each class orders its shingles from rare to frequent. Two similar classes must share one of the first few, the
   prefix. Most classes have only shingles of their own there, and are done.
4. Classes connected by prefix shingles form a cluster. Inside a cluster, classes with the same prefix and size are
   one group; groups that share a prefix shingle and are close enough in size are expanded, and their members are
   compared exactly. Large clusters are cut into blocks, and every pair of blocks is compared by a task of its own.

Shingle lists travel as packed binary columns, a few rows for each task, not as a row for each shingle.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from ridelake.llm import words
from ridelake.llm.components import connected_components
from ridelake.llm.session import buckets_for, stored

#: Bytes kept of a shingle's hash, besides its bucket.
TOKEN_BYTES = 6
#: Shingles in a block of a cluster.
BLOCK_SHINGLES = 2_000_000

_CLASS_SALT = np.uint64(0x9E3779B97F4A7C15)


def _class_key(shingles: np.ndarray) -> int:
    """Names a shingle set: equal sets, equal keys."""
    with np.errstate(over="ignore"):
        parts = words.mix(shingles + _CLASS_SALT)
        total = parts.sum(dtype=np.uint64) + np.uint64(len(shingles))
    return int(words.mix(np.array([total]))[0].astype(np.int64))


def _packed(tokens: np.ndarray) -> bytes:
    return tokens.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :TOKEN_BYTES].tobytes()


def _unpacked(data: bytes) -> np.ndarray:
    wide = np.zeros((len(data) // TOKEN_BYTES, 8), np.uint8)
    wide[:, :TOKEN_BYTES] = np.frombuffer(data, np.uint8).reshape(-1, TOKEN_BYTES)
    return wide.view("<u8").ravel().astype(np.uint64)


def _needed(size: np.ndarray, percent: int) -> np.ndarray:
    """The fewest shingles that a similar set shares with a set of this size."""
    return -(-size * percent // 100)


def shingle_classes(documents: DataFrame, n: int) -> DataFrame:
    """doc_id, n_shingles and class_key of every row; class_key is null for a text without words."""

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in words.slices(batch):
                sets = [(len(s), _class_key(s) if len(s) else None) for s in words.shingle_sets(part.column("text"), n)]
                yield pa.record_batch(
                    [part.column("doc_id"), pa.array([s[0] for s in sets], pa.int64()), pa.array([s[1] for s in sets], pa.int64())],
                    ["doc_id", "n_shingles", "class_key"],
                )

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(keys, "doc_id long, n_shingles long, class_key long")


def _dealt_shingles(documents: DataFrame, n: int, buckets: int) -> DataFrame:
    """All shingles by bucket, packed: classes, sizes and counts of the sets, and their shingles one after another."""

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in words.slices(batch, most=8 * words.BLOCK_BYTES):
                sets = {_class_key(s): s for s in words.shingle_sets(part.column("text"), n) if len(s)}
                if not sets:
                    continue
                keys = np.fromiter(sets, np.int64, len(sets))
                sizes = np.fromiter(map(len, sets.values()), np.int64, len(sets))
                tokens = np.concatenate(list(sets.values()))
                owner = np.repeat(np.arange(len(sets), dtype=np.int32), sizes)
                bucket = ((tokens >> np.uint64(8 * TOKEN_BYTES)) % np.uint64(buckets)).astype(np.int32)
                order = np.argsort(bucket, kind="stable")
                cuts = np.searchsorted(bucket[order], np.arange(buckets + 1))
                rows = []
                for b in np.flatnonzero(np.diff(cuts)).tolist():
                    chosen = order[cuts[b] : cuts[b + 1]]
                    own, counts = np.unique(owner[chosen], return_counts=True)
                    rows.append((b, keys[own].tobytes(), sizes[own].tobytes(), counts.astype(np.int32).tobytes(), _packed(tokens[chosen])))
                yield pa.record_batch(
                    [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), [pa.int32(), *[pa.binary()] * 4], strict=True)],
                    ["bucket", "keys", "sizes", "counts", "tokens"],
                )

    return documents.select("text").mapInArrow(deal, "bucket int, keys binary, sizes binary, counts binary, tokens binary")


def _repeated_shingles(dealt: DataFrame, buckets: int) -> DataFrame:
    """The shingles that more than one class has, with the number of classes, dealt out by class."""

    def count(table: pa.Table) -> pa.Table:
        column = lambda name, kind: np.frombuffer(b"".join(table.column(name).to_pylist()), kind)
        bucket = table.column("bucket")[0].as_py()
        counts = column("counts", np.int32)
        tokens = _unpacked(b"".join(table.column("tokens").to_pylist()))
        keys, sizes = np.repeat(column("keys", np.int64), counts), np.repeat(column("sizes", np.int64), counts)
        order = np.lexsort((keys, tokens))
        tokens, keys, sizes = tokens[order], keys[order], sizes[order]
        new_token = np.concatenate(([True], tokens[1:] != tokens[:-1]))
        new = new_token | np.concatenate(([True], keys[1:] != keys[:-1]))
        tokens, keys, sizes, new_token = tokens[new], keys[new], sizes[new], new_token[new]
        starts = np.flatnonzero(new_token)
        classes = np.diff(np.append(starts, len(tokens)))
        shared = np.repeat(classes, classes)
        chosen = np.flatnonzero(shared > 1)
        to = keys[chosen].astype(np.uint64) % np.uint64(buckets)
        order = chosen[np.argsort(to, kind="stable")]
        cuts = np.searchsorted(np.sort(to), np.arange(buckets + 1, dtype=np.uint64))
        full = np.uint64(bucket) << np.uint64(8 * TOKEN_BYTES)
        rows = [
            (b, keys[c].tobytes(), sizes[c].astype(np.int32).tobytes(), (tokens[c] | full).tobytes(), np.minimum(shared[c], 2**31 - 1).astype(np.int32).tobytes())
            for b in np.flatnonzero(np.diff(cuts)).tolist()
            for c in [order[cuts[b] : cuts[b + 1]]]
        ]
        return pa.table({
            name: pa.array([r[i] for r in rows], kind)
            for i, (name, kind) in enumerate({"class_bucket": pa.int32(), "keys": pa.binary(), "sizes": pa.binary(), "tokens": pa.binary(), "shared": pa.binary()}.items())
        })

    return dealt.groupBy("bucket").applyInArrow(count, "class_bucket int, keys binary, sizes binary, tokens binary, shared binary")


def _prefixes(repeated: DataFrame, percent: int) -> DataFrame:
    """The classes that may have a partner: their repeated shingles, rare ones first, and the length of the prefix."""

    def cut(table: pa.Table) -> pa.Table:
        column = lambda name, kind: np.frombuffer(b"".join(table.column(name).to_pylist()), kind)
        keys, sizes, tokens, shared = column("keys", np.int64), column("sizes", np.int32), column("tokens", np.uint64), column("shared", np.int32)
        order = np.lexsort((tokens, shared, keys))
        keys, sizes, tokens = keys[order], sizes[order].astype(np.int64), tokens[order]
        starts = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1])))
        counts = np.diff(np.append(starts, len(keys)))
        prefix = counts - _needed(sizes[starts], percent) + 1  # shingles of one class alone come before all these
        kept = np.flatnonzero(prefix > 0)
        spans = [tokens[starts[i] : starts[i] + counts[i]] for i in kept.tolist()]
        return pa.table({
            "class_key": pa.array(keys[starts[kept]], pa.int64()),
            "size": pa.array(sizes[starts[kept]], pa.int64()),
            "prefix": pa.array([s[:p].astype(np.int64) for s, p in zip(spans, prefix[kept].tolist(), strict=True)], pa.list_(pa.int64())),
            "tokens": pa.array([s.tobytes() for s in spans], pa.binary()),
        })

    return repeated.groupBy("class_bucket").applyInArrow(cut, "class_key long, size long, prefix array<long>, tokens binary")


def _gather(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The indexes of several runs, one after another."""
    ends = np.cumsum(counts)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + counts, counts)


def group_links(keys: np.ndarray, sizes: np.ndarray, tokens: list[np.ndarray], prefixes: list[np.ndarray], percent: int) -> np.ndarray:
    """For every class of a cluster the smallest class that verified links lead to.

    A class and its group partners are compared in one step; classes that are connected already are not compared
    again, which leaves the components as they are.
    """
    names: dict[tuple[int, bytes], int] = {}
    group = np.array([names.setdefault((int(s), p.tobytes()), len(names)) for s, p in zip(sizes, prefixes, strict=True)])
    order = np.argsort(group, kind="stable")
    first_member = np.searchsorted(group[order], np.arange(len(names) + 1))
    leaders = order[first_member[:-1]]
    group_size = sizes[leaders]
    prefix_tokens = np.concatenate([prefixes[i] for i in leaders])
    prefix_owner = np.repeat(np.arange(len(names)), [len(prefixes[i]) for i in leaders])
    by_token = np.argsort(prefix_tokens, kind="stable")
    prefix_tokens, prefix_owner = prefix_tokens[by_token], prefix_owner[by_token]

    counts = np.array([len(t) for t in tokens])
    starts = np.cumsum(counts) - counts
    vocabulary, flat = np.unique(np.concatenate(tokens), return_inverse=True)
    marked = np.zeros(len(vocabulary), bool)
    component = np.arange(len(keys))
    for g, leader in enumerate(leaders.tolist()):
        low, high = np.searchsorted(prefix_tokens, prefixes[leader], "left"), np.searchsorted(prefix_tokens, prefixes[leader], "right")
        near = np.unique(prefix_owner[_gather(low, high - low)])
        near = near[near <= g]
        near = near[100 * np.minimum(group_size[near], group_size[g]) >= percent * np.maximum(group_size[near], group_size[g])]
        others = order[_gather(first_member[near], first_member[near + 1] - first_member[near])]
        for x in order[first_member[g] : first_member[g + 1]].tolist():
            left = others[component[others] != component[x]]
            if not len(left):
                continue
            own = flat[starts[x] : starts[x] + counts[x]]
            marked[own] = True
            runs = np.cumsum(counts[left]) - counts[left]
            both = np.add.reduceat(marked[flat[_gather(starts[left], counts[left])]], runs, dtype=np.int64)
            marked[own] = False
            linked = left[100 * both >= percent * (sizes[x] + sizes[left] - both)]
            if len(linked):
                joined = np.unique(np.append(component[linked], component[x]))
                component[np.isin(component, joined)] = joined[0]
    least = np.full(len(keys), np.iinfo(np.int64).max)
    np.minimum.at(least, component, keys)
    return least[component]


def _cluster_links(classes: DataFrame, percent: int) -> DataFrame:
    """Links between classes of each cluster, as many as are needed to connect what is connected: a, b."""
    totals = classes.groupBy("cluster").agg(F.ceil(F.sum(F.octet_length("tokens") / 8) / BLOCK_SHINGLES).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("class_key"), "blocks").cast("int")
    dealt = (
        classes.join(totals, "cluster")
        .withColumn("own", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select("cluster", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), "class_key", "size", "prefix", "tokens")
    )

    def compare(table: pa.Table) -> pa.Table:
        keys = table.column("class_key").to_numpy()
        tokens = [np.frombuffer(t, np.uint64) for t in table.column("tokens").to_pylist()]
        prefixes = [t[:n] for t, n in zip(tokens, pa.compute.list_value_length(table.column("prefix")).to_pylist(), strict=True)]
        return pa.table({"a": keys, "b": group_links(keys, table.column("size").to_numpy(), tokens, prefixes, percent)})

    return dealt.groupBy("cluster", "i", "j").applyInArrow(compare, "a long, b long")


def near_duplicate_components(documents: DataFrame, n: int = 5, percent: int = 80) -> DataFrame:
    """Components of near-duplicate documents: doc_id, n_shingles, component_id for every row of (doc_id, text).

    A document's set holds its distinct runs of `n` words, with A-Z in lower case; words are separated by ASCII white
    space. A text with fewer words has its whole sequence as its only shingle. Documents link when
    100 * intersection >= percent * union. component_id is the smallest doc_id that links lead to, itself included.

    A null text or one without words has an empty set and links with nothing. Rows that repeat a doc_id are kept.
    Columns other than doc_id and text are ignored. An empty table gives no rows.
    """
    documents = documents.select("doc_id", "text")
    buckets = buckets_for(documents)
    members = stored(shingle_classes(documents, n))
    candidates = stored(_prefixes(_repeated_shingles(_dealt_shingles(documents, n, buckets), buckets), percent))

    postings = candidates.select("class_key", F.explode("prefix").alias("token"))
    meeting = postings.groupBy("token").agg(F.min("class_key").alias("least"), F.count("*").alias("n")).where("n > 1")
    clusters = connected_components(postings.join(meeting, "token").select(F.col("class_key").alias("a"), F.col("least").alias("b")))
    clustered = candidates.join(clusters.select(F.col("node").alias("class_key"), F.col("component").alias("cluster")), "class_key")
    components = connected_components(_cluster_links(clustered, percent))

    least = members.where("class_key is not null").groupBy("class_key").agg(F.min("doc_id").alias("least"))
    named = least.join(components.withColumnRenamed("node", "class_key"), "class_key", "left").withColumn("component", F.coalesce("component", "class_key"))
    ids = named.groupBy("component").agg(F.min("least").alias("component_id"))
    found = named.join(ids, "component").select("class_key", "component_id")
    return members.join(found, "class_key", "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
