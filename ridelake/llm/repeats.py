"""Removes long passages that occur more than once anywhere in a corpus, byte by byte and exactly.

A byte goes if a string of LENGTH bytes covers it that also starts somewhere else, in the same document or in another.
To find these strings, every place where one can start is a suffix to sort. Neighbouring suffixes share most of their
bytes, so they travel in bundles:

1. The lead of a suffix is the smallest hash of LEAD bytes in a row within its first LENGTH bytes. Equal strings have
   equal leads, and neighbours mostly share theirs: one bundle holds the neighbours with one lead.
2. Bundles of equal bytes repeat each other entirely, and no text has to travel for them. A bundle whose lead occurs
   nowhere else holds nothing repeated. Only different bundles with a common lead remain, one of each kind.
3. These are dealt to buckets by ranges of leads, with splitters from a sample. Each bucket sorts its suffixes and
   compares neighbours. A lead with many bundles is spread over several buckets; its suffixes are also compared across
   their boundaries, by their hashes.

Suffixes are sorted and compared by a 64-bit hash of their first LENGTH bytes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from ridelake.llm.session import stored
from ridelake.llm.words import _BYTE_VALUES, _step_powers, mix, text_bytes

LENGTH = 400
LEAD = 32
#: Suffixes looked at together; bounds the temporary arrays.
CHUNK = 1 << 20
#: Bundles in a bucket.
BUCKET_BUNDLES = 20_000
#: Hashes that one task compares across buckets.
PART_HASHES = 1 << 20

_BUNDLES = "key long, start long, starts int, lead long, body long, again boolean"


def _sums(data: np.ndarray) -> np.ndarray:
    """Running sums of the bytes' values, from which the hash of any span follows."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[data] * _step_powers(len(data) + 1)[0][:len(data)], out=sums[1:])
    return sums


def _hashes(sums: np.ndarray, length: int) -> np.ndarray:
    """The hash of the `length` bytes from every place on."""
    return mix((sums[length:] - sums[:-length]) * _step_powers(len(sums))[1][:len(sums) - length])


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of every `width` values in a row."""
    filled = np.full(-(-len(values) // width) * width, np.iinfo(values.dtype).max, values.dtype)
    filled[:len(values)] = values
    rows = filled.reshape(-1, width)
    onward = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    so_far = np.minimum.accumulate(rows, axis=1).ravel()
    n = len(values) - width + 1
    return np.minimum(onward[:n], so_far[width - 1:width - 1 + n])


def _leads(sums: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """For every string of `length` bytes the smallest hash of LEAD bytes in it, and where that starts."""
    hashes = _hashes(sums, LEAD)
    places = (1 << (CHUNK + length).bit_length()) - 1
    marked = hashes & np.uint64(~places & (2**64 - 1)) | np.arange(len(hashes), dtype=np.uint64)
    place = (_least(marked, length - LEAD + 1) & np.uint64(places)).astype(np.int64)
    return hashes[place], place


def _find_bundles(length: int) -> Callable:
    def run(batches) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, at = text_bytes(batch.column("text"))
            keys = batch.column("key").to_numpy()
            for a in range(0, len(data) - length + 1, CHUNK):
                block = data[a:a + CHUNK + length - 1]
                sums = _sums(block)
                lead, place = _leads(sums, length)
                row = np.searchsorted(at, np.arange(a, a + len(lead)), "right") - 1
                whole = np.arange(a + length, a + length + len(lead)) <= at[row + 1]
                if not whole.any():
                    continue
                new = whole.copy()
                new[1:] &= (lead[1:] != lead[:-1]) | (row[1:] != row[:-1])
                first = np.flatnonzero(new)
                starts = np.add.reduceat(whole, first, dtype=np.int64)
                moved = np.concatenate([[0], np.cumsum(place[1:] != place[:-1])])
                end = first + starts + length - 1
                body = mix((sums[end] - sums[first]) * _step_powers(len(sums))[1][first] + starts.astype(np.uint64))
                yield pa.record_batch({
                    "key": keys[row[first]], "start": a + first - at[row[first]], "starts": starts.astype(np.int32),
                    "lead": lead[first].view(np.int64), "body": body.view(np.int64), "again": moved[first + starts - 1] > moved[first]})

    return run


def _cut_bundles(length: int) -> Callable:
    """The bytes of the bundles that are listed for each text."""
    def run(batches):
        for batch in batches:
            data, at = text_bytes(batch.column("text"))
            wanted = batch.column("wanted")
            row = np.repeat(np.arange(len(wanted)), np.diff(wanted.offsets.to_numpy()))
            own = pa.RecordBatch.from_struct_array(wanted.flatten())
            first = at[row] + own.column("start").to_numpy()
            last = first + own.column("starts").to_numpy() + length - 1
            text = pa.array([data[i:j].tobytes() for i, j in zip(first.tolist(), last.tolist())], pa.binary())
            yield pa.record_batch({"key": batch.column("key").take(pa.array(row)), "text": text} | {c: own.column(c) for c in ("start", "bucket", "single", "spread")})

    return run


def _compare_bucket(length: int, parts: int) -> Callable:
    """Spans of single bundles that other suffixes of the bucket repeat; the suffixes whose lead is spread, by parts of their hashes."""
    def run(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        key, start, single, spread = (table[c].to_numpy() for c in ("key", "start", "single", "spread"))
        texts = table["text"].to_pylist()
        n = np.array([len(t) - length + 1 for t in texts])
        suffix = np.empty(n.sum(), np.uint64)
        ends = np.cumsum(n)
        i = 0
        while i < len(texts):  # a few bundles at a time
            j = max(i + 1, int(np.searchsorted(ends, ends[i] + CHUNK // 4)))
            codes = _hashes(_sums(np.frombuffer(b"".join(texts[i:j]), np.uint8)), length)
            inside = np.arange(n[i:j].sum()) + np.repeat(np.arange(j - i) * (length - 1), n[i:j])
            suffix[ends[i] - n[i]:ends[j - 1]] = codes[inside]
            i = j
        order = np.argsort(suffix)
        same = suffix[order[1:]] == suffix[order[:-1]]
        repeated = np.zeros(len(suffix), bool)
        repeated[order[1:][same]] = repeated[order[:-1][same]] = True
        bundle = np.repeat(np.arange(len(n)), n)
        place = start[bundle] + np.arange(len(suffix)) - (ends - n)[bundle]

        found = repeated & single[bundle]
        new = found.copy()
        new[1:] &= ~found[:-1] | (bundle[1:] != bundle[:-1])
        first = np.flatnonzero(new)
        last = place[first] + np.add.reduceat(found, first, dtype=np.int64) + length - 1 if len(first) else first
        distinct = order[np.concatenate([[True], ~same])] if len(order) else order
        open_ones = distinct[spread[bundle[distinct]]]
        asks = single[bundle[open_ones]] & ~repeated[open_ones]
        codes = suffix[open_ones]
        cuts = np.searchsorted(codes, np.array([k * 2**64 // parts for k in range(parts)], np.uint64)).tolist() + [len(codes)]
        packed = [codes, np.where(asks, key[bundle[open_ones]], 0), np.where(asks, place[open_ones], -1)]
        rows = [[k, *(x[i:j].tobytes() for x in packed)] for k, (i, j) in enumerate(zip(cuts, cuts[1:])) if i < j]
        spans = pa.table({"key": key[bundle[first]], "start": place[first], "end": last})
        return pa.concat_tables([spans, pa.Table.from_pylist([dict(zip(_PACKED.names, r)) for r in rows], _PACKED)], promote_options="default")

    return run


_PACKED = pa.schema([("part", pa.int32()), ("codes", pa.binary()), ("keys", pa.binary()), ("starts", pa.binary())])


def _compare_across(length: int) -> Callable:
    """Spans of suffixes that a suffix of another bucket repeats."""
    def run(table: pa.Table) -> pa.Table:
        code, key, start = (np.frombuffer(b"".join(table[c].to_pylist()), kind) for c, kind in (("codes", "<u8"), ("keys", "<i8"), ("starts", "<i8")))
        order = np.argsort(code)
        same = code[order[1:]] == code[order[:-1]]
        repeated = np.zeros(len(code), bool)
        repeated[order[1:][same]] = repeated[order[:-1][same]] = True
        found = np.flatnonzero(repeated & (start >= 0))
        found = found[np.lexsort((start[found], key[found]))]
        key, start = key[found], start[found]
        new = np.ones(len(found), bool)
        new[1:] = (key[1:] != key[:-1]) | (start[1:] > start[:-1] + length)
        last = np.append(new[1:], True) if len(new) else new
        return pa.table({"key": key[new], "start": start[new], "end": start[last] + length})

    return run


def _repeated_spans(texts: DataFrame, length: int) -> DataFrame:
    """key, start and end of spans that hold repeated strings only; together they cover all of them."""
    bundles = stored(texts.mapInArrow(_find_bundles(length), _BUNDLES))
    bodies = bundles.groupBy("lead", "body").agg(
        F.count("*").alias("n"), F.min(F.struct("key", "start", "starts")).alias("at"), F.max("again").alias("again"))
    shared = bodies.groupBy("lead").agg(F.count("*").alias("kinds"), F.max("again").alias("again")).where("kinds > 1 OR again")
    left = bodies.join(shared.select("lead"), "lead").select("lead", "body", "at.*", (F.col("n") == 1).alias("single"))
    left = stored(left)
    buckets = max(1, left.count() // BUCKET_BUNDLES)
    dealt = stored(left.repartitionByRange(buckets, "lead", "body").withColumn("bucket", F.spark_partition_id()))
    # A lead in two buckets holds a boundary, so there are fewer of them than buckets.
    spread = dealt.groupBy("lead").agg(F.min("bucket").alias("a"), F.max("bucket").alias("b")).where("a < b")
    dealt = dealt.join(F.broadcast(spread.select("lead", F.lit(True).alias("is_spread"))), "lead", "left")
    wanted = dealt.groupBy("key").agg(F.collect_list(F.struct(
        "start", "starts", "bucket", "single", F.coalesce("is_spread", F.lit(False)).alias("spread"))).alias("wanted"))
    cut = texts.join(wanted, "key").mapInArrow(_cut_bundles(length), "key long, text binary, start long, bucket int, single boolean, spread boolean")
    hashes = dealt.where("is_spread").agg(F.sum("starts")).first()[0] or 0
    compared = stored(cut.groupBy("bucket").applyInArrow(
        _compare_bucket(length, 1 + hashes // PART_HASHES), "key long, start long, end long, part int, codes binary, keys binary, starts binary"))
    across = compared.where("part IS NOT NULL").groupBy("part").applyInArrow(_compare_across(length), "key long, start long, end long")
    entire = bundles.join(bodies.where("n > 1").select("lead", "body"), ["lead", "body"])
    spans = [
        entire.select("key", "start", (F.col("start") + F.col("starts") + length - 1).alias("end")),
        compared.where("part IS NULL").select("key", "start", "end"),
        across,
    ]
    return spans[0].unionByName(spans[1]).unionByName(spans[2])


def _remove(batches) -> Iterator[pa.RecordBatch]:
    """Joins the spans of each text and cuts them out."""
    for batch in batches:
        removed, kept = [], []
        for text, spans in zip(batch.column("text"), batch.column("spans")):
            data, runs = (text.as_py() or "").encode(), []
            for start, end in sorted((s["start"], s["end"]) for s in spans.as_py() or ()):
                if runs and start <= runs[-1]["end"]:
                    runs[-1]["end"] = max(end, runs[-1]["end"])
                else:
                    runs.append({"start": start, "end": end})
            edges = [0, *[x for r in runs for x in (r["start"], r["end"])], len(data)]
            kept.append(b"".join(data[i:j] for i, j in zip(edges[::2], edges[1::2])))
            removed.append(runs)
        yield pa.record_batch({
            "doc_id": batch.column("doc_id"), "n_bytes": batch.column("n_bytes"),
            "removed": pa.array(removed, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))), "kept": pa.array(kept, pa.binary())})


def remove_repeats(documents: DataFrame, length: int = LENGTH) -> DataFrame:
    """Documents without the bytes that a string of `length` bytes covers which also starts elsewhere.

    Returns doc_id, n_bytes, `removed` (the byte spans that went, end exclusive) and `kept`, the bytes that are left;
    a cut can fall inside a character. Every occurrence of a repeated string goes, the first one too. Strings are
    judged on the texts as they come in and never reach from one document into the next. A null text is empty; texts
    shorter than `length` stay whole. Rows may repeat, ids too. An empty table gives no rows. `length` is at least LEAD.
    """
    texts = documents.select("doc_id", F.xxhash64("doc_id", "text").alias("key"), "text")
    spans = _repeated_spans(texts.select("key", "text"), length)
    by_text = spans.groupBy("key").agg(F.collect_list(F.struct("start", "end")).alias("spans"))
    joined = texts.join(by_text, "key", "left").select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), "text", "spans")
    kind = documents.schema["doc_id"].dataType.simpleString()
    return joined.mapInArrow(_remove, f"doc_id {kind}, n_bytes long, removed array<struct<start:long,end:long>>, kept binary")
