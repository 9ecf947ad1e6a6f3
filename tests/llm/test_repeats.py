"""Removal of repeated passages against a plain search for every string. All texts are made up."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest

from ridelake.llm import repeats


def expected(texts, length):
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[i:i + length] for d in data for i in range(len(d) - length + 1))
    for d in data:
        gone = np.zeros(len(d), bool)
        for i in range(len(d) - length + 1):
            if seen[d[i:i + length]] > 1:
                gone[i:i + length] = True
        edge = np.diff(np.concatenate([[0], gone.astype(int), [0]]))
        yield len(d), list(zip(np.flatnonzero(edge == 1).tolist(), np.flatnonzero(edge == -1).tolist())), bytes(np.frombuffer(d, np.uint8)[~gone])


@pytest.mark.parametrize("length, chunk, bucket", [(60, 1 << 20, 20_000), (60, 700, 5), (33, 5000, 2), (400, 1 << 20, 3)])
def test_equals_plain_search(spark, monkeypatch, length, chunk, bucket):
    """Small chunks and buckets cut texts and spread common leads over many tasks."""
    monkeypatch.setattr(repeats, "CHUNK", chunk)
    monkeypatch.setattr(repeats, "BUCKET_BUNDLES", bucket)
    monkeypatch.setattr(repeats, "PART_HASHES", 50 * bucket)
    random = np.random.default_rng(length + chunk)
    made = lambda n: "".join(random.choice(list("abcdé \n"), n))
    common, licence = made(3 * length), made(length + 5)
    texts = [made(random.integers(0, 5 * length)) for _ in range(40)]
    texts += [made(random.integers(0, 90)) + common[random.integers(0, length):][:random.integers(0, 3 * length)] + made(40) for _ in range(30)]
    texts += [made(30) + licence + made(30) for _ in range(15)] + [texts[5]] * 3 + [texts[41][:100] + "x" + texts[41][101:]]
    texts += [None, "", "a" * (length + 30), "ab" * length, licence[:length], "é" * length, made(50) * 20]
    rows = [(i if i % 9 else None, t, "clash") for i, t in enumerate(texts)]
    found = repeats.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string, key string"), length).collect()
    wanted = [(i if i % 9 else None, *e) for i, e in enumerate(expected(texts, length))]
    order = lambda r: (r[0] is None, r[0] or 0, r[1:])
    got = [(r.doc_id, r.n_bytes, [tuple(s) for s in r.removed], bytes(r.kept)) for r in found]
    assert sorted(got, key=order) == sorted(wanted, key=order)


def test_empty_table_and_texts_that_are_too_short(spark):
    table = spark.createDataFrame([(1, "short"), (2, "short")], "doc_id long, text string")
    assert [(r.n_bytes, r.removed, bytes(r.kept)) for r in repeats.remove_repeats(table).collect()] == [(5, [], b"short")] * 2
    assert repeats.remove_repeats(table.limit(0)).collect() == []
