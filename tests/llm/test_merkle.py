"""The dataset manifest against a plain recursive version. All rows are made up."""

from __future__ import annotations

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from ridelake.llm import merkle


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def tree(nodes):
    """The root, and for each node the siblings to its left and right on every level."""
    paths, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for i, k in enumerate(at):
            run = nodes[k // 3 * 3:k // 3 * 3 + 3]
            paths[i].append(("".join(run[:k % 3]), "".join(run[k % 3 + 1:])))
        nodes = [digest(*nodes[k:k + 3]) for k in range(0, len(nodes), 3)]
        at = [k // 3 for k in at]
    return nodes[0], paths


def expected(rows):
    sources = sorted({s for _, s, _ in rows}, key=lambda s: (s is not None, (s or "").encode()))
    trees = {}
    for source in sources:
        own = sorted((d is not None, d or 0, leaf) for d, s, leaf in rows if s == source)
        trees[source] = own, *tree([leaf for _, _, leaf in own])
    root, above = tree([trees[s][1] for s in sources])
    return sorted((d if known else None, leaf, subroot, root, path + above[i]) for i, s in enumerate(sources)
                  for own, subroot, paths in [trees[s]] for (known, d, leaf), path in zip(own, paths)), root


@pytest.mark.parametrize("levels", [1, 2, 7])
def test_equals_plain_trees(spark, monkeypatch, levels):
    """Small blocks make the trees of a few hundred rows climb through several tables."""
    monkeypatch.setattr(merkle, "LEVELS", levels)
    monkeypatch.setattr(merkle, "BLOCK", 3**levels)
    sizes = {"big": 230, None: 7, "": 1, "é": 3, "z": 4, "Z": 28}
    rows = [(i * 7 % 1000 if i % 50 else i, s, digest(str(i), str(s))) for s, n in sizes.items() for i in range(n)]
    rows += [(5, "z", digest("again")), (5, "z", digest("again"))]
    found = merkle.with_proofs(spark.createDataFrame(rows, "doc_id long, source string, leaf string"))
    found = found.withColumns({"folded": merkle.fold(F.col("leaf"), F.col("path")), "proof": merkle.path_digest(F.col("path"))}).collect()
    wanted, root = expected(rows)
    assert sorted((r.doc_id, r.leaf, r.subroot, r.root, [tuple(s) for s in r.path]) for r in found) == wanted
    assert all(r.folded == root and r.proof == digest(*[x for s in r.path for x in s]) for r in found)


def test_row_digest_tells_nulls_and_borders_apart(spark):
    rows = [(1, "ab", "c"), (2, "a", "bc"), (3, None, "c"), (4, "-", "c"), (5, "é", None), (6, "", "")]
    found = spark.createDataFrame(rows, "doc_id long, a string, b string").select("*", merkle.row_digest("a", "b").alias("d")).collect()
    written = lambda v: "-" if v is None else f"{len(v.encode())}:{v}"
    assert [r.d for r in found] == [digest(written(a), written(b)) for _, a, b in rows]
    assert len({r.d for r in found}) == len(rows)


def test_one_row_and_none(spark):
    one = spark.createDataFrame([(None, None, "ab")], "doc_id long, source string, leaf string")
    assert merkle.with_proofs(one).collect()[0].asDict() == {"doc_id": None, "leaf": "ab", "subroot": "ab", "root": "ab", "path": []}
    assert merkle.with_proofs(one.limit(0)).collect() == []
