"""PageRank against a brute-force solution, models by held-out accuracy, exact medians."""

from __future__ import annotations

import statistics
from collections import defaultdict

import numpy as np
import pytest

from ridelake.operators import network
from ridelake.operators.cleaning import clean_trips
from ridelake.sources.readers import load_zones, scan_trips, table_path
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def trips(spark):
    d = data_dir("sf0.01")
    return clean_trips(scan_trips(spark, table_path(d, "trip_records")),
                       load_zones(spark, table_path(d, "zone_lookup"))).cache()


def brute_force_pagerank(edges, damping=0.85):
    nodes = sorted({u for u, _ in edges} | {v for _, v in edges})
    index = {n: i for i, n in enumerate(nodes)}
    n = len(nodes)
    w = np.zeros((n, n))
    for (u, v), c in edges.items():
        w[index[u], index[v]] += c
    out = w.sum(axis=1)
    m = np.where(out[:, None] > 0, w / np.where(out[:, None] > 0, out[:, None], 1), 1.0 / n)
    a = np.eye(n) - damping * m.T
    r = np.linalg.solve(a, np.full(n, (1 - damping) / n))
    return {node: r[index[node]] for node in nodes}


def test_pagerank_small_graph_with_sink_and_self_loop(spark):
    # A made-up trip graph: 4 -> 4 is a self-loop and id 5 is only ever a drop-off.
    pairs = [(1, 2)] * 3 + [(2, 1), (2, 3), (3, 1), (4, 4), (4, 5), (1, 5)]
    df = spark.createDataFrame(pairs, "PULocationID BIGINT, DOLocationID BIGINT")
    got = {r.LocationID: r.pagerank for r in network.zone_pagerank(df).collect()}
    edges = defaultdict(int)
    for p in pairs:
        edges[p] += 1
    want = brute_force_pagerank(edges)
    assert set(got) == set(want)
    assert abs(sum(got.values()) - 1.0) < 1e-9
    for k in want:
        assert abs(got[k] - want[k]) < 1e-8


def test_pagerank_real_trips_matches_brute_force(trips):
    got = {r.LocationID: r.pagerank for r in network.zone_pagerank(trips).collect()}
    edges = {(r.PULocationID, r.DOLocationID): r["count"]
             for r in trips.groupBy("PULocationID", "DOLocationID").count().collect()}
    want = brute_force_pagerank(edges)
    assert max(abs(got[k] - want[k]) for k in want) < 1e-8
