"""Waits and shareable rides, against looking at every trip. All trips are made up."""

from __future__ import annotations

from collections import defaultdict
from datetime import datetime, timedelta
from itertools import combinations

import numpy as np

from ridelake.operators import cleaning, riders
from ridelake.sources.schemas import RAW_TRIP_SCHEMA
from tests.test_plans import plan

SCHEMA = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in RAW_TRIP_SCHEMA) + ", request_datetime timestamp_ntz"
START = datetime(2024, 2, 28, 22)


def most_pairs(times):
    """The largest number of disjoint pairs at most five minutes apart, by trying all."""
    pairs = [(a, b) for a, b in combinations(range(len(times)), 2) if abs(times[a] - times[b]) <= timedelta(minutes=5)]

    def best(left, used):
        return max([1 + best(left[i + 1 :], used | {*p}) for i, p in enumerate(left) if not used & {*p}], default=0)

    return best(pairs, frozenset())


def test_shareable_rides_equal_trying_all_pairs(spark):
    random = np.random.default_rng(5)
    rows = [(str(random.choice(["Uber", "Lyft"])), int(random.integers(1, 5)), int(random.integers(1, 4)),
             START + timedelta(seconds=int(random.integers(0, 600)) * 30)) for _ in range(150)]
    rows += [("Other", 9, 9, START), ("Other", 9, 9, START + timedelta(minutes=5)), ("Other", 9, 9, START + timedelta(minutes=10, microseconds=1)), ("Other", 8, 9, START)]
    found = riders.shareable_rides(spark.createDataFrame(rows, "platform string, PULocationID long, DOLocationID long, pickup_datetime timestamp_ntz"))
    routes = defaultdict(list)
    for platform, pickup, dropoff, at in rows:
        routes[platform, pickup, dropoff].append(at)
    wanted = defaultdict(lambda: np.zeros(3, int))
    for (platform, pickup, _), times in routes.items():
        near = sum(any(i != j and abs(a - b) <= timedelta(minutes=5) for j, b in enumerate(times)) for i, a in enumerate(times))
        wanted[platform, pickup] += len(times), near, most_pairs(times)
    assert {(r.platform, r.PULocationID): (r.trips, r.shareable, r.cars_saved) for r in found.collect()} == {k: tuple(v) for k, v in wanted.items()}
    assert tuple(wanted["Other", 9]) == (3, 2, 1) and tuple(wanted["Other", 8]) == (1, 0, 0)


def test_waits_are_exact_and_occur(spark):
    trip = lambda n, wait, zone=1, fare=9.0: ("HV0003", START + timedelta(seconds=n), zone, 2, 1.0, fare, None, "N", 2024, 2,
                                              None if wait is None else START + timedelta(seconds=n - wait))
    waits = [0.25, 0.5, 0.75, 1.5, 60, 60, 60, 61.125, 3600, 90000]
    rows = [trip(i, w) for i, w in enumerate(waits)]
    rows += [trip(4, 70), trip(20, None), trip(21, -1), trip(22, 5, fare=0.0)]  # a repeated trip, and some that don't count
    rows += [trip(1, 7, zone=3), trip(1, 8, zone=4), trip(2, 9, zone=404)]  # one name for two ids, and an unknown id
    zones = spark.createDataFrame([(1, "Q", "North"), (3, "Q", "South"), (4, "B", "South")], "LocationID long, Borough string, Zone string")
    found = riders.rider_wait_times(spark.createDataFrame(rows, SCHEMA), zones).collect()
    assert {r.pickup_zone: tuple(r[1:]) for r in found} == {None: (22, 1, 9.0, 9.0), "North": (22, 10, 60.0, 3600.0), "South": (22, 2, 7.0, 8.0)}


def test_no_trips(spark):
    zones = spark.createDataFrame([], "LocationID long, Borough string, Zone string")
    assert riders.rider_wait_times(spark.createDataFrame([], SCHEMA), zones).collect() == []


def test_larger_tables_are_chained_in_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(cleaning, "TASK_TRIPS", 10)
    trips = spark.range(500).selectExpr("'Uber' AS platform", "id % 7 AS PULocationID", "id % 5 AS DOLocationID",
                                        "timestamp_ntz'2024-01-01' + make_dt_interval(0, 0, id) AS pickup_datetime")
    text = plan(riders.shareable_rides(trips))
    assert text.count(", 50), REPARTITION_BY_NUM") == 2  # trips of an hour, then chains of a route
