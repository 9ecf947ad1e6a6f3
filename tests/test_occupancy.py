"""Trips and cars at the same time, against counting every moment. All trips are made up."""

from __future__ import annotations

from collections import Counter, defaultdict
from datetime import datetime, timedelta

import numpy as np
import pytest

from ridelake.operators import cleaning, occupancy
from ridelake.sources.schemas import RAW_TRIP_SCHEMA
from tests.test_plans import plan

SCHEMA = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in RAW_TRIP_SCHEMA) + ", dropoff_datetime timestamp_ntz"
START = datetime(2024, 2, 27)


@pytest.fixture(scope="module")
def trips():
    """Short and long trips on a grid of minutes, so that many events meet; some end at midnight or last for days."""
    random = np.random.default_rng(11)
    rows = []
    for _ in range(500):
        pickup = START + timedelta(minutes=int(random.integers(0, 4 * 1440)) // 5 * 5)
        length = int(random.choice([5, 15, 60, 600, 3000], p=[0.4, 0.3, 0.2, 0.08, 0.02]))
        code = str(random.choice(["HV0003", "HV0005", "hv0003"], p=[0.7, 0.2, 0.1]))
        rows.append((code, pickup, int(random.integers(1, 4)), int(random.integers(1, 4)), 1.0, 9.0, None, "N", 2024, 2, pickup + timedelta(minutes=length)))
    day = START + timedelta(days=9)
    rows.append(("HV0005", day, 7, 7, 1.0, 9.0, None, "N", 2024, 3, day + timedelta(days=3)))  # days without any event
    rows.append(("HV0005", day + timedelta(days=5), 7, 8, 1.0, 9.0, None, "N", 2024, 3, day + timedelta(days=6)))
    return rows


def odd(rows):
    """Repeated trips, and rows that don't count."""
    first = rows[0]
    change = lambda **to: tuple(to.get(n, v) for n, v in zip(RAW_TRIP_SCHEMA.fieldNames() + ["dropoff_datetime"], first))
    return [first, change(tips=float("nan")), change(dropoff_datetime=None), change(dropoff_datetime=first[1]), change(trip_miles=0.0),
            change(dropoff_datetime=START), change(DOLocationID=None), change(base_passenger_fare=float("nan"))]


def distinct(rows):
    return sorted({r[:6] + r[7:] for r in rows}, key=str)  # tips are missing everywhere


def test_trips_in_progress_equals_counting_every_moment(spark, trips):
    found = occupancy.trips_in_progress(spark.createDataFrame(trips + odd(trips), SCHEMA)).collect()
    names = {"HV0003": "Uber", "HV0005": "Lyft"}
    level = defaultdict(Counter)
    for r in distinct(trips):
        at = r[1]
        while at < r[-1]:
            level[names.get(r[0], "Other"), at.date()][at] += 1
            at += timedelta(minutes=5)
    wanted = {k: (max(c.values()), min(t for t, n in c.items() if n == max(c.values()))) for k, c in level.items()}
    assert {(r.platform, r.day): (r.peak_trips, r.peak_at) for r in found} == wanted
    assert len(found) == len(wanted)


def test_cars_needed_equals_playing_each_day(spark, trips):
    found = occupancy.cars_needed_by_zone(spark.createDataFrame(trips + odd(trips), SCHEMA)).collect()
    events = defaultdict(list)
    for r in distinct(trips):
        events[r[2], r[1].date()].append((r[1], 1))
        events[r[3], r[-1].date()].append((r[-1], 0))
    wanted = {}
    for key, own in events.items():
        standing = least = 0
        for _, pickup in sorted(own):  # cars that arrive come before pickups of the same moment
            standing += -1 if pickup else 1
            least = min(least, standing)
        wanted[key] = (sum(p for _, p in own), sum(1 - p for _, p in own), -least)
    assert {(r.LocationID, r.day): (r.pickups, r.dropoffs, r.cars_needed) for r in found} == wanted
    assert all(max(0, r.pickups - r.dropoffs) <= r.cars_needed <= r.pickups for r in found)


def test_no_trips(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert occupancy.trips_in_progress(empty).collect() == occupancy.cars_needed_by_zone(empty).collect() == []


def test_larger_tables_are_swept_in_more_tasks(spark, trips, monkeypatch):
    monkeypatch.setattr(cleaning, "TASK_TRIPS", 10)
    text = plan(occupancy.trips_in_progress(spark.createDataFrame(trips[:500], SCHEMA)))
    assert ", 50), REPARTITION_BY_NUM" in text and ", 100), REPARTITION_BY_NUM" in text
