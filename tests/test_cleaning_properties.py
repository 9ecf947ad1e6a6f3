"""Cleaning against a brute-force Python version of the rules, on generated trip tables."""

from __future__ import annotations

import math
from collections import Counter
from datetime import datetime, timedelta

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from ridelake.operators.cleaning import clean_trips
from ridelake.sources.readers import load_zones
from tests.conftest import trips_frame

NAN = float("nan")
BASE = datetime(2024, 1, 1)

# Small value domains, so generated tables hold many repeats; NaN and NULL appear on purpose.
amount = st.sampled_from([None, NAN, -1.0, 0.0, -0.0, 0.5, 2.0, 12.25])
row = st.tuples(
    st.sampled_from(["HV0003", "HV0005", "hv0003", " HV0005", "HV0004", None]),
    st.sampled_from([None, BASE, BASE + timedelta(hours=13, minutes=5), BASE - timedelta(minutes=30)]),
    st.sampled_from([None, 1, 2, 99]),
    st.sampled_from([None, 1, 2]),
    amount, amount, amount,
    st.sampled_from(["Y", "N", "y", None]),
    st.just(2024), st.sampled_from([1, 2]),
)


def brute_force(rows):
    zones = {1: ("Queens", "Airport"), 2: ("Manhattan", "Midtown")}
    kept = set()
    for lic, ts, pu, do, miles, fare, tips, flag, y, m in rows:
        if ts is None or pu is None or do is None:
            continue
        if fare is None or math.isnan(fare) or not fare > 0 or miles is None or math.isnan(miles) or not miles > 0:
            continue
        tips = None if tips is not None and math.isnan(tips) else (tips + 0.0 if tips is not None else None)
        kept.add((lic, ts, pu, do, miles, fare, tips, flag, y, m))
    out = Counter()
    for lic, ts, pu, do, miles, fare, tips, flag, y, m in kept:
        platform = {"HV0003": "Uber", "HV0005": "Lyft"}.get(lic, "Other")
        borough, zone = zones.get(pu, (None, None))
        out[(lic, ts, pu, do, miles, fare, tips, flag, y, m, platform, ts.hour, ts.weekday(),
             fare + (tips or 0.0), zone, borough)] += 1
    return out


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(row, min_size=0, max_size=40))
def test_cleaning_matches_brute_force(spark, rows):
    zones = load_zones(spark, spark.createDataFrame([(1, "Queens", "Airport"), (2, "Manhattan", "Midtown")],
                                                    "LocationID BIGINT, Borough STRING, Zone STRING"))
    got = Counter(tuple(r) for r in clean_trips(trips_frame(spark, rows), zones).collect())
    assert got == brute_force(rows)
