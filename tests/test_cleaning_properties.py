"""Cleaning rules against a plain-Python evaluation on random trips."""

import datetime as dt
import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tripkit.operators import cleaning as C
from tripkit.schema import TRIP_SCHEMA

NAN = float("nan")
T0 = dt.datetime(2024, 5, 1, 12, 0, 0)

money = st.one_of(
    st.none(),
    st.just(NAN),
    st.sampled_from([-0.01, 0.0, 0.01, 3.0, 3.01, 49.99, 50.0, 99.99, 100.0, 399.99, 400.0, 499.99, 500.0]),
    st.floats(min_value=-50, max_value=600, allow_nan=False),
)
distance = st.one_of(
    st.none(),
    st.just(NAN),
    st.sampled_from([0.0, 0.62, 0.63, 119.99, 120.0]),
    st.floats(min_value=-5, max_value=200, allow_nan=False),
)
passengers = st.one_of(st.none(), st.integers(min_value=0, max_value=9))
zone = st.one_of(st.none(), st.integers(min_value=-1, max_value=265))
offset = st.one_of(st.none(), st.integers(min_value=-120, max_value=7200))

# Trips made up for the test: every field independently dirty.
trip = st.tuples(money, distance, passengers, zone, zone, offset, money, money, money, st.booleans())


def _ok(x):
    return x is not None and not (isinstance(x, float) and math.isnan(x))


def first_failure(fare, dist, pc, pu, do, off, tolls, tip, total, has_pickup):
    pickup = T0 if has_pickup else None
    dropoff = None if off is None else T0 + dt.timedelta(seconds=off)
    if not (pickup and dropoff and _ok(fare) and pu is not None and do is not None and _ok(dist) and pc is not None):
        return "required_columns"
    checks = [
        ("fare", 3 < fare < 400),
        ("distance", 0.62 < dist < 120),
        ("passengers", 0 < pc <= 4),
        ("chronology", dropoff > pickup),
        ("tolls", tolls is not None and 0 <= tolls < 100),
        ("tip", tip is not None and 0 <= tip < 50),
        ("total", total is not None and 0 < total < 500),
    ]
    for name, passed in checks:
        if not passed:
            return name
    return None


def _row(i, t):
    fare, dist, pc, pu, do, off, tolls, tip, total, has_pickup = t
    dropoff = None if off is None else T0 + dt.timedelta(seconds=off)
    return (
        i, 1, T0 if has_pickup else None, dropoff, pc, dist, 1, "N", pu, do, 1, fare,
        0.0, 0.5, tip, tolls, 1.0, total, 2.5, 0.0, "trips_2024-05.parquet",
    )


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(trip, min_size=1, max_size=200))
def test_rules_match_plain_python(spark, trips):
    df = spark.createDataFrame([_row(i, t) for i, t in enumerate(trips)], TRIP_SCHEMA)
    expected = {i: first_failure(*t) for i, t in enumerate(trips)}
    rejected = {r.trip_id: r.failed_rule for r in C.quarantine_rejected_trips(df).collect()}
    kept = {r.trip_id for r in C.clean_trips(df).collect()}
    assert kept == {i for i, f in expected.items() if f is None}
    assert rejected == {i: f for i, f in expected.items() if f is not None}
    funnel = [r.rows_left for r in C.cleaning_funnel(df).orderBy("step").collect()]
    assert funnel[0] == len(trips) and funnel[-1] == len(kept)
    drops = [a - b for a, b in zip(funnel, funnel[1:])]
    names = [r.name for r in C.DEFAULT_RULES]
    assert drops == [sum(1 for f in expected.values() if f == n) for n in names]
