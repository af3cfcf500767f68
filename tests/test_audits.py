"""Audits of the trip table against SQL, and at their bounds."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.duckdb_check import assert_same, run_sql
from tripkit.operators import audits as A
from tripkit.plans import audits
from tripkit.plans.tables import valid_trip_table

CASES = [
    (audits.duplicate_trip_groups, audits.DUPLICATE_TRIP_GROUPS_SQL, ["first_trip_id"]),
    (audits.implausible_speed_trips, audits.IMPLAUSIBLE_SPEED_TRIPS_SQL, ["trip_id"]),
    (audits.tip_generosity_by_time, audits.TIP_GENEROSITY_BY_TIME_SQL, ["day_of_week", "hour"]),
    (audits.zone_taxi_balance, audits.ZONE_TAXI_BALANCE_SQL, ["LocationID", "hour"]),
    (audits.unusual_demand_days, audits.UNUSUAL_DEMAND_DAYS_SQL, ["trip_date"]),
    (audits.feature_drift_by_file, audits.FEATURE_DRIFT_BY_FILE_SQL, ["source_file", "column_name"]),
]


@pytest.mark.parametrize("which", ["sf_mid", "odd_dir"])
@pytest.mark.parametrize(("job", "sql", "key"), CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, request, which, job, sql, key):
    data_dir = request.getfixturevalue(which)
    assert_same(job(spark, data_dir), run_sql(data_dir, sql), key=key)


def test_speed_bounds(spark):
    start = dt.datetime(2024, 3, 10, 2, 30)
    trips = [(1, 10.0, 360), (2, 8.0, 360), (3, 0.7, 3000), (4, 0.7, 0), (5, 1.0, 3600), (6, 5.0, 172800)]
    rows = [(i, miles, start, start + dt.timedelta(seconds=s)) for i, miles, s in trips]
    schema = (
        "trip_id long, trip_distance double, tpep_pickup_datetime timestamp_ntz, "
        "tpep_dropoff_datetime timestamp_ntz"
    )
    found = A.implausible_speed_trips(spark.createDataFrame(rows, schema)).collect()
    assert {r.trip_id: r.reason for r in found} == {1: "too_fast", 3: "too_slow", 4: "too_fast", 6: "too_slow"}


@pytest.mark.parametrize("which", ["sf_small", "sf_mid"])
def test_demand_forecast_beats_zone_means(spark, request, which):
    data_dir = request.getfixturevalue(which)
    rows = audits.forecast_zone_demand(spark, data_dir).toPandas()
    assert not rows.duplicated(["PULocationID", "window_start"]).any()
    assert (rows.groupby("PULocationID").size() == 744).all() and (rows.predicted_count >= 0).all()
    pickup = F.col("tpep_pickup_datetime")
    training = valid_trip_table(spark, data_dir).filter((pickup >= "2024-01-01") & (pickup < "2024-12-01"))
    means = {r.PULocationID: r["count"] / 8040 for r in training.groupBy("PULocationID").count().collect()}
    assert set(means) == set(rows.PULocationID)
    error = ((rows.predicted_count - rows.actual_count) ** 2).mean() ** 0.5
    plain = ((rows.PULocationID.map(means) - rows.actual_count) ** 2).mean() ** 0.5
    assert error < plain * (1.01 if rows.actual_count.sum() < 1000 else 1), (error, plain)


def test_demand_forecast_learns_from_training_trips_only(spark):
    """Two made-up zones: one picks up at 8 every day, the other only in the test days."""
    start = dt.datetime(2024, 1, 1)
    rows = [(1, start + dt.timedelta(days=d, hours=8, minutes=30)) for d in range(30)]
    rows += [(2, dt.datetime(2024, 1, 30, 5)), (1, dt.datetime(2024, 1, 31))]
    trips = spark.createDataFrame(rows, "PULocationID int, tpep_pickup_datetime timestamp_ntz")
    found = A.forecast_zone_demand(trips, "2024-01-01", "2024-01-29", "2024-01-31").collect()
    assert {r.PULocationID for r in found} == {1} and len(found) == 48
    assert sum(r.actual_count for r in found) == 2
    assert max(found, key=lambda r: r.predicted_count).window_start.hour == 8


def test_drift_by_hand(spark):
    nan = float("nan")
    rows = [("a", 2.0, 0.0), ("a", 3.0, None), ("b", 1.0, -0.0), ("b", 2.0, nan), ("c", 9.0, None)]
    trips = spark.createDataFrame(rows, "source_file string, fare double, tolls double")
    found = {(r[0], r[1]): tuple(r[2:]) for r in A.feature_drift_by_file(trips, ("fare", "tolls")).collect()}
    assert found == {
        ("b", "fare"): (2, 2, 0.5), ("b", "tolls"): (1, 1, 0.0), ("c", "fare"): (1, 4, 1.0), ("c", "tolls"): (0, 2, None),
    }
    assert A.feature_drift_by_file(trips.limit(0), ("fare",)).count() == 0
