"""Time lines of zones and versions of trips, against SQL and by hand."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.duckdb_check import assert_same, run_sql
from tripkit.operators import resubmissions as R
from tripkit.operators import timelines as T
from tripkit.plans import resubmissions, timelines
from tripkit.plans.tables import raw_trips
from tripkit.plans.tables import resubmissions as message_table
from tripkit.schema import TRIP_COLUMNS

CASES = [
    (timelines.next_pickup_wait, timelines.NEXT_PICKUP_WAIT_SQL, ["trip_id"]),
    (timelines.trips_under_way, timelines.TRIPS_UNDER_WAY_SQL, ["PULocationID", "trip_date"]),
    (timelines.demand_bursts, timelines.DEMAND_BURSTS_SQL, ["PULocationID", "first_pickup"]),
    (timelines.revenue_cube, timelines.REVENUE_CUBE_SQL, ["pickup_month", "VendorID", "payment_type"]),
    (resubmissions.trips_as_known_on, resubmissions.TRIPS_AS_KNOWN_ON_SQL, ["trip_id"]),
]


@pytest.mark.parametrize("which", ["sf_mid", "odd_dir"])
@pytest.mark.parametrize(("job", "sql", "key"), CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, request, which, job, sql, key):
    data_dir = request.getfixturevalue(which)
    assert_same(job(spark, data_dir), run_sql(data_dir, sql), key=key)


@pytest.fixture
def trips(spark):
    def at(text: str) -> dt.datetime:
        return dt.datetime.fromisoformat(f"2024-05-{text}")

    rows = [
        (1, 7, 8, at("01 08:00"), at("01 08:30")), (2, 7, 8, at("01 08:05"), at("01 08:40")),
        (3, 7, 7, at("01 08:30"), at("01 09:00")), (4, 7, 264, at("01 23:58"), at("03 00:00")),
        (5, 7, 7, at("02 00:03"), at("02 00:10")), (6, 8, 9, at("04 08:00"), at("04 08:01")),
    ]
    schema = (
        "trip_id long, PULocationID int, DOLocationID int, "
        "tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz"
    )
    return spark.createDataFrame(rows, schema)


def test_waits_reach_over_days(trips):
    waits = {r.trip_id: r.wait_minutes for r in T.next_pickup_wait(trips).collect()}
    assert waits == {1: 3 * 1440 - 30, 2: 3 * 1440 - 40, 3: 898, 5: None, 6: None}


def test_trips_past_midnight(trips):
    peaks = {(r.PULocationID, r.trip_date.day): (r.peak_trips, r.peak_start.strftime("%H:%M")) for r in T.trips_under_way(trips).collect()}
    assert peaks == {(7, 1): (2, "08:05"), (7, 2): (2, "00:03"), (8, 4): (1, "08:00")}


def test_bursts_run_past_midnight(trips):
    bursts = sorted((r.first_pickup.strftime("%d %H:%M"), r.trip_count) for r in T.demand_bursts(trips).collect())
    assert bursts == [("01 08:00", 2), ("01 08:30", 1), ("01 23:58", 2), ("04 08:00", 1)]


def test_history_answers_any_day(spark, sf_small):
    raw, messages = raw_trips(spark, sf_small), message_table(spark, sf_small)
    history = R.trip_history(raw, messages).cache()
    first = R.known_on(history, "2024-12-31").select(TRIP_COLUMNS)
    assert first.exceptAll(raw).count() == 0 and first.count() == raw.count()
    last = messages.agg(F.max(F.to_date("received_at"))).first()[0]
    now, applied = R.known_on(history, str(last)), R.apply_resubmissions(raw, messages)
    assert now.where("known_until IS NOT NULL").count() == 0
    assert now.select(TRIP_COLUMNS).exceptAll(applied).count() == 0 and now.count() == applied.count()
