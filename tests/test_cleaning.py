import datetime as dt

import pytest

from tests.duckdb_check import assert_same, run_sql
from tripkit.operators import cleaning as C
from tripkit.plans import cleaning
from tripkit.schema import TRIP_SCHEMA

CASES = [
    (cleaning.cleaning_funnel, cleaning.CLEANING_FUNNEL_SQL, ["step"]),
    (cleaning.cleaning_funnel_by_file, cleaning.CLEANING_FUNNEL_BY_FILE_SQL, ["source_file", "step"]),
    (cleaning.quarantine_rejected_trips, cleaning.QUARANTINE_REJECTED_TRIPS_SQL, ["trip_id"]),
    (cleaning.clean_trip_records, cleaning.CLEAN_TRIPS_SQL, ["trip_id"]),
]


@pytest.mark.parametrize("fn,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_cleaning_queries_match_sql(spark, request, which, fn, sql, key):
    data_dir = request.getfixturevalue(which)
    assert_same(fn(spark, data_dir), run_sql(data_dir, sql), key=key)


def _base(**change):
    """One valid trip: Wednesday 2024-01-03 10:00 to 10:15, 3 miles, fare 15.

    The trip is made up for the test; each case changes one field.
    """
    row = {
        "trip_id": 1,
        "VendorID": 2,
        "tpep_pickup_datetime": dt.datetime(2024, 1, 3, 10, 0, 0),
        "tpep_dropoff_datetime": dt.datetime(2024, 1, 3, 10, 15, 0),
        "passenger_count": 1,
        "trip_distance": 3.0,
        "RatecodeID": 1,
        "store_and_fwd_flag": "N",
        "PULocationID": 10,
        "DOLocationID": 20,
        "payment_type": 1,
        "fare_amount": 15.0,
        "extra": 0.0,
        "mta_tax": 0.5,
        "tip_amount": 3.0,
        "tolls_amount": 0.0,
        "improvement_surcharge": 1.0,
        "total_amount": 19.5,
        "congestion_surcharge": 0.0,
        "Airport_fee": 0.0,
        "source_file": "trips_2024-01.parquet",
    }
    row.update(change)
    return tuple(row[f] for f in TRIP_SCHEMA.fieldNames())


NAN = float("nan")
PICK = dt.datetime(2024, 1, 3, 10, 0, 0)
BOUNDARY = [
    # (field, value, kept)
    ("fare_amount", 3.01, True), ("fare_amount", 399.99, True), ("fare_amount", 3.0, False),
    ("fare_amount", 400.0, False), ("fare_amount", None, False), ("fare_amount", NAN, False),
    ("trip_distance", 0.63, True), ("trip_distance", 119.99, True), ("trip_distance", 0.62, False),
    ("trip_distance", 120.0, False), ("trip_distance", None, False), ("trip_distance", NAN, False),
    ("passenger_count", 1, True), ("passenger_count", 4, True), ("passenger_count", 0, False),
    ("passenger_count", 5, False), ("passenger_count", None, False),
    ("tpep_dropoff_datetime", PICK + dt.timedelta(seconds=1), True),
    ("tpep_dropoff_datetime", PICK, False), ("tpep_dropoff_datetime", PICK - dt.timedelta(seconds=1), False),
    ("tpep_dropoff_datetime", None, False),
    ("tolls_amount", 0.0, True), ("tolls_amount", 99.99, True), ("tolls_amount", -0.01, False),
    ("tolls_amount", 100.0, False), ("tolls_amount", None, False), ("tolls_amount", NAN, False),
    ("tip_amount", 0.0, True), ("tip_amount", 49.99, True), ("tip_amount", -0.01, False),
    ("tip_amount", 50.0, False), ("tip_amount", None, False),
    ("total_amount", 0.01, True), ("total_amount", 499.99, True), ("total_amount", 0.0, False),
    ("total_amount", 500.0, False), ("total_amount", None, False),
    ("PULocationID", 0, True), ("PULocationID", None, False), ("Airport_fee", None, True),
]


def test_boundaries(spark):
    rows = [_base(trip_id=i, **{f: v}) for i, (f, v, _) in enumerate(BOUNDARY)]
    df = spark.createDataFrame(rows, TRIP_SCHEMA)
    kept = {r.trip_id for r in C.clean_trips(df).collect()}
    expected = {i for i, (_, _, k) in enumerate(BOUNDARY) if k}
    assert kept == expected
    rejected = {r.trip_id: r.failed_rule for r in C.quarantine_rejected_trips(df).collect()}
    assert set(rejected) == set(range(len(BOUNDARY))) - expected
    assert rejected[BOUNDARY.index(("fare_amount", None, False))] == "required_columns"
    assert rejected[BOUNDARY.index(("tolls_amount", None, False))] == "tolls"


def test_cleaning_is_idempotent_and_funnel_ends_at_clean_count(spark, odd_dir):
    from tripkit.plans.tables import raw_trips

    raw = raw_trips(spark, odd_dir)
    once = C.clean_trips(raw)
    assert once.exceptAll(C.clean_trips(once)).count() == 0
    funnel = [r.rows_left for r in C.cleaning_funnel(raw).orderBy("step").collect()]
    assert funnel == sorted(funnel, reverse=True)
    assert funnel[-1] == once.count() and funnel[0] == raw.count()


def test_cleaning_job_observes_funnel_while_writing(spark, sf_small):
    from tripkit import workspace
    from tripkit.sources.trips import table_path

    run = cleaning.run_trip_cleaning(
        spark, [table_path(sf_small, "trip_records")], workspace.run_dir(spark, "test_clean")
    )
    expected = [tuple(r) for r in run_sql(sf_small, cleaning.CLEANING_FUNNEL_SQL).rows]
    assert [tuple(r) for r in run.funnel(spark).orderBy("step").collect()] == expected
    assert run.clean(spark).count() == expected[-1][2]
    assert run.quarantine(spark).count() + expected[-1][2] == expected[0][2]
