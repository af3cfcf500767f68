import math

import pytest

from tests.duckdb_check import assert_same, run_sql
from tripkit.plans import predictions, resubmissions

CASES = [
    (predictions.align_predictions, predictions.ALIGN_PREDICTIONS_SQL, ["trip_id"]),
    (predictions.blend_predictions, predictions.BLEND_PREDICTIONS_SQL, ["trip_id"]),
    (predictions.regression_metrics, predictions.REGRESSION_METRICS_SQL, None),
    (predictions.compare_models, predictions.COMPARE_MODELS_SQL, ["model"]),
    (resubmissions.apply_trip_resubmissions, resubmissions.APPLY_TRIP_RESUBMISSIONS_SQL, ["trip_id"]),
]


@pytest.mark.parametrize("fn,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_prediction_queries_match_sql(spark, request, which, fn, sql, key):
    data_dir = request.getfixturevalue(which)
    assert_same(fn(spark, data_dir), run_sql(data_dir, sql), key=key, rel=1e-8)


def test_resubmissions_latest_wins_and_idempotent(spark):
    from tripkit.operators.resubmissions import apply_resubmissions
    from tripkit.schema import RESUBMISSION_SCHEMA, TRIP_SCHEMA

    def trip(i, fare, src="trips_2024-01.parquet"):
        return (i, 1, None, None, 1, 2.0, 1, "N", 10, 20, 1, fare, 0.0, 0.5, 1.0, 0.0, 1.0, fare + 2.5, 2.5, 0.0, src)

    trips = spark.createDataFrame([trip(1, 10.0), trip(2, 11.0), trip(3, 12.0)], TRIP_SCHEMA)

    def msg(i, t, kind, fare):
        base = trip(i, fare)
        return (i, t, kind, *base[1:-1], "made-up operator note")

    import datetime as dt

    t0 = dt.datetime(2025, 1, 2)
    t1 = dt.datetime(2025, 1, 3)
    msgs = spark.createDataFrame(
        [
            msg(1, t1, "correction", 50.0),
            msg(1, t0, "void", 0.0),  # older, arrives later: ignored
            msg(2, t0, "void", 0.0),
            msg(2, t0, "void", 0.0),  # exact repeat
            msg(4, t0, "correction", 30.0),  # never delivered: added
            msg(3, t1, "other", 99.0),  # unknown kind: ignored
        ],
        RESUBMISSION_SCHEMA,
    )
    out = {r.trip_id: r for r in apply_resubmissions(trips, msgs).collect()}
    assert set(out) == {1, 3, 4}
    assert out[1].fare_amount == 50.0 and out[1].source_file == "trips_2024-01.parquet"
    assert out[3].fare_amount == 12.0
    assert out[4].fare_amount == 30.0 and out[4].source_file is None
    again = apply_resubmissions(apply_resubmissions(trips, msgs), msgs)
    assert sorted(again.collect()) == sorted(apply_resubmissions(trips, msgs).collect())


@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_merge_agrees_with_sql(spark, request, which):
    from tripkit.operators.cleaning import clean_trips
    from tripkit.operators.resubmissions import apply_resubmissions
    from tripkit.plans.tables import raw_trips
    from tripkit.plans.tables import resubmissions as messages

    data_dir = request.getfixturevalue(which)
    merged = clean_trips(apply_resubmissions(raw_trips(spark, data_dir), messages(spark, data_dir)))
    assert_same(merged, run_sql(data_dir, resubmissions.APPLY_TRIP_RESUBMISSIONS_SQL), key=["trip_id"])
