import math

import pytest
from tests.duckdb_check import assert_same, run_sql
from tripkit.plans import features
from tripkit.plans.cleaning import CLEAN_TRIPS_SQL

CASES = [
    (features.trip_calendar_features, features.TRIP_CALENDAR_FEATURES_SQL),
    (features.trip_category_features, features.TRIP_CATEGORY_FEATURES_SQL),
    (features.trip_ratio_features, features.TRIP_RATIO_FEATURES_SQL),
    (features.trip_transformed_features, features.TRIP_TRANSFORMED_FEATURES_SQL),
    (features.preview_trips, features.PREVIEW_TRIPS_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_feature_queries_match_sql(spark, request, which, fn, sql):
    data_dir = request.getfixturevalue(which)
    assert_same(fn(spark, data_dir), run_sql(data_dir, sql), key=["trip_id"], rel=1e-9)


def test_sample_is_repeatable_and_sized(spark, odd_dir):
    a = features.sample_trips(spark, odd_dir)
    n = run_sql(odd_dir, f"SELECT count(*) FROM ({CLEAN_TRIPS_SQL}) c").rows[0][0]
    ids = sorted(r.trip_id for r in a.select("trip_id").collect())
    assert abs(len(ids) - 0.1 * n) <= 4 * math.sqrt(0.09 * n) + 3
    again = features.sample_trips(spark, odd_dir).repartition(7)
    assert sorted(r.trip_id for r in again.select("trip_id").collect()) == ids
    assert a.columns == [f.name for f in a.schema.fields] and len(a.columns) == 21


def test_fare_distance_sample_within_bounds(spark, sf_mid):
    rows = features.fare_distance_sample(spark, sf_mid).collect()
    n = run_sql(
        sf_mid,
        f"SELECT count(*) FROM ({CLEAN_TRIPS_SQL}) c WHERE trip_distance > 0 AND trip_distance < 50"
        " AND fare_amount > 0 AND fare_amount < 300",
    ).rows[0][0]
    assert abs(len(rows) - 0.001 * n) <= 4 * math.sqrt(0.001 * n) + 3
    assert all(0 < r.trip_distance < 50 and 0 < r.fare_amount < 300 for r in rows)
