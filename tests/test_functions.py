import datetime as dt

import pytest

from tripkit.functions import features as X
from tripkit.operators import cleaning as C
from tripkit.operators import profiling as P


def test_weekend_and_night_flags(spark):
    # Thursday, Friday, Saturday, Sunday at 05:59, 06:00, 21:59, 22:00
    times = [
        dt.datetime(2024, 1, 4, 5, 59),
        dt.datetime(2024, 1, 5, 6, 0),
        dt.datetime(2024, 1, 6, 21, 59),
        dt.datetime(2024, 1, 7, 22, 0),
        None,
    ]
    df = spark.createDataFrame([(t,) for t in times], "tpep_pickup_datetime timestamp_ntz")
    out = X.night_flag(X.weekend_flag(X.day_name(df))).collect()
    assert [r.is_weekend for r in out] == [0, 1, 1, 0, 0]
    assert [r.is_night for r in out] == [1, 0, 0, 1, 0]
    assert [r.day_name for r in out] == ["Thu", "Fri", "Sat", "Sun", None]


def test_categories_and_bands(spark):
    df = spark.createDataFrame(
        [(1, 1.0, 10, 20, "Y"), (2, 1.01, 132, 5, "y"), (None, 10.0, None, None, None),
         (3, 10.01, 7, 7, " Y"), (2, None, 1, None, "N"), (2, float("nan"), 5, 6, "N"), (2, -1.0, 5, 6, "N")],
        "passenger_count long, trip_distance double, PULocationID int, DOLocationID int, store_and_fwd_flag string",
    )
    out = X.store_forward_flag(X.same_zone_flag(X.airport_flag(X.distance_bin(X.ride_type(df))))).collect()
    assert [r.ride_type for r in out] == ["Solo", "Group", "Group", "Group", "Group", "Group", "Group"]
    assert [r.distance_bin for r in out] == ["0-1 mi", "1-3 mi", "5-10 mi", "10+ mi", "10+ mi", "10+ mi", "0-1 mi"]
    assert [r.is_airport_trip for r in out] == [0, 1, 0, 0, 1, 0, 0]
    assert [r.is_same_zone for r in out] == [0, 0, 0, 1, 0, 0, 0]
    assert [r.store_and_fwd_flag_numeric for r in out] == [1, 0, 0, 0, 0, 0, 0]


def test_ratio_guards(spark):
    df = spark.createDataFrame(
        [(3.0, 15.0, 3.0, 15.0), (3.0, 0.0, 0.0, 0.0), (3.0, -15.0, -0.01, 10.0), (None, 15.0, 3.0, 15.0)],
        "tip_amount double, fare_amount double, trip_distance double, trip_duration_minutes double",
    )
    out = X.fare_per_mile(X.tip_percentage(X.tip_ratio(X.ratio_features(df)))).collect()
    assert [r.tip_percentage for r in out] == [20.0, 0.0, 0.0, None]
    assert [r.tip_percent_fare for r in out] == [0.2, 0.0, -0.2, None]
    assert [r.tip_ratio for r in out] == [0.2, None, -0.2, None]
    assert [r.tip_per_mile for r in out][:2] == [1.0, 0.0]
    assert out[2].fare_per_mile is None  # distance + 0.01 == 0
    assert out[1].fare_per_minute == 0.0


def test_log_features_null_below_minus_one(spark):
    df = spark.createDataFrame([(0.0,), (-1.0,), (-2.0,), (None,), (-0.5,)], "trip_distance double")
    out = X.sqrt_log_distance(X.log_features(df, ["trip_distance"])).collect()
    assert out[0].log_trip_distance == 0.0
    assert out[1].log_trip_distance is None and out[2].log_trip_distance is None
    assert out[3].log_trip_distance is None and out[3].sqrt_log_trip_distance is None
    assert out[4].sqrt_log_trip_distance != out[4].sqrt_log_trip_distance  # NaN


def test_duration_ignores_session_zone_across_dst(spark):
    # 01:50 to 03:10 on the spring-forward night is 80 wall-clock minutes
    df = spark.createDataFrame(
        [(dt.datetime(2024, 3, 10, 1, 50), dt.datetime(2024, 3, 10, 3, 10))],
        "tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz",
    )
    assert spark.conf.get("spark.sql.session.timeZone") == "America/New_York"
    assert X.trip_duration(df).first().trip_duration_minutes == pytest.approx(80.0)


def test_skewness_and_quartile_examples(spark):
    df = spark.createDataFrame([(float(x),) for x in (1, 2, 3, 10)], "x double")
    assert P.skewness_profile(df, ["x"]).first().skewness == pytest.approx(1.0182337649, rel=1e-9)
    df = spark.createDataFrame([(i, float(x)) for i, x in enumerate((1, 2, 3, 4, 5, 6, 12, 13))], "trip_id long, x double")
    r = P.iqr_outlier_summary(df, ["x"]).first()
    assert (r.q1, r.q3, r.lower_fence, r.upper_fence, r.outlier_count) == (2.0, 6.0, -4.0, 12.0, 1)
    rows = P.iqr_outlier_rows(df, ["x"]).collect()
    assert [(r.trip_id, r.value) for r in rows] == [(7, 13.0)]


def test_histogram_two_bins(spark):
    df = spark.createDataFrame([(float(x),) for x in range(5)], "x double")
    rows = P.histogram(df, ["x"], 2).orderBy("bin").collect()
    assert [r["count"] for r in rows] == [2, 3]


def test_single_rule_filters_match_rules(spark, sf_small):
    from tripkit.plans.tables import raw_trips

    raw = raw_trips(spark, sf_small)
    chained = C.filter_total(C.filter_tip(C.filter_tolls(C.filter_chronology(C.filter_passengers(
        C.filter_distance(C.filter_fare(C.drop_missing_required(raw))))))))
    assert chained.count() == C.clean_trips(raw).count()
    assert C.apply_rule(raw, "fare").count() == C.filter_fare(raw).count()


def test_zone_validity_and_location_quality(spark):
    df = spark.createDataFrame(
        [(None, 10), (0, 10), (-1, 10), (5, 10), (264, 265)], "PULocationID int, DOLocationID int"
    )
    assert sorted(r.PULocationID for r in C.filter_valid_locations(df).collect()) == [5, 264]
    q = P.location_quality(df).first()
    assert (q.null_or_zero_pickup, q.null_or_zero_dropoff, q.valid_trips) == (2, 0, 2)
