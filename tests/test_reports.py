import pytest

from tests.duckdb_check import assert_same, run_sql
from tripkit.plans import reports

CASES = [
    (reports.overall_averages, reports.OVERALL_AVERAGES_SQL, None),
    (reports.ride_type_stats, reports.RIDE_TYPE_STATS_SQL, ["ride_type"]),
    (reports.passenger_stats, reports.PASSENGER_STATS_SQL, ["passenger_count"]),
    (reports.tip_ratio_by_passengers, reports.TIP_RATIO_BY_PASSENGERS_SQL, ["passenger_count"]),
    (reports.passenger_behaviour_report, reports.PASSENGER_BEHAVIOUR_REPORT_SQL, ["passenger_count"]),
    (reports.hourly_trends, reports.HOURLY_TRENDS_SQL, ["hour"]),
    (reports.weekday_trends, reports.WEEKDAY_TRENDS_SQL, ["day_of_week"]),
    (reports.monthday_trends, reports.MONTHDAY_TRENDS_SQL, ["day_of_month"]),
    (reports.fare_by_passengers, reports.FARE_BY_PASSENGERS_SQL, ["passenger_count"]),
    (reports.fare_by_vendor, reports.FARE_BY_VENDOR_SQL, ["VendorID"]),
    (reports.temporal_trend_report, reports.TEMPORAL_TREND_REPORT_SQL, ["dimension", "bucket"]),
    (reports.trips_per_hour, reports.TRIPS_PER_HOUR_SQL, ["hour"]),
    (reports.tip_by_distance_bin, reports.TIP_BY_DISTANCE_BIN_SQL, ["distance_bin"]),
    (reports.payment_distribution, reports.PAYMENT_DISTRIBUTION_SQL, ["payment_type"]),
    (reports.tip_percentage_by_passengers, reports.TIP_PERCENTAGE_BY_PASSENGERS_SQL, ["passenger_count"]),
    (reports.passengers_by_hour, reports.PASSENGERS_BY_HOUR_SQL, ["hour"]),
    (reports.zone_tip_profile, reports.ZONE_TIP_PROFILE_SQL, ["PULocationID"]),
    (reports.revenue_matrix, reports.REVENUE_MATRIX_SQL, ["day_name"]),
    (reports.demand_matrix, reports.DEMAND_MATRIX_SQL, ["day_name"]),
]


@pytest.mark.parametrize("fn,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_report_queries_match_sql(spark, request, which, fn, sql, key):
    data_dir = request.getfixturevalue(which)
    assert_same(fn(spark, data_dir), run_sql(data_dir, sql), key=key)


def test_demand_matrix_has_seven_days_monday_first(spark, sf_small):
    rows = reports.demand_matrix(spark, sf_small).collect()
    assert [r.day_name for r in rows] == ["Mon", "Tue", "Wed", "Thu", "Fri", "Sat", "Sun"]


def test_ride_type_rows_combine_passenger_rows(spark, odd_dir):
    direct = {r.ride_type: r for r in reports.ride_type_stats(spark, odd_dir).collect()}
    combined = {r.ride_type: r for r in reports.ride_type_behaviour(spark, odd_dir).collect()}
    assert direct.keys() == combined.keys()
    for k in direct:
        for c in ("avg_fare", "avg_distance", "avg_duration_min", "avg_tip"):
            assert combined[k][c] == pytest.approx(direct[k][c], rel=1e-12)


def test_visual_tables_agree_with_single_reports(spark, sf_small):
    from tripkit.plans.tables import clean_trip_table

    long = reports.chart_tables(clean_trip_table(spark, sf_small)).toPandas()
    per_hour = {r.hour: r.trip_count for r in reports.trips_per_hour(spark, sf_small).collect()}
    got = long[long.chart == "trips_per_hour"]
    assert {int(k): int(v) for k, v in zip(got.row_key, got.value)} == per_hour
    edges = long[long.chart == "route_graph_edges"]
    assert len(edges) == 20
    verts = long[long.chart == "route_graph_vertices"]
    assert set(verts.row_key) == set(edges.row_key) | set(edges.col_key)
