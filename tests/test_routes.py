import pytest

from tests.duckdb_check import assert_same, run_sql
from tripkit.plans import routes

ROUNDED = {
    "avg_distance_miles": 0.01,
    "avg_duration_min": 0.01,
    "avg_fare": 0.01,
    "avg_speed_mph": 0.01,
}

CASES = [
    (routes.route_stats, routes.ROUTE_STATS_SQL, ["PULocationID", "DOLocationID"], None),
    (routes.top_routes, routes.TOP_ROUTES_SQL, ["Pickup_Zone", "Dropoff_Zone"], ROUNDED),
    (routes.longest_routes, routes.LONGEST_ROUTES_SQL, ["Pickup_Zone", "Dropoff_Zone"], ROUNDED),
    (routes.shortest_routes, routes.SHORTEST_ROUTES_SQL, ["Pickup_Zone", "Dropoff_Zone"], ROUNDED),
    (routes.route_efficiency, routes.ROUTE_EFFICIENCY_SQL, ["Pickup_Zone", "Dropoff_Zone"], ROUNDED),
    (routes.fastest_routes, routes.FASTEST_ROUTES_SQL, ["Pickup_Zone", "Dropoff_Zone"], ROUNDED),
    (routes.slowest_routes, routes.SLOWEST_ROUTES_SQL, ["Pickup_Zone", "Dropoff_Zone"], ROUNDED),
    (routes.same_zone_stats, routes.SAME_ZONE_STATS_SQL, ["Zone_ID"], ROUNDED),
    (routes.top_pickup_zones, routes.TOP_PICKUP_ZONES_SQL, ["PULocationID"], None),
    (routes.top_dropoff_zones, routes.TOP_DROPOFF_ZONES_SQL, ["DOLocationID"], None),
    (routes.zone_activity, routes.ZONE_ACTIVITY_SQL, ["LocationID"], None),
    (routes.top_route_matrix, routes.TOP_ROUTE_MATRIX_SQL, ["PULocationID", "DOLocationID"], None),
    (routes.top_fare_per_mile_zones, routes.TOP_FARE_PER_MILE_ZONES_SQL, ["PULocationID"], None),
    (routes.route_graph_edges, routes.ROUTE_GRAPH_EDGES_SQL, ["src", "dst"], None),
    (routes.route_graph_vertices, routes.ROUTE_GRAPH_VERTICES_SQL, ["zone"], None),
    (routes.location_quality, routes.LOCATION_QUALITY_SQL, None, None),
    (routes.route_speed_spread, routes.ROUTE_SPEED_SPREAD_SQL, None, None),
    (routes.same_zone_share, routes.SAME_ZONE_SHARE_SQL, None, None),
    (routes.hourly_speed_profile, routes.HOURLY_SPEED_PROFILE_SQL, ["day_of_week", "hour"], None),
    (routes.monthly_route_stats, routes.MONTHLY_ROUTE_STATS_SQL, ["pickup_month", "PULocationID", "DOLocationID"], None),
    (
        routes.route_analysis_report,
        routes.ROUTE_SUMMARY_SQL,
        ["PULocationID", "DOLocationID"],
        {"avg_distance": 0.001, "avg_duration": 0.001, "avg_fare": 0.001},
    ),
]


@pytest.mark.parametrize("fn,sql,key,slack", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_route_queries_match_sql(spark, request, which, fn, sql, key, slack):
    data_dir = request.getfixturevalue(which)
    assert_same(fn(spark, data_dir), run_sql(data_dir, sql), key=key, slack=slack)


def test_efficiency_uses_ratio_of_means(spark):
    import datetime as dt

    from tripkit.operators import routes as R

    # 15 trips of 1 mile in 10 minutes and 15 of 9 miles in 20 minutes: 20 mph, not 16.5
    t0 = dt.datetime(2024, 1, 3, 10, 0, 0)
    rows = [(1, 2, 1.0, t0, t0 + dt.timedelta(minutes=10), 10.0)] * 15 + [
        (1, 2, 9.0, t0, t0 + dt.timedelta(minutes=20), 30.0)
    ] * 15
    df = spark.createDataFrame(
        rows,
        "PULocationID int, DOLocationID int, trip_distance double, "
        "tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz, fare_amount double",
    )
    eff = R.route_efficiency(R.route_stats(df)).collect()
    assert len(eff) == 1 and eff[0].avg_speed_mph == 20.0


def test_route_thresholds_keep_the_boundary(spark):
    import datetime as dt

    from tripkit.operators import routes as R

    t0 = dt.datetime(2024, 1, 3, 10, 0, 0)
    rows = []
    for zone, n in ((1, 9), (2, 10), (3, 19), (4, 20), (5, 29), (6, 30), (7, 49), (8, 50)):
        rows += [(zone, zone, 2.0, t0, t0 + dt.timedelta(minutes=zone), 10.0)] * n
    df = spark.createDataFrame(
        rows,
        "PULocationID int, DOLocationID int, trip_distance double, "
        "tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz, fare_amount double",
    )
    stats = R.route_stats(df)
    assert sorted(r.PULocationID for r in stats.collect()) == [2, 3, 4, 5, 6, 7, 8]
    assert sorted(r.PULocationID for r in R.route_summary(stats).collect()) == [4, 5, 6, 7, 8]
    assert sorted(r.Pickup_Zone for r in R.route_efficiency(stats).collect()) == [6, 7, 8]
    assert [r.Pickup_Zone for r in R.longest_routes(stats).collect()] == [8]


def test_zone_activity_counts_same_zone_twice(spark):
    from tripkit.operators import routes as R

    df = spark.createDataFrame([(1, 2), (1, 1), (3, 2)], "PULocationID int, DOLocationID int")
    got = {r.LocationID: r.total_activity for r in R.zone_activity_all(df).collect()}
    assert got == {1: 3, 2: 2, 3: 1}


def test_route_study_writes_every_table(spark, sf_small):
    import os

    summary = routes.route_analysis_report(spark, sf_small)
    path = summary.inputFiles()[0].removeprefix("file:")
    folder = os.path.dirname(os.path.dirname(path))
    written = sorted(os.listdir(folder))
    assert written == sorted(
        [
            "location_quality",
            "top_pickup_zones",
            "top_dropoff_zones",
            "zone_activity",
            "top_routes",
            "longest_routes",
            "shortest_routes",
            "fastest_routes",
            "slowest_routes",
            "same_zone_stats",
            "route_summary",
        ]
    )


@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_one_pass_study_matches_single_reports(spark, request, which):
    from tripkit.plans.tables import clean_trip_table

    data_dir = request.getfixturevalue(which)
    study = routes.route_study(clean_trip_table(spark, data_dir))
    pairs = [
        ("location_quality", routes.LOCATION_QUALITY_SQL, None, None),
        ("top_pickup_zones", routes.TOP_PICKUP_ZONES_SQL, ["PULocationID"], None),
        ("top_dropoff_zones", routes.TOP_DROPOFF_ZONES_SQL, ["DOLocationID"], None),
        ("zone_activity", routes.ZONE_ACTIVITY_SQL, ["LocationID"], None),
        ("top_routes", routes.TOP_ROUTES_SQL, ["Pickup_Zone", "Dropoff_Zone"], ROUNDED),
        ("longest_routes", routes.LONGEST_ROUTES_SQL, ["Pickup_Zone", "Dropoff_Zone"], ROUNDED),
        ("shortest_routes", routes.SHORTEST_ROUTES_SQL, ["Pickup_Zone", "Dropoff_Zone"], ROUNDED),
        ("fastest_routes", routes.FASTEST_ROUTES_SQL, ["Pickup_Zone", "Dropoff_Zone"], ROUNDED),
        ("slowest_routes", routes.SLOWEST_ROUTES_SQL, ["Pickup_Zone", "Dropoff_Zone"], ROUNDED),
        ("same_zone_stats", routes.SAME_ZONE_STATS_SQL, ["Zone_ID"], ROUNDED),
    ]
    for name, sql, key, slack in pairs:
        assert_same(getattr(study, name), run_sql(data_dir, sql), key=key, slack=slack, rel=1e-9)
