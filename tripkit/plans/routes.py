"""Zone and route study over cleaned trips."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripkit import workspace
from tripkit.operators import profiling as P
from tripkit.operators import routes as R
from tripkit.plans.cleaning import CLEAN_TRIPS_SQL
from tripkit.plans.tables import clean_trip_table, valid_trip_table
from tripkit.sources.trips import write_tables

# DuckDB SQL: valid trips with their duration in minutes.
VALID_TRIPS_SQL = f"""
SELECT *, date_diff('second', tpep_pickup_datetime, tpep_dropoff_datetime) / 60.0 AS dur
FROM ({CLEAN_TRIPS_SQL}) c
WHERE PULocationID IS NOT NULL AND DOLocationID IS NOT NULL
  AND PULocationID > 0 AND DOLocationID > 0
"""

ALL_ROUTES_SQL = f"""
SELECT PULocationID, DOLocationID, count(*) AS trip_count,
       avg(trip_distance) AS avg_distance, avg(dur) AS avg_duration_minutes,
       avg(fare_amount) AS avg_fare
FROM ({VALID_TRIPS_SQL}) v GROUP BY PULocationID, DOLocationID
"""

ROUTE_STATS_SQL = f"SELECT * FROM ({ALL_ROUTES_SQL}) r WHERE trip_count >= 10"

TOP_ROUTES_SQL = f"""
SELECT PULocationID AS Pickup_Zone, DOLocationID AS Dropoff_Zone, trip_count,
       round(avg_distance, 2) AS avg_distance_miles,
       round(avg_duration_minutes, 2) AS avg_duration_min,
       round(avg_fare, 2) AS avg_fare
FROM ({ROUTE_STATS_SQL}) r
ORDER BY trip_count DESC, PULocationID, DOLocationID LIMIT 20
"""


def _by_duration_sql(direction: str) -> str:
    return f"""
SELECT PULocationID AS Pickup_Zone, DOLocationID AS Dropoff_Zone, trip_count,
       round(avg_duration_minutes, 2) AS avg_duration_min,
       round(avg_distance, 2) AS avg_distance_miles
FROM ({ALL_ROUTES_SQL}) r WHERE trip_count >= 50
ORDER BY avg_duration_minutes {direction}, PULocationID, DOLocationID LIMIT 15
"""


LONGEST_ROUTES_SQL = _by_duration_sql("DESC")
SHORTEST_ROUTES_SQL = _by_duration_sql("ASC")

ROUTE_EFFICIENCY_SQL = f"""
SELECT PULocationID AS Pickup_Zone, DOLocationID AS Dropoff_Zone, trip_count,
       round(avg_distance, 2) AS avg_distance_miles,
       round(avg_duration_minutes, 2) AS avg_duration_min,
       round(avg_distance / (avg_duration_minutes / 60), 2) AS avg_speed_mph
FROM ({ALL_ROUTES_SQL}) r
WHERE trip_count >= 30 AND avg_distance > 0 AND avg_duration_minutes > 0
"""

FASTEST_ROUTES_SQL = f"""
SELECT * FROM ({ROUTE_EFFICIENCY_SQL}) e
ORDER BY avg_speed_mph DESC, Pickup_Zone, Dropoff_Zone LIMIT 15
"""

SLOWEST_ROUTES_SQL = f"""
SELECT * FROM ({ROUTE_EFFICIENCY_SQL}) e
ORDER BY avg_speed_mph ASC, Pickup_Zone, Dropoff_Zone LIMIT 15
"""

SAME_ZONE_STATS_SQL = f"""
SELECT PULocationID AS Zone_ID, count(*) AS same_zone_trips,
       round(avg(trip_distance), 2) AS avg_distance_miles,
       round(avg(dur), 2) AS avg_duration_min,
       round(avg(fare_amount), 2) AS avg_fare
FROM ({VALID_TRIPS_SQL}) v WHERE PULocationID = DOLocationID
GROUP BY PULocationID ORDER BY same_zone_trips DESC, Zone_ID LIMIT 15
"""

ROUTE_SUMMARY_SQL = f"""
SELECT PULocationID, DOLocationID, trip_count,
       round(avg_distance, 3) AS avg_distance,
       round(avg_duration_minutes, 3) AS avg_duration,
       round(avg_fare, 3) AS avg_fare
FROM ({ALL_ROUTES_SQL}) r WHERE trip_count >= 20
"""

TOP_PICKUP_ZONES_SQL = f"""
SELECT PULocationID, count(*) AS pickup_count FROM ({VALID_TRIPS_SQL}) v
GROUP BY PULocationID ORDER BY pickup_count DESC, PULocationID LIMIT 15
"""

TOP_DROPOFF_ZONES_SQL = f"""
SELECT DOLocationID, count(*) AS dropoff_count FROM ({VALID_TRIPS_SQL}) v
GROUP BY DOLocationID ORDER BY dropoff_count DESC, DOLocationID LIMIT 15
"""

ZONE_ACTIVITY_SQL = f"""
WITH p AS (SELECT PULocationID AS LocationID, count(*) AS pickup_count
           FROM ({VALID_TRIPS_SQL}) v GROUP BY 1),
     d AS (SELECT DOLocationID AS LocationID, count(*) AS dropoff_count
           FROM ({VALID_TRIPS_SQL}) v GROUP BY 1)
SELECT coalesce(p.LocationID, d.LocationID) AS LocationID,
       coalesce(pickup_count, 0) AS pickup_count,
       coalesce(dropoff_count, 0) AS dropoff_count,
       coalesce(pickup_count, 0) + coalesce(dropoff_count, 0) AS total_activity
FROM p FULL OUTER JOIN d ON p.LocationID = d.LocationID
ORDER BY total_activity DESC, LocationID LIMIT 15
"""

PAIR_COUNTS_SQL = f"""
SELECT PULocationID, DOLocationID, count(*) AS trip_count
FROM ({CLEAN_TRIPS_SQL}) c GROUP BY PULocationID, DOLocationID
"""

TOP_ROUTE_MATRIX_SQL = f"""
SELECT * FROM ({PAIR_COUNTS_SQL}) p
ORDER BY trip_count DESC, PULocationID, DOLocationID LIMIT 10
"""

ROUTE_GRAPH_EDGES_SQL = f"""
SELECT PULocationID AS src, DOLocationID AS dst, trip_count AS weight
FROM ({PAIR_COUNTS_SQL}) p
ORDER BY trip_count DESC, PULocationID, DOLocationID LIMIT 20
"""

ROUTE_GRAPH_VERTICES_SQL = f"""
SELECT DISTINCT zone FROM (
  SELECT src AS zone FROM ({ROUTE_GRAPH_EDGES_SQL}) e
  UNION ALL SELECT dst FROM ({ROUTE_GRAPH_EDGES_SQL}) e2)
"""

TOP_FARE_PER_MILE_ZONES_SQL = f"""
SELECT PULocationID,
       avg(CASE WHEN trip_distance + 0.01 <> 0 THEN fare_amount / (trip_distance + 0.01) END)
         AS avg_fare_per_mile
FROM ({CLEAN_TRIPS_SQL}) c GROUP BY PULocationID
ORDER BY avg_fare_per_mile DESC NULLS LAST, PULocationID LIMIT 10
"""

ROUTE_SPEED_SPREAD_SQL = f"""
WITH e AS (SELECT avg_distance / (avg_duration_minutes / 60) AS speed FROM ({ALL_ROUTES_SQL}) r
           WHERE trip_count >= 30 AND avg_distance > 0 AND avg_duration_minutes > 0)
SELECT count(*) AS n_routes, max(speed) AS max_speed_mph, min(speed) AS min_speed_mph,
       max(speed) / min(speed) AS speed_spread FROM e
"""

HOURLY_SPEED_PROFILE_SQL = f"""
SELECT CAST(dayofweek(tpep_pickup_datetime) + 1 AS INTEGER) AS day_of_week,
       CAST(hour(tpep_pickup_datetime) AS INTEGER) AS hour,
       count(*) AS trip_count,
       CASE WHEN avg(dur) FILTER (WHERE dur > 0) > 0
            THEN avg(trip_distance) FILTER (WHERE dur > 0) / (avg(dur) FILTER (WHERE dur > 0) / 60)
       END AS avg_speed_mph
FROM ({VALID_TRIPS_SQL}) v GROUP BY 1, 2
"""

MONTHLY_ROUTE_STATS_SQL = f"""
SELECT CAST(month(tpep_pickup_datetime) AS INTEGER) AS pickup_month, PULocationID, DOLocationID,
       count(*) AS trip_count, avg(trip_distance) AS avg_distance,
       avg(dur) AS avg_duration_minutes, avg(fare_amount) AS avg_fare
FROM ({VALID_TRIPS_SQL}) v GROUP BY 1, 2, 3 HAVING count(*) >= 20
"""

SAME_ZONE_SHARE_SQL = f"""
SELECT count(*) AS valid_trips,
       count(*) FILTER (WHERE PULocationID = DOLocationID) AS same_zone_trips,
       CASE WHEN count(*) > 0
            THEN (count(*) FILTER (WHERE PULocationID = DOLocationID)) / count(*) END AS same_zone_share
FROM ({VALID_TRIPS_SQL}) v
"""

LOCATION_QUALITY_SQL = f"""
SELECT count(*) FILTER (WHERE PULocationID IS NULL OR PULocationID = 0) AS null_or_zero_pickup,
       count(*) FILTER (WHERE DOLocationID IS NULL OR DOLocationID = 0) AS null_or_zero_dropoff,
       count(*) FILTER (WHERE PULocationID > 0 AND DOLocationID > 0) AS valid_trips
FROM ({CLEAN_TRIPS_SQL}) c
"""


def _routes(spark: SparkSession, data_dir: str, min_trips: int = 10) -> DataFrame:
    return R.route_stats(valid_trip_table(spark, data_dir), min_trips)


def route_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per route with at least ten valid trips: count and unrounded means."""
    return _routes(spark, data_dir)


def top_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 most common routes with rounded means."""
    return R.top_routes(_routes(spark, data_dir))


def longest_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 15 routes with 50+ trips and the longest mean duration."""
    return R.longest_routes(_routes(spark, data_dir))


def shortest_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 15 routes with 50+ trips and the shortest mean duration."""
    return R.shortest_routes(_routes(spark, data_dir))


def route_efficiency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean speed (ratio of means) of routes with 30+ trips, values to 2 decimals."""
    return R.route_efficiency(_routes(spark, data_dir))


def fastest_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 15 routes with 30+ trips and the highest mean speed."""
    return R.fastest_routes(R.route_efficiency(_routes(spark, data_dir)))


def slowest_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 15 routes with 30+ trips and the lowest mean speed."""
    return R.slowest_routes(R.route_efficiency(_routes(spark, data_dir)))


def same_zone_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 15 zones with the most same-zone trips and their mean distance, duration and fare."""
    return R.same_zone_stats(valid_trip_table(spark, data_dir))


def top_pickup_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 15 zones where most valid trips start."""
    return R.top_pickup_zones(valid_trip_table(spark, data_dir))


def top_dropoff_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 15 zones where most valid trips end."""
    return R.top_dropoff_zones(valid_trip_table(spark, data_dir))


def zone_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 15 zones with the most pickups plus dropoffs of valid trips."""
    return R.zone_activity(valid_trip_table(spark, data_dir))


def top_route_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 10 most frequent pickup-dropoff pairs, as heatmap cells in long form."""
    return R.top_route_matrix(clean_trip_table(spark, data_dir))


def top_fare_per_mile_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 10 pickup zones with the highest mean fare per mile."""
    return R.top_fare_per_mile_zones(clean_trip_table(spark, data_dir))


def route_graph_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 busiest pickup-dropoff pairs as weighted directed edges."""
    return R.route_graph_edges(clean_trip_table(spark, data_dir))


def route_graph_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """The zones touched by the 20 busiest route edges."""
    return R.route_graph_vertices(R.route_graph_edges(clean_trip_table(spark, data_dir)))


def route_speed_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fastest and slowest mean speed of routes with 30+ trips, and their ratio."""
    return R.route_speed_spread(_routes(spark, data_dir))


def hourly_speed_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips and mean speed of valid trips per pickup weekday and hour."""
    return R.hourly_speed_profile(valid_trip_table(spark, data_dir))


def monthly_route_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route statistics per pickup month for routes with 20+ trips that month."""
    return R.monthly_route_stats(valid_trip_table(spark, data_dir))


def same_zone_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of valid trips that start and end in the same zone."""
    return R.same_zone_share(valid_trip_table(spark, data_dir))


def location_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean trips with NULL-or-zero pickup or dropoff zone, and those with both zones valid."""
    return P.location_quality(clean_trip_table(spark, data_dir))


@dataclass
class RouteStudy:
    """Every table of the zone and route study."""

    location_quality: DataFrame
    top_pickup_zones: DataFrame
    top_dropoff_zones: DataFrame
    zone_activity: DataFrame
    top_routes: DataFrame
    longest_routes: DataFrame
    shortest_routes: DataFrame
    fastest_routes: DataFrame
    slowest_routes: DataFrame
    same_zone_stats: DataFrame
    route_summary: DataFrame


def route_study(clean: DataFrame) -> RouteStudy:
    """All route and zone reports over one set of clean trips, from one scan.

    Trips are aggregated once per (pickup, dropoff) pair, invalid zones
    included; that summary has at most tens of thousands of rows and is
    checkpointed once. Location quality, zone counts, zone activity, route statistics
    and same-zone trips are all derived from it, so the trips are read once
    however many tables the study reports.
    """
    pairs = workspace.checkpointed(R.pair_summary(clean))
    routes = R.routes_from_pairs(pairs, min_trips=10)
    activity = R.zone_activity_from_pairs(pairs)
    efficiency = R.route_efficiency(routes)
    return RouteStudy(
        location_quality=R.location_quality_from_pairs(pairs),
        top_pickup_zones=activity.select(F.col("LocationID").alias(R.PU), "pickup_count")
        .filter(F.col("pickup_count") > 0)
        .orderBy(F.desc("pickup_count"), F.asc(R.PU))
        .limit(15),
        top_dropoff_zones=activity.select(F.col("LocationID").alias(R.DO), "dropoff_count")
        .filter(F.col("dropoff_count") > 0)
        .orderBy(F.desc("dropoff_count"), F.asc(R.DO))
        .limit(15),
        zone_activity=activity.orderBy(F.desc("total_activity"), F.asc("LocationID")).limit(15),
        top_routes=R.top_routes(routes),
        longest_routes=R.longest_routes(routes),
        shortest_routes=R.shortest_routes(routes),
        fastest_routes=R.fastest_routes(efficiency),
        slowest_routes=R.slowest_routes(efficiency),
        same_zone_stats=R.same_zone_from_pairs(pairs),
        route_summary=R.route_summary(routes),
    )


def route_analysis_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the zone and route study and hand over the route summary.

    Every table of the study (location quality, top zones, zone activity,
    common, longest, shortest, fastest and slowest routes, same-zone trips)
    is written as Parquet into a new report folder, together with the summary
    of routes with at least 20 valid trips (means to 3 decimals) for the
    reporting step. The returned DataFrame reads the written summary.
    """
    study = route_study(clean_trip_table(spark, data_dir))
    folder = workspace.run_dir(spark, "route_study")
    paths = write_tables(dict(vars(study)), folder)
    return spark.read.parquet(paths["route_summary"])


# Jobs of this module that take (spark, data_dir).
JOBS: tuple[str, ...] = (
    "route_stats",
    "top_routes",
    "longest_routes",
    "shortest_routes",
    "route_efficiency",
    "fastest_routes",
    "slowest_routes",
    "same_zone_stats",
    "top_pickup_zones",
    "top_dropoff_zones",
    "zone_activity",
    "top_route_matrix",
    "top_fare_per_mile_zones",
    "route_graph_edges",
    "route_graph_vertices",
    "route_speed_spread",
    "same_zone_share",
    "hourly_speed_profile",
    "monthly_route_stats",
    "location_quality",
    "route_analysis_report",
)
