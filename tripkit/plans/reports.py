"""Passenger, temporal and chart reports over cleaned trips."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripkit import workspace
from tripkit.functions import features as X
from tripkit.operators import reports as A
from tripkit.plans.cleaning import CLEAN_TRIPS_SQL
from tripkit.plans.tables import clean_trip_table
from tripkit.sources.trips import write_tables
from tripkit.schema import DO, PU

# DuckDB SQL: clean trips with duration, calendar parts and weekday name.
CLEAN_TRIPS_DERIVED_SQL = f"""
SELECT *,
  date_diff('second', tpep_pickup_datetime, tpep_dropoff_datetime) / 60.0 AS dur,
  CAST(hour(tpep_pickup_datetime) AS INTEGER) AS hr,
  CAST(dayofweek(tpep_pickup_datetime) + 1 AS INTEGER) AS dow,
  CAST(day(tpep_pickup_datetime) AS INTEGER) AS dom,
  strftime(tpep_pickup_datetime, '%a') AS dname
FROM ({CLEAN_TRIPS_SQL}) c
"""

OVERALL_AVERAGES_SQL = f"""
SELECT avg(fare_amount) AS average_fare, avg(trip_distance) AS average_distance
FROM ({CLEAN_TRIPS_SQL}) c
"""

RIDE_TYPE_STATS_SQL = f"""
SELECT CASE WHEN passenger_count = 1 THEN 'Solo' ELSE 'Group' END AS ride_type,
       avg(fare_amount) AS avg_fare, avg(trip_distance) AS avg_distance,
       avg(dur) AS avg_duration_min, avg(tip_amount) AS avg_tip
FROM ({CLEAN_TRIPS_DERIVED_SQL}) c GROUP BY 1
"""

PASSENGER_STATS_SQL = f"""
SELECT passenger_count, avg(fare_amount) AS avg_fare, avg(trip_distance) AS avg_distance,
       avg(dur) AS avg_duration_min, avg(tip_amount) AS avg_tip
FROM ({CLEAN_TRIPS_DERIVED_SQL}) c GROUP BY 1 ORDER BY 1
"""

TIP_RATIO_BY_PASSENGERS_SQL = f"""
SELECT passenger_count,
       avg(CASE WHEN fare_amount <> 0 THEN tip_amount / fare_amount END) AS avg_tip_ratio
FROM ({CLEAN_TRIPS_SQL}) c GROUP BY 1
"""

PASSENGER_BEHAVIOUR_REPORT_SQL = f"""
SELECT passenger_count,
       CASE WHEN passenger_count = 1 THEN 'Solo' ELSE 'Group' END AS ride_type,
       avg(fare_amount) AS avg_fare, avg(trip_distance) AS avg_distance,
       avg(dur) AS avg_duration_min, avg(tip_amount) AS avg_tip,
       avg(CASE WHEN fare_amount <> 0 THEN tip_amount / fare_amount END) AS avg_tip_ratio
FROM ({CLEAN_TRIPS_DERIVED_SQL}) c GROUP BY 1, 2
"""


def _trend_sql(key: str, name: str) -> str:
    return f"""
SELECT {key} AS {name}, avg(fare_amount) AS avg_fare, avg(trip_distance) AS avg_distance,
       count(*) AS trip_count
FROM ({CLEAN_TRIPS_DERIVED_SQL}) c GROUP BY 1
"""


HOURLY_TRENDS_SQL = _trend_sql("hr", "hour")
WEEKDAY_TRENDS_SQL = _trend_sql("dow", "day_of_week")
MONTHDAY_TRENDS_SQL = _trend_sql("dom", "day_of_month")

FARE_BY_PASSENGERS_SQL = f"""
SELECT passenger_count, avg(fare_amount) AS avg_fare, count(*) AS trip_count
FROM ({CLEAN_TRIPS_SQL}) c GROUP BY 1
"""

FARE_BY_VENDOR_SQL = f"""
SELECT VendorID, avg(fare_amount) AS avg_fare, count(*) AS trip_count
FROM ({CLEAN_TRIPS_SQL}) c GROUP BY 1
"""

TEMPORAL_TREND_REPORT_SQL = f"""
WITH c AS ({CLEAN_TRIPS_DERIVED_SQL}),
long AS (
  SELECT 'hour' AS dimension, CAST(hr AS BIGINT) AS bucket, fare_amount, trip_distance FROM c
  UNION ALL SELECT 'day_of_week', CAST(dow AS BIGINT), fare_amount, trip_distance FROM c
  UNION ALL SELECT 'day_of_month', CAST(dom AS BIGINT), fare_amount, trip_distance FROM c
  UNION ALL SELECT 'passenger_count', CAST(passenger_count AS BIGINT), fare_amount, trip_distance FROM c
  UNION ALL SELECT 'vendor', CAST(VendorID AS BIGINT), fare_amount, trip_distance FROM c
  UNION ALL SELECT 'all', CAST(0 AS BIGINT), fare_amount, trip_distance FROM c)
SELECT dimension, bucket, avg(fare_amount) AS avg_fare, avg(trip_distance) AS avg_distance,
       count(*) AS trip_count
FROM long GROUP BY 1, 2
"""

TRIPS_PER_HOUR_SQL = f"""
SELECT hr AS hour, count(*) AS trip_count FROM ({CLEAN_TRIPS_DERIVED_SQL}) c GROUP BY 1
"""

TIP_BY_DISTANCE_BIN_SQL = f"""
SELECT CASE WHEN trip_distance <= 1 THEN '0-1 mi' WHEN trip_distance <= 3 THEN '1-3 mi'
            WHEN trip_distance <= 5 THEN '3-5 mi' WHEN trip_distance <= 10 THEN '5-10 mi'
            ELSE '10+ mi' END AS distance_bin,
       avg(tip_amount) AS avg_tip
FROM ({CLEAN_TRIPS_SQL}) c GROUP BY 1
"""

PAYMENT_DISTRIBUTION_SQL = f"""
SELECT payment_type, count(*) AS count FROM ({CLEAN_TRIPS_SQL}) c GROUP BY 1
"""

TIP_PERCENTAGE_BY_PASSENGERS_SQL = f"""
SELECT passenger_count,
       avg(CASE WHEN fare_amount > 0 THEN tip_amount / fare_amount * 100 ELSE 0 END)
         AS avg_tip_percentage
FROM ({CLEAN_TRIPS_SQL}) c GROUP BY 1
"""

PASSENGERS_BY_HOUR_SQL = f"""
SELECT hr AS hour, avg(passenger_count) AS avg_passenger_count
FROM ({CLEAN_TRIPS_DERIVED_SQL}) c GROUP BY 1
"""


ZONE_TIP_PROFILE_SQL = f"""
SELECT PULocationID, count(*) AS card_trips,
       avg(CASE WHEN fare_amount > 0 THEN tip_amount / fare_amount * 100 ELSE 0 END) AS avg_tip_percentage
FROM ({CLEAN_TRIPS_SQL}) c WHERE payment_type = 1
GROUP BY 1 HAVING count(*) >= 100
"""


def _matrix_sql(value: str, cast: str, all_days: bool) -> str:
    cells = ",\n  ".join(
        f"CAST({value} FILTER (WHERE hr = {h}) AS {cast}) AS h{h}" for h in range(24)
    )
    if cast == "BIGINT":
        # count() of an empty cell is 0 in SQL; the matrix leaves it empty.
        cells = ",\n  ".join(
            f"CAST(nullif(count(*) FILTER (WHERE hr = {h}), 0) AS BIGINT) AS h{h}"
            for h in range(24)
        )
    body = f"SELECT dname AS day_name,\n  {cells}\nFROM ({CLEAN_TRIPS_DERIVED_SQL}) c GROUP BY 1"
    if not all_days:
        return body
    days = ", ".join(f"('{d}', {i})" for i, d in enumerate(A.DAY_NAMES))
    cols = ", ".join(f"m.h{h}" for h in range(24))
    return (
        f"SELECT d.day_name, {cols} FROM (VALUES {days}) d(day_name, pos) "
        f"LEFT JOIN ({body}) m ON m.day_name = d.day_name ORDER BY d.pos"
    )


REVENUE_MATRIX_SQL = _matrix_sql("sum(total_amount)", "DOUBLE", all_days=False)
DEMAND_MATRIX_SQL = _matrix_sql("count(*)", "BIGINT", all_days=True)


def overall_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean fare and mean distance of all clean trips."""
    return A.overall_averages(clean_trip_table(spark, data_dir))


def ride_type_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean fare, distance, duration and tip of solo and group rides."""
    return A.ride_type_stats(clean_trip_table(spark, data_dir))


def passenger_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean fare, distance, duration and tip per passenger count."""
    return A.passenger_stats(clean_trip_table(spark, data_dir))


def tip_ratio_by_passengers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean per-trip tip/fare ratio per passenger count."""
    return A.tip_ratio_by_passengers(clean_trip_table(spark, data_dir))


def passenger_behaviour_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per passenger count: ride type and mean fare, distance, duration, tip
    and tip ratio.

    The solo/group comparison is combined from the same per-passenger-count
    aggregate (see :func:`tripkit.operators.reports.passenger_behaviour`);
    both tables are written into a new report folder and the per-count table
    is returned, read back.
    """
    sums = workspace.checkpointed(A.passenger_sums(clean_trip_table(spark, data_dir)))
    by_count, by_type = A.passenger_behaviour(sums)
    folder = workspace.run_dir(spark, "passenger_behaviour")
    paths = write_tables({"by_passenger_count": by_count, "by_ride_type": by_type}, folder)
    return spark.read.parquet(paths["by_passenger_count"])


def ride_type_behaviour(spark: SparkSession, data_dir: str) -> DataFrame:
    """The solo/group half of the passenger behaviour report."""
    _, by_type = A.passenger_behaviour(A.passenger_sums(clean_trip_table(spark, data_dir)))
    return by_type


def hourly_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean fare, mean distance and trips per pickup hour."""
    return A.hourly_trends(clean_trip_table(spark, data_dir))


def weekday_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean fare, mean distance and trips per pickup weekday (1 = Sunday)."""
    return A.weekday_trends(clean_trip_table(spark, data_dir))


def monthday_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean fare, mean distance and trips per day of month, pooled over months."""
    return A.monthday_trends(clean_trip_table(spark, data_dir))


def fare_by_passengers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean fare and trips per passenger count."""
    return A.fare_by_passengers(clean_trip_table(spark, data_dir))


def fare_by_vendor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean fare and trips per meter vendor."""
    return A.fare_by_vendor(clean_trip_table(spark, data_dir))


def temporal_trend_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hour, weekday, day-of-month, passenger and vendor trends plus the
    overall means (dimension 'all'), all from one scan."""
    return A.temporal_trends(clean_trip_table(spark, data_dir))


def trips_per_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean trips per pickup hour, for the demand line chart."""
    return A.trips_per_hour(clean_trip_table(spark, data_dir))


def tip_by_distance_bin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean tip per right-closed distance band, bands in natural order."""
    return A.tip_by_distance_bin(clean_trip_table(spark, data_dir))


def payment_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean trips per payment type code, most frequent first."""
    return A.payment_distribution(clean_trip_table(spark, data_dir))


def tip_percentage_by_passengers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean tip as a percentage of fare per passenger count."""
    return A.tip_percentage_by_passengers(clean_trip_table(spark, data_dir))


def passengers_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean passenger count per pickup hour."""
    return A.passengers_by_hour(clean_trip_table(spark, data_dir))


def zone_tip_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean tip percentage of card trips per pickup zone with 100+ card trips."""
    return A.zone_tip_profile(clean_trip_table(spark, data_dir))


def revenue_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total revenue by weekday (rows) and pickup hour (h0..h23)."""
    return A.revenue_matrix(clean_trip_table(spark, data_dir))


def demand_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips by weekday and pickup hour; always seven weekday rows, Monday first."""
    return A.demand_matrix(clean_trip_table(spark, data_dir))


# ------------------------------------------------------------ chart tables


def chart_cells(clean: DataFrame) -> DataFrame:
    """One aggregate holding the numbers behind every reporting chart.

    Each trip expands into one (chart, row_key, col_key) cell per chart and a
    single grouped aggregate sums trips, totals, tips, passengers, tip
    percentages and fares per mile for every cell. One scan and one small
    shuffle replace a separate pass per chart; the result has at most a few
    tens of thousands of rows (the zone pairs), whatever the trip count.
    """
    hour = F.hour(X.PICKUP).cast(T.StringType())
    day = X.day_name_col()
    none = F.lit(None).cast(T.StringType())

    def cell(chart: str, row_key: Column, col_key: Column) -> Column:
        return F.struct(
            F.lit(chart).alias("chart"), row_key.alias("row_key"), col_key.alias("col_key")
        )

    cells = F.array(
        cell("hour", hour, none),
        cell("distance_bin", X.distance_bin_col(), none),
        cell("payment_type", F.col("payment_type").cast(T.StringType()), none),
        cell("passenger_count", F.col("passenger_count").cast(T.StringType()), none),
        cell("day_hour", day, hour),
        cell("route", F.col(PU).cast(T.StringType()), F.col(DO).cast(T.StringType())),
        cell("pickup_zone", F.col(PU).cast(T.StringType()), none),
    )
    return (
        clean.select(
            F.inline(cells),
            F.col("total_amount"),
            F.col("tip_amount"),
            F.col("passenger_count"),
            X.tip_percentage_col().alias("tip_pct"),
            X.fare_per_mile_col().alias("fpm"),
        )
        .groupBy("chart", "row_key", "col_key")
        .agg(
            F.count(F.lit(1)).alias("trips"),
            F.sum("total_amount").alias("revenue"),
            F.avg("tip_amount").alias("avg_tip"),
            F.avg("passenger_count").alias("avg_passengers"),
            F.avg("tip_pct").alias("avg_tip_percentage"),
            F.avg("fpm").alias("avg_fare_per_mile"),
        )
    )


def chart_tables(clean: DataFrame, top_pairs: int = 10, top_edges: int = 20) -> DataFrame:
    """Every table behind the reporting charts, in one long table.

    Columns: ``chart`` (which table), ``row_key``, ``col_key`` and ``value``.
    Charts: trips per hour, mean tip per distance band, trips per payment
    type, mean tip percentage per passenger count, mean passengers per hour,
    revenue and trips by weekday and hour, the top route pairs (heatmap
    cells), pickup zones by mean fare per mile (top 10), and the busiest
    route edges and their vertices (the zone graph).
    """
    cells = workspace.checkpointed(chart_cells(clean))

    def chart(name: str, value: str, out: str | None = None) -> DataFrame:
        return cells.filter(F.col("chart") == name).select(
            F.lit(out or name).alias("chart"),
            "row_key",
            "col_key",
            F.col(value).cast(T.DoubleType()).alias("value"),
        )

    def ranked(name: str, value: str, out: str, k: int) -> DataFrame:
        # Zone ids are ordered numerically for tie-breaks.
        return (
            cells.filter(F.col("chart") == name)
            .orderBy(
                F.desc_nulls_last(value),
                F.col("row_key").cast("int").asc(),
                F.col("col_key").cast("int").asc(),
            )
            .limit(k)
            .select(
                F.lit(out).alias("chart"),
                "row_key",
                "col_key",
                F.col(value).cast(T.DoubleType()).alias("value"),
            )
        )

    edges = ranked("route", "trips", "route_graph_edges", top_edges)
    vertices = (
        edges.select(F.col("row_key").alias("zone"))
        .union(edges.select(F.col("col_key").alias("zone")))
        .distinct()
        .select(
            F.lit("route_graph_vertices").alias("chart"),
            F.col("zone").alias("row_key"),
            F.lit(None).cast(T.StringType()).alias("col_key"),
            F.lit(None).cast(T.DoubleType()).alias("value"),
        )
    )
    parts = [
        chart("hour", "trips", "trips_per_hour"),
        chart("distance_bin", "avg_tip", "tip_by_distance_bin"),
        chart("payment_type", "trips", "payment_distribution"),
        chart("passenger_count", "avg_tip_percentage", "tip_percentage_by_passengers"),
        chart("hour", "avg_passengers", "passengers_by_hour"),
        chart("day_hour", "revenue", "revenue_matrix"),
        chart("day_hour", "trips", "demand_matrix"),
        ranked("route", "trips", "top_route_matrix", top_pairs),
        ranked("pickup_zone", "avg_fare_per_mile", "top_fare_per_mile_zones", 10),
        edges,
        vertices,
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def visual_report_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every table behind the reporting charts, as one long table (see :func:`chart_tables`)."""
    return chart_tables(clean_trip_table(spark, data_dir))


# Jobs of this module that take (spark, data_dir).
JOBS: tuple[str, ...] = (
    "overall_averages",
    "ride_type_stats",
    "passenger_stats",
    "tip_ratio_by_passengers",
    "passenger_behaviour_report",
    "ride_type_behaviour",
    "hourly_trends",
    "weekday_trends",
    "monthday_trends",
    "fare_by_passengers",
    "fare_by_vendor",
    "temporal_trend_report",
    "trips_per_hour",
    "tip_by_distance_bin",
    "payment_distribution",
    "tip_percentage_by_passengers",
    "passengers_by_hour",
    "zone_tip_profile",
    "revenue_matrix",
    "demand_matrix",
    "visual_report_tables",
)
