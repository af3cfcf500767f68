"""Audits of the trip table, and unusual times and places."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripkit.operators import audits as A
from tripkit.plans.cleaning import CLEAN_TRIPS_SQL
from tripkit.plans.tables import clean_trip_table, valid_trip_table
from tripkit.schema import TRIP_COLUMNS

DUPLICATE_TRIP_GROUPS_SQL = f"""
SELECT min(trip_id) AS first_trip_id, count(*) AS copies FROM ({CLEAN_TRIPS_SQL})
GROUP BY {", ".join(c for c in TRIP_COLUMNS if c != "trip_id")} HAVING count(*) > 1
"""

IMPLAUSIBLE_SPEED_TRIPS_SQL = f"""
WITH timed AS (
  SELECT *, (epoch(date_trunc('second', tpep_dropoff_datetime))
           - epoch(date_trunc('second', tpep_pickup_datetime))) / 60 AS minutes FROM ({CLEAN_TRIPS_SQL})),
speeds AS (SELECT *, CASE WHEN minutes > 0 THEN trip_distance / (minutes / 60) END AS speed_mph FROM timed)
SELECT * EXCLUDE (minutes), CASE WHEN minutes = 0 OR speed_mph > 80 THEN 'too_fast' ELSE 'too_slow' END AS reason
FROM speeds WHERE minutes = 0 OR speed_mph > 80 OR (speed_mph < 1 AND minutes > 10)
"""

TIP_GENEROSITY_BY_TIME_SQL = f"""
SELECT CAST(dayofweek(tpep_pickup_datetime) + 1 AS INTEGER) AS day_of_week,
  CAST(hour(tpep_pickup_datetime) AS INTEGER) AS hour,
  count(*) AS trip_count, avg(tip_amount / fare_amount * 100) AS avg_tip_percentage
FROM ({CLEAN_TRIPS_SQL}) WHERE payment_type = 1 GROUP BY ALL
"""

ZONE_TAXI_BALANCE_SQL = f"""
WITH valid AS (SELECT * FROM ({CLEAN_TRIPS_SQL}) WHERE PULocationID > 0 AND DOLocationID > 0),
moves AS (
  SELECT PULocationID AS LocationID, hour(tpep_pickup_datetime) AS hour, 1 AS departs FROM valid
  UNION ALL SELECT DOLocationID, hour(tpep_dropoff_datetime), 0 FROM valid)
SELECT LocationID, CAST(hour AS INTEGER) AS hour, CAST(sum(departs) AS BIGINT) AS pickup_count,
  CAST(sum(1 - departs) AS BIGINT) AS dropoff_count, CAST(sum(1 - 2 * departs) AS BIGINT) AS net_arrivals
FROM moves GROUP BY ALL
"""

UNUSUAL_DEMAND_DAYS_SQL = f"""
WITH days AS (
  SELECT CAST(d AS DATE) AS trip_date, CAST(dayofweek(d) + 1 AS INTEGER) AS day_of_week, count(trip_id) AS trip_count
  FROM generate_series(TIMESTAMP '2024-01-01', TIMESTAMP '2024-12-31', INTERVAL 1 DAY) s(d)
  LEFT JOIN ({CLEAN_TRIPS_SQL}) ON CAST(tpep_pickup_datetime AS DATE) = CAST(d AS DATE) GROUP BY d),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY day_of_week ORDER BY trip_count) AS place,
    count(*) OVER (PARTITION BY day_of_week) AS n FROM days),
quartiles AS (
  SELECT day_of_week, max(trip_count) FILTER (WHERE place = ceil(0.25 * n)) AS q1,
    max(trip_count) FILTER (WHERE place = ceil(0.75 * n)) AS q3 FROM ranked GROUP BY day_of_week),
fences AS (SELECT day_of_week, q1 - 1.5::DOUBLE * (q3 - q1) AS low, q3 + 1.5::DOUBLE * (q3 - q1) AS high FROM quartiles)
SELECT trip_date, day_of_week, trip_count, low AS lower_fence, high AS upper_fence,
  CASE WHEN trip_count > high THEN 'high' WHEN trip_count < low THEN 'low' ELSE 'normal' END AS demand
FROM days JOIN fences USING (day_of_week)
"""

# Each file's rows beside those of all files before it, in the order of values.
FEATURE_DRIFT_BY_FILE_SQL = f"""
WITH clean AS ({CLEAN_TRIPS_SQL}),
long AS (
  {" UNION ALL ".join(f"SELECT source_file, '{c}' AS column_name, nullif({c}::DOUBLE::VARCHAR, 'nan')::DOUBLE AS x FROM clean" for c in A.DRIFT_COLUMNS)}),
files AS (SELECT DISTINCT source_file AS file FROM clean),
sides AS (
  SELECT file, column_name, x, source_file = file AS own FROM long JOIN files ON source_file <= file
  WHERE file > (SELECT min(file) FROM files)),
shares AS (
  SELECT *, abs(
    count(x) FILTER (WHERE own) OVER so_far / nullif(count(x) FILTER (WHERE own) OVER whole, 0)
    - count(x) FILTER (WHERE NOT own) OVER so_far / nullif(count(x) FILTER (WHERE NOT own) OVER whole, 0)) AS gap
  FROM sides WINDOW whole AS (PARTITION BY file, column_name), so_far AS (PARTITION BY file, column_name ORDER BY x))
SELECT file AS source_file, column_name, count(x) FILTER (WHERE own) AS file_count,
  count(x) FILTER (WHERE NOT own) AS earlier_count, max(gap) AS drift
FROM shares GROUP BY ALL
"""


def duplicate_trip_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of clean trips that were delivered more than once."""
    return A.duplicate_trip_groups(clean_trip_table(spark, data_dir))


def implausible_speed_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean trips whose mean speed is impossible, with the reason."""
    return A.implausible_speed_trips(clean_trip_table(spark, data_dir))


def tip_generosity_by_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean tip percentage of card trips per pickup weekday and hour."""
    return A.tip_generosity_by_time(clean_trip_table(spark, data_dir))


def zone_taxi_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where taxis pile up or run short: arrivals less departures per zone and hour."""
    return A.zone_taxi_balance(valid_trip_table(spark, data_dir))


def unusual_demand_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dates of 2024 with unusually many or few trips for their weekday."""
    return A.unusual_demand_days(clean_trip_table(spark, data_dir), spark)


def forecast_zone_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips per zone and hour of December 2024, forecast from the months before."""
    return A.forecast_zone_demand(valid_trip_table(spark, data_dir), "2024-01-01", "2024-12-01", "2025-01-01")


def feature_drift_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each monthly file's trip features moved away from the months before."""
    return A.feature_drift_by_file(clean_trip_table(spark, data_dir))


# Jobs of this module that take (spark, data_dir).
JOBS: tuple[str, ...] = (
    "duplicate_trip_groups",
    "implausible_speed_trips",
    "tip_generosity_by_time",
    "zone_taxi_balance",
    "unusual_demand_days",
    "forecast_zone_demand",
    "feature_drift_by_file",
)
