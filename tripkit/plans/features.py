"""Per-trip derived features, samples and previews."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripkit.functions import features as X
from tripkit.operators import sampling as S
from tripkit.plans.cleaning import CLEAN_TRIPS_SQL
from tripkit.plans.profiling import log_sql, sqrt_log_sql
from tripkit.plans.tables import clean_trip_table, raw_trips

_DUR_SQL = "date_diff('second', tpep_pickup_datetime, tpep_dropoff_datetime) / 60.0"

TRIP_CALENDAR_FEATURES_SQL = f"""
SELECT trip_id, {_DUR_SQL} AS trip_duration_minutes,
  CAST(hour(tpep_pickup_datetime) AS INTEGER) AS pickup_hour,
  CAST(dayofweek(tpep_pickup_datetime) + 1 AS INTEGER) AS pickup_dayofweek,
  CAST(day(tpep_pickup_datetime) AS INTEGER) AS pickup_dayofmonth,
  CAST(month(tpep_pickup_datetime) AS INTEGER) AS pickup_month,
  strftime(tpep_pickup_datetime, '%a') AS day_name,
  CASE WHEN dayofweek(tpep_pickup_datetime) + 1 IN (6, 7) THEN 1 ELSE 0 END AS is_weekend,
  CASE WHEN hour(tpep_pickup_datetime) < 6 OR hour(tpep_pickup_datetime) >= 22 THEN 1 ELSE 0 END
    AS is_night
FROM trip_records
"""

TRIP_CATEGORY_FEATURES_SQL = """
SELECT trip_id,
  CASE WHEN passenger_count = 1 THEN 'Solo' ELSE 'Group' END AS ride_type,
  CASE WHEN trip_distance <= 1 THEN '0-1 mi' WHEN trip_distance <= 3 THEN '1-3 mi'
       WHEN trip_distance <= 5 THEN '3-5 mi' WHEN trip_distance <= 10 THEN '5-10 mi'
       ELSE '10+ mi' END AS distance_bin,
  CASE WHEN PULocationID IN (1, 132, 138, 140) OR DOLocationID IN (1, 132, 138, 140)
       THEN 1 ELSE 0 END AS is_airport_trip,
  CASE WHEN PULocationID = DOLocationID THEN 1 ELSE 0 END AS is_same_zone,
  CASE WHEN store_and_fwd_flag = 'Y' THEN 1 ELSE 0 END AS store_and_fwd_flag_numeric
FROM trip_records
"""

TRIP_RATIO_FEATURES_SQL = f"""
SELECT trip_id,
  CASE WHEN fare_amount <> 0 THEN tip_amount / fare_amount END AS tip_ratio,
  CASE WHEN fare_amount > 0 THEN tip_amount / fare_amount * 100 ELSE 0 END AS tip_percentage,
  CASE WHEN trip_distance <> 0 THEN tip_amount / trip_distance ELSE 0 END AS tip_per_mile,
  CASE WHEN fare_amount <> 0 THEN tip_amount / fare_amount ELSE 0 END AS tip_percent_fare,
  CASE WHEN ({_DUR_SQL}) <> 0 THEN fare_amount / ({_DUR_SQL}) ELSE 0 END AS fare_per_minute,
  CASE WHEN trip_distance + 0.01 <> 0 THEN fare_amount / (trip_distance + 0.01) END AS fare_per_mile
FROM trip_records
"""

TRIP_TRANSFORMED_FEATURES_SQL = f"""
SELECT trip_id,
  {log_sql('trip_distance')} AS log_trip_distance,
  {log_sql('fare_amount')} AS log_fare_amount,
  {log_sql('tolls_amount')} AS log_tolls_amount,
  {log_sql('Airport_fee')} AS log_Airport_fee,
  {log_sql('passenger_count')} AS log_passenger_count,
  {sqrt_log_sql('trip_distance')} AS sqrt_log_trip_distance,
  fare_amount * trip_distance AS fare_x_distance,
  ({_DUR_SQL}) * trip_distance AS duration_x_distance
FROM trip_records
"""

PREVIEW_TRIPS_SQL = f"""
SELECT trip_id, tip_amount FROM ({CLEAN_TRIPS_SQL}) c ORDER BY trip_id LIMIT 50
"""


def trip_calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Duration and calendar features of every trip."""
    df = X.calendar_features(X.trip_duration(raw_trips(spark, data_dir)))
    return df.select(
        "trip_id",
        "trip_duration_minutes",
        "pickup_hour",
        "pickup_dayofweek",
        "pickup_dayofmonth",
        "pickup_month",
        "day_name",
        "is_weekend",
        "is_night",
    )


def trip_category_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ride type, distance band and the airport, same-zone and store-and-forward flags of every trip."""
    df = X.category_features(raw_trips(spark, data_dir))
    return df.select(
        "trip_id",
        "ride_type",
        "distance_bin",
        "is_airport_trip",
        "is_same_zone",
        "store_and_fwd_flag_numeric",
    )


def trip_ratio_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tip and fare ratios of every trip, each with its own zero and NULL guard."""
    df = X.ratio_features(X.trip_duration(raw_trips(spark, data_dir)))
    return df.select(
        "trip_id",
        "tip_ratio",
        "tip_percentage",
        "tip_per_mile",
        "tip_percent_fare",
        "fare_per_minute",
        "fare_per_mile",
    )


def trip_transformed_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log, square-root-log and interaction features of every trip."""
    df = X.transformed_features(raw_trips(spark, data_dir))
    return df.select(
        "trip_id",
        *[f"log_{c}" for c in X.LOG_SOURCE_COLUMNS],
        "sqrt_log_trip_distance",
        "fare_x_distance",
        "duration_x_distance",
    )


def sample_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """A repeatable 10% sample of clean trips, keyed on trip_id (seed 42)."""
    return S.sample_rows(clean_trip_table(spark, data_dir), fraction=0.1, seed=42, key="trip_id")


def fare_distance_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """A 0.1% sample of (distance, fare) pairs for a scatter plot."""
    return S.fare_distance_sample(
        clean_trip_table(spark, data_dir), fraction=0.001, seed=42, key="trip_id"
    )


def preview_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 50 clean trips with the smallest trip_id: trip_id and tip."""
    return S.preview_rows(
        clean_trip_table(spark, data_dir), ["trip_id", "tip_amount"], n=50, key="trip_id"
    )


# Jobs of this module that take (spark, data_dir).
JOBS: tuple[str, ...] = (
    "trip_calendar_features",
    "trip_category_features",
    "trip_ratio_features",
    "trip_transformed_features",
    "sample_trips",
    "fare_distance_sample",
    "preview_trips",
)
