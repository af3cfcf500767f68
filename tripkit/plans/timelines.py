"""Waits, trips under way, demand bursts and the revenue cube of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripkit.operators import timelines as T
from tripkit.plans.cleaning import CLEAN_TRIPS_SQL
from tripkit.plans.routes import VALID_TRIPS_SQL
from tripkit.plans.tables import clean_trip_table, valid_trip_table

NEXT_PICKUP_WAIT_SQL = f"""
WITH pickups AS (SELECT DISTINCT PULocationID AS zone, tpep_pickup_datetime AS next_pickup FROM ({VALID_TRIPS_SQL}))
SELECT trip_id, DOLocationID, tpep_dropoff_datetime, next_pickup,
  date_diff('second', tpep_dropoff_datetime, next_pickup) / 60 AS wait_minutes
FROM (SELECT * FROM ({VALID_TRIPS_SQL}) WHERE DOLocationID NOT IN (264, 265)) v
ASOF LEFT JOIN pickups p ON v.DOLocationID = p.zone AND v.tpep_dropoff_datetime <= p.next_pickup
"""

# Every start is counted against all trips of its zone and date.
TRIPS_UNDER_WAY_SQL = f"""
WITH days AS (
  SELECT PULocationID, tpep_pickup_datetime AS p, tpep_dropoff_datetime AS d,
    unnest(generate_series(date_trunc('day', tpep_pickup_datetime)::TIMESTAMP,
      date_trunc('day', tpep_dropoff_datetime - INTERVAL 1 MICROSECOND)::TIMESTAMP, INTERVAL 1 DAY)) AS day
  FROM ({VALID_TRIPS_SQL})),
starts AS (SELECT DISTINCT PULocationID, day, greatest(p, day) AS moment FROM days),
counts AS (
  SELECT s.PULocationID, s.day, s.moment, count(*) AS n FROM starts s
  JOIN days t ON t.PULocationID = s.PULocationID AND t.day = s.day AND t.p <= s.moment AND t.d > s.moment GROUP BY ALL)
SELECT PULocationID, CAST(day AS DATE) AS trip_date, n AS peak_trips, moment AS peak_start FROM counts
QUALIFY row_number() OVER (PARTITION BY PULocationID, day ORDER BY n DESC, moment) = 1
"""

DEMAND_BURSTS_SQL = f"""
WITH gaps AS (
  SELECT PULocationID, tpep_pickup_datetime AS t, lag(t) OVER (PARTITION BY PULocationID ORDER BY t) AS before
  FROM (SELECT PULocationID, tpep_pickup_datetime FROM ({VALID_TRIPS_SQL}))),
numbered AS (
  SELECT PULocationID, t, count(*) FILTER (WHERE before IS NULL OR t > before + INTERVAL 5 MINUTE)
    OVER (PARTITION BY PULocationID ORDER BY t) AS burst FROM gaps)
SELECT PULocationID, min(t) AS first_pickup, max(t) AS last_pickup, count(*) AS trip_count
FROM numbered GROUP BY PULocationID, burst
"""

REVENUE_CUBE_SQL = f"""
SELECT CAST(date_trunc('month', tpep_pickup_datetime) AS DATE) AS pickup_month, VendorID, payment_type,
  count(*) AS trip_count, sum(total_amount) AS total_revenue
FROM ({CLEAN_TRIPS_SQL}) GROUP BY CUBE (1, 2, 3)
"""


def next_pickup_wait(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long after each dropoff the next pickup in that zone starts."""
    return T.next_pickup_wait(valid_trip_table(spark, data_dir))


def trips_under_way(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most trips under way at once, per pickup zone and date."""
    return T.trips_under_way(valid_trip_table(spark, data_dir))


def demand_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of pickups in a zone without a gap of more than five minutes."""
    return T.demand_bursts(valid_trip_table(spark, data_dir))


def revenue_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue by month, vendor and payment type with all subtotals."""
    return T.revenue_cube(clean_trip_table(spark, data_dir))


# Jobs of this module that take (spark, data_dir).
JOBS: tuple[str, ...] = ("next_pickup_wait", "trips_under_way", "demand_bursts", "revenue_cube")
