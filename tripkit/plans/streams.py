"""Streaming jobs run over the tables of a data folder.

Every job has one folder per input in the shared folder. A call processes the
files that arrived since the last one (``availableNow``), then stops; a call
after a crash resumes there. The result is read back from what the job wrote.
Delivered files must not change. Run one call for a job and input at a time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripkit import workspace
from tripkit.plans.cleaning import CLEAN_TRIPS_SQL
from tripkit.plans.routes import VALID_TRIPS_SQL
from tripkit.sources.trips import exact_glob, table_path
from tripkit.streaming import jobs as J
from tripkit.streaming.io import run_to_completion, trip_stream


# DuckDB: trips and revenue per calendar hour of pickup, over clean trips.
HOURLY_DEMAND_SQL = f"""
SELECT date_trunc('hour', tpep_pickup_datetime) AS window_start, count(*) AS trip_count,
       sum(total_amount) AS total_revenue
FROM ({CLEAN_TRIPS_SQL}) c GROUP BY 1
"""

# DuckDB: pickups, dropoffs and their sum for every zone of a valid trip.
ZONE_ACTIVITY_TOTALS_SQL = f"""
WITH p AS (SELECT PULocationID AS LocationID, count(*) AS pickup_count
           FROM ({VALID_TRIPS_SQL}) v GROUP BY 1),
     d AS (SELECT DOLocationID AS LocationID, count(*) AS dropoff_count
           FROM ({VALID_TRIPS_SQL}) v GROUP BY 1)
SELECT coalesce(p.LocationID, d.LocationID) AS LocationID,
       coalesce(pickup_count, 0) AS pickup_count,
       coalesce(dropoff_count, 0) AS dropoff_count,
       coalesce(pickup_count, 0) + coalesce(dropoff_count, 0) AS total_activity
FROM p FULL OUTER JOIN d ON p.LocationID = d.LocationID
"""

# DuckDB: every zone and hour of the year, against the mean of the same hour in
# the eight weeks before.
DEMAND_ALERTS_SQL = f"""
WITH counts AS (
  SELECT PULocationID, date_trunc('hour', tpep_pickup_datetime) AS window_start, count(*) AS n
  FROM ({VALID_TRIPS_SQL}) v WHERE year(tpep_pickup_datetime) = 2024 GROUP BY ALL),
hours AS (
  SELECT PULocationID, window_start
  FROM (SELECT DISTINCT PULocationID FROM counts),
    generate_series(TIMESTAMP '2024-01-01', TIMESTAMP '2024-12-31 23:00:00', INTERVAL 1 HOUR) g(window_start)),
filled AS (
  SELECT PULocationID, window_start, coalesce(n, 0) AS trip_count
  FROM hours LEFT JOIN counts USING (PULocationID, window_start)),
judged AS (
  SELECT *, ({" + ".join(f"lag(trip_count, {168 * w}) OVER zone" for w in range(1, 9))}) / 8 AS usual_count
  FROM filled WINDOW zone AS (PARTITION BY PULocationID ORDER BY window_start))
SELECT *, CASE WHEN trip_count > usual_count THEN 'high' ELSE 'low' END AS alert
FROM judged WHERE abs(trip_count - usual_count) > 3 * sqrt(usual_count + 1)
"""


def _folders(spark: SparkSession, job: str, source: str) -> tuple[str, str]:
    folder = workspace.job_dir(spark, job, source)
    return workspace.join(folder, "output"), workspace.join(folder, "checkpoint")


def stream_clean_trip_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean trip files as a stream; the cleaned table it appended to."""
    source = exact_glob(table_path(data_dir, "trip_records"))
    output, checkpoint = _folders(spark, "stream_clean_trips", source)
    run_to_completion(J.start_clean_stream(spark, source, output, checkpoint))
    return J.read_clean_output(spark, output)


def stream_hourly_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly trips and revenue kept current over a stream of trip files."""
    source = exact_glob(table_path(data_dir, "trip_records"))
    output, checkpoint = _folders(spark, "stream_hourly_demand", source)
    run_to_completion(J.start_hourly_demand_stream(spark, source, output, checkpoint))
    return J.read_hourly_demand(spark, output)


def stream_zone_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pickups, dropoffs and total activity per zone over a stream of trip files."""
    source = exact_glob(table_path(data_dir, "trip_records"))
    output, checkpoint = _folders(spark, "stream_zone_activity", source)
    run_to_completion(J.start_zone_activity_stream(spark, source, output, checkpoint))
    return J.read_zone_activity(spark, output)


def stream_demand_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zones and hours of 2024 with unusual demand, over a stream of trip files."""
    source = exact_glob(table_path(data_dir, "trip_records"))
    output, checkpoint = _folders(spark, "stream_demand_alerts", source)
    run_to_completion(J.start_demand_alert_stream(spark, source, output, checkpoint))
    return J.read_demand_alerts(spark, output, "2024-01-01", "2025-01-01")


def stream_trip_resubmissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current clean trips after a stream of trips, corrections and voids."""
    source = exact_glob(table_path(data_dir, "trip_resubmissions"))
    output, checkpoint = _folders(spark, "stream_resubmissions", source)
    trips = trip_stream(spark, exact_glob(table_path(data_dir, "trip_records")))
    run_to_completion(J.start_resubmission_stream(spark, source, trips, output, checkpoint))
    return J.read_current_trips(spark, output)


# Jobs of this module that take (spark, data_dir).
JOBS: tuple[str, ...] = (
    "stream_clean_trip_records",
    "stream_hourly_demand",
    "stream_zone_activity",
    "stream_demand_alerts",
    "stream_trip_resubmissions",
)
