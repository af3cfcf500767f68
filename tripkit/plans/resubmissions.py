"""Applying later corrections and voids to the trip table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripkit import workspace
from tripkit.operators.cleaning import clean_trips
from tripkit.operators.resubmissions import apply_resubmissions, known_on, trip_history
from tripkit.plans.cleaning import CLEAN_PREDICATE_SQL
from tripkit.plans.tables import raw_trips, resubmissions
from tripkit.schema import TRIP_SCHEMA, TRIP_VALUE_COLUMNS
from tripkit.sources.trips import read_resubmissions, read_trips, table_path

_VALUES_SQL = ",\n  ".join(
    f"CASE WHEN l.change_kind = 'correction' THEN l.{c} ELSE t.{c} END AS {c}"
    for c in TRIP_VALUE_COLUMNS
)

# DuckDB: latest message per trip, merged into trip_records, then cleaned.
APPLY_TRIP_RESUBMISSIONS_SQL = f"""
WITH m AS (SELECT DISTINCT * FROM trip_resubmissions WHERE change_kind IN ('correction', 'void')),
l AS (SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY trip_id ORDER BY received_at DESC) AS rn FROM m) x
      WHERE rn = 1),
merged AS (
  SELECT coalesce(t.trip_id, l.trip_id) AS trip_id,
  {_VALUES_SQL},
  t.source_file
  FROM trip_records t FULL OUTER JOIN l ON t.trip_id = l.trip_id
  WHERE coalesce(l.change_kind, '') <> 'void'
    AND (t.trip_id IS NOT NULL OR l.change_kind = 'correction'))
SELECT * FROM merged WHERE {CLEAN_PREDICATE_SQL}
"""

# The latest message of each trip before February 2025, and the first one after.
TRIPS_AS_KNOWN_ON_SQL = f"""
WITH m AS (SELECT DISTINCT * FROM trip_resubmissions WHERE change_kind IN ('correction', 'void')),
l AS (SELECT * FROM m WHERE received_at < TIMESTAMP '2025-02-01'
      QUALIFY row_number() OVER (PARTITION BY trip_id ORDER BY received_at DESC) = 1),
later AS (SELECT trip_id, min(received_at) AS known_until FROM m
          WHERE received_at >= TIMESTAMP '2025-02-01' GROUP BY trip_id),
merged AS (
  SELECT coalesce(t.trip_id, l.trip_id) AS trip_id,
  {_VALUES_SQL},
  t.source_file, l.received_at AS known_since
  FROM trip_records t FULL OUTER JOIN l ON t.trip_id = l.trip_id
  WHERE coalesce(l.change_kind, '') <> 'void')
SELECT merged.*, known_until FROM merged LEFT JOIN later USING (trip_id)
"""


def current_clean_trips(trips: DataFrame, messages: DataFrame) -> DataFrame:
    """Clean trips after applying the latest message of each trip."""
    return clean_trips(apply_resubmissions(trips, messages))


def run_resubmission_merge(
    spark: SparkSession,
    trips_path: str,
    messages_path: str,
    output_path: str,
) -> DataFrame:
    """Merge messages into the trips, clean, and write the result as Parquet.

    The output is a function of the inputs alone: running again with the same
    messages writes the same table. An existing ``output_path`` is an error.
    """
    merged = current_clean_trips(
        read_trips(spark, trips_path), read_resubmissions(spark, messages_path)
    )
    merged.write.parquet(output_path)
    return spark.read.schema(TRIP_SCHEMA).parquet(output_path)


def apply_trip_resubmissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current clean trips of a data folder, written to a new table."""
    out = workspace.join(workspace.run_dir(spark, "current_trips"), "trips")
    trips, messages = (table_path(data_dir, t) for t in ("trip_records", "trip_resubmissions"))
    return run_resubmission_merge(spark, trips, messages, out)


def write_trip_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """All versions of the folder's trips, written to a new table. It answers
    how the trips stood on any day without another look at the messages."""
    out = workspace.run_dir(spark, "trip_history")
    history = trip_history(raw_trips(spark, data_dir), resubmissions(spark, data_dir))
    history.write.parquet(out)
    return spark.read.schema(history.schema).parquet(out)


def trips_as_known_on(spark: SparkSession, data_dir: str, day: str = "2025-01-31") -> DataFrame:
    """The trip table as it stood at the end of ``day``, before later messages."""
    return known_on(write_trip_history(spark, data_dir), day)


# Jobs of this module that take (spark, data_dir).
JOBS: tuple[str, ...] = (
    "apply_trip_resubmissions",
    "trips_as_known_on",
)
