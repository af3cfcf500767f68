"""The trip cleaning job, its quarantine and its funnel."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripkit import workspace
from tripkit.operators import cleaning as C
from tripkit.plans.tables import raw_trips
from tripkit.schema import TRIP_SCHEMA
from tripkit.sources.trips import read_trips, table_path

OUTCOME = "cleaning_outcome"
OUTCOME_SCHEMA = T.StructType(
    [*TRIP_SCHEMA.fields, *[T.StructField(c, T.StringType()) for c in ("failed_rule", OUTCOME)]]
)
FUNNEL_SCHEMA = "step int, rule string, rows_left long"


def not_nan_sql(col: str) -> str:
    """DuckDB test that a double is not NaN.

    Compares the text form: DuckDB can fold ``isnan`` on a Parquet column to
    false from the file statistics when the query also filters other columns.
    """
    return f"CAST({col} AS VARCHAR) NOT IN ('nan', '-nan')"


# The eight cleaning rules as one DuckDB predicate.
CLEAN_PREDICATE_SQL = f"""
tpep_pickup_datetime IS NOT NULL AND tpep_dropoff_datetime IS NOT NULL
  AND fare_amount IS NOT NULL AND {not_nan_sql('fare_amount')}
  AND PULocationID IS NOT NULL AND DOLocationID IS NOT NULL
  AND trip_distance IS NOT NULL AND {not_nan_sql('trip_distance')}
  AND passenger_count IS NOT NULL
  AND fare_amount > 3 AND fare_amount < 400
  AND trip_distance > 0.62 AND trip_distance < 120
  AND passenger_count > 0 AND passenger_count <= 4
  AND tpep_dropoff_datetime > tpep_pickup_datetime
  AND tolls_amount >= 0 AND tolls_amount < 100
  AND tip_amount >= 0 AND tip_amount < 50
  AND total_amount > 0 AND total_amount < 500
"""

# Clean trips in DuckDB SQL over a ``trip_records`` view.
CLEAN_TRIPS_SQL = f"SELECT * FROM trip_records WHERE {CLEAN_PREDICATE_SQL}"

# Each rule as a DuckDB predicate, in order (NULL is read as failure).
RULE_PREDICATES_SQL: tuple[tuple[str, str], ...] = (
    (
        "required_columns",
        "tpep_pickup_datetime IS NOT NULL AND tpep_dropoff_datetime IS NOT NULL"
        f" AND fare_amount IS NOT NULL AND {not_nan_sql('fare_amount')}"
        " AND PULocationID IS NOT NULL AND DOLocationID IS NOT NULL"
        f" AND trip_distance IS NOT NULL AND {not_nan_sql('trip_distance')}"
        " AND passenger_count IS NOT NULL",
    ),
    ("fare", "fare_amount > 3 AND fare_amount < 400"),
    ("distance", "trip_distance > 0.62 AND trip_distance < 120"),
    ("passengers", "passenger_count > 0 AND passenger_count <= 4"),
    ("chronology", "tpep_dropoff_datetime > tpep_pickup_datetime"),
    ("tolls", "tolls_amount >= 0 AND tolls_amount < 100"),
    ("tip", "tip_amount >= 0 AND tip_amount < 50"),
    ("total", "total_amount > 0 AND total_amount < 500"),
)


def _cumulative_sql(k: int) -> str:
    return " AND ".join(f"coalesce(({p}), false)" for _, p in RULE_PREDICATES_SQL[:k])


CLEANING_FUNNEL_SQL = (
    "SELECT * FROM (\n  SELECT CAST(0 AS INTEGER) AS step, 'raw' AS rule, count(*) AS rows_left FROM trip_records\n"
    + "".join(
        f"  UNION ALL SELECT CAST({i} AS INTEGER), '{name}', count(*) FILTER (WHERE {_cumulative_sql(i)}) FROM trip_records\n"
        for i, (name, _) in enumerate(RULE_PREDICATES_SQL, start=1)
    )
    + ") ORDER BY step"
)

CLEANING_FUNNEL_BY_FILE_SQL = (
    "SELECT source_file, CAST(0 AS INTEGER) AS step, 'raw' AS rule, count(*) AS rows_left\n"
    "FROM trip_records GROUP BY source_file\n"
    + "".join(
        f"UNION ALL SELECT source_file, CAST({i} AS INTEGER), '{name}', "
        f"count(*) FILTER (WHERE {_cumulative_sql(i)}) FROM trip_records GROUP BY source_file\n"
        for i, (name, _) in enumerate(RULE_PREDICATES_SQL, start=1)
    )
)

QUARANTINE_REJECTED_TRIPS_SQL = (
    "SELECT * FROM (SELECT *, CASE\n"
    + "".join(
        f"    WHEN NOT coalesce(({p}), false) THEN '{name}'\n" for name, p in RULE_PREDICATES_SQL
    )
    + "  END AS failed_rule FROM trip_records) WHERE failed_rule IS NOT NULL"
)


@dataclass
class CleaningRun:
    """Where a cleaning run wrote its tables."""

    trips_path: str
    funnel_path: str

    def _rows(self, spark: SparkSession, outcome: str) -> DataFrame:
        rows = spark.read.schema(OUTCOME_SCHEMA).parquet(self.trips_path)
        return rows.filter(F.col(OUTCOME) == outcome).drop(OUTCOME)

    def clean(self, spark: SparkSession) -> DataFrame:
        return self._rows(spark, "clean").drop("failed_rule")

    def quarantine(self, spark: SparkSession) -> DataFrame:
        """Rejected rows with the first rule each one failed."""
        return self._rows(spark, "rejected")

    def funnel(self, spark: SparkSession) -> DataFrame:
        """``step``, ``rule`` and ``rows_left``, raw input first."""
        return spark.read.schema(FUNNEL_SCHEMA).parquet(self.funnel_path)


def run_trip_cleaning(
    spark: SparkSession,
    input_paths: Sequence[str],
    output_root: str,
    rules: Sequence[C.Rule] = C.DEFAULT_RULES,
    glob: str | None = None,
) -> CleaningRun:
    """Clean raw trip files into the new folder ``output_root`` in one pass.

    The raw files are read once with the declared schema. The trips are
    written once, split into ``clean`` and ``rejected``, so every task writes
    two files at most; rejected rows carry the first rule they fail. The
    funnel (rows left after each cumulative rule) is observed during the same
    write and stored as a small table beside them. An existing folder is an
    error: earlier output is never deleted.
    """
    raw = read_trips(spark, *input_paths, glob=glob)
    observation = Observation("cleaning_funnel")
    failed = raw.observe(observation, *C.funnel_counts(rules)).withColumn(
        "failed_rule", C.failed_rule_col(rules)
    )
    outcome = F.when(F.col("failed_rule").isNull(), "clean").otherwise("rejected")
    trips = workspace.join(output_root, "trips")
    failed.withColumn(OUTCOME, outcome).write.partitionBy(OUTCOME).parquet(trips)
    run = CleaningRun(
        trips_path=trips,
        funnel_path=workspace.join(output_root, "funnel"),
    )
    funnel = C.funnel_from_counts(observation.get, rules)
    spark.createDataFrame(funnel, FUNNEL_SCHEMA).coalesce(1).write.parquet(run.funnel_path)
    return run


def _clean_folder(spark: SparkSession, data_dir: str) -> CleaningRun:
    source = table_path(data_dir, "trip_records")
    return run_trip_cleaning(spark, [source], workspace.run_dir(spark, "clean_trips"))


def clean_trip_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean ``trip_records`` into a new table and return that table.

    Runs :func:`run_trip_cleaning` into a fresh folder of the shared folder,
    which also holds the quarantine and the funnel.
    """
    return _clean_folder(spark, data_dir).clean(spark)


def quarantine_rejected_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the cleaning job and return the quarantine it wrote: every rejected
    raw trip with the first cleaning rule it fails."""
    return _clean_folder(spark, data_dir).quarantine(spark)


def cleaning_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows left after each cumulative cleaning rule, raw input first."""
    return C.cleaning_funnel(raw_trips(spark, data_dir))


def cleaning_funnel_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaning funnel of every source file."""
    return C.cleaning_funnel_by_file(raw_trips(spark, data_dir))


# Jobs of this module that take (spark, data_dir).
JOBS: tuple[str, ...] = (
    "clean_trip_records",
    "quarantine_rejected_trips",
    "cleaning_funnel",
    "cleaning_funnel_by_file",
)
