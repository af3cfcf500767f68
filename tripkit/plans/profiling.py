"""Data-quality and distribution profiles of the trip tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripkit.functions import features as X
from tripkit.operators import profiling as P
from tripkit.plans.cleaning import CLEAN_TRIPS_SQL, RULE_PREDICATES_SQL
from tripkit.plans.tables import clean_trip_table, raw_trips
from tripkit.sources.files import file_inventory as list_files
from tripkit.sources.trips import exact_glob, table_path

_ALL_RULES_SQL = " AND ".join(f"coalesce(({p}), false)" for _, p in RULE_PREDICATES_SQL)

DATASET_SHAPE_SQL = f"""
SELECT 'raw' AS dataset, count(*) AS row_count, CAST(21 AS INTEGER) AS column_count FROM trip_records
UNION ALL
SELECT 'clean', count(*) FILTER (WHERE {_ALL_RULES_SQL}), CAST(21 AS INTEGER) FROM trip_records
"""


def _describe_sql() -> str:
    parts = []
    for ds, src in (("raw", "trip_records"), ("clean", f"({CLEAN_TRIPS_SQL})")):
        for c in P.DESCRIBED_COLUMNS:
            x = f"CAST({c} AS DOUBLE)"
            parts.append(
                f"SELECT '{ds}' AS dataset, '{c}' AS column_name, count({x}) AS count, "
                f"avg({x}) AS mean, stddev_samp({x}) AS stddev, min({x}) AS min, max({x}) AS max "
                f"FROM {src} t"
            )
    return "\nUNION ALL\n".join(parts)


DESCRIBE_COLUMNS_SQL = _describe_sql()


def _skew_sql(source: str, exprs: list[tuple[str, str]]) -> str:
    """Population skewness from central moments, one row per column."""
    parts = []
    for name, expr in exprs:
        parts.append(
            f"""SELECT '{name}' AS column_name,
  (SELECT CASE WHEN count(v) = 0 OR avg((v - m) * (v - m)) = 0 THEN NULL
               ELSE avg((v - m) * (v - m) * (v - m)) / pow(avg((v - m) * (v - m)), 1.5) END
   FROM (SELECT v, avg(v) OVER () AS m FROM (SELECT CAST({expr} AS DOUBLE) AS v FROM {source} s) q
         WHERE v IS NOT NULL) z) AS skewness"""
        )
    return "\nUNION ALL\n".join(parts)


SKEWNESS_PROFILE_SQL = _skew_sql(f"({CLEAN_TRIPS_SQL})", [(c, c) for c in P.SKEW_COLUMNS])


def log_sql(c: str) -> str:
    """DuckDB ln(1 + c), NULL when c <= -1 (as Spark's ``log1p``)."""
    return f"(CASE WHEN {c} > -1 THEN ln(1 + {c}) END)"


def sqrt_log_sql(c: str) -> str:
    """DuckDB sqrt(ln(1 + c)), NaN below zero (as Spark's ``sqrt``)."""
    return f"(CASE WHEN {log_sql(c)} < 0 THEN 'NaN'::DOUBLE ELSE sqrt({log_sql(c)}) END)"


TRANSFORMED_EXPRS_SQL: list[tuple[str, str]] = [
    (f"log_{c}", log_sql(c)) for c in X.LOG_SOURCE_COLUMNS
] + [("sqrt_log_trip_distance", sqrt_log_sql("trip_distance"))]

TRANSFORMED_SKEWNESS_SQL = _skew_sql(f"({CLEAN_TRIPS_SQL})", TRANSFORMED_EXPRS_SQL)

# DuckDB: the five model features of clean trips in long form (non-NULL only).
_FEATURE_EXPR = dict(TRANSFORMED_EXPRS_SQL)
TRANSFORMED_LONG_SQL = "\nUNION ALL\n".join(
    f"SELECT trip_id, '{c}' AS column_name, {_FEATURE_EXPR[c]} AS value FROM ({CLEAN_TRIPS_SQL}) t"
    for c in X.TRANSFORMED_FEATURES
)

IQR_FENCES_SQL = f"""
WITH v AS (SELECT * FROM ({TRANSFORMED_LONG_SQL}) l WHERE value IS NOT NULL),
r AS (SELECT column_name, value,
             row_number() OVER (PARTITION BY column_name ORDER BY value) AS pos,
             count(*) OVER (PARTITION BY column_name) AS n FROM v),
q AS (SELECT column_name,
             max(value) FILTER (WHERE pos = ceil(0.25 * n)) AS q1,
             max(value) FILTER (WHERE pos = ceil(0.75 * n)) AS q3
      FROM r GROUP BY column_name)
SELECT column_name, q1, q3, q3 - q1 AS iqr, q1 - 1.5 * (q3 - q1) AS lower_fence,
       q3 + 1.5 * (q3 - q1) AS upper_fence FROM q
"""

IQR_OUTLIER_SUMMARY_SQL = f"""
WITH f AS ({IQR_FENCES_SQL}),
v AS (SELECT * FROM ({TRANSFORMED_LONG_SQL}) l WHERE value IS NOT NULL)
SELECT f.column_name, f.q1, f.q3, f.iqr, f.lower_fence, f.upper_fence,
       count(*) FILTER (WHERE v.value < f.lower_fence OR v.value > f.upper_fence) AS outlier_count
FROM f JOIN v ON v.column_name = f.column_name
GROUP BY ALL
"""

IQR_OUTLIER_ROWS_SQL = f"""
WITH f AS ({IQR_FENCES_SQL}),
v AS (SELECT * FROM ({TRANSFORMED_LONG_SQL}) l WHERE value IS NOT NULL),
o AS (SELECT v.column_name, v.trip_id, v.value,
             row_number() OVER (PARTITION BY v.column_name ORDER BY v.trip_id) AS rn
      FROM v JOIN f ON v.column_name = f.column_name
      WHERE v.value < f.lower_fence OR v.value > f.upper_fence)
SELECT column_name, trip_id, value FROM o WHERE rn <= 5
"""

_HIST_SPECS_SQL = ", ".join(f"('{c}', {n})" for c, n in P.HISTOGRAM_SPECS)
_LOG_LONG_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, {_FEATURE_EXPR[c]} AS value FROM ({CLEAN_TRIPS_SQL}) t"
    for c in sorted({c for c, _ in P.HISTOGRAM_SPECS})
)

VALUE_HISTOGRAMS_SQL = f"""
WITH v AS (SELECT * FROM ({_LOG_LONG_SQL}) l WHERE value IS NOT NULL),
r AS (SELECT column_name, min(value) AS lo0, max(value) AS hi0 FROM v GROUP BY 1),
g AS (SELECT s.column_name, CAST(s.n_bins AS INTEGER) AS n_bins,
             CASE WHEN lo0 = hi0 THEN lo0 - 0.5 ELSE lo0 END AS lo,
             CASE WHEN lo0 = hi0 THEN hi0 + 0.5 ELSE hi0 END AS hi
      FROM (VALUES {_HIST_SPECS_SQL}) s(column_name, n_bins) JOIN r USING (column_name)),
gw AS (SELECT *, (hi - lo) / n_bins AS w FROM g),
b AS (SELECT gw.column_name, gw.n_bins,
             CAST(least(floor((v.value - gw.lo) / gw.w), gw.n_bins - 1) AS INTEGER) AS bin,
             count(*) AS cnt
      FROM v JOIN gw USING (column_name) GROUP BY 1, 2, 3),
allb AS (SELECT column_name, n_bins, lo, w, CAST(i AS INTEGER) AS bin
         FROM gw, range(0, 50) t(i) WHERE i < n_bins)
SELECT a.column_name, a.n_bins, a.bin, a.lo + a.bin * a.w AS bin_lower,
       a.lo + (a.bin + 1) * a.w AS bin_upper, coalesce(b.cnt, 0) AS count
FROM allb a LEFT JOIN b USING (column_name, n_bins, bin)
"""

PER_FILE_VALIDITY_SQL = f"""
SELECT source_file, count(*) AS rows,
       count(*) FILTER (WHERE coalesce(fare_amount > 0 AND tip_amount >= 0, false)) AS fare_tip_valid_rows,
       count(*) FILTER (WHERE {_ALL_RULES_SQL}) AS clean_rows
FROM trip_records GROUP BY 1
"""


def dataset_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row and column counts of the raw and the cleaned trip table, from one scan."""
    return P.dataset_shape(raw_trips(spark, data_dir))


def describe_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, sample stddev, min and max of seven key columns, raw and cleaned."""
    return P.describe_columns(raw_trips(spark, data_dir))


def skewness_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Population skewness of the continuous trip columns of clean trips."""
    return P.skewness_profile(clean_trip_table(spark, data_dir))


def transformed_skewness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Skewness of the log and square-root-log columns of clean trips."""
    return P.transformed_skewness(clean_trip_table(spark, data_dir))


def _transformed(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.with_transformed(clean_trip_table(spark, data_dir))


def iqr_outlier_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact quartiles, IQR fences and outlier counts of the five model features."""
    return P.iqr_outlier_summary(_transformed(spark, data_dir))


def approx_iqr_outlier_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """As :func:`iqr_outlier_summary` with bounded-memory approximate quartiles."""
    return P.iqr_outlier_summary(_transformed(spark, data_dir), approximate=True)


def iqr_outlier_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five outlying trips with the smallest trip_id for each model feature."""
    return P.iqr_outlier_rows(_transformed(spark, data_dir))


def value_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Equal-width histograms (50 and 30 bins) of the log columns of clean trips."""
    return P.value_histograms(_transformed(spark, data_dir))


def per_file_validity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, positive-fare non-negative-tip rows and clean rows per source file."""
    return P.per_file_validity(raw_trips(spark, data_dir))


def file_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """The trip data files of a data folder with their sizes and totals.

    Works whether ``trip_records.parquet`` is one file or a folder of parts.
    """
    return list_files(spark, exact_glob(table_path(data_dir, "trip_records")), glob="*.parquet")


# Jobs of this module that take (spark, data_dir).
JOBS: tuple[str, ...] = (
    "dataset_shape",
    "describe_columns",
    "skewness_profile",
    "transformed_skewness",
    "iqr_outlier_summary",
    "approx_iqr_outlier_summary",
    "iqr_outlier_rows",
    "value_histograms",
    "per_file_validity",
    "file_inventory",
)
