"""Data-quality and distribution profiles.

Profiles that cover several columns compute all of them in one aggregate over
one scan, then turn the single result row into one row per column. Nothing
here collects rows to the driver: quartile fences and histogram ranges stay
in small DataFrames that are joined back (one row per column, broadcast).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripkit.functions import features as X
from tripkit.operators.cleaning import (
    DEFAULT_RULES,
    Rule,
    fare_tip_valid_col,
    is_clean_col,
)
from tripkit.schema import DO, PU

DESCRIBED_COLUMNS: tuple[str, ...] = (
    "fare_amount",
    "trip_distance",
    "passenger_count",
    PU,
    DO,
    "tolls_amount",
    "tip_amount",
)
SKEW_COLUMNS: tuple[str, ...] = (
    "passenger_count",
    "trip_distance",
    "fare_amount",
    "tolls_amount",
    "extra",
    "mta_tax",
    "improvement_surcharge",
    "congestion_surcharge",
    "Airport_fee",
)
LOG_COLUMNS: tuple[str, ...] = tuple(f"log_{c}" for c in X.LOG_SOURCE_COLUMNS)
TRANSFORMED_SKEW_COLUMNS: tuple[str, ...] = LOG_COLUMNS + ("sqrt_log_trip_distance",)
# Histogram specifications: (column, number of bins).
HISTOGRAM_SPECS: tuple[tuple[str, int], ...] = (
    ("log_trip_distance", 50),
    ("log_tolls_amount", 50),
    ("log_Airport_fee", 50),
    ("log_passenger_count", 50),
    ("log_tolls_amount", 30),
    ("log_Airport_fee", 30),
    ("log_passenger_count", 30),
)


def _rows_from_struct_array(one_row: DataFrame, structs: list[Column]) -> DataFrame:
    return one_row.select(F.inline(F.array(*structs)))


def dataset_shape(raw: DataFrame, rules: Sequence[Rule] = DEFAULT_RULES) -> DataFrame:
    """Row and column counts of the raw and the cleaned table, from one scan."""
    n_cols = len(raw.columns)
    counts = raw.agg(
        F.count(F.lit(1)).alias("raw"), F.count_if(is_clean_col(rules)).alias("clean")
    )
    return _rows_from_struct_array(
        counts,
        [
            F.struct(
                F.lit(name).alias("dataset"),
                F.col(name).alias("row_count"),
                F.lit(n_cols).cast(T.IntegerType()).alias("column_count"),
            )
            for name in ("raw", "clean")
        ],
    )


def describe_columns(
    raw: DataFrame,
    cols: Sequence[str] = DESCRIBED_COLUMNS,
    rules: Sequence[Rule] = DEFAULT_RULES,
) -> DataFrame:
    """Count, mean, sample stddev, min and max per column, raw and clean.

    Both datasets come from one scan: clean statistics aggregate only rows
    that pass every rule. Unlike ``DataFrame.describe`` the statistics stay
    numeric. NaN is a value: it makes mean and stddev NaN and is the maximum.
    """
    names = F.array(F.lit("raw"), F.lit("clean"))
    values = raw.select(
        F.explode(F.when(is_clean_col(rules), names).otherwise(F.slice(names, 1, 1))).alias("dataset"),
        *[F.col(c).cast("double").alias(c) for c in cols],
    )
    stats = values.groupBy("dataset").agg(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                F.count(c).alias("count"),
                F.avg(c).alias("mean"),
                F.stddev_samp(c).alias("stddev"),
                F.min(c).alias("min"),
                F.max(c).alias("max"),
            ).alias(f"of_{c}")
            for c in cols
        ]
    )
    described = stats.select("dataset", F.inline(F.array(*[f"of_{c}" for c in cols])))
    # Datasets without rows are described too.
    wanted = raw.sparkSession.range(1).select(
        F.explode(names).alias("dataset"), F.array(*[F.lit(c) for c in cols]).alias("columns")
    )
    wanted = wanted.select("dataset", F.explode("columns").alias("column_name"))
    return wanted.join(described, ["dataset", "column_name"], "left").select(
        "dataset",
        "column_name",
        F.coalesce("count", F.lit(0).cast("long")).alias("count"),
        "mean",
        "stddev",
        "min",
        "max",
    )


def location_quality(clean: DataFrame) -> DataFrame:
    """Trips with NULL-or-zero pickup zone, NULL-or-zero dropoff zone, and
    trips with both zones valid (non-NULL and positive)."""
    pu, do = F.col(PU), F.col(DO)
    return clean.agg(
        F.count_if(pu.isNull() | (pu == 0)).alias("null_or_zero_pickup"),
        F.count_if(do.isNull() | (do == 0)).alias("null_or_zero_dropoff"),
        F.count_if(pu.isNotNull() & do.isNotNull() & (pu > 0) & (do > 0)).alias("valid_trips"),
    )


def skewness_profile(df: DataFrame, cols: Sequence[str] = SKEW_COLUMNS) -> DataFrame:
    """Population skewness m3 / m2^1.5 of each column, one row per column.

    NULL for a column without values or with zero variance.
    """
    one = df.agg(*[F.skewness(F.col(c).cast("double")).alias(c) for c in cols])
    return _rows_from_struct_array(
        one,
        [F.struct(F.lit(c).alias("column_name"), F.col(c).alias("skewness")) for c in cols],
    )


def with_transformed(df: DataFrame) -> DataFrame:
    """Add the five log columns and ``sqrt_log_trip_distance``."""
    return X.sqrt_log_distance(X.log_features(df))


def transformed_skewness(clean: DataFrame) -> DataFrame:
    """Skewness of the log columns and the square-root-log distance."""
    return skewness_profile(with_transformed(clean), TRANSFORMED_SKEW_COLUMNS)


def long_values(df: DataFrame, cols: Sequence[str], keep: Sequence[str] = ()) -> DataFrame:
    """Stack ``cols`` into (column_name, value) rows, dropping NULL values.

    Each input row yields one output row per column inside the scan stage;
    nothing is materialised.
    """
    pairs = F.array(
        *[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("value")) for c in cols]
    )
    return df.select(*keep, F.inline(pairs)).filter(F.col("value").isNotNull())


def _fences(q: DataFrame, k: float) -> DataFrame:
    iqr = F.col("q3") - F.col("q1")
    return q.select(
        "column_name",
        "q1",
        "q3",
        iqr.alias("iqr"),
        (F.col("q1") - F.lit(k) * iqr).alias("lower_fence"),
        (F.col("q3") + F.lit(k) * iqr).alias("upper_fence"),
    )


def quartile_fences(
    df: DataFrame,
    cols: Sequence[str] = X.TRANSFORMED_FEATURES,
    k: float = 1.5,
    approximate: bool = False,
    accuracy: int = 10000,
) -> DataFrame:
    """Quartiles, IQR and fences ``k`` IQR beyond them, one row per column.

    Exact quartiles are data values at 1-based ranks ceil(0.25 n) and
    ceil(0.75 n) (``percentile_disc``); their partial aggregates hold one entry
    per distinct value, which is bounded for cent- and mile-rounded trip
    columns. ``approximate=True`` uses ``percentile_approx``, whose memory is
    fixed by ``accuracy`` (rank error about n / accuracy) and suits any size.
    """
    aggs = []
    for c in cols:
        if approximate:
            q = F.percentile_approx(F.col(c).cast("double"), [0.25, 0.75], accuracy)
            aggs += [q[0].alias(f"{c}__q1"), q[1].alias(f"{c}__q3")]
        else:
            aggs += [
                F.expr(f"percentile_disc(0.25) WITHIN GROUP (ORDER BY CAST(`{c}` AS DOUBLE))").alias(f"{c}__q1"),
                F.expr(f"percentile_disc(0.75) WITHIN GROUP (ORDER BY CAST(`{c}` AS DOUBLE))").alias(f"{c}__q3"),
            ]
    one = df.agg(*aggs)
    q = _rows_from_struct_array(
        one,
        [
            F.struct(
                F.lit(c).alias("column_name"),
                F.col(f"{c}__q1").alias("q1"),
                F.col(f"{c}__q3").alias("q3"),
            )
            for c in cols
        ],
    )
    return _fences(q, k)


def _outside(value: Column) -> Column:
    return (value < F.col("lower_fence")) | (value > F.col("upper_fence"))


def iqr_outlier_summary(
    df: DataFrame,
    cols: Sequence[str] = X.TRANSFORMED_FEATURES,
    k: float = 1.5,
    approximate: bool = False,
) -> DataFrame:
    """Quartiles, fences and the count of values strictly outside them.

    Outliers are reported, never removed. The fences of all columns form one
    row, so one aggregate over the table counts every column's outliers.
    """
    fences = quartile_fences(df, cols, k, approximate)
    one_row = fences.agg(F.map_from_entries(F.collect_list(F.struct("column_name", F.struct("*")))).alias("f"))
    values = df.select(*[F.col(c).cast("double").alias(c) for c in cols], one_row.scalar().alias("f"))

    def outside(c: str) -> Column:
        fence = F.col("f")[c]
        return (F.col(c) < fence["lower_fence"]) | (F.col(c) > fence["upper_fence"])

    counts = values.agg(*[F.count_if(outside(c)).alias(c) for c in cols])
    counted = _rows_from_struct_array(
        counts, [F.struct(F.lit(c).alias("column_name"), F.col(c).alias("outlier_count")) for c in cols]
    )
    return fences.join(counted, "column_name").select(
        "column_name", "q1", "q3", "iqr", "lower_fence", "upper_fence", "outlier_count"
    )


def iqr_outlier_rows(
    df: DataFrame,
    cols: Sequence[str] = X.TRANSFORMED_FEATURES,
    k: float = 1.5,
    n: int = 5,
    key: str = "trip_id",
) -> DataFrame:
    """Per column, the ``n`` outlying rows with the smallest ``key``.

    ``row_number() <= n`` over a window is planned as a window group limit:
    every task keeps at most ``n`` rows per column before the shuffle, so even
    a column where a third of all rows are outliers sends only ``n`` rows per
    task to its reducer.
    """
    fences = quartile_fences(df, cols, k)
    outliers = (
        long_values(df, cols, keep=[key])
        .join(F.broadcast(fences), "column_name")
        .filter(_outside(F.col("value")))
    )
    w = Window.partitionBy("column_name").orderBy(F.col(key).asc())
    return (
        outliers.withColumn("_rank", F.row_number().over(w))
        .filter(F.col("_rank") <= n)
        .select("column_name", key, "value")
    )


def value_histograms(
    df: DataFrame, specs: Sequence[tuple[str, int]] = HISTOGRAM_SPECS
) -> DataFrame:
    """Equal-width histograms over each column's [min, max], all rows.

    The range comes from one aggregate; a constant column is widened by 0.5
    on each side. bin = floor((x - lo) / w), capped at n_bins - 1 so the
    maximum falls in the last bin. Every bin appears, empty ones with count 0.
    Rows are binned where they are read and only (column, bins, bin) counts
    are shuffled.
    """
    spark = df.sparkSession
    columns = sorted({c for c, _ in specs})
    spec_df = spark.createDataFrame(list(specs), "column_name string, n_bins int")
    values = long_values(df, columns)
    ranges = values.groupBy("column_name").agg(
        F.min("value").alias("lo0"), F.max("value").alias("hi0")
    )
    same = F.col("lo0") == F.col("hi0")
    ranges = ranges.select(
        "column_name",
        F.when(same, F.col("lo0") - 0.5).otherwise(F.col("lo0")).alias("lo"),
        F.when(same, F.col("hi0") + 0.5).otherwise(F.col("hi0")).alias("hi"),
    )
    grid = F.broadcast(spec_df).join(ranges, "column_name").withColumn(
        "w", (F.col("hi") - F.col("lo")) / F.col("n_bins")
    )
    binned = (
        values.join(F.broadcast(grid), "column_name")
        .select(
            "column_name",
            "n_bins",
            F.least(
                F.floor((F.col("value") - F.col("lo")) / F.col("w")),
                F.col("n_bins") - 1,
            )
            .cast(T.IntegerType())
            .alias("bin"),
        )
        .groupBy("column_name", "n_bins", "bin")
        .agg(F.count(F.lit(1)).alias("count"))
    )
    all_bins = grid.select(
        "column_name",
        "n_bins",
        "lo",
        "w",
        F.explode(F.sequence(F.lit(0), F.col("n_bins") - 1)).alias("bin"),
    )
    return all_bins.join(binned, ["column_name", "n_bins", "bin"], "left").select(
        "column_name",
        "n_bins",
        "bin",
        (F.col("lo") + F.col("bin") * F.col("w")).alias("bin_lower"),
        (F.col("lo") + (F.col("bin") + 1) * F.col("w")).alias("bin_upper"),
        F.coalesce("count", F.lit(0).cast(T.LongType())).alias("count"),
    )


def histogram(df: DataFrame, cols: Sequence[str], bins: int) -> DataFrame:
    """Equal-width histograms of ``cols`` with ``bins`` bins each."""
    return value_histograms(df, [(c, bins) for c in cols])


def per_file_validity(
    raw: DataFrame, rules: Sequence[Rule] = DEFAULT_RULES, physical_files: bool = False
) -> DataFrame:
    """Per source file: all rows, rows with a positive fare and non-negative
    tip, and clean rows. Rows count in the file that carried them.

    By default files are told apart by the ``source_file`` column. With
    ``physical_files=True`` they are the files Spark actually read (the
    ``_metadata.file_path`` of a Parquet scan), for tables whose files were
    re-batched after delivery; ``raw`` must then come straight from a scan.
    """
    key = (
        F.col("_metadata.file_path").alias("source_file")
        if physical_files
        else F.col("source_file")
    )
    return raw.groupBy(key).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.coalesce(fare_tip_valid_col(), F.lit(False))).alias("fare_tip_valid_rows"),
        F.count_if(is_clean_col(rules)).alias("clean_rows"),
    )
