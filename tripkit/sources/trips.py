"""Trip table readers and writers.

Every reader applies a declared schema. Parquet matches columns by name, so
monthly files that list columns in another order, or lack a late-added column
such as ``Airport_fee``, still read into one table; a missing column reads as
NULL instead of failing the job or shifting values into the wrong column.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripkit.schema import RESUBMISSION_SCHEMA, SCORE_SCHEMA, TRIP_COLUMNS, TRIP_SCHEMA


def table_path(data_dir: str, table: str) -> str:
    """Location of ``table`` inside a data folder: ``<data_dir>/<table>.parquet``.

    The entry may be a single Parquet file or a folder of part files.
    """
    return os.path.join(data_dir, f"{table}.parquet")


def exact_glob(path: str) -> str:
    """A glob pattern matching exactly ``path``, file or folder.

    The file-stream source needs a folder or a glob; a single Parquet file
    given as a glob that matches only itself streams like a folder would.
    """
    head, sep, name = path.rstrip("/").rpartition("/")
    if not name:
        raise ValueError(f"no file or folder name in {path!r}")
    return f"{head}{sep}[{name[0]}]{name[1:]}"


def read_trips(spark: SparkSession, *paths: str, glob: str | None = None) -> DataFrame:
    """Read raw trip records from Parquet files or folders as one table.

    ``paths`` may name files, folders of monthly files, or both; all are read
    in one scan so Spark plans a single relation rather than a union of many.
    ``glob`` restricts the files taken from folders (for example
    ``"trips_2024-*.parquet"``).
    """
    if not paths:
        raise ValueError("read_trips needs at least one path")
    reader = spark.read.schema(TRIP_SCHEMA)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return reader.parquet(*paths)


def read_resubmissions(spark: SparkSession, *paths: str) -> DataFrame:
    """Read correction and void messages with their declared schema."""
    return spark.read.schema(RESUBMISSION_SCHEMA).parquet(*paths)


def read_model_scores(spark: SparkSession, *paths: str) -> DataFrame:
    """Read stored tip predictions of earlier model runs."""
    return spark.read.schema(SCORE_SCHEMA).parquet(*paths)


def union_trips(*frames: DataFrame) -> DataFrame:
    """UNION ALL of trip tables, matching columns by name; duplicates are kept.

    Columns a frame lacks are filled with NULL, so files from before a column
    existed still combine. Prefer :func:`read_trips` with several paths when the
    inputs are files: one scan is cheaper to plan than a union of many.
    """
    if not frames:
        raise ValueError("union_trips needs at least one frame")
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame, allowMissingColumns=True)
    return out


def with_declared_types(df: DataFrame) -> DataFrame:
    """The trip columns cast to their declared types, and ``misfits``, the
    names of the columns whose value doesn't fit its type.

    Such a value becomes NULL: text that is no time, a fraction or a number
    out of range in an integer column. Times in text are wall-clock times.
    Missing columns are NULL.
    """
    values, misfits = [], []
    for field in TRIP_SCHEMA.fields:
        if field.name not in df.columns:
            values.append(F.lit(None).cast(field.dataType).alias(field.name))
            continue
        stored, value = F.col(field.name), F.col(field.name).try_cast(field.dataType)
        fits = value.isNotNull()
        if isinstance(field.dataType, T.IntegralType):
            fits = fits & (value.cast("double") == stored.try_cast("double"))
        values.append(F.when(fits, value).alias(field.name))
        misfits.append(F.when(stored.isNotNull() & ~fits, F.lit(field.name)))
    return df.select(*values, F.array_compact(F.array(*misfits)).alias("misfits"))


def read_mixed_trips(spark: SparkSession, *paths: str) -> DataFrame:
    """Read months whose column order and stored types differ as one table.

    Each path is a month's file or a folder of files with the same types.
    Months with equal types are read in one scan. Returns the trip columns and
    ``misfits`` (see :func:`with_declared_types`). Prefer :func:`read_trips`
    for files that already have the declared types.
    """
    months: dict[str, tuple[T.StructType, list[str]]] = {}
    for path in paths:
        stored = spark.read.parquet(path).schema
        months.setdefault(stored.json(), (stored, []))[1].append(path)
    return union_trips(
        *[with_declared_types(spark.read.schema(stored).parquet(*found)) for stored, found in months.values()]
    )


def combine_months(spark: SparkSession, paths: list[str], output_root: str) -> tuple[DataFrame, DataFrame]:
    """Write months of differing types as one trip table in the new folder
    ``output_root``. Returns that table and a report of the values that don't
    fit: ``source_file``, ``column_name`` and ``n_values``."""
    both = f"{output_root.rstrip('/')}/trips"
    read_mixed_trips(spark, *paths).write.parquet(both)
    written = spark.read.parquet(both)
    report = written.select("source_file", F.explode("misfits").alias("column_name"))
    report = report.groupBy("source_file", "column_name").agg(F.count("*").alias("n_values"))
    report.write.parquet(f"{output_root.rstrip('/')}/misfits")
    return written.select(*TRIP_COLUMNS), spark.read.parquet(f"{output_root.rstrip('/')}/misfits")


def write_trips(
    df: DataFrame,
    path: str,
    partition_by: list[str] | None = None,
) -> None:
    """Write a trip table as Parquet to a new folder; an existing one is an error.

    ``partition_by`` lays files out by column values so that later readers get
    partition pruning on those columns.
    """
    writer = df.write
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_tables(tables: dict[str, DataFrame], folder: str) -> dict[str, str]:
    """Write each named table as Parquet to ``folder/<name>``; returns the paths.

    Existing paths are an error: report folders are written once.
    """
    paths = {}
    for name, df in tables.items():
        path = f"{folder.rstrip('/')}/{name}"
        df.write.parquet(path)
        paths[name] = path
    return paths
