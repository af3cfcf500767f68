"""File listings of a trip data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BYTES_PER_MB = 1024 * 1024


def file_inventory(spark: SparkSession, path: str, glob: str = "*.parquet") -> DataFrame:
    """List data files at ``path`` with their size, count and total size.

    ``path`` may be a folder (searched recursively), a file, or a glob.
    The ``binaryFile`` source lists files in parallel on the cluster; only the
    ``path`` and ``length`` columns are selected, so file contents are never
    read. One row per file: ``file_name``, ``size_bytes``, ``size_mb`` and the
    totals of the whole listing, ``file_count`` and ``total_size_mb``
    (bytes / 1024^2).
    """
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", glob)
        .option("recursiveFileLookup", "true")
        .load(path)
        .select(
            F.element_at(F.split("path", "/"), -1).alias("file_name"),
            F.col("length").alias("size_bytes"),
        )
    )
    totals = files.agg(
        F.struct(
            F.count(F.lit(1)).alias("file_count"),
            (F.sum("size_bytes") / BYTES_PER_MB).alias("total_size_mb"),
        ).alias("totals")
    )
    return files.withColumn("totals", totals.scalar()).select(
        "file_name",
        "size_bytes",
        (F.col("size_bytes") / BYTES_PER_MB).alias("size_mb"),
        "totals.file_count",
        "totals.total_size_mb",
    )
