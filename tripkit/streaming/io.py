"""Stream sources and replay-safe sinks."""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tripkit.schema import RESUBMISSION_SCHEMA, TRIP_SCHEMA

EPOCH = "epoch"
INDEX_SCHEMA = "part int, folder string"

#: A file age that no feed reaches, so late files are never skipped.
KEEP_EVERY_FILE = "36500d"


def file_stream(
    spark: SparkSession,
    path: str,
    schema: StructType,
    max_files_per_trigger: int | None = None,
    max_file_age: str | None = None,
) -> DataFrame:
    """New Parquet files under ``path`` (a folder or a glob) as a stream.

    The schema is declared, so files are matched by column name and a file
    lacking a column reads it as NULL. ``max_files_per_trigger`` bounds the
    size of each micro-batch. Every file is read, however old its timestamp;
    ``max_file_age`` (for example ``"30d"``) makes the source skip files that
    much older than the newest one it has seen.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    reader = reader.option("maxFileAge", max_file_age or KEEP_EVERY_FILE)
    return reader.parquet(path)


def trip_stream(
    spark: SparkSession,
    path: str,
    max_files_per_trigger: int | None = None,
    max_file_age: str | None = None,
) -> DataFrame:
    return file_stream(spark, path, TRIP_SCHEMA, max_files_per_trigger, max_file_age)


def message_stream(
    spark: SparkSession,
    path: str,
    max_files_per_trigger: int | None = None,
    max_file_age: str | None = None,
) -> DataFrame:
    return file_stream(spark, path, RESUBMISSION_SCHEMA, max_files_per_trigger, max_file_age)


def _index(path: str, epoch_id: int | None = None) -> str:
    return f"{path}/index" if epoch_id is None else f"{path}/index/{EPOCH}={epoch_id}"


def newest_parts(spark: SparkSession, path: str) -> dict[int, str]:
    """Folder of the newest version of every part; empty before the first write."""
    try:
        files = spark.read.schema(INDEX_SCHEMA).parquet(_index(path)).inputFiles()
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return {}
        raise
    newest = max(int(re.search(rf"/{EPOCH}=(-?\d+)/", f)[1]) for f in files)
    # A replayed batch lists its parts twice; both versions hold the same rows.
    rows = spark.read.schema(INDEX_SCHEMA).parquet(_index(path, newest)).groupBy("part").agg(F.max("folder")).collect()
    return dict(tuple(row) for row in rows)


def replace_parts(df: DataFrame, path: str, epoch_id: int) -> None:
    """Write new versions of the parts that the column ``part`` of ``df`` names.

    Every call writes a new folder, then a small index file with the newest
    folder of each part. Until that file is there, readers see the versions
    before, so a crash or a replayed batch never shows half a batch or a row
    twice. Reading costs the same after any number of batches. Superseded
    versions stay until the folder's owner removes them.

    Each task writes a file for every part that it has rows of, so ``df`` should
    have the rows of a part in few partitions.
    """
    spark, folder = df.sparkSession, f"{path}/data/{epoch_id}-{uuid.uuid4().hex[:12]}"
    df.write.partitionBy("part").parquet(folder)
    files = spark.read.schema(df.schema).parquet(folder).inputFiles()
    written = {int(part) for f in files for part in re.findall(r"/part=(\d+)/", f)}
    parts = newest_parts(spark, path) | {part: f"{folder}/part={part}" for part in written}
    index = spark.createDataFrame(sorted(parts.items()), INDEX_SCHEMA)
    index.coalesce(1).write.mode("append").parquet(_index(path, epoch_id))


def read_parts(spark: SparkSession, path: str, schema: StructType, parts: Iterable[int] | None = None) -> DataFrame:
    """The newest version of all parts, or of the given ones."""
    newest = newest_parts(spark, path)
    folders = [newest[p] for p in (newest if parts is None else parts) if p in newest]
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)


def snapshot_writer(path: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function for complete results, each replacing the last."""

    def write(batch: DataFrame, epoch_id: int) -> None:
        replace_parts(batch.withColumn("part", F.lit(0)).hint("rebalance", "part"), path, epoch_id)

    return write


def run_to_completion(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query to finish; re-raise its failure."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"streaming query {query.name or query.id} failed: {error}")
