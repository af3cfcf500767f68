"""Streaming jobs over arriving trip and message files.

``start_*`` functions start a query and return it. With ``available_now``
(the default) the query processes every file present at start, in as many
micro-batches as ``max_files_per_trigger`` allows, and stops; without it the
query keeps running and picks up files as they arrive. Each job owns a
checkpoint folder: restarting with the same folder resumes after the last
committed micro-batch. ``max_file_age`` is passed to the file source (see
:func:`tripkit.streaming.io.file_stream`).
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tripkit.operators.cleaning import clean_trips, filter_valid_locations
from tripkit.operators.demand import demand_alerts, hourly_pickups
from tripkit.operators.resubmissions import CHANGE_KINDS
from tripkit.operators.routes import zone_activity_all
from tripkit.schema import PICKUP, TRIP_COLUMNS, TRIP_SCHEMA, TRIP_VALUE_COLUMNS
from tripkit.streaming.io import (
    message_stream,
    newest_parts,
    read_parts,
    replace_parts,
    snapshot_writer,
    trip_stream,
)


def _trigger(writer, available_now: bool, interval: str | None):
    if available_now:
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=interval or "1 minute")


# ------------------------------------------------------------ cleaning


def start_clean_stream(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    interval: str | None = None,
    max_file_age: str | None = None,
) -> StreamingQuery:
    """Append the clean rows of arriving trip files to a Parquet table.

    The file sink records committed files in its own log, so a micro-batch
    replayed after a crash never leaves rows twice; readers of ``output``
    see only committed files. Cleaning is row-local, so batching and order
    cannot change the result, and late rows are kept like any other.
    """
    clean = clean_trips(trip_stream(spark, source, max_files_per_trigger, max_file_age))
    writer = (
        clean.writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    return _trigger(writer, available_now, interval).start(output)


def read_clean_output(spark: SparkSession, output: str) -> DataFrame:
    return spark.read.schema(TRIP_SCHEMA).parquet(output)


# ------------------------------------------------------------ running aggregates


def hourly_demand_aggregate(trips: DataFrame) -> DataFrame:
    """Trips and revenue per calendar hour of pickup, over clean trips.

    No watermark: a trip counts in its own hour however late it arrives, so
    every hour stays open. The state holds one row per calendar hour.
    """
    clean = clean_trips(trips)
    return clean.groupBy(
        F.window(PICKUP, "1 hour")["start"].alias("window_start")
    ).agg(
        F.count(F.lit(1)).alias("trip_count"),
        F.sum("total_amount").alias("total_revenue"),
    )


HOURLY_DEMAND_SCHEMA = T.StructType(
    [
        T.StructField("window_start", T.TimestampNTZType()),
        T.StructField("trip_count", T.LongType()),
        T.StructField("total_revenue", T.DoubleType()),
    ]
)


def zone_activity_aggregate(trips: DataFrame) -> DataFrame:
    """Running pickups and dropoffs per zone over valid trips.

    The state holds one row per zone.
    """
    return zone_activity_all(filter_valid_locations(clean_trips(trips))).drop("total_activity")


ZONE_COUNTS_SCHEMA = T.StructType(
    [
        T.StructField("LocationID", T.IntegerType()),
        T.StructField("pickup_count", T.LongType()),
        T.StructField("dropoff_count", T.LongType()),
    ]
)


def _start_snapshot_stream(
    aggregate: DataFrame,
    output: str,
    checkpoint: str,
    available_now: bool,
    interval: str | None,
) -> StreamingQuery:
    writer = (
        aggregate.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(snapshot_writer(output))
    )
    return _trigger(writer, available_now, interval).start()


def start_hourly_demand_stream(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    interval: str | None = None,
    max_file_age: str | None = None,
) -> StreamingQuery:
    """Keep hourly trip counts and revenue current as trip files arrive.

    Each micro-batch writes the table of all hours anew, which has one row per
    calendar hour; :func:`read_hourly_demand` reads the newest.
    """
    agg = hourly_demand_aggregate(trip_stream(spark, source, max_files_per_trigger, max_file_age))
    return _start_snapshot_stream(agg, output, checkpoint, available_now, interval)


def read_hourly_demand(spark: SparkSession, output: str) -> DataFrame:
    """Current totals per hour."""
    return read_parts(spark, output, HOURLY_DEMAND_SCHEMA)


def start_zone_activity_stream(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    interval: str | None = None,
    max_file_age: str | None = None,
) -> StreamingQuery:
    """Keep pickup and dropoff counts per zone current as trip files arrive."""
    agg = zone_activity_aggregate(trip_stream(spark, source, max_files_per_trigger, max_file_age))
    return _start_snapshot_stream(agg, output, checkpoint, available_now, interval)


def read_zone_activity(spark: SparkSession, output: str) -> DataFrame:
    """Current counts per zone, with their sum."""
    counts = read_parts(spark, output, ZONE_COUNTS_SCHEMA)
    return counts.withColumn("total_activity", F.col("pickup_count") + F.col("dropoff_count"))


HOURLY_PICKUPS_SCHEMA = T.StructType(
    [
        T.StructField("PULocationID", T.IntegerType()),
        T.StructField("window_start", T.TimestampNTZType()),
        T.StructField("trip_count", T.LongType()),
    ]
)


def start_demand_alert_stream(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    interval: str | None = None,
    max_file_age: str | None = None,
) -> StreamingQuery:
    """Keep pickups per zone and hour current as trip files arrive.

    Alerts are judged from them by :func:`read_demand_alerts`: a late trip can
    change those of its own hour and of the eight weeks after it.
    """
    trips = trip_stream(spark, source, max_files_per_trigger, max_file_age)
    agg = hourly_pickups(filter_valid_locations(clean_trips(trips)))
    return _start_snapshot_stream(agg, output, checkpoint, available_now, interval)


def read_demand_alerts(spark: SparkSession, output: str, first: str, end: str) -> DataFrame:
    """Zones and hours with unusual demand, as far as trips have arrived."""
    return demand_alerts(read_parts(spark, output, HOURLY_PICKUPS_SCHEMA), first, end)


# ------------------------------------------------------------ resubmissions

# What a message sets. Both are NULL for a trip as it was delivered.
_MESSAGE_FIELDS = ["received_at", "change_kind", *TRIP_VALUE_COLUMNS]
MERGED_SCHEMA = (
    T.StructType(list(TRIP_SCHEMA.fields))
    .add("received_at", T.TimestampNTZType())
    .add("change_kind", T.StringType())
)


def _with_part(df: DataFrame, parts: int) -> DataFrame:
    key = F.pmod(F.xxhash64("trip_id"), F.lit(parts))
    return df.withColumn("part", key.cast("int"))


#: Rows of a slice of a part. Tasks hold a few slices, so their memory doesn't
#: grow with the table.
SLICE_ROWS = 250_000


def _in_slices(df: DataFrame, parts: int, touched: int, n: int) -> DataFrame:
    """``df`` with ``part`` and ``slice``, dealt over partitions by both.

    The number of partitions follows from ``n``, the rows in ``touched`` parts,
    as Spark splits no partition that a later aggregate needs whole.
    """
    slices = max(1, math.ceil(n / touched / SLICE_ROWS))
    key = F.pmod(F.xxhash64("trip_id", F.lit("slice")), F.lit(slices))
    return _with_part(df, parts).withColumn("slice", key).repartition(touched * slices, "part", "slice")


def merge_messages(output: str, parts: int):
    """A ``foreachBatch`` function that merges messages and newly delivered
    trips, which have no ``change_kind``, into the trip table.

    Only the parts that hold a trip of the batch are read and written anew. A
    row keeps the time of the message it shows, and of two messages the later
    one is the greater, so an older or repeated message changes nothing. A
    voided trip keeps its row, marked, for the same reason.
    """

    def merge(batch: DataFrame, epoch_id: int) -> None:
        spark = batch.sparkSession
        arriving = dict(_with_part(batch.select("trip_id"), parts).groupBy("part").count().collect())
        if not arriving:
            return
        table = read_parts(spark, output, MERGED_SCHEMA, arriving)
        arrived = batch.filter(F.col("change_kind").isNull() | F.col("change_kind").isin(*CHANGE_KINDS))
        rows = table.unionByName(arrived.select(*MERGED_SCHEMA.fieldNames()))
        n = table.count() + sum(arriving.values())
        # All rows of a trip have one part and slice, so they already lie together.
        merged = _in_slices(rows, parts, len(arriving), n).groupBy("part", "slice", "trip_id").agg(
            F.max("source_file").alias("source_file"), F.max(F.struct(*_MESSAGE_FIELDS)).alias("row")
        )
        merged = merged.select("part", "trip_id", "source_file", "row.*")
        replace_parts(merged.select(*MERGED_SCHEMA.fieldNames(), "part"), output, epoch_id)

    return merge


def start_resubmission_stream(
    spark: SparkSession,
    source: str,
    trips: DataFrame,
    output: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    interval: str | None = None,
    max_file_age: str | None = None,
    parts: int = 32,
) -> StreamingQuery:
    """Merge correction and void messages into a trip table as they arrive.

    ``trips`` is a stream too, so that trips delivered later enter the table,
    or a fixed table, which the first start copies. ``output`` is split into
    ``parts`` by a hash of the trip; later starts go on with that table. More parts mean less
    to rewrite for a batch of few messages. Keep the number once chosen.
    """
    delivered = trips.withColumns(
        {"received_at": F.lit(None).cast("timestamp_ntz"), "change_kind": F.lit(None).cast("string")}
    )
    messages = message_stream(spark, source, max_files_per_trigger, max_file_age)
    # A message without a kind means nothing; here it would look like a trip.
    messages = messages.filter("change_kind IS NOT NULL").drop("note").withColumn("source_file", F.lit(None).cast("string"))
    if trips.isStreaming:
        messages = messages.unionByName(delivered)
    elif not newest_parts(spark, output):
        replace_parts(_in_slices(delivered, parts, parts, delivered.count()).drop("slice"), output, -1)
    writer = messages.writeStream.option("checkpointLocation", checkpoint).foreachBatch(merge_messages(output, parts))
    return _trigger(writer, available_now, interval).start()


def read_current_trips(spark: SparkSession, output: str) -> DataFrame:
    """Clean trips as the messages so far left them."""
    table = read_parts(spark, output, MERGED_SCHEMA)
    current = table.filter(~F.col("change_kind").eqNullSafe("void"))
    return clean_trips(current.select(*TRIP_COLUMNS))


__all__ = [
    "hourly_demand_aggregate",
    "merge_messages",
    "read_clean_output",
    "read_current_trips",
    "read_demand_alerts",
    "read_hourly_demand",
    "read_zone_activity",
    "start_clean_stream",
    "start_demand_alert_stream",
    "start_hourly_demand_stream",
    "start_resubmission_stream",
    "start_zone_activity_stream",
    "zone_activity_aggregate",
]
