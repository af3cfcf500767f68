"""Merging correction and void messages into the trip table.

A message names a trip by ``trip_id``. For each trip only the message with
the latest ``received_at`` counts, so the result does not depend on the order
messages arrive in, and an exact repeat of a message changes nothing. A
``void`` removes the trip; a ``correction`` replaces every trip value
(NULLs included) and keeps the file the trip arrived in, or adds the trip
with no source file when it was never delivered.

The latest message per trip is an ordinary grouped ``max`` over
(received_at, values...), which Spark aggregates partially inside each task,
so even a trip with very many messages shuffles one row per task. The merge is
one full outer join on ``trip_id``, whatever the number of messages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripkit.schema import TRIP_COLUMNS, TRIP_VALUE_COLUMNS

CHANGE_KINDS: tuple[str, ...] = ("correction", "void")
_MSG = "m_"


def latest_messages(messages: DataFrame) -> DataFrame:
    """One row per trip_id: its latest correction or void message.

    Messages of another kind are ignored. Ties on ``received_at`` only occur
    between exact copies; the struct ordering still makes the pick
    deterministic if they differ.
    """
    fields = ["received_at", "change_kind", *TRIP_VALUE_COLUMNS]
    return (
        messages.filter(F.col("change_kind").isin(*CHANGE_KINDS))
        .groupBy("trip_id")
        .agg(F.max(F.struct(*fields)).alias("m"))
        .select("trip_id", *[F.col(f"m.{f}").alias(f"{_MSG}{f}") for f in fields])
    )


def merge_latest(trips: DataFrame, latest: DataFrame) -> DataFrame:
    """Apply one latest message per trip (as from :func:`latest_messages`).

    Returns the trip columns; no cleaning is applied.
    """
    marked = trips.withColumn("_delivered", F.lit(True))
    joined = marked.join(latest, "trip_id", "full_outer")
    kind = F.col(f"{_MSG}change_kind")
    corrected = F.coalesce(kind == "correction", F.lit(False))
    voided = F.coalesce(kind == "void", F.lit(False))
    delivered = F.coalesce(F.col("_delivered"), F.lit(False))
    values = [
        F.when(corrected, F.col(f"{_MSG}{c}")).otherwise(F.col(c)).alias(c)
        for c in TRIP_VALUE_COLUMNS
    ]
    # Corrections of trips that were never delivered become new trips.
    kept = joined.filter(~voided & (delivered | corrected))
    return kept.select("trip_id", *values, "source_file").select(*TRIP_COLUMNS)


def apply_resubmissions(trips: DataFrame, messages: DataFrame) -> DataFrame:
    """The trip table after the latest correction or void of each trip.

    Cleaning is not applied here; callers clean the result.
    """
    return merge_latest(trips, latest_messages(messages))


def trip_history(trips: DataFrame, messages: DataFrame) -> DataFrame:
    """Every version of every trip, with the period in which it was valid.

    A delivered trip is valid from the start (``known_since`` null); each
    correction or void ends the version before it. A void is a version too, so
    that the trip is known to be gone; ``change_kind`` tells them apart.
    """
    fields = ["change_kind", *TRIP_VALUE_COLUMNS]
    versions = (
        messages.filter(F.col("change_kind").isin(*CHANGE_KINDS))
        .groupBy("trip_id", F.col("received_at").alias("known_since"))
        .agg(F.max(F.struct(*fields)).alias("m"))
        .select("trip_id", "known_since", "m.*")
        .withColumn("known_until", F.lead("known_since").over(Window.partitionBy("trip_id").orderBy("known_since")))
    )
    changed = versions.groupBy("trip_id").agg(F.min("known_since").alias("known_until"))
    delivered = trips.join(changed, "trip_id", "left").withColumns(
        {"change_kind": F.lit("delivered"), "known_since": F.lit(None).cast("timestamp_ntz")}
    )
    corrected = versions.join(trips.select("trip_id", "source_file"), "trip_id", "left")
    return delivered.unionByName(corrected).select(*TRIP_COLUMNS, "change_kind", "known_since", "known_until")


def known_on(history: DataFrame, day: str) -> DataFrame:
    """The trips as they stood at the end of ``day`` (like "2025-01-31")."""
    end = F.date_add(F.lit(day).cast("date"), 1).cast("timestamp_ntz")
    since, until = F.col("known_since"), F.col("known_until")
    valid = (since.isNull() | (since < end)) & (until.isNull() | (until >= end))
    return history.filter(valid & (F.col("change_kind") != "void")).drop("change_kind")
