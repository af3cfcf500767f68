"""What happens in a zone over time: waits, trips under way and bursts.

Time lines are cut into days, so that a busy zone spreads over many tasks.
What a day needs from others (the next pickup, the last one, an open burst)
comes from a table with one row per zone and day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripkit.functions import features as X
from tripkit.schema import DO, DROPOFF, PICKUP, PU, TRIP_COLUMNS

#: Zones that stand for an unknown place.
UNKNOWN_ZONES = (264, 265)


def next_pickup_wait(valid: DataFrame) -> DataFrame:
    """Per trip that ends in a known zone, the first pickup there at or after
    its dropoff, and the minutes until then; both null if none follows."""
    nobody, never = F.lit(None).cast("long"), F.lit(None).cast("timestamp_ntz")
    dropoff = F.struct(F.col(DO).alias("zone"), F.col(DROPOFF).alias("at"), F.col("trip_id"), never.alias("pickup"))
    pickup = F.struct(F.col(PU).alias("zone"), F.col(PICKUP).alias("at"), nobody.alias("trip_id"), F.col(PICKUP).alias("pickup"))
    events = valid.select(F.inline(F.array(dropoff, pickup))).where(~F.col("zone").isin(*UNKNOWN_ZONES))
    events = events.withColumn("day", F.to_date("at"))

    later_days = Window.partitionBy("zone").orderBy(F.desc("day")).rowsBetween(Window.unboundedPreceding, -1)
    days = events.groupBy("zone", "day").agg(F.min("pickup").alias("first")).select(
        "zone", "day", F.min("first").over(later_days).alias("on_later_day")
    )
    # Backwards in time, so that each row adds to what came before it.
    from_here = Window.partitionBy("zone", "day").orderBy(F.desc("at")).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        events.withColumn("same_day", F.min("pickup").over(from_here))
        .where("trip_id IS NOT NULL")
        .join(days, ["zone", "day"])
        .select(
            "trip_id",
            F.col("zone").alias(DO),
            F.col("at").alias(DROPOFF),
            F.coalesce("same_day", "on_later_day").alias("next_pickup"),
        )
        .withColumn("wait_minutes", X.duration_minutes_col(DROPOFF, "next_pickup"))
    )


def trips_under_way(valid: DataFrame) -> DataFrame:
    """Per pickup zone and date, the most trips that were under way at one
    moment of that date, and the first such moment.

    A trip counts from its pickup up to its dropoff, on every date it touches.
    """
    first, last = F.to_date(PICKUP), F.to_date(F.col(DROPOFF) - F.expr("INTERVAL 1 MICROSECOND"))
    days = valid.select(PU, PICKUP, DROPOFF, last.alias("last"), F.explode(F.sequence(first, last)).alias("trip_date"))
    midnight = F.col("trip_date").cast("timestamp_ntz")
    start = F.struct(F.greatest(F.col(PICKUP), midnight).alias("at"), F.lit(1).alias("change"))
    end = F.struct(F.col(DROPOFF).alias("at"), F.lit(-1).alias("change"))
    ends_later = F.col("trip_date") < F.col("last")
    # A dropoff at the next midnight lies outside the date too.
    inside = ~ends_later & (F.to_date(DROPOFF) == F.col("trip_date"))
    events = days.select(PU, "trip_date", F.inline(F.when(inside, F.array(start, end)).otherwise(F.array(start))))
    moments = events.groupBy(PU, "trip_date", "at").agg(F.sum("change").alias("change"))
    so_far = Window.partitionBy(PU, "trip_date").orderBy("at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    counted = moments.withColumn("fewer", -F.sum("change").over(so_far))
    peak = F.min(F.struct("fewer", "at")).alias("peak")
    return counted.groupBy(PU, "trip_date").agg(peak).select(
        PU, "trip_date", (-F.col("peak.fewer")).alias("peak_trips"), F.col("peak.at").alias("peak_start")
    )


def pickup_runs(trips: DataFrame, keys: list[str], gap: str = "5 minutes") -> DataFrame:
    """Runs of pickups with equal ``keys`` in which each follows the one before
    within ``gap``, with their first and last pickup and their trips."""
    moments = trips.groupBy(*keys, F.to_date(PICKUP).alias("day"), PICKUP).agg(F.count("*").alias("trips"))
    in_day = Window.partitionBy(*keys, "day").orderBy(PICKUP)
    by_day = Window.partitionBy(*keys).orderBy("day")
    last = moments.groupBy(*keys, "day").agg(F.max(PICKUP).alias("last"))
    last = last.select(*keys, "day", F.lag("last").over(by_day).alias("day_before"))
    before = F.coalesce(F.lag(PICKUP).over(in_day), "day_before")
    starts = before.isNull() | (F.col(PICKUP) > before + F.expr(f"INTERVAL {gap}"))
    marked = moments.join(last, [*keys, "day"]).withColumn("start", F.when(starts, F.col(PICKUP)))

    # A run that goes on past midnight began on the last day with a start.
    open_run = F.last("start", ignorenulls=True).over(by_day.rowsBetween(Window.unboundedPreceding, -1))
    carried = marked.groupBy(*keys, "day").agg(F.max("start").alias("start")).select(*keys, "day", open_run.alias("open_run"))
    return (
        marked.withColumn("start", F.last("start", ignorenulls=True).over(in_day))
        .join(carried, [*keys, "day"])
        .groupBy(*keys, F.coalesce("start", "open_run").alias("first_pickup"))
        .agg(F.max(PICKUP).alias("last_pickup"), F.sum("trips").alias("trip_count"))
    )


def demand_bursts(valid: DataFrame, gap: str = "5 minutes") -> DataFrame:
    """Runs of pickups in a zone in which each follows the one before within
    ``gap``, with their first and last pickup and their trips."""
    return pickup_runs(valid, [PU], gap)


def shareable_solo_rides(valid: DataFrame, gap: str = "5 minutes") -> DataFrame:
    """Per route between known zones, the rides with one passenger and how many
    pairs of them could have shared a taxi, picked up within ``gap``.

    Re-sent copies of a trip are one ride. Two rides that can share lie in one
    run of pickups, and neighbours in a run always can, so a run of n rides
    gives n // 2 pairs.
    """
    known = ~F.col(PU).isin(*UNKNOWN_ZONES) & ~F.col(DO).isin(*UNKNOWN_ZONES)
    rides = valid.where(known & (F.col("passenger_count") == 1))
    rides = rides.dropDuplicates([c for c in TRIP_COLUMNS if c != "trip_id"])
    return (
        pickup_runs(rides, [PU, DO], gap)
        .groupBy(F.col(PU).alias("Pickup_Zone"), F.col(DO).alias("Dropoff_Zone"))
        .agg(F.sum("trip_count").alias("solo_rides"), F.sum(F.expr("trip_count div 2")).alias("shared_pairs"))
    )


def revenue_cube(clean: DataFrame) -> DataFrame:
    """Trips and revenue per pickup month, vendor and payment type, with every
    subtotal. Columns that a subtotal sums over are null.

    Trips are added up once; subtotals come from those few rows.
    """
    levels = ("pickup_month", "VendorID", "payment_type")
    month = F.trunc(F.to_date(PICKUP), "month").alias("pickup_month")
    lowest = clean.groupBy(month, "VendorID", "payment_type").agg(
        F.count("*").alias("trip_count"), F.sum("total_amount").alias("total_revenue")
    )
    return lowest.cube(*levels).agg(F.sum("trip_count").alias("trip_count"), F.sum("total_revenue").alias("total_revenue"))
