"""Checks of the cleaned trips, and when and where demand or tips stand out."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripkit.functions import features as X
from tripkit.schema import DO, DROPOFF, PICKUP, PU, TRIP_COLUMNS
from tripkit.workspace import checkpointed

CARD = 1


def duplicate_trip_groups(clean: DataFrame) -> DataFrame:
    """Groups of trips that are equal in every column but ``trip_id``.

    A hash of the values finds the candidates, so only they are shuffled at
    full width. Returns each group's smallest id and its number of copies.
    """
    values = [c for c in TRIP_COLUMNS if c != "trip_id"]
    hashed = clean.withColumn("value_hash", F.xxhash64(*values))
    repeated = hashed.groupBy("value_hash").agg(F.count("*").alias("n")).filter("n > 1")
    return (
        hashed.join(repeated.select("value_hash"), "value_hash", "left_semi")
        .groupBy(*values)
        .agg(F.min("trip_id").alias("first_trip_id"), F.count("*").alias("copies"))
        .filter("copies > 1")
        .select("first_trip_id", "copies")
    )


def implausible_speed_trips(
    clean: DataFrame, fastest: float = 80, slowest: float = 1, slow_minutes: float = 10
) -> DataFrame:
    """Trips with an impossible mean speed in miles an hour.

    ``too_fast`` is above ``fastest`` or takes no whole second, ``too_slow``
    is below ``slowest`` for more than ``slow_minutes``.
    """
    minutes = X.duration_minutes_col()
    speed = F.when(minutes > 0, F.col("trip_distance") / (minutes / 60))
    reason = F.when((minutes == 0) | (speed > fastest), "too_fast").when(
        (speed < slowest) & (minutes > slow_minutes), "too_slow"
    )
    return clean.withColumns({"speed_mph": speed, "reason": reason}).filter("reason IS NOT NULL")


def tip_generosity_by_time(clean: DataFrame) -> DataFrame:
    """Card trips and their mean tip percentage per pickup weekday and hour.
    Other trips have no recorded tips."""
    return (
        clean.filter(F.col("payment_type") == CARD)
        .groupBy(F.dayofweek(PICKUP).alias("day_of_week"), F.hour(PICKUP).alias("hour"))
        .agg(F.count("*").alias("trip_count"), F.avg(X.tip_percentage_col()).alias("avg_tip_percentage"))
    )


def zone_taxi_balance(valid: DataFrame) -> DataFrame:
    """Departures and arrivals per zone and hour of the day, and their difference."""

    def move(zone: str, time: str, departs: int) -> F.Column:
        return F.struct(
            F.col(zone).alias("LocationID"),
            F.hour(time).alias("hour"),
            F.lit(departs).alias("departs"),
        )

    moves = valid.select(F.inline(F.array(move(PU, PICKUP, 1), move(DO, DROPOFF, 0))))
    return (
        moves.groupBy("LocationID", "hour")
        .agg(F.sum("departs").alias("pickup_count"), F.sum(1 - F.col("departs")).alias("dropoff_count"))
        .withColumn("net_arrivals", F.col("dropoff_count") - F.col("pickup_count"))
    )


def unusual_demand_days(clean: DataFrame, spark: SparkSession, year: int = 2024) -> DataFrame:
    """Trips of every date of ``year``, and whether they lie outside the
    quartile fences of the year's dates on the same weekday."""
    first, last = (F.to_date(F.lit(f"{year}-{day}")) for day in ("01-01", "12-31"))
    dates = spark.range(1).select(F.explode(F.sequence(first, last)).alias("trip_date"))
    counts = clean.groupBy(F.to_date(PICKUP).alias("trip_date")).agg(F.count("*").alias("n"))
    days = dates.join(counts, "trip_date", "left").select(
        "trip_date",
        F.dayofweek("trip_date").alias("day_of_week"),
        F.coalesce("n", F.lit(0)).cast("long").alias("trip_count"),
    )
    quartile = "percentile_disc({}) WITHIN GROUP (ORDER BY CAST(trip_count AS DOUBLE))"
    fences = days.groupBy("day_of_week").agg(
        F.expr(quartile.format(0.25)).alias("q1"), F.expr(quartile.format(0.75)).alias("q3")
    )
    margin = 1.5 * (F.col("q3") - F.col("q1"))
    fences = fences.select(
        "day_of_week", (F.col("q1") - margin).alias("lower_fence"), (F.col("q3") + margin).alias("upper_fence")
    )
    demand = (
        F.when(F.col("trip_count") > F.col("upper_fence"), "high")
        .when(F.col("trip_count") < F.col("lower_fence"), "low")
        .otherwise("normal")
    )
    return days.join(fences, "day_of_week").select(
        "trip_date", "day_of_week", "trip_count", "lower_fence", "upper_fence", demand.alias("demand")
    )


#: Trips that the expected number of a zone and hour of the week weighs as much as.
PRIOR_TRIPS = 10.0


def forecast_zone_demand(valid: DataFrame, train_from: str, test_from: str, test_to: str) -> DataFrame:
    """Trips starting in each zone in every hour from ``test_from`` up to
    ``test_to``, forecast from the trips between ``train_from`` and ``test_from``.

    A zone's mean per hour is scaled by how busy all zones together are in
    that hour of the week, then by how the zone itself departs from that. Both
    factors are drawn towards 1 where few trips were seen. The trips are read
    once; what follows works on one row per zone and hour.
    """
    start, split, end = (F.lit(t).cast("timestamp_ntz") for t in (train_from, test_from, test_to))
    hour = F.window(PICKUP, "1 hour")["start"]
    counts = checkpointed(
        valid.filter((F.col(PICKUP) >= start) & (F.col(PICKUP) < end))
        .groupBy(PU, hour.alias("window_start"))
        .agg(F.count("*").alias("n"))
    )
    slot = (F.weekday("window_start") * 24 + F.hour("window_start")).alias("slot")

    def hours(first: F.Column, last: F.Column) -> DataFrame:
        each = F.sequence(first, last - F.expr("INTERVAL 1 HOUR"), F.expr("INTERVAL 1 HOUR"))
        return valid.sparkSession.range(1).select(F.explode(each).alias("window_start")).select("window_start", slot)

    slots = hours(start, split).groupBy("slot").agg(F.count("*").alias("slot_hours"))
    seen = counts.filter(F.col("window_start") < split).select(PU, slot, "n")
    zones = seen.groupBy(PU).agg(F.sum("n").alias("zone_trips"))
    share = F.col("slot_hours") / hours(start, split).count()
    total = seen.agg(F.sum("n")).first()[0] or 0

    busy = (F.coalesce("slot_trips", F.lit(0)) + PRIOR_TRIPS) / (total * share + PRIOR_TRIPS)
    slots = slots.join(seen.groupBy("slot").agg(F.sum("n").alias("slot_trips")), "slot", "left")
    slots = slots.select("slot", "slot_hours", (busy * share).alias("slot_share"))
    own = seen.groupBy(PU, "slot").agg(F.sum("n").alias("own_trips"))
    expected = F.col("zone_trips") * F.col("slot_share")
    departs = (F.coalesce("own_trips", F.lit(0)) + PRIOR_TRIPS) / (expected + PRIOR_TRIPS)
    rates = (
        zones.withColumn("slot", F.explode(F.sequence(F.lit(0), F.lit(7 * 24 - 1))))
        .join(slots, "slot")
        .join(own, [PU, "slot"], "left")
        .select(PU, "slot", (expected * departs / F.col("slot_hours")).alias("predicted_count"))
    )
    return (
        rates.join(hours(split, end), "slot")
        .join(counts, [PU, "window_start"], "left")
        .select(PU, "window_start", "predicted_count", F.coalesce("n", F.lit(0)).cast("long").alias("actual_count"))
    )


#: Columns whose distribution the tip models depend on.
DRIFT_COLUMNS = ("trip_distance", "fare_amount", "tolls_amount", "Airport_fee", "passenger_count", "tip_amount")


def feature_drift_by_file(clean: DataFrame, columns: tuple[str, ...] = DRIFT_COLUMNS) -> DataFrame:
    """How far each source file's values moved away from all earlier files'.

    ``drift`` is the largest difference between the two cumulative shares, from
    0 for equal distributions to 1 for values that don't overlap. Null and NaN
    are no values; without values on either side it is null. Files come in the
    order of their names. Equal values are counted before anything is compared,
    so the work after that depends on distinct values, not on trips.
    """
    files = sorted(row[0] for row in clean.select("source_file").distinct().collect())
    values = [
        F.struct(F.lit(c).alias("column_name"), F.nanvl(F.col(c).cast("double"), F.lit(None).cast("double")).alias("value"))
        for c in columns
    ]
    counts = (
        clean.select("source_file", F.inline(F.array(*values)))
        .groupBy("source_file", "column_name", "value")
        .agg(F.count("value").alias("n"))
    )
    later = F.array(*map(F.lit, files[1:])).cast("array<string>")
    own = F.col("source_file") == F.col("file")
    sides = (
        counts.select("*", F.explode(F.filter(later, lambda file: file >= F.col("source_file"))).alias("file"))
        .groupBy("file", "column_name", "value")
        .agg(F.sum(F.when(own, F.col("n")).otherwise(0)).alias("here"), F.sum(F.when(own, 0).otherwise(F.col("n"))).alias("before"))
    )
    whole = Window.partitionBy("file", "column_name")
    so_far = whole.orderBy("value").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    here, before = (F.try_divide(F.sum(side).over(so_far), F.sum(side).over(whole)) for side in ("here", "before"))
    return (
        sides.withColumn("gap", F.abs(here - before))
        .groupBy(F.col("file").alias("source_file"), "column_name")
        .agg(F.sum("here").alias("file_count"), F.sum("before").alias("earlier_count"), F.max("gap").alias("drift"))
    )
