"""Demand, fare and tipping reports over clean trips.

Each report is one grouped aggregate. Spark computes partial aggregates inside
every scan task and shuffles only one row per group and task, so a hot group
(a busy hour, the most common passenger count) never lands whole on one
reducer. Reports that need several groupings of the same rows use a single
scan: every row is expanded into one (dimension, bucket) pair per grouping
and aggregated once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripkit.functions import features as X

DAY_NAMES: tuple[str, ...] = ("Mon", "Tue", "Wed", "Thu", "Fri", "Sat", "Sun")
HOURS: tuple[int, ...] = tuple(range(24))


def _duration() -> Column:
    return X.duration_minutes_col()


def overall_averages(clean: DataFrame) -> DataFrame:
    """One row: mean fare and mean distance of all trips."""
    return clean.agg(
        F.avg("fare_amount").alias("average_fare"),
        F.avg("trip_distance").alias("average_distance"),
    )


def _four_means() -> list[Column]:
    return [
        F.avg("fare_amount").alias("avg_fare"),
        F.avg("trip_distance").alias("avg_distance"),
        F.avg(_duration()).alias("avg_duration_min"),
        F.avg("tip_amount").alias("avg_tip"),
    ]


def ride_type_stats(clean: DataFrame) -> DataFrame:
    """Mean fare, distance, duration and tip of solo and group rides."""
    return clean.groupBy(X.ride_type_col().alias("ride_type")).agg(*_four_means())


def passenger_stats(clean: DataFrame) -> DataFrame:
    """Mean fare, distance, duration and tip per passenger count."""
    return clean.groupBy("passenger_count").agg(*_four_means()).orderBy("passenger_count")


def tip_ratio_by_passengers(clean: DataFrame) -> DataFrame:
    """Mean of per-trip tip / fare per passenger count."""
    return clean.groupBy("passenger_count").agg(F.avg(X.tip_ratio_col()).alias("avg_tip_ratio"))


def passenger_sums(clean: DataFrame) -> DataFrame:
    """Sums and counts of each measure per passenger count."""
    measures = {
        "fare": F.col("fare_amount"),
        "distance": F.col("trip_distance"),
        "duration": _duration(),
        "tip": F.col("tip_amount"),
        "ratio": X.tip_ratio_col(),
    }
    return clean.groupBy("passenger_count").agg(
        *[F.sum(c).alias(f"s_{k}") for k, c in measures.items()],
        *[F.count(c).alias(f"n_{k}") for k, c in measures.items()],
    )


def passenger_behaviour(parts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Passenger-count and solo/group comparisons from :func:`passenger_sums`.

    Returns (per passenger count, per ride type). Both read the few rows of
    ``parts``; a caller that uses both stores those first, so that the trips
    are read once.
    """
    by_count = parts.select(
        "passenger_count",
        X.ride_type_col().alias("ride_type"),
        *[
            (F.col(f"s_{k}") / F.col(f"n_{k}")).alias(name)
            for k, name in [
                ("fare", "avg_fare"),
                ("distance", "avg_distance"),
                ("duration", "avg_duration_min"),
                ("tip", "avg_tip"),
                ("ratio", "avg_tip_ratio"),
            ]
        ],
    )
    by_type = parts.groupBy(X.ride_type_col().alias("ride_type")).agg(
        *[
            (F.sum(f"s_{k}") / F.sum(f"n_{k}")).alias(name)
            for k, name in [
                ("fare", "avg_fare"),
                ("distance", "avg_distance"),
                ("duration", "avg_duration_min"),
                ("tip", "avg_tip"),
            ]
        ]
    )
    return by_count, by_type


def _trend(clean: DataFrame, key: Column, name: str) -> DataFrame:
    return clean.groupBy(key.alias(name)).agg(
        F.avg("fare_amount").alias("avg_fare"),
        F.avg("trip_distance").alias("avg_distance"),
        F.count(F.lit(1)).alias("trip_count"),
    )


def hourly_trends(clean: DataFrame) -> DataFrame:
    """Mean fare, mean distance and trip count per pickup hour."""
    return _trend(clean, F.hour(X.PICKUP), "hour")


def weekday_trends(clean: DataFrame) -> DataFrame:
    """As :func:`hourly_trends`, per day of week (1 = Sunday)."""
    return _trend(clean, F.dayofweek(X.PICKUP), "day_of_week")


def monthday_trends(clean: DataFrame) -> DataFrame:
    """As :func:`hourly_trends`, per day of month pooled over months."""
    return _trend(clean, F.dayofmonth(X.PICKUP), "day_of_month")


def fare_by_passengers(clean: DataFrame) -> DataFrame:
    return clean.groupBy("passenger_count").agg(
        F.avg("fare_amount").alias("avg_fare"), F.count(F.lit(1)).alias("trip_count")
    )


def fare_by_vendor(clean: DataFrame) -> DataFrame:
    return clean.groupBy("VendorID").agg(
        F.avg("fare_amount").alias("avg_fare"), F.count(F.lit(1)).alias("trip_count")
    )


def _trend_dimensions() -> list[tuple[str, Column]]:
    """Groupings of the temporal report: name and bucket expression."""
    pickup = F.col(X.PICKUP)
    return [
        ("hour", F.hour(pickup)),
        ("day_of_week", F.dayofweek(pickup)),
        ("day_of_month", F.dayofmonth(pickup)),
        ("passenger_count", F.col("passenger_count")),
        ("vendor", F.col("VendorID")),
        ("all", F.lit(0)),
    ]


def temporal_trends(clean: DataFrame) -> DataFrame:
    """All trend groupings in one long table from a single scan.

    Each trip expands into one (dimension, bucket) row per grouping, and one
    aggregate computes every mean and count. Dimension 'all' (bucket 0) holds
    the overall means.
    """
    pairs = F.array(
        *[
            F.struct(F.lit(name).alias("dimension"), expr.cast(T.LongType()).alias("bucket"))
            for name, expr in _trend_dimensions()
        ]
    )
    expanded = clean.select(
        F.inline(pairs), F.col("fare_amount"), F.col("trip_distance")
    )
    return expanded.groupBy("dimension", "bucket").agg(
        F.avg("fare_amount").alias("avg_fare"),
        F.avg("trip_distance").alias("avg_distance"),
        F.count(F.lit(1)).alias("trip_count"),
    )


def trips_per_hour(clean: DataFrame) -> DataFrame:
    return clean.groupBy(F.hour(X.PICKUP).alias("hour")).agg(F.count(F.lit(1)).alias("trip_count"))


def tip_by_distance_bin(clean: DataFrame) -> DataFrame:
    """Mean tip per right-closed distance band, bands in natural order."""
    out = clean.groupBy(X.distance_bin_col().alias("distance_bin")).agg(
        F.avg("tip_amount").alias("avg_tip")
    )
    return out.orderBy(X.distance_band_order_col()).select("distance_bin", "avg_tip")


def payment_distribution(clean: DataFrame) -> DataFrame:
    """Trips per payment type code, most frequent first."""
    return (
        clean.groupBy("payment_type")
        .agg(F.count(F.lit(1)).alias("count"))
        .orderBy(F.desc("count"), F.asc_nulls_last("payment_type"))
    )


def tip_percentage_by_passengers(clean: DataFrame) -> DataFrame:
    return clean.groupBy("passenger_count").agg(
        F.avg(X.tip_percentage_col()).alias("avg_tip_percentage")
    )


def passengers_by_hour(clean: DataFrame) -> DataFrame:
    return (
        clean.groupBy(F.hour(X.PICKUP).alias("hour"))
        .agg(F.avg("passenger_count").alias("avg_passenger_count"))
        .orderBy("hour")
    )


def _day_order(col: str = "day_name") -> Column:
    expr = F.when(F.col(col) == DAY_NAMES[0], 0)
    for i, d in enumerate(DAY_NAMES[1:], start=1):
        expr = expr.when(F.col(col) == d, i)
    return expr


def _hour_columns(cast: str) -> list[Column]:
    return [F.col(str(h)).cast(cast).alias(f"h{h}") for h in HOURS]


def revenue_matrix(clean: DataFrame) -> DataFrame:
    """Sum of ``total_amount`` by weekday name (rows) and pickup hour (h0..h23).

    The hour list is fixed, so the pivot needs no pass to discover values; a
    cell without trips is NULL. Days without trips have no row.
    """
    pivoted = (
        clean.withColumn("hour_of_day", F.hour(X.PICKUP))
        .groupBy(X.day_name_col().alias("day_name"))
        .pivot("hour_of_day", list(HOURS))
        .agg(F.sum("total_amount"))
    )
    return pivoted.select("day_name", *_hour_columns("double")).orderBy(_day_order())


def demand_matrix(clean: DataFrame) -> DataFrame:
    """Trip counts by weekday name and hour; always seven rows, Monday first.

    The seven-row weekday table is joined on as a broadcast dimension, so
    weekdays without trips still get a row of NULL cells.
    """
    spark = clean.sparkSession
    pivoted = (
        clean.withColumn("hour_of_day", F.hour(X.PICKUP))
        .groupBy(X.day_name_col().alias("day_name"))
        .pivot("hour_of_day", list(HOURS))
        .agg(F.count(F.lit(1)))
    )
    days = weekday_table(spark)
    joined = days.join(F.broadcast(pivoted), "day_name", "left")
    return joined.orderBy("day_order").select("day_name", *_hour_columns("bigint"))


def weekday_table(spark: SparkSession) -> DataFrame:
    """The seven weekday names with their position, Monday = 0."""
    return spark.createDataFrame(
        [(d, i) for i, d in enumerate(DAY_NAMES)], "day_name string, day_order int"
    )


def zone_tip_profile(clean: DataFrame, min_trips: int = 100, card_type: int = 1) -> DataFrame:
    """Mean tip percentage of card trips per pickup zone with enough of them.

    Cash tips are mostly not recorded, so only card trips (payment type 1)
    say anything about tipping. Zones need ``min_trips`` card trips.
    """
    return (
        clean.filter(F.col("payment_type") == card_type)
        .groupBy("PULocationID")
        .agg(
            F.count(F.lit(1)).alias("card_trips"),
            F.avg(X.tip_percentage_col()).alias("avg_tip_percentage"),
        )
        .filter(F.col("card_trips") >= min_trips)
    )
