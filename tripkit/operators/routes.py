"""Zone and route analysis.

A route is the ordered pair (pickup zone, dropoff zone); same-zone pairs are
routes too. There are at most a few hundred zones, so the route aggregate has
at most tens of thousands of rows however many trips feed it: it is computed
with partial aggregation (a hot zone such as a busy midtown zone is summed
inside every scan task first) and every ranking below works on that small
result. Rankings use ``orderBy(...).limit(k)``, which Spark runs as a
per-partition top-k followed by a merge of k candidates per partition.

Ties are broken by the zone ids, ascending, so every top-k is deterministic.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripkit.functions import features as X
from tripkit.functions.features import round_half_up
from tripkit.operators.cleaning import valid_locations_col
from tripkit.schema import DO, PU


def route_stats(valid: DataFrame, min_trips: int = 10) -> DataFrame:
    """Per route: trip count and unrounded mean distance, duration and fare.

    Only routes with at least ``min_trips`` trips are kept.
    """
    return (
        valid.groupBy(PU, DO)
        .agg(
            F.count(F.lit(1)).alias("trip_count"),
            F.avg("trip_distance").alias("avg_distance"),
            F.avg(X.duration_minutes_col()).alias("avg_duration_minutes"),
            F.avg("fare_amount").alias("avg_fare"),
        )
        .filter(F.col("trip_count") >= min_trips)
    )


def _route_keys() -> list[Column]:
    return [F.col(PU).alias("Pickup_Zone"), F.col(DO).alias("Dropoff_Zone")]


def top_routes(routes: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` most frequent routes with their means rounded to 2 decimals."""
    return (
        routes.orderBy(F.desc("trip_count"), F.asc(PU), F.asc(DO))
        .limit(k)
        .select(
            *_route_keys(),
            "trip_count",
            round_half_up("avg_distance", 2).alias("avg_distance_miles"),
            round_half_up("avg_duration_minutes", 2).alias("avg_duration_min"),
            round_half_up("avg_fare", 2).alias("avg_fare"),
        )
    )


def _by_duration(routes: DataFrame, min_trips: int, k: int, longest: bool) -> DataFrame:
    order = F.desc("avg_duration_minutes") if longest else F.asc("avg_duration_minutes")
    return (
        routes.filter(F.col("trip_count") >= min_trips)
        .orderBy(order, F.asc(PU), F.asc(DO))
        .limit(k)
        .select(
            *_route_keys(),
            "trip_count",
            round_half_up("avg_duration_minutes", 2).alias("avg_duration_min"),
            round_half_up("avg_distance", 2).alias("avg_distance_miles"),
        )
    )


def longest_routes(routes: DataFrame, min_trips: int = 50, k: int = 15) -> DataFrame:
    """Routes with at least ``min_trips`` trips and the longest mean duration."""
    return _by_duration(routes, min_trips, k, longest=True)


def shortest_routes(routes: DataFrame, min_trips: int = 50, k: int = 15) -> DataFrame:
    """Routes with at least ``min_trips`` trips and the shortest mean duration."""
    return _by_duration(routes, min_trips, k, longest=False)


def route_efficiency(routes: DataFrame, min_trips: int = 30) -> DataFrame:
    """Mean speed of routes with at least ``min_trips`` trips.

    Speed is a ratio of means: mean distance / (mean minutes / 60). Routes
    need positive mean distance and duration. Values are rounded to 2 decimals.
    """
    return routes.filter(
        (F.col("trip_count") >= min_trips)
        & (F.col("avg_distance") > 0)
        & (F.col("avg_duration_minutes") > 0)
    ).select(
        *_route_keys(),
        "trip_count",
        round_half_up("avg_distance", 2).alias("avg_distance_miles"),
        round_half_up("avg_duration_minutes", 2).alias("avg_duration_min"),
        round_half_up(F.col("avg_distance") / (F.col("avg_duration_minutes") / 60), 2).alias(
            "avg_speed_mph"
        ),
    )


def fastest_routes(efficiency: DataFrame, k: int = 15) -> DataFrame:
    """Highest rounded speeds of :func:`route_efficiency`."""
    return efficiency.orderBy(
        F.desc("avg_speed_mph"), F.asc("Pickup_Zone"), F.asc("Dropoff_Zone")
    ).limit(k)


def slowest_routes(efficiency: DataFrame, k: int = 15) -> DataFrame:
    """Lowest rounded speeds of :func:`route_efficiency`."""
    return efficiency.orderBy(
        F.asc("avg_speed_mph"), F.asc("Pickup_Zone"), F.asc("Dropoff_Zone")
    ).limit(k)


def same_zone_stats(valid: DataFrame, k: int = 15) -> DataFrame:
    """Zones with the most trips that start and end there; no minimum count."""
    return (
        valid.filter(F.col(PU) == F.col(DO))
        .groupBy(F.col(PU).alias("Zone_ID"))
        .agg(
            F.count(F.lit(1)).alias("same_zone_trips"),
            F.avg("trip_distance").alias("d"),
            F.avg(X.duration_minutes_col()).alias("m"),
            F.avg("fare_amount").alias("f"),
        )
        .orderBy(F.desc("same_zone_trips"), F.asc("Zone_ID"))
        .limit(k)
        .select(
            "Zone_ID",
            "same_zone_trips",
            round_half_up("d", 2).alias("avg_distance_miles"),
            round_half_up("m", 2).alias("avg_duration_min"),
            round_half_up("f", 2).alias("avg_fare"),
        )
    )


def route_summary(routes: DataFrame, min_trips: int = 20) -> DataFrame:
    """Significant routes with means rounded to 3 decimals, for charting."""
    return routes.filter(F.col("trip_count") >= min_trips).select(
        PU,
        DO,
        "trip_count",
        round_half_up("avg_distance", 3).alias("avg_distance"),
        round_half_up("avg_duration_minutes", 3).alias("avg_duration"),
        round_half_up("avg_fare", 3).alias("avg_fare"),
    )


def top_pickup_zones(valid: DataFrame, k: int = 15) -> DataFrame:
    return (
        valid.groupBy(PU)
        .agg(F.count(F.lit(1)).alias("pickup_count"))
        .orderBy(F.desc("pickup_count"), F.asc(PU))
        .limit(k)
    )


def top_dropoff_zones(valid: DataFrame, k: int = 15) -> DataFrame:
    return (
        valid.groupBy(DO)
        .agg(F.count(F.lit(1)).alias("dropoff_count"))
        .orderBy(F.desc("dropoff_count"), F.asc(DO))
        .limit(k)
    )


def zone_activity_all(valid: DataFrame) -> DataFrame:
    """Pickups, dropoffs and their sum for every zone touched by a trip.

    Rather than aggregating pickups and dropoffs separately and full-outer
    joining them, each trip emits (pickup zone, 1, 0) and (dropoff zone, 0, 1)
    and one aggregate sums both: one scan, one small shuffle, no join. A
    same-zone trip counts twice, once on each side.
    """
    sides = F.array(
        F.struct(F.col(PU).alias("LocationID"), F.lit(1).alias("p"), F.lit(0).alias("d")),
        F.struct(F.col(DO).alias("LocationID"), F.lit(0).alias("p"), F.lit(1).alias("d")),
    )
    return (
        valid.select(F.inline(sides))
        .groupBy("LocationID")
        .agg(
            F.sum("p").cast(T.LongType()).alias("pickup_count"),
            F.sum("d").cast(T.LongType()).alias("dropoff_count"),
        )
        .withColumn("total_activity", F.col("pickup_count") + F.col("dropoff_count"))
    )


def zone_activity(valid: DataFrame, k: int = 15) -> DataFrame:
    """The ``k`` zones with the most pickups plus dropoffs."""
    return (
        zone_activity_all(valid)
        .orderBy(F.desc("total_activity"), F.asc("LocationID"))
        .limit(k)
    )


def pair_counts(clean: DataFrame) -> DataFrame:
    """Trips per ordered (pickup, dropoff) pair, zones unchecked."""
    return clean.groupBy(PU, DO).agg(F.count(F.lit(1)).alias("trip_count"))


def top_route_matrix(clean: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most frequent pairs in long form: one heatmap cell per row.

    Cells outside the top pairs are empty; pivoting to a matrix is left to the
    chart, since its columns depend on the data.
    """
    return (
        pair_counts(clean)
        .orderBy(F.desc("trip_count"), F.asc(PU), F.asc(DO))
        .limit(k)
    )


def top_fare_per_mile_zones(clean: DataFrame, k: int = 10) -> DataFrame:
    """Pickup zones with the highest mean of fare / (distance + 0.01)."""
    return (
        clean.groupBy(PU)
        .agg(F.avg(X.fare_per_mile_col()).alias("avg_fare_per_mile"))
        .orderBy(F.desc_nulls_last("avg_fare_per_mile"), F.asc(PU))
        .limit(k)
    )


def route_graph_edges(clean: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` busiest pairs as directed edges weighted by trip count."""
    return (
        pair_counts(clean)
        .orderBy(F.desc("trip_count"), F.asc(PU), F.asc(DO))
        .limit(k)
        .select(
            F.col(PU).alias("src"),
            F.col(DO).alias("dst"),
            F.col("trip_count").alias("weight"),
        )
    )


def route_graph_vertices(edges: DataFrame) -> DataFrame:
    """Distinct zones that are an end of some edge."""
    return (
        edges.select(F.col("src").alias("zone"))
        .union(edges.select(F.col("dst").alias("zone")))
        .distinct()
    )


def route_speed_spread(routes: DataFrame, min_trips: int = 30) -> DataFrame:
    """How much faster the fastest well-travelled route is than the slowest.

    Over routes with at least ``min_trips`` trips and positive mean distance
    and duration: the number of routes, the highest and lowest speed (ratio
    of means, unrounded) and their ratio.
    """
    speed = F.col("avg_distance") / (F.col("avg_duration_minutes") / 60)
    eligible = routes.filter(
        (F.col("trip_count") >= min_trips)
        & (F.col("avg_distance") > 0)
        & (F.col("avg_duration_minutes") > 0)
    )
    return eligible.agg(
        F.count(F.lit(1)).alias("n_routes"),
        F.max(speed).alias("max_speed_mph"),
        F.min(speed).alias("min_speed_mph"),
    ).withColumn("speed_spread", F.col("max_speed_mph") / F.col("min_speed_mph"))


def same_zone_share(valid: DataFrame) -> DataFrame:
    """Valid trips, those starting and ending in the same zone, and their share."""
    return valid.agg(
        F.count(F.lit(1)).alias("valid_trips"),
        F.count_if(F.col(PU) == F.col(DO)).alias("same_zone_trips"),
    ).withColumn(
        "same_zone_share",
        F.when(F.col("valid_trips") > 0, F.col("same_zone_trips") / F.col("valid_trips")),
    )


# ------------------------------------------------------------ one-pass study


def pair_summary(clean: DataFrame) -> DataFrame:
    """Sums and counts per (pickup, dropoff) pair, NULL and zero zones included.

    With at most a few hundred zones this has at most tens of thousands of
    rows, whatever the number of trips, and every zone and route table of the
    study can be derived from it without reading the trips again.
    """
    duration = X.duration_minutes_col()
    return clean.groupBy(PU, DO).agg(
        F.count(F.lit(1)).alias("trip_count"),
        F.sum("trip_distance").alias("sum_distance"),
        F.count("trip_distance").alias("n_distance"),
        F.sum(duration).alias("sum_duration"),
        F.count(duration).alias("n_duration"),
        F.sum("fare_amount").alias("sum_fare"),
        F.count("fare_amount").alias("n_fare"),
    )


def _valid_pairs(pairs: DataFrame) -> DataFrame:
    return pairs.filter(valid_locations_col())


def _means(prefix: str = "") -> list[Column]:
    return [
        (F.col("sum_distance") / F.col("n_distance")).alias(f"{prefix}avg_distance"),
        (F.col("sum_duration") / F.col("n_duration")).alias(f"{prefix}avg_duration_minutes"),
        (F.col("sum_fare") / F.col("n_fare")).alias(f"{prefix}avg_fare"),
    ]


def routes_from_pairs(pairs: DataFrame, min_trips: int = 10) -> DataFrame:
    """:func:`route_stats` computed from a :func:`pair_summary`."""
    return (
        _valid_pairs(pairs)
        .filter(F.col("trip_count") >= min_trips)
        .select(PU, DO, "trip_count", *_means())
    )


def location_quality_from_pairs(pairs: DataFrame) -> DataFrame:
    """:func:`tripkit.operators.profiling.location_quality` from a pair summary."""
    pu, do = F.col(PU), F.col(DO)
    n = F.col("trip_count")
    zero = F.lit(0).cast(T.LongType())
    return pairs.agg(
        F.coalesce(F.sum(F.when(pu.isNull() | (pu == 0), n)), zero).alias("null_or_zero_pickup"),
        F.coalesce(F.sum(F.when(do.isNull() | (do == 0), n)), zero).alias("null_or_zero_dropoff"),
        F.coalesce(F.sum(F.when(valid_locations_col(), n)), zero).alias("valid_trips"),
    )


def zone_activity_from_pairs(pairs: DataFrame) -> DataFrame:
    """Pickups, dropoffs and their sum per zone, from a pair summary."""
    valid = _valid_pairs(pairs)
    sides = F.array(
        F.struct(F.col(PU).alias("LocationID"), F.col("trip_count").alias("p"), F.lit(0).cast(T.LongType()).alias("d")),
        F.struct(F.col(DO).alias("LocationID"), F.lit(0).cast(T.LongType()).alias("p"), F.col("trip_count").alias("d")),
    )
    return (
        valid.select(F.inline(sides))
        .groupBy("LocationID")
        .agg(F.sum("p").alias("pickup_count"), F.sum("d").alias("dropoff_count"))
        .withColumn("total_activity", F.col("pickup_count") + F.col("dropoff_count"))
    )


def same_zone_from_pairs(pairs: DataFrame, k: int = 15) -> DataFrame:
    """:func:`same_zone_stats` from a pair summary."""
    return (
        _valid_pairs(pairs)
        .filter(F.col(PU) == F.col(DO))
        .select(F.col(PU).alias("Zone_ID"), F.col("trip_count").alias("same_zone_trips"), *_means())
        .orderBy(F.desc("same_zone_trips"), F.asc("Zone_ID"))
        .limit(k)
        .select(
            "Zone_ID",
            "same_zone_trips",
            round_half_up("avg_distance", 2).alias("avg_distance_miles"),
            round_half_up("avg_duration_minutes", 2).alias("avg_duration_min"),
            round_half_up("avg_fare", 2).alias("avg_fare"),
        )
    )


def hourly_speed_profile(valid: DataFrame) -> DataFrame:
    """Trips and mean speed per pickup weekday (1 = Sunday) and hour.

    Speed is a ratio of means, as for routes: mean distance / (mean minutes /
    60), over trips with a positive duration; NULL when a cell has none.
    Shows when the city is slow, the time pattern behind route speeds.
    """
    duration = X.duration_minutes_col()
    moving = duration > 0
    cells = valid.groupBy(
        F.dayofweek(X.PICKUP).alias("day_of_week"), F.hour(X.PICKUP).alias("hour")
    ).agg(
        F.count(F.lit(1)).alias("trip_count"),
        F.avg(F.when(moving, F.col("trip_distance"))).alias("d"),
        F.avg(F.when(moving, duration)).alias("m"),
    )
    return cells.select(
        "day_of_week",
        "hour",
        "trip_count",
        F.when(F.col("m") > 0, F.col("d") / (F.col("m") / 60)).alias("avg_speed_mph"),
    )


def monthly_route_stats(valid: DataFrame, min_trips: int = 20) -> DataFrame:
    """:func:`route_stats` per pickup month (1-12, pooled over years).

    Routes with at least ``min_trips`` trips in that month; unrounded means.
    Shows how the common, long and fast routes change over the year.
    """
    return (
        valid.groupBy(F.month(X.PICKUP).alias("pickup_month"), PU, DO)
        .agg(
            F.count(F.lit(1)).alias("trip_count"),
            F.avg("trip_distance").alias("avg_distance"),
            F.avg(X.duration_minutes_col()).alias("avg_duration_minutes"),
            F.avg("fare_amount").alias("avg_fare"),
        )
        .filter(F.col("trip_count") >= min_trips)
    )
