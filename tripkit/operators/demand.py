"""Changes in the demand of zones, and fare summaries that can be added up."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripkit.schema import DO, PICKUP, PU

# ------------------------------------------------------------ shifts


def level_changes(counts: np.ndarray, min_days: int, penalty: float) -> list[int]:
    """Where periods after the first start, in the cheapest division of ``counts``.

    A division costs the squared differences of the counts from their period's
    mean, and ``penalty`` for every period after the first.
    """
    level = counts - round(float(counts.mean()))  # keeps the squares small
    sums, squares = (np.concatenate([[0.0], np.cumsum(x)]) for x in (level, level * level))
    days = len(counts)
    cost, start_of = np.full(days + 1, np.inf), [0] * (days + 1)
    cost[0] = -penalty
    for end in range(min_days, days + 1):
        start = np.arange(end - min_days + 1)
        within = squares[end] - squares[start] - (sums[end] - sums[start]) ** 2 / (end - start)
        costs = cost[start] + penalty + within
        start_of[end] = int(np.argmin(costs))
        cost[end] = costs[start_of[end]]
    starts, end = [], days
    while end:
        end = start_of[end]
        starts.append(end)
    return starts[-2::-1]


def _zone_shifts(first: dt.date, days: int, min_days: int, strictness: float) -> Callable[[pd.DataFrame], pd.DataFrame]:
    def shifts(zone: pd.DataFrame) -> pd.DataFrame:
        counts = np.zeros(days)
        counts[zone["day"].to_numpy()] = zone["trips"]
        noise = max(1.0, float(np.mean((counts[7:] - counts[:-7]) ** 2)) / 2)
        starts = [0, *level_changes(counts, min_days, strictness * noise), days]
        means = [counts[a:b].mean() for a, b in zip(starts, starts[1:])]
        return pd.DataFrame(
            {
                PU: zone[PU].iloc[0],
                "change_date": pd.Series([first + dt.timedelta(days=s) for s in starts[1:-1]], dtype="object"),
                "trips_before": means[:-1],
                "trips_after": means[1:],
            }
        )

    return shifts


def zone_demand_shifts(valid: DataFrame, year: int = 2024, min_days: int = 14, strictness: float = 18) -> DataFrame:
    """Dates of ``year`` on which a zone's daily pickups moved to a new level,
    with the mean of the days before and after, up to the neighbouring changes.

    Levels last ``min_days`` at least. A change counts if it explains more than
    ``strictness`` times the zone's usual variance from week to week. Trips are
    counted by day first, so each zone's search reads one row per day.
    """
    first = dt.date(year, 1, 1)
    days = (dt.date(year + 1, 1, 1) - first).days
    day = F.date_diff(F.to_date(PICKUP), F.lit(first))
    daily = valid.groupBy(PU, day.alias("day")).agg(F.count("*").alias("trips")).where(F.col("day").between(0, days - 1))
    schema = f"{PU} int, change_date date, trips_before double, trips_after double"
    return daily.groupBy(PU).applyInPandas(_zone_shifts(first, days, min_days, strictness), schema)


# ------------------------------------------------------------ alerts


def hourly_pickups(valid: DataFrame) -> DataFrame:
    """Pickups per zone and calendar hour, without the hours that have none."""
    hour = F.window(PICKUP, "1 hour")["start"].alias("window_start")
    return valid.groupBy(PU, hour).agg(F.count("*").alias("trip_count"))


def demand_alerts(hourly: DataFrame, first: str, end: str, weeks: int = 8) -> DataFrame:
    """Hours in which a zone had unusually many or few pickups.

    ``hourly`` is the table of :func:`hourly_pickups`; its hours from ``first``
    up to ``end`` count. The usual count is the mean of the same hour in the
    ``weeks`` before, so alerts start that much later. Every count adds to the
    usual one of the weeks after it. An hour without trips is thus judged too,
    wherever some were usual, and no table of all hours is needed.
    """
    start, stop = (F.lit(t).cast("timestamp_ntz") for t in (first, end))
    counted = hourly.where((F.col("window_start") >= start) & (F.col("window_start") < stop))
    shares = [
        F.struct(
            (F.col("window_start") + F.expr(f"INTERVAL {7 * week} DAY")).alias("window_start"),
            F.when(F.lit(week == 0), F.col("trip_count")).otherwise(0).alias("now"),
            F.when(F.lit(week > 0), F.col("trip_count")).otherwise(0).alias("earlier"),
        )
        for week in range(weeks + 1)
    ]
    judged = (
        counted.select(PU, F.inline(F.array(*shares)))
        .where((F.col("window_start") >= start + F.expr(f"INTERVAL {7 * weeks} DAY")) & (F.col("window_start") < stop))
        .groupBy(PU, "window_start")
        .agg(F.sum("now").alias("trip_count"), (F.sum("earlier") / weeks).alias("usual_count"))
    )
    away, allowed = F.col("trip_count") - F.col("usual_count"), 3 * F.sqrt(F.col("usual_count") + 1)
    alert = F.when(away > allowed, "high").when(away < -allowed, "low")
    return judged.withColumn("alert", alert).where("alert IS NOT NULL")


# ------------------------------------------------------------ summaries


def monthly_fare_summaries(valid: DataFrame, accuracy: int = 1000) -> DataFrame:
    """One small row per month: trips, a sketch of their fares and one of their
    routes. Sketches of several months can be merged.

    With the default ``accuracy``, the rank of a quartile is off by about 0.3 %
    of the trips; the number of routes by about 1 %.
    """
    return valid.groupBy(F.trunc(F.to_date(PICKUP), "month").alias("month")).agg(
        F.count("*").alias("trip_count"),
        F.kll_sketch_agg_double("fare_amount", accuracy).alias("fares"),
        F.hll_sketch_agg(F.xxhash64(PU, DO), 14).alias("routes"),
    )


def fare_spans(summaries: DataFrame, year: int = 2024) -> DataFrame:
    """Fare quartiles and distinct routes of every span of months of ``year``
    that has trips, from the table of :func:`monthly_fare_summaries` alone."""
    month = F.month("month")
    merged = (
        summaries.where(F.year("month") == year)
        .select("*", month.alias("number"), F.explode(F.sequence(F.lit(1), month)).alias("first_month"))
        .select("*", F.explode(F.sequence("number", F.lit(12))).alias("last_month"))
        .groupBy("first_month", "last_month")
        .agg(
            F.sum("trip_count").alias("trip_count"),
            F.kll_merge_agg_double("fares").alias("fares"),
            F.hll_sketch_estimate(F.hll_union_agg("routes")).alias("distinct_routes"),
        )
    )
    ranks = {"fare_q1": 0.25, "fare_median": 0.5, "fare_q3": 0.75}
    quartiles = [F.kll_sketch_get_quantile_double("fares", F.lit(rank)).alias(name) for name, rank in ranks.items()]
    return merged.select("first_month", "last_month", "trip_count", *quartiles, "distinct_routes")
