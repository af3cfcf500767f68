"""Derived trip columns as Spark column expressions.

All of these are built-in expressions, so they run inside whole-stage code
generation next to the scan; none needs a Python UDF. Functions named
``*_col`` return a :class:`~pyspark.sql.Column`; the others add columns to a
DataFrame and keep the rest.

Times are wall-clock values as stored (``timestamp_ntz``): durations and
calendar parts never depend on the session time zone.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripkit.schema import DO, DROPOFF, PICKUP, PU

# Zones treated as airport zones by the tip models: 1, 132, 138 and 140.
AIRPORT_ZONES: tuple[int, ...] = (1, 132, 138, 140)
# Days marked as weekend, as Spark day-of-week numbers (1 = Sunday): 6 and 7,
# which are Friday and Saturday. Pass (1, 7) for Saturday and Sunday.
WEEKEND_DAYS: tuple[int, ...] = (6, 7)
# Night runs from 22:00 to 05:59.
NIGHT_START_HOUR = 22
NIGHT_END_HOUR = 6
# Upper edges of the right-closed distance bands, in miles, and their labels.
DISTANCE_EDGES: tuple[float, ...] = (1, 3, 5, 10)
DISTANCE_LABELS: tuple[str, ...] = ("0-1 mi", "1-3 mi", "3-5 mi", "5-10 mi", "10+ mi")
# Added to the distance before dividing the fare by it.
FARE_PER_MILE_EPS = 0.01
# Columns that get ln(1 + x) versions for skew reduction.
LOG_SOURCE_COLUMNS: tuple[str, ...] = (
    "trip_distance",
    "fare_amount",
    "tolls_amount",
    "Airport_fee",
    "passenger_count",
)
# The five skew-reduced model features, in model order.
TRANSFORMED_FEATURES: tuple[str, ...] = (
    "sqrt_log_trip_distance",
    "log_fare_amount",
    "log_tolls_amount",
    "log_Airport_fee",
    "log_passenger_count",
)


def round_half_up(col: Column | str, decimals: int) -> Column:
    """Round half away from zero, as report tables show averages."""
    return F.round(F.col(col) if isinstance(col, str) else col, decimals)


# ---------------------------------------------------------------- time


def duration_minutes_col(pickup: str = PICKUP, dropoff: str = DROPOFF) -> Column:
    """(dropoff - pickup) in whole seconds, divided by 60; NULL if a time is NULL.

    ``unix_timestamp`` truncates each time to whole seconds and, on
    ``timestamp_ntz``, ignores the session zone, so a trip across a daylight
    saving change keeps its wall-clock length.
    """
    return (F.unix_timestamp(F.col(dropoff)) - F.unix_timestamp(F.col(pickup))) / 60.0


def trip_duration(df: DataFrame, name: str = "trip_duration_minutes") -> DataFrame:
    """Add the trip duration in minutes."""
    return df.withColumn(name, duration_minutes_col())


def day_name_col(ts: str = PICKUP) -> Column:
    """English three-letter weekday, 'Mon' to 'Sun'."""
    return F.date_format(F.col(ts), "E")


def weekend_flag_col(days: Sequence[int] = WEEKEND_DAYS, ts: str = PICKUP) -> Column:
    """1 when the day of week is in ``days``, else 0 (also for a NULL time)."""
    return F.when(F.dayofweek(F.col(ts)).isin(*days), 1).otherwise(0)


def night_flag_col(
    start: int = NIGHT_START_HOUR, end: int = NIGHT_END_HOUR, ts: str = PICKUP
) -> Column:
    """1 when the hour is before ``end`` or at/after ``start``, else 0."""
    h = F.hour(F.col(ts))
    return F.when((h < end) | (h >= start), 1).otherwise(0)


def calendar_features(df: DataFrame, ts: str = PICKUP) -> DataFrame:
    """Add pickup hour, day of week (1 = Sunday), day of month, month, day
    name and the weekend and night flags."""
    c = F.col(ts)
    return df.withColumns(
        {
            "pickup_hour": F.hour(c),
            "pickup_dayofweek": F.dayofweek(c),
            "pickup_dayofmonth": F.dayofmonth(c),
            "pickup_month": F.month(c),
            "day_name": day_name_col(ts),
            "is_weekend": weekend_flag_col(ts=ts),
            "is_night": night_flag_col(ts=ts),
        }
    )


# ---------------------------------------------------------------- categories


def ride_type_col() -> Column:
    """'Solo' for exactly one passenger, else 'Group' (NULL counts as Group)."""
    return F.when(F.col("passenger_count") == 1, "Solo").otherwise("Group")


def distance_bin_col(
    edges: Sequence[float] = DISTANCE_EDGES, labels: Sequence[str] = DISTANCE_LABELS
) -> Column:
    """Right-closed distance bands; NULL and NaN fall in the last band."""
    if len(labels) != len(edges) + 1:
        raise ValueError("distance bands need one more label than edges")
    d = F.col("trip_distance")
    expr = F.when(d <= edges[0], labels[0])
    for edge, label in zip(edges[1:], labels[1:-1]):
        expr = expr.when(d <= edge, label)
    return expr.otherwise(labels[-1])


def distance_band_order_col(
    edges: Sequence[float] = DISTANCE_EDGES, labels: Sequence[str] = DISTANCE_LABELS
) -> Column:
    """Position of a band label in its natural order (0 for '0-1 mi')."""
    expr = F.when(F.col("distance_bin") == labels[0], 0)
    for i, label in enumerate(labels[1:], start=1):
        expr = expr.when(F.col("distance_bin") == label, i)
    return expr


def airport_flag_col(zones: Iterable[int] = AIRPORT_ZONES) -> Column:
    """1 when either end of the trip is an airport zone, else 0."""
    zones = list(zones)
    return F.when(F.col(PU).isin(*zones) | F.col(DO).isin(*zones), 1).otherwise(0)


def same_zone_flag_col() -> Column:
    """1 when both zones are known and equal, else 0."""
    return F.when(F.col(PU) == F.col(DO), 1).otherwise(0)


def store_forward_flag_col() -> Column:
    """1 when the store-and-forward flag is exactly 'Y', else 0."""
    return F.when(F.col("store_and_fwd_flag") == "Y", 1).otherwise(0)


def category_features(df: DataFrame, airport_zones: Iterable[int] = AIRPORT_ZONES) -> DataFrame:
    """Add ride type, distance band and the airport, same-zone and
    store-and-forward flags."""
    return df.withColumns(
        {
            "ride_type": ride_type_col(),
            "distance_bin": distance_bin_col(),
            "is_airport_trip": airport_flag_col(airport_zones),
            "is_same_zone": same_zone_flag_col(),
            "store_and_fwd_flag_numeric": store_forward_flag_col(),
        }
    )


def day_name(df: DataFrame, name: str = "day_name") -> DataFrame:
    return df.withColumn(name, day_name_col())


def weekend_flag(df: DataFrame, days: Sequence[int] = WEEKEND_DAYS) -> DataFrame:
    return df.withColumn("is_weekend", weekend_flag_col(days))


def night_flag(df: DataFrame, start: int = NIGHT_START_HOUR, end: int = NIGHT_END_HOUR) -> DataFrame:
    return df.withColumn("is_night", night_flag_col(start, end))


def ride_type(df: DataFrame) -> DataFrame:
    return df.withColumn("ride_type", ride_type_col())


def distance_bin(
    df: DataFrame, edges: Sequence[float] = DISTANCE_EDGES, labels: Sequence[str] = DISTANCE_LABELS
) -> DataFrame:
    return df.withColumn("distance_bin", distance_bin_col(edges, labels))


def airport_flag(df: DataFrame, zones: Iterable[int] = AIRPORT_ZONES) -> DataFrame:
    return df.withColumn("is_airport_trip", airport_flag_col(zones))


def same_zone_flag(df: DataFrame) -> DataFrame:
    return df.withColumn("is_same_zone", same_zone_flag_col())


def store_forward_flag(df: DataFrame) -> DataFrame:
    return df.withColumn("store_and_fwd_flag_numeric", store_forward_flag_col())


# ---------------------------------------------------------------- ratios
# Each ratio keeps its own guard: reports and models defined them differently.


def tip_ratio_col() -> Column:
    """tip / fare; NULL when the fare is 0 or either value is NULL."""
    fare = F.col("fare_amount")
    return F.when(fare != 0, F.col("tip_amount") / fare)


def tip_percentage_col() -> Column:
    """tip / fare * 100 when the fare is positive, else 0."""
    fare = F.col("fare_amount")
    return F.when(fare > 0, F.col("tip_amount") / fare * 100).otherwise(F.lit(0.0))


def guarded_ratio_col(numerator: Column | str, denominator: Column | str) -> Column:
    """numerator / denominator, or 0 when the denominator is 0 or NULL."""
    n = F.col(numerator) if isinstance(numerator, str) else numerator
    d = F.col(denominator) if isinstance(denominator, str) else denominator
    return F.when(d != 0, n / d).otherwise(F.lit(0.0))


def fare_per_mile_col(eps: float = FARE_PER_MILE_EPS) -> Column:
    """fare / (distance + eps); NULL when that divisor is 0 or NULL."""
    divisor = F.col("trip_distance") + F.lit(eps)
    return F.when(divisor != 0, F.col("fare_amount") / divisor)


def tip_ratio(df: DataFrame) -> DataFrame:
    return df.withColumn("tip_ratio", tip_ratio_col())


def tip_percentage(df: DataFrame) -> DataFrame:
    return df.withColumn("tip_percentage", tip_percentage_col())


def fare_per_mile(df: DataFrame, eps: float = FARE_PER_MILE_EPS) -> DataFrame:
    return df.withColumn("fare_per_mile", fare_per_mile_col(eps))


def ratio_features(df: DataFrame) -> DataFrame:
    """Add the tip and fare ratios used by reports and models.

    Needs ``trip_duration_minutes`` for ``fare_per_minute``.
    ``tip_percent_fare`` is a fraction despite its name.
    """
    return df.withColumns(
        {
            "tip_ratio": tip_ratio_col(),
            "tip_percentage": tip_percentage_col(),
            "tip_per_mile": guarded_ratio_col("tip_amount", "trip_distance"),
            "tip_percent_fare": guarded_ratio_col("tip_amount", "fare_amount"),
            "fare_per_minute": guarded_ratio_col("fare_amount", "trip_duration_minutes"),
            "fare_per_mile": fare_per_mile_col(),
        }
    )


# ---------------------------------------------------------------- transforms


def log1p_col(name: str) -> Column:
    """ln(1 + x); NULL when x is NULL or x <= -1, NaN for NaN."""
    return F.log1p(F.col(name).cast("double"))


def log_features(df: DataFrame, cols: Iterable[str] = LOG_SOURCE_COLUMNS) -> DataFrame:
    """Add ``log_<col>`` = ln(1 + col) for each column."""
    return df.withColumns({f"log_{c}": log1p_col(c) for c in cols})


def sqrt_log_distance(df: DataFrame) -> DataFrame:
    """Add ``sqrt_log_trip_distance`` = sqrt(ln(1 + distance)); NaN below 0."""
    return df.withColumn("sqrt_log_trip_distance", F.sqrt(log1p_col("trip_distance")))


def interaction_features(df: DataFrame) -> DataFrame:
    """Add the products ``fare_x_distance`` and ``duration_x_distance``.

    Needs ``trip_duration_minutes``.
    """
    return df.withColumns(
        {
            "fare_x_distance": F.col("fare_amount") * F.col("trip_distance"),
            "duration_x_distance": F.col("trip_duration_minutes") * F.col("trip_distance"),
        }
    )


def transformed_features(df: DataFrame) -> DataFrame:
    """Add the log, square-root-log and interaction features."""
    out = log_features(df)
    out = sqrt_log_distance(out)
    if "trip_duration_minutes" not in out.columns:
        out = trip_duration(out)
    return interaction_features(out)
