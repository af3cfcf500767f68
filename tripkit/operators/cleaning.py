"""Cleaning rules for raw trip records.

One ordered list of named rules drives the cleaned table, the rejection
quarantine and the cleaning funnel, so the three can never disagree.

A rule is a predicate that is TRUE for rows it keeps. Comparisons with NULL
are NULL, which a filter drops, and NaN compares greater than every number in
Spark, so a NaN fails every upper bound; the required-columns rule also
rejects NaN explicitly. All rules are plain comparisons, so Spark pushes the
bounds and NOT NULL checks down to the Parquet scan and skips row groups
whose statistics rule them out.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripkit.schema import DO, DROPOFF, PICKUP, PU


@dataclass(frozen=True)
class Rule:
    """A named keep-predicate. ``build`` returns the predicate column."""

    name: str
    build: Callable[[], Column]

    def keeps(self) -> Column:
        return self.build()

    def passes(self) -> Column:
        """The predicate with NULL read as failure (for counting and tagging)."""
        return F.coalesce(self.build(), F.lit(False))


def open_range(col: str, lo: float | None, hi: float | None) -> Column:
    """lo < col < hi (either bound may be omitted)."""
    c = F.col(col)
    parts = []
    if lo is not None:
        parts.append(c > lo)
    if hi is not None:
        parts.append(c < hi)
    return reduce(lambda a, b: a & b, parts)


def half_open_range(col: str, lo: float, hi: float) -> Column:
    """lo <= col < hi."""
    c = F.col(col)
    return (c >= lo) & (c < hi)


# Columns every trip needs, non-NULL and not NaN.
REQUIRED_COLUMNS: tuple[str, ...] = (
    PICKUP,
    DROPOFF,
    "fare_amount",
    PU,
    DO,
    "trip_distance",
    "passenger_count",
)
_FLOATING = ("fare_amount", "trip_distance")


def present(cols: Sequence[str] = REQUIRED_COLUMNS) -> Column:
    """All ``cols`` are non-NULL, and the floating ones are not NaN."""
    parts = []
    for c in cols:
        parts.append(F.col(c).isNotNull())
        if c in _FLOATING:
            parts.append(~F.isnan(F.col(c)))
    return reduce(lambda a, b: a & b, parts)


def default_rules(
    fare: tuple[float, float] = (3, 400),
    distance: tuple[float, float] = (0.62, 120),
    passengers: tuple[int, int] = (0, 4),
    tolls: tuple[float, float] = (0, 100),
    tip: tuple[float, float] = (0, 50),
    total: tuple[float, float] = (0, 500),
    required: Sequence[str] = REQUIRED_COLUMNS,
) -> list[Rule]:
    """The eight cleaning rules, in the order they are applied.

    Defaults: 3 < fare < 400 (3.00 is the lowest base fare), 0.62 < miles < 120,
    0 < passengers <= 4, dropoff after pickup, 0 <= tolls < 100,
    0 <= tip < 50, 0 < total < 500.
    """
    p_lo, p_hi = passengers
    return [
        Rule("required_columns", lambda: present(required)),
        Rule("fare", lambda: open_range("fare_amount", *fare)),
        Rule("distance", lambda: open_range("trip_distance", *distance)),
        Rule(
            "passengers",
            lambda: (F.col("passenger_count") > p_lo) & (F.col("passenger_count") <= p_hi),
        ),
        Rule("chronology", lambda: F.col(DROPOFF) > F.col(PICKUP)),
        Rule("tolls", lambda: half_open_range("tolls_amount", *tolls)),
        Rule("tip", lambda: half_open_range("tip_amount", *tip)),
        Rule("total", lambda: open_range("total_amount", *total)),
    ]


DEFAULT_RULES: list[Rule] = default_rules()


def all_rules(rules: Sequence[Rule] = DEFAULT_RULES) -> Column:
    """Conjunction of every rule (NULL where any rule is NULL)."""
    return reduce(lambda a, b: a & b, [r.keeps() for r in rules])


def is_clean_col(rules: Sequence[Rule] = DEFAULT_RULES) -> Column:
    """TRUE for clean rows, FALSE otherwise (never NULL)."""
    return F.coalesce(all_rules(rules), F.lit(False))


def clean_trips(raw: DataFrame, rules: Sequence[Rule] = DEFAULT_RULES) -> DataFrame:
    """Keep rows passing every rule; all columns are kept unchanged.

    One conjunctive filter, so Catalyst pushes it to the scan as a whole.
    No deduplication happens here: re-sent copies under other trip ids stay.
    """
    return raw.filter(all_rules(rules))


def failed_rule_col(rules: Sequence[Rule] = DEFAULT_RULES) -> Column:
    """Name of the first rule a row fails, or NULL for clean rows."""
    expr = None
    for rule in rules:
        cond = ~rule.passes()
        expr = F.when(cond, F.lit(rule.name)) if expr is None else expr.when(cond, F.lit(rule.name))
    return expr


def quarantine_rejected_trips(raw: DataFrame, rules: Sequence[Rule] = DEFAULT_RULES) -> DataFrame:
    """Every rejected row, unchanged, with ``failed_rule``: the first rule it fails."""
    return raw.withColumn("failed_rule", failed_rule_col(rules)).filter(
        F.col("failed_rule").isNotNull()
    )


def funnel_counts(rules: Sequence[Rule] = DEFAULT_RULES) -> list[Column]:
    """Aggregates counting rows left after each cumulative rule (step 0 = all)."""
    exprs = [F.count(F.lit(1)).alias("step_0")]
    acc = None
    for i, rule in enumerate(rules, start=1):
        acc = rule.passes() if acc is None else acc & rule.passes()
        exprs.append(F.count_if(acc).alias(f"step_{i}"))
    return exprs


def cleaning_funnel(raw: DataFrame, rules: Sequence[Rule] = DEFAULT_RULES) -> DataFrame:
    """Rows left after each cumulative rule, from raw input to the clean table.

    One scan and one aggregate computes every step; the single result row is
    then turned into one row per step.
    """
    counts = raw.agg(*funnel_counts(rules))
    names = ["raw"] + [r.name for r in rules]
    steps = F.array(
        *[
            F.struct(
                F.lit(i).cast(T.IntegerType()).alias("step"),
                F.lit(name).alias("rule"),
                F.col(f"step_{i}").alias("rows_left"),
            )
            for i, name in enumerate(names)
        ]
    )
    return counts.select(F.inline(steps))


def funnel_from_counts(values: dict[str, int], rules: Sequence[Rule] = DEFAULT_RULES) -> list[tuple[int, str, int]]:
    """Turn observed ``step_i`` counts into (step, rule, rows_left) tuples."""
    names = ["raw"] + [r.name for r in rules]
    return [(i, name, int(values[f"step_{i}"])) for i, name in enumerate(names)]


def rule_named(name: str, rules: Sequence[Rule] = DEFAULT_RULES) -> Rule:
    for rule in rules:
        if rule.name == name:
            return rule
    raise KeyError(f"no cleaning rule named {name!r}")


def apply_rule(df: DataFrame, name: str, rules: Sequence[Rule] = DEFAULT_RULES) -> DataFrame:
    """Keep rows passing the one rule called ``name``."""
    return df.filter(rule_named(name, rules).keeps())


def drop_missing_required(raw: DataFrame, cols: Sequence[str] = REQUIRED_COLUMNS) -> DataFrame:
    """Drop rows with NULL or NaN in any required column."""
    return raw.filter(present(cols))


def filter_fare(df: DataFrame, lo: float = 3, hi: float = 400) -> DataFrame:
    """lo < fare_amount < hi (3.00 is the lowest base fare)."""
    return df.filter(open_range("fare_amount", lo, hi))


def filter_distance(df: DataFrame, lo: float = 0.62, hi: float = 120) -> DataFrame:
    """lo < trip_distance < hi."""
    return df.filter(open_range("trip_distance", lo, hi))


def filter_passengers(df: DataFrame, lo: int = 0, hi: int = 4) -> DataFrame:
    """lo < passenger_count <= hi."""
    return df.filter((F.col("passenger_count") > lo) & (F.col("passenger_count") <= hi))


def filter_chronology(df: DataFrame) -> DataFrame:
    """Dropoff strictly after pickup."""
    return df.filter(F.col(DROPOFF) > F.col(PICKUP))


def filter_tolls(df: DataFrame, lo: float = 0, hi: float = 100) -> DataFrame:
    """lo <= tolls_amount < hi."""
    return df.filter(half_open_range("tolls_amount", lo, hi))


def filter_tip(df: DataFrame, lo: float = 0, hi: float = 50) -> DataFrame:
    """lo <= tip_amount < hi."""
    return df.filter(half_open_range("tip_amount", lo, hi))


def filter_total(df: DataFrame, lo: float = 0, hi: float = 500) -> DataFrame:
    """lo < total_amount < hi."""
    return df.filter(open_range("total_amount", lo, hi))


# ---------------------------------------------------------------- other filters


def valid_locations_col() -> Column:
    """Both zones known and positive (unknown zones 264 and 265 stay)."""
    return F.col(PU).isNotNull() & F.col(DO).isNotNull() & (F.col(PU) > 0) & (F.col(DO) > 0)


def filter_valid_locations(df: DataFrame) -> DataFrame:
    """Trips usable for zone and route analysis."""
    return df.filter(valid_locations_col())


def fare_tip_valid_col() -> Column:
    """Positive fare and non-negative tip; NULL fails, NaN counts as large."""
    return (F.col("fare_amount") > 0) & (F.col("tip_amount") >= 0)


def filter_valid_fare_tip(df: DataFrame) -> DataFrame:
    return df.filter(fare_tip_valid_col())


def model_range_col(
    distance: tuple[float, float] = (0, 100),
    fare: tuple[float, float] = (0, 200),
    tip: tuple[float, float] = (0, 100),
) -> Column:
    """0 < distance < 100, 0 < fare < 200, 0 <= tip < 100: rows fit for modelling."""
    return (
        open_range("trip_distance", *distance)
        & open_range("fare_amount", *fare)
        & half_open_range("tip_amount", *tip)
    )


def filter_model_range(df: DataFrame) -> DataFrame:
    return df.filter(model_range_col())


# Columns the tip models must not see: the total includes the tip, the raw
# timestamps and the string flag have numeric versions, and mta_tax and
# improvement_surcharge are constant in practice.
MODEL_EXCLUDED_COLUMNS: tuple[str, ...] = (
    "total_amount",
    PICKUP,
    DROPOFF,
    "store_and_fwd_flag",
    "mta_tax",
    "improvement_surcharge",
)


def drop_model_columns(df: DataFrame, cols: Sequence[str] = MODEL_EXCLUDED_COLUMNS) -> DataFrame:
    return df.drop(*cols)


def select_numeric_features(df: DataFrame, label: str, exclude: Sequence[str] = ()) -> DataFrame:
    """The numeric columns of ``df`` but for ``exclude``, the label last."""
    skip = {*exclude, label}
    numeric = [f.name for f in df.schema.fields if isinstance(f.dataType, T.NumericType)]
    return df.select(*[c for c in numeric if c not in skip], label)


def cleaning_funnel_by_file(raw: DataFrame, rules: Sequence[Rule] = DEFAULT_RULES) -> DataFrame:
    """The cleaning funnel of each source file, from one scan.

    One row per (source_file, step): rows of that file left after each
    cumulative rule, step 0 being all its rows. Shows which monthly feeds
    break which rule more often.
    """
    counts = raw.groupBy("source_file").agg(*funnel_counts(rules))
    names = ["raw"] + [r.name for r in rules]
    steps = F.array(
        *[
            F.struct(
                F.lit(i).cast(T.IntegerType()).alias("step"),
                F.lit(name).alias("rule"),
                F.col(f"step_{i}").alias("rows_left"),
            )
            for i, name in enumerate(names)
        ]
    )
    return counts.select("source_file", F.inline(steps))
