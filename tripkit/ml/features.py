"""Model rows, feature sets and feature transforms for tip regression.

Features are derived with built-in column expressions and assembled with
``VectorAssembler``; scaling and category encoding use Spark ML estimators,
whose fitted statistics are small (one value per feature or category).
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.ml.feature import StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.stat import Correlation
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripkit.functions import features as X
from tripkit.operators.cleaning import (
    drop_model_columns,
    fare_tip_valid_col,
    model_range_col,
    select_numeric_features,
)

LABEL = "tip_amount"

# The tip model's 15 features, in order. tip_per_mile and
# tip_percent_fare are computed from the label itself.
FULL_FEATURES: tuple[str, ...] = (
    "sqrt_log_trip_distance",
    "log_fare_amount",
    "log_tolls_amount",
    "log_Airport_fee",
    "log_passenger_count",
    "trip_duration_minutes",
    "pickup_hour",
    "pickup_dayofweek",
    "is_weekend",
    "is_night",
    "tip_per_mile",
    "tip_percent_fare",
    "fare_per_minute",
    "is_airport_trip",
    "is_same_zone",
)
LABEL_DERIVED: tuple[str, ...] = ("tip_per_mile", "tip_percent_fare")
LEAK_FREE_FEATURES: tuple[str, ...] = tuple(f for f in FULL_FEATURES if f not in LABEL_DERIVED)
# Numeric features that the baseline model derives from times and the text flag.
DERIVED_NUMERIC: tuple[str, ...] = (
    "pickup_hour",
    "pickup_dayofweek",
    "trip_duration_minutes",
    "store_and_fwd_flag_numeric",
)
FEATURE_SETS: dict[str, tuple[str, ...]] = {
    "full": FULL_FEATURES,
    "leak_free": LEAK_FREE_FEATURES,
    "transformed": X.TRANSFORMED_FEATURES,
}
CATEGORICAL_COLUMNS: tuple[str, ...] = ("VendorID", "RatecodeID", "store_and_fwd_flag", "payment_type")
SCALED_COLUMNS: tuple[str, ...] = ("trip_distance", "fare_amount", "trip_duration_minutes")


def feature_names(feature_set: str | Sequence[str]) -> list[str]:
    if isinstance(feature_set, str):
        if feature_set not in FEATURE_SETS:
            raise ValueError(f"unknown feature set {feature_set!r}; one of {sorted(FEATURE_SETS)}")
        return list(FEATURE_SETS[feature_set])
    return list(feature_set)


def numeric_features(trips: DataFrame) -> list[str]:
    """Every numeric column of the trip table but its key, the label and the
    total (which contains the tip), then the derived ones."""
    table = select_numeric_features(drop_model_columns(trips, ("trip_id", "total_amount")), LABEL)
    return [*table.columns[:-1], *DERIVED_NUMERIC]


def with_model_features(df: DataFrame) -> DataFrame:
    """Add every derived column any feature set uses."""
    out = X.trip_duration(df)
    out = X.calendar_features(out)
    out = X.category_features(out)
    out = X.ratio_features(out)
    return X.transformed_features(out)


def modelling_rows(clean: DataFrame) -> DataFrame:
    """Clean trips in the modelling range (0 < miles < 100, 0 < fare < 200,
    0 <= tip < 100), with derived features."""
    return with_model_features(clean.filter(model_range_col()))


def fare_tip_rows(clean: DataFrame) -> DataFrame:
    """Clean trips with a positive fare and a non-negative tip, with features."""
    return with_model_features(clean.filter(fare_tip_valid_col()))


def assemble_features(
    df: DataFrame,
    feature_set: str | Sequence[str] = "leak_free",
    handle_invalid: str = "error",
    key: str | None = "trip_id",
    label: str = LABEL,
    output: str = "features",
) -> DataFrame:
    """Key, ordered feature vector and label.

    ``handle_invalid``: ``error`` fails on a NULL or NaN feature, ``skip``
    drops such rows, ``keep`` keeps NaN in the vector. The default feature
    set leaves out the two tip-derived ratios; ``full`` includes them.
    """
    names = feature_names(feature_set)
    assembler = VectorAssembler(inputCols=names, outputCol=output, handleInvalid=handle_invalid)
    cols = ([key] if key else []) + [output, label]
    return assembler.transform(df).select(*cols)


def features_as_array(df: DataFrame, col: str = "features") -> DataFrame:
    """Replace a vector column by an ``array<double>`` column."""
    return df.withColumn(col, vector_to_array(F.col(col)))


def feature_correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Pearson correlation of every pair of ``columns``, NULL where one of
    them is constant. Rows with a NULL, NaN or infinite value don't count.

    Spark ML sums all pairs in one pass; only the matrix of ``columns``
    reaches the driver.
    """
    pairs = "column_a string, column_b string, correlation double"
    finite = [F.col(c).isNotNull() & (F.abs(c) < float("inf")) for c in columns]
    rows = df.filter(reduce(and_, finite))
    # Whether a column is constant is asked exactly, not by a rounded variance.
    bounds = rows.agg(*[f(c).alias(f"{f.__name__}_{c}") for c in columns for f in (F.min, F.max)]).first()
    varies = {c: bounds[f"min_{c}"] != bounds[f"max_{c}"] for c in columns}
    matrix = None
    if any(varies.values()):
        vectors = VectorAssembler(inputCols=list(columns), outputCol="v").transform(rows).select("v")
        matrix = Correlation.corr(vectors, "v").first()[0].toArray()

    def correlation(i: int, j: int) -> float | None:
        if not (varies[columns[i]] and varies[columns[j]]):
            return None
        return float(min(1.0, max(-1.0, matrix[i, j])))

    found = [
        (columns[i], columns[j], correlation(i, j)) for i in range(len(columns)) for j in range(i + 1, len(columns))
    ]
    return df.sparkSession.createDataFrame(found, pairs)


def _scaled(
    df: DataFrame,
    cols: Sequence[str],
    prefix: str,
    with_mean: bool,
    key: str,
) -> DataFrame:
    vec = "_scaler_in"
    assembled = VectorAssembler(inputCols=list(cols), outputCol=vec).transform(df)
    scaler = StandardScaler(inputCol=vec, outputCol="_scaled", withMean=with_mean, withStd=True)
    scaled = scaler.fit(assembled).transform(assembled)
    arr = vector_to_array(F.col("_scaled"))
    return scaled.select(key, *[arr[i].alias(f"{prefix}{c}") for i, c in enumerate(cols)])


def standardize_features(
    df: DataFrame, cols: Sequence[str] = X.TRANSFORMED_FEATURES, key: str = "trip_id"
) -> DataFrame:
    """``z_<col>`` = (x - mean) / sample stddev; 0 for a constant column.

    The statistics are fitted by ``StandardScaler`` in one distributed pass.
    """
    return _scaled(df, cols, "z_", with_mean=True, key=key)


def scale_features(
    df: DataFrame, cols: Sequence[str] = SCALED_COLUMNS, key: str = "trip_id"
) -> DataFrame:
    """``scaled_<col>`` = x / sample stddev, not centred; 0 for a constant column."""
    return _scaled(df, cols, "scaled_", with_mean=False, key=key)


def index_categories(
    df: DataFrame, cols: Sequence[str] = CATEGORICAL_COLUMNS
) -> tuple[DataFrame, dict[str, int]]:
    """Add ``<col>_idx``: 0 for the most frequent value, 1 the next, ...

    Values are compared as text; equal counts are ordered by text. NULL gets
    a NULL index. Returns the frame and the number of categories per column.
    """
    outs = [f"{c}_idx" for c in cols]
    model = StringIndexer(
        inputCols=list(cols),
        outputCols=outs,
        stringOrderType="frequencyDesc",
        handleInvalid="keep",
    ).fit(df)
    sizes = {c: len(labels) for c, labels in zip(cols, model.labelsArray)}
    indexed = model.transform(df).withColumns(
        {o: F.when(F.col(c).isNotNull(), F.col(o)) for c, o in zip(cols, outs)}
    )
    return indexed, sizes


def one_hot_col(idx: str, size: int) -> F.Column:
    """One-hot array of ``size - 1`` doubles; the last category is all zeros."""
    width = max(size - 1, 0)
    return F.when(
        F.col(idx).isNotNull(),
        F.transform(
            F.array_repeat(F.lit(0.0), width),
            lambda _, i: F.when(i == F.col(idx).cast("int"), F.lit(1.0)).otherwise(F.lit(0.0)),
        ),
    )


def one_hot_categories(
    indexed: DataFrame, sizes: dict[str, int], cols: Sequence[str] = CATEGORICAL_COLUMNS
) -> DataFrame:
    """Add ``<col>_vec`` one-hot arrays from the ``<col>_idx`` columns."""
    return indexed.withColumns({f"{c}_vec": one_hot_col(f"{c}_idx", sizes[c]) for c in cols})
