"""Tip-model jobs: feature tables, fits, tuning, scoring and evaluation.

Every job splits its rows with the same keyed hash of ``trip_id`` (seed 42,
80% train), so all model queries see the same train and test rows under any
partitioning. Training rows are persisted while models are fitted on them.
"""

from __future__ import annotations

import time
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripkit import workspace
from tripkit.functions import features as X
from tripkit.ml import features as MF
from tripkit.ml import models as MM
from tripkit.ml.boosting import BoostedTrees
from tripkit.operators import predictions as E
from tripkit.operators import profiling as P
from tripkit.operators.sampling import assign_split
from tripkit.plans.cleaning import CLEAN_TRIPS_SQL, not_nan_sql
from tripkit.plans.profiling import log_sql, sqrt_log_sql
from tripkit.plans.tables import clean_trip_table
from tripkit.sources.trips import write_tables

SEED = 42
SPLIT = (0.8, 0.2)


def _split(df: DataFrame) -> DataFrame:
    return assign_split(df, SPLIT, seed=SEED, key="trip_id")


def assembled_rows(spark: SparkSession, data_dir: str, feature_set: str = "full") -> DataFrame:
    """Model rows with their feature vector; rows with a NULL or NaN feature skipped."""
    rows = MF.modelling_rows(clean_trip_table(spark, data_dir))
    return MF.assemble_features(rows, feature_set, handle_invalid="skip", key="trip_id")


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """trip_id, the ordered 15-value feature array and the tip label."""
    return MF.features_as_array(assembled_rows(spark, data_dir, "full"))


def standardize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """z-scores of the five transformed features of the model rows."""
    rows = MF.modelling_rows(clean_trip_table(spark, data_dir))
    # The same rows assemble_features keeps: no NULL or NaN in any feature.
    kept = rows.na.drop(subset=list(MF.FULL_FEATURES))
    return MF.standardize_features(kept)


def scale_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distance, fare and duration of clean trips divided by their stddev."""
    return MF.scale_features(X.trip_duration(clean_trip_table(spark, data_dir)))


def _indexed(spark: SparkSession, data_dir: str) -> tuple[DataFrame, dict[str, int]]:
    return MF.index_categories(clean_trip_table(spark, data_dir))


def index_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequency-ranked indices of the four categorical columns of clean trips."""
    indexed, _ = _indexed(spark, data_dir)
    return indexed.select("trip_id", *[f"{c}_idx" for c in MF.CATEGORICAL_COLUMNS])


def one_hot_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot arrays (last category dropped) of the four indexed categorical columns."""
    indexed, sizes = _indexed(spark, data_dir)
    return MF.one_hot_categories(indexed, sizes).select(
        "trip_id", *[f"{c}_vec" for c in MF.CATEGORICAL_COLUMNS]
    )


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """trip_id and its part, 'train' (80%) or 'test' (20%)."""
    return _split(assembled_rows(spark, data_dir)).select("trip_id", "split")


@dataclass
class Split:
    train: DataFrame
    test: DataFrame

    def release(self) -> None:
        self.train.unpersist()


def split_rows(assembled: DataFrame) -> Split:
    """Train rows (persisted for repeated fitting) and test rows."""
    tagged = _split(assembled)
    train = MM.spread_for_training(tagged.filter(F.col("split") == "train").drop("split"))
    train = train.persist(StorageLevel.MEMORY_AND_DISK)
    test = tagged.filter(F.col("split") == "test").drop("split")
    return Split(train, test)


def fit_linear(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares coefficients of the 15 features, plus the intercept."""
    parts = split_rows(assembled_rows(spark, data_dir))
    model = MM.fit_linear(parts.train)
    parts.release()
    terms = MM.linear_terms(model, MF.FULL_FEATURES)
    return spark.createDataFrame(terms, "term string, coefficient double")


def _test_predictions(model, test: DataFrame) -> DataFrame:
    return model.transform(test).select("trip_id", MF.LABEL, "prediction")


def fit_random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test rows with the forest's prediction."""
    parts = split_rows(assembled_rows(spark, data_dir))
    model = MM.fit_random_forest(parts.train, seed=SEED)
    parts.release()
    return _test_predictions(model, parts.test)


def fit_gbt(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test rows with the boosted model's prediction (100 rounds)."""
    parts = split_rows(assembled_rows(spark, data_dir))
    model = MM.fit_gbt(parts.train, max_iter=100, seed=SEED)
    parts.release()
    return _test_predictions(model, parts.test)


KEPT_MODEL_SCHEMA = "data_dir string, path string, kept_at double"
CANDIDATE_SCHEMA = T.StructType(
    [
        T.StructField("max_depth", T.IntegerType()),
        T.StructField("max_iter", T.IntegerType()),
        T.StructField("step_size", T.DoubleType()),
        T.StructField("validation_rmse", T.DoubleType()),
        T.StructField("chosen", T.BooleanType()),
    ]
)


def tune_gbt(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation RMSE of each depth and rounds candidate.

    The winner is refitted on all training rows and kept for
    :func:`score_with_tuned_model`.
    """
    parts = split_rows(assembled_rows(spark, data_dir))
    tuning = MM.tune_gbt(parts.train, seed=SEED)
    parts.release()
    keep_tuned_model(spark, tuning.model, data_dir)
    return spark.createDataFrame(tuning.candidates, CANDIDATE_SCHEMA)


def _kept_models(spark: SparkSession) -> str:
    return workspace.join(workspace.shared_dir(spark), "tripkit", "tuned-models")


def keep_tuned_model(spark: SparkSession, model: BoostedTrees, data_dir: str) -> str:
    """Save the model into a new folder and note it as the newest for ``data_dir``."""
    path = workspace.join(workspace.run_dir(spark, "tuned_gbt"), "model")
    model.save(spark, path)
    entry = [(data_dir, path, time.time())]
    spark.createDataFrame(entry, KEPT_MODEL_SCHEMA).coalesce(1).write.mode("append").parquet(
        _kept_models(spark)
    )
    return path


def load_tuned_model(spark: SparkSession, data_dir: str) -> BoostedTrees | None:
    """The newest model kept for ``data_dir``, or None."""
    # An empty entry makes the list exist before the first model is kept.
    spark.createDataFrame([], KEPT_MODEL_SCHEMA).write.mode("append").parquet(_kept_models(spark))
    kept = spark.read.schema(KEPT_MODEL_SCHEMA).parquet(_kept_models(spark))
    newest = kept.filter(F.col("data_dir") == data_dir).agg(F.max_by("path", "kept_at")).first()[0]
    return BoostedTrees.load(spark, newest) if newest else None


def score_with_tuned_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test rows with the tip that the kept tuned model predicts.

    Tunes and keeps a model first if there is none for this folder.
    """
    model = load_tuned_model(spark, data_dir)
    if model is None:
        tune_gbt(spark, data_dir)
        model = load_tuned_model(spark, data_dir)
    test = _split(assembled_rows(spark, data_dir)).filter(F.col("split") == "test")
    return _test_predictions(model, test)


def blended_scores(train: DataFrame, rows: DataFrame) -> DataFrame:
    """Score ``rows`` with a forest and a boosted model fitted on ``train``.

    Both models score the same frame, one after the other, with their own
    prediction columns, so their predictions can never be misaligned.
    """
    rf = MM.fit_random_forest(train, seed=SEED)
    gbt = MM.fit_gbt(train, max_iter=100, seed=SEED)
    return MM.blend_predictions(rows, rf, gbt)


def predict_tips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forest, boosted and blended predictions for every model row."""
    assembled = assembled_rows(spark, data_dir)
    parts = split_rows(assembled)
    scored = blended_scores(parts.train, assembled)
    parts.release()
    return scored.select("trip_id", "rf_pred", "gbt_pred", "final_prediction")


def fit_and_compare(train: DataFrame, test: DataFrame, tune_parallelism: int = 1) -> DataFrame:
    """Fit linear, forest, boosted and tuned models on ``train``; test metrics.

    All four models score the same ``test`` rows one after another, each into
    its own column, and the blend is the mean of the forest and the untuned
    boosted model. One pass over the scored rows gives n, RMSE and R² per
    model. ``train`` should be persisted by the caller.
    """
    linear = MM.fit_linear(train)
    rf = MM.fit_random_forest(train, seed=SEED)
    gbt = MM.fit_gbt(train, max_iter=100, seed=SEED)
    tuned = MM.tune_gbt(train, seed=SEED, parallelism=tune_parallelism).model
    scored = test
    for model, col in ((linear, "linear_pred"), (rf, "rf_pred"), (gbt, "gbt_pred"), (tuned, "tuned_gbt_pred")):
        scored = MM.score(model, scored, col)
    metrics = E.compare_models(scored)
    return metrics.select("model", F.col("n").alias("n_test"), "rmse", "r2")


def tip_model_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Linear, forest, boosted, tuned and blended models on the 15-feature set."""
    parts = split_rows(assembled_rows(spark, data_dir, "full"))
    out = fit_and_compare(parts.train, parts.test)
    parts.release()
    return out


def tip_model_leak_free(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five-model comparison on the 13 features that do not use the tip.

    tip_per_mile and tip_percent_fare are computed from the label, so a
    model given them can read the answer off its input; this comparison shows
    what the models learn from the trip itself.
    """
    parts = split_rows(assembled_rows(spark, data_dir, "leak_free"))
    out = fit_and_compare(parts.train, parts.test)
    parts.release()
    return out


@dataclass
class NotebookStudy:
    """The exploratory study's profiles and model comparison."""

    raw_skewness: DataFrame
    transformed_skewness: DataFrame
    outliers: DataFrame
    histograms: DataFrame
    models: DataFrame


def notebook_study(clean: DataFrame) -> NotebookStudy:
    """Skewness, quartile outliers and histograms of the transformed columns,
    then the five models on the five transformed features.

    Rows: clean trips with a positive fare and non-negative tip.
    """
    rows = MF.fare_tip_rows(clean)
    assembled = MF.assemble_features(rows, "transformed", handle_invalid="skip", key="trip_id")
    parts = split_rows(assembled)
    models = fit_and_compare(parts.train, parts.test)
    parts.release()
    return NotebookStudy(
        raw_skewness=P.skewness_profile(clean),
        transformed_skewness=P.transformed_skewness(clean),
        outliers=P.iqr_outlier_summary(P.with_transformed(clean)),
        histograms=P.value_histograms(P.with_transformed(clean)),
        models=models,
    )


def tip_model_notebook_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """The exploratory study: profiles of the transformed columns and the
    model comparison on the five transformed features.

    Raw and transformed skewness, quartile outliers, histograms and the model
    comparison are written into a new report folder; the model comparison is
    returned, read back.
    """
    study = notebook_study(clean_trip_table(spark, data_dir))
    folder = workspace.run_dir(spark, "tip_model_study")
    paths = write_tables(dict(vars(study)), folder)
    return spark.read.parquet(paths["models"])


def baseline_tip_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Linear model on all numeric features: n_train, n_test, rmse, r2."""
    clean = clean_trip_table(spark, data_dir)
    rows, names = MF.fare_tip_rows(clean), MF.numeric_features(clean)
    assembled = MF.assemble_features(rows, names, handle_invalid="skip", key="trip_id")
    parts = split_rows(assembled)
    model = MM.fit_linear(parts.train)
    n_train = parts.train.count()
    parts.release()
    scored = MM.score(model, parts.test, "prediction")
    metrics = E.regression_metrics(scored, MF.LABEL, "prediction")
    return metrics.select(
        F.lit(n_train).cast(T.LongType()).alias("n_train"),
        F.col("n").alias("n_test"),
        "rmse",
        "r2",
    )


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """How strongly the numeric features go with each other and with the tip."""
    clean = clean_trip_table(spark, data_dir)
    return MF.feature_correlations(MF.fare_tip_rows(clean), [*MF.numeric_features(clean), MF.LABEL])


# ------------------------------------------------------------ DuckDB SQL
# DuckDB SQL stating the deterministic feature tables (fitted models have
# none; their tests check optimality and error bounds instead).


_DUR = "(date_diff('second', tpep_pickup_datetime, tpep_dropoff_datetime) / 60.0)"
_HOUR = "hour(tpep_pickup_datetime)"
_DOW = "(dayofweek(tpep_pickup_datetime) + 1)"
_FEATURE_SQL: tuple[tuple[str, str], ...] = (
    ("sqrt_log_trip_distance", sqrt_log_sql("trip_distance")),
    ("log_fare_amount", log_sql("fare_amount")),
    ("log_tolls_amount", log_sql("tolls_amount")),
    ("log_Airport_fee", log_sql("Airport_fee")),
    ("log_passenger_count", log_sql("passenger_count")),
    ("trip_duration_minutes", _DUR),
    ("pickup_hour", _HOUR),
    ("pickup_dayofweek", _DOW),
    ("is_weekend", f"CASE WHEN {_DOW} IN (6, 7) THEN 1 ELSE 0 END"),
    ("is_night", f"CASE WHEN {_HOUR} < 6 OR {_HOUR} >= 22 THEN 1 ELSE 0 END"),
    ("tip_per_mile", "CASE WHEN trip_distance <> 0 THEN tip_amount / trip_distance ELSE 0 END"),
    ("tip_percent_fare", "CASE WHEN fare_amount <> 0 THEN tip_amount / fare_amount ELSE 0 END"),
    ("fare_per_minute", f"CASE WHEN {_DUR} <> 0 THEN fare_amount / {_DUR} ELSE 0 END"),
    (
        "is_airport_trip",
        "CASE WHEN PULocationID IN (1, 132, 138, 140) OR DOLocationID IN (1, 132, 138, 140) THEN 1 ELSE 0 END",
    ),
    ("is_same_zone", "CASE WHEN PULocationID = DOLocationID THEN 1 ELSE 0 END"),
)

MODEL_ROWS_SQL = f"""
SELECT trip_id, tip_amount,
  {", ".join(f"CAST({expr} AS DOUBLE) AS {name}" for name, expr in _FEATURE_SQL)}
FROM ({CLEAN_TRIPS_SQL}) c
WHERE trip_distance > 0 AND trip_distance < 100 AND fare_amount > 0 AND fare_amount < 200
  AND tip_amount >= 0 AND tip_amount < 100
"""

_USABLE = " AND ".join(f"{n} IS NOT NULL AND {not_nan_sql(n)}" for n, _ in _FEATURE_SQL)

ASSEMBLED_ROWS_SQL = f"SELECT * FROM ({MODEL_ROWS_SQL}) m WHERE {_USABLE}"

ASSEMBLE_FEATURES_SQL = f"""
SELECT trip_id, [{", ".join(n for n, _ in _FEATURE_SQL)}]::DOUBLE[] AS features, tip_amount
FROM ({ASSEMBLED_ROWS_SQL}) a
"""

STANDARDIZE_FEATURES_SQL = f"""
SELECT trip_id, {", ".join(
    f"CASE WHEN stddev_samp({c}) OVER () = 0 THEN 0.0 "
    f"ELSE ({c} - avg({c}) OVER ()) / stddev_samp({c}) OVER () END AS z_{c}"
    for c in X.TRANSFORMED_FEATURES)}
FROM ({ASSEMBLED_ROWS_SQL}) a
"""

SCALE_FEATURES_SQL = f"""
WITH c AS (SELECT trip_id, trip_distance, fare_amount, {_DUR} AS trip_duration_minutes
           FROM ({CLEAN_TRIPS_SQL}) t)
SELECT trip_id, {", ".join(
    f"CASE WHEN stddev_samp({c}) OVER () = 0 THEN 0.0 ELSE {c} / stddev_samp({c}) OVER () END"
    f" AS scaled_{c}" for c in MF.SCALED_COLUMNS)}
FROM c
"""


def _category_rank_sql(col: str) -> str:
    return (
        f"SELECT v, row_number() OVER (ORDER BY cnt DESC, v) - 1 AS idx, count(*) OVER () AS k "
        f"FROM (SELECT CAST({col} AS VARCHAR) AS v, count(*) AS cnt FROM c "
        f"WHERE {col} IS NOT NULL GROUP BY 1) g"
    )


_RANKS_SQL = ",\n".join(
    f"r_{c} AS ({_category_rank_sql(c)})" for c in MF.CATEGORICAL_COLUMNS
)
_JOINS_SQL = "\n".join(
    f"LEFT JOIN r_{c} ON CAST(c.{c} AS VARCHAR) = r_{c}.v" for c in MF.CATEGORICAL_COLUMNS
)

INDEX_CATEGORIES_SQL = f"""
WITH c AS ({CLEAN_TRIPS_SQL}),
{_RANKS_SQL}
SELECT c.trip_id, {", ".join(f"CAST(r_{c}.idx AS DOUBLE) AS {c}_idx" for c in MF.CATEGORICAL_COLUMNS)}
FROM c
{_JOINS_SQL}
"""

ONE_HOT_CATEGORIES_SQL = f"""
WITH c AS ({CLEAN_TRIPS_SQL}),
{_RANKS_SQL},
sizes AS (SELECT {", ".join(f"(SELECT count(*) FROM r_{c}) AS k_{c}" for c in MF.CATEGORICAL_COLUMNS)})
SELECT c.trip_id, {", ".join(
    f"CASE WHEN r_{c}.idx IS NULL THEN NULL ELSE "
    f"list_transform(range(sizes.k_{c} - 1), lambda i: CASE WHEN i = r_{c}.idx THEN 1.0 ELSE 0.0 END)::DOUBLE[] END"
    f" AS {c}_vec" for c in MF.CATEGORICAL_COLUMNS)}
FROM c
{_JOINS_SQL}
CROSS JOIN sizes
"""

_TABLE_FEATURES = (
    "VendorID passenger_count trip_distance RatecodeID PULocationID DOLocationID payment_type fare_amount "
    "extra mta_tax tolls_amount improvement_surcharge congestion_surcharge Airport_fee"
)
_CORRELATED = {
    **{c: c for c in _TABLE_FEATURES.split()},
    "pickup_hour": _HOUR,
    "pickup_dayofweek": _DOW,
    "trip_duration_minutes": _DUR,
    "store_and_fwd_flag_numeric": "CASE WHEN store_and_fwd_flag = 'Y' THEN 1 ELSE 0 END",
    "tip_amount": "tip_amount",
}
_CORRELATED_PAIRS = [(a, b) for i, a in enumerate(_CORRELATED) for b in list(_CORRELATED)[i + 1 :]]

FEATURE_CORRELATIONS_SQL = f"""
WITH features AS (
  SELECT {", ".join(f"CAST({expr} AS DOUBLE) AS {name}" for name, expr in _CORRELATED.items())}
  FROM ({CLEAN_TRIPS_SQL}) c WHERE fare_amount > 0 AND tip_amount >= 0),
usable AS (SELECT * FROM features WHERE {" AND ".join(f"abs({c}) < 'inf'::DOUBLE" for c in _CORRELATED)})
{" UNION ALL ".join(
    f"SELECT '{a}' AS column_a, '{b}' AS column_b, CASE WHEN min({a}) < max({a}) AND min({b}) < max({b}) "
    f"THEN corr({a}, {b}) END AS correlation FROM usable" for a, b in _CORRELATED_PAIRS)}
"""


# Jobs of this module that take (spark, data_dir).
JOBS: tuple[str, ...] = (
    "assemble_features",
    "standardize_features",
    "scale_features",
    "index_categories",
    "one_hot_categories",
    "train_test_split",
    "fit_linear",
    "fit_random_forest",
    "fit_gbt",
    "tune_gbt",
    "score_with_tuned_model",
    "predict_tips",
    "tip_model_training",
    "tip_model_leak_free",
    "tip_model_notebook_study",
    "baseline_tip_model",
    "feature_correlations",
)
