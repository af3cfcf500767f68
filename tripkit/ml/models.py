"""Fitting, tuning and scoring tip regressions.

Training data should be persisted by the caller before several fits read it.
Boosted trees checkpoint their intermediate state every few rounds into the
session's checkpoint directory, so a long run survives lost executors without
recomputing from the start.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.regression import (
    LinearRegression,
    LinearRegressionModel,
    RandomForestRegressionModel,
    RandomForestRegressor,
)
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripkit import workspace
from tripkit.ml.boosting import BoostedTrees, fit_boosted_trees
from tripkit.operators.sampling import assign_split

LABEL = "tip_amount"
FEATURES = "features"
#: Session setting: least number of partitions of the training rows.
TRAINING_PARTITIONS = "spark.tripkit.trainingPartitions"
#: Training rows that a partition is meant to hold at most.
PARTITION_ROWS = 500_000
# Candidate (max_depth, max_iter) pairs of the boosted-tree tuning grid.
DEFAULT_GRID: tuple[tuple[int, int], ...] = ((3, 20), (3, 50), (5, 20), (5, 50))


def spread_for_training(df: DataFrame, key: str = "trip_id") -> DataFrame:
    """Deal training rows over partitions of bounded size by a hash of ``key``.

    The layout decides which rows a bootstrap sample draws, so it doesn't depend
    on the number of cores: the same data and seed give the same model on a
    laptop and on a cluster. There are as many partitions as the session setting
    ``spark.tripkit.trainingPartitions`` says (default 16), or more, so that none
    has many more than ``PARTITION_ROWS`` rows.
    """
    least = int(df.sparkSession.conf.get(TRAINING_PARTITIONS, "16"))
    partitions = max(least, math.ceil(df.count() / PARTITION_ROWS))
    return df.repartition(partitions, key).sortWithinPartitions(key)


def fit_linear(train: DataFrame, features: str = FEATURES, label: str = LABEL) -> LinearRegressionModel:
    """Ordinary least squares with an intercept and no regularisation."""
    return LinearRegression(featuresCol=features, labelCol=label, regParam=0.0).fit(train)


def linear_terms(model: LinearRegressionModel, names: Sequence[str]) -> list[tuple[str, float]]:
    """(term, coefficient) for each feature, then the intercept."""
    coefs = list(model.coefficients.toArray())
    return [(n, float(c)) for n, c in zip(names, coefs)] + [("intercept", float(model.intercept))]


def fit_random_forest(
    train: DataFrame,
    seed: int = 42,
    num_trees: int = 20,
    max_depth: int = 5,
    max_bins: int = 32,
    features: str = FEATURES,
    label: str = LABEL,
) -> RandomForestRegressionModel:
    """Forest of regression trees, each grown on a bootstrap sample."""
    workspace.shared_dir(train.sparkSession)
    return RandomForestRegressor(
        featuresCol=features,
        labelCol=label,
        numTrees=num_trees,
        maxDepth=max_depth,
        maxBins=max_bins,
        seed=seed,
        checkpointInterval=10,
    ).fit(train)


def fit_gbt(
    train: DataFrame,
    max_iter: int = 100,
    max_depth: int = 5,
    step_size: float = 0.1,
    seed: int = 42,
    max_bins: int = 32,
    features: str = FEATURES,
    label: str = LABEL,
) -> BoostedTrees:
    """Gradient-boosted regression trees with squared loss."""
    workspace.shared_dir(train.sparkSession)
    model = fit_boosted_trees(train, features, label, max_iter, max_depth, step_size, max_bins, seed)
    return model.setFeaturesCol(features)


def score(model, df: DataFrame, prediction_col: str) -> DataFrame:
    """Add the model's prediction under ``prediction_col``."""
    return model.copy().setPredictionCol(prediction_col).transform(df)


def rmse(df: DataFrame, prediction: str, label: str = LABEL) -> float:
    return RegressionEvaluator(
        labelCol=label, predictionCol=prediction, metricName="rmse"
    ).evaluate(df)


@dataclass
class Tuning:
    """Outcome of :func:`tune_gbt`."""

    model: BoostedTrees
    candidates: list[tuple[int, int, float, float, bool]]
    max_depth: int
    max_iter: int


def tune_gbt(
    train: DataFrame,
    grid: Sequence[tuple[int, int]] = DEFAULT_GRID,
    step_size: float = 0.1,
    train_ratio: float = 0.8,
    seed: int = 42,
    key: str | None = "trip_id",
    parallelism: int = 1,
    features: str = FEATURES,
    label: str = LABEL,
) -> Tuning:
    """Pick depth and rounds by validation RMSE, then refit on all of ``train``.

    ``train`` is split ``train_ratio`` / rest into fit and validation parts
    (keyed on ``key`` when given, so the split is repeatable). Every candidate
    is fitted on the fit part and scored on the validation part. Candidates of
    one depth share their rounds, so each depth is fitted once, up to
    ``parallelism`` depths at a time. The lowest RMSE wins, ties to the smaller
    depth, then fewer rounds.
    """
    if key is not None:
        tagged = assign_split(
            train, (train_ratio, 1 - train_ratio), seed=seed + 1, key=key, names=("fit", "validation")
        )
        fit_part = tagged.filter(F.col("split") == "fit").drop("split")
        validation = tagged.filter(F.col("split") == "validation").drop("split")
    else:
        fit_part, validation = train.randomSplit([train_ratio, 1 - train_ratio], seed=seed)

    def fit_longest(depth: int) -> BoostedTrees:
        rounds = max(r for d, r in grid if d == depth)
        return fit_gbt(fit_part, rounds, depth, step_size, seed, features=features, label=label)

    depths = sorted({depth for depth, _ in grid})
    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        longest = dict(zip(depths, pool.map(fit_longest, depths)))
    scores = [rmse(longest[d].first_rounds(r).transform(validation), "prediction", label) for d, r in grid]
    best = min(range(len(grid)), key=lambda i: (scores[i], grid[i][0], grid[i][1]))
    depth, rounds = grid[best]
    model = fit_gbt(train, rounds, depth, step_size, seed, features=features, label=label)
    candidates = [
        (d, r, float(step_size), float(s), i == best) for i, ((d, r), s) in enumerate(zip(grid, scores))
    ]
    return Tuning(model=model, candidates=candidates, max_depth=depth, max_iter=rounds)


def predict_tips(model, df: DataFrame, prediction_col: str = "prediction") -> DataFrame:
    """Add the tip predicted by ``model`` to every row."""
    return score(model, df, prediction_col)


def blend_predictions(
    df: DataFrame,
    forest: RandomForestRegressionModel,
    boosted: BoostedTrees,
) -> DataFrame:
    """Score one frame with both models, then average: ``final_prediction``.

    Both predictions are added to the same rows, one after the other, so
    they can never be paired with the wrong trip.
    """
    scored = score(boosted, score(forest, df, "rf_pred"), "gbt_pred")
    return scored.withColumn("final_prediction", (F.col("rf_pred") + F.col("gbt_pred")) / 2)
