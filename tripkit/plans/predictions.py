"""Evaluation of stored model predictions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripkit.operators import predictions as E
from tripkit.plans.cleaning import not_nan_sql
from tripkit.plans.tables import model_scores, raw_trips

# DuckDB: one row per trip scored by all four models and present in trip_records.
ALIGN_PREDICTIONS_SQL = """
WITH s AS (SELECT DISTINCT trip_id, model, prediction FROM model_scores
           WHERE model IN ('linear', 'random_forest', 'gbt', 'tuned_gbt')),
p AS (SELECT trip_id,
        max(prediction) FILTER (WHERE model = 'linear') AS linear_pred,
        max(prediction) FILTER (WHERE model = 'random_forest') AS rf_pred,
        max(prediction) FILTER (WHERE model = 'gbt') AS gbt_pred,
        max(prediction) FILTER (WHERE model = 'tuned_gbt') AS tuned_gbt_pred,
        count(DISTINCT model) AS n_models
      FROM s GROUP BY trip_id)
SELECT p.trip_id, linear_pred, rf_pred, gbt_pred, tuned_gbt_pred, t.tip_amount
FROM p JOIN trip_records t ON t.trip_id = p.trip_id WHERE n_models = 4
"""

BLEND_PREDICTIONS_SQL = f"""
SELECT trip_id, rf_pred, gbt_pred, (rf_pred + gbt_pred) / 2 AS final_prediction, tip_amount
FROM ({ALIGN_PREDICTIONS_SQL}) a
"""


def _metrics_sql(pred: str, source: str, model: str | None = None) -> str:
    ok = (
        f"tip_amount IS NOT NULL AND {not_nan_sql('tip_amount')}"
        f" AND {pred} IS NOT NULL AND {not_nan_sql(pred)}"
    )
    head = f"'{model}' AS model, " if model else ""
    return f"""
SELECT {head}count(*) AS n,
  sqrt(sum(({pred} - tip_amount) * ({pred} - tip_amount)) / count(*)) AS rmse,
  CASE WHEN sum((tip_amount - m) * (tip_amount - m)) = 0 THEN NULL
       ELSE 1 - sum(({pred} - tip_amount) * ({pred} - tip_amount)) / sum((tip_amount - m) * (tip_amount - m)) END AS r2
FROM (SELECT *, avg(tip_amount) OVER () AS m FROM ({source}) q WHERE {ok}) z
"""


REGRESSION_METRICS_SQL = _metrics_sql("final_prediction", BLEND_PREDICTIONS_SQL)

_WITH_BLEND_SQL = f"SELECT *, (rf_pred + gbt_pred) / 2 AS blend_pred FROM ({ALIGN_PREDICTIONS_SQL}) a"

COMPARE_MODELS_SQL = "\nUNION ALL\n".join(
    _metrics_sql(col, _WITH_BLEND_SQL, model)
    for model, col in [*E.MODEL_COLUMNS, ("blend", "blend_pred")]
)


def align_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored linear, forest, boosted and tuned predictions per trip scored by all four, with the trip's tip."""
    return E.align_predictions(model_scores(spark, data_dir), raw_trips(spark, data_dir))


def blend_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forest and boosted predictions per trip with their mean, final_prediction, and the true tip."""
    return E.blend_predictions(align_predictions(spark, data_dir))


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """n, RMSE and R² of the blended stored predictions against the true tips."""
    return E.regression_metrics(blend_predictions(spark, data_dir))


def compare_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """n, RMSE and R² of each stored model and of the forest/boosted blend."""
    return E.compare_models(align_predictions(spark, data_dir))


# Jobs of this module that take (spark, data_dir).
JOBS: tuple[str, ...] = (
    "align_predictions",
    "blend_predictions",
    "regression_metrics",
    "compare_models",
)
