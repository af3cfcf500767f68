import math

import numpy as np
import pytest

from tests.duckdb_check import assert_same, run_sql
from tripkit.plans import modeling

SQL_CASES = [
    (modeling.assemble_features, modeling.ASSEMBLE_FEATURES_SQL),
    (modeling.standardize_features, modeling.STANDARDIZE_FEATURES_SQL),
    (modeling.scale_features, modeling.SCALE_FEATURES_SQL),
    (modeling.index_categories, modeling.INDEX_CATEGORIES_SQL),
    (modeling.one_hot_categories, modeling.ONE_HOT_CATEGORIES_SQL),
]


@pytest.mark.parametrize("fn,sql", SQL_CASES, ids=[c[0].__name__ for c in SQL_CASES])
@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_feature_tables_match_sql(spark, request, which, fn, sql):
    data_dir = request.getfixturevalue(which)
    assert_same(fn(spark, data_dir), run_sql(data_dir, sql), key=["trip_id"], rel=1e-8, abs_=1e-9)


def _training(sf_small):
    rows = run_sql(sf_small, modeling.ASSEMBLE_FEATURES_SQL).rows
    return {r[0]: (np.array(r[1]), r[2]) for r in rows}


def test_split_is_keyed_disjoint_and_sized(spark, odd_dir):
    a = {r.trip_id: r.split for r in modeling.train_test_split(spark, odd_dir).collect()}
    b = {r.trip_id: r.split for r in modeling.train_test_split(spark, odd_dir).repartition(5).collect()}
    assert a == b
    n = len(a)
    n_test = sum(1 for v in a.values() if v == "test")
    assert set(a.values()) == {"train", "test"}
    assert abs(n_test - 0.2 * n) <= 4 * math.sqrt(0.16 * n) + 3


def test_linear_fit_is_least_squares(spark, sf_small):
    data = _training(sf_small)
    split = {r.trip_id: r.split for r in modeling.train_test_split(spark, sf_small).collect()}
    ids = [i for i in data if split[i] == "train"]
    X = np.array([data[i][0] for i in ids])
    y = np.array([data[i][1] for i in ids])
    coef = {r.term: r.coefficient for r in modeling.fit_linear(spark, sf_small).collect()}
    names = list(modeling.MF.FULL_FEATURES)
    w = np.array([coef[n] for n in names])
    ours = np.mean((X @ w + coef["intercept"] - y) ** 2)
    A = np.hstack([X, np.ones((len(X), 1))])
    best, *_ = np.linalg.lstsq(A, y, rcond=None)
    optimum = np.mean((A @ best - y) ** 2)
    assert ours <= optimum * (1 + 1e-6) + 1e-12


@pytest.fixture(scope="module")
def study(spark, sf_small):
    return {r.model: r for r in modeling.tip_model_training(spark, sf_small).collect()}


def test_model_training_laws(study):
    assert set(study) == {"linear", "random_forest", "gbt", "tuned_gbt", "blend"}
    assert len({r.n_test for r in study.values()}) == 1
    assert all(r.r2 > 0 for r in study.values())
    assert study["blend"].rmse <= max(study["random_forest"].rmse, study["gbt"].rmse)
    # averaging two predictions never does worse than their mean error
    assert study["blend"].rmse <= (study["random_forest"].rmse + study["gbt"].rmse) / 2 + 1e-12


def test_forest_predictions_in_label_range_and_beat_mean(spark, sf_small):
    data = _training(sf_small)
    split = {r.trip_id: r.split for r in modeling.train_test_split(spark, sf_small).collect()}
    train_y = [data[i][1] for i in data if split[i] == "train"]
    rows = modeling.fit_random_forest(spark, sf_small).collect()
    test_ids = {i for i in data if split[i] == "test"}
    assert {r.trip_id for r in rows} == test_ids and len(rows) == len(test_ids)
    assert all(min(train_y) - 1e-9 <= r.prediction <= max(train_y) + 1e-9 for r in rows)
    mean = float(np.mean(train_y))
    model_rmse = math.sqrt(np.mean([(r.prediction - r.tip_amount) ** 2 for r in rows]))
    mean_rmse = math.sqrt(np.mean([(mean - r.tip_amount) ** 2 for r in rows]))
    assert model_rmse < mean_rmse


def test_tuning_chooses_lowest_validation_error(spark, sf_small):
    rows = modeling.tune_gbt(spark, sf_small).collect()
    assert sorted((r.max_depth, r.max_iter) for r in rows) == [(3, 20), (3, 50), (5, 20), (5, 50)]
    chosen = [r for r in rows if r.chosen]
    assert len(chosen) == 1
    best = min(rows, key=lambda r: (r.validation_rmse, r.max_depth, r.max_iter))
    assert chosen[0] == best

    model = modeling.load_tuned_model(spark, sf_small)
    assert (model.getMaxDepth(), model.getNumTrees) == (best.max_depth, best.max_iter)
    scored = modeling.score_with_tuned_model(spark, sf_small)
    test_ids = modeling.train_test_split(spark, sf_small).where("split = 'test'").select("trip_id")
    assert sorted(r.trip_id for r in scored.collect()) == sorted(r.trip_id for r in test_ids.collect())
    assert modeling.load_tuned_model(spark, "/no/such/folder") is None


@pytest.fixture(scope="module")
def curved(spark):
    from pyspark.ml.feature import VectorAssembler

    x = np.random.default_rng(5).random((3000, 3))
    tips = np.sin(5 * x[:, 0]) + x[:, 1] * x[:, 2]
    rows = [(i, *map(float, row), float(tip)) for i, (row, tip) in enumerate(zip(x, tips))]
    df = spark.createDataFrame(rows, "trip_id long, a double, b double, c double, tip_amount double")
    return VectorAssembler(inputCols=["a", "b", "c"], outputCol="features").transform(df).repartition(3).persist()


def test_boosted_trees_are_those_of_spark(curved):
    from pyspark.ml.regression import GBTRegressor

    from tripkit.ml import models as MM

    settings = dict(featuresCol="features", labelCol="tip_amount", predictionCol="expected", seed=42)
    sparks = GBTRegressor(maxIter=6, maxDepth=4, stepSize=0.1, **settings).fit(curved)
    ours = MM.fit_gbt(curved, max_iter=6, max_depth=4)
    rows = sparks.transform(ours.transform(curved)).select("prediction", "expected").collect()
    assert np.allclose([r.prediction for r in rows], [r.expected for r in rows], atol=1e-9)


def test_tuning_fits_each_depth_once(curved, monkeypatch):
    from tripkit.ml import models as MM

    fitted, fit = [], MM.fit_gbt

    def noted(train, rounds, depth, *args, **kwargs):
        fitted.append((depth, rounds))
        return fit(train, rounds, depth, *args, **kwargs)

    monkeypatch.setattr(MM, "fit_gbt", noted)
    tuning = MM.tune_gbt(curved, grid=((1, 1), (1, 3), (2, 1), (2, 3)))
    assert fitted == [(1, 3), (2, 3), (tuning.max_depth, tuning.max_iter)]
    assert (tuning.max_depth, tuning.max_iter) == (2, 3) == (tuning.model.getMaxDepth(), tuning.model.getNumTrees)
    errors = [c[3] for c in tuning.candidates]
    assert errors[0] > errors[1] > errors[3] and errors[2] > errors[3]


def test_kept_model_predicts_as_before(spark, curved):
    from tripkit.ml import models as MM

    model = MM.fit_gbt(curved, max_iter=2, max_depth=2)
    modeling.keep_tuned_model(spark, model, "/some/folder")
    kept = modeling.load_tuned_model(spark, "/some/folder")
    rows = MM.score(kept, model.transform(curved), "again").select("prediction", "again").collect()
    assert len({r.prediction for r in rows}) > 4 and all(r.prediction == r.again for r in rows)


def test_training_partitions_stay_small(spark, monkeypatch):
    from tripkit.ml import models as MM

    rows = spark.range(2000).withColumnRenamed("id", "trip_id")
    assert MM.spread_for_training(rows).rdd.getNumPartitions() == 16
    monkeypatch.setattr(MM, "PARTITION_ROWS", 50)
    assert max(MM.spread_for_training(rows).rdd.glom().map(len).collect()) < 100


def test_baseline_counts_add_up(spark, sf_small):
    r = modeling.baseline_tip_model(spark, sf_small).collect()[0]
    assert r.r2 > 0 and r.rmse > 0
    from tripkit.plans.tables import clean_trip_table
    from tripkit.ml import features as MF

    clean = clean_trip_table(spark, sf_small)
    rows = MF.assemble_features(
        MF.fare_tip_rows(clean), MF.numeric_features(clean), handle_invalid="skip"
    ).count()
    assert r.n_train + r.n_test == rows


def test_linear_recovers_known_coefficients(spark):
    import random

    from pyspark.ml.feature import VectorAssembler

    from tripkit.ml import models as MM

    rnd = random.Random(3)
    rows = []
    for i in range(400):
        a, b = rnd.uniform(-5, 5), rnd.uniform(0, 10)
        rows.append((i, a, b, 2.0 * a - 3.0 * b + 1.5))
    df = spark.createDataFrame(rows, "trip_id long, a double, b double, tip_amount double")
    train = VectorAssembler(inputCols=["a", "b"], outputCol="features").transform(df)
    terms = dict(MM.linear_terms(MM.fit_linear(train), ["a", "b"]))
    assert terms["a"] == pytest.approx(2.0, abs=1e-9)
    assert terms["b"] == pytest.approx(-3.0, abs=1e-9)
    assert terms["intercept"] == pytest.approx(1.5, abs=1e-8)


def test_leak_free_comparison_has_every_model(spark, sf_small):
    rows = {r.model: r for r in modeling.tip_model_leak_free(spark, sf_small).collect()}
    assert set(rows) == {"linear", "random_forest", "gbt", "tuned_gbt", "blend"}
    assert len({r.n_test for r in rows.values()}) == 1
    assert rows["blend"].rmse <= (rows["random_forest"].rmse + rows["gbt"].rmse) / 2 + 1e-12


def test_notebook_study_writes_profiles_and_compares_models(spark, sf_small):
    import os

    models = modeling.tip_model_notebook_study(spark, sf_small)
    rows = {r.model: r for r in models.collect()}
    assert set(rows) == {"linear", "random_forest", "gbt", "tuned_gbt", "blend"}
    assert len({r.n_test for r in rows.values()}) == 1
    folder = os.path.dirname(models.inputFiles()[0].removeprefix("file:").rstrip("/").rsplit("/", 1)[0])
    assert sorted(os.listdir(folder)) == sorted(
        ["raw_skewness", "transformed_skewness", "outliers", "histograms", "models"]
    )


def test_boosted_model_beats_the_mean_on_every_test_row(spark, sf_small):
    data = _training(sf_small)
    split = {r.trip_id: r.split for r in modeling.train_test_split(spark, sf_small).collect()}
    train_y = [data[i][1] for i in data if split[i] == "train"]
    rows = modeling.fit_gbt(spark, sf_small).collect()
    test_ids = {i for i in data if split[i] == "test"}
    assert {r.trip_id for r in rows} == test_ids and len(rows) == len(test_ids)
    mean = float(np.mean(train_y))
    model_rmse = math.sqrt(np.mean([(r.prediction - r.tip_amount) ** 2 for r in rows]))
    mean_rmse = math.sqrt(np.mean([(mean - r.tip_amount) ** 2 for r in rows]))
    assert model_rmse < mean_rmse


def test_predictions_cover_every_row_and_blend(spark, sf_small):
    rows = modeling.predict_tips(spark, sf_small).collect()
    ids = [r.trip_id for r in rows]
    assert len(ids) == len(set(ids)) == len(_training(sf_small))
    for r in rows:
        assert math.isclose(r.final_prediction, (r.rf_pred + r.gbt_pred) / 2, rel_tol=1e-12, abs_tol=1e-12)


@pytest.mark.parametrize("which", ["sf_mid", "odd_dir"])
def test_feature_correlations_match_sql(spark, request, which):
    data_dir = request.getfixturevalue(which)
    got = modeling.feature_correlations(spark, data_dir)
    expected = run_sql(data_dir, modeling.FEATURE_CORRELATIONS_SQL)
    assert len(expected) == 171
    assert_same(got, expected, key=["column_a", "column_b"], abs_=1e-8)


def test_correlations_of_few_rows(spark):
    from tripkit.ml import features as MF

    rows = [(1.0, 2, 5.0), (2.0, 4, 5.0), (float("nan"), 1, 1.0), (float("inf"), 1, 2.0), (None, 9, 3.0)]
    df = spark.createDataFrame(rows, "a double, b int, c double")
    found = {(r.column_a, r.column_b): r.correlation for r in MF.feature_correlations(df, ["a", "b", "c"]).collect()}
    assert found[("a", "b")] == pytest.approx(1.0)
    assert found[("a", "c")] is None and found[("b", "c")] is None
    for few in (df.limit(1), df.limit(0)):
        assert {r.correlation for r in MF.feature_correlations(few, ["a", "b"]).collect()} == {None}
