"""The model jobs on the smallest tables: keys, ranges, quality, and the upload jobs on models trained once."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from pitwall.config import CATEGORICAL_FEATURES, LABEL, MODEL_NAMES, NUMERIC_FEATURES, TEMPORAL_CUTOFF
from pitwall.operators.classifiers import TREE_MODELS, fit_models
from pitwall.operators.evaluation import roc_auc
from pitwall.plans import models, uploads
from pitwall.plans.prepare import feature_table
from pitwall.plans.splits import KEY, fit_rows

METRICS = ["accuracy", "auc", "precision", "recall", "f1", "mcc"]


@pytest.fixture(scope="module")
def features(spark, sf0001):
    return feature_table(spark, sf0001)


@pytest.fixture(scope="module")
def season_models(features):
    return fit_models(fit_rows(features))


@pytest.fixture
def fitted_once(monkeypatch, season_models):
    """The season jobs take their models from one fit; fitting again gives the same ones."""
    monkeypatch.setattr(models, "fit_models", lambda rows, key, label, names: {n: season_models[n] for n in names})


@pytest.fixture(scope="module")
def trained(spark, sf0001, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("models") / "trained")
    return folder, models.train_models(spark, sf0001, folder).collect()


def test_saved_season_models_score_as_well_as_they_should(spark, sf0001, features, fitted_once):
    scored = models.saved_model_scores(spark, sf0001).cache()
    later = features.where(F.col("year") >= TEMPORAL_CUTOFF)
    assert scored.groupBy(KEY).count().where(f"count <> {len(MODEL_NAMES)}").count() == 0
    assert scored.select(KEY).distinct().exceptAll(later.select(KEY)).count() == 0
    assert scored.count() == len(MODEL_NAMES) * later.count()
    assert scored.where("probability is null or probability < 0 or probability > 1 or prediction not in (0, 1)").count() == 0
    auc = {r.model: r.auc for r in roc_auc(scored.join(later.select(KEY, LABEL), KEY), ["model"], LABEL, "probability").collect()}
    assert auc["decision_tree"] > 0.6
    assert min(auc[m] for m in ("logistic_regression", "random_forest", "boosted_trees")) > 0.75


def test_tree_grows_to_fit_its_rows(features, season_models):
    rows = fit_rows(features)
    found = season_models["decision_tree"].score(rows, KEY).join(rows.select(KEY, LABEL), KEY)
    assert found.agg(F.avg((F.col("prediction") == F.col(LABEL)).cast("int"))).first()[0] >= 0.95


def test_single_model_jobs(spark, sf0001, features, fitted_once):
    later = {r[0] for r in features.where(F.col("year") >= TEMPORAL_CUTOFF).select(KEY).collect()}
    jobs = (models.decision_tree_scores, models.knn_scores, models.knn_scores_approx, models.random_forest_scores, models.boosted_trees_scores)
    for job in jobs:
        rows = job(spark, sf0001).collect()
        assert {r[KEY] for r in rows} == later and len(rows) == len(later)
        assert all(0 <= r.probability <= 1 and r.prediction == (r.probability > 0.5) for r in rows)


def test_feature_importances_are_ranked_shares(spark, sf0001, fitted_once):
    rows = models.feature_importance_top10(spark, sf0001).collect()
    for name in TREE_MODELS:
        own = sorted((r for r in rows if r.model == name), key=lambda r: r.rank)
        values = [r.importance for r in own]
        assert [r.rank for r in own] == list(range(1, 11))
        assert {r.feature for r in own} < {*NUMERIC_FEATURES, *CATEGORICAL_FEATURES}
        assert values == sorted(values, reverse=True) and 0.9 < sum(values) <= 1 + 1e-9


def test_season_comparison(spark, sf0001, fitted_once):
    got = models.temporal_model_comparison(spark, sf0001)
    assert got.columns == ["model", *METRICS]
    assert sorted(r.model for r in got.collect()) == sorted(MODEL_NAMES)


def test_train_job_splits_its_rows(trained):
    rows = trained[1]
    assert sorted(r.model for r in rows) == sorted(MODEL_NAMES)
    assert {(r.fit_rows, r.holdout_rows) for r in rows} == {(800, 200)}


def test_upload_jobs_use_the_saved_models(spark, sf0001, trained):
    lines = uploads.accepted_lines(spark.read.parquet(f"{sf0001}/feature_uploads.parquet"))
    scored = uploads.score_uploads(spark, sf0001, trained[0])
    assert scored.count() == len(MODEL_NAMES) * lines.count()
    assert scored.where("probability < 0 or probability > 1").count() == 0
    side = {r.model: r for r in uploads.compare_models_on_upload(spark, sf0001, model_dir=trained[0]).collect()}
    assert set(side) == set(MODEL_NAMES)
    one = {r.metric: r.value for r in uploads.evaluate_upload(spark, sf0001, model_dir=trained[0]).collect()}
    assert one == pytest.approx({m: side["logistic_regression"][m] for m in METRICS}, nan_ok=True)


def test_evaluation_of_a_csv_file(spark, features, trained, tmp_path):
    from pitwall.sources.sinks import write_csv

    rows = features.limit(200)
    write_csv(rows, str(tmp_path / "file"))
    upload = uploads.upload_from_csv(spark, str(tmp_path / "file"), 5)
    assert uploads.evaluate_file(spark, upload, 5, trained[0], "gaussian_nb").count() == len(METRICS)
    write_csv(rows.drop(LABEL), str(tmp_path / "unlabelled"))
    with pytest.raises(ValueError, match=LABEL):
        uploads.upload_from_csv(spark, str(tmp_path / "unlabelled"))
