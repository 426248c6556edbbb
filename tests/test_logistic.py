"""Logistic regression by Newton steps on small rows."""

from __future__ import annotations

import tempfile

import numpy as np
import pytest

from pitwall.operators import preprocessing as pp
from pitwall.operators.classifiers import TrainedModel, fit_models
from pitwall.operators.logistic import fit_logistic_regression


def _rows(spark, labels):
    rows = [(i, float(i * 7 % 20), i % 3, "front" if i % 5 < 2 else "back", y) for i, y in enumerate(labels)]
    return spark.createDataFrame(rows, "resultId long, grid double, constructorId long, avg_grid_last_5_cat string, podium_finish int")


def _prep(df):
    return pp.fit_preprocessing(df, numeric=("grid",), categorical=("constructorId", "avg_grid_last_5_cat"))


def test_few_jobs_reach_the_optimum_with_categories(spark):
    df = _rows(spark, [int(i * 7 % 20 < 4 + i % 3) for i in range(300)])
    prep = _prep(df)
    spark.sparkContext.setJobGroup("newton steps", "")
    model = fit_logistic_regression(df, prep, "podium_finish")
    jobs = len(spark.sparkContext.statusTracker().getJobIdsForGroup("newton steps"))
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert jobs < 20
    rows = df.select(pp.assembled_array(prep).alias("x"), "podium_finish").collect()
    x, y = np.array([[1.0, *r.x] for r in rows]), np.array([r.podium_finish for r in rows])
    weights = np.array(model.weights)
    slope = x.T @ (1 / (1 + np.exp(-x @ weights)) - y) + np.r_[0.0, weights[1:]]
    assert abs(slope).max() < 1e-8


def test_saved_weights_score_unseen_and_missing_values(spark):
    df = _rows(spark, [int(i * 7 % 20 < 4) for i in range(100)])
    model = fit_models(df, names=["logistic_regression"], prep=_prep(df))["logistic_regression"]
    path = tempfile.mkdtemp(prefix="pitwall-models-") + "/logistic"
    model.save(path)
    probe = spark.createDataFrame([(1, None, 9, None)], "resultId long, grid double, constructorId long, avg_grid_last_5_cat string")
    share = TrainedModel.load(spark, path).score(probe, "resultId").first().probability
    assert share == pytest.approx(1 / (1 + np.exp(-model.linear.weights[0])))


@pytest.mark.parametrize("label", [0, 1])
def test_one_class_scores_that_class(spark, label):
    df = _rows(spark, [label] * 20)
    scored = fit_models(df, names=["logistic_regression"], prep=_prep(df))["logistic_regression"].score(df, "resultId")
    assert {(r.probability, r.prediction) for r in scored.collect()} == {(float(label), label)}
