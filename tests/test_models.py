"""Preprocessing goldens and classifiers against direct NumPy solutions on small rows."""

from __future__ import annotations

import math
import os
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from pitwall.operators import preprocessing as pp
from pitwall.operators.classifiers import TrainedModel, fit_models
from pitwall.operators.neighbors import NeighborModel, brute_force_probability


def test_scaler_statistics_use_population_deviation(spark):
    df = spark.createDataFrame([(1, 1.0, 7.0), (2, 2.0, 7.0), (3, 3.0, 7.0)], "resultId long, a double, b double")
    prep = pp.fit_preprocessing(df, numeric=("a", "b"), categorical=())
    assert prep.stats["a"][0] == pytest.approx(2.0) and prep.stats["a"][1] == pytest.approx(0.816497, abs=1e-6)
    assert prep.stats["b"] == (7.0, 0.0, 1.0)
    probe = spark.createDataFrame([(9, 1.0, 9.0)], "resultId long, a double, b double")
    row = pp.scaled_columns(probe, prep).collect()[0]
    assert row.a == pytest.approx(-1.224745, abs=1e-6) and row.b == pytest.approx(2.0)


def test_vocabulary_orders_ids_numerically_and_unseen_is_all_zero(spark):
    rows = [(1, 2, "mid"), (2, 10, "back"), (3, 1, "front"), (4, 2, "mid")]
    fit = spark.createDataFrame(rows, "resultId long, constructorId long, avg_grid_last_5_cat string")
    prep = pp.fit_preprocessing(fit, numeric=(), categorical=("constructorId", "avg_grid_last_5_cat"))
    assert prep.vocab == {"constructorId": ["1", "2", "10"], "avg_grid_last_5_cat": ["back", "front", "mid"]}
    probe = spark.createDataFrame([(9, 99, "Front"), (8, 10, "mid")], "resultId long, constructorId long, avg_grid_last_5_cat string")
    got = {r.resultId: r.onehot for r in probe.select("resultId", pp.one_hot_array(prep).alias("onehot")).collect()}
    assert got[9] == [0.0] * 6
    assert got[8] == [0.0, 0.0, 1.0, 0.0, 0.0, 1.0]
    # The MLlib pipeline gives the same encoding.
    model = pp.fit_preprocessing_model(fit, prep)
    vec = {r.resultId: r.features.toArray().tolist() for r in model.transform(probe).select("resultId", "features").collect()}
    assert vec[9] == [0.0] * 6 and vec[8] == got[8]


def test_one_hot_blocks_need_no_function_per_category(spark):
    prep = pp.Preprocessing({}, {"constructorId": [str(i) for i in range(1, 41)]})
    rows = spark.createDataFrame([(1, 1), (2, 40), (3, 41), (4, None)], "resultId long, constructorId long")
    coded = rows.select("resultId", pp.one_hot_array(prep).alias("onehot"))
    assert "lambda" not in coded._jdf.queryExecution().toString()
    got = {r.resultId: r.onehot for r in coded.collect()}
    assert got == {1: [1.0] + [0.0] * 39, 2: [0.0] * 39 + [1.0], 3: [0.0] * 40, 4: [0.0] * 40}


def test_assembled_features_need_no_function_per_category(spark):
    prep = pp.Preprocessing({"x": (1.0, 2.0, 2.0)}, {"constructorId": ["3", "5"], "avg_grid_last_5_cat": ["mid"]})
    rows = spark.createDataFrame([(1, 5.0, 5, "mid"), (2, 1.0, 4, None)], "resultId long, x double, constructorId long, avg_grid_last_5_cat string")
    coded = rows.select("resultId", pp.assembled_array(prep).alias("features"))
    assert "lambda" not in coded._jdf.queryExecution().toString()
    assert {r.resultId: r.features for r in coded.collect()} == {1: [2.0, 0.0, 1.0, 1.0], 2: [0.0, 0.0, 0.0, 0.0]}


def _line(spark, xs, labels):
    return spark.createDataFrame([(i + 1, float(x), y) for i, (x, y) in enumerate(zip(xs, labels))], "resultId long, x double, podium_finish int")


def test_knn_inverse_distance_vote(spark):
    fit = _line(spark, range(1, 9), [1, 1, 0, 0, 0, 0, 0, 0])
    prep = pp.Preprocessing(stats={"x": (0.0, 1.0, 1.0)}, vocab={})
    nb = NeighborModel.fit_rows(fit, prep, "resultId", "podium_finish")
    probe = spark.createDataFrame([(100, 0.0), (101, 3.0)], "resultId long, x double")
    got = {r.resultId: (r.probability, r.prediction) for r in nb.score(probe).collect()}
    assert got[100][0] == pytest.approx(0.578512, abs=1e-6) and got[100][1] == 1
    assert got[101] == (0.0, 0)


def test_knn_matches_brute_force_on_tables(spark, sf0001):
    from pitwall.plans.prepare import RaceTables, feature_table_frame

    ft = feature_table_frame(RaceTables.load(spark, sf0001)).cache()
    fit, test = ft.where("year < 2024"), ft.where("year >= 2024")
    prep = pp.fit_preprocessing(fit)
    nb = NeighborModel.fit_rows(fit, prep, "resultId", "podium_finish")
    got = {r.resultId: r.probability for r in nb.score(test).collect()}
    arr = pp.assembled_array(prep)
    f = [(r.resultId, np.array(r.v), r.podium_finish) for r in fit.select("resultId", arr.alias("v"), "podium_finish").orderBy("resultId").collect()]
    keys = np.array([k for k, _, _ in f])
    mat = np.stack([v for _, v, _ in f])
    labels = np.array([y for _, _, y in f], dtype=float)
    mismatches = 0
    for r in test.select("resultId", arr.alias("v")).collect():
        d2 = ((mat - np.array(r.v)) ** 2).sum(axis=1)
        order = np.lexsort((keys, np.round(d2, 9)))[:7]
        d = np.sqrt(d2[order])
        y = labels[order]
        p = y[d == 0].mean() if (d == 0).any() else (y / d).sum() / (1 / d).sum()
        if abs(p - got[r.resultId]) > 1e-9:
            mismatches += 1
    assert len(got) == test.count()
    assert mismatches == 0


def test_brute_force_helper():
    pts = [((float(x),), int(x <= 2)) for x in range(1, 9)]
    assert brute_force_probability(pts, (0.0,)) == pytest.approx(0.578512, abs=1e-6)


def _newton_logistic(x, y, iters=50):
    n, d = x.shape
    xb = np.hstack([x, np.ones((n, 1))])
    w = np.zeros(d + 1)
    for _ in range(iters):
        p = 1 / (1 + np.exp(-xb @ w))
        reg = np.r_[w[:d], 0.0]
        g = xb.T @ (p - y) + reg
        h = xb.T @ (xb * (p * (1 - p))[:, None]) + np.diag(np.r_[np.ones(d), 0.0])
        w -= np.linalg.solve(h, g)
    return w


def test_logistic_regression_matches_direct_solution(spark):
    rng = np.random.default_rng(7)
    n = 300
    g = rng.normal(size=n)
    laps = rng.normal(size=n)
    y = (rng.uniform(size=n) < 1 / (1 + np.exp(-(1.5 * g - laps)))).astype(int)
    rows = [(i, float(g[i]), float(laps[i]), int(y[i])) for i in range(n)]
    df = spark.createDataFrame(rows, "resultId long, grid double, laps double, podium_finish int")
    prep = pp.fit_preprocessing(df, numeric=("grid", "laps"), categorical=())
    model = fit_models(df, names=["logistic_regression"], prep=prep)["logistic_regression"]
    got = {r.resultId: r.probability for r in model.score(df, "resultId").collect()}
    z = np.column_stack([(g - prep.stats["grid"][0]) / prep.stats["grid"][2], (laps - prep.stats["laps"][0]) / prep.stats["laps"][2]])
    w = _newton_logistic(z, y)
    want = 1 / (1 + np.exp(-(np.hstack([z, np.ones((n, 1))]) @ w)))
    assert max(abs(got[i] - want[i]) for i in range(n)) < 1e-5


def test_gaussian_nb_matches_formula(spark):
    rng = np.random.default_rng(3)
    n = 200
    a, b = rng.normal(size=n), rng.normal(size=n) * 3
    y = (a + rng.normal(size=n) > 0.5).astype(int)
    df = spark.createDataFrame([(i, float(a[i]), float(b[i]), int(y[i])) for i in range(n)], "resultId long, grid double, laps double, podium_finish int")
    prep = pp.fit_preprocessing(df, numeric=("grid", "laps"), categorical=())
    model = fit_models(df, names=["gaussian_nb"], prep=prep)["gaussian_nb"]
    got = {r.resultId: r.probability for r in model.score(df, "resultId").collect()}
    x = np.column_stack([(a - prep.stats["grid"][0]) / prep.stats["grid"][2], (b - prep.stats["laps"][0]) / prep.stats["laps"][2]])
    eps = 1e-9 * x.var(axis=0).max()
    logp = []
    for c in (0, 1):
        xc = x[y == c]
        mu, var = xc.mean(axis=0), xc.var(axis=0) + eps
        logp.append(math.log(len(xc) / n) - 0.5 * (np.log(2 * math.pi * var) + (x - mu) ** 2 / var).sum(axis=1))
    logp = np.stack(logp, axis=1)
    want = np.exp(logp[:, 1] - np.logaddexp(logp[:, 0], logp[:, 1]))
    assert max(abs(got[i] - want[i]) for i in range(n)) < 1e-6


def test_trees_fit_separable_rows_and_survive_save_and_load(spark):
    rows = [(i, float(i % 50), float((i * 7) % 13), int(i % 50 < 10)) for i in range(400)]
    df = spark.createDataFrame(rows, "resultId long, grid double, laps double, podium_finish int")
    prep = pp.fit_preprocessing(df, numeric=("grid", "laps"), categorical=())
    models = fit_models(df, names=["decision_tree", "random_forest", "boosted_trees", "knn"], prep=prep,
                        forest_trees=20, boosting_rounds=10)
    root = tempfile.mkdtemp(prefix="pitwall-models-")
    for name, m in models.items():
        before = {r.resultId: (r.probability, r.prediction) for r in m.score(df, "resultId").collect()}
        if name != "knn":
            acc = sum(int(before[i][1] == rows[i][3]) for i in range(len(rows))) / len(rows)
            assert acc == 1.0, name
        path = os.path.join(root, name)
        m.save(path)
        again = TrainedModel.load(spark, path)
        after = {r.resultId: (r.probability, r.prediction) for r in again.score(df, "resultId").collect()}
        assert after == before, name
    imp = models["random_forest"].importances()
    assert set(imp) == {"grid", "laps"} and sum(imp.values()) == pytest.approx(1.0)
    assert imp["grid"] > imp["laps"]


def test_unparseable_upload_cells_still_score(spark):
    fit = spark.createDataFrame(
        [(i, float(i % 20), "front" if i % 3 else "back", int(i % 20 < 4)) for i in range(200)],
        "resultId long, grid double, avg_grid_last_5_cat string, podium_finish int",
    )
    prep = pp.fit_preprocessing(fit, numeric=("grid",), categorical=("avg_grid_last_5_cat",))
    models = fit_models(fit, names=["logistic_regression", "knn"], prep=prep)
    probe = spark.createDataFrame([(1, None, " Front"), (2, 3.0, None)], "resultId long, grid double, avg_grid_last_5_cat string")
    for m in models.values():
        out = m.score(probe, "resultId").collect()
        assert len(out) == 2 and all(0.0 <= r.probability <= 1.0 for r in out)
    assert F is not None
