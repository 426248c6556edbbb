"""Boosted trees, recalibration, ratings and the choice of models, against direct solutions on small made-up rows."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest

from pitwall.config import LABEL
from pitwall.operators import preprocessing as pp
from pitwall.operators import recalibration as rc
from pitwall.operators.boosting import fit_boosted_trees
from pitwall.operators.evaluation import roc_auc
from pitwall.operators.ratings import two_way_ratings
from pitwall.plans.prepare import feature_table
from pitwall.plans.ratings import driver_ratings
from pitwall.plans.splits import KEY

FEATURES = "resultId long, grid double, avg_grid_last_5_cat string, podium_finish int"


def test_first_boosting_round_equals_its_formula(spark):
    """Forty rows, ten of class 1: one cut at grid 1, then Newton steps from the base rate."""
    rows = [(i, float(i % 2), "a", int(i % 4 == 0)) for i in range(40)]
    df = spark.createDataFrame(rows, FEATURES)
    prep = pp.fit_preprocessing(df, numeric=("grid",), categorical=("avg_grid_last_5_cat",))
    got = {r.resultId: r.probability for r in fit_boosted_trees(df, prep, LABEL, rounds=1, depth=1).score(df, KEY).collect()}
    base, curve = math.log(0.25 / 0.75), 20 * 0.25 * 0.75
    for even, ones in ((0, 10), (1, 0)):
        margin = base - 0.3 * (20 * 0.25 - ones) / (curve + 1)
        assert got[even] == pytest.approx(1 / (1 + math.exp(-margin)), abs=1e-5)


def test_boosting_is_the_same_under_any_partitioning(spark):
    rng = random.Random(3)
    rows = [(i, rng.random(), rng.choice("abc"), int(rng.random() < 0.3)) for i in range(600)] + [(900, None, None, 1), (901, 0.5, "z", None)]
    df = spark.createDataFrame(rows, FEATURES)
    prep = pp.fit_preprocessing(df, numeric=("grid",), categorical=("avg_grid_last_5_cat",))
    one, many = (fit_boosted_trees(df.repartition(n), prep, LABEL, rounds=12, depth=3) for n in (1, 7))
    assert one.score(df, KEY).exceptAll(many.score(df, KEY)).count() == 0
    assert sum(one.importances().values()) == pytest.approx(1)


def test_boosting_without_two_classes_scores_the_base_rate(spark):
    df = spark.createDataFrame([(1, 1.0, "a", 0), (2, 2.0, "b", 0)], FEATURES)
    prep = pp.fit_preprocessing(df, numeric=("grid",), categorical=("avg_grid_last_5_cat",))
    for rows, want in ((df, 0.0), (df.limit(0), 0.5)):
        assert [r.probability for r in fit_boosted_trees(rows, prep, LABEL).score(df, KEY).collect()] == pytest.approx([want] * 2, abs=1e-5)


def isotonic(pos: list[int], n: list[int]) -> list[float]:
    """The least-squares rising fit by its max-min formula."""
    size = range(len(n))
    return [max(min(sum(pos[a : b + 1]) / sum(n[a : b + 1]) for b in size if b >= i) for a in size if a <= i) for i in size]


@pytest.mark.parametrize("task_scores", [7, 1_000_000])
def test_recalibration_equals_the_max_min_formula(spark, monkeypatch, task_scores):
    monkeypatch.setattr(rc, "TASK_SCORES", task_scores)
    rng = random.Random(1)
    rows = [(m, round(p, 2), int(rng.random() < p**2)) for m in ("a", "b") for p in (rng.random() for _ in range(200))]
    rows += [("c", 0.1, 0), ("c", 0.2, 1), ("c", 0.3, 0), ("c", 0.4, 1), ("c", None, 1), ("c", 0.5, None), (None, 0.5, 1)]
    df = spark.createDataFrame(rows, "model string, p double, y int")
    got = {(r.model, r.p): (r.n, r.calibrated) for r in rc.recalibration(df, ["model"], "y", "p").collect()}
    assert [got["c", p][1] for p in (0.1, 0.2, 0.3, 0.4)] == [0, 0.5, 0.5, 1]
    assert got[None, 0.5] == (1, 1.0)
    for m in ("a", "b"):
        scores = sorted({p for model, p, _ in rows if model == m})
        labels = [[y for model, p, y in rows if model == m and p == score] for score in scores]
        want = isotonic([sum(x) for x in labels], [len(x) for x in labels])
        assert [got[m, p][0] for p in scores] == [len(x) for x in labels]
        assert [got[m, p][1] for p in scores] == pytest.approx(want)


def test_ratings_solve_the_penalised_equations(spark):
    rng = random.Random(5)
    rows = [(rng.randrange(12), rng.randrange(8), float(rng.randrange(1, 20))) for _ in range(150)]
    x = np.zeros((len(rows), 21))
    for i, (driver, car, _) in enumerate(rows):
        x[i, [driver, 12 + car, 20]] = 1
    best = np.linalg.solve(x.T @ x + np.diag([10.0] * 20 + [0.0]), x.T @ [r[2] for r in rows])
    df = spark.createDataFrame([*rows, (3, None, 1.0), (None, 3, 1.0)], "driver long, car long, place double")
    got = {r.driver: r.expected for r in two_way_ratings(df, "driver", "car", "place").collect()}
    assert got == pytest.approx({d: best[20] + best[d] for d in {r[0] for r in rows}}, abs=1e-8)
    two = spark.createDataFrame([(1, 1, 1.0), (2, 2, 3.0)], df.schema)
    assert {r.driver: round(r.expected, 6) for r in two_way_ratings(two, "driver", "car", "place").collect()} == {1: 1.916667, 2: 2.083333}
    assert two_way_ratings(two.limit(0), "driver", "car", "place").count() == 0


def test_driver_ratings_cover_every_driver_once(spark, odd):
    rows = driver_ratings(spark, odd).collect()
    assert rows and len({r.driverId for r in rows}) == len(rows) and all(r.starts > 0 for r in rows)


@pytest.fixture(scope="module")
def features(spark, sf0001):
    return feature_table(spark, sf0001)
