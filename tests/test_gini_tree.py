"""The single tree: grown to purity, and the same however its rows are dealt to tasks."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from pitwall.operators import boosting, classifiers, coding, gini_tree
from pitwall.operators.classifiers import TrainedModel, fit_models
from pitwall.operators.preprocessing import fit_preprocessing


def _scores(model, rows) -> dict:
    return {r.resultId: r.probability for r in model.score(rows, "resultId").collect()}


def test_tree_separates_labels_that_no_first_cut_tells_apart(spark):
    rows = [(4 * i + 2 * a + b, float(a), float(b), a ^ b) for i in range(5) for a in (0, 1) for b in (0, 1)]
    df = spark.createDataFrame(rows, "resultId long, a double, b double, podium_finish int")
    model = fit_models(df, names=["decision_tree"], prep=fit_preprocessing(df, ("a", "b"), ()))["decision_tree"]
    assert _scores(model, df) == {key: float(label) for key, _, _, label in rows}


def test_tree_is_the_same_when_its_rows_exceed_one_task(spark, monkeypatch, tmp_path):
    df = spark.range(1500).select(
        F.col("id").alias("resultId"),
        F.pmod(F.xxhash64("id"), F.lit(90)).cast("double").alias("x"),
        F.pmod(F.xxhash64("id", F.lit(1)), F.lit(50)).cast("double").alias("y"),
        F.pmod(F.xxhash64("id", F.lit(2)), F.lit(9)).cast("string").alias("team"),
        (F.pmod(F.xxhash64("id", F.lit(3)), F.lit(4)) == 0).cast("int").alias("podium_finish"),
    )
    prep = fit_preprocessing(df, ("x", "y"), ("team",), ())
    whole = gini_tree.fit_gini_tree(df, prep, "podium_finish")
    monkeypatch.setattr(gini_tree, "TASK_ROWS", 100)
    model = fit_models(df.repartition(7), names=["decision_tree"], prep=prep)["decision_tree"]
    assert len(model.trees.nodes.value) == len(whole.nodes.value)
    assert model.trees.gains == pytest.approx(whole.gains)
    assert _scores(model, df) == _scores(whole, df)
    model.save(str(tmp_path / "tree"))
    assert _scores(TrainedModel.load(spark, str(tmp_path / "tree")), df) == _scores(whole, df)
    shallow = gini_tree.fit_gini_tree(df, prep, "podium_finish", depth=2)
    assert len(shallow.nodes.value) == 7
    tops = {(r.depth, r.resultId): r.probability for r in model.trees.scores_by_depth(df, (2, 5, 0), "resultId").collect()}
    for depth in (2, 5, 0):
        tree = gini_tree.fit_gini_tree(df, prep, "podium_finish", depth=depth)
        assert {(depth, key): p for key, p in _scores(tree, df).items()}.items() <= tops.items()


def test_models_of_trees_share_their_ranges(spark, monkeypatch):
    df = spark.createDataFrame([(i, float(i), i % 2) for i in range(20)], "resultId long, x double, podium_finish int")
    found = []
    for module in (boosting, gini_tree, classifiers):
        monkeypatch.setattr(module, "value_ranges", lambda *x: found.append(coding.value_ranges(*x)) or found[-1], raising=False)
    models = fit_models(df, names=["decision_tree", "boosted_trees"], prep=fit_preprocessing(df, ("x",), ()), boosting_rounds=1)
    assert len(found) == 1
    assert [m.trees.ranges for m in models.values()] == 2 * found
