"""Model reports over stored predictions against reference SQL, plus hand-made edge cases."""

from __future__ import annotations

import math

import pytest

from table_checks import assert_same_rows, data_dir, duck
from pitwall.operators import evaluation as ev
from pitwall.plans import model_reports as mr
from pitwall.plans import model_reports_sql as sql

CASES = [
    (mr.latest_predictions, sql.LATEST_PREDICTIONS_SQL),
    (mr.confusion_matrix, sql.CONFUSION_MATRIX_SQL),
    (mr.accuracy_by_model, sql.ACCURACY_BY_MODEL_SQL),
    (mr.precision_by_model, sql.PRECISION_BY_MODEL_SQL),
    (mr.recall_by_model, sql.RECALL_BY_MODEL_SQL),
    (mr.f1_by_model, sql.F1_BY_MODEL_SQL),
    (mr.mcc_by_model, sql.MCC_BY_MODEL_SQL),
    (mr.roc_auc_by_model, sql.ROC_AUC_BY_MODEL_SQL),
    (mr.roc_curve_by_model, sql.ROC_CURVE_BY_MODEL_SQL),
    (mr.roc_auc_binned, sql.ROC_AUC_BINNED_SQL),
    (mr.model_comparison, sql.MODEL_COMPARISON_SQL),
    (mr.metric_report, sql.METRIC_REPORT_SQL),
    (mr.metric_report_by_upload, sql.METRIC_REPORT_BY_UPLOAD_SQL),
    (mr.decision_thresholds, sql.DECISION_THRESHOLDS_SQL),
    (mr.model_pair_comparison, sql.MODEL_PAIR_COMPARISON_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,query", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, folder, job, query):
    path = data_dir(folder)
    assert_same_rows(job(spark, path), duck(path), query, digits=9)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_calibration_matches_reference_sql(spark, folder):
    # Means of short decimals may lie half-way between two roundings, so they are compared by their distance.
    path = data_dir(folder)
    got = sorted(tuple(r) for r in mr.probability_calibration(spark, path).collect())
    want = sorted(duck(path).execute(sql.PROBABILITY_CALIBRATION_SQL).fetchall())
    assert [r[:3] for r in got] == [r[:3] for r in want]
    assert [x for r in got for x in r[3:]] == pytest.approx([x for r in want for x in r[3:]], abs=1e-9)


def _scored(spark, rows):
    return spark.createDataFrame(rows, "model string, podium_finish int, predicted int, probability double")


def test_small_scored_table(spark):
    # (label, score) pairs with a tie across classes; prediction is score > 0.5.
    pairs = [(1, 0.9), (1, 0.8), (1, 0.7), (0, 0.6), (1, 0.4), (0, 0.4), (0, 0.1)]
    df = _scored(spark, [("m", y, int(s > 0.5), s) for y, s in pairs])
    wide = ev.metrics_wide(df, ["model"], "podium_finish", "predicted", "probability").collect()[0]
    assert wide.auc == pytest.approx(0.875)
    assert wide.accuracy == pytest.approx(5 / 7)
    assert wide.precision == pytest.approx(0.75) and wide.recall == pytest.approx(0.75) and wide.f1 == pytest.approx(0.75)
    assert wide.mcc == pytest.approx(5 / 12)
    curve = ev.roc_curve(df, ["model"], "podium_finish", "probability").orderBy("point").collect()
    got = [(r.point, r.threshold, round(r.fpr, 6), round(r.tpr, 6)) for r in curve]
    assert got == [
        (0, math.inf, 0.0, 0.0),
        (1, 0.9, 0.0, 0.25),
        (2, 0.7, 0.0, 0.75),
        (3, 0.6, round(1 / 3, 6), 0.75),
        (4, 0.4, round(2 / 3, 6), 1.0),
        (5, 0.1, 1.0, 1.0),
    ]


def test_all_predicted_negative(spark):
    df = _scored(spark, [("m", 0, 0, 0.1), ("m", 0, 0, 0.2), ("m", 1, 0, 0.3)])
    cells = ev.confusion_cells(ev.confusion(df, ["model"], "podium_finish", "predicted"), ["model"])
    assert sorted((r.actual, r.predicted, r.n) for r in cells.collect()) == [(0, 0, 2), (0, 1, 0), (1, 0, 1), (1, 1, 0)]
    w = ev.metrics_wide(df, ["model"], "podium_finish", "predicted", "probability").collect()[0]
    assert w.accuracy == pytest.approx(2 / 3)
    assert (w.precision, w.recall, w.f1, w.mcc) == (0.0, 0.0, 0.0, 0.0)


def test_single_class_has_null_auc_and_no_curve(spark):
    df = _scored(spark, [("m", 0, 0, 0.1), ("m", 0, 1, 0.7)])
    assert ev.roc_auc(df, ["model"], "podium_finish", "probability").collect()[0].auc is None
    assert ev.roc_curve(df, ["model"], "podium_finish", "probability").count() == 0


@pytest.mark.parametrize(
    "tn,fp,fn,tp,acc,prec,rec,f1,mcc",
    [
        (412, 22, 21, 45, 0.914, 0.6716, 0.6818, 0.6767, 0.6271),
        (407, 27, 24, 42, 0.898, 0.6087, 0.6364, 0.6222, 0.5635),
        (406, 28, 29, 37, 0.886, 0.5692, 0.5606, 0.5649, 0.4993),
        (241, 193, 14, 52, 0.586, 0.2122, 0.7879, 0.3344, 0.2324),
        (425, 9, 31, 35, 0.920, 0.7955, 0.5303, 0.6364, 0.6088),
        (415, 19, 21, 45, 0.920, 0.7031, 0.6818, 0.6923, 0.6464),
    ],
)
def test_published_confusion_matrices_give_published_metrics(spark, tn, fp, fn, tp, acc, prec, rec, f1, mcc):
    rows = [("m", 0, 0, 0.0)] * tn + [("m", 0, 1, 1.0)] * fp + [("m", 1, 0, 0.0)] * fn + [("m", 1, 1, 1.0)] * tp
    w = ev.metrics_wide(_scored(spark, rows), ["model"], "podium_finish", "predicted", "probability").collect()[0]
    assert round(w.accuracy, 3) == acc
    assert (round(w.precision, 4), round(w.recall, 4), round(w.f1, 4), round(w.mcc, 4)) == (prec, rec, f1, mcc)


def test_mcc_does_not_overflow(spark):
    from pyspark.sql import functions as F

    from pitwall.functions.metrics import mcc

    df = spark.range(1).select(
        F.lit(3_000_000_000).alias("tp"), F.lit(1_000_000_000).alias("fp"),
        F.lit(1_000_000_000).alias("fn"), F.lit(3_000_000_000).alias("tn"),
    )
    assert df.select(mcc()).collect()[0][0] == pytest.approx(0.5)


def test_best_threshold_of_four_rows(spark):
    df = _scored(spark, [("m", y, int(s > 0.5), s) for y, s in [(1, 0.9), (0, 0.6), (1, 0.4), (0, 0.2)]])
    best = ev.best_thresholds(df, ["model"], "podium_finish", "probability").collect()[0]
    assert best.threshold == 0.4 and best.recall == 1 and best.f1_at_half == 0.5
    assert best.precision == pytest.approx(2 / 3) and best.f1 == pytest.approx(0.8)
