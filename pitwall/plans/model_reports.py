"""Reports over the stored models' scores of uploaded files.

The predictions table logs every scoring run of an upload line by a stored
model; a line may be scored again later and a run may be logged twice. Every
report reads the latest run per (upload, line, model) and the lines whose
label is known, and computes the evaluation screen's numbers for all models
(or all uploads and models) at once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.operators import evaluation as ev
from pitwall.operators import intervals
from pitwall.operators.recalibration import recalibration
from pitwall.operators.versions import latest_version
from pitwall.sources.tables import read_table

PREDICTION_KEY = ("upload_id", "row_no", "model")
PREDICTION_COLUMNS = ("upload_id", "row_no", "model", "podium_finish", "predicted", "probability", "scored_at")


def latest_runs(predictions: DataFrame) -> DataFrame:
    """The latest scoring run of every (upload, line, model); repeats collapse."""
    return latest_version(predictions.select(*PREDICTION_COLUMNS), PREDICTION_KEY, "scored_at")


def scored_lines(predictions: DataFrame) -> DataFrame:
    """Latest runs whose line has a known 0/1 label."""
    return latest_runs(predictions).where(F.col("podium_finish").isNotNull())


def _scored(spark: SparkSession, data_dir: str) -> DataFrame:
    return scored_lines(read_table(spark, data_dir, "predictions"))


def latest_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest scoring run of every scored upload line and model."""
    return latest_runs(read_table(spark, data_dir, "predictions"))


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Actual-by-predicted counts per model, zero cells included."""
    counts = ev.confusion(_scored(spark, data_dir), ["model"], "podium_finish", "predicted")
    return ev.confusion_cells(counts, ["model"])


def _one_metric(spark: SparkSession, data_dir: str, metric: str) -> DataFrame:
    from pitwall.functions import metrics as m

    counts = ev.confusion(_scored(spark, data_dir), ["model"], "podium_finish", "predicted")
    expr = {"accuracy": m.accuracy(), "precision": m.precision(), "recall": m.recall(), "f1": m.f1(), "mcc": m.mcc()}[metric]
    return counts.select("model", expr.alias("value"))


def accuracy_by_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of correct predictions per model."""
    return _one_metric(spark, data_dir, "accuracy")


def precision_by_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Positive-class precision per model (0 when nothing was predicted positive)."""
    return _one_metric(spark, data_dir, "precision")


def recall_by_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Positive-class recall per model (0 without positives)."""
    return _one_metric(spark, data_dir, "recall")


def f1_by_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Positive-class F1 per model."""
    return _one_metric(spark, data_dir, "f1")


def mcc_by_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Matthews correlation per model."""
    return _one_metric(spark, data_dir, "mcc")


def roc_auc_by_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact ROC AUC of each model's probabilities (null without both classes)."""
    scored = _scored(spark, data_dir)
    models = scored.select("model").distinct()
    return models.join(ev.roc_auc(scored, ["model"], "podium_finish", "probability"), "model", "left")


def roc_curve_by_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC curve points of each model."""
    return ev.roc_curve(_scored(spark, data_dir), ["model"], "podium_finish", "probability")


def roc_auc_binned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate ROC AUC per model from 1,000 equal-width probability bins."""
    scored = _scored(spark, data_dir)
    models = scored.select("model").distinct()
    return models.join(ev.binned_roc_auc(scored, ["model"], "podium_finish", "probability"), "model", "left")


def model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per model with accuracy, auc, precision, recall, f1 and mcc."""
    return ev.metrics_wide(_scored(spark, data_dir), ["model"], "podium_finish", "predicted", "probability")


def metric_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Six (metric, value) rows per model."""
    return ev.metrics_long(model_comparison(spark, data_dir), ["model"])


def metric_report_by_upload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scored lines and the six metrics per upload and model."""
    return ev.metrics_wide(
        _scored(spark, data_dir), ["upload_id", "model"], "podium_finish", "predicted", "probability", with_n=True
    )


def decision_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """The probability threshold with the best F1 per model, beside the F1 of the usual cut at one half."""
    return ev.best_thresholds(_scored(spark, data_dir), ["model"], "podium_finish", "probability")


def probability_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean probability against the actual podium share, per model and tenth of the probability range."""
    return ev.calibration(_scored(spark, data_dir), ["model"], "podium_finish", "probability")


def model_pair_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every two models on the lines both scored, to tell a real difference from chance."""
    return ev.paired_models(_scored(spark, data_dir), ["upload_id", "row_no"], "podium_finish", "predicted")


def metric_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each model's six metrics with 95% confidence intervals."""
    return intervals.metric_intervals(_scored(spark, data_dir), ["model"], "podium_finish", "predicted", "probability")


def probability_recalibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each stored model's probabilities should read to match actual podium shares."""
    return recalibration(_scored(spark, data_dir), ["model"], "podium_finish", "probability")
