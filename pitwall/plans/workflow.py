"""The whole workflow on CSV files: prepare, train, evaluate.

Each stage reads only files that the stage before wrote, and finds columns by
name, so the stages can run on different days and machines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.config import LABEL, MODEL_NAMES
from pitwall.operators import evaluation as ev
from pitwall.plans.models import score_all, train_from_csv
from pitwall.plans.prepare import RaceTables, drop_incomplete, feature_table_frame
from pitwall.plans.splits import KEY, write_parts
from pitwall.plans.uploads import load_models
from pitwall.sources.sinks import materialized, read_csv
from pitwall.sources.typed import typed_features


def evaluate_saved(spark: SparkSession, path: str, model_dir: str, names=MODEL_NAMES) -> DataFrame:
    """Every saved model on the complete rows of a labelled CSV file: its four counts and six metrics."""
    test = drop_incomplete(typed_features(read_csv(spark, path))).checkpoint()
    scored = score_all(load_models(spark, model_dir, names), test).join(test.select(KEY, LABEL), KEY).checkpoint()
    counts = ev.confusion(scored, ["model"], LABEL, "prediction").select("model", "tp", "fp", "fn", "tn")
    return counts.join(ev.metrics_wide(scored, ["model"], LABEL, "prediction", "probability"), "model")


def train_and_evaluate(spark: SparkSession, tables: str, out: str, names=MODEL_NAMES) -> DataFrame:
    """From the raw race tables as CSV under ``tables`` to one row per model on unseen test rows.

    Writes the sample, train and test rows and the named models under the new folder ``out``.
    """
    features = materialized(feature_table_frame(RaceTables.from_csv(spark, tables)), "feature_table")
    write_parts(features, f"{out}/splits")
    trained = train_from_csv(spark, f"{out}/splits/train", f"{out}/models", names).select("model", "fit_rows")
    found = trained.join(evaluate_saved(spark, f"{out}/splits/test", f"{out}/models", names), "model")
    rows = F.col("tp") + F.col("fp") + F.col("fn") + F.col("tn")
    return found.select("model", "fit_rows", rows.alias("test_rows"), *found.columns[2:])
