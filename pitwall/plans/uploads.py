"""The evaluation job over uploaded labelled feature files.

Uploaded files arrive as raw text cells. Each file is validated on its label
column before anything is scored; accepted files are parsed leniently and
scored by the saved models, and six metrics are reported per file and model.
Everything runs for all files at once; a single file is a filter.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitwall.config import CATEGORICAL_FEATURES, ID_FEATURES, LABEL, MODEL_NAMES, NUMERIC_FEATURES
from pitwall.functions.parsing import DECIMAL_PATTERN, UNSIGNED_DECIMAL_PATTERN, parse_double, trimmed
from pitwall.operators import evaluation as ev
from pitwall.operators.classifiers import TrainedModel
from pitwall.plans.models import category_vocabulary, scaler_statistics, train_models
from pitwall.session import new_output_dir
from pitwall.sources.sinks import MISSING_CELLS, read_csv, read_csv_files
from pitwall.sources.tables import UPLOAD_CELL_COLUMNS, read_table, require_columns

log = logging.getLogger(__name__)

NUMBER_CELLS = UPLOAD_CELL_COLUMNS[:9]
BAND_CELLS = UPLOAD_CELL_COLUMNS[9:11]
LINE_KEY = "_line"


def label_state(cell) -> tuple:
    """(missing, valid 0/1 label or null) of a raw label cell, white space trimmed."""
    t = trimmed(cell)
    missing = t.isNull() | (t == "")
    value = F.when(t.rlike(UNSIGNED_DECIMAL_PATTERN), t.try_cast("double"))
    label = F.when(~missing & value.isin(0.0, 1.0), value.cast("int"))
    return missing, label


def typed_uploads(uploads: DataFrame) -> DataFrame:
    """Number cells as double (decimal text only), bands as given, the label as 0/1 or null."""
    _missing, label = label_state(LABEL)
    return uploads.select(
        "upload_id",
        "row_no",
        *[parse_double(c, DECIMAL_PATTERN).alias(c) for c in NUMBER_CELLS],
        *BAND_CELLS,
        label.alias(LABEL),
    )


def validation(uploads: DataFrame, file: str = "upload_id", *also: Column) -> DataFrame:
    """Per file: lines, missing, invalid, 0 and 1 labels, what ``also`` aggregates, and whether it may be evaluated."""
    missing, label = label_state(LABEL)
    return (
        uploads.groupBy(file)
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count_if(missing).alias("n_missing"),
            F.count_if(~missing & label.isNull()).alias("n_invalid"),
            F.count_if(label == 0).alias("n_neg"),
            F.count_if(label == 1).alias("n_pos"),
            *also,
        )
        .withColumn(
            "accepted",
            (F.col("n_missing") == 0) & (F.col("n_invalid") == 0) & (F.col("n_neg") > 0) & (F.col("n_pos") > 0),
        )
    )


def preview(uploads: DataFrame, lines: int = 5) -> DataFrame:
    """The first ``lines`` lines of every file, raw.

    ``row_number() <= n`` lets Spark keep only n rows per file in each task
    before the shuffle, so a very large file sends only a few rows.
    """
    w = Window.partitionBy("upload_id").orderBy("row_no")
    return uploads.withColumn("_n", F.row_number().over(w)).where(F.col("_n") <= lines).drop("_n")


def accepted_lines(uploads: DataFrame) -> DataFrame:
    """Typed lines of the accepted files only, with a line key for scoring."""
    ok = validation(uploads).where("accepted").select("upload_id")
    typed = typed_uploads(uploads).join(ok, "upload_id", "left_semi")
    return typed.withColumn(LINE_KEY, F.struct("upload_id", "row_no"))


def score_lines(models: dict[str, TrainedModel], lines: DataFrame) -> DataFrame:
    """(upload_id, row_no, model, podium_finish, probability, predicted) for every line and model."""
    parts = []
    for name, m in models.items():
        s = m.score(lines, LINE_KEY).select(LINE_KEY, F.lit(name).alias("model"), "probability", F.col("prediction").alias("predicted"))
        parts.append(s)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    labels = lines.select(LINE_KEY, LABEL)
    return out.join(labels, LINE_KEY).select(
        F.col(f"{LINE_KEY}.upload_id").alias("upload_id"),
        F.col(f"{LINE_KEY}.row_no").alias("row_no"),
        "model",
        LABEL,
        F.when(F.col("probability").isNotNull(), F.least(F.greatest(F.col("probability"), F.lit(0.0)), F.lit(1.0))).alias("probability"),
        F.col("predicted").cast("int"),
    )


def unseen_categories(uploads: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Cells of the categorical features that are not in ``vocabulary`` (feature, category), as given.

    Ids are compared as numbers, bands as text. A missing cell is not outside the vocabulary.
    """

    def known_as(feature: str, cell: str) -> Column:
        return parse_double(cell, DECIMAL_PATTERN).cast("string") if feature in ID_FEATURES else F.col(cell)

    cells = [F.struct(F.lit(c).alias("feature"), F.col(c).alias("value"), known_as(c, c).alias("_key")) for c in CATEGORICAL_FEATURES]
    found = uploads.select("upload_id", "row_no", F.inline(F.array(*cells))).where(trimmed("value") != "")
    number = F.col("category").cast("double").cast("string")
    known = vocabulary.select("feature", F.when(F.col("feature").isin(*ID_FEATURES), number).otherwise(F.col("category")).alias("_key"))
    return found.join(known, ["feature", "_key"], "left_anti").select("upload_id", "row_no", "feature", "value")


def feature_drift(uploads: DataFrame, statistics: DataFrame) -> DataFrame:
    """How far the mean of each numeric feature of a file lies from ``statistics`` (feature, mean, scale), in scales."""
    counts = [x for c in NUMERIC_FEATURES for x in (F.count(c).alias(f"n_{c}"), F.avg(c).alias(f"mean_{c}"))]
    files = typed_uploads(uploads).groupBy("upload_id").agg(F.count("*").alias("_lines"), *counts)
    cells = [
        F.struct(
            F.lit(c).alias("feature"),
            F.col(f"n_{c}").alias("n"),
            (F.col("_lines") - F.col(f"n_{c}")).alias("n_unreadable"),
            F.col(f"mean_{c}").alias("mean"),
        )
        for c in NUMERIC_FEATURES
    ]
    fitted = statistics.select("feature", F.col("mean").alias("_mean"), F.col("scale").alias("_scale"))
    found = files.select("upload_id", F.inline(F.array(*cells))).join(fitted, "feature")
    shift = (F.col("mean") - F.col("_mean")) / F.col("_scale")
    return found.select("upload_id", "feature", "n", "n_unreadable", "mean", shift.alias("shift"))


def load_models(spark: SparkSession, model_dir: str, names=MODEL_NAMES) -> dict[str, TrainedModel]:
    """Saved models by name."""
    return {n: TrainedModel.load(spark, f"{model_dir}/{n}") for n in names}


def upload_from_csv(spark: SparkSession, path: str, upload_id: int = 0) -> DataFrame:
    """A labelled CSV file in the form of an uploaded one, its lines numbered; refused if a column is missing."""
    cells = read_csv(spark, path)
    require_columns(cells, UPLOAD_CELL_COLUMNS, "the uploaded file")
    line = F.monotonically_increasing_id() + 1
    return cells.select(F.lit(upload_id).cast("long").alias("upload_id"), line.alias("row_no"), *UPLOAD_CELL_COLUMNS)


def intake(spark: SparkSession, path: str) -> DataFrame:
    """Take in all CSV files below ``path`` at once: one row per ``file``, whatever columns it has.

    ``n_rows`` counts its lines and ``n_missing`` the empty and missing cells of the
    feature columns. ``outcome`` is ``no_label_column``, ``not_binary`` (labels other
    than 0 and 1, missing ones, or only one of the two) or ``accepted``, and
    ``refusal`` tells the sender why a file is refused.
    """
    headers, cells = read_csv_files(spark, path, UPLOAD_CELL_COLUMNS)
    features = [c for c in UPLOAD_CELL_COLUMNS if c != LABEL]
    missing = sum(F.when(F.coalesce(c, F.lit("")).isin("", *MISSING_CELLS), 1).otherwise(0) for c in features)
    found = validation(cells, "file", F.sum(missing).alias("n_missing_cells"))
    outcome = F.when(~F.array_contains("names", LABEL), "no_label_column").when(F.col("accepted"), "accepted").otherwise("not_binary")
    refusal = F.when(outcome == "no_label_column", f"the file lacks the column {LABEL}").when(
        outcome == "not_binary", f"every line needs 0 or 1 in the column {LABEL}, and both must occur"
    )
    return headers.join(found, "file", "left").select(
        "file",
        F.coalesce("n_rows", F.lit(0)).alias("n_rows"),
        F.coalesce("n_missing_cells", F.lit(0)).alias("n_missing"),
        outcome.alias("outcome"),
        refusal.alias("refusal"),
    )


def evaluate_file(spark: SparkSession, uploads: DataFrame, upload_id: int, model_dir: str, model: str) -> DataFrame:
    """Validate one file, show its first lines, score it with one saved model, and report six metrics."""
    require_columns(uploads, UPLOAD_CELL_COLUMNS, "the uploaded file")
    one = uploads.where(F.col("upload_id") == upload_id)
    check = validation(one).collect()
    if not check or not check[0]["accepted"]:
        raise ValueError(f"upload {upload_id} needs labels 0 and 1 on every line and both present: {check}")
    preview(one).orderBy("row_no").show(truncate=False)
    scored = score_lines(load_models(spark, model_dir, [model]), accepted_lines(one))
    wide = ev.metrics_wide(scored, ["model"], LABEL, "predicted", "probability")
    return ev.metrics_long(wide, ["model"]).select("metric", "value")


# ---------------------------------------------------------------------------
# Jobs over a folder of raw tables.


def upload_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every uploaded line with its cells parsed."""
    return typed_uploads(read_table(spark, data_dir, "feature_uploads"))


def upload_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label check of every uploaded file."""
    return validation(read_table(spark, data_dir, "feature_uploads"))


def upload_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """First five lines of every uploaded file, raw."""
    return preview(read_table(spark, data_dir, "feature_uploads"))


def upload_unseen_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Uploaded cells whose constructor, circuit or band no training row has, so that the models cannot use them."""
    return unseen_categories(read_table(spark, data_dir, "feature_uploads"), category_vocabulary(spark, data_dir))


def upload_feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drift of every uploaded file's numeric features from the training rows."""
    return feature_drift(read_table(spark, data_dir, "feature_uploads"), scaler_statistics(spark, data_dir))


def _trained(spark: SparkSession, data_dir: str) -> str:
    model_dir = new_output_dir(spark, "models")
    summary = train_models(spark, data_dir, model_dir)
    log.info("trained models: %s", summary.collect())
    return model_dir


def score_uploads(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    """Score every line of every accepted file with the six saved models (trained first if no folder is given)."""
    model_dir = model_dir or _trained(spark, data_dir)
    lines = accepted_lines(read_table(spark, data_dir, "feature_uploads"))
    return score_lines(load_models(spark, model_dir), lines)


def _default_upload(spark: SparkSession, uploads: DataFrame) -> int:
    """The accepted file with the smallest id."""
    row = validation(uploads).where("accepted").agg(F.min("upload_id")).collect()[0][0]
    if row is None:
        raise ValueError("no uploaded file passes validation")
    return int(row)


def evaluate_upload(
    spark: SparkSession, data_dir: str, upload_id: int | None = None, model: str = "logistic_regression", model_dir: str | None = None
) -> DataFrame:
    """The evaluation job for one file and one saved model (defaults: the first accepted file, logistic regression)."""
    uploads = read_table(spark, data_dir, "feature_uploads")
    upload_id = _default_upload(spark, uploads) if upload_id is None else upload_id
    model_dir = model_dir or _trained(spark, data_dir)
    return evaluate_file(spark, uploads, upload_id, model_dir, model)


def compare_models_on_upload(
    spark: SparkSession, data_dir: str, upload_id: int | None = None, model_dir: str | None = None
) -> DataFrame:
    """Six metrics of each of the six saved models on one accepted file, side by side."""
    uploads = read_table(spark, data_dir, "feature_uploads")
    upload_id = _default_upload(spark, uploads) if upload_id is None else upload_id
    one = uploads.where(F.col("upload_id") == upload_id)
    model_dir = model_dir or _trained(spark, data_dir)
    scored = score_lines(load_models(spark, model_dir), accepted_lines(one))
    return ev.metrics_wide(scored, ["model"], LABEL, "predicted", "probability")
