"""Train and compare the six classifiers on the feature table.

Two set-ups share the same code:

* the season split: fit on seasons before the cutoff, score the later ones
  (preprocessing outputs, per-model scores, the six-model comparison, feature
  importances, and save-and-reload scoring);
* the train job: the prepare job's 1,000 train rows, a stratified 20% holdout,
  and the other 800 rows as fit rows; each fitted model is saved under its name
  for the evaluation jobs.

Preprocessing is always fitted on the fit rows only, so no scored row
influences a fitted value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.config import CATEGORICAL_FEATURES, LABEL, MODEL_NAMES, NUMERIC_FEATURES, TEMPORAL_CUTOFF
from pitwall.operators import evaluation as ev
from pitwall.operators import importance
from pitwall.operators import preprocessing as pp
from pitwall.operators.classifiers import TREE_MODELS, TrainedModel, fit_models
from pitwall.plans.prepare import drop_incomplete, feature_table
from pitwall.plans.splits import KEY, fit_rows, holdout_parts, prepare_parts
from pitwall.session import new_output_dir, shared_dir
from pitwall.sources.sinks import read_csv
from pitwall.sources.typed import typed_features


def _season_sides(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Fit rows (seasons before the cutoff) and scored rows (the cutoff season on)."""
    ft = feature_table(spark, data_dir)
    return fit_rows(ft), ft.where(F.col("year") >= TEMPORAL_CUTOFF)


def _season_prep(spark: SparkSession, data_dir: str) -> tuple[DataFrame, pp.Preprocessing]:
    ft = feature_table(spark, data_dir)
    return ft, pp.fit_preprocessing(fit_rows(ft))


def scaler_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean, population deviation and scale of the seven numeric features over the fit rows."""
    _ft, prep = _season_prep(spark, data_dir)
    return pp.scaler_statistics_frame(spark, prep)


def scaled_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The seven numeric features of every feature row, standardised with the fit rows' statistics."""
    ft, prep = _season_prep(spark, data_dir)
    return pp.scaled_columns(ft, prep)


def category_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Categories of the four categorical features seen in the fit rows, with their slot."""
    _ft, prep = _season_prep(spark, data_dir)
    return pp.vocabulary_frame(spark, prep)


def one_hot_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Indicator blocks of every feature row over the fit rows' categories."""
    ft, prep = _season_prep(spark, data_dir)
    return ft.select(KEY, pp.one_hot_array(prep).alias("onehot"))


def assembled_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model input of every feature row: seven scaled numbers, then the indicator blocks."""
    ft, prep = _season_prep(spark, data_dir)
    return ft.select(KEY, pp.assembled_array(prep).alias("features"), LABEL)


def _season_models(spark: SparkSession, data_dir: str, names) -> tuple[dict[str, TrainedModel], DataFrame]:
    fit, test = _season_sides(spark, data_dir)
    return fit_models(fit, KEY, LABEL, names), test


def _scores(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    models, test = _season_models(spark, data_dir, [name])
    return models[name].score(test, KEY).select(KEY, "probability", F.col("prediction").cast("int"))


def logistic_regression_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """L2-penalised logistic regression fitted before the cutoff, scoring the later seasons."""
    return _scores(spark, data_dir, "logistic_regression")


def decision_tree_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gini decision tree grown to purity, scoring the later seasons."""
    return _scores(spark, data_dir, "decision_tree")


def knn_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact seven-nearest-neighbour inverse-distance vote, scoring the later seasons."""
    return _scores(spark, data_dir, "knn")


def knn_scores_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seven-neighbour scores allowed to be approximate.

    Most true neighbours differ in both ids, so skipping candidates by id or by
    distance loses too many of them. The exact search meets any bound.
    """
    return _scores(spark, data_dir, "knn")


def gaussian_nb_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gaussian naive Bayes (indicator slots included), scoring the later seasons."""
    return _scores(spark, data_dir, "gaussian_nb")


def random_forest_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """200-tree random forest, scoring the later seasons."""
    return _scores(spark, data_dir, "random_forest")


def boosted_trees_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gradient-boosted trees on log loss, scoring the later seasons."""
    return _scores(spark, data_dir, "boosted_trees")


def score_all(models: dict[str, TrainedModel], rows: DataFrame, key: str = KEY) -> DataFrame:
    """(key, model, probability, prediction) for every row and model."""
    parts = [m.score(rows, key).select(key, F.lit(name).alias("model"), "probability", "prediction") for name, m in models.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def temporal_model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Six models fitted before the cutoff season, compared by six metrics on the later seasons."""
    models, test = _season_models(spark, data_dir, MODEL_NAMES)
    scored = score_all(models, test).join(test.select(KEY, LABEL), KEY)
    return ev.metrics_wide(scored, ["model"], LABEL, "prediction", "probability")


def feature_importance_top10(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten most important source features of each tree model (indicator slots summed per feature)."""
    models, _test = _season_models(spark, data_dir, TREE_MODELS)
    rows = []
    for name in TREE_MODELS:
        imp = models[name].importances()
        ranked = sorted(imp.items(), key=lambda kv: (-kv[1], kv[0]))[:10]
        rows += [(name, i + 1, f, float(v)) for i, (f, v) in enumerate(ranked)]
    return spark.createDataFrame(rows, "model string, rank int, feature string, importance double")


def permutation_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """The eleven features of all six season models by what each model loses when a feature is shuffled."""
    models, test = _season_models(spark, data_dir, MODEL_NAMES)
    return importance.permutation_importance(models, test, [*NUMERIC_FEATURES, *CATEGORICAL_FEATURES], KEY, LABEL)


def saved_model_scores(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    """Fit the six models, save each under its name, load them back and score the later seasons."""
    models, test = _season_models(spark, data_dir, MODEL_NAMES)
    root = model_dir or new_output_dir(spark, "season_models")
    for name, m in models.items():
        m.save(f"{root}/{name}")
    loaded = {name: TrainedModel.load(spark, f"{root}/{name}") for name in MODEL_NAMES}
    return score_all(loaded, test).select(KEY, "model", "probability", F.col("prediction").cast("int"))


# ---------------------------------------------------------------------------
# The train job.


def train_models(spark: SparkSession, data_dir: str, model_dir: str) -> DataFrame:
    """The train job on the prepare job's 1,000 train rows, see :func:`train_on`."""
    parts = prepare_parts(feature_table(spark, data_dir))
    return train_on(parts.where(F.col("split") == "train").drop("split"), model_dir)


def train_from_csv(spark: SparkSession, path: str, model_dir: str, names=MODEL_NAMES) -> DataFrame:
    """The train job on the complete rows of a labelled CSV file, see :func:`train_on`."""
    return train_on(drop_incomplete(typed_features(read_csv(spark, path))), model_dir, names)


def train_on(train: DataFrame, model_dir: str, names=MODEL_NAMES) -> DataFrame:
    """Fit preprocessing and the named classifiers on four fifths of the rows; save each by name under ``model_dir``.

    Returns one row per model with its fit and holdout row counts and holdout AUC.
    """
    spark = train.sparkSession
    shared_dir(spark)
    split = holdout_parts(train.checkpoint()).checkpoint()
    fit = split.where(F.col("part") == "fit").drop("part")
    holdout = split.where(F.col("part") == "holdout").drop("part")
    models = fit_models(fit, KEY, LABEL, names)
    for name, m in models.items():
        m.save(f"{model_dir}/{name}")
    n_fit, n_holdout = fit.count(), holdout.count()
    scored = score_all(models, holdout).join(holdout.select(KEY, LABEL), KEY)
    auc = ev.roc_auc(scored, ["model"], LABEL, "probability")
    return spark.createDataFrame([(n,) for n in names], "model string").join(auc, "model", "left").select(
        "model",
        F.lit(n_fit).cast("long").alias("fit_rows"),
        F.lit(n_holdout).cast("long").alias("holdout_rows"),
        F.col("auc").alias("holdout_auc"),
    )


def train_six_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """The train job with its models saved under a fresh folder."""
    return train_models(spark, data_dir, new_output_dir(spark, "models"))


def knn_scores_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """The train job's 1,000 rows with their part, and the saved neighbour model's score of the 200 held out."""
    model_dir = new_output_dir(spark, "models")
    parts = prepare_parts(feature_table(spark, data_dir))
    train = parts.where(F.col("split") == "train").drop("split").checkpoint()
    train_on(train, model_dir, ["knn"])
    rows = holdout_parts(train).checkpoint()
    scores = TrainedModel.load(spark, f"{model_dir}/knn").score(rows.where(F.col("part") == "holdout"), KEY)
    return rows.select(KEY, LABEL, "part").join(scores, KEY, "left").select(KEY, LABEL, "part", "probability", "prediction")
