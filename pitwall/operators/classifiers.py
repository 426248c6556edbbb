"""The six classifiers: fitting on shared preprocessing, scoring, saving and loading by name.

Two are MLlib estimators placed after the fitted preprocessing stages, so each
saved model is one ``PipelineModel`` that scores raw feature rows. The others are
distance-weighted nearest neighbours (:class:`NeighborModel`), boosted trees
(:class:`BoostedTrees`), a single tree (:class:`GiniTree`) and logistic regression
(:class:`LogisticRegression`; MLlib's where the features have very many categories).
Preprocessing is fitted once on
the fit rows, the assembled fit rows are stored once, and every MLlib estimator reads them.

Default settings: logistic regression with an L2 penalty
of C = 1 on the summed log loss (unstandardised, free intercept); a Gini tree grown to purity; a
200-tree random forest on bootstrap samples with sqrt(features) per split;
Gaussian naive Bayes; and 100 rounds of depth-6 boosted trees at rate 0.3 on
log loss, with second-order leaf values. All trees search their thresholds among
a bounded number of ranges, so they match exact-split trees in quality, not split for split.
"""

from __future__ import annotations

import json
import math
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml import classification as ml
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.config import LABEL, MODEL_NAMES, SEED
from pitwall.operators.boosting import BoostedTrees, fit_boosted_trees
from pitwall.operators.coding import value_ranges
from pitwall.operators.gini_tree import GiniTree, fit_gini_tree
from pitwall.operators.logistic import LogisticRegression, fit_logistic_regression
from pitwall.operators.neighbors import NeighborModel, is_neighbor_model
from pitwall.operators.preprocessing import Preprocessing, fit_preprocessing, fit_preprocessing_model, model_inputs, slot_importance
from pitwall.sources.current_table import path_exists

# Candidate thresholds per number.
TREE_BINS = 256
# Node statistics gathered per pass over the data: a larger budget grows more nodes per pass.
TREE_MEMORY_MB = 1024
# Fit rows are cut into small partitions up to this many, beyond that into ones of a million rows.
FIT_PARTITIONS, SMALL_PARTITION, LARGE_PARTITION = 64, 5_000, 1_000_000
# The forest is fitted on at most this many rows unless the caller asks for more.
FOREST_ROWS = 5_000
# Model inputs up to which the logistic regression takes Newton steps, whose sums grow with their square.
NEWTON_WIDTH = 2_000
TREE_MODELS = ("decision_tree", "random_forest", "boosted_trees")
OWN_TREES = {"decision_tree": GiniTree, "boosted_trees": BoostedTrees}


def estimator(name: str, n_fit: int, seed: int = SEED, forest_trees: int = 200):
    common = dict(featuresCol="features", labelCol="_label")
    if name == "logistic_regression":
        return ml.LogisticRegression(
            maxIter=1000, regParam=1.0 / max(n_fit, 1), elasticNetParam=0.0, standardization=False, tol=1e-10, **common
        )
    if name == "gaussian_nb":
        return ml.NaiveBayes(modelType="gaussian", **common)
    if name == "random_forest":
        return ml.RandomForestClassifier(
            numTrees=forest_trees,
            maxDepth=30,
            maxBins=TREE_BINS,
            impurity="gini",
            featureSubsetStrategy="sqrt",
            bootstrap=True,
            subsamplingRate=1.0,
            seed=seed,
            maxMemoryInMB=TREE_MEMORY_MB,
            cacheNodeIds=True,
            checkpointInterval=10,
            **common,
        )
    raise ValueError(f"unknown model {name}")


@dataclass
class TrainedModel:
    """A fitted model that scores raw feature rows."""

    name: str
    prep: Preprocessing
    pipeline: PipelineModel | None = None
    neighbours: NeighborModel | None = None
    trees: BoostedTrees | GiniTree | None = None  # a model of trees outside MLlib
    linear: LogisticRegression | None = None

    def score(self, df: DataFrame, key: str) -> DataFrame:
        """``key``, class-1 ``probability`` in [0, 1] and ``prediction`` (1 when probability > 0.5)."""
        if self.neighbours is not None:
            return self.neighbours.score(df, key).select(key, "probability", "prediction")
        if self.trees is not None:
            return self.trees.score(df, key)
        if self.linear is not None:
            return self.linear.score(df, key)
        scored = self.pipeline.transform(df)
        p = vector_to_array("probability").getItem(1)
        return scored.select(key, p.alias("probability")).withColumn("prediction", (F.col("probability") > 0.5).cast("int"))

    def importances(self) -> dict[str, float] | None:
        """Importance per source feature (tree models only), normalised to total 1."""
        if self.name not in TREE_MODELS:
            return None
        if self.trees is not None:
            return self.trees.importances()
        last = self.pipeline.stages[-1]
        return dict(slot_importance(self.prep, last.featureImportances.toArray()))

    def save(self, path: str) -> None:
        """Store under ``path``: the preprocessing state and the pipeline (or the neighbour table)."""
        spark = (self.neighbours.fit if self.neighbours is not None else None) or None
        spark = spark.sparkSession if spark is not None else SparkSession.getActiveSession()
        meta = json.dumps({"name": self.name, "stats": self.prep.stats, "vocab": self.prep.vocab})
        spark.createDataFrame([(meta,)], "meta string").coalesce(1).write.mode("errorifexists").json(f"{path}/preprocessing")
        if self.neighbours is not None:
            self.neighbours.save(f"{path}/neighbours")
        elif self.trees is not None:
            self.trees.save(f"{path}/trees", spark)
        elif self.linear is not None:
            self.linear.save(f"{path}/weights", spark)
        else:
            self.pipeline.write().save(f"{path}/pipeline")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "TrainedModel":
        meta = json.loads(spark.read.json(f"{path}/preprocessing").collect()[0]["meta"])
        prep = Preprocessing(stats={k: tuple(v) for k, v in meta["stats"].items()}, vocab=meta["vocab"])
        if is_neighbor_model(spark, f"{path}/neighbours"):
            return cls(meta["name"], prep, neighbours=NeighborModel.load(spark, f"{path}/neighbours"))
        if meta["name"] in OWN_TREES:
            return cls(meta["name"], prep, trees=OWN_TREES[meta["name"]].load(spark, f"{path}/trees", prep))
        if path_exists(spark, f"{path}/weights"):
            return cls(meta["name"], prep, linear=LogisticRegression.load(spark, f"{path}/weights", prep))
        return cls(meta["name"], prep, pipeline=PipelineModel.load(f"{path}/pipeline"))


def _assembled(fit_rows: DataFrame, key: str, label: str, prep: Preprocessing, forest_rows: int) -> tuple[PipelineModel, int, DataFrame, DataFrame]:
    """What MLlib's estimators need: the fitted preprocessing, the number of rows, and the stored rows, all and for the forest."""
    prep_model = fit_preprocessing_model(fit_rows, prep)
    assembled = prep_model.transform(fit_rows).select(key, "features", F.col(label).cast("double").alias("_label"))
    n_fit = assembled.count()
    # Dealt by key and sorted: bootstrap draws follow the rows of a partition, so one seed gives
    # one forest on any cluster.
    parts = max(1, min(math.ceil(n_fit / SMALL_PARTITION), FIT_PARTITIONS), math.ceil(n_fit / LARGE_PARTITION))
    assembled = assembled.repartition(parts, key).sortWithinPartitions(key).checkpoint()
    sample = assembled
    if n_fit > forest_rows > 0:
        chosen = assembled.orderBy(F.xxhash64(key), key).limit(forest_rows)
        sample = chosen.repartition(math.ceil(forest_rows / LARGE_PARTITION), key).sortWithinPartitions(key).checkpoint()
    return prep_model, n_fit, assembled, sample


def fit_models(
    fit_rows: DataFrame,
    key: str = "resultId",
    label: str = LABEL,
    names=MODEL_NAMES,
    prep: Preprocessing | None = None,
    forest_rows: int = FOREST_ROWS,
    boosting_rounds: int = 100,
    neighbours: int = 7,
    tree_depth: int = 0,
    **settings,
) -> dict[str, TrainedModel]:
    """Fit preprocessing once on ``fit_rows``, then each named classifier on the same assembled rows.

    The forest sees at most ``forest_rows`` of them, chosen by a hash of the key.
    The single tree has at most ``tree_depth`` cuts from root to leaf (0: no limit).
    ``settings`` are those of :func:`estimator`.
    """
    from pitwall.session import shared_dir

    shared_dir(fit_rows.sparkSession)
    prep = prep or fit_preprocessing(fit_rows)
    own = {"knn", *OWN_TREES} | ({"logistic_regression"} if prep.width <= NEWTON_WIDTH else set())
    if set(names) - own:
        prep_model, n_fit, assembled, sample = _assembled(fit_rows, key, label, prep, forest_rows if "random_forest" in names else 0)

    ranges = None
    if set(names) & set(OWN_TREES):  # both search their cuts among the same ones
        ranges = value_ranges(model_inputs(fit_rows.where(F.col(label).isNotNull()), prep), prep)

    def fitted(name: str) -> TrainedModel:
        if name == "knn":
            return TrainedModel(name, prep, neighbours=NeighborModel.fit_rows(fit_rows, prep, key, label, neighbours))
        if name == "boosted_trees":
            return TrainedModel(name, prep, trees=fit_boosted_trees(fit_rows, prep, label, boosting_rounds, ranges=ranges))
        if name == "decision_tree":
            return TrainedModel(name, prep, trees=fit_gini_tree(fit_rows, prep, label, tree_depth, ranges))
        if name in own:
            return TrainedModel(name, prep, linear=fit_logistic_regression(fit_rows, prep, label))
        model = estimator(name, n_fit, **settings).fit(sample if name == "random_forest" else assembled)
        return TrainedModel(name, prep, pipeline=PipelineModel(stages=[*prep_model.stages, model]))

    # Most fits are many short jobs, so they run side by side.
    with ThreadPoolExecutor(len(names)) as pool:
        return dict(zip(names, pool.map(fitted, names), strict=True))
