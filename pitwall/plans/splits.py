"""The prepare job's sampling stage, the train job's holdout and the season split.

All draws read the stored feature table and are exact and repeatable (see
:mod:`pitwall.operators.sampling`): a run gives the same rows every time and
under any partitioning.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.config import HOLDOUT_FRACTION, LABEL, SAMPLE_SIZE, SEED, TEMPORAL_CUTOFF, TEST_SIZE, TRAIN_SIZE
from pitwall.operators import sampling
from pitwall.plans.prepare import feature_table
from pitwall.session import new_output_dir
from pitwall.sources.sinks import read_csv, write_csv
from pitwall.sources.typed import typed_features

KEY = "resultId"


def temporal_parts(ft: DataFrame, cutoff: int = TEMPORAL_CUTOFF) -> DataFrame:
    """Feature rows with ``split``: train before the cutoff season, test from it on."""
    return ft.withColumn("split", F.when(F.col("year") < cutoff, F.lit("train")).otherwise(F.lit("test")))


def fit_rows(ft: DataFrame, cutoff: int = TEMPORAL_CUTOFF) -> DataFrame:
    return ft.where(F.col("year") < cutoff)


def holdout_parts(rows: DataFrame, fraction: float = HOLDOUT_FRACTION, seed: int = SEED) -> DataFrame:
    """Every row with ``part``: a stratified ``fraction`` (rounded up) is ``holdout``, the rest ``fit``."""
    n = rows.count()
    keep = n - math.ceil(fraction * n)
    return sampling.stratified_partition(rows, LABEL, KEY, keep, seed, "holdout")


def prepare_parts(ft: DataFrame, seed: int = SEED) -> DataFrame:
    """The prepare job's draw: 1,500 stratified rows, split into 1,000 train and 500 test."""
    sample = sampling.stratified_draw(ft, LABEL, KEY, SAMPLE_SIZE, seed, "sample")
    parts = sampling.stratified_partition(sample, LABEL, KEY, TRAIN_SIZE, seed, "train", names=("train", "test"))
    return parts.withColumnRenamed("part", "split")


# ---------------------------------------------------------------------------
# Jobs over a folder of raw tables.


def stratified_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exactly 1,500 feature rows, label shares kept."""
    return sampling.stratified_draw(feature_table(spark, data_dir), LABEL, KEY, SAMPLE_SIZE, SEED, "sample")


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Disjoint stratified train (1,000) and test (500) rows of the feature table."""
    return sampling.stratified_split(feature_table(spark, data_dir), LABEL, KEY, TRAIN_SIZE, TEST_SIZE, SEED)


def stratified_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit rows (seasons before the cutoff) with part ``fit`` or a stratified 20% ``holdout``."""
    parts = holdout_parts(fit_rows(feature_table(spark, data_dir)))
    return parts.select(KEY, LABEL, "part")


def stratified_sample_approx(spark: SparkSession, data_dir: str, target: int = SAMPLE_SIZE) -> DataFrame:
    """About ``target`` feature rows, each kept independently with the same probability."""
    ft = feature_table(spark, data_dir)
    n = ft.count()
    return sampling.bernoulli_draw(ft, KEY, min(1.0, target / n) if n else 0.0, SEED)


def write_parts(ft: DataFrame, out: str) -> DataFrame:
    """Draw the sample, train and test rows of ``ft`` and write each as CSV with a header under ``out``."""
    # The sample has a fixed size (1,500 rows): checkpoint it once and write all three files from it.
    parts = prepare_parts(ft).checkpoint()
    stored = parts.coalesce(1)
    write_csv(stored.drop("split"), f"{out}/sample")
    write_csv(stored.where("split = 'train'").drop("split"), f"{out}/train")
    write_csv(stored.where("split = 'test'").drop("split"), f"{out}/test")
    return parts


def prepare_splits(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """The prepare job's end: sample, train and test rows as three CSV outputs."""
    return write_parts(feature_table(spark, data_dir), output_dir or new_output_dir(spark, "prepare_splits"))


def splits_from_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three CSV outputs of the prepare job as later jobs read them, ``output`` telling which."""
    out = new_output_dir(spark, "prepare_splits")
    prepare_splits(spark, data_dir, out)
    rows = None
    for name in ("sample", "train", "test"):
        part = typed_features(read_csv(spark, f"{out}/{name}")).withColumn("output", F.lit(name))
        rows = part if rows is None else rows.unionByName(part)
    return rows


def prepare_split_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and positives of the sample, train and test outputs."""
    parts = prepare_parts(feature_table(spark, data_dir))
    per = parts.groupBy("split").agg(F.count(F.lit(1)).alias("rows"), F.sum(LABEL).cast("long").alias("positives"))
    total = parts.agg(F.lit("sample").alias("split"), F.count(F.lit(1)).alias("rows"), F.sum(LABEL).cast("long").alias("positives"))
    return per.unionByName(total).withColumnRenamed("split", "output")


def temporal_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each feature row's side of the season cutoff."""
    return temporal_parts(feature_table(spark, data_dir)).select(KEY, "year", LABEL, "split")


def temporal_split_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and positives on each side of the season cutoff."""
    parts = temporal_parts(feature_table(spark, data_dir))
    return parts.groupBy("split").agg(F.count(F.lit(1)).alias("rows"), F.sum(LABEL).cast("long").alias("positives"))
