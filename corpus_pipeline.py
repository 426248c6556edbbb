"""From raw documents to a training mix, in five stages.

Each stage reads what the one before it kept and returns the columns of
``documents``; the last adds how many words the mix takes from each document.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.llm.contamination import contamination
from pitwall.llm.mixing import mix_sources
from pitwall.llm.near_duplicates import near_duplicates
from pitwall.llm.text_quality import THRESHOLD, fit_quality, quality_score
from pitwall.llm.repeated_passages import remove_repeats
from pitwall.sources.sinks import materialized
from pitwall.sources.tables import read_table


#: Benchmark items of fewer words stand in too many texts by chance to count as contamination.
LEAST_ITEM_WORDS = 10


def with_row_key(docs: DataFrame) -> DataFrame:
    """Add ``row_key``, by which documents without an id, and different ones that share an id, are told apart."""
    return docs.withColumn("row_key", F.xxhash64("doc_id", F.col("doc_id").isNull(), "text"))


def by_key(docs: DataFrame) -> DataFrame:
    """The documents with their row key in place of the id, as the operators take them."""
    return docs.drop("doc_id").withColumnRenamed("row_key", "doc_id")


def reject_low_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality model, fitted on the labelled ones, accepts."""
    model = fit_quality(docs, read_table(spark, data_dir, "labels"))
    return docs.where(quality_score("text", model) >= THRESHOLD)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near-duplicates; of rows that repeat both id and text one stays as well."""
    rows = with_row_key(docs)
    kept = near_duplicates(by_key(rows)).where("kept").select(F.col("doc_id").alias("row_key"))
    return rows.join(kept, "row_key", "left_semi").dropDuplicates(["row_key"]).select(*docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Texts without passages of earlier documents; what stands around a passage stays as it is.

    Documents without an id count as later than all others. Documents of which nothing is left go.
    """
    other = tuple(c for c in docs.columns if c not in ("doc_id", "text"))
    last = F.shiftrightunsigned(F.xxhash64("text"), 2) + F.lit(1 << 62)
    rows = docs.withColumn("own_id", F.col("doc_id")).withColumn("doc_id", F.coalesce("doc_id", last))
    cut = remove_repeats(rows, carry=("own_id", *other)).where("n_removed < n_words or n_words = 0")
    cut = cut.select(F.col("carried.own_id").alias("doc_id"), F.col("kept").alias("text"), *[F.col(f"carried.{c}") for c in other])
    return cut.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no passage of a benchmark item of at least ``LEAST_ITEM_WORDS`` words."""
    items = read_table(spark, data_dir, "benchmark").where(F.size(F.split(F.trim("text"), r"\s+")) >= LEAST_ITEM_WORDS)
    rows = with_row_key(docs)
    found = contamination(by_key(rows), items).where("n_hit > 0").select(F.col("doc_id").alias("row_key"))
    return rows.join(found, "row_key", "left_anti").select(*docs.columns)


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents of the mix, with ``taken``: the words it takes from each, repeats counted."""
    rows = with_row_key(docs)
    taken = mix_sources(by_key(rows)).where("taken > 0").groupBy(F.col("doc_id").alias("row_key")).agg(F.max("taken").alias("taken"))
    return rows.join(taken, "row_key").select(*docs.columns, "taken")


STAGES = [
    ("quality classifier", reject_low_quality),
    ("near-duplicates", keep_one_of_each_group),
    ("repeated passages", cut_repeated_passages),
    ("benchmark decontamination", drop_contaminated),
    ("source mix", mix),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over ``documents``; each result is written to the shared folder and read again."""
    docs = read_table(spark, data_dir, "documents")
    for _, stage in STAGES:
        docs = materialized(stage(spark, docs, data_dir), "corpus_pipeline")
    return docs
