"""Mixing sources to target weights: weighted sampling without replacement up to token budgets.

Each source gets a share of all words. What exceeds its own words is made up of
complete epochs first; the rest is drawn by exponential keys scaled by document
quality (Efraimidis and Spirakis), sorted within the source and summed up to the
budget. Everything is DataFrame work.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitwall.operators.ordered import prefix_sums
from pitwall.sources.sinks import materialized
from pitwall.sources.tables import read_table

#: Slices of the key range; a source's sort and running sum are split into so many.
KEY_SLICES = 512


def source_targets(sizes: DataFrame, weights: Sequence[float], most: float) -> DataFrame:
    """Add ``target`` to one row per source.

    Sources by code point, null last, take ``weights`` in turn, and share the sum
    of ``source_size``. A target stops at ``most`` times the source's size; the
    excess goes to the others by weight. The targets are ``least(cap, weight *
    level)``: by rising cap per weight, the level that the capped sources leave
    to the rest is highest where the first source stays below its cap.
    """
    number = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    turn = F.element_at(F.array(*[F.lit(float(x)) for x in weights]), (F.pmod(number - 1, F.lit(len(weights))) + 1).cast("int"))
    every = Window.partitionBy()
    before = Window.orderBy(F.col("cap") / F.col("weight"), "source").rowsBetween(Window.unboundedPreceding, -1)
    left = F.sum("source_size").over(every) - F.coalesce(F.sum("cap").over(before), F.lit(0.0))
    rest = F.sum("weight").over(every) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    return (
        sizes.withColumn("weight", turn)
        .withColumn("cap", F.col("source_size") * float(most))
        .withColumn("level", left / rest)
        .withColumn("target", F.least("cap", F.col("weight") * F.max("level").over(every)))
        .select("source", "source_size", "target")
    )


def clean_share(text: str) -> Column:
    """A plain quality weight: the share of a text that is not symbols, at least 0.05."""
    symbols = F.regexp_count(text, F.lit(r"[#$%&*|!@<>{}=_~^\\]")) / F.greatest(F.length(text), F.lit(1))
    return F.coalesce(F.greatest(1 - symbols, F.lit(0.05)), F.lit(0.05))


def mix_sources(
    docs: DataFrame, weights: Sequence[float] = (5, 2, 1), most: float = 3, quality: Column | None = None, seed: int = 0
) -> DataFrame:
    """How many words the mix takes from each document.

    ``docs`` needs ``doc_id``, ``source`` and ``text``; other columns may only
    serve ``quality``, a positive weight per document (default:
    :func:`clean_share`). Returns ``doc_id``, ``source``, ``size`` (words of the
    text, 0 for null), ``source_size``, ``target`` and ``taken``, the words that the
    mix takes from it, repeats counted: whole copies, and of the last document
    drawn from a source only the beginning that fits. A null source is a source
    of its own. The same rows and seed give the same mix.
    """
    size = F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")
    weight = clean_share("text") if quality is None else quality
    sized = materialized(docs.select("doc_id", "source", size.alias("size"), weight.cast("double").alias("quality")), "mixing")
    targets = source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")), weights, most)
    targets = targets.withColumn("epochs", F.coalesce(F.floor(F.col("target") / F.nullif("source_size", F.lit(0))), F.lit(0)))
    sources = targets.withColumn("budget", F.col("target") - F.col("epochs") * F.col("source_size"))
    sources = sources.withColumn("group", F.xxhash64("source", F.col("source").isNull()))

    uniform = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id"), 11) + F.lit(0.5)) / F.lit(float(1 << 53))
    keyed = sized.withColumn("key", -F.log(uniform) / F.col("quality"))
    keyed = keyed.withColumn("group", F.xxhash64("source", F.col("source").isNull())).drop("source")
    keyed = keyed.join(sources, "group").withColumn("order", F.struct("key", "doc_id", "size"))
    slices = F.floor((1 - F.exp(-F.col("key"))) * KEY_SLICES)
    drawn = prefix_sums(keyed, ["group"], "order", slices, ["size"])
    part = F.least(F.greatest(F.round("budget").cast("long") - F.col("before_size"), F.lit(0)), F.col("size"))
    taken = F.col("epochs") * F.col("size") + part
    return drawn.select("doc_id", "source", "size", "source_size", "target", taken.alias("taken"))


def source_mix(spark, data_dir: str) -> DataFrame:
    """The mix of all documents: sources weigh 5, 2, 1 in turn, none is used more than three times."""
    mixed = mix_sources(read_table(spark, data_dir, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", "taken")
