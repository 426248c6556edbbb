"""Evaluation of scored rows: confusion counts, the six metrics, exact AUC and ROC curves.

Every operator takes any scored DataFrame with a 0/1 label, a 0/1 predicted
class and a class-1 score, plus grouping columns (a model, or an upload and a
model). Counts come from one partially aggregated pass. AUC and the ROC curve
work on the table of distinct scores per group, with running sums computed by
:func:`pitwall.operators.ordered.prefix_sums`, so no group has to fit in one
task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitwall.functions.metrics import METRICS, confusion_counts, count_metrics
from pitwall.operators.ordered import prefix_sums, unit_interval_bucket

SCORE_BUCKETS = 1 << 20


def score_counts(df: DataFrame, group: Sequence[str], label: str, score: str) -> DataFrame:
    """Positives and negatives per distinct non-null score of each group."""
    y = F.col(label)
    return (
        df.where(F.col(score).isNotNull() & y.isin(0, 1))
        .groupBy(*group, score)
        .agg(F.count_if(y == 1).alias("pos"), F.count_if(y == 0).alias("neg"))
    )


def roc_auc(df: DataFrame, group: Sequence[str], label: str, score: str) -> DataFrame:
    """Exact area under the ROC curve per group, ties counting half; null without both classes.

    AUC is the chance that a random positive outscores a random negative:
    sum over distinct scores of pos * (negatives below + neg / 2), over P * N.
    """
    g = list(group)
    t = prefix_sums(score_counts(df, g, label, score), g, score, unit_interval_bucket(score, SCORE_BUCKETS), ["neg"])
    agg = t.groupBy(*g).agg(
        F.sum(F.col("pos").cast("double") * (F.col("before_neg") + F.col("neg") / 2.0)).alias("_num"),
        F.sum("pos").cast("double").alias("_p"),
        F.sum("neg").cast("double").alias("_n"),
    )
    return agg.select(*g, F.when((F.col("_p") > 0) & (F.col("_n") > 0), F.col("_num") / (F.col("_p") * F.col("_n"))).alias("auc"))


def roc_curve(df: DataFrame, group: Sequence[str], label: str, score: str) -> DataFrame:
    """ROC points per group: (point, threshold, fpr, tpr), origin first with an infinite threshold.

    Thresholds are the distinct scores, descending; fpr and tpr are the shares
    of negatives and positives scoring at or above the threshold. An interior
    point is dropped when the step into it equals the step out of it. Groups
    without both classes give no rows.
    """
    g = list(group)
    counts = score_counts(df, g, label, score)
    totals = counts.groupBy(*g).agg(F.sum("pos").alias("_P"), F.sum("neg").alias("_N")).where("_P > 0 AND _N > 0")
    bucket = unit_interval_bucket(score, SCORE_BUCKETS)
    scanned = prefix_sums(counts, g, score, bucket, ["pos", "neg"], previous=["pos", "neg"]).join(totals, g)
    is_top = (F.col("before_pos") + F.col("pos") == F.col("_P")) & (F.col("before_neg") + F.col("neg") == F.col("_N"))
    # prev_* is the next lower score: the step out of this point on the descending curve.
    same_step = (F.col("prev_pos") == F.col("pos")) & (F.col("prev_neg") == F.col("neg"))
    kept = scanned.where(is_top | F.col("prev_pos").isNull() | ~same_step).select(
        *g,
        F.col(score).alias("threshold"),
        ((F.col("_N") - F.col("before_neg")) / F.col("_N")).alias("fpr"),
        ((F.col("_P") - F.col("before_pos")) / F.col("_P")).alias("tpr"),
        F.lit(1).alias("_one"),
    )
    # Number kept points in descending threshold order: a prefix over the reversed order.
    desc_bucket = F.lit(SCORE_BUCKETS - 1) - unit_interval_bucket("threshold", SCORE_BUCKETS)
    numbered = prefix_sums(kept.withColumn("_desc", -F.col("threshold")), g, "_desc", desc_bucket, ["_one"])
    points = numbered.select(*g, (F.col("before__one") + 1).cast("int").alias("point"), "threshold", "fpr", "tpr")
    origin = totals.select(
        *g,
        F.lit(0).alias("point"),
        F.lit(float("inf")).alias("threshold"),
        F.lit(0.0).alias("fpr"),
        F.lit(0.0).alias("tpr"),
    )
    return origin.unionByName(points)


def binned_roc_auc(df: DataFrame, group: Sequence[str], label: str, score: str, bins: int = 1000) -> DataFrame:
    """AUC per group with scores grouped into ``bins`` equal-width bins of [0, 1], a bin counted as tied.

    A score of 1.0 falls in the last bin. A group has at most ``bins`` rows
    after grouping, so the running sum is a small window.
    """
    g = list(group)
    binned = df.withColumn("_bin", unit_interval_bucket(score, bins))
    t = score_counts(binned, g, label, "_bin")
    w = Window.partitionBy(*g).orderBy("_bin").rowsBetween(Window.unboundedPreceding, -1)
    t = t.withColumn("before_neg", F.coalesce(F.sum("neg").over(w), F.lit(0)))
    agg = t.groupBy(*g).agg(
        F.sum(F.col("pos").cast("double") * (F.col("before_neg") + F.col("neg") / 2.0)).alias("_num"),
        F.sum("pos").cast("double").alias("_p"),
        F.sum("neg").cast("double").alias("_n"),
    )
    return agg.select(*g, F.when((F.col("_p") > 0) & (F.col("_n") > 0), F.col("_num") / (F.col("_p") * F.col("_n"))).alias("auc"))


def best_thresholds(df: DataFrame, group: Sequence[str], label: str, score: str) -> DataFrame:
    """The score per group from which on predicting 1 gives the greatest F1, with precision and recall there.

    Of equally good scores the greatest wins. ``f1_at_half`` is the F1 of predicting 1 above 0.5.
    """
    g = list(group)
    counts = score_counts(df, g, label, score)
    both, high = F.col("pos") + F.col("neg"), F.col(score) > 0.5
    totals = counts.groupBy(*g).agg(
        F.sum("pos").alias("_positive"),
        F.sum(both).alias("_all"),
        F.sum(F.when(high, F.col("pos")).otherwise(0)).alias("_right_at_half"),
        F.sum(F.when(high, both).otherwise(0)).alias("_hit_at_half"),
    )
    scanned = prefix_sums(counts, g, score, unit_interval_bucket(score, SCORE_BUCKETS), ["pos", "neg"]).join(totals, g)
    right = F.col("_positive") - F.col("before_pos")
    hit = F.col("_all") - F.col("before_pos") - F.col("before_neg")

    def ratio(a: Column, b: Column) -> Column:
        return F.when(b > 0, a / b).otherwise(0.0)

    best = F.struct(
        ratio(2 * right, hit + F.col("_positive")).alias("f1"),
        F.col(score).alias("threshold"),
        ratio(right, hit).alias("precision"),
        ratio(right, F.col("_positive")).alias("recall"),
        ratio(2 * F.col("_right_at_half"), F.col("_hit_at_half") + F.col("_positive")).alias("f1_at_half"),
    )
    found = scanned.groupBy(*g).agg(F.max(best).alias("_best"))
    return found.select(*g, *[f"_best.{c}" for c in ("threshold", "precision", "recall", "f1", "f1_at_half")])


def calibration(df: DataFrame, group: Sequence[str], label: str, score: str, bands: int = 10) -> DataFrame:
    """Rows, mean score and share of positives per group and equal-width band of scores; 1.0 is in the last band."""
    rows = df.where(F.col(score).isNotNull() & F.col(label).isNotNull())
    return rows.groupBy(*group, unit_interval_bucket(score, bands).cast("int").alias("band")).agg(
        F.count("*").alias("n"), F.avg(score).alias("mean_probability"), F.avg(label).alias("positive_share")
    )


def paired_models(df: DataFrame, line: Sequence[str], label: str, predicted: str) -> DataFrame:
    """Every two models on the lines that both scored: where only one is right, and McNemar's statistic.

    Lines on which the same models are right and wrong are counted together
    first, so pairs are formed from a few patterns and not from the lines.
    """
    verdict = F.struct("model", (F.col(predicted) == F.col(label)).alias("right"))
    patterns = df.groupBy(*line).agg(F.sort_array(F.collect_list(verdict)).alias("verdicts")).groupBy("verdicts").agg(F.count("*").alias("n"))
    pairs = patterns.select("n", "verdicts", F.explode("verdicts").alias("a")).select("n", "a", F.explode("verdicts").alias("b"))
    counts = pairs.where("a.model < b.model").groupBy(F.col("a.model").alias("model_a"), F.col("b.model").alias("model_b"))
    only_a, only_b = (F.coalesce(F.sum(F.when(F.expr(x), F.col("n"))), F.lit(0)) for x in ("a.right and not b.right", "b.right and not a.right"))
    differ = F.col("only_a") + F.col("only_b")
    return counts.agg(F.sum("n").alias("n"), only_a.alias("only_a"), only_b.alias("only_b")).withColumn(
        "statistic", F.when(differ > 0, F.pow(F.col("only_a") - F.col("only_b"), F.lit(2)) / differ).otherwise(0.0)
    )


def confusion(df: DataFrame, group: Sequence[str], label: str, predicted: str) -> DataFrame:
    """tp, fp, fn, tn per group."""
    return df.groupBy(*group).agg(*confusion_counts(label, predicted))


def confusion_cells(counts: DataFrame, group: Sequence[str]) -> DataFrame:
    """Four (actual, predicted, n) rows per group, zero cells included."""
    cells = F.array(
        F.struct(F.lit(0).alias("actual"), F.lit(0).alias("predicted"), F.col("tn").alias("n")),
        F.struct(F.lit(0).alias("actual"), F.lit(1).alias("predicted"), F.col("fp").alias("n")),
        F.struct(F.lit(1).alias("actual"), F.lit(0).alias("predicted"), F.col("fn").alias("n")),
        F.struct(F.lit(1).alias("actual"), F.lit(1).alias("predicted"), F.col("tp").alias("n")),
    )
    return counts.select(*group, F.inline(cells)).select(*group, "actual", "predicted", F.col("n").cast("long"))


def metrics_wide(df: DataFrame, group: Sequence[str], label: str, predicted: str, score: str, with_n: bool = False) -> DataFrame:
    """One row per group: (n,) accuracy, auc, precision, recall, f1, mcc."""
    g = list(group)
    counts = confusion(df, g, label, predicted)
    auc = roc_auc(df, g, label, score)
    n = [(F.col("tp") + F.col("fp") + F.col("fn") + F.col("tn")).cast("long").alias("n")] if with_n else []
    joined = counts.join(auc, g, "left").select(*g, *n, *count_metrics(), "auc")
    return joined.select(*g, *(["n"] if with_n else []), *METRICS)


def metrics_long(wide: DataFrame, group: Sequence[str]) -> DataFrame:
    """Unpivot the six metric columns into (metric, value) rows."""
    return wide.unpivot(list(group), list(METRICS), "metric", "value")
