"""Bootstrap confidence intervals of the six metrics, from counts instead of rows.

A resample of n rows with replacement only changes how often each kind of row
occurs. For the count metrics there are four kinds (right or wrong, by class);
for the AUC a kind is a label with a range of neighbouring scores. So one pass
counts the kinds of every group, and all resamples are draws from a multinomial
distribution over a bounded number of them.
"""

from __future__ import annotations

import zlib
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.operators.evaluation import SCORE_BUCKETS, confusion, metrics_long, metrics_wide, score_counts
from pitwall.operators.ordered import prefix_sums, unit_interval_bucket

#: Resamples, and ranges of scores per group; a range holds more than one distinct score only where there are more of them.
RESAMPLES, RANGES = 1000, 2048


def _ratio(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.divide(a, b, out=np.zeros(len(a)), where=b != 0)


def resampled_counts(tp: int, fp: int, fn: int, tn: int, resamples: int, rng: np.random.Generator) -> dict[str, np.ndarray]:
    """The five count metrics of random resamples."""
    n = tp + fp + fn + tn
    tp, fp, fn, tn = rng.multinomial(n, np.array([tp, fp, fn, tn]) / n, resamples).astype(float).T
    return {
        "accuracy": (tp + tn) / n,
        "precision": _ratio(tp, tp + fp),
        "recall": _ratio(tp, tp + fn),
        "f1": _ratio(2 * tp, 2 * tp + fp + fn),
        "mcc": _ratio(tp * tn - fp * fn, np.sqrt((tp + fp) * (tp + fn) * (tn + fp) * (tn + fn))),
    }


def resampled_auc(pos: np.ndarray, neg: np.ndarray, within: np.ndarray, n: int, resamples: int, rng: np.random.Generator) -> np.ndarray:
    """AUC of random resamples that hold both classes.

    ``pos`` and ``neg`` count the rows of each score range in ascending order, ``within`` is the
    AUC inside a range, and the rest of the ``n`` rows has no score.
    """
    kinds = np.concatenate([pos, neg, [max(n - pos.sum() - neg.sum(), 0)]]).astype(float)
    drawn = rng.multinomial(n, kinds / kinds.sum(), resamples).astype(float)
    p, q = drawn[:, : len(pos)], drawn[:, len(pos) : 2 * len(pos)]
    won = (p * (np.cumsum(q, axis=1) - q + q * within)).sum(1)
    pairs = p.sum(1) * q.sum(1)
    return won[pairs > 0] / pairs[pairs > 0]


def metric_intervals(
    df: DataFrame, group: Sequence[str], label: str, predicted: str, score: str, level: float = 0.95, resamples: int = RESAMPLES, seed: int = 42
) -> DataFrame:
    """``value``, ``low`` and ``high`` of each ``metric`` per group.

    The bounds are quantiles of the metric over resamples of the group's rows; those
    without a value are left out. All three are null where the metric is. The
    same rows and seed give the same bounds under any partitioning.
    """
    g = list(group)
    counts = prefix_sums(score_counts(df, g, label, score), g, score, unit_interval_bucket(score, SCORE_BUCKETS), ["pos", "neg"])
    sizes = counts.groupBy(*g).agg(F.sum(F.col("pos") + F.col("neg")).alias("_n"))
    place = F.floor((F.col("before_pos") + F.col("before_neg")) * RANGES / F.col("_n"))
    ranges = counts.join(sizes, g).groupBy(*g, place.alias("range")).agg(
        F.sum("pos").alias("pos"),
        F.sum("neg").alias("neg"),
        (F.sum(F.col("pos") * (F.col("before_neg") + F.col("neg") / 2)) - F.sum("pos") * F.min("before_neg")).alias("won"),
    )
    listed = ranges.groupBy(*g).agg(F.array_sort(F.collect_list(F.struct("range", "pos", "neg", "won"))).alias("ranges"))
    kinds = confusion(df.where(F.col(label).isin(0, 1)), g, label, predicted).join(listed, g, "left")

    @F.pandas_udf("array<struct<metric: string, low: double, high: double>>")
    def bounds(name: pd.Series, tp: pd.Series, fp: pd.Series, fn: pd.Series, tn: pd.Series, ranges: pd.Series) -> pd.Series:
        out = []
        for key, a, b, c, d, scores in zip(name, tp, fp, fn, tn, ranges, strict=True):
            rng = np.random.default_rng([seed, zlib.crc32(key.encode())])
            values = resampled_counts(a, b, c, d, resamples, rng) if a + b + c + d else {}
            if scores is not None:
                pos, neg, won = (np.array([r[x] for r in scores], float) for x in ("pos", "neg", "won"))
                values["auc"] = resampled_auc(pos, neg, _ratio(won, pos * neg), a + b + c + d, resamples, rng)
            edges = ((1 - level) / 2, (1 + level) / 2)
            out.append([dict(zip(("metric", "low", "high"), (m, *np.quantile(v, edges).tolist()), strict=True)) for m, v in values.items() if len(v)])
        return pd.Series(out)

    name = F.to_json(F.struct(*g))
    found = kinds.select(*g, F.inline(bounds(name, "tp", "fp", "fn", "tn", "ranges")))
    value = metrics_long(metrics_wide(df, g, label, predicted, score), g)
    known = F.col("value").isNotNull()
    bound = [F.when(known, F.col(c)).alias(c) for c in ("low", "high")]
    return value.join(found, [*g, "metric"], "left").select(*g, "metric", "value", *bound)
