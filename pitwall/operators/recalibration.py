"""Isotonic recalibration: the non-decreasing correction of a score that fits its 0 or 1 labels best.

Neighbouring scores whose label shares fall instead of rising are pooled until none
do. Tasks pool ranges of the sorted scores on their own, then what is left is pooled
over ever wider ranges, down to one. The pools left have rising shares of whole numbers,
of which n rows allow only about n ** (2 / 3), so the last task stays small.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitwall.operators.evaluation import SCORE_BUCKETS, score_counts
from pitwall.operators.ordered import prefix_sums, unit_interval_bucket
from pitwall.sources.sinks import materialized

#: Distinct scores pooled in one task, and how many ranges the next pass joins into one.
TASK_SCORES, JOINED_RANGES = 1_000_000, 16


def _pooled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pools of rows sorted by group and score; a pool is known by its lowest score."""
    group, pools = None, []

    def done() -> pa.RecordBatch:
        columns = [pa.array([group] * len(pools), pa.string())]
        columns += [pa.array(x, t) for x, t in zip(zip(*pools), (pa.float64(), pa.int64(), pa.int64()), strict=True)]
        return pa.RecordBatch.from_arrays(columns, ["_group", "_from", "pos", "n"])

    for batch in batches:
        for own, start, pos, n in zip(*(batch.column(c).to_pylist() for c in ("_group", "_from", "pos", "n")), strict=True):
            if own != group:
                if pools:
                    yield done()
                group, pools = own, []
            while pools and pools[-1][1] * n >= pos * pools[-1][2]:
                start, more, rows = pools.pop()
                pos, n = pos + more, n + rows
            pools.append((start, pos, n))
    if pools:
        yield done()


def recalibration(df: DataFrame, group: Sequence[str], label: str, score: str) -> DataFrame:
    """``n`` rows and the ``calibrated`` value of every distinct score in [0, 1] of each group.

    Of all functions that never fall as the score rises, ``calibrated`` has the least
    squared error against ``label``. Rows without a score or a 0 or 1 label do not count.
    """
    g = list(group)
    counts = score_counts(df, g, label, score).withColumn("_group", F.to_json(F.struct(*g)))
    counts = materialized(counts.withColumn("n", F.col("pos") + F.col("neg")), "score_counts")
    pools = counts.select("_group", F.col(score).alias("_from"), "pos", "n")
    ranges = math.ceil(counts.count() / TASK_SCORES) or 1
    while True:
        dealt = pools.repartitionByRange(ranges, "_group", "_from").sortWithinPartitions("_group", "_from")
        pools = materialized(dealt.mapInArrow(_pooled, "_group string, _from double, pos long, n long"), "score_pools")
        if ranges == 1:
            break
        ranges = math.ceil(ranges / JOINED_RANGES)

    place = F.row_number().over(Window.partitionBy("_group").orderBy("_from")).cast("long").alias("_pool")
    values = pools.select("_group", place, (F.col("pos") / F.col("n")).alias("calibrated"))
    begins = pools.select("_group", F.col("_from").alias(score), F.lit(1).alias("_begins"))
    rows = counts.join(begins, ["_group", score], "left").fillna(0, ["_begins"])
    rows = prefix_sums(rows, ["_group"], score, unit_interval_bucket(score, SCORE_BUCKETS), ["_begins"])
    rows = rows.withColumn("_pool", F.col("before__begins") + F.col("_begins"))
    return rows.join(values, ["_group", "_pool"]).select(*g, score, "n", "calibrated")
