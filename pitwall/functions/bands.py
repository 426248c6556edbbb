"""Right-closed banding of a numeric column into ordered labels."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def band_right_closed(c, edges: Sequence[float], labels: Sequence[str]) -> Column:
    """Label ``labels[i]`` for values in ``(edges[i], edges[i+1]]``; null outside or for null.

    Spark's ``Bucketizer`` is left-closed and would place the edges in the
    wrong band, so the bins are spelled out as comparisons.
    """
    if len(edges) != len(labels) + 1:
        raise ValueError("need one more edge than labels")
    v = F.col(c) if isinstance(c, str) else c
    expr = None
    for lo, hi, label in zip(edges[:-1], edges[1:], labels):
        cond = (v > F.lit(lo)) & (v <= F.lit(hi))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr
