"""Running sums in a global order without sending a whole group to one task.

A window ``partitionBy(group).orderBy(x)`` holds a whole group in one task;
when a group is a large share of the data (one model's scores, one big
upload), that task holds it all. :func:`prefix_sums` splits the order into
buckets with fixed boundaries (``bucket`` must be non-decreasing in the order
column). Bucket totals are aggregated (map-side combined), a running sum over
the bucket totals of a group gives each bucket's offset, and a window inside
each bucket adds the rest. A group has at most as many bucket rows as there
are buckets, whatever the data size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def prefix_sums(
    df: DataFrame,
    group: Sequence[str],
    order: str,
    bucket: Column,
    sums: Sequence[str],
    previous: Sequence[str] = (),
) -> DataFrame:
    """Add ``before_<s>`` for each ``s`` in ``sums`` and ``prev_<c>`` for each ``c`` in ``previous``.

    ``before_<s>`` is the sum of ``s`` over the group's rows with a smaller
    ``order`` value; ``prev_<c>`` is ``c`` of the row just before in that order
    (null for the first row). ``order`` must be unique within a group.
    """
    g = list(group)
    b = df.withColumn("_bucket", bucket)
    totals = b.groupBy(*g, "_bucket").agg(
        *[F.sum(s).alias(f"_total_{s}") for s in sums],
        *[F.max_by(F.col(c), F.col(order)).alias(f"_last_{c}") for c in previous],
    )
    before = Window.partitionBy(*g).orderBy("_bucket")
    offsets = totals.select(
        *g,
        "_bucket",
        *[F.coalesce(F.sum(f"_total_{s}").over(before.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias(f"_offset_{s}") for s in sums],
        *[F.lag(f"_last_{c}").over(before).alias(f"_carry_{c}") for c in previous],
    )
    joined = b.join(offsets, on=[*g, "_bucket"], how="inner")
    inside = Window.partitionBy(*g, "_bucket").orderBy(order)
    out = joined
    for s in sums:
        run = F.coalesce(F.sum(s).over(inside.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
        out = out.withColumn(f"before_{s}", F.col(f"_offset_{s}") + run)
    for c in previous:
        out = out.withColumn(
            f"prev_{c}",
            F.when(F.row_number().over(inside) == 1, F.col(f"_carry_{c}")).otherwise(F.lag(c).over(inside)),
        )
    return out.drop("_bucket", *[f"_offset_{s}" for s in sums], *[f"_carry_{c}" for c in previous])


def unit_interval_bucket(c: str, buckets: int = 1 << 20) -> Column:
    """Fixed-width bucket of a value in [0, 1] (values outside are clamped; null stays null).

    ``least`` and ``greatest`` skip nulls, so the null case is spelled out.
    """
    v = F.least(F.greatest(F.col(c), F.lit(0.0)), F.lit(1.0))
    return F.when(F.col(c).isNotNull(), F.least(F.floor(v * buckets), F.lit(buckets - 1)).cast("long"))
