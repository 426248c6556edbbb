"""Exact, repeatable stratified sampling and splitting.

A draw of ``k`` rows gives each label ``floor(k * n_label / n)`` rows and the
leftover slots to the largest remainders (ties to the smaller label). Within a
label, rows are ranked by a seeded 64-bit hash of the key, then the key, and
the lowest ranks are drawn. The draw does not depend on partitioning or on the
order rows arrive in.

A label's draw is "every row up to the q-th in hash order", so it comes down
to one threshold per label. The threshold is found without sorting a label:
rows are counted per (label, top 16 hash bits) bucket with a partial
aggregate, a running sum over the at most 65,536 buckets of a label finds the
bucket holding the q-th row, and only that bucket's rows are ranked. Only the
per-label class counts and thresholds reach the driver.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

HASH_BUCKET_BITS = 16


def quotas(counts: Mapping[int, int], k: int) -> dict[int, int]:
    """Largest-remainder quotas of ``k`` draws over classes of the given sizes."""
    n = sum(counts.values())
    if k > n:
        raise ValueError(f"cannot draw {k} rows from {n}")
    base = {c: k * m // n for c, m in counts.items()}
    rest = k - sum(base.values())
    by_remainder = sorted(counts, key=lambda c: (-(k * counts[c] % n), c))
    for c in by_remainder[:rest]:
        base[c] += 1
    return base


def draw_hash(seed: int, stage: str, key: str) -> Column:
    """The seeded rank hash of a row for one sampling stage."""
    return F.xxhash64(F.lit(seed), F.lit(stage), F.col(key))


def class_counts(df: DataFrame, label: str) -> dict[int, int]:
    return {r[0]: r[1] for r in df.groupBy(label).count().collect()}


def check_classes(counts: Mapping[int, int], k: int) -> None:
    if sum(counts.values()) < k:
        raise ValueError(f"need at least {k} rows, have {sum(counts.values())}")
    small = [c for c, m in counts.items() if m < 2]
    if small:
        raise ValueError(f"labels with fewer than 2 rows: {small}")


def _thresholds(df: DataFrame, label: str, key: str, h: Column, want: Mapping[int, int]) -> dict[int, tuple[int, object]]:
    """Per label, the (hash, key) of its ``want[label]``-th row in hash order."""
    want = {c: q for c, q in want.items() if q > 0}
    if not want:
        return {}
    quota = F.create_map(*[x for c, q in want.items() for x in (F.lit(c), F.lit(q))])
    ranked = df.select(F.col(label).alias("_label"), F.col(key).alias("_key"), h.alias("_h")).where(
        F.col("_label").isin(list(want))
    )
    ranked = ranked.withColumn("_bucket", F.shiftright("_h", 64 - HASH_BUCKET_BITS))
    buckets = ranked.groupBy("_label", "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy("_label").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    cut = (
        buckets.withColumn("_before", F.coalesce(F.sum("_n").over(w), F.lit(0)))
        .withColumn("_q", F.element_at(quota, F.col("_label")))
        .where((F.col("_before") < F.col("_q")) & (F.col("_before") + F.col("_n") >= F.col("_q")))
        .select("_label", "_bucket", (F.col("_q") - F.col("_before")).alias("_need"))
        .collect()
    )
    out = {}
    for row in cut:
        in_bucket = ranked.where((F.col("_label") == row["_label"]) & (F.col("_bucket") == row["_bucket"]))
        nth = (
            in_bucket.withColumn("_rank", F.row_number().over(Window.partitionBy("_label").orderBy("_h", "_key")))
            .where(F.col("_rank") == row["_need"])
            .select("_h", "_key")
            .collect()[0]
        )
        out[row["_label"]] = (nth["_h"], nth["_key"])
    return out


def drawn_flag(df: DataFrame, label: str, key: str, h: Column, want: Mapping[int, int]) -> Column:
    """Boolean column: the row is among its label's ``want[label]`` lowest-ranked rows of ``df``."""
    limits = _thresholds(df, label, key, h, want)
    flag = F.lit(False)
    for c, (th, tk) in limits.items():
        within = (h < F.lit(th)) | ((h == F.lit(th)) & (F.col(key) <= F.lit(tk)))
        flag = F.when(F.col(label) == F.lit(c), within).otherwise(flag)
    return flag


def stratified_draw(df: DataFrame, label: str, key: str, k: int, seed: int, stage: str) -> DataFrame:
    """Exactly ``k`` rows of ``df`` with label shares kept (see module notes)."""
    counts = class_counts(df, label)
    check_classes(counts, k)
    h = draw_hash(seed, stage, key)
    return df.where(drawn_flag(df, label, key, h, quotas(counts, k)))


def stratified_split(
    df: DataFrame, label: str, key: str, first: int, second: int, seed: int, names=("train", "test"), stages=("train", "test")
) -> DataFrame:
    """Two disjoint stratified draws: ``first`` rows from all, then ``second`` from the rest.

    The second draw's quotas come from the label counts left after the first.
    Returns the drawn rows with a ``split`` column.
    """
    counts = class_counts(df, label)
    check_classes(counts, first)
    q1 = quotas(counts, first)
    h1 = draw_hash(seed, stages[0], key)
    in_first = drawn_flag(df, label, key, h1, q1)
    rest_counts = {c: counts[c] - q1[c] for c in counts}
    if sum(rest_counts.values()) < second:
        raise ValueError(f"need at least {first + second} rows, have {sum(counts.values())}")
    rest = df.where(~in_first)
    h2 = draw_hash(seed, stages[1], key)
    in_second = drawn_flag(rest, label, key, h2, quotas(rest_counts, second))
    return df.select(
        "*", F.when(in_first, F.lit(names[0])).when(in_second, F.lit(names[1])).alias("split")
    ).where(F.col("split").isNotNull())


def stratified_partition(df: DataFrame, label: str, key: str, keep: int, seed: int, stage: str, names=("fit", "holdout")) -> DataFrame:
    """Every row with a part: ``keep`` stratified rows get ``names[0]``, the rest ``names[1]``."""
    counts = class_counts(df, label)
    check_classes(counts, keep)
    h = draw_hash(seed, stage, key)
    flag = drawn_flag(df, label, key, h, quotas(counts, keep))
    return df.select("*", F.when(flag, F.lit(names[0])).otherwise(F.lit(names[1])).alias("part"))


def bernoulli_draw(df: DataFrame, key: str, fraction: float, seed: int, stage: str = "approx") -> DataFrame:
    """Rows kept independently with probability ``fraction``, from a seeded hash of the key.

    Every row of every label is equally likely to be kept, so label shares are
    kept in expectation; the same seed keeps the same rows under any partitioning.
    """
    u = F.col("_u")
    h = draw_hash(seed, stage, key)
    uniform = F.shiftrightunsigned(h, 11).cast("double") / float(1 << 53)
    return df.withColumn("_u", uniform).where(u < F.lit(fraction)).drop("_u")
