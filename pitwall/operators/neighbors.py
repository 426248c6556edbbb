"""Exact k-nearest-neighbour scoring by blocks of fit rows.

A scored row's distance to a fit row is Euclidean over the assembled inputs:
squared differences of the scaled numbers plus, per categorical feature, 0 when
equal, 2 when different and 1 when the scored value is unseen in the fit rows
(an all-zero indicator block against a one-hot block). The k nearest fit rows
vote by inverse distance; if any is at distance 0, only those vote, equally.
Distance ties go to the smaller fit key.

The fit rows are cut into blocks of a fixed size. Each Arrow batch of scored rows
is compared with a block in NumPy, and only the k nearest of each block leave the
task, so no pair of rows is ever shuffled. A single block travels to the tasks with
the function. Several blocks stay in Spark: they are dealt out with the scored
rows over a grid, in which each block meets each share of the scored rows once. More
fit rows mean more blocks, not larger ones, and none passes through the driver.

Within a block, fit rows with similar numbers lie together in leaves, each with its range
of every number. The leaf nearest to a scored row bounds the distance of its k-th neighbour.
Rows that share an id are looked up by that id, which brings the bound down further. Rows that
differ in all ids can lie within it only in a leaf that is near enough, and often in none.
So the search is exact, but sees few rows.
"""

from __future__ import annotations

import json
import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitwall.operators.preprocessing import Preprocessing, model_arrays, model_inputs

# Fit rows that travel to the tasks together: at most 11 numbers each, so about 4 MB.
FIT_BLOCK = 50_000
# Fit rows of a block that stays in Spark: about 300 bytes each in a task.
DEALT_BLOCK = 500_000
# Scored rows compared with a block at a time.
SCORED_ROWS = 1024
# Scored rows that meet a block in a task of their own, and the most such shares: each costs a copy of the fit rows.
SHARE_ROWS, SHARES = 20_000, 16
# Fit rows measured at a time, and the most in a leaf.
STRIP_ROWS, LEAF_ROWS = 4096, 256
# Categories with up to this many values count as numbers, one for each value.
FEW_VALUES = 8


def _squares(x: np.ndarray) -> np.ndarray:
    return (x**2).sum(1, keepdims=True)


def _leaves(points: np.ndarray) -> tuple[np.ndarray, ...]:
    """An order of the points in which near ones lie together, the bounds of its leaves, and their least and greatest values."""
    order, bounds = np.arange(len(points)), np.array([0, len(points)])
    while True:
        starts, sizes, sorted_points = bounds[:-1], np.diff(bounds), points[order]
        least, greatest = np.minimum.reduceat(sorted_points, starts), np.maximum.reduceat(sorted_points, starts)
        if sizes.max() <= LEAF_ROWS:
            return order, bounds, least, greatest
        leaf = np.repeat(np.arange(len(starts)), sizes)
        widest = (greatest - least).argmax(1)[leaf]
        order = order[np.lexsort((sorted_points[np.arange(len(order)), widest], leaf))]
        bounds = np.sort(np.concatenate([bounds, starts + sizes // 2]))


def _nearest(prep: Preprocessing, k: int, block: pa.Table) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The k nearest rows of one block for every scored row."""
    numbers, codes = model_arrays(prep, block)
    ids, labels = block.column("_fkey").combine_chunks(), block.column("_flabel").combine_chunks()
    sizes = [len(categories) for categories in prep.vocab.values()]
    few, many = [i for i, n in enumerate(sizes) if n <= FEW_VALUES], [i for i, n in enumerate(sizes) if n > FEW_VALUES]

    def points_of(numbers: np.ndarray, codes: np.ndarray) -> np.ndarray:
        return np.hstack([numbers, *(codes[:, i, None] == np.arange(sizes[i]) for i in few)]).astype(np.float32)

    points = points_of(numbers, codes)
    longest = _squares(points).max(initial=0)
    order, bounds, least, greatest = _leaves(points)

    def sorted_by(order: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        sides = np.hstack([points, _squares(points), np.ones((len(points), 1), np.float32)])
        return order, sides[order].T.copy(), codes[order][:, many].T.astype(np.int32)

    in_leaves, by_id = sorted_by(order), {i: sorted_by(order[np.argsort(codes[order, i], kind="stable")]) for i in many}
    starts = {i: np.searchsorted(codes[by_id[i][0], i], np.arange(sizes[i] + 1)) for i in many}

    def candidates(own: np.ndarray, own_codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of scored and fit rows, all k nearest ones among them."""
        asked = points_of(own, own_codes)
        differing = np.where(own_codes[:, many] < 0, 1, 2).sum(1, keepdims=True).astype(np.float32)
        left = np.hstack([-2 * asked, np.ones((len(asked), 1)), _squares(asked) + differing]).astype(np.float32)
        wanted = np.where(own_codes < 0, -2, own_codes)[:, many].astype(np.int32)
        error = 1e-5 * (_squares(asked) + longest + differing)  # well above that of single precision
        found = []

        def measured(rows: np.ndarray, view: tuple[np.ndarray, ...], strip: slice) -> np.ndarray:
            d2 = left[rows] @ view[1][:, strip]
            for a, b in zip(wanted[rows].T, view[2], strict=True):
                d2 -= (a[:, None] == b[strip]) * np.float32(2)
            return d2

        def keep_near(rows: np.ndarray, view: tuple[np.ndarray, ...], start: int, end: int) -> None:
            for at in range(start, end, STRIP_ROWS):
                strip = slice(at, min(at + STRIP_ROWS, end))
                d2 = measured(rows, view, strip)
                if view is not in_leaves and d2.shape[1] >= k:
                    within[rows] = np.fmin(within[rows], np.partition(d2, k - 1, axis=1)[:, k - 1, None] + 2 * error[rows])
                place = np.flatnonzero(~(d2 > within[rows]))
                row, near = np.divmod(place, strip.stop - at)
                found.append((rows[row], view[0][at + near]))

        def groups(of: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
            turn = np.argsort(of, kind="stable")
            values, first = np.unique(of[turn], return_index=True)
            yield from zip(values.tolist(), np.split(turn, first[1:]), strict=True)

        away = np.zeros((len(asked), len(least)), np.float32)
        for a, low, high in zip(asked.T, least.T, greatest.T, strict=True):
            gap = a[:, None] - np.clip(a[:, None], low, high)
            away += gap * gap
        within = np.full((len(asked), 1), np.inf, np.float32)
        for leaf, rows in groups(away.argmin(1)):
            if bounds[leaf + 1] - bounds[leaf] >= k:
                d2 = measured(rows, in_leaves, slice(bounds[leaf], bounds[leaf + 1]))
                within[rows] = np.partition(d2, k - 1, axis=1)[:, k - 1, None] + 2 * error[rows]
        for i in many:
            for code, rows in groups(own_codes[:, i]):
                if code >= 0:
                    keep_near(rows, by_id[i], starts[i][code], starts[i][code + 1])
        leaf, row = np.divmod(np.flatnonzero((away <= within - differing + error).T), len(asked))
        cuts = np.flatnonzero(np.diff(leaf)) + 1
        for rows, reached in zip(np.split(row, cuts), leaf[np.r_[0, cuts]] if len(leaf) else (), strict=False):
            keep_near(rows, in_leaves, bounds[reached], bounds[reached + 1])
        row, near = (np.concatenate(x) for x in zip(*found, strict=True))
        return np.divmod(np.unique(row * len(points) + near), len(points))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (batch.slice(i, SCORED_ROWS) for batch in batches for i in range(0, batch.num_rows, SCORED_ROWS)):
            own, own_codes = model_arrays(prep, part)
            row, near = candidates(own, own_codes)
            d2 = np.zeros(len(row))
            for a, b in zip(own.T, numbers.T, strict=True):
                d2 += (a[row] - b[near]) ** 2
            for a, b in zip(own_codes.T, codes.T, strict=True):
                d2 += np.where(a[row] < 0, 1.0, np.where(a[row] == b[near], 0.0, 2.0))
            order = np.lexsort((near, d2, row))
            row, near, d2 = row[order], near[order], d2[order]
            first = np.arange(len(row)) - np.searchsorted(row, row) < k
            row, near = row[first], near[first]
            columns = [part.column("_skey").take(pa.array(row)), ids.take(pa.array(near)), labels.take(pa.array(near)), pa.array(d2[first])]
            yield pa.RecordBatch.from_arrays(columns, ["_skey", "_fkey", "_flabel", "_d2"])

    return run


@dataclass
class NeighborModel:
    """Fitted nearest-neighbour scorer: preprocessing and the fit rows."""

    prep: Preprocessing
    fit: DataFrame  # key, label, scaled numbers, category keys
    key: str
    label: str
    k: int
    n_fit: int

    # -- fitting -------------------------------------------------------------

    @classmethod
    def fit_rows(cls, rows: DataFrame, prep: Preprocessing, key: str, label: str, k: int = 7) -> "NeighborModel":
        inputs = model_inputs(rows, prep, key, label)
        fit = inputs.withColumnsRenamed({key: "_fkey", label: "_flabel"}).withColumn("_flabel", F.col("_flabel").cast("double"))
        return cls(prep, fit, key, label, k, fit.count())

    # -- scoring -------------------------------------------------------------

    def _prepare_scored(self, df: DataFrame, key: str | None = None) -> DataFrame:
        return model_inputs(df, self.prep, key or self.key).withColumnRenamed(key or self.key, "_skey")

    @staticmethod
    def _every(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    def _dealt(self, scored: DataFrame, blocks: int) -> DataFrame:
        """Each block of fit rows followed by one share of the scored rows, for every pair of the two."""
        shares = max(1, min(SHARES, math.ceil(scored.count() / SHARE_ROWS)))
        fit = self.fit.withColumn("_block", F.pmod(F.xxhash64("_fkey"), F.lit(blocks)).cast("int")).withColumn("_share", self._every(shares))
        asked = scored.withColumn("_share", F.pmod(F.xxhash64("_skey"), F.lit(shares)).cast("int")).withColumn("_block", self._every(blocks))
        both = fit.withColumn("_scored", F.lit(0)).unionByName(asked.withColumn("_scored", F.lit(1)), allowMissingColumns=True)
        order = ("_block", "_share", "_scored", "_fkey")
        cell = (F.col("_block") * shares + F.col("_share")).cast("int")
        return both.repartitionById(blocks * shares, cell).sortWithinPartitions(*order)

    def _met(self) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
        prep, k = self.prep, self.k

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            cell, block, nearest = None, [], None
            for batch in batches:
                kind = np.stack([batch.column(c).to_numpy() for c in ("_block", "_share", "_scored")])
                cuts = np.flatnonzero((kind[:, 1:] != kind[:, :-1]).any(0)) + 1
                for start, end in zip([0, *cuts], [*cuts, batch.num_rows], strict=True) if batch.num_rows else ():
                    if cell != tuple(kind[:2, start]):
                        cell, block, nearest = tuple(kind[:2, start]), [], None
                    part = batch.slice(start, end - start)
                    if not kind[2, start]:
                        block.append(part)
                    elif block:
                        nearest = nearest or _nearest(prep, k, pa.Table.from_batches(block))
                        yield from nearest(iter([part]))

        return run

    def neighbours(self, df: DataFrame, key: str | None = None) -> DataFrame:
        """The k nearest fit rows of every scored row: (_skey, _fkey, _flabel, _d2)."""
        scored = self._prepare_scored(df, key)
        kinds = {"_skey": scored.schema["_skey"].dataType, "_fkey": self.fit.schema["_fkey"].dataType}
        schema = ", ".join([*(f"{c} {t.simpleString()}" for c, t in kinds.items()), "_flabel double", "_d2 double"])
        if not self.n_fit:
            return scored.sparkSession.createDataFrame([], schema)
        if self.n_fit <= FIT_BLOCK:
            return scored.mapInArrow(_nearest(self.prep, self.k, self.fit.toArrow().sort_by("_fkey")), schema)
        cores = scored.sparkSession.sparkContext.defaultParallelism
        blocks = min(cores * math.ceil(self.n_fit / (cores * DEALT_BLOCK)), math.ceil(self.n_fit / FIT_BLOCK))
        found = self._dealt(scored, blocks).mapInArrow(self._met(), schema)
        rank = F.row_number().over(Window.partitionBy("_skey").orderBy("_d2", "_fkey"))
        return found.withColumn("_rank", rank).where(F.col("_rank") <= self.k).drop("_rank")

    def score(self, df: DataFrame, key: str | None = None) -> DataFrame:
        """``key`` (default: the fit key's name), class-1 ``probability`` and ``prediction`` (1 when probability > 0.5)."""
        key = key or self.key
        return self.scores_by_k(df, [self.k], key).drop("k")

    def scores_by_k(self, df: DataFrame, ks: Sequence[int], key: str | None = None) -> DataFrame:
        """``score`` for each number of neighbours ``k`` in ``ks``, none above the model's own, from one search."""
        key = key or self.key
        nearest = F.row_number().over(Window.partitionBy("_skey").orderBy("_d2", "_fkey"))
        each = F.explode(F.array(*map(F.lit, ks))).alias("k")
        nb = self.neighbours(df, key).withColumn("_rank", nearest).select("*", each).where("_rank <= k")
        d = F.sqrt("_d2")
        agg = nb.groupBy("_skey", "k").agg(
            F.count_if(F.col("_d2") == 0).alias("_zero"),
            F.avg(F.when(F.col("_d2") == 0, F.col("_flabel"))).alias("_zero_mean"),
            F.sum(F.when(F.col("_d2") > 0, F.col("_flabel") / d)).alias("_num"),
            F.sum(F.when(F.col("_d2") > 0, 1.0 / d)).alias("_den"),
        )
        prob = F.when(F.col("_zero") > 0, F.col("_zero_mean")).otherwise(F.col("_num") / F.col("_den"))
        keys = df.select(F.col(key).alias("_skey"), each)
        scored = keys.join(agg, ["_skey", "k"], "left").select(F.col("_skey").alias(key), "k", prob.alias("probability"))
        return scored.withColumn("prediction", (F.col("probability") > 0.5).cast("int"))

    # -- storage ---------------------------------------------------------------

    def save(self, path: str) -> None:
        spark = self.fit.sparkSession
        meta = {
            "kind": "nearest_neighbours",
            "stats": self.prep.stats,
            "vocab": self.prep.vocab,
            "key": self.key,
            "label": self.label,
            "k": self.k,
            "n_fit": self.n_fit,
        }
        spark.createDataFrame([(json.dumps(meta),)], "meta string").coalesce(1).write.mode("errorifexists").json(f"{path}/metadata")
        self.fit.write.mode("errorifexists").parquet(f"{path}/fit_rows")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "NeighborModel":
        meta = json.loads(spark.read.json(f"{path}/metadata").collect()[0]["meta"])
        prep = Preprocessing(stats={k: tuple(v) for k, v in meta["stats"].items()}, vocab=meta["vocab"])
        fit = spark.read.parquet(f"{path}/fit_rows")
        return cls(prep, fit, meta["key"], meta["label"], meta["k"], meta["n_fit"])


def is_neighbor_model(spark: SparkSession, path: str) -> bool:
    from pitwall.sources.current_table import path_exists

    return path_exists(spark, f"{path}/fit_rows")


def brute_force_probability(fit: Sequence[tuple[Sequence[float], int]], x: Sequence[float], k: int = 7) -> float:
    """Plain-Python inverse-distance vote for one point (a check for small inputs)."""
    ds = sorted(((math.dist(p, x), i, y) for i, (p, y) in enumerate(fit)))[:k]
    zero = [y for d, _i, y in ds if d == 0]
    if zero:
        return sum(zero) / len(zero)
    return sum(y / d for d, _i, y in ds) / sum(1 / d for d, _i, _y in ds)
