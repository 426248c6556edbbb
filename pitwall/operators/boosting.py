"""Gradient-boosted trees with second-order steps, grown level by level on histograms.

Boosting starts from the base rate of the labels. Each level of a tree is one
Spark job: the tasks sum gradient and curvature of the log loss per node and
value range, Spark adds these histograms up, and the best cut of each node is read from
them. Of two nodes below a cut only the smaller one is summed up, as both add up to the node above. A histogram's size follows from the number of ranges and categories, not from the
rows. The sums are whole numbers (steps of 2**-20), so the trees are the same under any
partitioning.

The fit rows are read hundreds of times. They stay cached as NumPy blocks, with a byte for
each feature where its codes allow, dealt out evenly over the cores.
"""

from __future__ import annotations

import json
import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from pitwall.operators.coding import row_codes, value_ranges
from pitwall.operators.preprocessing import Preprocessing, model_inputs
from pitwall.sources.sinks import materialized

#: L2 penalty on leaf values, and the least sum of curvature in a leaf.
PENALTY, LEAST_CURVATURE = 1.0, 1.0
#: Trees after which the fit rows are written anew with their scores, so that lost blocks are soon made again.
STORED_EVERY = 10
#: Fit rows that are worth a task, and the most in one.
LEAST_ROWS, MOST_ROWS = 25_000, 2_000_000
#: Histograms that are added up in one place; more are first added up in groups.
HISTOGRAMS = 64
STEP = float(1 << 20)


class Tree(NamedTuple):
    """A complete binary tree: node ``i`` has the children ``2 * i + 1`` and ``2 * i + 2``.

    ``feature`` is -1 in leaves. Rows with a code above ``cut`` (numbers) or equal
    to it (categories) go to the second child.
    """

    feature: np.ndarray
    cut: np.ndarray
    value: np.ndarray


def _reached(tree: Tree, codes: np.ndarray, numbers: int, levels: int) -> list[tuple[int, np.ndarray]]:
    """Each node that rows reach after at most ``levels`` cuts, with these rows; ``codes`` has one line per feature."""
    ended, moving = [], [(0, np.arange(codes.shape[1], dtype=np.int32))]
    for _ in range(levels):
        below = []
        for node, rows in moving:
            feature, cut = int(tree.feature[node]), int(tree.cut[node])
            if feature < 0 or not len(rows):
                ended.append((node, rows))
                continue
            code = codes[feature][rows]
            second = code > cut if feature < numbers else code == cut
            below += [(2 * node + 1, rows[~second]), (2 * node + 2, rows[second])]
        moving = below
    return ended + moving


def _margins(trees: Sequence[Tree], codes: np.ndarray, numbers: int, depth: int) -> np.ndarray:
    total = np.zeros(codes.shape[1])
    for tree in trees:
        for node, rows in _reached(tree, codes, numbers, depth):
            total[rows] += tree.value[node]
    return total


class Block(NamedTuple):
    """Fit rows with their scores so far; ``codes`` has one line per feature."""

    codes: np.ndarray
    labels: np.ndarray
    margins: np.ndarray


@dataclass
class BoostedTrees:
    """Fitted trees that score feature rows."""

    prep: Preprocessing
    ranges: list[list[float]]  # upper ends of all ranges of each number but the last
    depth: int
    base: float = 0.0
    trees: list[Tree] = field(default_factory=list)
    gains: list[float] = field(default_factory=list)  # per feature, numbers first

    def score(self, df: DataFrame, key: str) -> DataFrame:
        """``key``, class-1 ``probability`` and ``prediction`` (1 when probability > 0.5)."""

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                margin = self.base + _margins(self.trees, row_codes(self.prep, self.ranges, batch).T, len(self.ranges), self.depth)
                yield pa.RecordBatch.from_arrays([batch.column(key), pa.array(1 / (1 + np.exp(-margin)))], [key, "probability"])

        kind = df.schema[key].dataType.simpleString()
        scored = model_inputs(df, self.prep, key).mapInArrow(run, f"`{key}` {kind}, probability double")
        return scored.withColumn("prediction", (F.col("probability") > 0.5).cast("int"))

    def importances(self) -> dict[str, float]:
        """Share of each source feature in the loss that all cuts together saved."""
        total = sum(self.gains) or 1.0
        return {c: gain / total for c, gain in zip([*self.prep.stats, *self.prep.vocab], self.gains, strict=True)}

    def save(self, path: str, spark: SparkSession) -> None:
        trees = [(i, *(x.tolist() for x in tree)) for i, tree in enumerate(self.trees)]
        meta = json.dumps({"ranges": self.ranges, "depth": self.depth, "base": self.base, "gains": self.gains})
        spark.createDataFrame([(meta,)], "meta string").coalesce(1).write.mode("errorifexists").json(f"{path}/metadata")
        kinds = "tree int, feature array<long>, cut array<long>, value array<double>"
        spark.createDataFrame(trees, kinds).coalesce(1).write.mode("errorifexists").parquet(f"{path}/trees")

    @classmethod
    def load(cls, spark: SparkSession, path: str, prep: Preprocessing) -> "BoostedTrees":
        meta = json.loads(spark.read.json(f"{path}/metadata").first()["meta"])
        rows = spark.read.parquet(f"{path}/trees").orderBy("tree").collect()
        trees = [Tree(np.array(r.feature), np.array(r.cut), np.array(r.value)) for r in rows]
        return cls(prep, trees=trees, **meta)


def _best_cuts(slopes: np.ndarray, curves: np.ndarray, starts: np.ndarray, numbers: int) -> tuple[np.ndarray, ...]:
    """Per node: the gain of its best cut, that cut's place in the histogram, and both sides' sums."""

    def second_side(x: np.ndarray) -> np.ndarray:
        out = x.copy()  # a category against all others
        for a, b in zip(starts[:numbers], starts[1:], strict=False):
            out[:, a:b] = x[:, a:b].sum(1, keepdims=True) - np.cumsum(x[:, a:b], 1)
        return out

    width = starts[1]  # every feature's ranges hold all rows of a node, so the first one's will do
    all_slopes, all_curves = (x[:, :width].sum(1, keepdims=True) for x in (slopes, curves))
    g2, h2 = second_side(slopes), second_side(curves)
    g1, h1 = all_slopes - g2, all_curves - h2
    gain = g1**2 / (h1 + PENALTY) + g2**2 / (h2 + PENALTY) - all_slopes**2 / (all_curves + PENALTY)
    gain[(h1 < LEAST_CURVATURE) | (h2 < LEAST_CURVATURE)] = 0
    best, node = gain.argmax(1), np.arange(len(gain))
    return gain[node, best], best, *(x[node, best] for x in (g1, h1, g2, h2))


def fit_boosted_trees(
    rows: DataFrame,
    prep: Preprocessing,
    label: str,
    rounds: int = 100,
    depth: int = 6,
    rate: float = 0.3,
    ranges: list[list[float]] | None = None,
) -> BoostedTrees:
    """Fit ``rounds`` trees of at most ``depth`` cuts on the log loss of the 0 or 1 column ``label``.

    ``ranges`` are the :func:`value_ranges` of the rows, where the caller has them.
    Rows with a null label are left out. Without rows, or with one class only, every row scores the base rate.
    """
    given = model_inputs(rows.where(F.col(label).isNotNull()), prep, label)
    total = given.agg(F.count("*").alias("n"), F.sum(F.col(label).cast("long")).alias("ones")).first()
    model = BoostedTrees(prep, value_ranges(given, prep) if ranges is None else ranges, depth, gains=[0.0] * (len(prep.stats) + len(prep.vocab)))
    n, ones = total.n, total.ones or 0
    share = min(max(ones / max(n, 1), 1e-6), 1 - 1e-6)
    model.base = math.log(share / (1 - share)) if n else 0.0
    if ones in (0, n):
        return model

    numbers = len(model.ranges)
    starts = np.cumsum([0, *(len(x) + 1 for x in model.ranges), *(len(x) + 1 for x in prep.vocab.values())])
    size, base, code_ranges = int(starts[-1]), model.base, model.ranges
    kind = np.min_scalar_type(int(np.diff(starts).max()) - 1)

    def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b for b in batches if b.num_rows):
            label_bytes = np.asarray(batch.column(label), float).astype(np.int8).tobytes()
            columns = [row_codes(prep, code_ranges, batch).T.astype(kind).tobytes(), label_bytes]
            yield pa.RecordBatch.from_arrays([pa.array([x], pa.binary()) for x in columns], ["codes", "labels"])

    def block(rows: Iterator[Row]) -> Iterator[Block]:
        parts = [(np.frombuffer(row.codes, kind), np.frombuffer(row.labels, np.int8)) for row in rows]
        if parts:
            labels = np.concatenate([y for _, y in parts])
            yield Block(np.concatenate([x.reshape(-1, len(y)) for x, y in parts], 1), labels, np.full(len(labels), base))

    def histograms(blocks: RDD, tree: Tree, level: int, nodes: np.ndarray) -> np.ndarray:
        """Gradient, curvature and rows of each of ``nodes``, all of one level, per value range."""
        place = {node: i for i, node in enumerate(nodes.tolist())}

        def summed(part: Iterator[Block]) -> Iterator[np.ndarray]:
            sums = np.zeros((3, len(place), size), np.int64)
            for codes, labels, margins in part:
                p = 1 / (1 + np.exp(-margins))
                steps = [np.rint(x * STEP) for x in (p - labels, p * (1 - p))]
                for node, rows in _reached(tree, codes, numbers, level):
                    if node not in place:
                        continue
                    own = [x[rows] for x in steps]
                    for line, start, end in zip(codes, starts, starts[1:], strict=False):
                        code, out = line[rows].astype(np.intp), sums[:, place[node], start:end]
                        for total, x in zip(out, [*own, None], strict=True):
                            total += np.bincount(code, x, end - start).astype(np.int64)
            yield sums

        return blocks.mapPartitions(summed).treeReduce(np.add, 1 if blocks.getNumPartitions() <= HISTOGRAMS else 2)

    def grown(blocks: RDD) -> Tree:
        tree = Tree(np.full(2 ** (depth + 1) - 1, -1), np.zeros(2 ** (depth + 1) - 1, np.int64), np.zeros(2 ** (depth + 1) - 1))
        nodes = np.array([0])
        sums = histograms(blocks, tree, 0, nodes)
        for level in range(depth):
            gains, places, g1, h1, g2, h2 = _best_cuts(*sums[:2] / STEP, starts, numbers)
            split = np.flatnonzero(gains > 1e-6)
            node = nodes[split]
            feature = np.searchsorted(starts, places[split], "right") - 1
            tree.feature[node], tree.cut[node] = feature, places[split] - starts[feature]
            tree.value[2 * node + 1] = -rate * g1[split] / (h1[split] + PENALTY)
            tree.value[2 * node + 2] = -rate * g2[split] / (h2[split] + PENALTY)
            np.add.at(model.gains, feature, gains[split])
            if not len(split) or level == depth - 1:
                break
            # Only the smaller side of each cut is summed up; the other one is what is left of the node.
            rows = sums[2, split]
            second = [r[at + 1 : starts[f + 1]].sum() if f < numbers else r[at] for r, at, f in zip(rows, places[split], feature, strict=True)]
            lesser = (2 * np.array(second) <= rows[:, : starts[1]].sum(1)).astype(int)
            sides = np.empty((3, len(split), 2, size), np.int64)
            each = np.arange(len(split))
            sides[:, each, lesser] = histograms(blocks, tree, level + 1, 2 * node + 1 + lesser)
            sides[:, each, 1 - lesser] = sums[:, split] - sides[:, each, lesser]
            nodes, sums = (2 * node[:, None] + [1, 2]).ravel(), sides.reshape(3, -1, size)
        return tree

    def moved(blocks: RDD, tree: Tree) -> RDD:
        return blocks.map(lambda x: x._replace(margins=x.margins + _margins([tree], x.codes, numbers, depth)))

    model.gains = np.array(model.gains)
    cores = rows.sparkSession.sparkContext.defaultParallelism
    parts = min(cores, math.ceil(n / LEAST_ROWS)) * math.ceil(n / (cores * MOST_ROWS))
    stored = materialized(given.mapInArrow(coded, "codes binary, labels binary"), "boosting")
    blocks, before = stored.repartition(parts).rdd.mapPartitions(block).persist(StorageLevel.MEMORY_AND_DISK), None
    for i in range(rounds):
        model.trees.append(grown(blocks))
        if before is not None:
            before.unpersist()  # the tree just grown has filled the next cache
        before, blocks = blocks, moved(blocks, model.trees[-1]).persist(StorageLevel.MEMORY_AND_DISK)
        if (i + 1) % STORED_EVERY == 0:
            blocks.checkpoint()
    if before is not None:
        before.unpersist()
    blocks.unpersist()
    model.gains = model.gains.tolist()
    return model
