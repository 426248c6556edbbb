"""A classification tree on the Gini criterion, grown until its leaves are pure or cannot be cut.

The top of the tree is grown level by level: the tasks count rows and ones per node and
value range, Spark adds the counts up, and the best cut of each node is read from them.
A node with few enough rows to fit into one task is set aside; all such nodes are then
grown to their leaves at the same time, each in a task of its own. So no task holds more than
a fixed number of rows, however many there are, and only counts and the finished tree reach the driver.
Counts do not depend on the order of rows, so the tree is the same under any partitioning.
"""

from __future__ import annotations

import json
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.operators.coding import row_codes, value_ranges
from pitwall.operators.preprocessing import Preprocessing, model_inputs
from pitwall.sources.sinks import materialized

#: A node with at most this many rows is grown to its leaves in one task.
TASK_ROWS = 250_000


class Nodes(NamedTuple):
    """Nodes by number, the root first.

    ``child`` is the first child, which the second one follows, and 0 in leaves. Rows with a code
    above ``cut`` (numbers) or equal to it (categories) go to the second child. ``value`` is the share of ones.
    """

    feature: np.ndarray
    cut: np.ndarray
    child: np.ndarray
    value: np.ndarray

    @classmethod
    def joined(cls, parts: list["Nodes"]) -> "Nodes":
        return cls(*(np.concatenate(x) for x in zip(*parts, strict=True)))


KINDS = Nodes(np.int16, np.int32, np.int32, np.float64)


def _leaves(value: np.ndarray) -> Nodes:
    return Nodes(*(np.zeros(len(value), kind) for kind in KINDS[:3]), value.astype(KINDS.value))


def _reached(nodes: Nodes, codes: np.ndarray, numbers: int, depth: int = 0) -> np.ndarray:
    """The leaf of each row, or the node it reaches after ``depth`` cuts (0: no limit)."""
    node, moving, cuts = np.zeros(len(codes), np.int64), np.arange(len(codes)), 0
    while len(moving := moving[nodes.child[node[moving]] > 0]) and (cuts < depth or not depth):
        cuts += 1
        at = node[moving]
        feature, cut = nodes.feature[at], nodes.cut[at]
        code = codes[moving, feature]
        node[moving] = nodes.child[at] + np.where(feature < numbers, code > cut, code == cut)
    return node


def _impurity(rows: np.ndarray, ones: np.ndarray) -> np.ndarray:
    return ones * (rows - ones) / np.maximum(rows, 1)


class Cuts:
    """The best cut found so far for each of some nodes, given their rows and ones."""

    def __init__(self, rows: np.ndarray, ones: np.ndarray):
        self.rows, self.ones = rows, ones
        self.gain, self.feature, self.cut = np.full(len(rows), -1.0), np.full(len(rows), -1), np.zeros(len(rows), np.int64)

    def offer(self, feature: int, ordered: bool, node: np.ndarray, code: np.ndarray, rows: np.ndarray, ones: np.ndarray) -> None:
        """Try every cut of one feature: ``rows`` and ``ones`` per node and code, in that order, for every node."""
        first = np.flatnonzero(np.diff(node, prepend=-1))
        if ordered:  # the second side holds all higher codes
            upto, ones_upto = np.cumsum(rows), np.cumsum(ones)
            rows = self.rows[node] - upto + (upto - rows)[first][node]
            ones = self.ones[node] - ones_upto + (ones_upto - ones)[first][node]
        others, other_ones = self.rows[node] - rows, self.ones[node] - ones
        gain = _impurity(self.rows, self.ones)[node] - _impurity(rows, ones) - _impurity(others, other_ones)
        gain = np.where((rows > 0) & (others > 0), np.maximum(gain, 0), -1)
        best = np.maximum.reduceat(gain, first)
        top = np.flatnonzero(gain == best[node])
        place = top[np.searchsorted(node[top], np.arange(len(best)))]
        better = best > self.gain + 1e-9 * self.rows
        better |= (self.feature < 0) & (best >= 0)
        self.gain[better], self.feature[better], self.cut[better] = best[better], feature, code[place][better]


def _grown(codes: np.ndarray, ones: np.ndarray, numbers: int, depth: float) -> tuple[Nodes, np.ndarray]:
    """The whole tree of rows that fit into memory, and what the cuts on each feature gain."""
    gains, levels, count = np.zeros(codes.shape[1]), [], 0
    widths = codes.max(0).astype(np.int64) + 1
    node = np.zeros(len(codes), np.int64)
    total = 1
    while total:
        rows, found = np.bincount(node, minlength=total), np.bincount(node, ones, total)
        level = _leaves(found / rows)
        levels.append(level)
        count += total
        mixed = np.flatnonzero((found > 0) & (found < rows)) if len(levels) <= depth else np.zeros(0, int)
        if not len(mixed):
            break
        rank = np.full(total, -1)
        rank[mixed] = np.arange(len(mixed))
        kept = rank[node] >= 0
        codes, ones, node = codes[kept], ones[kept], rank[node[kept]]
        cuts = Cuts(rows[mixed], found[mixed])
        for f, width in enumerate(widths):
            cell, place, cell_rows = np.unique(node * width + codes[:, f], return_inverse=True, return_counts=True)
            cuts.offer(f, f < numbers, cell // width, cell % width, cell_rows, np.bincount(place, ones))
        split = np.flatnonzero(cuts.feature >= 0)
        at = mixed[split]
        level.feature[at], level.cut[at], level.child[at] = cuts.feature[split], cuts.cut[split], count + 2 * np.arange(len(split))
        np.add.at(gains, cuts.feature[split], cuts.gain[split])
        rank = np.full(len(mixed), -1)
        rank[split] = np.arange(len(split))
        kept = rank[node] >= 0
        codes, ones, node = codes[kept], ones[kept], node[kept]
        feature, cut = cuts.feature[node], cuts.cut[node]
        code = codes[np.arange(len(codes)), feature]
        node, total = 2 * rank[node] + np.where(feature < numbers, code > cut, code == cut), 2 * len(split)
    return Nodes.joined(levels), gains


@dataclass
class GiniTree:
    """A fitted tree that scores feature rows."""

    prep: Preprocessing
    ranges: list[list[float]]
    nodes: Nodes
    gains: list[float]  # per feature, numbers first

    def score(self, df: DataFrame, key: str) -> DataFrame:
        """``key``, class-1 ``probability`` and ``prediction`` (1 when probability > 0.5)."""
        prep, ranges, nodes = self.prep, self.ranges, self.nodes

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                share = nodes.value[_reached(nodes, row_codes(prep, ranges, batch), len(ranges))]
                yield pa.RecordBatch.from_arrays([batch.column(key), pa.array(share)], [key, "probability"])

        kind = df.schema[key].dataType.simpleString()
        scored = model_inputs(df, prep, key).mapInArrow(run, f"`{key}` {kind}, probability double")
        return scored.withColumn("prediction", (F.col("probability") > 0.5).cast("int"))

    def scores_by_depth(self, df: DataFrame, depths: Sequence[int], key: str) -> DataFrame:
        """``key``, ``depth`` and ``probability`` for each of ``depths``, from a tree that is at least as deep.

        A cut does not depend on those below it, so a tree with at most ``depth`` cuts from root to leaf
        is the top of this one. 0 stands for the whole tree.
        """
        prep, ranges, nodes = self.prep, self.ranges, self.nodes

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                codes = row_codes(prep, ranges, batch)
                for depth in depths:
                    share = nodes.value[_reached(nodes, codes, len(ranges), depth)]
                    columns = [batch.column(key), pa.array([depth] * len(share), pa.int32()), pa.array(share)]
                    yield pa.RecordBatch.from_arrays(columns, [key, "depth", "probability"])

        kind = df.schema[key].dataType.simpleString()
        return model_inputs(df, prep, key).mapInArrow(run, f"`{key}` {kind}, depth int, probability double")

    def importances(self) -> dict[str, float]:
        """Share of each source feature in the impurity that all cuts together removed."""
        total = sum(self.gains) or 1.0
        return {c: gain / total for c, gain in zip([*self.prep.stats, *self.prep.vocab], self.gains, strict=True)}

    def save(self, path: str, spark: SparkSession) -> None:
        meta = json.dumps({"ranges": self.ranges, "gains": self.gains})
        spark.createDataFrame([(meta,)], "meta string").coalesce(1).write.mode("errorifexists").json(f"{path}/metadata")
        table = pa.table({"node": np.arange(len(self.nodes.value)), **self.nodes._asdict()})
        spark.createDataFrame(table).write.mode("errorifexists").parquet(f"{path}/nodes")

    @classmethod
    def load(cls, spark: SparkSession, path: str, prep: Preprocessing) -> "GiniTree":
        meta = json.loads(spark.read.json(f"{path}/metadata").first()["meta"])
        table = spark.read.parquet(f"{path}/nodes").toArrow().sort_by("node")
        nodes = Nodes(*(table.column(c).to_numpy().astype(kind) for c, kind in KINDS._asdict().items()))
        return cls(prep, nodes=nodes, **meta)


def fit_gini_tree(
    rows: DataFrame, prep: Preprocessing, label: str, depth: int = 0, ranges: list[list[float]] | None = None
) -> GiniTree:
    """Fit a tree of at most ``depth`` cuts from root to leaf (0: no limit) on the 0 or 1 column ``label``.

    ``ranges`` are the :func:`value_ranges` of the rows, where the caller has them.
    Rows with a null label are left out. Without rows, every row scores 0.
    """
    given = model_inputs(rows.where(F.col(label).isNotNull()), prep, label)
    ranges, limit = value_ranges(given, prep) if ranges is None else ranges, depth or float("inf")
    numbers, features = len(ranges), len(prep.stats) + len(prep.vocab)
    widths = [*(len(x) + 1 for x in ranges), *(len(x) + 1 for x in prep.vocab.values())]
    starts = np.cumsum([0, *widths])
    size = int(starts[-1])

    def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b for b in batches if b.num_rows):
            ones = np.asarray(batch.column(label), float).astype(np.int8)
            columns = [row_codes(prep, ranges, batch).tobytes(), ones.tobytes()]
            yield pa.RecordBatch.from_arrays([pa.array([x], pa.binary()) for x in columns], ["codes", "ones"])

    def blocks_of(table: pa.RecordBatch | pa.Table) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for codes, ones in zip(table.column("codes"), table.column("ones"), strict=True):
            yield np.frombuffer(codes.as_buffer(), np.int32).reshape(-1, features), np.frombuffer(ones.as_buffer(), np.int8)

    blocks = materialized(given.mapInArrow(coded, "codes binary, ones binary"), "tree")

    def counts(nodes: Nodes, wide: np.ndarray) -> pa.Table:
        """Rows and ones per code of each feature in the leaves ``wide``."""
        rank = np.full(len(nodes.value), -1)
        rank[wide] = np.arange(len(wide))

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            sums = np.zeros((2, len(wide) * size), np.int64)
            for codes, ones in (block for batch in batches for block in blocks_of(batch)):
                place = rank[_reached(nodes, codes, numbers)]
                inside = place >= 0
                cell = (place[inside] * size)[:, None] + starts[:-1] + codes[inside]
                sums[0] += np.bincount(cell.ravel(), minlength=sums.shape[1])
                sums[1] += np.bincount(cell[ones[inside] > 0].ravel(), minlength=sums.shape[1])
            cell = np.flatnonzero(sums[0])
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in (cell, *sums[:, cell])], ["cell", "n", "ones"])

        found = blocks.mapInArrow(run, "cell long, n long, ones long").groupBy("cell")
        return found.agg(F.sum("n").alias("n"), F.sum("ones").alias("ones")).toArrow().sort_by("cell")

    total = given.agg(F.count("*").alias("n"), F.sum(F.col(label).cast("long")).alias("ones")).first()
    n, ones = np.array([total.n]), np.array([total.ones or 0])
    nodes, gains, level = _leaves(ones / np.maximum(n, 1)), np.zeros(features), 0
    leaves, whole = np.array([0]), []  # leaves of the last level; those left to one task, with the cuts they may still have
    while features:
        mixed = (ones > 0) & (ones < n) & (level < limit)
        whole += [(int(node), level) for node in leaves[mixed & (n <= TASK_ROWS)]]
        wide = leaves[mixed & (n > TASK_ROWS)]
        if not len(wide):
            break
        cuts, found = Cuts(n[mixed & (n > TASK_ROWS)], ones[mixed & (n > TASK_ROWS)]), counts(nodes, wide)
        cell, cell_rows, cell_ones = (found.column(c).to_numpy() for c in ("cell", "n", "ones"))
        node, place = cell // size, cell % size
        for f in range(features):
            own = (place >= starts[f]) & (place < starts[f + 1])
            cuts.offer(f, f < numbers, node[own], place[own] - starts[f], cell_rows[own], cell_ones[own])
        split = np.flatnonzero(cuts.feature >= 0)
        at, feature, cut = wide[split], cuts.feature[split], cuts.cut[split]
        nodes.feature[at], nodes.cut[at], nodes.child[at] = feature, cut, len(nodes.value) + 2 * np.arange(len(split))
        np.add.at(gains, feature, cuts.gain[split])
        second = np.zeros((2, len(split)), np.int64)
        for i, (s, f, c) in enumerate(zip(split, feature, cut, strict=True)):
            own = (node == s) & (place >= starts[f]) & (place < starts[f + 1])
            own &= place - starts[f] > c if f < numbers else place - starts[f] == c
            second[:, i] = cell_rows[own].sum(), cell_ones[own].sum()
        n, ones = (np.stack([x[split] - y, y], 1).ravel() for x, y in ((cuts.rows, second[0]), (cuts.ones, second[1])))
        leaves, level = len(nodes.value) + np.arange(len(n)), level + 1
        nodes = Nodes.joined([nodes, _leaves(ones / np.maximum(n, 1))])

    top, levels = nodes, dict(whole)

    def dealt(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for codes, ones in (block for batch in batches for block in blocks_of(batch)):
            place = _reached(top, codes, numbers)
            own = [(node, place == node) for node in np.unique(place).tolist() if node in levels]
            columns = [node for node, _ in own], [codes[x].tobytes() for _, x in own], [ones[x].tobytes() for _, x in own]
            kinds = pa.int64(), pa.binary(), pa.binary()
            yield pa.RecordBatch.from_arrays([pa.array(*x) for x in zip(columns, kinds, strict=True)], ["node", "codes", "ones"])

    def finished(table: pa.Table) -> pa.Table:
        node = table.column("node")[0].as_py()
        codes, ones = (np.concatenate(x) for x in zip(*blocks_of(table), strict=True))
        grown, gained = _grown(codes, ones, numbers, limit - levels[node])
        return pa.table({"node": [node], **{c: [x.tobytes()] for c, x in grown._asdict().items()}, "gains": [gained.tolist()]})

    if whole:
        kinds = "node long, " + ", ".join(f"{c} binary" for c in Nodes._fields) + ", gains array<double>"
        parts = blocks.mapInArrow(dealt, "node long, codes binary, ones binary")
        parts = parts.repartition(len(whole), "node").groupBy("node").applyInArrow(finished, kinds).toArrow().sort_by("node")
        joined, count = [nodes], len(nodes.value)
        for part in parts.to_pylist():
            below = Nodes(*(np.frombuffer(part[c], kind).copy() for c, kind in KINDS._asdict().items()))
            below.child[below.child > 0] += count - 1  # the root takes the place of the leaf it grew from
            for x, y in zip(nodes, below, strict=True):
                x[part["node"]] = y[0]
            joined.append(Nodes(*(x[1:] for x in below)))
            count += len(below.value) - 1
            gains += part["gains"]
        nodes = Nodes.joined(joined)
    return GiniTree(prep, ranges, nodes, gains.tolist())
