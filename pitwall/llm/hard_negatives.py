"""Hard negatives for contrastive training, mined by threshold joins over an inverted index.

A hard negative has another label than its anchor, yet scores almost as high as
a true partner. For each anchor two joins look for the best rows within score
windows: first its positives, then for each of these the negatives between two
percentages of the positive's score.

Anchors and rows are dealt out over a grid, so that each pair meets in one task
and neither a hot label nor the table has to fit into one. In a task the rows
stream past the anchors, block by block:

1. The index of a block holds, per dimension, only the rows that need it: a row
   leaves out its last dimensions once their norm is too small to reach the
   threshold.
2. The indexed dimensions add up to partial scores. A pair whose partial score
   and remaining norms stay below the anchor's threshold is dropped; the others
   are scored in full.
3. Thresholds start close to the highest possible score and are lowered until
   the windows are full or their lower ends are reached. Full windows then raise the
   threshold for all later blocks.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitwall.llm import vectors as v
from pitwall.llm.grid import meet
from pitwall.sources.sinks import materialized

#: Components of all anchors that a task holds at once.
HELD = 1 << 20
#: Anchors that are compared with a block at once, and dimensions that enter the index together.
ANCHORS, STEP = 256, 8
#: Shares of the highest possible score that serve as first thresholds.
LEVELS = (0.9, 0.7, 0.5, 0.3)

_FOUND = "anchor_id long, key long, id long, score long"


def _tails(x: np.ndarray) -> np.ndarray:
    """Norms of what is left of each row after 0, STEP, 2 * STEP, ... dimensions, a little too large rather than too small."""
    squares = np.add.reduceat(x * x, np.arange(0, x.shape[1], STEP), axis=1)
    left = np.cumsum(squares[:, ::-1], axis=1)[:, ::-1]
    return np.c_[np.sqrt(left) * (1 + 1e-9), np.zeros(len(x))]


class _Anchors:
    """Anchors of one task with the best rows found for each of their windows so far."""

    def __init__(self, table: pa.Table, width: int, k: int, same: bool):
        self.same, self.width = same, width
        self.ids, self.labels = (table.column(c).to_numpy() for c in ("id", "label"))
        x = v.matrix(table.column("vector").combine_chunks(), width)
        self.dims = np.argsort(-(x * x).sum(0), kind="stable")  # the heaviest dimensions come first
        self.x = x[:, self.dims]
        self.tails = _tails(self.x)
        windows = table.column("windows").combine_chunks()
        each = windows.flatten()
        count = np.diff(windows.offsets.to_numpy())
        filled = np.arange(max(1, count.max())) < count[:, None]
        self.keys, self.low, self.high = np.zeros(filled.shape, np.int64), np.full(filled.shape, np.inf), np.full(filled.shape, -np.inf)
        for out, name in ((self.keys, "key"), (self.low, "low"), (self.high, "high")):
            out[filled] = each.field(name).to_numpy()
        self.best = v.Best(filled.size, k)  # one slot per window
        self.level = np.zeros(len(x), np.int64)

    def floors(self, own: np.ndarray) -> np.ndarray:
        """The least score that can still enter a window of each anchor."""
        return np.maximum(self.low, self.best.least().reshape(self.low.shape))[own].min(1)

    def add(self, rows: pa.RecordBatch) -> None:
        ids, labels = (rows.column(c).to_numpy() for c in ("id", "label"))
        x = v.matrix(rows.column("vector"), self.width)[:, self.dims]
        tails = _tails(x)
        for at in range(0, len(self.ids), ANCHORS):
            own = np.arange(at, min(at + ANCHORS, len(self.ids)))
            top = np.minimum(self.high[own].max(1), self.tails[own, 0] * tails[:, 0].max())
            while len(own):
                share = np.r_[LEVELS, -np.inf][self.level[own]]
                first = np.where(np.isfinite(share) & (top > 0), np.where(np.isfinite(share), share, 0) * top, -np.inf)
                floor = self.floors(own)
                threshold = np.maximum(first, floor)
                a, row, score = self._reaching(own, threshold, x, tails)
                a = own[a]
                fits = (ids[row] != self.ids[a]) & ((labels[row] == self.labels[a]) == self.same)
                self._keep(a[fits], ids[row[fits]], score[fits])
                lower = threshold > self.floors(own)
                self.level[own[lower]] += 1
                own, top = own[lower], top[lower]

    def _reaching(self, own: np.ndarray, threshold: np.ndarray, x: np.ndarray, tails: np.ndarray) -> tuple[np.ndarray, ...]:
        """All pairs of an anchor and a row whose score reaches the anchor's threshold, with their scores."""
        reach = tails * self.tails[own].max(0) >= threshold.min()
        steps = np.where(reach.all(1), tails.shape[1] - 1, reach.argmin(1))  # index steps that each row needs
        order = np.argsort(-steps, kind="stable")
        order = order[: np.count_nonzero(steps)]
        steps, x, tails = steps[order], x[order], tails[order]
        partial = np.zeros((len(own), len(order)))
        for i in range(tails.shape[1] - 1):
            n, dims = np.count_nonzero(steps > i), slice(i * STEP, (i + 1) * STEP)
            partial[:, :n] += self.x[own, dims] @ x[:n, dims].T
        rest = self.tails[own][:, steps] * tails[np.arange(len(order)), steps]
        a, row = np.nonzero(partial + rest >= threshold[:, None])
        score = partial[a, row]
        open_ = np.flatnonzero(steps[row] < tails.shape[1] - 1)
        for part in np.array_split(open_, 1 + len(open_) // (1 << 15)):
            score[part] = np.einsum("ij,ij->i", self.x[own[a[part]]], x[row[part]])
        real = score >= threshold[a]
        return a[real], order[row[real]], score[real]

    def _keep(self, a: np.ndarray, ids: np.ndarray, score: np.ndarray) -> None:
        """Offer rows to the windows that their scores fit."""
        windows, least = self.low.shape[1], self.best.least()
        for j in range(windows):
            slot = a * windows + j
            fits = (score >= self.low[a, j]) & (score <= self.high[a, j]) & (score >= least[slot])
            self.best.offer(slot[fits], ids[fits], score[fits])

    def result(self) -> pa.RecordBatch:
        slot, place = np.nonzero(self.best.score > -np.inf)
        a, j = np.divmod(slot, self.low.shape[1])
        columns = (self.ids[a], self.keys[a, j], self.best.found[slot, place], self.best.score[slot, place].astype(np.int64))
        return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["anchor_id", "key", "id", "score"])


def _best_in_windows(rows: DataFrame, anchors: DataFrame, by: Column, width: int, k: int, same: bool) -> DataFrame:
    """The ``k`` best rows of each window of each anchor; both sides meet only where ``by`` is equal."""
    rows, anchors = rows.withColumn("group", by), anchors.withColumn("group", by)
    found = meet(rows, anchors, max(ANCHORS, HELD // width), lambda table: _Anchors(table, width, k, same), _FOUND)
    best = Window.partitionBy("anchor_id", "key").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)


def hard_negatives(
    rows: DataFrame, anchors: str, positives: int = 5, negatives: int = 3, least_percent: int = 50, most_percent: int = 95
) -> DataFrame:
    """For each anchor and each of its best positives, the best rows of other labels within a score window.

    ``rows`` needs ``id``, ``label`` (longs) and ``vector`` (whole numbers; the
    score is the inner product, exact below 2**53); rows with a null in one of them
    take no part, other columns are ignored, and shorter vectors count as filled up
    with zeros. ``anchors`` is a condition on ``id``. An anchor's positives are the
    ``positives`` rows of its label with the highest scores, and the negatives
    those whose score lies between the two percentages of the positive's; ties go to
    the smaller id. Returns ``anchor_id``, ``positive_id``, ``rank`` (from 1),
    ``negative_id``, ``positive_score`` and ``negative_score``. No row is a partner
    of an anchor with its own id. Rows that repeat an id count once, with their best
    score; of anchors that repeat an id the one with the smallest label and vector counts.
    """
    rows = materialized(rows.select("id", "label", "vector").dropna(), "hard_negatives")
    width = v.width(rows)
    asked = rows.where(anchors).groupBy("id").agg(F.min(F.struct("label", "vector")).alias("first")).select("id", "first.*")

    every = F.expr(f"array(named_struct('key', 0L, 'low', {-(1 << 62)}L, 'high', {1 << 62}L))")
    found = _best_in_windows(rows, asked.withColumn("windows", every), F.col("label"), width, positives, same=True)
    found = materialized(found.select("anchor_id", F.col("id").alias("positive_id"), F.col("score").alias("positive_score")), "hard_negatives")
    low = F.expr(f"({least_percent} * positive_score + 99) div 100")
    high = F.expr(f"{most_percent} * positive_score div 100")
    windows = found.where("positive_score >= 0").where(low <= high)
    windows = windows.groupBy(F.col("anchor_id").alias("id")).agg(
        F.collect_list(F.struct(F.col("positive_id").alias("key"), low.alias("low"), high.alias("high"))).alias("windows")
    )
    mined = _best_in_windows(rows, asked.join(windows, "id"), F.lit(0).cast("long"), width, negatives, same=False)
    mined = mined.select("anchor_id", F.col("key").alias("positive_id"), "rank", F.col("id").alias("negative_id"), F.col("score").alias("negative_score"))
    return mined.join(found, ["anchor_id", "positive_id"]).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"
    )


def mined_embeddings(embeddings: DataFrame) -> DataFrame:
    """Hard negatives of every fiftieth embedding, components in 256ths; vectors with a component that is no number take no part."""
    rows = embeddings.where(v.usable("embedding"))
    rows = rows.select(F.col("vec_id").alias("id"), F.col("label").cast("long").alias("label"), v.in_parts("embedding", 256).alias("vector"))
    return hard_negatives(rows, "id % 50 = 0")
