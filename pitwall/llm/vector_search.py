"""Exact top-k inner products by a Voronoi join.

Pivots cut the space into cells, and every vector belongs to its nearest pivot.

1. Each query first meets the vectors of its own cell. The k-th score there is a
   floor: nothing below it can be a result.
2. The summary of a cell (its pivot ``c`` and radius ``r``) bounds the score of all of
   its vectors for a query ``q`` by ``q.c + |q| r``. Only queries whose floor is not above
   that bound are sent to the cell.

A cell with many vectors or many queries is split over several tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitwall.llm import vectors as v
from pitwall.llm.grid import meet
from pitwall.sources.sinks import materialized
from pitwall.sources.tables import read_table

#: Vectors of a cell on average, and the number of cells at least and at most (the pivots travel to every task).
CELL, LEAST_CELLS, MOST_CELLS = 4096, 8, 1024
#: Components of all queries that a task holds at once, and queries that are compared with rows at once.
HELD, QUERIES = 1 << 20, 256


class _Queries:
    """Queries of one task with the best vectors found so far."""

    def __init__(self, table: pa.Table, width: int, k: int):
        self.width, self.ids, self.floor = width, table.column("id").to_numpy(), table.column("floor").to_numpy()
        self.x = v.matrix(table.column("vector").combine_chunks(), width)
        self.best = v.Best(len(self.ids), k)

    def add(self, rows: pa.RecordBatch) -> None:
        ids, x = rows.column("id").to_numpy(), v.matrix(rows.column("vector"), self.width)
        for at in range(0, len(self.ids), QUERIES):
            score = self.x[at : at + QUERIES] @ x.T
            least = np.maximum(self.floor, self.best.least())[at : at + QUERIES]
            q, row = np.nonzero((score >= least[:, None]) & (ids != self.ids[at : at + QUERIES, None]))
            self.best.offer(q + at, ids[row], score[q, row])

    def result(self) -> pa.RecordBatch:
        q, place = np.nonzero(self.best.score > -np.inf)
        columns = (self.ids[q], self.best.found[q, place], self.best.score[q, place].astype(np.int64))
        return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["query_id", "vec_id", "score"])


def _in_cells(vectors: DataFrame, pivots: np.ndarray) -> DataFrame:
    """Add ``group``, the number of the nearest pivot, and ``far``, the distance from it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = v.matrix(batch.column("vector"), pivots.shape[1])
            far = (x * x).sum(1)[:, None] - 2 * x @ pivots.T + (pivots * pivots).sum(1)
            cell = far.argmin(1)
            far = np.sqrt(np.maximum(far[np.arange(len(x)), cell], 0))
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("vector"), pa.array(cell), pa.array(far)], ["id", "vector", "group", "far"])

    return vectors.mapInArrow(run, "id long, vector array<double>, group long, far double")


def _other_cells(queries: DataFrame, pivots: np.ndarray, cells: np.ndarray, radius: np.ndarray) -> DataFrame:
    """One copy of each query for every cell but its own that may hold a vector at or above its floor."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = v.matrix(batch.column("vector"), pivots.shape[1])
            most = x @ pivots[cells].T + np.sqrt((x * x).sum(1))[:, None] * radius
            most = most + 1e-9 * np.abs(most) + 1e-6
            q, cell = np.nonzero((most >= batch.column("floor").to_numpy()[:, None]) & (batch.column("group").to_numpy()[:, None] != cells))
            kept = batch.select(["id", "vector", "floor"]).take(pa.array(q))
            yield pa.RecordBatch.from_arrays([*kept.columns, pa.array(cells[cell])], ["id", "vector", "floor", "group"])

    return queries.select("id", "vector", "floor", "group").mapInArrow(run, "id long, vector array<double>, floor double, group long")


def top_products(vectors: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` vectors with the highest inner product for each query, by ``rank`` from 1.

    Both inputs have ``id`` (long) and ``vector`` (an array of whole numbers; scores are
    exact below 2**53); rows with a null id or vector are left out, and a shorter
    vector counts as filled up with zeros. A vector is no result of a query with its own
    id; equal scores go to the smaller id. Rows that repeat an id count once, with their
    best score; of queries that repeat an id the one with the smallest vector counts.
    Returns ``query_id``, ``rank``, ``vec_id`` and ``score``.
    """
    vectors, queries = (
        d.select("id", F.col("vector").cast("array<double>").alias("vector")).where("id is not null and vector is not null")
        for d in (vectors, queries)
    )
    width = v.width(vectors, queries)
    number = min(MOST_CELLS, max(LEAST_CELLS, vectors.count() // CELL))
    chosen = vectors.orderBy(F.xxhash64("id"), "id").limit(number).toArrow().column("vector").combine_chunks()
    pivots = v.matrix(chosen, width) if len(chosen) else np.zeros((1, width))

    rows = materialized(_in_cells(vectors, pivots), "vector_search")
    asked = materialized(_in_cells(queries.groupBy("id").agg(F.min("vector").alias("vector")), pivots), "vector_search")
    held, found = max(QUERIES, HELD // width), "query_id long, vec_id long, score long"
    first = asked.select("id", "vector", "group", F.lit(float("-inf")).alias("floor"))
    near = materialized(meet(rows.drop("far"), first, held, lambda table: _Queries(table, width, k), found), "vector_search")

    place = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    floors = near.withColumn("place", place).where(F.col("place") == k).select(F.col("query_id").alias("id"), F.col("score").cast("double").alias("floor"))
    asked = asked.join(floors, "id", "left").withColumn("floor", F.coalesce("floor", F.lit(float("-inf"))))
    cells = rows.groupBy("group").agg(F.max("far")).toArrow()  # one row per pivot
    others = _other_cells(asked, pivots, *(c.to_numpy() for c in cells.columns))
    far = meet(rows.drop("far"), others, held, lambda table: _Queries(table, width, k), found)

    every = near.union(far).groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    return every.withColumn("rank", place).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark, data_dir: str) -> DataFrame:
    """For every twentieth embedding the 20 others with the highest product, components in 64ths."""
    vectors = read_table(spark, data_dir, "embeddings").where(v.usable("embedding"))
    vectors = vectors.select(F.col("vec_id").alias("id"), v.in_parts("embedding", 64).alias("vector"))
    return top_products(vectors, vectors.where("id % 20 = 0"))
