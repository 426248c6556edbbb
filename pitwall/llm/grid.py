"""Queries and rows dealt out over a grid, so that each query meets each row of its group in one task.

A task holds a bounded block of queries and sees its rows as a stream. Neither a
large group nor many queries in it have to fit into one task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import Protocol

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.llm.groups import group_bounds

#: Rows are dealt to at most so many tasks per block of queries, and to no more than one per so many rows.
SPREAD, LEAST_ROWS = 32, 1024
#: Rows handed over at once.
ROWS = 2048


class Block(Protocol):
    """A block of queries that looks for its rows."""

    def add(self, rows: pa.RecordBatch) -> None: ...

    def result(self) -> pa.RecordBatch: ...


def meet(rows: DataFrame, queries: DataFrame, held: int, start: Callable[[pa.Table], Block], schema: str) -> DataFrame:
    """Results of all blocks of at most about ``held`` queries, each after it has seen one share of the rows of its group.

    Both tables have the columns ``group`` and ``id`` (longs); rows of groups without a
    query are left out. ``start`` makes a block of its queries.
    """
    sizes = rows.groupBy("group").agg(F.count("*").alias("rows")).join(queries.groupBy("group").agg(F.count("*").alias("queries")), "group")
    blocks = F.ceil(F.col("queries") / held)
    sizes = sizes.select("group", blocks.alias("_blocks"), F.least(blocks * SPREAD, F.ceil(F.col("rows") / LEAST_ROWS)).alias("_shares"))

    def dealt(side: DataFrame, own: str, other: str, is_row: bool) -> DataFrame:
        """One copy of each record for every part of the other side."""
        at = F.pmod(F.xxhash64("id"), F.col(own))
        met = F.explode(F.sequence(F.lit(0).cast("long"), F.col(other) - 1))
        placed = side.join(sizes, "group").withColumn(own, at).withColumn(other, met)
        cell = F.xxhash64("group", "_blocks", "_shares").alias("_cell")
        return placed.select(cell, F.lit(is_row).alias("_is_row"), *[c for c in side.columns if c != "group"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cell, waiting, block = None, [], None
        for batch in batches:
            is_row = batch.column("_is_row").to_numpy(zero_copy_only=False)
            for at, size in zip(*group_bounds(batch.column("_cell").to_numpy() * 2 + is_row), strict=True):
                own = batch.column("_cell")[at].as_py()
                if own != cell:
                    if block:
                        yield block.result()
                    cell, waiting, block = own, [], None
                if not is_row[at]:
                    waiting.append(batch.slice(at, size))
                elif waiting:
                    block = block or start(pa.Table.from_batches(waiting).combine_chunks())
                    for i in range(at, at + size, ROWS):
                        block.add(batch.slice(i, min(ROWS, at + size - i)))
        if block:
            yield block.result()

    both = dealt(queries, "_blocks", "_shares", False).unionByName(dealt(rows, "_shares", "_blocks", True), allowMissingColumns=True)
    return both.repartition("_cell").sortWithinPartitions("_cell", "_is_row").mapInArrow(run, schema)
