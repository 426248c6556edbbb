"""Streams of sorted rows cut into whole groups, so that one task handles many groups per NumPy call."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def grouped(df: DataFrame, group: str) -> DataFrame:
    """Rows dealt and sorted by ``group``, as :func:`whole_groups` needs them."""
    return df.repartition(group).sortWithinPartitions(group)


def whole_groups(batches: Iterable[pa.RecordBatch], group: str) -> Iterator[pa.Table]:
    """Tables that hold only whole groups; the last group of a batch waits for its other rows."""
    waiting: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(group).to_numpy(zero_copy_only=False)
        last = int(np.searchsorted(keys, keys[-1], "left"))
        if waiting and waiting[-1].column(group)[-1].as_py() != keys[0]:
            yield pa.Table.from_batches(waiting)
            waiting = []
        if last:
            yield pa.Table.from_batches([*waiting, batch.slice(0, last)])
            waiting = []
        waiting.append(batch.slice(last))
    if waiting:
        yield pa.Table.from_batches(waiting)


def group_bounds(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First row and size of each group of equal neighbours."""
    starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]]) if len(keys) else np.zeros(0, np.int64)
    return starts, np.diff(np.r_[starts, len(keys)])


def column(table: pa.Table, name: str) -> pa.Array:
    """A column as one array."""
    return pa.concat_arrays(table.column(name).chunks)
