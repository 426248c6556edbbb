"""Vectors of whole numbers as Arrow columns and NumPy matrices."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def usable(vector: str) -> Column:
    """Whether a vector and all of its components are neither null nor infinite nor NaN."""
    return F.coalesce(F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))), F.lit(False))


def in_parts(vector: str, parts: int) -> Column:
    """Each component as a whole number of ``parts``-ths, rounded down."""
    return F.transform(vector, lambda x: F.floor(x.cast("double") * parts))


def width(*tables: DataFrame) -> int:
    """Components of the longest ``vector``, at least 1."""
    return max([1, *(t.agg(F.max(F.size("vector"))).first()[0] or 1 for t in tables)])


def matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """One row per vector, shorter ones filled up with zeros."""
    sizes = np.diff(vectors.offsets.to_numpy())
    out = np.zeros((len(vectors), width))
    out[np.arange(width) < sizes[:, None]] = vectors.flatten().to_numpy(zero_copy_only=False)
    return out


class Best:
    """The ``k`` rows with the highest scores for each of ``n`` slots; equal scores go to the smaller id."""

    def __init__(self, n: int, k: int):
        self.score = np.full((n, k), -np.inf)
        self.found = np.full((n, k), -1)

    def least(self) -> np.ndarray:
        """The score from which on a row may enter each slot."""
        return self.score[:, -1]

    def offer(self, slot: np.ndarray, ids: np.ndarray, score: np.ndarray) -> None:
        """Take rows into slots; of rows with one id the best score counts."""
        k, touched = self.score.shape[1], np.unique(slot)
        slot = np.r_[slot, np.repeat(touched, k)]
        ids = np.r_[ids, self.found[touched].ravel()]
        score = np.r_[score, self.score[touched].ravel()]
        order = np.lexsort((-score, ids, slot))
        slot, ids, score = slot[order], ids[order], score[order]
        once = np.r_[True, (slot[1:] != slot[:-1]) | (ids[1:] != ids[:-1])][: len(slot)] & (score > -np.inf)
        slot, ids, score = slot[once], ids[once], score[once]
        order = np.lexsort((ids, -score, slot))
        slot, ids, score = slot[order], ids[order], score[order]
        place = np.arange(len(slot)) - np.searchsorted(slot, slot)
        top = place < k
        self.score[slot[top], place[top]] = score[top]
        self.found[slot[top], place[top]] = ids[top]
