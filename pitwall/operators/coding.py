"""Feature rows as small whole numbers, on which trees search their cuts.

Each number is cut into a bounded number of ranges that hold about equally many fit
rows, and a row keeps the range it lies in; each category keeps its place in the vocabulary.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.operators.preprocessing import SCALED_SUFFIX, Preprocessing, model_arrays

#: Ranges that each number is cut into for the search.
RANGES = 256


def value_ranges(inputs: DataFrame, prep: Preprocessing) -> list[list[float]]:
    """Upper ends of all ranges of each number but the last, from the model inputs of the fit rows."""
    if not prep.stats:
        return []
    shares = [i / RANGES for i in range(1, RANGES)]
    ends = inputs.agg(*[F.percentile_approx(f"{c}{SCALED_SUFFIX}", shares, 100 * RANGES) for c in prep.stats]).first()
    return [sorted(set(x or [])) for x in ends]


def row_codes(prep: Preprocessing, ranges: Sequence[Sequence[float]], rows: pa.Table | pa.RecordBatch) -> np.ndarray:
    """The range of each number and the place of each category (0: not in the vocabulary), one line per row."""
    numbers, categories = model_arrays(prep, rows)
    places = [np.searchsorted(ends, x) for ends, x in zip(ranges, numbers.T, strict=True)]
    return np.stack([*places, *(categories.T + 1)], 1).astype(np.int32)
