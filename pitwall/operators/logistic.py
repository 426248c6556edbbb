"""Logistic regression with an L2 penalty, fitted by Newton's method.

Each step is one Spark job: the tasks add up the loss, its slope and its curvature over
their rows, and the driver solves for the next weights. These sums have a fixed size, the square of the
number of weights, however many rows there are. A category is one look-up in a row,
not a block of zeros. A few steps reach the only optimum.
"""

from __future__ import annotations

import json
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from pitwall.operators.preprocessing import Preprocessing, model_arrays, model_inputs
from pitwall.sources.sinks import materialized

#: Half of this, times the squared norm of the weights, is added to the summed log loss.
PENALTY = 1.0
#: The fit ends with a step that moves no weight by more than this; the next one would be about its square.
LAST_STEP, MOST_STEPS = 1e-6, 100
#: Sums that are added up in one place; more are first added up in groups.
SUMS = 64


def _margins(weights: np.ndarray, starts: np.ndarray, numbers: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """Log odds of each row. ``weights`` begins with the intercept, ``starts`` has where each categorical feature begins."""
    total = weights[0] + numbers @ weights[1 : starts[0]]
    for code, start, end in zip(codes.T, starts, starts[1:], strict=False):
        total += np.append(weights[start:end], 0.0)[code]  # -1, not in the vocabulary, takes the 0
    return total


def _sums(rows: Iterator[Row], weights: np.ndarray, starts: np.ndarray) -> Iterator[np.ndarray]:
    """Rows, ones and loss, then the slope for each weight, then the curvature for each pair of weights."""
    size, width = len(weights), int(starts[0])
    counts, slope, curve = np.zeros(3), np.zeros(size), np.zeros((size, size))
    for row in rows:
        labels = np.frombuffer(row.labels, np.int8)
        numbers = np.frombuffer(row.numbers).reshape(len(labels), -1)
        codes = np.frombuffer(row.codes, np.int32).reshape(len(labels), -1)
        margin = _margins(weights, starts, numbers, codes)
        share = 1 / (1 + np.exp(-margin))
        off, bend = share - labels, share * (1 - share)
        counts += len(labels), labels.sum(), (np.logaddexp(0, margin) - labels * margin).sum()
        plain = np.hstack([np.ones((len(labels), 1)), numbers])
        bent = (plain * bend[:, None]).T.copy()
        slope[:width] += off @ plain
        curve[:width, :width] += bent @ plain
        spans = [(code + 1, slice(a, b), b - a + 1) for code, a, b in zip(codes.T.astype(np.int64), starts, starts[1:], strict=False)]
        for i, (code, own, n) in enumerate(spans):
            slope[own] += np.bincount(code, off, n)[1:]
            curve[:width, own] += [np.bincount(code, x, n)[1:] for x in bent]
            for other, its, m in spans[:i]:
                curve[its, own] += np.bincount(other * n + code, bend, m * n).reshape(m, n)[1:, 1:]
    places = np.arange(width, size)
    curve[places, places] = curve[0, width:]  # an indicator is its own square
    yield np.concatenate([counts, slope, np.triu(curve).ravel()])


@dataclass
class LogisticRegression:
    """Fitted weights that score feature rows: the intercept, the scaled numbers, then each category."""

    prep: Preprocessing
    weights: list[float]

    @property
    def starts(self) -> np.ndarray:
        return np.cumsum([1 + len(self.prep.stats), *(len(x) for x in self.prep.vocab.values())])

    def score(self, df: DataFrame, key: str) -> DataFrame:
        """``key``, class-1 ``probability`` and ``prediction`` (1 when probability > 0.5)."""
        prep, weights, starts = self.prep, np.array(self.weights), self.starts

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                with np.errstate(over="ignore"):
                    share = 1 / (1 + np.exp(-_margins(weights, starts, *model_arrays(prep, batch))))
                yield pa.RecordBatch.from_arrays([batch.column(key), pa.array(share)], [key, "probability"])

        kind = df.schema[key].dataType.simpleString()
        scored = model_inputs(df, prep, key).mapInArrow(run, f"`{key}` {kind}, probability double")
        return scored.withColumn("prediction", (F.col("probability") > 0.5).cast("int"))

    def save(self, path: str, spark: SparkSession) -> None:
        meta = json.dumps({"weights": self.weights})
        spark.createDataFrame([(meta,)], "meta string").coalesce(1).write.mode("errorifexists").json(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str, prep: Preprocessing) -> "LogisticRegression":
        return cls(prep, **json.loads(spark.read.json(path).first()["meta"]))


def fit_logistic_regression(rows: DataFrame, prep: Preprocessing, label: str) -> LogisticRegression:
    """Minimise the summed log loss of the 0 or 1 column ``label`` plus the penalty, which spares the intercept.

    Rows with a null label are left out. With one class only, every row scores that class; without rows, 0.5.
    """
    given = model_inputs(rows.where(F.col(label).isNotNull()), prep, label)

    def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b for b in batches if b.num_rows):
            numbers, codes = model_arrays(prep, batch)
            columns = numbers, codes.astype(np.int32), np.asarray(batch.column(label), float).astype(np.int8)
            yield pa.RecordBatch.from_arrays([pa.array([x.tobytes()], pa.binary()) for x in columns], ["numbers", "codes", "labels"])

    blocks = materialized(given.mapInArrow(coded, "numbers binary, codes binary, labels binary"), "logistic_regression").rdd
    depth = 1 if blocks.getNumPartitions() <= SUMS else 2
    model = LogisticRegression(prep, [0.0] * (1 + prep.width))
    starts, size = model.starts, 1 + prep.width
    penalty = np.r_[0.0, np.full(size - 1, PENALTY)]

    def measured(weights: np.ndarray) -> tuple[float, float, float, np.ndarray, np.ndarray]:
        found = blocks.mapPartitions(lambda part: _sums(part, weights, starts)).treeReduce(np.add, depth)
        (n, ones, loss), slope, upper = found[:3], found[3 : 3 + size], found[3 + size :].reshape(size, size)
        curve = upper + np.triu(upper, 1).T + np.diag(penalty)
        return n, ones, loss + (penalty * weights**2).sum() / 2, slope + penalty * weights, curve

    weights = np.zeros(size)
    n, ones, loss, slope, curve = measured(weights)
    if ones in (0, n):
        model.weights[0] = 0.0 if not n else math.inf if ones else -math.inf
        return model
    for _ in range(MOST_STEPS):
        step = np.linalg.solve(curve, slope)
        if abs(step).max() <= LAST_STEP:
            weights = weights - step
            break
        found = measured(weights - step)
        while found[2] > loss + 1e-9 * abs(loss):  # too far: the loss has risen
            step = step / 2
            found = measured(weights - step)
        weights, (_, _, loss, slope, curve) = weights - step, found
    model.weights = weights.tolist()
    return model
