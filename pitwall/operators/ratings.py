"""Two-way ratings: what each entity and each of its settings add to an outcome, from all rows at once.

An outcome is modelled as mean + entity + setting, with a ridge penalty on both
effects. An entity's effect follows from the settings' effects, so only those are
searched for, by conjugate gradients: each step is one Spark job over the entities, and the driver
keeps one number per setting.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.sources.sinks import materialized

PENALTY = 10.0
#: The search ends when what is left unexplained has shrunk by this factor.
TOLERANCE, STEPS = 1e-11, 500


def two_way_ratings(rows: DataFrame, entity: str, setting: str, outcome: str, penalty: float = PENALTY) -> DataFrame:
    """``entity``, ``starts``, the mean outcome and ``expected``: the outcome to expect in an average setting.

    The effects minimise the squared errors plus ``penalty`` times the sum of all squared
    effects. Rows with a null in one of the three columns do not count. There may be
    some hundred thousand settings; entities and rows have no bound.
    """
    rows = rows.select(entity, setting, F.col(outcome).cast("double").alias("_y")).dropna()
    pairs = materialized(rows.groupBy(entity, setting).agg(F.count("*").alias("n"), F.sum("_y").alias("y")), "rating_pairs")
    settings = pairs.select(setting).distinct().toArrow().column(setting).combine_chunks().sort()
    size = len(settings)

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            place = pc.index_in(batch.column(setting), settings)
            yield pa.RecordBatch.from_arrays([batch.column(entity), place, batch.column("n"), batch.column("y")], [entity, "at", "n", "y"])

    kind = rows.schema[entity].dataType.simpleString()
    entities = pairs.mapInArrow(placed, f"`{entity}` {kind}, at int, n long, y double").groupBy(entity)
    entities = entities.agg(F.collect_list("at").alias("at"), F.collect_list("n").alias("n"), F.collect_list("y").alias("y"))
    entities = materialized(entities, "rating_entities").persist()

    def parts(batch: pa.RecordBatch) -> tuple[np.ndarray, ...]:
        """Entity, setting, rows and summed outcome of every pair in the batch."""
        owner = np.repeat(np.arange(batch.num_rows), pc.list_value_length(batch.column("at")).to_numpy())
        return owner, *(batch.column(c).flatten().to_numpy() for c in ("at", "n", "y"))

    def left_over(effects: np.ndarray, outcomes: float) -> np.ndarray:
        """Per setting, then over all rows, what the effects leave of the outcomes (0: of none) at the best entity effects."""

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros(size)
            for batch in batches:
                owner, at, n, y = parts(batch)
                rest = outcomes * y - n * (effects[-1] + effects[at])
                own = np.bincount(owner, rest, batch.num_rows) / (np.bincount(owner, n, batch.num_rows) + penalty)
                total += np.bincount(at, rest - n * own[owner], size)
            at = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total[at])], ["at", "rest"])

        found = entities.mapInArrow(run, "at long, rest double").groupBy("at").agg(F.sum("rest").alias("rest")).toArrow()
        out = np.zeros(size + 1)
        out[found.column("at").to_numpy()] = found.column("rest").to_numpy()
        out[-1] = out.sum()
        out[:-1] -= penalty * effects[:-1]
        return out

    # the last effect is the mean; frequent settings take shorter steps
    effects = np.zeros(size + 1)
    weight = np.zeros(size + 1)
    uses = pairs.groupBy(setting).agg(F.sum("n").alias("n")).toArrow()
    weight[pc.index_in(uses.column(setting), settings).to_numpy()] = uses.column("n").to_numpy()
    weight[-1] = weight.sum()
    weight[:-1] += penalty
    rest = left_over(effects, 1.0) if size else np.zeros(1)
    ahead = direction = rest / np.maximum(weight, 1)
    first = energy = rest @ ahead
    for _ in range(STEPS):
        if energy <= TOLERANCE**2 * first:
            break
        bent = -left_over(direction, 0.0)
        step = energy / (direction @ bent)
        effects, rest = effects + step * direction, rest - step * bent
        ahead = rest / weight
        energy, before = rest @ ahead, energy
        direction = ahead + energy / before * direction

    def rated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            owner, at, n, y = parts(batch)
            starts, total = (np.bincount(owner, x, batch.num_rows) for x in (n, y))
            own = np.bincount(owner, y - n * (effects[-1] + effects[at]), batch.num_rows) / (starts + penalty)
            columns = [batch.column(entity), *map(pa.array, (starts.astype(np.int64), total / np.maximum(starts, 1), effects[-1] + own))]
            yield pa.RecordBatch.from_arrays(columns, [entity, "starts", "mean", "expected"])

    return entities.mapInArrow(rated, f"`{entity}` {kind}, starts long, mean double, expected double")
