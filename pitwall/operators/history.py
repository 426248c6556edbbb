"""History features of entities: how many rows came before, and means over the last few.

* :func:`recent_history` serves entities whose history stays short however much
  data there is, such as a driver's career. All counts and means come from
  windows over the entity, which share one shuffle.
* :func:`earlier_rows` serves entities that may hold a large share of all rows,
  such as a constructor that enters every race. No task sees a whole entity:
  rows are counted per time slot and range of a second key, running sums over
  these counts say how many rows lie before each range, and only the rows of one
  range are numbered together.

Rows with a null entity get null outputs, as a null entity has no history.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Values of the second order key that are numbered together.
RANGE_WIDTH = 4096


def _ascending(columns: Sequence[str]) -> list[Column]:
    return [F.col(c).asc_nulls_last() for c in columns]


def recent_history(
    df: DataFrame,
    entity: str,
    key: str,
    counts: Mapping[str, Sequence[str]],
    means: Mapping[str, tuple[str, Sequence[str], int, int]],
) -> DataFrame:
    """Add counts of an entity's earlier rows and means over frames of its rows.

    ``counts[name]`` is the order, by which the entity's rows are numbered from 0.
    ``means[name] = (value, order, start, end)`` averages the rows ``start..end``
    relative to the current one (``-4, 0`` is the row and its four predecessors);
    nulls take a place in the frame but are left out of the mean. Orders are
    ascending with nulls last and end with ``key``, which is unique.
    """
    # rows without an entity are split by key, so that they never meet in one task
    rows = df.withColumn("_alone", F.when(F.col(entity).isNull(), F.col(key)))
    own = Window.partitionBy(entity, "_alone")
    known = F.col(entity).isNotNull()
    found = {name: (F.row_number().over(own.orderBy(*_ascending(order))) - 1).cast("long") for name, order in counts.items()}
    for name, (value, order, start, end) in means.items():
        found[name] = F.avg(value).over(own.orderBy(*_ascending(order)).rowsBetween(start, end)).cast("double")
    return rows.withColumns({name: F.when(known, c) for name, c in found.items()}).drop("_alone")


def earlier_rows(
    df: DataFrame, entity: str, slot: Sequence[str], second: str, key: str, name: str, width: int = RANGE_WIDTH
) -> DataFrame:
    """Add ``name``: the number of the entity's rows before each row.

    Rows are in the order of the ``slot`` columns, then ``second`` (a whole
    number), then the unique ``key``, all ascending with nulls last. An entity
    must have a bounded number of slots, such as the race weekends of all seasons.
    """
    flags = {f"_null_{c}": F.col(c).isNull() for c in slot}
    values = {f"_value_{c}": F.coalesce(F.col(c), F.lit(0)) for c in slot}
    slots = [x for c in slot for x in (f"_null_{c}", f"_value_{c}")]
    last = F.lit((1 << 63) - 1)
    part = F.when(F.col(entity).isNull(), F.xxhash64(key)).otherwise(F.coalesce(F.floor(F.col(second) / width), last))
    rows = df.withColumns({**flags, **values, "_range": part}).drop(*slot)  # the slots hold them already

    ranges = rows.where(F.col(entity).isNotNull()).groupBy(entity, *slots, "_range").agg(F.count("*").alias("_rows"))
    whole = ranges.groupBy(entity, *slots).agg(F.sum("_rows").alias("_rows"))

    def before(window) -> Column:
        return F.coalesce(F.sum("_rows").over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))

    earlier_slots = whole.select(entity, *slots, before(Window.partitionBy(entity).orderBy(*slots)).alias("_earlier_slots"))
    earlier = ranges.withColumn("_earlier_ranges", before(Window.partitionBy(entity, *slots).orderBy("_range")))
    earlier = earlier.join(earlier_slots, [entity, *slots]).select(
        entity, *slots, "_range", (F.col("_earlier_slots") + F.col("_earlier_ranges")).alias("_earlier")
    )
    inside = F.row_number().over(Window.partitionBy(entity, *slots, "_range").orderBy(*_ascending([second, key]))) - 1
    # Numbered before the join, the rows are already in its order and need no second sort.
    found = rows.withColumn("_inside", inside).join(earlier, [entity, *slots, "_range"], "left")
    given = {c: F.when(~F.col(f"_null_{c}"), F.col(f"_value_{c}")) for c in slot}
    given[name] = (F.col("_earlier") + F.col("_inside")).cast("long")
    return found.withColumns(given).select(*df.columns, name)
