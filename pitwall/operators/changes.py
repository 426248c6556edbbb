"""Comparison of two states of one table, row by row and column by column."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def changed_rows(old: DataFrame, new: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """Rows that are in one table only, or differ in one of ``columns``; two nulls do not differ.

    ``key`` must be unique in each table. Returns ``key``, ``status`` (``added``,
    ``removed`` or ``changed``) and ``changed_columns``, the names of the differing
    columns in the order given (empty unless the status is ``changed``).
    """

    def side(table: DataFrame, name: str) -> DataFrame:
        return table.select(key, F.struct(*columns).alias(name))

    def differs(c: str):
        return ~F.col(f"_old.{c}").eqNullSafe(F.col(f"_new.{c}"))

    both = side(old, "_old").join(side(new, "_new"), key, "full")
    status = F.when(F.col("_old").isNull(), "added").when(F.col("_new").isNull(), "removed").otherwise("changed")
    differing = F.array_compact(F.array(*[F.when(differs(c), F.lit(c)) for c in columns]))
    names = F.when(status == "changed", differing).otherwise(F.array().cast("array<string>"))
    found = both.select(key, status.alias("status"), names.alias("changed_columns"))
    return found.where((F.col("status") != "changed") | (F.size("changed_columns") > 0))
