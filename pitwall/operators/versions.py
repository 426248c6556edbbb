"""Versioned rows: keep the latest version of each key.

The raw results table is append-only: a result is loaded again when it is
corrected, and some loads repeat identically. The current table holds, per
key, the row with the greatest load time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_version(df: DataFrame, key, version: str) -> DataFrame:
    """One row per ``key``: the row with the greatest ``version``.

    Rows equal in key and version must be identical (then the choice does not
    matter). ``row_number() == 1`` lets Spark insert a partial group limit
    before the shuffle, so repeated versions are dropped map-side.
    """
    keys = [key] if isinstance(key, str) else list(key)
    w = Window.partitionBy(*keys).orderBy(F.col(version).desc_nulls_last())
    return df.withColumn("_version_rank", F.row_number().over(w)).where("_version_rank = 1").drop("_version_rank")


def merge_latest(current: DataFrame, batch: DataFrame, key, version: str) -> DataFrame:
    """Upsert ``batch`` into ``current``: per key keep the newest version of both.

    A newer version replaces an older one, an older version arriving late never
    replaces a newer one, and a repeated row changes nothing, so merging the
    same batch twice gives the same table.
    """
    return latest_version(current.unionByName(batch), key, version)
