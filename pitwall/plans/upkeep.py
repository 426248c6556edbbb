"""Upkeep of training data: which feature rows have gone stale since they were computed.

A late or corrected result changes more than its own row. It also moves the
experience and the form of later rows of the same driver and constructor, so
the feature table is computed for both states of the results and compared.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.config import FEATURE_COLUMNS
from pitwall.operators.changes import changed_rows
from pitwall.plans.prepare import RaceTables, feature_table_frame

#: Training data is taken to date from the start of this day, on the clock of ``loaded_at``.
TRAINED_ON = "2026-07-01 00:00:00"


def stale_rows(t: RaceTables, as_of: str = TRAINED_ON) -> DataFrame:
    """Feature rows that results loaded from ``as_of`` on have added, removed or changed.

    Races, drivers and constructors count as they are now in both states.
    """
    before = F.col("loaded_at").cast("timestamp_ntz") < F.lit(as_of).cast("timestamp_ntz")
    old = feature_table_frame(replace(t, results=t.results.where(before)))
    return changed_rows(old, feature_table_frame(t), "resultId", FEATURE_COLUMNS)


def stale_feature_rows(spark: SparkSession, data_dir: str, as_of: str = TRAINED_ON) -> DataFrame:
    """Training rows that new, late or corrected results have made stale since ``as_of``."""
    return stale_rows(RaceTables.load(spark, data_dir), as_of)
