"""Saved models by name, where a newer one can take the place of an older.

A model is written to a folder of its own and then entered in the registry, a table
of names and folders. Loading a name gives the model entered last. Nothing is
overwritten, so a job that stops half-way leaves the earlier models in force.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from pitwall.operators.classifiers import TrainedModel
from pitwall.sources.current_table import path_exists

ENTRIES = "model string, folder string, version long"


def _entries(spark: SparkSession, root: str) -> dict[str, tuple[int, str]]:
    """The version and folder in force for each name."""
    if not path_exists(spark, f"{root}/registry"):
        return {}
    last = spark.read.schema(ENTRIES).json(f"{root}/registry").groupBy("model").agg(F.max(F.struct("version", "folder")).alias("last"))
    return {r.model: tuple(r["last"]) for r in last.collect()}


def publish(spark: SparkSession, root: str, models: Mapping[str, TrainedModel]) -> None:
    """Save the models below ``root``; from then on their names stand for them. All take effect together."""
    before, entries = _entries(spark, root), []
    for name, model in models.items():
        folder = f"{name}-{uuid.uuid4().hex}"
        model.save(f"{root}/{folder}")
        entries.append((name, folder, before.get(name, (0, ""))[0] + 1))
    if entries:
        spark.createDataFrame(entries, ENTRIES).coalesce(1).write.mode("append").json(f"{root}/registry")


def published(spark: SparkSession, root: str, name: str) -> TrainedModel:
    """The model that ``name`` stands for now."""
    entries = _entries(spark, root)
    if name not in entries:
        raise ValueError(f"no model named {name} below {root}")
    return TrainedModel.load(spark, f"{root}/{entries[name][1]}")
