"""Session helpers: where jobs write their outputs and checkpoints.

Jobs that write tables, models or streaming state put them under the shared
folder the cluster names in ``spark.checkpoint.dir``. Each call takes a fresh
sub-folder, so a job never overwrites or deletes anything it did not make in
the same run.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder.

    Read from ``spark.checkpoint.dir`` (or a checkpoint folder already set on
    the SparkContext) and registered there, so that ``DataFrame.checkpoint()``
    works in every job. When neither is set, a session on a single machine uses a
    folder under the SQL warehouse; on a cluster that is an error, as executors
    might not share it.
    """
    sc = spark.sparkContext
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = sc.getCheckpointDir()
    if not path:
        if sc.master != "local" and not sc.master.startswith("local["):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        path = warehouse.rstrip("/") + "/_pitwall_checkpoints"
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(path)
    return path.rstrip("/")


def new_output_dir(spark: SparkSession, job: str) -> str:
    """A fresh, unique output folder for one run of ``job`` under the shared folder."""
    return f"{shared_dir(spark)}/pitwall/{job}/{uuid.uuid4().hex}"


def recommended_settings(shuffle_partitions: int = 20000) -> dict[str, str]:
    """Session settings the jobs are designed around on a large cluster.

    Adaptive execution coalesces the many shuffle partitions down to about the
    advisory size and splits skewed join partitions; broadcasts stay behind
    Spark's size check; input splits stay near the advisory size.
    """
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(256 << 20),
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.shuffle.partitions": str(shuffle_partitions),
        "spark.sql.files.maxPartitionBytes": str(256 << 20),
        "spark.sql.autoBroadcastJoinThreshold": str(32 << 20),
        "spark.sql.session.timeZone": "UTC",
    }
