"""A table of current versions, upserted merge by merge.

Without a transactional table format, each merge writes a complete new
snapshot folder ``<root>/merge=<n>``: the previous snapshot merged with the
batch (latest version per key). Merge numbers run 0, 1, 2, ... (a streaming
query uses its batch id), so a merge that is run again finds its snapshot
already written and changes nothing, and a reader picks the snapshot it wants.
Snapshots are never deleted by the table, as each may be read by someone else.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pitwall.operators.versions import latest_version, merge_latest


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, on any file system Spark can reach."""
    p, fs = _fs(spark, path)
    return bool(fs.exists(p))


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Paths matching a glob ``pattern``, sorted."""
    p, fs = _fs(spark, pattern)
    found = fs.globStatus(p)
    return sorted(str(s.getPath().toString()) for s in (found or []))


class CurrentTable:
    """Latest version per ``key`` (by ``version`` column), stored as numbered parquet snapshots.

    A merge writes into a fresh attempt folder; the snapshot of merge ``n`` is
    its first attempt that finished (has ``_SUCCESS``), so an attempt cut off by
    a lost executor or a stopped query is simply ignored.
    """

    def __init__(self, spark: SparkSession, root: str, key, version: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.key = [key] if isinstance(key, str) else list(key)
        self.version = version

    def _merge_dir(self, merge_no: int) -> str:
        return f"{self.root}/merge={merge_no:09d}"

    def snapshot_path(self, merge_no: int) -> str | None:
        done = glob_paths(self.spark, self._merge_dir(merge_no) + "/attempt=*/_SUCCESS")
        return done[0].rsplit("/", 1)[0] if done else None

    def latest(self) -> int | None:
        """Number of the newest finished merge, or None before the first."""
        done = glob_paths(self.spark, f"{self.root}/merge=*/attempt=*/_SUCCESS")
        nums = [int(p.split("/merge=")[1].split("/")[0]) for p in done]
        return max(nums) if nums else None

    def has_snapshot(self, merge_no: int) -> bool:
        return self.snapshot_path(merge_no) is not None

    def read(self, merge_no: int) -> DataFrame:
        path = self.snapshot_path(merge_no)
        if path is None:
            raise RuntimeError(f"merge {merge_no} is missing under {self.root}")
        return self.spark.read.parquet(path)

    def merge(self, batch: DataFrame, merge_no: int) -> None:
        """Upsert ``batch`` as merge ``merge_no``; a merge already written is left as it is.

        Merge ``n`` builds on snapshot ``n - 1``, so merges must be applied in order.
        """
        import uuid

        if self.has_snapshot(merge_no):
            return
        if merge_no > 0:
            previous = self.read(merge_no - 1)
            merged = merge_latest(previous, batch.select(*previous.columns), self.key, self.version)
        else:
            merged = latest_version(batch, self.key, self.version)
        merged.write.mode("errorifexists").parquet(f"{self._merge_dir(merge_no)}/attempt={uuid.uuid4().hex}")
