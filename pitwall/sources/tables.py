"""Reading the raw race tables by name.

Every table is one parquet dataset named ``<data_dir>/<name>.parquet``. Readers
select columns by name, so Catalyst prunes the scan to what a job uses.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

RESULT_COLUMNS = (
    "resultId",
    "raceId",
    "driverId",
    "constructorId",
    "number",
    "grid",
    "position",
    "positionText",
    "positionOrder",
    "points",
    "laps",
    "time",
    "milliseconds",
    "fastestLap",
    "rank",
    "fastestLapTime",
    "fastestLapSpeed",
    "statusId",
    "loaded_at",
)

RACE_COLUMNS = ("raceId", "series_id", "year", "round", "circuitId", "name", "date", "time", "url")

DRIVER_COLUMNS = (
    "driverId",
    "driverRef",
    "number",
    "code",
    "forename",
    "surname",
    "dob",
    "nationality",
    "url",
)

UPLOAD_CELL_COLUMNS = (
    "grid",
    "laps",
    "year",
    "round",
    "driver_age",
    "driver_experience",
    "constructor_experience",
    "constructorId",
    "circuitId",
    "avg_grid_last_5_cat",
    "avg_finish_last_5_cat",
    "podium_finish",
)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def require_columns(df: DataFrame, columns: Iterable[str], what: str) -> None:
    """Refuse a table that lacks one of ``columns``, naming all that are missing."""
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"{what} lacks the columns {', '.join(missing)}")


def read_table(spark: SparkSession, data_dir: str, name: str, columns=None) -> DataFrame:
    """Read table ``name`` from ``data_dir``; ``columns`` narrows it by name."""
    df = spark.read.parquet(table_path(data_dir, name))
    if columns is not None:
        df = df.select(*columns)
    return df
