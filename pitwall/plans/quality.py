"""Typed tables, the current results table and data-quality reports over the raw race tables.

These jobs keep the inputs of the prepare job honest: they type the raw
tables, merge result versions into the current table, and report nulls and
tokens, orphan keys, reloaded and late results, and per-race, per-grid,
per-driver and per-constructor summaries of the current results.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.config import NULL_TOKEN, PODIUM_THRESHOLD
from pitwall.plans.prepare import current_results, null_tokens
from pitwall.session import new_output_dir
from pitwall.sources.current_table import CurrentTable
from pitwall.sources.sinks import stored
from pitwall.sources.tables import RESULT_COLUMNS, read_table
from pitwall.sources.typed import typed_drivers, typed_races, typed_results

SECONDS_PER_DAY = 86400


def results_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the typed results table (every row and version kept)."""
    return stored(spark, typed_results(read_table(spark, data_dir, "results")), "results_typed")


def drivers_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the typed drivers table."""
    return stored(spark, typed_drivers(read_table(spark, data_dir, "drivers")), "drivers_typed")


def races_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the typed races table."""
    return stored(spark, typed_races(read_table(spark, data_dir, "races")), "races_typed")


def results_current(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Upsert the raw results into a current results table and return it.

    The table keeps, per resultId, the row with the latest ``loaded_at``, raw
    values unchanged. Running the same merge again leaves it unchanged.
    """
    table = CurrentTable(spark, root or new_output_dir(spark, "results_current"), "resultId", "loaded_at")
    table.merge(read_table(spark, data_dir, "results", RESULT_COLUMNS), 0)
    return table.read(0)


def results_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per column of raw results: rows, SQL nulls and exact ``\\N`` cells, in one pass."""
    df = read_table(spark, data_dir, "results", RESULT_COLUMNS)
    text = {f.name for f in df.schema if f.dataType.simpleString() == "string"}
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for c in RESULT_COLUMNS:
        aggs.append(F.count_if(F.col(c).isNull()).alias(f"_null_{c}"))
        token = F.count_if(F.col(c) == F.lit(NULL_TOKEN)) if c in text else F.lit(0).cast("long")
        aggs.append(token.alias(f"_token_{c}"))
    one = df.agg(*aggs)
    cells = F.array(
        *[
            F.struct(F.lit(c).alias("column"), F.col(f"_null_{c}").alias("n_null"), F.col(f"_token_{c}").alias("n_token"))
            for c in RESULT_COLUMNS
        ]
    )
    return one.select(F.col("_rows").alias("rows"), F.inline(cells)).select(
        "column", "rows", F.col("n_null").cast("long"), F.col("n_token").cast("long")
    )


def _current(spark: SparkSession, data_dir: str, columns) -> DataFrame:
    cols = list(dict.fromkeys(("resultId", "loaded_at", *columns)))
    return null_tokens(current_results(read_table(spark, data_dir, "results", cols)))


def orphan_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current results whose race, driver or (non-null) constructor matches no dimension row."""
    cur = _current(spark, data_dir, ("raceId", "driverId", "constructorId"))
    races = read_table(spark, data_dir, "races", ["raceId"]).distinct().withColumn("_race", F.lit(True))
    drivers = read_table(spark, data_dir, "drivers", ["driverId"]).distinct().withColumn("_driver", F.lit(True))
    teams = read_table(spark, data_dir, "constructors", ["constructorId"]).distinct().withColumn("_team", F.lit(True))
    flagged = cur.join(races, "raceId", "left").join(drivers, "driverId", "left").join(teams, "constructorId", "left")
    checks = F.array(
        F.when(F.col("_race").isNull(), F.lit("race")),
        F.when(F.col("_driver").isNull(), F.lit("driver")),
        F.when(F.col("constructorId").isNotNull() & F.col("_team").isNull(), F.lit("constructor")),
    )
    return (
        flagged.select("resultId", "raceId", "driverId", "constructorId", F.explode(F.filter(checks, lambda x: x.isNotNull())).alias("check"))
        .select("resultId", "check", "raceId", "driverId", "constructorId")
    )


def result_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Results loaded more than once: rows, distinct versions, first and last load, and whether values changed."""
    df = read_table(spark, data_dir, "results", RESULT_COLUMNS)
    payload = F.struct(*[c for c in RESULT_COLUMNS if c not in ("resultId", "loaded_at")])
    return (
        df.groupBy("resultId")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count_distinct("loaded_at").alias("n_versions"),
            F.min("loaded_at").alias("first_loaded_at"),
            F.max("loaded_at").alias("last_loaded_at"),
            F.min(payload).alias("_lo"),
            F.max(payload).alias("_hi"),
        )
        .where("n_rows > 1")
        .select(
            "resultId",
            "n_rows",
            "n_versions",
            "first_loaded_at",
            "last_loaded_at",
            (~F.col("_lo").eqNullSafe(F.col("_hi"))).alias("changed"),
        )
    )


def late_results(spark: SparkSession, data_dir: str, days: int = 7) -> DataFrame:
    """Current results loaded more than ``days`` days after race day (00:00), with whole days late.

    Load times are wall-clock times without a zone, compared with race day at
    00:00 on the same clock.
    """
    cur = _current(spark, data_dir, ("raceId",))
    races = typed_races(read_table(spark, data_dir, "races")).select("raceId", F.col("date").alias("race_date"))
    late = F.timestamp_diff("MICROSECOND", F.col("race_date").cast("timestamp_ntz"), F.col("loaded_at").cast("timestamp_ntz"))
    days_late = late / (SECONDS_PER_DAY * 1_000_000)
    return (
        cur.join(races, "raceId", "inner")
        .where(F.col("race_date").isNotNull() & (days_late > days))
        .select("resultId", "raceId", "race_date", "loaded_at", F.floor(days_late).cast("long").alias("days_late"))
    )


def race_entrant_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per race: current results entered, classified and in the top three (zeros for races without results)."""
    cur = _current(spark, data_dir, ("raceId", "position", "positionOrder"))
    per_race = cur.groupBy("raceId").agg(
        F.count(F.lit(1)).alias("entrants"),
        F.count("position").alias("classified"),
        F.count_if(F.col("positionOrder") <= PODIUM_THRESHOLD).alias("podium"),
    )
    races = read_table(spark, data_dir, "races", ["raceId", "year", "round"])
    return races.join(per_race, "raceId", "left").select(
        "raceId",
        "year",
        "round",
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ("entrants", "classified", "podium")],
    )


def podium_rate_by_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per starting position: current results, podiums and podium rate."""
    cur = _current(spark, data_dir, ("grid", "positionOrder"))
    return cur.groupBy("grid").agg(
        F.count(F.lit(1)).alias("entries"),
        F.count_if(F.col("positionOrder") <= PODIUM_THRESHOLD).alias("podiums"),
    ).select("grid", "entries", "podiums", (F.col("podiums") / F.col("entries")).alias("rate"))


def _with_year(spark: SparkSession, data_dir: str, columns) -> DataFrame:
    cur = _current(spark, data_dir, ("raceId", *columns))
    return cur.join(read_table(spark, data_dir, "races", ["raceId", "year"]), "raceId", "inner")


def driver_season_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per driver and season: starts, wins, podiums, points and best finish."""
    df = _with_year(spark, data_dir, ("driverId", "positionOrder", "points"))
    return df.groupBy("driverId", "year").agg(
        F.count(F.lit(1)).alias("starts"),
        F.count_if(F.col("positionOrder") == 1).alias("wins"),
        F.count_if(F.col("positionOrder") <= PODIUM_THRESHOLD).alias("podiums"),
        F.sum("points").cast("double").alias("points"),
        F.min("positionOrder").alias("best"),
    )


def constructor_season_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per constructor and season: car entries, races entered and distinct drivers."""
    df = _with_year(spark, data_dir, ("driverId", "constructorId")).where(F.col("constructorId").isNotNull())
    return df.groupBy("constructorId", "year").agg(
        F.count(F.lit(1)).alias("entries"),
        F.count_distinct("raceId").alias("races"),
        F.count_distinct("driverId").alias("drivers"),
    )
