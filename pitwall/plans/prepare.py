"""The prepare job: from raw race tables to the labelled feature table.

For each current result it answers: how old was the driver, how experienced
were the driver and the constructor, what was the driver's recent form, and did
the car finish in the top three? The steps are

1. merge result versions into the current results (latest ``loaded_at``);
2. left-join season, round and circuit (races) and birth date (drivers), and
   the constructor key (which adds no column and drops no row);
3. derive the label, the age, both experience counts and both rolling means
   over every current result, before anything is dropped (dropping first would
   change the history);
4. band the means and drop rows missing any of the 12 columns.

Dimension joins are left to the planner, which broadcasts a table only while its
size check allows and otherwise shuffles.
"""

from __future__ import annotations

from dataclasses import dataclass, fields

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.config import (
    BAND_EDGES,
    FEATURE_COLUMNS,
    FINISH_BAND_LABELS,
    FORM_WINDOW,
    GRID_BAND_LABELS,
    LABEL,
    PODIUM_THRESHOLD,
)
from pitwall.functions.bands import band_right_closed
from pitwall.functions.parsing import age_in_years, null_token, parse_ymd_date
from pitwall.operators.history import earlier_rows, recent_history
from pitwall.operators.versions import latest_version
from pitwall.session import new_output_dir
from pitwall.sources.sinks import materialized, read_csv
from pitwall.sources.tables import read_table
from pitwall.sources.typed import typed_raw

# Columns of the current results that the feature job uses.
_RESULT_FIELDS = ("resultId", "raceId", "driverId", "constructorId", "grid", "laps", "positionOrder")


@dataclass(frozen=True)
class RaceTables:
    """The raw tables the prepare job reads."""

    results: DataFrame
    races: DataFrame
    drivers: DataFrame
    constructors: DataFrame

    @classmethod
    def load(cls, spark: SparkSession, data_dir: str) -> "RaceTables":
        return cls(
            results=read_table(spark, data_dir, "results"),
            races=read_table(spark, data_dir, "races"),
            drivers=read_table(spark, data_dir, "drivers"),
            constructors=read_table(spark, data_dir, "constructors"),
        )

    @classmethod
    def from_csv(cls, spark: SparkSession, folder: str) -> "RaceTables":
        """The same tables from CSV files with a header, each in a folder of its name."""
        return cls(*(typed_raw(read_csv(spark, f"{folder}/{f.name}")) for f in fields(cls)))


def null_tokens(df: DataFrame) -> DataFrame:
    """Every string column with exact ``\\N`` text turned into null."""
    return df.select(
        *[null_token(f.name).alias(f.name) if f.dataType.simpleString() == "string" else F.col(f.name) for f in df.schema]
    )


def current_results(results: DataFrame) -> DataFrame:
    """The latest loaded version of every result, raw values kept."""
    return latest_version(results, "resultId", "loaded_at")


def podium_label(position_order, threshold: int = PODIUM_THRESHOLD):
    """1 when the finishing order is at most ``threshold``, else 0; a missing order gives 0."""
    c = F.col(position_order) if isinstance(position_order, str) else position_order
    return F.when(c <= threshold, F.lit(1)).otherwise(F.lit(0)).cast("int")


def birth_dates(drivers: DataFrame) -> DataFrame:
    """``driverId`` and the parsed birth date (null when not a real year-month-day date)."""
    return drivers.select("driverId", parse_ymd_date(null_token("dob")).alias("dob"))


def race_keys(races: DataFrame) -> DataFrame:
    return races.select("raceId", "year", "round", "circuitId")


def dated_results(t: RaceTables, wanted=_RESULT_FIELDS) -> DataFrame:
    """Current results with year, round and circuit of their race."""
    cur = null_tokens(current_results(t.results).select(*dict.fromkeys(("resultId", *wanted))))
    return cur.join(race_keys(t.races), "raceId", "left")


def race_context(t: RaceTables, extra=_RESULT_FIELDS) -> DataFrame:
    """Current results with year, round, circuit and birth date attached by left joins."""
    team_keys = t.constructors.select("constructorId")
    return dated_results(t, extra).join(birth_dates(t.drivers), "driverId", "left").join(team_keys, "constructorId", "left")


def driver_history(rows: DataFrame, finish_frame: tuple[int, int] = (-(FORM_WINDOW - 1), 0)) -> DataFrame:
    """Add what a driver's own earlier results say.

    driver_experience: driver's rows earlier in (year, round, resultId).
    avg_grid_last_5 / avg_finish_last_5: in (year, round, constructorId, resultId),
    means of grid over the row and its 4 predecessors and of positionOrder over
    ``finish_frame``.
    """
    form = ("year", "round", "constructorId", "resultId")
    return recent_history(
        rows,
        "driverId",
        "resultId",
        {"driver_experience": ("year", "round", "resultId")},
        {
            "avg_grid_last_5": ("grid", form, -(FORM_WINDOW - 1), 0),
            "avg_finish_last_5": ("positionOrder", form, *finish_frame),
        },
    )


def constructor_history(rows: DataFrame) -> DataFrame:
    """Add constructor_experience: constructor's rows earlier in (year, round, driverId, resultId)."""
    return earlier_rows(rows, "constructorId", ("year", "round"), "driverId", "resultId", "constructor_experience")


def with_history(ctx: DataFrame, finish_frame: tuple[int, int] = (-(FORM_WINDOW - 1), 0), columns=("*",)) -> DataFrame:
    """Add experience counts and rolling means over every row of ``ctx``.

    ``columns`` are taken after the driver's history; fewer and shorter ones leave less to store and shuffle.
    """
    # The constructor step reads its input twice (counts, then rows); storing the input once
    # keeps the version merge, the joins and the driver windows from running again.
    return constructor_history(materialized(driver_history(ctx, finish_frame).select(*columns), "driver_history"))


def feature_rows(t: RaceTables, include_current_finish: bool = True) -> DataFrame:
    """The 12 feature columns for every current result, before incomplete rows are dropped."""
    frame = (-(FORM_WINDOW - 1), 0) if include_current_finish else (-FORM_WINDOW, -1)
    columns = (
        "resultId",
        "driverId",
        "grid",
        "laps",
        "year",
        "round",
        age_in_years("year", "dob").alias("driver_age"),
        "driver_experience",
        "constructorId",
        "circuitId",
        band_right_closed("avg_grid_last_5", BAND_EDGES, GRID_BAND_LABELS).alias("avg_grid_last_5_cat"),
        band_right_closed("avg_finish_last_5", BAND_EDGES, FINISH_BAND_LABELS).alias("avg_finish_last_5_cat"),
        podium_label("positionOrder").alias(LABEL),
    )
    return with_history(race_context(t).drop("raceId"), frame, columns).select("resultId", *FEATURE_COLUMNS)


def drop_incomplete(rows: DataFrame) -> DataFrame:
    return rows.na.drop(how="any", subset=list(FEATURE_COLUMNS))


def feature_table_frame(t: RaceTables, include_current_finish: bool = True) -> DataFrame:
    """One labelled row per current result whose 12 features are all present."""
    return drop_incomplete(feature_rows(t, include_current_finish))


def incomplete_rows_frame(t: RaceTables) -> DataFrame:
    """Current results that the feature table drops, with the names of their missing columns."""
    rows = feature_rows(t)
    names = F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in FEATURE_COLUMNS])
    return (
        rows.where(" OR ".join(f"`{c}` IS NULL" for c in FEATURE_COLUMNS))
        .select("resultId", F.filter(names, lambda x: x.isNotNull()).alias("missing"))
    )


# ---------------------------------------------------------------------------
# Jobs over a folder of raw tables: each takes (spark, data_dir).


def _race_tables(spark: SparkSession, data_dir: str) -> RaceTables:
    return RaceTables.load(spark, data_dir)


def race_context_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each current result with season, round, circuit and the driver's birth date."""
    ctx = race_context(_race_tables(spark, data_dir), extra=("raceId", "driverId", "constructorId"))
    return ctx.select("resultId", "raceId", "driverId", "constructorId", "year", "round", "circuitId", "dob")


def podium_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Podium label (top three) of each current result; a missing order counts as 0."""
    cur = current_results(read_table(spark, data_dir, "results", ["resultId", "positionOrder", "loaded_at"]))
    return cur.select("resultId", "positionOrder", podium_label("positionOrder").alias(LABEL))


def driver_ages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Driver age in the season of each current result (season year minus birth year)."""
    ctx = race_context(_race_tables(spark, data_dir), extra=("raceId", "driverId", "constructorId"))
    return ctx.select("resultId", age_in_years("year", "dob").alias("driver_age"))


def _driver_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return driver_history(dated_results(_race_tables(spark, data_dir)))


def driver_experience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Earlier starts of the same driver before each current result, from 0."""
    return _driver_history(spark, data_dir).select("resultId", "driverId", "driver_experience")


def constructor_experience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Earlier car entries of the same constructor before each current result, from 0."""
    rows = dated_results(_race_tables(spark, data_dir), ("raceId", "driverId", "constructorId"))
    rows = constructor_history(materialized(rows, "constructor_history"))
    return rows.select("resultId", "constructorId", "constructor_experience")


def rolling_grid_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean grid of the driver over the current and four previous results."""
    return _driver_history(spark, data_dir).select("resultId", "avg_grid_last_5")


def rolling_finish_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean finishing order of the driver over the current and four previous results."""
    return _driver_history(spark, data_dir).select("resultId", "avg_finish_last_5")


def driver_form_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change of a driver's rolling finish mean from the first to the last result of each season; below 0 is better."""
    place = F.struct(*[x for c in ("round", "constructorId", "resultId") for x in (F.col(c).isNull(), F.col(c))])
    seasons = _driver_history(spark, data_dir).where("year is not null").groupBy("driverId", "year")
    means = seasons.agg(
        F.count("*").alias("starts"),
        F.min_by("avg_finish_last_5", place).alias("first_mean"),
        F.max_by("avg_finish_last_5", place).alias("last_mean"),
    )
    return means.withColumn("change", F.col("last_mean") - F.col("first_mean"))


def form_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both rolling means banded into three ordered labels (right-closed bins)."""
    return feature_rows(_race_tables(spark, data_dir)).select("resultId", "avg_grid_last_5_cat", "avg_finish_last_5_cat")


def feature_table(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """The prepare job's feature stage: compute, write as parquet, and return the written table.

    Writing cuts the lineage, so every later stage (splits, scaling, models)
    reads a stored table instead of recomputing the history windows.
    """
    out = output_dir or new_output_dir(spark, "feature_table")
    feature_table_frame(_race_tables(spark, data_dir)).write.parquet(out)
    return spark.read.parquet(out)


def feature_table_no_leak(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feature table with the finish band taken from the five previous results only."""
    return feature_table_frame(_race_tables(spark, data_dir), include_current_finish=False)


def incomplete_feature_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current results dropped from the feature table and their missing columns."""
    return incomplete_rows_frame(_race_tables(spark, data_dir))


def label_balance_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, positives and positive share per season of the feature table."""
    ft = feature_table_frame(_race_tables(spark, data_dir))
    return ft.groupBy("year").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(LABEL).cast("long").alias("positives"),
        (F.sum(LABEL) / F.count(F.lit(1))).alias("share"),
    )
