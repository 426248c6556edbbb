"""Forecasts before the race: walk-forward training, one model per season.

Each season is scored by a model that was fitted on all earlier seasons and
nothing else, from features that are known before the start: the laps driven
are left out, and the form of a driver ends with the result before.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitwall.config import LABEL, NUMERIC_FEATURES, TEMPORAL_CUTOFF
from pitwall.operators.classifiers import fit_models
from pitwall.operators.preprocessing import fit_preprocessing
from pitwall.plans.prepare import RaceTables, current_results, feature_table_frame
from pitwall.plans.splits import KEY
from pitwall.sources.sinks import materialized

#: Numbers that are known before the start.
KNOWN_NUMBERS = tuple(c for c in NUMERIC_FEATURES if c != "laps")


def season_forecasts(rows: DataFrame, first_season: int = TEMPORAL_CUTOFF, model: str = "logistic_regression") -> DataFrame:
    """``KEY`` and ``probability`` for every row from ``first_season`` on.

    ``rows`` needs the feature columns. A season without any earlier row cannot be
    forecast and is left out.
    """
    years = sorted(r.year for r in rows.select("year").distinct().collect())
    seasons = [year for year in years[1:] if year >= first_season]

    def scored(season: int) -> DataFrame:
        earlier = rows.where(F.col("year") < season)
        fitted = fit_models(earlier, KEY, LABEL, [model], fit_preprocessing(earlier, KNOWN_NUMBERS))[model]
        return fitted.score(rows.where(F.col("year") == season), KEY).select(KEY, "probability")

    if not seasons:
        return rows.limit(0).select(KEY, F.lit(0.0).alias("probability"))
    with ThreadPoolExecutor(4) as pool:
        first, *rest = pool.map(scored, seasons)
    for season in rest:
        first = first.unionByName(season)
    return first


def podium_forecast(t: RaceTables, first_season: int = TEMPORAL_CUTOFF) -> DataFrame:
    """Every entrant of the races from ``first_season`` on, with podium probability and place within the race by it."""
    rows = materialized(feature_table_frame(t, include_current_finish=False), "forecast_features")
    races = current_results(t.results.select(KEY, "raceId", "loaded_at")).select(KEY, "raceId")
    found = season_forecasts(rows, first_season).join(rows.select(KEY, "year", LABEL), KEY).join(races, KEY)
    place = F.row_number().over(Window.partitionBy("raceId").orderBy(F.desc("probability"), KEY))
    return found.select(KEY, "raceId", "year", "probability", place.alias("place"), LABEL)


def race_podium_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Podium forecast of each race of the later seasons from what is known before its start."""
    return podium_forecast(RaceTables.load(spark, data_dir))
