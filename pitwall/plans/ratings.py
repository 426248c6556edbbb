"""Ratings of drivers apart from the cars they drove."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.operators.ratings import two_way_ratings
from pitwall.plans.prepare import current_results
from pitwall.sources.tables import read_table

#: Above every season, so that a constructor and a season make one number.
SEASONS = 10_000


def driver_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Finishing place to expect of each driver in an average car; a car is one constructor in one season."""
    results = read_table(spark, data_dir, "results").select("resultId", "raceId", "driverId", "constructorId", "positionOrder", "loaded_at")
    rows = current_results(results).join(read_table(spark, data_dir, "races").select("raceId", "year"), "raceId")
    rows = rows.withColumn("car", F.col("constructorId") * SEASONS + F.col("year"))
    found = two_way_ratings(rows, "driverId", "car", "positionOrder")
    return found.withColumnsRenamed({"mean": "mean_finish", "expected": "expected_finish"})
