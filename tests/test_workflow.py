"""Stale training rows, forecasts before the race, intake of CSV files and the workflow on them."""

from __future__ import annotations

from dataclasses import replace

import pytest
from pyspark.sql import functions as F
from table_checks import assert_same_rows, data_dir, duck

from pitwall.config import FEATURE_COLUMNS, LABEL
from pitwall.operators.changes import changed_rows
from pitwall.plans import forecast, models, prepare_sql, uploads, upkeep, workflow
from pitwall.plans.prepare import RaceTables, feature_table
from pitwall.plans.splits import KEY, prepare_parts
from pitwall.sources.sinks import write_csv
from pitwall.sources.tables import UPLOAD_CELL_COLUMNS, read_table


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_stale_rows_match_reference_sql(spark, folder):
    path = data_dir(folder)
    assert_same_rows(upkeep.stale_feature_rows(spark, path), duck(path), prepare_sql.STALE_FEATURE_ROWS_SQL)


def test_a_late_result_makes_later_rows_stale(spark):
    """One made-up driver with a race a year; the result of 2001 arrives last."""
    races = spark.createDataFrame([(y, y, 1, 5) for y in range(2000, 2005)], "raceId long, year long, round long, circuitId long")
    drivers = spark.createDataFrame([(1, "1980-02-03")], "driverId long, dob string")
    rows = [(y, y, 1, 9, 20 if y == 2001 else 1, 50, 4, f"2026-0{8 if y == 2001 else 1}-01 00:00:00") for y in range(2000, 2005)]
    results = spark.createDataFrame(
        [*rows, rows[1]], "resultId long, raceId long, driverId long, constructorId long, grid long, laps long, positionOrder long, loaded_at string"
    ).withColumn("loaded_at", F.col("loaded_at").cast("timestamp_ntz"))
    tables = RaceTables(results, races, drivers, spark.createDataFrame([(9,)], "constructorId long"))
    got = {r.resultId: (r.status, r.changed_columns) for r in upkeep.stale_rows(tables).collect()}
    moved = ["driver_experience", "constructor_experience"]
    assert got == {2001: ("added", []), **{y: ("changed", [*moved, *["avg_grid_last_5_cat"] * (y < 2004)]) for y in (2002, 2003)}, 2004: ("changed", moved)}
    assert upkeep.stale_rows(tables, "2027-01-01").count() == 0


def test_changed_rows_compare_nulls(spark):
    old = spark.createDataFrame([(1, None, "a"), (2, 1, None), (3, None, None), (4, 1, "b")], "id long, x int, y string")
    new = spark.createDataFrame([(1, None, "a"), (2, None, "c"), (4, 1, "b"), (5, None, None)], "id long, x int, y string")
    got = {r.id: (r.status, r.changed_columns) for r in changed_rows(old, new, "id", ["x", "y"]).collect()}
    assert got == {2: ("changed", ["x", "y"]), 3: ("removed", []), 5: ("added", [])}


def test_later_seasons_do_not_change_a_forecast(spark, sf0001):
    tables = RaceTables.load(spark, sf0001)
    forecasts = forecast.podium_forecast(tables).cache()
    seasons = sorted(r.year for r in forecasts.select("year").distinct().collect())
    assert len(seasons) > 1 and seasons[0] >= 2024
    known = tables.results.join(tables.races.where(F.col("year") <= seasons[0]).select("raceId"), "raceId", "left_semi")
    assert_close = forecasts.where(F.col("year") == seasons[0]).join(
        forecast.podium_forecast(replace(tables, results=known)).select(KEY, F.col("probability").alias("again"), F.col("place").alias("place_again")), KEY
    )
    assert assert_close.count() == forecasts.where(F.col("year") == seasons[0]).count() > 0
    assert assert_close.where("abs(probability - again) > 1e-6 or place <> place_again").count() == 0
    places = forecasts.groupBy("raceId").agg(F.sort_array(F.collect_list("place")).alias("p")).collect()
    assert all(r.p == list(range(1, len(r.p) + 1)) for r in places)


def test_intake_of_files_with_different_headers(spark, tmp_path):
    """Made-up uploads: columns in another order, one more column, no label, no line, a marker, and spaces."""
    line = {c: "1" for c in UPLOAD_CELL_COLUMNS}

    def put(name: str, columns: list[str], lines: list[dict]) -> None:
        cells = [",".join(f'"{row.get(c, "")}"' for c in columns) for row in lines]
        (tmp_path / f"{name}.csv").write_text("\n".join([",".join(columns), *cells]) + "\n")

    own = list(UPLOAD_CELL_COLUMNS)
    put("good", own, [line, line | {LABEL: "0", "grid": "#N/A N/A", "laps": " "}])
    put("turned", ["note", *reversed(own)], [line | {"note": 'a "quote", a comma'.replace('"', '""')}, line | {LABEL: "0", "year": ""}, line])
    put("unlabelled", own[:-1], [line | {"grid": r"\N"}])
    put("one_class", own, [line])
    put("no_lines", own, [])
    got = {r.file.rpartition("/")[2][:-4]: tuple(r)[1:4] for r in uploads.intake(spark, str(tmp_path)).collect()}
    assert got == {
        "good": (2, 1, "accepted"),
        "turned": (3, 1, "accepted"),
        "unlabelled": (1, 0, "no_label_column"),
        "one_class": (1, 0, "not_binary"),
        "no_lines": (0, 0, "not_binary"),
    }
    refused = uploads.intake(spark, str(tmp_path)).where("outcome = 'no_label_column'").first().refusal
    assert LABEL in refused


def test_workflow_from_csv(spark, sf0001, tmp_path):
    """The stages on files give the rows that the tables give, and the counts of a model add up."""
    folder = str(tmp_path / "tables")
    for name in ("results", "races", "drivers", "constructors"):
        write_csv(read_table(spark, sf0001, name), f"{folder}/{name}")
    names = ["gaussian_nb", "knn"]
    rows = workflow.train_and_evaluate(spark, folder, str(tmp_path / "run"), names).collect()
    test = prepare_parts(feature_table(spark, sf0001)).where("split = 'test'")
    written = spark.read.option("header", True).csv(str(tmp_path / "run/splits/test"))
    cells = [F.col(c).cast("string").alias(c) for c in (KEY, *FEATURE_COLUMNS)]
    assert sorted(map(tuple, written.select(*cells).collect())) == sorted(map(tuple, test.select(*cells).collect()))
    positives = test.where(f"{LABEL} = 1").count()
    assert {r.model for r in rows} == set(names)
    for r in rows:
        assert (r.fit_rows, r.test_rows, r.tp + r.fn) == (800, 500, positives)
        assert r.accuracy == pytest.approx((r.tp + r.tn) / 500)


def test_holdout_scores_of_the_saved_neighbours(spark, sf0001):
    rows = models.knn_scores_holdout(spark, sf0001).collect()
    assert [sum(r.part == p for r in rows) for p in ("fit", "holdout")] == [800, 200]
    assert all((r.probability is None) == (r.part == "fit") for r in rows)


def test_neighbours_in_many_blocks(spark, sf0001, monkeypatch):
    """Fit rows that stay in Spark give the neighbours that one block gives."""
    from pitwall.operators import neighbors
    from pitwall.operators.preprocessing import fit_preprocessing

    rows = feature_table(spark, sf0001)
    early = rows.where("year < 2024")
    model = neighbors.NeighborModel.fit_rows(early, fit_preprocessing(early), KEY, LABEL)
    one = {tuple(r)[:2] for r in model.neighbours(rows).collect()}
    monkeypatch.setattr(neighbors, "FIT_BLOCK", 300)
    monkeypatch.setattr(neighbors, "SHARES", 5)
    assert {tuple(r)[:2] for r in model.neighbours(rows).collect()} == one
