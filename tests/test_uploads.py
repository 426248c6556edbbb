"""Upload parsing, validation and preview against reference SQL, and label edge cases."""

from __future__ import annotations

import pytest

from table_checks import assert_same_rows, data_dir, duck
from pitwall.plans import uploads, uploads_sql


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize(
    "job,query",
    [
        (uploads.upload_typed, uploads_sql.UPLOAD_TYPED_SQL),
        (uploads.upload_validation, uploads_sql.UPLOAD_VALIDATION_SQL),
        (uploads.upload_preview, uploads_sql.UPLOAD_PREVIEW_SQL),
    ],
    ids=["upload_typed", "upload_validation", "upload_preview"],
)
def test_matches_reference_sql(spark, folder, job, query):
    path = data_dir(folder)
    assert_same_rows(job(spark, path), duck(path), query)


def test_label_rules(spark):
    # Made-up label cells of one uploaded file, covering the dirty forms.
    cells = ["0", "1", " 1", "1.0", "0.0e0", "2", "yes", "", None, "-1", "+1"]
    df = spark.createDataFrame([(7, i, c) for i, c in enumerate(cells)], "upload_id long, row_no long, podium_finish string")
    _missing, label = uploads.label_state("podium_finish")
    got = [r[0] for r in df.orderBy("row_no").select(label).collect()]
    assert got == [0, 1, 1, 1, 0, None, None, None, None, None, None]
    v = uploads.validation(df).collect()[0]
    assert (v.n_rows, v.n_missing, v.n_invalid, v.n_neg, v.n_pos, v.accepted) == (11, 2, 4, 2, 3, False)


def test_evaluation_refuses_a_file_without_both_labels(spark, tmp_path):
    from pitwall.sources.tables import UPLOAD_CELL_COLUMNS

    cols = ", ".join(f"{c} string" for c in UPLOAD_CELL_COLUMNS)
    # Made-up upload: every line labelled 0, so the file has no positive line.
    lines = [(3, i, None, *(["1"] * 9), "front", "strong", "0") for i in range(1, 4)]
    files = spark.createDataFrame(lines, f"upload_id long, row_no long, uploaded_at timestamp, {cols}")
    with pytest.raises(ValueError):
        uploads.evaluate_file(spark, files, 3, str(tmp_path / "no-models"), "logistic_regression")


def _upload(spark, lines):
    """Made-up uploaded lines: the given cells, all others null."""
    from pitwall.sources.tables import UPLOAD_CELL_COLUMNS

    rows = [(1, i, *(line.get(c) for c in UPLOAD_CELL_COLUMNS)) for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "upload_id long, row_no long, " + ", ".join(f"{c} string" for c in UPLOAD_CELL_COLUMNS))


def test_unseen_categories(spark):
    known = spark.createDataFrame(
        [("constructorId", "4"), ("circuitId", "7"), ("avg_grid_last_5_cat", "front")], "feature string, category string"
    )
    lines = [
        {"constructorId": " 4.0 ", "circuitId": "7", "avg_grid_last_5_cat": "front"},
        {"constructorId": "5", "circuitId": "x", "avg_grid_last_5_cat": "Front", "avg_finish_last_5_cat": " \t"},
    ]
    got = {(r.row_no, r.feature, r.value) for r in uploads.unseen_categories(_upload(spark, lines), known).collect()}
    assert got == {(1, "constructorId", "5"), (1, "circuitId", "x"), (1, "avg_grid_last_5_cat", "Front")}


def test_feature_drift(spark):
    fitted = spark.createDataFrame([("grid", 10.0, 2.0), ("laps", 50.0, 5.0)], "feature string, mean double, scale double")
    rows = uploads.feature_drift(_upload(spark, [{"grid": "12"}, {"grid": " 16"}, {"grid": "?"}]), fitted).collect()
    got = {r.feature: (r.n, r.n_unreadable, r.mean, r.shift) for r in rows}
    assert got == {"grid": (2, 1, 14.0, 2.0), "laps": (0, 3, None, None)}


def test_upload_checks_on_the_training_vocabulary(spark, sf0001):
    files = spark.read.parquet(f"{sf0001}/feature_uploads.parquet").select("upload_id").distinct().count()
    assert uploads.upload_feature_drift(spark, sf0001).count() == 7 * files
    assert uploads.upload_unseen_categories(spark, sf0001).where("trim(value) = ''").count() == 0
