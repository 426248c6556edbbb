"""The prepare job against its reference SQL, on the shared tables and the odd copy."""

from __future__ import annotations

import pytest

from table_checks import assert_same_rows, duck
from pitwall.plans import prepare, prepare_sql

CASES = [
    (prepare.race_context_report, prepare_sql.RACE_CONTEXT_SQL),
    (prepare.podium_labels, prepare_sql.PODIUM_LABEL_SQL),
    (prepare.driver_ages, prepare_sql.DRIVER_AGE_SQL),
    (prepare.driver_experience, prepare_sql.DRIVER_EXPERIENCE_SQL),
    (prepare.constructor_experience, prepare_sql.CONSTRUCTOR_EXPERIENCE_SQL),
    (prepare.rolling_grid_mean, prepare_sql.ROLLING_GRID_MEAN_SQL),
    (prepare.rolling_finish_mean, prepare_sql.ROLLING_FINISH_MEAN_SQL),
    (prepare.driver_form_trend, prepare_sql.DRIVER_FORM_TREND_SQL),
    (prepare.form_bands, prepare_sql.FORM_BANDS_SQL),
    (prepare.feature_table, prepare_sql.FEATURE_TABLE_SQL),
    (prepare.feature_table_no_leak, prepare_sql.FEATURE_TABLE_NO_LEAK_SQL),
    (prepare.incomplete_feature_rows, prepare_sql.INCOMPLETE_FEATURE_ROWS_SQL),
    (prepare.label_balance_by_year, prepare_sql.LABEL_BALANCE_BY_YEAR_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, folder, job, sql):
    from table_checks import data_dir

    path = data_dir(folder)
    assert_same_rows(job(spark, path), duck(path), sql)


def test_feature_table_covers_every_current_result(spark, sf001):
    ft = prepare.feature_table_frame(prepare.RaceTables.load(spark, sf001))
    dropped = prepare.incomplete_feature_rows(spark, sf001)
    cur = prepare.podium_labels(spark, sf001)
    assert ft.count() + dropped.count() == cur.count()
    assert ft.join(dropped, "resultId").count() == 0
