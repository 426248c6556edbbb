"""Typed tables, the current results table and quality reports against reference SQL."""

from __future__ import annotations

import pytest

from table_checks import assert_same_rows, data_dir, duck
from pitwall.plans import quality as q
from pitwall.plans import quality_sql as sql

CASES = [
    (q.results_typed, sql.RESULTS_TYPED_SQL),
    (q.drivers_typed, sql.DRIVERS_TYPED_SQL),
    (q.races_typed, sql.RACES_TYPED_SQL),
    (q.results_current, sql.RESULTS_CURRENT_SQL),
    (q.results_quality_report, sql.RESULTS_QUALITY_REPORT_SQL),
    (q.orphan_results, sql.ORPHAN_RESULTS_SQL),
    (q.result_versions, sql.RESULT_VERSIONS_SQL),
    (q.late_results, sql.LATE_RESULTS_SQL),
    (q.race_entrant_counts, sql.RACE_ENTRANT_COUNTS_SQL),
    (q.podium_rate_by_grid, sql.PODIUM_RATE_BY_GRID_SQL),
    (q.driver_season_summary, sql.DRIVER_SEASON_SUMMARY_SQL),
    (q.constructor_season_entries, sql.CONSTRUCTOR_SEASON_ENTRIES_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,query", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, folder, job, query):
    path = data_dir(folder)
    assert_same_rows(job(spark, path), duck(path), query)


def test_current_table_merges_in_batches_and_reruns(spark, tmp_path):
    from pyspark.sql import functions as F

    from pitwall.plans.prepare import current_results
    from pitwall.sources.current_table import CurrentTable
    from pitwall.sources.tables import RESULT_COLUMNS, read_table

    raw = read_table(spark, data_dir("odd"), "results", RESULT_COLUMNS)
    cuts = raw.select(F.percentile_approx(F.unix_micros(F.col("loaded_at").cast("timestamp")), [0.3, 0.6], 1000)).collect()[0][0]
    micros = F.unix_micros(F.col("loaded_at").cast("timestamp"))
    batches = [raw.where(micros <= cuts[0]), raw.where((micros > cuts[0]) & (micros <= cuts[1])), raw.where(micros > cuts[1])]
    table = CurrentTable(spark, str(tmp_path / "current"), "resultId", "loaded_at")
    # Apply the batches newest first: an older version arriving late must not replace a newer one.
    for i, b in enumerate(reversed(batches)):
        table.merge(b, i)
    table.merge(batches[0], 3)
    table.merge(batches[0], 3)  # a merge that is run again changes nothing
    got = table.read(table.latest())
    want = current_results(raw)
    assert table.latest() == 3
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
