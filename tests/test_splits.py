"""Stratified draws: exact sizes and quotas, disjoint parts, repeatable under any partitioning."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from table_checks import assert_same_rows, data_dir, duck
from pitwall.operators import sampling
from pitwall.plans import splits, splits_sql
from pitwall.sources.sinks import read_csv, write_csv


def test_quota_rule():
    assert sampling.quotas({0: 1302, 1: 198}, 1000) == {0: 868, 1: 132}
    assert sampling.quotas({0: 434, 1: 66}, 500) == {0: 434, 1: 66}
    assert sampling.quotas({0: 868, 1: 132}, 800) == {0: 694, 1: 106}
    # Equal remainders: the leftover slot goes to the smaller label.
    assert sampling.quotas({0: 1, 1: 1}, 1) == {0: 1, 1: 0}


def _frame(spark, n0, n1, parts=3):
    rows = [(i, 0) for i in range(n0)] + [(n0 + i, 1) for i in range(n1)]
    return spark.createDataFrame(rows, "resultId long, podium_finish int").repartition(parts)


def test_split_sizes_and_quotas(spark):
    df = _frame(spark, 1302, 198)
    out = sampling.stratified_split(df, "podium_finish", "resultId", 1000, 500, 42)
    got = {(r.split, r.podium_finish): r["count"] for r in out.groupBy("split", "podium_finish").count().collect()}
    assert got == {("train", 0): 868, ("train", 1): 132, ("test", 0): 434, ("test", 1): 66}
    assert out.select("resultId").distinct().count() == 1500


def test_holdout_quotas(spark):
    df = _frame(spark, 868, 132)
    n = 1000
    out = sampling.stratified_partition(df, "podium_finish", "resultId", n - math.ceil(0.2 * n), 42, "holdout")
    got = {(r.part, r.podium_finish): r["count"] for r in out.groupBy("part", "podium_finish").count().collect()}
    assert got == {("fit", 0): 694, ("fit", 1): 106, ("holdout", 0): 174, ("holdout", 1): 26}


def test_same_rows_under_any_partitioning(spark):
    a = sampling.stratified_draw(_frame(spark, 5000, 700, 1), "podium_finish", "resultId", 1500, 42, "sample")
    b = sampling.stratified_draw(_frame(spark, 5000, 700, 7), "podium_finish", "resultId", 1500, 42, "sample")
    ka = sorted(r[0] for r in a.select("resultId").collect())
    kb = sorted(r[0] for r in b.select("resultId").collect())
    assert ka == kb and len(ka) == 1500


def test_too_few_rows_or_a_tiny_class_is_an_error(spark):
    with pytest.raises(ValueError):
        sampling.stratified_draw(_frame(spark, 100, 20), "podium_finish", "resultId", 1500, 42, "sample")
    with pytest.raises(ValueError):
        sampling.stratified_draw(_frame(spark, 2000, 1), "podium_finish", "resultId", 1500, 42, "sample")


def test_approximate_sample_keeps_shares(spark):
    df = _frame(spark, 50000, 8000, 4)
    out = sampling.bernoulli_draw(df, "resultId", 1500 / 58000, 42)
    counts = {r.podium_finish: r["count"] for r in out.groupBy("podium_finish").count().collect()}
    for label, m in ((0, 50000), (1, 8000)):
        expect = 1500 * m / 58000
        assert abs(counts[label] - expect) <= 5 * math.sqrt(expect) + 1
    again = sampling.bernoulli_draw(df.repartition(9), "resultId", 1500 / 58000, 42)
    assert sorted(r[0] for r in out.select("resultId").collect()) == sorted(r[0] for r in again.select("resultId").collect())


def test_prepare_splits_on_tables(spark, sf001):
    parts = splits.prepare_splits(spark, sf001)
    got = {r.split: r["count"] for r in parts.groupBy("split").count().collect()}
    assert got == {"train": 1000, "test": 500}
    assert parts.select("resultId").distinct().count() == 1500


def test_csv_outputs_read_back_as_written(spark, sf001):
    got = splits.splits_from_csv(spark, sf001)
    want = splits.prepare_parts(splits.feature_table(spark, sf001))
    both = want.unionByName(want.withColumn("split", F.lit("sample"))).withColumnRenamed("split", "output")
    assert got.dtypes == both.select(*got.columns).dtypes
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, both.select(*got.columns).collect()))


def test_csv_keeps_nulls_quotes_and_accents(spark, tmp_path):
    # Made-up names that need quoting.
    names = [None, 'a "quoted" name', "Pérez, S.", "two\nlines", "NA"]
    df = spark.createDataFrame(list(enumerate(names)), "id long, name string")
    write_csv(df, str(tmp_path / "names"))
    got = {int(r.id): r.name for r in read_csv(spark, str(tmp_path / "names")).collect()}
    assert got == dict(enumerate([*names[:4], None]))


@pytest.mark.parametrize(
    "job,query",
    [
        (splits.prepare_split_counts, splits_sql.PREPARE_SPLIT_COUNTS_SQL),
        (splits.temporal_split, splits_sql.TEMPORAL_SPLIT_SQL),
        (splits.temporal_split_counts, splits_sql.TEMPORAL_SPLIT_COUNTS_SQL),
    ],
    ids=["prepare_split_counts", "temporal_split", "temporal_split_counts"],
)
def test_counts_match_reference_sql(spark, job, query):
    path = data_dir("sf0.01")
    assert_same_rows(job(spark, path), duck(path), query)


def test_sample_and_holdout_jobs(spark, sf001):
    s = splits.stratified_sample(spark, sf001)
    assert s.count() == 1500 and s.select("resultId").distinct().count() == 1500
    h = splits.stratified_holdout(spark, sf001)
    n = h.count()
    assert h.where("part = 'holdout'").count() == math.ceil(0.2 * n)
    sp = splits.stratified_split(spark, sf001)
    assert {r.split: r["count"] for r in sp.groupBy("split").count().collect()} == {"train": 1000, "test": 500}
