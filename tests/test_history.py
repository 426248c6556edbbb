"""History operators against plain Python, on hand-made and random rows."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from pitwall.operators.history import earlier_rows, recent_history
from pitwall.plans.prepare import with_history


def test_tie_order_of_the_three_windows(spark):
    # key, driverId, constructorId, round, grid; all in one season.
    rows = [(1, 7, 20, 1, 2), (2, 7, 10, 1, 8), (3, 5, 10, 1, 4), (4, 7, 10, 2, 5)]
    df = spark.createDataFrame(
        [(k, d, c, 2000, r, g, g) for k, d, c, r, g in rows],
        "resultId long, driverId long, constructorId long, year long, round long, grid long, positionOrder long",
    )
    got = {r.resultId: r for r in with_history(df).collect()}
    assert [got[k].driver_experience for k in (1, 2, 3, 4)] == [0, 1, 0, 2]
    assert [got[k].constructor_experience for k in (1, 2, 3, 4)] == [0, 1, 0, 2]
    assert [got[k].avg_grid_last_5 for k in (1, 2, 3, 4)] == [5.0, 8.0, 4.0, 5.0]


def test_rolling_mean_skips_nulls_but_keeps_their_slot(spark):
    values = [None, 2, None, 4, 6, 8, 10]
    df = spark.createDataFrame([(1, i, v) for i, v in enumerate(values)], "e long, pos long, v long")
    out = recent_history(df, "e", "pos", {}, {"m": ("v", ("pos",), -4, 0)})
    got = [r.m for r in out.orderBy("pos").collect()]
    assert got == [None, 2.0, 2.0, 3.0, 4.0, 5.0, 7.0]


@pytest.mark.parametrize("seed", [1, 2])
def test_random_rows_match_plain_python(spark, seed):
    """Null entities, times and second keys included; one entity holds a third of the rows."""
    rnd = random.Random(seed)
    rows = []
    for k in range(1, 600):
        entity = 0 if rnd.random() < 0.35 else rnd.choice([1, 2, 3, None])
        rows.append(
            (k, entity, rnd.choice([1990, 1991, None]), rnd.choice([1, 2, 3, None]), rnd.choice([1, 2, 3, 4, None]), rnd.choice([None, 1.0, 5.0, 9.0]))
        )
    df = spark.createDataFrame(rows, "key long, e long, year long, round long, sub long, v double")
    order = ("year", "round", "sub", "key")
    want = {}
    for entity in (0, 1, 2, 3, None):
        own = sorted((r for r in rows if r[1] == entity), key=lambda r: [(x is None, x or 0) for x in (r[2], r[3], r[4], r[0])])
        for i, r in enumerate(own):
            frames = [[x[5] for x in own[max(0, a) : max(0, b)] if x[5] is not None] for a, b in ((i - 4, i + 1), (i - 5, i))]
            means = [sum(f) / len(f) if f else None for f in frames]
            want[r[0]] = (None, None, None) if entity is None else (i, *means)
    means = {"m": ("v", order, -4, 0), "prev": ("v", order, -5, -1)}
    got = recent_history(df, "e", "key", {"p": order}, means).collect()
    assert {r.key: r.p for r in got} == {k: w[0] for k, w in want.items()}
    for r in got:
        assert (r.m, r.prev) == pytest.approx(want[r.key][1:])
    for width in (1, 2, 4096):
        split = earlier_rows(df, "e", ("year", "round"), "sub", "key", "p", width).collect()
        assert {r.key: r.p for r in split} == {k: w[0] for k, w in want.items()}


def test_one_team_with_most_rows_of_a_round_is_numbered_in_ranges(spark):
    rows = spark.range(1, 5001).selectExpr("id AS resultId", "pmod(id * 7, 5003) AS driverId", "if(id % 10 = 0, 2, 6) AS team", "2000 AS year", "1 AS round")
    got = earlier_rows(rows, "team", ("year", "round"), "driverId", "resultId", "n", width=100)
    for team in (2, 6):
        own = got.where(F.col("team") == team).orderBy("driverId").collect()
        assert [r.n for r in own] == list(range(len(own)))


def test_numbered_rows_are_sorted_once(spark):
    rows = spark.createDataFrame([(1, 5, 2020, 1, 7), (2, 5, 2020, 1, 6), (3, 5, None, 1, 6), (4, 5, 2019, 2, 9)], "key long, e long, year long, round long, sub long")
    rows = rows.withColumn("payload", rows.key * 10)
    got = earlier_rows(rows, "e", ("year", "round"), "sub", "key", "n")
    assert {r.key: (r.n, r.year, r.payload) for r in got.collect()} == {1: (2, 2020, 10), 2: (1, 2020, 20), 3: (3, None, 30), 4: (0, 2019, 40)}
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = earlier_rows(rows, "e", ("year", "round"), "sub", "key", "n")._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    join, rows_side = plan[plan.index("SortMergeJoin") :].split("\n")[:2]
    assert "Sort" not in rows_side, join
