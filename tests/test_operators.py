"""Ranking, windows, de-duplication and joins against brute-force answers."""

import datetime as dt
import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from mercato.operators import (
    distinct_aggregate,
    global_row_number,
    period_over_period,
    quantile_score,
    top_n_per_group,
    trailing_window,
)
from mercato.operators.dedup import drop_duplicate_rows, repeat_rows, surplus_copies


def scores_for(spark, n, partitions=3):
    df = spark.createDataFrame([(i, float(i)) for i in range(1, n + 1)], "id bigint, v double")
    out = quantile_score(df, "v", "id", "s", ascending=True, partitions=partitions)
    return [r.s for r in out.orderBy("id").collect()]


def test_quintile_cuts(spark):
    assert scores_for(spark, 1) == [3]
    assert scores_for(spark, 2) == [1, 5]
    assert scores_for(spark, 3) == [1, 3, 5]
    assert scores_for(spark, 4) == [1, 2, 4, 5]
    assert scores_for(spark, 7) == [1, 1, 2, 3, 4, 5, 5]


def test_ties_break_by_ascending_id_even_when_descending(spark):
    df = spark.createDataFrame([(1, 5), (2, 5), (3, 9)], "id bigint, v bigint")
    ranked = global_row_number(df, [F.col("v").desc(), F.col("id").asc()], "r", partitions=2)
    assert {r.id: r.r for r in ranked.collect()} == {1: 2, 2: 3, 3: 1}
    top = top_n_per_group(df.withColumn("g", F.lit("a")), "g", [F.col("v").desc(), F.col("id")], 10, "r")
    assert {r.id: r.r for r in top.collect()} == {1: 2, 2: 3, 3: 1}


def test_global_rank_matches_sort_at_any_partition_count(spark):
    rng = random.Random(7)
    rows = [(i, rng.randint(0, 20)) for i in range(1, 600)]
    df = spark.createDataFrame(rows, "id bigint, v bigint")
    expected = {row[0]: k + 1 for k, row in enumerate(sorted(rows, key=lambda r: (r[1], r[0])))}
    for parts in (1, 4, 13):
        ranked = global_row_number(df, [F.col("v"), F.col("id")], "r", "n", partitions=parts)
        got = {r.id: (r.r, r.n) for r in ranked.collect()}
        assert got == {k: (v, len(rows)) for k, v in expected.items()}


def test_top_n_keeps_small_groups_whole(spark):
    df = spark.createDataFrame([("a", i, float(i)) for i in range(15)] + [("b", 1, 1.0)], "g string, id bigint, v double")
    top = top_n_per_group(df, "g", [F.col("v").desc(), F.col("id")], 10, "r")
    counts = {r.g: r.c for r in top.groupBy("g").agg(F.count("*").alias("c")).collect()}
    assert counts == {"a": 10, "b": 1}


def test_trailing_windows_edges(spark):
    anchor = dt.date(2025, 6, 14)
    dates = [anchor - dt.timedelta(days=d) for d in (0, 13, 14, 90, 91)] + [None]
    df = spark.createDataFrame([(d,) for d in dates], "d date")
    a = F.lit(anchor)
    consumption = {r.d for r in trailing_window(df, "d", a, 14, include_start=False).collect()}
    rfm = {r.d for r in trailing_window(df, "d", a, 90, include_start=True).collect()}
    assert anchor - dt.timedelta(days=14) not in consumption and anchor - dt.timedelta(days=13) in consumption
    assert anchor - dt.timedelta(days=90) in rfm and anchor - dt.timedelta(days=91) not in rfm


def test_prior_week_is_a_calendar_match(spark):
    base = dt.date(2025, 1, 1)
    df = spark.createDataFrame(
        [(base, "c", 10.0), (base + dt.timedelta(days=7), "c", 15.0), (base + dt.timedelta(days=15), "c", 5.0)],
        "d date, k string, v double",
    )
    out = {r.d: (r.prior, r.change) for r in period_over_period(df, "d", ["k"], "v", 7, "prior", "change").collect()}
    assert out[base + dt.timedelta(days=7)] == (10.0, 0.5)
    assert out[base + dt.timedelta(days=15)] == (0.0, 0.0)
    assert out[base] == (0.0, 0.0)


def test_rows_are_grouped_only_once_equal_ones_are_together(spark, tmp_path):
    # Grouping before the shuffle would hold all rows of an input file in memory.
    spark.createDataFrame([(1, None), (1, None), (1, "a")], "a int, b string").write.parquet(str(tmp_path / "rows"))
    distinct = drop_duplicate_rows(spark.read.parquet(str(tmp_path / "rows")))
    assert sorted(map(tuple, distinct.collect()), key=str) == [(1, "a"), (1, None)]
    plan = distinct._jdf.queryExecution().sparkPlan().toString()
    assert "HashAggregate" not in plan[plan.index("FileScan"):] and plan.index("Exchange") > plan.rindex("HashAggregate")


def test_surplus_copies_brute_force(spark):
    rows = [("a", 1)] * 5 + [("b", 2)] * 2 + [("c", 3)] + [(None, 4)] * 3
    df = spark.createDataFrame(rows, "k string, v bigint")
    got = sorted((r.k or "", r.v) for r in surplus_copies(df).collect())
    assert got == sorted([("a", 1)] * 4 + [("b", 2)] + [("", 4)] * 2)


def test_repeat_rows_in_chunks(spark):
    df = spark.createDataFrame([("x", 25), ("y", 0), ("z", 7)], "k string, n bigint")
    got = repeat_rows(df, "n", chunk=4).groupBy("k").count().collect()
    assert {r.k: r["count"] for r in got} == {"x": 25, "z": 7}


def test_distinct_values_meet_before_they_are_counted(spark):
    rows = [("a", 1, 5), ("a", 1, 6), ("a", 2, None), ("a", None, 1), ("b", None, 2), (None, 3, 9)]
    df = spark.createDataFrame(rows, "k string, v bigint, n bigint")
    out = distinct_aggregate(df, ["k"], "v", "values", {"n": F.sum("n").alias("total")})
    assert sorted(map(tuple, out.collect())) == [("a", 12, 2), ("b", 2, 0)]
    assert "RepartitionByExpression [k" in out._jdf.queryExecution().optimizedPlan().toString()
