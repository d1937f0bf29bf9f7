"""Expectations, checks, error table, summaries and run history on small tables."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from mercato.plans import quality
from mercato.plans.quality import Expectation


def test_unique_counts_occurrences_after_the_first_with_nulls_equal(spark):
    df = spark.createDataFrame([(1,), (1,), (None,), (None,)], "v bigint")
    out = quality.run_expectations(spark, {"t": df}, {"t": (Expectation("unique", "v"),)}).first()
    assert (out.success, out.unexpected_count) == (False, 2)


def test_unique_values_meet_before_they_are_counted(spark):
    df = spark.range(3).selectExpr("id as v")
    rules = {"t": (Expectation("unique", "v"), Expectation("not_null", "v"))}
    out = quality.run_expectations(spark, {"t": df}, rules)
    assert [(r.success, r.unexpected_count) for r in out.collect()] == [(True, 0), (True, 0)]
    assert "RepartitionByExpression [v" in out._jdf.queryExecution().optimizedPlan().toString()
    assert quality.run_expectations(spark, {"t": df.where("v > 5")}, rules).first().unexpected_count == 0


def test_between_skips_nulls_and_uses_mostly(spark):
    rows = [(1.0,)] * 19 + [(-1.0,)] + [(None,)] * 5
    df = spark.createDataFrame(rows, "v double")
    out = quality.run_expectations(
        spark, {"t": df}, {"t": (Expectation("between", "v", min_value=0, mostly=0.95),)}
    ).first()
    assert (out.success, out.unexpected_count) == (True, 1)


def test_in_set_counts_nulls_and_samples_offenders(spark):
    df = spark.createDataFrame([("a",), (None,), ("z",), ("y",), ("z",)], "v string")
    out = quality.run_expectations(spark, {"t": df}, {"t": (Expectation("in_set", "v", allowed=("a",)),)}).first()
    assert (out.success, out.unexpected_count, out.sample) == (False, 4, ["y", "z"])
    only_null = spark.createDataFrame([(None,)], "v string")
    out = quality.run_expectations(spark, {"t": only_null}, {"t": (Expectation("in_set", "v", allowed=("a",)),)}).first()
    assert (out.unexpected_count, out.sample) == (1, [])


def test_missing_table_gives_one_failed_row(spark):
    out = quality.run_expectations(spark, {"fact_sales": None}, {"fact_sales": quality.DEFAULT_SUITE["fact_sales"]}).collect()
    assert [(r.expectation, r.success, r.unexpected_count) for r in out] == [("table_exists", False, None)]


def facts(spark, sales, coverage, rates):
    return {
        "fact_sales": spark.createDataFrame(sales, "member_id bigint, net double"),
        "fact_inventory": spark.createDataFrame([(c,) for c in coverage], "coverage_days double"),
        "fact_returns": spark.createDataFrame([(r,) for r in rates], "return_rate double"),
    }


def test_error_table_counts_only_real_violations(spark):
    when = dt.datetime(2025, 6, 15, 2, 0)

    def errors(tables):
        return {r.error_type: (r.table_name, r.severity, r.records_affected) for r in quality.error_table(spark, tables, when).collect()}

    # Limits and unknown values are no violations.
    edge = facts(spark, [(0, 0.0), (7, None)], [0.0, None], [0.0, 1.0, None])
    assert errors(edge) == {"NO_ERRORS_DETECTED": ("pipeline", "info", 0)}
    broken = facts(spark, [(None, -0.01), (None, 3.0), (4, -9.0)], [-1.0, 2.0], [1.01, -0.5, 0.5])
    broken["fact_inventory"] = None
    assert errors(broken) == {
        "NEGATIVE_NET_SALE": ("fact_sales", "high", 2), "MISSING_MEMBER_ID": ("fact_sales", "medium", 2),
        "INVALID_RETURN_RATE": ("fact_returns", "high", 2), "MISSING_TABLE": ("fact_inventory", "critical", 0),
    }
    counts = quality.severity_counts(quality.error_table(spark, broken, when)).collect()
    assert [(r.severity, r.errors) for r in counts][0] == ("high", 2)


def test_quality_summary_totals_add_up(spark):
    gate = spark.createDataFrame(
        [("a", "t1", "PASS"), ("b", "t1", "FAIL"), ("c", "t2", "PASS")], "check_name string, table_name string, status string"
    )
    exp = spark.createDataFrame([("t1", True), ("t3", None)], "table_name string, success boolean")
    out = {(r.source, r.table_name): (r.total, r.passed, r.failed) for r in quality.quality_summary(gate, exp).collect()}
    assert out == {
        ("gate", "t1"): (2, 1, 1), ("gate", "t2"): (1, 1, 0), ("gate", None): (3, 2, 1),
        ("expectations", "t1"): (1, 1, 0), ("expectations", "t3"): (1, 0, 1), ("expectations", None): (2, 1, 1),
    }


def test_table_profile_counts_duplicates_with_nulls_equal(spark):
    df = spark.createDataFrame([(1, None), (1, None), (2, "x")], "a bigint, b string")
    r = quality.table_profile({"t": df}).first()
    assert (r.rows, r.duplicate_rows, r.rows_with_null, r.conforming_rows) == (3, 1, 2, 2)
    empty = quality.table_profile({"t": df.limit(0)}).first()
    assert (empty.rows, empty.conforming_pct) == (0, 0.0)
