"""Data quality: declarative checks and expectations whose results are tables.

A rule is a value holding aggregate columns, and all rules on one table
share a single aggregation, so a table is scanned once per suite however
many rules it has.  Result rows are built from that one aggregated row with
``inline``; nothing is collected to the driver except, in the gates, the
names of failed checks.

The three rule families treat nulls differently, on purpose:

* business rules (:func:`check_business_rules`): a null value fails;
* ``between`` expectations skip nulls, ``in_set`` counts them as unexpected;
* error rules (:func:`error_table`): nulls never violate a range rule.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from mercato.config import (
    DEFAULT_RULES,
    GENDERS,
    SALES_CHANNELS,
    SILVER_TABLES,
    SOURCE_TABLES,
    RetailRules,
)
from mercato.functions import clean_text, parse_date, parse_money, parse_whole
from mercato.operators import orphan_rows, resolve_key, value_counts
from mercato.operators.dedup import equal_rows_together, surplus_copies
from mercato.plans.silver import resolved_member

PASS, FAIL = "PASS", "FAIL"


class QualityGateError(RuntimeError):
    """Raised after results are written, when at least one check failed."""


def _status(ok: Column) -> Column:
    return F.when(ok, F.lit(PASS)).otherwise(F.lit(FAIL))


def _union(parts: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, parts)


def _rows(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    return spark.createDataFrame(rows, schema)


# ---------------------------------------------------------------- checks

def check_tables_exist(spark: SparkSession, found: dict[str, dict[str, bool]]) -> DataFrame:
    """One PASS/FAIL row per expected table: ``found[layer][table]`` says if it can be read."""
    rows = [(layer, name, PASS if ok else FAIL) for layer, tables in found.items() for name, ok in tables.items()]
    return _rows(spark, rows, "layer string, table_name string, status string")


def _count_row(df: DataFrame, name: str) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")


def check_min_rows(raw: dict[str, DataFrame], minimums: dict[str, int]) -> DataFrame:
    """PASS when each existing raw table has at least its minimum row count."""
    parts = [
        _count_row(df, name).select(
            "table_name", "row_count", F.lit(int(minimums.get(name, 1))).cast("bigint").alias("minimum"),
            _status(F.col("row_count") >= int(minimums.get(name, 1))).alias("status"),
        )
        for name, df in raw.items()
    ]
    return _union(parts)


ROW_COUNT_TABLES = ("dim_products", "dim_stores", "dim_customers", "fact_sales", "fact_inventory", "fact_returns")


def check_row_counts(
    gold: dict[str, DataFrame], expected: dict[str, int], tables: Sequence[str] = ROW_COUNT_TABLES
) -> DataFrame:
    """PASS when each of six gold tables (or the given ones) has exactly its expected row count."""
    parts = [
        _count_row(gold[name], name).select(
            "table_name", "row_count", F.lit(int(expected[name])).cast("bigint").alias("expected"),
            _status(F.col("row_count") == int(expected[name])).alias("status"),
        )
        for name in tables
    ]
    return _union(parts)


# (child table, child column, parent table, parent column)
FOREIGN_KEYS = (
    ("fact_sales", "member_id", "dim_customers", "member_id"),
    ("fact_sales", "product_id", "dim_products", "product_id"),
    ("fact_sales", "store_id", "dim_stores", "store_id"),
    ("fact_inventory", "product_id", "dim_products", "product_id"),
    ("fact_returns", "sale_id", "fact_sales", "sale_id"),
)


def check_foreign_keys(gold: dict[str, DataFrame], keys: Sequence[tuple[str, str, str, str]] = FOREIGN_KEYS) -> DataFrame:
    """Rows whose key is null or has no parent, for five fact-to-parent keys (or the given ones).

    Rows are counted per key first, so a best-selling product is one row of the anti-join.
    """
    parts = []
    for child, fk, parent, pk in keys:
        orphans = orphan_rows(gold[child].groupBy(fk).agg(F.count(F.lit(1)).alias("rows")), gold[parent], fk, pk)
        parts.append(
            orphans.agg(F.coalesce(F.sum("rows"), F.lit(0)).alias("orphans")).select(
                F.lit(f"{child}.{fk}").alias("check_name"), "orphans",
                _status(F.col("orphans") == 0).alias("status"),
            )
        )
    return _union(parts)


def _holds(rule: Column) -> Column:
    """A rule that a null makes fail."""
    return F.coalesce(rule, F.lit(False))


def business_rules() -> dict[str, tuple[str, Column]]:
    """Rule name -> (tested table, condition each row must meet)."""
    alert, consumption = F.col("stockout_alert"), F.col("daily_consumption")
    scores = [F.col(c).between(1, 5) for c in ("r_score", "f_score", "m_score")]
    return {
        "net_not_negative": ("fact_sales", F.col("net") >= 0),
        "coverage_present": ("fact_inventory", F.col("coverage_days").isNotNull()),
        "alert_needs_consumption": (
            "fact_inventory", F.when(alert, consumption > 0).otherwise(alert.isNotNull()),
        ),
        "return_rate_not_negative": ("fact_returns", F.col("return_rate") >= 0),
        "rfm_scores_in_range": ("fact_rfm", reduce(lambda a, b: a & b, scores)),
    }


# Table each business rule tests.
BUSINESS_RULE_TABLES = {
    "anonymous_customer": "dim_customers",
    "net_not_negative": "fact_sales",
    "coverage_present": "fact_inventory",
    "alert_needs_consumption": "fact_inventory",
    "return_rate_not_negative": "fact_returns",
    "rfm_scores_in_range": "fact_rfm",
}


def check_business_rules(gold: dict[str, DataFrame], rules: RetailRules = DEFAULT_RULES) -> DataFrame:
    """Six business rules; an empty table passes all but the anonymous-customer rule.

    Rules of tables that ``gold`` lacks are left out.
    """
    parts = []
    if "dim_customers" in gold:
        present = F.count_if(F.col("member_id") == rules.anonymous_member_id).alias("present")
        parts.append(gold["dim_customers"].agg(present).select(
            F.lit("anonymous_customer").alias("check_name"),
            _status(F.col("present") > 0).alias("status"),
            F.when(F.col("present") > 0, 0).otherwise(1).cast("bigint").alias("violations"),
        ))
    by_table: dict[str, list[tuple[str, Column]]] = {}
    for name, (table, rule) in business_rules().items():
        if table in gold:
            by_table.setdefault(table, []).append((name, rule))
    for table, named in by_table.items():
        # One aggregation per table for all of its rules.
        counts = gold[table].agg(
            F.array(*[
                F.struct(F.lit(n).alias("check_name"), F.count_if(~_holds(r)).alias("violations"))
                for n, r in named
            ]).alias("r")
        ).select(F.inline("r"))
        parts.append(counts.select("check_name", _status(F.col("violations") == 0).alias("status"), "violations"))
    return _union(parts)


def quality_gate_results(
    spark: SparkSession,
    found: dict[str, dict[str, bool]],
    raw: dict[str, DataFrame],
    gold: dict[str, DataFrame],
    minimums: dict[str, int],
    expected: dict[str, int],
) -> DataFrame:
    """The 47 check rows: tables exist (23), min rows (7), row counts (6), keys (5), rules (6).

    ``gold`` holds the tables that exist.  The count, key and rule checks that
    need a missing one (or an expected count that is not known) become FAIL
    rows; all others are computed.
    """
    exist = check_tables_exist(spark, found).select(
        F.lit("tables_exist").alias("check_group"),
        F.concat_ws(".", "layer", "table_name").alias("check_name"),
        F.col("table_name"), "status",
        F.concat(F.lit("table "), F.col("layer"), F.lit("."), F.col("table_name"),
                 F.when(F.col("status") == PASS, F.lit(" is readable")).otherwise(F.lit(" is missing"))).alias("detail"),
    )
    mins = check_min_rows(raw, minimums).select(
        F.lit("min_rows").alias("check_group"), F.col("table_name").alias("check_name"), "table_name", "status",
        F.format_string("rows=%d, minimum=%d", "row_count", "minimum").alias("detail"),
    )
    parts = [exist, mins] if raw else [exist]
    counted = [t for t in ROW_COUNT_TABLES if t in gold and t in expected]
    keys = [k for k in FOREIGN_KEYS if k[0] in gold and k[2] in gold]
    if counted:
        parts.append(check_row_counts(gold, expected, counted).select(
            F.lit("row_counts").alias("check_group"), F.col("table_name").alias("check_name"), "table_name",
            "status", F.format_string("rows=%d, expected=%d", "row_count", "expected").alias("detail"),
        ))
    if keys:
        parts.append(check_foreign_keys(gold, keys).select(
            F.lit("foreign_keys").alias("check_group"), "check_name",
            F.split("check_name", r"\.").getItem(0).alias("table_name"), "status",
            F.format_string("orphans=%d", "orphans").alias("detail"),
        ))
    if any(t in gold for t in BUSINESS_RULE_TABLES.values()):
        table_of = F.create_map(*[F.lit(x) for kv in BUSINESS_RULE_TABLES.items() for x in kv])
        parts.append(check_business_rules(gold).select(
            F.lit("business_rules").alias("check_group"), "check_name",
            F.element_at(table_of, F.col("check_name")).alias("table_name"), "status",
            F.format_string("violations=%d", "violations").alias("detail"),
        ))
    missing = (
        [("row_counts", t, t) for t in ROW_COUNT_TABLES if t not in counted]
        + [("foreign_keys", f"{k[0]}.{k[1]}", k[0]) for k in FOREIGN_KEYS if k not in keys]
        + [("business_rules", n, t) for n, t in BUSINESS_RULE_TABLES.items() if t not in gold]
    )
    if missing:
        parts.append(_rows(
            spark, [(g, n, t, FAIL, "a table that the check needs is missing") for g, n, t in missing],
            "check_group string, check_name string, table_name string, status string, detail string",
        ))
    return _union(parts)


def failed_names(results: dict[str, DataFrame]) -> list[str]:
    """Names of the failed checks and expectations among written results (at most one per rule)."""
    checks = results["check_results"].where(F.col("status") == FAIL).select(F.concat_ws(".", "check_group", "check_name"))
    missed = results["expectation_results"].where(~F.coalesce(F.col("success"), F.lit(False)))
    missed = missed.select(F.concat_ws(".", "table_name", "expectation", "column"))
    return sorted(r[0] for r in checks.union(missed).collect())


def enforce(failed: list[str]) -> None:
    """Raise :class:`QualityGateError` naming everything that failed; call it after writing results."""
    if failed:
        raise QualityGateError(f"failed: {', '.join(failed)}")


# ---------------------------------------------------------------- expectations

@dataclass(frozen=True)
class Expectation:
    """One declarative expectation on a column.

    kind is not_null, unique, between or in_set.  ``between`` skips nulls and
    passes when good / non-null >= mostly (1 when there are no values);
    ``in_set`` counts nulls as unexpected and keeps a sample of up to five
    distinct offending values.
    """

    kind: str
    column: str
    min_value: float | None = None
    max_value: float | None = None
    mostly: float = 1.0
    allowed: tuple = ()

    def _in_range(self, c: Column) -> Column:
        cond = F.lit(True)
        if self.min_value is not None:
            cond = cond & (c >= self.min_value)
        if self.max_value is not None:
            cond = cond & (c <= self.max_value)
        return cond

    def outcome(self, df: DataFrame) -> Column:
        """Aggregate struct (unexpected_count, success) for this expectation."""
        c = F.col(self.column)
        if self.kind == "not_null":
            missing = c.isNull()
            if isinstance(df.schema[self.column].dataType, (DoubleType, FloatType)):
                missing = missing | F.isnan(c)
            unexpected = F.count_if(missing)
            success = unexpected == 0
        elif self.kind == "unique":
            # Equal values meet before they are counted, apart from the figures of the other expectations.
            copies = df.select(c).repartition(c).groupBy(c).agg((F.count(F.lit(1)) - 1).alias("surplus"))
            unexpected = F.coalesce(copies.agg(F.sum("surplus")).scalar(), F.lit(0))
            success = unexpected == 0
        elif self.kind == "between":
            present = F.count(c)
            good = F.count_if(c.isNotNull() & self._in_range(c))
            unexpected = present - good
            ratio = F.when(present > 0, good.cast("double") / present.cast("double")).otherwise(F.lit(1.0))
            success = ratio >= self.mostly
        elif self.kind == "in_set":
            unexpected = F.count_if(~F.coalesce(c.isin(*self.allowed), F.lit(False)))
            success = unexpected == 0
        else:
            raise ValueError(self.kind)
        return F.struct(
            F.lit(self.kind).alias("expectation"), F.lit(self.column).alias("column"),
            success.alias("success"), unexpected.cast("bigint").alias("unexpected_count"),
        )

    def sample(self, df: DataFrame, size: int = 5) -> DataFrame | None:
        """Up to ``size`` distinct non-null offending values, smallest first (in_set only)."""
        if self.kind != "in_set":
            return None
        c = F.col(self.column)
        offenders = df.where(c.isNotNull() & ~c.isin(*self.allowed)).select(c.cast("string").alias("v")).distinct()
        return offenders.orderBy("v").limit(size).agg(F.sort_array(F.collect_list("v")).alias("sample"))


DEFAULT_SUITE: dict[str, tuple[Expectation, ...]] = {
    "fact_sales": (
        Expectation("not_null", "sale_id"),
        Expectation("unique", "sale_id"),
        Expectation("not_null", "sale_date"),
        Expectation("between", "net", min_value=0),
        Expectation("in_set", "channel", allowed=SALES_CHANNELS),
    ),
    "fact_inventory": (
        Expectation("not_null", "snapshot_id"),
        Expectation("between", "on_hand", min_value=0),
        Expectation("between", "coverage_days", min_value=0, mostly=0.95),
    ),
    "fact_returns": (
        Expectation("not_null", "return_id"),
        Expectation("between", "returned_quantity", min_value=1),
        Expectation("between", "return_rate", min_value=0, max_value=1),
    ),
    "dim_customers": (
        Expectation("not_null", "member_id"),
        Expectation("not_null", "member_hash"),
        Expectation("in_set", "gender", allowed=GENDERS),
    ),
}

EXPECTATION_SCHEMA = (
    "table_name string, expectation string, column string, success boolean, "
    "unexpected_count bigint, sample array<string>"
)


def run_expectations(
    spark: SparkSession, tables: dict[str, DataFrame | None], suite: dict[str, tuple[Expectation, ...]] = DEFAULT_SUITE
) -> DataFrame:
    """Evaluate the suite: one aggregation per table, one result row per expectation.

    A missing table (None) gives one ``table_exists`` row with success false
    and a null unexpected count.
    """
    parts = []
    for table, expectations in suite.items():
        df = tables.get(table)
        if df is None:
            parts.append(_rows(spark, [(table, "table_exists", None, False, None, None)], EXPECTATION_SCHEMA))
            continue
        rows = df.agg(F.array(*[e.outcome(df) for e in expectations]).alias("r")).select(F.inline("r"))
        rows = rows.select(F.lit(table).alias("table_name"), "*")
        samples = [
            s.select(F.lit(e.kind).alias("__k"), F.lit(e.column).alias("__c"), "sample")
            for e in expectations
            if (s := e.sample(df)) is not None
        ]
        if samples:
            sample_df = _union(samples)
            rows = rows.join(
                sample_df, (rows.expectation == sample_df.__k) & (rows.column == sample_df.__c), "left"
            ).drop("__k", "__c")
        else:
            rows = rows.withColumn("sample", F.lit(None).cast("array<string>"))
        parts.append(rows.select("table_name", "expectation", "column", "success", "unexpected_count", "sample"))
    return _union(parts)


# ---------------------------------------------------------------- error table

def error_rules() -> tuple:
    """(error type, table, severity, violation condition, description); nulls never violate."""
    return (
        ("NEGATIVE_NET_SALE", "fact_sales", "high", F.col("net") < 0, "sales lines with negative net amount"),
        ("MISSING_MEMBER_ID", "fact_sales", "medium", F.col("member_id").isNull(), "sales lines without member id"),
        ("NEGATIVE_INVENTORY_COVERAGE", "fact_inventory", "high", F.col("coverage_days") < 0,
         "snapshots with negative days of coverage"),
        ("INVALID_RETURN_RATE", "fact_returns", "high",
         (F.col("return_rate") < 0) | (F.col("return_rate") > 1), "returns with a rate outside [0, 1]"),
    )

ERROR_SCHEMA = (
    "error_timestamp timestamp, table_name string, error_type string, error_description string, "
    "severity string, records_affected bigint"
)


def error_table(spark: SparkSession, gold: dict[str, DataFrame | None], run_time: dt.datetime) -> DataFrame:
    """One row per violated rule with its severity and affected rows, or one no-errors row.

    A missing fact gives a critical MISSING_TABLE row and its rules are
    skipped.  It never raises on a violation.
    """
    ts = F.lit(run_time).cast("timestamp")
    parts = []
    missing = []
    by_table: dict[str, list] = {}
    for rule in error_rules():
        by_table.setdefault(rule[1], []).append(rule)
    for table, rules in by_table.items():
        df = gold.get(table)
        if df is None:
            missing.append((run_time, table, "MISSING_TABLE", f"table {table} is missing", "critical", 0))
            continue
        counts = df.agg(F.array(*[
            F.struct(
                F.lit(t).alias("error_type"), F.lit(d).alias("error_description"), F.lit(s).alias("severity"),
                F.count_if(F.coalesce(cond, F.lit(False))).cast("bigint").alias("records_affected"),
            )
            for t, _, s, cond, d in rules
        ]).alias("r")).select(F.inline("r"))
        parts.append(counts.where(F.col("records_affected") > 0).select(
            ts.alias("error_timestamp"), F.lit(table).alias("table_name"), "error_type",
            "error_description", "severity", "records_affected",
        ))
    if missing:
        parts.append(_rows(spark, missing, ERROR_SCHEMA))
    if not parts:
        found = _rows(spark, [], ERROR_SCHEMA)
    else:
        found = _union(parts)
    # The no-errors row comes from the count of found rows: present only when it is 0.
    none_found = found.agg(F.count(F.lit(1)).alias("__n")).where(F.col("__n") == 0).select(
        ts.alias("error_timestamp"), F.lit("pipeline").alias("table_name"),
        F.lit("NO_ERRORS_DETECTED").alias("error_type"),
        F.lit("no data rule was violated").alias("error_description"), F.lit("info").alias("severity"),
        F.lit(0).cast("bigint").alias("records_affected"),
    )
    return found.unionByName(none_found)


def severity_counts(errors: DataFrame) -> DataFrame:
    """Error-table rows per severity, most frequent first, ties by severity."""
    return value_counts(errors, "severity", "errors")


# ---------------------------------------------------------------- profiles

def table_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows, exact duplicates, rows with a null, conforming rows and percentage, per table.

    Rows are grouped on every column (nulls equal nulls).
    """
    parts = []
    for name, df in tables.items():
        any_null = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in df.columns])
        grouped = equal_rows_together(df).groupBy(*df.columns).agg(
            F.count(F.lit(1)).alias("__copies"), F.first(any_null).alias("__has_null")
        )
        stats = grouped.agg(
            F.coalesce(F.sum("__copies"), F.lit(0)).cast("bigint").alias("rows"),
            F.count(F.lit(1)).alias("__distinct"),
            F.coalesce(F.sum(F.when(F.col("__has_null"), F.col("__copies"))), F.lit(0)).cast("bigint").alias("rows_with_null"),
        )
        parts.append(stats.select(
            F.lit(name).alias("table_name"), "rows",
            (F.col("rows") - F.col("__distinct")).alias("duplicate_rows"),
            "rows_with_null",
            F.col("__distinct").cast("bigint").alias("conforming_rows"),
            F.when(F.col("rows") > 0, F.lit(100.0) * F.col("__distinct") / F.col("rows")).otherwise(F.lit(0.0)).alias("conforming_pct"),
        ))
    return _union(parts)


def null_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """Null percentage of every column of every table, highest first within each table."""
    parts = []
    for name, df in tables.items():
        total = F.count(F.lit(1))
        parts.append(df.agg(F.array(*[
            F.struct(
                F.lit(c).alias("column_name"),
                F.when(total > 0, F.lit(100.0) * F.count_if(F.col(c).isNull()) / total).otherwise(F.lit(0.0)).alias("null_pct"),
            )
            for c in df.columns
        ]).alias("r")).select(F.lit(name).alias("table_name"), F.inline("r")))
    return _union(parts).orderBy("table_name", F.col("null_pct").desc(), "column_name")


def quality_summary(gate: DataFrame, expectations: DataFrame) -> DataFrame:
    """Total, passed and failed results per source and table, plus one overall row per source."""
    rows = gate.select(
        F.lit("gate").alias("source"), "table_name", (F.col("status") == PASS).alias("ok")
    ).unionByName(expectations.select(
        F.lit("expectations").alias("source"), "table_name", F.coalesce(F.col("success"), F.lit(False)).alias("ok")
    ))
    summary = rows.rollup("source", "table_name").agg(
        F.count(F.lit(1)).alias("total"), F.count_if("ok").alias("passed"),
        F.grouping_id().alias("__level"),
    )
    return summary.where(F.col("__level") < 3).select(
        "source", F.when(F.col("__level") == 0, F.col("table_name")).alias("table_name"),
        "total", "passed", (F.col("total") - F.col("passed")).alias("failed"),
    )


# ---------------------------------------------------------------- quarantine

def quarantine_sales(raw_sales: DataFrame, raw_members: DataFrame, rules: RetailRules = DEFAULT_RULES) -> DataFrame:
    """One record per offending raw sales line and rule; clean lines give none.

    Exact repeats: every copy beyond the first is recorded.  Copies are
    counted per distinct row and the surplus is re-emitted in bounded chunks
    (:func:`surplus_copies`), so the records of a row repeated millions of times
    are spread over many tasks and the result does not depend on row order.
    """
    extra = surplus_copies(raw_sales).select(
        F.col("sale_id").alias("record_id"), F.lit("DUPLICATED_TRANSACTION").alias("error_type"),
        F.lit("Silver").alias("layer"), F.lit("exact repeat of an earlier sales line").alias("description"),
    )
    typed = raw_sales.select(
        "sale_id",
        F.col("member_id").alias("__text"),
        parse_date("sale_date").alias("sale_date"),
        parse_whole("quantity").alias("quantity"),
        parse_money("unit_price").alias("unit_price"),
        parse_money("discount").alias("discount"),
    )
    lines = resolve_key(typed, resolved_member(F.col("__text")), raw_members, "member_id", "member_id",
                        rules.anonymous_member_id)
    invalid_customer = clean_text("__text").isNotNull() & (F.col("member_id") == rules.anonymous_member_id)
    first, last = F.lit(rules.expected_first_sale), F.lit(rules.expected_last_sale)
    out_of_range = F.col("sale_date").isNull() | (F.col("sale_date") < first) | (F.col("sale_date") > last)
    raw_net = (F.col("quantity") * F.col("unit_price")) - F.col("discount")
    checks = F.array_compact(F.array(
        F.when(invalid_customer, F.struct(F.lit("INVALID_CUSTOMER").alias("error_type"), F.lit("Silver").alias("layer"),
                                          F.lit("member id names no loyalty member").alias("description"))),
        F.when(out_of_range, F.struct(F.lit("OUT_OF_RANGE_DATE").alias("error_type"), F.lit("Bronze").alias("layer"),
                                      F.lit("sale date missing or outside the expected period").alias("description"))),
        F.when(raw_net < 0, F.struct(F.lit("NEGATIVE_NET_SALE").alias("error_type"), F.lit("Gold").alias("layer"),
                                     F.lit("discount above the gross amount").alias("description"))),
    ))
    per_rule = lines.select(F.col("sale_id").alias("record_id"), F.explode(checks).alias("e")).select(
        "record_id", "e.error_type", "e.layer", "e.description"
    )
    return extra.unionByName(per_rule).select(
        "record_id", "error_type", "layer", F.lit("pos_transactions").alias("table_name"), "description"
    )
