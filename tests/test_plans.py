"""Physical plans: no Cartesian or nested-loop joins and no Python UDFs in the retail queries."""

import os
import re

import pytest
from pyspark.sql import functions as F

from mercato.config import GOLD_TABLES, SILVER_TABLES
from mercato.plans import gold, replenishment, reports
from mercato.sources.tables import LayerStore
from mercato.sources.written import WrittenLayers

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython")


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", [*SILVER_TABLES, *GOLD_TABLES])
def test_tables_scan_the_sales_no_more_than_needed(spark, name):
    model = gold.model_for(spark, f"{os.environ['TEST_DATA_DIR']}/sf0.001", persist_sales=False)
    # The written measures of the RFM table hide their own plan.
    table = gold.rfm_measures(model["fact_sales"]) if name == "fact_rfm" else (model if name in GOLD_TABLES else model.silver)[name]
    plan = plan_of(table)
    assert not [op for op in FORBIDDEN if op in plan]
    if name in ("sales", "fact_sales", "kpi_daily_sales", "kpi_top_products"):
        assert len(re.findall(r"FileScan parquet .*pos_transactions", plan)) == 1


def test_approximate_transactions_within_five_percent(spark):
    source = f"{os.environ['TEST_DATA_DIR']}/sf0.1"
    approx = reports.approx_daily_transactions_job(spark, source)
    exact = gold.kpi_daily_sales_job(spark, source).select(
        "sale_date", "country", "channel", "category", "transactions", F.col("net_sales").alias("exact_net")
    )
    keys = ["sale_date", "country", "channel", "category"]
    joined = approx.join(exact, keys, "full_outer")
    assert joined.where(F.col("transactions").isNull() | F.col("transactions_approx").isNull()).count() == 0
    off = joined.where(
        (F.abs(F.col("transactions_approx") - F.col("transactions")) > 0.05 * F.col("transactions"))
        | (F.col("net_sales") != F.col("exact_net"))
    )
    assert off.count() == 0


def test_returns_read_the_sales_fact_once_after_their_own_join(spark):
    source = f"{os.environ['TEST_DATA_DIR']}/sf0.001"
    plan = plan_of(gold.model_for(spark, source)["fact_returns"])
    # The join of returns and sales was written; only the units sold are left to read.
    assert len(re.findall(r"FileScan parquet .*fact_sales", plan)) == 1


def test_orders_read_few_columns_of_the_sales_and_write_none(spark, monkeypatch):
    monkeypatch.setattr(WrittenLayers, "find", lambda *_: None)
    monkeypatch.setattr(LayerStore, "write", lambda *_: 1 / 0)
    plan = plan_of(replenishment.replenishment_orders_job(spark, f"{os.environ['TEST_DATA_DIR']}/sf0.001"))
    assert "pos_transactions" in plan and "payment_type" not in plan
