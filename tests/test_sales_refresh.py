"""The incrementally kept sales model equals a full build and survives stops and repeats."""

import pytest
from pyspark.sql import functions as F

from mercato.plans import gold
from mercato.plans.sales_refresh import RefreshedSales, daily_sales_changes
from mercato.plans.silver import SilverTables
from mercato.sources.tables import SourceTables
from support import normalized


class WithLines:
    """The source tables with other sales lines."""

    def __init__(self, tables, lines):
        self.tables, self.lines = tables, lines

    def __getitem__(self, name):
        return self.lines if name == "pos_transactions" else self.tables[name]


def few_weeks(tables):
    """The last weeks of sales and all lines without a usable date."""
    return tables["pos_transactions"].where("sale_date >= '2025-05-05' or not coalesce(sale_date like '202_-__-__', false)")


def full_build(tables, lines):
    return gold.GoldModel(SilverTables(WithLines(tables, lines)))


def same(left, right):
    return normalized(left.select(*right.columns).collect()) == normalized(right.collect())


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_any_split_into_loads_gives_the_full_build(spark, tmp_path, folder):
    import os

    tables = SourceTables(spark, f"{os.environ['TEST_DATA_DIR']}/{folder}")
    lines = few_weeks(tables)
    part = F.pmod(F.xxhash64("sale_id", "product_id", "quantity"), F.lit(3))
    model = RefreshedSales(spark, str(tmp_path / "model"), tables)
    for n in range(3):
        assert model.take_in(f"load-{n}", lines.where(part == n))
    whole = full_build(tables, lines)
    assert same(model.daily_sales(), whole["kpi_daily_sales"])
    assert same(model.fact_sales(), whole["fact_sales"])
    # An earlier state stays readable.
    assert same(model.daily_sales(after=1), full_build(tables, lines.where(part == 0))["kpi_daily_sales"])
    changes = daily_sales_changes(model, since=1)
    assert changes.count() == whole["kpi_daily_sales"].count() and changes.columns[-1] == "previous_net"


def test_repeats_stops_and_other_days_change_nothing(spark, tmp_path, sf0001, monkeypatch):
    tables = SourceTables(spark, sf0001)
    lines = few_weeks(tables)
    late = lines.where("sale_date = '2025-05-12'").limit(1)
    model = RefreshedSales(spark, str(tmp_path / "model"), tables)
    assert model.take_in("a", lines)
    files, before = set(model.daily_sales().inputFiles()), normalized(model.daily_sales().collect())
    assert not model.take_in("a", lines) and set(model.daily_sales().inputFiles()) == files

    def stop(*_):
        raise RuntimeError("stopped")

    # The load stops after all files are written but before it counts.
    with monkeypatch.context() as broken:
        broken.setattr(model.loads, "commit", stop)
        with pytest.raises(RuntimeError):
            model.take_in("b", late)
    assert normalized(model.daily_sales().collect()) == before
    assert model.take_in("b", late)
    assert same(model.daily_sales(), full_build(tables, lines.unionByName(late))["kpi_daily_sales"])
    rewritten = files - set(model.daily_sales().inputFiles())
    assert {f.split("sale_date=")[1][:10] for f in rewritten} == {"2025-05-12", "2025-05-19"}


def test_loads_without_usable_lines(spark, tmp_path, sf0001):
    tables = SourceTables(spark, sf0001)
    lines = few_weeks(tables)
    model = RefreshedSales(spark, str(tmp_path / "model"), tables)
    assert model.daily_sales().count() == model.fact_sales().count() == 0
    assert model.take_in("none", lines.limit(0)) and model.daily_sales().count() == 0
    undated = lines.limit(20).withColumn("sale_date", F.lit("unknown"))
    assert model.take_in("undated", undated) and model.daily_sales().count() == 0
    assert same(model.fact_sales(), full_build(tables, undated)["fact_sales"])


def test_date_filter_prunes_the_fact(spark, tmp_path, sf0001):
    tables = SourceTables(spark, sf0001)
    model = RefreshedSales(spark, str(tmp_path / "model"), tables)
    model.take_in("a", few_weeks(tables))
    plan = model.fact_sales().where("sale_date > '2025-06-10'")._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(sale_date" in plan
