"""The daily run: restarts, gates that name what failed, and publishing."""

import datetime as dt

import pytest
from mercato.plans import daily
from mercato.schemas import RAW_SCHEMAS

LATE = dt.datetime(2025, 6, 14, 23, 50, tzinfo=dt.timezone.utc)
NEXT_DAY = dt.datetime(2025, 6, 15, 1, 0, tzinfo=dt.timezone.utc)


class HandMadeSource:
    """A small shop whose tables meet every rule; ``broken`` tables fail when read."""

    def __init__(self, spark, missing=(), sales=()):
        self.spark, self.missing, self.broken = spark, set(missing), set()
        self.rows = {
            "supplier_master": [(1, "Andes", "Peru", "3", "4.5", "true")],
            "product_master": [(p, "07", f"Item {p}", "Bebidas", "Bebidas - Subcategoria 1", "Linea 1", 1, "10.00", "1.0", "unidad",
                                "true", "2024-01-01") for p in (100, 101)],
            "store_master": [(10, "Centro", "hypermarket", "Lima", "Peru", 900, "true", "2020-01-01")],
            "loyalty_members": [(5, "2024-01-01", "Lima", "F", "26-35", "ecommerce", "true", "2025-06-01")],
            "pos_transactions": [(s, "5", 10, 100 + s % 2, "2025-06-01", "10:00:00", "2", "10.00", "1.00", "cash", "ecommerce") for s in range(1, 5)]
            + list(sales),
            "stock_snapshots": [(1, 100, 10, "2025-06-01", "50", "0", "0", "5", "90")],
            "product_returns": [(1, 1, 101, 10, "2025-06-03", "1", "DAMAGED", "ecommerce", "approved", "9.50")],
        }

    def exists(self, table):
        return table not in self.missing

    def __getitem__(self, table):
        if table in self.broken:
            raise OSError(f"cannot read {table}")
        return self.spark.createDataFrame(self.rows[table], RAW_SCHEMAS[table])


def test_a_missing_raw_table_fails_only_the_checks_that_need_it(spark, tmp_path):
    area, source = daily.RunArea(str(tmp_path / "area")), HandMadeSource(spark, missing=["stock_snapshots"])
    silver, gold, _, _ = daily.build_layers(spark, source, area)
    results = daily.run_checks(spark, source, silver, gold, area.store("results", spark), LATE)
    assert results["check_results"].groupBy("check_group").count().count() == 5
    failed = {(r.check_group, r.check_name) for r in results["check_results"].where("status = 'FAIL'").collect()}
    assert failed == {
        ("tables_exist", "bronze.stock_snapshots"), ("tables_exist", "silver.stock"), ("tables_exist", "gold.fact_inventory"),
        ("row_counts", "fact_inventory"), ("foreign_keys", "fact_inventory.product_id"),
        ("business_rules", "coverage_present"), ("business_rules", "alert_needs_consumption"),
    }
