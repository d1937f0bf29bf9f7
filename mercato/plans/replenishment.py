"""What to order from suppliers before shelves run low."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.config import DEFAULT_RULES, RetailRules
from mercato.operators import keep_known, lookup_join
from mercato.plans import gold


def stock_positions(stock: DataFrame) -> DataFrame:
    """The latest dated snapshot of each product and store: ``available``, ``min_stock``, ``max_stock``.

    Available is what is on hand and on its way, less what is reserved.  Ties go
    to the larger snapshot id, then to the lower available, minimum and maximum.
    """
    values = {"available": F.col("on_hand") + F.col("in_transit") - F.col("reserved"), "min_stock": F.col("min_stock"), "max_stock": F.col("max_stock")}
    latest = F.max(F.struct("snapshot_date", "snapshot_id", *((-v).alias(c) for c, v in values.items()))).alias("latest")
    found = stock.where("snapshot_date is not null").groupBy("product_id", "store_id").agg(latest)
    return found.select("product_id", "store_id", *((-F.col(f"latest.{c}")).alias(c) for c in values))


def replenishment_orders(
    stock: DataFrame, consumption: DataFrame, products_dim: DataFrame, stores_dim: DataFrame, rules: RetailRules = DEFAULT_RULES
) -> DataFrame:
    """Orders for products that will be below their minimum when a delivery can arrive.

    Demand during the supplier's lead time is the recent consumption carried on,
    in whole units rounded up; an unknown lead time counts as none.  The order
    fills the store up to its maximum at the time of delivery.
    """
    known = keep_known(stock_positions(stock), stores_dim, "store_id")
    known = known.join(products_dim.select("product_id", "supplier_id", "lead_time_days"), "product_id")
    sold = lookup_join(known, consumption, ["product_id", "store_id"], ["total_units"])
    window, zero = rules.consumption_window_days, F.lit(0).cast("bigint")
    lead = F.greatest(F.coalesce("lead_time_days", zero), zero)
    sold = sold.withColumn("lead_time_days", lead).withColumn("__due", F.coalesce("total_units", zero) * lead)
    # Exact division, rounded up.
    sold = sold.withColumn("lead_demand", F.expr(f"case when __due > 0 then (__due + {window - 1}) div {window} else __due div {window} end"))
    orders = sold.withColumn("order_quantity", F.col("max_stock") - F.col("available") + F.col("lead_demand"))
    return orders.where("available - lead_demand < min_stock and order_quantity > 0").select(
        "product_id", "store_id", "supplier_id", "available", "min_stock", "max_stock", "lead_time_days", "lead_demand", "order_quantity"
    )


def replenishment_orders_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders proposed from the latest stock and the last two weeks of sales."""
    # The last two weeks need few columns of the sales: reading these twice costs less than writing all.
    model = gold.written_model(spark, source_dir, persist_sales=False)
    consumption = gold.average_consumption(model["fact_sales"])
    return replenishment_orders(model.silver["stock"], consumption, model["dim_products"], model["dim_stores"])
