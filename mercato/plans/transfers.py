"""Which stores should send surplus stock to others of their zone before suppliers are asked."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mercato.config import DEFAULT_ZONE
from mercato.plans import gold
from mercato.plans.silver import STOCK_QUANTITIES

_LINE = ["product_id", "distribution_zone"]


def latest_stock(stock: DataFrame) -> DataFrame:
    """The latest dated snapshot of each product and store.

    Ties go to the larger snapshot id, then to the lower quantities in the order
    of ``STOCK_QUANTITIES``, so repeated snapshots change nothing.
    """
    latest = F.max(F.struct("snapshot_date", "snapshot_id", *((-F.col(q)).alias(q) for q in STOCK_QUANTITIES))).alias("latest")
    found = stock.where("snapshot_date is not null").groupBy("product_id", "store_id").agg(latest)
    return found.select("product_id", "store_id", *((-F.col(f"latest.{q}")).alias(q) for q in STOCK_QUANTITIES))


def _lined_up(stores: DataFrame, units: str, store: str) -> DataFrame:
    """Stores with ``units`` in line, largest first: each holds the places from ``first`` up to before ``end``."""
    line = Window.partitionBy(*_LINE).orderBy(F.col(units).desc(), "store_id").rowsBetween(Window.unboundedPreceding, 0)
    end = F.sum(units).over(line)
    return stores.where(F.col(units) > 0).select(*_LINE, F.col("store_id").alias(store), (end - F.col(units)).alias("first"), end.alias("end"))


def store_transfers(stock: DataFrame, products_dim: DataFrame, stores_dim: DataFrame) -> DataFrame:
    """Units of each product to move between two stores of a zone.

    Surplus is what is on hand and not reserved above both minimum and maximum;
    need is what is missing to the minimum, counting deliveries on their way.
    Surplus and needed units of a product and zone form two lines, and the units
    at the same place belong together.  Unknown products and stores, and stores
    outside all zones, take no part.
    """
    zones = stores_dim.where(F.col("distribution_zone") != DEFAULT_ZONE).select("store_id", "distribution_zone").distinct()
    known = latest_stock(stock).join(products_dim.select("product_id"), "product_id", "left_semi").join(zones, "store_id")
    known = known.withColumns({
        "surplus": F.col("on_hand") - F.col("reserved") - F.greatest("min_stock", "max_stock"),
        "need": F.col("min_stock") - (F.col("on_hand") + F.col("in_transit") - F.col("reserved")),
    })
    # A line holds the stores of one zone at most, and only pairs whose places overlap are kept.
    senders, receivers = _lined_up(known, "surplus", "from_store_id"), _lined_up(known, "need", "to_store_id")
    overlap = F.least("s.end", "r.end") - F.greatest("s.first", "r.first")
    same = [F.col(f"s.{c}") == F.col(f"r.{c}") for c in _LINE]
    met = senders.alias("s").join(receivers.alias("r"), [*same, F.col("s.first") < F.col("r.end"), F.col("r.first") < F.col("s.end")])
    return met.select("s.product_id", "from_store_id", "to_store_id", "s.distribution_zone", overlap.alias("quantity"))


def store_transfers_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Transfers proposed from the latest stock."""
    model = gold.written_model(spark, source_dir, persist_sales=False)
    return store_transfers(model.silver["stock"], model["dim_products"], model["dim_stores"])
