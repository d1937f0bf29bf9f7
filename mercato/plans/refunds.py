"""Approved returns compared with the sales that they refer to."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.functions.parse import MONEY_TYPE
from mercato.plans.silver import SilverTables
from mercato.sources.tables import SourceTables


def refund_audit(returns: DataFrame, sales: DataFrame) -> DataFrame:
    """One row per returned sale: what was sold and paid, what came back, and what does not fit.

    A return or a sale may be sent again with corrections; the greatest values
    count.  Flags are false where one of the sides is missing.
    """
    approved = returns.where(F.lower("return_status") == "approved")
    single = approved.groupBy("sale_id", "return_id").agg(
        F.max("returned_quantity").alias("units"), F.max("refund").alias("refund"), F.min("return_date").alias("returned_on")
    )
    returned = single.groupBy("sale_id").agg(
        F.sum("units").cast("bigint").alias("returned_units"), F.sum("refund").cast(MONEY_TYPE).alias("refunded"), F.min("returned_on").alias("returned_on")
    )
    lines = sales.select("sale_id", "quantity", "net", "sale_date", F.lit(True).alias("known"))
    audited = returned.join(lines, "sale_id", "left").groupBy(*returned.columns).agg(
        F.max("quantity").alias("sold_units"), F.max("net").alias("paid"), F.min("sale_date").alias("sold_on"), F.max("known").alias("known")
    )
    flag = lambda condition: F.coalesce(condition, F.lit(False))
    return audited.select(
        "sale_id", "sold_units", "paid", "returned_units", "refunded",
        F.col("known").isNull().alias("unknown_sale"),
        flag(F.col("returned_units") > F.col("sold_units")).alias("excess_units"),
        flag(F.col("refunded") > F.col("paid")).alias("excess_refund"),
        flag(F.col("returned_on") < F.col("sold_on")).alias("before_sale"),
    )


def refund_audit_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Audit of all approved returns."""
    silver = SilverTables(SourceTables(spark, source_dir))
    return refund_audit(silver["returns"], silver["sales"])
