"""Versions of products with their dates of validity, from the extracts kept in bronze.

A version is a longest run of successive extracts in which a product has the
same supplier, category, list price and active flag.  Each extract adds files:
the versions that it closes, which are never written again, and the versions
that are open after it.  An extract counts once the log names it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.plans.silver import silver_products
from mercato.sources.bronze import BronzeBatch, list_batches
from mercato.sources.commits import CommitLog

ATTRIBUTES = ("supplier_id", "category", "list_price", "is_active")
_OPEN = "product_id bigint, supplier_id bigint, category string, list_price decimal(18,2), is_active boolean, valid_from date"
_CLOSED = f"{_OPEN}, valid_to date"


class ProductHistory:
    """The written history under ``root``; one writer at a time."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")
        self.extracts = CommitLog(spark, f"{self.root}/extracts")

    def versions(self) -> DataFrame:
        """All versions: the attributes, ``valid_from``, ``valid_to`` (null: none) and ``is_current``."""
        taken = self.extracts.entries()
        closed = self._read("closed", _CLOSED, [e.folder for e in taken])
        current = self._open(taken).withColumn("valid_to", F.lit(None).cast("date"))
        return closed.unionByName(current).withColumn("is_current", F.col("valid_to").isNull())

    def take_in(self, extract_id: str, day: str, products: DataFrame) -> bool:
        """Add the cleaned products of one full extract; False when it was taken in before.

        ``day`` is the extract's date (yyyy-MM-dd), later than that of all
        before it.  Repeated product ids count once, with the greatest values.
        A row without a product id is left out.
        """
        taken = self.extracts.entries()
        if any(e.source_id == extract_id for e in taken):
            return False
        if taken and day <= taken[-1].parts[0]:
            raise ValueError(f"extract {extract_id} of {day} is not later than the last one of {taken[-1].parts[0]}")
        seen = products.where("product_id is not null").groupBy("product_id").agg(F.max(F.struct(*ATTRIBUTES)).alias("new"))
        known = self._open(taken).select("product_id", "valid_from", F.struct(*ATTRIBUTES).alias("old"))
        # A struct is null on the side that lacks the product, so it differs from one of null attributes.
        both = known.join(seen, "product_id", "full_outer")
        same = F.col("old").eqNullSafe(F.col("new"))

        folder, today = self.extracts.new_folder(), F.lit(day).cast("date")
        ended = both.where(F.col("old").isNotNull() & ~same)
        ended.select("product_id", "old.*", "valid_from", today.alias("valid_to")).write.parquet(f"{self.root}/closed/{folder}")
        valid = both.where(F.col("new").isNotNull())
        since = F.when(same, F.col("valid_from")).otherwise(today).alias("valid_from")
        valid.select("product_id", "new.*", since).write.parquet(f"{self.root}/open/{folder}")
        self.extracts.commit(extract_id, folder, [day])
        return True

    def take_in_bronze(self, bronze_root: str) -> list[str]:
        """Add all extracts of ``product_master`` landed in bronze since the last call, oldest first."""
        landed = list_batches(self.spark, bronze_root, ["product_master"])
        day = F.date_format("ingestion_timestamp", "yyyy-MM-dd").alias("day")
        batches = landed.select("ingestion_timestamp", "batch_id", day).orderBy("ingestion_timestamp").collect()
        source = lambda b: silver_products(BronzeBatch(self.spark, bronze_root, b.batch_id)["product_master"])
        return [b.batch_id for b in batches if self.take_in(b.batch_id, b.day, source(b))]

    def _open(self, taken) -> DataFrame:
        return self._read("open", _OPEN, [e.folder for e in taken[-1:]])

    def _read(self, table: str, schema: str, folders: list[str]) -> DataFrame:
        if not folders:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*(f"{self.root}/{table}/{f}" for f in folders))


def with_version(sales: DataFrame, versions: DataFrame) -> DataFrame:
    """Sales lines with the product attributes that were valid on their date (null where none were).

    Versions of a product do not overlap, so no line is repeated.
    """
    own = versions.select(F.col("product_id").alias("__product"), *ATTRIBUTES, "valid_from", "valid_to")
    valid = (F.col("sale_date") >= F.col("valid_from")) & (F.col("valid_to").isNull() | (F.col("sale_date") < F.col("valid_to")))
    return sales.join(own, (F.col("product_id") == F.col("__product")) & valid, "left").drop("__product", "valid_from", "valid_to")
