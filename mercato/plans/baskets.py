"""Subcategories that are bought together more often than by chance."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.operators import lookup_join
from mercato.plans import gold
from mercato.session import new_work_dir
from mercato.sources.tables import LayerStore


def basket_contents(sales_fact: DataFrame, products_dim: DataFrame) -> DataFrame:
    """Each different set of subcategories (``items``, ascending) with the number of ``baskets`` that hold it.

    A basket is what one identified member bought on one day in any store.
    """
    lines = gold.identified_sales(sales_fact).where("sale_date is not null")
    lines = lookup_join(lines, products_dim, ["product_id"], ["subcategory"]).where("subcategory is not null")
    baskets = lines.groupBy("member_id", "sale_date").agg(F.sort_array(F.collect_set("subcategory")).alias("items"))
    return baskets.groupBy("items").agg(F.count("*").alias("baskets"))


def basket_affinity(contents: DataFrame) -> DataFrame:
    """Support and lift of every pair of subcategories found together.

    Pairs are made from the different contents, not from the baskets: a common
    basket counts once with its number.  ``contents`` is read three times and
    should be a written table.
    """
    total = contents.agg(F.sum("baskets")).scalar()
    single = contents.select(F.explode("items").alias("item"), "baskets").groupBy("item").agg(F.sum("baskets").alias("n"))
    firsts = contents.select("items", "baskets", F.posexplode("items").alias("at", "subcategory_a"))
    # Items after the first of the pair; the others come up when those are first.
    after = F.slice("items", F.col("at") + 2, F.size("items"))
    pairs = firsts.select("subcategory_a", F.explode(after).alias("subcategory_b"), "baskets")
    both = pairs.groupBy("subcategory_a", "subcategory_b").agg(F.sum("baskets").alias("baskets_both"))
    own = lambda side: single.select(F.col("item").alias(f"subcategory_{side}"), F.col("n").alias(f"baskets_{side}"))
    counted = both.join(own("a"), "subcategory_a").join(own("b"), "subcategory_b")
    a, b, together = (F.col(f"baskets_{c}").cast("double") for c in ("a", "b", "both"))
    return counted.select(
        "subcategory_a", "subcategory_b", "baskets_a", "baskets_b", "baskets_both",
        (together / total).alias("support"), (together * total / (a * b)).alias("lift"),
    )


def basket_affinity_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Affinity of all pairs of subcategories in the sales fact."""
    model = gold.written_model(spark, source_dir, persist_sales=False)
    store = LayerStore(spark, new_work_dir(spark, "baskets"))
    return basket_affinity(store.write("contents", basket_contents(model["fact_sales"], model["dim_products"])))
