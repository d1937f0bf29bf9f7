"""What changed between two full extracts of a table whose source marks no changes.

A change is an id whose rows differ.  Its old and new rows are written, so a copy
of the earlier extract becomes the later one without reading either again.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mercato.sources.tables import LayerStore


def changed_rows(before: DataFrame, after: DataFrame) -> DataFrame:
    """Distinct rows of all ids that are not unchanged, with their copies in either extract.

    The id is the first column.  Ids may repeat or be null; an id is unchanged
    when both extracts hold the same rows equally often.  Values compare exactly,
    and null equals null.  Columns: ``row_id``, ``row`` (a struct of all columns),
    ``copies_before`` and ``copies_after``.
    """
    sides = before.withColumn("__later", F.lit(False)).unionByName(after.withColumn("__later", F.lit(True)))
    # Rows are shuffled once, by id: counting them and comparing the rows of an id both happen there.
    rows = sides.repartition(before.columns[0]).select(
        F.col(before.columns[0]).alias("row_id"), F.struct(*before.columns).alias("row"), "__later"
    )
    counted = rows.groupBy("row_id", "row").agg(
        F.count_if(~F.col("__later")).alias("copies_before"), F.count_if("__later").alias("copies_after")
    )
    differs = F.max(F.col("copies_before") != F.col("copies_after")).over(Window.partitionBy("row_id"))
    return counted.withColumn("__differs", differs).where("__differs").drop("__differs")


def changes(rows: DataFrame) -> DataFrame:
    """One row per changed id: ``change`` (added, removed or changed) and its rows in both extracts."""
    sums = rows.groupBy("row_id").agg(F.sum("copies_before").alias("rows_before"), F.sum("copies_after").alias("rows_after"))
    change = F.when(F.col("rows_before") == 0, "added").when(F.col("rows_after") == 0, "removed").otherwise("changed")
    return sums.select("row_id", change.alias("change"), "rows_before", "rows_after")


def apply_changes(before: DataFrame, rows: DataFrame) -> DataFrame:
    """The later extract, from the earlier one and the written changes."""
    ids = rows.select(F.col("row_id").alias("__id")).distinct()
    kept = before.join(ids, F.col(before.columns[0]).eqNullSafe(F.col("__id")), "left_anti")
    copies = F.explode(F.sequence(F.lit(1).cast("bigint"), F.col("copies_after")))
    new = rows.where("copies_after > 0").select("row", copies.alias("__copy")).select("row.*")
    return kept.unionByName(new)


def extract_changes(spark: SparkSession, before: Mapping[str, DataFrame], after: Mapping[str, DataFrame], store: LayerStore) -> DataFrame:
    """Write the changed rows of every table to ``store`` and list the changes of all tables."""
    written = store.write_many({name: changed_rows(before[name], after[name]) for name in before})
    found = spark.createDataFrame([], "table_name string, row_id bigint, change string, rows_before bigint, rows_after bigint")
    for name, (rows, _) in written.items():
        found = found.unionByName(changes(rows).withColumn("table_name", F.lit(name)))
    return found
