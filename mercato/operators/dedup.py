"""De-duplication of exactly repeated rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def equal_rows_together(df: DataFrame) -> DataFrame:
    """The rows of ``df``, dealt so that equal rows meet in one partition.

    Grouping them afterwards holds only the distinct rows of a partition in
    memory, not those of a whole input file; copies of a row are counted as they
    arrive and take no memory.
    """
    return df.repartition(*df.columns)


def drop_duplicate_rows(df: DataFrame) -> DataFrame:
    """One row per distinct row, comparing every column with nulls equal to nulls."""
    return equal_rows_together(df).dropDuplicates()


def repeat_rows(df: DataFrame, count_col: str, chunk: int = 100_000) -> DataFrame:
    """Emit each row ``count_col`` times (rows with a count below 1 vanish).

    The copies are generated in two steps: first one row per chunk of at
    most ``chunk`` copies, spread over tasks by a hash of the row, then each
    chunk expanded.  A row to be repeated a billion times thus becomes ten
    thousand chunk rows on many tasks, never one huge array in one task.
    """
    n = F.col(count_col)
    chunks = df.where(n > 0).withColumn(
        "__chunk", F.explode(F.sequence(F.lit(0).cast("bigint"), F.floor((n - 1) / F.lit(chunk)).cast("bigint")))
    )
    spread = chunks.repartition(*[F.col(c) for c in df.columns if c != count_col], F.col("__chunk"))
    size = F.least(F.lit(chunk).cast("bigint"), n - F.col("__chunk") * F.lit(chunk))
    return spread.withColumn("__copy", F.explode(F.sequence(F.lit(1).cast("bigint"), size))).drop(
        "__chunk", "__copy", count_col
    )


def surplus_copies(df: DataFrame) -> DataFrame:
    """Every copy of a row beyond its first, as rows of ``df`` (order-independent)."""
    counted = equal_rows_together(df).groupBy(*df.columns).agg((F.count(F.lit(1)) - 1).alias("__surplus"))
    return repeat_rows(counted, "__surplus")
