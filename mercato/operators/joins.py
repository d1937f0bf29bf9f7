"""Join operators.

Every join here is an equi-join or a set-membership test.  None of them
forces a broadcast: dimension sides are small by nature, and adaptive query
execution measures the real size of each side at run time, turning a
sort-merge join into a broadcast join only when that measured size is under
``spark.sql.adaptive.autoBroadcastJoinThreshold``.  Beyond it the sort-merge
join stays, and skewed keys (a hot member card, the null key) are split by
AQE's skew-join handling.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def lookup_join(left: DataFrame, right: DataFrame, keys: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Left join ``columns`` of ``right`` onto ``left`` by ``keys``.

    Duplicate right keys multiply left rows, as a relational lookup does;
    null keys never match.
    """
    return left.join(right.select(*keys, *columns), list(keys), "left")


def resolve_key(
    df: DataFrame,
    candidate: Column,
    parents: DataFrame,
    parent_key: str,
    out_col: str,
    sentinel: int = 0,
) -> DataFrame:
    """Set ``out_col`` to ``candidate`` when it is a parent key, else to ``sentinel``.

    The row is always kept.  Parent keys are de-duplicated first, so a
    repeated parent key can never multiply fact rows.
    """
    known = parents.select(F.col(parent_key).alias("__known_key")).distinct()
    joined = df.withColumn("__candidate", candidate).join(
        known, F.col("__candidate") == F.col("__known_key"), "left"
    )
    return joined.withColumn(
        out_col, F.coalesce(F.col("__known_key"), F.lit(sentinel).cast("bigint"))
    ).drop("__candidate", "__known_key")


def keep_known(df: DataFrame, parents: DataFrame, key: str, parent_key: str | None = None) -> DataFrame:
    """Rows of ``df`` whose ``key`` is a parent key; a null key drops the row."""
    parent_key = parent_key or key
    right = parents.select(F.col(parent_key).alias("__parent_key"))
    return df.join(right, F.col(key) == F.col("__parent_key"), "left_semi")


def orphan_rows(df: DataFrame, parents: DataFrame, key: str, parent_key: str | None = None) -> DataFrame:
    """Rows of ``df`` with no parent; a null key counts as an orphan."""
    parent_key = parent_key or key
    right = parents.select(F.col(parent_key).alias("__parent_key"))
    return df.join(right, F.col(key) == F.col("__parent_key"), "left_anti")


def period_over_period(
    df: DataFrame,
    date_col: str,
    keys: Sequence[str],
    measure: str,
    days: int,
    prior_col: str,
    change_col: str,
) -> DataFrame:
    """Compare each row with the same group's row exactly ``days`` calendar days earlier.

    ``prior_col`` is the earlier measure (0 when that day has no row) and
    ``change_col`` is ``(now - prior) / prior`` when prior > 0, else 0.  Date
    and keys identify a row.  The window covers the one earlier day by its
    date, not the previous *row*, so missing days do not matter; a row without
    a date has no prior.
    """
    earlier = Window.partitionBy(*keys).orderBy(F.unix_date(date_col)).rangeBetween(-days, -days)
    zero = F.lit(0).cast(df.schema[measure].dataType)
    prior = F.when(F.col(date_col).isNotNull(), F.first(measure).over(earlier))
    compared = df.withColumn(prior_col, F.coalesce(prior, zero))
    change = (F.col(measure) - F.col(prior_col)).cast("double") / F.col(prior_col).cast("double")
    return compared.withColumn(change_col, F.when(F.col(prior_col) > 0, change).otherwise(F.lit(0.0)))
