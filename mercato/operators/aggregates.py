"""Aggregation operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def table_max(df: DataFrame, column: str) -> Column:
    """The table-wide maximum of ``column`` as a scalar-subquery column.

    It stays inside the plan (no action, no driver round trip) and can be
    used in any expression on any other DataFrame.
    """
    return df.agg(F.max(column)).scalar()


def trailing_window(
    df: DataFrame, date_col: str, anchor: Column, days: int, include_start: bool
) -> DataFrame:
    """Rows dated in the ``days`` before ``anchor`` (``anchor`` included).

    ``include_start`` decides whether ``anchor - days`` itself is inside:
    a 14-day consumption window excludes it (14 dates), a 90-day RFM window
    includes it (91 dates).  Null dates never qualify.
    """
    start = F.date_sub(anchor, days)
    lower = F.col(date_col) >= start if include_start else F.col(date_col) > start
    return df.where(lower & (F.col(date_col) <= anchor))


def group_aggregate(df: DataFrame, keys: Sequence[str], *measures: Column) -> DataFrame:
    """Grouped aggregate that leaves out rows with a null key.

    Spark keeps null groups by default; the retail KPIs drop them.
    Partial aggregation runs map-side, so a hot key costs one partial row
    per task, not a hot reducer.
    """
    return df.dropna(subset=list(keys)).groupBy(*keys).agg(*measures)


def distinct_aggregate(
    df: DataFrame, keys: Sequence[str], counted: str, count_col: str, measures: dict[str, Column]
) -> DataFrame:
    """Like :func:`group_aggregate`, with the distinct values of ``counted`` as ``count_col``.

    ``measures`` maps each column to its aggregate.  Rows with the same keys and value meet before
    they are grouped: counting distinct values input task by input task would hold nearly all rows of a
    large file in memory, each with the buffers of all measures.
    """
    needed = dict.fromkeys([*keys, counted, *measures])
    dealt = df.dropna(subset=list(keys)).select(*needed).repartition(*keys, counted)
    distinct = F.count_distinct(counted).cast("bigint").alias(count_col)
    return dealt.groupBy(*keys).agg(*measures.values(), distinct)


def value_counts(df: DataFrame, column: str, count_col: str = "count") -> DataFrame:
    """Rows per value of ``column`` (null is a value), most frequent first."""
    return (
        df.groupBy(column)
        .agg(F.count(F.lit(1)).alias(count_col))
        .orderBy(F.col(count_col).desc(), F.col(column).asc_nulls_first())
    )
