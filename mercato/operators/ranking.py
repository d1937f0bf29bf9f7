"""Ranking operators: exact global ranks, quantile scores, top-n and latest rows.

A window with ``orderBy`` and no ``partitionBy`` moves every row into a
single task.  :func:`global_row_number` gives the same exact ranks with the
work spread over many tasks: rows are range-partitioned on the full sort
key (Spark samples the boundaries), each partition is sorted locally and
written once, and a running offset from the per-partition counts (one row per partition, so its
size is bounded by the partition count) turns local positions into global
ranks.  Sizes and positions come from the same written rows, so the sampled
boundaries only affect balance, never the result.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mercato.session import new_work_dir

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row index in the low 33 bits


def global_row_number(
    df: DataFrame,
    order: Sequence[Column],
    rank_col: str = "rank",
    total_col: str | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """Add ``rank_col`` = 1..n in the total order ``order``.

    ``order`` must be a total order (end it with a unique key), so ranks are
    deterministic and the same at any partition count.  ``total_col``, when
    given, receives n.  The partitioned rows are written to the shared folder.
    """
    spark = df.sparkSession
    n_parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    sort_keys = [c for c in order]
    local = (
        df.repartitionByRange(n_parts, *sort_keys)
        .sortWithinPartitions(*sort_keys)
        .withColumn("__part", F.spark_partition_id())
        .withColumn("__pos", F.monotonically_increasing_id())
    )
    path = new_work_dir(spark, "ranks")
    local.write.parquet(path)
    local = spark.read.schema(local.schema).parquet(path)
    sizes = local.groupBy("__part").agg(F.count(F.lit(1)).alias("__size"))
    # One row per partition: the window below runs on at most n_parts rows.
    by_part = Window.orderBy("__part")
    offsets = sizes.select(
        "__part",
        F.coalesce(
            F.sum("__size").over(by_part.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("__offset"),
        F.sum("__size").over(Window.partitionBy()).alias("__total"),
    )
    ranked = local.join(F.broadcast(offsets), "__part").withColumn(
        rank_col,
        F.col("__offset")
        + (F.col("__pos") - F.shiftleft(F.col("__part").cast("bigint"), _LOCAL_BITS))
        + F.lit(1),
    )
    if total_col:
        ranked = ranked.withColumn(total_col, F.col("__total"))
    return ranked.drop("__part", "__pos", "__offset", "__total")


def quintile_from_rank(rank: Column, total: Column) -> Column:
    """Score 1-5 of rank r among n: ``max(1, ceil(5(r-1)/(n-1)))``, and 3 when n = 1.

    This cuts the ranks at evenly interpolated quantiles.  ``ntile(5)`` is
    not the same cut: it differs whenever n mod 5 is 2, 3 or 4.
    """
    r = rank.cast("bigint")
    n = total.cast("bigint")
    # ceil(5(r-1)/(n-1)) in exact integer arithmetic: floor((5(r-1) + n-2) / (n-1)).
    num = F.lit(5) * (r - 1) + n - 2
    den = F.greatest(n - 1, F.lit(1).cast("bigint"))
    quotient = ((num - F.pmod(num, den)) / den).cast("bigint")
    return F.when(n == 1, F.lit(3)).otherwise(F.greatest(quotient, F.lit(1).cast("bigint")).cast("int"))


def quantile_score(
    df: DataFrame,
    value: str,
    tie_break: str,
    score_col: str,
    ascending: bool = True,
    partitions: int | None = None,
) -> DataFrame:
    """Score rows 1-5 by ``value``; equal values are ordered by ascending ``tie_break``.

    Equal values can get different scores, because every row has a unique rank.
    """
    v = F.col(value).asc() if ascending else F.col(value).desc()
    ranked = global_row_number(
        df, [v, F.col(tie_break).asc()], "__rank", "__n", partitions=partitions
    )
    return ranked.withColumn(score_col, quintile_from_rank(F.col("__rank"), F.col("__n"))).drop(
        "__rank", "__n"
    )


def top_n_per_group(
    df: DataFrame, group: str, order: Sequence[Column], n: int, rank_col: str = "rank"
) -> DataFrame:
    """Keep the first ``n`` rows of each group in ``order``, numbered 1..n without gaps.

    Spark plans a partial group limit before the shuffle, so each task sends
    at most ``n`` rows per group however large the group is.
    """
    w = Window.partitionBy(group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= n)


def latest_per_group(df: DataFrame, keys: Sequence[str], order: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """One row per ``keys``: the values of ``columns`` on the row with the greatest ``order``.

    A plain ``max`` over a struct (order fields first) is a partial
    aggregate, so a large group never has to sit in one task.
    """
    payload = [c for c in columns if c not in order]
    best = F.max(F.struct(*[F.col(c) for c in order], *[F.col(c) for c in payload])).alias("__best")
    out = df.groupBy(*keys).agg(best)
    return out.select(*keys, *[F.col(f"__best.{c}").alias(c) for c in list(order) + payload])
