"""A tamper-evident manifest of a table: Merkle trees over its rows.

Every row gets a digest, its leaf.  Leaves of one group (a language, say) stand
in key order, and runs of ``arity`` neighbours are hashed together, level by
level, until one digest is left, the group's subroot.  The subroots are hashed
the same way into the root of the table.

On each level the nodes find their siblings by equi-joins on computed positions,
and the node in slot zero of a run emits the parent.  On the way back down every
node takes over the proof of its parent: the siblings that are needed to compute
the root from one row alone.  No join meets more than one run of nodes, however
large a group is.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mercato.operators.ranking import global_row_number
from mercato.session import new_work_dir

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


def leaf_digest(values: Sequence[Column]) -> Column:
    """SHA-256 over all values, each preceded by its length in bytes; a null is a dash."""
    texts = [v.cast("string") for v in values]
    marked = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*marked), 256)


def folded_root(leaf: Column, path: Column) -> Column:
    """The root that follows from a leaf and its proof."""
    return F.aggregate(path, leaf, lambda own, step: F.sha2(F.concat(step["before"], own, step["after"]), 256))


def proof_digest(path: Column) -> Column:
    """SHA-256 over the siblings of a proof, from the leaf's level to the root's."""
    return F.sha2(F.array_join(F.transform(path, lambda step: F.concat(step["before"], step["after"])), ""), 256)


def _beside(nodes: DataFrame, arity: int) -> DataFrame:
    """Add the digests of the siblings before and after each node, joined into two texts."""
    slot = F.pmod("index", F.lit(arity))
    known = nodes.select(F.col("tree").alias("__tree"), F.col("index").alias("__index"), "hash")
    before, after = [], []
    for shift in range(1, arity):
        # The neighbour in a pair, else the next slots of the run, starting again at zero past its end.
        ahead = F.pmod(slot + shift, F.lit(arity))
        sibling = F.col("index").bitwiseXOR(F.lit(1)) if arity == 2 else F.col("index") - slot + ahead
        nodes = nodes.withColumn("__at", sibling).join(
            known.withColumnRenamed("hash", f"__{shift}"), (F.col("tree") == F.col("__tree")) & (F.col("__at") == F.col("__index")), "left"
        ).drop("__tree", "__index", "__at")
        after.append(F.when(ahead > slot, F.col(f"__{shift}")))
        before.append(F.when(ahead < slot, F.col(f"__{shift}")))
    joined = nodes.withColumns({"before": F.concat_ws("", *before), "after": F.concat_ws("", *after)})
    return joined.drop(*(f"__{shift}" for shift in range(1, arity)))


def _parents(level: DataFrame, arity: int) -> DataFrame:
    return level.where(F.pmod("index", F.lit(arity)) == 0).select(
        "tree", F.expr(f"index div {arity}").alias("index"), F.expr(f"(size + {arity - 1}) div {arity}").alias("size"),
        F.sha2(F.concat("hash", "after"), 256).alias("hash"),
    )


def _climb(nodes: DataFrame, arity: int, path: str) -> tuple[list[DataFrame], DataFrame]:
    """The written levels of all trees, and each tree's top digest with the ``level`` that it stands on.

    ``nodes`` has ``tree``, ``index`` (from 0), ``size`` (nodes of the tree) and
    ``hash``.  Trees of different height climb together; a finished one rests.
    """
    spark = nodes.sparkSession
    tops = [nodes.where("size = 1").select("tree", "hash", F.lit(0).alias("level"))]
    levels, most = [], nodes.agg(F.max("size")).first()[0] or 0
    while most > 1:
        joined = _beside(nodes.where("size > 1"), arity).withColumn("last", F.col("size") <= arity)
        target = f"{path}/{len(levels)}"
        joined.write.partitionBy("last").parquet(target)
        levels.append(spark.read.schema(joined.schema).parquet(target))
        nodes, most = _parents(levels[-1], arity), -(-most // arity)
        top = _parents(levels[-1].where("last"), arity)
        tops.append(top.select("tree", "hash", F.lit(len(levels)).alias("level")))
    reduce(DataFrame.unionByName, tops).write.parquet(f"{path}/tops")
    return levels, spark.read.parquet(f"{path}/tops")


def _descend(nodes: DataFrame, levels: list[DataFrame], tops: DataFrame, arity: int) -> DataFrame:
    """Add the proof ``path`` and the ``subroot`` of their tree to the lowest nodes.

    ``tops`` has ``tree``, ``level``, ``subroot`` and the ``path`` from there on.
    """
    carried = ["tree", "index", "path", "subroot"]

    def above(level: int, below: DataFrame | None) -> DataFrame:
        finished = tops.where(F.col("level") == level).withColumn("index", F.lit(0).cast("long")).select(*carried)
        parents = finished if below is None else below.select(*carried).unionByName(finished)
        return parents.select(*(F.col(c).alias(f"__{c}") for c in carried))

    found = None
    for level in range(len(levels) - 1, -1, -1):
        up = F.expr(f"index div {arity}") == F.col("__index")
        joined = levels[level].join(above(level + 1, found), (F.col("tree") == F.col("__tree")) & up)
        path = F.concat(F.array(F.struct("before", "after")), "__path")
        found = joined.withColumns({"path": path, "subroot": F.col("__subroot")})
    alone = nodes.where("size = 1").join(above(0, None), F.col("tree") == F.col("__tree"))
    alone = alone.withColumns({"path": F.col("__path"), "subroot": F.col("__subroot")})
    wanted = [*nodes.columns, "path", "subroot"]
    return alone.select(*wanted) if found is None else found.select(*wanted).unionByName(alone.select(*wanted))


def manifest(
    docs: DataFrame, fields: Sequence[str] = FIELDS, group: str = "lang", key: str = "doc_id", arity: int = 2,
    received: Mapping[str, str] | None = None,
) -> DataFrame:
    """The leaf and proof of every row: ``key``, ``leaf``, ``received_leaf``, ``subroot``, ``root``, ``path``.

    ``received`` maps fields to the columns that hold their values as they came
    back from elsewhere; ``received_leaf`` is computed with these.  Groups are
    ordered by their text, null first; rows with a null key come first in their
    group, and rows with one key stand in the order of their digests, so equal
    tables have equal roots however their rows are stored.  An empty table has
    no rows and no root.
    """
    spark = docs.sparkSession
    path = new_work_dir(spark, "merkle")
    came = {**{f: f for f in fields}, **(received or {})}
    docs.select(
        docs[key].alias("key"), docs[group].cast("string").alias("group"),
        leaf_digest([docs[f] for f in fields]).alias("hash"), leaf_digest([docs[came[f]] for f in fields]).alias("received_leaf"),
    ).write.parquet(f"{path}/leaves")
    leaves = spark.read.parquet(f"{path}/leaves")
    placed = global_row_number(leaves, [F.asc_nulls_first("group"), F.asc_nulls_first("key"), F.asc("hash")], "place")
    # A group is known by the place of its first leaf, so these numbers keep the order of the groups.
    placed.groupBy("group").agg(F.min("place").alias("tree"), F.count("*").alias("size")).write.parquet(f"{path}/groups")
    groups = spark.read.parquet(f"{path}/groups").withColumnRenamed("group", "__group")
    nodes = placed.join(groups, F.col("group").eqNullSafe(F.col("__group"))).select(
        "key", "received_leaf", "tree", (F.col("place") - F.col("tree")).alias("index"), "size", "hash"
    )
    levels, tops = _climb(nodes, arity, f"{path}/rows")

    ordered = global_row_number(tops, [F.asc("tree")], "place", "size")
    subroots = ordered.select(
        F.lit(0).cast("long").alias("tree"), (F.col("place") - 1).alias("index"), "size", "hash", F.col("tree").alias("own"), "level"
    )
    top_levels, root = _climb(subroots, arity, f"{path}/subroots")
    end = root.select("tree", F.col("level"), F.col("hash").alias("subroot"), F.array().cast("array<struct<before:string,after:string>>").alias("path"))
    proven = _descend(subroots, top_levels, end, arity)
    proven.select(F.col("own").alias("tree"), "level", F.col("hash").alias("subroot"), "path", F.col("subroot").alias("root")).write.parquet(f"{path}/proven")
    proven = spark.read.parquet(f"{path}/proven")
    first = root.first()
    return _descend(nodes, levels, proven, arity).select(
        F.col("key").alias(key), F.col("hash").alias("leaf"), "received_leaf", "subroot",
        F.lit(first and first.hash).cast("string").alias("root"), "path",
    )


def verify(docs: DataFrame, received: Mapping[str, str], key: str = "doc_id", **options) -> DataFrame:
    """Whether the rows as received still lead to the root of the table.

    Returns ``key``, ``leaf``, ``subroot``, ``root``, ``proof_sha256`` of the
    original rows, ``folded_root`` from the received row and the original proof,
    and ``verified``: whether it equals the root.
    """
    proofs = manifest(docs, key=key, received=received, **options)
    folded = proofs.withColumn("folded_root", folded_root(F.col("received_leaf"), F.col("path")))
    return folded.select(
        key, "leaf", "subroot", "root", proof_digest(F.col("path")).alias("proof_sha256"), "folded_root",
        (F.col("folded_root") == F.col("root")).alias("verified"),
    )
