"""Near-duplicate documents by ProbMinHash, banding and exact verification.

A text is the multiset of its runs of five words.  Each run sends arrivals of
an exponential process whose rate is its share of the text to random registers;
a register keeps the first.  Two texts agree in a register with the probability
Jaccard similarity of their multisets.  Arrivals stop as soon as none can come
before the latest first arrival of the text.

Texts that agree in a whole band of registers are candidates, and groups of them
may be huge.  An original shares its bands with most of its copies, a copy only
with some.  So the texts that meet in a band are first compared with the few
among them whose bands are most common, and verified links join their members.
What is left apart in a large band meets in blocks of bounded size, where all
registers are compared first; only verified links leave a block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mercato.llm.decontamination import WORD_BYTES
from mercato.llm.ragged import find_words, hash_spans, mix, slices, text_bytes, windows
from mercato.llm.workers import returning_memory
from mercato.session import new_work_dir

SHINGLE = 5
SIMILARITY = 0.8
# 26 bands of 5 registers: a pair of similarity 0.8 is missed by all of them once in 30,000.
BANDS, BAND_SIZE = 26, 5
# Texts of each band that all others are compared with.
LEADERS = 4
# Registers that agree in a pair worth reading.  At 0.8 fewer do so once in 100,000 pairs.
LIKELY = 84
# Texts of a larger band meet in several blocks, two by two.
BLOCK = 1000

_STEP = np.uint64(0x9E3779B97F4A7C15)


def shingles(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct runs of five words as row, hash and count; a shorter text is one run."""
    data, offsets = text_bytes(column)
    words = find_words(data, offsets, WORD_BYTES)
    code = hash_spans(data, words.start, words.end, fold_case=True)
    at, found = windows(code, words.first, SHINGLE)
    row = words.row[at]
    short = np.flatnonzero((np.diff(words.first) > 0) & (np.diff(words.first) < SHINGLE))
    if len(short):
        whole = [mix(np.array([hash(tuple(code[words.first[i] : words.first[i + 1]].tolist())) & (1 << 63) - 1], np.uint64))[0] for i in short]
        row, found = np.concatenate([row, short]), np.concatenate([found, np.array(whole, np.uint64)])
    own, first, count = np.unique(mix(found + row.astype(np.uint64) * _STEP), return_index=True, return_counts=True)
    order = np.argsort(row[first], kind="stable")
    return row[first][order], found[first][order], count[order]


def sketch(row: np.ndarray, code: np.ndarray, count: np.ndarray, rows: int, size: int) -> np.ndarray:
    """ProbMinHash registers of every row: the hash of the run that arrives first in each."""
    first = np.full(rows * size, np.inf)
    winner = np.zeros(rows * size, np.uint64)
    time, rate, draw = np.zeros(len(code)), count.astype(float), mix(code + _STEP)
    while len(code):
        draw = mix(draw + _STEP)
        # The upper bits give the waiting time, the lower ones the register.
        time = time - np.log1p((draw >> np.uint64(11)) * -(2.0**-53)) / rate
        at = row * size + (mix(draw) % np.uint64(size)).astype(np.int64)
        np.minimum.at(first, at, time)
        won = time == first[at]
        winner[at[won]] = code[won]
        going = time < first.reshape(rows, size).max(axis=1)[row]
        row, code, rate, draw, time = row[going], code[going], rate[going], draw[going], time[going]
    return winner.reshape(rows, size)


def similarity(x: np.ndarray, y: np.ndarray) -> float:
    """Probability Jaccard of two texts, from the counts of the runs in either."""
    if not len(x):
        return 0.0
    with np.errstate(divide="ignore"):
        ratio = y / x
    order = np.argsort(ratio, kind="stable")
    x, y, ratio = x[order], y[order], ratio[order]
    # For run i: x counts where the other text has relatively less of a run, y counts elsewhere.
    upto = np.searchsorted(ratio, ratio, "right")
    below, above = np.cumsum(x)[upto - 1], np.concatenate([np.cumsum(y[::-1])[::-1], [0]])[upto]
    both = (x > 0) & (y > 0)
    return float((1 / (below[both] / x[both] + above[both] / y[both])).sum())


@returning_memory
def _sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Key, content hash (equal for equal words), band hashes and a byte of each register of every text."""
    for batch in batches:
        for part in slices(batch, batch.column("text")):
            row, code, count = shingles(part.column("text"))
            found = sketch(row, code, count, len(part), BANDS * BAND_SIZE)
            bands = np.zeros((len(part), BANDS), np.uint64)
            for k in range(BAND_SIZE):
                bands = mix(bands * _STEP + found[:, k::BAND_SIZE])
            filled = np.bincount(row, minlength=len(part)) > 0
            data, offsets = text_bytes(part.column("text"))
            words = find_words(data, offsets, WORD_BYTES)
            hashes = hash_spans(data, words.start, words.end, fold_case=True)
            # Position matters: the same words in another order are another text.
            place = np.arange(len(hashes)) - np.repeat(words.first[:-1], np.diff(words.first))
            total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(hashes + place.astype(np.uint64) * _STEP))])
            content = mix(total[words.first[1:]] - total[words.first[:-1]])
            lists = pa.ListArray.from_arrays(
                pa.array(np.arange(len(part) + 1, dtype=np.int32) * BANDS), pa.array(bands.ravel().view(np.int64))
            )
            registers = pa.array([r.tobytes() for r in found.astype(np.uint8)], pa.binary())
            yield pa.RecordBatch.from_arrays(
                [part.column("key"), part.column("same"), pa.array(content.view(np.int64), mask=~filled), lists, registers],
                names=["key", "same", "content", "bands", "registers"],
            )


def _register_rows(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint8).reshape(len(column), BANDS * BAND_SIZE)


def _likely(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs whose registers do not rule out the similarity."""
    for batch in batches:
        agree = (_register_rows(batch.column("left_registers")) == _register_rows(batch.column("right_registers"))).sum(axis=1)
        yield batch.select(["left", "right"]).filter(pa.array(agree >= LIKELY))


def _verify(threshold: float):
    @returning_memory
    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, batch.column("left_text")):
                sides = [pd.DataFrame(dict(zip(("row", "code", name), shingles(part.column(f"{name}_text"))))) for name in ("left", "right")]
                both = sides[0].merge(sides[1], "outer", ["row", "code"]).fillna(0.0).sort_values("row")
                edges = np.searchsorted(both.row, np.arange(len(part) + 1))
                x, y = both.left.to_numpy(float), both.right.to_numpy(float)
                keep = [similarity(x[a:b], y[a:b]) >= threshold for a, b in zip(edges[:-1], edges[1:])]
                yield part.select(["left", "right"]).filter(pa.array(keep, pa.bool_()))

    return verify


def components(spark: SparkSession, links: DataFrame, path: str) -> DataFrame:
    """The smallest member of each connected group: ``node``, ``root`` for all other members.

    ``links`` has ``left`` and ``right``.  Each round hangs the neighbours of a
    node onto the smallest of them, first the larger ones, then the smaller
    ones, until nothing moves; the rounds grow with the logarithm of the
    longest chain.  Every round is written to ``path``, which cuts the lineage.
    """
    edges = links.where("left <> right").select(F.greatest("left", "right").alias("node"), F.least("left", "right").alias("root"))
    state, number = None, 0
    while True:
        both = edges.union(edges.select("root", "node"))
        least = both.groupBy("node").agg(F.least(F.min("root"), F.first("node")).alias("least"))
        larger = both.where("root > node").join(least, "node").select(F.col("root").alias("node"), F.col("least").alias("root"))
        larger = larger.where("node <> root").distinct()
        least = larger.groupBy("node").agg(F.min("root").alias("least"))
        smaller = larger.join(least, "node").select(F.explode(F.array("node", "root")).alias("node"), F.col("least").alias("root"))
        smaller.where("node <> root").distinct().write.parquet(f"{path}/round-{number}")
        edges = spark.read.parquet(f"{path}/round-{number}")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first()
        if now == state:
            return edges
        state, number = now, number + 1


def _leader_pairs(members: DataFrame) -> DataFrame:
    """Each text of a band (``node``, ``band``, ``code``, ``size``) with the band's leaders, every pair once."""
    place = ["band", "code"]
    common = members.groupBy("node").agg(F.sum("size").alias("common"))
    drawn = Window.partitionBy(*place).orderBy(F.desc("common"), "node")
    leaders = members.select("node", *place).join(common, "node").withColumn("turn", F.row_number().over(drawn)).where(F.col("turn") <= LEADERS)
    lists = leaders.groupBy(*place).agg(F.collect_list("node").alias("leaders"))
    met = members.join(lists, place).select("node", F.explode("leaders").alias("leader")).where("node <> leader")
    return met.select(F.least("node", "leader").alias("left"), F.greatest("node", "leader").alias("right")).distinct()


def _blocks(members: DataFrame, roots: DataFrame) -> DataFrame:
    """Texts of bands where several groups are left, dealt to blocks: each two of them share one block.

    Adds ``root``, ``own`` (the part of the band that the text is in) and the
    two parts ``one`` and ``other`` that meet in the block.  Bands without more
    texts than leaders and one have been compared whole.
    """
    place = ["band", "code"]
    known = members.where(F.col("size") > LEADERS + 1).join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    apart = known.groupBy(*place).agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low < high").select(*place)
    parts = F.ceil(F.col("size") / BLOCK).cast("int")
    dealt = known.join(apart, place).withColumn("own", F.pmod(F.xxhash64("node"), parts).cast("int"))
    met = dealt.withColumn("__with", F.explode(F.sequence(F.lit(0), parts - 1)))
    return met.withColumns({"one": F.least("own", "__with"), "other": F.greatest("own", "__with")}).drop("__with", "size")


def _compare_block(threshold: float):
    def compare(block: pa.Table) -> pa.Table:
        """Verified links between texts of different groups in one block."""
        column = lambda name: block.column(name).combine_chunks()
        node, root, own = (column(c).to_numpy() for c in ("node", "root", "own"))
        band, one, other = (block.column(c)[0].as_py() for c in ("band", "one", "other"))
        registers = _register_rows(column("registers"))
        earlier = column("bands").flatten().to_numpy().reshape(-1, BANDS)[:, :band]
        row, code, count = shingles(column("text"))
        run = pd.factorize(code)[0]
        first = np.searchsorted(row, np.arange(len(node) + 1))
        plain = np.maximum.reduceat(count, first[:-1]) == 1
        size, here = np.diff(first), np.zeros(run.max() + 1, count.dtype)
        # Texts of the largest group have no business with each other.
        values, inverse, members = np.unique(root, return_inverse=True, return_counts=True)
        waiting = inverse != np.argmax(members)
        left, right = [], []
        for i in np.flatnonzero(waiting):
            # Each pair is read once: in its own block, in the first band that it shares.
            able = (root != root[i]) & (np.minimum(own, own[i]) == one) & (np.maximum(own, own[i]) == other)
            able[: i + 1] &= ~waiting[: i + 1]
            able[able] = (registers[able] == registers[i]).sum(axis=1) >= LIKELY
            able[able] = ~(earlier[able] == earlier[i]).any(axis=1)
            if not able.any():
                continue
            mine = slice(first[i], first[i + 1])
            here[run[mine]] = count[mine]
            both = np.add.reduceat(here[run] > 0, first[:-1])
            # Without repeated runs the similarity is the shared part of all runs.
            found = able & plain & plain[i] & (both >= threshold * (size + size[i] - both))
            for k in np.flatnonzero(able & ~(plain & plain[i])):
                theirs = slice(first[k], first[k + 1])
                x = here[run[theirs]]
                alone = np.setdiff1d(run[mine], run[theirs], assume_unique=True)
                x, y = np.concatenate([x, here[alone]]), np.concatenate([count[theirs], np.zeros(len(alone))])
                found[k] = similarity(x.astype(float), y.astype(float)) >= threshold
            here[run[mine]] = 0
            left.append(np.full(found.sum(), node[i]))
            right.append(node[found])
        join = lambda parts: pa.array(np.concatenate([np.empty(0, np.int64), *parts]), pa.int64())
        return pa.table({"left": join(left), "right": join(right)})

    return compare


def near_duplicates(docs: DataFrame, threshold: float = SIMILARITY, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The group of near copies of every document: ``key`` and ``class_id``, its smallest key.

    One row per input row, every text read whole.  Documents belong together
    when a chain of pairs at or above ``threshold`` joins them.  A text without
    words is a group of its own.  A row with a null key counts like any other,
    but its group is null where no member has a key; rows that repeat a key with
    another text are grouped by their texts.
    """
    spark = docs.sparkSession
    path = new_work_dir(spark, "near-duplicates")

    def written(frame: DataFrame, name: str) -> DataFrame:
        frame.write.parquet(f"{path}/{name}")
        return spark.read.parquet(f"{path}/{name}")

    rows = docs.select(docs[key].alias("key"), F.coalesce(docs[text], F.lit("")).alias("text")).withColumn("same", F.xxhash64("text"))
    kind = docs.schema[key].dataType.simpleString()
    schema = f"key {kind}, same long, content long, bands array<long>, registers binary"
    sketches = written(rows.mapInArrow(_sketches, schema), "sketches")

    # Equal texts go on as one, so a group of exact copies costs a partial aggregate and no pairs.
    first = F.min(F.struct(F.col("key").isNull(), "key", "same")).alias("first")
    nodes = sketches.where("content is not null").groupBy(F.col("content").alias("node")).agg(
        first, F.first("bands").alias("bands"), F.first("registers").alias("registers")
    )
    nodes = written(nodes.select("node", "first.key", "first.same", "bands", "registers"), "nodes")
    dealt = nodes.select("node", F.posexplode("bands").alias("band", "code"))
    shared = dealt.groupBy("band", "code").agg(F.count("*").alias("size")).where("size > 1")
    members = written(dealt.join(shared, ["band", "code"]), "members")

    def both_sides(pairs: DataFrame, table: DataFrame, value: str) -> DataFrame:
        for side in ("left", "right"):
            pairs = pairs.join(table.select(F.col("node").alias(side), F.col(value).alias(f"{side}_{value}")), side)
        return pairs.select("left", "right", f"left_{value}", f"right_{value}")

    pairs = both_sides(_leader_pairs(members), nodes, "registers").mapInArrow(_likely, "left long, right long")
    pairs = written(pairs, "pairs")
    wanted = nodes.join(members.select("node").distinct(), "node", "left_semi").select("node", F.col("key").alias("__key"), F.col("same").alias("__same"))
    texts = rows.join(wanted, F.col("key").eqNullSafe(F.col("__key")) & (F.col("same") == F.col("__same")))
    texts = written(texts.select("node", "text").dropDuplicates(["node"]), "texts")
    links = written(both_sides(pairs, texts, "text").mapInArrow(_verify(threshold), "left long, right long"), "links")
    roots = components(spark, links, f"{path}/groups")

    blocks = _blocks(members, roots).join(texts, "node").join(nodes.select("node", "bands", "registers"), "node")
    more = blocks.groupBy("band", "code", "one", "other").applyInArrow(_compare_block(threshold), "left long, right long")
    more = written(more, "more-links")
    if not more.isEmpty():
        roots = components(spark, more.unionByName(roots.select(F.col("node").alias("left"), F.col("root").alias("right"))), f"{path}/joined")

    grouped = nodes.select("node", "key").join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    names = grouped.groupBy("root").agg(F.min("key").alias("class_id"))
    classes = grouped.join(names, "root").select(F.col("node").alias("content"), "class_id")
    # Texts without words would all meet under a null; they get a number of their own.
    spread = sketches.select("key", F.coalesce("content", F.xxhash64("key")).alias("content"), F.col("content").isNotNull().alias("spoken"))
    found = spread.join(classes, "content", "left")
    return found.select(F.col("key").alias(key), F.when(F.col("spoken"), F.col("class_id")).otherwise(F.col("key")).alias("class_id"))


def keep_one(docs: DataFrame, threshold: float = SIMILARITY, key: str = "doc_id") -> DataFrame:
    """One document of each group of near copies, the one with the smallest key; same columns.

    Rows with a null key are kept, repeated keys stay or go together.
    """
    copies = near_duplicates(docs, threshold, key).where(F.col(key) != F.col("class_id")).select(key)
    return docs.join(copies, key, "left_anti").select(*docs.columns)


def document_near_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of near-duplicate documents."""
    return near_duplicates(spark.read.parquet(f"{source_dir}/documents.parquet").select("doc_id", "text"))
