"""Documents drawn so that their words resemble a target collection.

Texts are compared by their runs of words.  A run falls into one of a fixed
number of buckets, and the counts per bucket describe a collection.  A bucket
that holds a larger share of the target than of the documents has a gain above
zero; a document weighs what its runs gain on average.  Adding Gumbel noise to
the weights and taking the highest sums draws documents without replacement, in
proportion to the exponent of their weight.

Words come from the pre-tokenizer of the ``tokenizers`` library, which needs no
vocabulary and no training.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.llm.ragged import row_sums, slices
from mercato.operators.ranking import global_row_number
from mercato.session import new_work_dir

# Everything but digits, letters and characters beyond ASCII.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# Lengths of the runs of words that are counted, and the buckets that they fall into.
RUNS = (1, 1)
BUCKETS = 10_000
SEED = 2024
# Documents with fewer words are never drawn; of the others, this percentage is.
MIN_WORDS = 20
PERCENT = 10
# A longer text is split at a separator into pieces of about so many bytes.
PIECE_BYTES = 1 << 20

_CUT = re.compile(SEPARATORS.encode())


def _pieces(data: bytes) -> Iterator[bytes]:
    low = 0
    while len(data) - low > PIECE_BYTES:
        cut = _CUT.search(data, low + PIECE_BYTES)
        if cut is None:
            break
        yield data[low : cut.start()]
        low = cut.start()
    yield data[low:]


def text_buckets(text: str | None, splitter, runs: tuple[int, int] = RUNS, buckets: int = BUCKETS) -> tuple[int, list[int]]:
    """Number of words of a whole text and the bucket of each of its runs; A-Z count as a-z."""
    from tokenizers import PreTokenizedString

    count, found, before = 0, [], []
    for data in _pieces((text or "").encode().lower()):
        split = PreTokenizedString(data.decode())
        splitter.pre_tokenize(split)
        spans = split.get_splits(offset_referential="original", offset_type="byte")
        words = [data[start:end] for _, (start, end), _ in spans]
        count += len(words)
        for size in range(runs[0], runs[1] + 1):
            if size == 1:
                found += [zlib.crc32(word) % buckets for word in words]
                continue
            # Runs may begin in the piece before.
            near = before[max(0, len(before) - size + 1) :] + words
            found += [zlib.crc32(b" ".join(near[i : i + size])) % buckets for i in range(len(near) - size + 1)]
        before = (before + words)[-runs[1] :]
    return count, found


def _count_runs(texts: DataFrame, runs: tuple[int, int], buckets: int) -> DataFrame:
    """``key``, ``n_words`` and ``buckets`` of every row of ``key`` and ``text``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from tokenizers import Regex, pre_tokenizers

        splitter = pre_tokenizers.Split(Regex(SEPARATORS), "removed")
        for batch in batches:
            for part in slices(batch, batch.column("text")):
                found = [text_buckets(text.as_py(), splitter, runs, buckets) for text in part.column("text")]
                ends = np.cumsum([0, *(len(own) for _, own in found)])
                values = np.fromiter((b for _, own in found for b in own), np.int32, ends[-1])
                yield pa.RecordBatch.from_arrays(
                    [part.column("key"), pa.array([n for n, _ in found], pa.int64()),
                     pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(values))],
                    names=["key", "n_words", "buckets"],
                )

    return texts.mapInArrow(count, f"key {texts.schema['key'].dataType.simpleString()}, n_words long, buckets array<int>")


def _histogram(counted: DataFrame, buckets: int) -> np.ndarray:
    """Runs per bucket; the driver gets one row per bucket at most."""
    out = np.zeros(buckets)
    for bucket, n in counted.select(F.explode("buckets").alias("bucket")).groupBy("bucket").count().collect():
        out[bucket] = n
    return out


def bucket_gains(own: np.ndarray, target: np.ndarray) -> np.ndarray:
    """A thousand times the log of how much more common a bucket is in the target, rounded down."""
    size = len(own)
    return np.floor(1000 * np.log((target + 1) * (own.sum() + size) / ((own + 1) * (target.sum() + size)))).astype(np.int64)


def _weigh(counted: DataFrame, gains: np.ndarray) -> DataFrame:
    """Mean gain of each document's runs, rounded down; 0 without runs."""

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("buckets")
            ends = lists.offsets.to_numpy() - lists.offsets[0].as_py()
            size = np.diff(ends).astype(np.int64)
            total = row_sums(gains[lists.flatten().to_numpy()], ends)
            yield pa.RecordBatch.from_arrays(
                [batch.column("key"), batch.column("n_words"), pa.array(size), pa.array(total // np.maximum(size, 1))],
                names=["key", "n_words", "n_features", "weight"],
            )

    key = counted.schema["key"].dataType.simpleString()
    return counted.mapInArrow(weigh, f"key {key}, n_words long, n_features long, weight long")


def gumbel_noise(key: str, seed: int = SEED) -> F.Column:
    """A thousand times a Gumbel variate drawn from seed and key, rounded down."""
    drawn = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(key).cast("string"), F.lit(""))), 256)
    uniform = (F.conv(F.substring(drawn, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    return F.floor(-1000 * F.ln(-F.ln(uniform)))


def importance_ranks(
    docs: DataFrame, target: DataFrame, percent: int = PERCENT, min_words: int = MIN_WORDS,
    runs: tuple[int, int] = RUNS, buckets: int = BUCKETS, seed: int = SEED, key: str = "doc_id", text: str = "text",
) -> DataFrame:
    """Weight, score and rank of every document: ``key``, ``n_features``, ``weight``, ``score``, ``rank``, ``n_words``.

    ``target`` has a column ``text``.  Of the documents with ``min_words`` words
    or more, ``percent`` % get a rank, 1 for the highest score; equal scores are
    ordered by key.  The others have a null rank.  A null text has no words, a
    null key is drawn like an empty one, and repeated rows are ranked one by
    one.  An empty target or table gives equal gains or no rows.
    """
    spark = docs.sparkSession
    path = new_work_dir(spark, "importance")
    # The words are found once; both the histogram and the weights read the written buckets.
    for name, texts in (("docs", docs.select(docs[key].alias("key"), docs[text].alias("text"))),
                        ("target", target.select(F.lit(0).alias("key"), target["text"]))):
        _count_runs(texts, runs, buckets).write.parquet(f"{path}/{name}")
    counted = {name: spark.read.parquet(f"{path}/{name}") for name in ("docs", "target")}
    gains = bucket_gains(*(_histogram(counted[name], buckets) for name in ("docs", "target")))
    scored = _weigh(counted["docs"], gains).withColumn("score", F.col("weight") + gumbel_noise("key", seed))
    scored.write.parquet(f"{path}/scores")
    scored = spark.read.parquet(f"{path}/scores")

    drawable = F.col("n_words") >= min_words
    order = [F.col("score").desc(), F.col("key").asc(), F.col("n_features").asc()]
    ranked = global_row_number(scored.where(drawable), order, "rank", "total")
    drawn = F.col("rank") <= F.floor(F.col("total") * percent / 100)
    ranked = ranked.withColumn("rank", F.when(drawn, F.col("rank"))).drop("total")
    everyone = ranked.unionByName(scored.where(~drawable).withColumn("rank", F.lit(None).cast("long")))
    return everyone.select(F.col("key").alias(key), "n_features", "weight", "score", "rank", "n_words")


def draw_documents(docs: DataFrame, target: DataFrame, percent: int = PERCENT, key: str = "doc_id", **options) -> DataFrame:
    """The drawn documents, unchanged; rows that share a key are drawn together, null keys never."""
    ranks = importance_ranks(docs, target, percent, key=key, **options)
    return docs.join(ranks.where("rank is not null").select(key), key, "left_semi").select(*docs.columns)


def document_importance(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents ranked by their likeness to the benchmark."""
    docs, target = (spark.read.parquet(f"{source_dir}/{t}.parquet") for t in ("documents", "benchmark"))
    return importance_ranks(docs, target)
