"""Token-id files: documents as packed token ids, in ascending key order.

A file holds the ids of consecutive documents in one Simple-8b stream (see
:mod:`mercato.llm.word_packing`).  All numbers are little-endian::

    header   8 bytes of magic, then documents, ids, blocks, words (uint64)
    keys     one int64 per document; the lowest int64 stands for a null key
    sizes    ids of each document (uint64)
    offsets  word offset of each block, with the end (uint64)
    words    the packed ids (uint64)
    tail     8 bytes of magic; a file cut short lacks them

Spark's text writer puts each file in place: a file is one row of bytes, and
the tail is the writer's line separator.  So files are committed with the job,
appear whole or not at all, and work on every file system that Spark reaches.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mercato.llm.pretokens import UnitMemo, find_units, holds_special
from mercato.llm.ragged import slices, text_bytes
from mercato.llm.word_packing import pack, unpack
from mercato.llm.workers import returning_memory
from mercato.session import new_work_dir

END_ID = 2
VOCABULARY = "word_bpe_49k.json"
# A file is closed once it holds so many ids; a longer document gets a file of its own.
FILE_IDS = 4_000_000

HEAD, TAIL = b"IDS8B-01", "IDS8BEND"
NULL_KEY = np.iinfo(np.int64).min


@lru_cache(maxsize=2)
def _library(tokenizer_path: str):
    from tokenizers import Tokenizer

    return Tokenizer.from_file(tokenizer_path)


@lru_cache(maxsize=2)
def _memo(tokenizer_path: str) -> UnitMemo:
    library = _library(tokenizer_path)

    def solve(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        ids = [e.ids for e in library.encode_batch_fast(texts, add_special_tokens=False)]
        return np.array([i for own in ids for i in own], np.int64), np.array([len(own) for own in ids], np.int64)

    return UnitMemo(solve)


def _encode(column: pa.Array, tokenizer_path: str, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all rows, each followed by ``end_id``, and the number of ids of each row."""
    special = np.flatnonzero(holds_special(column, tokenizer_path))
    whole = {i: _library(tokenizer_path).encode(column[i].as_py(), add_special_tokens=False).ids for i in special.tolist()}
    data, offsets = text_bytes(column)
    units = find_units(data, offsets)
    memo = _memo(tokenizer_path)
    slot = memo.look_up(data, units)
    size = memo.sizes[slot]
    ends = np.concatenate([[0], np.cumsum(size)])
    ids = memo.values[np.repeat(memo.starts[slot] - ends[:-1], size) + np.arange(ends[-1])]
    # Cut per row: ids of its units (or of the library's own run over the whole text), then the end id.
    edges = ends[units.first]
    if not whole:
        return np.insert(ids, edges[1:], end_id), np.diff(edges) + 1
    rows = [np.append(whole.get(i, ids[edges[i] : edges[i + 1]]), end_id) for i in range(len(column))]
    return np.concatenate(rows).astype(np.int64), np.array([len(r) for r in rows])


def _file_bytes(keys: np.ndarray, sizes: np.ndarray, ids: np.ndarray) -> bytes:
    words, offsets = pack(ids)
    counts = np.array([len(keys), len(ids), len(offsets) - 1, len(words)], "<u8")
    return HEAD + b"".join(
        x.tobytes() for x in (counts, keys.astype("<i8"), sizes.astype("<u8"), offsets.astype("<u8"), words.astype("<u8"))
    )


def read_file(content: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Keys, sizes and ids of one file; raises ValueError when it was cut short or altered."""
    if not (content.startswith(HEAD) and content.endswith(TAIL.encode())):
        raise ValueError("not a complete token-id file")
    documents, count, blocks, length = np.frombuffer(content, "<u8", 4, 8).astype(np.int64).tolist()
    at = np.cumsum([40, 8 * documents, 8 * documents, 8 * (blocks + 1)]).tolist()
    keys = np.frombuffer(content, "<i8", documents, at[0])
    sizes = np.frombuffer(content, "<u8", documents, at[1]).astype(np.int64)
    offsets = np.frombuffer(content, "<u8", blocks + 1, at[2]).astype(np.int64)
    return keys, sizes, unpack(np.frombuffer(content, "<u8", length, at[3]), offsets, count)


def write_token_files(
    docs: DataFrame, path: str, tokenizer_path: str, end_id: int = END_ID, key: str = "doc_id", text: str = "text"
) -> None:
    """Encode every whole text and write token-id files under ``path`` in ascending key order.

    A null text gives the end id alone.  Rows with a null key come first;
    repeated keys are all written, next to each other.  An empty table gives
    no files.  ``path`` must not exist yet.
    """

    @returning_memory
    def files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        held = 0

        def close() -> pa.RecordBatch:
            content = _file_bytes(*(np.concatenate(x) for x in zip(*kept)))
            return pa.RecordBatch.from_arrays([pa.array([content], pa.binary())], names=["content"])

        for batch in batches:
            for part in slices(batch, batch.column("__text")):
                ids, sizes = _encode(part.column("__text"), tokenizer_path, end_id)
                kept.append((part.column("__key").to_numpy(), sizes, ids.astype(np.uint32)))
                held += len(ids)
                if held >= FILE_IDS:
                    yield close()
                    kept, held = [], 0
        if kept:
            yield close()

    rows = docs.select(
        F.coalesce(docs[key].cast("long"), F.lit(int(NULL_KEY))).alias("__key"), docs[text].alias("__text")
    )
    ordered = rows.repartitionByRange("__key").sortWithinPartitions("__key")
    content = ordered.mapInArrow(files, "content binary").select(F.col("content").cast("string"))
    content.write.option("maxRecordsPerFile", 1).option("lineSep", TAIL).text(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Documents of the files under ``path``: ``part`` and ``file`` (their order), ``position``, ``doc_id``, ``ids``."""

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for name, keys, sizes, ids in _contents(batches):
            ends = np.concatenate([[0], np.cumsum(sizes)])
            lists = pa.LargeListArray.from_arrays(pa.array(ends), pa.array(ids.astype(np.int32)))
            yield pa.RecordBatch.from_arrays(
                [*_order(name, len(keys)), pa.array(np.arange(len(keys))), pa.array(keys, mask=keys == NULL_KEY),
                 lists.cast(pa.list_(pa.int32()))],
                names=["part", "file", "position", "doc_id", "ids"],
            )

    return _files(spark, path).mapInArrow(documents, "part int, file int, position long, doc_id long, ids array<int>")


def _files(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.format("binaryFile").load(path).where("length > 0").select("path", "content")


def _contents(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, np.ndarray, np.ndarray, np.ndarray]]:
    for batch in batches:
        for name, content in zip(batch.column("path"), batch.column("content")):
            yield name.as_py(), *read_file(content.as_py())


def _order(name: str, count: int) -> list[pa.Array]:
    """Partition and file number from a written file's name, repeated for each document."""
    stem = name.rpartition("/")[2].partition(".")[0].split("-")
    return [pa.array(np.full(count, number, np.int32)) for number in (int(stem[1]), int(stem[-1].lstrip("c")))]


def token_file_index(spark: SparkSession, path: str) -> DataFrame:
    """Where each document's ids start in the whole collection, their number and checksum.

    ``start`` counts the ids of all documents before it, over all files.
    """

    @returning_memory
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for name, keys, sizes, ids in _contents(batches):
            ends = np.concatenate([[0], np.cumsum(sizes)])
            raw = memoryview(ids.astype("<u4").tobytes())
            sums = [zlib.crc32(raw[4 * a : 4 * b]) for a, b in zip(ends[:-1].tolist(), ends[1:].tolist())]
            yield pa.RecordBatch.from_arrays(
                [*_order(name, len(keys)), pa.array(keys, mask=keys == NULL_KEY), pa.array(ends[:-1]), pa.array(sizes),
                 pa.array(sums, pa.int64())],
                names=["part", "file", "doc_id", "start", "n_tokens", "ids_crc32"],
            )

    schema = "part int, file int, doc_id long, start long, n_tokens long, ids_crc32 long"
    # The digests are read twice, so they are written; the files themselves are decoded once.
    kept = new_work_dir(spark, "token-index")
    _files(spark, path).mapInArrow(digest, schema).write.parquet(kept)
    found = spark.read.schema(schema).parquet(kept)
    files = found.groupBy("part", "file").agg(F.sum("n_tokens").alias("ids"))
    # Offsets of whole partitions first (one row each), then of the files within a partition.
    ahead = lambda window: F.coalesce(F.sum("ids").over(window), F.lit(0))
    parts = files.groupBy("part").agg(F.sum("ids").alias("ids"))
    parts = parts.select("part", ahead(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)).alias("parts_before"))
    within = Window.partitionBy("part").orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    files = files.select("part", "file", ahead(within).alias("files_before")).join(parts, "part")
    return found.join(files, ["part", "file"]).select(
        "doc_id", (F.col("start") + F.col("files_before") + F.col("parts_before")).alias("start"), "n_tokens", "ids_crc32"
    )


def document_token_files(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write all documents as token-id files in the shared folder and index them from the files."""
    path = new_work_dir(spark, "token-files")
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    write_token_files(docs, path, os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
    return token_file_index(spark, path)
