"""Benchmark passages in training texts, found with a suffix automaton.

A generalised suffix automaton of the test items reads the words of every
document and knows, after each word, the longest run of words that also stands
in some item.  Where that run reaches a window (ten words, or all words of a
shorter item) the words are hit and the item is named.

Most text cannot match: only stretches whose neighbouring words also stand next
to each other in an item are read by the automaton.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mercato.llm.ragged import Words, byte_set, find_words, hash_spans, slices, text_bytes
from mercato.session import new_work_dir

WINDOW = 10
# Test items that one automaton holds at most, in bytes of text; more are searched in blocks.
ITEM_BYTES = 1 << 20
# A document with more than this share of its words in test items is dropped.
MAX_COVERAGE = 0.5

# Digits, letters and everything beyond ASCII; A-Z count as a-z.
WORD_BYTES = byte_set((48, 57), (65, 90), (97, 122), (128, 255))


def _hashed(column: pa.Array) -> tuple[Words, np.ndarray]:
    data, offsets = text_bytes(column)
    words = find_words(data, offsets, WORD_BYTES)
    return words, hash_spans(data, words.start, words.end, fold_case=True)


class ItemAutomaton:
    """All runs of words of the given items, with the windows that end in each state."""

    def __init__(self, items: list[tuple[str | None, str | None]], window: int):
        words, hashes = _hashed(pa.array([text for _, text in items], pa.string()))
        self.vocabulary, ids = np.unique(hashes, return_inverse=True)
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        ends = []
        pairs, self.shortest = [], window
        for (name, _), low, high in zip(items, words.first[:-1].tolist(), words.first[1:].tolist()):
            if low == high:
                continue
            own = ids[low:high].tolist()
            size = min(window, len(own))
            self.shortest = min(self.shortest, size)
            pairs.append(ids[low : high - 1] << 32 | ids[low + 1 : high])
            last = 0
            for word in own:
                last = self._extend(last, word)
            ends.append((name, own, size))
        self.pairs = np.unique(np.concatenate([np.empty(0, np.int64), *pairs]))
        # Which windows belong to a state, as (length, item), and the nearest state up the links that has any.
        self.windows: list[set[tuple[int, str | None]]] = [set() for _ in self.next]
        for name, own, size in ends:
            state = 0
            for position, word in enumerate(own, 1):
                state = self.next[state][word]
                if position >= size:
                    at = state
                    while self.length[self.link[at]] >= size:
                        at = self.link[at]
                    self.windows[at].add((size, name))
        self.marked = [-1] * len(self.next)
        for state in sorted(range(1, len(self.next)), key=self.length.__getitem__):
            self.marked[state] = state if self.windows[state] else self.marked[self.link[state]]

    def _extend(self, last: int, word: int) -> int:
        """Add ``word`` after the run that ends in ``last``; returns the state of the longer run."""
        known = self.next[last].get(word)
        if known is not None:
            if self.length[known] == self.length[last] + 1:
                return known
            return self._split(last, word, known)
        state = self._state(self.length[last] + 1, {}, 0)
        while last >= 0 and word not in self.next[last]:
            self.next[last][word] = state
            last = self.link[last]
        if last >= 0:
            known = self.next[last][word]
            exact = self.length[known] == self.length[last] + 1
            self.link[state] = known if exact else self._split(last, word, known)
        return state

    def _state(self, length: int, following: dict[int, int], link: int) -> int:
        self.next.append(following)
        self.length.append(length)
        self.link.append(link)
        return len(self.next) - 1

    def _split(self, last: int, word: int, known: int) -> int:
        """Give the shorter runs that end in ``known`` a state of their own."""
        copy = self._state(self.length[last] + 1, dict(self.next[known]), self.link[known])
        self.link[known] = copy
        while last >= 0 and self.next[last].get(word) == known:
            self.next[last][word] = copy
            last = self.link[last]
        return copy

    def stretches(self, words: Words, hashes: np.ndarray) -> Iterator[tuple[int, int, list[int]]]:
        """Row, first word and word numbers of each stretch of text that may hold a window."""
        if not len(self.vocabulary) or not len(hashes):
            return
        ids = np.minimum(np.searchsorted(self.vocabulary, hashes), len(self.vocabulary) - 1)
        known = self.vocabulary[ids] == hashes
        joined = np.zeros(len(ids) + 1, bool)
        row = words.row
        both = np.flatnonzero(known[:-1] & known[1:] & (row[:-1] == row[1:]))
        pair = ids[both] << 32 | ids[both + 1]
        if len(self.pairs):
            at = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
            joined[both[self.pairs[at] == pair] + 1] = True
        first = np.flatnonzero(known & ~joined[:-1])
        last = np.flatnonzero(known & ~joined[1:]) + 1
        long = last - first >= self.shortest
        for low, high in zip(first[long].tolist(), last[long].tolist()):
            yield int(row[low]), low - int(words.first[row[low]]), ids[low:high].tolist()

    def read(self, stretch: list[int]) -> Iterator[tuple[int, int, str | None]]:
        """Windows in a stretch: first word, word after the last, and the item."""
        state = matched = 0
        for position, word in enumerate(stretch, 1):
            while state and word not in self.next[state]:
                state = self.link[state]
                matched = self.length[state]
            if word in self.next[state]:
                state, matched = self.next[state][word], matched + 1
            at = self.marked[state]
            while at > 0:
                for size, item in self.windows[at]:
                    if size <= matched:
                        yield position - size, position, item
                at = self.marked[self.link[at]]


def _merged(spans: list[tuple[int, int]]) -> list[int]:
    """Union of word spans, flattened to first, end, first, end."""
    out: list[int] = []
    for low, high in sorted(set(spans)):
        if out and low <= out[-1]:
            out[-1] = max(out[-1], high)
        else:
            out += [low, high]
    return out


def find_items(docs: DataFrame, items: DataFrame, window: int = WINDOW, text: str = "text") -> DataFrame:
    """Find the windows of all test items in every whole text.

    ``items`` has ``item_id`` and ``text``.  One output row per input row:
    ``row`` (all input columns, so their names cannot clash), ``n_words``,
    ``spans`` (hit words as first, end, first, end ...) and ``items`` (distinct
    ids, as sorted strings).  Null and empty texts have no words and no hits;
    items without words match nothing; an item without an id hits words but
    is not listed; repeated items and rows are fine.

    The items are searched in blocks of about ``ITEM_BYTES``, one after the other,
    so the driver and every task hold one automaton at a time.  What all blocks
    but the last find is written, by digest of the text, and joined back.
    """
    items = items.select(F.col("item_id").cast("string").alias("item_id"), F.col("text"))
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = size // ITEM_BYTES + 1
    block = F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks))
    context = docs.sparkSession.sparkContext

    def automaton(number: int):
        own = [tuple(r) for r in items.where(block == number).collect()]
        return context.broadcast(ItemAutomaton(own, window))

    empty = F.array().cast
    spans, names = empty("array<int>").alias("spans"), empty("array<string>").alias("items")
    found = docs.select(F.struct("*").alias("row"), F.lit(0).cast("long").alias("n_words"), spans, names)
    if blocks > 1:
        hits = _written_hits(docs, text, (automaton(number) for number in range(blocks - 1)))
        row = docs.select(F.struct("*").alias("row"))
        found = row.join(hits, F.sha2(F.col("row").getField(text), 256) == F.col("digest"), "left").select(
            "row", F.lit(0).cast("long").alias("n_words"),
            F.coalesce("hit_spans", spans).alias("spans"), F.coalesce("hit_items", names).alias("items"),
        )
    return found.mapInArrow(_search(automaton(blocks - 1), text), found.schema)


def _written_hits(docs: DataFrame, text: str, automata: Iterator) -> DataFrame:
    """Spans and items that the automata find in each distinct text with a hit, by its digest."""
    path = new_work_dir(docs.sparkSession, "benchmark-hits")
    texts = docs.select(
        F.struct(F.col(text)).alias("row"), F.lit(0).cast("long").alias("n_words"),
        F.array().cast("array<int>").alias("spans"), F.array().cast("array<string>").alias("items"),
    )
    for shared in automata:
        hits = texts.mapInArrow(_search(shared, text), texts.schema).where(F.size("spans") > 0)
        hits.select(F.sha2(F.col("row").getField(text), 256).alias("digest"), "spans", "items").write.mode("append").parquet(path)
        shared.destroy()
    # Copies of a text have equal hits in a block, so a digest gathers one list per block at most.
    return docs.sparkSession.read.parquet(path).groupBy("digest").agg(
        F.flatten(F.collect_set("spans")).alias("hit_spans"), F.flatten(F.collect_set("items")).alias("hit_items")
    )


def _search(shared, text: str):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = shared.value
        for batch in batches:
            for part in slices(batch, batch.column("row").field(text)):
                words, hashes = _hashed(part.column("row").field(text))
                spans, names = part.column("spans").to_pylist(), part.column("items").to_pylist()
                hits: dict[int, list[tuple[int, int, str | None]]] = {}
                for row, first, stretch in automaton.stretches(words, hashes):
                    hits.setdefault(row, []).extend((first + a, first + b, i) for a, b, i in automaton.read(stretch))
                # Spans of earlier blocks may overlap each other, too.
                for row in {*hits, *(i for i, known in enumerate(spans) if known)}:
                    own = hits.get(row, [])
                    spans[row] = _merged([*zip(spans[row][::2], spans[row][1::2]), *((a, b) for a, b, _ in own)])
                    names[row] = sorted({*names[row], *(i for *_, i in own if i is not None)})
                yield pa.RecordBatch.from_arrays(
                    [part.column("row"), pa.array(np.diff(words.first)), pa.array(spans, pa.list_(pa.int32())),
                     pa.array(names, pa.list_(pa.string()))],
                    names=["row", "n_words", "spans", "items"],
                )

    return search


def hit_words(spans: str = "spans"):
    """Number of words inside the spans: the ends less the starts."""
    signed = F.transform(spans, lambda x, i: F.when(i % 2 == 1, x).otherwise(-x).cast("long"))
    return F.aggregate(signed, F.lit(0).cast("long"), lambda total, x: total + x)


def remove_items(
    docs: DataFrame, items: DataFrame, window: int = WINDOW, max_coverage: float = MAX_COVERAGE, text: str = "text"
) -> DataFrame:
    """Cut the passages of test items out of the texts; same columns as ``docs``.

    A document with more than ``max_coverage`` of its words in such passages is
    dropped.  Texts without a hit are returned unchanged, nulls included.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, batch.column(text)):
                spans = part.column("__spans").to_pylist()
                texts = part.column(text).to_pylist()
                for i in (i for i, own in enumerate(spans) if own):
                    raw = texts[i].encode()
                    data = np.frombuffer(raw, np.uint8)
                    words = find_words(data, np.array([0, len(data)]), WORD_BYTES)
                    edges = [0, *(e for a, b in zip(spans[i][::2], spans[i][1::2]) for e in (words.start[a], words.end[b - 1])), len(raw)]
                    texts[i] = b"".join(raw[a:b] for a, b in zip(edges[::2], edges[1::2])).decode()
                part = part.drop_columns(["__spans"])
                at = part.schema.get_field_index(text)
                yield part.set_column(at, part.schema.field(at), pa.array(texts, part.schema.field(at).type))

    found = find_items(docs, items, window, text)
    kept = found.where(hit_words() <= max_coverage * F.col("n_words"))
    return kept.select("row.*", F.col("spans").alias("__spans")).mapInArrow(cut, T.StructType(docs.schema.fields))


def document_benchmark_overlap(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per document, its words inside benchmark passages and the items they come from."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet").select("doc_id", "text")
    found = find_items(docs, spark.read.parquet(f"{source_dir}/benchmark.parquet"))
    hits = hit_words()
    return found.select(
        "row.doc_id", "n_words", hits.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (hits > 0).alias("contaminated"),
    )
