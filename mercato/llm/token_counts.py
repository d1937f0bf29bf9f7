"""Token counts by merging all words of a batch at once.

The distinct words of a batch are held as one ragged array of symbols.  In
each round every word applies its own lowest-ranked pair wherever it occurs,
all words together; a word is done when no pair of its symbols can merge, and
the symbols left are its tokens.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from mercato.llm.pretokens import UnitMemo, find_units, special_strings
from mercato.llm.ragged import row_sums, slices, text_bytes

TOKEN_LIMIT = 2048
VOCABULARY = "word_bpe_49k.json"

_NEVER = np.iinfo(np.int64).max


class MergeRules:
    """Merge ranks of a byte-level BPE vocabulary whose words end in a marked symbol."""

    def __init__(self, tokenizer_path: str):
        from tokenizers import Tokenizer

        with open(tokenizer_path, encoding="utf-8") as source:
            model = json.load(source)["model"]
        vocab, mark = model["vocab"], model["end_of_word_suffix"]
        pairs = np.array([(vocab[a], vocab[b], vocab[a + b]) for a, b in model["merges"]], np.int64)
        key = pairs[:, 0] << 32 | pairs[:, 1]
        order = np.argsort(key)
        self.key, self.rank, self.made = key[order], order, pairs[order, 2]
        self.inner = {c: i for c, i in vocab.items() if len(c) == 1}
        self.last = {c[: -len(mark)]: i for c, i in vocab.items() if c.endswith(mark) and len(c) == len(mark) + 1}
        library = Tokenizer.from_file(tokenizer_path)
        self.normalize, self.split = library.normalizer.normalize_str, library.pre_tokenizer.pre_tokenize_str

    def words(self, text: str) -> list[str]:
        """The parts of a unit that merge on their own, in the vocabulary's byte alphabet."""
        if text.isascii():
            if text.isalpha():
                return [text]
            if text.isdecimal():
                return list(text)
        return [part for part, _ in self.split(self.normalize(text))]

    def ranks(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank and resulting symbol of each pair; a pair without a rule never merges."""
        key = left << 32 | right
        at = np.minimum(np.searchsorted(self.key, key), len(self.key) - 1)
        return np.where(self.key[at] == key, self.rank[at], _NEVER), self.made[at]

    def survivors(self, words: list[str]) -> np.ndarray:
        """The number of symbols left of each word after all merges."""
        left = np.array([len(w) for w in words], np.int64)
        symbols = np.array([s for w in words for s in (*map(self.inner.__getitem__, w[:-1]), self.last[w[-1]])], np.int64)
        word = np.repeat(np.arange(len(words)), left)
        while len(symbols) > 1:
            rank, made = self.ranks(symbols[:-1], symbols[1:])
            rank[word[:-1] != word[1:]] = _NEVER
            opens = np.flatnonzero(np.r_[True, word[1:] != word[:-1]])
            lowest = np.minimum.reduceat(np.r_[rank, _NEVER], opens)
            lowest = np.repeat(lowest, np.diff(np.r_[opens, len(word)]))
            hit = (rank == lowest[:-1]) & (rank < _NEVER)
            # In a run such as "aaa" the pairs overlap: every second one counts, from the left.
            index = np.arange(len(hit))
            run = index - np.maximum.accumulate(np.where(hit, -1, index))
            hit &= run % 2 == 1
            symbols[:-1][hit] = made[hit]
            keep = np.r_[True, ~hit] & (lowest < _NEVER)
            left -= np.bincount(word[1:][hit], minlength=len(left))
            symbols, word = symbols[keep], word[keep]
        return left

    def count(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Tokens of each unit, in the form that :class:`UnitMemo` keeps."""
        parts = [self.words(t) for t in texts]
        first = np.concatenate([[0], np.cumsum([len(p) for p in parts])])
        return row_sums(self.survivors([w for p in parts for w in p]), first), np.ones(len(texts), np.int64)


@lru_cache(maxsize=2)
def _memo(tokenizer_path: str) -> UnitMemo:
    return UnitMemo(MergeRules(tokenizer_path).count)


def _text_tokens(column: pa.Array, tokenizer_path: str) -> np.ndarray:
    """Tokens of every row; each special string inside a text is one token."""
    total = np.zeros(len(column), np.int64)
    for content, _ in special_strings(tokenizer_path):
        total += pc.fill_null(pc.count_substring(column, content), 0).to_numpy(zero_copy_only=False)
    if total.any():
        for content, _ in special_strings(tokenizer_path):
            column = pc.replace_substring(column, content, " ")
    data, offsets = text_bytes(column)
    units = find_units(data, offsets)
    memo = _memo(tokenizer_path)
    slot = memo.look_up(data, units)
    return total + row_sums(memo.values[slot], units.first)


def count_tokens(
    docs: DataFrame, tokenizer_path: str, limit: int = TOKEN_LIMIT, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Bytes and tokens of every text, and whether it has more than ``limit`` tokens.

    One row per input row: the key, ``n_bytes``, ``n_tokens``, ``over_limit``.
    Texts of any length are counted whole; a null text counts as empty (0
    tokens); repeated rows and null keys are kept.  Other columns are not read.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, batch.column("__text")):
                tokens = _text_tokens(part.column("__text"), tokenizer_path)
                size = pc.fill_null(pc.binary_length(part.column("__text")), 0).cast(pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [part.column("__key"), size, pa.array(tokens), pa.array(tokens > limit)],
                    names=[key, "n_bytes", "n_tokens", "over_limit"],
                )

    rows = docs.select(docs[key].alias("__key"), docs[text].alias("__text"))
    kind = docs.schema[key].dataType.simpleString()
    return rows.mapInArrow(count, f"`{key}` {kind}, n_bytes long, n_tokens long, over_limit boolean")


def document_token_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Token counts of all documents, to plan context lengths and training budgets."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    return count_tokens(docs, os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
