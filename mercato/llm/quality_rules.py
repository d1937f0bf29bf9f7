"""Quality rules whose cutoffs are proven on labelled documents.

Each document gets a few signals (shares of symbols, capitals, repeated lines,
repeated words ...).  Documents labelled as good show, per language, how often
a cutoff on a signal would reject a good document.  Cutoffs are tried from the
loosest to the strictest, and the last one is taken for which an exact binomial
test still shows that it loses no more than its part of ``MAX_FALSE_REJECTION``,
which the signals share equally.  So all rules together lose at most that share
of a language's good documents.  The error probability ``MAX_ERROR`` is divided
among all languages and signals, so it holds for all chosen cutoffs together.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mercato.llm.ragged import (
    byte_set, code_points, find_words, hash_spans, mix, row_sums, slices, text_bytes, windows,
)
from mercato.llm.workers import returning_memory
from mercato.session import new_work_dir

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
REPEAT_WINDOW = 5

# Share of a stratum's good documents that all learned rules may reject together, and the
# probability that any stratum loses more.
MAX_FALSE_REJECTION = 0.025
MAX_ERROR = 0.05
# A cutoff is one of these shares; shares above 1 (symbols per word character) count as 1.
GRID = 200

_SPACE = byte_set((9, 13), (32, 32))
WORD_BYTES = ~_SPACE
LINE_BYTES = ~byte_set((10, 10))
SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
CAPITALS = byte_set((65, 90))
MARKS = byte_set((33, 47), (58, 64), (91, 96), (123, 126))

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_capitals", "n_marks"]


def _repeated(values: np.ndarray, row: np.ndarray, keep: str | bool) -> np.ndarray:
    """Which values occur more than once within their row (``keep`` as in pandas)."""
    return pd.Series(mix(values + row.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))).duplicated(keep=keep).to_numpy()


def text_counts(column: pa.Array) -> list[np.ndarray]:
    """The counts named in ``COUNTS`` for every text."""
    data, offsets = text_bytes(column)
    words = find_words(data, offsets, WORD_BYTES)
    chars = code_points(data)
    lines = find_words(data, offsets, LINE_BYTES)
    spoken = np.searchsorted(words.start, lines.end) > np.searchsorted(words.start, lines.start)
    copies = _repeated(hash_spans(data, lines.start, lines.end), lines.row, "first") & spoken
    at, code = windows(hash_spans(data, words.start, words.end), words.first, REPEAT_WINDOW)
    again = at[_repeated(code, words.row[at], False)]
    change = np.zeros(len(words.start) + 1, np.int64)
    change[again] += 1
    change[again + REPEAT_WINDOW] -= 1
    return [
        np.diff(words.first), row_sums(chars[words.end] - chars[words.start], words.first),
        row_sums(SYMBOLS[data], offsets), row_sums(copies, lines.first),
        row_sums(np.cumsum(change)[:-1] > 0, words.first), row_sums(spoken, lines.first),
        row_sums(CAPITALS[data], offsets), row_sums(MARKS[data], offsets),
    ]


def measure(docs: DataFrame, text: str = "text") -> DataFrame:
    """``row`` (all input columns) and the counts of each whole text; a null text has none."""

    @returning_memory
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, batch.column("row").field(text)):
                counts = text_counts(part.column("row").field(text))
                yield pa.RecordBatch.from_arrays([part.column("row"), *map(pa.array, counts)], names=["row", *COUNTS])

    rows = docs.select(F.struct("*").alias("row"))
    return rows.mapInArrow(count, T.StructType([*rows.schema, *(T.StructField(c, T.LongType()) for c in COUNTS)]))


def signals() -> dict[str, Column]:
    """What the learned rules judge: shares from 0 to 1, where more is worse."""
    per = lambda count, total: F.least(F.col(count) / F.greatest(F.col(total), F.lit(1)), F.lit(1.0))
    return {
        "symbols": per("n_symbols", "word_chars"),
        "repeated lines": per("n_dup_lines", "n_lines"),
        "repeated words": per("n_repeat_words", "n_words"),
        "capitals": per("n_capitals", "word_chars"),
        "marks": per("n_marks", "word_chars"),
    }


def base_failed() -> Column:
    """Fewer than ten words, or over a fifth of the words in repeated runs of five."""
    return (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))


def at_most(rejected: int, good: int, share: float) -> float:
    """Probability of ``rejected`` or fewer among ``good`` draws when each has the chance ``share``."""
    log = lambda k: (
        math.lgamma(good + 1) - math.lgamma(k + 1) - math.lgamma(good - k + 1)
        + k * math.log(share) + (good - k) * math.log1p(-share)
    )
    return min(1.0, sum(math.exp(log(k)) for k in range(rejected, -1, -1)))


def strictest_cutoff(bins: dict[int, int], max_share: float, error: float) -> float | None:
    """The lowest cutoff (documents above it are rejected) that passes every test down to it.

    ``bins`` counts good documents by ``ceil(signal * GRID)``.  None: too few
    good documents to show anything, so the rule rejects nothing.
    """
    good, rejected, best = sum(bins.values()), 0, None
    for cutoff in range(GRID, -1, -1):
        rejected += bins.get(cutoff + 1, 0)
        if rejected > max_share * good or at_most(rejected, good, max_share) > error:
            break
        best = cutoff / GRID
    return best


def learn_cutoffs(
    measured: DataFrame, max_share: float = MAX_FALSE_REJECTION, max_error: float = MAX_ERROR
) -> dict[tuple[str, str], float]:
    """Cutoffs by (stratum, signal) from rows with ``stratum``, ``good`` and the counts.

    All labelled rows count; only their numbers per stratum, signal and grid
    step reach the driver.  Rows that fail the base rule anyway are left out.
    """
    step = {name: F.ceil(value * GRID).cast("int") for name, value in signals().items()}
    long = measured.where(F.col("good") & ~base_failed()).select(
        "stratum", F.explode(F.create_map(*[x for n, s in step.items() for x in (F.lit(n), s)])).alias("signal", "step")
    )
    bins: dict[tuple[str, str], dict[int, int]] = {}
    for r in long.groupBy("stratum", "signal", "step").count().collect():
        bins.setdefault((r.stratum, r.signal), {})[r.step] = r["count"]
    found = {k: strictest_cutoff(own, max_share / len(step), max_error / len(bins)) for k, own in bins.items()}
    return {k: cutoff for k, cutoff in found.items() if cutoff is not None}


def rejected(cutoffs: dict[tuple[str, str], float], stratum: Column) -> Column:
    """Whether any signal is above the cutoff of the row's stratum."""
    out = F.lit(False)
    for name, value in signals().items():
        own = [x for (s, n), cutoff in sorted(cutoffs.items()) if n == name for x in (F.lit(s), F.lit(cutoff))]
        if own:
            out = out | F.coalesce(F.ceil(value * GRID) / GRID > F.create_map(*own)[stratum], F.lit(False))
    return out


def _stratum(column: str) -> Column:
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def judge(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Verdict and counts of each document: ``doc_id``, the first five of ``COUNTS``, ``base_failed``, ``kept``, the others.

    ``labels`` has ``doc_id`` and ``quality`` (1: good).  Every text is read
    whole and once.  A null or empty text has no words and fails; repeated rows
    are judged alike; without labels only the base rule rejects.
    """
    measured = measure(docs.select("doc_id", "lang", "text")).select(
        "row.doc_id", _stratum("row.lang").alias("stratum"), *COUNTS
    )
    path = new_work_dir(docs.sparkSession, "text-counts")
    measured.write.parquet(path)
    measured = docs.sparkSession.read.schema(measured.schema).parquet(path)
    cutoffs = learn_cutoffs(_labelled(measured, labels))
    verdict = ~base_failed() & ~rejected(cutoffs, F.col("stratum"))
    return measured.select("doc_id", *COUNTS[:5], base_failed().alias("base_failed"), verdict.alias("kept"), *COUNTS[5:])


def _labelled(measured: DataFrame, labels: DataFrame) -> DataFrame:
    good = labels.where("quality = 1").select("doc_id").distinct()
    return measured.join(good, "doc_id").withColumn("good", F.lit(True))


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that pass the base rule and the learned rules, unchanged.

    The texts are read twice (to learn, then to filter) rather than shuffled.
    """
    counted = measure(docs.select("doc_id", "lang", "text")).select(
        "row.doc_id", _stratum("row.lang").alias("stratum"), *COUNTS
    )
    cutoffs = learn_cutoffs(_labelled(counted, labels))
    return measure(docs).where(~base_failed() & ~rejected(cutoffs, _stratum("row.lang"))).select("row.*")


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality counts and verdicts of all documents, with cutoffs from the labelled ones."""
    docs, labels = (spark.read.parquet(f"{source_dir}/{t}.parquet") for t in ("documents", "labels"))
    return judge(docs, labels)
