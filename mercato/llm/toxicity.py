"""Toxic passages as maximum-scoring segments of a document.

Words get log-odds of standing in toxic rather than clean documents, with
Dirichlet priors in two steps: a word leans on all words of its length with the
same beginning, and those on the overall share.  So new forms of a known stem
count, and rare words without a telling stem do not.

A linear scan finds every maximal segment whose log-odds outweigh the ordinary
words between them.  The best score of a clean text grows with the logarithm of
its length (an extreme-value law), so segments are judged against what chance
gives at that length; their joint significance is turned into a probability on
labelled documents that the word scores have not seen.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mercato.llm.decontamination import WORD_BYTES
from mercato.llm.ragged import find_words, hash_spans, mix, slices, text_bytes
from mercato.session import new_work_dir

# Labelled documents to learn from, at most, by label; taken in the order of a hash of their id.
SAMPLE = {1: 5_000, 0: 10_000}
THRESHOLD = 0.7

STEM_BYTES = 5
STEM_PRIOR, WORD_PRIOR = 10.0, 4.0
# Words below these log-odds count as ordinary, and each ordinary word costs a segment this much.
MIN_LOG_ODDS, GAP = 2.0, 0.02
EULER = 0.5772156649


class Model(NamedTuple):
    """Scored words and stems (sorted hashes), the law of chance scores, and the final curve."""

    words: np.ndarray
    word_scores: np.ndarray
    stems: np.ndarray
    stem_scores: np.ndarray
    scale: float
    location: float = 0.0
    slope: float = 1.0
    intercept: float = 0.0


def held_out(key: Column) -> Column:
    """A third of all documents, fixed by their id, that nothing is learned from."""
    return F.coalesce(F.crc32(key.cast("string").cast("binary")) % 3 == 1, F.lit(True))


def _hashes(column: pa.Array):
    data, offsets = text_bytes(column)
    words = find_words(data, offsets, WORD_BYTES)
    size = (words.end - words.start).astype(np.uint64)
    stem = hash_spans(data, words.start, np.minimum(words.end, words.start + STEM_BYTES), fold_case=True)
    return words, hash_spans(data, words.start, words.end, fold_case=True), mix(stem + size)


def _contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each word with its neighbours, once per slice: copied passages add nothing new."""
    for batch in batches:
        for part in slices(batch, batch.column("text")):
            words, code, stem = _hashes(part.column("text"))
            row = words.row
            near = lambda shift: np.where(np.roll(row, shift) == row, np.roll(code, shift), 0).astype(np.uint64)
            context = mix(near(1) * np.uint64(3) + near(-1))
            toxic = part.column("toxic").to_numpy()[row]
            found = pd.DataFrame({"word": code.view(np.int64), "stem": stem.view(np.int64), "context": context.view(np.int64), "toxic": toxic})
            yield pa.RecordBatch.from_pandas(found.drop_duplicates(), preserve_index=False)


def _scored_words(sample: DataFrame) -> DataFrame:
    """Log-odds of every word and stem of the sample, with the word's clean contexts."""
    contexts = sample.mapInArrow(_contexts, "word long, stem long, context long, toxic int").distinct()
    counts = contexts.groupBy("stem", "word").agg(
        F.sum("toxic").alias("bad"), F.sum(1 - F.col("toxic")).alias("good")
    )
    total = contexts.agg(F.avg("toxic")).first()[0]
    share = min(max(total or 0.0, 1e-6), 1 - 1e-6)
    stems = counts.groupBy("stem").agg(F.sum("bad").alias("stem_bad"), F.sum("good").alias("stem_good"))
    posterior = lambda bad, good, prior, weight: (F.col(bad) + prior * weight) / (F.col(bad) + F.col(good) + weight)
    log_odds = lambda p: F.log(p / (1 - p)) - math.log(share / (1 - share))
    stems = stems.withColumn("stem_share", posterior("stem_bad", "stem_good", F.lit(share), STEM_PRIOR))
    return counts.join(stems, "stem").select(
        "stem", "word", "good", log_odds(F.col("stem_share")).alias("stem_score"),
        log_odds(posterior("bad", "good", F.col("stem_share"), WORD_PRIOR)).alias("word_score"),
    )


def _chance_scale(scores: np.ndarray, rates: np.ndarray) -> float:
    """The scale of the extreme-value law: where the mean of exp(scale * score) over clean words is 1."""
    excess = lambda scale: float(rates @ np.expm1(scale * scores)) + (1 - rates.sum()) * math.expm1(-scale * GAP)
    low, high = 0.0, 1.0
    if excess(high) <= 0:
        return high
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (middle, high) if excess(middle) < 0 else (low, middle)
    return max(low, 0.05)


def _learn_words(sample: DataFrame) -> Model:
    """Words worth keeping: those that score, and known clean words of a stem that scores."""
    scored = _scored_words(sample).where(f"greatest(word_score, stem_score) > {MIN_LOG_ODDS}").toPandas()
    clean_words = max(1, sample.where("toxic = 0").agg(F.sum(F.octet_length("text") / 7)).first()[0] or 1)

    def table(key: str, score: str) -> tuple[np.ndarray, np.ndarray]:
        own = scored.drop_duplicates(key)
        keys, values = own[key].to_numpy(np.int64).view(np.uint64), own[score].to_numpy(float)
        order = np.argsort(keys)
        return keys[order], np.where(values > MIN_LOG_ODDS, values, -GAP)[order]

    hit = scored[scored.word_score > MIN_LOG_ODDS]
    scale = _chance_scale(hit.word_score.to_numpy(float), (hit.good.to_numpy(float) + 0.1) / clean_words)
    return Model(*table("word", "word_score"), *table("stem", "stem_score"), scale)


def segments(scores: list[float], places: list[int]) -> list[tuple[int, int, float]]:
    """All maximal scoring segments, as first place, last place and score, in linear time.

    ``scores`` are the positive scores at ``places``; every place between costs ``GAP``.
    """
    found: list[tuple[int, int, float, float]] = []  # first, last, sum before, sum after
    before: list[int] = []  # for each candidate, the nearest one to its left that starts lower
    total, past = 0.0, -1
    for score, place in zip(scores, places):
        total -= GAP * (place - past - 1)
        past, low, first = place, total, place
        total += score
        while True:
            at = len(found) - 1
            while at >= 0 and found[at][2] >= low:
                at = before[at]
            if at < 0 or found[at][3] >= total:
                break
            first, low = found[at][0], found[at][2]
            del found[at:], before[at:]
        found.append((first, place, low, total))
        before.append(at)
    return [(first, last, high - low) for first, last, low, high in found]


def _find(keys: np.ndarray, values: np.ndarray, wanted: np.ndarray, other: np.ndarray) -> np.ndarray:
    if not len(keys):
        return other
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where(keys[at] == wanted, values[at], other)


def _segments(column: pa.Array, model: Model) -> tuple[np.ndarray, list[list[tuple[int, int, float]]]]:
    """Words of each text, and all its segments as first word, last word and scaled score."""
    words, code, stem = _hashes(column)
    ordinary = np.full(len(code), -GAP)
    score = _find(model.words, model.word_scores, code, _find(model.stems, model.stem_scores, stem, ordinary))
    found: list[list[tuple[int, int, float]]] = [[] for _ in range(len(column))]
    at = np.flatnonzero(score > 0)
    edges = np.searchsorted(at, words.first)
    for row in np.flatnonzero(np.diff(edges)).tolist():
        own = at[edges[row] : edges[row + 1]]
        places = (own - words.first[row]).tolist()
        found[row] = [(a, b, model.scale * total) for a, b, total in segments(score[own].tolist(), places)]
    return np.diff(words.first), found


def _significant(count: int, found: list[tuple[int, int, float]], location: float) -> list[tuple[int, int, float]]:
    """Segments above what chance gives in ``count`` words, with the excess."""
    chance = max(0.0, math.log(max(count, 1)) + location)
    return [(a, b, score - chance) for a, b, score in found if score > chance]


def toxic_passages(docs: DataFrame, model: Model, text: str = "text") -> DataFrame:
    """Every significant toxic passage of every whole text, and the document's score.

    One output row per input row: ``row`` (all input columns), ``n_words``,
    ``passages`` (first word, word after the last, significance) and ``score``
    (0 to 1).  Null and empty texts have no passage and get the lowest score.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            for part in slices(batch, batch.column("row").field(text)):
                count, found = _segments(part.column("row").field(text), model)
                found = [_significant(n, own, model.location) for n, own in zip(count.tolist(), found)]
                strength = np.array([sum(s for *_, s in own) for own in found])
                score = 1 / (1 + np.exp(-(model.slope * np.log1p(strength) + model.intercept)))
                rows = [[{"first": a, "last": b + 1, "significance": s} for a, b, s in own] for own in found]
                yield pa.RecordBatch.from_arrays(
                    [part.column("row"), pa.array(count), pa.array(rows, passage), pa.array(score)],
                    names=["row", "n_words", "passages", "score"],
                )

    passage = pa.list_(pa.struct([("first", pa.int64()), ("last", pa.int64()), ("significance", pa.float64())]))
    rows = docs.select(F.struct("*").alias("row"))
    kind = "n_words long, passages array<struct<first:long,last:long,significance:double>>, score double"
    return rows.mapInArrow(scan, T.StructType([*rows.schema, *T._parse_datatype_string(kind)]))


def _curve(strength: np.ndarray, toxic: np.ndarray, weight: np.ndarray) -> tuple[float, float]:
    """Slope and intercept of a weighted logistic regression, held back by a small penalty."""
    x = np.column_stack([np.log1p(strength), np.ones(len(strength))])
    beta = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-x @ beta))
        slope = x.T @ (weight * (toxic - p)) - np.array([0.1, 0.001]) * beta
        curve = (x * (weight * p * (1 - p) + 1e-9)[:, None]).T @ x + np.diag([0.1, 0.001])
        step = np.clip(np.linalg.solve(curve, slope), -2, 2)
        beta += step
        if abs(step).max() < 1e-6:
            break
    return max(float(beta[0]), 0.0), float(beta[1])


def learn(docs: DataFrame, labels: DataFrame) -> Model:
    """Learn from labelled documents that are not held out; at most ``SAMPLE`` of each label.

    ``docs`` has ``doc_id`` and ``text``, ``labels`` has ``doc_id`` and ``toxic``.
    Rows without a label, key or document teach nothing.  A fifth of the sample
    calibrates the scores and is not used for the words.
    """
    known = labels.where("toxic in (0, 1)").where(~held_out(F.col("doc_id"))).select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    counted = {r.toxic: r["count"] for r in known.groupBy("toxic").count().collect()}
    taken = [known.where(F.col("toxic") == t).orderBy(F.xxhash64("doc_id"), "doc_id").limit(n) for t, n in SAMPLE.items()]
    chosen = taken[0].unionByName(taken[1]).dropDuplicates(["doc_id"])
    path = new_work_dir(docs.sparkSession, "labelled-sample")
    # The chosen ids are at most 15,000, so they are sent to every task.
    docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(F.broadcast(chosen), "doc_id").write.parquet(path)
    sample = docs.sparkSession.read.parquet(path)
    aside = F.pmod(F.xxhash64("text"), F.lit(5)) == 0
    model = _learn_words(sample.where(~aside).select("text", "toxic"))
    tests = _scores(sample.where(aside), model)
    if not len(tests) or tests.toxic.nunique() < 2:
        return model._replace(slope=1.0, intercept=-2.0)
    # In nine of ten clean texts the best score stays below location + log(words) - log(-log(0.9)).
    clean = tests[tests.toxic == 0]
    best = np.array([max((s for *_, s in own), default=0.0) for own in clean.found])
    location = float(np.quantile(best - np.log(clean.words.clip(lower=1)), 0.9)) + math.log(-math.log(0.9))
    strength = np.array([sum(s for *_, s in _significant(n, own, location)) for n, own in zip(tests.words, tests.found)])
    toxic = tests.toxic.to_numpy(float)
    # The sample holds more toxic documents than the labels at large.
    share = {t: counted[t] / max(1, (toxic == t).sum()) for t in (0, 1)}
    weight = np.where(toxic == 1, share[1], share[0]) * len(toxic) / sum(counted.values())
    slope, intercept = _curve(strength, toxic, weight)
    return model._replace(location=location, slope=slope, intercept=intercept)


def _scores(sample: DataFrame, model: Model) -> pd.DataFrame:
    """Label, words and segments of the calibration documents (bounded by ``SAMPLE``)."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, batch.column("text")):
                count, found = _segments(part.column("text"), model)
                totals = [[s for *_, s in own] for own in found]
                yield pa.RecordBatch.from_arrays(
                    [part.column("toxic"), pa.array(count), pa.array(totals, pa.list_(pa.float64()))],
                    names=["toxic", "words", "found"],
                )

    rows = sample.select("toxic", "text").mapInArrow(scan, "toxic int, words long, found array<double>").toPandas()
    rows["found"] = [[(0, 0, s) for s in own] for own in rows["found"]]
    return rows


def document_toxicity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Toxicity score of every document, learned from labelled ones that are not held out."""
    docs, labels = (spark.read.parquet(f"{source_dir}/{t}.parquet") for t in ("documents", "labels"))
    docs = docs.select("doc_id", "text")
    scored = toxic_passages(docs, learn(docs, labels))
    return scored.select(
        "row.doc_id", held_out(F.col("row.doc_id")).alias("held_out"), "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"), F.size("passages").alias("n_passages"),
    )
