import hashlib
import math
import re
import zlib
from collections import Counter

from mercato.llm import importance_sampling as sampling

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def buckets(text, runs, size):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    joined = [" ".join(words[i : i + n]) for n in range(runs[0], runs[1] + 1) for i in range(len(words) - n + 1)]
    return len(words), [zlib.crc32(run.encode()) % size for run in joined]


def brute_force(docs, target, percent, min_words, runs=(1, 1), size=10_000, seed=2024):
    own = Counter(b for _, text in docs for b in buckets(text, runs, size)[1])
    other = Counter(b for text in target for b in buckets(text, runs, size)[1])
    scale = (sum(own.values()) + size, sum(other.values()) + size)
    gain = {b: math.floor(1000 * math.log((other[b] + 1) * scale[0] / ((own[b] + 1) * scale[1]))) for b in own}
    rows = []
    for key, text in docs:
        count, found = buckets(text, runs, size)
        weight = sum(gain[b] for b in found) // len(found) if found else 0
        h = int(hashlib.sha256(f"{seed}:{key}".encode()).hexdigest()[:8], 16)
        rows.append((key, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), count))
    able = sorted((r for r in rows if r[4] >= min_words), key=lambda r: (-r[3], r[0]))
    rank = {r[0]: i for i, r in enumerate(able[: percent * len(able) // 100], 1)}
    return sorted((*r[:4], rank.get(r[0])) for r in rows)


def ranks(found):
    return sorted(tuple(r[:5]) for r in found.collect())


def test_all_documents_equal_brute_force(spark, sf0001):
    docs = [tuple(r) for r in spark.read.parquet(f"{sf0001}/documents.parquet").select("doc_id", "text").collect()]
    target = [r.text for r in spark.read.parquet(f"{sf0001}/benchmark.parquet").collect()]
    found = sampling.document_importance(spark, sf0001)
    assert found.columns[:5] == ["doc_id", "n_features", "weight", "score", "rank"]
    assert ranks(found) == brute_force(docs, target, 10, 20)


def test_odd_texts_and_longer_runs(spark):
    docs = [(1, None), (2, ""), (3, "?!"), (4, "A\x00b É\x7f1"), (5, "one two three " * 40), (6, "word" * 50), (7, "Two three. one")]
    target = ["two three", None, "one"]
    rows = spark.createDataFrame([(k, t, 0) for k, t in docs], "doc_id long, text string, score int")
    wanted = spark.createDataFrame([(t,) for t in target], "text string")
    found = sampling.importance_ranks(rows, wanted, percent=60, min_words=1, runs=(1, 3), buckets=97)
    assert ranks(found) == brute_force(docs, target, 60, 1, (1, 3), 97)


def test_pieces_do_not_change_the_runs(monkeypatch):
    from tokenizers import Regex, pre_tokenizers

    splitter = pre_tokenizers.Split(Regex(sampling.SEPARATORS), "removed")
    text = "Überall, one two-three  four\n" * 30
    for size in (1, 7, 50, 10_000):
        monkeypatch.setattr(sampling, "PIECE_BYTES", size)
        count, found = sampling.text_buckets(text, splitter, (1, 3), 1000)
        assert (count, sorted(found)) == (150, sorted(buckets(text, (1, 3), 1000)[1]))


def test_repeated_rows_null_keys_and_empty_tables(spark):
    text = " ".join(f"w{i}" for i in range(25))
    docs = spark.createDataFrame([(1, text), (1, text), (None, text), (2, "few words")], "doc_id long, text string")
    target = spark.createDataFrame([(text,)], "text string")
    found = sampling.importance_ranks(docs, target, percent=100).collect()
    assert sorted(r.rank for r in found if r.rank) == [1, 2, 3] and len(found) == 4
    assert sampling.importance_ranks(docs.limit(0), target).count() == 0
    assert {r.n_features for r in sampling.importance_ranks(docs, target.limit(0)).collect()} == {25, 2}
    drawn = sampling.draw_documents(docs, target, percent=100)
    assert drawn.columns == docs.columns and sorted(r.doc_id for r in drawn.collect()) == [1, 1]


def test_documents_like_the_target_are_preferred(spark):
    docs = [(i, " ".join(f"{'near' if i % 10 == 0 else 'far'}{(i * 7 + k) % 40}" for k in range(60))) for i in range(400)]
    target = spark.createDataFrame([(" ".join(f"near{k}" for k in range(40)),)] * 20, "text string")
    drawn = sampling.draw_documents(spark.createDataFrame(docs, "doc_id long, text string"), target).collect()
    assert len(drawn) == 40 and sum(r.doc_id % 10 == 0 for r in drawn) >= 35
