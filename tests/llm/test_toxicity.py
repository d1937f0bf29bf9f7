import random

from pyspark.sql import functions as F

from mercato.llm import toxicity as tx


def brute_force(scores, low, high):
    """Best segment of the whole, then of what is left and right of it (ties: the longest is not taken)."""
    best = max(((sum(scores[i:j]), i - j, i, j) for i in range(low, high) for j in range(i + 1, high + 1)), default=(0,))
    if best[0] <= 1e-12:
        return []
    total, _, i, j = best
    return brute_force(scores, low, i) + [(i, j - 1, total)] + brute_force(scores, j, high)


def test_segments_equal_repeated_search_for_the_best(monkeypatch):
    monkeypatch.setattr(tx, "GAP", 0.7131)
    pick = random.Random(3)
    for _ in range(300):
        scores = [pick.uniform(0.1, 3) if pick.random() < 0.35 else -tx.GAP for _ in range(pick.randint(0, 25))]
        at = [i for i, s in enumerate(scores) if s > 0]
        got = tx.segments([scores[i] for i in at], at)
        want = brute_force(scores, 0, len(scores))
        assert [g[:2] for g in got] == [w[:2] for w in want]
        assert all(abs(g[2] - w[2]) < 1e-9 for g, w in zip(got, want))


def test_held_out_documents_are_told_apart(spark, sf001):
    """Labels of held-out documents are predicted from their texts."""
    folder = sf001.replace("sf0.01", "sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    got = tx.document_toxicity(spark, folder)
    assert got.count() == 10_000
    counts = got.where("held_out").join(labels, "doc_id").groupBy("toxic", "predicted").count().collect()
    n = {(r.toxic, r.predicted): r["count"] for r in counts}
    assert n[1, 1] > 0.85 * (n[1, 1] + n.get((1, 0), 0)) and n.get((0, 1), 0) < 0.02 * n[0, 0]


def test_odd_rows(spark):
    # Insults made up for the test, among ordinary words.
    bad, good = "you utter grumbleknob go away ", "a quiet walk by the river today "
    docs = spark.createDataFrame(
        [(i, (bad if i % 2 else good) * (1 + i % 4) + str(i), i) for i in range(120)]
        + [(None, None, 1), (200, "", 2), (201, bad * 30 + good * 5000, 3), (201, bad * 30 + good * 5000, 3)],
        "doc_id long, text string, score int",
    )
    labels = spark.createDataFrame([(i, i % 2) for i in range(120)] + [(None, 1), (200, None)], "doc_id long, toxic int")
    model = tx.learn(docs.select("doc_id", "text"), labels)
    got = {(r.row.doc_id, r.row.score): r for r in tx.toxic_passages(docs, model).collect()}
    assert len(got) == 123
    assert got[1, 1].score > got[2, 2].score and got[1, 1].passages
    assert got[None, 1].passages == [] and got[None, 1].score == got[200, 2].score == got[2, 2].score
    assert got[201, 3].n_words == 35_150 and [p["last"] <= 150 for p in got[201, 3].passages] == [True]
    empty = tx.toxic_passages(docs.limit(0), tx.learn(docs.limit(0), labels.limit(0)))
    assert empty.count() == 0
    assert docs.where(tx.held_out(F.col("doc_id")) & F.col("doc_id").isNull()).count() == 1
