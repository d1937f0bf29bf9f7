import random
import re

from pyspark.sql import functions as F

from mercato.llm import quality_rules as qr

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def brute_force(text):
    text = text or ""
    words = WORD.findall(text)
    lines = text.split("\n")
    grams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    repeated = {j for i, g in enumerate(grams) if grams.count(g) > 1 for j in range(i, i + 5)}
    return (
        len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
        sum(bool(WORD.search(line)) and line in lines[:i] for i, line in enumerate(lines)), len(repeated),
    )


def test_counts_equal_brute_force(spark):
    pick = random.Random(5)
    texts = ["".join(pick.choice(["a", "b", "é#", " ", " ", " ", "\n", "\t", "a b a b a b "]) for _ in range(pick.randint(0, 60)))
             for _ in range(300)]
    texts += [None, "", "\n\n \n \n", "x", "a\nb\na\n a\na", "w " * 2000]
    docs = spark.createDataFrame(list(enumerate(texts)), "n_words int, text string")
    got = {r.row.n_words: r for r in qr.measure(docs).collect()}
    for i, text in enumerate(texts):
        assert tuple(got[i][c] for c in qr.COUNTS[:5]) == brute_force(text), repr(text)


def test_binomial_bound():
    assert abs(qr.at_most(0, 100, 0.05) - 0.95**100) < 1e-12
    assert abs(qr.at_most(100, 100, 0.05) - 1) < 1e-9
    # 600 good documents without a loss show less than 1% at error 0.05, 100 do not.
    assert qr.strictest_cutoff({0: 600}, 0.01, 0.05) == 0
    assert qr.strictest_cutoff({0: 100}, 0.01, 0.05) is None
    # Three losses of 1,000 are compatible with more than 0.5%: the cutoff stays above them.
    assert qr.strictest_cutoff({0: 997, 40: 3}, 0.005, 0.05) == 40 / qr.GRID


def test_false_rejections_stay_within_the_bound(spark, sf001):
    """Cutoffs from one half of the good documents hold on the other half."""
    docs, labels = (spark.read.parquet(f"{sf001.replace('sf0.01', 'sf0.1')}/{t}.parquet") for t in ("documents", "labels"))
    rows = qr.measure(docs.select("doc_id", "text")).select("row.doc_id", *qr.COUNTS).join(labels, "doc_id")
    rows = rows.withColumn("good", F.col("quality") == 1).withColumn("stratum", F.lit("all")).cache()
    cutoffs = qr.learn_cutoffs(rows.where("doc_id % 2 = 0"), max_share=0.05)
    assert {name for _, name in cutoffs} == set(qr.signals())
    rest = rows.where(~qr.base_failed() & (F.col("doc_id") % 2 == 1))
    lost = rest.groupBy("good").agg(F.avg(qr.rejected(cutoffs, F.col("stratum")).cast("int")).alias("share")).collect()
    lost = {r.good: r.share for r in lost}
    # The limit holds for all rules together.
    assert lost[True] < 0.05 and lost[False] > 0.8
    rows.unpersist()


def test_odd_rows(spark):
    text = "one two three four five six seven eight nine ten"
    docs = spark.createDataFrame(
        [(1, text, "en", 1), (1, text, "en", 1), (2, None, None, 2), (None, text, None, 3), (4, "one two", "xx", 4)],
        "doc_id long, text string, lang string, n_words int",
    )
    labels = spark.createDataFrame([(1, 1), (None, 1), (9, None)], "doc_id long, quality int")
    got = sorted((r.doc_id or 0, r.n_words, r.base_failed, r.kept) for r in qr.judge(docs, labels).collect())
    assert got == [(0, 10, False, True), (1, 10, False, True), (1, 10, False, True), (2, 0, True, False), (4, 2, True, False)]
    kept = qr.keep_good(docs, labels)
    assert kept.columns == docs.columns
    assert sorted(r.n_words for r in kept.collect()) == [1, 1, 3]
    assert qr.keep_good(docs.limit(0), labels.limit(0)).count() == 0
