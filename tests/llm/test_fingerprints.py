import random
import re

from pyspark.sql import functions as F

from mercato.llm import fingerprints as fp

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def runs(text):
    words = WORD.findall((text or "").lower())
    size = min(5, len(words))
    return {tuple(words[i : i + size]) for i in range(len(words) - size + 1)} if words else set()


def prose(pick, words):
    return " ".join(f"w{pick.randint(0, 10**6)}" for _ in range(words))


def test_short_texts_are_compared_exactly(spark):
    pick = random.Random(1)
    texts = [None, "", " ?!\n", "one", "One.", "one two three four", "one two three four five", "Één, twee drie vier vijf\x00zes"]
    for _ in range(30):
        base = prose(pick, pick.randint(5, 60))
        texts += [base, base.upper() + " more", prose(pick, 10) + " " + base]
    pairs = [(a, b) for a, b in zip(texts, texts[1:] + texts[:1])]
    own, other = fp.fingerprint(F.col("a")), fp.fingerprint(F.col("b"))
    rows = spark.createDataFrame(pairs, "a string, b string").select("a", "b", own.alias("x"), other.alias("y"))
    rows = rows.select("*", fp.resemblance(F.col("x"), F.col("y")).alias("same"), fp.containment(F.col("x"), F.col("y")).alias("inside"), fp.distinct_runs(F.col("x")).alias("n"))
    for r in rows.collect():
        a, b = runs(r.a), runs(r.b)
        assert len(r.x) == r.n == len(a) and r.x == sorted(r.x)
        assert abs(r.same - (len(a & b) / len(a | b) if a | b else 1)) < 1e-9
        assert abs(r.inside - (len(a & b) / len(a) if a else 1)) < 1e-9


def test_long_texts_are_estimated(spark):
    pick, rows = random.Random(2), []
    for i in range(60):
        first, shared, last = (prose(pick, pick.randint(300, 3000)) for _ in range(3))
        rows.append((f"{first} {shared}", f"{shared} {last}"))
    both = spark.createDataFrame(rows, "a string, b string").select("a", "b", fp.fingerprint(F.col("a")).alias("x"), fp.fingerprint(F.col("b")).alias("y"))
    x, y = F.col("x"), F.col("y")
    off = {"same": [], "inside": [], "count": []}
    for r in both.select("a", "b", fp.resemblance(x, y), fp.containment(x, y), fp.distinct_runs(x)).collect():
        a, b = runs(r.a), runs(r.b)
        off["same"].append(r[2] - len(a & b) / len(a | b))
        off["inside"].append(r[3] - len(a & b) / len(a))
        off["count"].append(r[4] / len(a) - 1)
    for errors in off.values():
        assert max(map(abs, errors)) < 0.35 and abs(sum(errors) / len(errors)) < 0.03


def test_parts_merge_into_the_whole(spark):
    pick = random.Random(3)
    rows = [(k, prose(pick, 40), 0) for k in [1] * 50 + [2, None, None]] + [(3, "", 0), (3, None, 0), (1, "w w w", 0), (1, "w w w", 0)]
    parts = spark.createDataFrame(rows, "hash long, text string, place int").withColumn("fingerprint", fp.fingerprint(F.col("text")))
    got = {r["hash"]: r.fingerprint for r in fp.merge_fingerprints(parts, "hash").collect()}
    want = {}
    for r in parts.collect():
        want.setdefault(r["hash"], set()).update(r.fingerprint)
    assert got == {k: sorted(v)[: fp.SIZE] for k, v in want.items()}
    assert fp.merge_fingerprints(parts.limit(0), "hash").count() == 0
    merged = parts.where("hash = 2").select(fp.merged(F.col("fingerprint"), F.array().cast("array<bigint>")).alias("m"), "fingerprint").first()
    assert merged.m == merged.fingerprint


def test_text_form_is_equal_for_equal_texts_only(spark):
    texts = spark.createDataFrame([("a b c d e f",), ("A b, c d e f",), ("a b c d f e",)], "text string")
    found = [r[0] for r in texts.select(fp.as_text(fp.fingerprint(F.col("text")))).collect()]
    assert found[0] == found[1] != found[2] and len(found[0]) == 32
