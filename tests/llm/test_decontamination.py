import random
import re

from mercato.llm import decontamination as dc

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute_force(text, items, window):
    own, hit, found = words(text), set(), set()
    for name, item in items:
        listed = words(item)
        size = min(window, len(listed))
        grams = {tuple(listed[i : i + size]) for i in range(len(listed) - size + 1)} if listed else set()
        for i in range(len(own) - size + 1):
            if tuple(own[i : i + size]) in grams:
                hit |= set(range(i, i + size))
                found.add(name)
    return len(own), len(hit), sorted(str(f) for f in found if f is not None)


def random_texts(count, longest, seed):
    pick = random.Random(seed)
    signs = [" ", ", ", "\n", " - "]
    return ["".join(pick.choice("abAé") + pick.choice(signs) for _ in range(pick.randint(0, longest))) for _ in range(count)]


def check(spark, texts, items, window):
    docs = spark.createDataFrame(list(enumerate(texts)), "spans int, text string")
    found = dc.find_items(docs, spark.createDataFrame(items, "item_id long, text string"), window)
    got = {r.row.spans: r for r in found.select("*", dc.hit_words().alias("n_hit")).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        assert (got[i].n_words, got[i].n_hit, got[i]["items"]) == brute_force(text, items, window), text


def test_hits_equal_brute_force(spark):
    items = [*enumerate(random_texts(12, 9, 1)), (3, "b a é b a"), (None, "é é é é"), (50, None), (51, ""), (52, "?")]
    texts = [*random_texts(300, 40, 2), None, "", "!", "a", "é " * 500]
    for window in (3, 5):
        check(spark, texts, items, window)


def test_items_in_blocks_give_the_same(spark, monkeypatch):
    monkeypatch.setattr(dc, "ITEM_BYTES", 60)
    texts = random_texts(60, 40, 3)
    check(spark, [*texts, *texts[:9], None, ""], [*enumerate(random_texts(12, 9, 4)), (2, "a b")], 4)


def test_tasks_have_one_python_step_however_large_the_benchmark_is(spark, monkeypatch):
    docs = spark.createDataFrame([(1, "a b a b"), (1, None)], "doc_id long, text string")
    items = spark.createDataFrame([*enumerate(random_texts(40, 9, 5))], "item_id long, text string")
    steps = lambda: dc.find_items(docs, items, 3)._jdf.queryExecution().executedPlan().toString().count("MapInArrow")
    few = steps()
    monkeypatch.setattr(dc, "ITEM_BYTES", 100)
    assert steps() == few


def test_removal_cuts_passages_and_drops_covered_documents(spark):
    item = "One two three four five six seven eight nine ten eleven."
    docs = spark.createDataFrame(
        [(1, "Before. " * 12 + item + " After."), (2, item + " End."), (3, None), (4, "ten nine eight"), (4, "ten nine eight")],
        "doc_id int, text string",
    )
    items = spark.createDataFrame([(1, item)], "item_id int, text string")
    got = sorted((r.doc_id, r.text) for r in dc.remove_items(docs, items).collect())
    assert got == [(1, "Before. " * 12 + ". After."), (3, None), (4, "ten nine eight"), (4, "ten nine eight")]
    assert dc.remove_items(docs.limit(0), items).count() == 0
    assert dc.remove_items(docs, items.limit(0)).count() == 5


def test_documents_equal_brute_force(spark, sf0001):
    items = [tuple(r) for r in spark.read.parquet(f"{sf0001}/benchmark.parquet").select("item_id", "text").collect()]
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{sf0001}/documents.parquet").collect()}
    got = dc.document_benchmark_overlap(spark, sf0001).collect()
    assert len(got) == len(texts) and any(r.contaminated for r in got)
    for r in got:
        n_words, n_hit, found = brute_force(texts[r.doc_id], items, dc.WINDOW)
        assert (r.n_words, r.n_hit, r.n_items, r.contaminated) == (n_words, n_hit, len(found), n_hit > 0)
