import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa

from mercato.llm import near_duplicates as nd


def runs(text):
    words = re.findall(r"[a-z0-9]+", (text or "").lower())
    return Counter(tuple(words[i : i + 5]) for i in range(len(words) - 4)) or Counter([tuple(words)] * bool(words))


def exact(x, y):
    every = x.keys() | y.keys()
    return sum(1 / sum(max(x[j] / x[i], y[j] / y[i]) for j in every) for i in x.keys() & y.keys())


def groups(texts, threshold):
    """Connected groups by comparing every pair."""
    root = {k: k for k in texts}

    def find(k):
        return k if root[k] == k else find(root[k])

    parts = {k: runs(t) for k, t in texts.items()}
    for a, b in combinations(sorted(texts), 2):
        if parts[a] and exact(parts[a], parts[b]) >= threshold:
            low, high = sorted((find(a), find(b)))
            root[high] = low
    return {k: find(k) for k in texts}


def made_up_texts(seed, families, size):
    pick = random.Random(seed)
    vocabulary = [f"w{i}" for i in range(300)]
    texts = []
    for _ in range(families):
        base = pick.choices(vocabulary, k=pick.randint(30, 200))
        for _ in range(pick.randint(1, size)):
            own = list(base)
            for _ in range(pick.randint(0, 4)):
                own[pick.randrange(len(own))] = pick.choice(vocabulary)
            texts.append(" ".join(own))
    return texts


def test_similarity_equals_its_definition():
    pick = random.Random(1)
    for _ in range(50):
        x, y = (Counter(pick.choices("abcdefgh", k=pick.randint(1, 12))) for _ in range(2))
        keys = sorted(x.keys() | y.keys())
        got = nd.similarity(np.array([x[k] for k in keys], float), np.array([y[k] for k in keys], float))
        assert abs(got - exact(x, y)) < 1e-12


def test_registers_agree_as_often_as_the_similarity():
    row = np.repeat([0, 1], [60, 60])
    code = np.concatenate([np.arange(60), np.arange(20, 80)]).astype(np.uint64)
    count = np.concatenate([np.arange(60) % 4 + 1, np.arange(20, 80) % 3 + 1])
    found = nd.sketch(row, nd.mix(code), count, 2, 4000)
    x, y = (Counter(dict(zip(code[row == r].tolist(), count[row == r].tolist()))) for r in (0, 1))
    assert abs((found[0] == found[1]).mean() - exact(x, y)) < 0.03


def test_groups_equal_all_pairs(spark):
    texts = dict(enumerate(made_up_texts(2, 60, 6)))
    texts |= {1000: "", 1001: None, 1002: "?!", 1003: "one two", 1004: "One, two.", 1005: "two one", 1006: "w1 " * 400}
    docs = spark.createDataFrame([(k, t, 0) for k, t in texts.items()], "doc_id long, text string, class_id int")
    got = {r.doc_id: r.class_id for r in nd.near_duplicates(docs).collect()}
    assert got == groups(texts, nd.SIMILARITY)
    kept = nd.keep_one(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(got.values()))


def test_copies_meet_through_an_original_with_any_key(spark):
    # Every copy is near the original, hardly any is near another copy.
    pick = random.Random(3)
    base = [f"w{i}" for i in range(200)]
    texts = []
    for copy in range(1000):
        own = list(base)
        for place in pick.sample(range(5, 195, 6), 3):
            own[place] = f"copy{copy}at{place}"
        texts.append(" ".join(own))
    assert exact(runs(texts[0]), runs(" ".join(base))) > nd.SIMILARITY > exact(runs(texts[0]), runs(texts[1]))
    docs = spark.createDataFrame(list(enumerate([*texts, " ".join(base)])), "doc_id long, text string")
    assert {r.class_id for r in nd.near_duplicates(docs).collect()} == {0}


def test_blocks_link_what_leaders_do_not(monkeypatch):
    # Two groups of a band, each text in one of two parts; every block sees the pairs of its own parts only.
    texts = made_up_texts(4, 12, 6) + ["w1 w2 w3 w4 w5 " * 30, "w1 w2 w3 w4 w5 " * 29, "a b"]
    batch = pa.RecordBatch.from_pydict({"key": range(len(texts)), "same": range(len(texts)), "text": texts})
    sketches = pa.Table.from_batches(nd._sketches(iter([batch])))
    monkeypatch.setattr(nd, "LIKELY", 0)
    own, want, got = np.arange(len(texts)) % 2, set(), set()
    parts = [runs(t) for t in texts]
    root = np.where(np.arange(len(texts)) < 3, 0, np.arange(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if root[a] != root[b] and exact(parts[a], parts[b]) >= nd.SIMILARITY:
            want.add((a, b))
    for one, other in ((0, 0), (0, 1), (1, 1)):
        here = np.flatnonzero(np.isin(own, [one, other]))
        block = pa.table({
            "node": here, "root": root[here], "own": own[here], "band": np.zeros(len(here), int), "one": np.full(len(here), one),
            "other": np.full(len(here), other), "text": [texts[i] for i in here],
            "bands": sketches.column("bands").take(pa.array(here)), "registers": sketches.column("registers").take(pa.array(here)),
        })
        found = nd._compare_block(nd.SIMILARITY)(block)
        links = [tuple(sorted(p)) for p in zip(found.column("left").to_pylist(), found.column("right").to_pylist())]
        assert len(links) == len(set(links)) and not got & set(links)
        got |= set(links)
    assert got == want and want


def test_large_bands_are_compared_whole(spark):
    # Chains of copies: each is near the next one only, so leaders alone cannot join them.
    pick, texts = random.Random(9), []
    own = [f"w{i}" for i in range(120)]
    for _ in range(60):
        for place in pick.sample(range(0, 120), 2):
            own[place] = f"x{pick.randint(0, 10**6)}"
        texts.append(" ".join(own))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.class_id for r in nd.near_duplicates(docs).collect()}
    assert got == groups(dict(enumerate(texts)), nd.SIMILARITY)


def test_odd_rows(spark):
    text = "one two three four five six seven"
    docs = spark.createDataFrame([(3, text), (3, text), (None, text), (None, "other"), (7, text), (8, None)], "doc_id long, text string")
    got = nd.near_duplicates(docs).collect()
    assert Counter((r.doc_id, r.class_id) for r in got) == Counter([(3, 3), (3, 3), (None, 3), (None, None), (7, 3), (8, 8)])
    assert nd.near_duplicates(docs.limit(0)).count() == 0
