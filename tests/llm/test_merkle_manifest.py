import hashlib
import random

import pytest

from mercato.llm import merkle_manifest as merkle

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, path string, tree int, received long"


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def leaf(values):
    return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def climb(hashes, arity):
    """Root of a list of digests, and for each the siblings before and after it by level."""
    proofs, place = [[] for _ in hashes], list(range(len(hashes)))
    while len(hashes) > 1:
        runs = [hashes[i : i + arity] for i in range(0, len(hashes), arity)]
        for proof, i in zip(proofs, place):
            run, slot = runs[i // arity], i % arity
            proof.append(("".join(run[:slot]), "".join(run[slot + 1 :])))
        hashes, place = [sha("".join(run)) for run in runs], [i // arity for i in place]
    return hashes[0], proofs


def brute_force(rows, arity):
    by_lang = {}
    for row in rows:
        by_lang.setdefault(row[2], []).append(row)
    langs = sorted(by_lang, key=lambda lang: (lang is not None, (lang or "").encode()))
    trees = []
    for lang in langs:
        own = sorted(by_lang[lang], key=lambda r: (r[0] is not None, r[0] or 0, leaf(r[:5])))
        trees.append((own, *climb([leaf(r[:5]) for r in own], arity)))
    root, upper = climb([subroot for _, subroot, _ in trees], arity)
    out = []
    for (own, subroot, proofs), above in zip(trees, upper):
        for row, proof in zip(own, proofs):
            fold = leaf([*row[:3], row[7], row[4]])
            for before, after in [*proof, *above]:
                fold = sha(before + fold + after)
            digest = sha("".join(before + after for before, after in [*proof, *above]))
            out.append((row[0], leaf(row[:5]), subroot, root, digest, fold, fold == root))
    return sorted(out, key=str)


def sample(count, seed):
    pick = random.Random(seed)
    rows = []
    for i in range(count):
        size = pick.choice([None, i])
        tampered = size + 1 if size is not None and i % 7 == 0 else size
        lang = pick.choice(["en", "en", "en", "de", "é", "Z", None])
        rows.append((i * 3 + 1, pick.choice([None, "", "web"]), lang, size, pick.choice([None, "", "x" * i, "ñandú"]), "p", 1, tampered))
    return rows


@pytest.mark.parametrize("arity", [2, 3, 4])
def test_proofs_equal_brute_force(spark, arity):
    rows = sample(90, arity)
    rows += [rows[5], (None, "s", "en", 1, "a", "p", 1, 1), (None, "s", "en", 2, "b", "p", 1, 3), (2, None, "only", None, None, None, None, None)]
    found = merkle.verify(spark.createDataFrame(rows, SCHEMA), {"n_chars": "received"}, arity=arity)
    got = sorted((tuple(r) for r in found.collect()), key=str)
    assert got == brute_force(rows, arity)
    assert {r[-1] for r in got} == {True, False}


@pytest.mark.parametrize("count", [0, 1, 2])
def test_tiny_tables(spark, count):
    rows = [(i, "s", "en", 5, "text", "p", 1, 5) for i in range(count)]
    found = merkle.verify(spark.createDataFrame(rows, SCHEMA), {"n_chars": "received"})
    assert sorted((tuple(r) for r in found.collect()), key=str) == (brute_force(rows, 2) if rows else [])


def test_root_ignores_storage_order_but_no_value(spark):
    rows = sample(40, 7)
    root = lambda own: merkle.manifest(spark.createDataFrame(own, SCHEMA)).first().root
    changed = [(*rows[0][:4], "another text", *rows[0][5:]), *rows[1:]]
    assert root(rows) == root(rows[::-1]) != root(changed)
