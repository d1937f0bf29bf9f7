import math
import os
from collections import Counter

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

from mercato.llm import piece_sampling as ps
from mercato.llm.ragged import mix

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], ps.VOCABULARY)
# Made up for the test: bytes outside the vocabulary, runs of spaces, long words, one-character texts.
TEXTS = ["", None, "a", "The cat's tail.", "  two  spaces\n\tand lines ", "été — ①😀 naïve", "漢字かな", "x" * 3000, "same", "same", "word " * 3000]


def all_ways(lattices, text):
    """Every segmentation with its probability, by following all edges."""
    weights = {}

    def walk(rest, ids, weight):
        if not rest:
            weights[ids] = weight
        for size in range(1, len(rest) + 1):
            found = lattices.pieces.get(rest[:size])
            if found:
                walk(rest[size:], ids + (found[0],), weight * found[1])

    walk(" " + text, (), 1.0)
    total = sum(weights.values())
    return {k: w / total for k, w in weights.items()}


def test_first_sample_and_inclusion_follow_the_probabilities():
    """Over many keys, draws match the exact distribution of all segmentations."""
    lattices, text, runs = ps.Lattices(MODEL), "on it", 6000
    exact = all_ways(lattices, text)
    found = ps.sample_texts(pa.array([text] * runs), mix(np.arange(runs).astype(np.uint64)), lattices, 3)
    first = Counter(tuple(own[0][0].tolist()) for own in found)
    weighted = Counter()
    for own in found:
        assert len({tuple(ids.tolist()) for ids, _, _ in own}) == len(own) == 3
        for ids, log, inclusion in own:
            way = tuple(ids.tolist())
            assert math.isclose(log, math.log(exact[way]), abs_tol=1e-5)
            weighted[way] += exact[way] / inclusion
    for way, p in exact.items():
        assert abs(first[way] / runs - p) < 5 * math.sqrt(p * (1 - p) / runs) + 1e-3
    # Weighting by inclusion undoes the preference for likely segmentations: the sum estimates 1.
    assert abs(sum(weighted.values()) / runs - 1) < 0.05


def test_all_segmentations_are_found_when_there_are_few():
    lattices = ps.Lattices(MODEL)
    for text in ("it", "on it", "the cat"):
        exact = all_ways(lattices, text)
        for key in (5, 6):
            own = ps.sample_texts(pa.array([text]), np.array([key], np.uint64), lattices, len(exact) + 2)[0]
            assert len(own) == len(exact) and {tuple(ids.tolist()) for ids, _, _ in own} == set(exact)
            assert all(inclusion == 1 for *_, inclusion in own)


def test_text_with_the_sign_for_a_space_does_not_decode_to_itself(spark):
    docs = spark.createDataFrame([(1, "a▁b"), (2, "a b")], "doc_id long, text string")
    found = ps.sample_segmentations(docs, MODEL).collect()
    assert {(r.doc_id, r.decodes) for r in found} == {(1, False), (2, True)}


def test_samples_decode_to_the_text(spark):
    library = SentencePieceProcessor(model_file=MODEL)
    docs = spark.createDataFrame([(None if i == 3 else min(i, 8), t, i) for i, t in enumerate(TEXTS)], "doc_id long, text string, sample int")
    encoded = ps.sample_segmentations(docs, MODEL, samples=3)
    rows = ps.decode(encoded, MODEL).collect()
    texts = {(None if i == 3 else min(i, 8)): t or "" for i, t in enumerate(TEXTS[:9])}
    for r in rows:
        expected = texts[r.doc_id] if r.doc_id != 8 else r.decoded
        assert r.decoded == expected == library.decode(r.ids) and r.decodes
    assert Counter(r.doc_id for r in rows)[5] == 3 and Counter(r.doc_id for r in rows)[0] == 1
    assert sorted(map(str, rows)) == sorted(map(str, ps.decode(encoded.repartition(1), MODEL).collect()))
    assert ps.sample_segmentations(docs.limit(0), MODEL).count() == 0
