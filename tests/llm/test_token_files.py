import os
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from mercato.llm import token_files as tf
from mercato.llm.word_packing import BLOCK, pack, unpack

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], tf.VOCABULARY)

# Made up for the test: an empty and a null text, special strings, accents, repeats and a long text.
TEXTS = ["", None, "a<|endoftext|>b", "Été, l’hôtel — it's 42!", "same", "same", "Long text. " * 3000]


@pytest.mark.parametrize("count", [0, 1, 59, 61, BLOCK, BLOCK + 1, 300_000])
@pytest.mark.parametrize("bits", [1, 5, 17, 32, 60, 64])
def test_packing_round_trip(count, bits):
    random = np.random.default_rng(count + bits)
    values = random.integers(0, 1 << 64, count, np.uint64) >> random.integers(64 - bits, 64, count).astype(np.uint64)
    words, offsets = pack(values)
    assert np.array_equal(unpack(words, offsets, count), values)
    if count > BLOCK:  # a block decodes alone
        first = slice(0, offsets[1])
        assert np.array_equal(unpack(words[first], offsets[:2], BLOCK), values[:BLOCK])


def expected(rows):
    library, at, out = Tokenizer.from_file(TOKENIZER), 0, []
    for key, text in rows:
        ids = [*library.encode(text or "", add_special_tokens=False).ids, tf.END_ID]
        out.append((key, at, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()), ids))
        at += len(ids)
    return out


def test_files_hold_all_ids_in_key_order(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(tf, "FILE_IDS", 5)
    rows = [(i * 7 % 11 - 3, t) for i, t in enumerate(TEXTS)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    path = str(tmp_path / "ids")
    tf.write_token_files(docs, path, TOKENIZER)
    want = expected(sorted(rows))
    got = sorted(map(tuple, tf.token_file_index(spark, path).collect()))
    assert got == [w[:4] for w in want]
    back = tf.read_token_files(spark, path).orderBy("part", "file", "position").collect()
    assert [(r.doc_id, r.ids) for r in back] == [(w[0], w[4]) for w in want]


def test_null_and_repeated_keys_and_empty_tables(spark, tmp_path):
    docs = spark.createDataFrame([(5, "b", 1), (None, "a", 2), (5, "b", 3)], "doc_id long, text string, ids int")
    tf.write_token_files(docs, str(tmp_path / "ids"), TOKENIZER)
    got = tf.token_file_index(spark, str(tmp_path / "ids")).orderBy("start").collect()
    assert [(r.doc_id, r.start) for r in got] == [(None, 0), (5, 2), (5, 4)]
    tf.write_token_files(docs.limit(0), str(tmp_path / "none"), TOKENIZER)
    assert tf.token_file_index(spark, str(tmp_path / "none")).count() == 0


def test_documents_round_trip(spark, sf0001):
    rows = spark.read.parquet(f"{sf0001}/documents.parquet").select("doc_id", "text").collect()
    got = sorted(map(tuple, tf.document_token_files(spark, sf0001).collect()))
    assert got == [w[:4] for w in expected(sorted(map(tuple, rows)))]


def test_a_cut_file_is_refused():
    content = tf._file_bytes(np.array([1]), np.array([2]), np.array([7, 8]))
    assert tf.read_file(content + tf.TAIL.encode())[2].tolist() == [7, 8]
    with pytest.raises(ValueError):
        tf.read_file(content)
