import os

from tokenizers import Tokenizer

from mercato.llm.token_counts import VOCABULARY, count_tokens

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)

# Made up for the test: contractions, special strings, odd white space, long runs, scripts without spaces.
TEXTS = [
    "", None, "it's we'll 'sabc x''s ''re don't", "a<|endoftext|>b <|startoftext|>", "<|endoftext|", " \n\t",
    "aaaaaaa aaa", "é. «Bonjour», l’été—now...!?", "İstanbul ΣΑΣ", "123 4.5e10 a1b2", "\x1c\x85y\xa0z 漢字かな 😀😀",
    "x" * 5000, "ab" * 3000, "The same. The same.", "The same. The same.",
]


def test_counts_equal_the_library(spark):
    library = Tokenizer.from_file(TOKENIZER)
    docs = spark.createDataFrame(
        [(i if i else None, t, i) for i, t in enumerate(TEXTS)], "doc_id long, text string, n_tokens int"
    )
    got = {r.doc_id or 0: r for r in count_tokens(docs, TOKENIZER, limit=100).collect()}
    assert len(got) == len(TEXTS)
    for i, text in enumerate(TEXTS):
        expected = len(library.encode(text or "", add_special_tokens=False).ids)
        assert (got[i].n_tokens, got[i].n_bytes) == (expected, len((text or "").encode())), text
        assert got[i].over_limit == (expected > 100)


def test_documents_match_the_library_and_empty_tables_work(spark, sf0001):
    library = Tokenizer.from_file(TOKENIZER)
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    got = {r.doc_id: r.n_tokens for r in count_tokens(docs, TOKENIZER).collect()}
    assert got == {r.doc_id: len(library.encode(r.text or "", add_special_tokens=False).ids) for r in docs.collect()}
    assert count_tokens(docs.limit(0), TOKENIZER).count() == 0
