import os

from sentencepiece import SentencePieceProcessor

import corpus_pipeline as cp
from mercato.llm.piece_sampling import VOCABULARY


def test_every_decision_takes_effect(spark, sf0001, tmp_path):
    """Made-up documents, one for each reason to change or drop a text, go through all stages."""
    filler = " ".join(f"word{i} and{i}" for i in range(60))
    item = spark.read.parquet(f"{sf0001}/benchmark.parquet").where("text is not null").orderBy("item_id").first().text
    rows = [
        (1, filler), (2, filler.replace("word7 ", "other ")), (3, "too short"), (4, "again and again we say " * 30),
        (5, f"First {filler[::-1]} {item} last."), (6, " ".join(f"mail{i} item{i}" for i in range(30)) + " to a.b@example.org"),
        (7, None), (8, item),
    ]
    docs = spark.createDataFrame([(i, t, "en", "s", len(t or "")) for i, t in rows], "doc_id long, text string, lang string, source string, n_chars long")
    columns = docs.columns
    for number, (_, stage) in enumerate(cp.STAGES):
        stage(spark, docs, sf0001).write.parquet(str(tmp_path / str(number)))
        docs = spark.read.parquet(str(tmp_path / str(number)))
        assert number == len(cp.STAGES) - 1 or docs.columns == columns
    library = SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
    texts = {r.doc_id: library.decode(r.ids) for r in docs.where("sample = 0").collect()}
    assert sorted(texts) == [1, 5, 6]
    assert texts[1] == filler and item[:40] not in texts[5] and texts[5].startswith("First")
    assert texts[6].endswith("to [email]")


def test_run_over_a_source(spark, sf0001):
    got = cp.run(spark, sf0001)
    assert 0 < got.select("doc_id").distinct().count() < spark.read.parquet(f"{sf0001}/documents.parquet").count()
