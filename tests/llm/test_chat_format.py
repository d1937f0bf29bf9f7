import hashlib

from hypothesis import given, settings
from hypothesis import strategies as st

from mercato.llm import chat_format as cf

# All turns here are made up for the test.
PIECES = ["<|end|>", "<|turn|>", "<|", "<\\|", "<", "\\", "|", "</s>", "[INST]", "[\\/INST]", "[/INST]", "s>", "\n", "é", "a"]


@settings(max_examples=300, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["user", "assistant", "", "<|text|>"]), st.lists(st.sampled_from(PIECES)).map("".join))))
def test_any_texts_come_back(turns):
    visitor = cf.PartVisitor(frozenset({"assistant"}))
    for role, text in turns:
        visitor.visit_turn({"role": role, "text": text, "parts": None})
    formatted = "".join(visitor.pieces)
    assert cf.parse_turns(formatted) == turns
    loss = [cf.unescape(formatted[s["start"] : s["end"]]) for s in visitor.loss]
    assert loss == [text for role, text in turns if role == "assistant" and text]
    for _, text in turns:
        assert not any(mark in cf.escape(text) for mark in ("<|", "</s>", "[INST]", "[/INST]"))


def test_parts_leave_placeholders_in_order(spark):
    parts = [("text", "See ", None, None), ("image", None, "a.png", 256.0), ("text", " and <|image|>", None, None),
             ("audio", None, "b.wav", 2.5), ("document", None, None, None)]
    turns = spark.createDataFrame([(1, 0, "assistant", "unused", parts)], f"conv_id long, turn long, role string, text string, parts array<{cf.PART}>")
    r = cf.format_conversations(turns).first()
    assert r.formatted == "<|turn|>assistant<|text|>See <|image|> and <\\|image|><|audio|><|document|><|end|>"
    assert [(a.type, a.ref, a.tokens) for a in r.attachments] == [("image", "a.png", 256), ("audio", "b.wav", 63), ("document", None, 1)]
    assert all(r.formatted[a["at"] :].startswith(f"<|{a.type}|>") for a in r.attachments)
    assert "".join(r.formatted[s.start : s.end] for s in r.loss) == "See  and <\\|image|>"


def test_order_nulls_and_repeats(spark):
    rows = [(1, 2, "assistant", "b"), (1, 0, "user", "x"), (1, 2, "assistant", "b"), (2, None, None, None), (None, 1, "user", "é")]
    turns = spark.createDataFrame([(*r, 0) for r in rows], "conv_id long, turn long, role string, text string, formatted int")
    got = {r.conv_id: r for r in cf.digest_conversations(cf.format_conversations(turns)).collect()}
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert got[1][1:5] == (3, sha("user\nx\nassistant\nb\nassistant\nb\n"), 2, sha("bb"))
    assert got[2][1:5] == (1, sha("\n\n"), 0, sha(""))
    assert got[None][1:4] == (1, sha("user\né\n"), 0)
    assert cf.digest_conversations(cf.format_conversations(turns.limit(0))).count() == 0
