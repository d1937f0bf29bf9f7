import random
import re

from mercato.llm import personal_data as pd

# All addresses, numbers and secrets here are made up for the test.
FORMS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def valid(kind, found):
    digits = re.sub("[^0-9]", "", found)
    if kind == "ip":
        return all(int(p) <= 255 for p in found.split("."))
    if kind == "card":
        total = sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits)))
        return 16 <= len(digits) <= 19 and total % 10 == 0
    return kind == "email" or 8 <= len(digits) <= 15


def expected(text):
    return [[m.span() for m in re.finditer(p, text or "") if valid(k, m[0])] for k, p in FORMS.items()]


def spans(row, kind):
    return [(s.start, s.end) for s in row[kind]]


def test_fixed_forms_equal_their_definition(spark):
    pick = random.Random(4)
    pieces = ["a", "é", "@", ".", "-", "b.c", "x@y.zz", "_", "%", "1", "25", "255", "256", "007", "1.2.3.4", "+", "(", " ", " ", "4111 1111-1111 1111",
              "4111111111111111", "+49 (30) 1234-5678", "😀"]
    texts = ["".join(pick.choices(pieces, k=pick.randint(0, 25))) for _ in range(1500)]
    texts += [None, "", "a" * 60_000, "1 " * 40_000, "1." * 30_000, "+1" + "-" * 50_000, "a.b@" * 10_000, "4111111111111111", "x@y" + ".z" * 20_000]
    docs = spark.createDataFrame(list(enumerate(texts)), "email int, text string").repartition(8)
    for r in pd.find_personal_data(docs).collect():
        assert [spans(r, k) for k in FORMS] == expected(r.row.text), r.row.text[:200]


def test_labels_lead_to_unseen_identifiers(spark):
    pick = random.Random(6)
    secret = lambda size: "".join(pick.choices("0123456789abcdef", k=size - 1)) + "7"
    texts = [f'So token = "{secret(40)}" it is.' for _ in range(20)] + [f"Use password={secret(18)} now." for _ in range(20)]
    texts += ["Use password=Hunter-2000 now.", "Released as version: 12.5-beta for all.", "Meet at time: 12345 there."] * 2
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    got = {r.row.doc_id: [r.row.text[a:b] for a, b in spans(r, "secret")] for r in pd.find_personal_data(docs).collect()}
    assert all(len(got[i]) == 1 for i in range(40))
    assert got[40] == ["Hunter-2000"] and got[41] == [] and got[42] == []


def test_words_lead_to_unseen_identifiers(spark):
    texts = [f"Well, my contact number is +49 30 12345{i} as ever." for i in range(10, 20)]
    texts += ["Well, my passport number is X1234567 as ever.", "We met the 12345th time in the year.", "He likes the sea and the sun."]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    clean = {r.doc_id: r.text for r in pd.redact(docs).collect()}
    assert clean[0] == "Well, my contact number is [phone] as ever."
    assert clean[10] == "Well, my passport number is [secret] as ever."
    assert [clean[11], clean[12]] == texts[11:]


def test_a_known_entity_is_reported_under_a_rare_label(spark):
    key = "0123456789abcdef" * 2 + "01234567"
    docs = spark.createDataFrame([(1, f"Set deploy_key = {key} once."), (2, "Set room = 12345 once.")], "doc_id long, text string")
    assert sorted(r.text for r in pd.redact(docs).collect()) == ["Set deploy_key = [secret] once.", "Set room = 12345 once."]


def test_redaction_and_odd_rows(spark):
    docs = spark.createDataFrame([(1, "Ask é.x@y.org or 10.0.0.1 today", 5), (1, "nothing", 5), (1, "nothing", 5), (None, None, None)],
                                 "doc_id long, text string, secret int")
    clean = pd.redact(docs)
    assert clean.columns == docs.columns
    assert sorted((r.text or "") for r in clean.collect()) == ["", "Ask é[email] or [ip] today", "nothing", "nothing"]
    assert pd.redact(docs.limit(0)).count() == 0


def test_long_labels_and_counts(spark, tmp_path):
    # Made-up keys behind a label of over 41 characters; the last value is no known entity.
    label = "service_account_for_the_nightly_export_of_reports_key"
    keys = [f"{i:040x}" for i in range(2**150, 2**150 + 8)] + ["ab12cd34ef56ab12"]
    rows = [(i, f"{label} = {k}") for i, k in enumerate(keys)] + [(100, "Write to ann@example.org or call +1 555 010 9999."), (101, None)]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    got = {r.doc_id: r for r in pd.document_personal_data(spark, str(tmp_path)).collect()}
    assert all(got[i].n_secret == 1 for i in range(len(keys)))
    assert (got[100].n_email, got[100].n_phone, got[100].n_secret, got[101].spans) == (1, 1, 0, "")
