"""Personal data in texts: fixed forms, and identifiers found by their context.

E-mail and network addresses, payment cards and phone numbers have a form of
their own.  Passwords, account numbers or keys do not, but they follow a label
(``password=``, ``customer no: ``) or words (``my passport number is``).  Known
entities are the seeds: labels and words that introduce them, both called labels
below, and the shapes of values that do, gain confidence; that
confidence passes to other values with the same label or shape and from them to
further labels.  Values of trusted labels are reported as secrets.

Everything is DataFrame code.  Positions count code points, ends are exclusive.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.session import new_work_dir

# The look-behinds keep a failed attempt from being repeated at every character of a long run;
# \G lets an address start right where the one before it ended.
FORMS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?+[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
# What a text must contain before the form is looked for.
NEEDS = {"email": "@", "ip": ".", "card": None, "phone": "+"}
SECRET = "secret"

LABELLED = r"(?<![A-Za-z0-9_.-])[A-Za-z][A-Za-z0-9_.-]*+ ?[=:] ?[\"']?[A-Za-z0-9@._+/-]{5,}+"
VALUE = r"[A-Za-z0-9@._+/-]+$"
IDENTIFIER = r"(?<![A-Za-z0-9@._+/-])(?=[A-Za-z@._+/-]*+[0-9])[A-Za-z0-9@._+/-]{5,}+"
# Up to so many words before a value are a label, looked for in so many characters.
WORDS, NEAR = 3, 80
# The label of an identifier that no word introduces; it is never learned from.
BARE = " "
SPANS = "array<struct<start:int,end:int,found:string,before:string>>"

# Share of confidence that passes on, rounds, and what a label needs to be trusted.
DAMPING, ROUNDS, TRUSTED, MIN_VALUES = 0.9, 5, 0.4, 3
# Words say something about what follows if an identifier does in this share of their places.
TELLING = 0.2


def _spans(text: Column, pattern: str) -> Column:
    """Matches with their positions and what stands before: the texts between matches give the starts."""
    found, between = F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.split(text, pattern, -1)
    start = F.struct(F.lit(0).alias("at"), F.array().cast(SPANS).alias("out"))

    def add(state: Column, pair: Column) -> Column:
        low = state["at"] + F.char_length(pair["between"])
        high = low + F.char_length(pair["found"])
        before = F.right(pair["between"], F.lit(NEAR))
        span = F.struct(low.alias("start"), high.alias("end"), pair["found"].alias("found"), before.alias("before"))
        return F.struct(high.alias("at"), F.concat(state["out"], F.array(span)).alias("out"))

    pairs = F.arrays_zip(found.alias("found"), F.slice(between, 1, F.size(found)).alias("between"))
    return F.aggregate(pairs, start, add, lambda state: state["out"])


def _luhn(number: Column) -> Column:
    """Whether the check digit of a card number is right."""
    def value(i: Column) -> Column:
        digit = F.substring(number, F.length(number) - i, F.lit(1)).cast("int")
        return F.when(i % 2 == 0, digit).when(digit > 4, 2 * digit - 9).otherwise(2 * digit)

    places = F.sequence(F.lit(0), F.length(number) - 1)
    return F.aggregate(F.transform(places, value), F.lit(0), lambda total, x: total + x) % 10 == 0


def _valid(kind: str, span: Column) -> Column:
    """Whether a match of the form also passes its checks."""
    found = span["found"]
    if kind == "email":
        return F.lit(True)
    if kind == "ip":
        return found.rlike(r"^(0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(\.|$)){4}$")
    digits = F.regexp_replace(found, "[^0-9]", "")
    if kind == "card":
        return F.length(digits).between(16, 19) & _luhn(digits)
    return F.length(digits).between(8, 15)


def scan(text: Column) -> dict[str, Column]:
    """Entities of each fixed form, labelled values and all tokens like identifiers, as arrays of spans."""
    text = F.coalesce(text, F.lit(""))
    none = F.array().cast(SPANS)
    out = {}
    for kind, pattern in FORMS.items():
        likely = F.contains(text, F.lit(NEEDS[kind])) if NEEDS[kind] else text.rlike("[0-9]")
        found = F.when(likely, _spans(text, pattern)).otherwise(none)
        out[kind] = F.filter(found, partial(_valid, kind))
    likely = F.contains(text, F.lit("=")) | F.contains(text, F.lit(":"))
    out["labelled"] = F.when(likely, _spans(text, LABELLED)).otherwise(none)
    out["tokens"] = F.when(text.rlike("[0-9]"), _spans(text, IDENTIFIER)).otherwise(none)
    return out


def _clues(base: Column, labelled: Column) -> Column:
    """Labelled values with a digit, as label, shape, position and whether they are known entities."""
    def clue(s: Column) -> Column:
        value = F.regexp_replace(F.regexp_extract(s["found"], VALUE, 0), r"[._/+-]+$", "")
        label = F.regexp_replace(s["found"], VALUE, "")
        start = s["start"] + F.length(label)
        end = start + F.length(value)
        shape = F.when(F.contains(value, F.lit("@")), "mail").when(value.rlike("^[0-9]+$"), "digits").when(
            value.rlike("^[0-9a-f]{12,}$"), "hex").when(value.rlike("^[0-9./-]+$"), "figures").otherwise("mixed")
        inside = F.exists(base, lambda b: (b["start"] < end) & (start < b["end"]))
        # Long hexadecimal strings are keys or digests wherever they stand.
        seed = inside | value.rlike("^[0-9a-f]{32,}$")
        return F.struct(
            F.lower(label).alias("label"), F.concat(F.regexp_extract(label, "[=:]", 0), shape).alias("shape"),
            F.xxhash64(value).alias("value"), start.alias("start"), end.alias("end"), inside.alias("inside"), seed.alias("seed"),
            value.rlike("[0-9]").alias("usable"),
        )

    return F.filter(F.transform(labelled, clue), lambda c: c["usable"] & (c["end"] - c["start"] >= 5))


def _introduced(span: Column) -> Column:
    """The last one to three words before a span, each with a space in front, and ``BARE``."""
    before = F.regexp_replace(F.lower(span["before"]), r"\s+", " ")
    last = [F.regexp_extract(before, rf"(?:^| )((?:[^ ]+ ){{{n}}}[^ ]*\p{{L}}) [\"'(\[#]*$", 1) for n in range(WORDS)]
    return F.array_distinct(F.array(F.lit(BARE), *(F.concat(F.lit(" "), words) for words in last)))


def _worded(base: dict[str, Column], tokens: Column) -> Column:
    """Known entities and other tokens like identifiers, once for each label of words before them."""
    def clue(kind: str | None, s: Column) -> Column:
        value = s["found"] if kind else F.regexp_replace(s["found"], r"[._/+-]+$", "")
        end = s["start"] + F.length(value)
        # A known entity says nothing about the shape of others, so its kind is its shape.
        picture = F.regexp_replace(F.regexp_replace(F.regexp_replace(value, "[0-9]", "9"), "[A-Z]", "A"), "[a-z]", "a")
        shape = F.lit(kind) if kind else F.when(value.rlike("^[0-9a-f]{12,}$"), "hex").otherwise(picture)
        seed = F.lit(True) if kind else value.rlike("^[0-9a-f]{32,}$")
        return F.transform(_introduced(s), lambda words: F.struct(
            words.alias("label"), F.concat(F.lit(" "), shape).alias("shape"), F.xxhash64(value).alias("value"),
            s["start"].alias("start"), end.alias("end"), F.lit(kind is not None).alias("inside"), seed.alias("seed"),
            (end - s["start"] >= 5).alias("usable"),
        ))

    every = F.concat(*base.values())
    free = F.filter(tokens, lambda s: ~F.exists(every, lambda b: (b["start"] < s["end"]) & (s["start"] < b["end"])))
    known = [F.transform(spans, partial(clue, kind)) for kind, spans in base.items()]
    return F.filter(F.flatten(F.concat(*known, F.transform(free, partial(clue, None)))), lambda c: c["usable"])


def telling_words(clues: DataFrame, texts: DataFrame, path: str) -> DataFrame:
    """Labels of words that identifiers follow often, among all places of these words in ``text``."""
    spark = clues.sparkSession
    often = clues.where(F.col("label").startswith(" ") & (F.col("label") != BARE)).groupBy("label", "value").agg(F.count("*").alias("n"))
    often = often.groupBy("label").agg(F.sum("n").alias("n"), F.count("*").alias("values")).where(F.col("values") >= MIN_VALUES)
    often.select("label", "n").write.parquet(f"{path}/words")
    often = spark.read.parquet(f"{path}/words")

    # Only where the last word of a label stands, the words before it matter.
    last = often.select(F.substring_index("label", " ", -1).alias("w0")).distinct()
    near = lambda word, i: F.struct(word.alias("w0"), *(F.get("words", i - k).alias(f"w{k}") for k in range(1, WORDS)))
    words = texts.select(F.split(F.lower("text"), r"\s+").alias("words"))
    ends = words.select(F.explode(F.transform("words", near)).alias("near")).select("near.*").join(last, "w0", "left_semi")
    runs = [F.concat(*(x for k in range(n, -1, -1) for x in (F.lit(" "), F.col(f"w{k}")))) for n in range(WORDS)]
    places = ends.select(F.explode(F.array(*runs)).alias("label")).join(often.select("label"), "label")
    places = places.groupBy("label").agg(F.count("*").alias("places"))
    return often.join(places, "label").where(F.col("n") >= TELLING * F.col("places")).select("label")


def trusted_labels(clues: DataFrame, path: str) -> DataFrame:
    """Labels whose values are identifiers, from rows of ``label``, ``shape``, ``value`` and ``seed``.

    Each distinct value counts once per label.  Confidence passes between
    labels and shapes for ``ROUNDS`` rounds, each written under ``path``.
    """
    spark = clues.sparkSession
    seen = clues.groupBy("label", "shape", "value").agg(F.max("seed").alias("seed"))
    graph = seen.groupBy("label", "shape").agg(F.count("*").alias("n"), F.sum(F.col("seed").cast("int")).alias("seeds"))
    graph = graph.withColumn("score", F.lit(0.0))
    for number in range(ROUNDS):
        graph.write.parquet(f"{path}/round-{number}")
        graph = spark.read.parquet(f"{path}/round-{number}")
        worth = F.sum(F.col("seeds") + (F.col("n") - F.col("seeds")) * F.col("score")) / (F.sum("n") + 1)
        by_label = graph.groupBy("label").agg(worth.alias("of_label"), F.sum("n").alias("values"))
        by_shape = graph.groupBy("shape").agg(worth.alias("of_shape"))
        graph = graph.select("label", "shape", "n", "seeds").join(by_label, "label").join(by_shape, "shape")
        graph = graph.withColumn("score", DAMPING * (F.col("of_label") + F.col("of_shape")) / 2)
        if number < ROUNDS - 1:
            graph = graph.select("label", "shape", "n", "seeds", "score")
    return graph.where((F.col("of_label") >= TRUSTED) & (F.col("values") >= MIN_VALUES)).select("label").distinct()


def find_personal_data(docs: DataFrame, text: str = "text") -> DataFrame:
    """All personal data of every whole text.

    One output row per input row: ``row`` (all input columns), one array of
    spans (``start``, ``end``) for each fixed form, and ``secret`` for known
    entities and values of trusted labels outside them.  Null and empty texts have no spans; repeated
    rows are fine.  The rows are written once to the shared folder, as labels
    are learned from all of them before any is answered.
    """
    spark, path = docs.sparkSession, new_work_dir(docs.sparkSession, "personal-data")
    # In steps of their own, so that no expression is computed twice.
    found = docs.select(F.struct("*").alias("row"), *(c.alias(k) for k, c in scan(docs[text]).items()))
    found = found.select(
        "row", *(F.transform(k, lambda s: s.dropFields("found", "before")).alias(k) for k in FORMS),
        _clues(F.concat(*FORMS), F.col("labelled")).alias("clues"), _worded({k: F.col(k) for k in FORMS}, F.col("tokens")).alias("worded"),
    ).withColumn("id", F.monotonically_increasing_id())
    found = found.withColumn("clues", F.concat("clues", "worded")).drop("worded")
    found.write.parquet(f"{path}/found")
    found = spark.read.parquet(f"{path}/found")

    clues = found.select("id", F.explode("clues").alias("clue")).select("id", "clue.*")
    words = telling_words(clues, found.select(F.col(f"row.{text}").alias("text")), path)
    scored = clues.where(~F.col("label").startswith(" ")).unionByName(clues.join(words, "label", "left_semi"))
    labels = trusted_labels(scored.select("label", "shape", "value", "seed"), f"{path}/labels")
    # Known entities need no trusted label.
    free = clues.where("not inside")
    secrets = free.where("seed").unionByName(free.where(~F.col("seed") & (F.col("label") != BARE)).join(labels, "label", "left_semi"))
    secrets = secrets.groupBy("id").agg(
        F.array_sort(F.collect_set(F.struct("start", "end"))).alias(SECRET)
    )
    none = F.array().cast("array<struct<start:int,end:int>>")
    return found.join(secrets, "id", "left").select("row", *FORMS, F.coalesce(SECRET, none).alias(SECRET))


def redact(docs: DataFrame, text: str = "text") -> DataFrame:
    """Replace all personal data in the texts by its kind in brackets; same columns as ``docs``."""
    found = find_personal_data(docs, text)
    named = [F.transform(k, partial(_named, k)) for k in (*FORMS, SECRET)]
    whole = F.col(f"row.{text}")
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))

    def cut(state: Column, s: Column) -> Column:
        # Of overlapping spans the first is named and the rest of the other is dropped.
        between = F.substring(whole, state["at"] + 1, F.greatest(s["start"] - state["at"], F.lit(0)))
        mark = F.when(s["start"] >= state["at"], F.concat(F.lit("["), s["kind"], F.lit("]"))).otherwise("")
        return F.struct(F.greatest(state["at"], s["end"]).alias("at"), F.concat(state["out"], between, mark).alias("out"))

    end = lambda state: F.concat(state["out"], F.substring(whole, state["at"] + 1, F.char_length(whole)))
    spans = F.array_sort(F.concat(*named))
    clean = F.when(F.size("spans") > 0, F.aggregate("spans", start, cut, end)).otherwise(whole)
    found = found.withColumn("spans", spans)
    return found.select(*(clean.alias(c) if c == text else F.col("row").getField(c).alias(c) for c in docs.columns))


def _named(kind: str, span: Column) -> Column:
    return F.struct(span["start"].alias("start"), span["end"].alias("end"), F.lit(kind).alias("kind"))


def _listed(kinds: list[str]) -> Column:
    """Spans as ``kind:start:end``, by kind and then start, joined with commas."""
    spans = F.concat(*(F.transform(k, partial(_named, k)) for k in kinds))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_personal_data(spark: SparkSession, source_dir: str) -> DataFrame:
    """Personal data of all documents: numbers by kind and all positions."""
    found = find_personal_data(spark.read.parquet(f"{source_dir}/documents.parquet").select("doc_id", "text"))
    return found.select(
        "row.doc_id", *(F.size(k).cast("long").alias(f"n_{k}") for k in FORMS),
        F.sha2(_listed(list(FORMS)), 256).alias("base_sha256"), _listed([*FORMS, SECRET]).alias("spans"),
        F.size(SECRET).cast("long").alias("n_secret"),
    )
