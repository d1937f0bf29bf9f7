"""Column functions on hand-made values, including deliberately malformed text."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from mercato.functions import (
    clean_text,
    is_number_text,
    midpoint_to_band,
    normalize_gender,
    parse_date,
    parse_flag,
    parse_integral_id,
    parse_money,
    parse_whole,
    pseudonymize,
    title_case,
)


def one_col(spark, values, typ="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {typ}")


def test_strip_and_title_case(spark):
    # Padded and oddly cased country spellings, made up for the test.
    values = ["\t costa-rica ", "MEXICO", "México", " colombia　", "", "  ", None, "o'neil"]
    out = [r[0] for r in one_col(spark, values).select(title_case(clean_text("v"))).collect()]
    assert out == ["Costa-Rica", "Mexico", "México", "Colombia", None, None, None, "O'Neil"]


def test_text_without_outer_white_space_is_not_stripped(spark):
    values = ["a", "~", "~b", " a", "a\u00a0", "\u3000a b\t", "\u00e1rea", "caf\u00e9", "\x01a", "a\x7f", " ", "", None]
    df = one_col(spark, values)
    assert [r[0] for r in df.select(clean_text("v")).collect()] == [
        "a", "~", "~b", "a", "a", "a b", "\u00e1rea", "caf\u00e9", "\x01a", "a\x7f", None, None, None
    ]
    plan = df.select(clean_text("v").alias("v"))._jdf.queryExecution().optimizedPlan().toString()
    assert "THEN v#" in plan.split("trim(")[0]


def test_dates_parse_only_real_iso_days(spark):
    # Malformed dates, made up for the test.
    values = ["2024-02-29", "2025-02-29", "2025-02-30", "2024-6-5", "15/03/2025", " 2024-06-05 ", "", None]
    out = [r[0] for r in one_col(spark, values).select(parse_date("v")).collect()]
    assert out == [dt.date(2024, 2, 29), None, None, None, None, dt.date(2024, 6, 5), None, None]


def test_numbers_default_to_zero(spark):
    # Junk numeric text, made up for the test.
    values = ["12.0", "abc", "1.234,50", "NaN", "-3", " 7 ", "", None, "12.7", "2.345"]
    rows = one_col(spark, values).select(
        parse_whole("v").alias("w"), parse_money("v").alias("m"), is_number_text("v").alias("ok")
    ).collect()
    assert [r.w for r in rows] == [12, 0, 0, 0, -3, 7, 0, 0, 12, 2]
    assert [r.m for r in rows][:2] == [Decimal("12.00"), Decimal("0.00")]
    assert rows[-1].m == Decimal("2.35")
    assert [r.ok for r in rows] == [True, False, False, False, True, True, False, False, True, True]


def test_member_ids_name_whole_numbers(spark):
    values = ["123.0", "123", "1e3", " 2 ", "N/A", "-1", "1.5", "NaN", "", None]
    out = [r[0] for r in one_col(spark, values).select(parse_integral_id("v")).collect()]
    assert out == [123, 123, 1000, 2, None, -1, None, None, None, None]


def test_plain_digits_name_the_same_number_as_decimals(spark):
    # Made-up numbers around the largest long; those beyond it are junk however they are written.
    digits = ["0", "007", "0" * 40 + "5", str(2**63 - 1), str(2**63), "9" * 40]
    rows = one_col(spark, digits + [f"+{d}" for d in digits]).select(
        parse_whole("v", default=None).alias("w"), parse_integral_id("v").alias("i")
    ).collect()
    expected = [0, 7, 5, 2**63 - 1, None, None]
    assert [r.w for r in rows] == [r.i for r in rows] == expected * 2


def test_gender_and_flags(spark):
    out = [r[0] for r in one_col(spark, ["m", "F", "x", "", None, " f "]).select(normalize_gender("v")).collect()]
    assert out == ["M", "F", "No informado", "No informado", "No informado", "F"]
    flags = [r[0] for r in one_col(spark, ["False", "f", "NO", "n", "0", "yes", None, "x"]).select(parse_flag("v")).collect()]
    assert flags == [False, False, False, False, False, True, True, True]


def test_midpoint_bands_inclusive(spark):
    out = [r[0] for r in one_col(spark, [25.0, 25.5, 35.0, 35.5, 45.0, 60.0, 60.5, None], "double")
           .select(midpoint_to_band("v")).collect()]
    assert out == ["18-25", "26-35", "26-35", "36-45", "36-45", "46-60", "+60", "No informado"]


def test_pseudonym_of_zero(spark):
    out = one_col(spark, [0], "bigint").select(pseudonymize("v")).first()[0]
    assert out == "5feceb66ffc86f38d952786c6d696c79c2dbc239dd4e91b46729d73a27fb57e9"
