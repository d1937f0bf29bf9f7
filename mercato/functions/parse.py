"""Parsing of text columns into dates, numbers and flags.

Raw extracts carry every date and number as text, and bad text is normal.
Each parser strips the text first unless told it is ``stripped`` already;
callers that parse many columns strip them in one projection and parse in
the next, so Catalyst evaluates each strip once (it does not merge a
projection whose expensive expressions are referenced more than once).
With ANSI mode on, a plain ``cast`` throws on bad input, so every parser
here guards with a pattern and the ``try_`` forms: bad values become null,
and the numeric parsers then fall back to a default.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from mercato.config import FALSE_WORDS
from mercato.functions.text import clean_text

# ISO calendar date with four-digit year and two-digit month and day.
DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
# Decimal number with optional sign, dot decimals and optional exponent.
NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# Plain digits, as most whole numbers are written: these need no decimal arithmetic.
DIGITS_PATTERN = r"^[0-9]+$"

MONEY_TYPE = "decimal(18,2)"
_WIDE_DECIMAL = "decimal(38,10)"


def _text(c: Column | str, stripped: bool = False) -> Column:
    col = F.col(c) if isinstance(c, str) else c
    return col if stripped else clean_text(col)


def parse_date(c: Column | str, stripped: bool = False) -> Column:
    """``yyyy-MM-dd`` naming a real calendar day, else null (2025-02-30 is null).

    The pattern guard fixes the format; the date cast then rejects days that
    do not exist, and is much faster than a formatter-based parse.
    """
    t = _text(c, stripped)
    return F.when(t.rlike(DATE_PATTERN), t.try_cast("date"))


def is_number_text(c: Column | str, stripped: bool = False) -> Column:
    """True when the stripped text is a decimal number (NaN and ``1.234,50`` are not)."""
    return F.coalesce(_text(c, stripped).rlike(NUMBER_PATTERN), F.lit(False))


def parse_decimal(c: Column | str, stripped: bool = False) -> Column:
    """Exact decimal value of number text, null when it is not a number."""
    t = _text(c, stripped)
    return F.when(t.rlike(NUMBER_PATTERN), t.try_cast(_WIDE_DECIMAL))


def parse_double(c: Column | str, default: float | None = 0.0, stripped: bool = False) -> Column:
    """Number text as a double; junk, NaN and null give ``default``."""
    t = _text(c, stripped)
    value = F.when(t.rlike(NUMBER_PATTERN), t.try_cast("double"))
    return value if default is None else F.coalesce(value, F.lit(float(default)))


def parse_money(c: Column | str, default: str | None = "0.00", stripped: bool = False) -> Column:
    """Number text as ``decimal(18,2)``, rounded half up; junk gives ``default``."""
    value = parse_decimal(c, stripped).try_cast(MONEY_TYPE)
    return value if default is None else F.coalesce(value, F.lit(default).cast(MONEY_TYPE))


def parse_whole(c: Column | str, default: int | None = 0, stripped: bool = False) -> Column:
    """Integer part of number text as a long (``12.7`` is 12); junk gives ``default``."""
    t = _text(c, stripped)
    value = F.when(t.rlike(DIGITS_PATTERN), t.try_cast("bigint")).otherwise(parse_decimal(t, True).try_cast("bigint"))
    return value if default is None else F.coalesce(value, F.lit(default).cast("bigint"))


def parse_integral_id(c: Column | str, stripped: bool = False) -> Column:
    """The integer a number text names (``123.0`` and ``1e3`` are ids), else null.

    Fractions, NaN and text that is not a number give null.
    """
    t = _text(c, stripped)
    d = parse_decimal(t, True)
    return F.when(t.rlike(DIGITS_PATTERN), t.try_cast("bigint")).when(d == F.floor(d), d.try_cast("bigint"))


def parse_flag(c: Column | str, stripped: bool = False) -> Column:
    """False for false, f, no, n or 0 in any case; true otherwise, null included."""
    return F.coalesce(~F.lower(_text(c, stripped)).isin(*FALSE_WORDS), F.lit(True))
