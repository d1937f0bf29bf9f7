"""Domain expressions: lookups, bands, pseudonyms and guarded arithmetic."""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

from mercato.config import AGE_BAND_MIDPOINTS, AGE_BAND_UPPER_BOUNDS, NOT_INFORMED, OLDEST_BAND
from mercato.functions.text import clean_text


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def literal_map(mapping: dict) -> Column:
    """A constant ``MapType`` column built from a Python dictionary."""
    return F.create_map(*[F.lit(v) for v in chain.from_iterable(mapping.items())])


def map_with_default(c: Column | str, mapping: dict, default) -> Column:
    """Look ``c`` up in ``mapping``; null and unknown keys take ``default``."""
    return F.coalesce(F.try_element_at(literal_map(mapping), _col(c)), F.lit(default))


def normalize_gender(c: Column | str, stripped: bool = False) -> Column:
    """M or m gives M, F or f gives F; anything else, null included, is No informado."""
    g = F.upper(_col(c) if stripped else clean_text(c))
    return F.when(g.isin("M", "F"), g).otherwise(F.lit(NOT_INFORMED))


def band_to_midpoint(c: Column | str, stripped: bool = False) -> Column:
    """Numeric midpoint of an age band; unknown text or null gives null."""
    return F.try_element_at(literal_map(AGE_BAND_MIDPOINTS), _col(c) if stripped else clean_text(c))


def midpoint_to_band(c: Column | str) -> Column:
    """Age band of a number, upper bounds inclusive; null gives No informado."""
    v = _col(c)
    expr = F.when(v.isNull(), F.lit(NOT_INFORMED))
    for bound, band in AGE_BAND_UPPER_BOUNDS:
        expr = expr.when(v <= bound, F.lit(band))
    return expr.otherwise(F.lit(OLDEST_BAND))


def pseudonymize(c: Column | str) -> Column:
    """Lower-case hex SHA-256 of the value written as text (a pseudonym, not anonymization)."""
    return F.sha2(_col(c).cast("string"), 256)


def safe_ratio(num: Column, den: Column, fallback: float = 0.0) -> Column:
    """``num / den`` in double precision when ``den > 0``, else ``fallback``.

    ANSI division by zero throws, so the guard is required, not cosmetic.
    """
    return F.when(den > 0, num.cast("double") / den.cast("double")).otherwise(F.lit(fallback))


def clamp_lower(c: Column | str, floor=0) -> Column:
    """Floor a value at ``floor``; null stays null (``greatest`` would give the floor)."""
    v = _col(c)
    return F.when(v < floor, F.lit(floor)).otherwise(v)
