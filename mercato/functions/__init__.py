"""Column expressions used by the retail model."""

from mercato.functions.domain import (
    band_to_midpoint,
    clamp_lower,
    literal_map,
    map_with_default,
    midpoint_to_band,
    normalize_gender,
    pseudonymize,
    safe_ratio,
)
from mercato.functions.parse import (
    is_number_text,
    parse_date,
    parse_decimal,
    parse_double,
    parse_flag,
    parse_integral_id,
    parse_money,
    parse_whole,
)
from mercato.functions.text import clean_text, strip_unicode, title_case

__all__ = [
    "band_to_midpoint",
    "clamp_lower",
    "clean_text",
    "is_number_text",
    "literal_map",
    "map_with_default",
    "midpoint_to_band",
    "normalize_gender",
    "parse_date",
    "parse_decimal",
    "parse_double",
    "parse_flag",
    "parse_integral_id",
    "parse_money",
    "parse_whole",
    "pseudonymize",
    "safe_ratio",
    "strip_unicode",
    "title_case",
]
