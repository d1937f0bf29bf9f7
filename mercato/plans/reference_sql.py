"""Reference SQL for the retail queries, runnable on DuckDB over the raw tables.

Each query's SQL is a ``.sql`` file in ``sql/`` beside this module, named for
what it computes.  A file may read the raw tables (as views of the same
names) and other queries by name; :func:`reference_sql` chains those as
common table expressions into one standalone statement.  The cleaning rules
repeat in many files, so they are written as the short forms below and
expanded here:

* ``CLEAN(c)``  strip Unicode white space at both ends, empty text as null
* ``TITLE(c)``  upper-case a letter at the start or after a non-letter, lower-case the rest
* ``DEC(c)``    exact decimal of number text, else null
* ``MONEY(c)``  decimal(18,2), junk as 0;  ``WHOLE(c)`` integer part, junk as 0
* ``DBL(c)``    double, junk as 0;  ``PDATE(c)`` yyyy-MM-dd real day, else null
* ``FLAG(c)``   false for false/f/no/n/0 in any case, else true
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path

SQL_DIR = Path(__file__).parent / "sql"

# Unicode White_Space code points as an RE2 class body.
_WS = r"\x{09}-\x{0D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}"
_NUM = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"

_MACROS = {
    "CLEAN": f"NULLIF(regexp_replace({{0}}, '^[{_WS}]+|[{_WS}]+$', '', 'g'), '')",
    "TITLE": (
        "CASE WHEN {0} IS NULL THEN NULL ELSE array_to_string(list_transform(range(1, length({0}) + 1), "
        "lambda i: CASE WHEN i = 1 OR NOT regexp_matches(substring({0}, i - 1, 1), '\\p{L}') "
        "THEN upper(substring({0}, i, 1)) ELSE lower(substring({0}, i, 1)) END), '') END"
    ),
    "DEC": f"(CASE WHEN regexp_matches({{0}}, '{_NUM}') THEN TRY_CAST({{0}} AS DECIMAL(38, 10)) END)",
    "MONEY": (
        f"COALESCE(TRY_CAST((CASE WHEN regexp_matches({{0}}, '{_NUM}') THEN TRY_CAST({{0}} AS DECIMAL(38, 10)) END)"
        " AS DECIMAL(18, 2)), 0::DECIMAL(18, 2))"
    ),
    "WHOLE": (
        f"COALESCE(TRY_CAST(trunc(CASE WHEN regexp_matches({{0}}, '{_NUM}') THEN TRY_CAST({{0}} AS DECIMAL(38, 10)) END)"
        " AS BIGINT), 0)"
    ),
    "DBL": f"COALESCE(CASE WHEN regexp_matches({{0}}, '{_NUM}') THEN TRY_CAST({{0}} AS DOUBLE) END, 0.0)",
    "PDATE": f"(CASE WHEN regexp_matches({{0}}, '{_DATE}') THEN TRY_CAST({{0}} AS DATE) END)",
    "FLAG": "COALESCE(lower({0}) NOT IN ('false', 'f', 'no', 'n', '0'), TRUE)",
}
_MACRO_CALL = re.compile(r"\b(" + "|".join(_MACROS) + r")\(([A-Za-z_][A-Za-z0-9_.]*)\)")

# Short names the SQL files use for the silver tables.
ALIASES = {
    "suppliers": "silver_suppliers",
    "products": "silver_products",
    "stores": "silver_stores",
    "members": "silver_members",
    "sales": "silver_sales",
    "stock": "silver_stock",
    "returns": "silver_returns",
}

# Queries (by alias or file name) each SQL file reads besides the raw tables.
DEPENDS: dict[str, tuple[str, ...]] = {
    "silver_suppliers": (),
    "silver_products": (),
    "silver_stores": (),
    "silver_members": (),
    "silver_sales": (),
    "silver_stock": (),
    "silver_returns": (),
    "dim_products": ("products", "suppliers"),
    "dim_stores": ("stores",),
    "dim_customers": ("members",),
    "fact_sales": ("sales",),
    "average_consumption_14d": ("fact_sales",),
    "fact_inventory": ("stock", "average_consumption_14d"),
    "fact_returns": ("returns", "fact_sales", "dim_products"),
    "rfm_measures": ("fact_sales",),
    "fact_rfm": ("rfm_measures",),
    "kpi_daily_sales": ("fact_sales", "dim_stores", "dim_products"),
    "kpi_top_products": ("fact_sales", "dim_products"),
    "product_return_rates": ("fact_sales", "fact_returns"),
    "supplier_return_rates": ("product_return_rates", "dim_products"),
    "active_members": ("fact_sales",),
    "orphan_sales_lines": ("sales",),
    "segment_distribution": ("fact_rfm",),
    "returns_by_reason": ("fact_returns",),
    "monthly_sales": ("kpi_daily_sales",),
    "store_daily_sales": ("fact_sales", "dim_stores"),
    "member_activity_cohorts": ("fact_sales", "dim_customers"),
    "latest_stock_position": ("fact_inventory",),
    "stockout_alerts_by_store": ("fact_inventory", "dim_stores"),
    "country_standardization": (),
    "member_key_resolution": (),
    "age_band_imputation": (),
    "gender_normalization": (),
    "store_type_labels": (),
    "return_reason_labels": (),
    "date_parse_outcomes": (),
    "numeric_parse_outcomes": (),
    "drop_duplicate_sales": (),
    "web_conversion": (),
    "basket_affinity": ("fact_sales", "dim_products"),
    "replenishment_orders": ("stock", "average_consumption_14d", "dim_products", "dim_stores"),
    "refund_audit": ("returns", "sales"),
}


def expand(sql: str) -> str:
    """Expand the cleaning short forms in one SQL text."""
    return _MACRO_CALL.sub(lambda m: _MACROS[m.group(1)].replace("{0}", m.group(2)), sql)


@cache
def sql_file(name: str) -> str:
    text = (SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")
    body = "\n".join(line for line in text.splitlines() if not line.lstrip().startswith("--"))
    return expand(body).strip().rstrip(";")


def _order(name: str, seen: dict[str, None]) -> None:
    for dep in DEPENDS.get(ALIASES.get(name, name), ()):
        if dep not in seen:
            _order(dep, seen)
            seen[dep] = None


def reference_sql(name: str) -> str:
    """One standalone DuckDB statement computing query ``name`` from the raw tables."""
    deps: dict[str, None] = {}
    _order(name, deps)
    target = sql_file(ALIASES.get(name, name))
    if not deps:
        return target
    ctes = ",\n".join(f"{alias} AS (\n{sql_file(ALIASES.get(alias, alias))}\n)" for alias in deps)
    return f"WITH {ctes}\nSELECT * FROM (\n{target}\n) AS result"


def available() -> list[str]:
    """Names of the queries that have reference SQL."""
    return sorted(DEPENDS)
