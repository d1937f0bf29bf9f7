"""Business rules and lookup tables of the retail model.

Every threshold is a field of :class:`RetailRules`, so a caller can change a
rule without touching code.  Lookups are plain dictionaries that the column
functions turn into literal maps, which Catalyst constant-folds.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass, field

# Margin rate by exact product category; any other category gets DEFAULT_MARGIN_RATE.
MARGIN_RATES = {
    "Alimentos y bebidas": 0.18,
    "Cuidado personal e higiene": 0.25,
    "Hogar y limpieza": 0.22,
    "Electronica y tecnologia": 0.15,
    "Ropa y calzado basico": 0.35,
    "Bebes y maternidad": 0.20,
}
DEFAULT_MARGIN_RATE = 0.20

# Display label by store type code; unknown codes get DEFAULT_STORE_TYPE.
STORE_TYPE_LABELS = {
    "hypermarket": "Hipermercado",
    "supermarket": "Supermercado",
    "convenience_store": "Tienda de conveniencia",
    "ecommerce": "E-commerce",
}
DEFAULT_STORE_TYPE = "No clasificado"

# Distribution zone by title-cased country; others get DEFAULT_ZONE.
DISTRIBUTION_ZONES = {
    "Colombia": "Bogotá DC",
    "Mexico": "CDMX DC",
    "Chile": "Santiago DC",
    "Peru": "Andina DC",
    "Ecuador": "Andina DC",
}
DEFAULT_ZONE = "Zona no clasificada"

# Description by return reason code; unknown codes get DEFAULT_REASON.
RETURN_REASONS = {
    "DAMAGED": "Producto dañado",
    "WRONG_ITEM": "Producto incorrecto",
    "LATE_DELIVERY": "Entrega tardía",
    "CUSTOMER_REGRET": "Arrepentimiento del cliente",
    "QUALITY_ISSUE": "Problema de calidad",
}
DEFAULT_REASON = "Motivo no clasificado"

# Midpoint of each age band, and the inclusive upper bound of each band
# when a midpoint is mapped back; above the last bound the band is OLDEST_BAND.
AGE_BAND_MIDPOINTS = {
    "18-25": 21.5,
    "26-35": 30.5,
    "36-45": 40.5,
    "46-60": 53.0,
    "+60": 65.0,
}
AGE_BAND_UPPER_BOUNDS = [(25.0, "18-25"), (35.0, "26-35"), (45.0, "36-45"), (60.0, "46-60")]
OLDEST_BAND = "+60"

# Placeholder text for unknown member attributes.
NOT_INFORMED = "No informado"

# RFM codes of the Champions segment; every other code is DEFAULT_SEGMENT.
CHAMPION_CODES = ("R5-F5-M5", "R5-F4-M5", "R4-F5-M5", "R5-F5-M4")
CHAMPION_SEGMENT = "Champions"
DEFAULT_SEGMENT = "Segmento regular"

# Allowed sales channels and standard gender values (expectation suite).
SALES_CHANNELS = ("physical_store", "marketplace", "ecommerce")
GENDERS = ("M", "F", NOT_INFORMED)

# Text values that make an active flag false (compared in lower case).
FALSE_WORDS = ("false", "f", "no", "n", "0")

# The seven raw source tables, in load order.
SOURCE_TABLES = (
    "supplier_master",
    "product_master",
    "store_master",
    "loyalty_members",
    "pos_transactions",
    "stock_snapshots",
    "product_returns",
)

# Source tables whose size grows with the business (the others are fixed master data).

# Silver table name for each raw source table.
SILVER_NAMES = {
    "supplier_master": "suppliers",
    "product_master": "products",
    "store_master": "stores",
    "loyalty_members": "members",
    "pos_transactions": "sales",
    "stock_snapshots": "stock",
    "product_returns": "returns",
}
# Raw tables that each silver table is cleaned from.
SILVER_SOURCES = {
    **{name: (table,) for table, name in SILVER_NAMES.items()},
    "sales": ("pos_transactions", "loyalty_members"),
}
SILVER_TABLES = tuple(SILVER_NAMES[t] for t in SOURCE_TABLES)

# The nine gold tables, in build order.
GOLD_TABLES = (
    "dim_products",
    "dim_stores",
    "dim_customers",
    "fact_sales",
    "fact_inventory",
    "fact_returns",
    "fact_rfm",
    "kpi_daily_sales",
    "kpi_top_products",
)

# Raw tables that each gold table is built from.
_SALES = ("pos_transactions", "loyalty_members", "product_master", "store_master")
_PRODUCTS = ("product_master", "supplier_master")
GOLD_SOURCES = {
    "dim_products": _PRODUCTS,
    "dim_stores": ("store_master",),
    "dim_customers": ("loyalty_members",),
    "fact_sales": _SALES,
    "fact_inventory": ("stock_snapshots", *_SALES),
    "fact_returns": ("product_returns", *_SALES, *_PRODUCTS),
    "fact_rfm": _SALES,
    "kpi_daily_sales": (*_SALES, *_PRODUCTS),
    "kpi_top_products": (*_SALES, *_PRODUCTS),
}


@dataclass(frozen=True)
class RetailRules:
    """Thresholds and windows of the retail model (all in days unless noted)."""

    consumption_window_days: int = 14
    stockout_threshold_days: float = 7.0
    rfm_window_days: int = 90
    active_window_days: int = 180
    prior_period_days: int = 7
    top_products: int = 10
    anonymous_member_id: int = 0
    volume_lookback_loads: int = 7
    volume_threshold: float = 0.30
    expected_first_sale: _dt.date = _dt.date(2024, 6, 1)
    expected_last_sale: _dt.date = _dt.date(2025, 6, 14)
    source_system: str = "retail_source"
    margin_rates: dict = field(default_factory=lambda: dict(MARGIN_RATES))


DEFAULT_RULES = RetailRules()
