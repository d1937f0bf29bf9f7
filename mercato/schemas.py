"""Declared schemas of the raw source tables.

Ids are longs; every other business column arrives as text and is parsed in
silver.  Declaring the schema means no inference pass over the data and a
stable contract with the source systems.
"""

from __future__ import annotations

from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, typ, True) for name, typ in fields])


S, L, TS = StringType(), LongType(), TimestampType()

RAW_SCHEMAS: dict[str, StructType] = {
    "supplier_master": _schema(
        ("supplier_id", L), ("supplier_name", S), ("origin_country", S),
        ("lead_time_days", S), ("quality_rating", S), ("is_active", S),
    ),
    "product_master": _schema(
        ("product_id", L), ("barcode", S), ("product_name", S), ("category", S),
        ("subcategory", S), ("product_line", S), ("supplier_id", L), ("list_price", S),
        ("weight_kg", S), ("unit", S), ("is_active", S), ("listed_on", S),
    ),
    "store_master": _schema(
        ("store_id", L), ("store_name", S), ("store_type", S), ("city", S), ("country", S),
        ("floor_area_m2", L), ("is_active", S), ("opened_on", S),
    ),
    "loyalty_members": _schema(
        ("member_id", L), ("registered_on", S), ("city", S), ("gender", S), ("age_band", S),
        ("preferred_channel", S), ("is_active", S), ("last_purchase_on", S),
    ),
    "pos_transactions": _schema(
        ("sale_id", L), ("member_id", S), ("store_id", L), ("product_id", L), ("sale_date", S),
        ("sale_time", S), ("quantity", S), ("unit_price", S), ("discount", S),
        ("payment_type", S), ("channel", S),
    ),
    "stock_snapshots": _schema(
        ("snapshot_id", L), ("product_id", L), ("store_id", L), ("snapshot_date", S),
        ("on_hand", S), ("in_transit", S), ("reserved", S), ("min_stock", S), ("max_stock", S),
    ),
    "product_returns": _schema(
        ("return_id", L), ("sale_id", L), ("product_id", L), ("store_id", L), ("return_date", S),
        ("returned_quantity", S), ("reason_code", S), ("return_channel", S),
        ("return_status", S), ("refund", S),
    ),
    "run_events": _schema(
        ("event_id", L), ("run_id", S), ("event_kind", S), ("pipeline_status", S),
        ("execution_mode", S), ("orchestrator", S), ("event_ts", TS),
        ("tables_processed", L), ("records_processed", L),
    ),
    "load_volumes": _schema(
        ("load_id", L), ("run_id", S), ("table_name", S), ("loaded_at", TS), ("rows_loaded", L),
    ),
}

# Audit columns that bronze landing adds to every raw row.
AUDIT_COLUMNS = ("ingestion_timestamp", "source_system", "batch_id")
# Ingestion-date partition columns of the bronze area (zero-padded text).
BRONZE_PARTITIONS = ("year", "month", "day")
