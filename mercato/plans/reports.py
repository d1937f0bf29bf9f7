"""Reports derived from the raw, silver and gold tables.

Two kinds: rollups of the gold tables (consumption, return rates, RFM
measures, monthly sales...) and value reports over the raw tables that show,
for every distinct raw spelling, what the cleaning rules turn it into and
how many rows carry it.  The value reports aggregate first (one partial
aggregate per distinct raw text) and only then apply the rules, so the rules
run once per distinct value, not once per row.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from mercato.config import DEFAULT_RULES, RetailRules
from mercato.functions import (
    clean_text,
    is_number_text,
    midpoint_to_band,
    normalize_gender,
    parse_date,
    parse_decimal,
    parse_integral_id,
)
from mercato.operators import drop_duplicate_rows
from mercato.plans import gold
from mercato.plans.silver import (
    age_midpoints,
    distribution_zone,
    return_reason,
    standard_country,
    store_type_label,
)
from mercato.session import new_work_dir
from mercato.sources.tables import LayerStore, SourceTables

# Date columns of the raw tables, per table.
DATE_COLUMNS = {
    "store_master": ("opened_on",),
    "product_master": ("listed_on",),
    "loyalty_members": ("registered_on", "last_purchase_on"),
    "pos_transactions": ("sale_date",),
    "stock_snapshots": ("snapshot_date",),
    "product_returns": ("return_date",),
}

# Numeric text columns of the raw tables, per table.
NUMERIC_COLUMNS = {
    "supplier_master": ("lead_time_days", "quality_rating"),
    "product_master": ("list_price", "weight_kg"),
    "pos_transactions": ("quantity", "unit_price", "discount"),
    "stock_snapshots": ("on_hand", "in_transit", "reserved", "min_stock", "max_stock"),
    "product_returns": ("returned_quantity", "refund"),
}


# ---------------------------------------------------------------- value reports

def country_standardization(stores: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Every raw country spelling of stores and suppliers with its standard form and zone."""
    spellings = stores.select(F.col("country").alias("raw_country"), F.lit(1).alias("s"), F.lit(0).alias("p")).unionByName(
        suppliers.select(F.col("origin_country").alias("raw_country"), F.lit(0).alias("s"), F.lit(1).alias("p"))
    )
    counted = spellings.groupBy("raw_country").agg(
        F.sum("s").cast("bigint").alias("stores"), F.sum("p").cast("bigint").alias("suppliers")
    )
    country = standard_country("raw_country")
    return counted.select(
        "raw_country", country.alias("country"), distribution_zone(country).alias("distribution_zone"),
        "stores", "suppliers",
    )


def member_key_resolution(sales: DataFrame, members: DataFrame, rules: RetailRules = DEFAULT_RULES) -> DataFrame:
    """Every raw member id text on sales lines, the member it resolves to and its line count."""
    texts = sales.groupBy(F.col("member_id").alias("raw_member_id")).agg(F.count(F.lit(1)).alias("lines"))
    known = members.select(F.col("member_id").alias("__known")).distinct()
    resolved = texts.join(known, parse_integral_id("raw_member_id") == F.col("__known"), "left")
    return resolved.select(
        "raw_member_id",
        F.coalesce(F.col("__known"), F.lit(rules.anonymous_member_id).cast("bigint")).alias("member_id"),
        "lines",
    )


def age_band_imputation(members: DataFrame) -> DataFrame:
    """Per preferred channel: members, known bands, the median midpoint and the imputed band."""
    mids = age_midpoints(members)
    per_group = mids.groupBy("preferred_channel").agg(
        F.count(F.lit(1)).alias("members"),
        F.count("age_midpoint").alias("known"),
        F.median("age_midpoint").alias("__median"),
    )
    overall = mids.agg(F.median("age_midpoint")).scalar()
    median = F.when(F.col("preferred_channel").isNotNull(), F.col("__median"))
    return per_group.select(
        "preferred_channel", "members", "known",
        median.alias("median_midpoint"),
        midpoint_to_band(F.coalesce(median, overall)).alias("imputed_band"),
    )


def _label_report(df: DataFrame, raw: str, out_raw: str, label, out_label: str, count_col: str) -> DataFrame:
    counted = df.groupBy(F.col(raw).alias(out_raw)).agg(F.count(F.lit(1)).alias(count_col))
    return counted.select(out_raw, label(out_raw).alias(out_label), count_col)


def gender_normalization(members: DataFrame) -> DataFrame:
    """Every raw gender value with its standard value and member count."""
    return _label_report(members, "gender", "raw_gender", normalize_gender, "gender", "members")


def store_type_labels(stores: DataFrame) -> DataFrame:
    """Every raw store type code with its display label and store count."""
    return _label_report(stores, "store_type", "raw_store_type", store_type_label, "store_type", "stores")


def return_reason_labels(returns: DataFrame) -> DataFrame:
    """Every raw return reason code with its description and return count."""
    return _label_report(returns, "reason_code", "raw_reason_code", return_reason, "reason", "returns")


def date_parse_outcomes(source: SourceTables) -> DataFrame:
    """Per raw date column: rows, parsed, missing and unparseable values, first and last date.

    One aggregate per table covers all of its date columns in one scan.
    """
    parts = []
    for table, columns in DATE_COLUMNS.items():
        df = source[table]
        aggs = []
        for c in columns:
            parsed = parse_date(c)
            aggs.append(
                F.struct(
                    F.lit(table).alias("table_name"), F.lit(c).alias("column_name"),
                    F.count(F.lit(1)).alias("rows"),
                    F.count(parsed).alias("parsed"),
                    F.count_if(clean_text(c).isNull()).alias("missing"),
                    F.min(parsed).alias("first_date"),
                    F.max(parsed).alias("last_date"),
                )
            )
        parts.append(df.agg(F.array(*aggs).alias("o")).select(F.inline("o")))
    out = reduce(DataFrame.unionByName, parts)
    return out.select(
        "table_name", "column_name", "rows", "parsed", "missing",
        (F.col("rows") - F.col("parsed") - F.col("missing")).alias("unparseable"),
        "first_date", "last_date",
    )


def numeric_parse_outcomes(source: SourceTables) -> DataFrame:
    """Per raw numeric text column: rows, parsed values, values defaulted to 0, negatives."""
    parts = []
    for table, columns in NUMERIC_COLUMNS.items():
        df = source[table]
        aggs = [
            F.struct(
                F.lit(table).alias("table_name"), F.lit(c).alias("column_name"),
                F.count(F.lit(1)).alias("rows"),
                F.count_if(is_number_text(c)).alias("parsed"),
                F.count_if(parse_decimal(c) < 0).alias("negative"),
            )
            for c in columns
        ]
        parts.append(df.agg(F.array(*aggs).alias("o")).select(F.inline("o")))
    out = reduce(DataFrame.unionByName, parts)
    return out.select(
        "table_name", "column_name", "rows", "parsed",
        (F.col("rows") - F.col("parsed")).alias("defaulted"), "negative",
    )


def drop_duplicate_sales(sales: DataFrame, store: LayerStore) -> DataFrame:
    """Write raw sales lines without exact repeats (every column compared, nulls equal).

    The table ``removed_copies`` beside them says how many rows came in, stayed and went.
    """
    spark, seen = sales.sparkSession, Observation("sales_lines")
    counted = sales.observe(seen, F.count(F.lit(1)).alias("rows"))
    kept, rows = store.write_counted("sales_lines", drop_duplicate_rows(counted))
    before = int(seen.get["rows"])
    report = spark.createDataFrame([(before, rows, before - rows)], "input_rows long, output_rows long, removed long")
    store.write("removed_copies", report)
    return kept


# ---------------------------------------------------------------- jobs

def _model(spark: SparkSession, source_dir: str, persist_sales: bool = True) -> gold.GoldModel:
    return gold.written_model(spark, source_dir, persist_sales=persist_sales)


def average_consumption_14d_job(spark, source_dir):
    """Average daily units per product and store over the last 14 days of sales."""
    return gold.average_consumption(_model(spark, source_dir)["fact_sales"])


def product_return_rates_job(spark, source_dir):
    """All-time return rate of every sold product."""
    m = _model(spark, source_dir)
    return gold.product_return_rates(m["fact_sales"], m["fact_returns"])


def supplier_return_rates_job(spark, source_dir):
    """All-time return rate of the sold products of each supplier."""
    m = _model(spark, source_dir)
    return gold.supplier_return_rates(gold.product_return_rates(m["fact_sales"], m["fact_returns"]), m["dim_products"])


def active_members_job(spark, source_dir):
    """Identified members who bought in the 180 days ending at the latest identified sale."""
    return gold.active_members(_model(spark, source_dir)["fact_sales"])


def rfm_measures_job(spark, source_dir):
    """Recency, frequency and spend of members active in the 90-day window."""
    return gold.rfm_measures(_model(spark, source_dir)["fact_sales"])


def orphan_sales_lines_job(spark, source_dir):
    """Sales lines left out of the sales fact because their product or store is unknown."""
    m = _model(spark, source_dir, persist_sales=False)
    src = m.silver.source
    return gold.orphan_sales_lines(m.silver["sales"], src["product_master"], src["store_master"])


def segment_distribution_job(spark, source_dir):
    """Members and spend per RFM code."""
    return gold.segment_distribution(_model(spark, source_dir)["fact_rfm"])


def returns_by_reason_job(spark, source_dir):
    """Returns, units and refunds per reason and status."""
    return gold.returns_by_reason(_model(spark, source_dir)["fact_returns"])


def monthly_sales_job(spark, source_dir):
    """Net sales, units and gross per year, month and country."""
    return gold.monthly_sales(_model(spark, source_dir, persist_sales=False)["kpi_daily_sales"])


def store_daily_sales_job(spark, source_dir):
    """Daily net sales, units and transactions per store and channel."""
    m = _model(spark, source_dir, persist_sales=False)
    return gold.store_daily_sales(m["fact_sales"], m["dim_stores"])


def member_activity_cohorts_job(spark, source_dir):
    """Members by registration month and month of first identified purchase."""
    m = _model(spark, source_dir, persist_sales=False)
    return gold.member_activity_cohorts(m["fact_sales"], m["dim_customers"])


def latest_stock_position_job(spark, source_dir):
    """Latest stock snapshot per product and store with coverage and alert."""
    return gold.latest_stock_position(_model(spark, source_dir)["fact_inventory"])


def stockout_alerts_by_store_job(spark, source_dir):
    """Snapshots and stock-out alerts per store."""
    m = _model(spark, source_dir)
    return gold.stockout_alerts_by_store(m["fact_inventory"], m["dim_stores"])


def approx_daily_transactions_job(spark, source_dir):
    """Approximate distinct transactions per daily KPI group."""
    m = _model(spark, source_dir, persist_sales=False)
    return gold.approx_daily_transactions(m["fact_sales"], m["dim_stores"], m["dim_products"])


def country_standardization_job(spark, source_dir):
    src = SourceTables(spark, source_dir)
    return country_standardization(src["store_master"], src["supplier_master"])


def member_key_resolution_job(spark, source_dir):
    src = SourceTables(spark, source_dir)
    return member_key_resolution(src["pos_transactions"], src["loyalty_members"])


def age_band_imputation_job(spark, source_dir):
    return age_band_imputation(SourceTables(spark, source_dir)["loyalty_members"])


def gender_normalization_job(spark, source_dir):
    return gender_normalization(SourceTables(spark, source_dir)["loyalty_members"])


def store_type_labels_job(spark, source_dir):
    return store_type_labels(SourceTables(spark, source_dir)["store_master"])


def return_reason_labels_job(spark, source_dir):
    return return_reason_labels(SourceTables(spark, source_dir)["product_returns"])


def date_parse_outcomes_job(spark, source_dir):
    return date_parse_outcomes(SourceTables(spark, source_dir))


def numeric_parse_outcomes_job(spark, source_dir):
    return numeric_parse_outcomes(SourceTables(spark, source_dir))


def drop_duplicate_sales_job(spark, source_dir):
    store = LayerStore(spark, new_work_dir(spark, "deduplicated"))
    return drop_duplicate_sales(SourceTables(spark, source_dir)["pos_transactions"], store)


JOBS = {
    "average_consumption_14d": average_consumption_14d_job,
    "product_return_rates": product_return_rates_job,
    "supplier_return_rates": supplier_return_rates_job,
    "active_members": active_members_job,
    "rfm_measures": rfm_measures_job,
    "orphan_sales_lines": orphan_sales_lines_job,
    "segment_distribution": segment_distribution_job,
    "returns_by_reason": returns_by_reason_job,
    "monthly_sales": monthly_sales_job,
    "store_daily_sales": store_daily_sales_job,
    "member_activity_cohorts": member_activity_cohorts_job,
    "latest_stock_position": latest_stock_position_job,
    "stockout_alerts_by_store": stockout_alerts_by_store_job,
    "approx_daily_transactions": approx_daily_transactions_job,
    "country_standardization": country_standardization_job,
    "member_key_resolution": member_key_resolution_job,
    "age_band_imputation": age_band_imputation_job,
    "gender_normalization": gender_normalization_job,
    "store_type_labels": store_type_labels_job,
    "return_reason_labels": return_reason_labels_job,
    "date_parse_outcomes": date_parse_outcomes_job,
    "numeric_parse_outcomes": numeric_parse_outcomes_job,
    "drop_duplicate_sales": drop_duplicate_sales_job,
}
