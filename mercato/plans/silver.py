"""Silver layer: typed, cleaned and enriched copies of the raw tables.

Every function here is one narrow projection over its raw table (plus a
key lookup for sales and a group median for members).  No cleaning drops or
merges rows, so each silver table has exactly its raw table's row count.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.config import (
    DEFAULT_REASON,
    DEFAULT_STORE_TYPE,
    DEFAULT_ZONE,
    DISTRIBUTION_ZONES,
    RETURN_REASONS,
    SILVER_TABLES,
    SOURCE_TABLES,
    STORE_TYPE_LABELS,
)
from mercato.functions import (
    band_to_midpoint,
    clamp_lower,
    clean_text,
    map_with_default,
    midpoint_to_band,
    normalize_gender,
    parse_date,
    parse_double,
    parse_flag,
    parse_integral_id,
    parse_money,
    parse_whole,
    title_case,
)
from mercato.functions.parse import MONEY_TYPE
from mercato.operators import resolve_key
from mercato.session import new_work_dir
from mercato.sources.tables import LayerStore, SourceTables
from mercato.sources.written import WrittenLayers


def standard_country(c) -> F.Column:
    """Stripped, empty-as-null, title-cased country name."""
    return title_case(clean_text(c))


def distribution_zone(country) -> F.Column:
    """Distribution zone of a title-cased country."""
    return map_with_default(country, DISTRIBUTION_ZONES, DEFAULT_ZONE)


def store_type_label(code) -> F.Column:
    """Display label of a store type code (exact, case-sensitive)."""
    return map_with_default(clean_text(code), STORE_TYPE_LABELS, DEFAULT_STORE_TYPE)


def return_reason(code) -> F.Column:
    """Description of a return reason code (exact, case-sensitive)."""
    return map_with_default(clean_text(code), RETURN_REASONS, DEFAULT_REASON)


def stripped_text(raw: DataFrame, text_cols, keep_cols=()) -> DataFrame:
    """First stage of every cleaning: each text column stripped once, empty as null.

    The next stage parses these columns; keeping the strip in its own
    projection means each value is stripped once however many expressions
    read it.
    """
    return raw.select(*keep_cols, *[clean_text(c).alias(c) for c in text_cols])


def silver_suppliers(raw: DataFrame) -> DataFrame:
    t = stripped_text(
        raw, ["supplier_name", "origin_country", "lead_time_days", "quality_rating", "is_active"], ["supplier_id"]
    )
    return t.select(
        "supplier_id",
        "supplier_name",
        title_case("origin_country").alias("origin_country"),
        parse_whole("lead_time_days", stripped=True).alias("lead_time_days"),
        parse_double("quality_rating", stripped=True).alias("quality_rating"),
        parse_flag("is_active", stripped=True).alias("is_active"),
    )


def silver_products(raw: DataFrame) -> DataFrame:
    t = stripped_text(
        raw,
        ["barcode", "product_name", "category", "subcategory", "product_line", "list_price", "weight_kg",
         "unit", "is_active", "listed_on"],
        ["product_id", "supplier_id"],
    )
    return t.select(
        "product_id", "barcode", "product_name", "category", "subcategory", "product_line", "supplier_id",
        parse_money("list_price", stripped=True).alias("list_price"),
        parse_double("weight_kg", stripped=True).alias("weight_kg"),
        "unit",
        parse_flag("is_active", stripped=True).alias("is_active"),
        parse_date("listed_on", stripped=True).alias("listed_on"),
    )


def silver_stores(raw: DataFrame) -> DataFrame:
    t = stripped_text(
        raw, ["store_name", "store_type", "city", "country", "is_active", "opened_on"], ["store_id", "floor_area_m2"]
    ).withColumn("country", title_case("country"))
    return t.select(
        "store_id",
        "store_name",
        map_with_default("store_type", STORE_TYPE_LABELS, DEFAULT_STORE_TYPE).alias("store_type"),
        "city",
        "country",
        distribution_zone("country").alias("distribution_zone"),
        "floor_area_m2",
        parse_flag("is_active", stripped=True).alias("is_active"),
        parse_date("opened_on", stripped=True).alias("opened_on"),
    )


def age_midpoints(raw_members: DataFrame) -> DataFrame:
    """Members with their trimmed preferred channel and known age midpoint (or null)."""
    return raw_members.select(
        "member_id",
        clean_text("preferred_channel").alias("preferred_channel"),
        band_to_midpoint("age_band").alias("age_midpoint"),
    )


def channel_medians(midpoints: DataFrame) -> DataFrame:
    """Exact median age midpoint per non-null preferred channel.

    ``F.median`` is exact and interpolates between the two middle values
    (30.5 and 40.5 give 35.5, while ``percentile_approx`` gives 30.5, another
    band).  Its buffer holds one counter per distinct midpoint, and there
    are five bands, so a channel of any size aggregates in bounded memory.
    """
    return (
        midpoints.where(F.col("preferred_channel").isNotNull() & F.col("age_midpoint").isNotNull())
        .groupBy("preferred_channel")
        .agg(F.median("age_midpoint").alias("channel_median"))
    )


def silver_members(raw: DataFrame) -> DataFrame:
    """Clean members; impute unknown age bands from the preferred channel's median.

    tenure_days counts from registration to the latest purchase date in the
    whole table (a scalar subquery), floored at 0.
    """
    t = stripped_text(
        raw,
        ["registered_on", "city", "gender", "age_band", "preferred_channel", "is_active", "last_purchase_on"],
        ["member_id"],
    )
    base = t.select(
        F.col("member_id"),
        parse_date("registered_on", stripped=True).alias("registered_on"),
        "city",
        normalize_gender("gender", stripped=True).alias("gender"),
        band_to_midpoint("age_band", stripped=True).alias("age_midpoint"),
        "preferred_channel",
        parse_flag("is_active", stripped=True).alias("is_active"),
        parse_date("last_purchase_on", stripped=True).alias("last_purchase_on"),
    )
    medians = channel_medians(base)
    # One pass gives both figures that all rows share.
    shared = base.agg(F.struct(F.median("age_midpoint").alias("age"), F.max("last_purchase_on").alias("latest"))).scalar()
    overall, anchor = shared["age"], shared["latest"]
    imputed = F.coalesce(F.col("age_midpoint"), F.col("channel_median"), overall)
    tenure = F.datediff(anchor, F.col("registered_on")).cast("bigint")
    return base.join(medians, "preferred_channel", "left").select(
        "member_id",
        "registered_on",
        "city",
        "gender",
        midpoint_to_band(imputed).alias("age_band"),
        "preferred_channel",
        "is_active",
        "last_purchase_on",
        clamp_lower(tenure, 0).cast("bigint").alias("tenure_days"),
    )


def resolved_member(raw_member_text, stripped: bool = False) -> F.Column:
    """The member id a raw text names, before checking it against the members."""
    return parse_integral_id(raw_member_text, stripped=stripped)


def silver_sales(raw: DataFrame, raw_members: DataFrame, anonymous_member_id: int = 0) -> DataFrame:
    """Clean sales lines; resolve the member text to a known member or the anonymous one."""
    t = stripped_text(
        raw,
        ["member_id", "sale_date", "sale_time", "quantity", "unit_price", "discount", "payment_type", "channel"],
        ["sale_id", "store_id", "product_id"],
    )
    typed = t.select(
        "sale_id",
        resolved_member("member_id", stripped=True).alias("__member_candidate"),
        "store_id",
        "product_id",
        parse_date("sale_date", stripped=True).alias("sale_date"),
        "sale_time",
        parse_whole("quantity", stripped=True).alias("quantity"),
        parse_money("unit_price", stripped=True).alias("unit_price"),
        parse_money("discount", stripped=True).alias("discount"),
        "payment_type",
        "channel",
    )
    resolved = resolve_key(
        typed, F.col("__member_candidate"), raw_members, "member_id", "member_id", anonymous_member_id,
    ).drop("__member_candidate")
    gross = (F.col("quantity") * F.col("unit_price")).try_cast(MONEY_TYPE)
    amounts = resolved.withColumn("gross", gross)
    net = F.greatest(F.col("gross") - F.col("discount"), F.lit(0).cast(MONEY_TYPE)).try_cast(MONEY_TYPE)
    return amounts.select(
        "sale_id",
        "member_id",
        "store_id",
        "product_id",
        "sale_date",
        "sale_time",
        "quantity",
        "unit_price",
        "discount",
        "gross",
        net.alias("net"),
        (F.col("discount") > 0).alias("has_discount"),
        "payment_type",
        "channel",
    )


STOCK_QUANTITIES = ("on_hand", "in_transit", "reserved", "min_stock", "max_stock")


def silver_stock(raw: DataFrame) -> DataFrame:
    t = stripped_text(raw, ["snapshot_date", *STOCK_QUANTITIES], ["snapshot_id", "product_id", "store_id"])
    # Parsed quantities are never null (junk is 0), so greatest() floors them at 0 in one pass.
    return t.select(
        "snapshot_id",
        "product_id",
        "store_id",
        parse_date("snapshot_date", stripped=True).alias("snapshot_date"),
        *[F.greatest(parse_whole(q, stripped=True), F.lit(0).cast("bigint")).alias(q) for q in STOCK_QUANTITIES],
    )


def silver_returns(raw: DataFrame) -> DataFrame:
    t = stripped_text(
        raw,
        ["return_date", "returned_quantity", "reason_code", "return_channel", "return_status", "refund"],
        ["return_id", "sale_id", "product_id", "store_id"],
    )
    return t.select(
        "return_id",
        "sale_id",
        "product_id",
        "store_id",
        parse_date("return_date", stripped=True).alias("return_date"),
        F.greatest(parse_whole("returned_quantity", stripped=True), F.lit(0).cast("bigint")).alias("returned_quantity"),
        "reason_code",
        map_with_default("reason_code", RETURN_REASONS, DEFAULT_REASON).alias("reason"),
        "return_channel",
        "return_status",
        F.greatest(parse_money("refund", stripped=True), F.lit(0).cast(MONEY_TYPE)).alias("refund"),
    )


class SilverTables:
    """The seven silver tables of one source export, built lazily."""

    def __init__(self, source: SourceTables):
        self.source = source
        self._built: dict[str, DataFrame] = {}

    def use(self, store: LayerStore, tables: Sequence[str] = SILVER_TABLES) -> None:
        """Read ``tables`` from a written layer instead of building them."""
        self._built.update({name: store.read(name) for name in tables})

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._built:
            self._built[name] = self._build(name)
        return self._built[name]

    def _build(self, name: str) -> DataFrame:
        src = self.source
        if name == "suppliers":
            return silver_suppliers(src["supplier_master"])
        if name == "products":
            return silver_products(src["product_master"])
        if name == "stores":
            return silver_stores(src["store_master"])
        if name == "members":
            return silver_members(src["loyalty_members"])
        if name == "sales":
            return silver_sales(src["pos_transactions"], src["loyalty_members"])
        if name == "stock":
            return silver_stock(src["stock_snapshots"])
        if name == "returns":
            return silver_returns(src["product_returns"])
        raise KeyError(name)


def write_silver_layer(
    spark: SparkSession, source: SourceTables, store: LayerStore, tables: Sequence[str] = SILVER_TABLES
) -> DataFrame:
    """Build and replace the seven silver tables (or the given ones); report rows per table.

    Members are written before sales, which resolve against them; the other
    tables are independent and are written concurrently.
    """
    silver = SilverTables(source)
    first = store.write_many({name: silver[name] for name in tables if name == "members"})
    rest = store.write_many({name: silver[name] for name in tables if name != "members"})
    written = {**first, **rest}
    counts = [(name, written[name][1]) for name in tables]
    return spark.createDataFrame(counts, "table_name string, row_count bigint")


def _silver_job(name: str):
    def job(spark: SparkSession, source_dir: str) -> DataFrame:
        table = SilverTables(SourceTables(spark, source_dir))[name]
        return LayerStore(spark, new_work_dir(spark, "silver")).write(name, table)

    job.__name__ = f"silver_{name}_job"
    job.__doc__ = f"The written silver {name} table cleaned from the source export at ``source_dir``."
    return job


silver_suppliers_job = _silver_job("suppliers")
silver_products_job = _silver_job("products")
silver_stores_job = _silver_job("stores")
silver_members_job = _silver_job("members")
silver_sales_job = _silver_job("sales")
silver_stock_job = _silver_job("stock")
silver_returns_job = _silver_job("returns")


def silver_layer_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the silver layer to a fresh folder of the shared area; report rows per table."""
    layers, store = WrittenLayers(spark, source_dir), LayerStore(spark, new_work_dir(spark, "silver"))
    report = write_silver_layer(spark, SourceTables(spark, source_dir), store)
    layers.add("silver", store)
    return report


SILVER_FROM_BRONZE_COLUMNS = (
    "sale_id", "member_id", "store_id", "product_id", "sale_date", "quantity", "unit_price", "discount",
    "gross", "net", "has_discount", "channel",
)


def silver_sales_from_batch(spark: SparkSession, bronze_root: str, batch_id: str, raw_members: DataFrame) -> DataFrame:
    """Silver sales built from one bronze batch only, ignoring every other landed batch.

    The batch filter prunes the scan to that batch's partitions.
    """
    from mercato.sources.bronze import BronzeBatch

    raw = BronzeBatch(spark, bronze_root, batch_id)["pos_transactions"]
    return silver_sales(raw, raw_members).select(*SILVER_FROM_BRONZE_COLUMNS)
