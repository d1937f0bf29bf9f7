"""Gold layer: the star schema and KPI tables.

Dimensions are built first, then the sales fact, then everything that
depends on sales.  Within one query Spark reuses identical exchanges; across
the nine tables :func:`write_gold_layer` writes the sales fact once and
reads it back, so it is never recomputed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mercato.config import (
    CHAMPION_CODES,
    CHAMPION_SEGMENT,
    DEFAULT_MARGIN_RATE,
    DEFAULT_RULES,
    DEFAULT_SEGMENT,
    GOLD_TABLES,
    NOT_INFORMED,
    SILVER_TABLES,
    RetailRules,
)
from mercato.functions import map_with_default, pseudonymize, safe_ratio
from mercato.functions.parse import MONEY_TYPE
from mercato.operators import (
    distinct_aggregate,
    group_aggregate,
    keep_known,
    lookup_join,
    period_over_period,
    quantile_score,
    table_max,
    top_n_per_group,
    trailing_window,
)
from mercato.plans.silver import SilverTables
from mercato.session import new_work_dir
from mercato.sources.tables import LayerStore, SourceTables
from mercato.sources.written import WrittenLayers



# ---------------------------------------------------------------- dimensions

def dim_products(products: DataFrame, suppliers: DataFrame, rules: RetailRules = DEFAULT_RULES) -> DataFrame:
    """Products with four supplier attributes, a margin rate by category and the margin value."""
    joined = lookup_join(
        products, suppliers, ["supplier_id"],
        ["supplier_name", "origin_country", "lead_time_days", "quality_rating"],
    )
    rate = map_with_default("category", rules.margin_rates, DEFAULT_MARGIN_RATE)
    return joined.select(
        "product_id", "barcode", "product_name", "category", "subcategory", "product_line",
        "supplier_id", "supplier_name", "origin_country", "lead_time_days", "quality_rating",
        "list_price",
        rate.alias("margin_rate"),
        (F.col("list_price").cast("double") * rate).alias("margin_value"),
        "weight_kg", "unit", "is_active", "listed_on",
    )


def dim_stores(stores: DataFrame) -> DataFrame:
    return stores.select(
        "store_id", "store_name", "store_type", "city", "country", "distribution_zone",
        "floor_area_m2", "is_active", "opened_on",
    )


def dim_customers(members: DataFrame, rules: RetailRules = DEFAULT_RULES) -> DataFrame:
    """Members with a pseudonymous id hash, plus the anonymous customer row.

    The anonymous row is one literal row appended with ``unionByName``; it
    has no dates, No informado texts, is active and has tenure 0.
    """
    cols = [
        "member_id", "member_hash", "registered_on", "city", "gender", "age_band",
        "preferred_channel", "is_active", "last_purchase_on", "tenure_days",
    ]
    known = members.withColumn("member_hash", pseudonymize("member_id")).select(*cols)
    anon_id = F.lit(rules.anonymous_member_id).cast("bigint")
    anonymous = members.sparkSession.range(1).select(
        anon_id.alias("member_id"),
        pseudonymize(anon_id).alias("member_hash"),
        F.lit(None).cast("date").alias("registered_on"),
        F.lit(NOT_INFORMED).alias("city"),
        F.lit(NOT_INFORMED).alias("gender"),
        F.lit(NOT_INFORMED).alias("age_band"),
        F.lit(NOT_INFORMED).alias("preferred_channel"),
        F.lit(True).alias("is_active"),
        F.lit(None).cast("date").alias("last_purchase_on"),
        F.lit(0).cast("bigint").alias("tenure_days"),
    )
    return known.unionByName(anonymous)


# ---------------------------------------------------------------- sales

def fact_sales(sales: DataFrame, products: DataFrame, stores: DataFrame) -> DataFrame:
    """Silver sales lines whose product and store are known (null ids drop the line).

    Members were already resolved in silver (unknown ones are the anonymous
    customer).  Both masters are fixed-size tables, so the two semi-joins
    become broadcast joins once AQE has measured them.
    """
    known_product = keep_known(sales, products, "product_id")
    return keep_known(known_product, stores, "store_id")


def orphan_sales_lines(sales: DataFrame, products: DataFrame, stores: DataFrame) -> DataFrame:
    """Silver sales lines left out of the sales fact, with which key is missing."""
    p = products.select(F.col("product_id").alias("__p"), F.lit(True).alias("__has_product"))
    s = stores.select(F.col("store_id").alias("__s"), F.lit(True).alias("__has_store"))
    flagged = (
        sales.select("sale_id", "product_id", "store_id")
        .join(p, F.col("product_id") == F.col("__p"), "left")
        .join(s, F.col("store_id") == F.col("__s"), "left")
    )
    no_product = F.col("__has_product").isNull()
    no_store = F.col("__has_store").isNull()
    return flagged.where(no_product | no_store).select(
        "sale_id", "product_id", "store_id",
        F.when(no_product & no_store, "both").when(no_product, "product").otherwise("store").alias("missing"),
    )


def latest_sale_date(sales: DataFrame, exclude_member: int | None = None):
    """Scalar-subquery column: the latest sale date (optionally ignoring one member)."""
    src = sales if exclude_member is None else sales.where(F.col("member_id") != exclude_member)
    return table_max(src, "sale_date")


def average_consumption(sales_fact: DataFrame, rules: RetailRules = DEFAULT_RULES) -> DataFrame:
    """Units per product and store over the window ending at the latest sale date.

    Always divided by the window length, whatever the number of days with sales.
    """
    days = rules.consumption_window_days
    window = trailing_window(sales_fact, "sale_date", latest_sale_date(sales_fact), days, include_start=False)
    return window.groupBy("product_id", "store_id").agg(
        F.sum("quantity").cast("bigint").alias("total_units"),
        (F.sum("quantity").cast("double") / F.lit(float(days))).alias("daily_consumption"),
    )


def fact_inventory(stock: DataFrame, sales_fact: DataFrame, rules: RetailRules = DEFAULT_RULES) -> DataFrame:
    """Every stock snapshot with consumption, coverage, gap to minimum and stock-out alert.

    The same consumption applies to every snapshot of a product and store,
    whatever its date.  Coverage is +Infinity without consumption.
    """
    consumption = average_consumption(sales_fact, rules).select("product_id", "store_id", "daily_consumption")
    joined = lookup_join(stock, consumption, ["product_id", "store_id"], ["daily_consumption"])
    daily = F.coalesce(F.col("daily_consumption"), F.lit(0.0))
    coverage = safe_ratio(F.col("on_hand"), daily, float("inf"))
    return joined.select(
        "snapshot_id", "product_id", "store_id", "snapshot_date", "on_hand", "in_transit",
        "reserved", "min_stock", "max_stock",
        daily.alias("daily_consumption"),
        coverage.alias("coverage_days"),
        (F.col("on_hand") - F.col("min_stock")).alias("gap_to_min"),
        ((coverage < rules.stockout_threshold_days) & (daily > 0)).alias("stockout_alert"),
    )


def units_sold(sales_fact: DataFrame) -> DataFrame:
    """Units sold per product over all time."""
    return sales_fact.groupBy("product_id").agg(F.sum("quantity").cast("bigint").alias("sold_units"))


def fact_returns(returns: DataFrame, sales_fact: DataFrame, products_dim: DataFrame) -> DataFrame:
    """Each return with its original sale line(s), product categories and the product's return rate.

    A sale id on k lines gives k rows; an unknown sale gives one row with
    null sale attributes.  The rate is returned units over units sold per
    product, counting every return status and never capped; it is null for a
    product never sold.  Both sides of the rate are aggregated per product
    before being joined back, so a popular product is never one hot group.
    The returns with their sales are written once, so the sales fact is read
    twice: for them and for the units sold.
    """
    sale_cols = sales_fact.select(
        "sale_id", "unit_price", "net", F.col("channel").alias("__sale_channel")
    )
    with_sale = returns.join(sale_cols, "sale_id", "left").withColumnRenamed("__sale_channel", "channel")
    store = LayerStore(returns.sparkSession, new_work_dir(returns.sparkSession, "returns"))
    with_cat = store.write(
        "with_sale", lookup_join(with_sale, products_dim, ["product_id"], ["category", "subcategory", "product_line"])
    )
    returned = with_cat.groupBy("product_id").agg(F.sum("returned_quantity").alias("__returned"))
    rates = units_sold(sales_fact).join(returned, "product_id", "left").select(
        "product_id",
        F.when(
            F.col("sold_units") > 0,
            F.coalesce(F.col("__returned"), F.lit(0)).cast("double") / F.col("sold_units").cast("double"),
        ).otherwise(F.lit(0.0)).alias("return_rate"),
    )
    return lookup_join(with_cat, rates, ["product_id"], ["return_rate"]).select(
        "return_id", "sale_id", "product_id", "store_id", "return_date", "returned_quantity",
        "reason_code", "reason", "return_channel", "return_status", "refund",
        "unit_price", "net", "channel", "category", "subcategory", "product_line", "return_rate",
    )


def product_return_rates(sales_fact: DataFrame, returns_fact: DataFrame) -> DataFrame:
    """Per sold product: units sold, units returned (every status) and their ratio."""
    returned = returns_fact.groupBy("product_id").agg(
        F.sum("returned_quantity").cast("bigint").alias("returned_units")
    )
    return units_sold(sales_fact).join(returned, "product_id", "left").select(
        "product_id",
        "sold_units",
        F.coalesce(F.col("returned_units"), F.lit(0).cast("bigint")).alias("returned_units"),
        safe_ratio(F.coalesce(F.col("returned_units"), F.lit(0)), F.col("sold_units")).alias("return_rate"),
    )


def supplier_return_rates(product_rates: DataFrame, products_dim: DataFrame) -> DataFrame:
    """Per supplier of sold products: products, units sold, units returned and their ratio.

    Built on the per-product rates (every return status counted, never
    capped), so both sides are already one row per product before the
    supplier lookup; products without a supplier form one row with a null
    id, and an id missing from the supplier table keeps a row of its own.  The work after the per-product aggregates is bounded by
    the catalogue, not by the sales lines.
    """
    with_supplier = lookup_join(
        product_rates, products_dim, ["product_id"], ["supplier_id", "supplier_name", "origin_country"]
    )
    return with_supplier.groupBy("supplier_id", "supplier_name", "origin_country").agg(
        F.count(F.lit(1)).cast("bigint").alias("products"),
        F.sum("sold_units").cast("bigint").alias("sold_units"),
        F.sum("returned_units").cast("bigint").alias("returned_units"),
    ).withColumn("return_rate", safe_ratio(F.col("returned_units"), F.col("sold_units")))


# ---------------------------------------------------------------- customers

def identified_sales(sales_fact: DataFrame, rules: RetailRules = DEFAULT_RULES) -> DataFrame:
    """Sales lines of identified members (the anonymous customer removed)."""
    return sales_fact.where(F.col("member_id") != rules.anonymous_member_id)


def active_members(sales_fact: DataFrame, rules: RetailRules = DEFAULT_RULES) -> DataFrame:
    """Identified members with a line in the active window ending at their latest sale date."""
    ident = identified_sales(sales_fact, rules)
    window = trailing_window(ident, "sale_date", table_max(ident, "sale_date"), rules.active_window_days, True)
    return window.select("member_id").distinct()


def rfm_measures(sales_fact: DataFrame, rules: RetailRules = DEFAULT_RULES) -> DataFrame:
    """Per active member: last purchase, distinct transactions, net spend, recency in days.

    The anonymous customer is removed before the anchor date is taken, so
    an anonymous late sale never moves it.  Members must also be active
    (inside the active window); that only matters when it is the shorter one.
    """
    ident = identified_sales(sales_fact, rules)
    anchor = table_max(ident, "sale_date")
    in_window = trailing_window(ident, "sale_date", anchor, rules.rfm_window_days, include_start=True)
    if rules.active_window_days < rules.rfm_window_days:
        in_window = in_window.join(active_members(sales_fact, rules), "member_id", "left_semi")
    measures = distinct_aggregate(in_window, ["member_id"], "sale_id", "frequency", {
        "sale_date": F.max("sale_date").alias("last_sale_date"), "net": F.sum("net").cast(MONEY_TYPE).alias("monetary"),
    })
    return measures.select(
        "member_id",
        "last_sale_date",
        F.datediff(anchor, F.col("last_sale_date")).cast("bigint").alias("recency_days"),
        "frequency",
        "monetary",
    )


def segment_of(code) -> F.Column:
    return F.when(code.isin(*CHAMPION_CODES), F.lit(CHAMPION_SEGMENT)).otherwise(F.lit(DEFAULT_SEGMENT))


def fact_rfm(sales_fact: DataFrame, rules: RetailRules = DEFAULT_RULES) -> DataFrame:
    """RFM scores 1-5 and segment per active member.

    Recency scores descending (most recent is 5), frequency and spend
    ascending; ties by ascending member id.  Each score is an exact global
    rank computed across many tasks, not a single-task window.
    """
    # The measures are written once; the three ranks read one row per member, not the sales.
    store = LayerStore(sales_fact.sparkSession, new_work_dir(sales_fact.sparkSession, "rfm"))
    measures = store.write("measures", rfm_measures(sales_fact, rules))
    specs = (("recency_days", "r_score", False), ("frequency", "f_score", True), ("monetary", "m_score", True))
    scored = measures
    for value, score, ascending in specs:
        ranked = quantile_score(measures.select("member_id", value), value, "member_id", score, ascending)
        scored = scored.join(ranked.select("member_id", score), "member_id")
    code = F.format_string("R%d-F%d-M%d", "r_score", "f_score", "m_score")
    return scored.select(
        "member_id", "last_sale_date", "recency_days", "frequency", "monetary",
        "r_score", "f_score", "m_score",
        code.alias("rfm_code"),
        segment_of(code).alias("segment"),
    )


def segment_distribution(rfm: DataFrame) -> DataFrame:
    """Members and spend per RFM code present, with the code's segment."""
    return rfm.groupBy("rfm_code", "segment").agg(
        F.count(F.lit(1)).alias("members"),
        F.sum("monetary").cast(MONEY_TYPE).alias("monetary"),
    )


# ---------------------------------------------------------------- KPIs

DAILY_KEYS = ("sale_date", "country", "channel", "category")


def with_group_keys(sales_fact: DataFrame, stores_dim: DataFrame, products_dim: DataFrame) -> DataFrame:
    """Sales lines with the store's country and the product's category."""
    lines = lookup_join(sales_fact, stores_dim, ["store_id"], ["country"])
    return lookup_join(lines, products_dim, ["product_id"], ["category"])


def daily_sums() -> dict[str, F.Column]:
    """The daily measures that add up over any parts of the lines, by the column they sum."""
    return {
        "net": F.sum("net").cast(MONEY_TYPE).alias("net_sales"),
        "quantity": F.sum("quantity").cast("bigint").alias("units"),
        "discount": F.sum("discount").cast(MONEY_TYPE).alias("discount_total"),
        "gross": F.sum("gross").cast(MONEY_TYPE).alias("gross"),
    }


def compared_days(daily: DataFrame, rules: RetailRules = DEFAULT_RULES) -> DataFrame:
    """Daily totals with ratios and the same group's net sales a week earlier."""
    daily = daily.withColumn("avg_ticket", safe_ratio(F.col("net_sales"), F.col("transactions"))).withColumn(
        "discount_rate", safe_ratio(F.col("discount_total"), F.col("gross"))
    )
    compared = period_over_period(
        daily, "sale_date", ["country", "channel", "category"], "net_sales",
        rules.prior_period_days, "prior_week_net", "week_change",
    )
    return compared.select(
        *DAILY_KEYS, "net_sales", "units", "transactions", "discount_total", "gross",
        "avg_ticket", "discount_rate", F.col("prior_week_net").cast(MONEY_TYPE).alias("prior_week_net"),
        "week_change",
    )


def kpi_daily_sales(
    sales_fact: DataFrame, stores_dim: DataFrame, products_dim: DataFrame, rules: RetailRules = DEFAULT_RULES
) -> DataFrame:
    """Daily KPIs by date, store country, channel and product category, with the same day a week earlier."""
    lines = with_group_keys(sales_fact, stores_dim, products_dim)
    return compared_days(distinct_aggregate(lines, DAILY_KEYS, "sale_id", "transactions", daily_sums()), rules)


def approx_daily_transactions(
    sales_fact: DataFrame, stores_dim: DataFrame, products_dim: DataFrame, log_registers: int = 14
) -> DataFrame:
    """Daily groups of the KPI table with HyperLogLog distinct transactions and exact net.

    The sketch lists the ids of a small group, so its count is exact, and has
    2**14 registers for a large one (standard error below 1%).  It is of bounded
    size, so it needs no (key, sale id) shuffle the exact distinct count requires.
    """
    lines = lookup_join(sales_fact, stores_dim, ["store_id"], ["country"])
    lines = lookup_join(lines, products_dim, ["product_id"], ["category"])
    return group_aggregate(
        lines, ["sale_date", "country", "channel", "category"],
        F.hll_sketch_estimate(F.hll_sketch_agg("sale_id", log_registers)).cast("double").alias("transactions_approx"),
        F.sum("net").cast(MONEY_TYPE).alias("net_sales"),
    )


def kpi_top_products(sales_fact: DataFrame, products_dim: DataFrame, rules: RetailRules = DEFAULT_RULES) -> DataFrame:
    """Top products by net sales within each category; ties by ascending product id."""
    sums = {"net": F.sum("net").alias("net_sales"), "quantity": F.sum("quantity").alias("units")}
    sold = distinct_aggregate(sales_fact, ["product_id"], "sale_id", "transactions", sums)
    # Names join one row per product, not the sales lines; a repeated product multiplies its sums.
    keys = ["category", "product_id", "product_name"]
    named = sold.join(group_aggregate(products_dim, keys, F.count(F.lit(1)).alias("__copies")), "product_id")
    totals = named.select(
        *keys,
        (F.col("net_sales") * F.col("__copies")).cast(MONEY_TYPE).alias("net_sales"),
        (F.col("units") * F.col("__copies")).cast("bigint").alias("units"),
        "transactions",
    )
    top = top_n_per_group(
        totals, "category", [F.col("net_sales").desc(), F.col("product_id").asc()],
        rules.top_products, "category_rank",
    )
    return top.select(
        "category", F.col("category_rank").cast("int").alias("category_rank"), "product_id",
        "product_name", "net_sales", "units", "transactions",
    )


def store_daily_sales(sales_fact: DataFrame, stores_dim: DataFrame) -> DataFrame:
    """Daily net sales, units and distinct transactions per store and channel, with store attributes.

    Lines without a date or channel are left out.  The flagship web store
    carries a large share of lines; its sales are spread over many tasks.
    """
    sums = {name: daily_sums()[name] for name in ("net", "quantity")}
    daily = distinct_aggregate(sales_fact, ["sale_date", "store_id", "channel"], "sale_id", "transactions", sums)
    return lookup_join(daily, stores_dim, ["store_id"], ["store_name", "country", "distribution_zone"]).select(
        "sale_date", "store_id", "store_name", "country", "distribution_zone", "channel",
        "net_sales", "units", "transactions",
    )


def member_activity_cohorts(
    sales_fact: DataFrame, customers_dim: DataFrame, rules: RetailRules = DEFAULT_RULES
) -> DataFrame:
    """Members by registration month and month of first identified purchase, for retention reporting.

    Each identified member of the customer dimension counts once, in the
    cohort of its registration month and the month of its earliest sale in
    the fact (null when it never bought, or has no registration date).
    ``months_to_first_purchase`` is the whole-month distance between the two
    (negative when a purchase predates the registration); ``cohort_members``
    is the size of the registration cohort and ``cohort_share`` the part of
    it in the row.  The first purchase is a partial aggregate per member, so
    the shuffle carries one row per member and task, not the sales lines;
    its output is already partitioned by member, so only the dimension is
    shuffled to meet it.
    """
    anon = rules.anonymous_member_id
    first = (
        sales_fact.where((F.col("member_id") != anon) & F.col("sale_date").isNotNull())
        .groupBy("member_id")
        .agg(F.min("sale_date").alias("first_purchase_on"))
    )
    members = customers_dim.where(F.col("member_id") != anon).select("member_id", "registered_on")
    cohorts = (
        members.join(first, "member_id", "left")
        .groupBy(
            F.trunc("registered_on", "month").alias("registration_month"),
            F.trunc("first_purchase_on", "month").alias("first_purchase_month"),
        )
        .agg(F.count(F.lit(1)).cast("bigint").alias("members"))
    )
    # One row per pair of months: the cohort total is a window over a small result.
    size = F.sum("members").over(Window.partitionBy("registration_month")).cast("bigint")
    return cohorts.select(
        "registration_month",
        "first_purchase_month",
        F.months_between("first_purchase_month", "registration_month").cast("int").alias("months_to_first_purchase"),
        "members",
        size.alias("cohort_members"),
        F.round(F.col("members") / size, 6).alias("cohort_share"),
    )


def monthly_sales(kpi: DataFrame) -> DataFrame:
    """Net sales, units and gross per year, month and country, rolled up from the daily KPIs."""
    return kpi.groupBy(
        F.year("sale_date").alias("year"), F.month("sale_date").alias("month"), "country"
    ).agg(
        F.sum("net_sales").cast(MONEY_TYPE).alias("net_sales"),
        F.sum("units").cast("bigint").alias("units"),
        F.sum("gross").cast(MONEY_TYPE).alias("gross"),
    )


def returns_by_reason(returns_fact: DataFrame) -> DataFrame:
    """Returns, units and refunds per reason label and (non-null) return status."""
    return (
        returns_fact.where(F.col("return_status").isNotNull())
        .groupBy("reason", "return_status")
        .agg(
            F.count_distinct("return_id").cast("bigint").alias("returns"),
            F.sum("returned_quantity").cast("bigint").alias("units"),
            F.sum("refund").cast(MONEY_TYPE).alias("refund"),
        )
    )


def latest_stock_position(inventory: DataFrame) -> DataFrame:
    """Latest snapshot per product and store (ties to the larger snapshot id)."""
    from mercato.operators import latest_per_group

    dated = inventory.where(F.col("snapshot_date").isNotNull())
    return latest_per_group(
        dated, ["product_id", "store_id"], ["snapshot_date", "snapshot_id"],
        ["on_hand", "daily_consumption", "coverage_days", "stockout_alert"],
    ).select(
        "product_id", "store_id", "snapshot_id", "snapshot_date", "on_hand",
        "daily_consumption", "coverage_days", "stockout_alert",
    )


def stockout_alerts_by_store(inventory: DataFrame, stores_dim: DataFrame) -> DataFrame:
    """Snapshots and stock-out alerts per store, with the store's country and zone."""
    per_store = inventory.groupBy("store_id").agg(
        F.count(F.lit(1)).alias("snapshots"),
        F.count_if(F.col("stockout_alert")).alias("alerts"),
    )
    return (
        lookup_join(per_store, stores_dim, ["store_id"], ["country", "distribution_zone"])
        .select("store_id", "country", "distribution_zone", "snapshots", "alerts")
        .orderBy(F.col("alerts").desc(), F.col("store_id"))
    )


# ---------------------------------------------------------------- model

class GoldModel:
    """Lazily built gold tables of one source export.

    With a ``store``, the sales fact is written there once and every table
    built on it reads it back: the latest-date anchors and the joins then
    scan compact Parquet columns instead of re-parsing the raw lines, and
    the lineage is cut.  ``tables`` may also be pre-seeded with written tables.
    """

    def __init__(self, silver: SilverTables, rules: RetailRules = DEFAULT_RULES, store: LayerStore | None = None):
        self.silver = silver
        self.rules = rules
        self.store = store
        self.tables: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self.tables:
            built = self._build(name)
            if name == "fact_sales" and self.store is not None:
                built = self.store.write(name, built)
            self.tables[name] = built
        return self.tables[name]

    def _build(self, name: str) -> DataFrame:
        s, r = self.silver, self.rules
        if name == "dim_products":
            return dim_products(s["products"], s["suppliers"], r)
        if name == "dim_stores":
            return dim_stores(s["stores"])
        if name == "dim_customers":
            return dim_customers(s["members"], r)
        if name == "fact_sales":
            return fact_sales(s["sales"], s.source["product_master"], s.source["store_master"])
        if name == "fact_inventory":
            return fact_inventory(s["stock"], self["fact_sales"], r)
        if name == "fact_returns":
            return fact_returns(s["returns"], self["fact_sales"], self["dim_products"])
        if name == "fact_rfm":
            return fact_rfm(self["fact_sales"], r)
        if name == "kpi_daily_sales":
            return kpi_daily_sales(self["fact_sales"], self["dim_stores"], self["dim_products"], r)
        if name == "kpi_top_products":
            return kpi_top_products(self["fact_sales"], self["dim_products"], r)
        raise KeyError(name)


def model_for(
    spark: SparkSession, source_dir: str, rules: RetailRules = DEFAULT_RULES, persist_sales: bool = True
) -> GoldModel:
    """The gold model of a source export.

    With ``persist_sales`` the sales fact is written once to a fresh work
    folder; worth it when the query reads the fact more than once (latest-date
    anchors, rates joined back), pure overhead when it reads it once.
    """
    store = LayerStore(spark, new_work_dir(spark, "model")) if persist_sales else None
    return GoldModel(SilverTables(SourceTables(spark, source_dir)), rules, store)


def written_model(
    spark: SparkSession, source_dir: str, rules: RetailRules = DEFAULT_RULES, persist_sales: bool = True
) -> GoldModel:
    """Like :func:`model_for`, for reports: layers already written from the same files are read, not built."""
    layers, model = WrittenLayers(spark, source_dir, rules), model_for(spark, source_dir, rules, persist_sales)
    if silver := layers.find("silver", SILVER_TABLES):
        model.silver.use(silver)
    if gold := layers.find("gold", GOLD_TABLES):
        model.tables = {name: gold.read(name) for name in GOLD_TABLES}
    return model


def write_gold_layer(
    spark: SparkSession, model: GoldModel, store: LayerStore, tables: Sequence[str] = GOLD_TABLES
) -> DataFrame:
    """Write the nine gold tables (or the given ones) in dependency order; report rows per table.

    The three dimensions first, then the sales fact, which is read back from
    storage and reused by the five tables built on it; tables of one step
    are written concurrently and each replaces its earlier copy.
    """
    steps = (GOLD_TABLES[:3], GOLD_TABLES[3:4], GOLD_TABLES[4:])
    counts: dict[str, int] = {}
    for step in steps:
        written = store.write_many({name: model[name] for name in step if name in tables})
        for name, (df, rows) in written.items():
            model.tables[name] = df
            counts[name] = rows
    return spark.createDataFrame([(n, counts[n]) for n in tables], "table_name string, row_count bigint")


def gold_layer_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the gold layer into a fresh folder of the shared area; report rows per table."""
    layers, store = WrittenLayers(spark, source_dir), LayerStore(spark, new_work_dir(spark, "gold"))
    model = GoldModel(SilverTables(SourceTables(spark, source_dir)))
    report = write_gold_layer(spark, model, store)
    layers.add("gold", store)
    return report


# Gold tables that read the sales fact more than once.
_REUSES_SALES = ("fact_inventory", "fact_returns", "fact_rfm")


def _gold_job(name: str):
    def job(spark: SparkSession, source_dir: str) -> DataFrame:
        table = model_for(spark, source_dir, persist_sales=name in _REUSES_SALES)[name]
        return LayerStore(spark, new_work_dir(spark, "gold")).write(name, table)

    job.__name__ = f"{name}_job"
    job.__doc__ = f"The written gold {name} table built from the source export at ``source_dir``."
    return job


dim_products_job = _gold_job("dim_products")
dim_stores_job = _gold_job("dim_stores")
dim_customers_job = _gold_job("dim_customers")
fact_sales_job = _gold_job("fact_sales")
fact_inventory_job = _gold_job("fact_inventory")
fact_returns_job = _gold_job("fact_returns")
fact_rfm_job = _gold_job("fact_rfm")
kpi_daily_sales_job = _gold_job("kpi_daily_sales")
kpi_top_products_job = _gold_job("kpi_top_products")
