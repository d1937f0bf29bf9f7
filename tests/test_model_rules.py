"""Silver and gold rules on small hand-built tables (all rows made up for the test)."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from mercato.plans import gold, quality, silver
from mercato.schemas import RAW_SCHEMAS

D = dt.date(2025, 6, 14)


def raw(spark, table, rows):
    return spark.createDataFrame(rows, RAW_SCHEMAS[table])


def member_row(mid, band, channel, reg="2024-01-01", last="2025-01-01"):
    return (mid, reg, "Tollo", "F", band, channel, "True", last)


def test_age_band_imputation_by_channel_median(spark):
    members = raw(spark, "loyalty_members", [
        member_row(1, "26-35", "ecommerce"), member_row(2, "36-45", "ecommerce"), member_row(3, None, "ecommerce"),
        member_row(4, "desconocido", "marketplace"), member_row(5, "18-25", "physical_store"),
        member_row(6, None, None),
    ])
    out = {r.member_id: r.age_band for r in silver.silver_members(members).collect()}
    assert out[3] == "36-45"  # median of 30.5 and 40.5 is 35.5
    # marketplace has no known band: the overall median of 21.5, 30.5, 40.5 is 30.5
    assert out[4] == "26-35"
    assert out[6] == "26-35"


def test_age_band_with_no_known_value_anywhere(spark):
    members = raw(spark, "loyalty_members", [member_row(1, None, "ecommerce"), member_row(2, "60+", None)])
    assert {r.age_band for r in silver.silver_members(members).collect()} == {"No informado"}


def test_tenure_floors_at_zero_and_keeps_null(spark):
    members = raw(spark, "loyalty_members", [
        member_row(1, "18-25", "ecommerce", reg="2025-06-01", last="2025-05-01"),
        member_row(2, "18-25", "ecommerce", reg=None, last="2025-01-01"),
        member_row(3, "18-25", "ecommerce", reg="2025-04-01", last="2024-01-01"),
    ])
    out = {r.member_id: r.tenure_days for r in silver.silver_members(members).collect()}
    assert out == {1: 0, 2: None, 3: 30}


def sale(sid, member, product=100, store=10, date="2025-06-14", qty="1", price="10.00", disc="0.00", channel="ecommerce"):
    return (sid, member, store, product, date, "10:00:00", qty, price, disc, "cash", channel)


def masters(spark):
    products = raw(spark, "product_master", [
        (100, "0000000000001", "A", "Hogar y limpieza", "s", "Linea 1", 1, "10.00", "1", "unidad", "True", "2024-01-01"),
        (200, "0000000000002", "B", "Otros", "s", "Linea 1", 1, "20.00", "1", "unidad", "True", "2024-01-01"),
    ])
    stores = raw(spark, "store_master", [(10, "S", "ecommerce", "Tollo", "Chile", 1, "True", "2020-01-01")])
    members = raw(spark, "loyalty_members", [member_row(1, "18-25", "ecommerce"), member_row(2, "18-25", "ecommerce")])
    return products, stores, members


def test_sale_amounts_and_member_resolution(spark):
    products, stores, members = masters(spark)
    sales = raw(spark, "pos_transactions", [
        sale(1, "1.0", qty="1", price="10.00", disc="15.00"),
        sale(2, "999"), sale(3, None), sale(4, " 2 "), sale(5, "N/A"),
        sale(6, "1", product=555), sale(7, "1", product=None),
    ])
    s = silver.silver_sales(sales, members)
    rows = {r.sale_id: r for r in s.collect()}
    assert (rows[1].member_id, rows[1].gross, rows[1].net, rows[1].has_discount) == (1, Decimal("10.00"), Decimal("0.00"), True)
    assert [rows[i].member_id for i in (2, 3, 4, 5)] == [0, 0, 2, 0]
    fact = gold.fact_sales(s, products, stores)
    assert sorted(r.sale_id for r in fact.collect()) == [1, 2, 3, 4, 5]
    orphans = {r.sale_id: r.missing for r in gold.orphan_sales_lines(s, products, stores).collect()}
    assert orphans == {6: "product", 7: "product"}


def stock_row(sid, product, on_hand):
    return (sid, product, 10, "2025-06-01", str(on_hand), "0", "0", "5", "100")


def test_coverage_and_stockout_alert(spark):
    products, stores, members = masters(spark)
    # 28 units of product 100 in the 14-day window: 2 units a day.
    sales = raw(spark, "pos_transactions", [sale(i, "1", qty="7", date="2025-06-1" + str(i)) for i in range(1, 5)])
    fact = gold.fact_sales(silver.silver_sales(sales, members), products, stores)
    stock = silver.silver_stock(raw(spark, "stock_snapshots", [
        stock_row(1, 100, 14), stock_row(2, 100, 13), stock_row(3, 200, 50),
    ]))
    out = {r.snapshot_id: (r.daily_consumption, r.coverage_days, r.stockout_alert)
           for r in gold.fact_inventory(stock, fact).collect()}
    assert out[1] == (2.0, 7.0, False)
    assert out[2] == (2.0, 6.5, True)
    assert out[3] == (0.0, float("inf"), False)


def test_never_sold_product_return_rate(spark):
    products, stores, members = masters(spark)
    sales = raw(spark, "pos_transactions", [sale(1, "1", qty="4")])
    fact = gold.fact_sales(silver.silver_sales(sales, members), products, stores)
    returns = silver.silver_returns(raw(spark, "product_returns", [
        (1, 1, 100, 10, "2025-06-14", "1", "DAMAGED", "ecommerce", "approved", "5.00"),
        (2, 77, 200, 10, "2025-06-14", "2", "damaged", "ecommerce", "rejected", "-5.00"),
    ]))
    dims = gold.dim_products(silver.silver_products(products), silver.silver_suppliers(
        raw(spark, "supplier_master", [(1, "Sup", "chile", "3", "4.5", "True")])))
    fr = gold.fact_returns(returns, fact, dims)
    rows = {r.return_id: r for r in fr.collect()}
    assert rows[1].return_rate == 0.25 and rows[1].reason == "Producto dañado"
    assert rows[2].return_rate is None and rows[2].reason == "Motivo no clasificado" and rows[2].refund == 0
    tables = {"fact_returns": fr}
    rule = quality.check_business_rules({
        "dim_customers": gold.dim_customers(silver.silver_members(members)),
        "fact_sales": fact, "fact_inventory": fact.limit(0).select(
            F.lit(1.0).alias("coverage_days"), F.lit(False).alias("stockout_alert"), F.lit(0.0).alias("daily_consumption")),
        "fact_returns": fr, "fact_rfm": gold.fact_rfm(fact),
    })
    status = {r.check_name: r.status for r in rule.collect()}
    assert status["return_rate_not_negative"] == "FAIL"
    assert status["coverage_present"] == "PASS"  # an empty table passes
    exp = quality.run_expectations(spark, {**tables, "fact_sales": None, "fact_inventory": None, "dim_customers": None},
                                   {"fact_returns": quality.DEFAULT_SUITE["fact_returns"]})
    rate = [r for r in exp.collect() if r.column == "return_rate"][0]
    assert rate.success and rate.unexpected_count == 0
    errors = quality.error_table(spark, {"fact_returns": fr, "fact_sales": fact,
                                         "fact_inventory": None}, dt.datetime(2025, 6, 15))
    assert {r.error_type for r in errors.collect()} == {"MISSING_TABLE"}


def test_anonymous_latest_sale_does_not_move_rfm_anchor(spark):
    products, stores, members = masters(spark)
    sales = raw(spark, "pos_transactions", [
        sale(1, "1", date="2025-06-01"), sale(2, "2", date="2025-05-25"), sale(3, None, date="2025-06-14"),
    ])
    fact = gold.fact_sales(silver.silver_sales(sales, members), products, stores)
    rfm = {r.member_id: r for r in gold.fact_rfm(fact).collect()}
    assert set(rfm) == {1, 2}
    assert rfm[1].recency_days == 0 and rfm[2].recency_days == 7
    assert (rfm[1].r_score, rfm[2].r_score) == (5, 1)


def test_member_activity_cohorts_match_a_brute_force_count(spark):
    customers = spark.createDataFrame(
        [
            (0, None),  # the anonymous customer is not a cohort member
            (1, dt.date(2025, 1, 5)),
            (2, dt.date(2025, 1, 31)),
            (3, dt.date(2025, 1, 20)),  # never bought
            (4, dt.date(2025, 3, 1)),  # first purchase before registering
            (5, None),  # no registration date
        ],
        "member_id bigint, registered_on date",
    )
    lines = [
        (0, dt.date(2024, 12, 1)),
        (1, dt.date(2025, 2, 10)), (1, dt.date(2025, 1, 6)), (1, dt.date(2025, 1, 6)),
        (2, dt.date(2025, 4, 1)), (2, None),
        (4, dt.date(2025, 2, 27)), (4, dt.date(2025, 5, 2)),
        (5, dt.date(2025, 6, 30)),
        (9, dt.date(2025, 1, 1)),  # a member missing from the dimension
    ]
    sales = spark.createDataFrame(lines, "member_id bigint, sale_date date")
    out = {
        (r.registration_month, r.first_purchase_month): r
        for r in gold.member_activity_cohorts(sales, customers).collect()
    }

    def month(d):
        return d and d.replace(day=1)

    expected = {}
    for mid, reg in customers.collect():
        if mid == 0:
            continue
        dates = [d for m, d in lines if m == mid and d is not None]
        key = (month(reg), month(min(dates)) if dates else None)
        expected[key] = expected.get(key, 0) + 1
    assert {k: r.members for k, r in out.items()} == expected
    jan = dt.date(2025, 1, 1)
    assert out[(jan, jan)].months_to_first_purchase == 0
    assert out[(jan, dt.date(2025, 4, 1))].months_to_first_purchase == 3
    assert out[(jan, None)].months_to_first_purchase is None
    assert out[(dt.date(2025, 3, 1), dt.date(2025, 2, 1))].months_to_first_purchase == -1
    assert {r.cohort_members for k, r in out.items() if k[0] == jan} == {3}
    assert abs(sum(r.cohort_share for k, r in out.items() if k[0] == jan) - 1) < 1e-5
    assert out[(None, dt.date(2025, 6, 1))].cohort_share == 1.0


def test_supplier_return_rates_sum_product_units(spark):
    rates = spark.createDataFrame(
        [(1, 10, 2), (2, 30, 0), (3, 5, 5), (4, 0, 1), (5, 8, 4)],
        "product_id bigint, sold_units bigint, returned_units bigint",
    )
    products = spark.createDataFrame(
        [(1, 7, "Acme", "Chile"), (2, 7, "Acme", "Chile"), (3, 8, "Borde", "Peru"), (4, 9, "Cima", "Peru"),
         (6, 7, "Acme", "Chile")],  # product 5 is unknown to the dimension; 6 never sold
        "product_id bigint, supplier_id bigint, supplier_name string, origin_country string",
    )
    out = {r.supplier_id: r for r in gold.supplier_return_rates(rates, products).collect()}
    assert (out[7].products, out[7].sold_units, out[7].returned_units) == (2, 40, 2)
    assert out[7].return_rate == 2 / 40
    assert out[8].return_rate == 1.0
    assert out[9].return_rate == 0.0  # nothing sold: no ratio
    assert (out[None].products, out[None].supplier_name, out[None].return_rate) == (1, None, 0.5)


def test_top_products_deal_their_lines_before_counting_sales(spark):
    lines = [(7, 1, 2, Decimal("5.00")), (7, 1, 1, Decimal("1.00")), (8, 1, 1, None), (8, 2, 4, Decimal("9.00")), (9, 3, 1, Decimal("1.00")), (9, None, 1, Decimal("1.00"))]
    sales = spark.createDataFrame(lines, "sale_id long, product_id long, quantity long, net decimal(18,2)")
    # Product 2 stands twice in the catalogue and product 3 has no category.
    products = spark.createDataFrame([(1, "toys", "a"), (2, "toys", "b"), (2, "toys", "b"), (3, None, "c")], "product_id long, category string, product_name string")
    top = gold.kpi_top_products(sales, products)
    assert [tuple(r) for r in top.orderBy("category_rank").collect()] == [
        ("toys", 1, 2, "b", Decimal("18.00"), 8, 1), ("toys", 2, 1, "a", Decimal("6.00"), 4, 2),
    ]
    assert "RepartitionByExpression [product_id" in top._jdf.queryExecution().optimizedPlan().toString()
