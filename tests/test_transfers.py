"""Store transfers against a unit-by-unit count over made-up stock."""

import datetime as dt
import os
import random
from collections import Counter, defaultdict

import pytest

from mercato.plans import gold
from mercato.plans.transfers import store_transfers, store_transfers_job

STOCK = (
    "snapshot_id long, product_id long, store_id long, snapshot_date date, on_hand long, in_transit long, "
    "reserved long, min_stock long, max_stock long"
)


def unit_by_unit(stock, products, zones):
    latest = {}
    for snapshot, product, store, day, *quantities in stock:
        if day is not None and product in products and zones.get(store, "Zona no clasificada") != "Zona no clasificada":
            rank = (day, snapshot, [-q for q in quantities])
            latest[product, store] = max(latest.get((product, store), rank), rank)
    lines = defaultdict(lambda: ([], []))
    for (product, store), (_, _, negative) in latest.items():
        on_hand, in_transit, reserved, least, most = (-q for q in negative)
        surplus, need = on_hand - reserved - max(least, most), least - (on_hand + in_transit - reserved)
        for side, units in enumerate((surplus, need)):
            if units > 0:
                lines[product, zones[store]][side].append((-units, store))
    moved = Counter()
    for (product, zone), sides in lines.items():
        senders, receivers = ([store for units, store in sorted(side) for _ in range(-units)] for side in sides)
        moved.update((product, a, b, zone) for a, b in zip(senders, receivers))
    return {(*key, units) for key, units in moved.items()}


def test_made_up_stock(spark):
    pick = random.Random(5)
    days = [None, dt.date(2025, 6, 1), dt.date(2025, 6, 2)]
    stock = [
        (pick.randint(1, 40), pick.randint(1, 13), pick.randint(1, 14), pick.choice(days), *(pick.randint(0, most) for most in (30, 4, 6, 12, 12)))
        for _ in range(400)
    ]
    zones = {store: ("Norte", "Sur", "Zona no clasificada")[store % 3] for store in range(1, 13)}
    frames = spark.createDataFrame([(p,) for p in range(1, 13)], "product_id long"), spark.createDataFrame([*zones.items()], "store_id long, distribution_zone string")
    found = store_transfers(spark.createDataFrame(stock + stock[:50], STOCK), *frames)
    expected = unit_by_unit(stock, range(1, 13), zones)
    assert len(expected) > 10 and sorted(map(tuple, found.collect())) == sorted(expected)
    assert store_transfers(spark.createDataFrame([], STOCK), *frames).count() == 0


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_source_tables(spark, folder):
    source = f"{os.environ['TEST_DATA_DIR']}/{folder}"
    model = gold.model_for(spark, source)
    columns = [c.split()[0] for c in STOCK.split(", ")]
    stock = [tuple(r) for r in model.silver["stock"].select(*columns).collect()]
    zones = {r.store_id: r.distribution_zone for r in model["dim_stores"].collect()}
    products = {r.product_id for r in model["dim_products"].collect()}
    assert sorted(map(tuple, store_transfers_job(spark, source).collect())) == sorted(unit_by_unit(stock, products, zones))
