"""Product versions on small made-up extracts."""

import datetime as dt
import random
from decimal import Decimal

import pytest

from mercato.plans.product_history import ATTRIBUTES, ProductHistory, with_version

SCHEMA = "product_id long, supplier_id long, category string, list_price decimal(18,2), is_active boolean, unit string"


def brute_force(extracts):
    """Longest runs of equal values over successive extracts, per product."""
    days = [day for day, _ in extracts]
    out = []
    for product in {r[0] for _, rows in extracts for r in rows if r[0] is not None}:
        values = [next((r[1:5] for r in rows if r[0] == product), "gone") for _, rows in extracts]
        start = 0
        for i in range(1, len(days) + 1):
            if i == len(days) or values[i] != values[start]:
                if values[start] != "gone":
                    end = days[i] if i < len(days) else None
                    out.append((product, *values[start], days[start], end, end is None))
                start = i
    return sorted(out, key=str)


def found(history):
    rows = history.versions().collect()
    return sorted(((*(r[c] for c in ("product_id", *ATTRIBUTES)), str(r.valid_from), r.valid_to and str(r.valid_to), r.is_current) for r in rows), key=str)


def test_versions_equal_brute_force(spark, tmp_path):
    pick = random.Random(5)
    price = lambda: pick.choice([None, None, Decimal("9.90"), Decimal("12.00")])
    extracts = []
    for day in range(1, 7):
        products = [p for p in range(12) if pick.random() < 0.8]
        rows = [(p, pick.choice([None, 1]), pick.choice(["a", "a", None]), price(), True, pick.choice("xy")) for p in products]
        extracts.append((f"2025-06-{day:02d}", rows + [(None, 1, "a", None, True, "x")]))
    history = ProductHistory(spark, str(tmp_path / "history"))
    assert found(history) == []
    for n, (day, rows) in enumerate(extracts, 1):
        closed = set(history.versions().where("valid_to is not null").inputFiles()) if n > 1 else set()
        frame = spark.createDataFrame(rows, SCHEMA)
        assert history.take_in(day, day, frame) and not history.take_in(day, day, frame)
        assert found(history) == brute_force(extracts[:n])
        kept = {f for f in history.versions().inputFiles() if "/closed/" in f}
        assert {f for f in closed if "/closed/" in f} <= kept
    with pytest.raises(ValueError):
        history.take_in("late", "2025-06-03", frame)


def test_all_null_attributes_are_a_version(spark, tmp_path):
    history = ProductHistory(spark, str(tmp_path / "history"))
    bare = spark.createDataFrame([(1, None, None, None, None, None)], SCHEMA)
    history.take_in("a", "2025-06-01", bare)
    history.take_in("b", "2025-06-02", bare)
    history.take_in("c", "2025-06-03", bare.limit(0))
    history.take_in("d", "2025-06-04", bare)
    assert [r[5:] for r in found(history)] == [("2025-06-01", "2025-06-03", False), ("2025-06-04", None, True)]


def test_a_stopped_extract_changes_nothing(spark, tmp_path, monkeypatch):
    history = ProductHistory(spark, str(tmp_path / "history"))
    first = spark.createDataFrame([(1, 1, "a", None, True, "x")], SCHEMA)
    history.take_in("a", "2025-06-01", first)
    before = found(history)
    with monkeypatch.context() as broken:
        broken.setattr(history.extracts, "commit", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            history.take_in("b", "2025-06-02", first.limit(0))
    assert found(history) == before
    history.take_in("b", "2025-06-02", first.limit(0))
    assert found(history) == [(1, 1, "a", None, True, "2025-06-01", "2025-06-02", False)]


def test_sales_get_the_attributes_of_their_time(spark, tmp_path):
    history = ProductHistory(spark, str(tmp_path / "history"))
    for day, category in (("2025-06-01", "a"), ("2025-06-03", "b")):
        history.take_in(day, day, spark.createDataFrame([(1, 1, category, None, True, "x")], SCHEMA))
    dates = [None, "2025-05-31", "2025-06-01", "2025-06-02", "2025-06-03", "2025-07-01"]
    sales = spark.createDataFrame([(1, i, d and dt.date.fromisoformat(d)) for i, d in enumerate(dates)], "product_id long, line int, sale_date date")
    got = {r.line: r.category for r in with_version(sales, history.versions()).collect()}
    assert got == {0: None, 1: None, 2: "a", 3: "a", 4: "b", 5: "b"}
