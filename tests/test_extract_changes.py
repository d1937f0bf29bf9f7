"""Changes between two extracts: what they are, and that they rebuild the later one."""

from collections import Counter

import pytest

from mercato.plans.extract_changes import apply_changes, changed_rows, changes, extract_changes
from mercato.sources.tables import LayerStore

SCHEMA = "id long, name string, row string"
BEFORE = [(1, "a", None), (2, "a", "x"), (2, "b", "x"), (3, "c", ""), (4, "d", "d"), (4, "d", "d"), (5, None, None), (None, "n", "n"), (7, "A", " ")]
AFTER = [(1, "a", None), (2, "b", "x"), (2, "a", "x"), (3, "c", None), (4, "d", "d"), (5, None, None), (6, "f", "f"), (6, "f", "f"), (None, "n", "m")]


@pytest.fixture
def extracts(spark):
    return spark.createDataFrame(BEFORE, SCHEMA), spark.createDataFrame(AFTER, SCHEMA)


def test_changes_by_id(extracts):
    found = {tuple(r) for r in changes(changed_rows(*extracts)).collect()}
    assert found == {(3, "changed", 1, 1), (4, "changed", 2, 1), (6, "added", 0, 2), (7, "removed", 1, 0), (None, "changed", 1, 1)}


def test_written_changes_turn_the_earlier_extract_into_the_later(spark, extracts, tmp_path):
    before, after = extracts
    store = LayerStore(spark, str(tmp_path))
    found = extract_changes(spark, {"t": before}, {"t": after}, store)
    assert found.columns == ["table_name", "row_id", "change", "rows_before", "rows_after"] and found.count() == 5
    assert Counter(map(tuple, apply_changes(before, store.read("t")).collect())) == Counter(AFTER)


def test_same_and_empty_extracts(extracts):
    before, after = extracts
    assert changed_rows(before, before).count() == 0
    assert changed_rows(before.limit(0), after.limit(0)).count() == 0
    assert {r.change for r in changes(changed_rows(before.limit(0), after)).collect()} == {"added"}


def test_rows_are_shuffled_once(spark, tmp_path):
    for name, rows in (("before", BEFORE), ("after", AFTER)):
        spark.createDataFrame(rows, SCHEMA).write.parquet(str(tmp_path / name))
    found = changed_rows(*(spark.read.parquet(str(tmp_path / name)) for name in ("before", "after")))
    assert found._jdf.queryExecution().sparkPlan().toString().count("Join") == 0
    assert found._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1
