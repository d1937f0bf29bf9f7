"""Reports and checks read layers that were written from the same source files."""

import os

from mercato.config import SOURCE_TABLES
from mercato.sources.tables import LayerStore, read_source, source_path
from mercato.sources.written import WrittenLayers


def export(spark, folder):
    """A copy of the source tables that the test may change."""
    for table in SOURCE_TABLES:
        read_source(spark, f"{os.environ['TEST_DATA_DIR']}/sf0.001", table).write.parquet(source_path(folder, table))
    return folder


def rows(df):
    return sorted(df.collect(), key=repr)


def test_layer_without_one_of_its_tables_is_not_used(spark, sf0001, tmp_path):
    layers, store = WrittenLayers(spark, sf0001), LayerStore(spark, str(tmp_path / "part"))
    store.write("a", spark.range(3))
    layers.add("part", store)
    assert layers.find("part", ["a"]).read("a").count() == 3
    assert layers.find("part", ["a", "b"]) is None and layers.find("other", []) is None
