"""Layers that a job has written, found again by later jobs on the same source files.

Reports and checks read these tables instead of building them anew.  A layer is
found only within the Spark application that wrote it, for the same rules, and
as long as no source file was added, removed or rewritten.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from mercato.config import DEFAULT_RULES, SOURCE_TABLES, RetailRules
from mercato.sources.tables import LayerStore, source_path

_folders: dict[tuple[str, ...], str] = {}


def source_state(spark: SparkSession, source_dir: str) -> str:
    """A digest of the names, sizes and times of all source files; reads none of them."""
    files = (
        spark.read.format("binaryFile").option("recursiveFileLookup", "true")
        .load(source_path(source_dir, f"{{{','.join(SOURCE_TABLES)}}}"))
    )
    file = F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)")
    return str(files.agg(F.count("*"), F.sum(file)).first())


class WrittenLayers:
    """The written layers of the source export at ``source_dir`` as it is now.

    Create it before reading the source: tables built from files that change
    meanwhile are then never taken for those of the new files.
    """

    def __init__(self, spark: SparkSession, source_dir: str, rules: RetailRules = DEFAULT_RULES):
        self.spark = spark
        self.state = (spark.sparkContext.applicationId, source_dir, source_state(spark, source_dir), repr(rules))

    def add(self, layer: str, store: LayerStore) -> None:
        """Name the folder of a finished layer."""
        _folders[(*self.state, layer)] = store.root

    def find(self, layer: str, tables: Sequence[str]) -> LayerStore | None:
        """The layer if it was written and still holds all of ``tables``."""
        root = _folders.get((*self.state, layer))
        store = LayerStore(self.spark, root) if root else None
        return store if store and all(store.exists(t) for t in tables) else None
