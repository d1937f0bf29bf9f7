"""A log of finished changes to a set of written tables.

Data files go to folders of their own and count only once the log names them.
An entry is one small file that appears whole or not at all, so a reader sees
all of a change or nothing of it, and a change that stopped halfway is as if it
had never begun: the next attempt writes to new folders.  One writer at a time.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Row, SparkSession


class CommitLog:
    """Entries of a log under ``path``: ``number`` (from 1), ``source_id``, ``folder`` and ``parts``."""

    SCHEMA = "number long, source_id string, folder string, parts array<string>"

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path
        # An empty log exists from the start; an existing one is left as it is.
        spark.createDataFrame([], self.SCHEMA).write.mode("ignore").parquet(path)

    def entries(self) -> list[Row]:
        """All entries in order; there is one per load, not per row."""
        return sorted(self.spark.read.schema(self.SCHEMA).parquet(self.path).collect())

    def new_folder(self) -> str:
        """A name for the files of the next change."""
        return uuid.uuid4().hex[:12]

    def commit(self, source_id: str, folder: str, parts: Sequence[str] = ()) -> None:
        """Make the files in ``folder`` count; ``parts`` names the pieces that they replace."""
        entry = (len(self.entries()) + 1, source_id, folder, list(parts))
        self.spark.createDataFrame([entry], self.SCHEMA).coalesce(1).write.mode("append").parquet(self.path)
