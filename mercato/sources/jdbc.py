"""Relational sources and staging over JDBC.

Extracts read a table in parallel: the key's bounds come from a pushed-down
``min``/``max`` query and the key range is split over ``num_partitions``
concurrent queries.  Loads replace each table and read its row count back
from the database.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession

from mercato.schemas import RAW_SCHEMAS


class MissingCredentialError(RuntimeError):
    """The database password (or URL) is not configured."""


class JdbcSource:
    """A source database reached over JDBC; tables are named in lower case."""

    def __init__(self, spark: SparkSession, url: str | None, user: str | None, password: str | None,
                 driver: str | None = None, num_partitions: int = 8):
        self.spark = spark
        self.url, self.user, self.password, self.driver = url, user, password, driver
        self.num_partitions = num_partitions

    @classmethod
    def from_environment(cls, spark: SparkSession, prefix: str = "RETAIL_DB_",
                         env: Mapping[str, str] | None = None, **kwargs) -> "JdbcSource":
        """Credentials from ``<prefix>URL``, ``<prefix>USER`` and ``<prefix>PASSWORD``."""
        env = os.environ if env is None else env
        return cls(spark, env.get(f"{prefix}URL"), env.get(f"{prefix}USER"), env.get(f"{prefix}PASSWORD"),
                   env.get(f"{prefix}DRIVER"), **kwargs)

    def check_credentials(self) -> None:
        if not self.url:
            raise MissingCredentialError("database URL is not configured")
        if not self.password:
            raise MissingCredentialError("database password is not configured")

    def properties(self) -> dict[str, str]:
        props = {"user": self.user or "", "password": self.password or ""}
        if self.driver:
            props["driver"] = self.driver
        return props

    def _bounds(self, table: str, key: str) -> tuple[int | None, int | None]:
        q = f"SELECT MIN({key}) AS lo, MAX({key}) AS hi FROM {table.lower()}"
        row = self.spark.read.jdbc(self.url, f"({q}) bounds", properties=self.properties()).first()
        return row[0], row[1]

    def __getitem__(self, table: str) -> DataFrame:
        """Full-table extract, split on the table's first (key) column."""
        self.check_credentials()
        key = RAW_SCHEMAS[table].fields[0].name if table in RAW_SCHEMAS else None
        if key is None:
            return self.spark.read.jdbc(self.url, table.lower(), properties=self.properties())
        lo, hi = self._bounds(table, key)
        if lo is None:
            return self.spark.read.jdbc(self.url, table.lower(), properties=self.properties())
        return self.spark.read.jdbc(
            self.url, table.lower(), column=key, lowerBound=int(lo), upperBound=int(hi) + 1,
            numPartitions=self.num_partitions, properties=self.properties(),
        )

    def count(self, table: str) -> int:
        q = f"SELECT COUNT(*) AS n FROM {table.lower()}"
        return int(self.spark.read.jdbc(self.url, f"({q}) counted", properties=self.properties()).first()[0])


def load_tables(spark: SparkSession, db: JdbcSource, tables: Mapping[str, DataFrame | None],
                order: Iterable[str] | None = None) -> DataFrame:
    """Replace each table in the database under its lower-case name; count rows back.

    Every input must exist before anything is written: a missing one is an
    error and nothing is loaded.  A rerun replaces the tables, so counts
    never double.
    """
    db.check_credentials()
    names = list(order or tables)
    missing = [n for n in names if tables.get(n) is None]
    if missing:
        raise FileNotFoundError(f"missing source tables, nothing loaded: {', '.join(missing)}")
    for name in names:
        tables[name].write.jdbc(db.url, name.lower(), mode="overwrite", properties=db.properties())
    rows = [(name, db.count(name)) for name in names]
    return spark.createDataFrame(rows, "table_name string, row_count bigint")
