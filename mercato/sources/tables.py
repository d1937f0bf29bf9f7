"""Reading source tables and reading/writing layer tables."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.utils import AnalysisException

from mercato.schemas import RAW_SCHEMAS


def source_path(source_dir: str, table: str) -> str:
    """Location of a source table exported as Parquet."""
    return f"{source_dir.rstrip('/')}/{table}.parquet"


def read_source(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    """Read a raw source table and conform it to its declared schema.

    Columns are selected by name, so a projection later in the plan still
    prunes the Parquet scan.
    """
    df = spark.read.parquet(source_path(source_dir, table))
    schema = RAW_SCHEMAS[table]
    return df.select(
        *[
            (F.col(f.name) if df.schema[f.name].dataType == f.dataType else F.col(f.name).cast(f.dataType)).alias(f.name)
            for f in schema.fields
        ]
    )


class SourceTables:
    """The raw tables of one source export, read lazily by name."""

    def __init__(self, spark: SparkSession, source_dir: str):
        self.spark = spark
        self.source_dir = source_dir
        self._cache: dict[str, DataFrame] = {}

    def __getitem__(self, table: str) -> DataFrame:
        if table not in self._cache:
            self._cache[table] = read_source(self.spark, self.source_dir, table)
        return self._cache[table]

    def exists(self, table: str) -> bool:
        return table_exists(self.spark, source_path(self.source_dir, table))


def write_table(df: DataFrame, path: str) -> None:
    """Replace the table at ``path`` whole (overwrite), in a codec that takes a third less space than the default."""
    df.write.mode("overwrite").option("compression", "zstd").parquet(path)


def read_table(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def table_exists(spark: SparkSession, path: str, schema: StructType | None = None) -> bool:
    """True when a readable table is at ``path`` (only the schema is resolved).

    With a known ``schema`` a table without any file counts too.
    """
    try:
        (spark.read.schema(schema) if schema else spark.read).parquet(path).schema
        return True
    except AnalysisException:
        return False


class LayerStore:
    """Tables of one layer (silver, gold, results...) under a root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def write(self, name: str, df: DataFrame) -> DataFrame:
        """Replace table ``name`` and return it read back from storage.

        Reading back cuts the lineage, so later stages start from the
        written files instead of recomputing the plan.
        """
        write_table(df, self.path(name))
        return self.read(name)

    def write_counted(self, name: str, df: DataFrame) -> tuple[DataFrame, int]:
        """Like :meth:`write`, also returning the rows written (observed during the write)."""
        obs = Observation(f"rows_{name}")
        write_table(df.observe(obs, F.count(F.lit(1)).alias("rows")), self.path(name))
        return self.read(name), int(obs.get["rows"])

    def write_many(self, tables: dict[str, DataFrame], parallelism: int = 8) -> dict[str, tuple[DataFrame, int]]:
        """Write independent tables as concurrent Spark jobs; return each read back with its rows.

        Small tables need few tasks each, so running their jobs side by side
        keeps the cluster busy instead of paying each job's latency in turn.
        """
        with ThreadPoolExecutor(max_workers=max(1, min(parallelism, len(tables)))) as pool:
            futures = {name: pool.submit(self.write_counted, name, df) for name, df in tables.items()}
            return {name: f.result() for name, f in futures.items()}

    def read(self, name: str) -> DataFrame:
        return read_table(self.spark, self.path(name))

    def exists(self, name: str) -> bool:
        return table_exists(self.spark, self.path(name))
