"""CSV exports with a header row, read back with a declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def write_csv(df: DataFrame, path: str, rows_per_file: int = 1_000_000) -> None:
    """Replace a UTF-8 CSV folder with a header; fields are quoted with double quotes when needed.

    Empty text is written as an empty field, so it reads back as null, as
    empty CSV fields do.  Leading and trailing white space is kept (the CSV
    writer trims it by default, which would alter padded values).  A file holds at
    most ``rows_per_file`` rows, as each is read back by one task.
    """
    (
        df.write.mode("overwrite").option("header", True).option("quote", '"').option("escape", '"')
        .option("emptyValue", "").option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False).option("encoding", "UTF-8")
        .option("maxRecordsPerFile", rows_per_file).csv(path)
    )


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a CSV folder with its declared schema (no inference pass).

    Text may hold line breaks, so a file is read by one task; :func:`write_csv`
    bounds the rows of a file.  A value that does not fit its declared type (an
    id that is not a number) stops the read instead of becoming a silent null.
    """
    return (
        spark.read.schema(schema).option("header", True).option("quote", '"').option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
        .option("multiLine", True).option("mode", "FAILFAST").option("encoding", "UTF-8").csv(path)
    )
