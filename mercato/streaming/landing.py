"""Incremental landing of sales files into bronze with Structured Streaming.

The file source records every file it has taken in the checkpoint, and the
file sink commits each micro-batch's files to its own metadata log, so a
stopped and restarted stream neither loses nor repeats a file: readers of
the bronze folder see exactly the committed files.  Rows are appended
unchanged, with the source system and the micro-batch's processing time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from mercato.schemas import RAW_SCHEMAS


def sales_file_stream(spark: SparkSession, input_dir: str, max_files_per_trigger: int | None = None,
                      file_format: str = "parquet") -> DataFrame:
    """Sales lines of the files arriving in ``input_dir``, with the declared raw schema."""
    reader = spark.readStream.schema(RAW_SCHEMAS["pos_transactions"]).format(file_format)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.load(input_dir)


def land_stream(stream: DataFrame, bronze_dir: str, checkpoint_dir: str, source_system: str,
                available_now: bool = True) -> StreamingQuery:
    """Start appending the stream to ``bronze_dir``; progress lives in ``checkpoint_dir``.

    With ``available_now`` the query processes everything that has arrived
    (in as many micro-batches as the source's rate limit needs) and stops;
    otherwise it keeps running on a one-minute trigger.
    """
    out = stream.withColumns({
        "source_system": F.lit(source_system),
        "ingestion_timestamp": F.current_timestamp(),
    })
    writer = (
        out.writeStream.format("parquet").outputMode("append")
        .option("path", bronze_dir).option("checkpointLocation", checkpoint_dir)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def run_until_caught_up(query: StreamingQuery) -> None:
    """Wait for an available-now query to finish, raising its error if it failed."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def read_landed(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Committed bronze rows (the sink's metadata log hides files of unfinished batches)."""
    cols = [f.name for f in RAW_SCHEMAS["pos_transactions"].fields]
    return spark.read.parquet(bronze_dir).select(*cols, "source_system", "ingestion_timestamp")
