"""Web traffic: visitor sessions and how many of them end in a purchase."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mercato.functions import safe_ratio
from mercato.sources.tables import source_path

SESSION_GAP_MINUTES = 30


def visitor_sessions(events: DataFrame, gap_minutes: int = SESSION_GAP_MINUTES) -> DataFrame:
    """Sessions of every user: ``user_id``, ``visit_date``, ``converted``.

    A session goes on while each event comes at most ``gap_minutes`` after the
    one before.  Events of a user in one interval of that length always belong
    together, so they are first combined in a plain aggregate: however active a
    user is, only one row per interval is put in order.
    """
    gap = gap_minutes * 60_000_000
    epoch = F.lit("1970-01-01").cast("timestamp_ntz")
    marks = (
        events.where("ts is not null and user_id is not null")
        .select(
            "user_id", F.timestamp_diff("MICROSECOND", epoch, F.col("ts").cast("timestamp_ntz")).alias("at"),
            F.coalesce(F.col("event_type") == "purchase", F.lit(False)).alias("bought"),
        )
        .groupBy("user_id", (F.col("at") - F.pmod("at", F.lit(gap))).alias("interval"))
        .agg(F.min("at").alias("first"), F.max("at").alias("last"), F.max("bought").alias("bought"))
    )
    in_order = Window.partitionBy("user_id").orderBy("interval")
    before = F.lag("last").over(in_order)
    opens = F.when(before.isNull() | (F.col("first") - before > gap), 1).otherwise(0)
    numbered = marks.withColumn("opens", opens).withColumn("session", F.sum("opens").over(in_order))
    start = F.date_add(F.lit("1970-01-01").cast("date"), F.floor(F.min("first") / 86_400_000_000).cast("int"))
    return numbered.groupBy("user_id", "session").agg(start.alias("visit_date"), F.max("bought").alias("converted")).drop("session")


def web_conversion(events: DataFrame) -> DataFrame:
    """Per day: sessions begun, their visitors, sessions with a purchase and the share of these."""
    daily = visitor_sessions(events).groupBy("visit_date").agg(
        F.count("*").alias("sessions"), F.count_distinct("user_id").alias("visitors"), F.count_if("converted").alias("converted"),
    )
    return daily.withColumn("conversion_rate", safe_ratio(F.col("converted"), F.col("sessions")))


def web_conversion_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily conversion rate of the web traffic."""
    return web_conversion(spark.read.parquet(source_path(source_dir, "events")))
