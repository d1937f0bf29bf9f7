"""Daily unit sales ahead, per store country and product category.

The forecast of a day is the mean of the same weekday in earlier weeks, where
older weeks weigh less.  How fast they fade is chosen per group: every memory is
tried on earlier spells whose outcome is known, and the one with the smallest
squared error is taken.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mercato.operators import table_max
from mercato.plans import gold
from mercato.session import new_work_dir
from mercato.sources.tables import LayerStore

HORIZON_DAYS = 14
# Weeks after which a week's weight has halved, and the number of earlier spells that they are tried on.
MEMORIES = (1, 2, 4, 8, 16, 52)
TRIALS = 4

_GROUP = ["country", "category"]


def daily_units(lines: DataFrame) -> DataFrame:
    """Units per country, category and day from lines where all three are known."""
    known = lines.dropna(subset=[*_GROUP, "sale_date"])
    return known.groupBy(*_GROUP, F.col("sale_date").alias("day")).agg(F.sum("quantity").cast("bigint").alias("units"))


def weekday_means(daily: DataFrame, latest: Column, backs: list[int]) -> DataFrame:
    """For each group, cutoff (``back`` days before ``latest``) and day of the week: the mean by memory.

    ``phase`` counts the days from the last such weekday to the cutoff.  Days
    without sales count as zero from the group's first day on.
    """
    age = F.datediff(latest, F.col("day")) - F.col("back")
    seen = daily.withColumn("back", F.explode(F.array(*map(F.lit, backs)))).withColumn("age", age).where("age >= 0")
    first = F.max("age").over(Window.partitionBy(*_GROUP, "back"))
    seen = seen.withColumn("phase", F.col("age") % 7).withColumn("weeks", F.floor((first - F.col("phase")) / 7) + 1)
    fade = lambda memory: 0.5 ** (1 / memory)
    means = [
        F.sum(F.col("units") * F.pow(F.lit(fade(m)), F.floor(F.col("age") / 7))) * (1 - fade(m)) / (1 - F.pow(F.lit(fade(m)), F.max("weeks")))
        for m in MEMORIES
    ]
    means = [F.greatest(mean, F.lit(0.0)) for mean in means]
    return seen.groupBy(*_GROUP, "back", "phase").agg(F.array(*means).alias("means"))


def demand_forecast(daily: DataFrame, horizon: int = HORIZON_DAYS) -> DataFrame:
    """Known units and forecasts of each group from ``horizon`` days before the latest day to as many after it.

    Forecasts of known days use nothing later than the day before the first of
    them.  Groups without sales up to then are left out.  ``daily`` is read
    several times and should be a written table.
    """
    latest = table_max(daily, "day")
    cutoffs = [horizon, 0]
    backs = [horizon * k for k in range(TRIALS + 2)]
    means = weekday_means(daily, latest, backs)
    # Each group has all cutoffs and the days after them, also where a weekday had no sales yet.
    groups = daily.groupBy(*_GROUP).agg(F.min("day").alias("first")).where(F.col("first") <= F.date_sub(latest, horizon)).drop("first")
    spells = groups.withColumn("back", F.explode(F.array(*map(F.lit, backs)))).withColumn("ahead", F.explode(F.sequence(F.lit(1), F.lit(horizon))))
    spells = spells.withColumn("phase", F.pmod(-F.col("ahead"), F.lit(7))).withColumn("day", F.date_add(latest, F.col("ahead") - F.col("back")))
    nothing = F.array_repeat(F.lit(0.0), len(MEMORIES))
    spells = spells.join(means, [*_GROUP, "back", "phase"], "left").withColumn("means", F.coalesce("means", nothing))
    units = F.when(F.col("back") > 0, F.coalesce("units", F.lit(0).cast("bigint")))
    spells = spells.join(daily, [*_GROUP, "day"], "left").withColumn("units", units)

    # A trial counts for every cutoff that lies after its spell.
    errors = [F.sum(F.pow(F.col("means")[i] - F.col("units"), 2)) for i in range(len(MEMORIES))]
    trials = spells.where(F.col("back") > 0).withColumn("cutoff", F.explode(F.array(*map(F.lit, cutoffs))))
    trials = trials.where((F.col("back") >= F.col("cutoff") + horizon) & (F.col("back") <= F.col("cutoff") + TRIALS * horizon))
    scored = trials.groupBy(*_GROUP, F.col("cutoff").alias("back")).agg(F.array(*errors).alias("errors"))
    best = scored.select(*_GROUP, "back", (F.array_position("errors", F.array_min("errors")) - 1).cast("int").alias("best"))
    chosen = spells.join(best, [*_GROUP, "back"])
    return chosen.select(*_GROUP, "day", "units", F.get("means", F.col("best")).alias("forecast"))


def demand_forecast_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Forecast of the next two weeks, with the last two known ones for comparison."""
    model = gold.written_model(spark, source_dir, persist_sales=False)
    lines = gold.with_group_keys(model["fact_sales"], model["dim_stores"], model["dim_products"])
    return demand_forecast(LayerStore(spark, new_work_dir(spark, "forecast")).write("daily", daily_units(lines)))
