"""How likely each member is to buy soon, for campaigns.

A member's interest is the number of days with a purchase, where older days weigh
less.  The probability is the share of buyers among members of about the same
interest in earlier spells whose outcome was known.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mercato.config import DEFAULT_RULES
from mercato.operators import table_max
from mercato.plans import gold
from mercato.session import new_work_dir
from mercato.sources.tables import LayerStore

HORIZON_DAYS = 30
# Days after which a purchase counts half, and the number of earlier spells to learn from.
HALF_LIFE = 90
TRIALS = 4
# Interest below this counts as this much.
LEAST_INTEREST = 1 / 64
# A level's share is mixed with that of all members as if it had so many members more.
PRIOR_MEMBERS = 10


def purchase_days(sales_fact: DataFrame, anonymous_member_id: int = DEFAULT_RULES.anonymous_member_id) -> DataFrame:
    """The days on which each identified member bought."""
    dated = sales_fact.where((F.col("member_id") != anonymous_member_id) & F.col("sale_date").isNotNull())
    return dated.select("member_id", F.col("sale_date").alias("day")).distinct()


def purchase_probability(days: DataFrame, horizon: int = HORIZON_DAYS) -> DataFrame:
    """Probability that a member buys in the ``horizon`` days after ``as_of``.

    ``as_of`` is the latest day, and the one ``horizon`` days before it, for
    which ``bought`` tells what happened.  Members without a purchase up to then
    are left out, and nothing later is used.  Without any earlier spell to learn
    from, the probability is one half.  ``days`` is read twice and should be a
    written table.
    """
    latest = table_max(days, "day")
    age, backs = F.col("age"), [horizon * k for k in range(TRIALS + 2)]
    spell = lambda back: F.struct(
        F.lit(back).alias("back"),
        F.sum(F.when(age >= back, F.pow(F.lit(0.5), (age - back) / HALF_LIFE))).alias("interest"),
        F.max((age < back) & (age >= back - horizon)).alias("bought"),
    )
    members = days.withColumn("age", F.datediff(latest, "day")).groupBy("member_id").agg(F.array(*map(spell, backs)).alias("spells"))
    spells = members.select("member_id", F.inline("spells")).where("interest is not null")
    spells = spells.withColumn("level", F.round(2 * F.log2(F.greatest("interest", F.lit(LEAST_INTEREST)))).cast("int"))

    # Spells that ended by the cutoff, counted by level; there are a few dozen levels.
    learned = spells.withColumn("cutoff", F.explode(F.array(F.lit(horizon), F.lit(0))))
    learned = learned.where((F.col("back") >= F.col("cutoff") + horizon) & (F.col("back") <= F.col("cutoff") + TRIALS * horizon))
    levels = learned.groupBy(F.col("cutoff").alias("back"), "level").agg(F.count_if("bought").alias("buyers"), F.count("*").alias("members"))
    everyone = Window.partitionBy("back")
    levels = levels.withColumn("overall", F.sum("buyers").over(everyone) / F.sum("members").over(everyone))
    share = (F.col("buyers") + PRIOR_MEMBERS * F.col("overall")) / (F.col("members") + PRIOR_MEMBERS)
    shares = levels.select("back", "level", share.alias("share"))
    overall = levels.groupBy("back").agg(F.max("overall").alias("overall"))

    wanted = spells.where(F.col("back") <= horizon).join(shares, ["back", "level"], "left").join(overall, "back", "left")
    return wanted.select(
        F.date_sub(latest, F.col("back")).alias("as_of"), "member_id",
        F.coalesce("share", "overall", F.lit(0.5)).alias("probability"),
        F.when(F.col("back") > 0, F.col("bought")).alias("bought"),
    )


def purchase_probability_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Probabilities for the next 30 days, with those of the last 30 known ones for comparison."""
    sales = gold.written_model(spark, source_dir, persist_sales=False)["fact_sales"]
    return purchase_probability(LayerStore(spark, new_work_dir(spark, "purchases")).write("days", purchase_days(sales)))
