"""Purchase probabilities: rows, outcomes, no look into the future, and accuracy on known days."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from mercato.plans import gold
from mercato.plans.purchase_probability import purchase_days, purchase_probability, purchase_probability_job

END = dt.date(2025, 6, 14)
SCHEMA = "member_id long, day date"


def naive_error(known, recent):
    """Squared error of the share of buyers, known afterwards, among recent and among other members."""
    share = known.groupby(known.member_id.isin(recent)).bought.transform("mean")
    return ((share - known.bought) ** 2).mean()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_known_days_are_forecast_better_than_by_recency(spark, folder):
    source = f"{os.environ['TEST_DATA_DIR']}/{folder}"
    found = purchase_probability_job(spark, source).toPandas()
    days = purchase_days(gold.model_for(spark, source)["fact_sales"]).toPandas()
    latest = days.day.max()
    month = dt.timedelta(days=30)
    for as_of in (latest, latest - month):
        assert sorted(found[found.as_of == as_of].member_id) == sorted(days[days.day <= as_of].member_id.unique())
    assert len(found) == found.groupby(["as_of", "member_id"]).ngroups and found.probability.between(0, 1).all()
    assert found[found.as_of == latest].bought.isna().all()
    known = found[found.as_of < latest].copy()
    later = set(days[days.day > latest - month].member_id)
    assert (known.bought == known.member_id.isin(later)).all()
    known["bought"] = known.bought.astype(float)
    recent = days[(days.day <= latest - month) & (days.day > latest - 2 * month)].member_id
    assert ((known.probability - known.bought) ** 2).mean() < 0.9 * naive_error(known, recent)


def test_known_days_ignore_what_came_later(spark):
    rows = [(m, END - dt.timedelta(days=back)) for m in range(40) for back in range(m % 7, 300, 5 + m)] + [(99, END)]
    base = spark.createDataFrame(rows, SCHEMA)
    other = base.where((F.col("day") <= END - dt.timedelta(days=30)) | (F.col("member_id") == 99))
    known = lambda df: sorted((r.member_id, r.probability) for r in purchase_probability(df).where(F.col("as_of") < END).collect())
    assert known(base) == known(other)


def test_single_day_and_empty_table(spark):
    assert [tuple(r) for r in purchase_probability(spark.createDataFrame([(1, END)], SCHEMA)).collect()] == [(END, 1, 0.5, None)]
    assert purchase_probability(spark.createDataFrame([], SCHEMA)).count() == 0
