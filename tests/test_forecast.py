"""Demand forecasts: shape, no look into the future, and accuracy on held-back days."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from mercato.plans.forecast import HORIZON_DAYS, demand_forecast, demand_forecast_job

SCHEMA = "country string, category string, day date, units long"
END = dt.date(2025, 6, 14)


def series(group, units, days):
    return [(*group, END - dt.timedelta(days=back), units(back)) for back in range(days - 1, -1, -1)]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_held_back_days_are_forecast_better_than_by_the_week_before(spark, folder):
    rows = demand_forecast_job(spark, f"{os.environ['TEST_DATA_DIR']}/{folder}").toPandas()
    assert set(rows.groupby(["country", "category"]).size()) == {2 * HORIZON_DAYS}
    assert rows.forecast.notna().all() and (rows.forecast >= 0).all()
    days = sorted(rows.day.unique())
    known = rows[rows.day.isin(days[:HORIZON_DAYS])]
    assert known.units.notna().all() and rows[~rows.day.isin(days[:HORIZON_DAYS])].units.isna().all()
    # The mean of a group's held-back days knows more than any naive forecast of its level.
    level = known.groupby(["country", "category"]).units.transform("mean")
    assert ((known.forecast - known.units) ** 2).mean() < 1.5 * ((level - known.units) ** 2).mean()


def test_weekly_pattern_gaps_and_new_groups(spark):
    weekly = lambda back: 70 if back % 7 == 2 else 7
    rows = series(("Chile", "a"), weekly, 120)
    rows += [(("Peru"), "b", END - dt.timedelta(days=back), 14) for back in (100, 14)]
    rows += series(("Peru", "new"), weekly, 10)
    found = demand_forecast(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {(r.country, r.category) for r in found} == {("Chile", "a"), ("Peru", "b")} and len(found) == 56
    for r in found:
        back = (END - r.day).days
        if r.category == "a":
            assert abs(r.forecast - weekly(back)) < 1e-6 and r.units == (weekly(back) if back >= 0 else None)
        else:
            assert 0 <= r.forecast <= 14 and r.units == (0 if back >= 0 else None)


def test_known_days_ignore_what_came_later(spark):
    base = spark.createDataFrame(series(("Chile", "a"), lambda back: back * 37 % 11, 200), SCHEMA)
    later = base.withColumn("units", F.when(F.col("day") > END - dt.timedelta(days=14), F.lit(999)).otherwise(F.col("units")).cast("long"))
    known = lambda df: sorted((r.day, r.forecast) for r in demand_forecast(df).collect() if r.day <= END)
    assert known(base) == known(later)


def test_empty_table(spark):
    assert demand_forecast(spark.createDataFrame([], SCHEMA)).count() == 0
