"""The sales fact and the daily KPIs, kept up to date from new sales lines alone.

Each load adds files and rewrites none.  A refreshed model holds, by load and
sale date:

* ``fact_sales``: the load's lines of the sales fact;
* ``daily``: the KPI rows of the days that the load changed.  The latest load
  that wrote a day has its valid rows;
* ``loads``: the log of loads taken in.  A load counts once it is in there.

A late line changes its own day and the comparison a week later, so a load
writes those days only.  Sums are added to the known ones; of earlier lines only
the sale ids of the same days are read, to count distinct transactions.  Stores and products are looked up when a line arrives;
after a change of their country or category, build the model anew.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.config import DEFAULT_RULES, RetailRules
from mercato.functions.parse import MONEY_TYPE
from mercato.operators import group_aggregate
from mercato.plans import gold
from mercato.plans.silver import silver_products, silver_sales, silver_stores
from mercato.sources.commits import CommitLog

_KEYS = list(gold.DAILY_KEYS)
_SUMS = {"net_sales": MONEY_TYPE, "units": "bigint", "transactions": "bigint", "discount_total": MONEY_TYPE, "gross": MONEY_TYPE}
_DAILY = (
    "sale_date date, country string, channel string, category string, net_sales decimal(18,2), units bigint, "
    "transactions bigint, discount_total decimal(18,2), gross decimal(18,2), avg_ticket double, discount_rate double, "
    "prior_week_net decimal(18,2), week_change double"
)
_FACT = (
    "sale_id bigint, member_id bigint, store_id bigint, product_id bigint, sale_date date, sale_time string, "
    "quantity bigint, unit_price decimal(18,2), discount decimal(18,2), gross decimal(18,2), net decimal(18,2), "
    "has_discount boolean, payment_type string, channel string"
)


class RefreshedSales:
    """A written sales model under ``root`` that takes in loads of raw sales lines.

    ``masters`` gives the raw tables ``product_master``, ``store_master`` and
    ``loyalty_members`` by name.  One writer at a time.
    """

    def __init__(self, spark: SparkSession, root: str, masters, rules: RetailRules = DEFAULT_RULES):
        self.spark, self.root, self.masters, self.rules = spark, root.rstrip("/"), masters, rules
        self.loads = CommitLog(spark, f"{self.root}/loads")

    def fact_sales(self, after: int | None = None) -> DataFrame:
        """The sales fact, now or after the first ``after`` loads; a filter on ``sale_date`` prunes its files."""
        return self._read("fact_sales", _FACT, [f"load={e.folder}" for e in self.loads.entries()[:after]])

    def daily_sales(self, after: int | None = None) -> DataFrame:
        """The daily KPI table, now or after the first ``after`` loads."""
        return self._days(self._latest(after))

    def take_in(self, load_id: str, lines: DataFrame) -> bool:
        """Add one load of raw sales lines; False when it was taken in before.

        The result does not depend on how lines are split into loads.  A load
        that stops halfway leaves nothing behind that counts: take it in again.
        """
        entries = self.loads.entries()
        if any(e.source_id == load_id for e in entries):
            return False
        folder = self.loads.new_folder()
        products, stores, members = (self.masters[t] for t in ("product_master", "store_master", "loyalty_members"))
        self._write("fact_sales", folder, gold.fact_sales(silver_sales(lines, members), products, stores))
        fact = self._read("fact_sales", _FACT, [f"load={folder}"])
        group = lambda lines: gold.with_group_keys(lines, silver_stores(stores), silver_products(products)).dropna(subset=_KEYS)
        days = {r[0] for r in group(fact).select("sale_date").distinct().collect()}
        earlier = self.fact_sales().where(F.col("sale_date").isin(list(days)))
        changed = self._write_days(group(fact), group(earlier), days, folder)
        self.loads.commit(load_id, folder, changed)
        return True

    def _write_days(self, lines: DataFrame, earlier: DataFrame, days: set[dt.date], folder: str) -> list[str]:
        """Write the KPI rows of all days that the load changes; returns those days."""
        latest, week = self._latest(None), dt.timedelta(days=self.rules.prior_period_days)
        # The comparison also changes a week after a day with new lines.
        changed = days | {day for day in latest if day - week in days}
        near = {day: own for day, own in latest.items() if day in changed or day + week in changed}
        new = group_aggregate(lines, _KEYS, *gold.daily_sums().values())
        sales = lines.select(*_KEYS, "sale_id").distinct().join(earlier, [*_KEYS, "sale_id"], "left_anti")
        transactions = sales.groupBy(*_KEYS).agg(F.count("*").alias("transactions"))
        parts = [self._days(near).select(*_KEYS, *_SUMS), new, transactions]
        totals = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts).groupBy(*_KEYS).agg(
            *(F.coalesce(F.sum(c), F.lit(0)).cast(kind).alias(c) for c, kind in _SUMS.items())
        )
        compared = gold.compared_days(totals, self.rules)
        self._write("daily", folder, compared.where(F.col("sale_date").isin(list(changed))))
        return sorted(map(str, changed))

    def _latest(self, after: int | None) -> dict[dt.date, str]:
        """For each day the load that wrote its valid KPI rows."""
        return {dt.date.fromisoformat(day): e.folder for e in self.loads.entries()[:after] for day in e.parts}

    def _days(self, loads: dict[dt.date, str]) -> DataFrame:
        return self._read("daily", _DAILY, [f"load={own}/sale_date={day}" for day, own in sorted(loads.items())])

    def _write(self, table: str, folder: str, rows: DataFrame) -> None:
        # Rebalancing gives each day few files and splits a day that is too large for one task.
        rows.hint("rebalance", "sale_date").write.partitionBy("sale_date").parquet(f"{self.root}/{table}/load={folder}")

    def _read(self, table: str, schema: str, parts: list[str]) -> DataFrame:
        if not parts:
            return self.spark.createDataFrame([], schema)
        root = f"{self.root}/{table}"
        found = self.spark.read.schema(f"{schema}, load string").option("basePath", root).parquet(*(f"{root}/{p}" for p in parts))
        return found.select(*(column.split()[0] for column in schema.split(", ")))


def daily_sales_changes(model: RefreshedSales, since: int) -> DataFrame:
    """The daily KPI table now, with each row's net sales after the first ``since`` loads (``previous_net``)."""
    before = model.daily_sales(since).select(*_KEYS, F.col("net_sales").alias("previous_net"))
    return model.daily_sales().join(before, _KEYS, "left")
