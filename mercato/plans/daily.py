"""The daily batch: land bronze, build silver and gold, export, check, publish.

Every stage is a plain function, so any scheduler can call it.  All tables
of one run live under a *run area* in the shared folder: ``bronze``,
``silver``, ``gold``, ``results``, ``export``, ``published`` and the run
event log ``history``.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.config import (
    DEFAULT_RULES, GOLD_SOURCES, GOLD_TABLES, SILVER_SOURCES, SILVER_TABLES, SOURCE_TABLES, RetailRules,
)
from mercato.plans import quality
from mercato.plans.gold import GoldModel, model_for, write_gold_layer
from mercato.plans.runs import RunLog
from mercato.plans.silver import SilverTables, write_silver_layer
from mercato.session import new_work_dir
from mercato.sources import bronze
from mercato.sources.export import export_by_month
from mercato.sources.publish import copy_tables, write_manifest
from mercato.sources.tables import LayerStore, SourceTables
from mercato.sources.written import WrittenLayers


@dataclass(frozen=True)
class RunArea:
    """Folders of one deployment of the retail model."""

    root: str

    def path(self, part: str) -> str:
        return f"{self.root.rstrip('/')}/{part}"

    @property
    def bronze(self) -> str:
        return self.path("bronze")

    @property
    def history(self) -> str:
        return self.path("history/run_events")

    @property
    def export(self) -> str:
        return self.path("export/kpi_daily_sales")

    @property
    def published(self) -> str:
        return self.path("published")

    def store(self, layer: str, spark: SparkSession) -> LayerStore:
        return LayerStore(spark, self.path(layer))


def build_layers(spark: SparkSession, source, area: RunArea, rules: RetailRules = DEFAULT_RULES):
    """Write silver then gold from ``source``; return both stores and the row-count reports.

    Tables whose raw data is missing are left out, so checks can report them.
    """
    there = {t for t in SOURCE_TABLES if source.exists(t)}
    silver_tables = [t for t in SILVER_TABLES if there.issuperset(SILVER_SOURCES[t])]
    gold_tables = [t for t in GOLD_TABLES if there.issuperset(GOLD_SOURCES[t])]
    silver_store, gold_store = area.store("silver", spark), area.store("gold", spark)
    silver_rows = write_silver_layer(spark, source, silver_store, silver_tables)
    silver = SilverTables(source)
    silver.use(silver_store, silver_tables)
    model = GoldModel(silver, rules)
    gold_rows = write_gold_layer(spark, model, gold_store, gold_tables)
    return silver_store, gold_store, silver_rows, gold_rows


def checked_layers(spark: SparkSession, source_dir: str) -> tuple[LayerStore, LayerStore]:
    """The silver and gold layers of a source export, built only if no earlier job wrote both."""
    layers = WrittenLayers(spark, source_dir)
    silver, gold = layers.find("silver", SILVER_TABLES), layers.find("gold", GOLD_TABLES)
    if not (silver and gold):
        silver, gold, _, _ = build_layers(spark, SourceTables(spark, source_dir), RunArea(new_work_dir(spark, "layers")))
        layers.add("silver", silver)
        layers.add("gold", gold)
    return silver, gold


def found_tables(spark: SparkSession, source: SourceTables, silver: LayerStore, gold: LayerStore) -> dict:
    """Which expected tables can be read, per layer (bronze means the raw tables).

    The 23 probes only list files and read footers; they run side by side.
    """
    probes = [("bronze", t, source) for t in SOURCE_TABLES]
    probes += [("silver", t, silver) for t in SILVER_TABLES] + [("gold", t, gold) for t in GOLD_TABLES]
    with ThreadPoolExecutor(max_workers=8) as pool:
        flags = list(pool.map(lambda p: p[2].exists(p[1]), probes))
    found: dict[str, dict[str, bool]] = {"bronze": {}, "silver": {}, "gold": {}}
    for (layer, table, _), ok in zip(probes, flags):
        found[layer][table] = ok
    return found


def expected_row_counts(source) -> dict[str, int]:
    """Expected gold sizes from the loaded source volumes (one count per raw table that exists).

    Dimensions and the inventory and returns facts keep one row per source
    row; the customer dimension adds the anonymous customer.  The sales fact
    is expected to keep every line, so dropped orphan lines fail the check.
    """
    tables = {
        "dim_products": "product_master", "dim_stores": "store_master", "dim_customers": "loyalty_members",
        "fact_sales": "pos_transactions", "fact_inventory": "stock_snapshots", "fact_returns": "product_returns",
    }
    counts = {gold: source[raw].count() for gold, raw in tables.items() if source.exists(raw)}
    if "dim_customers" in counts:
        counts["dim_customers"] += 1
    return counts


DEFAULT_MINIMUMS = {t: 1 for t in SOURCE_TABLES}


def run_checks(spark: SparkSession, source, silver: LayerStore, gold: LayerStore, results: LayerStore,
               run_time: dt.datetime, minimums=None, expected=None) -> dict[str, DataFrame]:
    """Compute and write gate, expectation and error results, in this order; nothing raises here.

    ``minimums`` (raw tables) and ``expected`` (gold tables) are configured row
    counts; without them at least one row, and the sizes of the source, are expected.
    """
    found = found_tables(spark, source, silver, gold)
    golds = {t: gold.read(t) if found["gold"][t] else None for t in GOLD_TABLES}
    raw = {t: source[t] for t in SOURCE_TABLES if found["bronze"][t]}
    gate = quality.quality_gate_results(
        spark, found, raw, {k: v for k, v in golds.items() if v is not None},
        minimums or DEFAULT_MINIMUMS, expected_row_counts(source) if expected is None else expected,
    )
    return {
        "check_results": results.write("check_results", gate),
        "expectation_results": results.write("expectation_results", quality.run_expectations(spark, golds)),
        "pipeline_errors": results.write("pipeline_errors", quality.error_table(spark, golds, run_time)),
    }


def publish(spark: SparkSession, area: RunArea, gold: LayerStore, results: dict[str, DataFrame],
            history: DataFrame) -> DataFrame:
    """Publish gold tables and evidence if all checks passed, and write the manifest; rows per table.

    Otherwise nothing is published and an error names what failed.
    """
    evidence = {
        "quality_gate": results["check_results"], "expectation_suite": results["expectation_results"],
        "error_table": results["pipeline_errors"], "run_history": history,
    }
    quality.enforce(quality.failed_names(results))
    tables = {("gold", t): gold.read(t) for t in GOLD_TABLES} | {("evidence", k): v for k, v in evidence.items()}
    published = copy_tables(spark, area.published, tables)
    write_manifest(spark, area.published, area.store("results", spark))
    return published


def daily_retail_run(
    spark: SparkSession,
    source,
    area: RunArea,
    rules: RetailRules = DEFAULT_RULES,
    execution_mode: str = "batch",
    orchestrator: str = "manual",
    clock=lambda: dt.datetime.now(dt.timezone.utc),
    minimums: dict[str, int] | None = None,
    expected: dict[str, int] | None = None,
    fail: bool = True,
) -> DataFrame:
    """Run the whole day and return the run's closing history row.

    A run that was stopped, by an error or from outside, stays open and the
    next call resumes it with its run id and start time.  Both name the bronze
    batch, so landing again replaces that batch, also on a later day.

    Check, expectation and error results are written before the gate decides.
    When something failed, nothing is published, the run is closed as failed and
    an error names what failed (``fail=False`` returns the closing row instead).
    """
    log = RunLog(spark, area.history)
    run_id, started = log.open_or_resume(execution_mode, orchestrator, clock())
    ingestion = bronze.ingest(spark, source, SOURCE_TABLES, area.bronze, run_id, started,
                              rules.source_system, area.path("results/ingestion_log"))
    landed = int(ingestion.agg(F.sum("rows")).first()[0] or 0)
    batch = bronze.BronzeBatch(spark, area.bronze, run_id)
    silver_store, gold_store, _, _ = build_layers(spark, batch, area, rules)
    export_by_month(spark, gold_store.path("kpi_daily_sales"), area.export)
    results = run_checks(spark, batch, silver_store, gold_store, area.store("results", spark), started, minimums, expected)
    failed = quality.failed_names(results)
    if not failed:
        publish(spark, area, gold_store, results, log.history())
    log.close_run(run_id, "failed" if failed else "success", len(SOURCE_TABLES), landed, clock())
    if fail:
        quality.enforce(failed)
    return log.history().where(F.col("run_id") == run_id).select(
        "run_id", "pipeline_status", "tables_processed", "records_processed", "started_at", "finished_at",
        "duration_seconds",
    )


# ---------------------------------------------------------------- jobs

def daily_retail_run_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The closing row of the daily run over the exported source tables, in a fresh run area."""
    area = RunArea(new_work_dir(spark, "daily"))
    return daily_retail_run(spark, SourceTables(spark, source_dir), area, fail=False)


def bronze_landing_job(spark: SparkSession, source_dir: str, batch_id: str = "batch-1",
                       ingestion_ts: dt.datetime | None = None, source_system: str = DEFAULT_RULES.source_system):
    """Land one batch of raw sales lines in a fresh bronze area and read that batch back."""
    ts = ingestion_ts or dt.datetime.now(dt.timezone.utc)
    root = new_work_dir(spark, "bronze")
    bronze.land_batch(SourceTables(spark, source_dir)["pos_transactions"], root, "pos_transactions",
                      batch_id, ts, source_system)
    return bronze.read_bronze(spark, root, "pos_transactions", batch_id)


def bronze_ingestion_job(spark: SparkSession, source_dir: str, batch_id: str | None = None,
                         ingestion_ts: dt.datetime | None = None):
    """Extract all seven source tables as one batch into a fresh bronze area; the ingestion log."""
    import uuid

    ts = ingestion_ts or dt.datetime.now(dt.timezone.utc)
    area = RunArea(new_work_dir(spark, "ingest"))
    return bronze.ingest(spark, SourceTables(spark, source_dir), SOURCE_TABLES, area.bronze,
                         batch_id or uuid.uuid4().hex, ts, DEFAULT_RULES.source_system,
                         area.path("results/ingestion_log"))


def partitioned_kpi_export_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Export the daily KPI table by year and month, from a written gold layer if there is one."""
    area = RunArea(new_work_dir(spark, "export"))
    gold_store = WrittenLayers(spark, source_dir).find("gold", GOLD_TABLES)
    if gold_store is None:
        gold_store = area.store("gold", spark)
        gold_store.write("kpi_daily_sales", model_for(spark, source_dir, persist_sales=False)["kpi_daily_sales"])
    report = export_by_month(spark, gold_store.path("kpi_daily_sales"), area.export)
    return report.select("year", "month", "row_count")


def publish_from(spark: SparkSession, source, history: DataFrame, area: RunArea) -> DataFrame:
    """Build the layers from ``source``, check them, and publish them only if every check passed."""
    silver_store, gold_store, _, _ = build_layers(spark, source, area)
    results = run_checks(spark, source, silver_store, gold_store, area.store("results", spark),
                         dt.datetime.now(dt.timezone.utc))
    return publish(spark, area, gold_store, results, history)
