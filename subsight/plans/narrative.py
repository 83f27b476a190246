"""Narrative and report jobs."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from subsight.operators import narrative
from subsight.operators.report import render_report
from subsight.plans.reports import run_kpi_summary, run_kpi_trend
from subsight.plans.settings import DEFAULTS, JobSettings
from subsight.schemas import KPI_METRICS
from subsight.session import cut_lineage, warehouse_root
from subsight.sources.tables import read_narrative_replies
from subsight.sources.warehouse import Warehouse


def run_narrative_validate(spark: SparkSession, tables_dir: str, settings: JobSettings = DEFAULTS) -> DataFrame:
    """A usable summary and watch items for every stored generator reply."""
    return narrative.narrative_validate(read_narrative_replies(spark, tables_dir))


def run_narrative_fallback_rate(
    spark: SparkSession, tables_dir: str, settings: JobSettings = DEFAULTS
) -> DataFrame:
    """Per report date, the share of stored replies that fell back."""
    return narrative.narrative_fallback_rate(run_narrative_validate(spark, tables_dir, settings))


NARRATIVES_TABLE = "narratives"


def store_narratives(spark: SparkSession, enriched: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Write enriched KPI rows to the ``narratives`` table and return the stored rows.

    Generated text is stored before anything else reads it, so the service is
    called once per row (again only if a task is retried). The table is
    partitioned by ``as_of_date`` and each run replaces just its dates.
    """
    enriched = cut_lineage(enriched, warehouse.root)
    (
        enriched.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("as_of_date")
        .parquet(warehouse.path(NARRATIVES_TABLE))
    )
    dates = enriched.select("as_of_date")
    stored = spark.read.parquet(warehouse.path(NARRATIVES_TABLE))
    return stored.join(dates.distinct(), "as_of_date", "left_semi").select(*enriched.columns)


def run_narrative_enrich(
    spark: SparkSession,
    tables_dir: str,
    settings: JobSettings = DEFAULTS,
    client_factory: Callable[[], narrative.NarrativeClient] | None = None,
) -> DataFrame:
    """Every KPI row of the history range with a narrative, or the fallback, stored once.

    With a client factory each row is sent to the text service; without one,
    the service's stored replies are replayed (the latest usable reply of
    each date), so the job runs offline on recorded answers. The enriched
    rows are written to the ``narratives`` table.
    """
    kpis = run_kpi_trend(spark, tables_dir, settings)
    if client_factory is not None:
        enriched = narrative.narrative_enrich(kpis, client_factory, ["as_of_date", *KPI_METRICS])
    else:
        replies = read_narrative_replies(spark, tables_dir)
        enriched = narrative.narrative_from_stored_replies(kpis, replies).drop("reply_id")
    return store_narratives(spark, enriched, Warehouse.for_source(spark, tables_dir))


def kpi_report(
    spark: SparkSession,
    tables_dir: str,
    settings: JobSettings = DEFAULTS,
    client_factory: Callable[[], narrative.NarrativeClient] | None = None,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """KPIs of the snapshot date, a narrative, and the rendered page.

    The narrative comes from the client when one is given, else from the
    stored replies of the date (fallback when none is usable). The page is
    written as text under ``reports/as_of_date=T`` when a warehouse is given.
    """
    kpis = run_kpi_summary(spark, tables_dir, settings)
    if client_factory is not None:
        enriched = narrative.narrative_enrich(kpis, client_factory, ["as_of_date", *KPI_METRICS])
    else:
        replies = read_narrative_replies(spark, tables_dir)
        enriched = narrative.narrative_from_stored_replies(kpis, replies).drop("reply_id")
    # Stored once: the written page is the returned one, and no row calls the service again.
    pages = cut_lineage(render_report(enriched), warehouse_root(spark, tables_dir))
    if warehouse is not None:
        path = warehouse.partition_path("reports", "as_of_date", settings.as_of)
        pages.select("html").coalesce(1).write.mode("overwrite").text(path)
    return pages.select("as_of_date", *KPI_METRICS, "summary", "watch_items", "used_fallback", "html")


def run_kpi_report(spark: SparkSession, tables_dir: str, settings: JobSettings = DEFAULTS) -> DataFrame:
    """The report page of the snapshot date, with the stored narrative of that date when usable."""
    return kpi_report(spark, tables_dir, settings, None, Warehouse.for_source(spark, tables_dir)).where(
        F.col("as_of_date") == F.lit(settings.as_of)
    )
