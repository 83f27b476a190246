"""Load, quality gate and quarantine jobs."""

from __future__ import annotations

import datetime as dt
import logging
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from subsight import schemas
from subsight.operators import quality
from subsight.operators.conform import conform_customers, conform_usage_events
from subsight.plans.settings import DEFAULTS, JobSettings
from subsight.plans.snapshots import refresh_feature_snapshot
from subsight.sources.tables import (
    conform_to,
    read_dq_checks,
    read_subscribers,
    read_usage_events,
)
from subsight.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

RAW_CUSTOMERS_TABLE = "raw_customers"
RAW_USAGE_TABLE = "raw_usage_events"


class QualityGateFailed(RuntimeError):
    """A critical check did not pass; ``results`` holds every check's row."""

    def __init__(self, results: DataFrame, failed: list[str]):
        super().__init__(f"critical data-quality checks did not pass: {', '.join(failed)}")
        self.results = results
        self.failed = failed


def load_raw_tables(
    spark: SparkSession, subscribers: DataFrame, usage: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Conform both inputs and fully replace raw_customers and raw_usage_events.

    Nothing is dropped, deduplicated or repaired: the gate judges the rows
    afterwards. The usage table is laid out in one folder per event day, so
    window reads prune whole days. Returns (table_name, rows_written),
    counted from the written tables' Parquet metadata.
    """
    customers = conform_to(conform_customers(subscribers), schemas.RAW_CUSTOMERS)
    events = conform_to(conform_usage_events(usage), schemas.RAW_USAGE_EVENTS)
    warehouse.replace(customers, RAW_CUSTOMERS_TABLE)
    warehouse.replace(events, RAW_USAGE_TABLE, partition_by="event_date")
    counts = [
        (RAW_CUSTOMERS_TABLE, warehouse.read(spark, RAW_CUSTOMERS_TABLE, schemas.RAW_CUSTOMERS).count()),
        (RAW_USAGE_TABLE, read_raw_usage(spark, warehouse).count()),
    ]
    return spark.createDataFrame(counts, "table_name string, rows_written bigint")


GATE_COLUMNS = ["position", "check_name", "status", "value", "critical"]


def read_raw_usage(spark: SparkSession, warehouse: Warehouse) -> DataFrame:
    """raw_usage_events in its declared column order (the day folders come back as a column)."""
    columns = [f.name for f in schemas.RAW_USAGE_EVENTS.fields]
    return warehouse.read(spark, RAW_USAGE_TABLE, schemas.RAW_USAGE_EVENTS).select(*columns)


def gated_feature_refresh(
    spark: SparkSession,
    subscribers: DataFrame,
    usage: DataFrame,
    warehouse: Warehouse,
    as_of: dt.date,
    raise_on_failure: bool = True,
) -> DataFrame:
    """Load raw tables, run the four critical checks, refresh features only if all pass.

    All four checks always run. On any non-OK result no feature is written
    and :class:`QualityGateFailed` is raised (or, with
    ``raise_on_failure=False``, the check rows are returned as they are).
    """
    load_raw_tables(spark, subscribers, usage, warehouse)
    customers = warehouse.read(spark, RAW_CUSTOMERS_TABLE, schemas.RAW_CUSTOMERS)
    events = read_raw_usage(spark, warehouse)
    results = quality.run_rules(spark, quality.gate_rules(customers, events)).select(*GATE_COLUMNS)
    rows = results.collect()
    failed = [r["check_name"] for r in rows if r["status"] != "OK"]
    if failed:
        log.warning("feature refresh for %s blocked by checks: %s", as_of, ", ".join(failed))
        if raise_on_failure:
            raise QualityGateFailed(results, failed)
        return results
    refresh_feature_snapshot(spark, events, warehouse, as_of)
    return results


def quarantine_bad_rows(
    spark: SparkSession, subscribers: DataFrame, usage: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Split both inputs into clean, conformed tables and a quarantine table.

    Writes clean_customers, clean_usage_events and quarantine (table_name,
    reason, customer_id, the raw row as JSON). Returns rows per (table,
    reason); 'clean' is always reported. The tagged inputs are stored once in
    the warehouse; the three tables and the counts are read from there.
    """
    warehouse.replace(quality.tag_customers(subscribers), "tagged_subscribers")
    warehouse.replace(quality.tag_usage(usage, subscribers), "tagged_usage_events")
    customers = spark.read.parquet(warehouse.path("tagged_subscribers"))
    events = spark.read.parquet(warehouse.path("tagged_usage_events"))
    clean = F.col("reason") == F.lit("clean")
    warehouse.replace(
        conform_to(conform_customers(customers.where(clean)), schemas.RAW_CUSTOMERS), "clean_customers"
    )
    warehouse.replace(
        conform_to(conform_usage_events(events.where(clean)), schemas.RAW_USAGE_EVENTS), "clean_usage_events"
    )

    def quarantined(df: DataFrame, table: str, key: str, columns: list[str]) -> DataFrame:
        # Timestamps keep their microseconds.
        record = F.to_json(F.struct(*columns), {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"})
        return df.where(~clean).select(
            F.lit(table).alias("table_name"), "reason", F.col(key).alias("customer_id"), record.alias("record")
        )

    warehouse.replace(
        quarantined(customers, "subscribers", "customerID", schemas.SUBSCRIBERS.names).unionByName(
            quarantined(events, "usage_events", "customer_id", schemas.USAGE_EVENTS.names)
        ),
        "quarantine",
    )
    counts = []
    for table, df in (("subscribers", customers), ("usage_events", events)):
        counts += df.groupBy(F.lit(table).alias("table_name"), "reason").agg(F.count(F.lit(1)).alias("rows")).collect()
    found = {(r["table_name"], r["reason"]): int(r["rows"]) for r in counts}
    for table in ("subscribers", "usage_events"):
        found.setdefault((table, "clean"), 0)
    result = sorted((t, reason, n) for (t, reason), n in found.items())
    return spark.createDataFrame(result, "table_name string, reason string, rows bigint")


# ---------------------------------------------------------------------------------
# Jobs over a folder of raw tables
# ---------------------------------------------------------------------------------


def run_dq_checks(spark: SparkSession, tables_dir: str, settings: JobSettings = DEFAULTS) -> DataFrame:
    """Run the stored rules against the raw tables; one status row per rule."""
    return quality.run_stored_rules(
        spark,
        read_dq_checks(spark, tables_dir),
        lambda session: {
            "subscribers": read_subscribers(session, tables_dir),
            "usage_events": read_usage_events(session, tables_dir),
        },
    )


def run_dq_critical_failures(spark: SparkSession, tables_dir: str, settings: JobSettings = DEFAULTS) -> DataFrame:
    """The stored-rule results that block downstream work."""
    return quality.critical_failures(run_dq_checks(spark, tables_dir, settings))


def run_orphan_events(spark: SparkSession, tables_dir: str, settings: JobSettings = DEFAULTS) -> DataFrame:
    """Usage ids unknown to the export, with rows and day span."""
    return quality.orphan_events(read_usage_events(spark, tables_dir), read_subscribers(spark, tables_dir))


def run_duplicate_customer_ids(
    spark: SparkSession, tables_dir: str, settings: JobSettings = DEFAULTS
) -> DataFrame:
    """Export ids on more than one row, with how many versions differ."""
    return quality.duplicate_customer_ids(read_subscribers(spark, tables_dir))


def run_event_grain_violations(
    spark: SparkSession, tables_dir: str, settings: JobSettings = DEFAULTS
) -> DataFrame:
    """Customer-days with more than one usage row."""
    return quality.event_grain_violations(read_usage_events(spark, tables_dir))


def run_billing_consistency_violations(
    spark: SparkSession, tables_dir: str, settings: JobSettings = DEFAULTS
) -> DataFrame:
    """Usage rows whose payment delay disagrees with the billing flag."""
    return quality.billing_consistency_violations(read_usage_events(spark, tables_dir))


def run_column_profile(spark: SparkSession, tables_dir: str, settings: JobSettings = DEFAULTS) -> DataFrame:
    """Nulls, NaNs and distinct values of every raw column."""
    return quality.column_profile(
        {"subscribers": read_subscribers(spark, tables_dir), "usage_events": read_usage_events(spark, tables_dir)}
    )


def run_categorical_value_counts(
    spark: SparkSession, tables_dir: str, settings: JobSettings = DEFAULTS
) -> DataFrame:
    """Rows per exact value of the export's text attributes."""
    return quality.categorical_value_counts(read_subscribers(spark, tables_dir), quality.TEXT_ATTRIBUTES)


def run_load_raw_tables(spark: SparkSession, tables_dir: str, settings: JobSettings = DEFAULTS) -> DataFrame:
    """Replace raw_customers and raw_usage_events with the conformed inputs."""
    return load_raw_tables(
        spark,
        read_subscribers(spark, tables_dir),
        read_usage_events(spark, tables_dir),
        Warehouse.for_source(spark, tables_dir),
    )


def run_gated_feature_refresh(
    spark: SparkSession, tables_dir: str, settings: JobSettings = DEFAULTS
) -> DataFrame:
    """Load, gate and (only when every check passes) refresh the snapshot date.

    Returns the four check rows; when a check blocks, no feature is written
    and the failing statuses are what the caller sees. A scheduler calls
    :func:`scheduled_feature_refresh`, which also ends a blocked run as failed.
    """
    return gated_feature_refresh(
        spark,
        read_subscribers(spark, tables_dir),
        read_usage_events(spark, tables_dir),
        Warehouse.for_source(spark, tables_dir),
        settings.as_of,
        raise_on_failure=False,
    )


def scheduled_feature_refresh(spark: SparkSession, tables_dir: str, settings: JobSettings = DEFAULTS) -> DataFrame:
    """The gated refresh as a scheduler runs it: the check rows are stored first, then a blocked run fails.

    The rows of every run are added to ``gate_results`` with the snapshot date and the time of the run.
    :class:`QualityGateFailed` then ends a blocked run, so that a scheduler sees it as failed.
    """
    warehouse = Warehouse.for_source(spark, tables_dir)
    results = run_gated_feature_refresh(spark, tables_dir, settings)
    now = dt.datetime.now(dt.timezone.utc)
    stored = results.select(F.lit(settings.as_of).alias("as_of_date"), F.lit(now).alias("checked_at"), "*")
    stored.coalesce(1).write.parquet(warehouse.path(f"gate_results/run={uuid.uuid4()}"))
    failed = [r["check_name"] for r in results.collect() if r["status"] != "OK"]
    if failed:
        raise QualityGateFailed(results, failed)
    return results


def run_quarantine_bad_rows(spark: SparkSession, tables_dir: str, settings: JobSettings = DEFAULTS) -> DataFrame:
    """Split raw rows into clean tables and a quarantine; report rows per reason."""
    return quarantine_bad_rows(
        spark,
        read_subscribers(spark, tables_dir),
        read_usage_events(spark, tables_dir),
        Warehouse.for_source(spark, tables_dir),
    )


def quarantined_feature_refresh(
    spark: SparkSession,
    subscribers: DataFrame,
    usage: DataFrame,
    warehouse: Warehouse,
    as_of: dt.date,
) -> DataFrame:
    """Quarantine bad rows, gate the clean tables, and refresh features from them.

    For feeds that always carry some bad rows: the gate then judges only the
    clean part (which passes whenever both clean tables have rows), and the
    snapshot is built from clean usage only. Returns the four check rows; no
    feature is written when a check still fails.
    """
    quarantine_bad_rows(spark, subscribers, usage, warehouse)
    customers = warehouse.read(spark, "clean_customers", schemas.RAW_CUSTOMERS)
    events = warehouse.read(spark, "clean_usage_events", schemas.RAW_USAGE_EVENTS)
    results = quality.run_rules(spark, quality.gate_rules(customers, events)).select(*GATE_COLUMNS)
    if all(r["status"] == "OK" for r in results.collect()):
        refresh_feature_snapshot(spark, events, warehouse, as_of)
    return results


def run_quarantined_feature_refresh(
    spark: SparkSession, tables_dir: str, settings: JobSettings = DEFAULTS
) -> DataFrame:
    """Quarantine, gate the clean part, and refresh the snapshot date from clean usage."""
    return quarantined_feature_refresh(
        spark,
        read_subscribers(spark, tables_dir),
        read_usage_events(spark, tables_dir),
        Warehouse.for_source(spark, tables_dir),
        settings.as_of,
    )
