"""Feature snapshot jobs: compute, refresh one date, backfill a range, re-run after late data."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, IntegerType, StructField, StructType

from subsight.functions.columns import day_of
from subsight.operators.changes import feature_leakage, feature_snapshot_diff
from subsight.operators.features import each_date, feature_spans, spans_between, trailing_features
from subsight.operators.feed import late_touched_dates
from subsight.plans.settings import DEFAULTS, JobSettings
from subsight.session import cut_lineage
from subsight.sources.tables import read_usage_events
from subsight.sources.warehouse import FEATURES_TABLE, Warehouse, features_at


BACKFILL_LOG = StructType([StructField("run", IntegerType()), StructField("as_of_date", DateType())])


class SnapshotKeyError(ValueError):
    """Raised when feature rows would break the (as_of_date, customer_id) key."""


def check_snapshot_key(rows: DataFrame) -> tuple[int, set[dt.date]]:
    """Validate the non-null unique key of feature rows.

    Returns the row count and the set of dates present. One aggregate: row
    count, distinct-key count, null-key count and the distinct dates (at
    most one per snapshot date, so bounded by the dates written).
    """
    stats = rows.agg(
        F.count(F.lit(1)).alias("n"),
        F.count_distinct("as_of_date", "customer_id").alias("keys"),
        F.count_if(F.col("as_of_date").isNull() | F.col("customer_id").isNull()).alias("null_keys"),
        F.collect_set("as_of_date").alias("dates"),
    ).first()
    if stats["null_keys"]:
        raise SnapshotKeyError(f"{stats['null_keys']} feature rows have a null key")
    if stats["n"] != stats["keys"]:
        raise SnapshotKeyError(f"{stats['n'] - stats['keys']} feature rows repeat a key")
    return int(stats["n"]), set(stats["dates"])


def refresh_feature_snapshot(
    spark: SparkSession, usage: DataFrame, warehouse: Warehouse, as_of: dt.date
) -> int:
    """Idempotently replace the ``as_of`` partition of the snapshot table.

    The rows are materialised once to the checkpoint folder, their key is
    checked, and only then is the one partition overwritten; other dates are
    untouched and an empty result leaves the date empty. Returns the number
    of rows now stored for ``as_of``.
    """
    rows = cut_lineage(trailing_features(usage, as_of), warehouse.root)
    count, _ = check_snapshot_key(rows)
    warehouse.replace_feature_partition(rows, as_of, count)
    return count


def replace_feature_dates(
    spark: SparkSession,
    usage: DataFrame,
    warehouse: Warehouse,
    dates: list[dt.date],
    spans: DataFrame | None = None,
) -> int:
    """Recompute and replace the snapshot partitions of ``dates`` in one pass.

    The feature spans of all dates are materialised once; a caller that has
    stored ``spans`` covering the dates passes them, and the feed is not read.
    Their rows per date are key-checked, then written with a dynamic partition
    overwrite; dates without any row are cleared explicitly. Returns the row
    count written.
    """
    days = sorted(set(dates))
    if spans is None:
        spans = cut_lineage(feature_spans(usage, days[0], days[-1]), warehouse.root)
    rows = each_date(spans_between(spans, days[0], days[-1])).where(F.col("as_of_date").isin(*days))
    count, present = check_snapshot_key(rows)
    warehouse.replace_feature_partitions(rows, count, len(present))
    empty = spark.createDataFrame([], rows.schema)
    for day in days:
        if day not in present:
            warehouse.replace_feature_partition(empty, day)
    return count


def backfill_feature_snapshots(
    spark: SparkSession,
    usage: DataFrame,
    warehouse: Warehouse,
    first: dt.date,
    last: dt.date,
    chunk_days: int = 30,
) -> list[dt.date]:
    """Write one partition per date from ``first`` to ``last``; return the dates written.

    The feed is read once, for the feature spans of all dates still to do.
    Dates are then written in chunks, each with a dynamic partition overwrite,
    so a re-run replaces its dates and leaves all others. Dates of a chunk without any row are
    cleared explicitly. Finished chunks are logged per range: after a stop,
    the next call for the same range resumes at the first chunk not logged;
    after a complete run, it starts anew.
    """
    log = f"_backfill_log/range={first.isoformat()}_{last.isoformat()}"
    logged = warehouse.read(spark, log, BACKFILL_LOG).collect()
    all_days = [first + dt.timedelta(days=i) for i in range((last - first).days + 1)]
    run = max((r["run"] for r in logged), default=0)
    done = {r["as_of_date"] for r in logged if r["run"] == run}
    if done.issuperset(all_days):
        run, done = run + 1, set()
    missing = [d for d in all_days if d not in done]
    if not missing:
        return []
    spans = cut_lineage(feature_spans(usage, missing[0], missing[-1]), warehouse.root)
    written: list[dt.date] = []
    for start in range(0, len(all_days), chunk_days):
        chunk = [d for d in all_days[start : start + chunk_days] if d not in done]
        if not chunk:
            continue
        replace_feature_dates(spark, usage, warehouse, chunk, spans)
        spark.createDataFrame([(run, d) for d in chunk], BACKFILL_LOG).coalesce(1).write.mode("append").parquet(warehouse.path(log))
        written.extend(chunk)
    return written


# ---------------------------------------------------------------------------------
# Jobs over a folder of raw tables
# ---------------------------------------------------------------------------------


def run_trailing_features(spark: SparkSession, tables_dir: str, settings: JobSettings = DEFAULTS) -> DataFrame:
    """Per customer, trailing 30-day usage means and 90-day billing figures at the snapshot date."""
    return trailing_features(read_usage_events(spark, tables_dir), settings.as_of)


def run_refresh_feature_snapshot(
    spark: SparkSession, tables_dir: str, settings: JobSettings = DEFAULTS
) -> DataFrame:
    """Refresh the snapshot date's partition of customer_daily_features; return its rows."""
    warehouse = Warehouse.for_source(spark, tables_dir)
    refresh_feature_snapshot(spark, read_usage_events(spark, tables_dir), warehouse, settings.as_of)
    return features_at(warehouse, spark, settings.as_of)


def run_backfill_feature_snapshots(
    spark: SparkSession, tables_dir: str, settings: JobSettings = DEFAULTS
) -> DataFrame:
    """Write a snapshot partition for every date of the history range; return those rows."""
    warehouse = Warehouse.for_source(spark, tables_dir)
    backfill_feature_snapshots(
        spark,
        read_usage_events(spark, tables_dir),
        warehouse,
        settings.history_first,
        settings.history_last,
        chunk_days=settings.backfill_chunk_days,
    )
    return warehouse.read_features(spark).where(
        F.col("as_of_date").between(F.lit(settings.history_first), F.lit(settings.history_last))
    )


def run_late_data_rerun(spark: SparkSession, tables_dir: str, settings: JobSettings = DEFAULTS) -> DataFrame:
    """Name the snapshot dates whose windows hold rows loaded after the cutoff, and re-run them.

    The touched dates are at most the history range, so they are collected
    and refreshed with one range computation.
    """
    usage = read_usage_events(spark, tables_dir)
    touched = late_touched_dates(
        spark, usage, settings.late_cutoff, settings.history_first, settings.history_last
    )
    touched = cut_lineage(touched, Warehouse.for_source(spark, tables_dir).root)
    dates = sorted(r["as_of_date"] for r in touched.select("as_of_date").collect())
    if dates:
        replace_feature_dates(spark, usage, Warehouse.for_source(spark, tables_dir), dates)
    return touched


def run_feature_snapshot_diff(spark: SparkSession, tables_dir: str, settings: JobSettings = DEFAULTS) -> DataFrame:
    """Features at the snapshot date against the stored snapshot of the week before, per customer."""
    warehouse = Warehouse.for_source(spark, tables_dir)
    usage = read_usage_events(spark, tables_dir)
    week_before = settings.as_of - dt.timedelta(days=7)
    if features_at(warehouse, spark, week_before).isEmpty():
        refresh_feature_snapshot(spark, usage, warehouse, week_before)
    return feature_snapshot_diff(
        trailing_features(usage, settings.as_of), features_at(warehouse, spark, week_before), warehouse.root
    )


def run_feature_leakage_check(spark: SparkSession, tables_dir: str, settings: JobSettings = DEFAULTS) -> DataFrame:
    """How far late rows changed the snapshot date's features after the day on which it was scored."""
    usage = read_usage_events(spark, tables_dir)
    in_time = day_of("loaded_at") <= F.lit(settings.as_of + dt.timedelta(days=1))
    return feature_leakage(
        trailing_features(usage, settings.as_of), trailing_features(usage.where(in_time), settings.as_of)
    )


__all__ = [
    "FEATURES_TABLE",
    "SnapshotKeyError",
    "backfill_feature_snapshots",
    "check_snapshot_key",
    "refresh_feature_snapshot",
    "replace_feature_dates",
    "run_backfill_feature_snapshots",
    "run_feature_leakage_check",
    "run_feature_snapshot_diff",
    "run_late_data_rerun",
    "run_refresh_feature_snapshot",
    "run_trailing_features",
]
