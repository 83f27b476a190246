"""Jobs that describe the usage feed and the customer export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from subsight.operators import conform, feed, sketches
from subsight.plans.settings import DEFAULTS, JobSettings
from subsight.sources.tables import read_subscribers, read_usage_events
from subsight.sources.warehouse import Warehouse


def run_conform_customers(spark: SparkSession, tables_dir: str, settings: JobSettings = DEFAULTS) -> DataFrame:
    """The customer export in warehouse form: snake case, declared types, lenient charges."""
    return conform.conform_customers(read_subscribers(spark, tables_dir))


def run_conform_usage_events(spark: SparkSession, tables_dir: str, settings: JobSettings = DEFAULTS) -> DataFrame:
    """The usage feed in warehouse form: calendar day, NaN measures as null, load time kept."""
    return conform.conform_usage_events(read_usage_events(spark, tables_dir))


def run_unparseable_total_charges(
    spark: SparkSession, tables_dir: str, settings: JobSettings = DEFAULTS
) -> DataFrame:
    """Export rows whose charges-to-date text would load as null."""
    return conform.unparseable_total_charges(read_subscribers(spark, tables_dir))


def run_daily_event_counts(spark: SparkSession, tables_dir: str, settings: JobSettings = DEFAULTS) -> DataFrame:
    """Daily rows, active customers, billing and late billing rows, data and voice volume."""
    return feed.daily_event_counts(read_usage_events(spark, tables_dir))


def run_event_date_range(spark: SparkSession, tables_dir: str, settings: JobSettings = DEFAULTS) -> DataFrame:
    """Span of the feed by usage day and by load time."""
    return feed.event_date_range(read_usage_events(spark, tables_dir))


def run_customer_activity_span(
    spark: SparkSession, tables_dir: str, settings: JobSettings = DEFAULTS
) -> DataFrame:
    """Per customer: first and last usage day, active days, rows."""
    return feed.customer_activity_span(read_usage_events(spark, tables_dir))


def run_inactive_customers_at_date(
    spark: SparkSession, tables_dir: str, settings: JobSettings = DEFAULTS
) -> DataFrame:
    """Export ids without usage in the snapshot's 91-day window."""
    return feed.inactive_customers_at_date(
        read_subscribers(spark, tables_dir), read_usage_events(spark, tables_dir), settings.as_of
    )


def run_top_data_users(spark: SparkSession, tables_dir: str, settings: JobSettings = DEFAULTS) -> DataFrame:
    """The customers with the largest data use in the 30 days up to the snapshot date."""
    return feed.top_data_users(read_usage_events(spark, tables_dir), settings.as_of, settings.top_k)


def run_late_rows_by_date(spark: SparkSession, tables_dir: str, settings: JobSettings = DEFAULTS) -> DataFrame:
    """Per usage day: rows, rows loaded two or more days late, largest lag."""
    return feed.late_rows_by_date(read_usage_events(spark, tables_dir))


def run_approx_distinct_customers_per_day(
    spark: SparkSession, tables_dir: str, settings: JobSettings = DEFAULTS
) -> DataFrame:
    """Estimated distinct active customers per usage day."""
    return sketches.approx_distinct_customers_per_day(read_usage_events(spark, tables_dir))


def run_approx_usage_quantiles(
    spark: SparkSession, tables_dir: str, settings: JobSettings = DEFAULTS
) -> DataFrame:
    """Approximate median and upper percentiles of daily data use per day."""
    return sketches.approx_usage_quantiles(read_usage_events(spark, tables_dir))


def run_approx_heavy_hitters(spark: SparkSession, tables_dir: str, settings: JobSettings = DEFAULTS) -> DataFrame:
    """Customer ids holding at least 1% of the feed's rows."""
    return sketches.heavy_hitters(read_usage_events(spark, tables_dir), 0.01)


def run_deduplicate_usage_events(
    spark: SparkSession, tables_dir: str, settings: JobSettings = DEFAULTS
) -> DataFrame:
    """Merge repeated and re-sent usage records; store them as the ``merged_usage_events`` table."""
    events = conform.conform_usage_events(read_usage_events(spark, tables_dir))
    merged = feed.deduplicate_usage_events(events)
    warehouse = Warehouse.for_source(spark, tables_dir)
    warehouse.replace(merged, "merged_usage_events", partition_by="event_date")
    return warehouse.read(spark, "merged_usage_events", merged.schema).select(*merged.columns)


def run_open_bills_by_customer(
    spark: SparkSession, tables_dir: str, settings: JobSettings = DEFAULTS
) -> DataFrame:
    """Customers with unpaid bills at the scoring date, and how many are overdue."""
    return feed.open_bills_by_customer(read_usage_events(spark, tables_dir), settings.scoring_date)
