"""KPI report jobs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from subsight import schemas

from subsight.operators import kpis
from subsight.operators.drift import feature_drift_by_date
from subsight.operators.conform import conform_customers
from subsight.operators.features import feature_spans, trailing_features, trailing_features_range
from subsight.operators.segments import churn_segments
from subsight.plans.settings import DEFAULTS, JobSettings
from subsight.sources.tables import read_subscribers, read_usage_events
from subsight.sources.warehouse import Warehouse

RAW_CUSTOMERS_TABLE = "raw_customers"


def _inputs(spark: SparkSession, tables_dir: str):
    return read_usage_events(spark, tables_dir), conform_customers(read_subscribers(spark, tables_dir))


def run_kpi_summary(spark: SparkSession, tables_dir: str, settings: JobSettings = DEFAULTS) -> DataFrame:
    """Operational KPIs of the snapshot date."""
    usage, customers = _inputs(spark, tables_dir)
    features = trailing_features(usage, settings.as_of)
    return kpis.kpi_summary(spark, features, customers, settings.as_of)


def run_kpi_long(spark: SparkSession, tables_dir: str, settings: JobSettings = DEFAULTS) -> DataFrame:
    """The snapshot KPIs as six (position, metric, value) rows."""
    return kpis.kpi_long(run_kpi_summary(spark, tables_dir, settings))


def run_kpi_trend(spark: SparkSession, tables_dir: str, settings: JobSettings = DEFAULTS) -> DataFrame:
    """One KPI row per date of the history range, from a one-pass multi-date feature build."""
    usage, customers = _inputs(spark, tables_dir)
    spans = feature_spans(usage, settings.history_first, settings.history_last)
    return kpis.kpi_trend(spark, spans, customers, settings.history_first, settings.history_last)


def run_kpi_by_contract(spark: SparkSession, tables_dir: str, settings: JobSettings = DEFAULTS) -> DataFrame:
    """The snapshot KPIs per contract value as stored."""
    usage, customers = _inputs(spark, tables_dir)
    features = trailing_features(usage, settings.as_of)
    return kpis.kpi_by_contract(features, customers, settings.as_of)


def run_kpi_by_tenure_band(spark: SparkSession, tables_dir: str, settings: JobSettings = DEFAULTS) -> DataFrame:
    """The snapshot KPIs per tenure band (months as a customer)."""
    usage, customers = _inputs(spark, tables_dir)
    return kpis.kpi_by_tenure_band(trailing_features(usage, settings.as_of), customers, settings.as_of)


def run_churn_segments(spark: SparkSession, tables_dir: str, settings: JobSettings = DEFAULTS) -> DataFrame:
    """Churn in every combination of customer attributes, with all subtotals."""
    return churn_segments(conform_customers(read_subscribers(spark, tables_dir)))


def run_payment_delay_by_method(
    spark: SparkSession, tables_dir: str, settings: JobSettings = DEFAULTS
) -> DataFrame:
    """Billing rows, mean days to pay and late share per payment method and contract."""
    usage, customers = _inputs(spark, tables_dir)
    return kpis.payment_delay_by_method(usage, customers, settings.as_of)


def run_feature_drift_by_date(spark: SparkSession, tables_dir: str, settings: JobSettings = DEFAULTS) -> DataFrame:
    """Per snapshot date of the history range, each feature's distribution and its weekly change."""
    usage = read_usage_events(spark, tables_dir)
    features = trailing_features_range(usage, settings.history_first, settings.history_last)
    return feature_drift_by_date(features)


def run_churn_survival_curve(spark: SparkSession, tables_dir: str, settings: JobSettings = DEFAULTS) -> DataFrame:
    """Share of customers still subscribed after each month of tenure, per contract."""
    return kpis.churn_survival_curve(conform_customers(read_subscribers(spark, tables_dir)))


def kpis_from_snapshots(spark: SparkSession, warehouse: Warehouse, first: dt.date, last: dt.date) -> DataFrame:
    """KPI rows of stored snapshot dates, read from the warehouse.

    Reads only the ``as_of_date`` partitions in range from
    customer_daily_features and joins raw_customers, as a scheduled report
    does after the gated refresh; no usage row is scanned.
    """
    features = warehouse.read_features(spark).where(F.col("as_of_date").between(F.lit(first), F.lit(last)))
    customers = warehouse.read(spark, RAW_CUSTOMERS_TABLE, schemas.RAW_CUSTOMERS)
    return kpis.kpis_by_date(spark, features, customers, (first, last))
