"""Synthetic load-test data jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from subsight.operators import synthetic
from subsight.plans.settings import DEFAULTS, JobSettings
from subsight.sources.tables import read_subscribers
from subsight.sources.warehouse import Warehouse

GENERATED_TABLE = "generated_usage_events"


def write_generated_usage(
    spark: SparkSession, ids: DataFrame, warehouse: Warehouse, settings: JobSettings = DEFAULTS
) -> DataFrame:
    """Generate the synthetic feed for ``ids``, write it as Parquet and return the stored rows."""
    rows = synthetic.generate_usage_events(ids, settings.generator_end, settings.generator_days, settings.seed)
    warehouse.replace(rows, GENERATED_TABLE)
    return spark.read.parquet(warehouse.path(GENERATED_TABLE)).select(*rows.columns)


def run_customer_base_rates(spark: SparkSession, tables_dir: str, settings: JobSettings = DEFAULTS) -> DataFrame:
    """Each export id's latent data mean, voice mean and late-payment propensity."""
    ids = synthetic.distinct_customer_ids(read_subscribers(spark, tables_dir))
    return synthetic.customer_base_rates(ids, settings.seed)


def run_date_spine(spark: SparkSession, tables_dir: str, settings: JobSettings = DEFAULTS) -> DataFrame:
    """Every export id crossed with the generator's calendar."""
    ids = synthetic.distinct_customer_ids(read_subscribers(spark, tables_dir))
    return synthetic.date_spine(ids, settings.generator_end, settings.generator_days)


def run_generate_usage_events(
    spark: SparkSession, tables_dir: str, settings: JobSettings = DEFAULTS
) -> DataFrame:
    """Expand the export ids into the seeded synthetic usage table and store it."""
    ids = synthetic.distinct_customer_ids(read_subscribers(spark, tables_dir))
    return write_generated_usage(spark, ids, Warehouse.for_source(spark, tables_dir), settings)
