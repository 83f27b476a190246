"""Readers for the raw input tables.

Inputs are Parquet files named after the table (``<dir>/<name>.parquet``) or
folders of Parquet files. The customer export can also come as CSV; it is read
as text with its header and typed by column name, never by position, so extra
or reordered columns load.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from subsight import schemas


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def conform_to(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the schema's columns by name, cast to the declared types."""
    return df.select([F.col(f"`{f.name}`").cast(f.dataType).alias(f.name) for f in schema.fields])


def read_subscribers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return conform_to(read_table(spark, tables_dir, "subscribers"), schemas.SUBSCRIBERS)


def read_usage_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return conform_to(read_table(spark, tables_dir, "usage_events"), schemas.USAGE_EVENTS)


def read_dq_checks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return conform_to(read_table(spark, tables_dir, "dq_checks"), schemas.DQ_CHECKS)


def read_narrative_replies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return conform_to(read_table(spark, tables_dir, "narrative_replies"), schemas.NARRATIVE_REPLIES)


def read_customer_export_csv(spark: SparkSession, path: str) -> DataFrame:
    """Customer export from CSV with a header.

    Everything is read as text first (inference would turn an id like 001
    into a number), then typed by name; a missing column loads as null.
    """
    raw = spark.read.option("header", True).option("inferSchema", False).csv(path)
    present = set(raw.columns)
    cols = []
    for field in schemas.SUBSCRIBERS.fields:
        if field.name in present:
            value = F.col(f"`{field.name}`")
            if field.dataType.typeName() != "string":
                value = F.trim(value).try_cast(field.dataType)
            cols.append(value.cast(field.dataType).alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return raw.select(cols)


def read_customer_keys(spark: SparkSession, path: str, key: str = "customerID") -> DataFrame:
    """Customer ids of an export: the ``key`` column if present, else the first column."""
    if path.endswith(".csv") or os.path.splitext(path)[1] == ".csv":
        raw = spark.read.option("header", True).csv(path)
    else:
        raw = spark.read.parquet(path)
    column = key if key in raw.columns else raw.columns[0]
    return raw.select(F.col(f"`{column}`").cast("string").alias("customer_id"))
