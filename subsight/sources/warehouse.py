"""The warehouse: derived tables stored as Parquet under one root folder.

``raw_customers`` and ``raw_usage_events`` are replaced whole on each load.
``customer_daily_features`` is partitioned by ``as_of_date`` and replaced one
date at a time, so a refresh touches only its own partition and a reader of
one date prunes every other.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from subsight import schemas
from subsight.session import warehouse_root

FEATURES_TABLE = "customer_daily_features"

# Target rows per written Parquet file of the snapshot table.
ROWS_PER_FILE = 5_000_000


def _is_missing(exc: Exception) -> bool:
    text = str(exc)
    return "PATH_NOT_FOUND" in text or "Path does not exist" in text or "UNABLE_TO_INFER_SCHEMA" in text


@dataclass(frozen=True)
class Warehouse:
    """Location of the derived tables; every path is below ``root``."""

    root: str

    @classmethod
    def for_source(cls, spark: SparkSession, source_dir: str | None = None) -> Warehouse:
        return cls(warehouse_root(spark, source_dir))

    def path(self, table: str) -> str:
        return f"{self.root.rstrip('/')}/{table}"

    def read(self, spark: SparkSession, table: str, schema: StructType | None = None) -> DataFrame:
        """Read a table; an absent table reads as empty when a schema is given."""
        reader = spark.read if schema is None else spark.read.schema(schema)
        try:
            return reader.parquet(self.path(table))
        except Exception as exc:
            if schema is not None and _is_missing(exc):
                return spark.createDataFrame([], schema)
            raise

    def replace(self, df: DataFrame, table: str, partition_by: str | None = None) -> None:
        """Replace a whole table with ``df``, optionally laid out in folders by one column.

        Rows are then gathered by that column, so a folder gets a few files of good size (large
        ones are split at run time) instead of one from every task.
        """
        if partition_by:
            df = df.hint("rebalance", F.col(partition_by))
        writer = df.write.mode("overwrite")
        if partition_by:
            writer = writer.partitionBy(partition_by)
        writer.parquet(self.path(table))

    # -- the feature snapshot table -------------------------------------------------

    def partition_path(self, table: str, column: str, value: dt.date) -> str:
        return f"{self.path(table)}/{column}={value.isoformat()}"

    def read_features(self, spark: SparkSession) -> DataFrame:
        columns = [f.name for f in schemas.CUSTOMER_DAILY_FEATURES.fields]
        return self.read(spark, FEATURES_TABLE, schemas.CUSTOMER_DAILY_FEATURES).select(*columns)

    def replace_feature_partition(self, rows: DataFrame, as_of: dt.date, row_count: int | None = None) -> None:
        """Statically overwrite the ``as_of_date`` partition with ``rows``.

        A static overwrite of the one partition folder also clears the date
        when ``rows`` is empty, which a dynamic overwrite would not. With a
        known ``row_count`` the rows are narrowed (no shuffle) to files of
        about :data:`ROWS_PER_FILE` rows, each sorted by customer id so that
        row-group statistics prune lookups of single customers.
        """
        body = rows.drop("as_of_date")
        if row_count is not None:
            files = max(1, -(-row_count // ROWS_PER_FILE))
            if files < body.rdd.getNumPartitions():
                body = body.coalesce(files)
            body = body.sortWithinPartitions("customer_id")
        body.write.mode("overwrite").parquet(self.partition_path(FEATURES_TABLE, "as_of_date", as_of))

    def replace_feature_partitions(self, rows: DataFrame, row_count: int, dates: int) -> None:
        """Dynamically overwrite exactly the ``as_of_date`` partitions present in ``rows``.

        Rows are first grouped into files of about :data:`ROWS_PER_FILE` rows
        of one date each (a shuffle of the snapshot rows, keyed by date and a
        customer-id bucket); otherwise every task would write a small file for
        every date it holds.
        """
        per_date = max(1, -(-row_count // (max(1, dates) * ROWS_PER_FILE)))
        laid_out = rows.repartition(
            max(1, dates) * per_date, "as_of_date", F.pmod(F.xxhash64("customer_id"), F.lit(per_date))
        ).sortWithinPartitions("as_of_date", "customer_id")
        (
            laid_out.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("as_of_date")
            .parquet(self.path(FEATURES_TABLE))
        )


def features_at(warehouse: Warehouse, spark: SparkSession, as_of: dt.date) -> DataFrame:
    """The stored snapshot rows of one date (a partition prune)."""
    return warehouse.read_features(spark).where(F.col("as_of_date") == F.lit(as_of))
