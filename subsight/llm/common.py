"""Helpers that the operators of this package share: lineage cuts, word counts, running totals."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from subsight.session import cut_lineage

# A word: a run of characters other than space and the control characters 9 to 13.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One table of a folder of Parquet tables."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def cut(df: DataFrame) -> DataFrame:
    """Store ``df`` in the shared checkpoint folder, so that later steps never run it again."""
    return cut_lineage(df)


def word_count(text: Column) -> Column:
    """Number of words of a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def running_total(df: DataFrame, amount: Column, key: str, name: str, within: str | None = None, ties: tuple[str, ...] = ()) -> DataFrame:
    """Add ``name``: the sum of ``amount`` over all rows that come before a row in the order of ``key``.

    ``key`` is an evenly spread 64-bit hash, read as unsigned. Its range is cut into equal slices;
    a row's total is the sum of all earlier slices (a table of one row per slice) plus a running
    sum inside its own slice, so no task orders more than one slice, however many rows one value
    of ``within`` holds. ``within`` is an optional non-null column: totals then start anew for
    each of its values. ``df`` is read twice; cut its lineage first if it is costly.
    """
    slices = 4 * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    width = (1 << 63) // slices + 1
    group = F.col(within) if within else F.lit(0)
    rows = df.withColumns(
        {
            "_group": group,
            "_slice": F.expr(f"shiftrightunsigned({key}, 1) div {width}"),
            "_amount": amount.cast("long"),
        }
    )
    earlier = Window.partitionBy("_group").orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        rows.groupBy("_group", "_slice")
        .agg(F.sum("_amount").alias("_sum"))
        .select("_group", "_slice", F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_start"))
    )
    inside = (
        Window.partitionBy("_group", "_slice")
        .orderBy(F.shiftrightunsigned(F.col(key), 1), *ties)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        rows.join(starts, ["_group", "_slice"])
        .withColumn(name, F.col("_start") + F.sum("_amount").over(inside) - F.col("_amount"))
        .drop("_group", "_slice", "_amount", "_start")
    )
