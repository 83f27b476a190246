"""Joins and merges along time: last match before a moment, overlapping periods, unbroken spells."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def month_of(time: Column) -> Column:
    return F.trunc(time, "month")


def as_of_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    left_time: str,
    right_time: str,
    values: Sequence[str],
    span: Callable[[Column], Column] = month_of,
) -> DataFrame:
    """Rows of ``left`` with ``right_time`` and ``values`` of the key's last ``right`` row before ``left_time``.

    Rows without an earlier match, or with a null key or time, are left out. Time is cut into spans: each
    task orders the different times of one key in one span, and the last row of a span is carried on to the
    spans after it. So a key with very many rows is neither ordered in one task nor paired with all times.
    ``span`` must grow with time.
    """
    value = F.struct(F.col(right_time), *values)
    known = right.where(F.col(key).isNotNull() & F.col(right_time).isNotNull()).select(key, F.col(right_time).alias("_time"), value.alias("_value"))
    wanted = left.where(F.col(key).isNotNull() & F.col(left_time).isNotNull()).select(key, F.col(left_time).alias("_time")).distinct()
    both = known.unionByName(wanted, allowMissingColumns=True).withColumn("_span", span(F.col("_time")))
    # Matches of the very same time come after the row that looks for earlier ones.
    inside = Window.partitionBy(key, "_span").orderBy("_time", F.col("_value").isNotNull(), "_value").rowsBetween(Window.unboundedPreceding, 0)
    before = Window.partitionBy(key).orderBy("_span").rowsBetween(Window.unboundedPreceding, -1)
    carried = both.groupBy(key, "_span").agg(F.max("_value").alias("_last")).withColumn("_carried", F.last("_last", ignorenulls=True).over(before))
    matched = (
        both.withColumn("_match", F.last("_value", ignorenulls=True).over(inside))
        .where("_value is null")
        .join(carried.select(key, "_span", "_carried"), [key, "_span"])
        .select(F.col(key).alias("_key"), "_time", F.coalesce("_match", "_carried").alias("_match"))
        .where("_match is not null")
    )
    joined = left.join(matched, (F.col(key) == F.col("_key")) & (F.col(left_time) == F.col("_time")))
    return joined.select(*left.columns, "_match.*")


def overlap_join(
    left: DataFrame, right: DataFrame, key: str, left_days: tuple[str, str], right_days: tuple[str, str], bin_days: int = 32
) -> DataFrame:
    """Pairs of rows with an equal ``key`` whose periods share a day.

    Periods are given by the columns of their first and last day; one that ends before it begins matches
    nothing. Periods meet in bins of ``bin_days`` days, so a key's rows are not all paired with each other,
    and a pair is reported only in the first bin that both reach. Other columns must have different names.
    """

    def bin_of(day: str) -> Column:
        return F.floor(F.unix_date(day) / bin_days)

    def binned(df: DataFrame, days: tuple[str, str], first: str) -> DataFrame:
        begin, end = days
        reached = F.explode(F.sequence(bin_of(begin), bin_of(end)))
        return df.where(F.col(begin) <= F.col(end)).withColumn(first, bin_of(begin)).withColumn("_bin", reached)

    (left_first, left_last), (right_first, right_last) = left_days, right_days
    pairs = binned(left, left_days, "_left_bin").join(binned(right, right_days, "_right_bin"), [key, "_bin"])
    shared = (F.col(left_first) <= F.col(right_last)) & (F.col(right_first) <= F.col(left_last))
    first = F.col("_bin") == F.greatest("_left_bin", "_right_bin")
    return pairs.where(shared & first).drop("_bin", "_left_bin", "_right_bin")


def merge_spells(spells: DataFrame, key: str = "customer_id") -> DataFrame:
    """Join spells of a key that overlap or follow each other without a day between them.

    A spell has ``first_day``, ``last_day`` and ``rows``; a single day is a spell too. Merging parts that
    were merged before gives the same spells, whatever the order of arrival.
    """
    starts = spells.groupBy(key, "first_day").agg(F.max("last_day").alias("last_day"), F.sum("rows").alias("rows"))
    ordered = Window.partitionBy(key).orderBy("first_day")
    reached = F.max("last_day").over(ordered.rowsBetween(Window.unboundedPreceding, -1))
    fresh = F.coalesce(F.col("first_day") > F.date_add(reached, 1), F.lit(True))
    numbered = starts.withColumn("_fresh", fresh.cast("int")).withColumn("_spell", F.sum("_fresh").over(ordered))
    return numbered.groupBy(key, "_spell").agg(
        F.min("first_day").alias("first_day"), F.max("last_day").alias("last_day"), F.sum("rows").alias("rows")
    ).drop("_spell")
