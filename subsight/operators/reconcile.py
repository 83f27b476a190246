"""Compare two tables as multisets of rows, day by day."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _day_sums(rows: DataFrame, day: str, count: str) -> DataFrame:
    """Rows of each day and a sum over their hashes, which no order of the rows changes."""
    # A null leaves a hash as it is, so the places of nulls are hashed too.
    digest = F.xxhash64(*rows.columns, *[F.col(c).isNull() for c in rows.columns]).cast("decimal(38,0)")
    return rows.groupBy(day).agg(F.count("*").alias(count), F.sum(digest).alias(f"{count}_sum"))


def reconcile_days(
    expected: DataFrame, found: DataFrame, day: str, store: Callable[[DataFrame], DataFrame], names: tuple[str, str]
) -> DataFrame:
    """Per day, how many rows two tables of equal columns have, and how many are missing or surplus in the second.

    Repeats count: a row found three times in one table and once in the other differs twice. Days are
    compared by checksums first, so rows are matched one by one only where a day differs. ``store``
    writes the differing rows, each with ``missing`` and ``surplus``, and returns them as stored. ``names``
    are the output columns for the tables' row counts.
    """
    left, right = names
    sums = _day_sums(expected, day, left).withColumnRenamed(day, "_day")
    both = sums.join(_day_sums(found, day, right), F.col("_day").eqNullSafe(F.col(day)), "full")
    both = both.withColumn(day, F.coalesce(day, "_day")).drop("_day")
    unequal = both.where(~(F.col(left).eqNullSafe(F.col(right)) & F.col(f"{left}_sum").eqNullSafe(F.col(f"{right}_sum"))))
    # At most one value per calendar day.
    days = [r[0] for r in unequal.select(day).collect()]
    wanted = F.col(day).isin([d for d in days if d is not None]) | (F.col(day).isNull() & F.lit(None in days))
    columns = expected.columns
    signed = expected.where(wanted).withColumn("_n", F.lit(1)).unionByName(found.where(wanted).withColumn("_n", F.lit(-1)))
    differing = (
        signed.groupBy(*columns)
        .agg(F.sum("_n").alias("_n"))
        .where("_n <> 0")
        .select(*columns, F.greatest("_n", F.lit(0)).alias("missing"), F.greatest(-F.col("_n"), F.lit(0)).alias("surplus"))
    )
    totals = store(differing).groupBy(F.col(day).alias("_day")).agg(F.sum("missing").alias("missing"), F.sum("surplus").alias("surplus"))
    return both.join(totals, F.col(day).eqNullSafe(F.col("_day")), "left").select(
        day, *[F.coalesce(c, F.lit(0)).alias(n) for c, n in ((left, left), (right, right), ("missing", "missing_rows"), ("surplus", "surplus_rows"))]
    )
