"""Exact ranks and rank statistics without funnelling a group into one task.

A window over a whole group (``row_number`` over a label, or a running sum
over every score of a feature) sends the group to a single task. Here rows
are first cut into buckets whose order agrees with the ranking order; a small
table of per-bucket counts gives each bucket its starting offset, and only the
rows of one bucket are ordered together. Results equal the global ones.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_HASH_BITS = 64


def keyed_hash(seed: int, purpose: str, *cols: str | Column) -> Column:
    """64-bit hash of (seed, purpose, columns): the same whatever the partitioning."""
    parts = [F.col(c) if isinstance(c, str) else c for c in cols]
    return F.xxhash64(F.lit(int(seed)), F.lit(purpose), *parts)


def bucketed_rank(
    df: DataFrame,
    partition_cols: Sequence[str],
    hash_col: str,
    tiebreak_cols: Sequence[str] = (),
    bucket_bits: int = 10,
    rank_col: str = "rank",
) -> DataFrame:
    """0-based rank of each row within ``partition_cols``, ordered by ``hash_col``.

    ``hash_col`` must be a well-mixed 64-bit hash (see :func:`keyed_hash`); its
    top bits pick one of ``2**bucket_bits`` buckets, and the order is (bucket,
    hash, tiebreak columns). Bucket offsets come from a table of at most
    groups x 2**bucket_bits rows.
    """
    parts = list(partition_cols)
    bucketed = df.withColumn(
        "_bucket", F.shiftrightunsigned(F.col(hash_col), _HASH_BITS - bucket_bits).cast("int")
    )
    counts = bucketed.groupBy(*parts, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*parts).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        *parts, "_bucket", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset")
    )
    within = Window.partitionBy(*parts, "_bucket").orderBy(hash_col, *tiebreak_cols)
    # The offsets table has one row per (group, bucket): bounded by the bucket count.
    ranked = bucketed.join(F.broadcast(offsets), [*parts, "_bucket"], "inner")
    return ranked.withColumn(
        rank_col, (F.row_number().over(within) - 1 + F.col("_offset")).cast("bigint")
    ).drop("_bucket", "_offset")


def grouped_auc(
    df: DataFrame,
    group_cols: Sequence[str],
    score_col: str,
    label_col: str,
    buckets: int = 64,
) -> DataFrame:
    """ROC AUC of ``score_col`` against a 0/1 ``label_col`` per group, exactly.

    AUC = sum over positive rows of (negatives with a lower score + half the
    negatives with an equal score) / (P x N): ties count one half. Null when a
    group has no positive or no negative row. Rows with a null score or a
    label other than 0/1 are ignored.

    Scores are first counted per (group, score); the distinct scores are cut
    into about ``buckets`` ranges by approximate quantiles, so running sums
    are taken over one range at a time plus a small offsets table.
    """
    groups = list(group_cols)
    counts = (
        df.where(F.col(score_col).isNotNull() & F.col(label_col).isin(0, 1))
        .groupBy(*groups, F.col(score_col).alias("_score"))
        .agg(
            F.count_if(F.col(label_col) == 1).alias("_pos"),
            F.count_if(F.col(label_col) == 0).alias("_neg"),
        )
    )
    fractions = [i / buckets for i in range(1, buckets)]
    bounds = counts.groupBy(*groups).agg(
        F.percentile_approx("_score", fractions, 10000).alias("_bounds")
    )
    # One row per group holding ``buckets`` numbers: bounded by the group count.
    bucketed = counts.join(F.broadcast(bounds), groups, "inner").withColumn(
        "_bucket", F.size(F.filter("_bounds", lambda b: b < F.col("_score")))
    ).drop("_bounds")
    in_bucket = Window.partitionBy(*groups, "_bucket").orderBy("_score").rowsBetween(
        Window.unboundedPreceding, -1
    )
    bucketed = bucketed.withColumn("_neg_below", F.coalesce(F.sum("_neg").over(in_bucket), F.lit(0)))
    bucket_neg = bucketed.groupBy(*groups, "_bucket").agg(F.sum("_neg").alias("_bucket_neg"))
    earlier = Window.partitionBy(*groups).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = bucket_neg.select(
        *groups, "_bucket", F.coalesce(F.sum("_bucket_neg").over(earlier), F.lit(0)).alias("_neg_offset")
    )
    # One row per (group, bucket): bounded by groups x buckets.
    scored = bucketed.join(F.broadcast(offsets), [*groups, "_bucket"], "inner")
    contribution = F.col("_pos").cast("double") * (
        F.col("_neg_offset") + F.col("_neg_below") + F.col("_neg") * F.lit(0.5)
    )
    totals = scored.groupBy(*groups).agg(
        F.sum(contribution).alias("_num"),
        F.sum("_pos").alias("n_pos"),
        F.sum("_neg").alias("n_neg"),
    )
    auc = F.when(
        (F.col("n_pos") > 0) & (F.col("n_neg") > 0),
        F.col("_num") / (F.col("n_pos").cast("double") * F.col("n_neg").cast("double")),
    )
    return totals.select(
        *groups,
        auc.alias("auc"),
        F.col("n_pos").cast("bigint").alias("n_pos"),
        F.col("n_neg").cast("bigint").alias("n_neg"),
    )


def ordered_rank(df: DataFrame, order: Sequence[Column], materialize: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Add ``rank``: the gapless place from 1 of every row in a total order of the whole table.

    Rows are sorted into ranges; each range is numbered by itself and starts where the ranges before
    it end. ``materialize`` (a checkpoint) stores the ranges, so both steps see the same ones.
    """
    ranges = materialize(df.repartitionByRange(*order).withColumn("_range", F.spark_partition_id()))
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    # One row per range: bounded by the number of shuffle partitions.
    starts = ranges.groupBy("_range").agg(F.count(F.lit(1)).alias("_n")).select(
        "_range", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_start")
    )
    place = F.row_number().over(Window.partitionBy("_range").orderBy(*order))
    return ranges.join(F.broadcast(starts), "_range").withColumn("rank", F.col("_start") + place).drop("_range", "_start")


def top_share_bounds(df: DataFrame, columns: Sequence[str], percent: int) -> dict[str, float]:
    """Per column, the least absolute value above 0 that at most ``percent`` % of its non-null values reach.

    Exact. Values are counted in narrow bins of their logarithm first; only the bin in which the
    share is used up is ordered value by value. Columns without such a value are left out.
    """
    sizes = df.select(
        F.inline(F.array(*[F.struct(F.lit(c).alias("name"), F.abs(F.col(c).cast("double")).alias("size")) for c in columns]))
    ).where("size is not null")
    sizes = sizes.withColumn("bin", F.floor(F.log("size") * 1000))  # null for 0, which comes last
    within = F.lit(percent) * F.col("total")
    by_bin = Window.partitionBy("name").orderBy(F.desc_nulls_last("bin")).rowsBetween(Window.unboundedPreceding, 0)
    bins = (
        sizes.groupBy("name", "bin")
        .agg(F.count(F.lit(1)).alias("n"), F.min("size").alias("least"))
        .withColumn("reached", F.sum("n").over(by_bin))
        .withColumn("total", F.sum("n").over(Window.partitionBy("name")))
        .withColumn("above", F.col("reached") - F.col("n"))
        .where(F.col("bin").isNotNull() & (100 * F.col("above") < within))
    )
    last = bins.groupBy("name").agg(
        F.min("bin").alias("bin"),
        F.max("above").alias("above"),
        F.max("total").alias("total"),
        F.min(F.when(100 * F.col("reached") <= within, F.col("least"))).alias("whole_bins"),
    )
    by_size = Window.partitionBy("name").orderBy(F.desc("size")).rowsBetween(Window.unboundedPreceding, 0)
    # One row per column.
    bounds = (
        sizes.join(F.broadcast(last), ["name", "bin"])
        .groupBy("name", "size", "above", "total", "whole_bins")
        .agg(F.count(F.lit(1)).alias("n"))
        .withColumn("reached", F.col("above") + F.sum("n").over(by_size))
        .groupBy("name")
        .agg(F.least(F.min(F.when(100 * F.col("reached") <= within, F.col("size"))), F.min("whole_bins")).alias("bound"))
    )
    return {r["name"]: r["bound"] for r in bounds.where("bound is not null").collect()}


def lower_medians(df: DataFrame, columns: Sequence[str]) -> dict[str, float]:
    """Exact median of each column's finite values: the lower middle one if their number is even.

    Approximate quantiles give a narrow interval around the median; only the values inside it are
    ordered one by one. Columns without a finite value are left out.
    """
    values = df.select(
        F.inline(F.array(*[F.struct(F.lit(c).alias("name"), F.col(c).cast("double").alias("value")) for c in columns]))
    ).where(F.abs("value") < float("inf"))
    near = values.groupBy("name").agg(
        F.count(F.lit(1)).alias("total"), F.percentile_approx("value", [0.499, 0.501], 10_000).alias("around")
    )
    by_value = Window.partitionBy("name").orderBy(F.asc_nulls_first("value")).rowsBetween(Window.unboundedPreceding, 0)
    # One row per column.
    medians = (
        values.join(F.broadcast(near), "name")
        .where(F.col("value") <= F.col("around")[1])
        .groupBy("name", "total", F.when(F.col("value") >= F.col("around")[0], F.col("value")).alias("value"))
        .agg(F.count(F.lit(1)).alias("n"))
        .withColumn("reached", F.sum("n").over(by_value))
        .where(F.col("value").isNotNull() & (2 * F.col("reached") >= F.col("total")))
        .groupBy("name")
        .agg(F.min("value").alias("median"))
    )
    return {r["name"]: r["median"] for r in medians.collect()}
