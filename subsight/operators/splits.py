"""Seeded, exactly stratified train/holdout splits.

Per label with n rows the holdout has exactly ceil(share x n) rows, and each
class gets floor(share x class size) or one more (largest remainders first),
so every class's holdout differs from its exact share by less than one row.
Which rows go is decided by a hash of (seed, label, row values): the same
input and seed give the same split however the data is partitioned. Ranks
inside a class come from the bucketed ranking, never a whole-class window.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from subsight.functions.ranking import bucketed_rank, keyed_hash
from subsight.operators.models import row_keys


class SplitError(ValueError):
    """Raised when a label cannot be split (its smaller class has fewer than two rows)."""


def holdout_quotas(class_sizes: dict[int, int], share: float) -> dict[int, int]:
    """Holdout rows per class: floor of the exact share, plus one for the largest remainders."""
    total = sum(class_sizes.values())
    target = math.ceil(share * total - 1e-9)
    quotas = {c: math.floor(share * n + 1e-9) for c, n in class_sizes.items()}
    remainders = sorted(
        ((share * n - quotas[c], c) for c, n in class_sizes.items()), key=lambda x: (-x[0], x[1])
    )
    missing = target - sum(quotas.values())
    for fraction, c in remainders:
        if missing <= 0:
            break
        if fraction > 1e-9:
            quotas[c] += 1
            missing -= 1
    return quotas


def stratified_split(
    spark: SparkSession,
    frame: DataFrame,
    label_col: str,
    seed: int,
    holdout_share: float = 0.2,
    key_cols: Sequence[str] | None = None,
) -> DataFrame:
    """``frame`` with a boolean ``is_holdout`` column, stratified by ``label_col``.

    ``key_cols`` (default: every column) identify a row for hashing; rows
    equal in all of them are interchangeable. Leave out inexact ones, such as means. Raises :class:`SplitError` when
    the smaller class has fewer than two rows.
    """
    return stratified_split_with_sizes(spark, frame, label_col, seed, holdout_share, key_cols)[0]


def stratified_split_with_sizes(
    spark: SparkSession,
    frame: DataFrame,
    label_col: str,
    seed: int,
    holdout_share: float = 0.2,
    key_cols: Sequence[str] | None = None,
) -> tuple[DataFrame, int, int]:
    """The split, plus the numbers of training and holdout rows it will hold."""
    keys = list(key_cols or frame.columns)
    hashed = frame.withColumn("_h", keyed_hash(seed, f"holdout:{label_col}", *keys))
    sizes = {
        int(r[label_col]): int(r["n"])
        for r in hashed.groupBy(label_col).agg(F.count(F.lit(1)).alias("n")).collect()
    }
    if len(sizes) < 2 or min(sizes.values()) < 2:
        raise SplitError(f"{label_col}: the smaller class has fewer than 2 rows ({sizes})")
    quotas = holdout_quotas(sizes, holdout_share)
    quota_table = spark.createDataFrame(
        [(c, q) for c, q in quotas.items()], f"`{label_col}` int, _quota bigint"
    )
    ranked = bucketed_rank(hashed, [label_col], "_h", tiebreak_cols=keys, rank_col="_rank")
    # The quota table has one row per class.
    split = (
        ranked.join(F.broadcast(quota_table), label_col, "inner")
        .withColumn("is_holdout", F.col("_rank") < F.col("_quota"))
        .drop("_h", "_rank", "_quota")
    )
    n_holdout = sum(quotas.values())
    return split, sum(sizes.values()) - n_holdout, n_holdout


def split_by_label(
    spark: SparkSession,
    frame: DataFrame,
    labels: Sequence[str],
    seed: int,
    holdout_share: float = 0.2,
) -> DataFrame:
    """Every training row once per label, with its label value and holdout flag."""
    parts = []
    for label in labels:
        split = stratified_split(spark, frame, label, seed, holdout_share, row_keys(frame))
        parts.append(
            split.select(
                F.lit(label).alias("label_name"),
                "customer_id",
                F.col(label).cast("int").alias("label_value"),
                "is_holdout",
            )
        )
    result = parts[0]
    for more in parts[1:]:
        result = result.unionByName(more)
    return result
