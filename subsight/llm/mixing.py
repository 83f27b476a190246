"""Mix document sources to target weights.

Every document gets a hash-random key; inside each source the documents are ordered by it, and
running totals of their word counts tell where the source's budget ends. A source whose target
exceeds its size is repeated: whole passes first, then the documents up to the budget.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from subsight.llm.common import cut, running_total, word_count

# Weights of the sources in code point order of their names, repeating; a null source comes last.
WEIGHTS = (5, 2, 1)
# Most passes over one source.
MAX_EPOCHS = 3


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """Words to take from each source, of a table (source, source_size) with one row per source.

    The targets share the total of all sizes in proportion to the weights. None exceeds
    ``max_epochs`` times its source; what a capped source leaves goes to the others by weight.
    Adds ``source_no`` and ``target``. Sources are few beside documents: this table is ordered whole.
    """
    everything = Window.partitionBy(F.lit(0))
    by_name = everything.orderBy(F.col("source").asc_nulls_last())
    # Sources reach their cap in the order of cap per weight. With the first k capped, the others
    # share the rest; the right k is the first at which the next source stays within its cap.
    by_cap = everything.orderBy("_cap_per_weight", "source_no")
    before = by_cap.rowsBetween(Window.unboundedPreceding, -1)
    after = by_cap.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    return (
        sizes.withColumn("source_no", F.row_number().over(by_name) - 1)
        .withColumn("_weight", F.element_at(F.array(*map(F.lit, weights)), (F.col("source_no") % len(weights) + 1).cast("int")))
        .withColumn("_cap", F.col("source_size") * F.lit(float(max_epochs)))
        .withColumn("_cap_per_weight", F.col("_cap") / F.col("_weight"))
        .withColumn(
            "_level",
            (F.sum("source_size").over(everything) - F.coalesce(F.sum("_cap").over(before), F.lit(0.0)))
            / F.sum("_weight").over(after),
        )
        .withColumn("_level", F.min(F.when(F.col("_level") <= F.col("_cap_per_weight"), F.struct("_cap_per_weight", "source_no", "_level"))).over(everything)["_level"])
        .withColumn("target", F.least("_cap", F.coalesce(F.col("_level"), F.lit(0.0)) * F.col("_weight")))
        .select("source", "source_no", "source_size", "target")
    )


def mix_sources(
    docs: DataFrame,
    size: Column | None = None,
    weights: tuple[int, ...] = WEIGHTS,
    max_epochs: int = MAX_EPOCHS,
    seed: int = 0,
    keep: tuple[str, ...] = ("doc_id",),
) -> DataFrame:
    """How often the mix repeats each document.

    ``docs`` has ``doc_id``, ``text`` and ``source``; ``size`` defaults to the number of words.
    Returns the ``keep`` columns, ``source``, ``size``, ``source_size``, ``target`` (of the
    source), ``copies`` and ``taken`` (size times copies). Documents enter whole: the one on which
    a budget ends is taken if that brings the source nearer to its target, so a source misses it
    by at most half a document. The order depends on the document and the seed alone, so reruns
    agree. Null texts have size 0 and are taken with the pass they fall into; null sources are one
    source; repeated rows count each; an empty table gives an empty result.
    """
    size = word_count(F.col("text")) if size is None else size
    rows = cut(
        docs.select(
            *keep, "source", size.alias("size"), F.xxhash64(F.lit(seed), "doc_id", "text").alias("_key")
        )
    )
    sizes = rows.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = source_targets(sizes, weights, max_epochs).withColumnRenamed("source", "_source")
    joined = rows.join(targets, F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
    ordered = running_total(joined, F.col("size"), "_key", "_before", within="source_no", ties=("size",))
    passes = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(F.lit(0))
    rest = F.col("target") - F.col("_passes") * F.col("source_size")
    return (
        ordered.withColumn("_passes", passes.cast("long"))
        .withColumn("copies", F.col("_passes") + (F.col("_before") + F.col("size") / 2 < rest).cast("long"))
        .withColumn("taken", F.col("size") * F.col("copies"))
        .select(*keep, "source", "size", "source_size", "target", "copies", "taken")
    )
