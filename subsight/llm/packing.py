"""Pack documents into padded batches with optimal length buckets.

The histogram of all lengths goes to a dynamic program that picks the bucket boundaries with the
least padding. Inside each bucket, rows form batches that hold a fixed token budget when padded.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from subsight.llm.common import cut, running_total, word_count

# Longest row of a batch; longer documents continue in further rows.
MAX_LENGTH = 4096
BUCKETS = 16
# Tokens of one batch, padding included.
BATCH_TOKENS = 65536


def bucket_bounds(counts: dict[int, int], buckets: int) -> list[int]:
    """Upper bounds of at most ``buckets`` length ranges that minimise the total padding.

    ``counts`` maps each length to its number of rows. Every row is padded to the upper bound of
    its range, which is always a length that occurs.
    """
    if not counts:
        return []
    lengths = np.array(sorted(counts), dtype=np.float64)
    rows = np.concatenate(([0.0], np.cumsum([counts[int(x)] for x in lengths])))
    n = len(lengths)
    # cost[j]: fewest padded tokens of the first j lengths; one more bucket in each turn.
    cost = np.concatenate(([0.0], rows[1:] * lengths))
    cuts = []
    for _ in range(min(buckets, n) - 1):
        better, start = cost.copy(), np.full(n + 1, -1)
        for j in range(1, n + 1):
            options = cost[:j] + (rows[j] - rows[:j]) * lengths[j - 1]
            i = int(np.argmin(options))
            if options[i] < better[j]:
                better[j], start[j] = options[i], i
        cuts.append(start)
        cost = better
    bounds, j = [], n
    for start in reversed(cuts):
        if start[j] > 0:
            bounds.append(int(lengths[j - 1]))
            j = start[j]
    return sorted({*bounds, int(lengths[j - 1])})


def pack_documents(
    docs: DataFrame,
    length: Column | None = None,
    max_length: int = MAX_LENGTH,
    buckets: int = BUCKETS,
    batch_tokens: int = BATCH_TOKENS,
    seed: int = 0,
) -> DataFrame:
    """Place every document in padded batches.

    ``docs`` has ``doc_id`` and ``text``; ``length`` counts a document's tokens and defaults to its
    words. Returns one row per piece of at most ``max_length`` tokens: ``doc_id``, ``piece`` (from
    0), ``start`` and ``length`` in tokens, ``padded_length``, ``batch`` (from 0 in each padded
    length) and ``slot`` in the batch. A batch holds ``batch_tokens // padded_length`` rows, one at
    least, in a seeded random order that reruns repeat. Texts without tokens, null ones included,
    return one row of length 0 without a batch. Repeated rows are packed each.
    """
    tokens = word_count(F.col("text")) if length is None else length
    pieces = cut(
        docs.select("doc_id", tokens.cast("long").alias("_tokens"))
        .withColumn("piece", F.explode(F.sequence(F.lit(0).cast("long"), F.greatest(F.ceil(F.col("_tokens") / max_length) - 1, F.lit(0)).cast("long"))))
        .withColumn("start", F.col("piece") * max_length)
        .withColumn("length", F.least(F.col("_tokens") - F.col("start"), F.lit(max_length)))
        .select("doc_id", "piece", "start", "length", F.xxhash64(F.lit(seed), "doc_id", "piece").alias("_key"))
    )
    # At most max_length rows, whatever the size of the corpus.
    histogram = {x["length"]: x["count"] for x in pieces.filter("length > 0").groupBy("length").count().collect()}
    bounds = bucket_bounds(histogram, buckets)
    upper = F.lit(None).cast("long")
    for bound in reversed(bounds):
        upper = F.when(F.col("length") <= bound, F.lit(bound).cast("long")).otherwise(upper)
    placed = pieces.withColumn("padded_length", F.when(F.col("length") > 0, upper).otherwise(F.lit(0)).cast("long"))
    numbered = running_total(placed, F.lit(1), "_key", "_index", within="padded_length", ties=("length",))
    per_batch = F.greatest(F.floor(F.lit(batch_tokens) / F.col("padded_length")), F.lit(1))
    filled = F.col("length") > 0
    return numbered.select(
        "doc_id",
        "piece",
        "start",
        "length",
        "padded_length",
        F.when(filled, F.floor(F.col("_index") / per_batch)).alias("batch"),
        F.when(filled, F.col("_index") % per_batch).alias("slot"),
    )
