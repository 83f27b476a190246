"""Building blocks of the streaming jobs.

Sources are folders of Parquet files read with a declared schema; files are
taken oldest first, so a feed landed in load order is processed in load
order. Every query has a checkpoint folder that records its progress; a
stopped query restarted with the same checkpoint resumes after the last
committed micro-batch.

Two exactly-once sink patterns are used:

- the built-in Parquet file sink for row-by-row outputs (its commit log
  lists the files of committed batches, and readers see only those);
- per-batch partial aggregates for totals: ``foreachBatch`` writes each
  micro-batch's aggregate to its own ``batch_id=N`` folder with an overwrite,
  so a batch re-run after a failure replaces its own output. Readers merge
  the partials (sums of sums, maxima of maxima). No unbounded state is kept
  and late rows are never dropped. A compaction job can fold old partials.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from subsight.sources.warehouse import Warehouse


def stream_source(
    spark: SparkSession,
    path: str,
    schema: StructType,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """A streaming DataFrame over a Parquet folder.

    Streaming file sources list folders; a single local Parquet file is read
    through its folder with a file-name filter. Any other path (including
    remote storage) is taken as a folder of Parquet files.
    """
    reader = spark.readStream.schema(schema).option("latestFirst", "false")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if os.path.isfile(path):
        folder, name = os.path.split(path)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def checkpoint_location(spark: SparkSession, warehouse: Warehouse, name: str) -> str:
    """Checkpoint folder of a named query: under the session's streaming checkpoint root if set.

    There each source has its own folder, named like its part of the warehouse.
    """
    configured = spark.conf.get("spark.sql.streaming.checkpointLocation", None)
    if configured:
        namespace = "/".join(warehouse.root.rstrip("/").split("/")[-2:])
        return f"{configured.rstrip('/')}/{namespace}/{name}"
    return warehouse.path(f"_streams/{name}/checkpoint")


def run_available(writer: DataStreamWriter, timeout_seconds: float | None = None) -> None:
    """Process everything available now (in as many micro-batches as the source allows), then stop."""
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination(timeout_seconds)
    error = query.exception()
    if error is not None:
        raise error
    if query.isActive:
        query.stop()


class BatchPartials:
    """``foreachBatch`` function writing one partial aggregate per micro-batch."""

    def __init__(self, path: str, keys: Sequence[str | Column], aggregates: Sequence[Column]):
        self.path = path
        self.keys = list(keys)
        self.aggregates = list(aggregates)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        partial = batch.groupBy(*self.keys).agg(*self.aggregates)
        partial.write.mode("overwrite").parquet(f"{self.path}/batch_id={batch_id}")


def read_partials(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """All committed partials (an empty frame when none were written yet)."""
    try:
        return spark.read.schema(schema).parquet(path)
    except Exception as exc:
        text = str(exc)
        if "PATH_NOT_FOUND" in text or "Path does not exist" in text:
            return spark.createDataFrame([], schema)
        raise


def foreach_batch_writer(
    stream: DataFrame, function: Callable[[DataFrame, int], None], checkpoint: str, name: str
) -> DataStreamWriter:
    return stream.writeStream.queryName(name).option("checkpointLocation", checkpoint).foreachBatch(function)


def merged_partials(
    spark: SparkSession,
    path: str,
    schema: StructType,
    keys: Sequence[str],
    merges: Sequence[Column],
    compact: bool = False,
) -> DataFrame:
    """The merged totals of all committed partials, reading at most one compacted version.

    ``merges`` aggregate partial columns into totals (sums of sums, maxima of
    maxima) and must keep the column names, so a merged table is itself a
    valid partial.
    """
    return merged_by(spark, path, schema, lambda df: df.groupBy(*keys).agg(*merges), compact)


def merged_by(
    spark: SparkSession, path: str, schema: StructType, merge: Callable[[DataFrame], DataFrame], compact: bool = False
) -> DataFrame:
    """All committed partials as ``merge`` joins them, reading at most one compacted version.

    The result of ``merge`` must be a valid partial itself. Totals up to batch N are kept under
    ``<path>_compacted/upto_batch=N``; a reader takes the newest one plus the
    partials of later batches. Reading writes nothing unless ``compact`` asks
    for a new compacted version, which a scheduled job does from time to time.
    A version counts once it is listed as complete, after its rows are written.
    Nothing is deleted: superseded folders are left for the operator's retention.
    """
    compacted_root = f"{path}_compacted"
    partials = read_partials(spark, path, schema)
    latest = _latest_compacted(spark, compacted_root)
    base_batch = -1 if latest is None else latest
    tail = partials.where(F.col("batch_id") > F.lit(base_batch)).drop("batch_id")
    if latest is not None:
        base = spark.read.parquet(f"{compacted_root}/upto_batch={latest}")
        combined = base.unionByName(tail)
    else:
        combined = tail
    merged = merge(combined)
    if compact:
        pending = [r["batch_id"] for r in partials.where(F.col("batch_id") > F.lit(base_batch)).select("batch_id").distinct().collect()]
        if pending:
            upto = max(pending)
            if latest is not None:
                bounded = base.unionByName(
                    partials.where(F.col("batch_id").between(F.lit(base_batch + 1), F.lit(upto))).drop("batch_id")
                )
            else:
                bounded = partials.where(F.col("batch_id") <= F.lit(upto)).drop("batch_id")
            merge(bounded).write.mode("overwrite").parquet(f"{compacted_root}/upto_batch={upto}")
            spark.createDataFrame([(upto,)], "upto_batch int").coalesce(1).write.mode("append").parquet(
                f"{compacted_root}_versions"
            )
            return merged_by(spark, path, schema, merge)
    return merged


def _latest_compacted(spark: SparkSession, compacted_root: str) -> int | None:
    try:
        versions = spark.read.schema("upto_batch int").parquet(f"{compacted_root}_versions").collect()
    except Exception as exc:
        text = str(exc)
        if "PATH_NOT_FOUND" in text or "Path does not exist" in text or "UNABLE_TO_INFER_SCHEMA" in text:
            return None
        raise
    return max((r["upto_batch"] for r in versions), default=None)
