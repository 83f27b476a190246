"""Spark session settings and shared storage locations.

Jobs never pick machine-local folders. Derived tables go under the session's
``spark.sql.warehouse.dir`` and lineage cuts go to ``spark.checkpoint.dir``;
both name shared storage on a cluster. Only when the checkpoint folder is unset
(a laptop or a test) does the library pick one, inside the warehouse.
"""

from __future__ import annotations

import hashlib
import os
import re
import warnings

from pyspark.sql import DataFrame, SparkSession

# Settings that matter at scale: adaptive execution re-plans joins and
# partition counts from real shuffle sizes and splits skewed join partitions
# (one pooled account can hold a large share of the feed).
SCALE_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Upper size of a coalesced shuffle partition; a large initial partition count then costs
    # little where a stage turns out small.
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "static",
    # Checkpoint files of lineage cuts are removed once their DataFrame is unreachable.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(
    master: str | None = None,
    app_name: str = "subsight",
    shuffle_partitions: int | None = None,
    extra_conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session with the library's settings.

    On a cluster leave ``master`` unset and let the launcher decide. Set
    ``shuffle_partitions`` to about the largest shuffle's bytes / 200 MB (for
    a full scan of a 100 TB feed after partial aggregation, tens of thousands);
    adaptive execution merges small partitions back. On a shared, busy
    cluster also pass ``spark.sql.adaptive.coalescePartitions.parallelismFirst
    = false`` so merged partitions grow to the 256 MB advisory size; on a
    single machine keeping parallelism first is faster.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = builder.config("spark.ui.enabled", "false")
    for key, value in SCALE_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra_conf or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def warehouse_root(spark: SparkSession, source_dir: str | None = None) -> str:
    """Folder for the library's derived tables.

    When ``source_dir`` is given, the tables built from that source get their
    own namespace, so two raw sources never write into each other's tables or
    stream checkpoints. On a cluster all executors must share the folder. A
    warehouse in the working folder (Spark's default) may be shared or not, which
    its name doesn't tell, so there it is only warned about.
    """
    base = (spark.conf.get("spark.sql.warehouse.dir", None) or "spark-warehouse").rstrip("/")
    in_working_folder = base.removeprefix("file:") in ("spark-warehouse", os.path.abspath("spark-warehouse"))
    if in_working_folder and not (spark.sparkContext.master or "local").startswith("local"):
        warnings.warn(f"all executors must share {base}; if they don't, set spark.sql.warehouse.dir", stacklevel=2)
    if source_dir is None:
        return f"{base}/subsight"
    digest = hashlib.sha1(_absolute(source_dir).encode("utf-8")).hexdigest()[:12]
    return f"{base}/subsight_{digest}"


def _absolute(path: str) -> str:
    """A local path without its working folder; an address with a scheme stays as it is."""
    return path.rstrip("/") if re.match(r"[A-Za-z][\w+.-]*:", path) else os.path.abspath(path)


def checkpoint_root(spark: SparkSession, fallback: str | None = None) -> str:
    """The shared checkpoint folder, setting it on the context only if unset.

    Without any setting it lies under ``fallback``, or else in the warehouse, which is not
    looked up before that.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    target = configured or f"{(fallback or warehouse_root(spark)).rstrip('/')}/_checkpoints"
    sc.setCheckpointDir(target)
    return sc.getCheckpointDir() or target


def cut_lineage(df: DataFrame, fallback_root: str | None = None) -> DataFrame:
    """Materialise ``df`` to the reliable checkpoint folder and cut its lineage.

    A reliable checkpoint survives the loss of executors; the plan that built
    ``df`` is not re-run by later actions.
    """
    checkpoint_root(df.sparkSession, fallback_root)
    return df.checkpoint(eager=True)
