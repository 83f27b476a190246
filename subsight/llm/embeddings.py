"""Near-duplicate embeddings by Euclidean locality-sensitive hashing and exact cosine checks.

Normalised vectors are projected on random Gaussian directions and the projections cut into
intervals of fixed width (a 2-stable hash). Vectors that fall into the same intervals in any of
several tables are compared exactly. A pair counts in the first table that brings it together.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from subsight.llm.common import cut
from subsight.llm.links import LINKS_SCHEMA, compare_blocks, label_classes, link_rows
from subsight.llm.shingles import mix64

COSINE = 0.9
# With these, a pair of cosine 0.9 meets with probability 0.97, one of 0.95 with 0.999.
TABLES = 24
PROJECTIONS = 10
WIDTH = 2.0

_BLOCK_VECTORS = 2048
_BROADCAST_ROWS = 1_000_000


@lru_cache(maxsize=8)
def _directions(dimensions: int, tables: int, projections: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    random = np.random.default_rng([seed, dimensions])
    return random.normal(size=(dimensions, tables * projections)), random.uniform(size=tables * projections)


def bucket_keys(unit: np.ndarray, tables: int, projections: int, width: float, seed: int) -> np.ndarray:
    """Bucket of each vector (row) in each table (column)."""
    directions, shift = _directions(unit.shape[1], tables, projections, seed)
    cells = np.floor(unit @ directions / width + shift).astype(np.int64).view(np.uint64).reshape(len(unit), tables, projections)
    keys = np.full((len(unit), tables), unit.shape[1], dtype=np.uint64)
    for k in range(projections):
        keys = mix64(keys + cells[:, :, k])
    return (keys >> np.uint64(32)).astype(np.uint32)


def _unit(vectors: pa.Array) -> np.ndarray:
    flat = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(vectors), -1)
    flat = flat / np.abs(flat).max(axis=1, keepdims=True)  # no overflow in the squares
    return flat / np.linalg.norm(flat, axis=1, keepdims=True)


def _hash(tables: int, projections: int, width: float, seed: int) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Add ``keys``: the bucket of a vector in every table."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            sizes = whole["vector"].value_lengths().to_numpy(zero_copy_only=False)
            for size in np.unique(sizes):
                batch = whole.filter(pa.array(sizes == size))
                keys = bucket_keys(_unit(batch["vector"]), tables, projections, width, seed).view(np.int32)
                offsets = np.arange(len(keys) + 1, dtype=np.int32) * tables
                lists = pa.ListArray.from_arrays(pa.array(offsets), pa.array(keys.ravel()))
                yield pa.RecordBatch.from_arrays([*batch.columns, lists], names=[*batch.schema.names, "keys"])

    return run


def _compare(cosine: float) -> Callable[[pa.Table, np.ndarray | None], pa.RecordBatch]:
    def run(members: pa.Table, own: np.ndarray | None) -> pa.RecordBatch:
        unit = _unit(members["vector"].combine_chunks())
        linked = unit @ unit.T >= cosine
        np.fill_diagonal(linked, False)
        if linked.any():
            earlier = members["table"][0].as_py()
            keys = members["keys"].combine_chunks().flatten().to_numpy().reshape(len(unit), earlier)
            for table in range(earlier):
                linked &= keys[:, table, None] != keys[:, table]
            if own is not None:
                linked &= own[:, None] != own
        return link_rows(members["node"].to_numpy(), linked, members["copies"].to_numpy())

    return run


def is_comparable(vector: Column) -> Column:
    """Whether a vector has a direction: not null, not zero, all components finite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def link_similar_vectors(
    vectors: DataFrame,
    cosine: float = COSINE,
    tables: int = TABLES,
    projections: int = PROJECTIONS,
    width: float = WIDTH,
    seed: int = 0,
) -> DataFrame:
    """Link vectors whose cosine is at least ``cosine``.

    ``vectors`` has ``vec_id`` and ``embedding``. Returns one row per vector: ``vec_id``,
    ``n_links`` (other vectors linked directly), ``component_id`` (the smallest id that links
    reach) and ``kept`` (whether that is its own). Every link is checked in double precision, so
    none lies below the threshold; see TABLES for how many above it are found. Vectors that are
    null, zero, or hold null or non-finite components link with nothing, nor do vectors of
    different length. Equal vectors are compared once and are links of each other.
    """
    valid = is_comparable(F.col("embedding"))
    rows = vectors.select("vec_id", "embedding", F.when(valid, F.xxhash64("embedding")).alias("node"))
    classes = (
        rows.filter("node is not null")
        .groupBy("node")
        .agg(F.min("vec_id").alias("first_id"), F.count("*").alias("copies"), F.first("embedding").alias("vector"))
    )
    columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in classes.schema)
    classes = cut(classes.mapInArrow(_hash(tables, projections, width, seed), f"{columns}, keys array<int>"))
    # Only buckets and ids are shuffled for all tables; vectors follow where a bucket has two or more.
    place = F.shiftleft((F.col("size") * tables + F.col("table")).cast("long"), 32)
    entries = classes.select("node", F.size("vector").alias("size"), F.posexplode("keys").alias("table", "key")).select(
        "node", "table", place.bitwiseOR(F.col("key").cast("long").bitwiseAND(F.lit(0xFFFFFFFF))).alias("bucket")
    )
    shared = cut(entries.groupBy("bucket").agg(F.count("*").alias("members")).filter("members > 1"))
    shared = F.broadcast(shared) if shared.count() <= _BROADCAST_ROWS else shared
    members = (
        entries.join(shared, "bucket")
        .join(classes.select("node", "copies", "vector", "keys"), "node")
        .withColumn("keys", F.slice("keys", 1, F.col("table")))  # only earlier tables matter to a pair
    )
    links = compare_blocks(members, ["bucket"], F.ceil(F.col("members") / _BLOCK_VECTORS), _compare(cosine), LINKS_SCHEMA)
    labels = label_classes(links, classes)
    found = rows.select("vec_id", "node").join(labels, "node", "left")
    component = F.when(F.col("node").isNull(), F.col("vec_id")).otherwise(F.col("component_id"))
    return found.select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        component.alias("component_id"),
        component.eqNullSafe(F.col("vec_id")).alias("kept"),
    )
