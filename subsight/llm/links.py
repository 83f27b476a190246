"""Connected components, and all-against-all comparisons inside groups of any size."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from subsight.llm.common import cut


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest node that each node of an undirected graph can reach.

    ``edges`` has long columns ``a`` and ``b``. Returns ``node`` and ``component``, one row per node
    that has an edge. Rounds of star contraction: every node first points its larger neighbours to
    its smallest neighbour, then its smaller ones; the rounds grow with the logarithm of the graph.
    """

    def pairs(df: DataFrame) -> DataFrame:
        return df.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()

    def state(df: DataFrame) -> tuple:
        return tuple(df.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    current = cut(pairs(edges))
    before = state(current)
    while before[0]:
        both = current.unionByName(current.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        large = pairs(both.join(least, "a").filter("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).unionByName(
            least.select("a", F.col("m").alias("b"))
        ))
        large = cut(large)
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        current = cut(pairs(large.join(least, "a").select("b", F.col("m").alias("c")).unionByName(
            least.select(F.col("a").alias("b"), F.col("m").alias("c"))
        ).toDF("a", "b")))
        after = state(current)
        if after == before:
            break
        before = after
    roots = current.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return current.toDF("node", "component").unionByName(roots)


def compare_blocks(
    rows: DataFrame,
    group: list[str],
    blocks: Column,
    compare: Callable[[pa.Table, np.ndarray | None], pa.RecordBatch],
    schema: str,
) -> DataFrame:
    """Compare all members of each group with each other, in tasks of bounded size.

    ``rows`` has a long ``node``; ``blocks`` says into how many blocks the row's group is split. Each
    pair of blocks is one call of ``compare``, with the members and their block numbers, or None
    when they are a single block. Members of different blocks meet once, those of one block once.
    """
    own = F.pmod(F.xxhash64(F.lit("block"), "node"), F.col("_blocks"))
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("_blocks") - 1))
    kept = [c for c in rows.columns if c not in group]
    tasks = (
        rows.withColumn("_blocks", blocks.cast("long"))
        .withColumn("_own", own)
        .withColumn("_other", other)
        .select(
            *kept,
            "_own",
            (F.col("_own") == F.col("_other")).alias("_alone"),
            F.xxhash64(*group, F.least("_own", "_other"), F.greatest("_own", "_other")).alias("_task"),
        )
    )

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for members in _runs(batches):
            if members.num_rows > 1:
                own = members["_own"].to_numpy()
                yield compare(members, None if (own == own[0]).all() else own)

    return tasks.repartition("_task").sortWithinPartitions("_task", "node").mapInArrow(run, schema)


def _runs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Tables of the consecutive rows with equal ``_task``."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        task = batch["_task"].to_numpy()
        cuts = [0, *(np.flatnonzero(task[1:] != task[:-1]) + 1).tolist(), batch.num_rows]
        if held and held[-1]["_task"][0].as_py() != task[0]:
            yield pa.Table.from_batches(held).combine_chunks()
            held = []
        for begin, end in zip(cuts[:-1], cuts[1:], strict=True):
            held.append(batch.slice(begin, end - begin))
            if end < batch.num_rows:
                yield pa.Table.from_batches(held).combine_chunks()
                held = []
    if held:
        yield pa.Table.from_batches(held).combine_chunks()


LINKS_SCHEMA = "node long, root long, n_links long"


def link_rows(nodes: np.ndarray, linked: np.ndarray, copies: np.ndarray) -> pa.RecordBatch:
    """Rows of LINKS_SCHEMA for a symmetric matrix of links: each member with any link, a member that
    it can reach (the same for all it can reach), and how many rows it is linked with."""
    root = np.full(len(nodes), -1)
    for start in np.flatnonzero(linked.any(axis=1)):
        if root[start] < 0:
            reached = frontier = np.arange(len(nodes)) == start
            while frontier.any():
                frontier = linked[frontier].any(axis=0) & ~reached
                reached = reached | frontier
            root[reached] = start
    found = root >= 0
    counts = linked[found] @ copies
    return pa.RecordBatch.from_arrays(
        [pa.array(nodes[found]), pa.array(nodes[root[found]]), pa.array(counts.astype(np.int64))],
        names=["node", "root", "n_links"],
    )


def label_classes(links: DataFrame, classes: DataFrame) -> DataFrame:
    """Component and number of links of every class of equal rows.

    ``links`` has the columns of LINKS_SCHEMA; ``classes`` has ``node``, ``first_id`` (the smallest id
    of its rows) and ``copies``. Returns ``node``, ``component`` (its smallest node),
    ``component_id`` (the smallest id that links reach) and ``n_links`` (other rows linked directly with each row of the class).
    """
    links = cut(links)
    components = connected_components(links.select(F.col("node").alias("a"), F.col("root").alias("b")))
    linked = classes.join(components, "node").select("node", "component", "first_id")
    smallest = linked.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = linked.join(smallest, "component").select("node", "component", "component_id")
    counts = links.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    return (
        classes.join(named, "node", "left")
        .join(counts, "node", "left")
        .select(
            "node",
            F.coalesce("component", "node").alias("component"),
            F.coalesce("component_id", "first_id").alias("component_id"),
            (F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        )
    )
