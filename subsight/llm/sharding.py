"""Even shards that keep linked documents together, by balanced label propagation.

Documents with the same link value are neighbours. Every linked document starts in a random shard;
then each link's documents move to the shard that holds most of their bytes, among those with room
for all of them, until every link has its place. A link is split only if no shard has room for it,
and then over as few shards as possible. Documents without neighbours fill all shards to the same size.
"""

from __future__ import annotations

from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from subsight.llm.common import cut, running_total

# Links above these parts of a shard's quota move before smaller ones, while most of the room is left.
LARGE_FIRST = (1 / 4, 1 / 64, 0)


def _split_links(links: pa.Table, room: list[float]) -> pa.Table:
    """Shards of each link that fits into none, and the bytes of it at which the next shard begins; lowers ``room``."""
    links = links.sort_by([("bytes", "descending"), ("_key", "ascending")])
    places, ends = [], []
    for size in links["bytes"].to_pylist():
        place, end, at = [], [], 0.0
        for shard in sorted(range(len(room)), key=lambda s: -room[s]):
            part = min(size - at, room[shard])
            room[shard] -= part
            at += part
            place.append(shard)
            end.append(at)
            if at >= size:
                break
        places.append(place)
        ends.append(end[:-1])
    return pa.table({"link": links["link"], "_places": pa.array(places, pa.list_(pa.int32())), "_ends": pa.array(ends, pa.list_(pa.float64()))})


def _propagate(links: DataFrame, room: list[float], seed: int) -> DataFrame:
    """One round: links that move as a whole to the shard with most of their bytes; lowers ``room``."""
    rooms = F.array(*[F.lit(float(x)) for x in room])

    def fits(shard):
        return F.element_at(rooms, shard + 1) >= F.col("bytes")

    near = F.array_max(F.transform(F.filter("held", lambda x: fits(x["shard"])), lambda x: F.struct(x["bytes"], x["shard"])))["shard"]
    far = F.filter(F.array(*[F.lit(s) for s in range(len(room))]), fits)
    any_far = F.when(F.size(far) > 0, F.get(far, F.pmod(F.xxhash64(F.lit(seed), "_key"), F.size(far)).cast("int")))
    wanted = cut(links.withColumn("_to", F.coalesce(near, any_far)).filter("_to is not null"))
    ordered = running_total(wanted, F.col("bytes"), "_key", "_ahead", within="_to", ties=("link",))
    moved = cut(ordered.filter(F.col("_ahead") + F.col("bytes") <= F.element_at(rooms, F.col("_to") + 1)).select("link", "_to", "bytes"))
    for x in moved.groupBy("_to").agg(F.sum("bytes").alias("bytes")).collect():
        room[x["_to"]] -= x["bytes"]
    return moved.select("link", "_to")


def shard_documents(docs: DataFrame, shards: int = 8, seed: int = 0, keep: tuple[str, ...] = ("doc_id", "size")) -> DataFrame:
    """Put every row of ``docs`` into one of ``shards`` shards of nearly equal bytes.

    ``docs`` has ``doc_id``, ``size`` (a positive long), ``link`` (rows with equal values belong
    together; null: no neighbours). Returns the ``keep`` columns, ``shard`` (from 0) and ``slot``
    (gapless from 0 inside the shard). Links larger than a shard's quota are split over as few shards
    as hold them; of the others, only those that fit into no shard any more.
    Shard sizes differ by at most about one document from the mean. Equal rows count each; an empty
    table gives an empty result.
    """
    kept = [*dict.fromkeys((*keep, "size", "link"))]
    rows = cut(docs.select(*kept, F.xxhash64(F.lit(seed), "doc_id", "size", "link").alias("_key")))
    quota = (rows.agg(F.sum("size")).first()[0] or 0) / shards

    start = F.pmod(F.xxhash64(F.lit(seed), F.lit("start"), "_key"), F.lit(shards)).cast("int")
    votes = rows.filter("link is not null").groupBy("link", start.alias("shard")).agg(F.sum("size").alias("bytes"), F.count("*").alias("_n"))
    links = cut(
        votes.groupBy("link")
        .agg(F.sum("bytes").alias("bytes"), F.sum("_n").alias("_n"), F.collect_list(F.struct("shard", "bytes")).alias("held"))
        .filter("_n > 1")
        .select("link", "bytes", "held", F.xxhash64(F.lit(seed), "link").alias("_key"))
    )
    room = [quota] * shards
    # Links above the quota fit into no shard; there are fewer of them than shards.
    split = [_split_links(links.filter(F.col("bytes") > F.lit(quota)).toArrow(), room)]
    links = links.filter(F.col("bytes") <= F.lit(quota))
    moved, without_room = [], []
    for part in LARGE_FIRST:
        waiting = links.filter(F.col("bytes") > F.lit(part * quota))
        links = links.filter(F.col("bytes") <= F.lit(part * quota))
        # In every round, the first link that wants a shard moves there.
        while not (step := _propagate(waiting, room, seed)).isEmpty():
            moved.append(step)
            waiting = cut(waiting.join(step, "link", "left_anti"))
        without_room.append(waiting.select("link", "bytes", "_key"))
    # Each of these is larger than the room that any shard has left, so they are fewer than shards too.
    split.append(_split_links(reduce(DataFrame.unionByName, without_room).toArrow(), room))
    moved = reduce(DataFrame.unionByName, moved, docs.sparkSession.createDataFrame([], f"link {links.schema['link'].dataType.simpleString()}, _to int"))

    rows = cut(rows.join(F.broadcast(docs.sparkSession.createDataFrame(pa.concat_tables(split))), "link", "left"))
    # Of a split link, each shard takes a run of documents.
    split = running_total(rows.filter("_places is not null"), F.col("size"), "_key", "_before", within="link", ties=("size",))
    passed = F.size(F.filter("_ends", lambda end: end < F.col("_before") + F.col("size") / 2))
    split = split.withColumn("shard", F.get("_places", passed)).drop("_before")
    others = cut(rows.filter("_places is null").join(moved, "link", "left").withColumnRenamed("_to", "shard"))
    settled = cut(split.unionByName(others.filter("shard is not null")).select(*kept, "_key", "shard"))

    loads = {x["shard"]: x["bytes"] for x in settled.groupBy("shard").agg(F.sum("size").alias("bytes")).collect()}
    free = others.filter("shard is null").select(*kept, "_key")
    placed = running_total(free, F.col("size"), "_key", "_before", ties=("size",))
    shard, filled = F.lit(0), 0.0
    for s in range(shards - 1):
        filled += quota - loads.get(s, 0)
        shard = shard + (F.col("_before") + F.col("size") / 2 > F.lit(filled)).cast("int")
    placed = placed.withColumn("shard", shard.cast("int")).drop("_before")
    result = cut(settled.unionByName(placed))
    return running_total(result, F.lit(1), "_key", "slot", within="shard", ties=("size",)).select(*keep, "shard", "slot")
