"""Ranked lexical search with bit-sliced Bloom signatures as upper bounds.

An index holds a Bloom signature of every document's terms, stored as slices: for each bit of the
signature, one bitmap over a block of documents. The slices of a term show every document that has
it, and some more. Summing term weights over these bitmaps bounds a document's score from above, so
all documents whose bound is below a score that enough others are known to reach are excluded without
being read. The rest are scored exactly from their whole texts.

A signature also says whether a term occurs at least 2, 4, 8, ... times, which keeps bounds close.
"""

from __future__ import annotations

import heapq
import math
import re
from collections import Counter, defaultdict
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from subsight.llm.common import cut
from subsight.llm.shingles import mix64
from subsight.llm.words import count_runs

# A term: digits, letters and everything beyond ASCII.
TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")

TOP = 50
# Bits of a signature per entry (it has up to twice as many), set by this many hashes.
_BITS_PER_ENTRY = 8
_HASHES = 2
# Documents of one block, and bits of all their signatures, unless a single one has more.
_BLOCK_DOCUMENTS = 256
_BLOCK_BITS = 1 << 24
# Documents scored first for each result asked for: a few more than needed, as some bounds promise too much.
_SEEDS = 2
# Items and their terms searched in one pass over the index.
_PASS_ITEMS = 1000
_PASS_TERMS = 50_000
# Documents to score whose ids are broadcast; more are joined by a shuffle.
_BROADCAST_ROWS = 500_000

_INDEX_SCHEMA = "width long, ids array<long>, keys array<long>, lengths array<long>, slices binary"

Batches = Iterable[pa.RecordBatch]


def _bits(hashes: np.ndarray, level: int, width: int) -> np.ndarray:
    """Signature bits of terms that occur at least 2 ** level times: one row per hash function."""
    mixed = mix64(hashes + np.uint64(level << 32))
    return np.stack([(mixed >> np.uint64(32 * k)) & np.uint64(width - 1) for k in range(_HASHES)]).astype(np.int64)


def _term_hashes(terms: Iterable[str]) -> np.ndarray:
    return np.fromiter((crc32(t.encode()) for t in terms), dtype=np.uint64)


def _signature(counts: Counter[str]) -> tuple[int, np.ndarray]:
    """Width of a document's signature and the bits set in it."""
    hashes, times = _term_hashes(counts), np.fromiter(counts.values(), dtype=np.int64)
    levels = [hashes[times >= 1 << k] for k in range(int(times.max()).bit_length())]
    width = 1 << max(8, (_BITS_PER_ENTRY * sum(map(len, levels)) - 1).bit_length())
    return width, np.concatenate([_bits(own, k, width).ravel() for k, own in enumerate(levels)])


def _index_blocks(batches: Batches) -> Iterator[pa.RecordBatch]:
    """Blocks of documents with signatures of one width; documents without terms have no place in them."""
    held: dict[int, list[tuple]] = defaultdict(list)

    def block(width: int) -> pa.RecordBatch:
        rows = held.pop(width)
        bits = np.zeros((width, len(rows)), dtype=bool)
        for k, row in enumerate(rows):
            bits[row[3], k] = True
        lists = [pa.array([[row[k] for row in rows]], pa.list_(pa.int64())) for k in range(3)]
        slices = pa.array([np.packbits(bits, axis=1).tobytes()], pa.binary())
        return pa.RecordBatch.from_arrays([pa.array([width]), *lists, slices], names=["width", "ids", "keys", "lengths", "slices"])

    for batch in batches:
        for doc_id, key, text in zip(batch["doc_id"].to_pylist(), batch["text_key"].to_pylist(), batch["text"], strict=True):
            counts = count_runs(text.as_py(), TERM)
            if not counts:
                continue
            width, bits = _signature(counts)
            held[width].append((doc_id, key, counts.total(), bits))
            if len(held[width]) >= min(_BLOCK_DOCUMENTS, max(1, _BLOCK_BITS // width)):
                yield block(width)
    for width in list(held):
        yield block(width)


def index_documents(docs: DataFrame) -> DataFrame:
    """Bit-sliced signatures of all documents (``doc_id``, ``text``), about a fifth of the texts' size."""
    keyed = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text_key"), "text")
    return cut(keyed.mapInArrow(_index_blocks, _INDEX_SCHEMA))


def document_frequencies(docs: DataFrame, terms: set[str]) -> dict[str, int]:
    """In how many documents each of the given terms occurs."""

    def count(batches: Batches) -> Iterator[pa.RecordBatch]:
        found: Counter[str] = Counter()
        for batch in batches:
            for text in batch["text"]:
                found.update(terms & count_runs(text.as_py(), TERM).keys())
        yield pa.RecordBatch.from_arrays([pa.array(list(found), pa.string()), pa.array(list(found.values()), pa.int64())], names=["term", "n"])

    totals = docs.select("text").mapInArrow(count, "term string, n long").groupBy("term").agg(F.sum("n").alias("n"))
    return {row["term"]: row["n"] for row in totals.collect()}


@dataclass(frozen=True)
class Ranking:
    """What scores depend on: the corpus totals, the items' terms and the weight of every term."""

    documents: int
    terms: int
    items: tuple[tuple[str, ...], ...]
    weights: dict[str, int]

    def damping(self, length: int) -> int:
        """A document's m: 100 at the mean length, 50 for very short ones."""
        return 50 + 50 * length * self.documents // self.terms

    def score(self, item: int, counts: Counter[str], damping: int) -> int:
        """Exact score of a document for an item."""
        total = 0
        for term in self.items[item]:
            times = counts.get(term)
            if times:
                total += self.weights[term] * (10**9 * times // (1000 * times + 20 * damping))
        return total


def term_weight(documents: int, holding: int) -> int:
    return math.floor(1000 * math.log((2 * documents + 2) / (2 * holding + 1)))


def _upper_bounds(ranking: Ranking) -> Callable[[Batches], Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]]:
    """A function that yields, per block of the index: ids, text keys and (item, document) score bounds."""
    names = list(ranking.weights)
    place = {t: i for i, t in enumerate(names)}
    hashes = _term_hashes(names)
    # Sums of weights stay whole numbers, which 64-bit floats add exactly in any order.
    weights = np.zeros((len(ranking.items), len(names)))
    for i, terms in enumerate(ranking.items):
        for term in terms:
            weights[i, place[term]] = ranking.weights[term]

    def run(batches: Batches) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        for batch in batches:
            for row in range(batch.num_rows):
                width, slices = batch["width"][row].as_py(), np.frombuffer(batch["slices"][row].as_buffer(), dtype=np.uint8)
                lengths = batch["lengths"][row].as_py()
                slices = slices.reshape(width, -1)
                damping = np.array([ranking.damping(n) for n in lengths], dtype=object)
                bounds, held = np.zeros((len(ranking.items), len(lengths))), np.arange(len(names))
                present, below = None, np.zeros(len(lengths))
                for level in range(max(lengths).bit_length()):
                    found = np.bitwise_and.reduce(slices[_bits(hashes[held], level, width)], axis=0)
                    present = found if present is None else found & present
                    some = present.any(axis=1)
                    held, present = held[some], present[some]
                    if not len(held):
                        break
                    most = np.array([min((2 << level) - 1, n) for n in lengths], dtype=object)
                    reached = (10**9 * most // (1000 * most + 20 * damping)).astype(np.float64)
                    documents = np.unpackbits(present, axis=1, count=len(lengths)).astype(np.float64)
                    bounds += (weights[:, held] @ documents) * np.maximum(reached - below, 0)
                    below = np.maximum(reached, below)
                yield batch["ids"][row].values, batch["keys"][row].values, bounds

    return run


def _promising(ranking: Ranking, top: int) -> Callable[[Batches], Iterator[pa.RecordBatch]]:
    """Of every task, the documents with the highest bounds for each item."""

    def run(batches: Batches) -> Iterator[pa.RecordBatch]:
        best = None
        for ids, keys, bounds in _upper_bounds(ranking)(batches):
            ids, keys = (np.broadcast_to(x.to_numpy(zero_copy_only=False), bounds.shape) for x in (ids.fill_null(0), keys))
            best = [bounds, ids, keys] if best is None else [np.concatenate(x, axis=1) for x in zip(best, (bounds, ids, keys), strict=True)]
            if best[0].shape[1] > top:
                order = np.argpartition(-best[0], top, axis=1)[:, :top]
                best = [np.take_along_axis(x, order, axis=1) for x in best]
        if best is not None:
            item, column = np.nonzero(best[0] > 0)
            arrays = [item, best[1][item, column], best[2][item, column], best[0][item, column]]
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in arrays], names=["item", "doc_id", "text_key", "score"])

    return run


def _within_reach(ranking: Ranking, least: np.ndarray) -> Callable[[Batches], Iterator[pa.RecordBatch]]:
    """Documents that can reach an item's least score, with all such items."""

    def run(batches: Batches) -> Iterator[pa.RecordBatch]:
        for ids, keys, bounds in _upper_bounds(ranking)(batches):
            reached = bounds >= np.maximum(least, 1)[:, None]
            kept = reached.any(axis=0)
            items = pa.array([np.flatnonzero(x) for x in reached.T[kept]], pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([ids.filter(pa.array(kept)), keys.filter(pa.array(kept)), items], names=["doc_id", "text_key", "items"])

    return run


def _exact_scores(ranking: Ranking, top: int) -> Callable[[Batches], Iterator[pa.RecordBatch]]:
    """The highest exact scores of a task's documents for each of the items they may match."""

    def run(batches: Batches) -> Iterator[pa.RecordBatch]:
        best: dict[int, list[tuple]] = defaultdict(list)
        for batch in batches:
            for doc_id, text, items in zip(batch["doc_id"].to_pylist(), batch["text"], batch["items"].to_pylist(), strict=True):
                counts = count_runs(text.as_py(), TERM)
                damping = ranking.damping(counts.total())
                for item in items:
                    score = ranking.score(item, counts, damping)
                    # Among equal scores the smallest id stays; a null id comes first.
                    entry = (score, 1 << 63 if doc_id is None else -doc_id)
                    if score <= 0:
                        continue
                    if len(best[item]) < top:
                        heapq.heappush(best[item], entry)
                    else:
                        heapq.heappushpop(best[item], entry)
        rows = [(item, None if i == 1 << 63 else -i, score) for item, entries in best.items() for score, i in entries]
        yield pa.RecordBatch.from_arrays(
            [pa.array([r[k] for r in rows], pa.int64()) for k in range(3)], names=["item", "doc_id", "score"]
        )

    return run


def _highest(scored: DataFrame, top: int) -> DataFrame:
    """The ``top`` rows of each item by ``score``, then id, with their ``rank``.

    They are found in parts of an item first, so one item's rows never meet in one task.
    """
    order = [F.col("score").desc(), F.col("doc_id").asc_nulls_first()]
    part = F.pmod(F.xxhash64("doc_id"), F.lit(64))
    first = scored.withColumn("_place", F.row_number().over(Window.partitionBy("item", part).orderBy(*order)))
    last = first.filter(F.col("_place") <= top).drop("_place")
    return last.withColumn("rank", F.row_number().over(Window.partitionBy("item").orderBy(*order))).filter(F.col("rank") <= top)


def _score_exactly(docs: DataFrame, chosen: DataFrame, ranking: Ranking, top: int) -> DataFrame:
    chosen = chosen.withColumnsRenamed({"doc_id": "_id", "text_key": "_key"})
    chosen = F.broadcast(chosen) if chosen.count() <= _BROADCAST_ROWS else chosen
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.xxhash64("text") == F.col("_key"))
    found = docs.join(chosen, same).select(F.col("doc_id").cast("long").alias("doc_id"), "text", "items")
    return _highest(found.mapInArrow(_exact_scores(ranking, top), "item long, doc_id long, score long"), top)


def _passes(items: DataFrame) -> Iterator[list[tuple[int, tuple[str, ...]]]]:
    """Ids and distinct terms of the items, in portions of bounded size; items without terms are left out."""
    held, terms = [], 0
    for row in items.select("item_id", "text").distinct().toLocalIterator():
        own = tuple(count_runs(row["text"], TERM))
        if own:
            held.append((row["item_id"], own))
            terms += len(own)
        if len(held) >= _PASS_ITEMS or terms >= _PASS_TERMS:
            yield held
            held, terms = [], 0
    if held:
        yield held


def rank_documents(docs: DataFrame, items: DataFrame, top: int = TOP) -> DataFrame:
    """The ``top`` highest-scoring documents of every item: ``item_id``, ``rank``, ``doc_id``, ``score``.

    ``docs`` has ``doc_id`` and ``text``, ``items`` has ``item_id`` and ``text``. A document's score for
    an item sums, over the item's distinct terms, a weight that falls with the number of documents
    holding the term, times a share that grows with its occurrences and falls with the document's
    length. Only scores above 0 count; equal scores come by ascending id. The result is exact.

    Documents or items that are null or have no term match nothing. Repeated rows of a document are
    ranked each; repeated rows of an item are one item. Empty tables give an empty result.
    """
    spark = docs.sparkSession
    docs = docs.select("doc_id", "text")
    results = spark.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    index = None
    for part in _passes(items):
        if index is None:
            index = index_documents(docs)
            totals = index.agg(
                F.sum(F.size("ids")).alias("documents"),
                F.sum(F.aggregate("lengths", F.lit(0).cast("long"), lambda a, b: a + b)).alias("terms"),
            ).first()
        if not totals["documents"]:
            break
        holding = document_frequencies(docs, {t for _, terms in part for t in terms})
        weights = {t: term_weight(totals["documents"], n) for t, n in holding.items()}
        known = tuple(tuple(t for t in terms if t in weights) for _, terms in part)
        ranking = Ranking(totals["documents"], totals["terms"], known, weights)
        # Exact scores of the most promising documents tell what the others must be able to reach.
        promising = index.mapInArrow(_promising(ranking, _SEEDS * top), "item long, doc_id long, text_key long, score double")
        seeds = _highest(promising, _SEEDS * top)
        seeds = cut(seeds.groupBy("doc_id", "text_key").agg(F.collect_set("item").alias("items")))
        lowest = _score_exactly(docs, seeds, ranking, top).groupBy("item").agg(F.min("score").alias("least"), F.count("*").alias("n"))
        least = np.zeros(len(part))
        for row in lowest.filter(F.col("n") >= top).collect():
            least[row["item"]] = row["least"]
        reach = index.mapInArrow(_within_reach(ranking, least), "doc_id long, text_key long, items array<long>")
        # Repeated rows stand in the index several times, and each would find them all again.
        reach = cut(reach.dropDuplicates(["doc_id", "text_key"]))
        ids = spark.createDataFrame([(i, item_id) for i, (item_id, _) in enumerate(part)], "item long, item_id long")
        found = cut(_score_exactly(docs, reach, ranking, top)).join(F.broadcast(ids), "item")
        results = results.unionByName(found.select("item_id", "rank", "doc_id", "score"))
    return results
