"""Exact similarity join of documents on word shingles, with a token-group matrix.

Two documents are linked when the Jaccard similarity of their shingle sets reaches a threshold.
Similar documents are first partitioned into groups, so that no linked pair is separated; then each
group is opened as a matrix of tokens by small sub-groups. A document's overlap with a sub-group's
token union bounds its overlap with every member, and only sub-groups within reach are compared.

**Partitioning.** A set of hashes is cut into m equal slices of the hash range. If two sets differ in
at most d tokens, at least m - d of their slices are equal. m depends on the sizes alone, so linked
documents share the hash of many slices. A document stays a candidate only if it shares as many
slices with others as a link requires, which a common passage alone does not give. Where empty
slices could make up for all equal ones (tiny sets), the smallest tokens serve as slices too: the
prefix principle says that linked sets share one of them. Groups are the connected components of
candidates that share a slice. Nothing is sampled or capped.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from subsight.llm.common import cut
from subsight.llm.links import LINKS_SCHEMA, compare_blocks, connected_components, label_classes, link_rows
from subsight.llm.shingles import mix64, shingle_sets

WORDS = 5
PERCENT = 80

# Slice counts that sets may use; neighbouring sizes mostly share one.
_SLICE_COUNTS = sorted({round(3 * 2 ** (k / 2)) for k in range(60)})
# Slices per tolerated difference: the surplus tells candidates from sets with a common passage.
_SURPLUS = 1.25
# Slice hashes compared in one task and packed at once, and documents and tokens of one block of a group.
_TASK_SLICES = 1_000_000
_PACKED_SLICES = 500_000
_BLOCK_DOCUMENTS = 1024
_BLOCK_TOKENS = 1_000_000
# Documents of a sub-group, and tokens that a matrix holds at once.
_SUBGROUP = 16
_MATRIX_TOKENS = 4096
# Tokens of a block sorted at once.
_SORTED_TOKENS = 250_000
# Candidates whose ids are broadcast (24 bytes each); more are joined by a shuffle.
_BROADCAST_ROWS = 1_000_000


def _differences(size: int, percent: int) -> int:
    """Most tokens in which a set can differ from a linked one of at most this size."""
    return 2 * size * (100 - percent) // (100 + percent)


def _levels(size: int, percent: int) -> list[tuple[int, int]]:
    """Slice counts at which a set meets its possible partners, each with the differences tolerated.

    A pair meets at the slice count of its larger set.
    """
    most = _differences(size * 100 // percent, percent)
    least = max(_differences(size, percent), 1)
    levels = []
    while least <= most:
        slices = _SLICE_COUNTS[bisect_left(_SLICE_COUNTS, least * _SURPLUS + 1)]
        largest = min(most, int((slices - 1) / _SURPLUS))
        levels.append((slices, largest))
        least = largest + 1
    return levels


def node_of(tokens: np.ndarray) -> int:
    """One signed 64-bit name for a set of hashes."""
    with np.errstate(over="ignore"):
        total = mix64(tokens).sum(dtype=np.uint64) + np.uint64(len(tokens))
    return int(mix64(np.array([total])).view(np.int64)[0])


def slice_hashes(tokens: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all slices of a set, and how many of its level a linked partner must share."""
    found, needs = [np.zeros(0, dtype=np.uint64)], [np.zeros(0, dtype=np.uint16)]
    mixed = mix64(tokens)
    for slices, differences in _levels(len(tokens), percent):
        place = ((tokens >> np.uint64(32)) * np.uint64(slices)) >> np.uint64(32)
        first = np.concatenate(([0], np.flatnonzero(place[1:] != place[:-1]) + 1))
        hashes = np.add.reduceat(mixed, first) + place[first] * np.uint64(0x9E3779B97F4A7C15) + np.uint64(slices)
        need = len(first) - differences
        if need <= 0:
            prefix = len(tokens) - -(-len(tokens) * percent // 100) + 1
            hashes = np.concatenate((hashes, mixed[:prefix] ^ np.uint64(slices << 40)))
            need = 1
        found.append(mix64(hashes))
        needs.append(np.full(len(hashes), min(need, 65535), dtype=np.uint16))
    return np.concatenate(found), np.concatenate(needs)


def _describe(words: int) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, nodes = [], []
            for tokens in shingle_sets(batch["text"], words):
                sizes.append(len(tokens))
                nodes.append(node_of(tokens) if len(tokens) else None)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["text_key"], pa.array(sizes, pa.int64()), pa.array(nodes, pa.int64())],
                names=["doc_id", "text_key", "n_shingles", "node"],
            )

    return run


def _slices(words: int, percent: int, parts: int) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Slice hashes of the documents, packed by the part of the hash range they fall into.

    Slices that several sets of one pack have are known to be shared: their rows form a part of their
    own (a negative number), and only one row, with need 0, tells the other packs. So the rows of a
    part grow with the packs, not with the documents that have a slice in common.
    """

    def pack(held: list[np.ndarray], number: int) -> pa.RecordBatch:
        rows = np.concatenate(held)
        rows = rows[np.argsort(rows["slice"])]
        same = rows["slice"][1:] == rows["slice"][:-1]
        begins = np.concatenate(([True], ~same))
        several = np.concatenate((same, [False])) | ~begins
        known = rows[several]
        rows["need"][several] = 0
        rows = rows[begins]
        part = ((rows["slice"] >> np.uint64(32)) * np.uint64(parts)) >> np.uint64(32)
        first = np.concatenate(([0], np.flatnonzero(part[1:] != part[:-1]) + 1, [len(part)]))
        packed = [rows[a:b].tobytes() for a, b in zip(first[:-1], first[1:], strict=True)]
        names = part[first[:-1]].astype(np.int64).tolist()
        if len(known):
            packed.append(known.tobytes())
            names.append(-1 - number)
        return pa.RecordBatch.from_arrays([pa.array(names, pa.int64()), pa.array(packed, pa.binary())], names=["part", "rows"])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get()
        number = (task.partitionId() if task else 0) << 32
        for batch in batches:
            held, count, seen = [], 0, set()
            for tokens in shingle_sets(batch["text"], words):
                if not len(tokens) or (node := node_of(tokens)) in seen:
                    continue
                seen.add(node)
                hashes, needs = slice_hashes(tokens, percent)
                if len(hashes):  # sets without slices are so small that only equal ones are linked
                    rows = np.empty(len(hashes), dtype=_SLICE_ROW)
                    rows["slice"], rows["need"], rows["node"] = hashes, needs, node
                    held.append(rows)
                    count += len(rows)
                if count >= _PACKED_SLICES:
                    yield pack(held, number)
                    held, count, number = [], 0, number + 1
            if held:
                yield pack(held, number)
                number += 1

    return run


_SLICE_ROW = np.dtype([("slice", "<u8"), ("node", "<i8"), ("need", "<u2")])


def _shared_slices(part: pa.Table) -> pa.Table:
    """Slices of one part that several different sets have; rows with need 0 are in another part's result."""
    rows = np.concatenate([np.frombuffer(x.as_buffer(), dtype=_SLICE_ROW) for x in part["rows"].combine_chunks()])
    if part["part"][0].as_py() >= 0:
        rows = rows[np.lexsort((rows["need"], rows["node"], rows["slice"]))]
        same = rows["slice"][1:] == rows["slice"][:-1]
        rows = rows[np.concatenate(([True], ~(same & (rows["node"][1:] == rows["node"][:-1]))))]
        same = rows["slice"][1:] == rows["slice"][:-1]
        rows = rows[(np.concatenate((same, [False])) | np.concatenate(([False], same))) & (rows["need"] > 0)]
    return pa.table({"slice": rows["slice"].view(np.int64), "node": rows["node"].copy(), "need": rows["need"].astype(np.int32)}) if len(rows) else _NO_SLICES


_NO_SLICES = pa.table({"slice": pa.array([], pa.int64()), "node": pa.array([], pa.int64()), "need": pa.array([], pa.int32())})


def _candidate_groups(docs: DataFrame, words: int, percent: int, shingles: int) -> DataFrame:
    """Group of every set that may have a linked partner: (node, component)."""
    parts = 1 + shingles // _TASK_SLICES
    shared = cut(
        docs.select("text")
        .mapInArrow(_slices(words, percent, parts), "part long, rows binary")
        .groupBy("part")
        .applyInArrow(_shared_slices, "slice long, node long, need int")
        .distinct()  # equal sets of several packs
    )
    # ``need`` tells a set's levels apart, or joins two that need the same: never too strict.
    enough = shared.groupBy("node", "need").count().filter("count >= need").select("node").distinct()
    kept = shared.join(enough, "node").select("slice", "node")
    hubs = kept.groupBy("slice").agg(F.min("node").alias("hub"), F.count("*").alias("n")).filter("n > 1")
    return connected_components(kept.join(hubs, "slice").select(F.col("node").alias("a"), F.col("hub").alias("b")))


def _open_group(percent: int) -> Callable[[pa.Table, np.ndarray | None], pa.RecordBatch]:
    def run(members: pa.Table, own: np.ndarray | None) -> pa.RecordBatch:
        # Repeated rows bring a set several times; members come in the order of their nodes.
        nodes = members["node"].to_numpy()
        once = np.concatenate(([True], nodes[1:] != nodes[:-1]))
        if not once.all():
            members, own = members.filter(pa.array(once)), None if own is None else own[once]
        sets = [np.frombuffer(x.as_buffer(), dtype="<u8") for x in members["tokens"].combine_chunks()]
        # Similar documents side by side: those with the same smallest tokens.
        order = sorted(range(len(sets)), key=lambda i: sets[i][:2].tolist())
        sets = [sets[i] for i in order]
        nodes, copies = (members[c].to_numpy()[order] for c in ("node", "copies"))
        linked = linked_sets(sets, percent)
        if own is not None:
            linked &= own[order][:, None] != own[order]
        return link_rows(nodes, linked, copies)

    return run


def _tiles(sets: list[np.ndarray]) -> list[tuple[np.ndarray, np.ndarray, int]]:
    """Which set has which token, for tokens that several sets have: rows, columns and width of each tile.

    Tokens are numbered range by range of their hashes, so only a part of all sets is sorted at once.
    """
    ranges = 1 + sum(map(len, sets)) // _SORTED_TOKENS
    bounds = np.array([k * (1 << 64) // ranges for k in range(1, ranges)], dtype=np.uint64)
    cuts = np.array([[0, *np.searchsorted(s, bounds), len(s)] for s in sets])
    tiles = []
    for k in range(ranges):
        row = np.repeat(np.arange(len(sets), dtype=np.int32), cuts[:, k + 1] - cuts[:, k])
        tokens = np.concatenate([s[c[k] : c[k + 1]] for s, c in zip(sets, cuts, strict=True)])
        order = np.argsort(tokens, kind="stable")
        row, tokens = row[order], tokens[order]
        first = np.concatenate(([True], tokens[1:] != tokens[:-1])) if len(tokens) else np.zeros(0, dtype=bool)
        several = ~first | np.append(~first[1:], False)  # a token of one set alone never counts
        row, number = row[several], np.cumsum(first[several]) - 1
        width = int(number[-1]) + 1 if len(number) else 0
        for begin in range(0, width, _MATRIX_TOKENS):
            a, b = np.searchsorted(number, (begin, begin + _MATRIX_TOKENS))
            tiles.append((row[a:b], (number[a:b] - begin).astype(np.uint16), min(_MATRIX_TOKENS, width - begin)))
    return tiles


def linked_sets(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """Which of several sorted sets of hashes are linked, as a symmetric matrix."""
    count, size = len(sets), np.array([len(s) for s in sets])
    exact = np.float32 if size.max() < 1 << 24 else np.float64  # whole numbers up to here
    tiles = _tiles(sets)

    def matrices() -> Iterator[np.ndarray]:
        for row, token, width in tiles:
            matrix = np.zeros((count, width), dtype=np.float32)
            matrix[row, token] = 1
            yield matrix

    groups = np.arange(0, count, _SUBGROUP)
    bound = np.zeros((count, len(groups)), dtype=exact)
    for matrix in matrices():
        bound += matrix @ np.maximum.reduceat(matrix, groups, axis=0).T
    # A linked partner shares at least this part of the document itself.
    within = 100 * bound.astype(np.int64) >= percent * size[:, None]
    overlap = np.zeros((count, count), dtype=exact)
    opened = [np.flatnonzero(within[:, g]) for g in range(len(groups))]
    for matrix in matrices():
        for g, queries in enumerate(opened):
            members = slice(groups[g], groups[g] + _SUBGROUP)
            overlap[queries, members] += matrix[queries] @ matrix[members].T
    linked = np.zeros((count, count), dtype=bool)
    for begin in range(0, count, 128):
        rows = slice(begin, begin + 128)
        common = overlap[rows].astype(np.int64)
        linked[rows] = (100 * common >= percent * (size[rows, None] + size - common)) & (common > 0)
    np.fill_diagonal(linked, False)
    linked |= linked.T
    return linked


def link_similar_documents(docs: DataFrame, words: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """Link documents whose shingle sets have at least ``percent`` % of their union in common.

    ``docs`` has ``doc_id`` and ``text``. A document's set holds its distinct runs of ``words``
    lower-cased words; of fewer words, the whole sequence. Returns one row per document:
    ``doc_id``, ``n_shingles`` (size of the set), ``n_links`` (other documents linked directly),
    ``component_id`` (the smallest id that links reach, its own included), ``component`` (a name of
    the component that is unique even if ids are not; null without words) and ``text_key`` (hash of
    the text, to tell rows of one id apart). The join is exact: no linked pair is missed.

    Texts that are null or hold no word have an empty set, no links and their own id. Rows with
    equal sets are one class, compared once; repeated rows are links of each other. Rows with a
    null id take part; their component has the smallest non-null id, or null.
    """
    docs = docs.select("doc_id", "text")
    described = cut(
        docs.withColumn("text_key", F.xxhash64("text")).mapInArrow(
            _describe(words), "doc_id long, text_key long, n_shingles long, node long"
        )
    )
    classes = cut(
        described.filter("node is not null")
        .groupBy("node")
        .agg(F.min("doc_id").alias("first_id"), F.count("*").alias("copies"), F.first("n_shingles").alias("n_shingles"))
    )
    shingles = classes.agg(F.sum("n_shingles")).first()[0] or 0
    groups = _candidate_groups(docs, words, percent, shingles)
    sizes = groups.join(classes, "node")
    totals = sizes.groupBy("component").agg(F.count("*").alias("_n"), F.sum("n_shingles").alias("_tokens"))
    blocks = F.ceil(F.greatest(F.col("_n") / _BLOCK_DOCUMENTS, F.col("_tokens") / _BLOCK_TOKENS))
    members = cut(sizes.join(totals, "component").select("node", "first_id", "copies", "component", blocks.alias("blocks")))
    ids = members.select(F.col("first_id").alias("_id"), F.struct(*members.columns).alias("_member"))
    ids = F.broadcast(ids) if ids.count() <= _BROADCAST_ROWS else ids
    opened = docs.join(ids, F.col("doc_id").eqNullSafe(F.col("_id"))).select("text", "_member.*")
    links = compare_blocks(
        opened.mapInArrow(_token_sets(words), "node long, copies long, component long, blocks long, tokens binary"),
        ["component"],
        F.col("blocks"),
        _open_group(percent),
        LINKS_SCHEMA,
    )
    labels = label_classes(links, classes)
    return described.join(labels, "node", "left").select(
        "doc_id",
        "n_shingles",
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.when(F.col("node").isNull(), F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id"),
        "component",
        "text_key",
    )


def _token_sets(words: int) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    names = ["node", "copies", "component", "blocks"]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = list(shingle_sets(batch["text"], words))
            # Another row may carry the same id with a different text.
            wanted = [len(s) > 0 and node_of(s) == n for s, n in zip(sets, batch["node"].to_pylist(), strict=True)]
            tokens = pa.array([s.tobytes() for s, w in zip(sets, wanted, strict=True) if w], pa.binary())
            rows = batch.select(names).filter(pa.array(wanted, pa.bool_()))
            yield pa.RecordBatch.from_arrays([*rows.columns, tokens], names=[*names, "tokens"])

    return run
