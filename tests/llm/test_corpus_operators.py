"""Similarity joins, shards, mixes, packing and the pipeline against brute force on made-up rows."""

from __future__ import annotations

import itertools
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from subsight.llm import jaccard
from subsight.llm.embeddings import link_similar_vectors
from subsight.llm.jaccard import link_similar_documents
from subsight.llm.links import connected_components
from subsight.llm.mixing import mix_sources
from subsight.llm.packing import bucket_bounds, pack_documents
from subsight.llm.sharding import shard_documents


def components(ids, links):
    least = dict(zip(ids, ids, strict=True))
    for _ in ids:
        for a, b in links:
            least[a] = least[b] = min(least[a], least[b])
    return least


def test_components_of_random_graphs(spark):
    rng = random.Random(2)
    edges = [(rng.randint(0, 300), rng.randint(0, 300)) for _ in range(200)] + [(i, i + 1) for i in range(400, 460)]
    df = spark.createDataFrame(edges, "a long, b long")
    linked = [(a, b) for a, b in edges if a != b]
    want = components(sorted({x for e in linked for x in e}), linked)
    assert dict(map(tuple, connected_components(df).collect())) == want
    assert connected_components(df.limit(0)).count() == 0


def near_copies(rng, families=12, copies=7):
    vocabulary = [f"w{i}" for i in range(500)]
    for _ in range(families):
        base = rng.choices(vocabulary, k=rng.choice([4, 12, 30, 90, 400]))
        for _ in range(copies):
            words = list(base)
            for _ in range(rng.randint(0, max(1, len(words) // 40))):
                words[rng.randrange(len(words))] = rng.choice(vocabulary)
            yield " ".join(words + rng.choices(vocabulary, k=rng.randint(0, len(words) // 12)))


@pytest.mark.parametrize(("words", "percent"), [(3, 90), (5, 80), (1, 50)])
def test_similarity_join_equals_brute_force(spark, monkeypatch, words, percent):
    monkeypatch.setattr(jaccard, "_BLOCK_DOCUMENTS", 8)  # families in several blocks
    texts = [*near_copies(random.Random(words)), None, "", " \t", "Ab", "aB", "same text here", "same text here"]
    rows = [(i, t, "clash") for i, t in enumerate(texts)]
    sets = []
    for text in texts:
        w = (text or "").lower().split()
        sets.append({tuple(w[i : i + words]) for i in range(max(1, len(w) - words + 1))} if w else set())
    links = [
        (a, b) for a, b in itertools.combinations(range(len(sets)), 2)
        if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])
    ]
    count, least = Counter(x for pair in links for x in pair), components(range(len(sets)), links)
    df = spark.createDataFrame(rows, "doc_id long, text string, component string")
    found = link_similar_documents(df, words, percent).select("doc_id", "n_shingles", "n_links", "component_id").collect()
    assert len(links) > 50
    assert sorted(map(tuple, found)) == [(i, len(s), count[i], least[i]) for i, s in enumerate(sets)]


def test_slices_that_many_documents_share_do_not_meet_in_one_task():
    base = [f"w{i}" for i in range(300)]
    batches = [pa.RecordBatch.from_pydict({"text": [" ".join([*base, f"x{k}", f"y{i}"]) for i in range(200)]}) for k in range(5)]
    rows = Counter()
    for packed in jaccard._slices(5, 80, 10_000)(iter(batches)):
        for part, data in zip(packed["part"].to_pylist(), packed["rows"].to_pylist(), strict=True):
            assert part >= 0 or part not in rows
            rows[part] += len(data) // jaccard._SLICE_ROW.itemsize
    assert max(n for part, n in rows.items() if part >= 0) < 50  # of 1,000 documents with the same slices


def test_similarity_join_of_repeated_keys_and_nothing(spark):
    df = spark.createDataFrame([(1, "a b c d"), (1, "a b c d"), (1, "other words stand here"), (None, "a b c d")], "doc_id long, text string")
    found = link_similar_documents(df).select("doc_id", "n_links", "component_id").collect()
    assert sorted(map(tuple, found), key=str) == [(1, 0, 1), (1, 2, 1), (1, 2, 1), (None, 2, 1)]
    assert link_similar_documents(df.limit(0)).count() == 0


def test_vector_links_equal_brute_force(spark):
    rng = np.random.default_rng(3)
    base = rng.normal(size=(40, 32))
    near = base[rng.integers(0, 40, 160)] + rng.normal(size=(160, 32)) * 0.12
    vectors = [*near, near[0], near[0] * 5]
    unit = np.stack(vectors) / np.linalg.norm(np.stack(vectors), axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.9
    np.fill_diagonal(linked, False)
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(vectors)]
    least = components(range(len(rows)), np.argwhere(linked).tolist())
    bad = [None, [0.0] * 32, [float("nan")] * 32, [None] * 32, [], [float("inf"), *[1.0] * 31]]
    df = spark.createDataFrame(rows + [(1000 + i, v) for i, v in enumerate(bad)], "vec_id long, embedding array<double>")
    found = {r["vec_id"]: r for r in link_similar_vectors(df).collect()}
    assert all(tuple(found[1000 + i])[1:] == (0, 1000 + i, True) for i in range(len(bad)))
    got = np.array([found[i]["n_links"] for i in range(len(rows))])
    assert (got <= linked.sum(axis=1)).all() and got.sum() >= 0.97 * linked.sum()
    assert np.mean([found[i]["component_id"] == least[i] for i in least]) > 0.97
    assert link_similar_vectors(df.limit(0)).count() == 0


def test_shards_are_even_and_keep_links(spark):
    rng = random.Random(4)
    rows = [(i, rng.randint(1, 50), rng.choice([None, rng.randint(0, 400)])) for i in range(3000)]
    rows += [(i, 10, -1) for i in range(3000, 5000)] + [(None, 7, None)] * 3  # one link above a shard's quota
    df = spark.createDataFrame(rows, "doc_id long, size long, link long").withColumns({c: F.lit("clash") for c in ("shard", "slot", "_key", "_n")})
    found = shard_documents(df, shards=4, keep=("doc_id", "size", "link")).toPandas()
    assert len(found) == len(rows)
    sizes = found.groupby("shard")["size"].sum()
    assert sizes.max() - sizes.min() <= 150
    for _, part in found.groupby("shard"):
        assert sorted(part.slot) == list(range(len(part)))
    groups = found[found.link >= 0].groupby("link").shard.nunique()
    assert (groups > 1).mean() < 0.1
    assert shard_documents(df.limit(0)).count() == 0


def test_links_split_only_where_no_shard_has_room(spark):
    # Every document has copies; one link holds a third of all bytes, so it needs three of eight shards.
    rows = [(i, 10, -1) for i in range(4000)] + [(4000 + i, 10, i // 4) for i in range(8000)]
    df = spark.createDataFrame(rows, "doc_id long, size long, link long")
    found = shard_documents(df, keep=("size", "link")).toPandas()
    sizes = found.groupby("shard")["size"].sum()
    assert len(found) == len(rows) and sizes.max() - sizes.min() <= 20
    spread = found.groupby("link").shard.nunique()
    assert spread[-1] == 3 and (spread.drop(-1) > 1).sum() <= 7


@pytest.mark.parametrize("groups", [10, 20_000])
def test_few_and_many_links_meet_the_same_laws(spark, groups):
    df = spark.range(groups * 3).select(F.col("id").alias("doc_id"), (F.col("id") % 7 + 1).alias("size"), (F.col("id") % groups).alias("link"))
    found = shard_documents(df, keep=("size", "link")).toPandas()
    sizes = found.groupby("shard")["size"].sum()
    assert len(found) == 3 * groups and sizes.max() - sizes.min() <= 14
    # Fewer links than shards are split, and all others stay whole.
    assert (found.groupby("link").shard.nunique() > 1).sum() <= 8


def test_linked_sets_equal_plain_comparison(monkeypatch):
    monkeypatch.setattr(jaccard, "_SORTED_TOKENS", 500)  # many ranges of hashes
    monkeypatch.setattr(jaccard, "_MATRIX_TOKENS", 64)
    rng = np.random.default_rng(3)
    pool = rng.integers(0, 1 << 63, 400, dtype=np.uint64) * np.uint64(2)
    sets = [np.unique(rng.choice(pool[: rng.integers(2, 400)], rng.integers(1, 600))) for _ in range(90)]
    found = jaccard.linked_sets(sets, 50)
    for i, a in enumerate(sets):
        for j, b in enumerate(sets):
            common = len(np.intersect1d(a, b))
            assert found[i, j] == (i != j and 2 * common >= len(a) + len(b) - common)


def test_mix_meets_targets(spark):
    rng = random.Random(6)
    sources = ["a"] * 100 + ["b"] * 600 + ["c"] * 300 + [None] * 50
    rows = [(i, "w " * rng.randint(0, 30), s, "clash") for i, s in enumerate(sources)] + [(None, None, "d", "clash")]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string, size string")
    found = mix_sources(df).toPandas()
    again = mix_sources(df.repartition(5)).toPandas()
    key = lambda x: sorted(zip(x.doc_id.fillna(-1), x.taken, strict=True))
    assert key(found) == key(again) and len(found) == len(rows)
    by = found.groupby("source", dropna=False).agg({"source_size": "first", "target": "first", "taken": "sum"})
    assert by.target.sum() == pytest.approx(found["size"].sum())
    assert ((by.taken - by.target).abs() <= 15).all() and (by.target <= 3 * by.source_size + 1e-6).all()
    assert by.target["a"] == 3 * by.source_size["a"]  # a small source of large weight is capped
    assert mix_sources(df.limit(0)).count() == 0


def test_length_buckets_are_optimal():
    rng = random.Random(7)
    for _ in range(20):
        counts = {n: rng.randint(1, 9) for n in rng.sample(range(1, 40), 8)}
        lengths = sorted(counts)

        def padded(bounds, counts=counts):
            return sum(c * min(b for b in bounds if b >= n) for n, c in counts.items())

        options = [padded((*c, lengths[-1])) for k in range(3) for c in itertools.combinations(lengths[:-1], k)]
        assert padded(bucket_bounds(counts, 3)) == min(options)
    assert bucket_bounds({}, 3) == []


def test_packing_places_every_token_once(spark):
    rows = [(i, "w " * (i % 37)) for i in range(500)] + [(500, "w " * 250), (None, None), (3, "w w w"), (3, "w w w")]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    found = pack_documents(df, max_length=100, buckets=4, batch_tokens=300).toPandas()
    long = found[found.doc_id == 500].sort_values("piece")
    assert list(zip(long.start, long.length, strict=True)) == [(0, 100), (100, 100), (200, 50)]
    assert found.length.sum() == sum(len((t or "").split()) for _, t in rows)
    filled = found[found.length > 0]
    assert found[found.length == 0].batch.isna().all() and (filled.length <= filled.padded_length).all()
    for (padded, _), batch in filled.groupby(["padded_length", "batch"]):
        assert sorted(batch.slot) == list(range(len(batch))) and len(batch) <= max(300 // padded, 1)
    assert pack_documents(df.limit(0)).count() == 0
