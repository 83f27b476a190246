"""Identify languages by the nearest centroid of character n-gram vectors.

A text becomes a normalised TF-IDF vector of hashed byte trigrams. Each language has several
centroids, found by clustering its training vectors; a text takes the language of the centroid
with the highest cosine and is rejected when even that one is too far away.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from subsight.llm.shingles import utf8_parts

FEATURE_BITS = 13
CENTROIDS = 4
# Labelled texts to learn from, over all languages: bounds what the driver holds.
TRAINING_TEXTS = 4000
UNDETERMINED = "und"
# A text is rejected below this share of a low quantile of the cosines that the language's training
# texts have: far enough to keep clean texts of a few words, whatever single odd texts are labelled.
REJECTION = 0.25
REJECTION_QUANTILE = 0.05
# A letter between two characters: such a text has at least one trigram.
_HAS_TRIGRAM = r"(?s).[A-Za-z\x{80}-\x{10FFFF}]."

# Bytes and rows turned into vectors at once.
_BLOCK_BYTES = 1 << 20
_BLOCK_ROWS = 256

# Letters keep their (lower-cased) byte, parts of other characters too; all else separates words.
_LETTERS = np.full(256, 32, dtype=np.uint32)
_LETTERS[97:123] = _LETTERS[65:91] = np.arange(97, 123)
_LETTERS[128:] = np.arange(128, 256)


def _count_trigrams(data: np.ndarray, rows: np.ndarray, count: int) -> np.ndarray:
    """Hashed trigram counts per row; ``rows`` names each byte's row."""
    codes = _LETTERS[data]
    gram = (codes[:-2] << np.uint32(16)) | (codes[1:-1] << np.uint32(8)) | codes[2:]
    blank = codes == 32
    whole = (rows[:-2] == rows[2:]) & ~(blank[:-2] & blank[1:-1]) & ~(blank[1:-1] & blank[2:])
    feature = (gram[whole] * np.uint32(2654435769)) >> np.uint32(32 - FEATURE_BITS)
    cell = rows[:-2][whole].astype(np.int64) << FEATURE_BITS | feature
    return np.bincount(cell, minlength=count << FEATURE_BITS).reshape(count, -1)


def trigram_counts(texts: pa.Array):
    """Yield the trigram counts of a text column in blocks of rows, from the whole texts."""
    lowered = pc.utf8_lower(texts.cast(pa.large_string()).fill_null(""))
    data, offsets = utf8_parts(lowered)
    row = 0
    while row < len(texts):
        last = int(np.searchsorted(offsets, offsets[row] + _BLOCK_BYTES, side="right")) - 1
        last = min(max(last, row + 1), row + _BLOCK_ROWS, len(texts))
        total = np.zeros((last - row, 1 << FEATURE_BITS), dtype=np.int64)
        for begin in range(int(offsets[row]), int(offsets[last]), _BLOCK_BYTES):
            end = min(begin + _BLOCK_BYTES + 2, int(offsets[last]))  # two more bytes: no trigram is lost
            owner = np.searchsorted(offsets[row + 1 : last + 1], np.arange(begin, end), side="right")
            if end - begin > 2:
                total += _count_trigrams(data[begin:end], owner, last - row)
        yield total
        row = last


@dataclass(frozen=True)
class LanguageModel:
    """Centroids (rows of unit length), their languages and the least cosine each accepts."""

    languages: tuple[str, ...]
    centroids: np.ndarray
    least: np.ndarray
    weights: np.ndarray

    def vectors(self, counts: np.ndarray) -> np.ndarray:
        return _unit(np.log1p(counts, dtype=np.float32) * self.weights)

    def predict(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Nearest centroid of every text, its cosine (0 to 1), and whether it is near enough."""
        best, score = [np.zeros(0, dtype=np.int64)], [np.zeros(0)]
        for counts in trigram_counts(texts):
            cosine = self.vectors(counts) @ self.centroids.T
            best.append(cosine.argmax(axis=1))
            score.append(np.clip(cosine.max(axis=1), 0, 1))
        nearest, cosine = np.concatenate(best), np.concatenate(score).astype(np.float64)
        return nearest, cosine, cosine >= self.least[nearest]


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)


def _cluster(vectors: np.ndarray, count: int, rounds: int = 10) -> np.ndarray:
    """Spherical k-means, started from vectors that lie far apart."""
    centres = _unit(vectors.mean(axis=0, keepdims=True))
    while len(centres) < min(count, len(vectors)):
        centres = np.concatenate((centres, vectors[[(vectors @ centres.T).max(axis=1).argmin()]]))
    for _ in range(rounds):
        nearest = (vectors @ centres.T).argmax(axis=1)
        means = [vectors[nearest == k].mean(axis=0) if (nearest == k).any() else centres[k] for k in range(len(centres))]
        centres = _unit(np.stack(means))
    return centres


def _packed_counts(texts: pa.Array) -> pa.Array:
    """Of every text, the trigrams that occur and how often, as 32-bit numbers."""
    rows = (row for counts in trigram_counts(texts) for row in counts)
    return pa.array([np.stack((np.flatnonzero(row), row[row > 0])).astype(np.uint32).tobytes() for row in rows], pa.binary())


def fit_language_model(
    labelled: DataFrame, centroids: int = CENTROIDS, training_texts: int = TRAINING_TEXTS, seed: int = 0
) -> LanguageModel:
    """Learn centroids from rows of (text, lang).

    At most about ``training_texts`` different texts are used, equally many of each language, chosen
    by a hash of the text; copies count once. Only their trigram counts reach the driver, so neither
    copies nor long texts add to what it holds. Rows with a null text or lang, or without a trigram,
    are ignored. Without any usable row, the model accepts every text with letters as ``und``.
    """
    usable = labelled.filter(F.col("lang").isNotNull() & F.col("text").rlike(_HAS_TRIGRAM)).select("lang", "text", F.xxhash64("text").alias("key"))
    rows = {x["lang"]: x["texts"] for x in usable.groupBy("lang").agg(F.approx_count_distinct("key").alias("texts")).collect()}
    if not rows:
        features = 1 << FEATURE_BITS
        return LanguageModel((UNDETERMINED,), np.zeros((1, features), np.float32), np.zeros(1), np.ones(features, np.float32))
    chance = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "text"), 11) / F.lit(float(1 << 53))
    share = F.lit(training_texts / len(rows)) / F.element_at(F.create_map(*[F.lit(x) for pair in rows.items() for x in pair]), F.col("lang"))
    chosen = usable.filter(chance < share)
    if chosen.isEmpty():
        chosen = usable.orderBy("key").limit(training_texts)
    sample = chosen.dropDuplicates(["lang", "key"]).select("lang", "key", F.arrow_udf(_packed_counts, "binary")("text").alias("counts"))
    sample = sample.toArrow().sort_by([("lang", "ascending"), ("key", "ascending")])
    # One array for all vectors, changed in place: it is the largest thing the driver holds.
    row = sample.num_rows
    vectors = np.zeros((row, 1 << FEATURE_BITS), dtype=np.float32)
    for i, packed in enumerate(sample["counts"]):
        feature, count = np.frombuffer(packed.as_buffer(), dtype=np.uint32).reshape(2, -1)
        vectors[i, feature] = count
    weights = np.log((1 + row) / (1 + np.count_nonzero(vectors, axis=0))).astype(np.float32) + 1
    np.log1p(vectors, out=vectors)
    vectors *= weights
    vectors /= np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)
    names = np.array(sample["lang"].to_pylist())
    languages, centres, least = [], [], []
    for name in sorted(set(names)):
        own = vectors[names == name]
        found = _cluster(own, centroids)
        languages += [name] * len(found)
        centres.append(found)
        least += [float(np.quantile((own @ found.T).max(axis=1), REJECTION_QUANTILE)) * REJECTION] * len(found)
    return LanguageModel(tuple(languages), np.concatenate(centres).astype(np.float32), np.array(least), weights)


def language_of(text: Column, model: LanguageModel) -> Column:
    """Struct of ``lang``, ``score`` (cosine, 0 to 1) and ``accepted`` for every whole text.

    A null text, or one without letters, has the language ``und``, score 0 and is not accepted.
    ``lang`` names the nearest language also where the text is rejected as too far from it.
    """

    @F.arrow_udf("struct<lang string, score double, accepted boolean>")
    def nearest_language(texts: pa.Array) -> pa.Array:
        nearest, score, accepted = model.predict(texts)
        letters = pc.match_substring_regex(texts, r"\p{L}").fill_null(False)
        found = pa.array(model.languages, pa.string()).take(pa.array(nearest))
        return pa.StructArray.from_arrays(
            [
                pc.if_else(letters, found, UNDETERMINED),
                pc.if_else(letters, pa.array(score), 0.0),
                pc.and_(letters, pa.array(accepted)),
            ],
            names=["lang", "score", "accepted"],
        )

    return nearest_language.asNondeterministic()(text)
