"""Score how toxic texts are: boosted trees over dense features, with isotonic calibration.

The features are densities of abusive words, how close they stand to words that address the reader,
capitals, punctuation, and words spelt with digits or symbols inside. Abusive words come from a short
general list and from the labelled texts themselves: word beginnings that toxic texts have and clean
ones don't, which also finds inflected and compounded forms and languages that the list lacks.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from subsight.llm.common import cut
from subsight.llm.shingles import shingle_sets
from subsight.llm.words import lower_ascii, runs_by_piece

# Labelled texts to learn from; copies and near copies of a text mostly count once.
TRAINING_TEXTS = 20_000
# Word beginnings learned from them.
LEARNED_STEMS = 2000
# Scores from here on count as toxic.
TOXIC_SCORE = 0.7

# Common insults in English, German, French and Spanish.
INSULTS = frozenset(
    """
    asshole bastard bitch clown disgusting dumb fool idiot imbecile jerk loser moron pathetic scum scumbag
    stupid trash worthless
    abschaum arschloch depp dummkopf hurensohn schlampe trottel versager vollidiot wichser
    abruti connard connasse crétin débile imbécile minable ordure salaud
    basura cabrón escoria estúpida estúpido gilipollas idiota imbécil inútil payaso
    """.split()
)

# Words that address the reader, in the same languages.
SECOND_PERSON = frozenset(
    """
    you your yours yourself u ur
    du dich dir dein deine deinen deiner euch euer eure
    tu toi ton tes vous votre vos
    tú tus usted ustedes vosotros
    """.split()
)

_WORD = re.compile(r"[^\W\d_]+")
# Letters with digits or symbols between them.
_DISGUISED = re.compile(r"[^\W\d_]+(?:[0-9@$!|*.\-_]{1,3}[^\W\d_]+)+")
_UNDISGUISE = str.maketrans("013457@$!|", "oieastasii", "*.-_2689")

_STEM_SIZES = range(4, 9)
# Least texts with a stem, and least log-likelihood ratio: far beyond chance among millions of stems.
_STEM_TEXTS = 5
_STEM_EVIDENCE = 30.0
# Words between an insult and an address that still belong together.
_NEAR = 5
_REMEMBERED_WORDS = 1_000_000


class _Weights(dict):
    """Weight of each word met so far: that of its most telling stem, 0 without one."""

    def __init__(self, stems: dict[str, float]):
        super().__init__()
        self.stems = stems

    def __missing__(self, word: str) -> float:
        found = [self.stems[word[:k]] for k in _STEM_SIZES if k <= len(word) and word[:k] in self.stems]
        self[word] = weight = max(found, default=0.0)
        return weight


def _features(text: str, weights: _Weights) -> list[float]:
    """The features of one whole text, all 0 without words."""
    if len(weights) > _REMEMBERED_WORDS:
        weights.clear()
    data = np.bincount(np.frombuffer(text.encode(), dtype=np.uint8), minlength=128)
    capitals, small = int(data[65:91].sum()), int(data[97:123].sum())
    marks = int(data[33:48].sum() + data[58:65].sum() + data[91:97].sum() + data[123:127].sum())
    words = insults = learned = addressed = addresses = disguised = unmasked = 0
    total = strongest = 0.0
    lowered = lower_ascii(text)
    for found in runs_by_piece(lowered, _WORD):
        words += len(found)
        weight = np.array([weights[w] for w in found])
        listed = np.array([w in INSULTS for w in found], dtype=bool)
        second = np.flatnonzero(np.array([w in SECOND_PERSON for w in found], dtype=bool))
        hits = np.flatnonzero((weight > 0) | listed)
        insults += int(listed.sum())
        addresses += len(second)
        if len(hits):
            learned += int((weight > 0).sum())
            total += float(weight.sum())
            strongest = max(strongest, float(weight.max()))
            after = np.searchsorted(second, hits - _NEAR)
            addressed += int((np.searchsorted(second, hits + _NEAR, side="right") > after).sum())
    for match in _DISGUISED.finditer(lowered):
        disguised += 1
        plain = match.group().translate(_UNDISGUISE)
        unmasked += plain in INSULTS or weights[plain] > 0
    size = max(words, 1)
    return [
        insults / size,
        float(np.log1p(insults)),
        total / size,
        learned / size,
        float(np.log1p(learned)),
        strongest,
        float(np.log1p(addressed)),
        addresses / size,
        capitals / max(capitals + small, 1),
        int(data[33] + data[63]) / size,
        marks / size,
        disguised / size,
        float(np.log1p(unmasked)),
    ]


def text_features(text: Column, stems: dict[str, float]) -> Column:
    """Dense features of a column of whole texts, as an array; a null text is like an empty one."""

    @F.arrow_udf("array<double>")
    def features(texts: pa.Array) -> pa.Array:
        weights = _Weights(stems)
        return pa.array([_features(t.as_py() or "", weights) for t in texts], pa.list_(pa.float64()))

    return features(text)


def learn_stems(labelled: DataFrame, most: int = LEARNED_STEMS) -> dict[str, float]:
    """Word beginnings that mark toxic texts, with the logarithm of how much more often these have them.

    ``labelled`` has ``text`` and ``toxic`` (0 or 1). Counts are made where the texts are; only the
    ``most`` telling stems reach the driver.
    """

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held = (Counter(), Counter())
            for text, toxic in zip(batch["text"], batch["toxic"].to_pylist(), strict=True):
                own: set[str] = set()
                for found in runs_by_piece(lower_ascii(text.as_py() or ""), _WORD):
                    own.update(w[:k] for w in set(found) for k in _STEM_SIZES if k <= len(w))
                held[toxic].update(own)
            stems = list(held[0] | held[1])
            numbers = [pa.array([side[s] for s in stems], pa.int64()) for side in held]
            yield pa.RecordBatch.from_arrays([pa.array(stems, pa.string()), *numbers], names=["stem", "clean", "toxic"])

    totals = {r["toxic"]: r["n"] for r in labelled.groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    if not (totals.get(0) and totals.get(1)):
        return {}
    counts = labelled.select("text", "toxic").mapInArrow(count, "stem string, clean long, toxic long")
    counts = counts.groupBy("stem").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
    every = totals[0] + totals[1]
    both = F.col("clean") + F.col("toxic")

    def part(seen: Column, expected: Column) -> Column:
        return F.when(seen > 0, seen * F.log(seen / expected)).otherwise(0.0)

    evidence = 2 * (part(F.col("toxic"), both * (totals[1] / every)) + part(F.col("clean"), both * (totals[0] / every)))
    ratio = F.log(((F.col("toxic") + 0.5) / totals[1]) / ((F.col("clean") + 0.5) / totals[0]))
    best = (
        counts.filter(F.col("toxic") >= _STEM_TEXTS)
        .select("stem", ratio.alias("ratio"), evidence.alias("evidence"))
        .filter((F.col("ratio") > 0.7) & (F.col("evidence") >= _STEM_EVIDENCE))
        .orderBy(F.col("evidence").desc(), "stem")
        .limit(most)
    )
    return {r["stem"]: r["ratio"] for r in best.collect()}


@dataclass(frozen=True)
class ToxicityModel:
    """Learned stems, trees over the features, and the map from their probability to a calibrated one.

    Without toxic or without clean training texts there are no trees, and every score is ``share``.
    """

    stems: dict[str, float]
    trees: GBTClassificationModel | None
    calibration: IsotonicRegressionModel | None
    share: float


def _first_shingle(texts: pa.Array) -> pa.Array:
    """The smallest shingle hash of each text, which near copies mostly have in common."""
    return pa.array([int(s[0].view(np.int64)) if len(s) else 0 for s in shingle_sets(texts, 5)], pa.int64())


def fit_toxicity_model(
    labelled: DataFrame, training_texts: int = TRAINING_TEXTS, rounds: int = 30, depth: int = 4, seed: int = 0
) -> ToxicityModel:
    """Learn from rows of ``text`` and ``toxic`` (0 or 1; rows with a null label or text are ignored).

    At most about ``training_texts`` texts are used, chosen by a hash. A quarter of them is kept from the
    trees and calibrates their probabilities.
    """
    usable = labelled.filter(F.col("text").isNotNull() & F.col("toxic").isin(0, 1)).select("text", F.col("toxic").cast("int").alias("toxic"))
    share = training_texts / max(usable.count(), 1)
    chance = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "text"), 11) / F.lit(float(1 << 53))
    rows = usable.filter(chance < share).withColumn("family", F.arrow_udf(_first_shingle, "long")("text"))
    rows = cut(rows.dropDuplicates(["family", "toxic"]))
    stems = learn_stems(rows)
    fold = F.pmod(F.xxhash64(F.lit(seed + 1), "family"), F.lit(4)) == 0
    rows = cut(rows.select(F.col("toxic").cast("double").alias("toxic"), fold.alias("kept"), array_to_vector(text_features(F.col("text"), stems)).alias("features")))
    found = {tuple(r) for r in rows.select("kept", "toxic").distinct().collect()}
    classes = {toxic for _, toxic in found}
    if len(classes) < 2:
        return ToxicityModel(stems, None, None, max(classes, default=0.0))
    whole = len(found) == 4  # both parts have both classes; otherwise every row serves both ends
    learner = GBTClassifier(featuresCol="features", labelCol="toxic", maxIter=rounds, maxDepth=depth, stepSize=0.2, seed=seed)
    trees = learner.fit(rows.filter(~F.col("kept")) if whole else rows)
    held = trees.transform(rows.filter("kept") if whole else rows)
    held = held.select("toxic", vector_to_array("probability")[1].alias("_probability"))
    calibration = IsotonicRegression(featuresCol="_probability", labelCol="toxic", predictionCol="_calibrated").fit(held)
    return ToxicityModel(stems, trees, calibration, 0.0)


def score_toxicity(docs: DataFrame, model: ToxicityModel, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The columns ``keep`` of every row and its ``score`` from 0 to 1: how likely the whole ``text`` is toxic.

    Null and empty texts are scored like any other, by features that are all 0. Repeated rows get equal
    scores. A hundredth of the score is the trees' own probability, so texts that the calibration puts
    on one step keep their order.
    """
    kept = F.struct(*keep).alias("_row")
    if model.trees is None or model.calibration is None:
        return docs.select(*keep, F.lit(model.share).alias("score"))
    rows = docs.select(kept, array_to_vector(text_features(F.col("text"), model.stems)).alias("features"))
    rows = model.trees.transform(rows).select("_row", vector_to_array("probability")[1].alias("_probability"))
    score = 0.99 * F.greatest(F.lit(0.0), F.least(F.lit(1.0), F.col("_calibrated"))) + 0.01 * F.col("_probability")
    return model.calibration.transform(rows).select("_row.*", score.alias("score"))
