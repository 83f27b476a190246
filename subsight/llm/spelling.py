"""Group spelling variants: words that one edit turns into a much more frequent word.

Letter counts of a block of words form a matrix; the product of two such matrices gives the squared
distances of all their pairs at once. One edit changes letter counts by a squared distance of at most
two, so only such pairs of equal or adjacent lengths are compared letter by letter.

One edit leaves the first or the second half of a word as it is. Words are therefore blocked by
length and either half, and only words of one block meet.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from subsight.llm.common import cut
from subsight.llm.links import compare_blocks
from subsight.llm.words import count_runs

# Letters of a word: a to z, and the accented ones of western Europe with the two signs among them.
LETTERS = re.compile(r"[A-Za-zÀ-ÿ]+")

MIN_LENGTH = 6
MIN_COUNT = 5
RATIO = 5

# Different words that a task counts before it hands on the counts.
_HELD_WORDS = 1_000_000
# Words for which halves are put into one more group; about a quarter of them meet in each.
_GROUPED_WORDS = 8192
# Words of one block of a group (fewer where they have more letters than this), and rows of a product of letter counts computed at once.
_BLOCK_WORDS = 4096
_USUAL_LETTERS = 256
_TILE = 1024


def count_words(docs: DataFrame, min_length: int = MIN_LENGTH) -> DataFrame:
    """Words of at least ``min_length`` letters in whole texts, and how often each occurs: (word, n)."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: Counter[str] = Counter()

        def rows() -> pa.RecordBatch:
            long = [(w, n) for w, n in held.items() if len(w) >= min_length]
            held.clear()
            return pa.RecordBatch.from_arrays(
                [pa.array([w for w, _ in long], pa.string()), pa.array([n for _, n in long], pa.int64())], names=["word", "n"]
            )

        for batch in batches:
            for text in batch["text"]:
                held.update(count_runs(text.as_py(), LETTERS))
                if len(held) >= _HELD_WORDS:
                    yield rows()
        yield rows()

    return docs.select("text").mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def one_edit_apart(left: np.ndarray, right: np.ndarray, left_size: np.ndarray, right_size: np.ndarray) -> np.ndarray:
    """Whether words differ by exactly one inserted, deleted or replaced letter.

    Words are rows of character codes, filled up with 0; ``right`` is as long as ``left`` or one longer.
    """
    same = left == right
    begins = np.where(same.all(axis=1), left.shape[1], same.argmin(axis=1))  # letters in common at the beginning
    behind = np.arange(left.shape[1] - 1) >= begins[:, None]
    replaced = ((left[:, 1:] == right[:, 1:]) | ~behind).all(axis=1) & (begins < left_size)
    inserted = ((left[:, :-1] == right[:, 1:]) | ~behind).all(axis=1)
    return np.where(left_size == right_size, replaced, inserted)


def _near_words(members: pa.Table, own: np.ndarray | None) -> pa.RecordBatch:
    """Of each word in a pair of blocks: how many near words it has there, and the most frequent one."""
    words, counts = members["word"].to_pylist(), members["n"].to_numpy()
    size = np.array([len(w) for w in words])
    width = int(size.max()) + 1
    codes = np.array([w.ljust(width, "\0") for w in words]).view(np.uint32).reshape(len(words), width)
    letters, place = np.unique(codes, return_inverse=True)
    place = place.reshape(codes.shape)
    profile = np.zeros((len(words), len(letters)), dtype=np.float32)
    np.add.at(profile, (np.arange(len(words))[:, None], place), 1)
    profile = profile[:, letters > 0]
    norm = (profile**2).sum(axis=1)

    shorter = np.flatnonzero(size == members["level"][0].as_py())
    first = members["level"][0].as_py() // 2
    half, suffix = members["half"].to_numpy(), members["side"][0].as_py() == 1
    pairs = [np.zeros((2, 0), dtype=np.int64)]
    for a in range(0, len(shorter), _TILE):
        left = shorter[a : a + _TILE]
        for b in range(0, len(words), _TILE):
            right = np.arange(b, min(b + _TILE, len(words)))
            distance = norm[left][:, None] + norm[right] - 2 * (profile[left] @ profile[right].T)
            i, j = np.nonzero(distance <= 2)
            i, j = left[i], right[j]
            fresh = ((size[i] < size[j]) | (i < j)) & (half[i] == half[j])
            if own is not None:
                fresh &= own[i] != own[j]
            i, j = i[fresh], j[fresh]
            near = one_edit_apart(codes[i], codes[j], size[i], size[j])
            if suffix:  # words that also share the first half meet in its block
                near &= (codes[i, :first] != codes[j, :first]).any(axis=1)
            pairs.append(np.stack((i[near], j[near])))
    found = np.concatenate(pairs, axis=1)
    word, other = np.concatenate((found, found[::-1]), axis=1)
    names = np.array(words, dtype=object)
    # The most frequent near word first; among equals the smallest.
    alphabetic = np.empty(len(words), dtype=np.int64)
    alphabetic[sorted(range(len(words)), key=words.__getitem__)] = np.arange(len(words))
    order = np.lexsort((alphabetic[other], -counts[other], word))
    word, other = word[order], other[order]
    first = np.flatnonzero(np.diff(word, prepend=-1))
    near = np.diff(first, append=len(word))
    return pa.RecordBatch.from_arrays(
        [
            pa.array(names[word[first]], pa.string()),
            pa.array(near, pa.int64()),
            pa.array(names[other[first]], pa.string()),
            pa.array(counts[other[first]], pa.int64()),
        ],
        names=["word", "n_near", "near", "near_n"],
    )


def _nearest(words: DataFrame) -> DataFrame:
    """Each word's number of near words and the most frequent of them: (word, n_near, near, near_n)."""
    size, half = F.length("word"), F.floor(F.col("level") / 2).cast("int")
    rest = F.col("level") - half
    groups = 1 + words.count() // _GROUPED_WORDS
    blocked = (
        words.withColumn("level", F.explode(F.array(size, size - 1)))  # a word meets its own length and the next
        .withColumn("side", F.explode(F.array(F.lit(0), F.lit(1))))
        .withColumn("half", F.when(F.col("side") == 0, F.substring("word", F.lit(1), half)).otherwise(F.substring("word", size - rest + 1, rest)))
        .select("word", "n", "level", "side", F.xxhash64("half").alias("half"), F.xxhash64("word").alias("node"))
        # Few words share a half, so a product of letter counts serves many halves at once.
        .withColumn("block", F.xxhash64("level", "side", F.pmod("half", F.lit(groups))))
    )
    sizes = blocked.groupBy("block").agg(F.count("*").alias("members"))
    found = compare_blocks(
        blocked.join(sizes, "block"),
        ["block"],
        F.ceil(F.col("members") * F.greatest(F.lit(1), F.col("level") / _USUAL_LETTERS) / _BLOCK_WORDS),
        _near_words,
        "word string, n_near long, near string, near_n long",
    )
    best = F.min(F.struct((-F.col("near_n")).alias("order"), "near")).alias("best")
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best).select(
        "word", "n_near", F.col("best.near").alias("near"), (-F.col("best.order")).alias("near_n")
    )


def _roots(forms: DataFrame) -> DataFrame:
    """Where the chain of forms that starts at a word ends: (word, root).

    Every step multiplies a word's frequency, so chains are short; each round doubles the steps taken.
    """
    current = cut(forms.select("word", F.col("form").alias("root")))
    while True:
        onward = current.select(F.col("word").alias("root"), F.col("root").alias("_next"))
        joined = cut(current.join(onward, "root", "left").select("word", F.coalesce("_next", "root").alias("root"), "_next"))
        current = joined.drop("_next")
        if joined.filter("_next is not null").isEmpty():
            return current


def group_spelling_variants(
    docs: DataFrame, min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT, ratio: int = RATIO
) -> DataFrame:
    """The usual form of every word in a column of texts.

    ``docs`` has ``text``. Words are runs of letters with A to Z lower-cased, of at least ``min_length``
    letters and ``min_count`` occurrences. Two words are near if one inserted, deleted or replaced letter
    turns one into the other. Returns per word: ``form`` (its near word of largest n, ties the smallest,
    if that n is at least ``ratio`` times its own; else null), ``root`` (where following forms from word
    to word ends; the word itself without a form), ``n`` (occurrences), ``n_near`` (near words), and
    ``form_n`` (occurrences of the form, or null).

    Null and empty texts have no words; repeated rows count as often as they occur. Empty tables give
    an empty result.
    """
    words = cut(count_words(docs, min_length).filter(F.col("n") >= min_count))
    near = cut(_nearest(words))
    formed = F.col("near_n") >= ratio * F.col("n")
    forms = words.join(near, "word", "left").select(
        "word",
        F.when(formed, F.col("near")).alias("form"),
        "n",
        F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(formed, F.col("near_n")).alias("form_n"),
    )
    forms = cut(forms)
    return forms.join(_roots(forms.filter("form is not null")), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
