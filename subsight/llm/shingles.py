"""Vectorised word shingles: 64-bit hashes of runs of consecutive words, for a whole Arrow batch at once.

A word is a run of characters other than space and the control characters 9 to 13; A to Z are
lower-cased first. Everything works on the UTF-8 bytes of a column, without a Python loop over
words: a word's hash is a difference of two running sums.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa

# Bytes hashed at once: bounds the working memory (about 40 bytes per byte of text).
BLOCK_BYTES = 2_000_000

_ODD_BASE = 0x9E3779B97F4A7C15
_WORD_MIX = (0xD6E8FEB86659FD93, 0xCA9B0C7E5D4F2A17)

_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers so that every output bit depends on every input bit."""
    out = values ^ (values >> np.uint64(32))
    out *= np.uint64(_WORD_MIX[0])
    out ^= out >> np.uint64(29)
    out *= np.uint64(_WORD_MIX[1])
    out ^= out >> np.uint64(32)
    return out


_BYTE_CODES = mix64(np.arange(1, 257, dtype=np.uint64) * np.uint64(_ODD_BASE))[_LOWER]


@lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base modulo 2^64, and their inverses."""
    inverse = pow(_ODD_BASE, -1, 1 << 64)
    up = np.full(size, _ODD_BASE, dtype=np.uint64)
    down = np.full(size, inverse, dtype=np.uint64)
    up[0] = down[0] = 1
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


def utf8_parts(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column and the offsets of its rows in them; nulls are empty."""
    column = column.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    data = column.buffers()[2]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, dtype=np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def _word_hashes(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and hash of every word of at most BLOCK_BYTES bytes."""
    solid = np.concatenate(([False], ~_IS_SPACE[data], [False]))
    edges = np.flatnonzero(solid[1:] != solid[:-1])
    starts, ends = edges[::2], edges[1::2]
    up, down = _powers(BLOCK_BYTES)
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_BYTE_CODES[data] * up[: len(data)], out=sums[1:])
    return starts, mix64((sums[ends] - sums[starts]) * down[starts])


def words_of_text(data: np.ndarray) -> np.ndarray:
    """Hashes of all words of one text of any length, in order."""
    found, begin = [], 0
    while begin < len(data):
        end = min(begin + BLOCK_BYTES, len(data))
        if end < len(data):
            gaps = np.flatnonzero(_IS_SPACE[data[begin:end]])
            if not len(gaps):  # one word longer than a block: hash its pieces together
                stop = end
                while stop < len(data) and not _IS_SPACE[data[stop]]:
                    stop += 1
                pieces = [_word_hashes(data[i : min(i + BLOCK_BYTES, stop)])[1][0] for i in range(begin, stop, BLOCK_BYTES)]
                total = np.uint64(0)
                for piece in pieces:
                    total = mix64(np.array([total ^ piece], dtype=np.uint64))[0]
                found.append(np.array([total], dtype=np.uint64))
                begin = stop
                continue
            end = begin + int(gaps[-1]) + 1
        found.append(_word_hashes(data[begin:end])[1])
        begin = end
    return np.concatenate(found) if found else np.zeros(0, dtype=np.uint64)


def shingle_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Sorted distinct hashes of all runs of ``size`` words; of the whole sequence when it is shorter."""
    if not len(words):
        return words
    span = min(size, len(words))
    total = np.zeros(len(words) - span + 1, dtype=np.uint64)
    for k in range(span):
        total = mix64(total + words[k : len(words) - span + 1 + k])
    total.sort()
    return total[np.concatenate(([True], total[1:] != total[:-1]))]


def shingle_sets(column: pa.Array, size: int):
    """Yield the sorted distinct shingle hashes of every row of a text column, in row order."""
    data, offsets = utf8_parts(column)
    row = 0
    while row < len(column):
        last = int(np.searchsorted(offsets, offsets[row] + BLOCK_BYTES, side="right")) - 1
        if last <= row:  # longer than a block on its own
            yield shingle_hashes(words_of_text(data[offsets[row] : offsets[row + 1]]), size)
            row += 1
            continue
        last = min(last, len(column))
        # A separator between rows keeps the last word of one row apart from the first of the next.
        block = data[offsets[row] : offsets[last]]
        bounds = offsets[row : last + 1] - offsets[row]
        for begin, end, words in _split_words(block, bounds):
            yield shingle_hashes(words[begin:end], size)
        row = last


def _split_words(block: np.ndarray, bounds: np.ndarray):
    """For each row of a block: the range of its words in the block's word hashes."""
    count = len(bounds) - 1
    spaced = np.full(len(block) + count, 32, dtype=np.uint8)
    spaced[np.arange(len(block)) + np.repeat(np.arange(count), np.diff(bounds))] = block
    room = bounds + np.arange(count + 1)
    if len(spaced) > BLOCK_BYTES:
        for k in range(count):
            words = words_of_text(block[bounds[k] : bounds[k + 1]])
            yield 0, len(words), words
        return
    starts, hashes = _word_hashes(spaced)
    cuts = np.searchsorted(starts, room)
    for k in range(count):
        yield cuts[k], cuts[k + 1], hashes
