"""Document fingerprints that scale with the text and compare very unequal documents.

A text's shingles are all its runs of WINDOW consecutive UTF-8 bytes. The sketch retains the hash
of every shingle that falls below a fixed fraction of the hash range, so sketches of parts merge
by union, and containment can be estimated whatever the sizes. Short texts, of which the fraction
would leave too little, retain their FLOOR smallest hashes instead.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from subsight.llm.shingles import mix64, utf8_parts

WINDOW = 16
# One shingle in SCALE is retained.
SCALE = 64
FLOOR = 64

_BLOCK_BYTES = 1 << 20
_ALL = (1 << 64) - 1


def _shingles_below(data: np.ndarray, limit: int) -> np.ndarray:
    """Sorted distinct hashes up to ``limit`` of all windows of a text; a shorter text is one window."""
    if len(data) < WINDOW:
        data = np.concatenate((data, np.zeros(WINDOW - len(data), dtype=np.uint8)))
    kept = []
    for begin in range(0, len(data) - WINDOW + 1, _BLOCK_BYTES):
        block = np.ascontiguousarray(data[begin : begin + _BLOCK_BYTES + WINDOW - 1])
        count = len(block) - WINDOW + 1
        # Eight bytes from every position on, read as one integer each, without copying.
        eights = np.ndarray(len(block) - 7, dtype="<u8", buffer=block, strides=(1,))
        hashes = mix64(eights[:count] * np.uint64(0x9FB21C651E98DF25) + mix64(eights[8 : 8 + count]))
        kept.append(hashes[hashes <= np.uint64(limit)])
    found = np.sort(np.concatenate(kept))
    return found[np.concatenate(([True], found[1:] != found[:-1]))] if len(found) else found


def sketch(data: np.ndarray) -> tuple[int, np.ndarray]:
    """Limit and sorted hashes of a text's sketch: it holds every shingle hash up to the limit."""
    if not len(data):
        return _ALL, np.zeros(0, dtype=np.uint64)
    limit = _ALL // SCALE
    # A first look below a limit that leaves about three times the floor saves sorting all hashes.
    for bound in (max(limit, min(_ALL, _ALL // len(data) * 3 * FLOOR)), _ALL):
        hashes = _shingles_below(data, bound)
        if len(hashes) >= FLOOR:
            limit = max(limit, int(hashes[FLOOR - 1]))
            return limit, hashes[: np.searchsorted(hashes, np.uint64(limit), side="right")]
    return _ALL, hashes


def _fingerprint(texts: pa.Array) -> pa.Array:
    data, offsets = utf8_parts(texts)
    found = []
    for begin, end in zip(offsets[:-1], offsets[1:], strict=True):
        limit, hashes = sketch(data[begin:end])
        found.append(np.concatenate(([np.uint64(limit)], hashes)).astype(">u8").tobytes().hex())
    return pa.array(found, pa.string())


def _parse(fingerprint: str) -> np.ndarray:
    return np.frombuffer(bytes.fromhex(fingerprint), dtype=">u8").astype(np.uint64)


def compare(left: str, right: str) -> tuple[float, float, float]:
    """Estimated likeness (intersection by union) and containment of each text in the other."""
    a, b = _parse(left), _parse(right)
    limit = min(a[0], b[0])
    a, b = a[1:][a[1:] <= limit], b[1:][b[1:] <= limit]
    if not len(a) or not len(b):
        same = float(left == right)
        return same, same, same
    common = len(np.intersect1d(a, b, assume_unique=True))
    return common / (len(a) + len(b) - common), common / len(a), common / len(b)


def _compare(left: pa.Array, right: pa.Array) -> pa.Array:
    pairs = zip(left.to_pylist(), right.to_pylist(), strict=True)
    found = [None if a is None or b is None else compare(a, b) for a, b in pairs]
    columns = [pa.array([None if x is None else x[k] for x in found], pa.float64()) for k in range(3)]
    return pa.StructArray.from_arrays(columns, names=["likeness", "left_in_right", "right_in_left"])


def fingerprint(text: Column) -> Column:
    """Fingerprint of every whole text as hex digits: the sketch's limit, then its hashes.

    Equal texts have equal fingerprints. Null counts as the empty text.
    """
    return F.arrow_udf(_fingerprint, "string").asNondeterministic()(text)


def fingerprint_likeness(left: Column, right: Column) -> Column:
    """Struct of ``likeness``, ``left_in_right`` and ``right_in_left`` (0 to 1) of two fingerprints.

    Two empty texts are alike; an empty text and another are not. Null fingerprints give null.
    """
    return F.arrow_udf(_compare, "struct<likeness double, left_in_right double, right_in_left double>")(left, right)
