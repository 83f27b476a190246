"""Keyed random draws: repeatable by seed, independent of partitioning and row order.

``rand(seed)`` depends on how rows are spread over partitions. Here every
uniform is a hash of (seed, stream name, row key), so the same key always
gets the same draw. The distributions are built from uniforms with exact
constructions for the integer shapes the generator needs.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO_POW_53 = float(2**53)


def keyed_uniform(seed: int, stream: str, *key: str | Column) -> Column:
    """Uniform on (0, 1) from the top 53 bits of a 64-bit hash of (seed, stream, key)."""
    parts = [F.col(k) if isinstance(k, str) else k for k in key]
    bits = F.shiftrightunsigned(F.xxhash64(F.lit(int(seed)), F.lit(stream), *parts), 11)
    return (bits.cast("double") + F.lit(0.5)) / F.lit(_TWO_POW_53)


def gamma_integer_shape(shape: int, scale: Column | float, seed: int, stream: str, *key: str | Column) -> Column:
    """Gamma(shape, scale) for an integer shape: scale times a sum of ``shape`` unit exponentials."""
    total = None
    for i in range(shape):
        term = -F.log(keyed_uniform(seed, f"{stream}#{i}", *key))
        total = term if total is None else total + term
    scale_col = scale if isinstance(scale, Column) else F.lit(float(scale))
    return total * scale_col


def beta_integer_shapes(a: int, b: int, seed: int, stream: str, *key: str | Column) -> Column:
    """Beta(a, b) as X / (X + Y) with X ~ Gamma(a, 1) and Y ~ Gamma(b, 1)."""
    x = gamma_integer_shape(a, 1.0, seed, f"{stream}/a", *key)
    y = gamma_integer_shape(b, 1.0, seed, f"{stream}/b", *key)
    return x / (x + y)


def exponential(mean: Column | float, seed: int, stream: str, *key: str | Column) -> Column:
    mean_col = mean if isinstance(mean, Column) else F.lit(float(mean))
    return -F.log(keyed_uniform(seed, stream, *key)) * mean_col


def poisson_cdf(lam: float, tail: float = 1e-16) -> list[float]:
    """Cumulative probabilities P(X <= k) for k = 0, 1, ... until the tail is below ``tail``."""
    cdf, p, k, total = [], math.exp(-lam), 0, 0.0
    while True:
        total += p
        cdf.append(total)
        if 1.0 - total < tail or k > 10 * lam + 50:
            return cdf
        k += 1
        p *= lam / k


def poisson(lam: float, seed: int, stream: str, *key: str | Column) -> Column:
    """Poisson(lam) by inversion: the number of cumulative probabilities below the uniform."""
    u = keyed_uniform(seed, stream, *key)
    count = None
    for c in poisson_cdf(lam):
        step = (u > F.lit(c)).cast("long")
        count = step if count is None else count + step
    return count
