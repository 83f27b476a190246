"""Churn reasons and customer segments, against brute force."""

from __future__ import annotations

import numpy as np
import pytest

from subsight.functions.ranking import lower_medians
from subsight.plans.modeling import run_training_frame


def keep(df):
    return df.checkpoint()


@pytest.fixture(scope="module")
def frame(spark, sf001):
    return run_training_frame(spark, sf001).checkpoint()


def test_lower_medians(spark):
    rng = np.random.default_rng(3)
    for size in (1, 2, 3, 10, 5001, 30_000):
        a, b = rng.normal(size=size), rng.integers(0, 4, size=size).astype(float)
        rows = [(float(x), float(y), None) for x, y in zip(a, b, strict=True)] + [(float("nan"), float("inf"), None)]
        found = lower_medians(spark.createDataFrame(rows, "a double, b double, c double"), ["a", "b", "c"])
        assert found == {"a": np.sort(a)[(size - 1) // 2], "b": np.sort(b)[(size - 1) // 2]}


def inertia(x, labels):
    return sum(((x[labels == k] - x[labels == k].mean(axis=0)) ** 2).sum() for k in np.unique(labels))
