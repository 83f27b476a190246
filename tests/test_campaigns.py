"""Threshold curves, ranks, calibration, promotion and the retention list."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from subsight.functions.ranking import ordered_rank, top_share_bounds
from subsight.operators.models import BoostingParams, threshold_curve
from subsight.plans.feed import run_deduplicate_usage_events

QUICK = BoostingParams(max_iter=3, max_depth=3)


def test_threshold_curve_counts_every_threshold(spark):
    rng = random.Random(1)
    exact = [i / 100 for i in range(101)]  # scores that lie on a threshold
    rows = [("a", rng.randint(0, 1), p) for p in exact + [rng.random() for _ in range(200)]] + [("b", 0, 0.29)]
    found = threshold_curve(spark.createDataFrame(rows, "label_name string, label_value int, probability double"), ["a", "b"])
    found = {(r[0], r[1]): tuple(r)[2:] for r in found.collect()}
    assert len(found) == 202
    for (label, percent), got in found.items():
        values = [v for name, v, p in rows if name == label and p >= percent / 100]
        positive = sum(v for name, v, _ in rows if name == label)
        want = (len(values), sum(values), sum(values) / len(values) if values else None, sum(values) / positive if positive else None)
        assert got == pytest.approx(want)


def test_ranks_are_gapless_in_order(spark):
    rows = [(i, i % 7) for i in range(1000)]
    df = spark.createDataFrame(rows, "id int, v int").repartition(5)
    found = ordered_rank(df, [F.desc("v"), F.asc("id")], lambda x: x.checkpoint()).orderBy("rank").collect()
    assert [(r["id"], r["v"]) for r in found] == sorted(rows, key=lambda x: (-x[1], x[0]))
    assert [r["rank"] for r in found] == list(range(1, 1001))


def test_top_share_with_ties_and_zeros(spark):
    rng = np.random.default_rng(2)
    columns = [rng.normal(size=1000), np.repeat([5.0, 0.0], 500), np.r_[[3.0] * 10, np.zeros(990)], np.r_[[9.0] * 3, [-2.0] * 9, np.ones(988)]]
    df = spark.createDataFrame(np.stack(columns, 1).tolist(), "a double, b double, c double, d double")
    bounds = top_share_bounds(df, df.columns, 1)
    assert bounds == {"a": np.sort(np.abs(columns[0]))[-10], "c": 3.0, "d": 9.0}


def test_a_record_sent_again_changes_only_its_copies(spark, odd):
    merged = run_deduplicate_usage_events(spark, odd)
    assert merged.agg(F.sum("copies")).first()[0] == spark.read.parquet(f"{odd}/usage_events.parquet").count()
