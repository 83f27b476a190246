"""Joins and merges along time against brute force, and weekly retention against exact counts."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from subsight.operators.intervals import as_of_join, merge_spells, month_of, overlap_join
from subsight.operators.reconcile import reconcile_days

START = dt.date(2026, 1, 28)


def day(n: int) -> dt.date:
    return START + dt.timedelta(days=n)


@pytest.mark.parametrize("span", [month_of, lambda t: t, lambda t: F.lit(0)])
def test_as_of_join_equals_brute_force(spark, span):
    rng = random.Random(1)
    # One key holds most rows, as a pooled account does.
    key = lambda: rng.choice(["pooled"] * 6 + ["a", "b", None])
    left = [(key(), day(rng.randint(0, 120)), i) for i in range(400)] + [("a", None, -1)]
    right = [(k, day(rng.randint(0, 120)), float(i)) for i, k in enumerate([key() for _ in range(60)])]
    right = list({(k, d): (k, d, v) for k, d, v in right}.values())
    found = as_of_join(
        spark.createDataFrame(left, "k string, t date, n long"), spark.createDataFrame(right, "k string, seen date, v double"), "k", "t", "seen", ["v"], span
    )
    want = []
    for k, t, n in left:
        earlier = [r for r in right if k is not None and t is not None and r[0] == k and r[1] < t]
        want += [(k, t, n, *max(earlier, key=lambda r: r[1])[1:])] if earlier else []
    assert sorted(map(tuple, found.collect()), key=str) == sorted(want, key=str)


@pytest.mark.parametrize("bin_days", [1, 7, 1000])
def test_overlap_join_equals_brute_force(spark, bin_days):
    rng = random.Random(2)

    def periods(count):
        for i in range(count):
            begin = rng.randint(0, 200)
            yield rng.choice(["a", "a", "b", None]), day(begin), day(begin + rng.randint(-2, 60)), i

    left, right = list(periods(60)), list(periods(60))
    pairs = overlap_join(
        spark.createDataFrame(left, "k string, a date, b date, i long"),
        spark.createDataFrame(right, "k string, c date, d date, j long"),
        "k", ("a", "b"), ("c", "d"), bin_days,
    )
    assert "CartesianProduct" not in pairs._jdf.queryExecution().toString()
    want = [(x[3], y[3]) for x in left for y in right if x[0] == y[0] and x[0] and max(x[1], y[1]) <= min(x[2], y[2])]
    assert sorted(map(tuple, pairs.select("i", "j").collect())) == sorted(want)


def test_spells_merge_in_any_order_of_arrival(spark):
    rng = random.Random(3)
    days = [(rng.choice("ab"), day(rng.randint(0, 90))) for _ in range(120)]
    rows = spark.createDataFrame([(c, d, d, 1) for c, d in days], "customer_id string, first_day date, last_day date, rows long")
    whole = sorted(map(tuple, merge_spells(rows).collect()))
    first, second = rows.where(F.dayofmonth("first_day") % 3 == 1), rows.where(F.dayofmonth("first_day") % 3 != 1)
    assert sorted(map(tuple, merge_spells(merge_spells(second).unionByName(merge_spells(first))).collect())) == whole
    covered = {(c, b + dt.timedelta(days=k)) for c, b, e, _ in whole for k in range((e - b).days + 1)}
    assert covered == set(days) and sum(r[3] for r in whole) == len(days)


def test_reconciliation_finds_one_lost_and_one_doubled_row(spark):
    rows = [(day(i % 5), "x" if i % 2 else None, None if i % 2 else "x") for i in range(50)]
    schema = "d date, a string, b string"
    changed = [*rows[1:], rows[7]]
    swapped = [(d, b, a) if i == 13 else (d, a, b) for i, (d, a, b) in enumerate(changed)]  # nulls in other columns
    stored = []
    found = reconcile_days(
        spark.createDataFrame(rows, schema), spark.createDataFrame(swapped, schema), "d", lambda df: stored.append(df) or df, ("left_rows", "right_rows")
    )
    got = {r["d"]: tuple(r)[1:] for r in found.collect()}
    assert all(a - missing + surplus == b for a, b, missing, surplus in got.values())
    assert sum(r[2] for r in got.values()) == 2 and sum(r[3] for r in got.values()) == 2
    assert stored[0].select("d").distinct().count() < 5  # equal days are not compared row by row
