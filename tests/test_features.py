"""Window edges of the trailing features and forward labels, on hand-built rows."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from subsight import schemas
from subsight.operators.features import trailing_features, trailing_features_range
from subsight.operators.kpis import kpi_summary
from subsight.operators.labels import forward_late_labels, late_label_horizon_curve

T = dt.date(2026, 6, 15)
NAN = float("nan")


def day(offset: int) -> dt.datetime:
    return dt.datetime.combine(T + dt.timedelta(days=offset), dt.time())


# (customer, day offset, data, voice, billing, days to pay)
BOUNDARY_ROWS = [
    ("A", -91, 1000.0, 1000.0, True, 99.0),  # just outside the long window
    ("A", -90, 1000.0, 1000.0, True, 20.0),  # just inside it
    ("A", -30, 1000.0, 1000.0, True, 14.0),  # just outside the short window; 14 is on time
    ("A", -29, 10.0, 1.0, False, None),  # just inside it
    ("A", 0, 30.0, 3.0, True, 17.0),  # feature, not label
    ("A", 31, 1000.0, 1000.0, True, 50.0),  # just past the horizon
    ("B", -1, 50.0, 5.0, True, 2.0),
    ("B", 30, 1000.0, 1000.0, True, 14.5),  # last day of the horizon
    ("C", -40, 70.0, 7.0, True, 1.0),  # no recent usage
    ("D", 0, 80.0, 8.0, False, None),  # no billing event
    ("E", 1, 90.0, 9.0, True, 30.0),  # future events only
    ("F", -2, 10.0, 1.0, True, 3.0),  # no future events
]


@pytest.fixture(scope="module")
def usage(spark):
    rows = [
        (day(o), d, v, 1, b, p, c, day(o) + dt.timedelta(hours=27)) for c, o, d, v, b, p in BOUNDARY_ROWS
    ]
    return spark.createDataFrame(rows, schemas.USAGE_EVENTS)


@pytest.fixture(scope="module")
def customers(spark):
    rows = [
        (c, "Female", 0, "No", "No", 10, "monthly", "Direct debit", 30.0, 300.0, "Yes" if c == "A" else "No")
        for c in "ABCDEF"
    ]
    return spark.createDataFrame(rows, schemas.RAW_CUSTOMERS)


def by_id(df):
    return {r["customer_id"]: r.asDict() for r in df.collect()}


def test_boundary_features(usage):
    got = by_id(trailing_features(usage, T))
    assert set(got) == {"A", "B", "C", "D", "F"}
    expected = {
        "A": (20.0, 2.0, 3, 17.0, 2),
        "B": (50.0, 5.0, 1, 2.0, 0),
        "C": (None, None, 1, 1.0, 0),
        "D": (80.0, 8.0, 0, None, 0),
        "F": (10.0, 1.0, 1, 3.0, 0),
    }
    columns = schemas.FEATURE_VALUE_COLUMNS
    for cid, values in expected.items():
        assert tuple(got[cid][c] for c in columns) == values, cid


def test_boundary_kpis(spark, usage, customers):
    row = kpi_summary(spark, trailing_features(usage, T), customers, T).first()
    assert (
        row["n_customers"],
        row["churn_rate_pct"],
        row["avg_data_usage_mb_30d"],
        row["avg_voice_minutes_30d"],
        row["total_late_payments_90d"],
        row["pct_customers_with_late_payment_90d"],
    ) == (5, 20.0, 40.0, 4.0, 2, 20.0)


def test_empty_snapshot_kpis(spark, usage, customers):
    row = kpi_summary(spark, trailing_features(usage, dt.date(2020, 1, 1)), customers, dt.date(2020, 1, 1)).first()
    assert row["n_customers"] == 0
    assert row["churn_rate_pct"] is None and row["avg_data_usage_mb_30d"] is None
    assert row["total_late_payments_90d"] is None


def test_events_after_t_never_change_features(spark, usage):
    later = usage.where(F.to_date("event_date") > F.lit(T))
    changed = usage.unionByName(later.withColumn("data_usage_mb", F.lit(1e9)))
    assert sorted(trailing_features(changed, T).collect()) == sorted(trailing_features(usage, T).collect())


def test_events_up_to_t_never_change_labels(spark, usage):
    earlier = usage.where(F.to_date("event_date") <= F.lit(T)).withColumn("days_to_pay", F.lit(99.0))
    changed = usage.where(F.to_date("event_date") > F.lit(T)).unionByName(earlier)
    assert sorted(forward_late_labels(changed, T, 30).collect()) == sorted(forward_late_labels(usage, T, 30).collect())


def test_nan_and_repeats_and_off_midnight(spark):
    rows = [
        (day(0), NAN, None, 1, True, NAN, "X", day(1)),
        (day(0), 10.0, 2.0, 1, True, 20.0, "X", day(1)),
        (day(0), 10.0, 2.0, 1, True, 20.0, "X", day(1)),  # exact repeat counts twice
        (day(-1) + dt.timedelta(hours=13), 30.0, 4.0, 1, False, 5.0, "X", day(1)),  # noon, value on non-bill
        (day(0), 5.0, 1.0, 1, True, 30.0, None, day(1)),  # null id never counts
        (day(0), 5.0, 1.0, 1, True, 30.0, "x ", day(1)),  # ids are exact text
    ]
    usage = spark.createDataFrame(rows, schemas.USAGE_EVENTS)
    got = by_id(trailing_features(usage, T))
    assert set(got) == {"X", "x "}
    x = got["X"]
    assert x["avg_data_usage_mb_30d"] == pytest.approx(50.0 / 3)
    assert x["avg_voice_minutes_30d"] == pytest.approx(8.0 / 3)
    assert x["billing_events_90d"] == 3
    assert x["avg_days_to_pay_90d"] == pytest.approx(20.0)
    assert x["late_payment_count_90d"] == 2


def test_range_equals_single_dates(spark, sf001):
    from subsight.sources.tables import read_usage_events

    usage = read_usage_events(spark, sf001)
    first, last = dt.date(2026, 6, 1), dt.date(2026, 6, 20)
    ranged = trailing_features_range(usage, first, last)
    for as_of in (first, dt.date(2026, 6, 9), last):
        one = trailing_features(usage, as_of).toPandas().sort_values("customer_id").reset_index(drop=True)
        many = (
            ranged.where(F.col("as_of_date") == F.lit(as_of))
            .toPandas()
            .sort_values("customer_id")
            .reset_index(drop=True)
        )
        assert list(one["customer_id"]) == list(many["customer_id"])
        for col in one.columns[2:]:
            a, b = one[col].astype(float), many[col].astype(float)
            assert ((a - b).abs().fillna(0) < 1e-6).all(), col
            assert (a.isna() == b.isna()).all(), col


def test_horizon_curve_never_decreases(spark, sf001):
    from subsight.sources.tables import read_usage_events

    curve = late_label_horizon_curve(spark, read_usage_events(spark, sf001), T, 60).orderBy("horizon").collect()
    values = [r["late_customers"] for r in curve]
    assert [r["horizon"] for r in curve] == list(range(1, 61))
    assert values == sorted(values)
