"""Report page rendering, and the one-pass multi-date features on random feeds."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from subsight import schemas
from subsight.operators.features import trailing_features, trailing_features_range
from subsight.operators.report import render_report

from helpers import assert_same_rows


def test_report_page_escapes_text_and_shows_placeholders(spark):
    # Made-up narrative text with markup characters.
    rows = [
        (dt.date(2026, 6, 15), 3, 33.33, 200.0, None, 2, 33.33, "Churn <up> & \"late\" 'payers'", []),
        (dt.date(2026, 6, 16), 0, None, None, None, None, None, "ok", ["a < b", "c & d"]),
    ]
    df = spark.createDataFrame(
        rows,
        "as_of_date date, n_customers long, churn_rate_pct double, avg_data_usage_mb_30d double, "
        "avg_voice_minutes_30d double, total_late_payments_90d long, pct_customers_with_late_payment_90d double, "
        "summary string, watch_items array<string>",
    )
    pages = {r["as_of_date"]: r["html"] for r in render_report(df).collect()}
    first = pages[dt.date(2026, 6, 15)]
    assert "Churn &lt;up&gt; &amp; &quot;late&quot; &#x27;payers&#x27;" in first
    assert "<li>" not in first
    assert "<dt>Avg voice minutes, last 30 days</dt><dd>not available</dd>" in first
    assert "<dt>Customers</dt><dd>3</dd>" in first
    second = pages[dt.date(2026, 6, 16)]
    assert "<li>a &lt; b</li>" in second and "<li>c &amp; d</li>" in second


def random_feed(seed: int, customers: int = 6, rows: int = 220):
    """Made-up usage rows with repeats, NaN, nulls and off-midnight times."""
    rng = random.Random(seed)
    start = dt.datetime(2026, 3, 1)
    out = []
    for _ in range(rows):
        cid = rng.choice([f"c{i}" for i in range(customers)] + [None])
        when = start + dt.timedelta(days=rng.randint(0, 140), hours=rng.choice([0, 0, 0, 13]))
        billing = rng.random() < 0.3
        dtp = rng.choice([None, float("nan"), round(rng.uniform(0, 30), 1), 14.0])
        data = rng.choice([float("nan"), rng.uniform(0, 3000)])
        voice = rng.choice([None, rng.uniform(0, 100)])
        out.append((when, data, voice, 1, billing, dtp, cid, when + dt.timedelta(days=1)))
        if rng.random() < 0.05:
            out.append(out[-1])
    return out


@pytest.mark.parametrize("seed", [1, 2])
def test_range_features_equal_per_date_features(spark, seed):
    usage = spark.createDataFrame(random_feed(seed), schemas.USAGE_EVENTS)
    first, last = dt.date(2026, 5, 20), dt.date(2026, 7, 5)
    ranged = trailing_features_range(usage, first, last)
    singles = None
    for i in range((last - first).days + 1):
        one = trailing_features(usage, first + dt.timedelta(days=i))
        singles = one if singles is None else singles.unionByName(one)
    assert_same_rows(
        ranged.orderBy("as_of_date", "customer_id").toPandas(),
        singles.orderBy("as_of_date", "customer_id").toPandas(),
    )


def test_range_features_never_subtract(spark):
    """Made-up usage: a large value, then an infinite one, must not show outside their own windows."""
    start = dt.datetime(2026, 1, 1)
    usage = [(0, 1e17), (1, 0.3), (40, 0.0), (100, float("inf")), (140, 5.0)]
    df = spark.createDataFrame(
        [("c", start + dt.timedelta(days=d), v, None, 0, False, None, start) for d, v in usage],
        "customer_id string, event_date timestamp_ntz, data_usage_mb double, voice_minutes double, sms_count long, "
        "is_billing_event boolean, days_to_pay double, loaded_at timestamp_ntz",
    )
    rows = trailing_features_range(df, dt.date(2026, 1, 1), dt.date(2026, 6, 1)).collect()
    means = {(r["as_of_date"] - start.date()).days: r["avg_data_usage_mb_30d"] for r in rows}
    assert means[30] == 0.3 and means[45] == 0.0 and means[100] == float("inf")
    assert means[131] is None and means[140] == 5.0
