"""Synthetic generator laws and narrative fallbacks."""

from __future__ import annotations

import datetime as dt
import json
import os
import sys
import uuid

import pytest
from pyspark import cloudpickle
from pyspark.sql import functions as F

from subsight.functions.random import poisson_cdf
from subsight.operators import narrative, synthetic

END = dt.date(2026, 7, 25)


@pytest.fixture(scope="module")
def ids(spark):
    return spark.range(1200).select(F.format_string("C%05d", "id").alias("customer_id"))


def test_generator_shape_and_laws(spark, ids):
    rows = synthetic.generate_usage_events(ids, END, 30, seed=42).cache()
    assert rows.count() == 1200 * 30
    assert rows.where((F.col("data_usage_mb") < 0) | (F.col("voice_minutes") < 0)).count() == 0
    mismatch = rows.where(F.col("is_billing_event") != F.col("days_to_pay").isNotNull())
    assert mismatch.count() == 0
    stats = rows.agg(
        F.avg("data_usage_mb").alias("data"), F.stddev("data_usage_mb").alias("data_sd"),
        F.avg("voice_minutes").alias("voice"), F.avg("sms_count").alias("sms"),
        F.avg(F.col("is_billing_event").cast("double")).alias("bill"), F.count(F.lit(1)).alias("n"),
    ).first()
    assert abs(stats["bill"] - 1 / 30) < 3 * (1 / 30 * 29 / 30 / stats["n"]) ** 0.5
    assert abs(stats["sms"] - 5) < 3 * (5 / stats["n"]) ** 0.5
    # Customer means vary, so the data mean's error is dominated by 1,200 customer draws.
    assert abs(stats["data"] - 1400) < 3 * 700 / 1200**0.5 + 3 * stats["data_sd"] / stats["n"] ** 0.5


def test_generator_ignores_partitioning(spark, ids):
    a = synthetic.generate_usage_events(ids, END, 5, seed=7)
    b = synthetic.generate_usage_events(ids.repartition(13), END, 5, seed=7)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    c = synthetic.generate_usage_events(ids, END, 5, seed=8)
    assert a.exceptAll(c).count() > 0


def test_base_rate_moments(spark, ids):
    rates = synthetic.customer_base_rates(ids, 42).toPandas()
    n = len(rates)
    for col, mean, var in (("data_mb_mean", 1400, 490000), ("voice_min_mean", 45, 675), ("late_propensity", 0.2, 0.0145)):
        assert abs(rates[col].mean() - mean) < 3 * (var / n) ** 0.5
        assert abs(rates[col].var() - var) < 0.1 * var
    assert (rates["late_propensity"] < 1).all() and (rates.drop(columns="customer_id") > 0).all().all()


def test_poisson_cdf_reaches_one():
    cdf = poisson_cdf(5.0)
    assert cdf == sorted(cdf) and 1 - cdf[-1] < 1e-15


FALLBACK = (narrative.FALLBACK_SUMMARY, [], True)

# Replies below are made up for the test.
REPLY_CASES = [
    ('{"summary": "Churn rose.", "watch_items": ["Late payers up."]}', "end_turn", ("Churn rose.", ["Late payers up."], False)),
    ("  \n{\"summary\": \"ok\"}\n ", "end_turn", ("ok", [], False)),
    ('{"summary": "a", "watch_items": ["1", "2", "3", "4"], "extra": 1}', "max_tokens", ("a", ["1", "2", "3", "4"], False)),
    ('{"summary": "\\u00c7a reste stable \\u2014 \\u597d"}', "end_turn", ("Ça reste stable — 好", [], False)),
    ("{}", "end_turn", (narrative.FALLBACK_SUMMARY, [], False)),
    ('{"summary": null, "watch_items": null}', "end_turn", (narrative.FALLBACK_SUMMARY, [], False)),
    ('{"summary": "ok"}', "refusal", FALLBACK),
    (None, "end_turn", FALLBACK),
    ("not json", "end_turn", FALLBACK),
    ('```json\n{"summary": "x"}\n```', "end_turn", FALLBACK),
    ('{"summary": "x"} trailing', "end_turn", FALLBACK),
    ("[]", "end_turn", FALLBACK),
    ('{"summary": 5}', "end_turn", FALLBACK),
    ('{"summary": "x", "watch_items": "one item"}', "end_turn", FALLBACK),
    ('{"summary": "x", "watch_items": ["a", 1]}', "end_turn", FALLBACK),
    ('{"summary": "x", "n": NaN}', "end_turn", FALLBACK),
    ('{"summary": "truncated', "max_tokens", FALLBACK),
    # Text after the object that would fit one of the places where replies are read.
    ('{"summary": "x"}} y', None, FALLBACK),
    ('{"summary": "x"}],[1', None, FALLBACK),
    ('{"summary": "x"}, {"summary": "y"}', None, FALLBACK),
    ('{"summary": "x"}, "n": 1', None, FALLBACK),
    ("", None, FALLBACK),
    ("null", None, FALLBACK),
    ('"text"', None, FALLBACK),
    ("{'summary': 'x'}", None, FALLBACK),
    ('{"summary": "a", "summary": "b"}', None, ("b", [], False)),
    ('{"summary": "2026-01-01", "n": {"k": 1, "k": 2}}', None, ("2026-01-01", [], False)),
    ('{"watch_items": []}', None, (narrative.FALLBACK_SUMMARY, [], False)),
    ('{"watch_items": [null]}', None, FALLBACK),
    ('{"watch_items": ["a", null]}', None, FALLBACK),
    ('{"summary": "x", "n": ' + "9" * 2000 + "}", None, ("x", [], False)),
]


def test_every_reply_gives_a_usable_narrative(spark):
    rows = [(i, dt.date(2026, 6, 15), dt.datetime(2026, 6, 15, 8), stop, content) for i, (content, stop, _) in enumerate(REPLY_CASES)]
    replies = spark.createDataFrame(rows, "reply_id long, report_date date, requested_at timestamp_ntz, stop_reason string, content string")
    got = {r["reply_id"]: (r["summary"], list(r["watch_items"]), r["used_fallback"]) for r in narrative.narrative_validate(replies).collect()}
    for i, (_, _, expected) in enumerate(REPLY_CASES):
        assert got[i] == expected
    rate = narrative.narrative_fallback_rate(narrative.narrative_validate(replies)).first()
    fallbacks = sum(1 for c in REPLY_CASES if c[2][2])
    assert rate["replies"] == len(REPLY_CASES) and rate["fallback_replies"] == fallbacks
    assert rate["fallback_pct"] == round(100 * fallbacks / len(REPLY_CASES) + 1e-12, 2)


# The stub clients below run in Python workers, which cannot import this test module.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class EchoClient:
    """A made-up generator that describes the payload it receives."""

    def complete(self, payload):
        data = json.loads(payload)
        if data["n_customers"] == 2:
            raise RuntimeError("service unavailable")
        if data["n_customers"] == 3:
            return "refusal", None
        return "end_turn", json.dumps({"summary": f"{data['n_customers']} customers", "watch_items": ["check"]})


def failing_factory():
    raise RuntimeError("no credentials")


def test_enrich_falls_back_softly(spark):
    kpis = spark.createDataFrame([(1,), (2,), (3,)], "n_customers long").repartition(2)
    got = {r["n_customers"]: (r["summary"], list(r["watch_items"]), r["used_fallback"]) for r in narrative.narrative_enrich(kpis, EchoClient).collect()}
    assert got[1] == ("1 customers", ["check"], False)
    assert got[2] == FALLBACK and got[3] == FALLBACK
    for r in narrative.narrative_enrich(kpis, failing_factory).collect():
        assert (r["summary"], list(r["watch_items"]), r["used_fallback"]) == FALLBACK
    assert all(r["used_fallback"] for r in narrative.narrative_enrich(kpis, None).collect())


def test_stored_replies_are_replayed_per_date(spark):
    # Made-up stored replies: two for one date (the later one wins), one unusable.
    replies = spark.createDataFrame(
        [
            (1, dt.date(2026, 6, 1), dt.datetime(2026, 6, 1, 8), "end_turn", '{"summary": "old"}'),
            (2, dt.date(2026, 6, 1), dt.datetime(2026, 6, 1, 9), "end_turn", '{"summary": "new", "watch_items": ["x"]}'),
            (3, dt.date(2026, 6, 2), dt.datetime(2026, 6, 2, 9), "refusal", None),
        ],
        "reply_id long, report_date date, requested_at timestamp_ntz, stop_reason string, content string",
    )
    rows = spark.createDataFrame([(dt.date(2026, 6, d), d) for d in (1, 2, 3)], "as_of_date date, n long")
    got = {r["as_of_date"]: (r["summary"], list(r["watch_items"]), r["used_fallback"]) for r in narrative.narrative_from_stored_replies(rows, replies).collect()}
    assert got[dt.date(2026, 6, 1)] == ("new", ["x"], False)
    assert got[dt.date(2026, 6, 2)] == FALLBACK and got[dt.date(2026, 6, 3)] == FALLBACK


def test_report_job_writes_the_page(spark, sf001, scratch):
    import os

    from subsight.plans.narrative import kpi_report
    from subsight.sources.warehouse import Warehouse

    warehouse = Warehouse(os.path.join(scratch, "report-warehouse"))
    rows = kpi_report(spark, sf001, warehouse=warehouse).collect()
    assert len(rows) == 1 and rows[0]["html"].startswith("<!DOCTYPE html>")
    written = spark.read.text(warehouse.partition_path("reports", "as_of_date", rows[0]["as_of_date"])).collect()
    assert "".join(r["value"] for r in written).startswith("<!DOCTYPE html>")


class CountingClient:
    """A made-up generator that leaves one file per call."""

    def __init__(self, folder):
        self.folder = folder

    def complete(self, payload):
        name = uuid.uuid4().hex
        with open(os.path.join(self.folder, name), "w") as call:
            call.write(payload)
        return "end_turn", json.dumps({"summary": name, "watch_items": []})


def test_text_service_is_called_once_per_row(spark, sf001, tmp_path):
    from subsight.plans.narrative import kpi_report, store_narratives
    from subsight.sources.warehouse import Warehouse

    calls = tmp_path / "calls"
    calls.mkdir()
    factory = lambda: CountingClient(str(calls))
    kpis = spark.sql("select date'2026-06-01' + cast(id as int) as as_of_date, id as n_customers from range(5)")
    warehouse = Warehouse(str(tmp_path / "warehouse"))
    stored = store_narratives(spark, narrative.narrative_enrich(kpis, factory), warehouse)
    assert stored.count() == 5 and sorted(stored.collect()) == sorted(stored.collect())
    assert len(list(calls.iterdir())) == 5
    page = kpi_report(spark, sf001, client_factory=factory, warehouse=warehouse).first()
    written = spark.read.text(warehouse.partition_path("reports", "as_of_date", page["as_of_date"])).first()[0]
    assert written == page["html"]
    assert len(list(calls.iterdir())) == 6
