"""Physical-plan checks: pushdown, pruning, shuffle counts, no Python in the data path."""

from __future__ import annotations

import contextlib
import datetime as dt
import io
import re

import pytest

from subsight.operators.features import trailing_features, trailing_features_range
from subsight.plans import feed, modeling, quality, reports
from subsight.sources.tables import read_usage_events

T = dt.date(2026, 6, 15)


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def exchanges(text: str) -> list[str]:
    return [line for line in text.splitlines() if re.match(r"^\(\d+\) Exchange", line)]


def test_feature_window_reaches_the_scan(spark, sf001):
    text = plan_text(trailing_features(read_usage_events(spark, sf001), T))
    pushed = re.search(r"PushedFilters: \[(.*)\]", text).group(1)
    assert "GreaterThanOrEqual(event_date,2026-03-17T00:00)" in pushed
    assert "LessThan(event_date,2026-06-16T00:00)" in pushed
    read_schema = re.search(r"ReadSchema: (.*)", text).group(1)
    assert "sms_count" not in read_schema and "loaded_at" not in read_schema
    assert len(exchanges(text)) == 1
    assert "HashAggregate" in text


def test_multi_date_features_shuffle_twice(spark, sf001):
    text = plan_text(trailing_features_range(read_usage_events(spark, sf001), T, T + dt.timedelta(days=30)))
    assert len(exchanges(text)) == 2


@pytest.mark.parametrize(
    "job",
    [
        reports.run_kpi_summary,
        reports.run_kpi_trend,
        modeling.run_training_frame,
        modeling.run_feature_auc_screen,
        feed.run_daily_event_counts,
        feed.run_top_data_users,
        quality.run_orphan_events,
        quality.run_column_profile,
    ],
)
def test_no_python_in_the_data_path(spark, sf001, job):
    text = plan_text(job(spark, sf001))
    for marker in ("ArrowEvalPython", "BatchEvalPython", "PythonUDF", "MapInPandas", "FlatMapGroupsInPandas"):
        assert marker not in text


def test_top_k_is_a_partial_top_k(spark, sf001):
    text = plan_text(feed.run_top_data_users(spark, sf001))
    assert "TakeOrderedAndProject" in text
