"""Quality rules, the load gate, quarantine and the snapshot table's write rules."""

from __future__ import annotations

import datetime as dt
import os
import uuid

import pytest
from pyspark.sql import functions as F

from subsight import schemas
from subsight.plans.quality import QualityGateFailed, gated_feature_refresh, scheduled_feature_refresh
from subsight.plans import snapshots
from subsight.plans.snapshots import backfill_feature_snapshots, refresh_feature_snapshot, replace_feature_dates
from subsight.sources.tables import read_subscribers, read_usage_events
from subsight.sources.warehouse import Warehouse, features_at

from helpers import assert_same_rows

T = dt.date(2026, 6, 15)


def fresh_warehouse(scratch: str) -> Warehouse:
    return Warehouse(os.path.join(scratch, f"wh-{uuid.uuid4().hex[:8]}"))


def clean_inputs(spark, sf001):
    subscribers = read_subscribers(spark, sf001)
    usage = read_usage_events(spark, sf001)
    counts = subscribers.groupBy("customerID").count()
    ok_ids = counts.where((F.col("count") == 1) & F.col("customerID").isNotNull()).select("customerID")
    subscribers = subscribers.join(ok_ids, "customerID", "left_semi").select(*subscribers.columns)
    usage = usage.join(
        ok_ids.withColumnRenamed("customerID", "customer_id"), "customer_id", "left_semi"
    ).select(*usage.columns)
    return subscribers, usage


def test_gate_passes_on_clean_input_and_refreshes(spark, sf001, scratch):
    subscribers, usage = clean_inputs(spark, sf001)
    warehouse = fresh_warehouse(scratch)
    results = gated_feature_refresh(spark, subscribers, usage, warehouse, T)
    assert [r["status"] for r in results.orderBy("position").collect()] == ["OK"] * 4
    assert features_at(warehouse, spark, T).count() > 0


@pytest.mark.parametrize("damage", ["duplicate_id", "null_id", "orphan_event", "empty_events"])
def test_gate_blocks_damaged_input_and_writes_nothing(spark, sf001, scratch, damage):
    subscribers, usage = clean_inputs(spark, sf001)
    if damage == "duplicate_id":
        subscribers = subscribers.unionByName(subscribers.limit(1))
    elif damage == "null_id":
        subscribers = subscribers.unionByName(subscribers.limit(1).withColumn("customerID", F.lit(None).cast("string")))
    elif damage == "orphan_event":
        usage = usage.unionByName(usage.limit(1).withColumn("customer_id", F.lit("no-such-id")))
    else:
        usage = usage.limit(0)
    warehouse = fresh_warehouse(scratch)
    earlier = dt.date(2026, 6, 1)
    refresh_feature_snapshot(spark, usage, warehouse, earlier)
    before = sorted(warehouse.read_features(spark).collect())
    with pytest.raises(QualityGateFailed) as failure:
        gated_feature_refresh(spark, subscribers, usage, warehouse, T)
    assert len(failure.value.results.collect()) == 4
    assert sorted(warehouse.read_features(spark).collect()) == before


def test_refresh_is_idempotent_and_touches_one_date(spark, sf001, scratch):
    usage = read_usage_events(spark, sf001)
    warehouse = fresh_warehouse(scratch)
    other = dt.date(2026, 6, 1)
    refresh_feature_snapshot(spark, usage, warehouse, other)
    other_rows = sorted(features_at(warehouse, spark, other).collect())
    first = refresh_feature_snapshot(spark, usage, warehouse, T)
    second = refresh_feature_snapshot(spark, usage, warehouse, T)
    assert first == second == features_at(warehouse, spark, T).count()
    assert sorted(features_at(warehouse, spark, other).collect()) == other_rows
    # A refresh with no rows clears the date.
    assert refresh_feature_snapshot(spark, usage.limit(0), warehouse, T) == 0
    assert features_at(warehouse, spark, T).count() == 0
    assert sorted(features_at(warehouse, spark, other).collect()) == other_rows


def test_backfill_resumes_and_replaces(spark, sf001, scratch, monkeypatch):
    usage = read_usage_events(spark, sf001)
    warehouse = fresh_warehouse(scratch)
    first, last = dt.date(2026, 7, 1), dt.date(2026, 7, 10)
    days = [first + dt.timedelta(days=i) for i in range(10)]

    class Stopped(Exception):
        pass

    done = []

    def stop_after_one_chunk(*args):
        if done:
            raise Stopped
        done.append(replace_feature_dates(*args))

    monkeypatch.setattr(snapshots, "replace_feature_dates", stop_after_one_chunk)
    with pytest.raises(Stopped):
        backfill_feature_snapshots(spark, usage, warehouse, first, last, chunk_days=4)
    monkeypatch.undo()
    assert backfill_feature_snapshots(spark, usage, warehouse, first, last, chunk_days=4) == days[4:]
    # The range is complete, so the next run writes it anew.
    assert backfill_feature_snapshots(spark, usage, warehouse, first, last, chunk_days=10) == days
    table = warehouse.read_features(spark)
    keys = table.groupBy("as_of_date", "customer_id").count()
    assert keys.where(F.col("count") > 1).count() == 0
    assert table.select("as_of_date").distinct().count() == 10


def test_quarantined_refresh_builds_features_from_clean_rows(spark, odd, scratch):
    from subsight.plans.quality import quarantined_feature_refresh

    warehouse = fresh_warehouse(scratch)
    results = quarantined_feature_refresh(spark, read_subscribers(spark, odd), read_usage_events(spark, odd), warehouse, T)
    assert [r["status"] for r in results.orderBy("position").collect()] == ["OK"] * 4
    stored = features_at(warehouse, spark, T)
    clean = warehouse.read(spark, "clean_usage_events", schemas.RAW_USAGE_EVENTS)
    from subsight.operators.features import trailing_features

    expected = trailing_features(clean, T)
    assert stored.count() == expected.count() > 0
    assert stored.join(expected.select("customer_id"), "customer_id", "left_anti").count() == 0


def test_hot_key_split_join_equals_plain_join(spark):
    from subsight.operators.joins import join_per_key

    # Made-up rows: one key holds most of the big side.
    big = spark.createDataFrame(
        [("hot", i) for i in range(300)] + [(f"k{i}", i) for i in range(40)] + [(None, 1)], "customer_id string, v int"
    )
    per_key = spark.createDataFrame([("hot", "a")] + [(f"k{i}", "b") for i in range(0, 40, 2)], "customer_id string, s string")
    plain = big.join(per_key, "customer_id", "left")
    split = join_per_key(big, per_key, "customer_id", ["hot"])
    assert sorted(split.collect(), key=str) == sorted(plain.collect(), key=str)


def test_stored_rules_leave_the_callers_views_alone(spark, sf001):
    from subsight.plans.quality import run_dq_checks

    spark.createDataFrame([(1,)], "x int").createOrReplaceTempView("subscribers")
    results = {r["check_name"]: r for r in run_dq_checks(spark, sf001).collect()}
    assert results["customers_nonempty"]["value"] > 1
    assert spark.table("subscribers").columns == ["x"]


def test_late_rows_rerun_only_touched_dates(spark, odd, scratch):
    from subsight.operators.features import trailing_features
    from subsight.operators.feed import late_touched_dates
    from subsight.plans.snapshots import replace_feature_dates

    usage = read_usage_events(spark, odd)
    cutoff = dt.datetime(2026, 6, 20)
    first, last = dt.date(2026, 5, 27), dt.date(2026, 7, 25)
    early = usage.where(F.col("loaded_at") <= F.lit("2026-06-20 00:00:00").cast("timestamp_ntz"))
    warehouse = fresh_warehouse(scratch)
    backfill_feature_snapshots(spark, early, warehouse, first, last, chunk_days=60)
    before = warehouse.read_features(spark).toPandas()
    touched = sorted(r["as_of_date"] for r in late_touched_dates(spark, usage, cutoff, first, last).collect())
    assert touched
    replace_feature_dates(spark, usage, warehouse, touched)
    after = warehouse.read_features(spark)
    for day in (touched[0], touched[-1]):
        assert_same_rows(
            after.where(F.col("as_of_date") == F.lit(day)).toPandas(),
            trailing_features(usage, day).toPandas(),
        )
    untouched = [first + dt.timedelta(days=i) for i in range(60) if first + dt.timedelta(days=i) not in touched]
    for day in untouched[:3]:
        assert_same_rows(
            after.where(F.col("as_of_date") == F.lit(day)).toPandas(),
            before[before["as_of_date"] == day].reset_index(drop=True),
        )


def test_trend_from_backfilled_snapshots_equals_one_pass_trend(spark, sf001, scratch):
    from subsight.operators.conform import conform_customers
    from subsight.operators.features import trailing_features_range
    from subsight.operators.kpis import kpis_by_date
    from subsight.plans.quality import load_raw_tables
    from subsight.plans.reports import kpis_from_snapshots

    first, last = dt.date(2026, 6, 1), dt.date(2026, 6, 20)
    subscribers, usage = read_subscribers(spark, sf001), read_usage_events(spark, sf001)
    warehouse = fresh_warehouse(scratch)
    load_raw_tables(spark, subscribers, usage, warehouse)
    backfill_feature_snapshots(spark, usage, warehouse, first, last, chunk_days=7)
    stored = kpis_from_snapshots(spark, warehouse, first, last).toPandas()
    direct = kpis_by_date(
        spark, trailing_features_range(usage, first, last), conform_customers(subscribers), (first, last)
    ).toPandas()
    assert len(stored) == 20
    assert_same_rows(stored, direct)


def test_a_blocked_scheduled_refresh_stores_its_checks_and_fails(spark, odd):
    warehouse = Warehouse.for_source(spark, odd)
    before = sorted(map(str, warehouse.read_features(spark).collect()))
    with pytest.raises(QualityGateFailed) as failure:
        scheduled_feature_refresh(spark, odd)
    assert failure.value.failed and failure.value.results.count() == 4
    stored = warehouse.read(spark, "gate_results")
    assert stored.groupBy("checked_at").count().first()["count"] == 4
    assert sorted(map(str, warehouse.read_features(spark).collect())) == before
