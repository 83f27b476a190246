"""Streaming jobs: results equal the batch answer after stops, restarts and late files."""

from __future__ import annotations

import datetime as dt
import os
import uuid

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from subsight.operators.conform import conform_usage_events
from subsight.operators.features import trailing_features
from subsight.operators.narrative import narrative_validate
from subsight.sources.warehouse import Warehouse
from subsight.streaming import jobs
from subsight.streaming.bills import BILLS, PAYMENTS, overdue_bill_alerts
from subsight.streaming.common import checkpoint_location, stream_source

from helpers import assert_same_rows


def land_chunks(tables_dir: str, table: str, order_col: str, target: str, chunks: int) -> list:
    """Split a table into ``chunks`` files by ``order_col`` and return writers for each, in order."""
    rows = pq.read_table(f"{tables_dir}/{table}.parquet")
    rows = rows.sort_by(order_col)
    size = -(-rows.num_rows // chunks)
    os.makedirs(target, exist_ok=True)

    def writer(i):
        def write():
            pq.write_table(rows.slice(i * size, size), os.path.join(target, f"part-{i:03d}.parquet"))

        return write

    return [writer(i) for i in range(chunks)]


@pytest.fixture()
def stage(scratch):
    root = os.path.join(scratch, f"stream-{uuid.uuid4().hex[:8]}")
    return os.path.join(root, "source"), Warehouse(os.path.join(root, "warehouse"))


def run_in_pieces(run, writers):
    """Land the first file, run; land the rest, run; run again with nothing new."""
    writers[0]()
    run()
    for write in writers[1:]:
        write()
    run()
    return run()


def test_ingest_survives_restarts(spark, data_dir, stage):
    tables = f"{data_dir}/sf0.001"
    source, warehouse = stage
    writers = land_chunks(tables, "usage_events", "loaded_at", source, 4)
    result = run_in_pieces(lambda: jobs.ingest_usage_events(spark, source, warehouse, max_files_per_trigger=1), writers)
    expected = conform_usage_events(spark.read.parquet(f"{tables}/usage_events.parquet"))
    assert result.count() == expected.count()
    assert result.exceptAll(expected).count() == 0 and expected.exceptAll(result).count() == 0


def test_daily_usage_and_features_survive_restarts(spark, data_dir, stage):
    tables = f"{data_dir}/sf0.001"
    source, warehouse = stage
    writers = land_chunks(tables, "usage_events", "loaded_at", source, 3)
    as_of = dt.date(2026, 7, 25)

    # Compact after every batch, so reads combine a compacted version with newer partials.
    def run():
        return (
            jobs.daily_customer_usage(spark, source, warehouse, max_files_per_trigger=1, compact=True),
            jobs.trailing_features_stream(spark, source, warehouse, as_of, max_files_per_trigger=1, compact=True),
        )

    daily, features = run_in_pieces(run, writers)
    assert os.path.isdir(warehouse.path("daily_customer_usage_partials_compacted"))
    usage = spark.read.parquet(f"{tables}/usage_events.parquet")
    expected_rows = usage.where(F.col("customer_id").isNotNull()).groupBy(
        "customer_id", F.to_date("event_date").alias("event_day")
    ).count()
    got = daily.select("customer_id", "event_day", F.col("rows").alias("count"))
    assert got.exceptAll(expected_rows).count() == 0 and expected_rows.exceptAll(got).count() == 0
    assert_same_rows(
        features.toPandas(), trailing_features(usage, as_of).select(*features.columns).toPandas()
    )


def test_alerts_delivered_once(spark, data_dir, stage):
    tables = f"{data_dir}/odd"
    source, warehouse = stage
    writers = land_chunks(tables, "usage_events", "loaded_at", source, 3)
    result = run_in_pieces(lambda: jobs.late_payment_alerts(spark, source, warehouse, max_files_per_trigger=1), writers)
    delivered = spark.read.parquet(warehouse.path("late_payment_alerts"))
    assert delivered.groupBy("customer_id", "event_day").count().where(F.col("count") > 1).count() == 0
    assert delivered.count() == result.count()
    usage = spark.read.parquet(f"{tables}/usage_events.parquet")
    dtp = F.nanvl("days_to_pay", F.lit(None).cast("double"))
    expected = (
        usage.where(F.col("customer_id").isNotNull() & F.col("is_billing_event") & (dtp > 14))
        .groupBy("customer_id", F.to_date("event_date").alias("event_day"))
        .agg(F.max(dtp).alias("max_days_to_pay"), F.min("loaded_at").alias("first_loaded_at"))
    )
    assert_same_rows(result.toPandas(), expected.select(*result.columns).toPandas())


def test_load_monitor_and_replies(spark, data_dir, stage):
    tables = f"{data_dir}/odd"
    source, warehouse = stage
    usage_writers = land_chunks(tables, "usage_events", "loaded_at", source + "/usage", 3)
    monitor = run_in_pieces(
        lambda: jobs.load_quality_monitor(spark, source + "/usage", warehouse, max_files_per_trigger=1), usage_writers
    )
    usage = spark.read.parquet(f"{tables}/usage_events.parquet")
    assert monitor.agg(F.sum("rows")).first()[0] == usage.count()
    assert monitor.agg(F.sum("null_customer_rows")).first()[0] == usage.where(F.col("customer_id").isNull()).count()
    reply_writers = land_chunks(tables, "narrative_replies", "requested_at", source + "/replies", 3)
    validated = run_in_pieces(
        lambda: jobs.validate_replies_stream(spark, source + "/replies", warehouse, max_files_per_trigger=1), reply_writers
    )
    expected = narrative_validate(spark.read.parquet(f"{tables}/narrative_replies.parquet"))
    assert_same_rows(validated.toPandas(), expected.toPandas())


def test_each_source_has_its_own_checkpoint_and_name(spark, tmp_path, monkeypatch):
    spark.conf.set("spark.sql.streaming.checkpointLocation", str(tmp_path))
    try:
        places = {
            checkpoint_location(spark, jobs.streaming_warehouse(spark, source), "monitor")
            for source in ("s3a://bucket/one", "s3a://bucket/two")
        }
        monkeypatch.chdir(tmp_path)
        places.add(checkpoint_location(spark, jobs.streaming_warehouse(spark, "s3a://bucket/one"), "monitor"))
    finally:
        spark.conf.unset("spark.sql.streaming.checkpointLocation")
    assert len(places) == 2


def test_unpaid_bills_raise_one_alert_each(spark, stage):
    """Made-up bills and payments that arrive late, twice, in the wrong order and across restarts."""
    source, warehouse = stage

    def day(text):
        return text and dt.date.fromisoformat(text)

    def send(bills, payments):
        for name, rows, schema in (("bills", bills, BILLS), ("payments", payments, PAYMENTS)):
            typed = [tuple(day(v) if v and v[:2] == "20" else v for v in row) for row in rows]
            spark.createDataFrame(typed, schema).coalesce(1).write.mode("append").parquet(f"{source}/{name}")

    def run():
        streams = [
            stream_source(spark, f"{source}/{name}", StructType.fromDDL(schema), 1)
            for name, schema in (("bills", BILLS), ("payments", PAYMENTS))
        ]
        return {tuple(map(str, r)) for r in overdue_bill_alerts(*streams, warehouse).collect()}

    def delivered():
        rows = spark.read.parquet(warehouse.path("overdue_bill_alerts")).collect()
        assert len({r["bill_id"] for r in rows}) == len(rows)
        return {r["bill_id"] for r in rows}

    send(
        [("never", "c1", "2026-03-01", "2026-03-02"), ("slow", "c1", "2026-03-01", "2026-03-02"), ("prompt", "c2", "2026-03-01", "2026-03-02"),
         ("last day", "c3", "2026-03-01", "2026-03-02"), (None, "c4", "2026-03-01", "2026-03-02"), ("no day", "c4", None, "2026-03-02")],
        [("prompt", "2026-03-01", "2026-03-09"), ("paid first", "2026-03-05", "2026-03-10"), ("last day", "2026-03-01", "2026-03-15")],
    )
    assert run() == set() == delivered()
    # On the alert day itself nothing is due yet.
    send([("paid first", "c5", "2026-03-05", "2026-03-16")], [])
    assert run() == set()
    # Another customer's message moves the clock; the late bill is overdue when it arrives.
    send([("late", "c6", "2026-02-01", "2026-03-17"), ("never", "c1", "2026-03-01", "2026-03-17")], [])
    assert run() == {("c1", "2026-03-01", "2026-03-16", "None")}
    assert delivered() == {"never", "slow"}
    send([("never", "c1", "2026-03-01", "2026-04-20")], [("slow", "2026-03-01", "2026-04-02")])
    want = {("c1", "2026-03-01", "2026-03-16", "None"), ("c1", "2026-03-01", "2026-03-16", "2026-04-02"), ("c6", "2026-02-01", "2026-03-17", "None")}
    assert run() == want == run()
    assert delivered() == {"never", "slow", "late"}
