"""Streaming versions of the feed jobs.

Each job reads the usage feed (or the stored generator replies) as a stream,
processes everything available, and returns the final table. Run again with
new files in the source folder, a job resumes from its checkpoint: rows of
committed batches are neither lost nor counted twice.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from subsight import schemas
from subsight.functions.columns import LATE_PAYMENT_THRESHOLD_DAYS, day_of, is_late, nan_to_null
from subsight.operators.conform import conform_usage_events
from subsight.operators.features import LONG_WINDOW_DAYS, SHORT_WINDOW_DAYS
from subsight.operators.intervals import merge_spells
from subsight.operators.narrative import narrative_validate
from subsight.plans.settings import DEFAULTS, JobSettings
from subsight.sources.tables import table_path
from subsight.sources.versions import DayTable
from subsight.sources.warehouse import Warehouse
from subsight.streaming.common import (
    BatchPartials,
    checkpoint_location,
    foreach_batch_writer,
    merged_by,
    merged_partials,
    read_partials,
    run_available,
    stream_source,
)

def streaming_warehouse(spark: SparkSession, tables_dir: str) -> Warehouse:
    base = Warehouse.for_source(spark, tables_dir)
    return Warehouse(f"{base.root}/streaming")


# ---------------------------------------------------------------------------------
# Ingest: append conformed rows batch by batch, and compact the files they leave
# ---------------------------------------------------------------------------------


def raw_usage_table(spark: SparkSession, warehouse: Warehouse, table: str = "raw_usage_events") -> DayTable:
    """The raw events table that the stream appends to."""
    return DayTable(spark, warehouse.path(table), schemas.RAW_USAGE_EVENTS)


def ingest_usage_events(
    spark: SparkSession, source: str, warehouse: Warehouse, table: str = "raw_usage_events",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Append the conformed feed to ``table`` (one folder per event day) as files arrive.

    A large day of a batch is dealt to several tasks and files. A batch that runs again after a failure
    is appended once.
    """
    stream = conform_usage_events(stream_source(spark, source, schemas.USAGE_EVENTS, max_files_per_trigger))
    target = raw_usage_table(spark, warehouse, table)
    name = f"append_{table}"
    run_available(foreach_batch_writer(stream, target.append, checkpoint_location(spark, warehouse, name), name))
    return target.read()


def compact_raw_events(spark: SparkSession, warehouse: Warehouse, table: str = "raw_usage_events") -> DataFrame:
    """Rewrite the many small files that streamed batches leave into few large ones, without changing a row.

    Returns per day its rows and its numbers of files before and after. Ingestion can go on meanwhile.
    """
    return raw_usage_table(spark, warehouse, table).compact()


# ---------------------------------------------------------------------------------
# Per-customer daily usage totals (partial aggregates per micro-batch)
# ---------------------------------------------------------------------------------

DAILY_USAGE_PARTIALS = (
    "customer_id string, event_day date, rows long, data_usage_mb_total double, "
    "voice_minutes_total double, sms_total long, billing_rows long, batch_id int"
)


def daily_customer_usage(
    spark: SparkSession,
    source: str,
    warehouse: Warehouse,
    max_files_per_trigger: int | None = None,
    compact: bool = False,
) -> DataFrame:
    stream = stream_source(spark, source, schemas.USAGE_EVENTS, max_files_per_trigger).where(
        F.col("customer_id").isNotNull()
    )
    path = warehouse.path("daily_customer_usage_partials")
    partials = BatchPartials(
        path,
        ["customer_id", day_of("event_date").alias("event_day")],
        [
            F.count(F.lit(1)).alias("rows"),
            F.sum(nan_to_null("data_usage_mb")).alias("data_usage_mb_total"),
            F.sum(nan_to_null("voice_minutes")).alias("voice_minutes_total"),
            F.sum("sms_count").alias("sms_total"),
            F.count_if(F.col("is_billing_event")).alias("billing_rows"),
        ],
    )
    run_available(
        foreach_batch_writer(stream, partials, checkpoint_location(spark, warehouse, "daily_usage"), "daily_usage")
    )
    merged = merged_partials(
        spark,
        path,
        _schema(spark, DAILY_USAGE_PARTIALS),
        ["customer_id", "event_day"],
        [
            F.sum("rows").cast("bigint").alias("rows"),
            F.sum("data_usage_mb_total").alias("data_usage_mb_total"),
            F.sum("voice_minutes_total").alias("voice_minutes_total"),
            F.sum("sms_total").cast("bigint").alias("sms_total"),
            F.sum("billing_rows").cast("bigint").alias("billing_rows"),
        ],
        compact,
    )
    return merged.select("customer_id", "event_day", "rows", "data_usage_mb_total", "voice_minutes_total", "sms_total", "billing_rows")


# ---------------------------------------------------------------------------------
# Spells of use: unbroken runs of days, joined when late rows close a gap
# ---------------------------------------------------------------------------------

USAGE_SPELLS = "customer_id string, first_day date, last_day date, rows long, batch_id int"


def usage_spells(
    spark: SparkSession, source: str, warehouse: Warehouse, max_files_per_trigger: int | None = None, compact: bool = False
) -> DataFrame:
    """Every customer's spells of use, from all rows that have arrived in any order.

    Each micro-batch stores the spells of its own rows. Spells of several batches merge on read, so a late
    row joins the two spells beside it, and neither state nor a limit for lateness is needed.
    """
    rows = stream_source(spark, source, schemas.USAGE_EVENTS, max_files_per_trigger).where(F.col("customer_id").isNotNull())
    days = rows.select("customer_id", day_of("event_date").alias("first_day"))
    path = warehouse.path("usage_spells")

    def store(batch: DataFrame, batch_id: int) -> None:
        spells = merge_spells(batch.withColumns({"last_day": F.col("first_day"), "rows": F.lit(1).cast("long")}))
        spells.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")

    run_available(foreach_batch_writer(days, store, checkpoint_location(spark, warehouse, "usage_spells"), "usage_spells"))
    merged = merged_by(spark, path, _schema(spark, USAGE_SPELLS), merge_spells, compact)
    return merged.select("customer_id", "first_day", "last_day", "rows")


# ---------------------------------------------------------------------------------
# The latest snapshot's features, maintained as rows arrive
# ---------------------------------------------------------------------------------

TRAILING_PARTIALS = (
    "customer_id string, rows long, data_sum double, data_n long, voice_sum double, voice_n long, "
    "bills long, dtp_sum double, dtp_n long, late long, batch_id int"
)


def trailing_features_stream(
    spark: SparkSession,
    source: str,
    warehouse: Warehouse,
    as_of: dt.date,
    max_files_per_trigger: int | None = None,
    compact: bool = False,
) -> DataFrame:
    """Features at ``as_of`` from every row that has arrived, late rows included."""
    day = day_of("event_date")
    long_start = as_of - dt.timedelta(days=LONG_WINDOW_DAYS - 1)
    short_start = as_of - dt.timedelta(days=SHORT_WINDOW_DAYS - 1)
    stream = stream_source(spark, source, schemas.USAGE_EVENTS, max_files_per_trigger).where(
        F.col("customer_id").isNotNull() & day.between(F.lit(long_start), F.lit(as_of))
    )
    recent = day >= F.lit(short_start)
    billing = F.col("is_billing_event")
    dtp = nan_to_null("days_to_pay")
    data = F.when(recent, nan_to_null("data_usage_mb"))
    voice = F.when(recent, nan_to_null("voice_minutes"))
    name = f"trailing_features_{as_of.isoformat()}"
    path = warehouse.path(f"{name}_partials")
    partials = BatchPartials(
        path,
        ["customer_id"],
        [
            F.count(F.lit(1)).alias("rows"),
            F.sum(data).alias("data_sum"),
            F.count(data).alias("data_n"),
            F.sum(voice).alias("voice_sum"),
            F.count(voice).alias("voice_n"),
            F.count_if(billing).alias("bills"),
            F.sum(F.when(billing, dtp)).alias("dtp_sum"),
            F.count(F.when(billing, dtp)).alias("dtp_n"),
            F.count_if(billing & (dtp > F.lit(LATE_PAYMENT_THRESHOLD_DAYS))).alias("late"),
        ],
    )
    run_available(foreach_batch_writer(stream, partials, checkpoint_location(spark, warehouse, name), name))
    sums = ("rows", "data_sum", "data_n", "voice_sum", "voice_n", "bills", "dtp_sum", "dtp_n", "late")
    merged = merged_partials(
        spark, path, _schema(spark, TRAILING_PARTIALS), ["customer_id"], [F.sum(c).alias(c) for c in sums], compact
    )

    def mean(total: str, count: str):
        return F.when(F.col(count) > 0, F.col(total) / F.col(count))

    return merged.where(F.col("rows") > 0).select(
        F.lit(as_of).alias("as_of_date"),
        "customer_id",
        mean("data_sum", "data_n").alias("avg_data_usage_mb_30d"),
        mean("voice_sum", "voice_n").alias("avg_voice_minutes_30d"),
        F.col("bills").cast("int").alias("billing_events_90d"),
        mean("dtp_sum", "dtp_n").alias("avg_days_to_pay_90d"),
        F.col("late").cast("int").alias("late_payment_count_90d"),
    )


# ---------------------------------------------------------------------------------
# Late-payment alerts: delivered once per (customer, day)
# ---------------------------------------------------------------------------------

LATE_BILLS = "customer_id string, event_day date, max_days_to_pay double, first_loaded_at timestamp_ntz, batch_id int"
ALERTS = "customer_id string, event_day date, batch_id int"


def late_payment_alerts(
    spark: SparkSession,
    source: str,
    warehouse: Warehouse,
    max_files_per_trigger: int | None = None,
    compact: bool = False,
) -> DataFrame:
    """One alert per customer and day with a late-paid bill, with its largest delay and first load time.

    Each micro-batch stores its late bills and delivers the alerts that no
    earlier batch delivered for the days it touches, so the stream itself keeps
    no state. A batch that runs again after a failure replaces its own output:
    each alert is delivered once. Values are merged on read, so copies that
    arrive later still count.
    """
    keys = ["customer_id", "event_day"]
    rows = stream_source(spark, source, schemas.USAGE_EVENTS, max_files_per_trigger)
    late_bills = rows.where(
        F.col("customer_id").isNotNull() & F.col("is_billing_event") & is_late("days_to_pay")
    ).select("customer_id", day_of("event_date").alias("event_day"), "days_to_pay", "loaded_at")
    bills_path, alerts_path = warehouse.path("late_bills"), warehouse.path("late_payment_alerts")
    store = BatchPartials(
        bills_path, keys, [F.max("days_to_pay").alias("max_days_to_pay"), F.min("loaded_at").alias("first_loaded_at")]
    )

    def deliver(batch: DataFrame, batch_id: int) -> None:
        store(batch, batch_id)
        found = read_partials(spark, bills_path, _schema(spark, LATE_BILLS)).where(F.col("batch_id") == batch_id)
        found = found.select(*keys)
        days = [r["event_day"] for r in found.select("event_day").distinct().collect()]
        # Rows are sorted by day, so this filter skips the parts of other days.
        delivered = read_partials(spark, alerts_path, _schema(spark, ALERTS)).where(
            (F.col("batch_id") < batch_id) & (F.col("event_day").isin(days) | F.col("event_day").isNull())
        )
        same = [found[c].eqNullSafe(delivered[c]) for c in keys]
        fresh = found.join(delivered, same, "left_anti").sortWithinPartitions("event_day")
        fresh.write.mode("overwrite").parquet(f"{alerts_path}/batch_id={batch_id}")

    name = "late_payment_alerts"
    run_available(foreach_batch_writer(late_bills, deliver, checkpoint_location(spark, warehouse, name), name))
    return merged_partials(
        spark,
        bills_path,
        _schema(spark, LATE_BILLS),
        keys,
        [F.max("max_days_to_pay").alias("max_days_to_pay"), F.min("first_loaded_at").alias("first_loaded_at")],
        compact,
    )


# ---------------------------------------------------------------------------------
# Load-quality counts per load day (stateful streaming aggregation)
# ---------------------------------------------------------------------------------


def load_quality_monitor(
    spark: SparkSession, source: str, warehouse: Warehouse, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Per load day: rows, null ids, bad measures, off-midnight event times and late rows.

    A stateful aggregation keyed by load day (one state row per calendar day);
    each micro-batch replaces the result table with the complete, updated
    counts.
    """
    stream = stream_source(spark, source, schemas.USAGE_EVENTS, max_files_per_trigger)
    load_day = day_of("loaded_at")

    def bad(c: str):
        return F.col(c).isNull() | F.isnan(F.col(c))

    counts = stream.groupBy(load_day.alias("load_day")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("customer_id").isNull()).alias("null_customer_rows"),
        F.count_if(bad("data_usage_mb") | bad("voice_minutes")).alias("bad_measure_rows"),
        F.count_if(F.col("event_date").cast("date").cast("timestamp_ntz") != F.col("event_date")).alias(
            "off_midnight_rows"
        ),
        F.count_if(F.datediff(load_day, day_of("event_date")) >= 2).alias("late_rows"),
    )
    path = warehouse.path("load_quality_monitor")

    def replace(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(path)

    writer = (
        counts.writeStream.queryName("load_quality_monitor")
        .outputMode("complete")
        .option("checkpointLocation", checkpoint_location(spark, warehouse, "load_quality_monitor"))
        .foreachBatch(replace)
    )
    run_available(writer)
    return spark.read.parquet(path).select(
        "load_day",
        *[F.col(c).cast("bigint").alias(c) for c in ("rows", "null_customer_rows", "bad_measure_rows", "off_midnight_rows", "late_rows")],
    )


# ---------------------------------------------------------------------------------
# Narrative replies validated as they are stored (exactly-once file sink)
# ---------------------------------------------------------------------------------


def validate_replies_stream(
    spark: SparkSession, source: str, warehouse: Warehouse, max_files_per_trigger: int | None = None
) -> DataFrame:
    stream = stream_source(spark, source, schemas.NARRATIVE_REPLIES, max_files_per_trigger)
    path = warehouse.path("validated_narratives")
    writer = (
        narrative_validate(stream)
        .writeStream.queryName("validated_narratives")
        .format("parquet")
        .option("path", path)
        .option("checkpointLocation", checkpoint_location(spark, warehouse, "validated_narratives"))
        .outputMode("append")
    )
    run_available(writer)
    return spark.read.parquet(path).select("reply_id", "report_date", "summary", "watch_items", "used_fallback")


def _schema(spark: SparkSession, ddl: str):
    return spark.createDataFrame([], ddl).schema


# ---------------------------------------------------------------------------------
# Jobs over a folder of raw tables
# ---------------------------------------------------------------------------------


def run_stream_ingest_usage_events(spark: SparkSession, tables_dir: str, settings: JobSettings = DEFAULTS) -> DataFrame:
    """Append the conformed feed to raw_usage_events as it arrives; return the table."""
    return ingest_usage_events(spark, table_path(tables_dir, "usage_events"), streaming_warehouse(spark, tables_dir))


def run_stream_daily_customer_usage(
    spark: SparkSession, tables_dir: str, settings: JobSettings = DEFAULTS
) -> DataFrame:
    """Per-customer daily usage totals kept up to date as feed rows arrive."""
    return daily_customer_usage(spark, table_path(tables_dir, "usage_events"), streaming_warehouse(spark, tables_dir))


def run_stream_usage_spells(spark: SparkSession, tables_dir: str, settings: JobSettings = DEFAULTS) -> DataFrame:
    """Every customer's spells of use, kept up to date while feed rows arrive."""
    return usage_spells(spark, table_path(tables_dir, "usage_events"), streaming_warehouse(spark, tables_dir))


def run_stream_trailing_features(
    spark: SparkSession, tables_dir: str, settings: JobSettings = DEFAULTS
) -> DataFrame:
    """The scoring date's feature snapshot, maintained while rows keep arriving."""
    return trailing_features_stream(
        spark, table_path(tables_dir, "usage_events"), streaming_warehouse(spark, tables_dir), settings.scoring_date
    )


def run_stream_late_payment_alerts(
    spark: SparkSession, tables_dir: str, settings: JobSettings = DEFAULTS
) -> DataFrame:
    """One alert per customer and day with a late-paid bill."""
    return late_payment_alerts(spark, table_path(tables_dir, "usage_events"), streaming_warehouse(spark, tables_dir))


def run_stream_load_quality_monitor(
    spark: SparkSession, tables_dir: str, settings: JobSettings = DEFAULTS
) -> DataFrame:
    """Quality counts per load day of the feed."""
    return load_quality_monitor(spark, table_path(tables_dir, "usage_events"), streaming_warehouse(spark, tables_dir))


def run_stream_narrative_validate(
    spark: SparkSession, tables_dir: str, settings: JobSettings = DEFAULTS
) -> DataFrame:
    """Stored generator replies validated as they arrive."""
    return validate_replies_stream(
        spark, table_path(tables_dir, "narrative_replies"), streaming_warehouse(spark, tables_dir)
    )


# The final tables in SQL over the raw feed, for cross-checking in another engine.
DAILY_CUSTOMER_USAGE_SQL = """
SELECT customer_id, CAST(event_date AS DATE) AS event_day, CAST(COUNT(*) AS BIGINT) AS rows,
       SUM(CASE WHEN isfinite(data_usage_mb) OR isinf(data_usage_mb) THEN data_usage_mb END) AS data_usage_mb_total,
       SUM(CASE WHEN isfinite(voice_minutes) OR isinf(voice_minutes) THEN voice_minutes END) AS voice_minutes_total,
       CAST(SUM(sms_count) AS BIGINT) AS sms_total,
       CAST(COUNT(*) FILTER (WHERE is_billing_event) AS BIGINT) AS billing_rows
FROM usage_events
WHERE customer_id IS NOT NULL
GROUP BY 1, 2
"""

USAGE_SPELLS_SQL = """
SELECT customer_id, MIN(day) AS first_day, MAX(day) AS last_day, CAST(SUM(n) AS BIGINT) AS rows
FROM (
    SELECT customer_id, CAST(event_date AS DATE) AS day, COUNT(*) AS n,
           CAST(event_date AS DATE) - CAST(ROW_NUMBER() OVER (PARTITION BY customer_id ORDER BY CAST(event_date AS DATE)) AS INTEGER) AS spell
    FROM usage_events
    WHERE customer_id IS NOT NULL
    GROUP BY customer_id, CAST(event_date AS DATE)
) days
GROUP BY customer_id, spell
"""

LATE_PAYMENT_ALERTS_SQL = """
SELECT customer_id, CAST(event_date AS DATE) AS event_day, MAX(days_to_pay) AS max_days_to_pay,
       MIN(loaded_at) AS first_loaded_at
FROM usage_events
WHERE customer_id IS NOT NULL AND is_billing_event
  AND (CASE WHEN isfinite(days_to_pay) OR isinf(days_to_pay) THEN days_to_pay END) > 14
GROUP BY 1, 2
"""

LOAD_QUALITY_MONITOR_SQL = """
SELECT CAST(loaded_at AS DATE) AS load_day,
       CAST(COUNT(*) AS BIGINT) AS rows,
       CAST(COUNT(*) FILTER (WHERE customer_id IS NULL) AS BIGINT) AS null_customer_rows,
       CAST(COUNT(*) FILTER (WHERE NOT COALESCE(isfinite(data_usage_mb) OR isinf(data_usage_mb), FALSE)
                                OR NOT COALESCE(isfinite(voice_minutes) OR isinf(voice_minutes), FALSE))
            AS BIGINT) AS bad_measure_rows,
       CAST(COUNT(*) FILTER (WHERE event_date <> CAST(CAST(event_date AS DATE) AS TIMESTAMP)) AS BIGINT)
           AS off_midnight_rows,
       CAST(COUNT(*) FILTER (WHERE date_diff('day', CAST(event_date AS DATE), CAST(loaded_at AS DATE)) >= 2)
            AS BIGINT) AS late_rows
FROM usage_events
GROUP BY 1
"""
