"""Bills, their payment, and periods in which a customer was silent."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from subsight.functions.columns import LATE_PAYMENT_THRESHOLD_DAYS, day_of, nan_to_null
from subsight.operators.intervals import as_of_join, overlap_join
from subsight.schemas import FEATURE_VALUE_COLUMNS

# Longest payment delay that is told apart, in days.
_LONGEST_DELAY = 1_000_000


def distinct_bills(usage: DataFrame) -> DataFrame:
    """One row per bill: ``customer_id``, ``bill_day``, and the shortest and longest of its payment delays.

    A bill can arrive several times, first unpaid and later with its delay. Copies share the customer, the
    day and the usage figures. Both delays are null while no copy has one.
    """
    billed = usage.where(F.col("is_billing_event") & F.col("customer_id").isNotNull())
    delay = nan_to_null("days_to_pay")
    return (
        billed.groupBy(
            "customer_id",
            day_of("event_date").alias("bill_day"),
            nan_to_null("data_usage_mb").alias("_data"),
            nan_to_null("voice_minutes").alias("_voice"),
            "sms_count",
        )
        .agg(F.min(delay).alias("shortest_delay"), F.max(delay).alias("longest_delay"))
        .drop("_data", "_voice", "sms_count")
    )


def bill_training_rows(usage: DataFrame, features: DataFrame) -> DataFrame:
    """Every bill with its customer's last stored features before the bill's day, and whether it was paid late.

    Bills without earlier features are left out. ``paid_late`` is null while a bill is open.
    """
    bills = distinct_bills(usage).withColumn("paid_late", (F.col("longest_delay") > LATE_PAYMENT_THRESHOLD_DAYS).cast("int"))
    joined = as_of_join(bills, features, "customer_id", "bill_day", "as_of_date", FEATURE_VALUE_COLUMNS)
    return joined.select("customer_id", "bill_day", "as_of_date", *FEATURE_VALUE_COLUMNS, "paid_late")


def silences(usage: DataFrame, until: dt.date) -> DataFrame:
    """Every unbroken run of days without usage after a customer's first day, up to ``until``."""
    day = day_of("event_date")
    days = usage.where(F.col("customer_id").isNotNull() & (day <= F.lit(until))).select("customer_id", day.alias("day")).distinct()
    following = F.lead("day").over(Window.partitionBy("customer_id").orderBy("day"))
    end = F.coalesce(F.date_sub(following, 1), F.lit(until))
    runs = days.select("customer_id", F.date_add("day", 1).alias("silence_start"), end.alias("silence_end"))
    return runs.where("silence_start <= silence_end")


def bills_unpaid_in_silence(usage: DataFrame, until: dt.date) -> DataFrame:
    """Bills that were unpaid on days on which their customer did not use the service, per such silence."""
    delay = F.greatest(F.least(F.ceil("shortest_delay"), F.lit(_LONGEST_DELAY)), F.lit(-_LONGEST_DELAY)).cast("int")
    bills = distinct_bills(usage.where(day_of("event_date") <= F.lit(until))).select(
        "customer_id",
        "bill_day",
        F.least(F.coalesce(F.date_add("bill_day", delay - 1), F.lit(until)), F.lit(until)).alias("_unpaid_until"),
        F.col("shortest_delay").isNull().alias("still_open"),
    )
    pairs = overlap_join(
        bills, silences(usage, until), "customer_id", ("bill_day", "_unpaid_until"), ("silence_start", "silence_end")
    )
    common = F.datediff(F.least("_unpaid_until", "silence_end"), F.greatest("bill_day", "silence_start")) + 1
    return pairs.select("customer_id", "bill_day", "silence_start", "silence_end", common.alias("common_days"), "still_open")


_BILLS_SQL = """
    SELECT customer_id, event_date AS bill_day, MIN(days_to_pay) AS shortest, MAX(days_to_pay) AS longest
    FROM ({events_sql}) e
    WHERE is_billing_event AND customer_id IS NOT NULL
    GROUP BY customer_id, event_date, data_usage_mb, voice_minutes, sms_count
"""

BILL_TRAINING_ROWS_SQL = f"""
WITH bills AS ({_BILLS_SQL}),
features AS (SELECT * FROM ({{range_sql}}) f WHERE date_diff('day', DATE '{{first}}', as_of_date) % 7 = 0)
SELECT b.customer_id, b.bill_day, f.as_of_date, f.avg_data_usage_mb_30d, f.avg_voice_minutes_30d, f.billing_events_90d,
       f.avg_days_to_pay_90d, f.late_payment_count_90d, CAST(b.longest > 14 AS INTEGER) AS paid_late
FROM bills b ASOF JOIN features f ON b.customer_id = f.customer_id AND b.bill_day > f.as_of_date
"""

# Day by day: a silent day belongs to the silence that starts after the last day with usage.
BILLS_UNPAID_IN_SILENCE_SQL = f"""
WITH bills AS (SELECT *, ROW_NUMBER() OVER () AS bill FROM ({_BILLS_SQL}) x WHERE bill_day <= DATE '{{until}}'),
used AS (SELECT DISTINCT customer_id, event_date AS day FROM ({{events_sql}}) e WHERE customer_id IS NOT NULL AND event_date <= DATE '{{until}}'),
spans AS (SELECT customer_id, day, LEAD(day) OVER (PARTITION BY customer_id ORDER BY day) AS following FROM used),
unpaid AS (
    SELECT bill, customer_id, bill_day, shortest,
           CAST(UNNEST(range(bill_day, LEAST(COALESCE(bill_day + CAST(CEIL(shortest) AS INTEGER), DATE '{{until}}' + 1), DATE '{{until}}' + 1), INTERVAL 1 DAY)) AS DATE) AS day
    FROM bills
)
SELECT u.customer_id, u.bill_day, CAST(s.day + 1 AS DATE) AS silence_start,
       CAST(COALESCE(s.following - 1, DATE '{{until}}') AS DATE) AS silence_end,
       CAST(COUNT(*) AS INTEGER) AS common_days, u.shortest IS NULL AS still_open
FROM unpaid u JOIN spans s ON u.customer_id = s.customer_id AND u.day > s.day AND (s.following IS NULL OR u.day < s.following)
GROUP BY u.bill, u.customer_id, u.bill_day, u.shortest, s.day, s.following
"""
