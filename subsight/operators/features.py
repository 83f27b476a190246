"""Trailing-window customer features.

For a snapshot date T, per customer with at least one usage row in the long
window (T-90..T, 91 calendar days):

- ``avg_data_usage_mb_30d`` / ``avg_voice_minutes_30d``: mean of the non-null
  values over the short window T-29..T (null when there are none);
- ``billing_events_90d``: billing rows in the long window;
- ``avg_days_to_pay_90d``: mean non-null payment delay of those billing rows;
- ``late_payment_count_90d``: those billing rows paid in more than 14 days.

Every row counts (repeats and several rows per day included) and days after T
never do. NaN measures count as null.

Plan shape: one scan with the window pushed to Parquet as a timestamp range,
a partial aggregate per map task (so a pooled account holding a large share of
the feed collapses to one row per task before the shuffle), one exchange on
``customer_id`` and a final aggregate.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from subsight.functions.columns import LATE_PAYMENT_THRESHOLD_DAYS, day_of, nan_to_null

SHORT_WINDOW_DAYS = 30
LONG_WINDOW_DAYS = 91

FEATURE_OUTPUT = [
    "as_of_date",
    "customer_id",
    "avg_data_usage_mb_30d",
    "avg_voice_minutes_30d",
    "billing_events_90d",
    "avg_days_to_pay_90d",
    "late_payment_count_90d",
]

# The same figures in SQL over the raw feed, for cross-checking in another engine.
TRAILING_FEATURES_SQL = """
SELECT DATE '{as_of}' AS as_of_date,
       customer_id,
       AVG(CASE WHEN d >= DATE '{as_of}' - INTERVAL 29 DAY THEN data END) AS avg_data_usage_mb_30d,
       AVG(CASE WHEN d >= DATE '{as_of}' - INTERVAL 29 DAY THEN voice END) AS avg_voice_minutes_30d,
       CAST(COUNT(*) FILTER (WHERE is_billing_event) AS INTEGER) AS billing_events_90d,
       AVG(CASE WHEN is_billing_event THEN dtp END) AS avg_days_to_pay_90d,
       CAST(COUNT(*) FILTER (WHERE is_billing_event AND dtp > 14) AS INTEGER) AS late_payment_count_90d
FROM (
    SELECT customer_id, CAST(event_date AS DATE) AS d, is_billing_event,
           (CASE WHEN isfinite(data_usage_mb) OR isinf(data_usage_mb) THEN data_usage_mb END) AS data,
           (CASE WHEN isfinite(voice_minutes) OR isinf(voice_minutes) THEN voice_minutes END) AS voice,
           (CASE WHEN isfinite(days_to_pay) OR isinf(days_to_pay) THEN days_to_pay END) AS dtp
    FROM usage_events
    WHERE customer_id IS NOT NULL
) w
WHERE d BETWEEN DATE '{as_of}' - INTERVAL 90 DAY AND DATE '{as_of}'
GROUP BY customer_id
"""


def trailing_features(
    usage: DataFrame,
    as_of: dt.date,
    threshold: float = LATE_PAYMENT_THRESHOLD_DAYS,
) -> DataFrame:
    """Feature rows of one snapshot date, from the raw or the conformed feed."""
    day = day_of("event_date")
    long_start = as_of - dt.timedelta(days=LONG_WINDOW_DAYS - 1)
    short_start = as_of - dt.timedelta(days=SHORT_WINDOW_DAYS - 1)
    window_rows = usage.where(
        F.col("customer_id").isNotNull() & day.between(F.lit(long_start), F.lit(as_of))
    ).select(
        "customer_id",
        day.alias("day"),
        nan_to_null("data_usage_mb").alias("data"),
        nan_to_null("voice_minutes").alias("voice"),
        F.col("is_billing_event").alias("billing"),
        nan_to_null("days_to_pay").alias("dtp"),
    )
    recent = F.col("day") >= F.lit(short_start)
    billing = F.col("billing")
    return window_rows.groupBy("customer_id").agg(
        F.avg(F.when(recent, F.col("data"))).alias("avg_data_usage_mb_30d"),
        F.avg(F.when(recent, F.col("voice"))).alias("avg_voice_minutes_30d"),
        F.count_if(billing).cast("int").alias("billing_events_90d"),
        F.avg(F.when(billing, F.col("dtp"))).alias("avg_days_to_pay_90d"),
        F.count_if(billing & (F.col("dtp") > F.lit(threshold))).cast("int").alias("late_payment_count_90d"),
    ).select(F.lit(as_of).alias("as_of_date"), *FEATURE_OUTPUT[1:])


def daily_partials(
    usage: DataFrame,
    first_day: dt.date,
    last_day: dt.date,
    threshold: float = LATE_PAYMENT_THRESHOLD_DAYS,
) -> DataFrame:
    """Per (customer, day) sums and counts of the feature inputs.

    Mergeable partial aggregates: any window's features are sums of these.
    Grouping by (customer, day) spreads a pooled account over its days.
    """
    day = day_of("event_date")
    rows = usage.where(
        F.col("customer_id").isNotNull() & day.between(F.lit(first_day), F.lit(last_day))
    ).select(
        "customer_id",
        day.alias("day"),
        nan_to_null("data_usage_mb").alias("data"),
        nan_to_null("voice_minutes").alias("voice"),
        F.col("is_billing_event").alias("billing"),
        nan_to_null("days_to_pay").alias("dtp"),
    )
    billing = F.col("billing")
    billed_dtp = F.when(billing, F.col("dtp"))
    return rows.groupBy("customer_id", "day").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum("data").alias("data_sum"),
        F.count("data").alias("data_n"),
        F.sum("voice").alias("voice_sum"),
        F.count("voice").alias("voice_n"),
        F.count_if(billing).alias("bills"),
        F.sum(billed_dtp).alias("dtp_sum"),
        F.count(billed_dtp).alias("dtp_n"),
        F.count_if(billing & (F.col("dtp") > F.lit(threshold))).alias("late"),
    )


_SHORT_SUMS = ["data_sum", "data_n", "voice_sum", "voice_n"]
_LONG_SUMS = ["rows", "bills", "dtp_sum", "dtp_n", "late"]


def feature_spans(
    usage: DataFrame,
    first: dt.date,
    last: dt.date,
    threshold: float = LATE_PAYMENT_THRESHOLD_DAYS,
) -> DataFrame:
    """Features of each customer over the spans of snapshot dates in which they stay the same.

    Each row holds from ``first_date`` to ``last_date``, both within ``first`` to ``last``. The windows of a customer change only on
    a day with usage and 30 and 91 days after it; on each such day, two range
    windows add up the daily partials they cover (nothing is ever subtracted).
    Shuffles: one for the daily partials, one to group a customer's (at most a
    few hundred) days. Spans cover only dates where the customer has usage in
    the long window.
    """
    if last < first:
        raise ValueError("last must not precede first")
    partials = daily_partials(usage, first - dt.timedelta(days=LONG_WINDOW_DAYS - 1), last, threshold)

    offset = F.explode(F.array(*[F.lit(n) for n in (0, SHORT_WINDOW_DAYS, LONG_WINDOW_DAYS)])).alias("offset")
    sums = _SHORT_SUMS + _LONG_SUMS
    changes = partials.select("*", offset).select(
        "customer_id",
        F.date_add("day", F.col("offset")).alias("change_day"),
        *[F.when(F.col("offset") == 0, F.col(name)).alias(name) for name in sums],
    ).where(F.col("change_day") <= F.lit(last))

    # One shuffle by customer; the rows of one (customer, day) are merged inside it.
    merged = (
        changes.repartition("customer_id")
        .groupBy("customer_id", "change_day")
        .agg(*[F.sum(name).alias(name) for name in sums])
        .withColumn("_day", F.datediff("change_day", F.lit(first)))
    )
    ordered = Window.partitionBy("customer_id").orderBy("_day")
    short = ordered.rangeBetween(1 - SHORT_WINDOW_DAYS, 0)
    long = ordered.rangeBetween(1 - LONG_WINDOW_DAYS, 0)
    spans = merged.select(
        "customer_id",
        "change_day",
        *[F.sum(name).over(short).alias(name) for name in _SHORT_SUMS],
        *[F.sum(name).over(long).alias(name) for name in _LONG_SUMS],
        F.lead("change_day").over(ordered).alias("next_change"),
    ).where(F.col("rows") > 0)
    span_end = F.coalesce(F.date_sub("next_change", 1), F.lit(last))
    lo = F.greatest(F.col("change_day"), F.lit(first))
    hi = F.least(span_end, F.lit(last))

    def mean(total: str, count: str):
        return F.when(F.col(count) > 0, F.col(total) / F.col(count))

    return spans.where(lo <= hi).select(
        "customer_id",
        lo.alias("first_date"),
        hi.alias("last_date"),
        mean("data_sum", "data_n").alias("avg_data_usage_mb_30d"),
        mean("voice_sum", "voice_n").alias("avg_voice_minutes_30d"),
        F.col("bills").cast("int").alias("billing_events_90d"),
        mean("dtp_sum", "dtp_n").alias("avg_days_to_pay_90d"),
        F.col("late").cast("int").alias("late_payment_count_90d"),
    )


def spans_between(spans: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """The parts of :func:`feature_spans` that lie within ``first`` to ``last``."""
    return (
        spans.withColumn("first_date", F.greatest("first_date", F.lit(first)))
        .withColumn("last_date", F.least("last_date", F.lit(last)))
        .where(F.col("first_date") <= F.col("last_date"))
    )


def each_date(spans: DataFrame) -> DataFrame:
    """One row per snapshot date of each span of :func:`feature_spans`, as ``as_of_date``."""
    dates = F.explode(F.sequence("first_date", "last_date")).alias("as_of_date")
    return spans.select(dates, "*").drop("first_date", "last_date")


def trailing_features_range(
    usage: DataFrame,
    first: dt.date,
    last: dt.date,
    threshold: float = LATE_PAYMENT_THRESHOLD_DAYS,
) -> DataFrame:
    """Feature rows of every snapshot date from ``first`` to ``last``, in one pass.

    Equal to the union of :func:`trailing_features` over the dates, without
    scanning the feed once per date.
    """
    return each_date(feature_spans(usage, first, last, threshold))


# Every snapshot date of a range in SQL, for cross-checking the one-pass operator.
TRAILING_FEATURES_RANGE_SQL = """
WITH dates AS (
    SELECT CAST(t AS DATE) AS as_of_date
    FROM range(DATE '{first}', DATE '{last}' + INTERVAL 1 DAY, INTERVAL 1 DAY) r(t)
),
w AS (
    SELECT customer_id, CAST(event_date AS DATE) AS d, is_billing_event,
           (CASE WHEN isfinite(data_usage_mb) OR isinf(data_usage_mb) THEN data_usage_mb END) AS data,
           (CASE WHEN isfinite(voice_minutes) OR isinf(voice_minutes) THEN voice_minutes END) AS voice,
           (CASE WHEN isfinite(days_to_pay) OR isinf(days_to_pay) THEN days_to_pay END) AS dtp
    FROM usage_events
    WHERE customer_id IS NOT NULL
)
SELECT dates.as_of_date,
       w.customer_id,
       AVG(CASE WHEN w.d >= dates.as_of_date - INTERVAL 29 DAY THEN w.data END) AS avg_data_usage_mb_30d,
       AVG(CASE WHEN w.d >= dates.as_of_date - INTERVAL 29 DAY THEN w.voice END) AS avg_voice_minutes_30d,
       CAST(COUNT(*) FILTER (WHERE w.is_billing_event) AS INTEGER) AS billing_events_90d,
       AVG(CASE WHEN w.is_billing_event THEN w.dtp END) AS avg_days_to_pay_90d,
       CAST(COUNT(*) FILTER (WHERE w.is_billing_event AND w.dtp > 14) AS INTEGER) AS late_payment_count_90d
FROM dates JOIN w ON w.d BETWEEN dates.as_of_date - INTERVAL 90 DAY AND dates.as_of_date
GROUP BY dates.as_of_date, w.customer_id
"""
