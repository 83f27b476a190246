"""Statistics of the usage feed, used to choose dates and to watch loads.

Every operator aggregates with partial (map-side) aggregation first, so a
pooled account holding a large share of the feed is reduced per task before
any shuffle. Per-day outputs have one row per calendar day of the feed.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from subsight.functions.columns import LATE_PAYMENT_THRESHOLD_DAYS, day_of, is_late, nan_to_null
from subsight.operators.features import LONG_WINDOW_DAYS
from subsight.operators.kpis import date_spine

DAILY_EVENT_COUNTS_SQL = """
SELECT CAST(event_date AS DATE) AS event_day,
       CAST(COUNT(*) AS BIGINT) AS rows,
       CAST(COUNT(DISTINCT customer_id) AS BIGINT) AS customers,
       CAST(COUNT(*) FILTER (WHERE is_billing_event) AS BIGINT) AS billing_rows,
       CAST(COUNT(*) FILTER (WHERE is_billing_event AND (CASE WHEN isfinite(days_to_pay) OR isinf(days_to_pay) THEN days_to_pay END) > 14)
            AS BIGINT) AS late_billing_rows,
       SUM((CASE WHEN isfinite(data_usage_mb) OR isinf(data_usage_mb) THEN data_usage_mb END)) AS data_usage_mb_total,
       SUM((CASE WHEN isfinite(voice_minutes) OR isinf(voice_minutes) THEN voice_minutes END)) AS voice_minutes_total
FROM usage_events
GROUP BY 1
"""

EVENT_DATE_RANGE_SQL = """
SELECT CAST(COUNT(*) AS BIGINT) AS rows,
       MIN(CAST(event_date AS DATE)) AS first_day,
       MAX(CAST(event_date AS DATE)) AS last_day,
       CAST(COUNT(DISTINCT CAST(event_date AS DATE)) AS BIGINT) AS distinct_days,
       MIN(loaded_at) AS first_loaded_at,
       MAX(loaded_at) AS last_loaded_at
FROM usage_events
"""

CUSTOMER_ACTIVITY_SPAN_SQL = """
SELECT customer_id,
       MIN(CAST(event_date AS DATE)) AS first_day,
       MAX(CAST(event_date AS DATE)) AS last_day,
       CAST(COUNT(DISTINCT CAST(event_date AS DATE)) AS BIGINT) AS active_days,
       CAST(COUNT(*) AS BIGINT) AS rows
FROM usage_events
WHERE customer_id IS NOT NULL
GROUP BY customer_id
"""

INACTIVE_CUSTOMERS_AT_DATE_SQL = """
WITH ids AS (SELECT DISTINCT customerID AS customer_id FROM subscribers WHERE customerID IS NOT NULL),
u AS (
    SELECT customer_id,
           COUNT(*) FILTER (WHERE CAST(event_date AS DATE) BETWEEN DATE '{as_of}' - INTERVAL 90 DAY
                                                             AND DATE '{as_of}') AS in_window,
           MAX(CAST(event_date AS DATE)) FILTER (WHERE CAST(event_date AS DATE) <= DATE '{as_of}')
               AS last_seen_day,
           COUNT(*) FILTER (WHERE CAST(event_date AS DATE) > DATE '{as_of}') AS later_rows
    FROM usage_events WHERE customer_id IS NOT NULL GROUP BY customer_id
)
SELECT ids.customer_id, u.last_seen_day, CAST(COALESCE(u.later_rows, 0) AS BIGINT) AS later_rows
FROM ids LEFT JOIN u ON ids.customer_id = u.customer_id
WHERE COALESCE(u.in_window, 0) = 0
"""

TOP_DATA_USERS_SQL = """
WITH t AS (
    SELECT customer_id,
           SUM((CASE WHEN isfinite(data_usage_mb) OR isinf(data_usage_mb) THEN data_usage_mb END)) AS total_data_mb,
           CAST(COUNT(*) AS BIGINT) AS rows
    FROM usage_events
    WHERE customer_id IS NOT NULL
      AND CAST(event_date AS DATE) BETWEEN DATE '{as_of}' - INTERVAL 29 DAY AND DATE '{as_of}'
    GROUP BY customer_id
)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY total_data_mb DESC, customer_id COLLATE "C" ASC) AS INTEGER) AS rank,
       customer_id, total_data_mb, rows
FROM t WHERE total_data_mb IS NOT NULL
QUALIFY rank <= {k}
"""

LATE_ROWS_BY_DATE_SQL = """
SELECT CAST(event_date AS DATE) AS event_day,
       CAST(COUNT(*) AS BIGINT) AS rows,
       CAST(COUNT(*) FILTER (WHERE date_diff('day', CAST(event_date AS DATE), CAST(loaded_at AS DATE)) >= 2)
            AS BIGINT) AS late_rows,
       CAST(MAX(date_diff('day', CAST(event_date AS DATE), CAST(loaded_at AS DATE))) AS INTEGER) AS max_lag_days
FROM usage_events
GROUP BY 1
"""

LATE_DATA_RERUN_SQL = """
WITH late AS (
    SELECT customer_id, CAST(event_date AS DATE) AS d FROM usage_events
    WHERE loaded_at > TIMESTAMP '{cutoff}' AND customer_id IS NOT NULL
),
dates AS (SELECT CAST(t AS DATE) AS as_of_date
          FROM range(DATE '{first}', DATE '{last}' + INTERVAL 1 DAY, INTERVAL 1 DAY) r(t))
SELECT dates.as_of_date, CAST(COUNT(*) AS BIGINT) AS late_rows,
       CAST(COUNT(DISTINCT late.customer_id) AS BIGINT) AS customers
FROM dates JOIN late ON late.d BETWEEN dates.as_of_date - INTERVAL 90 DAY AND dates.as_of_date
GROUP BY dates.as_of_date
"""


def daily_event_counts(usage: DataFrame) -> DataFrame:
    """Per calendar day: rows, distinct customers, billing and late billing rows, volumes."""
    billing = F.col("is_billing_event")
    return usage.groupBy(day_of("event_date").alias("event_day")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("customer_id").alias("customers"),
        F.count_if(billing).cast("bigint").alias("billing_rows"),
        F.count_if(billing & is_late("days_to_pay")).cast("bigint").alias("late_billing_rows"),
        F.sum(nan_to_null("data_usage_mb")).alias("data_usage_mb_total"),
        F.sum(nan_to_null("voice_minutes")).alias("voice_minutes_total"),
    )


def event_date_range(usage: DataFrame) -> DataFrame:
    """Row count, first and last day, distinct days and load-time span of the feed."""
    day = day_of("event_date")
    return usage.agg(
        F.count(F.lit(1)).alias("rows"),
        F.min(day).alias("first_day"),
        F.max(day).alias("last_day"),
        F.count_distinct(day).alias("distinct_days"),
        F.min("loaded_at").alias("first_loaded_at"),
        F.max("loaded_at").alias("last_loaded_at"),
    )


def customer_activity_span(usage: DataFrame) -> DataFrame:
    """Per customer: first and last day of usage, active days and rows."""
    day = day_of("event_date")
    return (
        usage.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            F.min(day).alias("first_day"),
            F.max(day).alias("last_day"),
            F.count_distinct(day).alias("active_days"),
            F.count(F.lit(1)).alias("rows"),
        )
    )


def inactive_customers_at_date(subscribers: DataFrame, usage: DataFrame, as_of: dt.date) -> DataFrame:
    """Export ids without usage in T-90..T, so without a feature row at T.

    ``last_seen_day`` is the latest usage day up to T (null if none) and
    ``later_rows`` the usage rows after T. The feed is reduced to one row per
    id before it meets the export ids.
    """
    day = day_of("event_date")
    start = as_of - dt.timedelta(days=LONG_WINDOW_DAYS - 1)
    per_id = (
        usage.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            F.count_if(day.between(F.lit(start), F.lit(as_of))).alias("in_window"),
            F.max(F.when(day <= F.lit(as_of), day)).alias("last_seen_day"),
            F.count_if(day > F.lit(as_of)).alias("later_rows"),
        )
    )
    ids = subscribers.where(F.col("customerID").isNotNull()).select(
        F.col("customerID").alias("customer_id")
    ).distinct()
    return (
        ids.join(per_id, "customer_id", "left")
        .where(F.coalesce(F.col("in_window"), F.lit(0)) == 0)
        .select(
            "customer_id",
            "last_seen_day",
            F.coalesce(F.col("later_rows"), F.lit(0)).cast("bigint").alias("later_rows"),
        )
    )


def top_data_users(usage: DataFrame, as_of: dt.date, k: int = 100, days: int = 30) -> DataFrame:
    """The k customers with the most data over the ``days`` days up to T.

    Ties go to the smaller id in binary order. ``orderBy().limit()`` plans as
    a per-partition top-k followed by a merge of k rows per partition.
    """
    day = day_of("event_date")
    start = as_of - dt.timedelta(days=days - 1)
    totals = (
        usage.where(F.col("customer_id").isNotNull() & day.between(F.lit(start), F.lit(as_of)))
        .groupBy("customer_id")
        .agg(
            F.sum(nan_to_null("data_usage_mb")).alias("total_data_mb"),
            F.count(F.lit(1)).alias("rows"),
        )
        .where(F.col("total_data_mb").isNotNull())
    )
    top = totals.orderBy(F.desc("total_data_mb"), F.asc("customer_id")).limit(k)
    order = Window.orderBy(F.desc("total_data_mb"), F.asc("customer_id"))
    return top.select(
        F.row_number().over(order).cast("int").alias("rank"), "customer_id", "total_data_mb", "rows"
    )


def late_rows_by_date(usage: DataFrame) -> DataFrame:
    """Per usage day: rows, rows loaded two or more days late, and the largest lag."""
    day = day_of("event_date")
    lag = F.datediff(day_of("loaded_at"), day)
    return usage.groupBy(day.alias("event_day")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(lag >= 2).cast("bigint").alias("late_rows"),
        F.max(lag).cast("int").alias("max_lag_days"),
    )


def late_touched_dates(
    spark: SparkSession,
    usage: DataFrame,
    cutoff: dt.datetime,
    first: dt.date,
    last: dt.date,
) -> DataFrame:
    """Snapshot dates in ``first..last`` whose 91-day window holds a row loaded after ``cutoff``.

    ``late_rows`` counts such rows in the window and ``customers`` their
    distinct ids. Row counts are per-day totals summed over each window. For
    distinct customers, each customer's late days are merged into the spans
    of dates they touch (a day d touches d..d+90), and the spans are counted
    with +1/-1 markers: no (date, customer) pair is ever materialised.
    """
    day = day_of("event_date")
    reach = LONG_WINDOW_DAYS - 1
    # A zone-less literal, so the comparison does not depend on the session time zone.
    cutoff_ntz = F.lit(cutoff.isoformat(sep=" ")).cast("timestamp_ntz")
    late = usage.where((F.col("loaded_at") > cutoff_ntz) & F.col("customer_id").isNotNull()).select(
        "customer_id", day.alias("day")
    ).where(F.col("day").between(F.lit(first - dt.timedelta(days=reach)), F.lit(last)))

    # Rows: per-day counts (one row per calendar day), spread over the dates they touch.
    per_day = late.groupBy("day").agg(F.count(F.lit(1)).alias("n"))
    lo = F.greatest(F.col("day"), F.lit(first))
    hi = F.least(F.date_add("day", reach), F.lit(last))
    rows_per_date = (
        per_day.where(lo <= hi)
        .select(F.explode(F.sequence(lo, hi)).alias("as_of_date"), "n")
        .groupBy("as_of_date")
        .agg(F.sum("n").alias("late_rows"))
    )

    # Customers: merged spans of touched dates per customer.
    days = late.distinct()
    ordered = Window.partitionBy("customer_id").orderBy("day")
    starts = days.withColumn(
        "_new", F.coalesce(F.datediff("day", F.lag("day").over(ordered)) > LONG_WINDOW_DAYS, F.lit(True))
    ).withColumn("_span", F.sum(F.col("_new").cast("int")).over(ordered.rowsBetween(Window.unboundedPreceding, 0)))
    spans = starts.groupBy("customer_id", "_span").agg(
        F.min("day").alias("_first"), F.max("day").alias("_last")
    )
    s_lo = F.greatest(F.col("_first"), F.lit(first))
    s_hi = F.least(F.date_add("_last", reach), F.lit(last))
    markers = spans.where(s_lo <= s_hi).select(
        F.explode(
            F.array(
                F.struct(s_lo.alias("d"), F.lit(1).alias("m")),
                F.struct(F.date_add(s_hi, 1).alias("d"), F.lit(-1).alias("m")),
            )
        ).alias("x")
    ).groupBy(F.col("x.d").alias("as_of_date")).agg(F.sum("x.m").alias("delta"))
    upto = Window.orderBy("as_of_date").rowsBetween(Window.unboundedPreceding, 0)
    # Spine and markers have one row per calendar day of the range.
    customers_per_date = (
        date_spine(spark, first, last)
        .join(F.broadcast(markers), "as_of_date", "left")
        .select("as_of_date", F.sum(F.coalesce(F.col("delta"), F.lit(0))).over(upto).alias("customers"))
    )
    return (
        rows_per_date.join(customers_per_date, "as_of_date", "inner")
        .where(F.col("late_rows") > 0)
        .select(
            "as_of_date",
            F.col("late_rows").cast("bigint").alias("late_rows"),
            F.col("customers").cast("bigint").alias("customers"),
        )
    )


def deduplicate_usage_events(events: DataFrame) -> DataFrame:
    """One row per usage record of the conformed feed, however often it was sent.

    Rows that agree in every column but ``loaded_at`` are copies of one record (null equals null);
    the record keeps its first and last load time and the number of its copies. The record itself
    is the grouping key, so the many records of a pooled account spread over all tasks.
    """
    record = [c for c in events.columns if c != "loaded_at"]
    return events.groupBy(*record).agg(
        F.min("loaded_at").alias("first_loaded_at"),
        F.max("loaded_at").alias("last_loaded_at"),
        F.count(F.lit(1)).alias("copies"),
    )


# ``events_sql`` is the conformed feed.
DEDUPLICATE_USAGE_EVENTS_SQL = """
SELECT event_date, data_usage_mb, voice_minutes, sms_count, is_billing_event, days_to_pay, customer_id,
       MIN(loaded_at) AS first_loaded_at, MAX(loaded_at) AS last_loaded_at, COUNT(*) AS copies
FROM ({events_sql}) e
GROUP BY event_date, data_usage_mb, voice_minutes, sms_count, is_billing_event, days_to_pay, customer_id
"""


def open_bills_by_customer(
    usage: DataFrame, as_of: dt.date, due_days: int = int(LATE_PAYMENT_THRESHOLD_DAYS)
) -> DataFrame:
    """Customers with unpaid bills on ``as_of``: how many, how many overdue, and since when.

    A bill can arrive several times: first unpaid, later with its payment delay. Copies share the
    customer, the day and the usage figures; one copy with a delay closes the bill.
    """
    day = day_of("event_date")
    billed = usage.where(F.col("is_billing_event") & F.col("customer_id").isNotNull() & (day <= F.lit(as_of)))
    bills = billed.groupBy(
        "customer_id",
        day.alias("day"),
        nan_to_null("data_usage_mb").alias("data"),
        nan_to_null("voice_minutes").alias("voice"),
        "sms_count",
    ).agg(F.count(nan_to_null("days_to_pay")).alias("payments"))
    overdue = F.col("day") < F.lit(as_of - dt.timedelta(days=due_days))
    return bills.where("payments = 0").groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("open_bills"),
        F.count_if(overdue).alias("overdue_bills"),
        F.min("day").alias("oldest_open_day"),
    )


OPEN_BILLS_BY_CUSTOMER_SQL = """
SELECT customer_id, COUNT(*) AS open_bills,
       COUNT(*) FILTER (WHERE event_date < DATE '{as_of}' - INTERVAL 14 DAY) AS overdue_bills,
       MIN(event_date) AS oldest_open_day
FROM (
    SELECT customer_id, event_date
    FROM ({events_sql}) e
    WHERE is_billing_event AND customer_id IS NOT NULL AND event_date <= DATE '{as_of}'
    GROUP BY customer_id, event_date, data_usage_mb, voice_minutes, sms_count
    HAVING COUNT(days_to_pay) = 0
) bills
GROUP BY customer_id
"""
