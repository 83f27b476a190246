"""Forward-looking labels: what happens after a snapshot date.

The snapshot day T feeds the features and never a label; label windows start
at T+1. All label operators aggregate per customer before anything is joined,
so a pooled account reduces to one row per map task before the shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from subsight.functions.columns import LATE_PAYMENT_THRESHOLD_DAYS, day_of, is_late

FORWARD_LATE_LABELS_SQL = """
SELECT customer_id,
       CAST(MAX(CASE WHEN is_billing_event AND (CASE WHEN isfinite(days_to_pay) OR isinf(days_to_pay) THEN days_to_pay END) > 14
                     THEN 1 ELSE 0 END) AS INTEGER) AS late_payment_label
FROM usage_events
WHERE customer_id IS NOT NULL
  AND CAST(event_date AS DATE) BETWEEN DATE '{as_of}' + INTERVAL 1 DAY
                                   AND DATE '{as_of}' + INTERVAL {horizon} DAY
GROUP BY customer_id
"""

LATE_LABEL_HORIZON_CURVE_SQL = """
WITH firsts AS (
    SELECT customer_id, MIN(CAST(event_date AS DATE)) AS first_late
    FROM usage_events
    WHERE customer_id IS NOT NULL AND is_billing_event
      AND (CASE WHEN isfinite(days_to_pay) OR isinf(days_to_pay) THEN days_to_pay END) > 14
      AND CAST(event_date AS DATE) BETWEEN DATE '{as_of}' + INTERVAL 1 DAY
                                       AND DATE '{as_of}' + INTERVAL {max_horizon} DAY
    GROUP BY customer_id
)
SELECT CAST(h AS INTEGER) AS horizon,
       CAST((SELECT COUNT(*) FROM firsts
             WHERE first_late <= DATE '{as_of}' + CAST(h AS INTEGER)) AS BIGINT) AS late_customers
FROM range(1, {max_horizon} + 1) t(h)
"""


def forward_late_labels(
    usage: DataFrame,
    as_of: dt.date,
    horizon_days: int = 30,
    threshold: float = LATE_PAYMENT_THRESHOLD_DAYS,
) -> DataFrame:
    """Per customer with usage in T+1..T+h: 1 if one of those rows is a late-paid bill.

    Customers without usage in the horizon get no row; a training frame
    treats them as 0, even when the data end before T+h.
    """
    day = day_of("event_date")
    first = as_of + dt.timedelta(days=1)
    last = as_of + dt.timedelta(days=horizon_days)
    late = F.col("is_billing_event") & is_late("days_to_pay", threshold)
    return (
        usage.where(F.col("customer_id").isNotNull() & day.between(F.lit(first), F.lit(last)))
        .groupBy("customer_id")
        .agg(F.max(F.when(late, 1).otherwise(0)).cast("int").alias("late_payment_label"))
    )


def late_label_horizon_curve(
    spark: SparkSession,
    usage: DataFrame,
    as_of: dt.date,
    max_horizon: int = 60,
    threshold: float = LATE_PAYMENT_THRESHOLD_DAYS,
) -> DataFrame:
    """Customers with a late-paid bill within each horizon 1..max_horizon after T.

    Each customer is reduced to the day of its first late bill after T; the
    curve is a running count over the (at most ``max_horizon``) offsets, so
    it never decreases.
    """
    day = day_of("event_date")
    first = as_of + dt.timedelta(days=1)
    last = as_of + dt.timedelta(days=max_horizon)
    firsts = (
        usage.where(
            F.col("customer_id").isNotNull()
            & F.col("is_billing_event")
            & is_late("days_to_pay", threshold)
            & day.between(F.lit(first), F.lit(last))
        )
        .groupBy("customer_id")
        .agg(F.min(day).alias("first_late"))
    )
    per_offset = firsts.groupBy(F.datediff("first_late", F.lit(as_of)).alias("horizon")).agg(
        F.count(F.lit(1)).alias("n")
    )
    horizons = spark.range(1, max_horizon + 1).select(F.col("id").cast("int").alias("horizon"))
    upto = Window.orderBy("horizon").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        horizons.join(F.broadcast(per_offset), "horizon", "left")
        .select(
            "horizon",
            F.sum(F.coalesce(F.col("n"), F.lit(0))).over(upto).cast("bigint").alias("late_customers"),
        )
    )
