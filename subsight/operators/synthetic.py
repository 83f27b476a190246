"""Seeded synthetic daily usage and billing for load testing.

Expands any set of customer ids into one row per customer and day. Each
customer draws latent rates once (data mean ~ Gamma(4, 350), voice mean ~
Gamma(3, 15), late-payment propensity ~ Beta(2, 8)); each day draws data ~
Gamma(4, data mean / 4), voice ~ Gamma(3, voice mean / 3), SMS ~ Poisson(5),
a bill with probability 1/30 and, on billing rows only, days to pay ~
Exponential(mean 1 + 20 x propensity) rounded to one decimal.

All draws are keyed hashes of (seed, customer, day), so output is identical
however the ids are partitioned. The per-customer rates are computed before
the calendar is exploded, so they ride along with each customer's rows and
no join is needed.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from subsight.functions.random import (
    beta_integer_shapes,
    exponential,
    gamma_integer_shape,
    keyed_uniform,
    poisson,
)

BILLING_PROBABILITY = 1.0 / 30.0
SMS_MEAN = 5.0


def distinct_customer_ids(subscribers: DataFrame) -> DataFrame:
    """Distinct non-null export ids, exact text.

    They are dealt to the session's full number of shuffle partitions: the ids themselves are
    small, but every one becomes a row per day.
    """
    partitions = int(subscribers.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        subscribers.where(F.col("customerID").isNotNull())
        .select(F.col("customerID").alias("customer_id"))
        .distinct()
        .repartition(partitions, "customer_id")
    )


def customer_base_rates(ids: DataFrame, seed: int = 42) -> DataFrame:
    """Per customer id: latent data mean, voice mean and late-payment propensity."""
    key = F.col("customer_id")
    return ids.select(
        "customer_id",
        gamma_integer_shape(4, 350.0, seed, "data_mb_mean", key).alias("data_mb_mean"),
        gamma_integer_shape(3, 15.0, seed, "voice_min_mean", key).alias("voice_min_mean"),
        beta_integer_shapes(2, 8, seed, "late_propensity", key).alias("late_propensity"),
    )


def date_spine(ids: DataFrame, end: dt.date, days: int) -> DataFrame:
    """Every customer id crossed with the ``days`` calendar days ending at ``end``."""
    start = end - dt.timedelta(days=days - 1)
    return ids.select(
        "customer_id", F.explode(F.sequence(F.lit(start), F.lit(end))).alias("event_date")
    )


def generate_usage_events(ids: DataFrame, end: dt.date, days: int, seed: int = 42) -> DataFrame:
    """One synthetic usage row per customer id and day."""
    rates = customer_base_rates(ids, seed)
    grid = rates.select(
        "*", F.explode(F.sequence(F.lit(end - dt.timedelta(days=days - 1)), F.lit(end))).alias("event_date")
    )
    key = [F.col("customer_id"), F.col("event_date")]
    billing = keyed_uniform(seed, "is_billing_event", *key) < F.lit(BILLING_PROBABILITY)
    delay = exponential(F.lit(1.0) + F.col("late_propensity") * F.lit(20.0), seed, "days_to_pay", *key)
    return grid.select(
        "customer_id",
        "event_date",
        gamma_integer_shape(4, F.col("data_mb_mean") / F.lit(4.0), seed, "data_usage_mb", *key).alias(
            "data_usage_mb"
        ),
        gamma_integer_shape(3, F.col("voice_min_mean") / F.lit(3.0), seed, "voice_minutes", *key).alias(
            "voice_minutes"
        ),
        poisson(SMS_MEAN, seed, "sms_count", *key).cast("bigint").alias("sms_count"),
        billing.alias("is_billing_event"),
        F.when(billing, F.round(delay, 1)).cast("double").alias("days_to_pay"),
    )


DATE_SPINE_SQL = """
SELECT ids.customer_id, CAST(r.d AS DATE) AS event_date
FROM (SELECT DISTINCT customerID AS customer_id FROM subscribers WHERE customerID IS NOT NULL) ids,
     range(DATE '{end}' - INTERVAL {back} DAY, DATE '{end}' + INTERVAL 1 DAY, INTERVAL 1 DAY) r(d)
"""
