"""Conform raw inputs to the warehouse schemas.

Both conformers are pure projections (no shuffle): every input row gives one
output row, repeats, null ids and orphans included, because the quality gate
judges those afterwards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from subsight.functions.columns import day_of, nan_to_null, parse_decimal_text


def conform_customers(subscribers: DataFrame) -> DataFrame:
    """Rename the export to snake case and type it.

    Values are copied unchanged (no trimming or case folding) except the
    charges to date, which are parsed strictly and become null when the text
    is not a decimal number.
    """
    return subscribers.select(
        F.col("customerID").cast("string").alias("customer_id"),
        F.col("gender").cast("string").alias("gender"),
        F.col("SeniorCitizen").cast("int").alias("senior_citizen"),
        F.col("Partner").cast("string").alias("partner"),
        F.col("Dependents").cast("string").alias("dependents"),
        F.col("tenure").cast("int").alias("tenure"),
        F.col("Contract").cast("string").alias("contract"),
        F.col("PaymentMethod").cast("string").alias("payment_method"),
        F.col("MonthlyCharges").cast("double").alias("monthly_charges"),
        parse_decimal_text(F.col("TotalCharges").cast("string")).alias("total_charges"),
        F.col("Churn").cast("string").alias("churn"),
    )


def conform_usage_events(usage: DataFrame) -> DataFrame:
    """Event time becomes its calendar day; NaN measures become null; the rest is copied."""
    return usage.select(
        day_of("event_date").alias("event_date"),
        nan_to_null("data_usage_mb").alias("data_usage_mb"),
        nan_to_null("voice_minutes").alias("voice_minutes"),
        F.col("sms_count").cast("bigint").alias("sms_count"),
        F.col("is_billing_event").cast("boolean").alias("is_billing_event"),
        nan_to_null("days_to_pay").alias("days_to_pay"),
        F.col("customer_id").cast("string").alias("customer_id"),
        F.col("loaded_at").alias("loaded_at"),
    )


def unparseable_total_charges(subscribers: DataFrame) -> DataFrame:
    """Export rows whose charges-to-date text is set but would load as null."""
    text = F.col("TotalCharges")
    return subscribers.where(text.isNotNull() & parse_decimal_text(text).isNull()).select(
        F.col("customerID").alias("customer_id"),
        text.alias("total_charges_text"),
        F.col("tenure").cast("int").alias("tenure"),
    )


# The conformed export in SQL, for cross-checking in another engine.
CONFORM_CUSTOMERS_SQL = r"""
SELECT customerID AS customer_id, gender, SeniorCitizen AS senior_citizen, Partner AS partner,
       Dependents AS dependents, tenure, Contract AS contract, PaymentMethod AS payment_method,
       MonthlyCharges AS monthly_charges,
       CASE WHEN regexp_matches(TotalCharges, '^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$')
                 AND NOT isinf(TRY_CAST(trim(TotalCharges, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS DOUBLE))
            THEN TRY_CAST(trim(TotalCharges, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS DOUBLE)
       END AS total_charges,
       Churn AS churn
FROM subscribers
"""

CONFORM_USAGE_EVENTS_SQL = """
SELECT CAST(event_date AS DATE) AS event_date,
       (CASE WHEN isfinite(data_usage_mb) OR isinf(data_usage_mb) THEN data_usage_mb END) AS data_usage_mb,
       (CASE WHEN isfinite(voice_minutes) OR isinf(voice_minutes) THEN voice_minutes END) AS voice_minutes,
       sms_count, is_billing_event,
       (CASE WHEN isfinite(days_to_pay) OR isinf(days_to_pay) THEN days_to_pay END) AS days_to_pay,
       customer_id, loaded_at
FROM usage_events
"""

UNPARSEABLE_TOTAL_CHARGES_SQL = """
SELECT s.customerID AS customer_id, s.TotalCharges AS total_charges_text, s.tenure
FROM subscribers s
WHERE s.TotalCharges IS NOT NULL
  AND NOT (regexp_matches(s.TotalCharges, '^\\s*[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?\\s*$')
           AND NOT isinf(TRY_CAST(trim(s.TotalCharges, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS DOUBLE)))
"""
