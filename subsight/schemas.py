"""Declared schemas and column lists of every table the library reads or writes."""

from __future__ import annotations

from pyspark.sql import types as T

# Customer export, header names as the export writes them.
SUBSCRIBERS = T.StructType(
    [
        T.StructField("customerID", T.StringType()),
        T.StructField("gender", T.StringType()),
        T.StructField("SeniorCitizen", T.IntegerType()),
        T.StructField("Partner", T.StringType()),
        T.StructField("Dependents", T.StringType()),
        T.StructField("tenure", T.IntegerType()),
        T.StructField("Contract", T.StringType()),
        T.StructField("PaymentMethod", T.StringType()),
        T.StructField("MonthlyCharges", T.DoubleType()),
        T.StructField("TotalCharges", T.StringType()),
        T.StructField("Churn", T.StringType()),
    ]
)

# Daily usage and billing feed as it lands.
USAGE_EVENTS = T.StructType(
    [
        T.StructField("event_date", T.TimestampNTZType()),
        T.StructField("data_usage_mb", T.DoubleType()),
        T.StructField("voice_minutes", T.DoubleType()),
        T.StructField("sms_count", T.LongType()),
        T.StructField("is_billing_event", T.BooleanType()),
        T.StructField("days_to_pay", T.DoubleType()),
        T.StructField("customer_id", T.StringType()),
        T.StructField("loaded_at", T.TimestampNTZType()),
    ]
)

DQ_CHECKS = T.StructType(
    [
        T.StructField("check_name", T.StringType()),
        T.StructField("check_sql", T.StringType()),
        T.StructField("critical", T.BooleanType()),
        T.StructField("description", T.StringType()),
        T.StructField("min_value", T.DoubleType()),
        T.StructField("position", T.IntegerType()),
    ]
)

NARRATIVE_REPLIES = T.StructType(
    [
        T.StructField("reply_id", T.LongType()),
        T.StructField("report_date", T.DateType()),
        T.StructField("requested_at", T.TimestampNTZType()),
        T.StructField("stop_reason", T.StringType()),
        T.StructField("content", T.StringType()),
    ]
)

# Warehouse table raw_customers: the export conformed to snake case.
RAW_CUSTOMERS = T.StructType(
    [
        T.StructField("customer_id", T.StringType()),
        T.StructField("gender", T.StringType()),
        T.StructField("senior_citizen", T.IntegerType()),
        T.StructField("partner", T.StringType()),
        T.StructField("dependents", T.StringType()),
        T.StructField("tenure", T.IntegerType()),
        T.StructField("contract", T.StringType()),
        T.StructField("payment_method", T.StringType()),
        T.StructField("monthly_charges", T.DoubleType()),
        T.StructField("total_charges", T.DoubleType()),
        T.StructField("churn", T.StringType()),
    ]
)

# Warehouse table raw_usage_events: the feed with a calendar day and NaN as null.
RAW_USAGE_EVENTS = T.StructType(
    [
        T.StructField("event_date", T.DateType()),
        T.StructField("data_usage_mb", T.DoubleType()),
        T.StructField("voice_minutes", T.DoubleType()),
        T.StructField("sms_count", T.LongType()),
        T.StructField("is_billing_event", T.BooleanType()),
        T.StructField("days_to_pay", T.DoubleType()),
        T.StructField("customer_id", T.StringType()),
        T.StructField("loaded_at", T.TimestampNTZType()),
    ]
)

# Warehouse table customer_daily_features, one row per (as_of_date, customer_id).
CUSTOMER_DAILY_FEATURES = T.StructType(
    [
        T.StructField("as_of_date", T.DateType(), False),
        T.StructField("customer_id", T.StringType(), False),
        T.StructField("avg_data_usage_mb_30d", T.DoubleType()),
        T.StructField("avg_voice_minutes_30d", T.DoubleType()),
        T.StructField("billing_events_90d", T.IntegerType()),
        T.StructField("avg_days_to_pay_90d", T.DoubleType()),
        T.StructField("late_payment_count_90d", T.IntegerType()),
    ]
)

FEATURE_VALUE_COLUMNS = [
    "avg_data_usage_mb_30d",
    "avg_voice_minutes_30d",
    "billing_events_90d",
    "avg_days_to_pay_90d",
    "late_payment_count_90d",
]

# The nine numeric model inputs, in model input order.
NUMERIC_FEATURES = FEATURE_VALUE_COLUMNS + [
    "tenure",
    "monthly_charges",
    "total_charges",
    "senior_citizen",
]
CATEGORICAL_FEATURES = ["contract", "payment_method"]
# The eleven raw model inputs; importances are reported per raw column in this order.
MODEL_INPUTS = NUMERIC_FEATURES + CATEGORICAL_FEATURES
LABELS = ["churn_label", "late_payment_label"]

# Training columns stored exactly as delivered. They identify a row for seeded draws; the usage means
# beside them depend in their last digits on the order in which Spark adds.
EXACT_ROW_KEYS = [
    "customer_id", "tenure", "monthly_charges", "total_charges", "senior_citizen", *CATEGORICAL_FEATURES, *LABELS,
]

KPI_METRICS = [
    "n_customers",
    "churn_rate_pct",
    "avg_data_usage_mb_30d",
    "avg_voice_minutes_30d",
    "total_late_payments_90d",
    "pct_customers_with_late_payment_90d",
]
