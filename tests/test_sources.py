"""Reading the customer export from CSV, and the drift summary's means."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from subsight.operators.conform import conform_customers
from subsight.operators.drift import feature_drift_by_date
from subsight.operators.features import trailing_features, trailing_features_range
from subsight.sources.tables import read_customer_export_csv, read_customer_keys, read_usage_events

# Made-up export rows: reordered columns, an extra column, a leading-zero id and dirty charges.
CSV_TEXT = """Churn,customerID,tenure,extra,gender,SeniorCitizen,Partner,Dependents,Contract,PaymentMethod,MonthlyCharges,TotalCharges
No,001,12,x,Female,0,Yes,No,monthly,Direct debit,29.85,358.20
Yes ,0002-AB,0,y,Male,1,No,No,12-month,Card autopay,56.95, 
No,0003-CD,3,z,Male,0,No,Yes,24-month,Cash at store,53.85,"1,5"
yes,0004-EF,7,w,Female,0,No,No,MONTHLY,Online portal,20.00,1e2
"""


def test_csv_export_is_typed_by_name(spark, scratch):
    path = os.path.join(scratch, "export.csv")
    with open(path, "w") as handle:
        handle.write(CSV_TEXT)
    customers = conform_customers(read_customer_export_csv(spark, path)).orderBy("customer_id").collect()
    assert [r["customer_id"] for r in customers] == ["0002-AB", "0003-CD", "0004-EF", "001"]
    by_id = {r["customer_id"]: r for r in customers}
    assert by_id["001"]["total_charges"] == pytest.approx(358.2) and by_id["001"]["tenure"] == 12
    assert by_id["0002-AB"]["total_charges"] is None and by_id["0002-AB"]["churn"] == "Yes "
    assert by_id["0003-CD"]["total_charges"] is None
    assert by_id["0004-EF"]["total_charges"] == 100.0 and by_id["0004-EF"]["senior_citizen"] == 0
    keys = sorted(r["customer_id"] for r in read_customer_keys(spark, path).collect())
    assert keys == ["0002-AB", "0003-CD", "0004-EF", "001"]


def test_drift_means_equal_single_date_means(spark, sf001):
    usage = read_usage_events(spark, sf001)
    first, last = dt.date(2026, 6, 1), dt.date(2026, 6, 10)
    drift = feature_drift_by_date(trailing_features_range(usage, first, last))
    for as_of in (first, last):
        expected = trailing_features(usage, as_of).agg(F.avg("avg_days_to_pay_90d"), F.count(F.lit(1))).first()
        row = drift.where(
            (F.col("as_of_date") == F.lit(as_of)) & (F.col("feature_name") == "avg_days_to_pay_90d")
        ).first()
        assert row["mean"] == pytest.approx(expected[0]) and row["customers"] == expected[1]
    assert drift.where(F.col("as_of_date") == F.lit(last)).where(F.col("mean_change_7d").isNull()).count() == 0
