"""Churn in every combination of customer attributes, with all subtotals."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SEGMENT_ATTRIBUTES = ["contract", "payment_method", "tenure_band", "senior_citizen", "partner", "dependents"]


def churn_segments(customers: DataFrame) -> DataFrame:
    """One row per subset of the attributes and combination of their values found in a row.

    ``attributes`` names the subset, which tells a subtotal from a stored null. ``expected_churned`` is what
    the segment would lose at the churn rate of all customers. Rows are counted per full combination first;
    only these counts are multiplied into the 64 grouping sets.
    """
    tenure = F.col("tenure")
    band = (
        F.when(tenure.isNull(), "unknown").when(tenure <= 12, "0-12").when(tenure <= 24, "13-24").when(tenure <= 48, "25-48").otherwise("49+")
    )
    churned = F.coalesce(F.col("churn") == "Yes", F.lit(False))
    counts = (
        customers.withColumn("tenure_band", band)
        .groupBy(*SEGMENT_ATTRIBUTES)
        .agg(F.count("*").alias("customers"), F.count_if(churned).alias("churned"))
    )
    every = counts.agg(F.sum("churned") / F.sum("customers")).first()[0]
    last = len(SEGMENT_ATTRIBUTES) - 1
    used = [F.when(F.col("_set").bitwiseAND(1 << (last - i)) == 0, name) for i, name in enumerate(SEGMENT_ATTRIBUTES)]
    segments = counts.cube(*SEGMENT_ATTRIBUTES).agg(
        F.grouping_id().alias("_set"), F.sum("customers").alias("customers"), F.sum("churned").alias("churned")
    )
    return segments.select(
        F.concat_ws(",", *used).alias("attributes"),
        *SEGMENT_ATTRIBUTES,
        "customers",
        "churned",
        (F.col("churned") / F.col("customers")).alias("churn_rate"),
        (F.col("customers") * F.lit(every)).alias("expected_churned"),
    )


CHURN_SEGMENTS_SQL = """
WITH c AS (
    SELECT contract, payment_method,
           CASE WHEN tenure IS NULL THEN 'unknown' WHEN tenure <= 12 THEN '0-12' WHEN tenure <= 24 THEN '13-24'
                WHEN tenure <= 48 THEN '25-48' ELSE '49+' END AS tenure_band,
           senior_citizen, partner, dependents, COALESCE(churn = 'Yes', FALSE) AS churned
    FROM ({customers_sql}) x
)
SELECT concat_ws(',', CASE WHEN GROUPING(contract) = 0 THEN 'contract' END,
                 CASE WHEN GROUPING(payment_method) = 0 THEN 'payment_method' END,
                 CASE WHEN GROUPING(tenure_band) = 0 THEN 'tenure_band' END,
                 CASE WHEN GROUPING(senior_citizen) = 0 THEN 'senior_citizen' END,
                 CASE WHEN GROUPING(partner) = 0 THEN 'partner' END,
                 CASE WHEN GROUPING(dependents) = 0 THEN 'dependents' END) AS attributes,
       contract, payment_method, tenure_band, senior_citizen, partner, dependents,
       COUNT(*) AS customers, COUNT(*) FILTER (WHERE churned) AS churned,
       COUNT(*) FILTER (WHERE churned) / COUNT(*) AS churn_rate,
       COUNT(*) * (SELECT AVG(CAST(churned AS DOUBLE)) FROM c) AS expected_churned
FROM c
GROUP BY CUBE (contract, payment_method, tenure_band, senior_citizen, partner, dependents)
"""
