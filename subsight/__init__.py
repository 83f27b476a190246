"""Subscriber analytics on Spark.

Loads a customer export and a daily usage/billing feed, gates them with data
quality checks, keeps trailing-window feature snapshots per customer and date,
computes operational KPIs, builds leakage-safe training sets and trains churn
and late-payment risk models. Every step is a DataFrame operator, so the same
code runs on a laptop and on a cluster.

Layout:

- ``sources``    readers for the raw tables and the warehouse of derived tables
- ``functions``  column expressions shared by the operators (dates, NaN,
                 rounding, keyed random draws, distributed ranking)
- ``operators``  DataFrame -> DataFrame building blocks
- ``plans``      whole jobs: load, refresh, quality gate, training, reports
- ``streaming``  Structured Streaming versions of the feed jobs
"""

__version__ = "0.1.0"
