"""Operational KPIs of feature snapshots.

Population: snapshot rows joined to the conformed export on exact id, matches
only (an id on k export rows counts k times). Per snapshot date:

- ``n_customers``: joined rows;
- ``churn_rate_pct``: 100 x rows with churn exactly 'Yes' / n_customers, 2 decimals;
- ``avg_data_usage_mb_30d`` / ``avg_voice_minutes_30d``: plain mean of the
  non-null customer means, 1 decimal;
- ``total_late_payments_90d``: sum of the late counts;
- ``pct_customers_with_late_payment_90d``: 100 x rows with a late count above
  0 / n_customers, 2 decimals.

Rounding is half away from zero. A date without joined rows reports
``n_customers`` 0 and null for the rest.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from subsight.functions.columns import day_of, is_late, nan_to_null, percent_of, round_half_away
from subsight.operators.features import each_date
from subsight.schemas import KPI_METRICS

KPI_COLUMNS = ["as_of_date", *KPI_METRICS]

# KPI arithmetic in SQL over a joined population table ``pop`` (one row per
# joined snapshot row); ``{n}`` counts the joined rows of a group.
KPI_SELECT_SQL = """
       CAST({n} AS BIGINT) AS n_customers,
       CASE WHEN {n} > 0 THEN
           CAST((COUNT(*) FILTER (WHERE churn = 'Yes') * 20000 + {n}) // (2 * {n}) AS DOUBLE) / 100
       END AS churn_rate_pct,
       SIGN(AVG(avg_data_usage_mb_30d)) * FLOOR(ABS(AVG(avg_data_usage_mb_30d)) * 10 + 0.5) / 10
           AS avg_data_usage_mb_30d,
       SIGN(AVG(avg_voice_minutes_30d)) * FLOOR(ABS(AVG(avg_voice_minutes_30d)) * 10 + 0.5) / 10
           AS avg_voice_minutes_30d,
       CAST(SUM(late_payment_count_90d) AS BIGINT) AS total_late_payments_90d,
       CASE WHEN {n} > 0 THEN
           CAST((COUNT(*) FILTER (WHERE late_payment_count_90d > 0) * 20000 + {n})
                // (2 * {n}) AS DOUBLE) / 100
       END AS pct_customers_with_late_payment_90d
"""

KPI_SUMMARY_SQL = """
WITH f AS ({features_sql}), c AS ({customers_sql}),
pop AS (SELECT f.*, c.contract, c.churn FROM f JOIN c ON f.customer_id = c.customer_id)
SELECT DATE '{as_of}' AS as_of_date, {kpi_select}
FROM pop
"""

KPI_TREND_SQL = """
WITH f AS ({features_sql}), c AS ({customers_sql}),
pop AS (SELECT f.*, c.contract, c.churn FROM f JOIN c ON f.customer_id = c.customer_id),
dates AS (SELECT CAST(t AS DATE) AS as_of_date
          FROM range(DATE '{first}', DATE '{last}' + INTERVAL 1 DAY, INTERVAL 1 DAY) r(t))
SELECT dates.as_of_date, {kpi_select}
FROM dates LEFT JOIN pop ON pop.as_of_date = dates.as_of_date
GROUP BY dates.as_of_date
"""

KPI_BY_CONTRACT_SQL = """
WITH f AS ({features_sql}), c AS ({customers_sql}),
pop AS (SELECT f.*, c.contract, c.churn FROM f JOIN c ON f.customer_id = c.customer_id)
SELECT as_of_date, contract, {kpi_select}
FROM pop
GROUP BY as_of_date, contract
"""

KPI_LONG_SQL = """
WITH k AS ({summary_sql})
SELECT as_of_date, 1 AS position, 'n_customers' AS metric, CAST(n_customers AS DOUBLE) AS value FROM k
UNION ALL SELECT as_of_date, 2, 'churn_rate_pct', churn_rate_pct FROM k
UNION ALL SELECT as_of_date, 3, 'avg_data_usage_mb_30d', avg_data_usage_mb_30d FROM k
UNION ALL SELECT as_of_date, 4, 'avg_voice_minutes_30d', avg_voice_minutes_30d FROM k
UNION ALL SELECT as_of_date, 5, 'total_late_payments_90d', CAST(total_late_payments_90d AS DOUBLE) FROM k
UNION ALL SELECT as_of_date, 6, 'pct_customers_with_late_payment_90d', pct_customers_with_late_payment_90d FROM k
"""


def kpi_population(features: DataFrame, customers: DataFrame) -> DataFrame:
    return features.select(
        "as_of_date", "customer_id", "avg_data_usage_mb_30d", "avg_voice_minutes_30d",
        "late_payment_count_90d",
    ).join(customers.select("customer_id", "contract", "churn"), "customer_id", "inner")


def _kpi_aggregates() -> list:
    return [
        F.count(F.lit(1)).alias("_n"),
        F.count_if(F.col("churn") == F.lit("Yes")).alias("_churned"),
        F.avg("avg_data_usage_mb_30d").alias("_data"),
        F.avg("avg_voice_minutes_30d").alias("_voice"),
        F.sum("late_payment_count_90d").alias("_late"),
        F.count_if(F.col("late_payment_count_90d") > 0).alias("_late_customers"),
    ]


def _kpi_values(n: str = "_n") -> list:
    return [
        F.coalesce(F.col(n), F.lit(0)).cast("bigint").alias("n_customers"),
        percent_of("_churned", n).alias("churn_rate_pct"),
        round_half_away("_data", 1).cast("double").alias("avg_data_usage_mb_30d"),
        round_half_away("_voice", 1).cast("double").alias("avg_voice_minutes_30d"),
        F.col("_late").cast("bigint").alias("total_late_payments_90d"),
        percent_of("_late_customers", n).alias("pct_customers_with_late_payment_90d"),
    ]


def date_spine(spark: SparkSession, first: dt.date, last: dt.date, name: str = "as_of_date") -> DataFrame:
    """One row per calendar day from ``first`` to ``last``, generated in Spark."""
    return spark.range(1).select(
        F.explode(F.sequence(F.lit(first), F.lit(last))).alias(name)
    )


def kpis_by_date(
    spark: SparkSession,
    features: DataFrame,
    customers: DataFrame,
    dates: Sequence[dt.date] | tuple[dt.date, dt.date],
) -> DataFrame:
    """One KPI row per requested snapshot date, empty dates included.

    ``dates`` is either an explicit list or a (first, last) range. The
    aggregate has one row per date, so joining it to the requested dates is
    a join of two small tables.
    """
    if isinstance(dates, tuple) and len(dates) == 2 and dates[0] <= dates[1]:
        spine = date_spine(spark, dates[0], dates[1])
        wanted = F.col("as_of_date").between(F.lit(dates[0]), F.lit(dates[1]))
    else:
        days = sorted(set(dates))
        spine = spark.createDataFrame([(d,) for d in days], "as_of_date date")
        wanted = F.col("as_of_date").isin(*days)
    return _kpi_rows(spine, kpi_population(features.where(wanted), customers))


def kpi_trend(spark: SparkSession, spans: DataFrame, customers: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """One KPI row per date from ``first`` to ``last``, empty dates included.

    ``spans`` are rows of :func:`feature_spans`. They meet their customers
    first and are spread over their dates afterwards, so the join handles a
    few rows per customer instead of one per date.
    """
    population = spans.select(
        "customer_id", "first_date", "last_date", "avg_data_usage_mb_30d", "avg_voice_minutes_30d",
        "late_payment_count_90d",
    ).join(customers.select("customer_id", "churn"), "customer_id", "inner")
    return _kpi_rows(date_spine(spark, first, last), each_date(population))


def _kpi_rows(spine: DataFrame, population: DataFrame) -> DataFrame:
    aggregates = population.groupBy("as_of_date").agg(*_kpi_aggregates())
    # The aggregate holds one row per snapshot date: bounded by the date count.
    return spine.join(F.broadcast(aggregates), "as_of_date", "left").select("as_of_date", *_kpi_values())


def kpi_summary(spark: SparkSession, features: DataFrame, customers: DataFrame, as_of: dt.date) -> DataFrame:
    """The KPI row of one snapshot date.

    A global aggregate (no grouping) always yields exactly one row, which is
    the empty-snapshot rule: ``n_customers`` 0 and the rest null.
    """
    population = kpi_population(features.where(F.col("as_of_date") == F.lit(as_of)), customers)
    return population.agg(*_kpi_aggregates()).select(F.lit(as_of).alias("as_of_date"), *_kpi_values())


def kpi_by_contract(features: DataFrame, customers: DataFrame, as_of: dt.date) -> DataFrame:
    """KPIs per contract value exactly as stored; null is a group of its own."""
    population = kpi_population(features.where(F.col("as_of_date") == F.lit(as_of)), customers)
    return population.groupBy("as_of_date", "contract").agg(*_kpi_aggregates()).select(
        "as_of_date", "contract", *_kpi_values()
    )


# Tenure bands in months (lower bound, upper bound, label); null tenure is its own band.
TENURE_BANDS = [(0, 12, "0-12"), (13, 24, "13-24"), (25, 48, "25-48"), (49, None, "49+")]


def tenure_band(tenure: str = "tenure"):
    band = F.lit("unknown")
    for low, high, label in reversed(TENURE_BANDS):
        cond = F.col(tenure) >= low if high is None else F.col(tenure).between(low, high)
        band = F.when(cond, F.lit(label)).otherwise(band)
    return band


def kpi_by_tenure_band(features: DataFrame, customers: DataFrame, as_of: dt.date) -> DataFrame:
    """The snapshot KPIs per tenure band, same population and rounding as :func:`kpi_summary`."""
    population = features.where(F.col("as_of_date") == F.lit(as_of)).select(
        "as_of_date", "customer_id", "avg_data_usage_mb_30d", "avg_voice_minutes_30d", "late_payment_count_90d"
    ).join(customers.select("customer_id", "tenure", "churn"), "customer_id", "inner")
    return population.groupBy("as_of_date", tenure_band().alias("tenure_band")).agg(*_kpi_aggregates()).select(
        "as_of_date", "tenure_band", *_kpi_values()
    )


KPI_BY_TENURE_BAND_SQL = """
WITH f AS ({features_sql}), c AS ({customers_sql}),
pop AS (
    SELECT f.*, c.churn,
           CASE WHEN c.tenure BETWEEN 0 AND 12 THEN '0-12' WHEN c.tenure BETWEEN 13 AND 24 THEN '13-24'
                WHEN c.tenure BETWEEN 25 AND 48 THEN '25-48' WHEN c.tenure >= 49 THEN '49+'
                ELSE 'unknown' END AS tenure_band
    FROM f JOIN c ON f.customer_id = c.customer_id
)
SELECT as_of_date, tenure_band, {kpi_select}
FROM pop
GROUP BY as_of_date, tenure_band
"""


def kpi_long(kpis: DataFrame) -> DataFrame:
    """Each KPI row as six (position, metric, value) rows; nulls stay null."""
    entries = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(position).alias("position"),
                    F.lit(metric).alias("metric"),
                    F.col(metric).cast("double").alias("value"),
                )
                for position, metric in enumerate(KPI_METRICS, start=1)
            ]
        )
    ).alias("e")
    return kpis.select("as_of_date", entries).select(
        "as_of_date", F.col("e.position").cast("int").alias("position"), "e.metric", "e.value"
    )


def payment_delay_by_method(usage: DataFrame, customers: DataFrame, as_of: dt.date) -> DataFrame:
    """Billing behaviour per payment method and contract over the 91 days up to ``as_of``.

    Billing rows are first summed per customer (partial aggregation, so a
    pooled account crosses the shuffle as one row per task), then joined to
    the export on exact id (an id on k export rows counts k times) and summed
    per (payment_method, contract) as stored; null is a group of its own.
    """
    day = day_of("event_date")
    start = as_of - dt.timedelta(days=90)
    dtp = nan_to_null("days_to_pay")
    per_customer = (
        usage.where(
            F.col("customer_id").isNotNull() & F.col("is_billing_event") & day.between(F.lit(start), F.lit(as_of))
        )
        .groupBy("customer_id")
        .agg(
            F.count(F.lit(1)).alias("_bills"),
            F.sum(dtp).alias("_dtp_sum"),
            F.count(dtp).alias("_dtp_n"),
            F.count_if(is_late("days_to_pay")).alias("_late"),
        )
    )
    joined = per_customer.join(customers.select("customer_id", "payment_method", "contract"), "customer_id", "inner")
    return joined.groupBy("payment_method", "contract").agg(
        F.countDistinct("customer_id").alias("customers"),
        F.sum("_bills").alias("billing_rows"),
        F.sum("_dtp_sum").alias("_sum"),
        F.sum("_dtp_n").alias("_n"),
        F.sum("_late").alias("late_bills"),
    ).select(
        F.lit(as_of).alias("as_of_date"),
        "payment_method",
        "contract",
        F.col("customers").cast("bigint").alias("customers"),
        F.col("billing_rows").cast("bigint").alias("billing_rows"),
        F.when(F.col("_n") > 0, F.col("_sum") / F.col("_n")).alias("avg_days_to_pay"),
        F.col("late_bills").cast("bigint").alias("late_bills"),
        percent_of("late_bills", "billing_rows").alias("late_bill_pct"),
    )


PAYMENT_DELAY_BY_METHOD_SQL = """
WITH b AS (
    SELECT customer_id, COUNT(*) AS bills,
           SUM(CASE WHEN isfinite(days_to_pay) OR isinf(days_to_pay) THEN days_to_pay END) AS dtp_sum,
           COUNT(CASE WHEN isfinite(days_to_pay) OR isinf(days_to_pay) THEN days_to_pay END) AS dtp_n,
           COUNT(*) FILTER (WHERE (CASE WHEN isfinite(days_to_pay) OR isinf(days_to_pay) THEN days_to_pay END) > 14)
               AS late
    FROM usage_events
    WHERE customer_id IS NOT NULL AND is_billing_event
      AND CAST(event_date AS DATE) BETWEEN DATE '{as_of}' - INTERVAL 90 DAY AND DATE '{as_of}'
    GROUP BY customer_id
),
j AS (SELECT b.*, c.payment_method, c.contract FROM b JOIN ({customers_sql}) c ON b.customer_id = c.customer_id),
g AS (
    SELECT payment_method, contract, COUNT(DISTINCT customer_id) AS customers, SUM(bills) AS billing_rows,
           SUM(dtp_sum) AS s, SUM(dtp_n) AS n, SUM(late) AS late_bills
    FROM j GROUP BY payment_method, contract
)
SELECT DATE '{as_of}' AS as_of_date, payment_method, contract, CAST(customers AS BIGINT) AS customers,
       CAST(billing_rows AS BIGINT) AS billing_rows, CASE WHEN n > 0 THEN s / n END AS avg_days_to_pay,
       CAST(late_bills AS BIGINT) AS late_bills,
       CASE WHEN billing_rows > 0 THEN CAST((late_bills * 20000 + billing_rows) // (2 * billing_rows) AS DOUBLE) / 100
       END AS late_bill_pct
FROM g
"""


def churn_survival_curve(customers: DataFrame) -> DataFrame:
    """Share of customers still subscribed after each month of tenure, per contract as stored.

    The Kaplan-Meier estimate: customers who have not churned count only up to their present tenure.
    Rows are counted per contract and tenure first, so the windows order months, not customers.
    """
    months = (
        customers.where("tenure is not null")
        .groupBy("contract", "tenure")
        .agg(F.count(F.lit(1)).alias("_rows"), F.count_if(F.col("churn") == "Yes").alias("churned"))
    )
    by_tenure = Window.partitionBy("contract").orderBy("tenure")
    and_longer = by_tenure.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    so_far = by_tenure.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return months.withColumn("at_risk", F.sum("_rows").over(and_longer)).select(
        "contract",
        "tenure",
        "at_risk",
        "churned",
        F.product(1 - F.col("churned") / F.col("at_risk")).over(so_far).alias("survival"),
    )


# ``customers_sql`` is the conformed export.
CHURN_SURVIVAL_CURVE_SQL = """
SELECT contract, tenure, at_risk, churned,
       PRODUCT(1 - churned / CAST(at_risk AS DOUBLE)) OVER (PARTITION BY contract ORDER BY tenure) AS survival
FROM (
    SELECT contract, tenure, COUNT(*) FILTER (WHERE churn = 'Yes') AS churned,
           CAST(SUM(COUNT(*)) OVER (PARTITION BY contract ORDER BY tenure DESC) AS BIGINT) AS at_risk
    FROM ({customers_sql}) c
    WHERE tenure IS NOT NULL
    GROUP BY contract, tenure
) months
"""
