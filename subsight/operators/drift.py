"""Feature drift across snapshot dates.

Per snapshot date and feature: customers with a snapshot row, non-null
values, mean, approximate median and 90th percentile, and the change of the
mean against the snapshot seven days earlier. A sudden jump flags a broken
feed load before a model is retrained on it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from subsight.schemas import FEATURE_VALUE_COLUMNS

QUANTILE_ACCURACY = 10_000


def feature_drift_by_date(features: DataFrame, lag_days: int = 7) -> DataFrame:
    """Distribution summary of each feature per ``as_of_date`` of a multi-date snapshot frame."""
    long = features.select(
        "as_of_date",
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(name).alias("feature_name"), F.col(name).cast("double").alias("value"))
                    for name in FEATURE_VALUE_COLUMNS
                ]
            )
        ).alias("f"),
    ).select("as_of_date", "f.feature_name", "f.value")
    summary = long.groupBy("as_of_date", "feature_name").agg(
        F.count(F.lit(1)).alias("customers"),
        F.count("value").alias("non_null"),
        F.avg("value").alias("mean"),
        F.percentile_approx("value", [0.5, 0.9], QUANTILE_ACCURACY).alias("_q"),
    )
    # One row per (date, feature): the window holds one feature's dates.
    earlier = Window.partitionBy("feature_name").orderBy(F.datediff("as_of_date", F.lit("1970-01-01"))).rangeBetween(
        -lag_days, -lag_days
    )
    return summary.select(
        "as_of_date",
        "feature_name",
        F.col("customers").cast("bigint").alias("customers"),
        F.col("non_null").cast("bigint").alias("non_null"),
        "mean",
        F.col("_q")[0].alias("p50"),
        F.col("_q")[1].alias("p90"),
        (F.col("mean") - F.first("mean").over(earlier)).alias("mean_change_7d"),
    )
