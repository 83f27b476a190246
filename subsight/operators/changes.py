"""Compare two versions of the customer features: week against week, final against known in time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from subsight.functions.ranking import top_share_bounds
from subsight.schemas import CUSTOMER_DAILY_FEATURES, FEATURE_VALUE_COLUMNS
from subsight.session import cut_lineage

# A customer moved most if at most this share of all changes is as large.
MOST_MOVED_PERCENT = 1


def _finite(c: str | Column) -> Column:
    value = F.col(c) if isinstance(c, str) else c
    return F.when(F.abs(value) < float("inf"), value)


def feature_snapshot_diff(now: DataFrame, before: DataFrame, checkpoint_root: str) -> DataFrame:
    """Change of every feature per customer between two snapshots, and who moved most.

    Customers found in one snapshot only are listed as 'new' or 'gone'. ``moved_most`` compares a
    customer's change with all changes of the feature, by bounds that cost one pass over the
    changes; these are therefore stored once under ``checkpoint_root``.
    """
    types = {f.name: f.dataType for f in CUSTOMER_DAILY_FEATURES.fields}
    joined = now.alias("now").join(before.alias("before"), "customer_id", "full")
    presence = F.when(F.col("before.as_of_date").isNull(), "new").when(F.col("now.as_of_date").isNull(), "gone")
    # Adding zero turns a rounded -0.0 into 0.0.
    changes = [
        (F.round(_finite(f"now.{c}") - _finite(f"before.{c}"), 6) + F.lit(0)).cast(types[c]).alias(f"{c}_change")
        for c in FEATURE_VALUE_COLUMNS
    ]
    diff = cut_lineage(joined.select("customer_id", presence.otherwise("both").alias("presence"), *changes), checkpoint_root)
    moved = F.lit(False)
    for column, bound in top_share_bounds(diff, diff.columns[2:], MOST_MOVED_PERCENT).items():
        moved = moved | F.coalesce(F.abs(column) >= F.lit(bound), F.lit(False))
    return diff.withColumn("moved_most", moved)


# ``now_sql`` and ``before_sql`` are the features at the two dates; one {changes} item per feature.
FEATURE_SNAPSHOT_DIFF_SQL = """
WITH diff AS (
    SELECT COALESCE(n.customer_id, b.customer_id) AS customer_id,
           CASE WHEN b.as_of_date IS NULL THEN 'new' WHEN n.as_of_date IS NULL THEN 'gone' ELSE 'both' END AS presence,
           {changes}
    FROM ({now_sql}) n FULL JOIN ({before_sql}) b ON n.customer_id = b.customer_id
)
SELECT *, {moved} AS moved_most FROM diff
"""


def feature_snapshot_diff_sql(now_sql: str, before_sql: str) -> str:
    finite = "CASE WHEN isfinite(CAST({0} AS DOUBLE)) THEN {0} END"
    changes = [
        f"ROUND({finite.format('n.' + c)} - {finite.format('b.' + c)}, 6) AS {c}_change" for c in FEATURE_VALUE_COLUMNS
    ]
    moved = [
        f"COALESCE({c}_change <> 0 AND 100 * COUNT({c}_change) OVER (ORDER BY ABS({c}_change) DESC NULLS LAST)"
        f" <= {MOST_MOVED_PERCENT} * COUNT({c}_change) OVER (), FALSE)"
        for c in FEATURE_VALUE_COLUMNS
    ]
    return FEATURE_SNAPSHOT_DIFF_SQL.format(
        changes=", ".join(changes), moved=" OR ".join(moved), now_sql=now_sql, before_sql=before_sql
    )


def feature_leakage(final: DataFrame, known: DataFrame) -> DataFrame:
    """Per feature, how far its final values differ from those known when the date was scored.

    A customer who was unknown then has null for every known feature. Both sides are grouped by
    customer already, so the join moves no row.
    """
    joined = final.alias("final").join(known.alias("known"), "customer_id", "left")
    figures = []
    for c in FEATURE_VALUE_COLUMNS:
        same = F.round(f"final.{c}", 6).eqNullSafe(F.round(f"known.{c}", 6))
        figures += [
            F.count_if(~same).alias(f"{c}_changed"),
            F.avg(f"final.{c}").alias(f"{c}_final"),
            F.avg(f"known.{c}").alias(f"{c}_known"),
        ]
    one_row = joined.agg(F.count(F.lit(1)).alias("customers"), *figures)
    features = [
        F.struct(
            F.lit(c).alias("feature_name"),
            F.col("customers"),
            F.col(f"{c}_changed").alias("changed_customers"),
            F.col(f"{c}_final").alias("mean_final"),
            F.col(f"{c}_known").alias("mean_known"),
        )
        for c in FEATURE_VALUE_COLUMNS
    ]
    return one_row.select(F.inline(F.array(*features)))


def feature_leakage_sql(final_sql: str, known_sql: str) -> str:
    """SQL for all features, from the final and the known features."""
    return " UNION ALL ".join(
        f"""
SELECT '{c}' AS feature_name, COUNT(*) AS customers,
       COUNT(*) FILTER (WHERE ROUND(f.{c}, 6) IS DISTINCT FROM ROUND(k.{c}, 6)) AS changed_customers,
       AVG(f.{c}) AS mean_final, AVG(k.{c}) AS mean_known
FROM ({final_sql}) f LEFT JOIN ({known_sql}) k ON f.customer_id = k.customer_id"""
        for c in FEATURE_VALUE_COLUMNS
    )
