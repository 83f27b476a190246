"""Risk models: fit, score, evaluate and explain gradient-boosted tree classifiers.

One independent binary model per label (churn, late payment). Each model is
an MLlib pipeline: the two categoricals are indexed and one-hot encoded with
the categories seen in its training part (unseen values and nulls encode as
all zeros), assembled with the nine numeric features (a NaN is filled with
the training part's median), and fed to a gradient-boosted tree classifier. All metrics use the holdout only:

- AUC: exact rank statistic, ties count one half (:func:`grouped_auc`);
- Brier score: mean squared difference of probability and label;
- permutation importance: mean holdout AUC lost when one raw input column is
  permuted among holdout rows, over seeded repeats (may be negative).
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import Imputer, OneHotEncoder, SQLTransformer, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from subsight.functions.ranking import bucketed_rank, grouped_auc, keyed_hash
from subsight.schemas import CATEGORICAL_FEATURES, EXACT_ROW_KEYS, MODEL_INPUTS, NUMERIC_FEATURES


@dataclass(frozen=True)
class BoostingParams:
    """Tree-boosting settings.

    Training rows are dealt to one task per ``rows_per_task``. The number of tasks depends on the number
    of rows alone, as MLlib samples its split points task by task: the same input gives the same trees.
    """

    max_iter: int = 100
    max_depth: int = 5
    step_size: float = 0.1
    min_instances_per_node: int = 20
    max_bins: int = 255
    rows_per_task: int = 20_000


# Means of usage are rounded for the models, so that the order in which Spark adds never shows.
ROUNDED_FEATURES = ["avg_data_usage_mb_30d", "avg_voice_minutes_30d", "avg_days_to_pay_90d"]


def row_keys(df: DataFrame) -> list[str]:
    """Columns that identify a row exactly; all columns if the frame has no customer id."""
    return [c for c in EXACT_ROW_KEYS if c in df.columns] if "customer_id" in df.columns else df.columns


def build_pipeline(label_col: str, seed: int, params: BoostingParams = BoostingParams()) -> Pipeline:
    indexed = [f"{c}__index" for c in CATEGORICAL_FEATURES]
    encoded = [f"{c}__onehot" for c in CATEGORICAL_FEATURES]
    indexer = StringIndexer(
        inputCols=CATEGORICAL_FEATURES,
        outputCols=indexed,
        handleInvalid="keep",
        stringOrderType="alphabetAsc",
    )
    # The indexer gives nulls and unseen values one last index, which the encoder drops: all zeros.
    encoder = OneHotEncoder(inputCols=indexed, outputCols=encoded, dropLast=True)
    # NaN is a value of the training frame (only nulls are dropped) but tree models reject it:
    # it is read as missing and filled with the training part's median.
    rounded = ", ".join(f"round({c}, 6) AS {c}__rounded" for c in ROUNDED_FEATURES)
    rounder = SQLTransformer(statement=f"SELECT *, {rounded} FROM __THIS__")
    filled = [f"{c}__filled" for c in NUMERIC_FEATURES]
    numeric = [f"{c}__rounded" if c in ROUNDED_FEATURES else c for c in NUMERIC_FEATURES]
    imputer = Imputer(inputCols=numeric, outputCols=filled, strategy="median")
    assembler = VectorAssembler(inputCols=filled + encoded, outputCol="features")
    classifier = GBTClassifier(
        labelCol=label_col,
        featuresCol="features",
        maxIter=params.max_iter,
        maxDepth=params.max_depth,
        stepSize=params.step_size,
        minInstancesPerNode=params.min_instances_per_node,
        maxBins=params.max_bins,
        seed=seed,
    )
    return Pipeline(stages=[indexer, encoder, rounder, imputer, assembler, classifier])


def fit_model(train: DataFrame, label_col: str, seed: int, params: BoostingParams = BoostingParams()) -> PipelineModel:
    """Fit the pipeline on the training part (the encoder sees only these rows).

    Rows are put into partitions and an order that depend on the rows alone, so the fitted trees
    don't depend on how the input was stored.
    """
    keys = row_keys(train)
    ordered = train.repartition(1 + train.count() // params.rows_per_task, *keys).sortWithinPartitions(*keys)
    prepared = ordered.select(*MODEL_INPUTS, F.col(label_col).cast("double").alias(label_col))
    return build_pipeline(label_col, seed, params).fit(prepared)


def positive_probability(model: PipelineModel, rows: DataFrame, out_col: str = "probability_1") -> DataFrame:
    """``rows`` with the model's class-1 probability appended (intermediate columns dropped)."""
    keep = rows.columns
    scored = model.transform(rows)
    return scored.select(*keep, vector_to_array("probability")[1].alias(out_col))


def evaluate(scored: DataFrame, label_col: str, prob_col: str = "probability_1") -> dict:
    """Holdout AUC and Brier score of scored rows."""
    auc = grouped_auc(scored.withColumn("_g", F.lit(0)), ["_g"], prob_col, label_col).first()
    brier = scored.agg(F.avg(F.pow(F.col(prob_col) - F.col(label_col).cast("double"), 2))).first()[0]
    return {"auc": None if auc is None else auc["auc"], "brier_score": brier}


def permutation_importance(
    model: PipelineModel,
    holdout: DataFrame,
    label_col: str,
    baseline_auc: float,
    seed: int,
    repeats: int = 5,
    inputs: Sequence[str] = MODEL_INPUTS,
    materialize: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Mean and standard deviation of the holdout AUC drop when each input is permuted.

    Every holdout row gets a base rank (hash of seed and row) and, per repeat,
    a permuted rank (hash of seed, repeat and row); in repeat r the row with
    permuted rank j takes its values from the row with base rank j. One join
    pairs receivers with donors for all repeats; then one variant per input
    column swaps only that column, and all variants are scored in one pass
    and evaluated with a grouped AUC. ``materialize`` (for example a
    checkpoint) is applied to the scored variants, which the AUC reads more
    than once.
    """
    cols = list(inputs)
    keys = row_keys(holdout)
    base = bucketed_rank(
        holdout.select(*dict.fromkeys([*cols, label_col, *keys])).withColumn("_h", keyed_hash(seed, "permutation-base", *keys)),
        [],
        "_h",
        tiebreak_cols=keys,
        rank_col="_slot",
    )
    donors = base.select("_slot", *[F.col(c).alias(f"_donor_{c}") for c in cols])
    receivers = base.drop("_h", "_slot").withColumn(
        "_repeat", F.explode(F.sequence(F.lit(0), F.lit(repeats - 1)))
    )
    receivers = bucketed_rank(
        receivers.withColumn("_ph", keyed_hash(seed, "permutation", F.col("_repeat"), *keys)),
        ["_repeat"],
        "_ph",
        tiebreak_cols=keys,
        rank_col="_slot",
    )
    paired = receivers.join(donors, "_slot", "inner")
    variants = paired.select(
        "_repeat",
        label_col,
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(name).alias("feature_name"),
                        *[F.col(f"_donor_{c}" if c == name else c).alias(c) for c in cols],
                    )
                    for name in cols
                ]
            )
        ).alias("v"),
    ).select("_repeat", label_col, "v.*")
    scored = positive_probability(model, variants)
    if materialize is not None:
        scored = materialize(scored)
    aucs = grouped_auc(scored, ["feature_name", "_repeat"], "probability_1", label_col)
    drops = aucs.withColumn("_drop", F.lit(baseline_auc) - F.col("auc"))
    order = {name: i for i, name in enumerate(cols)}
    position = F.create_map(*[x for name in cols for x in (F.lit(name), F.lit(order[name]))])
    return drops.groupBy("feature_name").agg(
        F.avg("_drop").alias("importance"),
        F.stddev_pop("_drop").alias("importance_std"),
    ).withColumn("position", position[F.col("feature_name")])


def top_features(importances: DataFrame, k: int = 5) -> DataFrame:
    """The k largest importances per label; ties keep the model input order.

    ``importances`` has (label, feature_name, importance, position); the
    window holds one label's eleven rows.
    """
    order = Window.partitionBy("label").orderBy(F.desc("importance"), F.asc("position"))
    return (
        importances.withColumn("rank", F.row_number().over(order).cast("int"))
        .where(F.col("rank") <= k)
        .select("label", "rank", "feature_name", "importance")
    )


def calibration_bins(scores: DataFrame, bins: int = 10) -> DataFrame:
    """Reliability table: per label and probability bin, rows, mean probability and observed rate."""
    b = F.least(F.floor(F.col("probability") * bins).cast("int"), F.lit(bins - 1))
    return scores.groupBy(F.col("label_name").alias("label"), b.alias("bin")).agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.avg("probability").alias("mean_predicted"),
        F.avg(F.col("label_value").cast("double")).alias("observed_rate"),
    )


def threshold_curve(scores: DataFrame, labels: Sequence[str]) -> DataFrame:
    """Rows flagged and caught by each model at every decision threshold from 0 to 100 percent.

    Scores are counted per label and highest threshold they reach; the running sums then go over
    101 rows a label.
    """
    p, percent = F.col("probability"), F.floor(F.col("probability") * 100)
    # The product may round across a threshold; the comparison with its neighbours decides.
    highest = percent + (p >= (percent + 1) / 100).cast("int") - (p < percent / 100).cast("int")
    reached = scores.groupBy("label_name", highest.cast("int").alias("threshold_pct")).agg(
        F.count(F.lit(1)).alias("_rows"), F.count_if(F.col("label_value") == 1).alias("_positive")
    )
    thresholds = scores.sparkSession.range(101).select(
        F.explode(F.array(*map(F.lit, labels))).alias("label_name"), F.col("id").cast("int").alias("threshold_pct")
    )
    of_label = Window.partitionBy("label_name")
    and_above = of_label.orderBy(F.desc("threshold_pct")).rowsBetween(Window.unboundedPreceding, 0)
    return (
        thresholds.join(reached, ["label_name", "threshold_pct"], "left")
        .withColumn("flagged", F.coalesce(F.sum("_rows").over(and_above), F.lit(0)))
        .withColumn("caught", F.coalesce(F.sum("_positive").over(and_above), F.lit(0)))
        .select(
            "label_name",
            "threshold_pct",
            "flagged",
            "caught",
            F.try_divide("caught", "flagged").alias("precision"),
            F.try_divide("caught", F.sum("_positive").over(of_label)).alias("recall"),
        )
    )


def with_calibration(model: PipelineModel, rows: DataFrame, label_col: str) -> PipelineModel:
    """The model with one more stage: a non-decreasing map from its probability to a calibrated one.

    The map (isotonic regression) is learned from ``rows``, which must not be those of the fit.
    """
    scored = model.transform(rows.select(*MODEL_INPUTS, F.col(label_col).cast("double").alias(label_col)))
    isotonic = IsotonicRegression(
        featuresCol="probability", featureIndex=1, labelCol=label_col, predictionCol="calibrated_probability"
    )
    return PipelineModel([*model.stages, isotonic.fit(scored)])


def calibrated_probability(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """``rows`` with the class-1 probability of a calibrated model before and after its calibration."""
    calibrated = F.greatest(F.least("calibrated_probability", F.lit(1.0)), F.lit(0.0)).alias("calibrated_probability")
    return model.transform(rows).select(*rows.columns, vector_to_array("probability")[1].alias("probability_1"), calibrated)
