"""Training-set and risk-model jobs."""

from __future__ import annotations

import dataclasses
import datetime as dt
import hashlib
import uuid
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from subsight import schemas
from subsight.operators import labels, training
from subsight.operators.conform import conform_customers
from subsight.operators.features import trailing_features, trailing_features_range
from subsight.operators.models import (
    ROUNDED_FEATURES,
    BoostingParams,
    calibration_bins,
    evaluate,
    fit_model,
    permutation_importance,
    positive_probability,
    row_keys,
    threshold_curve,
    top_features,
)
from subsight.operators.splits import split_by_label, stratified_split_with_sizes
from subsight.plans.settings import DEFAULTS, JobSettings
from subsight.schemas import CATEGORICAL_FEATURES, FEATURE_VALUE_COLUMNS, LABELS, MODEL_INPUTS, NUMERIC_FEATURES
from subsight.session import cut_lineage, warehouse_root
from subsight.sources.tables import read_subscribers, read_usage_events
from subsight.sources.warehouse import Warehouse


def training_rows_at(spark: SparkSession, tables_dir: str, settings: JobSettings = DEFAULTS) -> DataFrame:
    """Joined training rows at the snapshot date, before the complete-case filter."""
    usage = read_usage_events(spark, tables_dir)
    customers = conform_customers(read_subscribers(spark, tables_dir))
    features = trailing_features(usage, settings.as_of)
    late = labels.forward_late_labels(usage, settings.as_of, settings.horizon_days)
    return training.training_rows(features, customers, late)


def training_frame_from_snapshots(
    spark: SparkSession, warehouse: Warehouse, as_of: dt.date, horizon_days: int = 30
) -> DataFrame:
    """Training frame from the warehouse: the stored snapshot of ``as_of``, raw_customers, and
    labels from raw_usage_events (whose day folders limit the label scan to the horizon)."""
    features = warehouse.read_features(spark).where(F.col("as_of_date") == F.lit(as_of))
    customers = warehouse.read(spark, "raw_customers", schemas.RAW_CUSTOMERS)
    columns = [f.name for f in schemas.RAW_USAGE_EVENTS.fields]
    usage = warehouse.read(spark, "raw_usage_events", schemas.RAW_USAGE_EVENTS).select(*columns)
    late = labels.forward_late_labels(usage, as_of, horizon_days)
    return training.training_frame(features, customers, late)


def run_forward_late_labels(spark: SparkSession, tables_dir: str, settings: JobSettings = DEFAULTS) -> DataFrame:
    """Per customer, whether a bill in the horizon after the snapshot date was paid late."""
    return labels.forward_late_labels(read_usage_events(spark, tables_dir), settings.as_of, settings.horizon_days)


def run_training_frame(spark: SparkSession, tables_dir: str, settings: JobSettings = DEFAULTS) -> DataFrame:
    """One complete-case training row per joined customer row at the snapshot date."""
    return training.complete_cases(training_rows_at(spark, tables_dir, settings))


def run_late_label_horizon_curve(
    spark: SparkSession, tables_dir: str, settings: JobSettings = DEFAULTS
) -> DataFrame:
    """Customers paying some bill late within each horizon after the snapshot date."""
    return labels.late_label_horizon_curve(
        spark, read_usage_events(spark, tables_dir), settings.as_of, settings.max_horizon_days
    )


def run_complete_case_report(spark: SparkSession, tables_dir: str, settings: JobSettings = DEFAULTS) -> DataFrame:
    """How many training rows each numeric feature's nulls remove."""
    return training.complete_case_report(training_rows_at(spark, tables_dir, settings))


def run_label_balance(spark: SparkSession, tables_dir: str, settings: JobSettings = DEFAULTS) -> DataFrame:
    """Class balance of both labels and the Brier score of a constant predictor."""
    return training.label_balance(run_training_frame(spark, tables_dir, settings))


def run_feature_auc_screen(spark: SparkSession, tables_dir: str, settings: JobSettings = DEFAULTS) -> DataFrame:
    """Single-feature AUC of every numeric feature against both labels."""
    return training.feature_auc_screen(run_training_frame(spark, tables_dir, settings))


# ---------------------------------------------------------------------------------
# Risk models
# ---------------------------------------------------------------------------------


@dataclass
class LabelModel:
    """One fitted risk model with its split, holdout scores and metrics."""

    label: str
    model: PipelineModel
    n_train: int
    n_holdout: int
    holdout_scores: DataFrame
    auc: float | None
    brier_score: float | None
    importances: list[tuple[str, float, float]]
    # Where the warehouse keeps the model; None if it is not saved.
    table: str | None = None


@dataclass
class RiskModels:
    as_of: dt.date
    models: dict[str, LabelModel]


STORED_METRICS = (
    "saved_at timestamp, n_train long, n_holdout long, auc double, brier_score double, "
    "importances array<struct<feature_name: string, importance: double, importance_std: double>>"
)


def save_model(spark: SparkSession, fitted: LabelModel, path: str) -> None:
    """Publish a model with its holdout scores under ``path``.

    Every save has a folder of its own, which nothing changes afterwards. The record of its metrics comes
    last and publishes it, so runs that save the same model at once don't disturb each other or a reader.
    """
    folder = str(uuid.uuid4())
    fitted.model.save(f"{path}/saves/{folder}/pipeline")
    fitted.holdout_scores.write.parquet(f"{path}/saves/{folder}/holdout_scores")
    now = dt.datetime.now(dt.timezone.utc)
    row = (now, fitted.n_train, fitted.n_holdout, fitted.auc, fitted.brier_score, fitted.importances)
    # Spark's writers to one folder disturb each other, so the record has its own as well.
    spark.createDataFrame([row], STORED_METRICS).coalesce(1).write.parquet(f"{path}/published/folder={folder}")


def load_model(spark: SparkSession, label: str, path: str) -> LabelModel | None:
    """The model published first under ``path``, or None when there is none."""
    try:
        metrics = spark.read.schema(f"{STORED_METRICS}, folder string").parquet(f"{path}/published").orderBy("saved_at", "folder").first()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        metrics = None
    if metrics is None:
        return None
    saved = f"{path}/saves/{metrics['folder']}"
    return LabelModel(
        label=label,
        model=PipelineModel.load(f"{saved}/pipeline"),
        n_train=metrics["n_train"],
        n_holdout=metrics["n_holdout"],
        holdout_scores=spark.read.parquet(f"{saved}/holdout_scores"),
        auc=metrics["auc"],
        brier_score=metrics["brier_score"],
        importances=[tuple(x) for x in metrics["importances"]],
    )


def train_label_model(
    spark: SparkSession,
    frame: DataFrame,
    label: str,
    seed: int,
    holdout_share: float,
    repeats: int,
    params: BoostingParams,
    root: str,
    with_importance: bool,
) -> LabelModel:
    """Split, fit, score and explain the model of one label."""
    split, n_train, n_holdout = stratified_split_with_sizes(
        spark, frame, label, seed, holdout_share, row_keys(frame)
    )
    split = cut_lineage(split, root)
    holdout = split.where(F.col("is_holdout"))
    model = fit_model(split.where(~F.col("is_holdout")), label, seed, params)
    scored = cut_lineage(positive_probability(model, holdout.select("customer_id", *MODEL_INPUTS, label)), root)
    metrics = evaluate(scored, label)
    importances: list[tuple[str, float, float]] = []
    if with_importance and metrics["auc"] is not None:
        ranked = permutation_importance(
            model, holdout, label, metrics["auc"], seed, repeats, materialize=lambda df: cut_lineage(df, root)
        ).orderBy("position")
        importances = [
            (r["feature_name"], float(r["importance"]), float(r["importance_std"])) for r in ranked.collect()
        ]
    return LabelModel(
        label=label,
        model=model,
        n_train=n_train,
        n_holdout=n_holdout,
        holdout_scores=scored.select(
            F.lit(label).alias("label_name"),
            "customer_id",
            F.col(label).cast("int").alias("label_value"),
            F.col("probability_1").alias("probability"),
        ),
        auc=metrics["auc"],
        brier_score=metrics["brier_score"],
        importances=importances,
    )


def train_risk_models(
    spark: SparkSession,
    frame: DataFrame,
    as_of: dt.date,
    seed: int,
    holdout_share: float = 0.2,
    repeats: int = 5,
    params: BoostingParams = BoostingParams(),
    warehouse: Warehouse | None = None,
    with_importance: bool = True,
    concurrent: bool = True,
) -> RiskModels:
    """One independent model per label, each with its own split: fitted, or loaded if saved before.

    With a warehouse, models are saved under their training date and a version that covers the
    training rows and every setting, so a later application scores without training, and changed
    data never returns old models. The training frame, each split and the scores are checkpointed
    once, because every later action must see the same rows. The labels share nothing after the
    frame, so their jobs are submitted from one driver thread per label. Permutation importance
    (55 scored copies of the holdout) is skipped when ``with_importance`` is false.
    """
    root = warehouse.root if warehouse else warehouse_root(spark)
    frame = cut_lineage(frame, root)
    settings = (seed, holdout_share, repeats, params)

    def one(label: str) -> LabelModel:
        if warehouse is None:
            return train_label_model(spark, frame, label, seed, holdout_share, repeats, params, root, with_importance)
        plain = f"models/{label}/as_of_date={as_of.isoformat()}/version={version}"
        explained = f"{plain}-explained"
        for table in [explained] if with_importance else [explained, plain]:
            found = load_model(spark, label, warehouse.path(table))
            if found is not None:
                return dataclasses.replace(found, table=table)
        found = train_label_model(spark, frame, label, seed, holdout_share, repeats, params, root, with_importance)
        save_model(spark, found, warehouse.path(table))
        return dataclasses.replace(found, table=table)

    version = frame_version(frame, settings)
    if concurrent:
        with ThreadPoolExecutor(max_workers=len(LABELS)) as pool:
            fitted = list(pool.map(one, LABELS))
    else:
        fitted = [one(label) for label in LABELS]
    return RiskModels(as_of=as_of, models={m.label: m for m in fitted})


def frame_version(frame: DataFrame, settings: tuple) -> str:
    """A name for the rows of a training frame, in any order, and the settings of a training run."""
    values = [F.round(c, 3) if c in ROUNDED_FEATURES else F.col(c) for c in frame.columns]
    rows = frame.agg(F.count(F.lit(1)), F.sum(F.xxhash64(*values).cast("decimal(38,0)"))).first()
    return hashlib.sha256(repr((tuple(rows), frame.columns, settings)).encode()).hexdigest()[:16]


def trained_models(
    spark: SparkSession,
    tables_dir: str,
    settings: JobSettings = DEFAULTS,
    with_importance: bool = True,
    params: BoostingParams = BoostingParams(),
) -> RiskModels:
    """The risk models of a source folder and settings: saved ones if its training rows are unchanged."""
    return train_risk_models(
        spark,
        run_training_frame(spark, tables_dir, settings),
        settings.as_of,
        settings.seed,
        settings.holdout_share,
        settings.importance_repeats,
        params,
        warehouse=Warehouse.for_source(spark, tables_dir),
        with_importance=with_importance,
    )


METRICS_SCHEMA = (
    "label string, auc double, brier_score double, n_train bigint, n_holdout bigint, "
    "feature_importances map<string,double>"
)


def metrics_frame(spark: SparkSession, trained: RiskModels) -> DataFrame:
    rows = [
        (
            m.label,
            m.auc,
            m.brier_score,
            m.n_train,
            m.n_holdout,
            {name: value for name, value, _ in m.importances},
        )
        for m in trained.models.values()
    ]
    return spark.createDataFrame(rows, METRICS_SCHEMA)


def run_stratified_holdout_split(
    spark: SparkSession, tables_dir: str, settings: JobSettings = DEFAULTS
) -> DataFrame:
    """Every training row once per label, with its seeded, stratified holdout flag."""
    frame = cut_lineage(run_training_frame(spark, tables_dir, settings), warehouse_root(spark, tables_dir))
    return split_by_label(spark, frame, LABELS, settings.seed, settings.holdout_share)


def run_train_risk_models(spark: SparkSession, tables_dir: str, settings: JobSettings = DEFAULTS) -> DataFrame:
    """Fit and evaluate the churn and late-payment models; one metrics row per label."""
    return metrics_frame(spark, trained_models(spark, tables_dir, settings))


def run_holdout_scores(spark: SparkSession, tables_dir: str, settings: JobSettings = DEFAULTS) -> DataFrame:
    """Class-1 probabilities of each model for its own holdout rows."""
    trained = trained_models(spark, tables_dir, settings)
    parts = [m.holdout_scores for m in trained.models.values()]
    return parts[0].unionByName(parts[1])


def run_permutation_importance(
    spark: SparkSession, tables_dir: str, settings: JobSettings = DEFAULTS
) -> DataFrame:
    """Holdout AUC lost per shuffled input column, per model."""
    trained = trained_models(spark, tables_dir, settings)
    rows = [(m.label, name, imp, std) for m in trained.models.values() for name, imp, std in m.importances]
    return spark.createDataFrame(rows, "label string, feature_name string, importance double, importance_std double")


def run_top_features(spark: SparkSession, tables_dir: str, settings: JobSettings = DEFAULTS) -> DataFrame:
    """The five most important input columns of each model."""
    trained = trained_models(spark, tables_dir, settings)
    rows = [
        (m.label, name, imp, position)
        for m in trained.models.values()
        for position, (name, imp, _) in enumerate(m.importances)
    ]
    table = spark.createDataFrame(rows, "label string, feature_name string, importance double, position int")
    return top_features(table, 5)


def run_calibration_bins(spark: SparkSession, tables_dir: str, settings: JobSettings = DEFAULTS) -> DataFrame:
    """Reliability table of each model on its holdout."""
    return calibration_bins(run_holdout_scores(spark, tables_dir, settings))


def run_risk_threshold_curve(spark: SparkSession, tables_dir: str, settings: JobSettings = DEFAULTS) -> DataFrame:
    """What each model catches on its holdout, and how often it errs, at every decision threshold."""
    return threshold_curve(run_holdout_scores(spark, tables_dir, settings), LABELS)


def complete_customer_rows(usage: DataFrame, customers: DataFrame, as_of: dt.date) -> DataFrame:
    """Every customer row with features at ``as_of``, its attributes and no missing numeric input."""
    features = trailing_features(usage, as_of)
    return features.select("customer_id", *FEATURE_VALUE_COLUMNS).join(
        customers.select("customer_id", "tenure", "monthly_charges", "total_charges", "senior_citizen",
                         *CATEGORICAL_FEATURES, "churn"),
        "customer_id",
        "inner",
    ).where(training.all_present(NUMERIC_FEATURES))


def scored_customer_rows(
    usage: DataFrame, customers: DataFrame, trained: RiskModels, scoring_date: dt.date
) -> DataFrame:
    """Every complete-case customer row at ``scoring_date`` with its attributes and both probabilities.

    Scoring is a map over the rows (two model transforms, no shuffle beyond building the features).
    """
    rows = complete_customer_rows(usage, customers, scoring_date)
    churn = positive_probability(trained.models["churn_label"].model, rows, "churn_probability")
    return positive_probability(trained.models["late_payment_label"].model, churn, "late_payment_probability")


def score_customers(
    spark: SparkSession,
    usage: DataFrame,
    customers: DataFrame,
    trained: RiskModels,
    scoring_date: dt.date,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Score every complete-case customer row at ``scoring_date`` with both models.

    When a warehouse is given, the scores are written to the ``customer_scores`` partition of the
    scoring date and read back.
    """
    scores = scored_customer_rows(usage, customers, trained, scoring_date).select(
        "customer_id", "churn_probability", "late_payment_probability"
    )
    if warehouse is None:
        return scores
    path = warehouse.partition_path("customer_scores", "score_date", scoring_date)
    scores.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path).select("customer_id", "churn_probability", "late_payment_probability")


def run_score_customers(spark: SparkSession, tables_dir: str, settings: JobSettings = DEFAULTS) -> DataFrame:
    """Score every customer at the scoring date with the models trained at the snapshot date."""
    trained = trained_models(spark, tables_dir, settings)
    return score_customers(
        spark,
        read_usage_events(spark, tables_dir),
        conform_customers(read_subscribers(spark, tables_dir)),
        trained,
        settings.scoring_date,
        Warehouse.for_source(spark, tables_dir),
    )


def run_model_backtest_by_date(
    spark: SparkSession, tables_dir: str, settings: JobSettings = DEFAULTS
) -> DataFrame:
    """Retrain and evaluate both models at each backtest date.

    Dates are independent, so each is trained from its own driver thread.
    """
    dates = list(settings.backtest_dates)

    def train(as_of: dt.date) -> RiskModels:
        return trained_models(spark, tables_dir, dataclasses.replace(settings, as_of=as_of), with_importance=False)

    with ThreadPoolExecutor(max_workers=max(1, len(dates))) as pool:
        trained = list(pool.map(train, dates))
    rows = [
        (as_of, m.label, m.n_train, m.n_holdout, m.auc, m.brier_score)
        for as_of, models in zip(dates, trained, strict=True)
        for m in models.models.values()
    ]
    return spark.createDataFrame(
        rows, "as_of_date date, label string, n_train bigint, n_holdout bigint, auc double, brier_score double"
    )


def score_history(
    spark: SparkSession,
    usage: DataFrame,
    customers: DataFrame,
    trained: RiskModels,
    first: dt.date,
    last: dt.date,
    every_days: int = 7,
) -> DataFrame:
    """Both risk scores per customer on every ``every_days``-th day from ``first`` to ``last``.

    Features for all scoring dates come from one multi-date pass; scoring is
    a map; the change since exactly ``every_days`` earlier comes from a window
    over one customer's (few) scoring dates, and is null where that date has no score. An id on several export rows is
    followed once per distinct version of its attributes (exact repeats give
    one history).
    """
    dates = [first + dt.timedelta(days=i) for i in range(0, (last - first).days + 1, every_days)]
    features = trailing_features_range(usage, dates[0], dates[-1]).where(F.col("as_of_date").isin(*dates))
    rows = features.join(
        customers.select("customer_id", "tenure", "monthly_charges", "total_charges", "senior_citizen",
                         *CATEGORICAL_FEATURES),
        "customer_id",
        "inner",
    ).where(training.all_present(NUMERIC_FEATURES))
    churn = positive_probability(trained.models["churn_label"].model, rows, "churn_probability")
    both = positive_probability(trained.models["late_payment_label"].model, churn, "late_payment_probability")
    version = ["customer_id", "tenure", "monthly_charges", "total_charges", "senior_citizen", *CATEGORICAL_FEATURES]
    both = both.dropDuplicates(["as_of_date", *version])
    day = F.datediff("as_of_date", F.lit(first))
    earlier = Window.partitionBy(*version).orderBy(day).rangeBetween(-every_days, -every_days)
    return both.select(
        F.col("as_of_date").alias("score_date"),
        "customer_id",
        "churn_probability",
        "late_payment_probability",
        (F.col("churn_probability") - F.max("churn_probability").over(earlier)).alias("churn_change"),
        (F.col("late_payment_probability") - F.max("late_payment_probability").over(earlier)).alias(
            "late_payment_change"
        ),
    )


def run_score_history(spark: SparkSession, tables_dir: str, settings: JobSettings = DEFAULTS) -> DataFrame:
    """Weekly risk scores per customer after the training date, with the change since last week."""
    trained = trained_models(spark, tables_dir, settings)
    return score_history(
        spark,
        read_usage_events(spark, tables_dir),
        conform_customers(read_subscribers(spark, tables_dir)),
        trained,
        settings.as_of + dt.timedelta(days=7),
        settings.scoring_date,
    )
