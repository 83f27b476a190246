"""Splits, rank statistics and risk models."""

from __future__ import annotations

import datetime as dt
import math
import random
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.feature import SQLTransformer
from pyspark.sql import functions as F

from subsight.functions.ranking import bucketed_rank, grouped_auc, keyed_hash
from subsight.operators.models import BoostingParams, evaluate, fit_model, permutation_importance, positive_probability
from subsight.operators.splits import SplitError, holdout_quotas, stratified_split
from subsight.plans.modeling import (
    LabelModel,
    load_model,
    run_stratified_holdout_split,
    run_training_frame,
    save_model,
    train_risk_models,
)
from subsight.schemas import MODEL_INPUTS
from subsight.sources.tables import read_subscribers, read_usage_events
from subsight.sources.warehouse import Warehouse

T = dt.date(2026, 6, 15)


def brute_auc(pairs):
    pos = [s for s, y in pairs if y == 1]
    neg = [s for s, y in pairs if y == 0]
    if not pos or not neg:
        return None
    wins = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p in pos for n in neg)
    return wins / (len(pos) * len(neg))


def test_grouped_auc_matches_pair_count_with_ties(spark):
    rng = random.Random(7)
    rows = []
    for g in range(3):
        for _ in range(400):
            y = rng.random() < 0.3
            rows.append((g, float(rng.randint(0, 30) + (5 if y else 0)), int(y)))
    rows.append((3, 1.0, 1))  # one-class group
    df = spark.createDataFrame(rows, "g int, score double, y int")
    got = {r["g"]: r["auc"] for r in grouped_auc(df, ["g"], "score", "y", buckets=8).collect()}
    for g in range(4):
        want = brute_auc([(s, y) for gg, s, y in rows if gg == g])
        assert (got[g] is None and want is None) or got[g] == pytest.approx(want, abs=1e-12)


def test_bucketed_rank_is_a_dense_order(spark):
    df = spark.range(5000).withColumn("p", (F.col("id") % 3).cast("int")).withColumn("h", keyed_hash(1, "t", "id"))
    ranked = bucketed_rank(df, ["p"], "h", ["id"], bucket_bits=4).toPandas()
    for _, part in ranked.groupby("p"):
        assert sorted(part["rank"]) == list(range(len(part)))
        order = part.sort_values("rank")
        unsigned = [(h + (1 << 64)) % (1 << 64) for h in order["h"]]
        assert unsigned == sorted(unsigned)


def test_holdout_quotas():
    for sizes in ({0: 80, 1: 20}, {0: 7, 1: 5}, {0: 13, 1: 2}, {0: 1001, 1: 333}):
        quotas = holdout_quotas(sizes, 0.2)
        assert sum(quotas.values()) == math.ceil(0.2 * sum(sizes.values()) - 1e-9)
        for c, n in sizes.items():
            assert abs(quotas[c] - 0.2 * n) < 1


def restored(spark, tables_dir, folder, files):
    """The same tables with the usage rows stored in another number of files and another order."""
    read_subscribers(spark, tables_dir).write.parquet(f"{folder}/subscribers.parquet")
    usage = read_usage_events(spark, tables_dir)
    usage.repartition(files, F.xxhash64("event_date", "customer_id")).write.parquet(f"{folder}/usage_events.parquet")
    return folder


def test_split_and_metrics_do_not_depend_on_file_layout(spark, sf001, tmp_path):
    quick = BoostingParams(max_iter=5, max_depth=3)
    results = []
    for tables in (sf001, restored(spark, sf001, str(tmp_path), 7)):
        split = run_stratified_holdout_split(spark, tables)
        trained = train_risk_models(spark, run_training_frame(spark, tables), T, 42, repeats=1, params=quick)
        figures = {k: (m.auc, m.brier_score, m.importances) for k, m in trained.models.items()}
        results.append((sorted(map(tuple, split.collect())), figures))
    assert results[0] == results[1]


def test_unseen_and_null_categories_encode_as_zeros(spark):
    frame = planted_frame(spark, n=200)
    frame = frame.withColumn("contract", F.when(F.col("tenure") % 5 > 0, F.col("contract")))
    model = fit_model(frame, "y", 42, BoostingParams(max_iter=1, max_depth=1))
    unseen = frame.limit(2).withColumns({"contract": F.lit("never-seen"), "payment_method": F.lit(None).cast("string")})
    for row in model.transform(unseen).select("contract__onehot", "payment_method__onehot").collect():
        assert row[0].numNonzeros() == row[1].numNonzeros() == 0


def test_saved_models_are_found_until_the_rows_change(spark, tmp_path):
    frame = planted_frame(spark, n=300).withColumns({"churn_label": F.col("y"), "late_payment_label": 1 - F.col("y")}).drop("y")
    quick = BoostingParams(max_iter=2, max_depth=2)
    warehouse = Warehouse(str(tmp_path))

    def train(rows):
        before = {str(p) for p in tmp_path.glob("models/*/*/*")}
        models = train_risk_models(spark, rows, T, 42, repeats=1, params=quick, warehouse=warehouse).models
        return models["churn_label"], len({str(p) for p in tmp_path.glob("models/*/*/*")} - before)

    first, written = train(frame)
    again, rewritten = train(frame.repartition(3))
    changed, more = train(frame.filter("tenure <> 5"))
    assert (written, rewritten, more) == (2, 0, 2)
    assert (first.auc, first.brier_score, first.importances) == (again.auc, again.brier_score, again.importances)
    assert sorted(first.holdout_scores.collect()) == sorted(again.holdout_scores.collect())
    assert changed.n_train < first.n_train


def test_split_is_exact(spark, sf001):
    a = stratified_split(spark, run_training_frame(spark, sf001), "churn_label", 42).toPandas()
    n = len(a)
    assert a["is_holdout"].sum() == math.ceil(0.2 * n - 1e-9)
    for _, part in a.groupby("churn_label"):
        assert abs(part["is_holdout"].sum() - 0.2 * len(part)) < 1


def test_split_rejects_tiny_class(spark):
    frame = spark.createDataFrame([(f"c{i}", 1 if i == 0 else 0) for i in range(20)], "customer_id string, y int")
    with pytest.raises(SplitError):
        stratified_split(spark, frame, "y", 42)


def planted_frame(spark, n=800, seed=3):
    """Made-up training rows: the label depends on tenure only; senior_citizen is constant."""
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        tenure = rng.randint(0, 72)
        y = 1 if rng.random() < (0.95 if tenure < 20 else 0.03) else 0
        rows.append(
            (
                f"id{i}", rng.uniform(100, 3000), rng.uniform(1, 90), rng.randint(0, 4), rng.uniform(0, 20),
                rng.randint(0, 2), tenure, rng.uniform(20, 120), rng.uniform(20, 8000), 0,
                rng.choice(["monthly", "12-month", "24-month"]), rng.choice(["Direct debit", "Card autopay"]), y,
            )
        )
    schema = (
        "customer_id string, avg_data_usage_mb_30d double, avg_voice_minutes_30d double, billing_events_90d int, "
        "avg_days_to_pay_90d double, late_payment_count_90d int, tenure int, monthly_charges double, "
        "total_charges double, senior_citizen int, contract string, payment_method string, y int"
    )
    return spark.createDataFrame(rows, schema)


def test_model_finds_planted_signal(spark):
    frame = planted_frame(spark)
    split = stratified_split(spark, frame, "y", 42).cache()
    train, holdout = split.where(~F.col("is_holdout")), split.where(F.col("is_holdout"))
    params = BoostingParams(max_iter=15, max_depth=3, min_instances_per_node=5)
    model = fit_model(train, "y", 42, params)
    scored = positive_probability(model, holdout)
    metrics = evaluate(scored, "y")
    assert metrics["auc"] > 0.8
    probabilities = [r["probability_1"] for r in scored.collect()]
    assert all(0.0 <= p <= 1.0 for p in probabilities)
    brute = brute_auc([(r["probability_1"], r["y"]) for r in scored.collect()])
    assert metrics["auc"] == pytest.approx(brute, abs=1e-12)
    importances = {
        r["feature_name"]: r["importance"]
        for r in permutation_importance(model, holdout, "y", metrics["auc"], 42, repeats=3).collect()
    }
    assert set(importances) == set(MODEL_INPUTS)
    assert max(importances, key=importances.get) == "tenure"
    # A constant column cannot change any prediction when permuted.
    assert importances["senior_citizen"] == 0.0
    # An unseen category encodes as all zeros and still scores.
    unseen = holdout.limit(3).withColumn("contract", F.lit("never-seen")).withColumn("payment_method", F.lit(None).cast("string"))
    assert positive_probability(model, unseen).where(F.col("probability_1").isNull()).count() == 0
    repeat = evaluate(positive_probability(fit_model(train, "y", 42, params), holdout), "y")
    assert repeat["auc"] == pytest.approx(metrics["auc"])


def test_training_is_repeatable_and_order_free(spark, sf001):
    frame = run_training_frame(spark, sf001)
    quick = BoostingParams(max_iter=5, max_depth=3)
    together = train_risk_models(spark, frame, T, 42, repeats=2, params=quick, concurrent=True)
    one_by_one = train_risk_models(spark, frame, T, 42, repeats=2, params=quick, concurrent=False)
    for label, model in together.models.items():
        other = one_by_one.models[label]
        assert (model.auc, model.brier_score, model.n_train, model.n_holdout) == (
            other.auc, other.brier_score, other.n_train, other.n_holdout
        )
        assert model.importances == other.importances


def test_score_history_matches_single_date_scoring(spark, sf001):
    from subsight.operators.conform import conform_customers
    from subsight.plans.modeling import score_customers, score_history, trained_models
    from subsight.sources.tables import read_subscribers, read_usage_events

    trained = trained_models(spark, sf001)
    usage = read_usage_events(spark, sf001)
    customers = conform_customers(read_subscribers(spark, sf001))
    first, last = dt.date(2026, 6, 22), dt.date(2026, 7, 6)
    history = score_history(spark, usage, customers, trained, first, last).toPandas()
    assert sorted(history["score_date"].unique()) == [first, dt.date(2026, 6, 29), last]
    single = score_customers(spark, usage, customers, trained, last).toPandas()
    at_last = history[history["score_date"] == last]
    # Exact repeats of an export row give one history row, so compare distinct (id, score) pairs.
    got = set(zip(at_last["customer_id"], at_last["churn_probability"].round(9)))
    want = set(zip(single["customer_id"], single["churn_probability"].round(9)))
    assert got == want
    assert history[history["score_date"] == first]["churn_change"].isna().all()


def test_nan_inputs_fit_and_score(spark):
    frame = planted_frame(spark, n=300).withColumn(
        "monthly_charges", F.when(F.col("tenure") % 7 == 0, F.lit(float("nan"))).otherwise(F.col("monthly_charges"))
    )
    model = fit_model(frame, "y", 42, BoostingParams(max_iter=5, max_depth=3, min_instances_per_node=5))
    scored = positive_probability(model, frame).collect()
    assert all(0.0 <= r["probability_1"] <= 1.0 for r in scored)


def test_saving_a_model_again_disturbs_no_reader(spark, tmp_path):
    """Two runs save the same version while a third uses what it loaded before."""
    scores = spark.createDataFrame([(f"c{i}", i % 2, 0.1) for i in range(20)], "customer_id string, label_value int, probability double")
    model = PipelineModel([SQLTransformer(statement="SELECT *, 1 AS one FROM __THIS__")])
    fitted = LabelModel("churn_label", model, 10, 5, scores, 0.7, 0.1, [("tenure", 0.2, 0.01)])
    path = str(tmp_path / "model")
    assert load_model(spark, "churn_label", path) is None
    save_model(spark, fitted, path)
    first = load_model(spark, "churn_label", path)
    with ThreadPoolExecutor(2) as pool:
        list(pool.map(lambda _: save_model(spark, fitted, path), range(2)))
    assert first.holdout_scores.count() == 20 and first.importances == fitted.importances
    again = load_model(spark, "churn_label", path)
    assert again.holdout_scores.inputFiles() == first.holdout_scores.inputFiles()
    assert again.model.transform(scores).columns[-1] == "one"
