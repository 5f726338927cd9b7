"""Tests that evaluate trained models on held-out payments or check their optimality conditions."""

import shutil
from datetime import timedelta
from decimal import Decimal

import numpy as np
import pandas as pd
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from fraudloom.plans.modelling import classifier
from fraudloom.plans.modelling.anomalies import score_behaviour_anomalies
from fraudloom.plans.modelling.cutoff import choose_model_cutoff, compute_cutoff_costs
from fraudloom.plans.modelling.indicators import fit_risk_indicator_weights
from fraudloom.plans.modelling.segments import segment_customers
from fraudloom.sources import schemas
from fraudloom.sources.tables import Tables
from fraudloom.statements import load_sql_statement
from tests.support import (
    TABLE_SCHEMAS,
    area_under_roc,
    collect_by_key,
    make_df,
    payment,
    report,
    collect_rows,
    run_sql,
    write_tables,
)


def table(data_dir, statement_name):
    return pd.DataFrame(run_sql(data_dir, load_sql_statement(statement_name)))


@pytest.fixture(scope="module")
def trained(spark, sample_dir, tmp_path_factory):
    """Train and save the model, returning the analytics zone path and the held-out scores."""
    zone_dir = tmp_path_factory.mktemp("analytics")
    scores = collect_rows(
        classifier.train_fraud_model(spark, sample_dir, str(zone_dir))
    )
    return zone_dir, pd.DataFrame(scores).set_index("txn_id").sort_index()


def test_model_has_high_held_out_auc_and_correct_metrics(spark, sample_dir, trained):
    zone_dir, scores = trained
    payments = table(sample_dir, "placed_payments").set_index("txn_id").sort_index()
    txn_dates = payments.txn_time.dt.date
    assert scores.is_fraud.equals(
        payments.is_fraud[txn_dates > txn_dates.max() - timedelta(days=60)]
    )
    assert scores.fraud_score.between(0, 1).all()
    assert area_under_roc(scores.fraud_score, scores.is_fraud) > 0.85
    metrics_df = spark.read.parquet(str(zone_dir / classifier.MODEL_METRICS))
    for threshold, actual in collect_by_key(
        metrics_df, "threshold", "flag_precision", "flag_recall"
    ).items():
        flagged = scores.fraud_score >= threshold
        expected = scores.is_fraud[flagged].mean(), flagged[scores.is_fraud].mean()
        assert actual == pytest.approx(expected)


def test_saved_model_reproduces_scores(spark, sample_dir, trained):
    zone_dir, scores = trained
    input_df = classifier.input_rows(Tables(spark, sample_dir))
    rescored_df = classifier.with_fraud_score(
        input_df, classifier.load_model(spark, str(zone_dir))
    )
    actual = pd.Series(collect_by_key(rescored_df, "txn_id", "fraud_score"))
    assert actual[scores.index].to_numpy() == pytest.approx(
        scores.fraud_score.to_numpy()
    )


def test_marks_lowest_cost_review_percentage(spark):
    rows = [
        payment(f"T{n}", amount=amount)
        for n, amount in enumerate([100, 10, 3, None], 1)
    ]
    scored_df = make_df(spark, schemas.TRANSACTIONS_SCHEMA, rows).selectExpr(
        "txn_id",
        "amount",
        "if(txn_id = 'T1', 0.9D, 0.5D) AS fraud_score",
        "txn_id != 'T2' AS is_fraud",
        "txn_id IN ('T2', 'T3') AS is_flagged",
    )
    costs_df = compute_cutoff_costs(scored_df)
    actual = collect_by_key(costs_df, *costs_df.columns)
    assert len(actual) == 101 and [
        percent for percent, row in actual.items() if row[-1]
    ] == [25]
    assert actual[24] == (0, None, 0, 0, 103, 103, Decimal("103.5"), False)
    assert actual[25] == (1, 0.9, 1, 0, 3, 3, Decimal("103.5"), True)
    assert actual[50] == (2, 0.5, 1, 1, 3, Decimal("6.5"), Decimal("103.5"), False)
    assert actual[100] == (4, 0.5, 3, 1, 0, Decimal("3.5"), Decimal("103.5"), False)


def test_reviewing_top_twenty_percent_detects_most_held_out_fraud(
    spark, sample_dir, trained
):
    costs_df = choose_model_cutoff(spark, sample_dir)
    actual = collect_by_key(costs_df, "review_percent", "flagged_count", "caught_count")
    assert actual[100] == (len(trained[1]), trained[1].is_fraud.sum())
    assert actual[20][0] == actual[100][0] // 5 and actual[20][1] > 0.7 * actual[100][1]


def test_high_login_attempt_count_increases_anomaly_score(spark, tmp_path):
    login_counts = [1] * 20 + [11, 250]
    data_dir = write_tables(
        tmp_path,
        card_transactions=[
            payment(f"T{n}", card=f"C{n}") for n in range(len(login_counts))
        ],
        device_fingerprints=[
            {"session_id": f"S{n}", "txn_id": f"T{n}", "login_attempt_count": count}
            for n, count in enumerate(login_counts)
        ],
    )
    scores = collect_by_key(
        score_behaviour_anomalies(spark, data_dir), "txn_id", "anomaly_score"
    )
    assert min(scores["T20"], scores["T21"]) > scores["T0"]


def test_held_out_labels_do_not_leak_into_scores(spark, sample_dir, trained, tmp_path):
    _, scores = trained
    for name in TABLE_SCHEMAS.keys() - {"fraud_reports"}:
        shutil.copy(f"{sample_dir}/{name}.parquet", tmp_path)
    reports = pq.read_table(f"{sample_dir}/fraud_reports.parquet")
    training_reports = reports.filter(~pc.field("txn_id").isin(list(scores.index)))
    pq.write_table(training_reports, tmp_path / "fraud_reports.parquet")
    actual = collect_by_key(
        classifier.train_fraud_model(spark, str(tmp_path)), "txn_id", "fraud_score"
    )
    assert actual == pytest.approx(scores.fraud_score.to_dict(), abs=1e-6)


def test_predictive_feature_has_highest_importance(spark, tmp_path):
    payments = [
        payment(f"T{day}", day * 86_400, card=f"C{day}", is_international=day % 5 == 0)
        for day in range(200)
    ]
    reports = [
        report(row["txn_id"], row["txn_id"])
        for row in payments
        if row["is_international"]
    ]
    incomplete = [
        payment("untimed", None),
        payment("no card", card=None),
        payment("free", amount=None),
    ]
    data_dir = write_tables(
        tmp_path, card_transactions=payments * 2 + incomplete, fraud_reports=reports
    )
    importances_df = classifier.fraud_model_feature_importance(spark, data_dir)
    features_by_rank = collect_by_key(importances_df, "importance_rank", "feature")
    assert features_by_rank[1] == "international"
    assert sorted(features_by_rank.values()) == sorted(
        classifier.model_feature_columns()
    )


@pytest.mark.parametrize(
    "query",
    [
        classifier.train_fraud_model,
        classifier.fraud_model_feature_importance,
        fit_risk_indicator_weights,
    ],
)
def test_single_class_training_data_returns_no_rows(spark, tmp_path, query):
    data_dir = write_tables(
        tmp_path, card_transactions=[payment("T1"), payment("T2", 10**7)]
    )
    assert collect_rows(query(spark, data_dir)) == []


def test_anomaly_scores_detect_fraud_without_labels(spark, sample_dir):
    payments = table(sample_dir, "placed_payments")
    scores = collect_by_key(
        score_behaviour_anomalies(spark, sample_dir), "txn_id", "anomaly_score"
    )
    assert area_under_roc(payments.txn_id.map(scores), payments.is_fraud) > 0.8


def test_edge_case_payments_have_finite_scores(spark, awkward_dir):
    anomaly_scores = collect_by_key(
        score_behaviour_anomalies(spark, awkward_dir), "txn_id", "anomaly_score"
    )
    assert anomaly_scores.keys() == set(table(awkward_dir, "placed_payments").txn_id)
    assert np.isfinite(list(anomaly_scores.values())).all()
    fraud_scores = collect_by_key(
        classifier.train_fraud_model(spark, awkward_dir), "txn_id", "fraud_score"
    )
    assert fraud_scores and all(0 <= score <= 1 for score in fraud_scores.values())


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_loss_gradient_is_zero_at_fitted_indicator_weights(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    payments = table(data_dir, "labelled_payments").merge(
        table(data_dir, "device_context"), how="left"
    )
    design_matrix = pd.DataFrame(
        {
            "intercept": 1,
            "international": payments.is_international.eq(True),
            "online": payments.channel.eq("online"),
            "high_risk_category": payments.is_high_risk,
            "vpn": payments.any_vpn.eq(True),
            "unknown_device": payments.all_known.eq(False),
        },
        dtype=float,
    )
    weights = pd.Series(
        collect_by_key(fit_risk_indicator_weights(spark, data_dir), "term", "weight")
    )
    residuals = 1 / (1 + np.exp(-design_matrix @ weights)) - payments.is_fraud
    class_sizes = payments.groupby("is_fraud").is_fraud.transform("size")
    l2_gradient = 0.01 * weights.where(weights.index != "intercept", 0)
    assert (
        design_matrix.T @ (residuals / (2 * class_sizes)) + l2_gradient
    ).abs().max() < 1e-8


def test_segments_form_compact_clusters(spark, sample_dir):
    cards = pd.DataFrame(collect_rows(segment_customers(spark, sample_dir))).set_index(
        "card_id"
    )
    payments = table(sample_dir, "labelled_payments")
    by_card = payments.assign(
        online=payments.channel.eq("online"),
        abroad=payments.is_international.eq(True),
        night=payments.txn_time.dt.hour < 6,
        wronged=payments.is_flagged & ~payments.is_fraud,
    ).groupby("card_id")
    shares = by_card[["online", "abroad", "night"]].mean()
    expected = pd.concat([by_card.size(), shares, by_card.wronged.sum()], axis=1)
    assert cards.sort_index().drop(columns="segment").values == pytest.approx(
        expected.values
    )

    features = shares.assign(size=np.log(by_card.size())).loc[cards.index]
    features = (features - features.mean()) / features.std()
    centroids = features.groupby(cards.segment).mean()
    sq_distances = ((features.values[:, None] - centroids.values) ** 2).sum(axis=2)
    assigned_sq_distances = sq_distances[np.arange(len(cards)), cards.segment]
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    assert (assigned_sq_distances <= sq_distances.min(axis=1)).mean() >= 0.9
    assert assigned_sq_distances.sum() <= 0.65 * (features.values**2).sum()


def test_cards_with_identical_features_share_one_segment(spark, tmp_path):
    payments = [payment(card, None, card=card) for card in "ABC"] + [
        payment("T", card=None)
    ]
    segments_df = segment_customers(
        spark, write_tables(tmp_path, card_transactions=payments)
    )
    assert collect_by_key(segments_df, "card_id", "segment") == dict.fromkeys("ABC", 0)
