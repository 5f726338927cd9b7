"""Tests for streaming stages that use batch data, and output maintenance. All data is synthetic."""

from datetime import timedelta
from decimal import Decimal
from functools import partial

import pandas as pd
import pytest

from fraudloom.errors import MissedSlaError, MissingVersionError
from fraudloom.sources import schemas
from fraudloom.sources.tables import Tables
from fraudloom.statements import load_sql_statement
from fraudloom.streaming import ingest, latency, profiles, scoring, serving
from fraudloom.streaming.compaction import compact_live_outputs, compact_output
from fraudloom.streaming.facts import LiveFacts
from fraudloom.streaming.replay import SPAN_SECONDS_SETTING
from tests.support import (
    FileStreamHarness,
    area_under_roc,
    assert_same_rows,
    at,
    collect_by_key,
    make_df,
    payment,
    record,
    report,
    collect_rows,
    run_sql,
    settings,
    write_tables,
)

SECONDS_PER_DAY = 86_400


def test_running_scorer_picks_up_refreshed_profile(spark, tmp_path):
    harness = FileStreamHarness(spark, tmp_path)
    facts = LiveFacts(spark, str(tmp_path / "facts"))
    stages = partial(ingest.start_ingest, records=harness.add()), partial(
        scoring.start_scoring, cards=facts.cards
    )
    with harness.job.running(*stages) as process_available:
        for index, spend in enumerate([100, 3]):
            profile = {
                "customer_id": "U",
                "card_id": "A",
                "avg_monthly_spend": Decimal(spend),
            }
            data_dir = write_tables(
                tmp_path / f"data-{index}", customer_profiles=[profile]
            )
            facts.publish(Tables(spark, data_dir), ["scoring"], at().date())
            harness.add(record(index, payment(f"T{index}")))
            process_available()
    rules = collect_by_key(scoring.verdicts(harness.job), "txn_id", "triggered_rules")
    assert rules == {"T0": [], "T1": ["over_spend"]}


def test_scoring_waits_for_and_uses_arrival_date_profile_version(spark, tmp_path):
    harness = FileStreamHarness(spark, tmp_path)
    versions = profiles.ProfileVersions(spark, str(tmp_path / "versions"))
    empty_card_facts = LiveFacts(spark, str(tmp_path / "facts")).cards
    snapshots = [(1, at(-5), 1), (2, at(0), 1), (3, at(0), 100), (4, at(1), 3)]
    snapshots.append((5, at(SECONDS_PER_DAY + 1), None))
    history = [
        dict(
            zip(
                schemas.PROFILE_HISTORY_SCHEMA,
                (snapshot_id, "A", timestamp, spend and Decimal(spend)),
            )
        )
        for snapshot_id, timestamp, spend in snapshots
    ]
    history = make_df(spark, schemas.PROFILE_HISTORY_SCHEMA, history)
    arrivals = {
        "first day": SECONDS_PER_DAY - 1,
        "second day": SECONDS_PER_DAY,
        "third day": 2 * SECONDS_PER_DAY,
    }
    harness.ingest(
        *[record(seconds, payment(txn_id)) for txn_id, seconds in arrivals.items()]
    )
    versions.publish(history, at(days=1).date())
    with pytest.raises(MissingVersionError, match="2025-03-03"):
        versions.wait_for(at(days=2).date(), timedelta())
    versions.publish(history, at(days=2).date())
    profiles.start_versioned_scoring(harness.job, empty_card_facts, versions)
    scores_df = profiles.versioned_scores(harness.job).read()
    assert collect_by_key(scores_df, "txn_id", "snapshot_id", "triggered_rules") == {
        "first day": (3, []),
        "second day": (4, ["over_spend"]),
        "third day": (5, []),
    }


def test_served_model_ranks_live_fraud_high(spark, sample_dir):
    scored_df = serving.stream_serve_fraud_model(spark, sample_dir)
    scores = pd.Series(collect_by_key(scored_df, "txn_id", "fraud_score"))
    arrived_ids = {
        row["txn_id"]
        for row in run_sql(sample_dir, load_sql_statement("first_arrivals"))
    }
    fraud_ids = {
        row["txn_id"]
        for row in run_sql(sample_dir, load_sql_statement("confirmation_times"))
    }
    assert set(scores.index) == arrived_ids and scores.between(0, 1).all()
    assert area_under_roc(scores, scores.index.isin(fraud_ids)) > 0.8


def test_served_scores_increase_within_burst_regardless_of_batch_boundaries(
    spark, tmp_path
):
    history = [payment(f"H{n}", n - SECONDS_PER_DAY, card="B") for n in range(12)]
    live_records = [record(n * 100, payment(f"T{n}", n)) for n in range(4)]
    data_dir = write_tables(
        tmp_path,
        card_transactions=history,
        fraud_reports=[report(f"R{n}", f"H{n}") for n in range(6, 12)],
        transaction_topic=[*live_records, record(301, {"txn_id": "bare"})],
    )
    results = []
    for span in (SECONDS_PER_DAY, 200):
        with settings(spark, {SPAN_SECONDS_SETTING: span}):
            scored_df = serving.stream_serve_fraud_model(spark, data_dir)
        results.append(collect_by_key(scored_df, "txn_id", "fraud_score"))
    assert results[0] == pytest.approx(results[1])
    assert (
        0 < results[0]["bare"]
        and results[0]["T0"] < results[0]["T1"] < results[0]["T2"]
    )


def test_stages_resume_after_output_compaction(spark, tmp_path):
    harness = FileStreamHarness(spark, tmp_path)
    card_facts = LiveFacts(spark, str(tmp_path / "facts")).cards
    outputs = ingest.live_transactions(harness.job), scoring.live_scores(harness.job)
    for indices in (range(3), range(2, 5), range(4, 7)):
        harness.ingest(
            *[record(10 * indices[0] + n, payment(f"T{n}", n)) for n in indices]
        )
        assert all(compact_output(table)[1] <= 1 for table in outputs)
        scoring.start_scoring(harness.job, card_facts)
        harness.forget_last_batch("scoring")
    rules = collect_by_key(scoring.verdicts(harness.job), "txn_id", "triggered_rules")
    assert rules == {f"T{n}": ["velocity"] * (n >= 5) for n in range(7)}


def test_compaction_preserves_records_and_reduces_file_count(spark, awkward_dir):
    records = collect_rows(compact_live_outputs(spark, awkward_dir))
    query_by_output = {
        "transactions": "stream_ingest_transactions",
        "scores": "stream_score_transactions",
        "alerts": "stream_publish_alerts",
    }
    for output, query in query_by_output.items():
        expected = run_sql(awkward_dir, load_sql_statement(query))
        output_rows = [row for row in records if row["live_output"] == output]
        assert_same_rows(
            [{name: row[name] for name in expected[0]} for row in output_rows], expected
        )
        assert all(row["files_before"] > row["files_after"] == 1 for row in output_rows)


def test_latency_is_measured_from_arrival_to_next_commit_past_record_offset(
    spark, tmp_path
):
    commit_log = [(60, 1), (70.5, 11), (80, 0), (90, 101), (7300, 101)]
    commits = [
        dict(
            zip(
                schemas.CONSUMER_COMMITS_SCHEMA,
                (n, "live-scoring", 0, at(seconds), offset),
            )
        )
        for n, (seconds, offset) in enumerate(commit_log)
    ]
    commits.append(
        dict(zip(schemas.CONSUMER_COMMITS_SCHEMA, (9, "other", 0, at(60), 9999)))
    )
    topic_records = [record(offset, None) for offset in (0, 10, 100, 3600)]
    data_dir = write_tables(
        tmp_path, transaction_topic=topic_records, consumer_commits=commits
    )
    hourly_latency_df = latency.monitor_scoring_latency(spark, data_dir)
    assert collect_by_key(hourly_latency_df, *hourly_latency_df.columns) == {
        at(0): (3, 0, 2, 1 / 3, 60.5, pytest.approx(60.5 + 0.98 * 7139.5), 7200),
        at(3600): (1, 1, 0, 0, None, None, None),
    }
    with pytest.raises(MissedSlaError, match="2 records"):
        latency.require_sla(hourly_latency_df)
