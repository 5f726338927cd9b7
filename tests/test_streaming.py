"""Tests for streaming stages across micro-batches, restarts and replays. All data is synthetic."""

from collections import defaultdict
from datetime import UTC, datetime, timedelta
from decimal import Decimal

import pytest

from fraudloom.plans.curation.storage import encode_transaction_records
from fraudloom.sources import schemas
from fraudloom.sources.tables import Tables
from fraudloom.statements import load_sql_statement
from fraudloom.streaming import ingest, monitoring, rolling, scoring, totals, windows
from fraudloom.streaming.replay import SPAN_SECONDS_SETTING
from tests.support import (
    FileStreamHarness,
    at,
    collect_by_key,
    make_df,
    payment,
    record,
    collect_rows,
    run_sql,
    settings,
    write_tables,
)

SECONDS_PER_HOUR = 3600


def make_burst_records(offsets):
    return [record(offset, payment(f"T{offset}", offset)) for offset in offsets]


def test_ingest_keeps_first_valid_record_within_and_across_batches(spark, tmp_path):
    harness = FileStreamHarness(spark, tmp_path)
    harness.ingest(
        record(2, payment("T1", amount="2")),
        record(1, payment("T1", amount="1")),
        record(0, '{"txn_id": "T1", "amou'),
    )
    harness.forget_last_batch("ingest")
    harness.ingest(
        record(10**8, payment("T1", amount="3")), record(10**8 + 1, payment("T2"))
    )
    stored_df = ingest.live_transactions(harness.job).read()
    assert collect_by_key(stored_df, "txn_id", "amount") == {
        "T1": Decimal(1),
        "T2": Decimal(10),
    }
    dead_letters = collect_by_key(
        ingest.dead_letters(harness.job).read(), "record_offset", "record_value"
    )
    assert dead_letters == {0: '{"txn_id": "T1", "amou'}


def test_backfill_is_idempotent(spark, tmp_path):
    harness = FileStreamHarness(spark, tmp_path)
    payments = [
        payment("T1"),
        payment("T1"),
        payment("T2"),
        payment("T3", None, card=None),
    ]
    data_dir = write_tables(tmp_path / "data", card_transactions=payments)
    for _ in range(2):
        encode_transaction_records(spark, data_dir, str(harness.source))
        harness.ingest()
    stored_times = collect_by_key(
        ingest.live_transactions(harness.job).read(), "txn_id", "txn_time"
    )
    assert stored_times == {"T1": at(), "T2": at(), "T3": None}


def test_ingest_deduplicates_within_watermark_and_evicts_expired_state(spark, tmp_path):
    harness = FileStreamHarness(spark, tmp_path, horizon=timedelta(hours=1))
    harness.ingest(record(SECONDS_PER_HOUR - 1, payment("T1")))
    harness.ingest(record(2 * SECONDS_PER_HOUR - 1, payment("T1")))
    query = harness.ingest(record(9 * SECONDS_PER_HOUR, payment("T2")))
    stored_df = ingest.live_transactions(harness.job).read()
    assert collect_by_key(stored_df, "txn_id", "record_offset") == {
        "T1": SECONDS_PER_HOUR - 1,
        "T2": 9 * SECONDS_PER_HOUR,
    }
    assert query.lastProgress.stateOperators[0].numRowsRemoved > 0


def test_record_behind_watermark_is_stored_unless_duplicate(spark, tmp_path):
    harness = FileStreamHarness(spark, tmp_path, horizon=timedelta(hours=1))
    harness.ingest(
        record(0, payment("T1")), record(9 * SECONDS_PER_HOUR, payment("T2"))
    )
    harness.ingest(
        record(1, payment("T1")), record(2, payment("unseen")), record(3, "broken")
    )
    stored_offsets = collect_by_key(
        ingest.live_transactions(harness.job).read(), "txn_id", "record_offset"
    )
    assert stored_offsets == {"T1": 0, "T2": 9 * SECONDS_PER_HOUR, "unseen": 2}
    dead_letters_df = ingest.dead_letters(harness.job).read()
    assert collect_by_key(dead_letters_df, "record_offset", "record_value") == {
        3: "broken"
    }


def test_state_store_alone_deduplicates_recent_records(spark, tmp_path):
    harness = FileStreamHarness(spark, tmp_path, horizon=timedelta(hours=1))
    now = int((datetime.now(UTC) - at()).total_seconds())
    harness.ingest(record(now - 60, payment("T1")), record(now - 59, payment("T1")))
    harness.ingest(record(now - 2, payment("T1")), record(now - 1, payment("T2")))
    stored_offsets = collect_by_key(
        ingest.live_transactions(harness.job).read(), "txn_id", "record_offset"
    )
    assert stored_offsets == {"T1": now - 60, "T2": now - 1}


def test_future_dated_transaction_does_not_suppress_alerts(spark, tmp_path):
    harness = FileStreamHarness(spark, tmp_path, horizon=timedelta(hours=48))
    empty_dfs = (
        make_df(spark, schema, [])
        for schema in (schemas.TRANSACTIONS_SCHEMA, schemas.PROFILES_SCHEMA)
    )
    card_facts = scoring.build_card_facts(*empty_dfs)
    for records in (
        [record(-1, payment("future", 9000 * SECONDS_PER_HOUR, card="B"))],
        make_burst_records(range(8)),
    ):
        harness.ingest(*records)
        scoring.start_scoring(harness.job, card_facts)
    alerts = collect_by_key(scoring.decoded_alerts(harness.job), "txn_id", "card_id")
    assert alerts == dict.fromkeys(["T5", "T6", "T7"], "A")


@pytest.mark.parametrize("horizon", [None, timedelta(days=1)])
def test_replayed_batch_does_not_publish_duplicate_alerts(spark, tmp_path, horizon):
    harness = FileStreamHarness(spark, tmp_path, horizon=horizon)
    profile = {"customer_id": "U", "card_id": "B", "avg_monthly_spend": Decimal(3)}
    card_facts = scoring.build_card_facts(
        make_df(spark, schemas.TRANSACTIONS_SCHEMA, [payment("old", -1, card="B")]),
        make_df(spark, schemas.PROFILES_SCHEMA, [profile]),
    )
    international_record = record(9, payment("abroad", card="B", is_international=True))
    for records in (
        make_burst_records(range(6)),
        [*make_burst_records([6]), international_record, *make_burst_records([600])],
    ):
        harness.ingest(*records)
        scoring.start_scoring(harness.job, card_facts)
        harness.forget_last_batch("scoring")
    assert collect_by_key(
        scoring.decoded_alerts(harness.job), "txn_id", "record_key", "triggered_rules"
    ) == {
        "T5": ("A", ["velocity"]),
        "T6": ("A", ["velocity"]),
        "abroad": ("B", ["over_spend", "domestic_only"]),
    }
    assert scoring.live_scores(harness.job).read().count() == 9


def test_late_transaction_counts_only_for_later_arrivals(spark, tmp_path):
    harness = FileStreamHarness(spark, tmp_path)
    payments = [payment("late", -595), payment("T11", 11), payment("edge", 5)]
    late_records = [
        record(49 * SECONDS_PER_HOUR + index, row) for index, row in enumerate(payments)
    ]
    for records in (
        make_burst_records(range(5)),
        make_burst_records([48 * SECONDS_PER_HOUR]),
        late_records,
    ):
        harness.ingest(*records)
        rolling.start_rolling_velocity(harness.job)
        harness.forget_last_batch("rolling-velocity")
    alerts = collect_by_key(
        rolling.velocity_alerts(harness.job).read(), "txn_id", "txn_count", "amount_sum"
    )
    assert alerts == {"T11": (6, Decimal(60)), "edge": (7, Decimal(70))}


def test_rolling_aggregates_are_compacted_without_double_counting(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(rolling, "BATCHES_PER_MERGE", 2)
    harness = FileStreamHarness(spark, tmp_path)
    for offsets in ([0, 1], [2, 3], [4, 5], [6]):
        harness.ingest(*make_burst_records(offsets))
        rolling.start_rolling_velocity(harness.job)
        harness.forget_last_batch("rolling-velocity")
    assert collect_by_key(
        rolling.velocity_alerts(harness.job).read(), "txn_id", "txn_count"
    ) == {
        "T5": 6,
        "T6": 7,
    }
    activity_df = rolling.card_activity(harness.job).read_before(3, [str(at().date())])
    assert (activity_df.count(), len(activity_df.inputFiles())) == (6, 2)


def test_late_transaction_updates_its_window_and_merges_two_bursts(spark, tmp_path):
    harness = FileStreamHarness(spark, tmp_path, schemas.TRANSACTIONS_SCHEMA)
    on_time_txns = [payment(f"T{seconds}", seconds) for seconds in (0, 10, 1210, 1220)]
    stages = {
        "tumbling-velocity": windows.start_tumbling_velocity,
        "bursts": windows.start_bursts,
    }
    transactions = harness.add_once(*on_time_txns)
    for name, start_stage in stages.items():
        start_stage(harness.job, transactions)
        harness.forget_last_batch(name)
    bursts = collect_by_key(
        windows.get_current_bursts(harness.job), "start_time", "txn_count"
    )
    assert bursts == {at(0): 2, at(1210): 2}

    harness.forget_last_batch("distinct")
    late_txns = [
        payment("bridge", 610),
        payment("unpriced", 5, amount=None),
        on_time_txns[0],
    ]
    transactions = harness.add_once(*late_txns)
    for start_stage in stages.values():
        start_stage(harness.job, transactions)
    window_totals = collect_by_key(
        windows.tumbling_velocity(harness.job),
        "window_start",
        "txn_count",
        "amount_sum",
    )
    assert window_totals == {at(0): (3, 20), at(600): (1, 10), at(1200): (2, 20)}
    assert collect_by_key(
        windows.get_current_bursts(harness.job), "start_time", "txn_count"
    ) == {at(0): 6}


def test_burst_includes_late_transactions_before_and_after_its_start(spark, tmp_path):
    harness = FileStreamHarness(spark, tmp_path, schemas.TRANSACTIONS_SCHEMA)
    for event_times in ([1000, 1500, 2000, 5000], [400], [1001, 5601]):
        windows.start_bursts(
            harness.job,
            harness.add(*[payment(f"T{seconds}", seconds) for seconds in event_times]),
        )
    bursts = collect_by_key(
        windows.get_current_bursts(harness.job), "start_time", "end_time", "txn_count"
    )
    assert bursts == {at(400): (at(2000), 5)}


def test_burst_is_emitted_after_watermark_passes(spark, tmp_path):
    harness = FileStreamHarness(
        spark, tmp_path, schemas.TRANSACTIONS_SCHEMA, horizon=timedelta(hours=1)
    )
    for event_times in (
        [0, 1200, 1801],
        [600, 0, 9 * SECONDS_PER_HOUR, 9 * SECONDS_PER_HOUR + 1],
    ):
        rows = [payment(f"T{seconds}", seconds) for seconds in event_times]
        windows.start_closed_bursts(harness.job, harness.add_once(*rows))
    bursts = collect_by_key(
        windows.closed_bursts(harness.job), "start_time", "end_time", "txn_count"
    )
    assert bursts == {at(0): (at(1200), 3)}


def test_windows_drop_transactions_behind_watermark(spark, tmp_path):
    harness = FileStreamHarness(
        spark, tmp_path, schemas.TRANSACTIONS_SCHEMA, horizon=timedelta(hours=1)
    )
    recent_txn = payment("recent", 9 * SECONDS_PER_HOUR)
    for rows in (
        [payment("old"), recent_txn],
        [payment("too late"), recent_txn, payment("new", 9 * SECONDS_PER_HOUR)],
    ):
        windows.start_tumbling_velocity(harness.job, harness.add_once(*rows))
    counts = collect_by_key(
        windows.tumbling_velocity(harness.job), "window_start", "txn_count"
    )
    assert counts == {at(0): 1, at(9 * SECONDS_PER_HOUR): 2}


def test_sliding_windows_accumulate_across_batches_until_watermark_passes(
    spark, tmp_path
):
    harness = FileStreamHarness(
        spark, tmp_path, schemas.TRANSACTIONS_SCHEMA, horizon=timedelta(hours=1)
    )
    windows.start_sliding_velocity(
        harness.job, harness.add(*[payment(txn_id, 480) for txn_id in "abcde"])
    )
    second_batch = [
        payment("inside", 1079.5),
        payment("outside", 1080),
        payment("recent", 9 * SECONDS_PER_HOUR),
    ]
    query = windows.start_sliding_velocity(harness.job, harness.add(*second_batch))
    alerts = collect_by_key(
        windows.get_sliding_alerts(harness.job),
        "window_start",
        "txn_count",
        "amount_sum",
    )
    assert alerts == {at(480): (6, 60)}
    assert all(state.numRowsRemoved > 0 for state in query.lastProgress.stateOperators)


def test_high_volume_duplicates_are_deduplicated_in_stream(spark, tmp_path):
    harness = FileStreamHarness(spark, tmp_path, schemas.TRANSACTIONS_SCHEMA)
    table = harness.job.table("once", schemas.TRANSACTIONS_SCHEMA)
    duplicated_df = harness.add(*[payment("T1")] * 5000, payment("T2"))
    query = ingest.start_deduplication(harness.job, duplicated_df, table)
    progress = query.lastProgress
    assert (progress.numInputRows, progress.stateOperators[0].numRowsUpdated) == (
        5001,
        2,
    )
    windows.start_tumbling_velocity(harness.job, table.stream())
    assert collect_by_key(
        windows.tumbling_velocity(harness.job), "card_id", "txn_count"
    ) == {"A": 2}


def test_stages_with_trigger_interval_run_concurrently(spark, tmp_path):
    harness = FileStreamHarness(spark, tmp_path, interval="100 milliseconds")
    queries = [harness.ingest(*make_burst_records(range(3)))]
    transactions = ingest.live_transactions(harness.job).stream()
    queries.append(windows.start_sliding_velocity(harness.job, transactions))
    try:
        harness.add(*make_burst_records(range(3, 6)))
        for query in queries:
            query.processAllAvailable()
    finally:
        for query in queries:
            query.stop()
    alerts = collect_by_key(
        windows.get_sliding_alerts(harness.job), "window_start", "txn_count"
    )
    assert alerts == {at(seconds): 6 for seconds in range(-480, 1, 120)}


def test_closed_hourly_window_is_emitted_once_and_its_state_evicted(spark, tmp_path):
    harness = FileStreamHarness(spark, tmp_path)
    harness.ingest(
        record(0, payment("T1")), record(1, payment("T2", 2 * SECONDS_PER_HOUR))
    )
    query = totals.start_hourly_totals(harness.job)
    assert query.lastProgress.stateOperators[0].numRowsRemoved == 1
    harness.ingest(
        record(2, payment("late", 1)),
        record(3, payment("T3", 4 * SECONDS_PER_HOUR - 1)),
    )
    totals.start_hourly_totals(harness.job)
    assert collect_by_key(
        totals.hourly_totals(harness.job), "window_start", "txn_count"
    ) == {at(0): 1}


@pytest.mark.parametrize(
    ("tables", "span"),
    [("sample_dir", 200 * SECONDS_PER_HOUR), ("awkward_dir", 7 * SECONDS_PER_HOUR)],
)
def test_hourly_totals_drop_only_late_transactions(spark, request, tables, span):
    data_dir = request.getfixturevalue(tables)
    hour = timedelta(hours=1)
    arrivals = [
        row
        for row in run_sql(data_dir, load_sql_statement("first_arrivals"))
        if row["txn_time"]
    ]
    arrivals.sort(key=lambda row: row["arrival"])
    groups, max_event_time = defaultdict(list), arrivals[0]["txn_time"]
    for row in arrivals:
        window_start = row["txn_time"].replace(minute=0, second=0)
        groups[window_start, row["channel"]].append(
            (row["txn_time"] > max_event_time - hour, row["amount"] or 0)
        )
        max_event_time = max(max_event_time, row["txn_time"])

    with settings(spark, {SPAN_SECONDS_SETTING: span}):
        result = collect_rows(totals.stream_windows_with_lateness(spark, data_dir))
    actual = {(row["window_start"], row["channel"]): row for row in result}
    closed_groups = {
        key: txns for key, txns in groups.items() if key[0] + 2 * hour <= max_event_time
    }
    assert (
        result and len(actual) == len(result) and actual.keys() <= closed_groups.keys()
    )
    for key, txns in closed_groups.items():
        on_time_flags, amounts = zip(*txns)
        count = actual[key]["txn_count"] if key in actual else 0
        assert sum(on_time_flags) <= count <= len(txns)
        assert count < len(txns) or actual[key]["amount_sum"] == sum(amounts)


def test_hourly_totals_depend_on_arrival_times_not_partitioning(spark, tmp_path):
    event_time_by_offset = {
        0: 0,
        1: 5 * SECONDS_PER_HOUR,
        400 * SECONDS_PER_HOUR: 1,
        401 * SECONDS_PER_HOUR: 2,
        700 * SECONDS_PER_HOUR: 9 * SECONDS_PER_HOUR,
    }
    topic_records = [
        record(offset, payment(f"T{offset}", seconds))
        for offset, seconds in event_time_by_offset.items()
    ]
    data_dir = write_tables(tmp_path, transaction_topic=topic_records)
    for shuffle_partitions, max_partition_bytes in [(1, "128m"), (3, "1k")]:
        conf = {
            "spark.sql.shuffle.partitions": shuffle_partitions,
            "spark.sql.files.maxPartitionBytes": max_partition_bytes,
        }
        with settings(spark, conf):
            hourly_totals_df = totals.stream_windows_with_lateness(spark, data_dir)
        assert collect_by_key(hourly_totals_df, "window_start", "txn_count") == {
            at(0): 1,
            at(5 * SECONDS_PER_HOUR): 1,
        }


def test_progress_report_accounts_for_every_record(spark, awkward_dir):
    batches = collect_rows(monitoring.stream_progress_report(spark, awkward_dir))
    assert sorted(batch["batch_id"] for batch in batches) == [0, 1, 2]
    record_count = Tables(spark, awkward_dir).topic_records.count()
    assert sum(batch["input_rows"] for batch in batches) == record_count
    assert 0 < sum(batch["unusable_rows"] for batch in batches) < record_count
    assert all(batch["rows_per_second"] > 0 for batch in batches)
    assert all(
        batch["avg_delay_seconds"] <= batch["max_delay_seconds"] for batch in batches
    )
