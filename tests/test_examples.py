"""Query tests with hand-computed results on synthetic rows, independent of the SQL statements."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from fraudloom.catalog import all_queries
from fraudloom.plans.risk.rates import least_likely_rate
from fraudloom.sources import schemas
from fraudloom.statements import statement_files
from tests.support import (
    at,
    collect_by_key,
    payment,
    record,
    report,
    collect_rows,
    write_tables,
)

SECONDS_PER_DAY = 86_400
QUERIES_WITHOUT_SQL = all_queries().keys() - statement_files().keys()


@pytest.fixture
def run(spark, tmp_path):
    def run_query(name, payments, **other_tables):
        data_dir = write_tables(tmp_path, card_transactions=payments, **other_tables)
        return all_queries()[name](spark, data_dir)

    return run_query


@pytest.mark.parametrize(
    "name", sorted(QUERIES_WITHOUT_SQL - {"stream_progress_report"})
)
def test_empty_tables_return_no_rows(run, name):
    assert collect_rows(run(name, [])) == []


def test_empty_topic_reports_a_batch_with_zero_input_rows(run):
    assert collect_by_key(
        run("stream_progress_report", []), "batch_id", "input_rows"
    ) == {0: 0}


def test_domestic_rule_triggers_only_at_first_international_timestamp(run):
    international = [
        payment(txn_id, time, is_international=True)
        for txn_id, time in zip("abc", [1, 1, 2])
    ]
    payments = [
        payment("home"),
        *international,
        payment("new", card="B", is_international=True),
    ]
    actions = collect_by_key(
        run("score_transactions_batch", payments), "txn_id", "recommended_action"
    )
    assert {txn_id for txn_id, action in actions.items() if action != "approve"} == {
        "a",
        "b",
    }


def test_card_testing_requires_three_probes_within_window(run):
    amounts = ["1", "5", "0.01", "0"]
    payments = [payment(f"P{n}", n, amount=amount) for n, amount in enumerate(amounts)]
    payments += [payment("in time", 3600), payment("too late", 3601)]
    actual = collect_by_key(
        run("card_testing_purchases", payments), "txn_id", "probe_count"
    )
    assert actual == {"in time": 3}


def test_impossible_travel_ignores_online_payments(run):
    payments = [
        payment("T1", 0, country="us", channel="atm"),
        payment("T2", 1, country="JP", channel="online"),
        payment("T3", 7200, country="DE", channel="in_store"),
        payment("T4", 14_401, country="US", channel="in_store"),
    ]
    actual = collect_by_key(
        run("impossible_travel", payments), "txn_id", "previous_country", "gap_seconds"
    )
    assert actual == {"T3": ("US", 7200)}


def test_volume_surge_requires_merchant_history(run):
    surge_payments = [
        payment(f"{merchant}{n}", 28 * SECONDS_PER_DAY, merchant_id=merchant)
        for merchant in ("known", "new")
        for n in range(5)
    ]
    surges_df = run(
        "merchant_volume_surges",
        [payment("first", merchant_id="known"), *surge_payments],
    )
    actual = collect_by_key(
        surges_df, "merchant_id", "txn_date", "txn_count", "usual_count"
    )
    assert actual == {"known": (at(days=28).date(), 5, 1 / 28)}


def test_new_merchant_baseline_uses_available_history(run):
    first_day = [
        payment(f"first{n}", merchant_id=name)
        for n, name in enumerate(("calm", "busy"))
    ]
    counts = {"calm": 5, "busy": 6}
    next_day = [
        payment(f"{m}{n}", SECONDS_PER_DAY, merchant_id=m)
        for m in counts
        for n in range(counts[m])
    ]
    surges_df = run("merchant_volume_surges", first_day + next_day)
    assert collect_by_key(surges_df, "merchant_id", "txn_count", "usual_count") == {
        "busy": (6, 1)
    }


def test_label_maturity_counts_only_payments_with_full_observation_window(run):
    report_times = {
        "T0": "2025-03-02T00:00:00",
        "T1": "2025-03-20 00:00:00",
        "T2": "2025-02-01T00:00:00",
    }
    report_times["young"] = "2025-03-31T00:00:00"
    maturity_df = run(
        "fraud_label_maturity",
        [
            payment(txn_id, 29 * SECONDS_PER_DAY if txn_id == "young" else 0)
            for txn_id in report_times
        ],
        fraud_reports=[
            report(txn_id, txn_id, report_time=time)
            for txn_id, time in report_times.items()
        ],
    )
    actual = collect_by_key(
        maturity_df, "days_waited", "observed_count", "known_share", "hidden_amount"
    )
    assert (actual[1], actual[14], actual[30]) == (
        (3, 2 / 3, 10),
        (2, 0.5, 10),
        (2, 1, 0),
    )
    assert 60 not in actual


def test_trailing_spend_covers_six_calendar_months(run):
    march, august, september = (
        payment(f"T{day}", day * SECONDS_PER_DAY) for day in (0, 153, 184)
    )
    spend_df = run(
        "trailing_monthly_spend", [march, march, august, {**september, "amount": None}]
    )
    actual = collect_by_key(
        spend_df, "month_start", "month_spend", "trailing_spend", "active_months"
    )
    assert [actual[month] for month in sorted(actual)] == [
        (10, 10, 1),
        (10, 20, 2),
        (0, 10, 2),
    ]


def test_corridor_requires_thirty_distinct_payments(run):
    counts = {" de": 30, "FR": 29, None: 30}
    payments = [
        payment(f"{country}{n}", country=country)
        for country in counts
        for n in range(counts[country])
    ]
    corridors_df = run(
        "country_corridor_risk",
        payments * 2,
        customer_profiles=[{"customer_id": "U", "card_id": "A", "home_country": "us"}],
        fraud_reports=[report("R", " de0")],
    )
    assert collect_by_key(corridors_df, *corridors_df.columns) == {
        "US": ("DE", True, 30, 1, 1 / 30, Decimal(10))
    }


def test_id_audit_validates_format_and_digit_count(run):
    card_ids = [
        "CARD-000007",
        "CARD-000007",
        "CARD-" + "9" * 18,
        "CARD-00007",
        "CARD-" + "1" * 19,
    ]
    card_ids += ["card-000007", "CARD-000007 ", None]
    audit_df = run(
        "audit_id_formats", [payment("T", card=card_id) for card_id in card_ids]
    )
    assert collect_by_key(audit_df, *audit_df.columns)["card_transactions.card_id"] == (
        1,
        3,
        4,
        7,
        10**18 - 1,
    )


def test_consumer_is_stalled_when_lagging_with_unchanged_offset(run):
    offset_history = [(0, 0), (10, 5), (20, 5), (20, 30), (30, 30)]
    commits = [
        dict(zip(schemas.CONSUMER_COMMITS_SCHEMA, (n, "group", 0, at(seconds), offset)))
        for n, (seconds, offset) in enumerate(offset_history)
    ]
    topic_records = [record(10, None), record(20, "broken")]
    lag_df = run(
        "monitor_consumer_lag",
        [],
        consumer_commits=commits,
        transaction_topic=topic_records,
    )
    assert collect_by_key(
        lag_df, "commit_id", "end_offset", "lag_records", "is_stalled"
    ) == {
        0: (None, 0, False),
        1: (11, 6, False),
        2: (21, 16, True),
        3: (21, 0, False),
        4: (21, 0, False),
    }


def test_stream_baseline_uses_only_days_before_topic_start(run):
    history = [
        payment(f"H{n}", -1, amount=n, merchant_category=" Retail")
        for n in (10, 10, 20, 30)
    ]
    stream_payments = [
        payment("usual", amount="40", merchant_category="retail"),
        payment("novel", amount=None, merchant_category="travel"),
        payment("stranger", card="B", merchant_category="retail"),
    ]
    topic_records = [
        record(offset, row) for offset, row in enumerate(stream_payments * 2)
    ]
    stored_payments = [*history, payment("today")]
    result_df = run(
        "stream_deviation_from_baseline",
        stored_payments,
        transaction_topic=topic_records,
    )
    assert collect_by_key(
        result_df, "txn_id", "baseline_count", "amount_zscore", "is_new_category"
    ) == {
        "usual": (3, 2, False),
        "novel": (3, None, True),
        "stranger": (0, None, None),
    }


def test_wilson_lower_bound_matches_known_value(spark):
    lower_bound = least_likely_rate(F.lit(10), F.lit(100)).alias("floor")
    assert collect_rows(spark.range(1).select(lower_bound)) == [
        {"floor": pytest.approx(0.0552, abs=1e-4)}
    ]
