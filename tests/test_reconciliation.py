"""Stream/batch reconciliation over the last days of a long history. All data is synthetic."""

from fraudloom.statements import load_sql_statement
from fraudloom.streaming.reconciliation import reconcile_stream_with_batch
from tests.support import (
    assert_same_rows,
    collect_by_key,
    payment,
    record,
    collect_rows,
    run_sql,
    write_tables,
)

SECONDS_PER_DAY = 86400


def abroad(txn_id, seconds, card):
    return payment(txn_id, seconds, card, is_international=True)


def test_historical_transactions_are_scanned_at_most_twice(spark, tmp_path, rows_read):
    history = [payment(f"T{n}", -9 * SECONDS_PER_DAY - n) for n in range(2000)]
    international_txn = abroad("trip", 0, "A")
    data_dir = write_tables(
        tmp_path,
        card_transactions=[*history, international_txn],
        transaction_topic=[record(0, international_txn)],
    )
    report_df = reconcile_stream_with_batch(spark, data_dir)
    assert collect_by_key(report_df, "txn_id", "outcome") == {"trip": "agree"}
    assert len(history) <= rows_read() < 3 * len(history)


def test_batch_rules_use_full_history(spark, tmp_path):
    history_by_card = {
        "new": [],
        "home long ago": [(-90 * SECONDS_PER_DAY, None)],
        "home before 1970": [(-30000 * SECONDS_PER_DAY, False)],
        "home before the eve": [(-SECONDS_PER_DAY - 1, False)],
        "home on the eve": [(-SECONDS_PER_DAY, False)],
        "abroad long ago": [
            (-90 * SECONDS_PER_DAY, False),
            (-80 * SECONDS_PER_DAY, True),
            (-1, False),
        ],
        "abroad before the eve": [
            (-90 * SECONDS_PER_DAY, False),
            (-SECONDS_PER_DAY - 1, True),
        ],
        "abroad on the eve": [(-90 * SECONDS_PER_DAY, False), (-SECONDS_PER_DAY, True)],
        "abroad without a time": [(-90 * SECONDS_PER_DAY, False), (None, True)],
        "home without a time": [(None, False)],
        None: [(-90 * SECONDS_PER_DAY, False)],
    }
    history = [
        payment(f"{card} {n}", seconds, card, is_international=is_international)
        for card, card_history in history_by_card.items()
        for n, (seconds, is_international) in enumerate(card_history)
    ]
    international_txns = [abroad(str(card), 0, card) for card in history_by_card]
    cross_midnight_txns = [payment(f"V{n}", -120 * n, "V") for n in range(6)]
    other_txns = [abroad("second trip", 1, "home long ago"), payment("dear", 5, "P")]
    data_dir = write_tables(
        tmp_path,
        card_transactions=[
            *history,
            *international_txns,
            *cross_midnight_txns,
            *other_txns,
        ]
        * 2,
        customer_profiles=[
            {"customer_id": "U", "card_id": "P", "avg_monthly_spend": 1}
        ],
        transaction_topic=[
            record(3600 + n, row)
            for n, row in enumerate([*international_txns, *other_txns])
        ],
    )
    report_rows = collect_rows(reconcile_stream_with_batch(spark, data_dir))
    assert {row["txn_id"]: row["batch_rules"] for row in report_rows} == {
        "home long ago": ["domestic_only"],
        "home before 1970": ["domestic_only"],
        "home before the eve": ["domestic_only"],
        "home on the eve": ["domestic_only"],
        "abroad without a time": ["domestic_only"],
        "second trip": [],
        "V0": ["velocity"],
        "dear": ["over_spend"],
    }
    assert_same_rows(
        report_rows,
        run_sql(data_dir, load_sql_statement("reconcile_stream_with_batch")),
    )
