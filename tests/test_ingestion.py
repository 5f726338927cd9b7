"""Tests that data lake ingestion jobs are idempotent and restartable. All rows are synthetic."""

from datetime import timedelta
from decimal import Decimal

import pyarrow.parquet as pq
import pytest
from fraudloom.plans.risk.costs import monthly_fraud_cost
from fraudloom.sources import schemas
from tests.support import (
    START_TIME,
    collect_by_key,
    make_csv_text,
    make_payment_csv_line,
    make_delivery,
    make_json_text,
    payment,
    report,
    write_tables,
)

DAYS = [START_TIME.date() + timedelta(days=day) for day in (1, 2)]
EXPECTED_RUN_LOG = {DAYS[0]: (3, 1, 1, 1, 3, 2, 1), DAYS[1]: (2, 0, 1, 1, 4, 2, 3)}


class SimulatedFailure(Exception):
    pass


def stop(*_):
    raise SimulatedFailure


def write_source_tables(
    output_dir, last_resolution="confirmed_fraud", delivery_count=5, copies=2
):
    """Write two stored payments and two days of deliveries; one report arrives before its payment."""
    first_day = [
        make_payment_csv_line("T1", amount="99"),
        make_payment_csv_line("T3", amount="40"),
        "broken",
    ]
    second_day = [
        make_payment_csv_line("T3", amount="41"),
        make_payment_csv_line("T4", card="C"),
    ]
    customers = [
        {"customer_id": "U1", "card_id": "A", "age": 31},
        {"customer_id": "U2"},
    ]
    files = [
        ("transactions", make_csv_text(schemas.TRANSACTIONS_SCHEMA, *first_day), 1),
        ("fraud-reports", make_json_text(report("R1", "T2"), report("R2", "T4")), 1),
        ("customer-profiles", make_json_text(*customers), 1),
        ("transactions", make_csv_text(schemas.TRANSACTIONS_SCHEMA, *second_day), 2),
        ("fraud-reports", make_json_text(report("R3", "T2", last_resolution)), 2),
    ]
    return write_tables(
        output_dir,
        card_transactions=[payment("T1")] * copies + [payment("T2", None, card="B")],
        fraud_reports=[report("R1", "T1")],
        customer_profiles=[{"customer_id": "U1", "card_id": "A", "age": 30}],
        merchant_directory=[{"merchant_id": "M"}],
        landing_files=[
            make_delivery(delivery_id, dataset, f"{delivery_id}.gz", text, day)
            for delivery_id, (dataset, text, day) in enumerate(files[:delivery_count])
        ],
    )


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    return write_source_tables(tmp_path_factory.mktemp("sources"))


@pytest.fixture(scope="module")
def sound_dir(tmp_path_factory):
    """Write the source tables without the duplicate payment that fails a data quality check."""
    return write_source_tables(tmp_path_factory.mktemp("sound"), copies=1)


def read_fraud_labels(spark, lake_dir):
    features_df = spark.read.parquet(str(lake_dir / "analytics/transaction-features"))
    return collect_by_key(features_df, "txn_id", "is_fraud")


def run_incrementally(spark, base_dir, query, dataset, file_contents, **tables):
    """Run the query with the first file, then with both files, and return the second result."""
    files = [
        make_delivery(n, dataset, f"{n}.gz", text)
        for n, text in enumerate(file_contents)
    ]
    for file_count in (1, 2):
        source_dir = write_tables(
            base_dir / f"data-{file_count}", landing_files=files[:file_count], **tables
        )
        result_df = query(spark, source_dir, str(base_dir / "lake"))
    return result_df


@pytest.fixture(scope="module")
def all_landed_dir(tmp_path_factory):
    """Write deliveries for every dataset, including IDs with multiple record versions."""
    sessions = [
        "S1,T1,,,,,,true,true,1",
        "S1,T1,,,,,,true,false,9",
        "S0,T2,,,,,,true,false,9",
    ]
    merchants = ["M,Old,,,2,,", "M,Shop,,,9,,", "NEW,New,,,1,,"]
    reports = [
        report("R1", "T3", "false_alarm", chargeback_fee=15),
        report("R1", "T3", chargeback_fee=25),
        report("R2", "T1", chargeback_fee=5),
    ]
    late_payment = make_payment_csv_line(
        "T3", "2025-02-28 23:59:00", amount="40", merchant="NEW"
    )
    files = {
        "transactions": make_csv_text(schemas.TRANSACTIONS_SCHEMA, late_payment),
        "device-fingerprints": make_csv_text(schemas.SESSIONS_SCHEMA, *sessions),
        "merchant-directory": make_csv_text(schemas.MERCHANTS_SCHEMA, *merchants),
        "customer-profiles": make_json_text(
            dict(customer_id="U", card_id="C", avg_monthly_spend=5)
        ),
        "fraud-reports": make_json_text(*reports),
    }
    return write_tables(
        tmp_path_factory.mktemp("all-landed"),
        card_transactions=[
            payment(f"T{n}", card=card, merchant_id="M") for n, card in enumerate("BAC")
        ],
        customer_profiles=[
            {"customer_id": "U", "card_id": "B", "avg_monthly_spend": Decimal(20)}
        ],
        merchant_directory=[{"merchant_id": "M", "risk_score": 5}],
        device_fingerprints=[{"session_id": "S0", "txn_id": "T2"}],
        landing_files=[
            make_delivery(n, name, "a.gz", files[name]) for n, name in enumerate(files)
        ],
    )


LANDED_FEATURE_COLUMNS = (
    "txn_count_10m",
    "trust_score",
    "spend_ratio",
    "merchant_risk_score",
    "is_fraud",
)
FEATURES_AFTER_LANDING = {
    "T0": (1, None, None, 9, False),
    "T1": (2, 70, None, 9, True),
    "T2": (1, 100, 2, 9, False),
    "T3": (1, None, None, 1, False),
}
SCORECARDS_AFTER_LANDING = {"M": (3, 1, 9, 6, 1), "NEW": (1, 0, 1, 1, None)}


def collect_scorecards(scorecards_df):
    columns = "txn_count", "fraud_count", "old_score", "new_score", "previous_score"
    return collect_by_key(scorecards_df, "merchant_id", *columns)


def test_duplicate_report_is_charged_once_at_max_fee(spark, all_landed_dir):
    costs_df = monthly_fraud_cost(spark, all_landed_dir)
    actual = collect_by_key(
        costs_df, "total_amount", "fraud_loss", "chargeback_fees", "total_cost"
    )
    assert actual == {40: (40, 25, 65), 30: (10, 5, 15)}
