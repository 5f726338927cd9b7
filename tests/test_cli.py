"""End-to-end CLI tests covering arguments, output files and exit codes."""

import os
import subprocess
import sys
from pathlib import Path

import pytest

import fraudloom
from fraudloom.catalog import all_queries
from fraudloom.cli import main
from fraudloom.sources import schemas
from tests.support import (
    collect_by_key,
    make_csv_text,
    make_payment_csv_line,
    get_file_mtimes,
    make_delivery,
    make_json_text,
    payment,
    record,
    report,
    write_tables,
)

PAYMENTS = [payment(f"T{n}", n * 200) for n in range(50)]


@pytest.fixture
def run(spark, tmp_path):
    """Return a CLI runner that expands `@` to the test's temporary directory."""
    return lambda line: main(
        [arg.replace("@", f"{tmp_path}/") for arg in line.split()], spark
    )


@pytest.fixture
def read(spark, tmp_path):
    return lambda name: spark.read.parquet(str(tmp_path / name))


def test_every_query_is_listed_with_a_summary(capsys):
    assert main(["list"]) == 0
    summaries = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert summaries.keys() == all_queries().keys()


def test_subprocess_run_cleans_up_scratch_files(tmp_path, read):
    data_dir = write_tables(tmp_path / "data", customer_profiles=[{"customer_id": "U"}])
    args = [
        "run",
        "clean_customer_profiles",
        "--data",
        data_dir,
        "--output",
        tmp_path / "out",
    ]
    submit_args = f"--conf spark.checkpoint.dir={tmp_path}/shared pyspark-shell"
    subprocess.run(
        [sys.executable, "-m", "fraudloom", *args],
        cwd=Path(fraudloom.__file__).parent.parent,
        env=os.environ | {"PYSPARK_SUBMIT_ARGS": submit_args},
        check=True,
        timeout=300,
    )
    assert collect_by_key(read("out"), "customer_id", "income_bracket") == {
        "U": "unknown"
    }
    assert not get_file_mtimes(tmp_path / "shared")


def test_report_is_written_and_converted(run, read, tmp_path):
    write_tables(tmp_path / "data", card_transactions=PAYMENTS)
    assert run("run class_balance --data @data --output @report") == 0
    assert run("convert --source @report --target @json --format json") == 0
    assert (
        run(
            "convert --source @json --source-format json --target @back --format parquet"
        )
        == 0
    )
    assert collect_by_key(read("back"), "is_fraud", "txn_count") == {False: 50}


@pytest.mark.parametrize(
    "line",
    [
        "run no_such_query --data @data",
        "run class_balance --data @data --target @zone",
        "stream --source @topic --live @live --state @state --stages scoring",
        "stream --source @topic --live @live --state @state --stages closed-bursts",
        "stream --source @topic --live @live --state @state --horizon-hours 0",
    ],
)
def test_invalid_arguments_exit_with_code_2(run, line):
    with pytest.raises(SystemExit, match="2"):
        run(line)


def test_missing_file_fails_landing_without_blocking_other_datasets(
    run, read, tmp_path
):
    files = {
        "transactions": make_csv_text(
            schemas.TRANSACTIONS_SCHEMA, make_payment_csv_line("T1")
        ),
        "merchant-directory": make_csv_text(
            schemas.MERCHANTS_SCHEMA, "M,Shop,retail,US,1,2.50,3"
        ),
        "fraud-reports": make_json_text(report("R1", "T1", fraud_type="counterfeit")),
    }
    deliveries = [
        make_delivery(n, name, "a.gz", text)
        for n, (name, text) in enumerate(files.items())
    ]
    write_tables(
        tmp_path / "data",
        landing_files=[*deliveries, make_delivery(9, "x", "b.gz", None)],
    )
    assert run("land --data @data --landing @landing") == 1
    for dataset in files:
        assert run(f"curate {dataset} --landing @landing --curated @curated") == 0
        assert read(f"curated/{dataset}").count() == 1
    assert run("run top_fraud_loss_merchants --data @curated --output @losses") == 0
    assert collect_by_key(read("losses"), "merchant_name", "fraud_amount") == {
        "Shop": 10
    }
    assert (
        run("curate transactions --landing @landing --curated @ --partition-by channel")
        == 0
    )
    assert (tmp_path / "transactions/channel=online").is_dir()


@pytest.mark.parametrize(("frauds", "status"), [(1, 0), (20, 1)])
def test_exit_code_reflects_quality_gate_result(run, read, tmp_path, frauds, status):
    reports = [report(f"R{n}", f"T{n}") for n in range(frauds)]
    write_tables(tmp_path / "data", card_transactions=PAYMENTS, fraud_reports=reports)
    assert run("gates --data @data --analytics @zone") == status
    assert read("zone/quality-gates").count() == 4


def test_blocked_daily_run_is_logged_and_fails(run, read, tmp_path):
    write_tables(tmp_path / "data", card_transactions=[payment("T1", amount="0")])
    assert run("daily --data @data --lake @lake --dates 2025-03-02") == 1
    assert collect_by_key(
        read("lake/logs/runs"), "files_landed", "total_transactions"
    ) == {0: 1}


def test_streaming_scores_are_monitored_and_reconciled(run, read, tmp_path):
    burst = [payment(f"T{n}", 598 + n) for n in range(8)]
    records = [record(offset, row) for offset, row in enumerate(burst)]
    write_tables(tmp_path / "data", card_transactions=burst, transaction_topic=records)
    stream_command = (
        "stream --source @data/transaction_topic.parquet --live @live --state @state"
    )
    assert run(f"{stream_command} --data @data --stages scoring hourly-totals") == 0
    assert collect_by_key(read("live/progress"), "batch_id", "input_rows") == {0: 8}

    assert run("alert-health --live @live --analytics @zone") == 0
    active_hours_df = read("zone/alert-health").filter("status != 'silent'")
    assert collect_by_key(active_hours_df, "status", "txn_count", "alert_count") == {
        "ok": (8, 1)
    }

    assert run("run score_transactions_batch --data @data --target @zone") == 0
    for _ in range(2):
        assert run("reconcile --live @live --analytics @zone --date 2025-03-01") == 0
    outcomes = collect_by_key(read("zone/reconciliation"), "txn_id", "outcome")
    assert outcomes == {"T5": "batch_only", "T6": "batch_only", "T7": "agree"}


def test_reconciliation_without_discrepancies_overwrites_previous_report(
    run, read, tmp_path
):
    for name, spend, expected_count in [("flagged", 1, 1), ("passed", 100, 0)]:
        write_tables(
            tmp_path / name,
            card_transactions=[payment("T1")],
            transaction_topic=[record(0, payment("T1"))],
            customer_profiles=[
                {"customer_id": "U", "card_id": "A", "avg_monthly_spend": spend}
            ],
        )
        assert (
            run(f"run reconcile_stream_with_batch --data @{name} --target @zone") == 0
        )
        assert read("zone/reconciliation").count() == expected_count


def test_stream_uses_published_reference_data_and_output_is_compacted(
    run, read, tmp_path, capsys
):
    records = [record(0, payment("T1")), record(1, "broken")]
    write_tables(
        tmp_path / "data", card_transactions=PAYMENTS, transaction_topic=records
    )
    common_args = "--data @data --facts @facts --stages deviations versioned-scoring"
    assert run(f"publish-facts {common_args}") == 0
    source_arg = "--source @data/transaction_topic.parquet"
    assert run(f"stream {source_arg} --live @live --state @state {common_args}") == 0
    assert collect_by_key(read("live/deviations"), "txn_id", "baseline_count") == {
        "T1": 50
    }
    assert collect_by_key(
        read("live/versioned-scores"), "record_key", "risk_score"
    ) == {"A": 0}
    assert run("compact @live/dead-letters") == 0
    assert "files became 1" in capsys.readouterr().out
    assert run("latency --data @data --analytics @zone") == 0
