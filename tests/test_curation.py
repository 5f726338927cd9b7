"""Tests for file landing and curation. All files, including malformed ones, are synthetic."""

import gzip
import io
import json
from datetime import date

import pytest
from pyspark.sql import functions as F

from fraudloom.errors import MissingSourceError
from fraudloom.plans.curation.cleaning import clean_fraud_reports, standardize_profiles
from fraudloom.plans.curation.datasets import curate_csv_files, curate_json_files
from fraudloom.plans.curation.landing import land_raw_files, require_sources
from fraudloom.sources import datasets, json_arrays, schemas
from fraudloom.sources.landing import LandingZone
from fraudloom.sources.raw_files import read_csv_records, read_json_objects
from fraudloom.sources.tables import Tables
from fraudloom.sources.topic import decode_transactions
from tests.support import (
    assert_same_rows,
    collect_by_key,
    make_csv_text,
    get_file_mtimes,
    make_delivery,
    make_df,
    make_json_text,
    record,
    report,
    collect_rows,
    settings,
    write_tables,
)

DELIVERIES = [
    make_delivery(1, "transactions", "a.csv.gz", None),
    make_delivery(2, "transactions", "a.csv.gz", "first é\r\n"),
    make_delivery(3, "transactions", "a.csv.gz", "changed"),
    make_delivery(4, "fraud-reports", "a.csv.gz", ""),
]


def make_landing_zone(spark, zone_dir, dataset, **file_contents):
    """Create a landing zone by writing gzipped files directly to the dataset directory."""
    (zone_dir / dataset.name).mkdir(parents=True)
    for name, text in file_contents.items():
        (zone_dir / dataset.name / f"{name}.gz").write_bytes(
            gzip.compress(text.encode())
        )
    return LandingZone(spark, str(zone_dir))


def partitions(table_dir):
    return {file.parent.name for file in get_file_mtimes(table_dir)}


def test_lands_first_available_delivery_per_target_unchanged(spark, tmp_path):
    data_dir = write_tables(tmp_path / "data", landing_files=DELIVERIES)
    zone_dir = tmp_path / "zone"
    result_df = land_raw_files(spark, data_dir, str(zone_dir))
    statuses = collect_by_key(result_df, "delivery_id", "status")
    assert statuses == {1: "missing", 2: "landed", 3: "skipped", 4: "landed"}
    assert (
        gzip.decompress((zone_dir / "transactions/a.csv.gz").read_bytes()).decode()
        == "first é\r\n"
    )
    with pytest.raises(MissingSourceError, match="a.csv.gz"):
        require_sources(result_df)


def test_landing_is_resumable_and_idempotent(spark, tmp_path):
    data_dir = write_tables(tmp_path / "data", landing_files=DELIVERIES)
    zone_dir = tmp_path / "zone"
    make_landing_zone(
        spark, zone_dir, datasets.TRANSACTIONS, **{"a.csv": "first é\r\n"}
    )
    original_mtimes = get_file_mtimes(zone_dir / "transactions")
    resumed_rows = collect_rows(land_raw_files(spark, data_dir, str(zone_dir)))
    assert_same_rows(resumed_rows, collect_rows(land_raw_files(spark, data_dir)))
    assert_same_rows(
        resumed_rows, collect_rows(land_raw_files(spark, data_dir, str(zone_dir)))
    )
    assert get_file_mtimes(zone_dir / "transactions") == original_mtimes


def test_landing_prevents_path_traversal_and_name_collisions(spark, tmp_path):
    names = ["../../a.gz", "a", "a.gz", "a+.gz", "a b", "a+b", "a~20b", ".a", "_a", ""]
    deliveries = [
        make_delivery(delivery_id, "..", name, name)
        for delivery_id, name in enumerate(names)
    ]
    data_dir = write_tables(tmp_path / "data", landing_files=deliveries)
    zone_dir = tmp_path / "zone"
    land_raw_files(spark, data_dir, str(zone_dir))
    contents = [
        gzip.decompress(file.read_bytes()).decode()
        for file in zone_dir.glob("*/[!._]*.gz")
    ]
    assert sorted(contents) == sorted(names)


def test_partitions_devices_and_quarantines_malformed_lines(spark, tmp_path):
    lines = ["S1,T,mobile,,,,,TRUE,no,3", "S2,T,tablet,,,,,false,true,many", "S3,short"]
    text = make_csv_text(schemas.SESSIONS_SCHEMA, *lines)
    zone = make_landing_zone(spark, tmp_path / "zone", datasets.DEVICES, devices=text)
    for _ in range(2):
        curated_df = curate_csv_files(zone, datasets.DEVICES, str(tmp_path))
    actual = collect_by_key(
        curated_df, "session_id", "is_vpn", "is_known_device", "login_attempt_count"
    )
    assert actual == {"S1": (True, None, 3), "S2": (False, True, None)}
    partition_dirs = partitions(tmp_path / "device-fingerprints")
    assert partition_dirs == {"device_type=mobile", "device_type=tablet"}
    quarantine_df = spark.read.parquet(str(tmp_path / "quarantine/device-fingerprints"))
    assert collect_rows(quarantine_df) == [
        {"file_name": "devices.gz", "raw_line": "S3,short"}
    ]


def test_malformed_json_file_yields_no_rows_and_is_quarantined(spark, tmp_path):
    valid_json = make_json_text(
        report("R1", "T", fraud_type="counterfeit", amount_disputed="n/a")
    )
    truncated_json = make_json_text(report("R2", "T"), report("R3", "T"))[:-5]
    zone = make_landing_zone(
        spark, tmp_path / "zone", datasets.REPORTS, whole=valid_json, cut=truncated_json
    )
    curated_df = curate_json_files(zone, datasets.REPORTS, str(tmp_path))
    assert collect_by_key(curated_df, "report_id", "txn_id", "amount_disputed") == {
        "R1": ("T", None)
    }
    assert partitions(tmp_path / "fraud-reports") == {"fraud_type=counterfeit"}
    quarantine_df = spark.read.parquet(str(tmp_path / "quarantine/fraud-reports"))
    assert collect_rows(quarantine_df) == [{"file_name": "cut.gz"}]


def test_reads_all_lines_from_small_and_large_csv_files(spark, tmp_path):
    make_landing_zone(
        spark,
        tmp_path,
        datasets.MERCHANTS,
        small="a\n1",
        large="a\n" + "12345\n" * 5000,
    )
    dataset_dir = str(tmp_path / datasets.MERCHANTS.name)
    line_counts_df = (
        read_csv_records(spark, dataset_dir, ["a"], large_bytes=40)
        .groupBy("raw_line")
        .count()
    )
    assert collect_by_key(line_counts_df, "raw_line", "count") == {
        "1": 1,
        "12345": 5000,
    }


@pytest.mark.parametrize("read_size", [1, 3, 1000])
def test_json_array_parsing_is_independent_of_chunk_size(monkeypatch, read_size):
    monkeypatch.setattr(json_arrays, "_READ_CHARACTERS", read_size)
    objects = [
        {},
        {"a": '}]",{\\ é😀' * 9, "b": [{"c": -1.5e10}, None, True]},
        {"a": False},
    ]
    for text in (
        json.dumps(objects),
        json.dumps(objects, indent=2, ensure_ascii=False) + "\r\n",
    ):
        assert (
            list(map(json.loads, json_arrays.iter_json_objects(io.StringIO(text))))
            == objects
        )
    assert list(json_arrays.iter_json_objects(io.StringIO(" [ ] "))) == []
    invalid_inputs = [
        "",
        "{}",
        "[{}",
        "[{},]",
        "[{} {}]",
        "[{}] x",
        "[{}][]",
        "[{}, 1]",
    ]
    invalid_inputs += ['[{"a": NaN}]', '[{"a']
    for text in invalid_inputs:
        with pytest.raises(ValueError):
            list(json_arrays.iter_json_objects(io.StringIO(text)))


def test_large_json_file_is_repartitioned_with_positions_unless_malformed(
    spark, tmp_path
):
    text = json.dumps([{"n": n} for n in range(25_000)])
    make_landing_zone(
        spark, tmp_path / "a zone", datasets.CUSTOMERS, whole=text, followed=text + "]"
    )
    dataset_dir = str(tmp_path / "a zone" / datasets.CUSTOMERS.name)
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        objects_df = read_json_objects(spark, dataset_dir, large_bytes=1000)
        rows = collect_rows(objects_df.withColumn("task", F.spark_partition_id()))
    assert [
        row["object_text"] for row in rows if row["stored_name"] == "followed.gz"
    ] == [None]
    valid_rows = [row for row in rows if row["stored_name"] == "whole.gz"]
    assert len(valid_rows) == 25_000 and len({row["task"] for row in valid_rows}) > 1
    assert all(
        json.loads(row["object_text"]) == {"n": row["position"]} for row in valid_rows
    )


def test_json_type_mismatches_become_null(spark, tmp_path):
    customers = [
        {
            "customer_id": "U1",
            "card_id": {"a": 1},
            "typical_categories": '["a"]',
            "age": 3,
        },
        {
            "customer_id": "U2",
            "card_id": '{"a":1}',
            "typical_categories": ["a", None],
            "age": [3],
        },
    ]
    zone = make_landing_zone(
        spark, tmp_path / "zone", datasets.CUSTOMERS, day=json.dumps(customers)
    )
    curated_df = curate_json_files(zone, datasets.CUSTOMERS, str(tmp_path))
    actual = collect_by_key(
        curated_df, "customer_id", "card_id", "typical_categories", "age"
    )
    assert actual == {"U1": (None, None, 3), "U2": ('{"a":1}', ["a", None], None)}
    topic_record = record(0, '{"txn_id": "T", "card_id": ["A"], "merchant_id": "[M]"}')
    decoded_df = decode_transactions(
        make_df(spark, schemas.TOPIC_RECORDS_SCHEMA, [topic_record])
    )
    assert collect_by_key(decoded_df, "txn_id", "card_id", "merchant_id") == {
        "T": (None, "[M]")
    }


def test_standardize_profiles_is_idempotent(spark, awkward_dir):
    clean_df = standardize_profiles(Tables(spark, awkward_dir).profiles).drop(
        "income_was_null"
    )
    assert_same_rows(
        collect_rows(standardize_profiles(clean_df).drop("income_was_null")),
        collect_rows(clean_df),
    )


def test_curates_valid_reports_and_quarantines_invalid_reports(
    spark, awkward_dir, tmp_path
):
    checked_rows = collect_rows(clean_fraud_reports(spark, awkward_dir, str(tmp_path)))
    valid_rows = collect_rows(spark.read.parquet(str(tmp_path / "clean-fraud-reports")))
    invalid_rows = collect_rows(
        spark.read.parquet(str(tmp_path / "quarantine/clean-fraud-reports"))
    )
    assert valid_rows and invalid_rows
    assert_same_rows(
        valid_rows, [row for row in checked_rows if not row["failed_rules"]]
    )
    assert_same_rows(invalid_rows, [row for row in checked_rows if row["failed_rules"]])
