"""Tests for table storage, file formats and scratch space."""

import json
from collections import Counter
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark import SparkContext
from pyspark.sql import functions as F

from fraudloom.errors import RowMismatchError
from fraudloom.plans.curation.storage import (
    append_with_schema_evolution,
    audit_partition_storage,
    convert_table,
    encode_transaction_records,
)
from fraudloom.sources import schemas, scratch
from fraudloom.sources.commits import CommitTable
from fraudloom.sources.formats import FORMATS
from fraudloom.sources.tables import (
    Tables,
    overwrite_table,
    read_published,
    overwrite_partitions,
)
from fraudloom.sources.topic import decode_transactions, from_kafka, to_kafka
from tests.support import (
    assert_same_rows,
    at,
    collect_by_key,
    get_file_mtimes,
    make_df,
    record,
    collect_rows,
)

KEY_VALUE_SCHEMA = {"key": "string", "value": "int"}


def make_key_value_df(spark, **values):
    return make_df(
        spark,
        KEY_VALUE_SCHEMA,
        [{"key": key, "value": value} for key, value in values.items()],
    )


def test_latest_returns_last_committed_row_per_key(spark, tmp_path):
    table = CommitTable(spark, str(tmp_path / "table"), KEY_VALUE_SCHEMA)
    assert collect_rows(table.latest("key")) == []
    for changes in ({"a": 1, "b": 1}, {"b": 2, "c": 2}, {"c": None}):
        table.commit(make_key_value_df(spark, **changes))
    assert collect_by_key(table.latest("key"), "key", "value") == {
        "a": 1,
        "b": 2,
        "c": None,
    }


def test_numbered_commit_is_idempotent(spark, tmp_path):
    table = CommitTable(spark, str(tmp_path), KEY_VALUE_SCHEMA)
    table.commit(make_key_value_df(spark, a=1), 7)
    table.commit(make_key_value_df(spark, a=2), 7)
    assert collect_by_key(table.read(), "key", "value") == {"a": 1}


def test_failed_commit_leaves_table_unchanged(spark, tmp_path):
    table = CommitTable(spark, str(tmp_path), KEY_VALUE_SCHEMA)
    table.commit(make_key_value_df(spark, a=1))
    failing_expr = F.when(F.col("id") == 3, F.raise_error("stopped")).otherwise(2)
    with pytest.raises(Exception, match="stopped"):
        table.commit(
            spark.range(4).withColumns({"key": F.lit("a"), "value": failing_expr})
        )
    assert table.numbers() == [0]
    assert collect_by_key(table.read(), "key", "value") == {"a": 1}


@pytest.mark.parametrize("keys", [[], ["key"]])
def test_compacted_table_preserves_data_and_accepts_new_commits(spark, tmp_path, keys):
    table = CommitTable(spark, str(tmp_path), KEY_VALUE_SCHEMA)
    table.commit(make_key_value_df(spark, a=1, b=1), 998)
    table.commit(make_key_value_df(spark, b=None))
    CommitTable.found_at(spark, str(tmp_path)).compact(keys)
    assert len(table.read().inputFiles()) == 1 and table.read().count() == 3 - len(keys)
    assert table.superseded() == [f"{tmp_path}/block=0"]
    table.commit(make_key_value_df(spark, a=9), 999)
    table.commit(make_key_value_df(spark, c=3))
    assert table.numbers() == [1000]
    assert collect_by_key(table.latest("key"), "key", "value") == {
        "a": 1,
        "b": None,
        "c": 3,
    }


def test_compaction_aborts_on_row_mismatch(spark, tmp_path, monkeypatch):
    table = CommitTable(spark, str(tmp_path), KEY_VALUE_SCHEMA)
    table.commit(make_key_value_df(spark, a=1, b=2))
    mtimes_before = get_file_mtimes(tmp_path)
    monkeypatch.setattr(type(table.read()), "coalesce", lambda df, _: df.replace(2, 3))
    with pytest.raises(RowMismatchError):
        table.compact()
    assert get_file_mtimes(tmp_path) == mtimes_before


def test_failed_overwrite_leaves_previous_table_readable(spark, tmp_path):
    path = str(tmp_path / "table")
    overwrite_table(make_key_value_df(spark, a=1), path)
    mtimes_before = get_file_mtimes(tmp_path)
    with pytest.raises(Exception, match="stopped"):
        overwrite_table(
            make_key_value_df(spark, a=2).select(F.raise_error("stopped").cast("int")),
            path,
        )
    assert get_file_mtimes(tmp_path) == mtimes_before
    assert collect_by_key(spark.read.parquet(path), "key", "value") == {"a": 1}


def test_table_stays_readable_after_crash_during_version_swap(spark, tmp_path):
    overwrite_table(make_key_value_df(spark, a=1), str(tmp_path / "table"))
    (tmp_path / "_superseded/table").mkdir(parents=True)
    (tmp_path / "table").rename(tmp_path / "_superseded/table/1")
    assert collect_by_key(
        read_published(spark, str(tmp_path), "table"), "key", "value"
    ) == {"a": 1}


def test_full_overwrite_drops_old_partitions_and_partition_overwrite_keeps_them(
    spark, tmp_path
):
    path = str(tmp_path)
    overwrite_table(make_key_value_df(spark, a=1, b=1), path, ["key"])
    overwrite_partitions(make_key_value_df(spark, b=2), path, ["key"])
    assert collect_by_key(spark.read.parquet(path), "key", "value") == {"a": 1, "b": 2}
    assert collect_by_key(
        overwrite_table(make_key_value_df(spark, c=3), path, ["key"]), "key", "value"
    ) == {"c": 3}


@pytest.mark.parametrize("storage_format", ["csv", "json", "orc"])
def test_format_conversion_is_lossless(spark, awkward_dir, tmp_path, storage_format):
    tables = Tables(spark, awkward_dir)
    source_path = tables.path("card_transactions")
    converted_df = convert_table(
        spark, source_path, "parquet", str(tmp_path), storage_format
    )
    assert_same_rows(collect_rows(converted_df), collect_rows(tables.transactions))


def test_schema_is_inferred_when_not_provided(spark, tmp_path):
    (tmp_path / "rows.csv").write_text("key,value\na,1\n")
    assert FORMATS["csv"].read(spark, str(tmp_path)).dtypes == list(
        KEY_VALUE_SCHEMA.items()
    )


def test_schema_evolution_does_not_rewrite_existing_files(spark, tmp_path):
    append_with_schema_evolution(
        make_key_value_df(spark, old=None), str(tmp_path), "value"
    )
    mtimes_before = get_file_mtimes(tmp_path)
    append_with_schema_evolution(
        make_key_value_df(spark, new=5), str(tmp_path), "value"
    )
    assert mtimes_before.items() <= get_file_mtimes(tmp_path).items()
    merged_df = FORMATS["parquet"].read(spark, str(tmp_path))
    assert collect_by_key(merged_df, "key", "value") == {"old": None, "new": 5}


def test_storage_audit_reports_row_and_file_statistics(spark, awkward_dir, tmp_path):
    audit_rows = collect_rows(
        audit_partition_storage(spark, awkward_dir, str(tmp_path))
    )
    transactions = collect_rows(Tables(spark, awkward_dir).transactions.distinct())
    channel_counts = Counter(
        (row["channel"] or "").strip().lower() or None for row in transactions
    )
    assert {row["channel"]: row["row_count"] for row in audit_rows} == channel_counts
    assert sum(row["row_share"] for row in audit_rows) == pytest.approx(1)
    file_sizes = [file.stat().st_size for file in get_file_mtimes(tmp_path)]
    assert sum(row["file_count"] for row in audit_rows) == len(file_sizes)
    assert sum(row["total_bytes"] for row in audit_rows) == sum(file_sizes)


def test_encoded_records_decode_to_original_transactions(spark, awkward_dir):
    txns_by_id = {
        row["txn_id"]: row
        for row in collect_rows(Tables(spark, awkward_dir).transactions)
    }
    encoded_df = encode_transaction_records(spark, awkward_dir)
    records = collect_by_key(encoded_df, "txn_id", "record_key", "record_value")
    assert records.keys() == txns_by_id.keys()
    for txn_id, (key, payload) in records.items():
        expected = {
            name: value
            for name, value in txns_by_id[txn_id].items()
            if value is not None
        }
        if "txn_time" in expected:
            expected["timestamp"] = expected.pop("txn_time").strftime(
                "%Y-%m-%d %H:%M:%S"
            )
        assert (key, json.loads(payload, parse_float=Decimal)) == (
            expected.get("card_id"),
            expected,
        )
        assert "\n" not in payload
    amounts = collect_by_key(
        decode_transactions(encoded_df.drop("txn_id")), "txn_id", "amount"
    )
    assert amounts == {txn_id: row["amount"] for txn_id, row in txns_by_id.items()}


def test_records_round_trip_through_kafka_schema(spark):
    input_record = {**record(0, '{"txn_id": "é"}'), "record_key": "A"}
    kafka_df = to_kafka(
        make_df(spark, schemas.TOPIC_RECORDS_SCHEMA, [input_record])
    ).select(
        F.col("key").cast("binary"),
        F.col("value").cast("binary"),
        F.lit(0).alias("partition"),
        F.lit(0).alias("offset"),
        F.lit(at()).alias("timestamp"),
    )
    assert collect_rows(from_kafka(kafka_df)) == [input_record]


def test_scratch_space_uses_shared_dir_and_cleans_up_only_its_own_files(spark):
    shared_dir = Path(spark.conf.get(scratch.SHARED_FOLDER_SETTING))
    other_job_file = shared_dir / "of-another-job"
    other_job_file.touch()
    outer_df = scratch.materialize(make_key_value_df(spark, b=2))
    mtimes_before = get_file_mtimes(shared_dir)
    with scratch.scratch_space(spark):
        files = scratch.materialize(make_key_value_df(spark, a=1)).inputFiles()
        assert files and all(file.startswith(shared_dir.as_uri()) for file in files)
    assert (
        get_file_mtimes(shared_dir) == mtimes_before
        and other_job_file in mtimes_before
        and outer_df.count() == 1
    )


def test_materialized_result_is_readable_after_intermediate_cleanup(spark):
    intermediate_files = []

    def compute():
        intermediate_files.append(
            scratch.materialize(make_key_value_df(spark, a=1)).inputFiles()
        )
        return spark.read.parquet(*intermediate_files[0])

    assert collect_by_key(
        scratch.materialize_result(spark, compute), "key", "value"
    ) == {"a": 1}
    assert not any(
        Path(file.removeprefix("file://")).exists() for file in intermediate_files[0]
    )


def test_scratch_dir_requires_shared_storage_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(scratch, "SHARED_FOLDER_SETTING", "spark.unset.dir")
    monkeypatch.setattr(SparkContext, "getCheckpointDir", lambda _: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(ValueError, match="that all executors share"):
        scratch.scratch_dir(spark, "step")
