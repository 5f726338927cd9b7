"""Helpers to build test tables and compare results. All IDs, names and amounts are synthetic."""

import json
import math
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from fraudloom.sources import schemas
from fraudloom.sources.topic import stream_files, stream_topic
from fraudloom.streaming.ingest import start_deduplication, start_ingest
from fraudloom.streaming.job import StreamJob

TABLE_SCHEMAS = {
    "card_transactions": schemas.TRANSACTIONS_SCHEMA,
    "customer_profiles": schemas.PROFILES_SCHEMA,
    "merchant_directory": schemas.MERCHANTS_SCHEMA,
    "fraud_reports": schemas.REPORTS_SCHEMA,
    "device_fingerprints": schemas.SESSIONS_SCHEMA,
    "review_flags": schemas.REVIEW_FLAGS_SCHEMA,
    "profile_history": schemas.PROFILE_HISTORY_SCHEMA,
    "transaction_topic": schemas.TOPIC_RECORDS_SCHEMA,
    "consumer_commits": schemas.CONSUMER_COMMITS_SCHEMA,
    "landing_files": schemas.DELIVERIES_SCHEMA,
}
START_TIME = datetime(2025, 3, 1, tzinfo=UTC)

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "boolean": pa.bool_(),
    "timestamp": pa.timestamp("us", "UTC"),
    "decimal(12,2)": pa.decimal128(12, 2),
    "array<string>": pa.list_(pa.string()),
}


def at(seconds=0, days=0):
    return START_TIME + timedelta(days=days, seconds=seconds)


def make_arrow_table(schema, rows):
    return pa.Table.from_pylist(
        list(rows),
        pa.schema({name: _ARROW_TYPES[dtype] for name, dtype in schema.items()}),
    )


def make_df(spark, schema, rows):
    """Create a DataFrame from dicts, filling missing columns with null."""
    return spark.createDataFrame(make_arrow_table(schema, rows))


def write_tables(data_dir, **rows_by_table):
    """Write every table to `data_dir` as Parquet; unspecified tables are written empty."""
    Path(data_dir).mkdir(parents=True, exist_ok=True)
    for name, schema in TABLE_SCHEMAS.items():
        table = make_arrow_table(schema, rows_by_table.pop(name, []))
        pq.write_table(table, Path(data_dir) / f"{name}.parquet")
    assert not rows_by_table
    return str(data_dir)


def payment(txn_id, seconds=0, card="A", amount="10", **columns):
    return {
        "txn_id": txn_id,
        "txn_time": None if seconds is None else at(seconds),
        "card_id": card,
        "amount": None if amount is None else Decimal(amount),
        **columns,
    }


def report(report_id, txn_id, resolution="confirmed_fraud", **columns):
    return {
        "report_id": report_id,
        "txn_id": txn_id,
        "resolution": resolution,
        **columns,
    }


def make_delivery(delivery_id, dataset, file_name, text, day=0):
    return {
        "delivery_id": delivery_id,
        "dataset": dataset,
        "file_name": file_name,
        "delivered_at": at(days=day),
        "file_text": text,
    }


def make_csv_text(schema, *lines, end="\n"):
    return end.join([",".join(map(schemas.source_name, schema)), *lines])


def make_payment_csv_line(
    txn_id, txn_time="2025-03-01 10:00:00", card="A", amount="10.00", merchant="M"
):
    return (
        f"{txn_id},{txn_time},{card},{merchant},{amount},usd,Retail ,us, online,FALSE"
    )


def as_json(row):
    """Serialize a row to JSON with source field names, naive timestamps and unquoted numbers."""

    def serialize_value(value):
        return (
            value.strftime("%Y-%m-%d %H:%M:%S")
            if isinstance(value, datetime)
            else float(value)
        )

    payload = {schemas.source_name(name): value for name, value in row.items()}
    return json.dumps(payload, default=serialize_value)


def make_json_text(*rows):
    return "[\n" + ",\n".join(map(as_json, rows)) + "\n]"


def record(offset, value, partition=0):
    """Build a topic record that arrives `offset` seconds after `START_TIME`."""
    return {
        "topic_partition": partition,
        "record_offset": offset,
        "arrived_at": at(offset),
        "record_value": as_json(value) if isinstance(value, dict) else value,
    }


def _arrow_to_dicts(table):
    def normalize_timestamp(value):
        if isinstance(value, datetime):
            return value.astimezone(UTC) if value.tzinfo else value.replace(tzinfo=UTC)
        return value

    return [
        {name: normalize_timestamp(value) for name, value in row.items()}
        for row in table.to_pylist()
    ]


def collect_rows(df):
    return _arrow_to_dicts(df.toArrow())


def collect_by_key(df, key, *columns):
    """Map each key to its column value, or a tuple for multiple columns. Keys must be unique."""
    rows = collect_rows(df.select(key, *columns))
    assert len({row[key] for row in rows}) == len(rows)
    if len(columns) == 1:
        return {row[key]: row[columns[0]] for row in rows}
    return {row[key]: tuple(row[name] for name in columns) for row in rows}


def run_sql_to_arrow(data_dir, query):
    with duckdb.connect(config={"threads": 2}) as conn:
        conn.execute("SET TimeZone = 'UTC'")
        for name in TABLE_SCHEMAS:
            if name in query:
                conn.execute(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
        return conn.sql(query).to_arrow_table()


def run_sql(data_dir, query):
    return _arrow_to_dicts(run_sql_to_arrow(data_dir, query))


def _sort_table(table):
    """Sort by all columns, with floating-point columns last because they may differ by rounding."""
    fields = sorted(table.schema, key=lambda field: pa.types.is_floating(field.type))
    with duckdb.connect(config={"threads": 2}) as conn:
        conn.register("unsorted", table)
        order_by = ", ".join(f'"{field.name}"' for field in fields)
        return conn.sql(f"FROM unsorted ORDER BY {order_by}").to_arrow_table()


def assert_same_table(actual, expected):
    """Like `assert_same_rows`, for Arrow tables. Types may differ if the cast is lossless."""
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    actual = _sort_table(actual)
    expected = _sort_table(expected.cast(actual.schema))

    def columns_match(left, right):
        if not pa.types.is_floating(left.type):
            return left.equals(right)
        is_close = np.allclose(
            left.fill_null(0), right.fill_null(0), rtol=1e-9, atol=1e-10
        )
        return is_close and left.is_null().equals(right.is_null())

    if not all(map(columns_match, actual.columns, expected.columns)):
        assert_same_rows(_arrow_to_dicts(actual), _arrow_to_dicts(expected))


def assert_same_rows(actual, expected):
    """Assert that columns and rows match, ignoring row order and floating-point rounding."""

    def sort_key(row):
        non_floats = [value for value in row.values() if not isinstance(value, float)]
        return repr(non_floats), [
            value for value in row.values() if isinstance(value, float)
        ]

    def values_match(left, right):
        if isinstance(left, float) and isinstance(right, float):
            return math.isclose(left, right, rel_tol=1e-8, abs_tol=1e-9)
        return left == right

    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows in place of {len(expected)}"
    for actual_row, expected_row in zip(
        sorted(actual, key=sort_key), sorted(expected, key=sort_key)
    ):
        is_equal = list(actual_row) == list(expected_row) and all(
            map(values_match, actual_row.values(), expected_row.values())
        )
        assert is_equal, f"got\n{actual_row}\nin place of\n{expected_row}"


@contextmanager
def settings(spark, values):
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, str(value))
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def get_file_mtimes(directory):
    """Map each non-hidden file under `directory` to its modification time."""
    files = [path for path in Path(directory).rglob("[!._]*") if path.is_file()]
    return {path: path.stat().st_mtime_ns for path in files}


def area_under_roc(scores, is_fraud):
    n_pos, n_neg = is_fraud.sum(), (~is_fraud).sum()
    return (scores.rank()[is_fraud].sum() - n_pos * (n_pos + 1) / 2) / (n_pos * n_neg)


class FileStreamHarness:
    """Test harness that feeds a streaming job by adding files to its source one at a time."""

    def __init__(
        self, spark, base_dir, schema=schemas.TOPIC_RECORDS_SCHEMA, **job_kwargs
    ):
        self.job = StreamJob(
            spark, str(base_dir / "output"), str(base_dir / "state"), **job_kwargs
        )
        self.source = base_dir / "source"
        self.schema = schema
        self.source.mkdir()

    def add(self, *rows):
        name = f"{len(list(self.source.iterdir()))}.parquet"
        pq.write_table(make_arrow_table(self.schema, rows), self.source / f".{name}")
        (self.source / f".{name}").rename(self.source / name)
        return stream_files(self.job.spark, str(self.source), self.schema)

    def add_once(self, *rows):
        """Add rows and return a deduplicated stream of all rows added so far."""
        table = self.job.table("distinct", self.schema)
        start_deduplication(self.job, self.add(*rows), table)
        return table.stream()

    def ingest(self, *records):
        self.add(*records)
        return start_ingest(self.job, stream_topic(self.job.spark, str(self.source)))

    def forget_last_batch(self, stage):
        """Delete the stage's last checkpoint commit to simulate a crash after the batch write."""
        commits_dir = Path(self.job.state_dir, stage, "commits")
        last_batch_id = max(int(file.name) for file in commits_dir.glob("[0-9]*"))
        for name in (str(last_batch_id), f".{last_batch_id}.crc"):
            (commits_dir / name).unlink(missing_ok=True)
