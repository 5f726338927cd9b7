"""Tests for replaying a table in bounded micro-batches. All transactions are synthetic."""

import pyarrow.parquet as pq

from fraudloom.operators.skew import TASK_ROWS_CONF_KEY
from fraudloom.sources import schemas
from fraudloom.streaming.windows import stream_sliding_velocity
from tests.support import make_arrow_table, at, collect_by_key, payment, settings


def test_windows_accumulate_across_batches_and_ignore_duplicates(spark, tmp_path):
    table_dir = tmp_path / "card_transactions.parquet"
    table_dir.mkdir()
    for name, indices in {"a": range(6), "b": range(4, 7)}.items():
        payments = [payment(f"T{n}", n) for n in indices]
        pq.write_table(
            make_arrow_table(schemas.TRANSACTIONS_SCHEMA, payments),
            table_dir / f"{name}.parquet",
        )
    with settings(spark, {TASK_ROWS_CONF_KEY: 1, "spark.sql.shuffle.partitions": 1}):
        alerts_df = stream_sliding_velocity(spark, str(tmp_path))
    assert collect_by_key(alerts_df, "window_start", "txn_count") == {
        at(-120 * n): 7 for n in range(5)
    }
    assert any("commit=1" in path for path in alerts_df.inputFiles())
