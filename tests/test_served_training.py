"""Tests for the cost of preparing a model for serving. All transactions are synthetic."""

from fraudloom.operators import joins
from fraudloom.sources.tables import Tables
from fraudloom.streaming.serving import ModelBundle
from tests.support import payment, settings, write_tables


def test_hot_merchant_detection_does_not_compute_timelines(
    spark, tmp_path, monkeypatch
):
    sampled_dfs = []
    monkeypatch.setattr(
        joins, "hot_key_filter", lambda df, keys: sampled_dfs.append(df)
    )
    tables = Tables(
        spark, write_tables(tmp_path / "data", card_transactions=[payment("T1")])
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        ModelBundle(spark, str(tmp_path / "model")).prepare(tables, tables.transactions)
    assert [df.columns for df in sampled_dfs] == [tables.transactions.columns]
