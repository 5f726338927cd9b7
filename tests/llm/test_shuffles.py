"""Tests for cross-partition aggregations and Arrow batch chunking."""

from itertools import accumulate

import pyarrow as pa
from pyspark.sql import functions as F

from fraudloom.llm import batches
from fraudloom.llm.shuffles import (
    prepare_for_text_join,
    most_frequent,
    with_key_totals,
    with_running_sums,
)
from tests.llm.support import make_edge_case_texts, words_of
from tests.support import collect_by_key, settings

MANY_PARTITIONS_CONF = {
    "spark.sql.shuffle.partitions": 12,
    "spark.sql.adaptive.coalescePartitions.enabled": False,
    "spark.sql.autoBroadcastJoinThreshold": -1,
}


def max_partition_size(df):
    return max(row["count"] for row in df.groupBy("task").count().collect())


def test_splits_words_on_ascii_whitespace():
    words = batches.Words.of(pa.array(make_edge_case_texts()))
    assert words.per_text.tolist() == [
        len(words_of(text)) for text in make_edge_case_texts()
    ]
    assert words.distinct.take(words.codes).to_pylist() == sum(
        map(words_of, make_edge_case_texts()), []
    )


def test_chunking_preserves_rows_and_bounds_chunk_size(monkeypatch):
    monkeypatch.setattr(batches, "CHUNK_BYTES", 10)
    texts = ["aaaa", None, "bbbb", "c" * 35, "", "dddd", "eeee"]
    batch = pa.record_batch({"text": texts})
    chunks = [
        chunk["text"].to_pylist()
        for chunk in batches.iter_chunks([batch, batch.slice(0, 0)])
    ]
    assert sum(chunks, []) == texts
    assert all(len("".join(filter(None, chunk[1:]))) <= 10 for chunk in chunks)


def test_running_sums_span_balanced_range_partitions(spark):
    df = spark.range(3000).withColumn("value", F.col("id") % 7)
    with settings(spark, MANY_PARTITIONS_CONF):
        sums_df = with_running_sums(df, [F.desc("id")], total=F.col("value"))
        actual = collect_by_key(sums_df, "id", "total")
        assert (
            max_partition_size(sums_df.withColumn("task", F.spark_partition_id())) < 750
        )
    descending_ids = range(2999, -1, -1)
    assert actual == dict(
        zip(descending_ids, accumulate(n % 7 for n in descending_ids))
    )


def test_key_totals_spread_hot_key_across_partitions(spark):
    df = spark.range(3000).withColumn("key", F.greatest(F.col("id"), F.lit(2000)))
    with settings(spark, MANY_PARTITIONS_CONF):
        totals_df = with_key_totals(
            df, ["key"], "id", n=(F.sum, F.lit(1)), first=(F.min, "id")
        )
        actual = collect_by_key(totals_df, "id", "n", "first")
        assert (
            max_partition_size(totals_df.withColumn("task", F.spark_partition_id()))
            < 1000
        )
    assert actual == {n: (2001, 0) if n <= 2000 else (1, n) for n in range(3000)}


def test_most_frequent_respects_per_group_limit(spark):
    counts_df = spark.range(2000).selectExpr(
        "id", "id % 2 AS group", "if(id < 20, 1000, 1) AS count"
    )
    top_ids = set(
        collect_by_key(
            most_frequent(counts_df, "id", 200, per=["group"]), "id", "count"
        )
    )
    assert top_ids >= set(range(20))
    assert all(100 < sum(n % 2 == group for n in top_ids) <= 200 for group in (0, 1))


def test_broadcasts_only_when_measured_size_is_below_threshold(spark, capsys):
    for threshold, expected_join in [
        (10**6, "BroadcastHashJoin"),
        (100, "ShuffledHashJoin"),
    ]:
        with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}):
            spark.range(1000).join(
                prepare_for_text_join(spark.range(10)), "id"
            ).explain()
        assert expected_join in capsys.readouterr().out
