"""Test source mixing against hand-computed targets and fair queueing guarantees."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from fraudloom.llm.mixing import (
    mix_report,
    apply_mix,
    plan_mix,
    weights_by_source,
    round_robin_weights,
)
from fraudloom.llm.queries import source_mix
from tests.llm.support import documents, make_edge_case_rows, words_of
from tests.support import collect_by_key, collect_rows, settings

MAX_LENGTH = 20


def corpus():
    """Build a skewed corpus: source `a` has two thirds of the rows; `c` is too small for its weight."""
    rng = random.Random(0)
    sources = ["a"] * 400 + ["b"] * 100 + ["c"] * 5 + [None] * 100
    return [
        {"doc_id": n, "source": source, "text": "word " * rng.randint(0, MAX_LENGTH)}
        for n, source in enumerate(sources)
    ]


@pytest.fixture(scope="module")
def mix(spark):
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        return plan_mix(documents(spark, corpus()), round_robin_weights([1, 2, 3]))


def count_words_by_source(rows):
    return Counter(row["source"] for row in rows for _ in words_of(row["text"]))


def test_small_source_shortfall_is_redistributed_by_weight(mix):
    word_counts = count_words_by_source(corpus())
    words_per_weight = (word_counts.total() - 3 * word_counts["c"]) / 4
    targets = {
        "a": words_per_weight,
        "b": 2 * words_per_weight,
        "c": 3 * word_counts["c"],
        None: words_per_weight,
    }
    assert targets["b"] < 3 * word_counts["b"]
    report = collect_rows(mix_report(mix))
    assert {row["source"]: row["target"] for row in report} == pytest.approx(targets)
    assert all(row["taken"] in [row["size"] * n for n in range(4)] for row in report)
    for source, target in targets.items():
        sampled_words = sum(row["taken"] for row in report if row["source"] == source)
        assert abs(sampled_words - target) <= MAX_LENGTH
    assert 0 <= word_counts.total() - sum(row["taken"] for row in report) < MAX_LENGTH


def test_mix_prefixes_preserve_source_proportions(spark, mix):
    docs_df = documents(spark, corpus())
    mixed_rows = collect_rows(apply_mix(docs_df, mix))
    assert list(mixed_rows[0]) == docs_df.columns
    assert Counter(row["doc_id"] for row in mixed_rows) == +Counter(
        collect_by_key(mix_report(mix), "doc_id", "copies")
    )
    word_counts = count_words_by_source(mixed_rows)
    for end in range(50, len(mixed_rows), 50):
        prefix_counts = count_words_by_source(mixed_rows[:end])
        for source, size in word_counts.items():
            assert (
                abs(
                    prefix_counts[source]
                    - size * prefix_counts.total() / word_counts.total()
                )
                <= 2 * MAX_LENGTH
            )


def test_plan_is_independent_of_row_order_and_partitioning(spark, mix):
    reordered_mix = plan_mix(
        documents(spark, corpus()[::-1], partitions=1), round_robin_weights([1, 2, 3])
    )
    expected, actual = (
        collect_by_key(mix_report(plan), "doc_id", "taken")
        for plan in (mix, reordered_mix)
    )
    assert expected == actual


def test_edge_case_rows_of_only_weighted_source_are_sampled_once_per_epoch(spark):
    rows = [{**row, "source": None} for row in make_edge_case_rows()]
    docs_df = documents(
        spark, [*rows, {"doc_id": 99, "source": "unwanted", "text": "a b"}]
    )
    mix = plan_mix(docs_df, weights_by_source({None: 1}), share=5, max_epochs=2)
    sampled_sizes = Counter(
        (row["doc_id"], row["taken"]) for row in collect_rows(mix_report(mix))
    )
    expected_sizes = [(row["doc_id"], 2 * len(words_of(row["text"]))) for row in rows]
    assert sampled_sizes == Counter([*expected_sizes, (99, 0)])
    text_counts = Counter(row["text"] for row in collect_rows(apply_mix(docs_df, mix)))
    assert text_counts == Counter(
        row["text"] for row in rows * 2 if words_of(row["text"])
    )


def test_empty_input_returns_empty_mix(spark):
    empty_df = documents(spark, [])
    mix = plan_mix(empty_df, F.lit(1))
    assert collect_rows(mix_report(mix)) == collect_rows(apply_mix(empty_df, mix)) == []


def test_source_totals_are_within_one_document_of_targets(spark, sample_dir):
    by_source = source_mix(spark, sample_dir).groupBy("source", "target", "source_size")
    source_stats = by_source.agg(F.sum("taken"), F.sum("size"), F.max("size")).collect()
    assert sum(row.target for row in source_stats) == pytest.approx(
        sum(row.source_size for row in source_stats)
    )
    for _, target, source_size, sampled_size, total_size, max_doc_size in source_stats:
        assert total_size == source_size and abs(sampled_size - target) <= max_doc_size
