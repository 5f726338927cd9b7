"""Test quality signals against reference counts and the label model against known accuracies."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from fraudloom.llm.label_model import fit_label_model
from fraudloom.llm.quality import assess_quality
from fraudloom.llm.queries import document_quality
from tests.llm.support import (
    documents,
    make_document_rows,
    make_edge_case_rows,
    prose,
    read_rows_by_doc_id,
    words_of,
)
from tests.support import collect_by_key, make_df, collect_rows

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def reference_counts(text):
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    covered = {
        i + n
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for n in range(3)
    }
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(covered),
    )


def test_counts_match_reference_for_edge_case_and_repetitive_rows(spark):
    repetitive = [
        "a a a",
        "a a a a",
        "a b c x a b c",
        "A b c a b c",
        "#1\n\n#1\n \n \n#1 ",
    ]
    repetitive.append("z " * 9999)
    rows = make_edge_case_rows() + make_document_rows(
        *repetitive, prose(5, 5000, "ab"), start=100
    )
    actual = collect_rows(assess_quality(documents(spark, rows)))
    actual_counts = Counter(
        (row["doc_id"], *map(row.get, COUNT_COLUMNS)) for row in actual
    )
    assert actual_counts == Counter(
        (row["doc_id"], *reference_counts(row["text"])) for row in rows
    )
    assert not any(row["kept"] for row in actual if not row["n_words"])
    assert all(0 < row["quality"] < 1 for row in actual)


def test_label_model_recovers_accuracies_without_labels(spark):
    rng = random.Random(0)
    accuracies = [(0.95, 0.9), (0.9, 0.6), (0.99, 0.3), (0.7, 0.8), (0.97, 0.7)]

    def sample_vote(is_good, good_accuracy, bad_accuracy):
        is_correct = rng.random() < (good_accuracy if is_good else bad_accuracy)
        return 0 if rng.random() < 0.2 else 1 if is_correct == is_good else -1

    names = [f"rule_{n}" for n in range(len(accuracies))]
    rows = [
        dict(zip(names, (sample_vote(n % 10 < 7, *pair) for pair in accuracies)))
        for n in range(20_000)
    ]
    votes_df = make_df(spark, dict.fromkeys(names, "int"), rows)
    model = fit_label_model(votes_df, list(map(F.col, names)))
    assert model.good_share == pytest.approx(0.7, abs=0.03)
    assert np.array(model.accuracies) == pytest.approx(np.array(accuracies), abs=0.05)


def test_rejects_low_quality_documents_but_tolerates_one_failed_rule(spark):
    clean = [prose(seed, 150) for seed in range(60)]
    low_quality = [text.upper().replace(" ", "!! ") for text in clean[:8]]
    low_quality += [text.replace(" ", "### ") for text in clean[:8]]
    repetitive = prose(99, 400) + "\nrefrain." * 6
    scored_df = assess_quality(
        documents(spark, make_document_rows(repetitive, *clean, *low_quality))
    )
    actual = collect_by_key(scored_df, "doc_id", "objections", "kept")
    assert actual[0] == (["repeated_lines"], True)
    assert [actual[n][1] for n in range(1, 77)] == [True] * 60 + [False] * 16


def test_keeps_all_clean_documents_and_handles_empty_corpus(spark):
    clean = make_document_rows(*[prose(seed, 60 + seed) for seed in range(40)])
    assert all(
        row["kept"] for row in collect_rows(assess_quality(documents(spark, clean)))
    )
    assert collect_rows(assess_quality(documents(spark, []))) == []


def test_quality_predictions_match_held_out_labels(spark, sample_dir):
    docs = read_rows_by_doc_id(sample_dir, "documents")
    labels = read_rows_by_doc_id(sample_dir, "labels")
    actual = {
        row["doc_id"]: row for row in collect_rows(document_quality(spark, sample_dir))
    }
    assert {n: tuple(map(row.get, COUNT_COLUMNS)) for n, row in actual.items()} == {
        n: reference_counts(row["text"]) for n, row in docs.items()
    }
    assert not any(row["kept"] and row["base_failed"] for row in actual.values())
    eligible_ids = [n for n in labels if not actual[n]["base_failed"]]
    assert (
        np.mean([actual[n]["kept"] == labels[n]["quality"] for n in eligible_ids])
        > 0.98
    )
