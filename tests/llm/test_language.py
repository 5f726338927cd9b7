"""Tests for language identification. The small training corpus uses two synthetic languages."""

from collections import Counter

import numpy as np
import pytest

from fraudloom.llm.kneser_ney import CharacterModel
from fraudloom.llm.language import fit_language_models, identify_languages
from fraudloom.llm.queries import document_languages
from tests.llm.support import (
    documents,
    make_document_rows,
    make_edge_case_rows,
    prose,
    read_rows_by_doc_id,
)
from tests.support import assert_same_rows, collect_by_key, collect_rows

ALPHABETS = {"aa": "aeioklmn", "bb": "aeiorstü"}


def pack_ngrams(*ngrams):
    return np.array(
        [np.frombuffer(ngram.encode("utf-16-le"), "<u8")[0] for ngram in ngrams]
    )


def reference_probability(counts, ngram):
    """Compute the interpolated Kneser-Ney probability from its recursive definition."""
    if not ngram:
        return 2.0**-16
    lower_order_prob = reference_probability(
        Counter(observed[1:] for observed in counts), ngram[1:]
    )
    count_of_counts = Counter(counts.values())
    discount = min(
        max(
            (count_of_counts[1] + 1)
            / (count_of_counts[1] + 2 * count_of_counts[2] + 2),
            0.1,
        ),
        0.9,
    )
    context_counts = [
        n for observed, n in counts.items() if observed[:-1] == ngram[:-1]
    ]
    if not context_counts:
        return lower_order_prob
    return (
        max(counts[ngram] - discount, 0)
        + discount * len(context_counts) * lower_order_prob
    ) / sum(context_counts)


@pytest.fixture(scope="module")
def learned(spark):
    rows = [
        {"doc_id": n, "text": prose(n, 60, letters), "lang": lang}
        for lang, letters in ALPHABETS.items()
        for n in range(150)
    ]
    invalid_rows = [
        {"text": None, "lang": "cc"},
        {"text": "123", "lang": "cc"},
        {"text": "xyz"},
    ]
    return fit_language_models(
        documents(spark, rows + invalid_rows), rejection_rate=0.1
    )


def test_character_model_matches_reference_and_sums_to_one():
    text = prose(0, 200, "abcde")
    counts = Counter(text[i : i + 4] for i in range(len(text) - 3))
    model = CharacterModel.fit(pack_ngrams(*counts), np.array(list(counts.values())))
    eval_ngrams = [*list(counts)[:20], "abcz", "zzab", "zzzz"]
    expected = [reference_probability(counts, ngram) for ngram in eval_ngrams]
    assert 2 ** -model.bits(pack_ngrams(*eval_ngrams)) == pytest.approx(
        expected, rel=1e-5
    )
    for context in ("abc", "zab", "zzz"):
        continuations = (
            pack_ngrams(context + "\0") | np.arange(1 << 16, dtype=np.uint64) << 48
        )
        assert (2 ** -model.bits(continuations)).sum() == pytest.approx(1, abs=1e-5)


def test_pruned_model_is_smoothed_with_unpruned_counts_and_sums_to_one(spark):
    docs_df = documents(
        spark,
        make_document_rows(prose(0, 1500, "abcdefg\ud55c"), lang="aa"),
        partitions=1,
    )
    full_model = fit_language_models(docs_df).models["aa"]
    pruned_model = fit_language_models(docs_df, max_ngrams=300).models["aa"]
    assert len(full_model.discounted[3].hashes) > 300
    for order, pruned_table in pruned_model.discounted.items():
        expected = dict(zip(*full_model.discounted[order]))
        assert 0 < len(pruned_table.hashes) <= 300
        assert pruned_table.weights == pytest.approx(
            [expected[key] for key in pruned_table.hashes], rel=1e-5
        )
    for context in ("abc", "a. ", ". \ud55c", "zzz"):
        continuations = (
            pack_ngrams(context + "\0") | np.arange(1 << 16, dtype=np.uint64) << 48
        )
        assert (2 ** -pruned_model.bits(continuations)).sum() == pytest.approx(
            1, abs=1e-5
        )


def test_predictions_are_independent_of_max_ngrams(spark):
    rows = [
        {"doc_id": n, "text": prose(n, 40, letters + "\ud55c"), "lang": lang}
        for lang, letters in ALPHABETS.items()
        for n in range(60)
    ]
    eval_df = documents(
        spark,
        rows
        + make_edge_case_rows()
        + make_document_rows(prose(7, 50, "qwxyzа"), start=100),
    )
    full_models, capped_models = (
        fit_language_models(
            documents(spark, rows), rejection_rate=0.25, max_ngrams=max_ngrams
        )
        for max_ngrams in (1_000_000, 1500)
    )
    assert len(capped_models.models["aa"].discounted[4].hashes) < 1500
    assert len(full_models.models["aa"].discounted[4].hashes) > 1500
    assert full_models.limits and capped_models.limits == pytest.approx(
        full_models.limits, rel=1e-12
    )
    expected = collect_rows(identify_languages(eval_df, full_models))
    assert_same_rows(collect_rows(identify_languages(eval_df, capped_models)), expected)


def test_identifies_known_languages_and_rejects_unknown_language(spark, learned):
    assert learned.models.keys() == learned.limits.keys() == ALPHABETS.keys()
    texts = [prose(999, 400, letters) for letters in (*ALPHABETS.values(), "qwxyzаб")]
    predictions_df = identify_languages(
        documents(spark, make_document_rows(*texts)), learned
    )
    assert collect_by_key(predictions_df, "doc_id", "lang") == {
        0: "aa",
        1: "bb",
        2: "und",
    }


def test_text_longer_than_one_block_is_scored_in_full(spark, learned):
    text = (
        prose(1, 1000, ALPHABETS["aa"]) * 600 + prose(1, 1000, ALPHABETS["bb"]) * 1000
    )
    rows = make_document_rows(
        prose(2, 99, ALPHABETS["aa"]), text, prose(3, 99, ALPHABETS["aa"])
    )
    predictions_df = identify_languages(documents(spark, rows, partitions=1), learned)
    assert collect_by_key(predictions_df, "doc_id", "nearest_lang") == {
        0: "aa",
        1: "bb",
        2: "aa",
    }


def test_classifies_all_edge_case_rows_and_marks_text_without_letters_undetermined(
    spark, learned
):
    predictions = collect_rows(
        identify_languages(documents(spark, make_edge_case_rows()), learned)
    )
    assert Counter(row["doc_id"] for row in predictions) == Counter(
        row["doc_id"] for row in make_edge_case_rows()
    )
    assert all(0 <= row["confidence"] <= 1 for row in predictions)
    undetermined = [row for row in predictions if row["nearest_lang"] == "und"]
    assert sorted(row["doc_id"] for row in undetermined) == [-2, -1, 0, 2]
    assert {(row["cross_entropy"], row["confidence"]) for row in undetermined} == {
        (None, 0)
    }


def test_handles_empty_input_and_breaks_ties_alphabetically(spark, learned):
    empty_df = documents(spark, [])
    single_doc_df = documents(spark, make_document_rows("abc"))
    assert collect_rows(identify_languages(empty_df, learned)) == []
    assert (
        identify_languages(single_doc_df, fit_language_models(empty_df))
        .first()
        .nearest_lang
        == "und"
    )
    duplicate_text_df = documents(
        spark, [{"text": "abc", "lang": lang} for lang in "yx"]
    )
    prediction = identify_languages(
        single_doc_df, fit_language_models(duplicate_text_df)
    ).first()
    assert (prediction.lang, prediction.confidence) == ("x", 0.5)


def test_held_out_accuracy_exceeds_threshold(spark, sample_dir):
    ground_truth = read_rows_by_doc_id(sample_dir, "documents")
    predictions = collect_rows(document_languages(spark, sample_dir))
    is_correct = [
        row["lang_pred"] == ground_truth[row["doc_id"]]["lang"]
        for row in predictions
        if row["held_out"]
    ]
    assert (
        len(predictions) == len(ground_truth)
        and len(is_correct) > 100
        and np.mean(is_correct) > 0.98
    )
