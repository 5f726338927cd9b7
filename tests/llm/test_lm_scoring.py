"""Tests for the log-bilinear language model and document scoring."""

import math
import random
import tracemalloc
from collections import Counter

import numpy as np
import pytest

from fraudloom.llm.lm_scoring import fit_language_model, score_documents
from fraudloom.llm.log_bilinear import CONTEXT_SIZE, LogBilinear, Trainer
from fraudloom.llm.queries import document_likelihoods
from tests.llm.support import (
    ascii_lower,
    documents,
    make_document_rows,
    make_edge_case_rows,
    read_rows_by_doc_id,
    words_of,
)
from tests.support import assert_same_rows, collect_by_key, collect_rows

SYMBOLS = 7


@pytest.fixture
def network():
    rng = np.random.default_rng(0)
    template = LogBilinear.initial(np.full(SYMBOLS, 1 / SYMBOLS), 3, rng)
    return template.shaped_like(rng.normal(0, 0.5, len(template.flat())))


def tokenize(text):
    return [*words_of(ascii_lower(text)), None]


def reference_scores(train_texts, rows):
    counts = Counter(token for text in train_texts for token in tokenize(text))
    smoothed_total = counts.total() + 0.5 * (len(counts) + 1)
    for row in rows:
        token_counts = [counts[token] for token in tokenize(row["text"])]
        yield {
            "doc_id": row["doc_id"],
            "n_tokens": len(token_counts),
            "n_known": sum(map(bool, token_counts)),
            "unigram_score": math.fsum(
                math.log10((count + 0.5) / smoothed_total) for count in token_counts
            ),
        }


def test_probabilities_of_all_symbols_sum_to_one(network):
    windows = np.array([[1, 5, 2, symbol] for symbol in range(SYMBOLS)])
    assert np.exp(network.log_probabilities(windows)).sum() == pytest.approx(1)


def test_gradient_matches_finite_differences_of_nce_loss(network):
    rng = np.random.default_rng(1)
    windows = rng.integers(SYMBOLS, size=(20, CONTEXT_SIZE + 1))
    noise = rng.integers(SYMBOLS, size=(4, 20))
    log_expected_counts = np.log(np.full(SYMBOLS, 4 / SYMBOLS))

    def compute_loss(params):
        model, total = network.shaped_like(params), 0.0
        for (*context, target), noise_ids in zip(windows, noise.T):
            predicted = sum(map(np.matmul, model.inputs[context], model.positions))
            log_odds = model.outputs @ predicted + model.bias - log_expected_counts
            total += (
                np.logaddexp(0, -log_odds[target])
                + np.logaddexp(0, log_odds[noise_ids]).sum()
            )
        return total / len(windows)

    params = network.flat()
    numerical_grad = [
        (compute_loss(params + step) - compute_loss(params - step)) / 2e-6
        for step in 1e-6 * np.eye(len(params))
    ]
    assert network.gradient(
        windows, noise, log_expected_counts
    ).flat() == pytest.approx(numerical_grad, abs=1e-6)


def test_zero_padding_embeddings_to_even_dimension_preserves_gradient(network):
    def pad_embeddings(model):
        inputs, positions, outputs, bias = model
        inputs, outputs = (
            np.pad(matrix, [(0, 0), (0, 1)]) for matrix in (inputs, outputs)
        )
        return LogBilinear(
            inputs, np.pad(positions, [(0, 0), (0, 1), (0, 1)]), outputs, bias
        )

    rng = np.random.default_rng(2)
    windows = rng.integers(SYMBOLS, size=(20, 2 * CONTEXT_SIZE + 1))
    batch = windows, rng.integers(SYMBOLS, size=(4, 20)), np.zeros(SYMBOLS)
    expected = pad_embeddings(network.gradient(*batch)).flat()
    assert pad_embeddings(network).gradient(*batch).flat() == pytest.approx(expected)


def test_log_probability_of_rare_symbol_does_not_underflow():
    model = LogBilinear.initial(np.array([1.0, 1e-60]), 2, np.random.default_rng(0))
    log_probs = model.log_probabilities(np.array([[0, 0, 0, 0], [0, 0, 0, 1]]))
    assert log_probs == pytest.approx([0, math.log(1e-60)], abs=0.1)


def test_training_step_has_bounded_peak_memory():
    rng = np.random.default_rng(0)
    frequencies = np.full(SYMBOLS, 1 / SYMBOLS)
    model = LogBilinear.initial(frequencies, 16, rng, extra_inputs=30_000)
    trainer = Trainer(model, frequencies, 0.01, 0)
    tracemalloc.start()
    trainer.learn(rng.integers(SYMBOLS, size=(20, CONTEXT_SIZE + 1)), 20)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak_bytes < 2.5 * model.flat().nbytes


def test_edge_case_scores_match_reference_when_vocabulary_exceeds_head_size(spark):
    rows = make_edge_case_rows() + make_document_rows(
        "X x X y", "x Y unseen", start=100
    )
    train_rows = [row for row in rows if row["doc_id"] not in (5, 101)]
    model = fit_language_model(documents(spark, train_rows), head_size=50)
    assert 0 < len(model.head) <= 50 < model.n_distinct
    scored_df = score_documents(documents(spark, rows), model)
    expected = list(reference_scores([row["text"] for row in train_rows], rows))
    assert_same_rows(collect_rows(scored_df.select(*expected[0])), expected)
    scores = [row.score for row in scored_df.filter("doc_id IN (4, 5)").collect()]
    assert scores[0] < 0 and scores == pytest.approx([scores[0]] * 3)


def test_model_learns_word_order(spark):
    rng = random.Random(0)
    cycle = [f"w{n}" for n in range(12)]
    train_texts = [" ".join((cycle * 30)[rng.randrange(12) :]) for _ in range(300)]
    model = fit_language_model(documents(spark, make_document_rows(*train_texts)))
    eval_rows = make_document_rows(
        " ".join(cycle * 5), " ".join(rng.sample(cycle * 5, 60))
    )
    perplexities = collect_by_key(
        score_documents(documents(spark, eval_rows), model), "doc_id", "perplexity"
    )
    assert perplexities[0] < 2 and perplexities[1] > 12


def test_distinguishes_rare_context_words_with_same_suffix(spark):
    common_text = " ".join(f"w{n}" for n in range(200))
    train_texts = [common_text] * 750 + ["walking w1", "talking w2"] * 600
    model = fit_language_model(documents(spark, make_document_rows(*train_texts)))
    assert not {"walking", "talking"} & set(model.shortlist.to_pylist())
    eval_rows = make_document_rows(
        "walking w1", "talking w1", "talking w2", "walking w2"
    )
    scores = collect_by_key(
        score_documents(documents(spark, eval_rows), model), "doc_id", "score"
    )
    assert scores[0] > scores[1] + 0.3 and scores[2] > scores[3] + 0.3


def test_fit_and_score_handle_empty_input(spark):
    empty_df = documents(spark, [])
    model = fit_language_model(empty_df)
    assert collect_rows(score_documents(empty_df, model)) == []
    (row,) = collect_rows(
        score_documents(documents(spark, make_document_rows("a b")), model)
    )
    assert (row["n_tokens"], row["n_known"], round(row["unigram_score"], 9)) == (
        3,
        0,
        0,
    )
    assert -math.inf < row["score"] < 0


def test_model_outperforms_unigram_baseline_on_held_out_documents(spark, sample_dir):
    docs_by_id = read_rows_by_doc_id(sample_dir, "documents")
    scores_by_id = {
        row["doc_id"]: row
        for row in collect_rows(document_likelihoods(spark, sample_dir))
    }
    train_texts = [
        docs_by_id[doc_id]["text"]
        for doc_id, row in scores_by_id.items()
        if not row["held_out"]
    ]
    for row in reference_scores(train_texts, docs_by_id.values()):
        assert scores_by_id[row["doc_id"]]["base_score"] == pytest.approx(
            row["unigram_score"], rel=1e-9
        )
    held_out = [row for row in scores_by_id.values() if row["held_out"]]
    assert np.mean([row["score"] > row["base_score"] for row in held_out]) > 0.95
