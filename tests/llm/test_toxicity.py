"""Tests for toxicity scoring. The insults are synthetic nonsense words."""

import random
from collections import Counter

import numpy as np
import pytest

from fraudloom.llm.queries import document_toxicity
from fraudloom.llm.toxicity import (
    TOXICITY_THRESHOLD,
    drop_toxic,
    fit_toxicity_model,
    score_toxicity,
    suspect_words,
)
from tests.llm.support import (
    documents,
    make_document_rows,
    make_edge_case_rows,
    prose,
    read_rows_by_doc_id,
)
from tests.support import collect_by_key, make_df, collect_rows

LABELS_SCHEMA = {"doc_id": "bigint", "toxic": "int"}
INSULTS = ["zyxquat", "jyxxoz", "quazzyx", "xyzzyq"]


def insulting(seed):
    rng = random.Random(seed)
    words = prose(seed).split()
    for insult in rng.choices(INSULTS, k=3):
        words.insert(rng.randrange(len(words)), insult)
    return " ".join(words)


def fit_model(spark, toxic_texts, clean_texts, **fit_kwargs):
    rows = make_document_rows(*toxic_texts, *clean_texts)
    labels = [
        {"doc_id": n, "toxic": int(n < len(toxic_texts))} for n in range(len(rows))
    ]
    return fit_toxicity_model(
        documents(spark, rows), make_df(spark, LABELS_SCHEMA, labels), **fit_kwargs
    )


def get_toxic_entries(model):
    return set(model.dictionaries.toxic.decode().split()[1:])


@pytest.fixture(scope="module")
def model(spark):
    """Fit a model on a corpus containing ten duplicates of one toxic text."""
    toxic_texts = [*map(insulting, range(40)), *[insulting(0)] * 10]
    rows = make_document_rows(*toxic_texts, *map(prose, range(100, 400)), None, "")
    labels = [
        {"doc_id": n, "toxic": int(n < len(toxic_texts))} for n in range(len(rows))
    ]
    edge_case_labels = [
        dict(zip(LABELS_SCHEMA, pair))
        for pair in [(0, 0), (60, None), (None, 1), (-1, 1)]
    ]
    return fit_toxicity_model(
        documents(spark, rows), make_df(spark, LABELS_SCHEMA, labels + edge_case_labels)
    )


def test_toxic_dictionary_contains_insults_but_not_benign_words_from_duplicates(model):
    entries = set(model.dictionaries.toxic.decode().split()[1:])
    assert entries >= set(INSULTS) and len(entries) <= len(INSULTS) + 2


def test_large_duplicated_vocabulary_does_not_displace_insults(spark):
    duplicated_texts = [f"{prose(seed, 3000)} {INSULTS[0]}" for seed in range(50, 53)]
    assert len(set(" ".join(duplicated_texts).replace(".", "").split())) > 8000
    toxic_texts = [*map(insulting, range(40)), *duplicated_texts * 30]
    clean_texts = [prose(seed, 1200) for seed in range(100, 400)]
    assert get_toxic_entries(fit_model(spark, toxic_texts, clean_texts)) >= set(INSULTS)


def test_non_toxic_dictionary_size_limit_does_not_drop_insults(spark):
    toxic_texts = [*map(insulting, range(40))]
    clean_texts = map(prose, range(100, 400))
    assert get_toxic_entries(
        fit_model(spark, toxic_texts, clean_texts, max_entries=2)
    ) >= set(INSULTS)


@pytest.mark.parametrize("edits", [0, 20])
def test_large_toxic_duplicate_cluster_does_not_mask_other_insults(spark, edits):
    def make_duplicate(seed):
        rng = random.Random(seed)
        words = prose(50, 2040).split()
        for word in prose(seed, edits).split():
            words[rng.randrange(len(words))] = word
        return " ".join([*words, *[INSULTS[0]] * 3])

    toxic_texts = [*map(insulting, range(40)), *map(make_duplicate, range(1000, 1170))]
    model = fit_model(spark, toxic_texts, map(prose, range(100, 400)))
    held_out = make_document_rows(
        *map(insulting, range(900, 920)), *map(prose, range(920, 940))
    )
    scores = collect_by_key(
        score_toxicity(documents(spark, held_out), model), "doc_id", "score"
    )
    assert {n for n, score in scores.items() if score >= TOXICITY_THRESHOLD} == set(
        range(20)
    )
    assert get_toxic_entries(model) == set(INSULTS)


def test_detects_unseen_spellings_and_toxic_passage_at_end_of_long_text(spark, model):
    variant_text = f"{prose(901)} ZYXQUAT! (jyxxozes) super-quazzyx"
    texts = [
        insulting(900),
        variant_text,
        f"{prose(902, 30_000)} {insulting(903)}",
        prose(904, 30_000),
    ]
    scores = collect_by_key(
        score_toxicity(documents(spark, make_document_rows(*texts)), model),
        "doc_id",
        "score",
    )
    assert [scores[n] >= TOXICITY_THRESHOLD for n in range(4)] == [
        True,
        True,
        True,
        False,
    ]


def test_suspect_words_returns_original_spelling_and_position(spark, model):
    rows = [
        *make_document_rows("so\n ZYXQUAT! then jyxxozes", None, "", prose(1)),
        {"text": "xyzzyq"},
    ]
    words_df = suspect_words(documents(spark, rows), model)
    expected = {"ZYXQUAT!": (0, 1), "jyxxozes": (0, 3), "xyzzyq": (None, 0)}
    assert collect_by_key(words_df, "word", "doc_id", "position") == expected
    assert collect_rows(suspect_words(documents(spark, []), model)) == []


def test_edge_case_rows_score_low_and_pass_filter_unchanged(spark, model):
    docs_df = documents(spark, make_edge_case_rows())
    scores = [row["score"] for row in collect_rows(score_toxicity(docs_df, model))]
    assert len(scores) == len(make_edge_case_rows()) and all(
        0 <= score < 0.1 for score in scores
    )
    filtered_df = drop_toxic(
        docs_df.union(documents(spark, make_document_rows(insulting(905)))), model
    )
    assert Counter(map(tuple, filtered_df.collect())) == Counter(
        map(tuple, docs_df.collect())
    )


def test_model_fit_without_labels_flags_nothing(spark):
    empty_df = documents(spark, [])
    model = fit_toxicity_model(empty_df, make_df(spark, LABELS_SCHEMA, []))
    assert (
        collect_rows(score_toxicity(empty_df, model))
        == collect_rows(drop_toxic(empty_df, model))
        == []
    )
    assert (
        score_toxicity(documents(spark, make_document_rows(insulting(1))), model)
        .first()
        .score
        == 0.5
    )


def test_precision_and_recall_on_held_out_labels(spark, sample_dir):
    labels = read_rows_by_doc_id(sample_dir, "labels")
    held_out = [
        row
        for row in collect_rows(document_toxicity(spark, sample_dir))
        if row["held_out"]
    ]
    predictions = {row["doc_id"]: row["predicted"] for row in held_out}
    pairs = [
        (predictions[n], labels[n]["toxic"]) for n in predictions.keys() & labels.keys()
    ]
    y_pred, y_true = np.array(pairs, bool).T
    assert y_true[y_pred].mean() > 0.9 and y_pred[y_true].mean() > 0.75
