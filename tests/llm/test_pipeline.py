"""End-to-end pipeline tests on a synthetic corpus with one test case per stage."""

from collections import Counter

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from fraudloom.sources.scratch import materialize
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    documents,
    make_document_rows,
    make_edge_case_rows,
    prose,
    words_of,
)
from tests.llm.test_toxicity import LABELS_SCHEMA, insulting
from tests.support import make_arrow_table, collect_rows

FOOTER = "A footer that many documents share"
TOXIC = range(100, 131)
CLEAN = range(200, 400)
WITH_FOOTER = range(400, 404)
NEAR_DUPLICATE_IDS = (500, 501)


def write_corpus(data_dir, rows, labels):
    pq.write_table(
        make_arrow_table(DOCUMENTS_SCHEMA, rows), data_dir / "documents.parquet"
    )
    pq.write_table(make_arrow_table(LABELS_SCHEMA, labels), data_dir / "labels.parquet")
    return str(data_dir)


@pytest.fixture(scope="module")
def stages(spark, tmp_path_factory):
    """Return the input rows and each stage's output rows. The last toxic document is unlabeled."""
    rows = [
        *make_edge_case_rows(),
        *make_document_rows(*map(insulting, TOXIC), start=TOXIC[0], source="a"),
        *make_document_rows(*map(prose, CLEAN), start=CLEAN[0], source="a"),
        *(
            {"doc_id": n, "text": f"{prose(n)}\n{FOOTER}", "source": "b"}
            for n in WITH_FOOTER
        ),
        *make_document_rows(
            prose(500, 200), prose(500, 190), start=NEAR_DUPLICATE_IDS[0], source="b"
        ),
    ]
    labels = [{"doc_id": n, "toxic": int(n in TOXIC)} for n in [*TOXIC[:-1], *CLEAN]]
    data_dir = write_corpus(tmp_path_factory.mktemp("corpus"), [], labels)
    docs_df = documents(spark, rows)
    results = {"input": collect_rows(docs_df)}
    for name, stage in corpus_pipeline.STAGES:
        docs_df = materialize(stage(spark, docs_df, data_dir))
        results[name] = collect_rows(docs_df)
    return results


def ids(rows):
    return Counter(row["doc_id"] for row in rows)


def test_all_stages_except_last_preserve_input_columns(stages):
    for name, _ in corpus_pipeline.STAGES[:-1]:
        assert list(stages[name][0]) == list(stages["input"][0])


def test_toxicity_stage_drops_only_toxic_documents(stages):
    assert ids(stages["input"]) == ids(stages["toxicity"]) + Counter(TOXIC)


def test_line_dedup_keeps_one_occurrence_and_updates_n_chars(stages):
    rows = stages["line_dedup"]
    assert ids(rows) == ids(stages["toxicity"])
    assert [row["doc_id"] for row in rows if FOOTER in (row["text"] or "")] == [
        WITH_FOOTER[-1]
    ]
    assert all(
        row["n_chars"] == len(row["text"]) for row in rows if row["text"] is not None
    )


def test_near_dedup_removes_near_exact_and_id_duplicates(stages):
    dropped = Counter([NEAR_DUPLICATE_IDS[1], 5, 4, 1])
    assert ids(stages["line_dedup"]) == ids(stages["near_dedup"]) + dropped


def test_mixing_upsamples_small_source_without_restoring_dropped_rows(stages):
    non_empty_rows = [row for row in stages["near_dedup"] if words_of(row["text"])]
    assert all(row in non_empty_rows for row in stages["mixing"])
    assert all(ids(stages["mixing"])[n] == 3 for n in WITH_FOOTER)


def test_packing_includes_every_mixed_row(stages):
    assert ids(row for row in stages["packing"] if row["start"] == 0) == ids(
        stages["mixing"]
    )


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    assert (
        collect_rows(corpus_pipeline.run(spark, write_corpus(tmp_path, [], []))) == []
    )
