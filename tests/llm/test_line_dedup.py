"""Test line deduplication against an in-memory reference implementation."""

import random
from collections import Counter, defaultdict

import pytest

from fraudloom.llm.line_dedup import apply_keep_bitmaps, build_keep_bitmaps
from fraudloom.llm.queries import deduplicated_lines
from fraudloom.statements import load_sql_statement
from tests.llm.support import (
    ascii_lower,
    run_corpus_sql,
    documents,
    make_document_rows,
    make_edge_case_rows,
)
from tests.support import assert_same_table, collect_by_key, collect_rows, settings

FOOTER = "A footer that is long enough"
# Make hot keys span multiple range partitions, and multiple Arrow batches within a partition.
MANY_PARTITIONS_CONF = {
    "spark.sql.shuffle.partitions": 17,
    "spark.sql.adaptive.coalescePartitions.enabled": False,
    "spark.sql.execution.arrow.maxRecordsPerBatch": 5,
    "spark.sql.autoBroadcastJoinThreshold": -1,
}


def reference_line_dedup(rows, min_documents):
    def normalize(line):
        return ascii_lower(line.strip(" \t\n\v\f\r"))

    doc_ids_by_line = defaultdict(set)
    for row in rows:
        for line in (row["text"] or "").split("\n"):
            if row["doc_id"] is not None and len(normalize(line)) >= 20:
                doc_ids_by_line[normalize(line)].add(row["doc_id"])

    def should_keep(line, doc_id):
        doc_ids = doc_ids_by_line[normalize(line)]
        return doc_id is None or len(doc_ids) < min_documents or doc_id == max(doc_ids)

    for row in rows:
        lines = (row["text"] or "").split("\n")
        retained_lines = [line for line in lines if should_keep(line, row["doc_id"])]
        yield row["doc_id"], row["text"] and "\n".join(retained_lines), len(
            lines
        ) - len(retained_lines)


@pytest.mark.parametrize("min_documents", [2, 3])
def test_dedup_matches_reference_when_keys_span_partitions_and_batches(
    spark, min_documents
):
    rng = random.Random(min_documents)
    lines = [f"line number {n} of the pool" for n in range(150)] + [
        "",
        "short",
        "é" * 19,
        "é" * 20,
    ]
    lines += [FOOTER, f" {FOOTER.upper()}\t\r", f"\xa0{FOOTER}", "É" * 20] * 20
    texts = ["\n".join(rng.choices(lines, k=rng.randint(1, 12))) for _ in range(100)]
    rows = (
        make_edge_case_rows()[:-4]
        + make_edge_case_rows()[-3:]
        + make_document_rows(*texts, start=10)
    )
    rows += [
        *rows[-5:],
        {"doc_id": None, "text": FOOTER},
        {"doc_id": 10, "text": FOOTER},
    ]
    docs_df = documents(spark, rows)
    with settings(spark, MANY_PARTITIONS_CONF):
        bitmaps_df = build_keep_bitmaps(docs_df, min_documents=min_documents)
        deduped_rows = collect_rows(
            apply_keep_bitmaps(docs_df, bitmaps_df, count_as="n_dropped")
        )
    assert list(deduped_rows[0]) == docs_df.columns and {
        row["keep"] for row in deduped_rows
    } == {"extra"}
    actual = Counter(
        (row["doc_id"], row["text"], row["n_dropped"]) for row in deduped_rows
    )
    assert actual == Counter(reference_line_dedup(rows, min_documents))


def test_bitmap_for_long_text_is_run_length_encoded(spark):
    long_text = "\n".join(["a"] * 50_000 + [FOOTER] * 50_000 + ["b"] * 3)
    docs_df = documents(
        spark, make_document_rows(long_text, FOOTER, f"{FOOTER}\n{FOOTER}", "untouched")
    )
    assert collect_by_key(build_keep_bitmaps(docs_df), "doc_id", "keep") == {
        0: [{"start": 0, "length": 50_000}, {"start": 100_000, "length": 3}],
        1: [],
    }


def test_empty_input_returns_no_rows(spark):
    empty_df = documents(spark, [])
    assert (
        collect_rows(apply_keep_bitmaps(empty_df, build_keep_bitmaps(empty_df))) == []
    )


def test_deduplicated_lines_matches_reference_sql(spark, sample_dir):
    expected = run_corpus_sql(sample_dir, load_sql_statement("deduplicated_lines"))
    assert_same_table(deduplicated_lines(spark, sample_dir).toArrow(), expected)


def test_handles_conflicting_columns_before_text_column(spark):
    duplicate_line = "a line that three documents hold"
    rows = make_document_rows(
        f"a\n{duplicate_line}", f"{duplicate_line}\nb", duplicate_line
    )
    docs_df = documents(spark, rows)
    docs_df = docs_df.select(*reversed(docs_df.columns))
    deduped_df = apply_keep_bitmaps(docs_df, build_keep_bitmaps(docs_df))
    assert deduped_df.columns == docs_df.columns
    assert dict(deduped_df.select("doc_id", "text").collect()) == {
        0: "a",
        1: "b",
        2: duplicate_line,
    }
