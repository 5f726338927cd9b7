"""Test Merkle tree fingerprints against a pure-Python reference implementation."""

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from fraudloom.llm.fingerprints import (
    compare_versions,
    fingerprint_documents,
    first_diff_index,
    tree_similarity,
    diff_paragraphs,
    merkle_tree,
)
from tests.llm.support import documents, make_document_rows, make_edge_case_rows
from tests.support import make_df, collect_rows

LINES = [f"paragraph {number}" for number in range(200)]


def reference_merkle_root(text):
    def hash_node(node_type, content):
        return sha256(f"{node_type}:{content}".encode()).hexdigest()

    sections = [[]]
    for paragraph in (text or "").split("\n"):
        sections[-1].append(hash_node("paragraph", paragraph) + str(len(paragraph)))
        if not paragraph or sections[-1][-1][0] in "01":
            sections.append([])
    return hash_node(
        "document",
        ",".join(
            hash_node("section", ",".join(section)) for section in sections if section
        ),
    )


def compare_fingerprints(spark, pairs):
    rows = [{"old": old, "new": new} for old, new in pairs]
    trees_df = make_df(spark, {"old": "string", "new": "string"}, rows).select(
        merkle_tree("old").alias("old"), merkle_tree("new").alias("new")
    )
    old, new = F.col("old"), F.col("new")
    return [
        tuple(row)
        for row in trees_df.select(
            tree_similarity(old, new), first_diff_index(old, new)
        ).collect()
    ]


def test_fingerprints_match_reference_for_edge_case_rows(spark):
    actual_df = fingerprint_documents(documents(spark, make_edge_case_rows())).select(
        "doc_id", "fingerprint"
    )
    expected = [
        (row["doc_id"], reference_merkle_root(row["text"]))
        for row in make_edge_case_rows()
    ]
    assert sorted(map(tuple, actual_df.collect()), key=repr) == sorted(
        expected, key=repr
    )


def test_similarity_weights_shared_paragraphs_and_is_one_only_for_identical_texts(
    spark,
):
    pairs = [
        (None, ""),
        ("aaaa\nbb", "aaaa\ncc"),
        ("a\nb", "b\na"),
        ("a", "b"),
        ("", "\n"),
    ]
    assert compare_fingerprints(spark, pairs) == [
        (1, None),
        (0.4, 1),
        (0.5, 0),
        (0, 0),
        (0, 1),
    ]


def test_first_diff_index_locates_replacements_and_truncations(spark):
    full_text = "\n".join(LINES)
    positions = range(1, 200, 3)
    replaced = [
        (full_text, "\n".join([*LINES[:i], "new", *LINES[i + 1 :]])) for i in positions
    ]
    truncated = [("\n".join(LINES[:i]), full_text) for i in positions]
    assert [
        index for _, index in compare_fingerprints(spark, replaced + truncated)
    ] == [*positions, *positions]


def test_diff_locates_edits_and_unaffected_sections_keep_their_hashes(spark):
    edited_lines = [*LINES[:50], "new", *LINES[50:120], *LINES[121:]]
    old_df = fingerprint_documents(
        documents(spark, make_document_rows("\n".join(LINES), "same", "gone"))
    )
    new_df = fingerprint_documents(
        documents(spark, make_document_rows("\n".join(edited_lines), "same"))
    )
    assert sorted(map(tuple, diff_paragraphs(old_df, new_df).collect())) == [
        (0, "added", 50),
        (0, "removed", 120),
        (2, "removed", 0),
    ]
    old_hashes, new_hashes = (
        set(df.filter("doc_id = 0").select("tree.sections.hash").first()[0])
        for df in (old_df, new_df)
    )
    assert (
        len(old_hashes) == pytest.approx(25, abs=12)
        and len(old_hashes - new_hashes) <= 3
    )


def test_empty_input_returns_no_fingerprints_or_diffs(spark):
    trees_df = fingerprint_documents(documents(spark, []))
    assert (
        collect_rows(trees_df)
        == collect_rows(diff_paragraphs(trees_df, trees_df))
        == []
    )


def test_compare_versions_handles_conflicting_columns_and_empty_input(spark):
    schema = dict.fromkeys(["text", "draft", "own", "row", "fingerprint"], "string")
    rows = [
        {"text": "aaaa\nbb", "draft": "aaaa\ncc", "own": "x", "fingerprint": "stale"},
        {},
    ]
    edited_row, null_row = compare_versions(
        make_df(spark, schema, rows), old="draft"
    ).collect()
    assert (edited_row.near_old, edited_row.first_old_paragraph, edited_row.own) == (
        0.4,
        1,
        "x",
    )
    assert edited_row.fingerprint == reference_merkle_root("aaaa\nbb")
    assert edited_row.old_fingerprint == reference_merkle_root("aaaa\ncc")
    assert (null_row.near_old, null_row.first_old_paragraph) == (1, None)
    assert collect_rows(compare_versions(make_df(spark, schema, []), old="draft")) == []
