"""Merkle trees over paragraphs and sections, built with native column expressions.

Each leaf represents a paragraph, meaning one line of text. Sections use content-defined chunking:
a section ends at a blank line or after a paragraph whose hash is in the lowest eighth of the hash
range. Boundaries do not depend on position, so an insertion only affects its own section. Each
node hash is the SHA-256 of its type-prefixed content, so equal roots imply equal texts and edits
can be located by following mismatched branches.

A tree is a struct of `root` and `sections`. Each section holds its `hash`, the index of its `first`
paragraph and its `leaves`. Each leaf is the paragraph's hash concatenated with its length.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fraudloom.llm.text import let, text_or_empty

_HASH_DIGITS = 64
# Hexadecimal hashes that sort below this digit end a section.
_SECTION_BOUNDARY = "2"


def _node_hash(node_type: str, content: Column) -> Column:
    return F.sha2(F.concat(F.lit(f"{node_type}:"), content), 256)


def _build_leaf(paragraph: Column) -> Column:
    return F.concat(
        _node_hash("paragraph", paragraph), F.length(paragraph).cast("string")
    )


def _leaf_length(leaf: Column) -> Column:
    return F.substr(leaf, F.lit(_HASH_DIGITS + 1)).cast("long")


def _split_sections(leaves: Column) -> Column:
    def is_section_end(position: Column) -> Column:
        leaf = F.element_at(leaves, position)
        return (
            (position == F.size(leaves))
            | (leaf < _SECTION_BOUNDARY)
            | (_leaf_length(leaf) == 0)
        )

    def build_section(start: Column, end: Column) -> Column:
        section_leaves = F.slice(leaves, start + 1, end - start)
        digest = _node_hash("section", F.array_join(section_leaves, ","))
        return F.struct(
            digest.alias("hash"), start.alias("first"), section_leaves.alias("leaves")
        )

    def build_sections(ends: Column) -> Column:
        return F.transform(
            ends, lambda end, i: build_section(F.zeroifnull(F.get(ends, i - 1)), end)
        )

    return let(
        F.filter(F.sequence(F.lit(1), F.size(leaves)), is_section_end), build_sections
    )


def merkle_tree(text: Column | str) -> Column:
    """Build the Merkle tree of a text in linear time, treating null as one empty paragraph."""

    def build_tree(sections: Column) -> Column:
        root = _node_hash("document", F.array_join(sections["hash"], ","))
        return F.struct(root.alias("root"), sections.alias("sections"))

    leaves = F.transform(F.split(text_or_empty(text), "\n"), _build_leaf)
    return let(let(leaves, _split_sections), build_tree)


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """Return doc_id, `tree` and `fingerprint` (the root hash) for every row.

    Duplicate rows and rows with a null doc_id are included.
    """
    trees_df = docs.select("doc_id", merkle_tree("text").alias("tree"))
    return trees_df.withColumn("fingerprint", F.col("tree.root"))


def tree_similarity(tree: Column, other: Column) -> Column:
    """Compute the length-weighted Jaccard similarity of two trees' distinct paragraphs.

    Each root adds one character to the union, so only identical texts score 1.
    """

    def total_length(leaves: Column) -> Column:
        return F.aggregate(
            leaves, F.lit(0).cast("long"), lambda acc, leaf: acc + _leaf_length(leaf)
        )

    left, right = (F.flatten(side["sections"]["leaves"]) for side in (tree, other))
    similarity = total_length(F.array_intersect(left, right)) / (
        total_length(F.array_union(left, right)) + 2
    )
    return F.when(tree["root"] == other["root"], 1.0).otherwise(similarity)


def first_diff_index(tree: Column, other: Column) -> Column:
    """Return the zero-based index of the first differing paragraph, or null for identical texts."""

    def find_first_mismatch(left: Column, right: Column) -> Column:
        matches = F.zip_with(left, right, lambda x, y: x.eqNullSafe(y))
        return (F.array_position(matches, False) - 1).cast("int")

    def find_paragraph_index(section_index: Column) -> Column:
        left = F.get(tree["sections"], section_index)
        right = F.get(other["sections"], section_index)
        offset = F.zeroifnull(find_first_mismatch(left["leaves"], right["leaves"]))
        return F.coalesce(left["first"], right["first"]) + offset

    return let(
        find_first_mismatch(tree["sections"]["hash"], other["sections"]["hash"]),
        find_paragraph_index,
    )


def compare_versions(docs: DataFrame, **versions: str) -> DataFrame:
    """Fingerprint each row's `text` and compare it with other versions, passed as name=column.

    Adds `fingerprint` and, for each version, `<name>_fingerprint`, `near_<name>` (from
    `tree_similarity`) and `first_<name>_paragraph` (from `first_diff_index`), overwriting existing
    columns with those names. Null text is treated as empty. Rows are compared independently,
    without a shuffle.
    """
    version_trees = [
        merkle_tree(column).alias(name) for name, column in versions.items()
    ]
    trees = F.struct(
        merkle_tree("text").alias("own"), F.struct(*version_trees).alias("others")
    )
    # Use a generator (`inline`) so the optimizer does not recompute a tree for every reference.
    trees_df = docs.select(F.struct("*").alias("row"), F.inline(F.array(trees)))
    base_tree = trees_df["own"]
    columns = {name: trees_df["row"][name] for name in docs.columns} | {
        "fingerprint": base_tree["root"]
    }
    for name in versions:
        version_tree = trees_df["others"][name]
        columns[f"{name}_fingerprint"] = version_tree["root"]
        columns[f"near_{name}"] = tree_similarity(base_tree, version_tree)
        columns[f"first_{name}_paragraph"] = first_diff_index(base_tree, version_tree)
    return trees_df.select(*[column.alias(name) for name, column in columns.items()])


def diff_paragraphs(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Compute a paragraph-level diff of two `fingerprint_documents` results, matched by doc_id.

    Returns doc_id, `change` (removed or added) and the `paragraph` index in the version containing
    it. Only mismatched roots, and then only their mismatched sections, are expanded. Moved
    paragraphs are not reported. If a document is missing from one side or has a null doc_id, all
    its paragraphs are reported.
    """
    versions = [
        df.selectExpr("doc_id", "tree.root AS hash", "tree") for df in (old_df, new_df)
    ]

    def find_unmatched(left: DataFrame, right: DataFrame) -> list[DataFrame]:
        join_keys = ["doc_id", "hash"]
        return [
            left.join(right, join_keys, "left_anti"),
            right.join(left, join_keys, "left_anti"),
        ]

    sections = [
        df.select("doc_id", F.inline("tree.sections"))
        for df in find_unmatched(*versions)
    ]
    leaves = [
        df.select("doc_id", "first", F.posexplode("leaves").alias("within", "hash"))
        for df in find_unmatched(*sections)
    ]
    paragraph_index = (F.col("first") + F.col("within")).alias("paragraph")
    removed_df, added_df = (
        df.select("doc_id", F.lit(change).alias("change"), paragraph_index)
        for df, change in zip(find_unmatched(*leaves), ("removed", "added"))
    )
    return removed_df.unionByName(added_df)
