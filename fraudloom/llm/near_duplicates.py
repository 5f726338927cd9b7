"""Near-duplicate document clustering using bottom-k MinHash sketches with exact verification.

1. Documents with identical shingle sets are collapsed to one representative.
2. Prefix filtering indexes each representative under its rarest sketch values, using just enough
   to guarantee that near duplicates share a posting list. Boilerplate is frequent, so it is rarely
   indexed.
3. Each posting list has a pivot: the document with the fewest unshared sketch values. Documents are
   grouped into blocks of bounded size by the pivot of their longest list and compared within each
   block. This connects any number of copies of a text through the pivot in linear time.
4. If a list still has documents that are neither connected nor compared, their blocks are compared
   pairwise. No match is missed, and no task holds more than two blocks at a time.
5. Each task emits only enough edges to connect its documents, rather than every matching pair.

Within a task, candidates are generated from sketch overlaps, filtered by the union sketch and
verified against the full shingle sets.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fraudloom.llm.batches import Batches, iter_chunks, lists, values
from fraudloom.llm.shuffles import prepare_for_text_join, with_key_totals
from fraudloom.llm.sketches import SimilarityConfig, connected_groups
from fraudloom.llm.text import select_id_and_text, text_hash
from fraudloom.operators.components import connected_components
from fraudloom.operators.joins import lookup_join
from fraudloom.sources.scratch import materialize, materialize_result

# A document uses one block slot per this many shingles, with a minimum of one slot.
_SHINGLES_PER_SLOT = 512


def _to_list_array(arrays: list[np.ndarray]) -> pa.ListArray:
    return lists(np.concatenate(arrays), map(len, arrays))


def _compute_sketches(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    def sketch_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            shingle_sets = similarity.shingle_sets(chunk["text"])
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "text_hash": chunk["text_hash"],
                    "n_shingles": [len(shingles) for shingles in shingle_sets],
                    "digest": [
                        xxhash.xxh3_128_digest(shingles) for shingles in shingle_sets
                    ],
                    "sketch": _to_list_array(
                        [
                            shingles[: similarity.sketch_size]
                            for shingles in shingle_sets
                        ]
                    ),
                }
            )

    return texts.mapInArrow(
        sketch_partition,
        "doc_id long, text_hash long, n_shingles long, digest binary, sketch array<long>",
    )


def _compute_shingle_sets(
    texts: DataFrame, candidates: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    def shingle_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            shingle_sets = _to_list_array(similarity.shingle_sets(chunk["text"]))
            yield pa.record_batch({"doc_id": chunk["doc_id"], "shingles": shingle_sets})

    join_keys = ["doc_id", "text_hash"]
    candidate_texts = texts.join(
        prepare_for_text_join(candidates.select(*join_keys)), join_keys, "left_semi"
    )
    return candidate_texts.mapInArrow(
        shingle_partition, "doc_id long, shingles array<long>"
    )


def _with_representatives(sketched: DataFrame) -> DataFrame:
    """Return one row per doc_id, with the smallest doc_id that shares its non-empty shingle set."""
    version = F.min(F.struct("text_hash", "n_shingles", "digest")).alias("version")
    by_id = sketched.dropna(subset="doc_id").groupBy("doc_id")
    documents = by_id.agg(version, F.count("*").alias("n_rows")).select(
        "*", "version.*"
    )
    with_min_id = with_key_totals(
        documents, ["digest"], "doc_id", least=(F.min, "doc_id")
    )
    representative = F.when(F.col("n_shingles") > 0, F.col("least")).otherwise(
        F.col("doc_id")
    )
    return with_min_id.withColumn("node", representative).drop(
        "version", "digest", "least"
    )


def _build_postings(sketches: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Build the prefix-filtered inverted index, with one row per document and indexed `value`.

    If at most m values of a sketch are missing from a matching sketch, their rarest common value is
    among its m + 1 rarest. The `n_own` values unique to the sketch rank first and need no postings.
    """
    exploded = sketches.select(
        "doc_id", "n_shingles", F.explode("sketch").alias("value")
    )
    frequencies = materialize(exploded.groupBy("value").count().filter("count > 1"))
    rarest_first = F.sort_array(F.collect_set(F.struct("count", "value")))["value"]
    by_document = lookup_join(exploded, frequencies, "value", "inner").groupBy(
        "doc_id", "n_shingles"
    )

    size = F.col("n_shingles")
    k = similarity.sketch_size
    threshold = similarity.exact_threshold
    full_set_bound = F.floor(
        size * (1 - threshold).numerator / (1 - threshold).denominator
    )
    sketch_bound = int(similarity.most_unshared[k])
    max_missing = F.when(size <= int(threshold * k), full_set_bound).otherwise(
        sketch_bound
    )
    prefix = F.slice(
        "shared", 1, F.greatest(max_missing + 1 - F.col("n_own"), F.lit(0)).cast("int")
    )
    return (
        by_document.agg(rarest_first.alias("shared"))
        .withColumn("n_own", F.least(size, F.lit(k)) - F.size("shared"))
        .select("doc_id", "n_own", F.explode(prefix).alias("value"))
    )


def _assign_pivots(postings: DataFrame) -> DataFrame:
    """Return documents in shared posting lists, with those `lists` and the longest one's `pivot`."""
    with_stats = with_key_totals(
        postings,
        ["value"],
        "doc_id",
        length=(F.sum, F.lit(1)),
        typical=(F.min, F.struct("n_own", "doc_id")),
    )
    pivot = F.max_by("typical.doc_id", F.struct("length", "value"))
    by_document = with_stats.filter("length > 1").groupBy("doc_id")
    return by_document.agg(F.collect_list("value").alias("lists"), pivot.alias("pivot"))


def _assign_blocks(
    documents: DataFrame, keys: Sequence[str], block_size: int
) -> DataFrame:
    """Hash each key's documents into blocks of about `block_size` slots.

    Adds the `block` id and `places`, the total slot count for the key.
    """
    n_slots = F.greatest(F.ceil(F.col("n_shingles") / _SHINGLES_PER_SLOT), F.lit(1))
    with_totals = with_key_totals(documents, keys, "doc_id", places=(F.sum, n_slots))
    salt = F.pmod(F.xxhash64("doc_id", *keys), F.ceil(F.col("places") / block_size))
    return with_totals.withColumn("block", F.xxhash64(*keys, salt))


def _link_within_groups(
    assignments: DataFrame, shingle_sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return `label` to `root` edges linking near duplicates in each comparison group (`meeting`).

    Documents with the same label are already connected. A component's root is the label flagged
    with `leads`, or otherwise its smallest label.
    """

    def link_group(table: pa.Table) -> pa.Table:
        table = table.take(np.unique(table["doc_id"].to_numpy(), return_index=True)[1])
        table = table.sort_by([("leads", "descending"), ("label", "ascending")])
        labels = table["label"].to_numpy()
        shingles = table["shingles"].combine_chunks()
        doc_shingles = np.split(
            values(shingles.flatten()), values(shingles.offsets)[1:-1]
        )
        same_label = labels[:, None] == labels
        roots = labels[
            connected_groups(same_label | similarity.links(doc_shingles, ~same_label))
        ]
        is_new_edge = (roots != labels) & np.append(True, labels[1:] != labels[:-1])
        return pa.table({"label": labels[is_new_edge], "root": roots[is_new_edge]})

    members = assignments.select("meeting", "doc_id", "label", "leads").join(
        shingle_sets, "doc_id"
    )
    return members.groupBy("meeting").applyInArrow(link_group, "label long, root long")


def _intra_block_assignments(candidates: DataFrame) -> DataFrame:
    """Assign each block's documents and its pivot to one comparison group."""
    member_ids = F.explode(F.array("doc_id", "pivot")).alias("doc_id")
    assignments = candidates.select(
        F.col("block").alias("meeting"), "pivot", member_ids
    ).distinct()
    return assignments.withColumns(
        {"label": F.col("doc_id"), "leads": F.col("doc_id") == F.col("pivot")}
    )


def _unresolved_postings(
    candidates: DataFrame, edges: DataFrame, block_size: int
) -> DataFrame:
    """Return the postings of lists that span multiple blocks and multiple labels.

    Blocks are reassigned to separate documents connected to their pivot from the rest. A posting is
    flagged as `stray` unless it has the label of the largest connected group in its list.
    """
    roots = edges.select(F.col("label").alias("doc_id"), "root")
    labelled = candidates.join(roots, "doc_id", "left").select(
        *("doc_id", "n_shingles", "lists", "pivot"),
        F.col("block").alias("home"),
        F.coalesce("root", "doc_id").alias("label"),
        (F.coalesce("root", "doc_id") == F.col("pivot")).alias("joined"),
    )
    regrouped = materialize(_assign_blocks(labelled, ["pivot", "joined"], block_size))
    postings = with_key_totals(
        regrouped.withColumn("value", F.explode("lists")),
        ["value"],
        "doc_id",
        first_home=(F.min, "home"),
        last_home=(F.max, "home"),
        first_label=(F.min, "label"),
        last_label=(F.max, "label"),
        largest=(F.max, F.struct("joined", "places", "label")),
    )
    outside_largest_group = (F.col("label") != F.col("largest.label")).alias("stray")
    unresolved = postings.filter("first_home < last_home AND first_label < last_label")
    return unresolved.select("value", "doc_id", "label", "block", outside_largest_group)


def _cross_block_assignments(postings: DataFrame) -> DataFrame:
    """Pair each block that has a `stray` posting with every block in the same posting list.

    A pair's comparison group includes only documents from the lists that produced the pair.
    """
    list_blocks = postings.groupBy("value", "block").agg(F.max("stray").alias("stray"))
    unresolved = list_blocks.filter("stray").select(
        "value", F.col("block").alias("other")
    )
    pair_key = F.sort_array(F.array_distinct(F.array("block", "other"))).alias("blocks")
    pairs = (
        list_blocks.join(unresolved, "value")
        .groupBy(pair_key)
        .agg(F.collect_set("value").alias("on"))
    )
    block_assignments = pairs.select(
        F.xxhash64("blocks").alias("meeting"), "on", F.explode("blocks").alias("block")
    )
    by_document = postings.groupBy("doc_id", "label", "block")
    return (
        by_document.agg(F.collect_list("value").alias("lists"))
        .join(block_assignments, "block")
        .filter(F.arrays_overlap("lists", "on"))
        .withColumn("leads", F.lit(False))
    )


def _cluster_documents(
    docs: DataFrame, similarity: SimilarityConfig, block_size: int
) -> DataFrame:
    texts = select_id_and_text(docs).withColumn("text_hash", text_hash())
    sketched = materialize(_compute_sketches(texts, similarity))
    members = materialize(_with_representatives(sketched))
    representatives = members.filter("doc_id = node").select(
        "doc_id", "text_hash", "n_shingles"
    )
    sketches = materialize(
        sketched.join(representatives, ["doc_id", "text_hash"], "left_semi")
    )

    with_pivots = _assign_pivots(materialize(_build_postings(sketches, similarity)))
    with_pivots = materialize(with_pivots.join(representatives, "doc_id"))
    candidates = materialize(_assign_blocks(with_pivots, ["pivot"], block_size))
    shingle_sets = materialize(_compute_shingle_sets(texts, candidates, similarity))
    intra_block_edges = materialize(
        _link_within_groups(
            _intra_block_assignments(candidates), shingle_sets, similarity
        )
    )
    unresolved = materialize(
        _unresolved_postings(candidates, intra_block_edges, block_size)
    )
    cross_block_edges = _link_within_groups(
        _cross_block_assignments(unresolved), shingle_sets, similarity
    )

    components = connected_components(
        intra_block_edges.unionByName(cross_block_edges), "label", "root"
    )
    component = F.coalesce("component", "node")
    clustered = lookup_join(members, components, "node").select(
        "doc_id",
        "n_shingles",
        component.alias("component_id"),
        (component == F.col("doc_id")).alias("kept"),
        "n_rows",
        "text_hash",
    )
    null_id_rows = sketched.filter("doc_id IS NULL").selectExpr(
        "n_shingles", "true AS kept", "1L AS n_rows", "text_hash"
    )
    return clustered.unionByName(null_id_rows, allowMissingColumns=True)


def find_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_size: int = 512,
) -> DataFrame:
    """Cluster near duplicates, returning `n_shingles`, `component_id` and `kept` per document.

    `component_id` is the smallest doc_id in the connected component, and only that document is
    kept. A text without words has an empty shingle set and matches nothing. Rows that share a
    doc_id count as one document of `n_rows` rows, represented by the text with the smallest
    `text_hash`. Rows with a null doc_id have no matches and no component, and are kept.

    `block_size` is the approximate number of typical-length documents per block; it does not affect
    the result. When many documents share most of a sketch without matching, the cost is quadratic
    in their number of blocks and is spread over correspondingly many tasks.
    """
    return materialize_result(
        docs.sparkSession, lambda: _cluster_documents(docs, similarity, block_size)
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return one row per document kept by `find_near_duplicates`, plus all rows with a null id."""
    duplicates = find_near_duplicates(docs, similarity).filter("NOT kept OR n_rows > 1")
    unaffected = docs.join(
        prepare_for_text_join(duplicates.select("doc_id")), "doc_id", "left_anti"
    )
    repeated_keys = prepare_for_text_join(
        duplicates.filter("kept").select("doc_id", "text_hash")
    )
    rows = docs.select(
        "doc_id", text_hash().alias("text_hash"), F.struct("*").alias("row")
    )
    deduped = (
        rows.join(repeated_keys, ["doc_id", "text_hash"], "left_semi")
        .groupBy("doc_id")
        .agg(F.min_by("row", F.to_json("row")).alias("row"))
    )
    return deduped.select("row.*").unionByName(unaffected)
