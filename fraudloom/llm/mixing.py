"""Source mixing to target weights by weighted fair queueing, using only DataFrame functions.

Each source queues its documents in shuffled order, once per epoch. A document's virtual finish
time is its source's cumulative word count divided by the source's target. Documents are selected
in finish-time order until the word budget is reached, so every prefix of the mix also has the
target proportions. Both running sums are range-partitioned over ids and sizes, which spreads a
dominant source across all tasks to avoid skew.
"""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fraudloom.llm.shuffles import prepare_for_text_join, with_running_sums
from fraudloom.llm.text import WORD, count_matches, text_hash
from fraudloom.operators.joins import lookup_join
from fraudloom.sources.scratch import materialize


def weights_by_source(
    weights: Mapping[str | None, float], default: float = 0.0
) -> Column:
    """Look up the weight of each source; the key `None` matches the null source."""
    cases = [
        F.when(F.col("source").eqNullSafe(name), float(w))
        for name, w in weights.items()
    ]
    return F.coalesce(*cases, F.lit(float(default)))


def round_robin_weights(weights: Sequence[float]) -> Column:
    """Assign weights round-robin to the sources, ordered by code point with null last."""
    return F.lit([float(w) for w in weights])[
        ((F.col("rank") - 1) % len(weights)).cast("int")
    ]


class MixPlan(NamedTuple):
    """`documents` holds sizes and targets; `served` has one row per selected document and epoch."""

    documents: DataFrame
    served: DataFrame


def _document_key(docs: DataFrame) -> Column:
    """Build the document join key. Unlike plain columns, structs match even with null fields."""
    return F.struct(
        docs["doc_id"].cast("long").alias("doc_id"),
        docs["source"].cast("string").alias("source"),
        text_hash(docs["text"]).alias("text_hash"),
    )


def _words_per_weight(sources: DataFrame, budget: float) -> float:
    """Compute the words allocated per unit of weight by water-filling.

    Budget that exhausted sources cannot supply is redistributed among the others.
    """
    level = 0.0
    while True:
        is_exhausted = F.col("supply") <= F.col("weight") * level
        allocated, active_weight = sources.agg(
            F.sum(F.when(is_exhausted, F.col("supply"))),
            F.sum(F.when(~is_exhausted, F.col("weight"))),
        ).first()
        next_level = (
            (budget - (allocated or 0)) / active_weight if active_weight else level
        )
        if next_level <= level:
            return level
        level = next_level


def plan_mix(
    docs: DataFrame,
    weight: Column,
    share: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
) -> MixPlan:
    """Plan which documents the mix includes, how often and in what order.

    The budget is `share` of the total word count, split across sources by `weight`. Each source is
    capped at `max_epochs` times its size, and the excess is redistributed. Documents are never
    split, so a source can miss its target by about one document. Null is treated as a regular
    source. Documents without words and sources without a positive weight are excluded. Rows with
    the same doc_id, source and text (null-safe) are selected together. Those three fields also
    break finish-time ties, so the plan is deterministic for given rows and seed.
    """
    sized = docs.select(
        _document_key(docs).alias("key"), count_matches("text", WORD).alias("size")
    )
    distinct_docs = sized.groupBy("key", "size").agg(F.count("*").alias("n_rows"))
    sizes = materialize(distinct_docs.withColumn("queue", F.struct("key.source")))
    n_words = F.col("size") * F.col("n_rows")
    source_order = F.col("queue.source").asc_nulls_last()

    totals = sizes.groupBy("queue").agg(F.sum(n_words).alias("source_size"))
    ranked = with_running_sums(
        totals, [source_order], rank=F.lit(1), source_end=F.col("source_size")
    )
    limits = {
        "weight": F.greatest(weight, F.lit(0.0)),
        "supply": F.col("source_size") * max_epochs,
    }
    sources = materialize(
        ranked.withColumn("source", F.col("queue.source")).withColumns(limits)
    )
    budget = share * (sources.agg(F.sum("source_size")).first()[0] or 0)
    target = F.least("supply", F.col("weight") * _words_per_weight(sources, budget))
    targets = sources.select(
        "queue", "source_size", "source_end", target.alias("target")
    )

    shuffle_order = [source_order, F.xxhash64(F.lit(seed), "key"), "key"]
    with_offsets = with_running_sums(sizes, shuffle_order, end=n_words)
    documents = materialize(lookup_join(with_offsets, targets, "queue"))
    epochs = F.explode(F.sequence(F.lit(1), F.lit(max_epochs)))
    cumulative_words = (
        F.col("epoch") * F.col("source_size") + F.col("end") - F.col("source_end")
    )
    candidates = (
        documents.filter("size > 0 AND target > 0")
        .withColumn("epoch", epochs)
        .select(
            "key",
            "epoch",
            n_words.alias("words"),
            (cumulative_words / F.col("target")).alias("finish_time"),
        )
    )
    schedule = with_running_sums(
        candidates, ["finish_time", "key", "epoch"], position=F.col("words")
    )
    return MixPlan(documents, materialize(schedule.filter(F.col("position") <= budget)))


def mix_report(plan: MixPlan) -> DataFrame:
    """Report each input row's contribution to the mix.

    Returns doc_id, `size`, `source_size`, `target`, `taken` (words selected), source and `copies`.
    """
    copy_counts = plan.served.groupBy("key").agg(F.count("*").alias("copies"))
    copies = F.zeroifnull("copies")
    row_index = F.explode(F.sequence(F.lit(1), "n_rows"))
    return (
        plan.documents.join(copy_counts, "key", "left")
        .withColumn("row", row_index)
        .select(
            "key.doc_id",
            "size",
            "source_size",
            "target",
            (copies * F.col("size")).alias("taken"),
            "key.source",
            copies.alias("copies"),
        )
    )


def apply_mix(docs: DataFrame, plan: MixPlan) -> DataFrame:
    """Return the selected rows in plan order, repeated once per selected epoch."""
    source_bytes = F.zeroifnull(F.octet_length("key.source"))
    schedule = prepare_for_text_join(
        plan.served.select("key", "position"), source_bytes
    )
    keyed = docs.select(_document_key(docs).alias("key"), F.struct("*").alias("row"))
    return keyed.join(schedule, "key").orderBy("position").select("row.*")
