"""Language identification by cross-entropy under per-language character n-gram models."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fraudloom.llm.batches import CHUNK_BYTES, Batches, iter_chunks, lists, values
from fraudloom.llm.kneser_ney import (
    CHARACTER_BITS,
    ORDER,
    CharacterModel,
    estimate_discount,
)
from fraudloom.llm.shuffles import most_frequent
from fraudloom.llm.text import select_id_and_text, text_hash, text_or_empty
from fraudloom.operators.joins import lookup_join
from fraudloom.sources.scratch import materialize, materialize_result
from fraudloom.sources.tables import create_literal_df

UNDETERMINED = "und"

_LETTER = r"\p{L}"
_PADDING = " " * (ORDER - 1)
# One fold is held out to calibrate the rejection thresholds.
_HOLDOUT_FOLDS = 5


class LanguageModels(NamedTuple):
    """Per-language models and the cross-entropy thresholds above which a text is rejected.

    If the models contain only their frequent contexts, `weights` is the full n-gram weight table.
    """

    models: dict[str, CharacterModel]
    limits: dict[str, float]
    weights: DataFrame | None = None


def _extract_ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-grams of the lowercased, space-padded texts and the n-gram count per text.

    ASCII digits are normalized to "0" and ASCII whitespace to a space. The n-grams are a zero-copy
    strided view of the character buffer.
    """
    lowercased = pc.utf8_lower(texts)
    joined = _PADDING.join(["", *values(lowercased), ""])
    char_map = np.arange(1 << CHARACTER_BITS, dtype="<u2")
    char_map[ord("\t") : ord("\r") + 1] = ord(" ")
    char_map[ord("0") : ord("9") + 1] = ord("0")
    characters = char_map[np.frombuffer(joined.encode("utf-32-le"), "<u2")[::2]]
    ngrams = np.ndarray(
        len(characters) - len(_PADDING), "<u8", characters, strides=(2,)
    )
    return ngrams, values(pc.utf8_length(lowercased)).astype(np.int64) + len(_PADDING)


def _count_ngrams(batches: Batches) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches):
        groups = pa.table(chunk).group_by(["lang", "spared"], use_threads=False)
        grouped = groups.aggregate([("text", "list")])
        for lang, is_holdout, texts in zip(
            grouped["lang"], grouped["spared"], grouped["text_list"]
        ):
            ngrams, counts = np.unique(
                _extract_ngrams(texts.values)[0], return_counts=True
            )
            yield pa.record_batch(
                {
                    "lang": pa.repeat(lang, len(counts)),
                    "ngram": ngrams.view(np.int64),
                    "count": counts,
                    "spared": counts * is_holdout.as_py(),
                }
            )


def _fit_per_language(counts: pa.Table, weights: np.ndarray) -> LanguageModels:
    ngrams = counts["ngram"].to_numpy().view(np.uint64)
    models = {}
    for lang in sorted(counts["lang"].unique().to_pylist()):
        mask = pc.equal(counts["lang"], lang).to_numpy() & (weights > 0)
        if mask.any():
            models[lang] = CharacterModel.fit(ngrams[mask], weights[mask])
    return LanguageModels(models, {})


def _count_all_orders(counts: DataFrame, weight: Column) -> DataFrame:
    """Return each n-gram's `count` and `context` by `order`; lower orders count continuations."""
    order_counts = counts.select("lang", "ngram", weight.alias("count")).filter(
        "count > 0"
    )
    all_counts = order_counts.withColumn("order", F.lit(ORDER))
    for order in range(ORDER - 1, 0, -1):
        suffix = F.shiftrightunsigned("ngram", CHARACTER_BITS).alias("ngram")
        order_counts = order_counts.groupBy("lang", suffix).count()
        all_counts = all_counts.unionByName(
            order_counts.withColumn("order", F.lit(order))
        )
    mask = F.expr(f"shiftleft(1L, {CHARACTER_BITS} * (`order` - 1)) - 1")
    return all_counts.withColumn("context", F.col("ngram").bitwiseAND(mask))


def _smooth_counts(counts: DataFrame, weight: Column) -> DataFrame:
    """Apply Kneser-Ney smoothing to the n-gram counts.

    Returns each n-gram's `discounted` probability, along with its context's backoff weight
    (`left_over`) and total `count` across languages.
    """
    group_keys = ["lang", "order"]
    context_keys = ["lang", "order", "context"]
    count = F.col("count")
    all_counts = materialize(_count_all_orders(counts, weight))
    count_stats = (
        all_counts.groupBy(*group_keys)
        .agg(F.count_if(count == 1), F.count_if(count == 2))
        .collect()
    )
    discounts = create_literal_df(
        counts.sparkSession,
        {"lang": "string", "order": "int", "discount": "double"},
        [
            (lang, order, float(estimate_discount(n1, n2)))
            for lang, order, n1, n2 in count_stats
        ],
    )
    contexts = (
        all_counts.groupBy(*context_keys)
        .agg(F.sum(count).alias("total"), F.count("*").alias("followers"))
        .withColumn("uses", F.sum("total").over(Window.partitionBy("order", "context")))
        .join(F.broadcast(discounts), group_keys)
    )
    discount = F.col("discount")
    total = F.col("total")
    return all_counts.join(contexts, context_keys).select(
        *context_keys,
        "ngram",
        ((count - discount) / total).cast("float").alias("discounted"),
        (discount * F.col("followers") / total).cast("float").alias("left_over"),
        F.col("uses").alias("count"),
    )


def _fit_distributed(
    counts: DataFrame, weight: Column, max_ngrams: int
) -> LanguageModels:
    """Materialize the model weights and collect the most frequent contexts to the driver.

    Each collected context includes all of its n-grams in every language.
    """
    weights = materialize_result(
        counts.sparkSession, lambda: _smooth_counts(counts, weight)
    )
    top_contexts = most_frequent(
        weights, "context", max_ngrams, per=["order"]
    ).toArrow()
    models = {}
    for (lang,) in sorted(weights.select("lang").distinct().collect()):
        by_order = {}
        for order in range(1, ORDER + 1):
            rows = top_contexts.filter(
                (pc.field("lang") == lang) & (pc.field("order") == order)
            )
            ngrams = rows["ngram"].to_numpy().view(np.uint64)
            by_order[order] = (
                ngrams,
                rows["discounted"].to_numpy(),
                rows["left_over"].to_numpy(),
            )
        models[lang] = CharacterModel.of_contexts(by_order)
    return LanguageModels(models, {}, weights if models else None)


def _has_collected_context(
    ngrams: np.ndarray, models: list[CharacterModel]
) -> np.ndarray:
    """Return a mask of the n-grams whose contexts were collected at every order."""
    return np.logical_or.reduce([model.has_contexts(ngrams) for model in models]).all(
        axis=0
    )


def _score_texts(
    texts: pa.Array, models: list[CharacterModel], is_complete: bool
) -> dict[str, np.ndarray | pa.Array]:
    """Return each text's `n_ngrams`, total `bits` per model, and unscored `rare` n-grams."""
    ngrams, lengths = _extract_ngrams(texts)
    starts = np.cumsum(lengths) - lengths
    bits = np.zeros((len(texts), len(models)))
    is_rare = np.zeros(len(ngrams), bool)
    for start in range(0, len(ngrams), 2 * CHUNK_BYTES):
        block = pa.array(
            ngrams[start : start + 2 * CHUNK_BYTES].copy()
        ).dictionary_encode()
        overlaps_block = (starts + lengths > start) & (starts < start + len(block))
        offsets = (starts[overlaps_block] - start).clip(min=0)
        distinct_ngrams = values(block.dictionary)
        is_collected = True
        if not is_complete:
            is_collected = _has_collected_context(distinct_ngrams, models)
            is_rare[start : start + len(block)] = ~is_collected[values(block.indices)]
        for model_index, model in enumerate(models):
            surprisal = pa.array(model.bits(distinct_ngrams) * is_collected).take(
                block.indices
            )
            bits[overlaps_block, model_index] += np.add.reduceat(
                values(surprisal), offsets
            )
    rare_indices = np.flatnonzero(is_rare)
    rare_per_text = np.diff(
        np.searchsorted(rare_indices, starts), append=len(rare_indices)
    )
    return {
        "n_ngrams": lengths,
        "bits": lists(bits.ravel(), [len(models)] * len(texts)),
        "rare": lists(ngrams[rare_indices].view(np.int64), rare_per_text),
    }


def _lookup_ngram_bits(ngrams: DataFrame, fitted: LanguageModels) -> DataFrame:
    """Compute `CharacterModel.bits` per distinct `ngram` and language from the weight table."""

    def build_key(kind: str, order: Column, characters: Column) -> Column:
        return F.struct(
            F.concat(F.lit(kind), order).alias("part"), characters.alias("characters")
        )

    def build_lookup(kind: str, key_column: str) -> DataFrame:
        join_key = build_key(kind, F.col("order"), F.col(key_column)).alias("key")
        by_lang = F.map_from_entries(F.collect_set(F.struct("lang", kind)))
        return fitted.weights.groupBy(join_key).agg(by_lang.alias("by_lang"))

    def compute_bits(lang: Column) -> Column:
        probability = F.lit(2.0**-CHARACTER_BITS)
        for order in range(1, ORDER + 1):
            probability *= F.coalesce(
                F.try_element_at(f"left_over{order}", lang), F.lit(1.0)
            )
            probability += F.coalesce(
                F.try_element_at(f"discounted{order}", lang), F.lit(0.0)
            )
        return -F.log2(probability)

    join_keys = {}
    for order in range(1, ORDER + 1):
        suffix = F.shiftrightunsigned("ngram", CHARACTER_BITS * (ORDER - order))
        context = suffix.bitwiseAND((1 << CHARACTER_BITS * (order - 1)) - 1)
        join_keys[f"left_over{order}"] = build_key("left_over", F.lit(order), context)
        join_keys[f"discounted{order}"] = build_key("discounted", F.lit(order), suffix)
    distinct_ngrams = materialize(ngrams.select("ngram").distinct())
    keyed_ngrams = distinct_ngrams.withColumn(
        "key", F.explode(F.array(*join_keys.values()))
    )
    weight_lookup = build_lookup("left_over", "context").union(
        build_lookup("discounted", "ngram")
    )
    pivot_columns = [
        F.any_value(F.when(F.col("key.part") == part, F.col("by_lang")), True).alias(
            part
        )
        for part in join_keys
    ]
    pivoted = (
        lookup_join(keyed_ngrams, weight_lookup, "key")
        .groupBy("ngram")
        .agg(*pivot_columns)
    )
    return pivoted.select(
        "ngram", F.transform(F.lit(list(fitted.models)), compute_bits).alias("bits")
    )


def _add_rare_ngram_bits(scored: DataFrame, fitted: LanguageModels) -> DataFrame:
    """Add the surprisal of each text's `rare` n-grams to its `bits`."""
    scored = materialize(scored.withColumn("row", F.monotonically_increasing_id()))
    rare_ngrams = scored.select("row", F.explode("rare").alias("ngram"))
    indices = range(len(fitted.models))
    rare_bits = (
        lookup_join(
            rare_ngrams, materialize(_lookup_ngram_bits(rare_ngrams, fitted)), "ngram"
        )
        .groupBy("row")
        .agg(F.array(*[F.sum(F.col("bits")[i]) for i in indices]).alias("tail"))
    )
    total_bits = F.array(
        *[F.col("bits")[i] + F.zeroifnull(F.col("tail")[i]) for i in indices]
    )
    return scored.join(rare_bits, "row", "left").withColumn("bits", total_bits)


def _cross_entropies(df: DataFrame, label: str, fitted: LanguageModels) -> DataFrame:
    """Return each row's `label` column, `n_chars` and per-model cross-entropies.

    `entropies` holds bits per character in model order. Texts with no letters are treated as empty.
    """
    models = list(fitted.models.values())
    is_complete = fitted.weights is None

    def score_batches(batches: Batches) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            texts = pc.if_else(
                pc.match_substring_regex(chunk["text"], _LETTER), chunk["text"], ""
            )
            yield pa.record_batch(
                {label: chunk[label], **_score_texts(texts, models, is_complete)}
            )

    score_schema = "n_ngrams long, bits array<double>, rare array<long>"
    scored = df.mapInArrow(
        score_batches, f"{label} {dict(df.dtypes)[label]}, {score_schema}"
    )
    return (scored if is_complete else _add_rare_ngram_bits(scored, fitted)).select(
        label,
        (F.col("n_ngrams") - len(_PADDING)).alias("n_chars"),
        F.transform("bits", lambda bits: bits / F.col("n_ngrams")).alias("entropies"),
    )


def _rejection_thresholds(
    holdout: DataFrame, calibration: LanguageModels, rejection_rate: float
) -> dict[str, float]:
    if not calibration.models:
        return {}
    langs = list(calibration.models)
    lang_entropy = F.get(
        "entropies", F.array_position(F.lit(langs), F.col("lang")).cast("int") - 1
    )
    entropies = _cross_entropies(
        holdout.filter(F.col("lang").isin(langs)), "lang", calibration
    )
    thresholds = entropies.groupBy("lang").agg(
        F.percentile_approx(lang_entropy, 1.0 - rejection_rate).alias("limit"),
        F.count("*").alias("n"),
    )
    return {
        row.lang: row.limit
        for row in thresholds.collect()
        if row.n * rejection_rate >= 1
    }


def fit_language_models(
    docs: DataFrame, rejection_rate: float = 0.01, max_ngrams: int = 2_000_000
) -> LanguageModels:
    """Fit on all rows with a `lang` and a `text` containing a letter, without deduplicating.

    No n-grams are pruned. At most `max_ngrams` per order are collected and sent to tasks, and the
    rest are looked up by joins, so the setting affects cost but not the cross-entropies. Each
    language's rejection threshold is the cross-entropy exceeded by `rejection_rate` of its holdout
    texts under a model fitted without them. Languages with too few holdout texts to estimate that
    quantile get no threshold.
    """
    labelled = docs.select(
        F.col("lang").cast("string").alias("lang"),
        text_or_empty().alias("text"),
        (text_hash() % _HOLDOUT_FOLDS == 0).alias("spared"),
    ).filter(F.col("lang").isNotNull() & F.col("text").rlike(_LETTER))
    partial_counts = labelled.mapInArrow(
        _count_ngrams, "lang string, ngram long, count long, spared long"
    )
    totals = [F.sum(name).alias(name) for name in ("count", "spared")]
    counts = materialize(partial_counts.groupBy("lang", "ngram").agg(*totals))
    if counts.count() <= max_ngrams:
        table = counts.toArrow()
        n_total = table["count"].to_numpy()
        n_holdout = table["spared"].to_numpy()
        fitted = _fit_per_language(table, n_total)
        calibration = _fit_per_language(table, n_total - n_holdout)
    else:
        fitted = _fit_distributed(counts, F.col("count"), max_ngrams)
        calibration = _fit_distributed(
            counts, F.col("count") - F.col("spared"), max_ngrams
        )
    thresholds = _rejection_thresholds(
        labelled.filter("spared"), calibration, rejection_rate
    )
    return fitted._replace(limits=thresholds)


def identify_languages(docs: DataFrame, fitted: LanguageModels) -> DataFrame:
    """Identify the language of each row from its full text, without shuffling the texts.

    Every row is scored, including duplicates and rows with a null id.

    Returns `doc_id`, the lowest `cross_entropy`, its `nearest_lang` (ties break alphabetically),
    `lang` (the same, or `und` if that language's threshold is exceeded), and a `confidence` of up
    to 1 that increases with text length and the margin over the other languages. If the text has no
    letters or there are no models, both languages are `und`, entropy is null and confidence is 0.
    """
    langs = [*fitted.models, UNDETERMINED]
    thresholds = [fitted.limits.get(lang, np.inf) for lang in langs]
    min_entropy = F.col("cross_entropy")
    length_scale = F.sqrt("n_chars")
    position = F.coalesce(
        F.array_position("entropies", min_entropy), F.lit(len(langs))
    ).cast("int")
    nearest, threshold = (
        F.element_at(F.lit(items), position) for items in (langs, thresholds)
    )
    normalizer = F.aggregate(
        "entropies",
        F.lit(0.0),
        lambda acc, bits: acc + F.pow(2.0, (min_entropy - bits) * length_scale),
    )
    return (
        _cross_entropies(select_id_and_text(docs), "doc_id", fitted)
        .withColumn(
            "cross_entropy", F.when(F.col("n_chars") > 0, F.array_min("entropies"))
        )
        .select(
            "doc_id",
            F.when(min_entropy > threshold, UNDETERMINED)
            .otherwise(nearest)
            .alias("lang"),
            nearest.alias("nearest_lang"),
            min_entropy,
            F.when(min_entropy.isNotNull(), 1 / normalizer)
            .otherwise(0.0)
            .alias("confidence"),
        )
    )
