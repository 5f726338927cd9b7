"""Toxicity classification by compression distance, with one zstandard dictionary per class.

Each word is normalized into a byte string called a window. A window is suspect if its compression
gain (bytes saved by the toxic dictionary relative to the ordinary one) reaches a margin. A text is
scored by its densest run of suspect windows. The minimum match length is four bytes, so unseen
inflections and compounds of a toxic word are also detected.

Zstandard's own trainer picks the most frequent segments, which do not separate the classes because
toxic texts are mostly ordinary prose. The dictionaries are trained discriminatively instead: the
toxic one holds the windows most predictive of toxicity, and the ordinary one holds hard negatives,
the ordinary windows that the toxic dictionary also compresses well. Exact and near duplicates add
no evidence, so they share the sample weight of a single text during training.
"""

from collections.abc import Callable, Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fraudloom.llm.batches import Batches, Words, iter_chunks, lists, values
from fraudloom.llm.shuffles import prepare_for_text_join, with_key_totals
from fraudloom.llm.sketches import SimilarityConfig
from fraudloom.llm.text import select_id_and_text, text_hash
from fraudloom.operators.joins import lookup_join
from fraudloom.sources.scratch import materialize, materialize_result, scratch_space

TOXICITY_THRESHOLD = 0.7

_NON_WORD_CHARS = regex.compile(r"[^\p{L}\p{M}\p{N}]+")
_ENTRY_BYTES = 64
_STEM_BYTES = 6
_MIN_TOXIC_SHARE = 0.6
_TOP_WINDOWS_PER_TEXT = 3
_SKETCH_SIZE = 16
_WEIGHT_STEP = 2.0**-30

_MARGINS = (1, 2, 3, 4)
_RUN_WINDOWS = 128
_BASELINE_LOG_WINDOWS = 5
_RIDGE = 0.05
_NEWTON_STEPS = 40
_WINDOW_CACHE_SIZE = 500_000

# Zstandard stores very small inputs uncompressed. Zero padding ensures every window is compressed.
_COMPRESSION_PADDING = bytes(40)


class CompressionDictionaries(NamedTuple):
    toxic: bytes
    ordinary: bytes


class ToxicityModel(NamedTuple):
    """Dictionaries, minimum gain in bytes for a suspect window, and score calibration weights."""

    dictionaries: CompressionDictionaries
    margin: int
    weights: np.ndarray


def _word_to_window(word: str) -> bytes:
    lowered = word.lower()
    return (
        lowered if lowered.isalpha() else _NON_WORD_CHARS.sub(" ", lowered).strip()
    ).encode()


def _build_dictionary(windows: list[bytes]) -> bytes:
    """Build raw dictionary content, padded to meet zstandard's eight-byte minimum."""
    return b" ".join([b"\x01" * 8, *windows, b""])


def _make_compressed_size_fn(dictionary: bytes) -> Callable[[bytes], int]:
    parameters = zstandard.ZstdCompressionParameters(
        window_log=20,
        hash_log=17,
        chain_log=17,
        search_log=8,
        min_match=4,
        strategy=zstandard.STRATEGY_LAZY2,
    )
    zstd_dict = zstandard.ZstdCompressionDict(
        dictionary, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    zstd_dict.precompute_compress(compression_params=parameters)
    compress = zstandard.ZstdCompressor(
        dict_data=zstd_dict, compression_params=parameters
    ).compress
    return lambda window: len(compress(b"\x02 %b %b" % (window, _COMPRESSION_PADDING)))


def _make_gain_fn(
    dictionaries: CompressionDictionaries,
) -> Callable[[Words], np.ndarray]:
    """Return a function that computes the compression gain of each window, in bytes."""
    toxic_size, ordinary_size = map(_make_compressed_size_fn, dictionaries)

    @lru_cache(_WINDOW_CACHE_SIZE)
    def compute_window_gain(window: bytes) -> int:
        return ordinary_size(window) - toxic_size(window)

    def compute_gains(words: Words) -> np.ndarray:
        return np.fromiter(
            map(compute_window_gain, map(_word_to_window, values(words.distinct))),
            np.int32,
        )[words.codes]

    return compute_gains


def _max_suspects_per_run(words: Words, is_suspect: np.ndarray) -> np.ndarray:
    """Return each text's maximum suspect count over any `_RUN_WINDOWS` consecutive windows."""
    positions = np.flatnonzero(is_suspect)
    text_idx = np.searchsorted(np.cumsum(words.per_text), positions, side="right")
    padded_positions = positions + text_idx * _RUN_WINDOWS
    run_counts = np.searchsorted(
        padded_positions, padded_positions + _RUN_WINDOWS
    ) - np.arange(len(padded_positions))
    max_counts = np.zeros(len(words.per_text), np.int64)
    np.maximum.at(max_counts, text_idx, run_counts)
    return max_counts


def _text_window_pairs(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the distinct windows, and the distinct (text, window) pairs as two index arrays."""
    words = Words.of(texts)
    windows = pa.array(
        map(_word_to_window, values(words.distinct)), pa.binary()
    ).dictionary_encode()
    pairs = values(
        pc.unique(words.owners() << 32 | values(windows.indices)[words.codes])
    )
    return windows.dictionary, pairs >> 32, pairs & 0xFFFFFFFF


def _downweight_duplicates(texts: DataFrame, labels: DataFrame) -> DataFrame:
    """Return `is_toxic` and `weight` (1 / duplicate count) per labelled doc_id and text_hash.

    A sketch is a uniform sample of the whole text's shingles. The duplicate count is estimated as
    the median frequency of those shingles among sketches with the same label. The estimate is
    robust to edits and shared lines as long as they make up well under half of the text.
    """
    similarity = SimilarityConfig()

    def compute_sketches(batches: Batches) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            sketches = [
                shingle_set[:_SKETCH_SIZE]
                for shingle_set in similarity.shingle_sets(chunk["text"])
            ]
            column = lists(np.concatenate(sketches), map(len, sketches))
            yield chunk.select(["doc_id", "text_hash"]).append_column("sketch", column)

    sketched = texts.mapInArrow(
        compute_sketches, "doc_id long, text_hash long, sketch array<long>"
    )
    keys = ["doc_id", "text_hash", "is_toxic"]
    shingles = (
        materialize(lookup_join(sketched, labels, "doc_id", "inner", keys_like=texts))
        .select(*keys, F.explode_outer("sketch").alias("shingle"))
        .withColumn("shingle", F.xxhash64("is_toxic", "shingle"))
    )
    shared_shingles = materialize(
        shingles.groupBy("shingle").count().filter("count > 1")
    )
    duplicate_count = F.median(F.coalesce("count", F.lit(1)))
    return (
        lookup_join(shingles, shared_shingles, "shingle")
        .groupBy(*keys)
        .agg((1 / duplicate_count).alias("weight"))
    )


def _stable_sum(weight: Column | str) -> Column:
    """Sum weights and round the result so floating-point summation order cannot break ties."""
    return F.rint(F.sum(weight) / _WEIGHT_STEP) * _WEIGHT_STEP


def _count_windows(labelled: DataFrame) -> DataFrame:
    """Compute weighted `toxic` and `ordinary` document frequencies for each candidate window."""

    def compute_partial_counts(batches: Batches) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            windows, text_idx, window_idx = _text_window_pairs(chunk["text"])
            is_toxic, weight = (
                values(chunk["is_toxic"])[text_idx],
                values(chunk["weight"])[text_idx],
            )
            toxic_counts, ordinary_counts = (
                pa.array(
                    np.bincount(window_idx, weight * class_mask, len(windows)),
                    pa.float64(),
                )
                for class_mask in (is_toxic, ~is_toxic)
            )
            yield pa.record_batch(
                {"window": windows, "toxic": toxic_counts, "ordinary": ordinary_counts}
            )

    return materialize(
        labelled.mapInArrow(
            compute_partial_counts, "window binary, toxic double, ordinary double"
        )
        .filter(F.length("window").between(1, _ENTRY_BYTES))
        .groupBy("window")
        .agg(
            _stable_sum("toxic").alias("toxic"),
            _stable_sum("ordinary").alias("ordinary"),
        )
    )


def _discriminative_windows(counts: DataFrame) -> DataFrame:
    """Return `window` and `strength` for mostly toxic windows, significant alone or by stem."""
    toxic_total, ordinary_total, num_tests = counts.agg(
        F.sum("toxic"), F.sum("ordinary"), F.sum(F.least("toxic", F.lit(1.0)))
    ).first()
    if not toxic_total or not ordinary_total:
        return counts.select("window", F.lit(0.0).alias("strength")).limit(0)
    base_rate = toxic_total / (toxic_total + ordinary_total)

    def log_likelihood_ratio(toxic_count: Column, ordinary_count: Column) -> Column:
        toxic_rate = F.try_divide(toxic_count, toxic_count + ordinary_count)
        ordinary_term = F.zeroifnull(
            ordinary_count * F.log((1 - toxic_rate) / (1 - base_rate))
        )
        return F.when(
            toxic_rate >= max(_MIN_TOXIC_SHARE, base_rate),
            toxic_count * F.log(toxic_rate / base_rate) + ordinary_term,
        )

    with_stem_totals = with_key_totals(
        counts.withColumn("stem", F.substring("window", 1, _STEM_BYTES)),
        ["stem"],
        "window",
        stem_toxic=(F.sum, "toxic"),
        stem_ordinary=(F.sum, "ordinary"),
    )
    window_llr = log_likelihood_ratio(F.col("toxic"), F.col("ordinary"))
    max_llr = F.greatest(
        window_llr, log_likelihood_ratio(F.col("stem_toxic"), F.col("stem_ordinary"))
    )
    significant = with_stem_totals.filter(
        window_llr.isNotNull() & (max_llr > F.log(F.lit(num_tests)))
    )
    return materialize(
        significant.select("window", (max_llr + window_llr).alias("strength"))
    )


def _select_toxic_entries(
    toxic_texts: DataFrame, window_strengths: DataFrame
) -> list[bytes]:
    """Select the discriminative windows that rank among the strongest in at least one toxic text.

    This excludes benign words that merely co-occur with stronger predictors.
    """

    def explode_windows(batches: Batches) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            windows, text_idx, window_idx = _text_window_pairs(chunk["text"])
            yield pa.record_batch(
                {"row": chunk["row"].take(text_idx), "window": windows.take(window_idx)}
            )

    text_windows = toxic_texts.mapInArrow(explode_windows, "row long, window binary")
    candidates = lookup_join(text_windows, window_strengths, "window", "inner")
    by_strength = Window.partitionBy("row").orderBy(F.desc("strength"), "window")
    ranked = candidates.withColumn("rank", F.row_number().over(by_strength))
    top_windows = (
        ranked.filter(F.col("rank") <= _TOP_WINDOWS_PER_TEXT)
        .select("window")
        .distinct()
    )
    return sorted(bytes(row.window) for row in top_windows.collect())


def _select_hard_negatives(
    counts: DataFrame, toxic_dict: bytes, limit: int
) -> list[bytes]:
    """Select the ordinary windows the toxic dictionary saves the most bytes on, largest last."""

    def compute_savings(batches: Batches) -> Iterator[pa.RecordBatch]:
        baseline_size = _make_compressed_size_fn(_build_dictionary([]))
        toxic_size = _make_compressed_size_fn(toxic_dict)
        for batch in batches:
            bytes_saved = np.array(
                [baseline_size(w) - toxic_size(w) for w in values(batch["window"])],
                np.int64,
            )
            total_saved = bytes_saved * values(batch["ordinary"])
            yield pa.record_batch(
                {"window": batch["window"], "saved": total_saved}
            ).filter(bytes_saved > 0)

    savings = counts.filter("ordinary > toxic").mapInArrow(
        compute_savings, "window binary, saved double"
    )
    return [
        bytes(row.window)
        for row in savings.orderBy(F.desc("saved"), "window").take(limit)
    ][::-1]


def _build_features(densest_run: np.ndarray, log_windows: np.ndarray) -> np.ndarray:
    """Build the feature matrix: intercept, log suspect count and a length correction.

    Long texts can contain an isolated suspect by chance. The correction decays for denser runs.
    """
    length_correction = (
        (log_windows - _BASELINE_LOG_WINDOWS)
        * (densest_run > 0)
        / np.maximum(densest_run, 1) ** 2
    )
    return np.column_stack(
        [np.ones(len(densest_run)), np.log1p(densest_run), length_correction]
    )


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


def _fit_logistic(group_stats: np.ndarray) -> tuple[float, np.ndarray]:
    """Fit a ridge logistic regression to texts grouped by features; return loss and weights."""
    densest_run, log_windows, text_counts, toxic_counts = group_stats.T
    features = _build_features(densest_run, log_windows)
    weights = np.zeros(features.shape[1])
    for _ in range(_NEWTON_STEPS):
        score = _sigmoid(features @ weights)
        gradient = features.T @ (toxic_counts - text_counts * score) - _RIDGE * weights
        hessian = (
            features.T * text_counts * score * (1 - score)
        ) @ features + _RIDGE * np.eye(len(weights))
        weights += np.linalg.solve(hessian, gradient)
    log_odds = features @ weights
    return (
        float(
            np.sum(text_counts * np.logaddexp(0, log_odds) - toxic_counts * log_odds)
        ),
        weights,
    )


def _calibrate(
    labelled: DataFrame, dictionaries: CompressionDictionaries
) -> ToxicityModel:
    """Fit a model for each candidate margin and return the one with the lowest log loss."""

    def compute_run_stats(batches: Batches) -> Iterator[pa.RecordBatch]:
        gain_fn = _make_gain_fn(dictionaries)
        for chunk in iter_chunks(batches):
            words = Words.of(chunk["text"])
            gains = gain_fn(words)
            for margin in _MARGINS:
                yield pa.record_batch(
                    {
                        "margin": np.full(len(chunk), margin),
                        "densest": _max_suspects_per_run(words, gains >= margin),
                        "length": np.log1p(words.per_text).round(1),
                        "weight": chunk["weight"],
                        "toxic": values(chunk["weight"]) * values(chunk["is_toxic"]),
                    }
                )

    run_stats = labelled.mapInArrow(
        compute_run_stats,
        "margin long, densest long, length double, weight double, toxic double",
    )
    totals = run_stats.groupBy("margin", "densest", "length").agg(
        _stable_sum("weight"), _stable_sum("toxic")
    )
    group_stats = np.array(sorted(totals.collect()), np.float64).reshape(
        -1, len(totals.columns)
    )
    fits = {
        margin: _fit_logistic(group_stats[group_stats[:, 0] == margin, 1:])
        for margin in _MARGINS
    }
    best_margin = min(reversed(_MARGINS), key=lambda margin: round(fits[margin][0], 6))
    return ToxicityModel(dictionaries, best_margin, fits[best_margin][1])


def fit_toxicity_model(
    docs: DataFrame, labels: DataFrame, max_entries: int = 8000
) -> ToxicityModel:
    """Train on the full text of every document whose doc_id has a `toxic` value in `labels`.

    The toxic dictionary holds the strongest windows of every toxic text and has no size limit;
    the candidates stay in a table. The ordinary dictionary has at most `max_entries` windows. Null
    ids and null labels are ignored, and conflicting labels for an id resolve to toxic. Unless both
    classes are present, the dictionaries are empty and all texts get the same score. Exact and near
    duplicates with the same label are all read, but share the sample weight of a single text.
    """
    labels_by_id = labels.dropna(subset=["doc_id", "toxic"]).groupBy("doc_id")
    texts = select_id_and_text(docs).withColumn("text_hash", text_hash())
    with scratch_space(docs.sparkSession):
        doc_labels = materialize(
            labels_by_id.agg(F.max(F.col("toxic").cast("boolean")).alias("is_toxic"))
        )
        weights = materialize_result(
            docs.sparkSession, lambda: _downweight_duplicates(texts, doc_labels)
        )
        weighted_texts = texts.join(
            prepare_for_text_join(weights), ["doc_id", "text_hash"]
        ).drop("text_hash")
        labelled = materialize(
            weighted_texts.withColumn("row", F.monotonically_increasing_id())
        )
        counts = _count_windows(labelled)
        toxic_dict = _build_dictionary(
            _select_toxic_entries(
                labelled.filter("is_toxic"), _discriminative_windows(counts)
            )
        )
        ordinary_dict = _build_dictionary(
            _select_hard_negatives(counts, toxic_dict, max_entries)
        )
        return _calibrate(labelled, CompressionDictionaries(toxic_dict, ordinary_dict))


def _score_batches(
    batches: Batches, model: ToxicityModel
) -> Iterator[tuple[pa.RecordBatch, dict]]:
    gain_fn = _make_gain_fn(model.dictionaries)
    for chunk in iter_chunks(batches):
        words = Words.of(chunk["text"])
        densest_run = _max_suspects_per_run(words, gain_fn(words) >= model.margin)
        log_odds = (
            _build_features(densest_run, np.log1p(words.per_text)) @ model.weights
        )
        intercept = model.weights[0]
        yield chunk, {
            "score": _sigmoid(log_odds.clip(intercept)),
            "densest_run": densest_run,
        }


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return doc_id, the toxicity probability `score` and the `densest_run` of suspect windows.

    Every row is scored on its full text, including duplicates and rows with a null id. Texts with
    no suspect windows, such as null and empty ones, all get the same score. Requires no shuffle.
    """

    def predict(batches: Batches) -> Iterator[pa.RecordBatch]:
        for chunk, predictions in _score_batches(batches, model):
            yield pa.record_batch({"doc_id": chunk["doc_id"], **predictions})

    return select_id_and_text(docs).mapInArrow(
        predict, "doc_id long, score double, densest_run long"
    )


def suspect_words(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return the words that drive the scores, for auditing filtered documents. Requires no shuffle.

    Emits one row per suspect window: doc_id, the zero-based word `position` in the text, the
    original `word` and its `gain` in bytes. Null and empty texts produce no rows. Duplicates and
    rows with a null id are processed like any other row.
    """

    def extract_suspects(batches: Batches) -> Iterator[pa.RecordBatch]:
        gain_fn = _make_gain_fn(model.dictionaries)
        for chunk in iter_chunks(batches):
            words = Words.of(chunk["text"])
            gains = gain_fn(words)
            is_suspect = gains >= model.margin
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"].take(words.owners()[is_suspect]),
                    "position": words.positions()[is_suspect],
                    "word": words.distinct.take(words.codes[is_suspect]),
                    "gain": gains[is_suspect],
                }
            )

    return select_id_and_text(docs).mapInArrow(
        extract_suspects, "doc_id long, position long, word string, gain int"
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = TOXICITY_THRESHOLD
) -> DataFrame:
    """Keep rows whose `score_toxicity` score is below `threshold`, preserving all columns."""

    def filter_batches(batches: Batches) -> Iterator[pa.RecordBatch]:
        for chunk, predictions in _score_batches(batches, model):
            yield chunk.filter(predictions["score"] < threshold)

    typed_docs = docs.withColumn("text", F.col("text").cast("string"))
    return typed_docs.mapInArrow(filter_batches, typed_docs.schema)
