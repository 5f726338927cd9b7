"""Document scoring with a neural language model trained on the corpus.

A text is tokenized into words with A-Z lowercased, followed by an end token. The log-bilinear
network predicts a token's symbol (its word class): the most frequent tokens have dedicated symbols,
and the rest are bucketed by their last two characters. Within a symbol, token probabilities are
proportional to smoothed counts, with one pseudocount reserved for unknown tokens. Probabilities are
therefore normalised over a vocabulary of any size. Each context token adds an embedding indexed by
a hash of the full token to its symbol embedding, so words with the same suffix can produce
different predictions.

Token counts stay in a DataFrame. Only a bounded head of the most frequent tokens is sent to the
tasks, which keeps those hot keys out of the join that looks up the remaining counts.
"""

import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fraudloom.llm.batches import Batches, Words, iter_chunks, lists, values
from fraudloom.llm.log_bilinear import CONTEXT_SIZE, LogBilinear, Trainer
from fraudloom.llm.shuffles import most_frequent
from fraudloom.llm.text import select_id_and_text, text_or_empty
from fraudloom.operators.joins import lookup_join
from fraudloom.sources.scratch import materialize

END_TOKEN = ""
SMOOTHING = 0.5

_END_SYMBOL = 0
_OWN_SYMBOLS, _ENDING_SYMBOLS = 192, 192
_HASHED_INPUTS = 1 << 15
_WINDOW_WIDTH = 2 * CONTEXT_SIZE + 1
_HEAD_TOKEN_BYTES = 64

_WARM_UP_TEXTS = 2000
_WARM_UP_EPOCHS = 4
_WARM_UP_BATCH = 4096
_WARM_UP_RATE = 0.03
_BATCH, _RATE = 16384, 0.005
_PARAMETERS_PER_ROW = 16


def _tokenize(texts: pa.Array) -> Words:
    words = Words.of(pc.ascii_lower(texts))
    codes = np.insert(words.codes, np.cumsum(words.per_text), len(words.distinct))
    return Words(
        pa.concat_arrays([words.distinct, pa.array([END_TOKEN])]),
        codes,
        words.per_text + 1,
    )


def _build_context_windows(tokens: Words, shortlist: pa.Array) -> np.ndarray:
    """Build one row per token: context hashes, context symbols, then the target symbol.

    Context before the start of a text is padded with the end symbol.
    """
    suffixes = pc.utf8_slice_codeunits(tokens.distinct, -2).dictionary_encode()
    checksums = np.array(
        [zlib.crc32(suffix.encode()) for suffix in values(suffixes.dictionary)]
    )
    suffix_ids = _OWN_SYMBOLS + checksums[values(suffixes.indices)] % _ENDING_SYMBOLS
    shortlist_ids = values(pc.index_in(tokens.distinct, shortlist).fill_null(-1))
    symbols = np.where(shortlist_ids >= 0, shortlist_ids, suffix_ids).astype(np.int32)[
        tokens.codes
    ]
    token_hashes = np.fromiter(
        map(zlib.crc32, values(tokens.distinct.cast(pa.binary()))), np.int64
    )
    hashed_ids = _OWN_SYMBOLS + _ENDING_SYMBOLS + token_hashes % _HASHED_INPUTS
    positions = tokens.positions()
    context = [
        np.where(positions >= lag, np.roll(layer, lag), _END_SYMBOL)
        for layer in (hashed_ids.astype(np.int32)[tokens.codes], symbols)
        for lag in range(CONTEXT_SIZE, 0, -1)
    ]
    return np.column_stack([*context, symbols])


class LanguageModel(NamedTuple):
    """A fitted model. `counts` covers all training tokens and `head` the most frequent ones."""

    counts: DataFrame
    n_tokens: int
    n_distinct: int
    head: pa.Table
    shortlist: pa.Array
    symbol_mass: np.ndarray
    network: LogBilinear


def _count_tokens(batches: Batches) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches):
        tokens = _tokenize(chunk["text"])
        yield pa.record_batch(
            {"token": tokens.distinct, "count": np.bincount(tokens.codes)}
        )


def _sample_windows(
    texts: DataFrame, shortlist: pa.Array, fraction: float, limit: int
) -> np.ndarray:
    def sample(batches: Batches) -> Iterator[pa.RecordBatch]:
        rng = np.random.default_rng(TaskContext.get().partitionId())
        for chunk in iter_chunks(batches):
            windows = _build_context_windows(_tokenize(chunk["text"]), shortlist)
            sampled = windows[rng.random(len(windows)) < fraction]
            yield pa.record_batch(
                {"window": lists(sampled.ravel(), [_WINDOW_WIDTH] * len(sampled))}
            )

    sampled = (
        materialize(texts.mapInArrow(sample, "window array<int>"))
        .limit(limit)
        .toArrow()
    )
    windows = pc.list_flatten(sampled["window"]).to_numpy().reshape(-1, _WINDOW_WIDTH)
    return windows[np.lexsort(windows.T)]


def _train_distributed_epoch(
    texts: DataFrame,
    shortlist: pa.Array,
    network: LogBilinear,
    frequencies: np.ndarray,
    n_tokens: int,
) -> LogBilinear:
    """Train one replica per partition for an epoch and average them, weighted by token count.

    `n_tokens` is the total across all partitions. Each task emits only the changed parameter rows.
    """
    initial_params = network.flat()
    shape = -(-len(initial_params) // _PARAMETERS_PER_ROW), _PARAMETERS_PER_ROW

    def train_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        trainer = Trainer(network, frequencies, _RATE, TaskContext.get().partitionId())
        n_seen = 0
        for chunk in iter_chunks(batches):
            windows = _build_context_windows(_tokenize(chunk["text"]), shortlist)
            trainer.learn(windows, _BATCH)
            n_seen += len(windows)
        delta = np.resize(
            (trainer.model.flat() - network.flat()) * (n_seen / n_tokens), shape
        )
        changed_rows = np.flatnonzero(delta.any(axis=1))
        row_deltas = lists(
            delta[changed_rows].ravel(), [_PARAMETERS_PER_ROW] * len(changed_rows)
        )
        yield pa.record_batch({"row": changed_rows, "part": row_deltas})

    updates = texts.mapInArrow(train_partition, "row long, part array<float>")
    sum_exprs = [F.sum(F.col("part")[i]) for i in range(_PARAMETERS_PER_ROW)]
    summed = updates.groupBy("row").agg(F.array(*sum_exprs).alias("part")).toArrow()
    mean_delta = np.zeros(shape, np.float32)
    summed_deltas = (
        pc.list_flatten(summed["part"]).to_numpy().reshape(-1, _PARAMETERS_PER_ROW)
    )
    mean_delta[summed["row"].to_numpy()] = summed_deltas
    return network.shaped_like(
        initial_params + mean_delta.ravel()[: len(initial_params)]
    )


def fit_language_model(
    docs: DataFrame,
    width: int = 16,
    epochs: int = 1,
    head_size: int = 250_000,
    warm_up_windows: int = 200_000,
) -> LanguageModel:
    """Fit the token counts and the network on all of `text`, including duplicate rows.

    Replicas can be averaged only if they start from aligned embeddings, so the network is first
    warmed up on at most `warm_up_windows` sampled windows. Each of the `epochs` then covers all
    texts. `head_size` limits how many counts are collected and sent to tasks. The network, unlike
    the counts, depends slightly on how the texts are partitioned.
    """
    texts = docs.select(text_or_empty().alias("text"))
    partial_counts = texts.mapInArrow(_count_tokens, "token string, count long")
    counts = materialize(
        partial_counts.groupBy("token").agg(F.sum("count").alias("count"))
    )
    short_tokens = counts.filter(F.octet_length("token") <= _HEAD_TOKEN_BYTES)
    head = most_frequent(short_tokens, "token", head_size).toArrow()
    head = head.sort_by(
        [("count", "descending"), ("token", "ascending")]
    ).combine_chunks()
    top_tokens = list(
        dict.fromkeys([END_TOKEN, *head["token"][:_OWN_SYMBOLS].to_pylist()])
    )[:_OWN_SYMBOLS]
    shortlist = pa.array(top_tokens)

    shortlist_id = F.when(
        F.col("token").isin(top_tokens),
        F.array_position(F.lit(top_tokens), F.col("token")) - 1,
    )
    suffix_id = _OWN_SYMBOLS + F.crc32(F.right("token", F.lit(2))) % _ENDING_SYMBOLS
    by_symbol = counts.groupBy(F.coalesce(shortlist_id, suffix_id)).agg(
        F.sum("count"), F.count("*")
    )
    token_counts, distinct_counts = np.zeros(
        (2, _OWN_SYMBOLS + _ENDING_SYMBOLS), np.int64
    )
    for symbol, n_tokens, n_distinct in by_symbol.collect():
        token_counts[symbol], distinct_counts[symbol] = n_tokens, n_distinct
    mass = token_counts + SMOOTHING * np.where(
        np.arange(len(token_counts)) < _OWN_SYMBOLS, 1, distinct_counts + 1
    )

    frequencies = mass / mass.sum()
    network = LogBilinear.initial(
        frequencies, width, np.random.default_rng(0), _HASHED_INPUTS
    )
    if token_counts.any():
        text_fraction = min(1.0, _WARM_UP_TEXTS / int(token_counts[_END_SYMBOL]))
        window_fraction = 0.75 * warm_up_windows / (token_counts.sum() * text_fraction)
        windows = _sample_windows(
            texts.sample(text_fraction, 0), shortlist, window_fraction, warm_up_windows
        )
        trainer = Trainer(network, frequencies, _WARM_UP_RATE, 0)
        for _ in range(_WARM_UP_EPOCHS):
            trainer.learn(windows, _WARM_UP_BATCH)
        network = trainer.model
        for _ in range(epochs):
            network = _train_distributed_epoch(
                texts, shortlist, network, frequencies, int(token_counts.sum())
            )
    totals = int(token_counts.sum()), int(distinct_counts.sum())
    return LanguageModel(counts, *totals, head, shortlist, mass, network)


def _score_with_head(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Compute the score terms that need no join, and list the `rare` tokens left to look up."""
    head = model.head
    shortlist = model.shortlist
    network = model.network
    log_mass = np.log10(model.symbol_mass)

    def score_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        log_counts = np.append(np.log10(head["count"].to_numpy() + SMOOTHING), 0.0)
        for chunk in iter_chunks(batches):
            tokens = _tokenize(chunk["text"])
            offsets = np.cumsum(tokens.per_text) - tokens.per_text
            windows = _build_context_windows(tokens, shortlist)
            symbol_scores = (
                network.log_probabilities(windows) / np.log(10)
                - log_mass[windows[:, -1]]
            )
            head_indices = values(
                pc.index_in(tokens.distinct, head["token"]).fill_null(-1)
            )[tokens.codes]
            rare = tokens.distinct.take(tokens.codes[head_indices < 0])
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "n_tokens": tokens.per_text,
                    "symbols": np.add.reduceat(symbol_scores, offsets),
                    "in_head": np.add.reduceat(log_counts[head_indices], offsets),
                    "rare": lists(
                        rare, np.add.reduceat(head_indices < 0, offsets, dtype=np.int64)
                    ),
                }
            )

    return select_id_and_text(docs).mapInArrow(
        score_partition,
        "doc_id long, n_tokens long, symbols double, in_head double, rare array<string>",
    )


def score_documents(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Score the full text of every row, including duplicates and rows with a null doc_id.

    Returns doc_id, `n_tokens`, `n_known` (seen in training), the text's log10 probability under the
    smoothed counts alone (`unigram_score`) and under the model (`score`), and its `perplexity`.
    An empty text is scored as a single end token. A model fitted on empty input treats every token
    as unknown and assigns roughly uniform probabilities to the symbols.
    """
    with_row_ids = _score_with_head(docs, model).withColumn(
        "row", F.monotonically_increasing_id()
    )
    scored = materialize(with_row_ids)
    rare_counts = lookup_join(
        scored.select("row", F.explode("rare").alias("token")), model.counts, "token"
    )
    tail_scores = rare_counts.groupBy("row").agg(
        F.sum(F.log10(F.zeroifnull("count") + SMOOTHING)).alias("in_tail"),
        F.count_if(F.col("count").isNull()).alias("n_unknown"),
    )
    n_tokens = F.col("n_tokens")
    log_counts = F.col("in_head") + F.zeroifnull("in_tail")
    total_mass = model.n_tokens + SMOOTHING * (model.n_distinct + 1)
    score = F.col("symbols") + log_counts
    return scored.join(tail_scores, "row", "left").select(
        "doc_id",
        "n_tokens",
        (n_tokens - F.zeroifnull("n_unknown")).alias("n_known"),
        (log_counts - n_tokens * F.log10(F.lit(total_mass))).alias("unigram_score"),
        score.alias("score"),
        F.pow(10.0, -score / n_tokens).alias("perplexity"),
    )
