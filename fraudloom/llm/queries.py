"""Queries that run each operator on a full corpus directory with production settings."""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudloom.llm.corpus import in_fold, read_documents, read_labels, read_pages
from fraudloom.llm.html.extraction import extract_text
from fraudloom.llm.language import fit_language_models, identify_languages
from fraudloom.llm.line_dedup import apply_keep_bitmaps, build_keep_bitmaps
from fraudloom.llm.lm_scoring import fit_language_model, score_documents
from fraudloom.llm.mixing import mix_report, plan_mix, round_robin_weights
from fraudloom.llm.near_duplicates import find_near_duplicates
from fraudloom.llm.packing import pack_documents, explode_sequence_pieces
from fraudloom.llm.quality import assess_quality
from fraudloom.llm.sketches import SimilarityConfig
from fraudloom.llm.text import select_id_and_text
from fraudloom.llm.toxicity import (
    TOXICITY_THRESHOLD,
    fit_toxicity_model,
    score_toxicity,
)

SOURCE_WEIGHTS = (1, 2, 3)
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50


def default_tokenizer_file() -> str:
    """Return the path of the subword tokenizer file under TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents from training."""
    docs = read_documents(spark, data_dir)
    held_out = in_fold(2, 4)
    return identify_languages(docs, fit_language_models(docs.filter(~held_out))).select(
        "doc_id",
        held_out.alias("held_out"),
        F.col("nearest_lang").alias("lang_pred"),
        F.col("confidence").alias("score"),
        "cross_entropy",
        F.col("lang").alias("accepted_lang"),
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, always rejecting very short or highly repetitive ones."""
    n_words = F.col("n_words")
    is_repetitive = 100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * n_words
    base_failed = (n_words < MIN_WORDS) | is_repetitive
    return assess_quality(read_documents(spark, data_dir)).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        base_failed.alias("base_failed"),
        (F.col("kept") & ~base_failed).alias("kept"),
        "quality",
        F.array_join("objections", ",").alias("objections"),
    )


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log10 probability, holding out a fifth of them from training."""
    docs = read_documents(spark, data_dir)
    held_out = in_fold(1, 5)
    model = fit_language_model(docs.filter(~held_out))
    return score_documents(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.n_tokens).cast("long").alias("train_tokens"),
        F.col("unigram_score").alias("base_score"),
        "score",
        "perplexity",
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_file: str | None = None
) -> DataFrame:
    """Pack documents into 2048-token sequences and return each piece's position and checksum."""
    docs = read_documents(spark, data_dir)
    sequences = pack_documents(docs, tokenizer_file or default_tokenizer_file())
    checksum = F.crc32("token_ids").alias("ids_crc32")
    return explode_sequence_pieces(sequences).select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the title and visible text of each page."""
    texts = extract_text(read_pages(spark, data_dir))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using a Jaccard threshold of 0.85 on five-word shingles."""
    groups = find_near_duplicates(
        read_documents(spark, data_dir), SimilarityConfig(threshold=0.85)
    )
    return groups.select("doc_id", "n_shingles", "component_id", "kept")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words each document contributes to a corpus-sized data mix."""
    return mix_report(
        plan_mix(read_documents(spark, data_dir), round_robin_weights(SOURCE_WEIGHTS))
    )


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out a third of the labels from training."""
    docs = read_documents(spark, data_dir)
    held_out = in_fold(1, 3)
    model = fit_toxicity_model(
        docs.filter(~held_out), read_labels(spark, data_dir).filter(~held_out)
    )
    return score_toxicity(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's count of dropped duplicate lines and a hash of the remaining text."""
    docs = select_id_and_text(read_documents(spark, data_dir))
    with_counts = docs.withColumn("n_lines", F.size(F.split("text", "\n")).cast("long"))
    return apply_keep_bitmaps(
        with_counts, build_keep_bitmaps(docs), count_as="n_dropped"
    ).select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
