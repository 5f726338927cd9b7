"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage consumes the previous stage's output. All stages except the last preserve their input
columns, regardless of name. Null text is treated as empty, text is never truncated, and empty
input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudloom.llm.corpus import read_documents, read_labels
from fraudloom.llm.line_dedup import apply_keep_bitmaps, build_keep_bitmaps
from fraudloom.llm.mixing import apply_mix, plan_mix, round_robin_weights
from fraudloom.llm.near_duplicates import drop_near_duplicates
from fraudloom.llm.packing import pack_documents, explode_sequence_pieces
from fraudloom.llm.queries import SOURCE_WEIGHTS, default_tokenizer_file
from fraudloom.llm.toxicity import drop_toxic, fit_toxicity_model
from fraudloom.sources.scratch import materialize


def remove_toxic_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a toxicity model on the labels in `sf_dir` and drop the rows whose text it flags."""
    return drop_toxic(docs, fit_toxicity_model(docs, read_labels(spark, sf_dir)))


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep each frequently repeated line in only one document and recompute `n_chars`.

    No rows are dropped, even if their text becomes empty. Duplicate rows are counted once and have
    the same lines removed. Rows with a null doc_id keep all their lines.
    """
    deduped_df = apply_keep_bitmaps(docs, build_keep_bitmaps(docs))
    return deduped_df.withColumn("n_chars", F.length("text").cast("long"))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate cluster, choosing the lowest doc_id.

    Rows with no words or a null doc_id are not clustered.
    """
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source, including the null source, to its target weight.

    Repeated rows keep their original doc_id. Rows with no words are never sampled.
    """
    return apply_mix(docs, plan_mix(docs, round_robin_weights(SOURCE_WEIGHTS)))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack documents into sequences, returning one row per sequence piece.

    Duplicate rows and rows with a null doc_id are included.
    """
    return explode_sequence_pieces(pack_documents(docs, default_tokenizer_file()))


STAGES = [
    ("toxicity", remove_toxic_documents),
    ("line_dedup", remove_repeated_lines),
    ("near_dedup", remove_near_duplicates),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each result as Parquet."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
