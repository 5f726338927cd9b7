"""Readers for the tables in a corpus directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudloom.sources.filesystem import join_path


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table: doc_id, text, lang, source and n_chars."""
    return spark.read.parquet(join_path(data_dir, "documents.parquet"))


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labels table: doc_id, quality and toxic. Only some documents are labeled."""
    return spark.read.parquet(join_path(data_dir, "labels.parquet"))


def read_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the pages table: page_id, url and html."""
    return spark.read.parquet(join_path(data_dir, "pages.parquet"))


def in_fold(fold: int, num_folds: int) -> Column:
    """Return whether doc_id hashes (CRC32) to the given fold; null IDs belong to no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)
