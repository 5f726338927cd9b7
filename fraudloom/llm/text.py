"""Column expressions for text processing."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fraudloom.functions.logic import as_column

WORD = r"[^\x20\x09-\x0D]+"


def text_or_empty(text: Column | str = "text") -> Column:
    """Cast the column to string, replacing null with an empty string."""
    return F.coalesce(as_column(text).cast("string"), F.lit(""))


def text_hash(text: Column | str = "text") -> Column:
    """Hash the text to distinguish rows that share a `doc_id`."""
    return F.xxhash64(text_or_empty(text))


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select `doc_id` as a long and `text` as a non-null string."""
    return docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), text_or_empty().alias("text")
    )


def words(text: Column | str) -> Column:
    return F.regexp_extract_all(text_or_empty(text), F.lit(WORD), 0)


def count_matches(text: Column | str, pattern: str) -> Column:
    return F.regexp_count(text_or_empty(text), F.lit(pattern)).cast("long")


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once rather than per element inside a lambda."""
    return F.transform(F.array(value), lambda bound: func(bound))[0]
