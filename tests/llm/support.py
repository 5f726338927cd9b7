"""Helpers for building small test corpora. All generated text is synthetic."""

import random
import re
import string

import duckdb
import pyarrow.parquet as pq

from tests.support import make_df

DOCUMENTS_SCHEMA = {
    "doc_id": "bigint",
    "text": "string",
    "lang": "string",
    "source": "string",
    "n_chars": "bigint",
}
# Column names the operators use internally, added to inputs to expose name collisions.
CONFLICTING_COLUMNS = (
    """bitmap count doc keep kept key label n_dropped n_rows position rank row salt
score size text_hash token tree value weight words""".split()
)

_ASCII_LOWER_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def prose(seed, n_words=80, letters="abcdefghiklmnoprstuvw"):
    """Generate random text with ten words per sentence and five sentences per line."""
    rng = random.Random(seed)
    parts = []
    for position in range(1, n_words + 1):
        word = "".join(rng.choices(letters, k=rng.randint(3, 8)))
        parts.append(
            word
            + (".\n" if position % 50 == 0 else ". " if position % 10 == 0 else " ")
        )
    return "".join(parts).rstrip()


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text):
    return (text or "").translate(_ASCII_LOWER_TABLE)


def make_document_rows(*texts, start=0, **columns):
    return [
        {"doc_id": start + n, "text": text, **columns} for n, text in enumerate(texts)
    ]


def make_edge_case_texts():
    """Return null, empty, blank, short, Unicode and very long texts, plus a duplicate pair."""
    unicode_text = (
        "Ünï\xa0çödé İ ΟΔΟΣ e\u0301 😀 漢字\x0b\x1c tab\there\r\n\n\x00 <|endoftext|>"
    )
    return [
        None,
        "",
        " \n\t\n",
        "x",
        "1 2 3",
        unicode_text,
        prose(1),
        prose(1),
        prose(2, 60_000),
    ]


def make_edge_case_rows():
    """Return one row per edge-case text, plus a duplicate row, a duplicate ID and a null ID."""
    rows = make_document_rows(*make_edge_case_texts(), start=-2)
    return [
        *rows,
        rows[6],
        {**rows[3], "text": prose(3)},
        {"doc_id": None, "text": prose(4)},
    ]


def documents(spark, rows, partitions=3):
    """Build a repartitioned documents DataFrame with extra columns that have conflicting names."""
    schema = {**DOCUMENTS_SCHEMA, **dict.fromkeys(CONFLICTING_COLUMNS, "string")}
    full_rows = [{**dict.fromkeys(CONFLICTING_COLUMNS, "extra"), **row} for row in rows]
    return make_df(spark, schema, full_rows).repartition(partitions)


def read_rows_by_doc_id(data_dir, table):
    return {
        row["doc_id"]: row
        for row in pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()
    }


def run_corpus_sql(data_dir, text):
    with duckdb.connect(config={"threads": 2}) as conn:
        conn.execute(f"CREATE VIEW documents AS FROM '{data_dir}/documents.parquet'")
        return conn.sql(text).to_arrow_table()
