"""Text extraction from a DataFrame of HTML pages."""

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fraudloom.llm.batches import Batches, iter_chunks, values
from fraudloom.llm.html.layout import render
from fraudloom.llm.html.tree import parse
from fraudloom.llm.text import text_or_empty


def _extract_batches(batches: Batches) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches, "html"):
        titles, texts = [], []
        for html in values(chunk["html"]):
            title, body = parse(html)
            titles.append(title)
            texts.append(render(body))
        with_title = chunk.drop_columns("html").append_column(
            "title", pa.array(titles, pa.string())
        )
        yield with_title.append_column("text", pa.array(texts, pa.string()))


def extract_text(
    pages: DataFrame, keep_cols: Sequence[str] = ("page_id", "url")
) -> DataFrame:
    """Extract the `title` and all visible `text` from each row's `html`, retaining `keep_cols`.

    Navigation and footers are visible, so they are included. Scripts are not executed and linked
    stylesheets are not fetched. Null or empty HTML produces empty text and a null title. Malformed
    HTML is repaired as a browser would repair it, and there is no limit on page length or nesting
    depth. Rows, including duplicates, are rendered independently, without a shuffle.
    """
    html_df = pages.select(*keep_cols, text_or_empty("html").alias("html"))
    placeholder_cols = [
        F.lit(None).cast("string").alias(name) for name in ("title", "text")
    ]
    return html_df.mapInArrow(
        _extract_batches, html_df.select(*keep_cols, *placeholder_cols).schema
    )
