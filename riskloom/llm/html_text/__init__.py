"""Extract the visible text of HTML pages, preserving its layout."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm.common.batches import with_batch_columns
from riskloom.llm.html_text.layout import render
from riskloom.llm.html_text.tree import parse


def extract_text(pages: DataFrame) -> DataFrame:
    """Add the ``title`` and visible ``text`` extracted from the ``html`` column, without a shuffle.

    Blocks start on new lines, paragraphs and headings are surrounded by blank lines, lists keep their
    markers and nesting, and table cells are aligned in columns. Malformed HTML is repaired and never
    raises. Null HTML yields null text, empty HTML yields empty text, and a missing title is null.
    """
    extracted = with_batch_columns(
        pages, _extract, "title string, text string", column="html"
    )
    return extracted.withColumn(
        "text", F.when(F.col("html").isNotNull(), F.col("text"))
    )


def _extract(pages: list[bytes]) -> list[tuple]:
    trees = (parse(page.decode(errors="replace")) for page in pages)
    return list(zip(*((tree.title, render(tree.root)) for tree in trees)))
