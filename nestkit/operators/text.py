"""Line counts and line filters over text collections.

Lines are never materialised for counting: each document's lines are
counted inside its row with array functions and only the sums are shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nestkit.sources.text_io import document_lines, split_lines


def count_lines(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Total number of lines over all documents (one row, column ``lines``)."""
    n = F.size(split_lines(F.col(text_col)))
    return docs.filter(F.col(text_col).isNotNull()).agg(
        F.coalesce(F.sum(n), F.lit(0)).cast("long").alias("lines")
    )


def count_lines_containing(docs: DataFrame, needles: list[str], text_col: str = "text") -> DataFrame:
    """Lines containing each literal substring, in one pass: ``needle, lines``.

    A line counts once however often the needle occurs in it.
    """
    lines = split_lines(F.col(text_col))

    def holds(needle: str):
        return lambda line: line.contains(F.lit(needle))

    sums = [
        F.coalesce(F.sum(F.size(F.filter(lines, holds(n)))), F.lit(0)).cast("long").alias(f"_n{i}")
        for i, n in enumerate(needles)
    ]
    totals = docs.filter(F.col(text_col).isNotNull()).agg(*sums)
    pairs = F.array(*[F.struct(F.lit(n).alias("needle"), F.col(f"_n{i}").alias("lines")) for i, n in enumerate(needles)])
    return totals.select(F.inline(pairs))


def lines_containing(docs: DataFrame, needle: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Lines holding a literal, case-sensitive substring: ``doc_id, line_no, value``.

    Documents without the needle are dropped before any line is produced.
    """
    candidates = docs.filter(F.col(text_col).contains(F.lit(needle)))
    return document_lines(candidates, id_col, text_col).filter(F.col("value").contains(F.lit(needle)))
