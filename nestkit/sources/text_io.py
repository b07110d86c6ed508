"""Text collections as lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def scan_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row per line of the text files at ``path`` (column ``value``).

    A line ends at a line feed, a carriage return, or both in this order.
    """
    return spark.read.text(path)


def split_lines(text: Column) -> Column:
    """Cut text at every line feed; k line feeds give k + 1 lines.

    Empty lines are kept and a carriage return stays part of its line. A
    NULL text gives NULL, which callers treat as no lines.
    """
    return F.split(text, "\n", -1)


def document_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per line of each document: ``doc_id, line_no, value``."""
    return docs.select(
        F.col(id_col).alias("doc_id"),
        F.posexplode(split_lines(F.col(text_col))).alias("line_no", "value"),
    )
