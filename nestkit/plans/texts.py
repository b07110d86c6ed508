"""Queries over text collections (the ``documents`` table)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nestkit.operators import text
from nestkit.sources import read_table


def _documents(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "documents")


def text_line_count(spark: SparkSession, folder: str) -> DataFrame:
    return text.count_lines(_documents(spark, folder))


def lines_containing_counts(spark: SparkSession, folder: str, needles=("a", "b")) -> DataFrame:
    return text.count_lines_containing(_documents(spark, folder), list(needles))


def lines_containing_filter(spark: SparkSession, folder: str, needle: str = "the ") -> DataFrame:
    found = text.lines_containing(_documents(spark, folder), needle)
    return found.select("doc_id", F.col("line_no").cast("int"), "value")
