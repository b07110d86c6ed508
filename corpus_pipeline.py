"""From raw documents to packed training sequences.

Each stage reads what the one before kept and returns documents again, the last
one their places in sequences. ``run`` writes every stage's result to the
session's shared folder, so a lost executor repeats no finished stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nestkit.llm.decontaminate import find_contamination
from nestkit.llm.line_dedup import dedup_lines
from nestkit.llm.packing import pack_sequences
from nestkit.llm.queries import labelled_texts
from nestkit.llm.simhash import near_duplicate_groups
from nestkit.llm.toxicity import score_toxicity
from nestkit.session import written
from nestkit.sources.tables import table_path


def _identified(docs: DataFrame) -> DataFrame:
    """Documents under ``_document``, their doc_id. Texts without one get an id of their own, above all others."""
    own = F.shiftrightunsigned(F.xxhash64("text"), 2) + F.lit(1 << 62)
    return docs.withColumn("_document", F.coalesce(F.col("doc_id").cast("long"), own))


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """``docs`` from ``_identified`` but for those whose id is among the ``doc_id`` of ``rejected``."""
    return docs.join(rejected.select(F.col("doc_id").alias("_document")), "_document", "left_anti").drop("_document")


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that aren't predicted toxic. Rows that share a doc_id all go if one of them is."""
    named = _identified(docs)
    labelled = labelled_texts(docs, spark.read.parquet(table_path(sf_dir, "labels")))
    scores = score_toxicity(named.select(F.col("_document").alias("doc_id"), "text"), labelled)
    return _without(named, scores.filter("predicted = 1")).select(docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without lines that nearly repeat an earlier one; those of which nothing is left go."""
    left = dedup_lines(docs).filter((F.col("n_removed") == 0) | (F.trim(F.regexp_replace("text", r"\s+", " ")) != ""))
    return left.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest doc_id of each group of near duplicates, once; one without a doc_id only if all are."""
    named = _identified(docs)
    groups = near_duplicate_groups(named.select(F.col("_document").alias("doc_id"), "text"), shingle_words=3, max_distance=2)
    first = groups.filter("doc_id = component_id").select(F.col("doc_id").alias("_document"))
    return named.join(first, "_document", "left_semi").dropDuplicates(["_document"]).select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that don't consist of benchmark passages to a twentieth or more. Rows that share a doc_id all go if one does."""
    named = _identified(docs)
    found = find_contamination(named.select(F.col("_document").alias("doc_id"), "text"), spark.read.parquet(table_path(sf_dir, "benchmark")))
    return _without(named, found.filter("contaminated")).select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Places of all remaining documents in sequences of 4096 tokens."""
    return pack_sequences(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), end_id=1, capacity=4096)


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the folder's ``documents``."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
