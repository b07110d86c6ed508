"""Joins whose hot keys adaptive execution can divide among tasks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def lookup_join(rows: DataFrame, per_key: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Join ``rows`` with ``per_key``, a table holding at most one row per key.

    ``per_key`` usually comes out of an aggregation on the same keys. Spark
    would then reuse the aggregation's partitioning, and a partition holding a
    hot key could no longer be split. Joining on the keys wrapped in a struct
    makes both sides shuffle for the join itself, which lets
    ``spark.sql.adaptive.skewJoin`` cut hot partitions of ``rows``. NULL keys
    match nothing.
    """
    wrapped = F.when(F.greatest(*[F.col(k).isNull().cast("int") for k in keys], F.lit(0)) == 0, F.struct(*keys))
    left = rows.withColumn("_key", wrapped)
    right = per_key.withColumn("_key", wrapped).drop(*keys)
    return left.join(right, "_key", how).drop("_key")
