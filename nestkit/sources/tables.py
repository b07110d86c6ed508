"""Parquet tables by name inside a folder.

A table ``name`` lives at ``{folder}/{name}.parquet`` (a file or a folder of
parts). With a declared schema the reader does not infer anything and only
the columns a query uses are read, so projections and filters reach the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from nestkit import schemas


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str, schema: str | None = None) -> DataFrame:
    """Read table ``name`` from ``folder`` with its declared schema when one is known."""
    ddl = schema if schema is not None else schemas.TABLES.get(name)
    reader = spark.read
    if ddl is not None:
        reader = reader.schema(ddl)
    return reader.parquet(table_path(folder, name))


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write ``df`` as a Parquet table at ``path``, replacing what was there."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
