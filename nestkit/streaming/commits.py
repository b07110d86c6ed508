"""Batch directories committed by rename, on any Hadoop-compatible file system."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def committed(spark: SparkSession, table: str, prefix: str) -> list[int]:
    """Numbers of the committed ``{prefix}{n}`` directories of ``table``, ascending."""
    fs, p = _fs(spark, table)
    if not fs.exists(p):
        return []
    out = []
    for st in fs.listStatus(p):
        name = st.getPath().getName()
        if st.isDirectory() and name.startswith(prefix):
            try:
                out.append(int(name[len(prefix):]))
            except ValueError:
                continue
    return sorted(out)


def commit(df: DataFrame, table: str, name: str) -> bool:
    """Write ``df`` as ``{table}/{name}`` atomically; False when it was already committed."""
    spark = df.sparkSession
    target = f"{table.rstrip('/')}/{name}"
    if exists(spark, target):
        return False
    staging = f"{table.rstrip('/')}/_staging/{name}-{uuid.uuid4().hex}"
    df.write.mode("overwrite").parquet(staging)
    fs, src = _fs(spark, staging)
    _, dst = _fs(spark, target)
    fs.mkdirs(dst.getParent())
    if not fs.rename(src, dst):
        if exists(spark, target):
            fs.delete(src, True)
            return False
        raise RuntimeError(f"could not commit {target}")
    return True


def batch_name(prefix: str, n: int) -> str:
    return f"{prefix}{n:012d}"
