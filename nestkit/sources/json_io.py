"""JSON documents in and out.

JSON Lines (one object per line) is the preferred layout: every file splits
across tasks. A file holding one JSON array is also accepted; such a file is
read whole by one task, so large inputs should come as many files or as
JSON Lines.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _holds_array(spark: SparkSession, file: str) -> bool | None:
    """Whether a file's first character that isn't blank is ``[``; None if there is none. Nothing behind it is read."""
    hadoop, conf = spark._jvm.org.apache.hadoop, spark._jsc.hadoopConfiguration()
    path = hadoop.fs.Path(spark._jvm.java.net.URI(file))
    stream = path.getFileSystem(conf).open(path)
    try:
        codec = hadoop.io.compress.CompressionCodecFactory(conf).getCodec(path)
        text = stream if codec is None else codec.createInputStream(stream)
        while (byte := text.read()) >= 0 and byte in b" \t\r\n\xef\xbb\xbf":  # also a byte order mark
            pass
        return None if byte < 0 else byte == ord("[")
    finally:
        stream.close()


def _files_by_layout(spark: SparkSession, path: str) -> tuple[list[str], list[str]]:
    """The files at ``path`` as (JSON Lines files, files holding one array), without blank ones."""
    files = spark.read.text(path).inputFiles()
    with ThreadPoolExecutor(16) as pool:
        arrays = list(pool.map(lambda f: _holds_array(spark, f), files))
    return [f for f, a in zip(files, arrays) if a is False], [f for f, a in zip(files, arrays) if a]


def _common_schema(a: T.StructType, b: T.StructType) -> T.StructType:
    """Fields of both; where types differ, double for numbers and text for the rest."""
    types = {f.name: f.dataType for f in a}
    for f in b:
        known = types.setdefault(f.name, f.dataType)
        if known != f.dataType:
            numbers = {known, f.dataType} <= {T.LongType(), T.DoubleType()}
            types[f.name] = T.DoubleType() if numbers else T.StringType()
    return T.StructType([T.StructField(name, t) for name, t in types.items()])


def scan_json_inferred(spark: SparkSession, path: str) -> DataFrame:
    """Load JSON records and infer the schema from the data.

    Each file may hold JSON Lines or one JSON array; a folder may mix both.
    """
    by_line, arrays = _files_by_layout(spark, path)
    if not arrays:
        return spark.read.json(path)
    whole = spark.read.option("multiLine", True)
    if not by_line:
        return whole.json(arrays)
    schema = _common_schema(spark.read.json(by_line).schema, whole.json(arrays).schema)
    return spark.read.schema(schema).json(by_line).unionByName(whole.schema(schema).json(arrays))


def scan_json_typed(
    spark: SparkSession, path: str, schema: str, multi_line: bool = False
) -> DataFrame:
    """Load records with declared types; undeclared fields are dropped.

    A record that does not decode fails the whole load, whichever columns the
    query goes on to use. Nullability is checked afterwards with
    :func:`nestkit.operators.relational.require_fields`.
    """
    records = (
        spark.read.schema(schema)
        .option("mode", "FAILFAST")
        .option("multiLine", multi_line)
        .json(path)
    )
    # Spark decodes only the columns that a query needs. This condition always
    # holds, but needs them all.
    return records.filter(F.xxhash64(*records.columns) >= F.lit(-(2**63)))


def scan_json_nested(
    spark: SparkSession, path: str, schema: str, multi_line: bool = False
) -> DataFrame:
    """:func:`scan_json_typed` for nested structs and arrays of structs."""
    return scan_json_typed(spark, path, schema, multi_line=multi_line)


def write_json(df: DataFrame, path: str) -> None:
    """Write records as JSON Lines parts, replacing ``path`` and keeping nulls.

    Null fields are written as ``null`` instead of being left out, empty
    arrays stay empty and timestamps are ISO-8601 text in UTC.
    """
    (
        df.write.mode("overwrite")
        .option("ignoreNullFields", False)
        .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")
        .option("timeZone", "UTC")
        .json(path)
    )
