"""Projections, filters, validation and SQL over named inputs."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from nestkit.operators.skew import lookup_join


def select_columns(df: DataFrame, cols: Mapping[str, str] | Iterable[str]) -> DataFrame:
    """Pick and rename columns; keys may be struct paths such as ``capitol.name``.

    ``cols`` maps output names to source paths, or lists paths kept under
    their last segment.
    """
    if isinstance(cols, Mapping):
        exprs = [F.col(src).alias(out) for out, src in cols.items()]
    else:
        exprs = [F.col(src).alias(src.split(".")[-1]) for src in cols]
    return df.select(*exprs)


def conform_schema(df: DataFrame, schema: str | T.StructType) -> DataFrame:
    """Match fields by name at every level and drop undeclared ones.

    Arrays of structs are pruned element by element, keeping order, length
    and NULL elements; a NULL struct stays NULL. A declared nullable field
    absent from the input becomes NULL.
    """
    target = T._parse_datatype_string(schema) if isinstance(schema, str) else schema
    return df.select(
        *[_conform(F.col(f"`{f.name}`"), _field_type(df.schema, f.name), f.dataType).alias(f.name)
          for f in target.fields]
    )


def _field_type(struct: T.StructType, name: str):
    for f in struct.fields:
        if f.name == name:
            return f.dataType
    return None


def _conform(c: Column, source, target) -> Column:
    if source is None:
        return F.lit(None).cast(target)
    if isinstance(target, T.StructType) and isinstance(source, T.StructType):
        fields = [
            _conform(c.getField(f.name), _field_type(source, f.name), f.dataType).alias(f.name)
            for f in target.fields
        ]
        return F.when(c.isNull(), F.lit(None)).otherwise(F.struct(*fields))
    if isinstance(target, T.ArrayType) and isinstance(source, T.ArrayType):
        return F.transform(c, lambda e: _conform(e, source.elementType, target.elementType))
    return c.cast(target)


def missing_fields(cols: list[str]) -> Column:
    """Names of the listed columns that are NULL in this row, in list order."""
    flags = [F.when(F.col(c).isNull(), F.lit(c)) for c in cols]
    return F.filter(F.array(*flags), lambda x: x.isNotNull())


def require_fields(df: DataFrame, cols: list[str], on_error: str = "fail") -> DataFrame:
    """Reject records that lack a required field.

    ``on_error='fail'`` stops the job at the first such row with an error
    naming the row's missing fields; ``'flag'`` adds ``missing`` (array of
    names) and ``valid``; ``'drop'`` keeps only complete rows.
    """
    missing = missing_fields(cols)
    if on_error == "flag":
        return df.withColumn("missing", missing).withColumn("valid", F.size("missing") == 0)
    if on_error == "drop":
        cond = F.lit(True)
        for c in cols:
            cond = cond & F.col(c).isNotNull()
        return df.filter(cond)
    if on_error == "fail":
        # The check sits in a filter that is always true for complete rows, so
        # column pruning cannot remove it.
        check = F.when(
            F.size(missing) > 0,
            F.raise_error(F.concat(F.lit("required field missing: "), F.array_join(missing, ", "))),
        ).otherwise(F.lit(True))
        return df.filter(check.cast("boolean"))
    raise ValueError(f"unknown on_error {on_error!r}")


def filter_compare(df: DataFrame, col: str, op: str, value) -> DataFrame:
    """Strict comparison; a row on the boundary matches neither ``>`` nor ``<``."""
    c = F.col(col)
    ops = {">": c > value, "<": c < value, ">=": c >= value, "<=": c <= value}
    if op not in ops:
        raise ValueError(f"unknown comparison {op!r}")
    return df.filter(ops[op])


def filter_equals(df: DataFrame, col: str, value) -> DataFrame:
    """Case-sensitive equality with a literal."""
    return df.filter(F.col(col) == F.lit(value))


def filter_in(df: DataFrame, col: str, values: Iterable) -> DataFrame:
    """Keep rows whose value is in a literal list; NULL never matches."""
    return df.filter(F.col(col).isin(list(values)))


def filter_contains(df: DataFrame, col: str, text: str) -> DataFrame:
    """Case-sensitive literal substring match."""
    return df.filter(F.col(col).contains(F.lit(text)))


def filter_present(df: DataFrame, col: str) -> DataFrame:
    """Drop rows whose optional value or struct is NULL."""
    return df.filter(F.col(col).isNotNull())


def scale_column(df: DataFrame, col: str, factor: float, out: str) -> DataFrame:
    """Multiply a column by a constant, for example km² to m²."""
    return df.withColumn(out, F.col(col).cast("double") * F.lit(float(factor)))


def upper_column(df: DataFrame, col: str, out: str | None = None) -> DataFrame:
    return df.withColumn(out or col, F.upper(F.col(col)))


def lower_prefix(df: DataFrame, col: str, n: int = 3, out: str | None = None) -> DataFrame:
    """Lower-case and keep the first ``n`` characters (code points)."""
    return df.withColumn(out or col, F.substring(F.lower(F.col(col)), 1, n))


def count_rows(df: DataFrame) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("rows"))


def sql_over_views(spark: SparkSession, text: str, **tables: DataFrame) -> DataFrame:
    """Run SQL text over named inputs given as ``{name}`` placeholders.

    The inputs are bound for this statement only, so no temporary view
    outlives the call; a result can be passed on as an input of the next.
    """
    return spark.sql(text, **tables)


def repair_codes(rows: DataFrame, known: DataFrame, code: str = "country") -> DataFrame:
    """Match codes with a table of ``known`` ones (column ``iso``) despite padding and case.

    Adds ``status`` and ``iso``: ``exact`` for a known code, ``repaired`` for one
    that is known once spaces around it are gone and it is in upper case,
    ``unknown`` or ``missing`` (both without ``iso``). Rows never multiply.
    """
    codes = known.select("iso").filter("iso IS NOT NULL").distinct()
    as_given = codes.select(F.col("iso").alias(code), F.col("iso").alias("_given"))
    cleaned = codes.select(F.col("iso").alias("_clean"), F.col("iso").alias("_repaired"))
    found = lookup_join(rows, as_given, [code], "left").withColumn("_clean", F.upper(F.trim(F.col(code))))
    found = lookup_join(found, cleaned, ["_clean"], "left")
    status = (
        F.when(F.col(code).isNull(), "missing").when(F.col("_given").isNotNull(), "exact")
        .when(F.col("_repaired").isNotNull(), "repaired").otherwise("unknown")
    )
    return found.select(*rows.columns, status.alias("status"), F.coalesce("_given", "_repaired").alias("iso"))
