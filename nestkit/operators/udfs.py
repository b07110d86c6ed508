"""Running user-supplied logic: per value, per record, per key or per group.

All paths move data through Arrow batches, without pickling single rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

HELD_STATES = 100_000


def apply_scalar(df: DataFrame, fn: Callable[[pd.Series], pd.Series], cols: list[str], return_type: str, out: str) -> DataFrame:
    """Add ``out`` computed by a vectorised user function of the given columns."""
    udf = F.pandas_udf(fn, returnType=return_type)
    return df.withColumn(out, udf(*[F.col(c) for c in cols]))


def map_records(df: DataFrame, fn: Callable[[pd.DataFrame], pd.DataFrame], schema: str) -> DataFrame:
    """Map each batch of records to records of another shape (``schema``)."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield fn(batch)

    return df.mapInPandas(run, schema)


def reshape_records(df: DataFrame, fn: Callable[[dict], dict], schema: str) -> DataFrame:
    """Turn each record into a record with the fields of ``schema``.

    ``fn`` takes and returns one record as a dict; nulls are None. Prefer
    :func:`map_records` where the function can work on whole columns.
    """
    fields = to_arrow_schema(df.sparkSession.createDataFrame([], schema).schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_pylist([fn(r) for r in batch.to_pylist()], schema=fields)

    return df.mapInArrow(run, schema)


def fold_by_key(
    df: DataFrame,
    keys: list[str],
    partial: Callable[[pd.DataFrame], pd.DataFrame],
    combine: Callable[[pd.DataFrame], pd.DataFrame],
    merge: Callable[[pd.DataFrame], pd.DataFrame],
    state_schema: str,
    out_schema: str,
) -> DataFrame:
    """Aggregate with a user-defined mergeable state, per key.

    ``partial`` turns a batch of rows into partial states (one row per key
    present, columns ``keys`` plus the state), ``combine`` joins states of the
    same key into one, and ``merge`` turns all states of one key into the final
    row. Each input partition combines its states before the shuffle, so a key
    holding a large share of the rows arrives at ``merge`` as about one state per
    partition. States go out early when a partition has gathered ``HELD_STATES``
    keys, which bounds its memory.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = None
        for batch in batches:
            if len(batch):
                states = partial(batch)
                held = states if held is None else combine(pd.concat([held, states], ignore_index=True))
                if len(held) >= HELD_STATES:
                    yield held
                    held = None
        if held is not None:
            yield held

    states = df.mapInPandas(run, state_schema)
    return states.groupBy(*keys).applyInPandas(merge, out_schema)


def apply_groups(df: DataFrame, keys: list[str], fn: Callable[[pd.DataFrame], pd.DataFrame], schema: str) -> DataFrame:
    """Hand each whole group to a user function; a group must fit one worker's memory."""
    return df.groupBy(*keys).applyInPandas(fn, schema)
