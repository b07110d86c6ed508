"""Exact positions in a sorted order without funnelling a group into one task.

A global ``row_number`` moves every row to one partition, and a window per
group puts a whole group, however large, into one task. Here rows are
range-partitioned by ``(group, value)`` instead: the sampler splits a large
group across many partitions, each partition is sorted locally, and a small
table of per-partition counts gives every partition its starting offset.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nestkit.session import written

_POS_BITS = 33  # monotonically_increasing_id keeps the row position in its low 33 bits


def positions_within_groups(
    df: DataFrame, group_cols: list[str], order_cols: list[str], out: str = "position", partitions: int | None = None
) -> DataFrame:
    """Add ``out``: 1-based position of each row within its group in ``order_cols`` order.

    ``group_cols`` may be empty for one global numbering. Rows equal in every
    order column get distinct, arbitrary positions among themselves. The
    partitioned rows are written once: range boundaries are sampled, so two
    reads of an unwritten frame could be cut at different places.
    """
    keys = [*group_cols, *order_cols]
    n = partitions or df.sparkSession.sparkContext.defaultParallelism
    ranged = df.repartitionByRange(n, *keys).sortWithinPartitions(*keys)
    tagged = ranged.withColumn("_mid", F.monotonically_increasing_id())
    tagged = tagged.withColumn("_pid", F.shiftright("_mid", _POS_BITS)).withColumn(
        "_pos", F.col("_mid") - F.shiftleft(F.col("_pid"), _POS_BITS)
    )
    tagged = written(tagged.drop("_mid"), "positions")
    stats = tagged.groupBy("_pid", *group_cols).agg(F.count(F.lit(1)).alias("_c"), F.min("_pos").alias("_first"))
    earlier = Window.partitionBy(*group_cols).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    stats = stats.withColumn("_off", F.coalesce(F.sum("_c").over(earlier), F.lit(0)))
    # ``stats`` has one row per (partition, group present in it): at most the
    # number of partitions plus the number of groups.
    same = F.col("t._pid") == F.col("s._pid")
    for g in group_cols:
        same = same & F.col(f"t.{g}").eqNullSafe(F.col(f"s.{g}"))
    position = F.col("s._off") + F.col("t._pos") - F.col("s._first") + 1
    return tagged.alias("t").join(stats.alias("s"), same).select(*[F.col(f"t.{c}") for c in df.columns], position.alias(out))


def _ceil_fraction_times(q: Fraction, n):
    # ceil(q * n) in exact integer arithmetic, for n > 0
    return F.call_function("div", n * F.lit(q.numerator) + F.lit(q.denominator - 1), F.lit(q.denominator))


def nearest_rank_percentiles(
    df: DataFrame, group_cols: list[str], value_col: str, quantiles: dict[str, float]
) -> DataFrame:
    """Exact nearest-rank percentiles per group.

    The percentile at q is the smallest value v such that at least q * n of
    the group's n values are at most v. NULL values are ignored. Returns the
    group columns, ``n`` and one column per entry of ``quantiles``.
    """
    values = df.filter(F.col(value_col).isNotNull()).select(*group_cols, value_col)
    ranked = positions_within_groups(values, group_cols, [value_col], "_rank")
    counts = ranked.groupBy(*group_cols).agg(F.max("_rank").alias("n"))
    fractions = {name: Fraction(str(q)) for name, q in quantiles.items()}
    targets = counts.select(
        *group_cols,
        "n",
        *[F.greatest(_ceil_fraction_times(fr, F.col("n")), F.lit(1)).alias(f"_k_{name}") for name, fr in fractions.items()],
    )
    hit = F.lit(False)
    for name in fractions:
        hit = hit | (F.col("_rank") == F.col(f"_k_{name}"))
    picked = ranked.join(targets, group_cols).filter(hit)
    aggs = [F.max(F.when(F.col("_rank") == F.col(f"_k_{name}"), F.col(value_col))).alias(name) for name in fractions]
    return picked.groupBy(*group_cols).agg(F.first("n").alias("n"), *aggs)


def consecutive_numbers(df: DataFrame, order_col: str, out: str = "k") -> DataFrame:
    """Number rows 1, 2, ... in ``order_col`` order (a unique column) across the cluster."""
    return positions_within_groups(df, [], [order_col], out)
