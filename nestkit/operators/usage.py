"""Usage of any period from stored daily summaries.

A summary holds counts, sums and a sketch of the meters seen. Sketches of
several days combine into that of the whole period, in which a meter counts
once, so no reading has to be read again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nestkit.functions import utc_day

#: Sketches with 2**14 registers have a standard error of 0.8 %.
SKETCH_BITS = 14


def daily_usage(deduped: DataFrame) -> DataFrame:
    """``network_id, day, readings, energy_sum, meters`` per UTC day; ``meters`` is a sketch."""
    return deduped.groupBy("network_id", utc_day("time").alias("day")).agg(
        F.count(F.lit(1)).alias("readings"), F.sum("energy").alias("energy_sum"), F.hll_sketch_agg("uuid", SKETCH_BITS).alias("meters")
    )


def _combined(daily: DataFrame, *keys: Column | str) -> DataFrame:
    return daily.groupBy(*keys).agg(
        F.sum("readings").alias("readings"),
        F.sum("energy_sum").alias("energy_sum"),
        F.hll_sketch_estimate(F.hll_union_agg("meters")).cast("double").alias("meters_est"),
    )


def usage_by_period(daily: DataFrame, periods: tuple[str, ...] = ("month", "week")) -> DataFrame:
    """Readings, energy and estimated meters of each network per calendar ``period`` (weeks start on Monday)."""
    starts = [F.struct(F.lit(p).alias("period"), F.trunc("day", p).alias("first_day")) for p in periods]
    return _combined(daily.withColumn("p", F.explode(F.array(*starts))).select("*", "p.*"), "network_id", "period", "first_day")


def usage_between(daily: DataFrame, first_day: str, last_day: str) -> DataFrame:
    """The same for the days from ``first_day`` to ``last_day``, both included."""
    return _combined(daily.filter(F.col("day").between(F.lit(first_day).cast("date"), F.lit(last_day).cast("date"))), "network_id")
