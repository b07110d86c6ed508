"""Readings stored so that looking up a network, a day or both opens few files.

Rows are cut into ranges of networks and ranges of days, and each combination
has a folder named for its bounds. A lookup compares what it seeks with those
names, so Spark leaves other folders out before it opens a file.
"""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nestkit import schemas
from nestkit.functions import utc_day
from nestkit.operators.readings import READING_COLUMNS

ROWS_PER_FILE = 5_000_000
#: Ranges are cut by a sample of about so many rows; it decides where rows lie, not which ones are kept.
_SAMPLE_ROWS = 100_000
_MOST_RANGES = 64
#: How many files a task may write side by side; a task that needs more sorts its remaining rows by folder first.
_OPEN_FILES = "spark.sql.maxConcurrentOutputFileWriters"
_BOUNDS = "network_from string, network_to string, day_from date, day_to date"


def _cuts(values: list, ranges: int) -> list:
    """Where to cut sorted ``values`` into at most ``ranges`` with about as many of them each."""
    return sorted({values[len(values) * k // ranges] for k in range(1, ranges)} - {values[0]}) if values else []


def _range(value: Column, cuts: list, kind: str) -> tuple[Column, Column]:
    """The first value of the range that holds ``value``, and that of the next range; NULL at both ends."""
    bounds = F.array(*[F.lit(c).cast(kind) for c in (None, *cuts, None)])
    n = F.size(F.filter(bounds, lambda b: b <= value))
    return F.get(bounds, n), F.get(bounds, n + 1)


def write_readings(readings: DataFrame, path: str, rows_per_file: int = ROWS_PER_FILE) -> None:
    """Write all rows to ``path``, replacing the table that was there.

    A task gets neighbouring rows, which belong in a few folders. It writes each
    row as it comes, so that it never holds and sorts all its rows.
    """
    rows = readings.count()
    files = max(1, math.ceil(rows / rows_per_file))
    ranges = min(_MOST_RANGES, math.ceil(math.sqrt(files)))
    sampled = readings.select("network_id", utc_day("time").alias("day")).sample(min(1.0, _SAMPLE_ROWS / max(1, rows)), seed=1).collect()
    network, day = ([r[n] for r in sampled if r[n] is not None] for n in (0, 1))
    network_from, network_to = _range(F.col("network_id"), _cuts(sorted(network), ranges), "string")
    day_from, day_to = _range(utc_day("time"), _cuts(sorted(day), ranges), "date")
    placed = readings.select(*READING_COLUMNS).withColumns({"network_from": network_from, "network_to": network_to, "day_from": day_from, "day_to": day_to})
    placed = placed.repartitionByRange(files, "network_from", "day_from", "network_id", "time")
    conf = readings.sparkSession.conf
    before = conf.get(_OPEN_FILES)
    conf.set(_OPEN_FILES, _MOST_RANGES)
    try:
        placed.write.mode("overwrite").partitionBy("network_from", "network_to", "day_from", "day_to").parquet(path)
    finally:
        conf.set(_OPEN_FILES, before)


def lookup_readings(spark: SparkSession, path: str, network_id: str | None = None, day: dt.date | None = None) -> DataFrame:
    """The stored readings of one network, of one UTC day, of both, or all."""
    found = spark.read.schema(f"{schemas.READINGS}, {_BOUNDS}").parquet(path)
    for name, value, sought in (("network", F.col("network_id"), network_id), ("day", utc_day("time"), day)):
        if sought is not None:
            low, high = F.col(f"{name}_from"), F.col(f"{name}_to")
            found = found.filter((value == F.lit(sought)) & (low.isNull() | (low <= F.lit(sought))) & (high.isNull() | (high > F.lit(sought))))
    return found.select(*READING_COLUMNS)
