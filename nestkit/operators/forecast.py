"""Expected energy of each meter from its own level and the daily course that meters share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nestkit.operators.readings import STAMP_SECONDS

DAY_SECONDS = 24 * 3600
#: The shared course counts as much as so many readings of the meter itself at that time of day.
SHARED_READINGS = 4


def _slot(time: str) -> Column:
    """The 15-minute interval of the UTC day."""
    return F.floor(F.pmod(F.unix_seconds(time), F.lit(DAY_SECONDS)) / STAMP_SECONDS).alias("slot")


def split_last_day(readings: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Readings to learn from, and those less than 24 hours before their meter's latest one."""
    latest = readings.groupBy("uuid").agg(F.max("time").alias("latest"))
    joined = readings.join(latest, "uuid")
    recent = F.unix_micros("latest") - F.unix_micros("time") < DAY_SECONDS * 1_000_000
    return joined.filter(~recent).drop("latest"), joined.filter(recent).drop("latest")


def learn_courses(readings: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """What forecasts need: each meter's ``level``, the ``share`` of it at each time of day, and its own averages by then."""
    own = readings.groupBy("uuid", _slot("time")).agg(F.sum("energy").alias("total"), F.count(F.lit(1)).alias("n"))
    levels = own.groupBy("uuid").agg((F.sum("total") / F.sum("n")).alias("level"))
    usual = own.join(levels, "uuid").groupBy("slot").agg(F.try_divide(F.sum("total"), F.sum(F.col("level") * F.col("n"))).alias("share"))
    return levels, usual, own


def forecast(stamps: DataFrame, courses: tuple[DataFrame, DataFrame, DataFrame]) -> DataFrame:
    """Add ``forecast`` to ``uuid, time`` rows: NULL only for meters of which nothing was learned."""
    levels, usual, own = courses
    joined = stamps.withColumn("slot", _slot("time")).join(levels, "uuid", "left").join(F.broadcast(usual), "slot", "left").join(own, ["uuid", "slot"], "left")  # 96 slots
    shared = F.col("level") * F.coalesce("share", F.lit(1.0)) * SHARED_READINGS
    expected = (shared + F.coalesce("total", F.lit(0.0))) / (SHARED_READINGS + F.coalesce("n", F.lit(0)))
    return joined.select(*stamps.columns, expected.alias("forecast"))


def next_day(readings: DataFrame) -> DataFrame:
    """``uuid, time`` of each 15-minute stamp in the 24 hours after every meter's latest reading."""
    latest = readings.groupBy("uuid").agg(F.max("time").alias("latest"))
    steps = F.explode(F.sequence(F.lit(1), F.lit(DAY_SECONDS // STAMP_SECONDS)))
    return latest.select("uuid", "latest", steps.alias("n")).select("uuid", (F.col("latest") + F.make_interval(secs=F.col("n") * STAMP_SECONDS)).alias("time"))
