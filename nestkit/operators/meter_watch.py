"""Telling faulty meters from real events: neighbours of suspicious readings, and outages.

Both compare meters over time. Readings are first reduced to what counts at
each 15-minute stamp, so the windows that follow hold one row per stamp: their
size depends on the years covered, not on the number of meters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nestkit.operators.readings import STAMP_SECONDS, in_small_tasks, judged_readings
from nestkit.operators.skew import lookup_join
from nestkit.session import written


def _latest_by_stamp(sound: DataFrame, stamps: DataFrame) -> DataFrame:
    """For each ``space_id, time``: the ``latest`` sound reading up to then, and the latest of any ``other`` meter.

    ``stamps`` adds stamps without a sound reading. Of readings at one stamp the
    smallest uuid counts first.
    """
    same = Window.partitionBy("space_id", "time").orderBy("uuid")
    two = sound.withColumn("n", F.row_number().over(same)).filter("n <= 2")
    reading = F.struct("uuid", "time", "energy")
    rows = two.select("space_id", "time", "n", reading.alias("r")).unionByName(stamps, allowMissingColumns=True)
    at = rows.groupBy("space_id", "time").agg(F.max(F.when(F.col("n") == 1, F.col("r"))).alias("first"), F.max(F.when(F.col("n") == 2, F.col("r"))).alias("second"))

    series = Window.partitionBy("space_id").orderBy("time")
    present = F.col("first").isNotNull()
    before = F.last(F.when(present, F.struct("first", "second")), ignorenulls=True).over(series.rowsBetween(Window.unboundedPreceding, -1))
    at = at.withColumn("before", before)
    # While one meter reports alone, the other one stays whoever it was when that began.
    alone = F.col("second").isNull() & F.col("before.second").isNull() & (F.col("before.first.uuid") == F.col("first.uuid"))
    earlier = F.when(F.col("before.first.uuid") != F.col("first.uuid"), F.col("before.first")).otherwise(F.col("before.second"))
    other = F.when(present & ~F.coalesce(alone, F.lit(False)), F.struct(F.coalesce("second", earlier).alias("r")))
    return at.select(
        "space_id",
        "time",
        F.last("first", ignorenulls=True).over(series).alias("latest"),
        F.last(other, ignorenulls=True).over(series)["r"].alias("other"),
    )


def flagged_neighbours(deduped: DataFrame, factor: float = 100.0) -> DataFrame:
    """Each reading that :func:`nestkit.operators.readings.spike_flags` lists, beside its neighbour.

    That is the latest sound reading of another meter in the same space, from the
    same stamp or any earlier one, or NULL if there is none.
    """
    judged = written(judged_readings(deduped, factor).select("uuid", "time", "energy", "space_id", "reason"), "judged-readings")
    flagged, sound = judged.filter("reason IS NOT NULL"), judged.filter("reason IS NULL")
    found = lookup_join(flagged, _latest_by_stamp(sound, flagged.select("space_id", "time").distinct()), ["space_id", "time"], "left")
    neighbour = F.when(F.col("latest.uuid") != F.col("uuid"), F.col("latest")).otherwise(F.col("other"))
    found = found.withColumn("neighbour", neighbour)
    return found.select(
        "uuid", "time", "energy", "reason", *[F.col(f"neighbour.{c}").alias(f"neighbour_{c}") for c in ("uuid", "time", "energy")]
    )


def network_outages(readings: DataFrame, rows_per_task: int = 1_000_000) -> DataFrame:
    """Spans in which more than half of a network's meters were silent: ``network_id, outage_start, outage_end, silent_meters``.

    A meter counts from its first reading to the end of its last one, and reports
    for 15 minutes from each reading on; ``silent_meters`` is the most at any moment.
    """
    meter = Window.partitionBy("network_id", "uuid").orderBy("time")
    following = F.lead("time").over(meter)
    over = F.col("time") + F.make_interval(secs=F.lit(STAMP_SECONDS))
    readings = in_small_tasks(readings.select("network_id", "uuid", "time"), "network_id", "uuid", rows_per_task=rows_per_task)
    spans = readings.select("network_id", "time", F.lag("time").over(meter).isNull().cast("int").alias("first"), following.isNull().cast("int").alias("last"), F.least(over, following).alias("end"))
    begins = F.struct(F.col("time").alias("at"), F.lit(1).alias("reporting"), F.col("first").alias("known"))
    ends = F.struct(F.col("end").alias("at"), F.lit(-1).alias("reporting"), (-F.col("last")).alias("known"))
    changes = spans.select("network_id", F.explode(F.array(begins, ends)).alias("c")).select("network_id", "c.*")
    moments = changes.groupBy("network_id", "at").agg(F.sum("reporting").alias("reporting"), F.sum("known").alias("known"))

    series = Window.partitionBy("network_id").orderBy("at")
    known, silent = F.sum("known").over(series), F.sum(F.col("known") - F.col("reporting")).over(series)
    states = moments.select("network_id", "at", F.lead("at").over(series).alias("until"), known.alias("known"), silent.alias("silent"))
    states = states.withColumn("out", 2 * F.col("silent") > F.col("known"))
    states = states.withColumn("sound_before", F.sum((~F.col("out")).cast("int")).over(series))
    return states.filter("out").groupBy("network_id", "sound_before").agg(
        F.min("at").alias("outage_start"), F.max("until").alias("outage_end"), F.max("silent").alias("silent_meters")
    ).drop("sound_before")
