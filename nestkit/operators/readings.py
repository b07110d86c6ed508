"""Cleaning and aggregating 15-minute meter readings.

A reading is identified by ``(uuid, time)``; repeated deliveries of one
reading are removed by keeping the copy with the earliest ``received_at``
(copies equal in those three columns are equal in every column). The
deduplication is an aggregation with a struct ``min_by``, so it combines
partially before the shuffle; per-network totals then aggregate the
deduplicated rows with another partial aggregation. A network holding a
large share of the rows is spread over its many stamps and meters.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nestkit.functions import utc_day, utc_hour_start
from nestkit.operators.udfs import apply_groups

READING_COLUMNS = ["time", "energy", "network_id", "reliability", "space_id", "uuid", "zone_id", "received_at"]
STAMP_SECONDS = 15 * 60


def dedup_readings(readings: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per ``(uuid, time)``: the copy with the earliest ``received_at``.

    ``columns`` names the other columns to keep, so that the rest is never read.
    """
    kept = READING_COLUMNS if columns is None else ["uuid", "time", *columns]
    others = [c for c in kept if c not in ("uuid", "time")]
    first = readings.groupBy("uuid", "time").agg(
        F.min_by(F.struct(*others), F.col("received_at")).alias("_r")
    )
    return first.select(*[F.col(c) if c in ("uuid", "time") else F.col(f"_r.{c}").alias(c) for c in kept])


def in_small_tasks(readings: DataFrame, *keys: str, rows_per_task: int = 1_000_000) -> DataFrame:
    """Deal ``readings`` by ``keys`` to so many tasks that sorting takes each of them little memory.

    This counts the readings, which is cheap for stored tables.
    """
    tasks = readings.count() // rows_per_task
    if tasks <= int(readings.sparkSession.conf.get("spark.sql.shuffle.partitions")):
        return readings.repartition(*keys)
    return readings.repartition(tasks, *keys)


def most_frequent_value(df: DataFrame, col: str) -> "Column":
    """Scalar subquery: the value of ``col`` with the most rows, ties to the smallest value."""
    counts = df.groupBy(col).agg(F.count(F.lit(1)).alias("_n"))
    return counts.agg(F.min_by(col, F.struct(-F.col("_n"), F.col(col)))).scalar()


def newest_readings(readings: DataFrame, network, limit: int = 10) -> DataFrame:
    """The newest ``limit`` readings of one network (time desc, uuid, received_at)."""
    net = F.lit(network) if isinstance(network, str) else network
    chosen = readings.filter(F.col("network_id") == net)
    return chosen.orderBy(F.col("time").desc(), F.col("uuid").asc(), F.col("received_at").asc()).limit(limit)


def energy_per_stamp(deduped: DataFrame) -> DataFrame:
    """Total energy per network and stamp: ``network_id, time, energy_sum, readings``."""
    return deduped.groupBy("network_id", "time").agg(
        F.sum("energy").alias("energy_sum"), F.count(F.lit(1)).alias("readings")
    )


def late_arrival_share(deduped: DataFrame, grace_seconds: int = 3600) -> DataFrame:
    """Share of readings per network and UTC day that arrived after the interval closed plus grace."""
    deadline = F.col("time") + F.make_interval(secs=F.lit(STAMP_SECONDS + grace_seconds))
    late = F.col("received_at") > deadline
    per = deduped.groupBy("network_id", utc_day("time").alias("day")).agg(
        F.count(F.lit(1)).alias("readings"), F.count(F.when(late, F.lit(1))).alias("late")
    )
    return per.withColumn("late_share", F.col("late") / F.col("readings"))


def meter_gaps(readings: DataFrame) -> DataFrame:
    """Runs of missing 15-minute stamps between a meter's consecutive present stamps."""
    stamps = readings.select("uuid", "time").distinct()
    w = Window.partitionBy("uuid").orderBy("time")
    with_next = stamps.withColumn("_next", F.lead("time").over(w))
    step = F.unix_seconds("_next") - F.unix_seconds("time")
    gaps = with_next.filter(F.col("_next").isNotNull() & (step > STAMP_SECONDS))
    return gaps.select(
        "uuid",
        (F.col("time") + F.make_interval(secs=F.lit(STAMP_SECONDS))).alias("gap_start"),
        (F.col("_next") - F.make_interval(secs=F.lit(STAMP_SECONDS))).alias("gap_end"),
        (F.call_function("div", step, F.lit(STAMP_SECONDS)) - 1).cast("long").alias("missing"),
    )


def latest_per_meter(readings: DataFrame) -> DataFrame:
    """Each meter's reading with the largest time, earliest copy of it."""
    pick = F.struct(F.col("time"), -F.unix_micros("received_at"))
    cols = ["network_id", "space_id", "time", "energy", "received_at"]
    best = readings.groupBy("uuid").agg(F.max_by(F.struct(*cols), pick).alias("_r"))
    return best.select("uuid", *[F.col(f"_r.{c}").alias(c) for c in cols])


def daily_meters_estimate(readings: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct meters per network and UTC day (HyperLogLog++)."""
    return readings.groupBy("network_id", utc_day("time").alias("day")).agg(
        F.approx_count_distinct("uuid", rsd).cast("double").alias("meters_est")
    )


def energy_quantiles_estimate(deduped: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 95th percentile of energy per network, with exact counts."""
    usable = deduped.filter(F.col("energy").isNotNull())
    return usable.groupBy("network_id").agg(
        F.count(F.lit(1)).alias("readings"),
        F.percentile_approx("energy", [0.5, 0.95], accuracy).alias("_p"),
    ).select("network_id", "readings", F.col("_p")[0].alias("p50_est"), F.col("_p")[1].alias("p95_est"))


def judged_readings(deduped: DataFrame, factor: float = 100.0) -> DataFrame:
    """Readings with energy, their meter's median and the ``reason`` to distrust them, if any."""
    medians = deduped.groupBy("uuid").agg(F.median("energy").alias("median"))
    joined = deduped.filter(F.col("energy").isNotNull()).join(medians, "uuid")
    reason = (
        F.when(F.col("energy") < 0, F.lit("negative"))
        .when((F.col("median") > 0) & (F.col("energy") > F.col("median") * F.lit(factor)), F.lit("spike"))
    )
    return joined.withColumn("reason", reason)


def spike_flags(deduped: DataFrame, factor: float = 100.0) -> DataFrame:
    """Readings below zero or above ``factor`` times their meter's median energy."""
    flagged = judged_readings(deduped, factor).filter(F.col("reason").isNotNull())
    return flagged.select("uuid", "time", "energy", "median", "reason")


def daily_peak_demand(deduped: DataFrame, factor: float = 100.0) -> DataFrame:
    """Each network's largest demand per UTC day and the earliest stamp that reached it.

    Demand is the energy of all of a network's readings at one stamp, without
    those that :func:`spike_flags` lists.
    """
    sound = judged_readings(deduped, factor).filter(F.col("reason").isNull())
    demand = sound.groupBy("network_id", "time").agg(F.round(F.sum("energy"), 6).alias("demand"))
    return demand.groupBy("network_id", utc_day("time").alias("day")).agg(
        F.min_by("time", F.struct(-F.col("demand"), F.col("time"))).alias("peak_time"),
        F.max("demand").alias("peak_energy"),
    )


def hourly_energy(readings: DataFrame, lateness_hours: int = 2) -> DataFrame:
    """Energy per network and UTC hour, without readings that came too late.

    A reading counts if it arrived at most ``lateness_hours`` after its hour
    ended; of several accepted copies the earliest one counts.
    """
    start = utc_hour_start("time")
    end = start + F.make_interval(hours=F.lit(1))
    accepted = readings.filter(F.col("received_at") <= end + F.make_interval(hours=F.lit(lateness_hours)))
    first = dedup_readings(accepted, ["network_id", "energy", "received_at"])
    return first.groupBy("network_id", start.alias("window_start"), end.alias("window_end")).agg(
        F.sum("energy").alias("energy_sum"), F.count(F.lit(1)).alias("readings")
    )


def hourly_differences(expected: DataFrame, found: DataFrame, tolerance: float = 1e-6) -> DataFrame:
    """Windows that only one of two hourly results has, or whose values differ.

    Sums may differ by ``tolerance``, as doubles depend on the order of adding.
    """
    keys = ["network_id", "window_start"]
    values = ["energy_sum", "readings"]
    a = expected.select(*keys, *[F.col(v).alias(f"expected_{v}") for v in values])
    b = found.select(*keys, *[F.col(v).alias(f"found_{v}") for v in values])
    close = F.abs(F.col("expected_energy_sum") - F.col("found_energy_sum")) <= tolerance
    both_null = F.col("expected_energy_sum").isNull() & F.col("found_energy_sum").isNull()
    same = F.col("expected_readings").eqNullSafe(F.col("found_readings")) & (F.coalesce(close, F.lit(False)) | both_null)
    return a.join(b, keys, "full_outer").filter(~same)


SERIES_COLUMNS = "uuid string, micros bigint, energy double, estimated boolean"


def interpolate_gaps(series: pd.DataFrame) -> pd.DataFrame:
    """Complete one meter's series at every missing stamp, estimating energy on straight lines."""
    step = STAMP_SECONDS * 1_000_000
    series = series.sort_values("micros")
    stamps = series["micros"].to_numpy()
    missing = np.maximum(np.diff(stamps) // step - 1, 0)
    counts = np.append(missing + 1, 1)  # each reading, followed by its missing stamps
    place = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    micros = np.repeat(stamps, counts) + place * step
    energy = np.where(place == 0, np.repeat(series["energy"].to_numpy(dtype="float64"), counts), np.nan)
    known = ~np.isnan(energy)
    estimated = np.zeros(len(micros), dtype=bool)
    if known.any():
        inside = (micros > micros[known][0]) & (micros < micros[known][-1])
        estimated = ~known & inside
        origin = micros[0]
        energy[estimated] = np.interp(micros[estimated] - origin, micros[known] - origin, energy[known])
    return pd.DataFrame({"uuid": series["uuid"].iloc[0], "micros": micros, "energy": energy, "estimated": estimated})


def fill_series(deduped: DataFrame, fill: Callable[[pd.DataFrame], pd.DataFrame] = interpolate_gaps) -> DataFrame:
    """Pass each meter's whole series to ``fill`` and return the series that it gives back.

    ``fill`` takes and returns one meter's rows: ``uuid``, ``micros`` (UTC
    microseconds) and ``energy`` with NaN for unknown; the result also says which
    rows are ``estimated``. A meter sends 35,000 readings a year, so its series
    fits a task however many meters there are.
    """
    series = deduped.select("uuid", F.unix_micros("time").alias("micros"), "energy")
    filled = apply_groups(series, ["uuid"], fill, SERIES_COLUMNS)
    return filled.select("uuid", F.timestamp_micros("micros").alias("time"), "energy", "estimated")


def daily_rollup(deduped: DataFrame) -> DataFrame:
    """Energy per (network, space, day), per (network, day) and per day, in one result."""
    day = utc_day("time").alias("day")
    rolled = deduped.rollup(day, "network_id", "space_id").agg(
        F.sum("energy").alias("energy_sum"),
        F.count(F.lit(1)).alias("readings"),
        F.grouping_id().alias("_g"),
    )
    level = (
        F.when(F.col("_g") == 0, F.lit("space"))
        .when(F.col("_g") == 1, F.lit("network"))
        .when(F.col("_g") == 3, F.lit("all"))
    )
    return rolled.withColumn("level", level).filter(F.col("level").isNotNull()).select(
        "level", "network_id", "space_id", "day", "energy_sum", "readings"
    )
