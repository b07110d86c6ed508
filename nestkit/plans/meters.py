"""Queries and jobs over meter readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nestkit.operators import forecast, meter_watch, usage
from nestkit.operators import readings as rd
from nestkit.session import scratch_path, written
from nestkit.sources import read_table, write_json, write_table
from nestkit.sources.readings_table import lookup_readings, write_readings


def _readings(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "readings")


def _deduped(spark: SparkSession, folder: str, *columns: str) -> DataFrame:
    """One row per reading, with its meter, its stamp and ``columns`` only."""
    return rd.dedup_readings(_readings(spark, folder), list(columns))


def readings_newest_extract(spark: SparkSession, folder: str, limit: int = 10) -> DataFrame:
    """The newest readings of the busiest network."""
    readings = _readings(spark, folder)
    return rd.newest_readings(readings, rd.most_frequent_value(readings, "network_id"), limit)


def run_readings_newest_extract(spark: SparkSession, input_folder: str, output_path: str, limit: int = 10) -> None:
    """The readings job: save the newest readings of the busiest network as a JSON extract.

    Null fields are written explicitly and timestamps as ISO-8601 UTC text.
    """
    write_json(readings_newest_extract(spark, input_folder, limit), output_path)


def readings_for_network(spark: SparkSession, folder: str) -> DataFrame:
    readings = _readings(spark, folder)
    return readings.filter(F.col("network_id") == rd.most_frequent_value(readings, "network_id"))


def readings_dedup(spark: SparkSession, folder: str) -> DataFrame:
    return rd.dedup_readings(rd.in_small_tasks(_readings(spark, folder), "uuid", "time"))


def network_energy_15min(spark: SparkSession, folder: str) -> DataFrame:
    return rd.energy_per_stamp(_deduped(spark, folder, "network_id", "energy"))


def readings_late_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    return rd.late_arrival_share(_deduped(spark, folder, "network_id", "received_at"))


def meter_gaps(spark: SparkSession, folder: str) -> DataFrame:
    return rd.meter_gaps(_readings(spark, folder))


def meter_latest_reading(spark: SparkSession, folder: str) -> DataFrame:
    return rd.latest_per_meter(_readings(spark, folder))


def network_daily_meters_approx(spark: SparkSession, folder: str) -> DataFrame:
    return rd.daily_meters_estimate(_readings(spark, folder))


def network_energy_quantiles_approx(spark: SparkSession, folder: str) -> DataFrame:
    return rd.energy_quantiles_estimate(_deduped(spark, folder, "network_id", "energy"))


def energy_spike_flags(spark: SparkSession, folder: str) -> DataFrame:
    return rd.spike_flags(_deduped(spark, folder, "energy"))


def energy_daily_rollup(spark: SparkSession, folder: str) -> DataFrame:
    return rd.daily_rollup(_deduped(spark, folder, "network_id", "space_id", "energy"))


def network_peak_demand(spark: SparkSession, folder: str) -> DataFrame:
    """Each network's daily peak demand, without repeated deliveries and measuring errors."""
    return rd.daily_peak_demand(_deduped(spark, folder, "network_id", "energy"))


def run_network_peak_demand(spark: SparkSession, input_folder: str, output_path: str) -> None:
    """The load job: write every network's daily peaks, replacing the previous table."""
    write_table(network_peak_demand(spark, input_folder), output_path)


def meter_series_fill(spark: SparkSession, folder: str, fill=rd.interpolate_gaps) -> DataFrame:
    """Every meter's series without gaps; ``fill`` may be any function over a whole series."""
    return rd.fill_series(_deduped(spark, folder, "energy"), fill)


def network_energy_hourly(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly energy per network as the stream with two hours of lateness should give it."""
    return rd.hourly_energy(_readings(spark, folder))


def run_hourly_energy_check(spark: SparkSession, input_folder: str, windows: DataFrame, output_path: str) -> None:
    """Write the windows in which a streaming result differs from the one computed in batch."""
    write_table(rd.hourly_differences(network_energy_hourly(spark, input_folder), windows), output_path)


def flagged_reading_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Each suspicious reading beside the latest sound one of another meter in its space."""
    return meter_watch.flagged_neighbours(_deduped(spark, folder, "energy", "space_id"))


def network_outages(spark: SparkSession, folder: str) -> DataFrame:
    """When more than half of a network's meters were silent at once."""
    return meter_watch.network_outages(_readings(spark, folder))


def run_network_outages(spark: SparkSession, input_folder: str, output_path: str) -> None:
    """The outage job: write every network's outages, replacing the previous table."""
    write_table(network_outages(spark, input_folder), output_path)


def network_usage_periods(spark: SparkSession, folder: str) -> DataFrame:
    """Readings, energy and meters of each network per month and week, from daily summaries."""
    return usage.usage_by_period(written(usage.daily_usage(_deduped(spark, folder, "network_id", "energy")), "daily-usage"))


def run_daily_usage(spark: SparkSession, input_folder: str, output_path: str) -> None:
    """The usage job: write the daily summaries from which any period can be answered."""
    write_table(usage.daily_usage(_deduped(spark, input_folder, "network_id", "energy")), output_path)


def network_usage_between(spark: SparkSession, daily_path: str, first_day: str, last_day: str) -> DataFrame:
    """Usage of any period of whole days from the table that :func:`run_daily_usage` wrote."""
    return usage.usage_between(spark.read.parquet(daily_path), first_day, last_day)


def readings_lookup_table(spark: SparkSession, folder: str) -> DataFrame:
    """All readings, written for quick lookups and read back."""
    path = scratch_path(spark, "readings-lookup")
    write_readings(_readings(spark, folder), path)
    return lookup_readings(spark, path)


def run_readings_lookup_table(spark: SparkSession, input_folder: str, output_path: str) -> None:
    """The storage job: write the readings for quick lookups by network and day, replacing the previous table."""
    write_readings(_readings(spark, input_folder), output_path)


def _sound_readings(spark: SparkSession, folder: str) -> DataFrame:
    judged = rd.judged_readings(_deduped(spark, folder, "energy"))
    return written(judged.filter("reason IS NULL").select("uuid", "time", "energy"), "sound-readings")


def meter_energy_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Forecasts for each meter's last day, made without it, beside what was read."""
    known, last_day = forecast.split_last_day(_sound_readings(spark, folder))
    return forecast.forecast(last_day.select("uuid", "time", "energy"), forecast.learn_courses(known))


def run_meter_energy_forecast(spark: SparkSession, input_folder: str, output_path: str) -> None:
    """The forecasting job: write what each meter will use in the 24 hours after its latest reading."""
    readings = _sound_readings(spark, input_folder)
    write_table(forecast.forecast(forecast.next_day(readings), forecast.learn_courses(readings)), output_path)
