"""Readings as they arrive: a clean deduplicated table and hourly energy per network.

Both jobs expect files to land in ``received_at`` order.

Ingest: each batch is checked against the rules, invalid rows go to
``quarantine/batch=<n>`` with the reason, and valid rows not already stored
for their ``(uuid, time)`` go to ``readings/batch=<n>``.

Hourly: a reading belongs to the UTC hour containing its ``time`` and is
accepted while ``received_at <= window_end + lateness``. A window is emitted to
``batch=<n>`` once the largest ``received_at`` seen has passed its deadline,
because nothing that arrives later may change it.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from nestkit import schemas
from nestkit.functions import utc_hour_start
from nestkit.operators.readings import READING_COLUMNS, dedup_readings
from nestkit.streaming import commits
from nestkit.streaming.stateful import keyed_state


def invalid_reason():
    """Why a reading is rejected, or NULL when it is valid (NULL reliability is valid)."""
    return (
        F.when(F.col("energy").isNull(), F.lit("energy is null"))
        .when(F.col("energy") < 0, F.lit("energy is negative"))
        .when((F.col("reliability") < 0) | (F.col("reliability") > 1), F.lit("reliability outside 0 to 1"))
    )


def _stored(spark: SparkSession, path: str, schema: str) -> DataFrame:
    empty = spark.createDataFrame([], schema)
    if commits.committed(spark, path, "batch="):
        # Partition discovery adds the batch number as a column; keep the declared ones.
        return spark.read.parquet(path).select(*empty.columns)
    return empty


def start_readings_ingest(
    spark: SparkSession, arrivals_path: str, table: str, checkpoint: str, files_per_batch: int = 1, available_now: bool = True
):
    """Load arriving readings into ``{table}/readings``; returns the ``StreamingQuery``."""

    def apply_batch(batch: DataFrame, batch_id: int) -> None:
        name = commits.batch_name("batch=", batch_id)
        if commits.exists(spark, f"{table}/readings/{name}"):
            return
        checked = batch.withColumn("reason", invalid_reason())
        commits.commit(checked.filter(F.col("reason").isNotNull()), f"{table}/quarantine", name)
        fresh = dedup_readings(checked.filter(F.col("reason").isNull()).select(*READING_COLUMNS))
        stored = _stored(spark, f"{table}/readings", schemas.READINGS).select("uuid", "time")
        new_rows = fresh.join(stored, ["uuid", "time"], "left_anti")
        commits.commit(new_rows.select(*READING_COLUMNS), f"{table}/readings", name)

    stream = spark.readStream.schema(schemas.READINGS).option("maxFilesPerTrigger", files_per_batch).parquet(arrivals_path)
    writer = stream.writeStream.foreachBatch(apply_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def ingested_readings(spark: SparkSession, table: str) -> DataFrame:
    return _stored(spark, f"{table}/readings", schemas.READINGS).select(*READING_COLUMNS)


WINDOW_SCHEMA = "network_id string, window_start timestamp, window_end timestamp, energy_sum double, readings bigint"
_COUNTED = "network_id string, hour long, energy double"
_ARRIVED = pa.schema({"uuid": pa.string(), "at": pa.int64(), "arrived": pa.int64(), "network_id": pa.string(), "energy": pa.float64()})
_HOUR = 3_600_000_000


def _packed(readings: pd.DataFrame) -> bytes:
    table = pa.Table.from_pandas(readings[_ARRIVED.names], _ARRIVED, preserve_index=False)
    out = pa.BufferOutputStream()
    with pa.ipc.new_stream(out, table.schema) as stream:
        stream.write_table(table)
    return out.getvalue().to_pybytes()


def _first_copies(entries: Iterable[bytes], hour: int) -> pd.DataFrame:
    """The earliest copy of each reading in one hour's ``entries`` of state."""
    arrived = pa.concat_tables(pa.ipc.open_stream(entry).read_all() for entry in entries).to_pandas(types_mapper={pa.float64(): pd.Float64Dtype()}.get)
    first = arrived.sort_values("arrived").drop_duplicates(["uuid", "at"])
    return pd.DataFrame({"network_id": first["network_id"], "hour": hour, "energy": first["energy"]})


class _HourlyReadings(StatefulProcessor):
    """The accepted readings of one hour from a share of the meters, handed on when the hour can no longer change.

    Each micro-batch adds one entry with all its readings to the state, so the calls
    to the state store grow with the hours and not with the readings.
    """

    def __init__(self, lateness: int):
        self.closed_after = _HOUR + lateness

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle, self.open = handle, handle.getListState("open", "readings binary")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        self.open.appendValue((_packed(pd.concat(list(rows))),))
        self.handle.registerTimer((key[0] + self.closed_after) // 1000)
        yield pd.DataFrame(columns=["network_id", "hour", "energy"])

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        first = _first_copies([entry for (entry,) in self.open.get()], key[0])
        self.open.clear()
        yield first

    def close(self) -> None:
        pass


def _hourly_totals(counted: DataFrame) -> DataFrame:
    totals = counted.groupBy("network_id", "hour").agg(F.sum("energy").alias("energy_sum"), F.count(F.lit(1)).alias("readings"))
    start, end = F.timestamp_micros("hour"), F.timestamp_micros(F.col("hour") + _HOUR)
    return totals.select("network_id", start.alias("window_start"), end.alias("window_end"), "energy_sum", "readings")


def start_hourly_energy(
    spark: SparkSession,
    arrivals_path: str,
    table: str,
    checkpoint: str,
    lateness_hours: int = 2,
    files_per_batch: int = 1,
    available_now: bool = True,
    meter_shares: int = 8,
):
    """Append each hour's energy per network to ``table`` once it is final; returns the ``StreamingQuery``.

    Spark keeps the open hours, and the clock, in ``checkpoint``. The meters are dealt
    into ``meter_shares``, each of which must fit in memory for one hour; a checkpoint
    keeps the number it began with. All shares of an hour come due in the same
    micro-batch, which adds them up.
    """
    lateness = lateness_hours * _HOUR
    stream = spark.readStream.schema(schemas.READINGS).option("maxFilesPerTrigger", files_per_batch).parquet(arrivals_path)
    arrived, hour = F.unix_micros("received_at"), F.unix_micros(utc_hour_start("time"))
    in_time = stream.withColumns({"at": F.unix_micros("time"), "arrived": arrived, "hour": hour}).filter(F.col("arrived") <= F.col("hour") + _HOUR + lateness)
    share = F.pmod(F.xxhash64("uuid"), F.lit(meter_shares)).alias("share")
    readings = in_time.select("hour", share, *_ARRIVED.names, "received_at").withWatermark("received_at", "1 millisecond")
    final = readings.groupBy("hour", "share").transformWithStateInPandas(_HourlyReadings(lateness), _COUNTED, "Append", "eventTime")

    def append(batch: DataFrame, batch_id: int) -> None:
        commits.commit(_hourly_totals(batch), table, commits.batch_name("batch=", batch_id))

    writer = final.writeStream.foreachBatch(append).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    with keyed_state(spark):
        return writer.start()


def emitted_windows(spark: SparkSession, table: str) -> DataFrame:
    return _stored(spark, table, WINDOW_SCHEMA)


def windows_at_end_of_input(spark: SparkSession, table: str, checkpoint: str) -> DataFrame:
    """All windows once the input has ended: emitted ones and those still open, which nothing can change either."""
    state = spark.read.format("statestore").option("stateVarName", "open").load(checkpoint)
    entries = state.groupBy("key").agg(F.collect_list("list_element.readings").alias("entries")).select("key.hour", "entries")

    def first_copies(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield from map(_first_copies, batch["entries"], batch["hour"])

    counted = entries.mapInPandas(first_copies, _COUNTED)
    return emitted_windows(spark, table).unionByName(_hourly_totals(counted))
