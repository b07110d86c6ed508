"""Alerts for meters that stopped sending readings.

Arrivals are expected in ``received_at`` order, and the latest one tells the
time. Each meter keeps its last arrival and a timer in Spark's state store; a
new arrival sets the timer back. When it runs out, the alert is raised at
once, and a second row follows when the meter is heard again.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from nestkit import schemas
from nestkit.streaming.stateful import keyed_state

_RAISED = "uuid string, silent_since long, resumed_at long"


class _Silence(StatefulProcessor):
    """Times are in microseconds; timers in milliseconds, as Spark has them."""

    def __init__(self, longest: int):
        self.longest = longest

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle, self.last = handle, handle.getValueState("last", "at long")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        at = sorted(t for batch in rows for t in batch["at"].tolist())
        if self.last.exists():
            before = self.last.get()[0]
            self.handle.deleteTimer((before + self.longest) // 1000)
            at = [before, *[t for t in at if t > before]]
        silent = [(key[0], a, b) for a, b in zip(at, at[1:]) if b - a > self.longest]
        self.last.update((at[-1],))
        self.handle.registerTimer((at[-1] + self.longest) // 1000)
        yield pd.DataFrame(silent, columns=["uuid", "silent_since", "resumed_at"])

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        yield pd.DataFrame({"uuid": [key[0]], "silent_since": [self.last.get()[0]], "resumed_at": pd.array([None], "Int64")})

    def close(self) -> None:
        pass


def start_silence_alerts(
    spark: SparkSession, arrivals_path: str, table: str, checkpoint: str, longest_minutes: int = 120, files_per_batch: int = 1, available_now: bool = True
):
    """Write an alert to ``table`` for every meter unheard for more than ``longest_minutes``; returns the ``StreamingQuery``.

    The time is known to the millisecond. A restart continues from ``checkpoint``
    and neither loses nor repeats an alert.
    """
    arrivals = spark.readStream.schema(schemas.READINGS).option("maxFilesPerTrigger", files_per_batch).parquet(arrivals_path)
    # One millisecond of delay lets arrivals of the very latest moment still count.
    heard = arrivals.filter("received_at IS NOT NULL").select("uuid", "received_at", F.unix_micros("received_at").alias("at")).withWatermark("received_at", "1 millisecond")
    alerts = heard.groupBy("uuid").transformWithStateInPandas(_Silence(longest_minutes * 60_000_000), _RAISED, "Append", "eventTime")
    writer = alerts.writeStream.format("parquet").option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    with keyed_state(spark):
        return writer.start(table)


def silence_alerts(spark: SparkSession, table: str) -> DataFrame:
    """One row per silence so far: ``uuid, silent_since, resumed_at``, the last NULL while it goes on."""
    raised = spark.read.schema(_RAISED).parquet(table).groupBy("uuid", "silent_since").agg(F.max("resumed_at").alias("resumed_at"))
    return raised.select("uuid", F.timestamp_micros("silent_since").alias("silent_since"), F.timestamp_micros("resumed_at").alias("resumed_at"))
