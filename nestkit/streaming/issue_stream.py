"""Normalise issue exports as they arrive into a keyed issues table.

Bad rows (as :func:`nestkit.operators.issues.parse_issues` defines them) go
to ``quarantine/batch=<n>`` with their reason. Good rows upsert by key: the
issues table is a folder of versions ``v=<n>`` and each batch writes the
next one, where a row with a smaller ``ord`` than the stored one never
replaces it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nestkit import schemas
from nestkit.operators import issues as iss
from nestkit.streaming import commits

PREFIX = "v="
ISSUE_STATE = (
    "key string, ord bigint, status_name string, resolved timestamp, story_points double, "
    "epic string, main_component string, active_sprint_name string"
)
STATE_COLUMNS = [c.split()[0] for c in ISSUE_STATE.split(", ")]


def current_issues(spark: SparkSession, table: str) -> DataFrame:
    versions = commits.committed(spark, f"{table}/issues", PREFIX)
    if not versions:
        return spark.createDataFrame([], ISSUE_STATE)
    return spark.read.schema(ISSUE_STATE).parquet(f"{table}/issues/{commits.batch_name(PREFIX, versions[-1])}")


def upsert_latest(stored: DataFrame, arriving: DataFrame) -> DataFrame:
    """Keep, per key, the row with the largest ``ord`` of the stored and arriving rows."""
    both = stored.select(*STATE_COLUMNS).unionByName(arriving.select(*STATE_COLUMNS))
    others = [c for c in STATE_COLUMNS if c != "key"]
    best = both.groupBy("key").agg(F.max_by(F.struct(*others), F.col("ord")).alias("_r"))
    return best.select("key", *[F.col(f"_r.{c}").alias(c) for c in others])


def start_issue_stream(
    spark: SparkSession,
    exports_path: str,
    catalog: DataFrame,
    table: str,
    checkpoint: str,
    files_per_batch: int = 1,
    available_now: bool = True,
):
    """Start the stream over ``(ord, key, fields)`` files; returns the ``StreamingQuery``."""
    catalog = catalog.cache()

    def apply_batch(batch: DataFrame, batch_id: int) -> None:
        name = commits.batch_name(PREFIX, batch_id + 1)
        if commits.exists(spark, f"{table}/issues/{name}"):
            return
        parsed = iss.parse_issues(batch, catalog)
        commits.commit(iss.quarantine(parsed), f"{table}/quarantine", commits.batch_name("batch=", batch_id))
        good = iss.latest_good(parsed)
        versions = commits.committed(spark, f"{table}/issues", PREFIX)
        stored = (
            spark.read.schema(ISSUE_STATE).parquet(f"{table}/issues/{commits.batch_name(PREFIX, versions[-1])}")
            if versions
            else spark.createDataFrame([], ISSUE_STATE)
        )
        commits.commit(upsert_latest(stored, good), f"{table}/issues", name)

    stream = (
        spark.readStream.schema(schemas.RAW_ISSUES)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(exports_path)
    )
    writer = stream.writeStream.foreachBatch(apply_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()
