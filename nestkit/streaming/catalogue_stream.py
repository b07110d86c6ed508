"""Apply catalogue requests as they arrive, batch by batch.

The catalogue is a folder of versions ``v=<n>``: version 0 is the starting
snapshot and version n+1 is version n after micro-batch n. Readers take the
highest committed version. The result after the whole stream equals
replaying every request in ``seq`` order on the starting snapshot, whatever
the batch sizes, provided requests arrive in ``seq`` order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from nestkit import schemas
from nestkit.operators.keyed import apply_changes
from nestkit.streaming import commits

PREFIX = "v="


def current_catalogue(spark: SparkSession, table: str) -> DataFrame:
    versions = commits.committed(spark, table, PREFIX)
    if not versions:
        raise FileNotFoundError(f"no committed catalogue version under {table}")
    return spark.read.schema(schemas.BOOKS).parquet(f"{table}/{commits.batch_name(PREFIX, versions[-1])}")


def start_catalogue_stream(
    spark: SparkSession,
    snapshot: DataFrame,
    requests_path: str,
    table: str,
    checkpoint: str,
    files_per_batch: int = 1,
    available_now: bool = True,
):
    """Start the stream; returns the ``StreamingQuery``.

    ``snapshot`` becomes version 0 unless the table already has versions (a
    restart), in which case processing resumes after the last committed
    batch.
    """
    if not commits.committed(spark, table, PREFIX):
        commits.commit(snapshot.select("id", "title", "author", "genre"), table, commits.batch_name(PREFIX, 0))

    def apply_batch(batch: DataFrame, batch_id: int) -> None:
        name = commits.batch_name(PREFIX, batch_id + 1)
        if commits.exists(spark, f"{table}/{name}"):
            return
        base = spark.read.schema(schemas.BOOKS).parquet(f"{table}/{commits.batch_name(PREFIX, batch_id)}")
        commits.commit(apply_changes(base, batch), table, name)

    stream = (
        spark.readStream.schema(schemas.BOOK_CHANGES)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(requests_path)
    )
    writer = stream.writeStream.foreachBatch(apply_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()
