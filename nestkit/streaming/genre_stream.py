"""Books per genre, kept current while catalogue requests arrive.

Each micro-batch looks up only the books that its requests name. What they
were before counts as minus one for its genre, what they are afterwards as
plus one, and these differences are added to the counts. The catalogue itself
is counted once, at the start.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nestkit import schemas
from nestkit.operators.keyed import apply_resolved, assign_new_ids
from nestkit.session import drop_written, written
from nestkit.streaming import catalogue_stream, commits

_COUNTS = "genre string, books long"


def _version(n: int) -> str:
    return commits.batch_name(catalogue_stream.PREFIX, n)


def _summed(counts: DataFrame) -> DataFrame:
    return counts.groupBy("genre").agg(F.sum("books").alias("books")).filter("books != 0")


def current_counts(spark: SparkSession, table: str) -> DataFrame:
    """``genre, books`` after the last finished micro-batch."""
    newest = commits.committed(spark, f"{table}/counts", catalogue_stream.PREFIX)[-1]
    return spark.read.schema(_COUNTS).parquet(f"{table}/counts/{_version(newest)}")


def start_genre_counts(
    spark: SparkSession, snapshot: DataFrame, requests_path: str, table: str, checkpoint: str, files_per_batch: int = 1, available_now: bool = True
):
    """Keep ``{table}/catalogue`` and ``{table}/counts`` current; returns the ``StreamingQuery``.

    Requests must arrive in ``seq`` order. A restart continues after the last
    version of the counts, so no request is lost or counted twice.
    """
    books = f"{table}/catalogue"
    commits.commit(snapshot.select("id", "title", "author", "genre"), books, _version(0))
    start = spark.read.schema(schemas.BOOKS).parquet(f"{books}/{_version(0)}")
    commits.commit(_summed(start.select("genre", F.lit(1).cast("long").alias("books"))), f"{table}/counts", _version(0))

    def apply_batch(batch: DataFrame, batch_id: int) -> None:
        if commits.exists(spark, f"{table}/counts/{_version(batch_id + 1)}"):
            return
        base = spark.read.schema(schemas.BOOKS).parquet(f"{books}/{_version(batch_id)}")
        resolved = written(assign_new_ids(base, batch), "resolved-requests")
        named = resolved.select("id").distinct()
        before = base.join(named, "id", "left_semi")
        after = written(apply_resolved(before, resolved), "changed-books")
        commits.commit(base.join(named, "id", "left_anti").unionByName(after), books, _version(batch_id + 1))
        signed = [df.select("genre", F.lit(sign).cast("long").alias("books")) for df, sign in ((after, 1), (before, -1))]
        counts = spark.read.schema(_COUNTS).parquet(f"{table}/counts/{_version(batch_id)}")
        commits.commit(_summed(counts.unionByName(_summed(signed[0].unionByName(signed[1])))), f"{table}/counts", _version(batch_id + 1))
        drop_written(resolved)
        drop_written(after)

    requests = spark.readStream.schema(schemas.BOOK_CHANGES).option("maxFilesPerTrigger", files_per_batch).parquet(requests_path)
    writer = requests.writeStream.foreachBatch(apply_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()
