"""Queries and jobs over the book catalogue and its change requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from nestkit import schemas
from nestkit.operators import keyed
from nestkit.sources import read_table, write_table


def _books(spark, folder):
    return read_table(spark, folder, "books")


def _changes(spark, folder):
    return read_table(spark, folder, "book_changes")


def books_listing(spark: SparkSession, folder: str) -> DataFrame:
    return keyed.list_by_key(_books(spark, folder))


def book_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Every id that a request names, looked up in the snapshot."""
    return keyed.lookup_by_key(_books(spark, folder), _changes(spark, folder))


def book_append(spark: SparkSession, folder: str) -> DataFrame:
    return keyed.append_with_ids(_books(spark, folder), _changes(spark, folder))


def book_upsert(spark: SparkSession, folder: str) -> DataFrame:
    return keyed.upsert_by_key(_books(spark, folder), _changes(spark, folder))


def book_title_edit(spark: SparkSession, folder: str) -> DataFrame:
    return keyed.update_non_empty(_books(spark, folder), _changes(spark, folder))


def book_delete(spark: SparkSession, folder: str) -> DataFrame:
    return keyed.delete_by_key(_books(spark, folder), _changes(spark, folder))


def book_changes_apply(spark: SparkSession, folder: str) -> DataFrame:
    return keyed.apply_changes(_books(spark, folder), _changes(spark, folder))


def book_history(spark: SparkSession, folder: str) -> DataFrame:
    return keyed.history(_books(spark, folder), _changes(spark, folder))


def book_unapplied_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Requests that change nothing when the batch is replayed, with the reason."""
    return keyed.unapplied_requests(_books(spark, folder), _changes(spark, folder))


def book_delete_absent_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Ids requested for deletion that the snapshot lacks."""
    return keyed.absent_deletes(_books(spark, folder), _changes(spark, folder))


def book_snapshot_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Books that a batch of requests added, removed or changed, with old and new values."""
    books = _books(spark, folder)
    return keyed.snapshot_diff(books, keyed.apply_changes(books, _changes(spark, folder)))


def _write_snapshot(df: DataFrame, input_paths: list[str], output_path: str) -> None:
    out = output_path.rstrip("/")
    if any(out == p.rstrip("/") for p in input_paths):
        raise ValueError("write the new snapshot to a new location, not over the one being read")
    write_table(df, out)


def _read_inputs(spark: SparkSession, books_path: str, changes_path: str) -> tuple[DataFrame, DataFrame]:
    return spark.read.schema(schemas.BOOKS).parquet(books_path), spark.read.schema(schemas.BOOK_CHANGES).parquet(changes_path)


def run_book_append(spark: SparkSession, books_path: str, changes_path: str, output_path: str) -> None:
    """Add the requested new books and write the new snapshot."""
    _write_snapshot(keyed.append_with_ids(*_read_inputs(spark, books_path, changes_path)), [books_path, changes_path], output_path)


def run_book_upsert(spark: SparkSession, books_path: str, changes_path: str, output_path: str) -> None:
    """Insert or replace whole books and write the new snapshot."""
    _write_snapshot(keyed.upsert_by_key(*_read_inputs(spark, books_path, changes_path)), [books_path, changes_path], output_path)


def run_book_title_edit(spark: SparkSession, books_path: str, changes_path: str, output_path: str) -> None:
    """Change titles of existing books and write the new snapshot."""
    _write_snapshot(keyed.update_non_empty(*_read_inputs(spark, books_path, changes_path)), [books_path, changes_path], output_path)


def run_book_changes_apply(
    spark: SparkSession, books_path: str, changes_path: str, output_path: str, report_path: str | None = None
) -> None:
    """The catalogue job: replay a batch of requests and write the new snapshot.

    ``report_path``, when given, receives the requests that changed nothing
    with the reason. Rerunning the same batch on the same snapshot writes
    the same result.
    """
    books, changes = _read_inputs(spark, books_path, changes_path)
    _write_snapshot(keyed.apply_changes(books, changes), [books_path, changes_path], output_path)
    if report_path:
        write_table(keyed.unapplied_requests(books, changes), report_path)


def run_book_delete(spark: SparkSession, books_path: str, changes_path: str, output_path: str, absent_path: str) -> None:
    """Delete requested ids, write the new snapshot and the requested ids that were absent."""
    books, changes = _read_inputs(spark, books_path, changes_path)
    _write_snapshot(keyed.delete_by_key(books, changes), [books_path, changes_path], output_path)
    write_table(keyed.absent_deletes(books, changes), absent_path)
