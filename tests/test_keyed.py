"""Catalogue maintenance against one-by-one replay and small hand cases."""

import random

import duckdb
import pytest

from table_folders import data_dir
from nestkit.operators import keyed
from nestkit.plans import catalogue
from brute_force_replay import replay

BOOK_DDL = "id bigint, title string, author string, genre string"
REQ_DDL = "seq bigint, op string, id bigint, title string, author string, genre string"


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_apply_and_history_equal_replay(spark, scale):
    folder = data_dir(scale)
    con = duckdb.connect()
    books = con.execute(f"SELECT id, title, author, genre FROM '{folder}/books.parquet'").fetchall()
    changes = con.execute(f"SELECT seq, op, id, title, author, genre FROM '{folder}/book_changes.parquet'").fetchall()
    table, hist = replay(books, changes)
    got = {r["id"]: (r["title"], r["author"], r["genre"]) for r in catalogue.book_changes_apply(spark, folder).collect()}
    assert got == table
    assert sorted(tuple(r) for r in catalogue.book_history(spark, folder).collect()) == sorted(hist)


def test_new_reuses_deleted_largest_id(spark):
    books = spark.createDataFrame([(1, "a", "x", None), (2, "b", "y", None)], BOOK_DDL)
    reqs = spark.createDataFrame(
        [(1, "delete", 2, None, None, None), (2, "new", None, "n", None, "g"), (3, "put", 9, "p", "q", None),
         (4, "new", None, None, "r", None), (5, "delete", 10, None, None, None), (6, "delete", 9, None, None, None),
         (7, "new", None, "m", "s", None)],
        REQ_DDL,
    )
    got = sorted(tuple(r) for r in keyed.apply_changes(books, reqs).collect())
    assert got == [(1, "a", "x", None), (2, "n", "", "g"), (3, "m", "s", None)]


def test_hand_cases(spark):
    base = spark.createDataFrame([(0, "a", "z", None), (1, "b", "z", None), (2, "c", "z", None)], BOOK_DDL)

    def reqs(rows):
        return spark.createDataFrame(rows, REQ_DDL)

    look = {r["id"]: r["found"] for r in keyed.lookup_by_key(base, reqs([(1, "put", 1, "", "", None), (2, "put", 9, "", "", None)])).collect()}
    assert look == {1: True, 9: False}
    app = sorted((r["id"], r["title"]) for r in keyed.append_with_ids(base, reqs([(1, "new", None, "x", "w", None), (2, "new", None, None, "w", None)])).collect())
    assert app == [(0, "a"), (1, "b"), (2, "c"), (3, "x"), (4, "")]
    ups = sorted((r["id"], r["title"]) for r in keyed.upsert_by_key(base, reqs([(1, "put", 1, "x", "w", None), (2, "put", 7, "y", "w", None), (3, "put", 1, "z", "w", None)])).collect())
    assert ups == [(0, "a"), (1, "z"), (2, "c"), (7, "y")]
    ed = sorted((r["id"], r["title"]) for r in keyed.update_non_empty(base, reqs([(1, "edit", 1, "x", None, None), (2, "edit", 1, "", None, None), (3, "edit", 9, "y", None, None)])).collect())
    assert ed == [(0, "a"), (1, "x"), (2, "c")]
    dl = sorted(r["id"] for r in keyed.delete_by_key(base, reqs([(1, "delete", 2, None, None, None), (2, "delete", 9, None, None, None)])).collect())
    assert dl == [0, 1]
    absent = [r["id"] for r in keyed.absent_deletes(base, reqs([(1, "delete", 2, None, None, None), (2, "delete", 9, None, None, None)])).collect()]
    assert absent == [9]


def test_unapplied_requests(spark):
    books = spark.createDataFrame([(1, "a", "x", None)], BOOK_DDL)
    reqs = spark.createDataFrame(
        [(1, "edit", 5, "t", None, None), (2, "edit", 1, "", None, None), (3, "delete", 5, None, None, None),
         (4, "put", None, "t", "a", None), (5, "edit", 1, "ok", None, None)],
        REQ_DDL,
    )
    got = sorted((r["seq"], r["reason"]) for r in keyed.unapplied_requests(books, reqs).collect())
    assert got == [(1, "absent id"), (2, "empty title"), (3, "absent id"), (4, "missing id")]


@pytest.mark.parametrize("block", [1, 3, 50])
def test_new_ids_do_not_depend_on_block_size(spark, block):
    # Many deletes of the very largest id, so that running totals and ordered replay take turns.
    rng = random.Random(block)
    books = [(i, f"t{i}", "a", None) for i in (1, 2, 5, 6, 7)]
    changes = []
    for seq in range(1, 61):
        op = rng.choice(["new", "new", "put", "delete", "delete", "edit"])
        changes.append((seq, op, None if op == "new" else rng.randint(4, 12), f"n{seq}", "b", None))
    table, hist = replay(books, changes)
    frames = spark.createDataFrame(books, BOOK_DDL), spark.createDataFrame(changes, REQ_DDL)
    ids = {r["seq"]: r["id"] for r in keyed.assign_new_ids(*frames, block=block).filter("op = 'new'").collect()}
    created = {v[5]: v[0] for v in hist}
    assert ids == {c[0]: created[c[0]] for c in changes if c[1] == "new"}


def test_snapshot_diff(spark):
    before = spark.createDataFrame([(1, "a", "x", None), (2, "b", "x", "g"), (3, "c", "x", None)], BOOK_DDL)
    after = spark.createDataFrame([(1, "a", "x", None), (2, "b", "x", None), (4, "d", "", None)], BOOK_DDL)
    assert sorted(tuple(r) for r in keyed.snapshot_diff(before, after).collect()) == [
        (2, "changed", "b", "x", "g", "b", "x", None),
        (3, "removed", "c", "x", None, None, None, None),
        (4, "added", None, None, None, "d", "", None),
    ]


def test_snapshot_jobs_write_elsewhere(spark, scratch_dir):
    books, changes = f"{scratch_dir}/books", f"{scratch_dir}/changes"
    spark.createDataFrame([(1, "a", "x", None), (4, "b", "x", None)], BOOK_DDL).write.parquet(books)
    spark.createDataFrame(
        [(1, "new", None, "n", None, None), (2, "put", 4, "p", "q", None), (3, "edit", 1, "e", None, None)], REQ_DDL
    ).write.parquet(changes)
    want = {
        catalogue.run_book_append: {(1, "a"), (4, "b"), (5, "n")},
        catalogue.run_book_upsert: {(1, "a"), (4, "p")},
        catalogue.run_book_title_edit: {(1, "e"), (4, "b")},
    }
    for job, rows in want.items():
        job(spark, books, changes, f"{scratch_dir}/{job.__name__}")
        assert {(r["id"], r["title"]) for r in spark.read.parquet(f"{scratch_dir}/{job.__name__}").collect()} == rows
        with pytest.raises(ValueError):
            job(spark, books, changes, books)
