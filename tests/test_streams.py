"""Streams give the result of the whole table, also when they are stopped and started again."""

import datetime as dt
import random
from collections import Counter

import pytest

from compare import normalize
from nestkit.operators.readings import hourly_energy
from nestkit.operators.keyed import apply_changes
from nestkit.sources import read_table
from nestkit.streaming import catalogue_stream, commits, genre_stream, issue_stream, readings_stream, silence_stream
from nestkit.plans import tracker
from table_folders import data_dir

READING = "time timestamp, energy double, network_id string, reliability double, space_id string, uuid string, zone_id string, received_at timestamp"
START = dt.datetime(2031, 1, 6)


def arrive(df, order, path, files):
    """Write ``df`` to ``path`` as files that arrive in ``order``, rows of one moment also in different files."""
    rows = df.orderBy(order).collect()
    for n in range(files):
        part = rows[len(rows) * n // files : len(rows) * (n + 1) // files]
        df.sparkSession.createDataFrame(part, df.schema).coalesce(1).write.mode("append").parquet(path)


def in_two_runs(df, order, root, start):
    """Let half of ``df`` arrive and the stream end, then the rest, with a new query from the same checkpoint."""
    half = sorted(r[0] for r in df.select(order).collect())[df.count() // 2]
    for part in (df.filter(df[order] < half), df.filter(df[order] >= half)):
        arrive(part, order, f"{root}/arrivals", 2)
        query = start(f"{root}/arrivals", f"{root}/table", f"{root}/checkpoint")
        query.awaitTermination()
        assert query.exception() is None


def made_up_readings(seed):
    rng = random.Random(seed)
    rows = []
    for meter in "abcde":
        minute = rng.randrange(200)
        while minute < 2000:
            rows.append((START + dt.timedelta(minutes=minute // 15 * 15), rng.choice([None, 0.5, 1.0]), "n" + meter[0:1] * (meter < "c"), 1.0, "s", meter, None, START + dt.timedelta(minutes=minute + rng.choice([20, 20, 190, 240]))))
            minute += rng.choice([15, 15, 30, 119, 120, 121, 400])
    again = [(*r[:1], 9.0, *r[2:7], r[7] + dt.timedelta(minutes=10)) for r in rng.sample(rows, 10)]  # later copies with other energy
    return rows + again + rng.sample(rows, 5)


def test_silence_alerts(spark, scratch_dir):
    readings = spark.createDataFrame(made_up_readings(1), READING)
    arrivals = {}
    for r in readings.collect():
        arrivals.setdefault(r["uuid"], set()).add(r["received_at"])
    now, limit, expected = max(t for ts in arrivals.values() for t in ts), dt.timedelta(hours=2), set()
    for uuid, times in arrivals.items():
        times = sorted(times)
        expected |= {(uuid, a, b) for a, b in zip(times, times[1:]) if b - a > limit}
        expected |= {(uuid, times[-1], None)} if now - times[-1] > limit else set()
    in_two_runs(readings, "received_at", scratch_dir, lambda *paths: silence_stream.start_silence_alerts(spark, *paths))
    found = silence_stream.silence_alerts(spark, f"{scratch_dir}/table").collect()
    assert {tuple(r) for r in found} == expected and len(found) == len(expected)
    rows = spark.read.parquet(f"{scratch_dir}/table").collect()
    assert len({tuple(r) for r in rows}) == len(rows)  # nothing is raised twice
    assert any(r["resumed_at"] is None for r in rows)


def test_hourly_energy(spark, scratch_dir):
    readings = spark.createDataFrame(made_up_readings(2), READING)
    in_two_runs(readings, "received_at", scratch_dir, lambda *paths: readings_stream.start_hourly_energy(spark, *paths))
    columns = ["network_id", "window_start", "window_end", "energy_sum", "readings"]
    expected = normalize(hourly_energy(readings).select(*columns).collect())
    assert normalize(readings_stream.windows_at_end_of_input(spark, f"{scratch_dir}/table", f"{scratch_dir}/checkpoint").collect()) == expected
    emitted = normalize(readings_stream.emitted_windows(spark, f"{scratch_dir}/table").collect())
    assert emitted and set(emitted) <= set(expected) and len(set(emitted)) == len(emitted)


def test_hourly_state_has_few_entries(spark, scratch_dir):
    readings = spark.createDataFrame([(START, 1.0, "n", 1.0, "s", f"meter {n}", None, START) for n in range(40)], READING)
    arrive(readings, "received_at", f"{scratch_dir}/arrivals", 1)
    readings_stream.start_hourly_energy(spark, *[f"{scratch_dir}/{d}" for d in ("arrivals", "table", "checkpoint")]).awaitTermination()
    assert spark.read.format("statestore").option("stateVarName", "open").load(f"{scratch_dir}/checkpoint").count() <= 8
    assert [r["readings"] for r in readings_stream.windows_at_end_of_input(spark, f"{scratch_dir}/table", f"{scratch_dir}/checkpoint").collect()] == [40]


def test_genre_counts(spark, scratch_dir):
    folder = data_dir("sf0.001")
    books, changes = read_table(spark, folder, "books"), read_table(spark, folder, "book_changes")
    in_two_runs(changes, "seq", scratch_dir, lambda *paths: genre_stream.start_genre_counts(spark, books, *paths))
    expected = Counter(r["genre"] for r in apply_changes(books, changes).collect())
    assert {r["genre"]: r["books"] for r in genre_stream.current_counts(spark, f"{scratch_dir}/table").collect()} == expected
    for n in commits.committed(spark, f"{scratch_dir}/table/counts", "v="):
        name = commits.batch_name("v=", n)
        recounted = Counter(r["genre"] for r in spark.read.parquet(f"{scratch_dir}/table/catalogue/{name}").collect())
        assert {r["genre"]: r["books"] for r in spark.read.parquet(f"{scratch_dir}/table/counts/{name}").collect()} == recounted


def test_catalogue_restarts(spark, scratch_dir):
    folder = data_dir("sf0.001")
    books, changes = read_table(spark, folder, "books"), read_table(spark, folder, "book_changes")
    in_two_runs(changes, "seq", scratch_dir, lambda *paths: catalogue_stream.start_catalogue_stream(spark, books, *paths))
    assert normalize(catalogue_stream.current_catalogue(spark, f"{scratch_dir}/table").collect()) == normalize(apply_changes(books, changes).collect())


def test_issue_stream_restarts(spark, scratch_dir):
    folder = data_dir("sf0.001")
    raw, catalog = read_table(spark, folder, "raw_issues"), read_table(spark, folder, "field_catalog")
    in_two_runs(raw, "ord", scratch_dir, lambda arrivals, *paths: issue_stream.start_issue_stream(spark, arrivals, catalog, *paths))
    columns = ["key", "ord", "status_name", "story_points"]
    found = issue_stream.current_issues(spark, f"{scratch_dir}/table").select(*columns)
    assert normalize(found.collect()) == normalize(tracker.issue_normalize(spark, folder).select(*columns).collect())
