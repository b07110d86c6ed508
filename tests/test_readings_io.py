"""Approximate readings aggregates within their stated error, and JSON round trips."""

import json
import os

import duckdb
import pytest

from table_folders import data_dir
from nestkit import schemas
from nestkit.plans import meters, places
from nestkit.sources import read_table
from nestkit.sources.json_io import scan_json_inferred, scan_json_typed


def test_daily_meters_within_five_percent(spark):
    folder = data_dir("sf0.01")
    exact = duckdb.connect().execute(
        f"SELECT network_id, CAST(time AT TIME ZONE 'UTC' AS DATE), count(DISTINCT uuid) FROM '{folder}/readings.parquet' GROUP BY ALL"
    ).fetchall()
    got = {(r[0], r[1]): r[2] for r in meters.network_daily_meters_approx(spark, folder).collect()}
    assert len(got) == len(exact)
    for net, day, n in exact:
        assert abs(got[(net, day)] - n) <= 0.05 * n


def test_energy_quantiles_within_rank_error(spark):
    folder = data_dir("sf0.01")
    con = duckdb.connect()
    rows = con.execute(
        f"""SELECT network_id, energy FROM (SELECT *, row_number() OVER (PARTITION BY uuid, time ORDER BY received_at) rn
            FROM '{folder}/readings.parquet') WHERE rn = 1 AND energy IS NOT NULL"""
    ).fetchall()
    by = {}
    for net, e in rows:
        by.setdefault(net, []).append(e)
    got = {r["network_id"]: r for r in meters.network_energy_quantiles_approx(spark, folder).collect()}
    import math

    for net, vals in by.items():
        vals.sort()
        n = len(vals)

        def rank(q):
            return vals[max(math.ceil(q * n), 1) - 1]

        assert got[net]["readings"] == n
        for q, col in ((0.5, "p50_est"), (0.95, "p95_est")):
            est, exact = got[net][col], rank(q)
            assert rank(q - 0.01) <= est <= rank(min(q + 0.01, 1.0)) or abs(est - exact) <= 0.05 * abs(exact)


def test_countries_full_json_roundtrip(spark, scratch_dir):
    folder = data_dir("odd")
    back = places.countries_full_json_roundtrip(spark, folder, os.path.join(scratch_dir, "docs"))
    orig = read_table(spark, folder, "countries_full")
    assert back.exceptAll(orig).count() == 0 and orig.exceptAll(back).count() == 0


def test_json_array_file_and_typed_failfast(spark, scratch_dir):
    path = os.path.join(scratch_dir, "array.json")
    # Made-up records in one JSON array, as a single exported file.
    with open(path, "w") as f:
        json.dump([{"ord": 1, "name": "A", "area": 1.5}, {"ord": 2, "name": "B", "area": 2.0}], f)
    assert sorted(r["ord"] for r in scan_json_inferred(spark, path).collect()) == [1, 2]
    bad = os.path.join(scratch_dir, "bad.jsonl")
    with open(bad, "w") as f:
        f.write('{"ord": 1, "name": "A", "country": "X", "area": 1.0, "population": 5}\n')
        f.write('{"ord": "not a number", "name": "B"}\n')
    for use in (lambda df: df.collect(), lambda df: df.count(), lambda df: df.select("name").collect()):
        with pytest.raises(Exception):
            use(scan_json_typed(spark, bad, schemas.CITIES))


def test_folder_mixing_json_layouts(spark, scratch_dir):
    # Made-up records: a long array over several lines beside JSON Lines.
    folder = os.path.join(scratch_dir, "mixed")
    os.mkdir(folder)
    with open(os.path.join(folder, "a.json"), "w") as f:
        json.dump([{"ord": 1, "area": 1.5}, {"ord": 2, "area": 2.5}, {"ord": 3, "area": None}], f, indent=1)
    with open(os.path.join(folder, "b.json"), "w") as f:
        f.write('\n{"ord": 4, "area": 7, "name": "D"}\n{"ord": 5, "area": 8, "name": "E"}\n')
    got = sorted((r["ord"], r["area"], r["name"]) for r in scan_json_inferred(spark, folder).collect())
    assert got == [(1, 1.5, None), (2, 2.5, None), (3, None, None), (4, 7.0, "D"), (5, 8.0, "E")]


def test_newest_extract_job_writes_json(spark, scratch_dir):
    out = os.path.join(scratch_dir, "extract")
    meters.run_readings_newest_extract(spark, data_dir("sf0.01"), out)
    lines = [json.loads(l) for p in os.listdir(out) if p.endswith(".json") for l in open(os.path.join(out, p))]
    assert len(lines) == 10 and all("zone_id" in l for l in lines)
    assert all(l["time"].endswith("Z") for l in lines)
