"""Gap filling, user functions over groups, hourly comparisons and text files on small inputs."""

import datetime as dt
import os

import pandas as pd

from nestkit.operators import readings as rd
from nestkit.plans import places
from nestkit.sources import scan_text_lines

START = dt.datetime(2031, 1, 4)


def at(step):
    return START + dt.timedelta(minutes=15 * step)


def test_series_fill(spark):
    rows = [("a", at(0), None), ("a", at(1), 1.0), ("a", at(4), None), ("a", at(5), 5.0), ("a", at(7), None), ("b", at(3), None)]
    df = spark.createDataFrame(rows, "uuid string, time timestamp, energy double")
    got = sorted(((r["uuid"], r["time"], r["energy"], r["estimated"]) for r in rd.fill_series(df).collect()), key=str)
    assert got == [
        ("a", at(0), None, False), ("a", at(1), 1.0, False), ("a", at(2), 2.0, True), ("a", at(3), 3.0, True),
        ("a", at(4), 4.0, True), ("a", at(5), 5.0, False), ("a", at(6), None, False), ("a", at(7), None, False),
        ("b", at(3), None, False),
    ]

    def zeros(series: pd.DataFrame) -> pd.DataFrame:
        return series.assign(estimated=series["energy"].isna(), energy=series["energy"].fillna(0.0))

    own = rd.fill_series(df, zeros).filter("estimated").collect()
    assert len(own) == 4 and {r["energy"] for r in own} == {0.0}


def test_hourly_differences(spark):
    ddl = "network_id string, window_start timestamp, energy_sum double, readings bigint"
    a = spark.createDataFrame([("n", at(0), 1.0, 2), ("n", at(4), None, 1), ("n", at(8), 3.0, 1)], ddl)
    b = spark.createDataFrame([("n", at(0), 1.0 + 1e-12, 2), ("n", at(4), None, 1), ("n", at(12), 3.0, 1)], ddl)
    assert {r["window_start"] for r in rd.hourly_differences(a, b).collect()} == {at(8), at(12)}


def test_text_lines(spark, scratch_dir):
    with open(os.path.join(scratch_dir, "a.txt"), "wb") as f:
        f.write("one\r\n\r two  x\u000bé\none\n".encode())
    assert sorted(r["value"] for r in scan_text_lines(spark, scratch_dir).collect()) == ["", " two  x\u000bé", "one", "one"]


def test_code_repair_job_splits_cities(spark, scratch_dir):
    spark.createDataFrame([(0, "A", "AB1"), (1, "B", "AB1")], "ord bigint, name string, iso string").write.parquet(f"{scratch_dir}/countries.parquet")
    cities = [(0, "x", " ab1 "), (1, "y", "AB1"), (2, "z", "Q"), (3, "w", None)]
    spark.createDataFrame(cities, "ord bigint, name string, country string").write.parquet(f"{scratch_dir}/cities.parquet")
    places.run_city_code_repair(spark, scratch_dir, f"{scratch_dir}/matched", f"{scratch_dir}/rest")
    matched = {(r["ord"], r["country"]) for r in spark.read.parquet(f"{scratch_dir}/matched").collect()}
    rest = {(r["ord"], r["country"], r["status"]) for r in spark.read.parquet(f"{scratch_dir}/rest").collect()}
    assert matched == {(0, "AB1"), (1, "AB1")} and rest == {(2, "Q", "unknown"), (3, None, "missing")}


def test_user_functions(spark, scratch_dir):
    cities = [(0, "Österby", "A", 2.0, 8), (1, "Al", "A", 4.0, 8), (2, "Bo", "A", 0.0, 8), (3, "Cy", None, 1.0, None)]
    ddl = "ord bigint, name string, country string, area double, population bigint"
    spark.createDataFrame(cities, ddl).write.parquet(f"{scratch_dir}/cities.parquet")
    assert {r["ord"]: r["name_key"] for r in places.user_scalar_function(spark, scratch_dir).collect()} == {0: "öst", 1: "al", 2: "bo", 3: "cy"}
    groups = {r["country"]: (r["city_count"], r["density_sum"], r["mean_density"]) for r in places.user_group_function(spark, scratch_dir).collect()}
    assert groups == {"A": (2, 6.0, 3.0), None: (0, None, None)}
