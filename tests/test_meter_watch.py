"""Neighbours, outages, usage, stored lookups and forecasts against DuckDB or plain calculations."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from compare import duckdb_rows, mismatch, normalize
from nestkit.operators import meter_watch
from nestkit.plans import expected_sql as X, meters
from nestkit.sources import read_table
from nestkit.sources.readings_table import lookup_readings, write_readings
from table_folders import data_dir

READING = "time timestamp, energy double, network_id string, reliability double, space_id string, uuid string, zone_id string, received_at timestamp"


def at(minutes):
    return dt.datetime(2031, 1, 6) + dt.timedelta(minutes=minutes)


def reading(uuid, minutes, energy=1.0, network="n", space="s"):
    return (at(minutes), energy, network, 1.0, space, uuid, None, at(minutes + 16))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("query, sql", [
    (meters.flagged_reading_neighbours, X.FLAGGED_READING_NEIGHBOURS),
    (meters.network_outages, X.NETWORK_OUTAGES),
])
def test_query_matches_duckdb(spark, query, sql, scale):
    folder = data_dir(scale)
    assert mismatch(query(spark, folder).collect(), duckdb_rows(folder, sql, ["readings"])) is None


def test_neighbour_is_never_the_meter_itself(spark):
    rows = [reading("b", m) for m in range(0, 150, 15)] + [reading("c", 15), reading("a", 15), reading("a", 30, None)]
    rows += [reading("b", 150, -1.0), reading("a", 150, -1.0), reading("b", 0, -1.0, space="lonely"), reading("z", 300, -2.0)]
    rows[-2] = reading("y", 0, -1.0, space="lonely")
    deduped = spark.createDataFrame(rows, READING)
    found = {(r["uuid"], r["time"]): (r["neighbour_uuid"], r["neighbour_time"]) for r in meter_watch.flagged_neighbours(deduped).collect()}
    assert found == {("b", at(150)): ("a", at(15)), ("a", at(150)): ("b", at(135)), ("y", at(0)): (None, None), ("z", at(300)): ("b", at(135))}


def test_half_of_the_meters_is_no_outage(spark):
    rows = [reading(u, m) for u in "ab" for m in (0, 60)] + [reading("a", 15), reading("a", 15)] + [reading("c", 5, network="off-beat"), reading("c", 13, network="off-beat")]
    found = meter_watch.network_outages(spark.createDataFrame(rows, READING)).collect()
    assert [tuple(r) for r in found] == [("n", at(30), at(60), 2)]


def test_outages_sort_few_rows_at_a_time(spark):
    readings = read_table(spark, data_dir("sf0.001"), "readings")
    found = meter_watch.network_outages(readings, rows_per_task=readings.count() // 20)
    assert "hashpartitioning(network_id" in (plan := found._jdf.queryExecution().executedPlan().toString()) and ", 20), REPARTITION_BY_NUM" in plan
    assert normalize(found.collect()) == normalize(meter_watch.network_outages(readings).collect())


def test_copies_are_sorted_once(spark):
    found = meters.readings_dedup(spark, data_dir("sf0.001"))
    assert found._jdf.queryExecution().executedPlan().toString().count("Sort [") == 1


def test_usage_periods(spark, scratch_dir):
    folder = data_dir("sf0.01")
    exact = {tuple(r[:3]): r[3:] for r in normalize(duckdb_rows(folder, X.NETWORK_USAGE_PERIODS, ["readings"]))}
    found = {tuple(r[:3]): r[3:] for r in normalize(meters.network_usage_periods(spark, folder).collect())}
    assert found.keys() == exact.keys()
    assert all(found[k][:2] == exact[k][:2] and abs(found[k][2] - exact[k][2]) <= 0.05 * exact[k][2] for k in exact)

    meters.run_daily_usage(spark, folder, f"{scratch_dir}/daily")
    some_days = meters.network_usage_between(spark, f"{scratch_dir}/daily", "2031-01-10", "2031-01-12").collect()
    day = "CAST(time AT TIME ZONE 'UTC' AS DATE)"
    sql = f"SELECT network_id, count(DISTINCT (uuid, time)), count(DISTINCT uuid) FROM readings WHERE {day} BETWEEN '2031-01-10' AND '2031-01-12' GROUP BY 1"
    assert {(r["network_id"], r["readings"], round(r["meters_est"])) for r in some_days} == set(duckdb_rows(folder, sql, ["readings"]))


def test_lookups_open_few_files(spark, scratch_dir):
    readings = read_table(spark, data_dir("sf0.01"), "readings")
    readings = readings.unionByName(spark.createDataFrame([(None,) * 8, (None,) * 8, reading("a", 0, network=None), reading("a", 0, network="")], READING))
    path = f"{scratch_dir}/readings"
    write_readings(readings.limit(10), path)
    write_readings(readings, path, rows_per_file=readings.count() // 64)
    stored = lookup_readings(spark, path)
    assert normalize(stored.collect()) == normalize(readings.collect())
    files = len(stored.inputFiles())
    assert files >= 64

    def opened(network_id=None, day=None):
        found, expected = lookup_readings(spark, path, network_id, day), readings
        if network_id is not None:
            expected = expected.filter(F.col("network_id") == network_id)
        if day is not None:
            expected = expected.filter(F.to_date("time") == F.lit(day))
        assert found.count() == expected.count() > 0
        metrics = found._jdf.queryExecution().executedPlan().collectLeaves().apply(0).metrics()
        found._jdf.queryExecution().toRdd().count()
        return metrics.apply("numFiles").value()

    busiest = readings.groupBy("network_id").count().orderBy(F.desc("count")).first()[0]
    day = readings.filter(F.col("network_id") == busiest).select(F.to_date("time")).first()[0]
    assert 0 < opened(network_id=busiest) <= files / 2
    assert 0 < opened(day=day) <= files / 2
    assert 0 < opened(busiest, day) <= files / 4


def logged_events(spark, folder, run):
    """The events that Spark logs while ``run`` works."""
    jvm, context = spark._jvm, spark.sparkContext._jsc.sc()
    conf = context.conf().clone().set("spark.eventLog.rolling.enabled", "false").set("spark.eventLog.compress", "false")
    log = jvm.org.apache.spark.scheduler.EventLoggingListener("events", jvm.scala.Option.empty(), jvm.java.net.URI(f"file://{folder}"), conf, context.hadoopConfiguration())
    log.start()
    context.addSparkListener(log)
    try:
        run()
        context.listenerBus().waitUntilEmpty()
    finally:
        context.removeSparkListener(log)
        log.stop()
    with open(f"{folder}/events") as lines:
        return [json.loads(line) for line in lines]


def test_storing_readings_sorts_no_rows(spark, scratch_dir):
    rows = [reading(u, m, network=n) for u, n in (("a", "n"), ("b", "o"), ("c", None)) for m in range(0, 6000, 600)]
    rows += [rows[0], (None,) * 8, reading("a", 0, None, network="")]
    readings = spark.createDataFrame(rows, READING)
    events = logged_events(spark, scratch_dir, lambda: write_readings(readings, f"{scratch_dir}/readings", rows_per_file=9))
    plans = [e["physicalPlanDescription"] for e in events if "physicalPlanDescription" in e]
    writes = [p for p in plans if "InsertIntoHadoopFsRelationCommand" in p]
    assert writes and not any("Sort" in p for p in writes)
    assert normalize(lookup_readings(spark, f"{scratch_dir}/readings").collect()) == normalize(readings.collect())


def test_forecast_beats_the_day_before(spark, scratch_dir):
    folder = data_dir("sf0.01")
    found = meters.meter_energy_forecast(spark, folder).cache()
    judged = f"SELECT uuid, time, energy FROM ({X._JUDGED}) WHERE reason IS NULL"
    meter = f"WITH s AS MATERIALIZED ({judged}), m AS (SELECT uuid, min(time) AS a, max(time) AS b FROM s GROUP BY 1) "
    tested = duckdb_rows(folder, meter + "SELECT s.uuid, s.time, s.energy FROM s JOIN m USING (uuid) WHERE s.time > b - INTERVAL 24 HOUR", ["readings"])
    assert mismatch(found.select("uuid", "time", "energy").collect(), tested) is None
    compared = duckdb_rows(folder, meter + """SELECT s.uuid, s.time, abs(y.energy - s.energy) FROM s JOIN m USING (uuid)
        JOIN s y ON y.uuid = s.uuid AND y.time = s.time - INTERVAL 24 HOUR
        WHERE s.time > b - INTERVAL 24 HOUR AND b - a >= INTERVAL 8 DAY""", ["readings"])
    errors = {(u, t): abs(f - e) for u, t, e, f in normalize(found.filter("forecast IS NOT NULL").collect())}
    compared = normalize(compared)
    assert sum(errors[u, t] for u, t, _ in compared) <= 0.85 * sum(e for *_, e in compared)

    meters.run_meter_energy_forecast(spark, folder, f"{scratch_dir}/next")
    ahead = spark.read.parquet(f"{scratch_dir}/next")
    assert ahead.count() == 96 * found.select("uuid").distinct().count() == ahead.filter("forecast IS NOT NULL AND NOT isnan(forecast)").count()
