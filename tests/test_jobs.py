"""Jobs write what their queries return, and a second run replaces the first."""

import pytest

from compare import normalize
from nestkit.plans import catalogue, meters, places, tracker
from nestkit.sources import read_table
from table_folders import data_dir

TABLE_JOBS = {
    "peak demand": (meters.run_network_peak_demand, meters.network_peak_demand),
    "outages": (meters.run_network_outages, meters.network_outages),
    "readings for lookups": (meters.run_readings_lookup_table, lambda spark, folder: read_table(spark, folder, "readings")),
    "mean density": (places.run_country_mean_density_report, places.country_mean_density),
    "capital ratio": (places.run_capital_density_ratio_report, places.capital_density_ratio),
    "field catalogue": (tracker.run_field_catalog, tracker.field_catalog_current),
    "issue report": (tracker.run_issue_report_table, tracker.issue_report_table),
    "treemap": (tracker.run_issue_treemap, tracker.issue_treemap_epic_first),
    "backlog": (tracker.run_issue_backlog_daily, tracker.issue_backlog_daily),
}


def same(found, expected):
    assert normalize(found.select(*expected.columns).collect()) == normalize(expected.collect())


@pytest.mark.parametrize("name", TABLE_JOBS)
def test_job_writes_its_query(spark, scratch_dir, name):
    job, query = TABLE_JOBS[name]
    folder, out = data_dir("sf0.001"), f"{scratch_dir}/out"
    for _ in range(2):
        job(spark, folder, out)
    same(spark.read.parquet(out), query(spark, folder))


@pytest.mark.parametrize("job, query", [
    (places.run_cities_nested_by_country, places.cities_nested_by_country),
    (places.run_country_documents_build, places.country_documents_build),
])
def test_json_job_writes_its_query(spark, scratch_dir, job, query):
    folder = data_dir("sf0.001")
    job(spark, folder, f"{scratch_dir}/out")
    expected = query(spark, folder)
    same(spark.read.schema(expected.schema).json(f"{scratch_dir}/out"), expected)


def test_issue_job_writes_four_tables(spark, scratch_dir):
    folder = data_dir("sf0.001")
    tracker.run_issue_normalize(spark, folder, scratch_dir)
    queries = {"issues": tracker.issue_normalize, "subtask_edges": tracker.issue_subtask_edges, "link_edges": tracker.issue_link_edges, "quarantine": tracker.issue_quarantine}
    for table, query in queries.items():
        same(spark.read.parquet(f"{scratch_dir}/{table}"), query(spark, folder))


def test_catalogue_jobs(spark, scratch_dir):
    folder = data_dir("sf0.001")
    inputs = f"{folder}/books.parquet", f"{folder}/book_changes.parquet"
    catalogue.run_book_changes_apply(spark, *inputs, f"{scratch_dir}/applied", f"{scratch_dir}/unapplied")
    catalogue.run_book_delete(spark, *inputs, f"{scratch_dir}/left", f"{scratch_dir}/absent")
    written = {"applied": catalogue.book_changes_apply, "unapplied": catalogue.book_unapplied_requests, "left": catalogue.book_delete, "absent": catalogue.book_delete_absent_ids}
    for table, query in written.items():
        same(spark.read.parquet(f"{scratch_dir}/{table}"), query(spark, folder))
    with pytest.raises(ValueError):
        catalogue.run_book_changes_apply(spark, *inputs, inputs[0])


def test_hourly_check_lists_differences(spark, scratch_dir):
    folder = data_dir("sf0.001")
    windows = meters.network_energy_hourly(spark, folder)
    missing = windows.orderBy("network_id", "window_start").first()
    one = (windows["network_id"] == missing["network_id"]) & (windows["window_start"] == missing["window_start"])
    meters.run_hourly_energy_check(spark, folder, windows.filter(~one), f"{scratch_dir}/out")
    (row,) = spark.read.parquet(f"{scratch_dir}/out").collect()
    assert (row["network_id"], row["window_start"], row["found_readings"]) == (missing["network_id"], missing["window_start"], None)
