"""Every query with a DuckDB restatement returns the same rows as it, on the sf0.01 and odd tables."""

import pytest

from compare import duckdb_rows, mismatch
from table_folders import data_dir
from nestkit.plans import catalogue, expected_sql as X, meters, places, texts, tracker

TABLES = ["countries", "cities", "countries_full", "readings", "field_catalog", "boards", "books",
          "book_changes", "documents"]

CASES = {
    "city_density": (places.city_density, X.CITY_DENSITY),
    "city_density_rounding_modes": (places.city_density_rounding_modes, X.CITY_DENSITY_ROUNDING_MODES),
    "cities_with_country_name": (places.cities_with_country_name, X.CITIES_WITH_COUNTRY_NAME),
    "cities_of_known_countries": (places.cities_of_known_countries, X.CITIES_OF_KNOWN_COUNTRIES),
    "cities_population_above": (places.cities_population_above, X.CITIES_POPULATION_ABOVE),
    "cities_in_country_list": (places.cities_in_country_list, X.CITIES_IN_COUNTRY_LIST),
    "city_area_square_meters": (places.city_area_square_meters, X.CITY_AREA_SQUARE_METERS),
    "country_code_normalize": (places.country_code_normalize, X.COUNTRY_CODE_NORMALIZE),
    "country_mean_density_report": (places.country_mean_density, X.COUNTRY_MEAN_DENSITY),
    "sql_density_views": (places.sql_density_views, X.SQL_DENSITY_VIEWS),
    "country_mean_density_prerounded": (places.country_mean_density_prerounded, X.COUNTRY_MEAN_DENSITY_PREROUNDED),
    "single_country_mean_density": (places.single_country_mean_density, X.SINGLE_COUNTRY_MEAN_DENSITY),
    "capital_density_ratio_report": (places.capital_density_ratio, X.CAPITAL_DENSITY_RATIO),
    "capital_density_ratio_final": (places.capital_density_ratio_final, X.CAPITAL_DENSITY_RATIO_FINAL),
    "capital_density_ratio_raw": (places.capital_density_ratio_raw, X.CAPITAL_DENSITY_RATIO_RAW),
    "capital_match_audit": (places.capital_match_audit, X.CAPITAL_MATCH_AUDIT),
    "city_name_collisions": (places.city_name_collisions, X.CITY_NAME_COLLISIONS),
    "top_dense_cities_per_country": (places.top_dense_cities_per_country, X.TOP_DENSE_CITIES_PER_COUNTRY),
    "nested_capital_ratio_report": (places.nested_capital_ratio, X.NESTED_CAPITAL_RATIO),
    "nested_capital_ratio_raw": (places.nested_capital_ratio_raw, X.NESTED_CAPITAL_RATIO_RAW),
    "country_capital_projection": (places.country_capital_projection, X.COUNTRY_CAPITAL_PROJECTION),
    "countries_full_flatten": (places.countries_full_flatten, X.COUNTRIES_FULL_FLATTEN),
    "books_listing": (catalogue.books_listing, X.BOOKS_LISTING),
    "book_lookup": (catalogue.book_lookup, X.BOOK_LOOKUP),
    "book_append": (catalogue.book_append, X.BOOK_APPEND),
    "book_upsert": (catalogue.book_upsert, X.BOOK_UPSERT),
    "book_title_edit": (catalogue.book_title_edit, X.BOOK_TITLE_EDIT),
    "book_delete": (catalogue.book_delete, X.BOOK_DELETE),
    "field_catalog_current": (tracker.field_catalog_current, X.FIELD_CATALOG_CURRENT),
    "board_ids_by_name": (tracker.board_ids_by_name, X.BOARD_IDS_BY_NAME),
    "text_line_count": (texts.text_line_count, X.TEXT_LINE_COUNT),
    "lines_containing_counts": (texts.lines_containing_counts, X.LINES_CONTAINING_COUNTS),
    "lines_containing_filter": (texts.lines_containing_filter, X.LINES_CONTAINING_FILTER),
    "readings_for_network": (meters.readings_for_network, X.READINGS_FOR_NETWORK),
    "readings_dedup": (meters.readings_dedup, X.READINGS_DEDUP),
    "network_energy_15min": (meters.network_energy_15min, X.NETWORK_ENERGY_15MIN),
    "readings_late_arrivals": (meters.readings_late_arrivals, X.READINGS_LATE_ARRIVALS),
    "meter_gaps": (meters.meter_gaps, X.METER_GAPS),
    "meter_latest_reading": (meters.meter_latest_reading, X.METER_LATEST_READING),
    "energy_spike_flags": (meters.energy_spike_flags, X.ENERGY_SPIKE_FLAGS),
    "energy_daily_rollup": (meters.energy_daily_rollup, X.ENERGY_DAILY_ROLLUP),
    "network_peak_demand": (meters.network_peak_demand, X.NETWORK_PEAK_DEMAND),
    "network_energy_hourly": (meters.network_energy_hourly, X.NETWORK_ENERGY_HOURLY),
    "country_documents_build": (places.country_documents_build, X.COUNTRY_DOCUMENTS_BUILD),
    "city_code_repair": (places.city_code_repair, X.CITY_CODE_REPAIR),
    "book_delete_absent_ids": (catalogue.book_delete_absent_ids, X.BOOK_DELETE_ABSENT_IDS),
    "user_record_function": (places.user_record_function, X.USER_RECORD_FUNCTION),
    "city_country_pairs": (places.city_country_pairs, X.CITY_COUNTRY_PAIRS),
    "country_iso_conflicts": (places.country_iso_conflicts, X.COUNTRY_ISO_CONFLICTS),
    "city_required_fields_flags": (places.city_required_fields_flags, X.CITY_REQUIRED_FIELDS_FLAGS),
    "countries_with_capital": (places.countries_with_capital, X.COUNTRIES_WITH_CAPITAL),
    "conform_countries_full_schema": (places.conform_countries_full_schema, X.CONFORM_COUNTRIES_FULL),
    "cities_nested_by_country": (places.cities_nested_by_country, X.CITIES_NESTED_BY_COUNTRY),
}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_duckdb(spark, name, scale):
    folder = data_dir(scale)
    fn, sql = CASES[name]
    got = fn(spark, folder).collect()
    want = duckdb_rows(folder, sql, TABLES)
    assert mismatch(got, want) is None, mismatch(got, want)
