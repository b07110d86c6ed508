"""Queries and jobs over country and city records, flat and nested."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nestkit import schemas
from nestkit.functions import density, round_value
from nestkit.operators import density as dens
from nestkit.operators import nested, relational
from nestkit.operators import udfs
from nestkit.operators.names import near_names
from nestkit.sources import read_table, write_json, write_table
from nestkit.sources.json_io import scan_json_nested


def _countries(spark, folder):
    return read_table(spark, folder, "countries")


def _cities(spark, folder):
    return read_table(spark, folder, "cities")


def _full(spark, folder):
    return read_table(spark, folder, "countries_full")


# --- flat density -----------------------------------------------------------

def country_mean_density(spark: SparkSession, folder: str) -> DataFrame:
    """Mean raw city density per country name, with its rounded form."""
    countries = relational.require_fields(_countries(spark, folder), ["name", "iso"], on_error="drop")
    return dens.mean_density_by_country(_cities(spark, folder), countries)


def run_country_mean_density_report(spark: SparkSession, input_folder: str, output_path: str) -> None:
    """The flat density job: typed read, validation, mean per country, table write.

    Country rows without a name or an ISO code are rejected before use.
    """
    write_table(country_mean_density(spark, input_folder), output_path)


def city_density(spark: SparkSession, folder: str) -> DataFrame:
    """Each city with its rounded density."""
    return dens.with_density(_cities(spark, folder))


def single_country_mean_density(spark: SparkSession, folder: str, iso: str = "AA0") -> DataFrame:
    """Mean rounded density for the country named on the first row carrying ``iso``."""
    countries = _countries(spark, folder)
    name = countries.filter(F.col("iso") == F.lit(iso)).agg(F.min_by("name", "ord")).scalar()
    return dens.mean_density_single(_cities(spark, folder), countries, name, "python")


def country_mean_density_prerounded(spark: SparkSession, folder: str) -> DataFrame:
    return dens.mean_density_prerounded(_cities(spark, folder), _countries(spark, folder), "half_up")


def capital_density_ratio(spark: SparkSession, folder: str) -> DataFrame:
    """Capital pairs with rounded densities and the ratio of the rounded values."""
    return dens.capital_ratio_staged(_countries(spark, folder), _cities(spark, folder))


def run_capital_density_ratio_report(spark: SparkSession, input_folder: str, output_path: str) -> None:
    write_table(capital_density_ratio(spark, input_folder), output_path)


def capital_density_ratio_final(spark: SparkSession, folder: str) -> DataFrame:
    return dens.capital_ratio_final(_countries(spark, folder), _cities(spark, folder), "scaled")


def capital_density_ratio_raw(spark: SparkSession, folder: str) -> DataFrame:
    return dens.capital_ratio_raw(_countries(spark, folder), _cities(spark, folder))


def cities_with_country_name(spark: SparkSession, folder: str) -> DataFrame:
    cities = _cities(spark, folder).select("ord", "name", "country")
    return dens.lookup_translate(cities, _countries(spark, folder)).select("ord", "name", "country", "country_name")


# The flat density question as two SQL statements, the second over the first.
DENSITY_PAIRS_SQL = """
SELECT n.name AS country_name,
       try_divide(CAST(c.population AS DOUBLE), c.area) AS density
FROM {cities} c JOIN {countries} n ON c.country = n.iso
"""
DENSITY_MEANS_SQL = """
SELECT country_name, avg(density) AS avg_density, round(avg(density), 2) AS mean_density
FROM {pairs}
GROUP BY country_name
"""


def sql_density_views(spark: SparkSession, folder: str) -> DataFrame:
    """The flat density question as SQL text, one statement feeding the next."""
    pairs = relational.sql_over_views(
        spark, DENSITY_PAIRS_SQL, cities=_cities(spark, folder), countries=_countries(spark, folder)
    )
    return relational.sql_over_views(spark, DENSITY_MEANS_SQL, pairs=pairs)


def capital_match_audit(spark: SparkSession, folder: str) -> DataFrame:
    return dens.capital_match_counts(_countries(spark, folder), _cities(spark, folder))


def capital_spelling_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """City names spelled almost like a capital that no city is named for, and whether one lies in its country."""
    cities = _cities(spark, folder)
    unmatched = _countries(spark, folder).select("ord", "iso", "capitol").filter("capitol IS NOT NULL")
    unmatched = unmatched.join(cities.select(F.col("name").alias("capitol")), "capitol", "left_anti")
    near = near_names(unmatched.select(F.col("capitol").alias("name")), cities.select(F.col("name").alias("candidate")))
    found = unmatched.join(near.withColumnRenamed("name", "capitol"), "capitol", "left")
    own = cities.select(F.col("name").alias("candidate"), F.col("country").alias("iso"), F.lit(True).alias("own")).distinct()
    own_country = F.when(F.col("candidate").isNotNull(), F.coalesce("own", F.lit(False))).alias("own_country")
    return found.join(own, ["candidate", "iso"], "left").select("ord", "capitol", "candidate", "distance", own_country)


def country_iso_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    return dens.key_conflicts(_countries(spark, folder), "iso", "ord", "name")


def top_dense_cities_per_country(spark: SparkSession, folder: str, k: int = 3) -> DataFrame:
    cities = _cities(spark, folder).withColumn("density", density("population", "area"))
    usable = cities.filter(F.col("country").isNotNull() & F.col("density").isNotNull())
    top = dens.top_k_per_group(usable, "country", "density", "ord", k)
    return top.select("country", F.col("rank").cast("int"), "ord", "name", "density")


def city_name_collisions(spark: SparkSession, folder: str) -> DataFrame:
    return dens.name_collisions(_cities(spark, folder))


def cities_of_known_countries(spark: SparkSession, folder: str) -> DataFrame:
    return dens.semi_join_known(_cities(spark, folder), _countries(spark, folder))


def city_country_pairs(spark: SparkSession, folder: str) -> DataFrame:
    return dens.join_pairs(_cities(spark, folder), _countries(spark, folder), "country", "iso", ("city", "country"))


def cities_nested_by_country(spark: SparkSession, folder: str) -> DataFrame:
    return dens.nest_by_key(_cities(spark, folder), "country", "cities", "ord")


def run_cities_nested_by_country(spark: SparkSession, input_folder: str, output_path: str) -> None:
    """Write the grouped-cities documents as JSON, replacing ``output_path``."""
    write_json(cities_nested_by_country(spark, input_folder), output_path)


def cities_population_above(spark: SparkSession, folder: str, threshold: int = 1_000_000) -> DataFrame:
    return relational.filter_compare(_cities(spark, folder), "population", ">", threshold)


def cities_in_country_list(spark: SparkSession, folder: str, codes=("AA0", "AB0", "AC0")) -> DataFrame:
    return relational.filter_in(_cities(spark, folder), "country", codes)


def city_area_square_meters(spark: SparkSession, folder: str) -> DataFrame:
    scaled = relational.scale_column(_cities(spark, folder), "area", 1_000_000, "area_m2")
    return scaled.select("ord", "name", "area_m2")


def country_code_normalize(spark: SparkSession, folder: str) -> DataFrame:
    c = _countries(spark, folder)
    c = relational.upper_column(c, "iso", "iso_upper")
    c = relational.lower_prefix(c, "name", 3, "name_prefix")
    return c.select("ord", "iso_upper", "name_prefix")


def city_density_rounding_modes(spark: SparkSession, folder: str) -> DataFrame:
    d = density("population", "area")
    return _cities(spark, folder).select(
        "ord",
        d.alias("density_raw"),
        round_value(d, 2, "half_up").alias("half_up"),
        round_value(d, 2, "python").alias("python"),
        round_value(d, 2, "scaled").alias("scaled"),
    )


def city_required_fields_flags(spark: SparkSession, folder: str) -> DataFrame:
    flagged = relational.require_fields(_cities(spark, folder), ["name", "country", "area", "population"], on_error="flag")
    return flagged.select("ord", "missing", "valid")


# --- nested documents -------------------------------------------------------

def nested_country_density(spark: SparkSession, folder: str) -> DataFrame:
    return nested.nested_mean_density(_full(spark, folder)).select(
        "ord", "name", "cities_density_list", "avg_cities_density_list"
    )


def run_nested_country_density_report(spark: SparkSession, input_path: str, output_path: str) -> None:
    """The nested density job over JSON documents read with the declared nested schema."""
    docs = scan_json_nested(spark, input_path, schemas.COUNTRIES_FULL)
    out = nested.nested_mean_density(docs).select("ord", "name", "cities_density_list", "avg_cities_density_list")
    write_table(out, output_path)


def nested_capital_ratio(spark: SparkSession, folder: str) -> DataFrame:
    return nested.nested_capital_ratio(_full(spark, folder))


def nested_city_density_list(spark: SparkSession, folder: str) -> DataFrame:
    return nested.nested_density_list(_full(spark, folder)).select("ord", "name", "cities_density_list")


def nested_mean_density_raw(spark: SparkSession, folder: str) -> DataFrame:
    return nested.nested_mean_density_raw(_full(spark, folder)).select("ord", "name", "mean_density")


def nested_capital_ratio_raw(spark: SparkSession, folder: str) -> DataFrame:
    return nested.nested_capital_ratio_raw(_full(spark, folder))


def countries_full_flatten(spark: SparkSession, folder: str) -> DataFrame:
    return nested.flatten_array(
        _full(spark, folder),
        "cities",
        {"ord": "ord", "country_name": "name"},
        ["name", "country", "area", "population"],
    ).select("ord", F.col("pos").cast("int"), "country_name", "name", "country", "area", "population")


CONFORMED_COUNTRIES_FULL = (
    "ord bigint, name string, capitol struct<name:string, population:bigint>, "
    "cities array<struct<name:string, population:bigint>>"
)


def conform_countries_full_schema(spark: SparkSession, folder: str) -> DataFrame:
    return relational.conform_schema(_full(spark, folder), CONFORMED_COUNTRIES_FULL)


def countries_with_capital(spark: SparkSession, folder: str) -> DataFrame:
    return relational.filter_present(_full(spark, folder), "capitol").select("ord", "name", "iso", "capitol")


def country_capital_projection(spark: SparkSession, folder: str) -> DataFrame:
    picked = relational.select_columns(
        _full(spark, folder),
        {"ord": "ord", "country_name": "name", "capitol_name": "capitol.name",
         "capitol_population": "capitol.population", "cities": "cities"},
    )
    return picked.select(
        "ord", "country_name", "capitol_name", "capitol_population",
        F.coalesce(F.size("cities"), F.lit(0)).cast("long").alias("city_count"),
    )


def countries_full_json_roundtrip(spark: SparkSession, folder: str, json_path: str | None = None) -> DataFrame:
    """Write the documents as JSON Lines to ``json_path`` and read them back typed.

    Without ``json_path`` a fresh folder under the session's checkpoint
    folder is used.
    """
    from nestkit.session import scratch_path

    json_path = json_path or scratch_path(spark, "countries-full-json")
    write_json(_full(spark, folder), json_path)
    return scan_json_nested(spark, json_path, schemas.COUNTRIES_FULL)


# --- user functions ---------------------------------------------------------
# The functions below stand for logic a user brings. They are defined inside
# the query functions so that they travel to the workers by value.

def user_scalar_function(spark: SparkSession, folder: str) -> DataFrame:
    """A user-supplied vectorised function: a lower-case three-letter key per city name."""

    def name_prefix(names: pd.Series) -> pd.Series:
        return names.str.lower().str[:3]

    cities = _cities(spark, folder).select("ord", "name", "country")
    return udfs.apply_scalar(cities, name_prefix, ["name"], "string", "name_key")


def user_group_function(spark: SparkSession, folder: str) -> DataFrame:
    """A user-defined mergeable state: count, sum and mean of raw city densities per code."""

    def partial(batch: pd.DataFrame) -> pd.DataFrame:
        area = batch["area"].where(batch["area"] != 0)
        frame = pd.DataFrame({"country": batch["country"], "d": batch["population"].astype("float64") / area})
        g = frame.groupby("country", dropna=False)["d"]
        out = pd.DataFrame({"density_sum": g.sum(min_count=1), "city_count": g.count()}).reset_index()
        return out.astype({"country": object, "city_count": "int64"})

    def combine(states: pd.DataFrame) -> pd.DataFrame:
        g = states.groupby("country", dropna=False)
        out = pd.DataFrame({"density_sum": g["density_sum"].sum(min_count=1), "city_count": g["city_count"].sum()})
        return out.reset_index().astype({"country": object})

    def merge(states: pd.DataFrame) -> pd.DataFrame:
        n = int(states["city_count"].sum())
        total = states["density_sum"].sum(min_count=1)
        return pd.DataFrame(
            {
                "country": [states["country"].iloc[0]],
                "city_count": [n],
                "density_sum": [None if pd.isna(total) else float(total)],
                "mean_density": [None if n == 0 or pd.isna(total) else float(total) / n],
            }
        )

    cities = _cities(spark, folder).select("country", "population", "area")
    return udfs.fold_by_key(
        cities,
        ["country"],
        partial,
        combine,
        merge,
        "country string, density_sum double, city_count bigint",
        "country string, city_count bigint, density_sum double, mean_density double",
    )


def country_documents_build(spark: SparkSession, folder: str) -> DataFrame:
    """Whole country documents from the flat country and city tables."""
    return nested.nest_cities(_countries(spark, folder), _cities(spark, folder))


def run_country_documents_build(spark: SparkSession, input_folder: str, output_path: str) -> None:
    """The nesting job: write the documents as JSON, with nulls and empty arrays, replacing the folder."""
    write_json(country_documents_build(spark, input_folder), output_path)


def city_code_repair(spark: SparkSession, folder: str) -> DataFrame:
    """Each city's country code as given, whether it is known, and the known code it stands for."""
    repaired = relational.repair_codes(_cities(spark, folder), _countries(spark, folder))
    return repaired.select("ord", "name", "country", "status", "iso")


def run_city_code_repair(spark: SparkSession, input_folder: str, matched_path: str, unmatched_path: str) -> None:
    """The clean-up job: write matched cities under their known code and set the others aside."""
    cities = _cities(spark, input_folder)
    repaired = relational.repair_codes(cities, _countries(spark, input_folder))
    matched = repaired.filter("iso IS NOT NULL").withColumn("country", F.col("iso"))
    write_table(matched.select(*cities.columns), matched_path)
    write_table(repaired.filter("iso IS NULL").drop("iso"), unmatched_path)


def _upper_case_country(city: dict) -> dict:
    return {"name": city["name"], "country": city["country"] and city["country"].upper()}


def user_record_function(
    spark: SparkSession, folder: str, fn=_upper_case_country, schema: str = "name string, country string"
) -> DataFrame:
    """City records turned into records of another shape by a function of one record."""
    return udfs.reshape_records(_cities(spark, folder), fn, schema)
