"""Hand-computed values for eight cities and four countries, and the rounding rules."""

import pytest
from pyspark.sql import functions as F

from nestkit.functions import round_value
from nestkit.operators import density as dens
from nestkit.operators import nested

CITIES = [
    (0, "Warsaw", "PL", 517.24, 1783321), (1, "Cracow", "PL", 326.8, 774839),
    (2, "Wroclaw", "PL", 292.92, 641607), (3, "Gdansk", "PL", 262.0, 468158),
    (4, "Madrid", "ES", 604.3, 3223334), (5, "Barcelona", "ES", 101.4, 1620343),
    (6, "Oslo", "NO", 480.75, 690335), (7, "Vienna", "AT", 414.78, 1888776),
]
COUNTRIES = [
    (0, "Poland", "PL", "+48", 312696.0, 38386000, "Warsaw"),
    (1, "Spain", "ES", "+34", 505990.0, 46733038, "Madrid"),
    (2, "Norway", "NO", "+47", 385207.0, 5356789, "Oslo"),
    (3, "Russia", "RU", "+7", 17098246.0, 146745098, "Moscow"),
]
CITY_DDL = "ord bigint, name string, country string, area double, population bigint"
COUNTRY_DDL = "ord bigint, name string, iso string, calling_code string, area double, population bigint, capitol string"


@pytest.fixture(scope="module")
def flat(spark):
    return spark.createDataFrame(CITIES, CITY_DDL), spark.createDataFrame(COUNTRIES, COUNTRY_DDL)


def by(rows, key, value):
    return {r[key]: r[value] for r in rows}


def test_rounding_rules(spark):
    df = spark.createDataFrame([(0.125,), (2.675,), (1.005,)], "x double")
    got = df.select(*[round_value("x", 2, m).alias(m) for m in ("half_up", "python", "scaled")]).collect()
    assert [r["half_up"] for r in got] == [0.13, 2.68, 1.01]
    assert [r["python"] for r in got] == [0.12, 2.67, 1.0]
    assert [r["scaled"] for r in got] == [0.13, 2.68, 1.0]


def test_city_densities(flat):
    cities, _ = flat
    got = by(dens.with_density(cities).collect(), "name", "density")
    assert got["Warsaw"] == 3447.76 and got["Barcelona"] == 15979.71 and got["Vienna"] == 4553.68


def test_mean_density_by_country(flat):
    cities, countries = flat
    got = by(dens.mean_density_by_country(cities, countries).collect(), "country_name", "mean_density")
    assert got == {"Poland": 2449.0, "Spain": 10656.86, "Norway": 1435.95}


def test_prerounded_modes(flat):
    cities, countries = flat
    half = by(dens.mean_density_prerounded(cities, countries, "half_up").collect(), "country_name", "mean_density")
    py = by(dens.mean_density_prerounded(cities, countries, "python").collect(), "country_name", "mean_density")
    assert half["Spain"] == 10656.86 and py["Spain"] == 10656.85
    assert half["Poland"] == py["Poland"] == 2449.0


def test_capital_ratios(flat):
    cities, countries = flat
    staged = {r["country_name"]: r for r in dens.capital_ratio_staged(countries, cities).collect()}
    final = by(dens.capital_ratio_final(countries, cities, "scaled").collect(), "country_name", "density_ratio")
    raw = by(dens.capital_ratio_raw(countries, cities).collect(), "country_name", "density_ratio")
    assert staged["Norway"]["density_ratio"] == 103.23 and final["Norway"] == 103.26
    assert staged["Poland"]["country_density"] == 122.76 and staged["Spain"]["density_ratio"] == 57.75
    assert raw["Norway"] == pytest.approx(103.259550, abs=1e-6)
    assert "Russia" not in staged


def test_nested_means(spark):
    docs = spark.createDataFrame(
        [
            (0, "Poland", [c[1:] for c in CITIES[:4]]),
            (1, "Spain", [c[1:] for c in CITIES[4:6]]),
            (2, "Norway", [CITIES[6][1:]]),
            (3, "Russia", []),
            (4, "Holey", [CITIES[6][1:], None]),
        ],
        "ord bigint, name string, cities array<struct<name:string,country:string,area:double,population:bigint>>",
    )
    got = {r["name"]: r for r in nested.nested_mean_density(docs).collect()}
    assert got["Poland"]["avg_cities_density_list"] == 2449.0
    assert got["Spain"]["avg_cities_density_list"] == 10656.86
    assert got["Russia"]["avg_cities_density_list"] is None and got["Russia"]["cities_density_list"] == []
    assert got["Holey"]["avg_cities_density_list"] is None
    raw = {r["name"]: r["mean_density"] for r in nested.nested_mean_density_raw(docs).collect()}
    assert raw["Spain"] == pytest.approx(10656.855182, abs=1e-6)
    assert raw["Russia"] != raw["Russia"]  # NaN


def test_edge_cases(spark):
    # Made-up rows: zero area, null population, a repeated ISO code and a shared city name.
    cities = spark.createDataFrame(
        [(0, "A", "X1", 0.0, 10), (1, "B", "X1", 10.0, None), (2, "C", "X1", 400.0, 800), (3, "C", "X2", 4.0, 8)],
        CITY_DDL,
    )
    countries = spark.createDataFrame(
        [(0, "Old", "X1", "+1", 1.0, 1, "C"), (1, "New", "X1", "+1", 1.0, 1, "C"), (2, "Two", "X2", "+2", 1.0, 1, None)],
        COUNTRY_DDL,
    )
    means = by(dens.mean_density_by_country(cities, countries).collect(), "country_name", "avg_density")
    assert means == {"New": 2.0, "Two": 2.0}
    named = by(dens.lookup_translate(cities, countries).collect(), "ord", "country_name")
    assert named == {0: "New", 1: "New", 2: "New", 3: "Two"}
    assert dens.capital_ratio_raw(countries, cities).count() == 4
    empty = spark.createDataFrame([], CITY_DDL)
    assert dens.mean_density_by_country(empty, countries).count() == 0
