"""Analytics over country documents with embedded cities, without unnesting.

All of these are narrow: each document is processed on its own, so there is
no shuffle. Element fields are read through ``zip_with`` over the array's
field projections, which lets the scan prune the nested fields it does not
need.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nestkit.functions import round_value, safe_ratio


def _element_densities(array: str, digits: int | None, mode: str) -> Column:
    arr = F.col(array)

    def one(p, a):
        d = safe_ratio(p, a)
        return d if digits is None else round_value(d, digits, mode)

    # A NULL element yields NULL for both projected fields, hence a NULL density.
    return F.zip_with(arr.getField("population"), arr.getField("area"), one)


def nested_density_list(df: DataFrame, array: str = "cities", digits: int = 2, mode: str = "half_up") -> DataFrame:
    """Add ``cities_density_list``: each element's rounded density, in array order."""
    return df.withColumn("cities_density_list", _element_densities(array, digits, mode))


def _left_fold_sum(values: Column) -> Column:
    # NULL + x is NULL, so any NULL element makes the whole sum NULL.
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)


def nested_mean_density(df: DataFrame, array: str = "cities", mode: str = "half_up") -> DataFrame:
    """Rounded density list and its rounded mean; empty or NULL-holding lists give NULL."""
    with_list = nested_density_list(df, array, 2, mode)
    lst = F.col("cities_density_list")
    mean = F.try_divide(_left_fold_sum(lst), F.size(lst).cast("double"))
    return with_list.withColumn("avg_cities_density_list", round_value(mean, 2, mode))


def nested_mean_density_raw(df: DataFrame, array: str = "cities") -> DataFrame:
    """Unrounded mean density of the embedded cities; an empty array gives NaN."""
    raw = _element_densities(array, None, "half_up")
    size = F.size(F.col(array))
    mean = F.when(size == 0, F.lit(float("nan"))).otherwise(_left_fold_sum(raw) / size.cast("double"))
    return df.withColumn("mean_density", mean)


def nested_capital_ratio(df: DataFrame, mode: str = "half_up") -> DataFrame:
    """Rounded capital and country densities and their rounded ratio, for documents with a capital."""
    cd = round_value(safe_ratio("population", "area"), 2, mode)
    td = round_value(safe_ratio("capitol.population", "capitol.area"), 2, mode)
    return df.filter(F.col("capitol").isNotNull()).select(
        "ord",
        F.col("name").alias("country_name"),
        F.col("capitol.name").alias("capitol_name"),
        cd.alias("country_density"),
        td.alias("capitol_density"),
        round_value(safe_ratio(td, cd), 2, mode).alias("density_ratio"),
    )


def nested_capital_ratio_raw(df: DataFrame) -> DataFrame:
    """Unrounded ratio of the embedded capital's density to the country's."""
    ratio = safe_ratio(safe_ratio("capitol.population", "capitol.area"), safe_ratio("population", "area"))
    return df.filter(F.col("capitol").isNotNull()).select(
        "ord",
        F.col("name").alias("country_name"),
        F.col("capitol.name").alias("capitol_name"),
        ratio.alias("density_ratio"),
    )


def flatten_array(df: DataFrame, array: str, keep: dict[str, str], element_fields: list[str]) -> DataFrame:
    """One row per non-NULL array element with its 0-based position.

    ``keep`` maps output names to document columns carried onto every row;
    positions count NULL elements, which themselves give no row.
    """
    exploded = df.select(
        *[F.col(src).alias(out) for out, src in keep.items()],
        F.posexplode(F.col(array)).alias("pos", "_e"),
    )
    return exploded.filter(F.col("_e").isNotNull()).select(
        *keep.keys(), "pos", *[F.col("_e").getField(f).alias(f) for f in element_fields]
    )


def nest_cities(countries: DataFrame, cities: DataFrame) -> DataFrame:
    """Country documents with their capital and all their cities embedded.

    Cities belong to the countries whose ``iso`` equals their code exactly and
    stand in ``ord`` order. The capital is the first of them with the name that
    the country gives. A document holds all cities of its country, so the
    largest country sets how much memory a task needs.
    """
    fields = ["name", "country", "area", "population"]
    wanted = cities.join(countries.select(F.col("iso").alias("country")).distinct(), "country", "left_semi")
    per_code = wanted.groupBy(F.col("country").alias("iso")).agg(
        F.array_sort(F.collect_list(F.struct("ord", *fields))).alias("_cities")
    )
    plain = F.transform("_cities", lambda c: F.struct(*[c[f].alias(f) for f in fields]))
    docs = countries.join(per_code, "iso", "left").withColumn("cities", F.coalesce(plain, F.array()))
    capital = F.get(F.filter("cities", lambda c: c["name"] == F.col("capitol")), F.lit(0))
    return docs.select("ord", "name", "iso", "calling_code", "area", "population", capital.alias("capitol"), "cities")
