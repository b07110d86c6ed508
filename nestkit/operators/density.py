"""Densities, lookups, grouped means and capital ratios over flat tables.

Mean density is the unweighted mean of city densities (not total population
over total area). Cities are matched to countries by exact ISO code; when a
code occurs on several country rows the row with the largest ``ord`` names it.

Every grouped mean is pre-aggregated per country code before the join, so
the shuffle carries one partial row per code and partition instead of one
row per city, and a country holding a large share of the cities is absorbed
by map-side combining.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nestkit.functions import density, round_value, safe_ratio


def with_density(
    df: DataFrame,
    num: str = "population",
    den: str = "area",
    digits: int | None = 2,
    mode: str = "half_up",
    out: str = "density",
) -> DataFrame:
    """Add ``density`` (``num / den``, rounded unless ``digits`` is None)."""
    d = density(num, den)
    return df.withColumn(out, d if digits is None else round_value(d, digits, mode))


def latest_by_key(dim: DataFrame, key: str, value: str, order_by: str, out: str) -> DataFrame:
    """One row per ``key`` with the ``value`` of its row with the largest ``order_by``."""
    return dim.groupBy(F.col(key).alias("_lookup_key")).agg(
        F.max_by(F.col(value), F.col(order_by)).alias(out)
    )


def lookup_translate(
    facts: DataFrame,
    dim: DataFrame,
    key: str = "country",
    dim_key: str = "iso",
    value: str = "name",
    order_by: str = "ord",
    out: str = "country_name",
    how: str = "left",
) -> DataFrame:
    """Add the name for a code; the last duplicate code wins, rows never multiply.

    The lookup side is reduced to one row per code first, so a left join
    keeps every fact row exactly once and an unknown or NULL code gives NULL.
    Adaptive execution broadcasts the lookup when its measured size is small
    and falls back to a sort-merge join (with skew splitting) otherwise.
    """
    lookup = latest_by_key(dim, dim_key, value, order_by, out)
    joined = facts.join(lookup, facts[key] == lookup["_lookup_key"], how)
    return joined.drop("_lookup_key")


def semi_join_known(facts: DataFrame, dim: DataFrame, key: str = "country", dim_key: str = "iso") -> DataFrame:
    """Keep facts whose key occurs in ``dim``; repeated dimension keys never multiply rows."""
    keys = dim.select(F.col(dim_key).alias("_known_key"))
    return facts.join(keys, facts[key] == keys["_known_key"], "left_semi")


def join_pairs(
    left: DataFrame,
    right: DataFrame,
    left_key: str,
    right_key: str,
    names: tuple[str, str] = ("left", "right"),
) -> DataFrame:
    """Every matching pair of records as two whole structs."""
    lname, rname = names
    l = left.select(F.col(left_key).alias("_lk"), F.struct(*[F.col(f"`{c}`") for c in left.columns]).alias(lname))
    r = right.select(F.col(right_key).alias("_rk"), F.struct(*[F.col(f"`{c}`") for c in right.columns]).alias(rname))
    return l.join(r, F.col("_lk") == F.col("_rk"), "inner").select(lname, rname)


def _country_partials(cities: DataFrame, rounded_mode: str | None) -> DataFrame:
    """Per country code: sum and count of non-null (optionally rounded) densities."""
    d = density("population", "area")
    if rounded_mode is None:
        value = d
        total = F.sum(value)
    else:
        # Rounded densities have two decimals; summing them as decimals is exact,
        # so the order in which partitions combine cannot flip a tie.
        value = round_value(d, 2, rounded_mode).cast("decimal(38,2)")
        total = F.sum(value)
    return cities.filter(F.col("country").isNotNull()).groupBy("country").agg(
        total.alias("_sum"), F.count(value).alias("_n"), F.count(F.lit(1)).alias("_rows")
    )


def _with_country_names(partials: DataFrame, countries: DataFrame) -> DataFrame:
    return lookup_translate(partials, countries, key="country", how="inner")


def mean_density_by_country(cities: DataFrame, countries: DataFrame) -> DataFrame:
    """Mean of raw city densities per country name: ``country_name, avg_density, mean_density``.

    Unknown and NULL codes are left out; countries with equal names form one
    group; a group whose densities are all NULL gives a NULL mean.
    """
    named = _with_country_names(_country_partials(cities, None), countries)
    per_name = named.groupBy("country_name").agg(F.sum("_sum").alias("_sum"), F.sum("_n").alias("_n"))
    avg = F.try_divide(F.col("_sum"), F.col("_n").cast("double"))
    return per_name.select(
        "country_name",
        avg.alias("avg_density"),
        round_value(avg, 2, "half_up").alias("mean_density"),
    )


def exact_mean_rounded(sum_dec, n, digits: int = 2):
    """Round ``sum_dec / n`` half away from zero using integer arithmetic.

    ``sum_dec`` is a decimal with ``digits`` places; the quotient is rounded
    exactly, with no intermediate binary value that could sit just below a tie.
    """
    scale = 10**digits
    total = F.col(sum_dec) if isinstance(sum_dec, str) else sum_dec
    count = F.col(n) if isinstance(n, str) else n
    units = (total * F.lit(scale)).cast("long")
    quotient = F.call_function("div", F.abs(units) * 2 + count, count * 2)
    signed = F.when(units < 0, -quotient).otherwise(quotient)
    return F.when(count > 0, signed.cast("double") / F.lit(float(scale)))


def mean_density_prerounded(cities: DataFrame, countries: DataFrame, mode: str = "half_up") -> DataFrame:
    """Mean of rounded city densities per country name, rounded again: ``country_name, mean_density``."""
    named = _with_country_names(_country_partials(cities, mode), countries)
    per_name = named.groupBy("country_name").agg(F.sum("_sum").alias("_sum"), F.sum("_n").alias("_n"))
    if mode == "half_up":
        mean = exact_mean_rounded("_sum", F.col("_n"))
    else:
        mean = round_value(F.try_divide(F.col("_sum").cast("double"), F.col("_n").cast("double")), 2, mode)
    return per_name.select("country_name", mean.alias("mean_density"))


def mean_density_single(
    cities: DataFrame, countries: DataFrame, country_name, mode: str = "python"
) -> DataFrame:
    """Mean rounded density of one named country's cities, with its count and sum.

    The first country row (smallest ``ord``) with that exact name gives the
    ISO code. Cities with a NULL density are skipped. Always one row; with no
    matching country or no usable city the count is 0 and the rest NULL.
    ``country_name`` is a string or a scalar Column (for example a scalar
    subquery), so a name derived from the data stays lazy.
    """
    name = F.lit(country_name) if isinstance(country_name, str) else country_name
    iso = countries.filter(F.col("name") == name).agg(F.min_by("iso", "ord")).scalar()
    rounded = round_value(density("population", "area"), 2, mode).cast("decimal(38,2)")
    used = (
        cities.filter(F.col("country") == iso)
        .select(rounded.alias("_d"))
        .filter(F.col("_d").isNotNull())
        .agg(F.count(F.lit(1)).alias("city_count"), F.sum("_d").alias("_sum"))
    )
    total = F.col("_sum").cast("double")
    return used.select(
        name.alias("country_name"),
        F.col("city_count"),
        F.when(F.col("city_count") > 0, total).alias("density_sum"),
        F.when(
            F.col("city_count") > 0,
            round_value(total / F.col("city_count").cast("double"), 2, mode),
        ).alias("mean_density"),
    )


def _capital_pairs(countries: DataFrame, cities: DataFrame) -> DataFrame:
    """Countries paired with every city whose name equals the capital's name.

    The city's own country is not checked, so a same-named city elsewhere
    also pairs; repeated pairs are kept and unmatched capitals give no row.
    """
    c = countries.select(
        F.col("name").alias("country_name"),
        F.col("capitol").alias("_cap"),
        density("population", "area").alias("_country_raw"),
    ).filter(F.col("_cap").isNotNull())
    t = cities.select(
        F.col("name").alias("capitol_name"),
        density("population", "area").alias("_capitol_raw"),
    )
    return c.join(t, c["_cap"] == t["capitol_name"], "inner")


def capital_ratio_staged(countries: DataFrame, cities: DataFrame, mode: str = "half_up") -> DataFrame:
    """Both densities rounded, then their ratio computed from the rounded values and rounded."""
    p = _capital_pairs(countries, cities)
    cd = round_value(F.col("_country_raw"), 2, mode)
    td = round_value(F.col("_capitol_raw"), 2, mode)
    return p.select(
        "country_name",
        "capitol_name",
        cd.alias("country_density"),
        td.alias("capitol_density"),
        round_value(safe_ratio(td, cd), 2, mode).alias("density_ratio"),
    )


def capital_ratio_final(countries: DataFrame, cities: DataFrame, mode: str = "scaled") -> DataFrame:
    """Ratio of the raw densities, rounded once at the end."""
    p = _capital_pairs(countries, cities)
    return p.select(
        "country_name",
        "capitol_name",
        round_value(F.col("_country_raw"), 2, mode).alias("country_density"),
        round_value(F.col("_capitol_raw"), 2, mode).alias("capitol_density"),
        round_value(safe_ratio("_capitol_raw", "_country_raw"), 2, mode).alias("density_ratio"),
    )


def capital_ratio_raw(countries: DataFrame, cities: DataFrame) -> DataFrame:
    """The unrounded ratio of capital density to country density."""
    p = _capital_pairs(countries, cities)
    return p.select("country_name", "capitol_name", safe_ratio("_capitol_raw", "_country_raw").alias("density_ratio"))


def nest_by_key(df: DataFrame, key: str, out: str, order_by: str) -> DataFrame:
    """Group whole records into one array per key, ordered by ``order_by``.

    Each child keeps the key field. The array of a key is built in one row,
    so a very large group produces a very large row.
    """
    fields = [F.col(f"`{c}`") for c in df.columns]
    first = F.struct(F.col(order_by).alias("_o"), F.struct(*fields).alias("_r"))
    grouped = df.groupBy(key).agg(F.sort_array(F.collect_list(first)).alias("_items"))
    return grouped.select(F.col(key), F.transform("_items", lambda x: x["_r"]).alias(out))


def capital_match_counts(countries: DataFrame, cities: DataFrame) -> DataFrame:
    """Per country row: cities named like its capital, anywhere and in its own country."""
    per_pair = cities.groupBy(F.col("name").alias("_n"), F.col("country").alias("_c")).agg(
        F.count(F.lit(1)).alias("_k")
    )
    per_name = per_pair.groupBy("_n").agg(F.sum("_k").alias("_all"))
    base = countries.select("ord", "name", "capitol", "iso")
    out = base.join(per_name, base["capitol"] == per_name["_n"], "left").join(
        per_pair.withColumnRenamed("_n", "_n2"),
        (base["capitol"] == F.col("_n2")) & (base["iso"] == F.col("_c")),
        "left",
    )
    return out.select(
        "ord",
        "name",
        "capitol",
        F.coalesce(F.col("_all"), F.lit(0)).cast("long").alias("matching_cities"),
        F.coalesce(F.col("_k"), F.lit(0)).cast("long").alias("own_country_matches"),
    )


def key_conflicts(df: DataFrame, key: str = "iso", order_by: str = "ord", label: str = "name") -> DataFrame:
    """Keys that occur on two or more rows, with their ords and labels in ord order."""
    grouped = df.groupBy(key).agg(
        F.count(F.lit(1)).alias("row_count"),
        F.sort_array(F.collect_list(F.struct(F.col(order_by).alias("o"), F.col(label).alias("l")))).alias("_items"),
    )
    return grouped.filter(F.col("row_count") >= 2).select(
        key,
        "row_count",
        F.transform("_items", lambda x: x["o"]).alias(f"{order_by}s"),
        F.transform("_items", lambda x: x["l"]).alias(f"{label}s"),
    )


def top_k_per_group(
    df: DataFrame,
    group: str,
    score: str,
    tiebreak: str,
    k: int = 3,
    salt_buckets: int = 64,
) -> DataFrame:
    """The ``k`` rows with the highest ``score`` per group, ties by ``tiebreak`` ascending.

    Ranking runs in two stages so a group holding a large share of the rows
    is never ranked in one task: first within ``(group, salt)`` sub-groups,
    keeping ``k`` candidates each, then over the candidates of each group.
    Adds ``rank`` (1 to k).
    """
    from pyspark.sql import Window

    order = [F.col(score).desc(), F.col(tiebreak).asc()]
    salted = df.withColumn("_salt", F.pmod(F.xxhash64(F.col(tiebreak)), F.lit(salt_buckets)))
    local = salted.withColumn(
        "_r", F.row_number().over(Window.partitionBy(group, "_salt").orderBy(*order))
    ).filter(F.col("_r") <= k)
    ranked = local.withColumn("rank", F.row_number().over(Window.partitionBy(group).orderBy(*order)))
    return ranked.filter(F.col("rank") <= k).drop("_salt", "_r")


def name_collisions(cities: DataFrame) -> DataFrame:
    """City names that occur with two or more distinct country values."""
    per_pair = (
        cities.filter(F.col("country").isNotNull())
        .groupBy("name", "country")
        .agg(F.count(F.lit(1)).alias("_k"))
    )
    per_name = per_pair.groupBy("name").agg(
        F.count(F.lit(1)).alias("country_count"), F.sum("_k").alias("city_count")
    )
    return per_name.filter(F.col("country_count") >= 2).select(
        "name", F.col("country_count").cast("long"), F.col("city_count").cast("long")
    )
