"""Judge URLs by rules and, where none fits, by the reputation of their host.

A host with few labelled pages says little by itself. So its share of bad pages
is shrunk towards that of its registered domain, which is shrunk towards its
suffix, and that towards all pages. How strongly follows from the labels: the
more the groups of a level differ, the less they are pulled together. A host is
blocked when even the low end of its posterior lies above the limit.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nestkit.operators.skew import lookup_join
from nestkit.session import written

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Second-level labels under which country registries sell names, as in example.co.uk.
SHARED_SECOND_LEVELS = ("ac", "co", "com", "edu", "gov", "net", "org")
LEVELS = ("suffix", "domain", "site")


def host_of(url: str) -> Column:
    """What follows the first ``://`` up to a slash, question mark or hash; empty without one."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://([^/?#]*)", 1), F.lit("")), _UPPER, _LOWER)


def path_of(url: str) -> Column:
    return F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://[^/?#]*([^?#]*)", 1), F.lit(""))


def _rule_fits(rule: str) -> Column:
    host, slash, path = rule.partition("/")
    same = (F.col("host") == host) | F.col("host").endswith(f".{host}")
    return same & F.col("path").startswith(slash + path)


def longest_rule(rules: dict[str, str]) -> Column:
    """The longest rule that fits ``host`` and ``path``, or NULL."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r), r)):
        found = F.when(_rule_fits(rule), F.lit(rule)).otherwise(found)
    return found


def with_levels(pages: DataFrame) -> DataFrame:
    """Add ``site`` (the host without user and port), its registered ``domain`` and its ``suffix``.

    An IP address is its own domain and suffix: parts of it say nothing about others.
    """
    site = F.regexp_replace(F.regexp_replace("host", r"^.*@", ""), r":\d*$", "")
    labels = F.split("site", r"\.")
    shared = (F.size(labels) > 2) & (F.length(F.element_at(labels, -1)) == 2) & F.try_element_at(labels, F.lit(-2)).isin(*SHARED_SECOND_LEVELS)
    address = F.col("site").rlike(r"^(\d+(\.\d+){3}|\[.*\])$")
    last = lambda n: F.when(address, F.col("site")).when(shared, F.substring_index("site", ".", -1 - n)).otherwise(F.substring_index("site", ".", -n))
    return pages.withColumn("site", site).withColumns({"domain": last(2), "suffix": last(1)})


def _strength(groups: DataFrame, prior: str) -> float:
    """How many pages the prior counts for, by the method of moments for a beta-binomial."""
    p, n = F.col(prior), F.col("n")
    row = groups.filter("n > 1").agg(
        F.sum(F.pow(F.col("bad") - n * p, 2) - n * p * (1 - p)), F.sum(n * (n - 1) * p * (1 - p))
    ).first()
    if not row[1]:
        return 1.0
    alike = min(max(row[0] / row[1], 1e-3), 0.5)  # correlation of two pages of one group
    return 1 / alike - 1


def host_reputation(pages: DataFrame, deviations: float = 1.64) -> DataFrame:
    """Posterior share of bad pages per site, from ``site, domain, suffix, bad`` (0, 1 or NULL if not known).

    A site of which no page is known has the share of its domain, and so on
    upwards. Returns ``site, n`` (known pages), ``bad_share`` and ``least_share``,
    which lies ``deviations`` standard deviations of the beta posterior below.
    """
    sites = written(pages.groupBy(*LEVELS).agg(F.count("bad").alias("n"), F.coalesce(F.sum("bad"), F.lit(0)).alias("bad")), "sites")
    total = sites.agg(F.sum("n"), F.sum("bad")).first()
    overall = ((total[1] or 0) + 0.5) / ((total[0] or 0) + 1)
    known = sites.withColumn("prior", F.lit(overall))
    for level in LEVELS:
        groups = known.groupBy(level).agg(F.sum("n").alias("n"), F.sum("bad").alias("bad"), F.first("prior").alias("prior"))
        weight = F.lit(_strength(groups, "prior"))
        a = F.col("bad") + weight * F.col("prior")
        groups = groups.select(level, F.col("n"), (F.col("n") + weight).alias("seen"), (a / (F.col("n") + weight)).alias("posterior"))
        known = lookup_join(known.drop("n_level", "seen", "prior"), groups.withColumnRenamed("n", "n_level"), [level]).withColumnRenamed("posterior", "prior")
    share = F.col("prior")
    spread = F.sqrt(share * (1 - share) / (F.col("seen") + 1))
    return known.select("site", F.col("n"), share.alias("bad_share"), F.greatest(share - deviations * spread, F.lit(0.0)).alias("least_share"))


def judge_urls(pages: DataFrame, outcomes: DataFrame, rules: dict[str, str], most_bad: float = 0.5) -> DataFrame:
    """Allow or block every page of ``page_id, url``.

    ``rules`` maps ``host/path`` prefixes to ``allow`` or ``block``; a rule
    holds for subdomains too, and the longest that fits decides. Other pages
    are blocked if their host's share of bad pages surely exceeds ``most_bad``
    by ``outcomes`` (``page_id, bad``; NULLs are ignored). Hosts without
    labelled pages are judged by their domain, suffix or all pages; URLs without
    a host are allowed. Returns ``page_id, host, path, rule, verdict,
    bad_share``, a row for each row of ``pages``.
    """
    parts = with_levels(pages.select("page_id", host_of("url").alias("host"), path_of("url").alias("path")))
    known = outcomes.filter("bad IS NOT NULL").groupBy("page_id").agg(F.max("bad").cast("long").alias("bad"))
    hosted = parts.filter("site != ''").select("page_id", *LEVELS).join(known, "page_id", "left")
    judged = lookup_join(parts, host_reputation(hosted), ["site"], "left").withColumn("rule", longest_rule(rules))
    by_rule = F.lit(None).cast("string")
    for rule, verdict in rules.items():
        by_rule = F.when(F.col("rule") == rule, F.lit(verdict)).otherwise(by_rule)
    by_host = F.when(F.col("least_share") > most_bad, F.lit("block")).otherwise(F.lit("allow"))
    return judged.select("page_id", "host", "path", "rule", F.coalesce(by_rule, by_host).alias("verdict"), "bad_share")
