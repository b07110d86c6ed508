"""Iterative graph jobs and exact percentiles against plain-Python versions."""

import math
import random

from pyspark.sql import functions as F

from table_folders import data_dir
from nestkit.operators import graph
from nestkit.operators.ranking import consecutive_numbers, nearest_rank_percentiles
from nestkit.plans import tracker


def test_components_match_union_find(spark):
    folder = data_dir("sf0.01")
    issues = tracker._issues(spark, folder)
    keys = [r["key"] for r in issues.select("key").collect()]
    edges = [(r["key"], r["target_key"]) for r in tracker.issue_link_edges(spark, folder).collect()]
    parent = {k: k for k in keys}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        if a in parent and b in parent:
            ra, rb = find(a), find(b)
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for k in keys:
        groups.setdefault(find(k), []).append(k)
    want = {k: (min(g), len(g)) for g in groups.values() for k in g}
    got = {r["key"]: (r["cluster"], r["cluster_size"]) for r in tracker.linked_issue_clusters(spark, folder).collect()}
    assert got == want


def test_root_ancestors_with_chain_and_cycle(spark):
    rows = [("r", None), ("a", "r"), ("b", "a"), ("c", "b"), ("d", "c"), ("e", "d"), ("x", "y"), ("y", "x"), ("z", "x")]
    parents = spark.createDataFrame(rows, "key string, parent string")
    got = {r["key"]: (r["root"], r["depth"]) for r in graph.root_ancestors(parents).collect()}
    assert got["r"] == ("r", 0) and got["a"] == ("r", 1) and got["e"] == ("r", 5)
    assert got["x"] == (None, None) and got["z"] == (None, None)


def test_nearest_rank_percentiles(spark):
    rng = random.Random(7)
    rows = [("hot", rng.random()) for _ in range(3000)] + [("g%d" % (i % 5), rng.random()) for i in range(200)] + [("one", 4.0)]
    df = spark.createDataFrame(rows, "g string, v double").repartition(8)
    got = {r["g"]: (r["n"], r["p50"], r["p90"]) for r in nearest_rank_percentiles(df, ["g"], "v", {"p50": 0.5, "p90": 0.9}).collect()}
    for g in {r[0] for r in rows}:
        vals = sorted(v for k, v in rows if k == g)
        n = len(vals)
        assert got[g] == (n, vals[math.ceil(0.5 * n) - 1], vals[math.ceil(0.9 * n) - 1])


def test_consecutive_numbers(spark):
    df = spark.range(0, 5000).select((F.col("id") * 3 + 1).alias("seq")).repartition(7)
    got = sorted((r["seq"], r["k"]) for r in consecutive_numbers(df, "seq").collect())
    assert [k for _, k in got] == list(range(1, 5001))
