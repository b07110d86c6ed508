"""Blocking cycles, text search, backlogs and near names against plain calculations on small rows and the tables."""

import datetime as dt
import itertools
import math
import random
import re

import pytest
from pyspark.sql import functions as F

from compare import duckdb_rows, mismatch
from nestkit.operators.graph import cycle_sets
from nestkit.operators.issues import daily_backlog
from nestkit.operators.names import near_names
from nestkit.operators.text_search import each_word, search_index, text_words, write_index
from nestkit.plans import expected_sql as X, places, tracker
from table_folders import data_dir


def mutual_sets(nodes, edges):
    """Node, smallest node that it reaches and that reaches it, and how many there are."""
    after = {n: {b for a, b in edges if a == n and b in nodes} for n in nodes}
    reach = {}
    for n in nodes:
        seen, open_ = {n}, [n]
        while open_:
            new = after[open_.pop()] - seen
            seen |= new
            open_ += new
        reach[n] = seen
    sets = {n: [m for m in reach[n] if n in reach[m]] for n in nodes}
    return {(n, min(s), len(s)) for n, s in sets.items()}


def test_cycle_sets(spark):
    rng = random.Random(4)
    chain = [(f"c{i:02}", f"c{i + 1:02}") for i in range(7)]
    edges = chain + [("c07", "r0")] + [(f"r{i}", f"r{(i + 1) % 5}") for i in range(5)] + [("r3", "s0"), ("s0", "s1"), ("s1", "s0"), ("s1", "s1"), ("s1", "s0")]
    edges += [(f"n{rng.randrange(40):02}", f"n{rng.randrange(40):02}") for _ in range(50)] + [("a", "outside"), ("outside", "a"), ("lone", "lone"), (None, "a")]
    nodes = sorted({n for e in edges for n in e if n} - {"outside"} | {"unlinked"})
    found = cycle_sets(spark.createDataFrame([(n,) for n in nodes], "key string"), spark.createDataFrame(edges, "src string, dst string"))
    assert {tuple(r) for r in found.collect()} == mutual_sets(set(nodes), edges)


def test_issue_blocking_cycles(spark):
    folder = data_dir("sf0.01")
    nodes, edges = tracker._open_and_blocking(spark, folder)
    expected = mutual_sets({r[0] for r in nodes.collect()}, {tuple(r) for r in edges.collect()})
    assert {tuple(r) for r in tracker.issue_blocking_cycles(spark, folder).collect()} == expected


def ranked(texts, search, k):
    """Best texts of ``(id, text)`` rows, scored one by one."""
    listed = [(i, [w.lower() for w in re.findall(r"[^\W_]+", t or "")]) for i, t in texts]
    average = sum(len(w) for _, w in listed) / len(listed)
    scores = {}
    for word in {w.lower() for w in re.findall(r"[^\W_]+", search)}:
        n = sum(word in w for _, w in listed)
        for i, w in listed:
            if f := w.count(word):
                scores[i] = scores.get(i, 0) + math.log(1 + (len(listed) - n + 0.5) / (n + 0.5)) * 2.2 * f / (f + 0.3 + 0.9 * len(w) / average)
    return sorted(((-round(s, 6), i) for i, s in scores.items()))[:k]


def test_texts_are_split_before_words_become_rows(spark):
    words = each_word(spark.createDataFrame([(1, "a b a"), (2, "")], "n long, text string"), "n", text_words(F.col("text")))
    plan = words._jdf.queryExecution().executedPlan().toString()
    assert plan.index("Generate explode(words") < plan.index("regexp_extract_all")
    assert sorted(map(tuple, words.collect())) == [(1, 3, "a"), (1, 3, "a"), (1, 3, "b")]


def test_index_ranks_like_scoring_every_text(spark, scratch_dir):
    rng = random.Random(6)
    texts = [(i, " ".join(rng.choices(["login", "Timeout", "ÄRGER", "export-9", "the", "x_y"], [1, 2, 1, 1, 9, 2], k=rng.randint(0, 30)))) for i in range(400)]
    texts += [(1000, None), (1001, ""), (1002, "login " * 9000), (1003, texts[0][1]), (1004, texts[0][1])]
    df = spark.createDataFrame(texts, "n long, text string")
    write_index(df, f"{scratch_dir}/index", "n", ["text"], postings_per_file=3000)
    searches = ["login timeout login", "ärger", "the X", "unheard", "..."]
    found = search_index(spark, f"{scratch_dir}/index", searches, 20).orderBy("search", "rank").collect()
    for search in searches:
        rows, expected = [r for r in found if r["search"] == search], ranked(texts, search, 20)
        assert [r["id"] for r in rows] == [i for _, i in expected]
        assert [-r["score"] for r in rows] == pytest.approx([s for s, _ in expected])
        assert [r["rank"] for r in rows] == list(range(1, len(rows) + 1))


def test_issue_text_search(spark):
    folder = data_dir("sf0.01")
    issues = tracker._issues(spark, folder, "summary", "description").collect()
    texts = [(r["ord"], f"{r['summary'] or ''} {r['description'] or ''}") for r in issues]
    assert any(r["description"] for r in issues)
    keys = {r["key"]: r["ord"] for r in issues}
    found = tracker.issue_text_search(spark, folder).orderBy("search", "rank").collect()
    for search in tracker.TEXT_SEARCHES:
        rows, expected = [r for r in found if r["search"] == search], ranked(texts, search, 50)
        assert [keys[r["key"]] for r in rows] == [i for _, i in expected]
        assert [-r["score"] for r in rows] == pytest.approx([s for s, _ in expected])


def test_daily_backlog(spark):
    rng = random.Random(8)
    day = lambda n: dt.datetime(2031, 1, 1, 23) + dt.timedelta(days=n)
    rows = [(rng.choice(["A", "B", None]), day(rng.randrange(3, 30)), rng.choice([None, day(rng.randrange(40))]), rng.choice([None, 0.5, 3.0])) for _ in range(60)]
    found = daily_backlog(spark.createDataFrame(rows, "project_key string, created timestamp, resolved timestamp, story_points double")).collect()
    last = max(t for r in rows for t in r[1:3] if t).date()
    expected = set()
    for project in {r[0] for r in rows}:
        own = [(c.date(), r and r.date(), p or 0) for k, c, r, p in rows if k == project]
        today = min(c for c, _, _ in own)
        while today <= last:
            left = [p for c, r, p in own if c <= today and not (r and r <= today)]
            expected.add((project, today, sum(c == today for c, _, _ in own), sum(r == today for _, r, _ in own), len(left), sum(left)))
            today += dt.timedelta(days=1)
    assert {tuple(r) for r in found} == expected and len(found) == len(expected)


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_near_names(spark):
    rng = random.Random(9)
    names = ["", "a", "ab", "é", "ab" * 30, "𝒳yz"]
    for length in [3, 8, 14, 15, 16, 17, 18, 19, 20, 40]:
        for _ in range(4):
            name = "".join(rng.choices("abcé", k=length))
            names.append(name)
            for _ in range(rng.randint(1, 3)):
                at = rng.randrange(len(name))
                name = name[:at] + rng.choice(["", "x", "xy"]) + name[at + rng.randint(0, 1):]
                names.append(name)
    df = spark.createDataFrame([(n,) for n in names] + [(None,), ("a",)], "name string")
    found = near_names(df, df.withColumnRenamed("name", "candidate")).collect()
    expected = {(a, b, distance(a, b)) for a, b in itertools.product(set(names), repeat=2)}
    assert {tuple(r) for r in found} == {e for e in expected if 1 <= e[2] <= 2} and len(found) == len(set(found))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_capital_spelling_candidates(spark, scale):
    folder = data_dir(scale)
    expected = duckdb_rows(folder, X.CAPITAL_SPELLING_CANDIDATES, ["countries", "cities"])
    assert mismatch(places.capital_spelling_candidates(spark, folder).collect(), expected) is None
