"""Issue reports over a small export with hand-computed results."""

import json
import random

import pytest

from nestkit.operators import graph
from nestkit.plans import tracker

NAMES = ["Summary", "Status", "Resolved", "Created", "Issue Type", "Story Points", "Project", "Epic Link", "Epic Name",
         "Components", "Sprint", "Labels", "Sub-tasks", "Linked Issues"]
DONE = "2031-02-01T10:00:00.000+0000"


def issue(summary, category="new", **fields):
    # Made-up issue in the shape of a tracker export.
    status = {"id": "1", "name": category.title(), "statusCategory": {"id": 2, "key": category, "name": category, "colorName": "grey"}}
    values = {"Summary": summary, "Status": status, "Project": {"key": "P", "name": "Project"}, **fields}
    return json.dumps({f"f{NAMES.index(n)}": v for n, v in values.items()})


def sprint(name, state="ACTIVE"):
    return f"S@1[id=1,state={state},name={name}]"


def blocked_by(key):
    return {"type": {"name": "Blocks", "inward": "is blocked by", "outward": "blocks"},
            "inwardIssue": {"key": key, "fields": {"summary": "s", "status": {"name": "New"}}}}


EXPORT = [
    ("P-1", issue("epic", **{"Epic Name": "Alpha"})),
    ("P-2", issue("old")),
    ("P-2", issue("parent", **{"Epic Link": "P-1", "Components": [{"name": "api"}, {"name": "ui"}], "Story Points": 2,
                               "Sprint": [sprint("W1", "CLOSED"), sprint("W2")], "Labels": ["a", "A", "a"],
                               "Sub-tasks": [{"key": "P-3", "fields": {"summary": "child", "status": {"name": "New"}}}, {"key": "P-9"}]})),
    ("P-3", issue("child", "done", **{"Resolved": DONE, "Story Points": 0.5, "Sprint": [sprint("W2")], "Labels": ["a"],
                                      "Components": [{"name": "api"}], "Linked Issues": [blocked_by("P-2")]})),
    ("P-4", issue("free", **{"Linked Issues": [blocked_by("P-2"), blocked_by("P-3"), blocked_by("P-4")]})),
    ("P-5", issue("comma", **{"Sprint": [sprint("a,b")]})),
    ("P-6", '{"f0": "cut'),
    ("P-7", "[1]"),
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("export"))
    rows = [(i, key, fields) for i, (key, fields) in enumerate(EXPORT)]
    spark.createDataFrame(rows, "ord bigint, key string, fields string").write.parquet(f"{path}/raw_issues.parquet")
    names = [(i, f"f{i}", n) for i, n in enumerate(NAMES)]
    spark.createDataFrame(names, "ord bigint, id string, name string").write.parquet(f"{path}/field_catalog.parquet")
    return path


CASES = {
    tracker.issue_quarantine: [(5, "P-5", "bad sprint"), (6, "P-6", "not an object"), (7, "P-7", "not an object")],
    tracker.issue_sprint_memberships: [("P-2", 0, "W1", "CLOSED"), ("P-2", 1, "W2", "ACTIVE"), ("P-3", 0, "W2", "ACTIVE")],
    tracker.issue_subtask_edges: [("P-2", 0, "P-3", "child", "New"), ("P-2", 1, "P-9", None, None)],
    tracker.issue_link_edges: [
        ("P-3", 0, "Blocks", "inward", "is blocked by", "P-2", "s", "New"),
        ("P-4", 0, "Blocks", "inward", "is blocked by", "P-2", "s", "New"),
        ("P-4", 1, "Blocks", "inward", "is blocked by", "P-3", "s", "New"),
        ("P-4", 2, "Blocks", "inward", "is blocked by", "P-4", "s", "New"),
    ],
    tracker.issue_unblock_order: [("P-1", 0, 0), ("P-2", 0, 0), ("P-4", 1, 1)],
    tracker.sprint_velocity: [("W1", 1, 2.0, 0, 0.0), ("W2", 2, 2.5, 1, 0.5)],
    tracker.epic_progress: [("NoEpic", "NoEpic", 2, 0, 0.0, 0.0), ("P-1", "Alpha", 2, 1, 2.5, 0.5)],
    tracker.component_open_workload: [("P", "NoComponent", 2, 0.0), ("P", "api", 1, 2.0), ("P", "ui", 1, 2.0)],
    tracker.label_counts: [("P", "A", 1), ("P", "a", 2)],
    tracker.status_category_cube: [
        ("P", "done", False, False, 1), ("P", "new", False, False, 3), ("P", None, False, True, 4),
        (None, "done", True, False, 1), (None, "new", True, False, 3), (None, None, True, True, 4),
    ],
    tracker.issues_by_key: [("P-3", 3, "child", "Done", "NoEpic", "NoEpic")],
    tracker.issue_report_table: [
        (0, "P-1", "epic", "New", None, "NoEpic", "NoComponent", "NoActiveSprint"),
        (2, "P-2", "parent", "New", 2.0, "Alpha", "api", "W2"),
        (3, "P-3", "child", "Done", 0.5, "Alpha", "api", "W2"),
        (4, "P-4", "free", "New", None, "NoEpic", "NoComponent", "NoActiveSprint"),
    ],
}


@pytest.mark.parametrize("query", CASES, ids=lambda q: q.__name__)
def test_report(spark, folder, query):
    assert sorted(map(tuple, query(spark, folder).collect()), key=repr) == sorted(CASES[query], key=repr)


def test_search_conditions(spark, folder):
    def keys(**conditions):
        given = {"project": None, "component": None, "only_active": False} | conditions
        return [r["key"] for r in tracker.issue_search(spark, folder, **given).orderBy("ord").collect()]

    assert keys(project="Project", component="api") == ["P-2", "P-3"]
    assert keys(component="api", only_active=True) == ["P-2"]
    assert keys(sprint="W1") == ["P-2"]
    assert keys(epic="Alpha") == keys(epic="P-1") == ["P-2"]
    assert keys(max_results=2) == ["P-1", "P-2"]


def test_waves_equal_plain_peeling(spark):
    rng = random.Random(5)
    nodes = [f"n{i:02}" for i in range(40)]
    # A chain, random blockers, a cycle of two, repeats, a self link and an unknown node.
    pairs = [(nodes[i], nodes[i + 1]) for i in range(6)] + [tuple(rng.sample(nodes[:30], 2)) for _ in range(15)]
    pairs = [(a, b) if a < b else (b, a) for a, b in pairs] + [("n35", "n36"), ("n36", "n35"), ("n36", "n37"), ("n38", "n38"), ("x", "n39")]
    blockers = {n: {a for a, b in pairs if b == n and a != b and a in nodes} for n in nodes}
    waves = {}
    while True:
        free = [n for n in nodes if n not in waves and all(b in waves for b in blockers[n])]
        if not free:
            break
        waves |= {n: max((waves[b] + 1 for b in blockers[n]), default=0) for n in free}
    found = graph.unblock_waves(
        spark.createDataFrame([(n,) for n in nodes], "key string"),
        spark.createDataFrame(pairs + pairs[:4], "blocker string, blocked string"),
    )
    assert {r["key"]: (r["open_blockers"], r["wave"]) for r in found.collect()} == {
        n: (len(blockers[n]), waves.get(n)) for n in nodes
    }
