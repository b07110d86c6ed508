"""Sprint strings, epics, hierarchy nodes and the export parser against a plain-Python parser."""

import json

import pytest
from pyspark.sql import functions as F

from table_folders import data_dir
from nestkit.operators import issues as iss
from nestkit.plans import tracker


def test_sprint_rule(spark):
    # Made-up sprint strings in the tracker's format.
    cases = [
        ("S@1[id=1,state=ACTIVE,name=W1,goal=]", ("W1", "ACTIVE", True)),
        ("S@2[state=CLOSED,name=a=b]", ("a", "CLOSED", True)),
        ("S@3[name=x,name=y,state=FUTURE]", ("y", "FUTURE", True)),
        ("state=ACTIVE,name=W12", ("W1", "ACTIVE", True)),
        ("S@4[state=ACTIVE,name=a,b]", (None, None, False)),
        ("S@5[]", (None, None, False)),
    ]
    df = spark.createDataFrame([(s,) for s, _ in cases], "s string")
    got = df.select(iss.parse_sprint(F.col("s")).alias("p")).collect()
    for (s, want), row in zip(cases, got):
        assert row["p"]["ok"] == want[2], s
        if want[2]:
            assert (row["p"]["name"], row["p"]["state"]) == want[:2], s


@pytest.fixture(scope="module")
def small_issues(spark):
    rows = [
        (0, "T-1", "E-1", None, ["api", "ui"], ["T-2", "T-99"]),
        (1, "T-2", None, None, [], []),
        (2, "T-3", None, None, ["ui"], ["T-4"]),
        (3, "T-4", "E-2", None, ["ui"], []),
        (4, "E-1", None, "Alpha", [], []),
        (5, "E-2", None, "Beta", [], []),
    ]
    df = spark.createDataFrame(
        rows, "ord bigint, key string, epic string, own_epic_name string, components array<string>, kids array<string>"
    )
    return df.select(
        "ord", "key", "epic", "own_epic_name", "components",
        F.coalesce(F.try_element_at("components", F.lit(1)), F.lit("NoComponent")).alias("main_component"),
        F.transform("kids", lambda k: F.struct(k.alias("key"), F.lit(None).cast("struct<summary:string,status:struct<name:string>>").alias("fields"))).alias("subtasks"),
        F.concat(F.lit("summary "), F.col("key")).alias("summary"),
    )


def test_epic_assignment(small_issues):
    got = {r["key"]: (r["epic"], r["epic_name"], r["inherited"]) for r in iss.assign_epics(small_issues).collect()}
    assert got["T-1"] == ("E-1", "Alpha", False)
    assert got["T-2"] == ("E-1", "Alpha", True)
    assert got["T-3"] == ("NoEpic", "NoEpic", False)
    assert got["T-4"] == ("NoEpic", "NoEpic", True)


def test_epic_first_nodes(small_issues):
    issues = iss.assign_epics(small_issues).filter(F.col("key").startswith("T-"))
    nodes = {(r["level"], r["id"]): r for r in iss.hierarchy_nodes(issues, ["epic", "component", "issue"]).collect()}
    assert set(nodes) == {
        (0, "E-1"), (0, "NoEpic"), (1, "E-1-api"), (1, "E-1-NoComponent"), (1, "NoEpic-ui"),
        (2, "E-1-api-T-1"), (2, "E-1-NoComponent-T-2"), (2, "NoEpic-ui-T-3"), (2, "NoEpic-ui-T-4"),
    }
    assert nodes[(0, "E-1")]["label"] == "Alpha" and nodes[(0, "E-1")]["parent"] == ""
    assert nodes[(2, "NoEpic-ui-T-4")]["text"] == "summary T-4" and nodes[(1, "NoEpic-ui")]["text"] is None


def _python_normalize(raw, catalog):
    current = {}
    for o, i, n in sorted(catalog):
        current[i] = n
    out = {}
    for o, key, fields in sorted(raw):
        try:
            d = json.loads(fields)
        except ValueError:
            continue
        if not isinstance(d, dict):
            continue
        named = {current[k]: v for k, v in d.items()}
        sprints = []
        ok = True
        for s in named.get("Sprint") or []:
            body = s[s.index("[") + 1:] if "[" in s else s
            body = body[:-1]
            kv = {}
            for part in body.split(","):
                if "=" not in part:
                    ok = False
                    break
                bits = part.split("=")
                kv[bits[0]] = bits[1]
            if not ok or "name" not in kv or "state" not in kv:
                ok = False
                break
            sprints.append((kv["name"], kv["state"]))
        if not ok:
            continue
        comps = [c["name"] for c in named.get("Components") or []]
        active = next((n for n, st in sprints if st == "ACTIVE"), "NoActiveSprint")
        sp = named.get("Story Points")
        out[key] = (o, named["Status"]["name"], int(named["Status"]["id"]), sp if sp is None else float(sp),
                    named.get("Epic Link"), comps[0] if comps else "NoComponent", active, len(sprints))
    return out


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_normalize_matches_python_parser(spark, scale):
    import duckdb

    folder = data_dir(scale)
    con = duckdb.connect()
    raw = con.execute(f"SELECT ord, key, fields FROM '{folder}/raw_issues.parquet'").fetchall()
    catalog = con.execute(f"SELECT ord, id, name FROM '{folder}/field_catalog.parquet'").fetchall()
    want = _python_normalize(raw, catalog)
    got = {
        r["key"]: (r["ord"], r["status_name"], r["status_id"], r["story_points"], r["epic"], r["main_component"],
                   r["active_sprint_name"], len(r["sprints"]))
        for r in tracker.issue_normalize(spark, folder).collect()
    }
    assert got == want


def test_unknown_field_id_fails(spark):
    # Made-up export row with a field id the catalogue does not list.
    raw = spark.createDataFrame([(0, "X-1", '{"summary": "s", "mystery_field": 1}')], "ord bigint, key string, fields string")
    catalog = spark.createDataFrame([(0, "summary", "Summary")], "ord bigint, id string, name string")
    with pytest.raises(Exception, match="mystery_field"):
        iss.normalize_issues(raw, catalog).collect()
