"""Issue-tracker exports turned into typed issues, edges, epics and searches.

The input is a table ``(ord, key, fields)`` where ``fields`` is the JSON
object an export holds per issue, keyed by field id, and ``ord`` is the
export order. A field catalogue ``(ord, id, name)`` maps field ids to display
names; the row with the largest ``ord`` of an id is current.

Everything is expressed with Spark's JSON and higher-order functions; no
Python runs per issue.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from nestkit.functions import utc_day

NO_EPIC = "NoEpic"
NO_COMPONENT = "NoComponent"
NO_ACTIVE_SPRINT = "NoActiveSprint"
DEFAULT_BASE_URL = "https://tracker.example.invalid"

# Display names of the fields the pipeline reads, by the role they play.
FIELDS = {
    "summary": "Summary",
    "description": "Description",
    "status": "Status",
    "resolved": "Resolved",
    "created": "Created",
    "issue_type": "Issue Type",
    "story_points": "Story Points",
    "project": "Project",
    "epic_link": "Epic Link",
    "epic_name": "Epic Name",
    "components": "Components",
    "sprint": "Sprint",
    "labels": "Labels",
    "subtasks": "Sub-tasks",
    "links": "Linked Issues",
}

TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSZ"

STATUS_SCHEMA = (
    "struct<id:string, name:string, "
    "statusCategory:struct<id:string, key:string, name:string, colorName:string>>"
)
SHORT_ISSUE_SCHEMA = "struct<key:string, fields:struct<summary:string, status:struct<name:string>>>"
LINK_SCHEMA = (
    f"struct<type:struct<name:string, inward:string, outward:string>, "
    f"inwardIssue:{SHORT_ISSUE_SCHEMA}, outwardIssue:{SHORT_ISSUE_SCHEMA}>"
)

BAD_JSON = "not an object"
BAD_SPRINT = "bad sprint"


# --- catalogue --------------------------------------------------------------

def current_catalog(catalog: DataFrame) -> DataFrame:
    """One row per field id with its current display name (largest ``ord``)."""
    return catalog.groupBy("id").agg(F.max_by("name", "ord").alias("name"))


def catalog_lookup(catalog: DataFrame) -> dict[str, str]:
    """Field ids and display names of the fields in :data:`FIELDS`, for building parse expressions."""
    used = current_catalog(catalog).filter(F.col("name").isin(*FIELDS.values()))
    return {r["id"]: r["name"] for r in used.collect()}


def _not_an_object(catalog: DataFrame) -> Column:
    """Whether a row's fields aren't a JSON object; fails, naming an id, where they hold one that the catalogue lacks."""
    known = catalog.agg(F.collect_set("id")).scalar()
    keys = F.json_object_keys("fields")
    unknown = F.array_min(F.array_except(keys, known))
    fail = F.raise_error(F.concat(F.lit("field id missing from the catalogue: "), unknown)).cast("boolean")
    return F.when(unknown.isNotNull(), fail).otherwise(keys.isNull())


def _ids_for(lookup: dict[str, str], display: str) -> list[str]:
    return sorted(i for i, n in lookup.items() if n == display)


# --- sprint strings -----------------------------------------------------------

def _sprint_parts(s: Column) -> Column:
    open_at = F.instr(s, "[")
    body = F.when(open_at > 0, s.substr(open_at + 1, F.length(s) + 1)).otherwise(s)
    trimmed = body.substr(F.lit(1), F.greatest(F.length(body) - 1, F.lit(0)))
    return F.split(trimmed, ",", -1)


def _key_value(p: Column) -> Column:
    rest = p.substr(F.instr(p, "=") + 1, F.length(p) + 1)
    return F.struct(
        (F.instr(p, "=") > 0).alias("has_eq"),
        F.substring_index(p, "=", 1).alias("k"),
        F.substring_index(rest, "=", 1).alias("v"),
    )


def _sprint_fields(kvs: Column) -> Column:
    name = F.try_element_at(F.filter(kvs, lambda x: x["k"] == F.lit("name")), F.lit(-1))["v"]
    state = F.try_element_at(F.filter(kvs, lambda x: x["k"] == F.lit("state")), F.lit(-1))["v"]
    ok = F.forall(kvs, lambda x: x["has_eq"]) & name.isNotNull() & state.isNotNull()
    return F.struct(name.alias("name"), state.alias("state"), ok.alias("ok"))


def parse_sprints(texts: Column) -> Column:
    """Parse an array of sprint strings into ``array<struct(name, state, ok)>``.

    Per string: take the text after the first ``[`` (all of it if none) and
    drop its last character; split on commas, then each part on ``=``: the
    key is the text before the first ``=`` and the value runs to the second
    ``=`` or the end. A repeated key's last value wins. ``ok`` is false when
    a part has no ``=`` or the name or state is missing.

    The steps are separate ``transform`` passes so that every intermediate
    array is bound to a lambda variable once, keeping the expression small.
    """
    parts = F.transform(texts, _sprint_parts)
    kvs = F.transform(parts, lambda ps: F.transform(ps, _key_value))
    return F.transform(kvs, _sprint_fields)


def parse_sprint(s: Column) -> Column:
    """:func:`parse_sprints` for a single string."""
    return F.element_at(parse_sprints(F.array(s)), 1)


# --- parsing ------------------------------------------------------------------

def _field_text(parsed: Column, lookup: dict[str, str], role: str) -> Column:
    ids = _ids_for(lookup, FIELDS[role])
    if not ids:
        return F.lit(None).cast("string")
    values = [parsed.getField(i) for i in ids]
    return values[0] if len(values) == 1 else F.coalesce(*values)


def _time(text: Column) -> Column:
    wrong = F.raise_error(F.concat(F.lit("unexpected time format: "), text)).cast("timestamp")
    known = F.try_to_timestamp(text, F.lit(TIMESTAMP_FORMAT))
    return F.when(text.isNotNull() & ~F.col("_bad_json"), F.coalesce(known, wrong))


def parse_issues(raw: DataFrame, catalog: DataFrame, base_url: str = DEFAULT_BASE_URL) -> DataFrame:
    """Every export row parsed, with ``bad_reason`` set on rows that do not parse.

    Fails, naming the id, when a well-formed row holds a field id that the
    catalogue does not know, and when a time has an unexpected format. Only the
    fields the pipeline uses are decoded; nested values are decoded from their
    JSON text on demand.
    """
    lookup = catalog_lookup(catalog)
    text_schema = T.StructType([T.StructField(i, T.StringType()) for i in sorted(lookup)])
    p = F.col("_p")
    step = raw.select(
        "ord",
        "key",
        _not_an_object(catalog).alias("_bad_json"),
        F.from_json(F.col("fields"), text_schema).alias("_p"),
    )
    txt = {role: _field_text(p, lookup, role) for role in FIELDS}
    status = F.from_json(txt["status"], STATUS_SCHEMA)
    itype = F.from_json(txt["issue_type"], "struct<name:string, subtask:boolean>")
    project = F.from_json(txt["project"], "struct<key:string, name:string>")
    components = F.from_json(txt["components"], "array<struct<name:string>>")
    sprint_texts = F.from_json(txt["sprint"], "array<string>")
    sprints = parse_sprints(F.coalesce(sprint_texts, F.array().cast("array<string>")))

    step = step.select(
        "ord",
        "key",
        "_bad_json",
        txt["summary"].alias("summary"),
        txt["description"].alias("description"),
        status.alias("_status"),
        _time(txt["resolved"]).alias("resolved"),
        _time(txt["created"]).alias("created"),
        itype.alias("_type"),
        txt["story_points"].try_cast("double").alias("story_points"),
        project.alias("_project"),
        txt["epic_link"].alias("epic"),
        txt["epic_name"].alias("own_epic_name"),
        F.transform(components, lambda c: c["name"]).alias("components"),
        sprints.alias("_sprints"),
        F.coalesce(F.from_json(txt["labels"], "array<string>"), F.array().cast("array<string>")).alias("labels"),
        F.from_json(txt["subtasks"], f"array<{SHORT_ISSUE_SCHEMA}>").alias("subtasks"),
        F.from_json(txt["links"], "array<string>").alias("_links"),
    )
    active = F.try_element_at(F.filter("_sprints", lambda s: s["state"] == F.lit("ACTIVE")), F.lit(1))["name"]
    return step.select(
        "ord",
        "key",
        F.when(F.col("_bad_json"), F.lit(BAD_JSON))
        .when(~F.forall("_sprints", lambda s: s["ok"]), F.lit(BAD_SPRINT))
        .alias("bad_reason"),
        "summary",
        "description",
        F.col("_status.id").try_cast("bigint").alias("status_id"),
        F.col("_status.name").alias("status_name"),
        F.col("_status.statusCategory.id").try_cast("bigint").alias("category_id"),
        F.col("_status.statusCategory.key").alias("category_key"),
        F.col("_status.statusCategory.name").alias("category_name"),
        F.col("_status.statusCategory.colorName").alias("category_color"),
        "resolved",
        "created",
        F.col("_type.name").alias("type_name"),
        F.col("_type.subtask").alias("is_subtask"),
        "story_points",
        F.col("_project.key").alias("project_key"),
        F.col("_project.name").alias("project_name"),
        "epic",
        "own_epic_name",
        "components",
        F.transform("_sprints", lambda s: F.struct(s["name"].alias("name"), s["state"].alias("state"))).alias("sprints"),
        "labels",
        F.concat(F.lit(base_url.rstrip("/") + "/browse/"), F.col("key")).alias("url"),
        F.coalesce(active, F.lit(NO_ACTIVE_SPRINT)).alias("active_sprint_name"),
        F.coalesce(F.try_element_at("components", F.lit(1)), F.lit(NO_COMPONENT)).alias("main_component"),
        "subtasks",
        F.col("_links").alias("links"),
    )


NORMALIZED_COLUMNS = [
    "ord", "key", "summary", "status_id", "status_name", "category_id", "category_key",
    "category_name", "category_color", "resolved", "type_name", "is_subtask", "story_points",
    "project_key", "project_name", "epic", "own_epic_name", "components", "sprints", "labels",
    "url", "active_sprint_name", "main_component",
]


def quarantine(parsed: DataFrame) -> DataFrame:
    """Rows that do not parse: ``ord, key, reason``."""
    return parsed.filter(F.col("bad_reason").isNotNull()).select("ord", "key", F.col("bad_reason").alias("reason"))


def latest_good(parsed: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Good rows only, one per key: the one with the largest ``ord``.

    ``columns`` names what to keep beside ``ord`` and ``key``; the rest is not parsed.

    A struct ``max_by`` aggregates partially before the shuffle, so an issue
    exported many times costs one partial row per partition.
    """
    good = parsed.filter(F.col("bad_reason").isNull()).drop("bad_reason")
    if columns is not None:
        good = good.select("ord", "key", *columns)
    cols = [c for c in good.columns if c != "key"]
    latest = good.groupBy("key").agg(F.max_by(F.struct(*cols), F.col("ord")).alias("_r"))
    return latest.select("key", "_r.*").select(*good.columns)


def issues_from_export(
    raw: DataFrame, catalog: DataFrame, base_url: str = DEFAULT_BASE_URL, columns: list[str] | None = None
) -> DataFrame:
    """Typed issues (good rows, latest ``ord`` per key) with their edge arrays, or ``columns`` only."""
    return latest_good(parse_issues(raw, catalog, base_url), columns)


def normalize_issues(raw: DataFrame, catalog: DataFrame, base_url: str = DEFAULT_BASE_URL) -> DataFrame:
    """One typed row per issue with the columns of :data:`NORMALIZED_COLUMNS`."""
    return issues_from_export(raw, catalog, base_url).select(*NORMALIZED_COLUMNS)


# --- edges --------------------------------------------------------------------

def subtask_edges(issues: DataFrame) -> DataFrame:
    """Parent-to-child edges as written in each parent's Sub-tasks list."""
    e = issues.select(F.col("key").alias("parent_key"), F.posexplode("subtasks").alias("pos", "_c"))
    return e.select(
        "parent_key",
        F.col("pos").cast("int"),
        F.col("_c.key").alias("child_key"),
        F.col("_c.fields.summary").alias("child_summary"),
        F.col("_c.fields.status.name").alias("child_status"),
    )


def link_edges(issues: DataFrame) -> DataFrame:
    """Typed, directed link edges; ``inward`` when the element has ``inwardIssue``."""
    e = issues.select("key", F.posexplode("links").alias("pos", "_t"))
    inward = F.array_contains(F.json_object_keys(F.col("_t")), "inwardIssue")
    link = F.from_json(F.col("_t"), LINK_SCHEMA)
    e = e.select("key", "pos", F.coalesce(inward, F.lit(False)).alias("_in"), link.alias("_l"))
    target = F.when(F.col("_in"), F.col("_l.inwardIssue")).otherwise(F.col("_l.outwardIssue"))
    return e.select(
        "key",
        F.col("pos").cast("int"),
        F.col("_l.type.name").alias("link_type"),
        F.when(F.col("_in"), F.lit("inward")).otherwise(F.lit("outward")).alias("direction"),
        F.when(F.col("_in"), F.col("_l.type.inward")).otherwise(F.col("_l.type.outward")).alias("description"),
        target["key"].alias("target_key"),
        target["fields"]["summary"].alias("target_summary"),
        target["fields"]["status"]["name"].alias("target_status"),
    )


def sprint_memberships(issues: DataFrame) -> DataFrame:
    """One row per issue and sprint string: ``key, pos, name, state``."""
    e = issues.select("key", F.posexplode("sprints").alias("pos", "_s"))
    return e.select("key", F.col("pos").cast("int"), F.col("_s.name").alias("name"), F.col("_s.state").alias("state"))


# --- epics --------------------------------------------------------------------

def name_epics(issues: DataFrame, export: DataFrame) -> DataFrame:
    """Step 1: ``epic`` and ``epic_name`` from each issue's Epic Link.

    Without a link both become ``NoEpic``; otherwise the name is the Epic
    Name of the issue in ``export`` with that key, NULL when that issue is
    absent or unnamed. ``export`` holds one row per key.
    """
    names = export.filter(F.col("own_epic_name").isNotNull()).select(
        F.col("key").alias("_epic_key"), F.col("own_epic_name").alias("_epic_name")
    )
    # Issues without an epic get a key of their own that matches nothing, so they don't meet in one task.
    link = F.coalesce(issues["epic"], F.concat(F.lit("\0"), issues["key"]))
    joined = issues.join(names, link == names["_epic_key"], "left")
    return joined.withColumn(
        "epic_name", F.when(F.col("epic").isNull(), F.lit(NO_EPIC)).otherwise(F.col("_epic_name"))
    ).withColumn("epic", F.coalesce(F.col("epic"), F.lit(NO_EPIC))).drop("_epic_key", "_epic_name")


def inherit_parent_epic(named: DataFrame) -> DataFrame:
    """Step 2, one hop: a listed sub-task takes its parent's step-1 epic.

    Parent and child must both be present; with several parents the one with
    the largest ``ord`` wins, and even ``NoEpic`` overwrites. Adds
    ``inherited``.
    """
    parents = named.select(
        F.col("key").alias("_parent"),
        F.col("ord").alias("_parent_ord"),
        F.col("epic").alias("_pe"),
        F.col("epic_name").alias("_pn"),
        F.explode(F.transform("subtasks", lambda s: s["key"])).alias("_child"),
    )
    present = named.select(F.col("key").alias("_child"))
    edges = parents.filter("_child != _parent").join(present, "_child", "left_semi")
    best = edges.groupBy("_child").agg(
        F.max_by(F.struct(F.col("_pe").alias("e"), F.col("_pn").alias("n")), F.col("_parent_ord")).alias("_best")
    )
    out = named.join(best, named["key"] == best["_child"], "left")
    inherited = F.col("_child").isNotNull()
    return (
        out.withColumn("epic", F.when(inherited, F.col("_best.e")).otherwise(F.col("epic")))
        .withColumn("epic_name", F.when(inherited, F.col("_best.n")).otherwise(F.col("epic_name")))
        .withColumn("inherited", inherited)
        .drop("_child", "_best")
    )


def assign_epics(issues: DataFrame) -> DataFrame:
    """Both steps over one set of issues (names come from the same set)."""
    return inherit_parent_epic(name_epics(issues, issues))


# --- search -------------------------------------------------------------------

def search_issues(
    issues: DataFrame,
    project: str | None = None,
    component: str | None = None,
    sprint: str | None = None,
    epic: str | None = None,
    only_active: bool = False,
    max_results: int | None = 50,
) -> DataFrame:
    """AND the given conditions, keep the first ``max_results`` by ``ord``, then name epics.

    ``only_active`` means unresolved. Epic names come from all of
    ``issues``; sub-task inheritance applies only among the kept issues.
    """
    cond = F.lit(True)
    if project is not None:
        cond &= (F.col("project_key") == project) | (F.col("project_name") == project)
    if component is not None:
        cond &= F.array_contains("components", component)
    if only_active:
        cond &= F.col("resolved").isNull()
    if sprint is not None:
        cond &= F.exists("sprints", lambda s: s["name"] == F.lit(sprint))
    candidates = issues
    if epic is not None:
        epic_names = issues.filter(F.col("own_epic_name").isNotNull()).select(
            F.col("key").alias("_ek"), F.col("own_epic_name").alias("_en")
        )
        candidates = candidates.join(epic_names, candidates["epic"] == epic_names["_ek"], "left")
        cond &= (F.col("epic") == epic) | (F.col("_en") == epic)
    matched = candidates.filter(cond).select(*issues.columns)
    if max_results is not None:
        matched = matched.orderBy("ord").limit(max_results)
    return inherit_parent_epic(name_epics(matched, issues))


def get_issues(issues: DataFrame, keys: DataFrame, key_col: str = "key") -> DataFrame:
    """Full issues for the requested keys, with step-1 epic names and no inheritance."""
    wanted = keys.select(F.col(key_col).alias("_want"))
    found = issues.join(wanted, issues["key"] == wanted["_want"], "left_semi")
    return name_epics(found, issues)


# --- reports ------------------------------------------------------------------

def issue_table(assigned: DataFrame) -> DataFrame:
    """The report table, in export order."""
    return assigned.select(
        "ord",
        "key",
        "summary",
        F.col("status_name").alias("status"),
        "story_points",
        F.col("epic_name").alias("epic"),
        F.col("main_component").alias("component"),
        F.col("active_sprint_name").alias("sprint"),
    ).orderBy("ord")


def hierarchy_nodes(assigned: DataFrame, levels: list[str], sep: str = "-") -> DataFrame:
    """Distinct treemap nodes for a path of levels (``epic``, ``component``, ``issue``).

    Level n's id joins the first n+1 parts with ``sep`` and its parent is the
    previous level's id (empty at level 0). Per level, rows with one id form
    one node and the issue with the smallest ``ord`` gives parent, label and
    text; only the last level carries text (the summary).
    """
    part_id = {"epic": F.col("epic"), "component": F.col("main_component"), "issue": F.col("key")}
    part_label = {"epic": F.col("epic_name"), "component": F.col("main_component"), "issue": F.col("key")}
    ids = [part_id[l] for l in levels]
    nodes = []
    for n, level in enumerate(levels):
        node_id = F.concat_ws(sep, *ids[: n + 1])
        parent = F.concat_ws(sep, *ids[:n]) if n > 0 else F.lit("")
        text = F.col("summary") if n == len(levels) - 1 else F.lit(None).cast("string")
        nodes.append(
            F.struct(
                F.lit(n).alias("level"),
                node_id.alias("id"),
                parent.alias("parent"),
                part_label[level].alias("label"),
                text.alias("text"),
            )
        )
    # Level ids must be non-NULL: a NULL part would silently shorten a path.
    guard = F.when(
        F.exists(F.array(*ids), lambda x: x.isNull()), F.raise_error(F.lit("hierarchy level id is NULL"))
    ).otherwise(F.lit(True))
    exploded = assigned.filter(guard.cast("boolean")).select("ord", F.explode(F.array(*nodes)).alias("_n"))
    first = F.struct(
        F.col("_n.parent").alias("parent"), F.col("_n.label").alias("label"), F.col("_n.text").alias("text")
    )
    grouped = exploded.groupBy(F.col("_n.level").alias("level"), F.col("_n.id").alias("id")).agg(
        F.min_by(first, F.col("ord")).alias("_first"), F.min("ord").alias("first_ord")
    )
    return grouped.select(
        F.col("level").cast("int"),
        "id",
        F.col("_first.parent").alias("parent"),
        F.col("_first.label").alias("label"),
        F.col("_first.text").alias("text"),
        F.lit(1.0).alias("value"),
        "first_ord",
    )


def daily_backlog(issues: DataFrame) -> DataFrame:
    """Created, resolved and open issues of each project, and their open points, for every UTC day.

    Days run from the project's first issue to the last event of any project. An
    issue counts as open from its creation to the day before it is resolved. Events
    are summed per day first, so running totals go over days, not issues.
    """
    dated = issues.select("project_key", "story_points", utc_day("created").alias("created_on"), utc_day("resolved").alias("resolved_on"))
    opens = F.coalesce(F.col("resolved_on") > F.col("created_on"), F.lit(True)).cast("long")
    points = F.coalesce("story_points", F.lit(0.0)) * opens
    created = F.struct(F.col("created_on").alias("day"), F.lit(1).alias("created"), F.lit(0).alias("resolved"), opens.alias("open"), points.alias("points"))
    resolved = F.struct(F.col("resolved_on").alias("day"), F.lit(0).alias("created"), F.lit(1).alias("resolved"), (-opens).alias("open"), (-points).alias("points"))
    events = dated.select("project_key", F.explode(F.array(created, resolved)).alias("e")).select("project_key", "e.*").filter("day IS NOT NULL")
    totals = events.groupBy("project_key", "day").agg(*[F.sum(c).alias(c) for c in ("created", "resolved", "open", "points")])

    last = dated.agg(F.greatest(F.max("created_on"), F.max("resolved_on"))).scalar()
    days = dated.groupBy("project_key").agg(F.min("created_on").alias("first")).select("project_key", F.explode(F.sequence("first", last)).alias("day"))
    series = Window.partitionBy("project_key").orderBy("day")
    known = days.alias("d").join(totals.alias("t"), F.col("d.project_key").eqNullSafe(F.col("t.project_key")) & (F.col("d.day") == F.col("t.day")), "left")
    known = known.select("d.project_key", "d.day", *[F.coalesce(f"t.{c}", F.lit(0)).alias(c) for c in ("created", "resolved", "open", "points")])
    return known.select(
        "project_key", "day", "created", "resolved",
        F.sum("open").over(series).alias("open_issues"),
        F.round(F.sum("points").over(series), 6).alias("open_points"),
    )


def resolve_board_ids(names: DataFrame, boards: DataFrame, name_col: str = "name") -> DataFrame:
    """Id of the first board (smallest ``ord``) with each exact name; NULL when none."""
    first = boards.groupBy(F.col("name").alias("_bn")).agg(F.min_by("id", "ord").alias("id"))
    return names.join(first, names[name_col] == first["_bn"], "left").select(F.col(name_col).alias("name"), "id")

