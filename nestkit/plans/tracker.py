"""Queries and jobs over issue-tracker exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nestkit.operators import graph, issues as iss
from nestkit.operators.ranking import nearest_rank_percentiles
from nestkit.operators.text_search import search_index, write_index
from nestkit.session import scratch_path, written
from nestkit.sources import read_table, write_table


def _export(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, folder, "raw_issues"), read_table(spark, folder, "field_catalog")


def _issues(spark: SparkSession, folder: str, *columns: str) -> DataFrame:
    """Issues of the export in ``folder`` (good rows, latest ``ord`` per key) with ``columns`` only."""
    return iss.issues_from_export(*_export(spark, folder), columns=list(columns))


def _stored_issues(spark: SparkSession, folder: str, *columns: str) -> DataFrame:
    """:func:`_issues` written once, for queries that join issues with each other."""
    return written(_issues(spark, folder, *columns), "issues")


def _issues_with_epics(spark: SparkSession, folder: str, *columns: str) -> DataFrame:
    return iss.assign_epics(_stored_issues(spark, folder, "epic", "own_epic_name", "subtasks", *columns))


def field_catalog_current(spark: SparkSession, folder: str) -> DataFrame:
    return iss.current_catalog(read_table(spark, folder, "field_catalog"))


def run_field_catalog(spark: SparkSession, input_folder: str, output_path: str) -> None:
    """Write the current catalogue as a table other jobs read."""
    write_table(field_catalog_current(spark, input_folder), output_path)


def issue_normalize(spark: SparkSession, folder: str) -> DataFrame:
    columns = [c for c in iss.NORMALIZED_COLUMNS if c not in ("ord", "key")]
    return _issues(spark, folder, *columns)


def issue_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Export rows that do not parse, each with the reason."""
    return iss.quarantine(iss.parse_issues(*_export(spark, folder)))


def run_issue_normalize(spark: SparkSession, input_folder: str, output_folder: str) -> None:
    """The issue job: write issues, sub-task edges, link edges and quarantined rows.

    Every output is replaced, so a rerun over the same export never
    duplicates rows. The parsed export is written once and all four
    tables are written from it.
    """
    parsed = written(iss.parse_issues(*_export(spark, input_folder)), "issues")
    issues = iss.latest_good(parsed)
    out = output_folder.rstrip("/")
    write_table(issues.select(*iss.NORMALIZED_COLUMNS), f"{out}/issues")
    write_table(iss.subtask_edges(issues), f"{out}/subtask_edges")
    write_table(iss.link_edges(issues), f"{out}/link_edges")
    write_table(iss.quarantine(parsed), f"{out}/quarantine")


def issue_epic_assignment(spark: SparkSession, folder: str) -> DataFrame:
    return _issues_with_epics(spark, folder).select("key", "epic", "epic_name", "inherited")


def issue_search(
    spark: SparkSession,
    folder: str,
    project: str | None = "ORB",
    component: str | None = "api",
    sprint: str | None = None,
    epic: str | None = None,
    only_active: bool = True,
    max_results: int | None = 50,
) -> DataFrame:
    issues = _stored_issues(
        spark, folder, "summary", "status_name", "resolved", "project_key", "project_name", "epic", "own_epic_name",
        "components", "sprints", "subtasks", "main_component", "active_sprint_name",
    )
    found = iss.search_issues(issues, project, component, sprint, epic, only_active, max_results)
    return found.select("ord", "key", "summary", "status_name", "epic", "epic_name", "main_component", "active_sprint_name")


def issue_report_table(spark: SparkSession, folder: str) -> DataFrame:
    return iss.issue_table(_issues_with_epics(
        spark, folder, "summary", "status_name", "story_points", "main_component", "active_sprint_name"
    ))


def run_issue_report_table(spark: SparkSession, input_folder: str, output_path: str) -> None:
    """The report job: write the report table for display."""
    write_table(issue_report_table(spark, input_folder), output_path)


EPIC_FIRST = ["epic", "component", "issue"]
COMPONENT_FIRST = ["component", "epic", "issue"]


def _treemap(spark: SparkSession, folder: str, levels: list[str]) -> DataFrame:
    return iss.hierarchy_nodes(_issues_with_epics(spark, folder, "summary", "main_component"), levels)


def issue_treemap_epic_first(spark: SparkSession, folder: str) -> DataFrame:
    return _treemap(spark, folder, EPIC_FIRST)


def issue_treemap_component_first(spark: SparkSession, folder: str) -> DataFrame:
    return _treemap(spark, folder, COMPONENT_FIRST)


def run_issue_treemap(spark: SparkSession, input_folder: str, output_path: str, preset: str = "epic_first") -> None:
    """The hierarchy job: write the node table for the chart."""
    levels = EPIC_FIRST if preset == "epic_first" else COMPONENT_FIRST
    write_table(_treemap(spark, input_folder, levels), output_path)


def issues_by_key(spark: SparkSession, folder: str) -> DataFrame:
    """Full issues for every key listed in any issue's Sub-tasks."""
    issues = _stored_issues(spark, folder, "summary", "status_name", "epic", "own_epic_name", "subtasks")
    keys = iss.subtask_edges(issues).select(F.col("child_key").alias("key")).distinct()
    found = iss.get_issues(issues, keys)
    return found.select("key", "ord", "summary", "status_name", "epic", "epic_name")


def board_ids_by_name(spark: SparkSession, folder: str, extra_names=("No Such Board",)) -> DataFrame:
    boards = read_table(spark, folder, "boards")
    extra = spark.createDataFrame([(n,) for n in extra_names], "name string")
    names = boards.select("name").unionByName(extra).distinct()
    return iss.resolve_board_ids(names, boards)


def issue_sprint_memberships(spark: SparkSession, folder: str) -> DataFrame:
    return iss.sprint_memberships(_issues(spark, folder, "sprints"))


def issue_link_edges(spark: SparkSession, folder: str) -> DataFrame:
    return iss.link_edges(_issues(spark, folder, "links"))


def issue_subtask_edges(spark: SparkSession, folder: str) -> DataFrame:
    return iss.subtask_edges(_issues(spark, folder, "subtasks"))


def sprint_velocity(spark: SparkSession, folder: str) -> DataFrame:
    """Issues and story points committed and resolved per sprint name."""
    issues = _issues(spark, folder, "sprints", "story_points", "resolved")
    per_issue = issues.select(
        F.explode(F.array_distinct(F.transform("sprints", lambda s: s["name"]))).alias("sprint"),
        "story_points",
        "resolved",
    )
    done = F.col("resolved").isNotNull()
    return per_issue.groupBy("sprint").agg(
        F.count(F.lit(1)).alias("issues"),
        F.coalesce(F.sum("story_points"), F.lit(0.0)).alias("points"),
        F.count(F.when(done, F.lit(1))).alias("resolved_issues"),
        F.coalesce(F.sum(F.when(done, F.col("story_points"))), F.lit(0.0)).alias("resolved_points"),
    )


def epic_progress(spark: SparkSession, folder: str) -> DataFrame:
    assigned = _issues_with_epics(spark, folder, "story_points", "resolved")
    done = F.col("resolved").isNotNull()
    return assigned.groupBy("epic").agg(
        F.max("epic_name").alias("epic_name"),
        F.count(F.lit(1)).alias("issues"),
        F.count(F.when(done, F.lit(1))).alias("resolved_issues"),
        F.coalesce(F.sum("story_points"), F.lit(0.0)).alias("points"),
        F.coalesce(F.sum(F.when(done, F.col("story_points"))), F.lit(0.0)).alias("resolved_points"),
    )


def component_open_workload(spark: SparkSession, folder: str) -> DataFrame:
    open_issues = _issues(spark, folder, "project_key", "components", "story_points", "resolved").filter("resolved IS NULL")
    comps = F.array_distinct(F.col("components"))
    listed = F.when(F.size(comps) > 0, comps).otherwise(F.array(F.lit(iss.NO_COMPONENT)))
    per = open_issues.select("project_key", F.explode(listed).alias("component"), "story_points")
    return per.groupBy("project_key", "component").agg(
        F.count(F.lit(1)).alias("open_issues"),
        F.coalesce(F.sum("story_points"), F.lit(0.0)).alias("open_points"),
    )


def label_counts(spark: SparkSession, folder: str) -> DataFrame:
    per = _issues(spark, folder, "project_key", "labels").select("project_key", F.explode(F.array_distinct("labels")).alias("label"))
    return per.groupBy("project_key", "label").agg(F.count(F.lit(1)).alias("issues"))


def issue_cycle_time(spark: SparkSession, folder: str) -> DataFrame:
    """Median and 90th percentile hours from creation to resolution, per project."""
    issues = _issues(spark, folder, "project_key", "created", "resolved").filter(F.col("created").isNotNull() & F.col("resolved").isNotNull())
    seconds = F.unix_micros("resolved") - F.unix_micros("created")
    hours = issues.select("project_key", (seconds.cast("double") / F.lit(3_600_000_000.0)).alias("hours"))
    pct = nearest_rank_percentiles(hours, ["project_key"], "hours", {"median_hours": 0.5, "p90_hours": 0.9})
    return pct.select("project_key", F.col("n").alias("resolved_issues"), "median_hours", "p90_hours")


def status_category_cube(spark: SparkSession, folder: str) -> DataFrame:
    issues = _issues(spark, folder, "project_key", "category_key")
    cube = issues.cube("project_key", "category_key").agg(
        F.count(F.lit(1)).alias("issues"),
        F.grouping("project_key").alias("_gp"),
        F.grouping("category_key").alias("_gc"),
    )
    return cube.select(
        "project_key",
        "category_key",
        (F.col("_gp") == 1).alias("all_projects"),
        (F.col("_gc") == 1).alias("all_categories"),
        "issues",
    )


def linked_issue_clusters(spark: SparkSession, folder: str) -> DataFrame:
    issues = _stored_issues(spark, folder, "links")
    edges = iss.link_edges(issues).select(F.col("key").alias("src"), F.col("target_key").alias("dst"))
    return graph.connected_components(issues.select("key"), edges)


def subtask_parents(issues: DataFrame) -> DataFrame:
    """Each issue with its parent: the present issue listing it, largest ``ord`` winning."""
    listed = issues.select(
        F.col("key").alias("_parent"), F.col("ord").alias("_po"), F.explode(F.transform("subtasks", lambda s: s["key"])).alias("_child")
    )
    present = issues.select(F.col("key").alias("_child"))
    best = listed.join(present, "_child", "left_semi").groupBy("_child").agg(F.max_by("_parent", "_po").alias("parent"))
    return issues.select("key").join(best, F.col("key") == F.col("_child"), "left").select("key", "parent")


def subtask_root_ancestor(spark: SparkSession, folder: str) -> DataFrame:
    return graph.root_ancestors(subtask_parents(_stored_issues(spark, folder, "subtasks")))


def _open_and_blocking(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """The keys of open issues, and ``blocker, blocked`` as their links say."""
    issues = _stored_issues(spark, folder, "resolved", "links").filter("resolved IS NULL")
    blocks = iss.link_edges(issues).filter("link_type = 'Blocks'")
    inward = F.col("direction") == "inward"
    edges = blocks.select(
        F.when(inward, F.col("target_key")).otherwise(F.col("key")).alias("blocker"),
        F.when(inward, F.col("key")).otherwise(F.col("target_key")).alias("blocked"),
    )
    return issues.select("key"), edges


def issue_unblock_order(spark: SparkSession, folder: str) -> DataFrame:
    """Open issues with their open blockers and the round of finished work that frees them."""
    return graph.unblock_waves(*_open_and_blocking(spark, folder))


def issue_blocking_cycles(spark: SparkSession, folder: str) -> DataFrame:
    """Open issues with the set of issues that block one another, so that none can ever start."""
    return graph.cycle_sets(*_open_and_blocking(spark, folder), src="blocker", dst="blocked")


def run_issue_text_index(spark: SparkSession, input_folder: str, index_path: str) -> None:
    """Index the summaries and descriptions of all issues for :func:`search_issue_texts`."""
    write_index(_stored_issues(spark, input_folder, "summary", "description").select("ord", "key", "summary", "description"), index_path, "ord", ["summary", "description"])


def search_issue_texts(spark: SparkSession, index_path: str, searches: list[str], max_results: int = 50) -> DataFrame:
    """The issues that best match each search, from a written index alone."""
    found = search_index(spark, index_path, searches, max_results)
    return found.select("search", "rank", "shown.key", "shown.summary", "score")


TEXT_SEARCHES = ["investigate login timeout", "billing export crash", "speed up search index"]


def issue_text_search(spark: SparkSession, folder: str, searches: list[str] = TEXT_SEARCHES, max_results: int = 50) -> DataFrame:
    """The search job: index the export's issues, then answer all searches from the index."""
    index = scratch_path(spark, "issue-index")
    run_issue_text_index(spark, folder, index)
    return search_issue_texts(spark, index, searches, max_results)


def issue_backlog_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Issues and story points open in each project at the end of every day."""
    issues = _stored_issues(spark, folder, "project_key", "created", "resolved", "story_points").filter("created IS NOT NULL")
    return iss.daily_backlog(issues)


def run_issue_backlog_daily(spark: SparkSession, input_folder: str, output_path: str) -> None:
    """The backlog job: write the daily backlog of every project, replacing the previous table."""
    write_table(issue_backlog_daily(spark, input_folder), output_path)
