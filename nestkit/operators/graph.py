"""Iterative graph jobs over edge tables: connected components and root ancestors.

Every round is written to the session's shared folder and read back, so a long
iteration neither grows its plan nor loses work when an executor disappears.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nestkit.operators.skew import lookup_join
from nestkit.session import drop_written, scratch_path, written


def _towards_smaller(edges: DataFrame) -> DataFrame:
    """Each edge once, from its larger to its smaller end."""
    return edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a != b").distinct()


def _large_star(edges: DataFrame) -> DataFrame:
    # Every node hangs its larger neighbours on the smallest node it knows.
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    smallest = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    return lookup_join(both.filter("b > a"), smallest, ["a"]).select(F.col("b").alias("a"), F.col("m").alias("b"))


def _small_star(edges: DataFrame) -> DataFrame:
    # Every node hangs itself and its smaller neighbours on the smallest of them.
    smallest = edges.groupBy("a").agg(F.min("b").alias("m"))
    others = lookup_join(edges, smallest, ["a"]).filter("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return others.unionByName(smallest.select("a", F.col("m").alias("b")))


def _fingerprint(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first())


def component_labels(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """``node, label`` for every node that an edge links to a smaller one.

    ``label`` is the smallest node of the undirected component; that node
    itself, and nodes without edges, have no row. Large-star and small-star
    steps alternate until the edges form one star per component, which takes
    about as many rounds as the logarithm of the longest chain.
    """
    stars = written(_towards_smaller(edges.select(F.col(src).alias("a"), F.col(dst).alias("b"))), "edges")
    seen = _fingerprint(stars)
    while True:
        large = written(_towards_smaller(_large_star(stars)), "edges")
        small = written(_towards_smaller(_small_star(large)), "edges")
        now = _fingerprint(small)
        drop_written(stars)
        drop_written(large)
        stars = small
        if now == seen:
            return stars.select(F.col("a").alias("node"), F.col("b").alias("label"))
        seen = now


def connected_components(nodes: DataFrame, edges: DataFrame, node: str = "key", src: str = "src", dst: str = "dst") -> DataFrame:
    """Label each node with the smallest node id of its undirected component.

    Returns ``node, cluster, cluster_size``. Edges to anything outside
    ``nodes`` are ignored.
    """
    ids = nodes.select(F.col(node).alias("v")).distinct()
    known = edges.select(F.col(src).alias("a"), F.col(dst).alias("b"))
    known = known.join(ids.withColumnRenamed("v", "a"), "a", "left_semi").join(ids.withColumnRenamed("v", "b"), "b", "left_semi")
    labels = component_labels(known, "a", "b").withColumnRenamed("node", "v")
    labels = ids.join(labels, "v", "left").select("v", F.coalesce("label", "v").alias("label"))
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("cluster_size"))
    return lookup_join(labels, sizes, ["label"]).select(
        F.col("v").alias(node), F.col("label").alias("cluster"), F.col("cluster_size").cast("long")
    )


def root_ancestors(parents: DataFrame, node: str = "key", parent: str = "parent") -> DataFrame:
    """Follow parent pointers to the top of each chain by pointer jumping.

    ``parents`` has one row per node with its parent (NULL for a top-level
    node); every parent must itself be a node. Returns ``node, root, depth``;
    nodes on or leading into a cycle get NULL root and depth. Each round
    doubles the distance a pointer covers; a round that settles no new node
    proves the rest can never settle.
    """
    top = F.col(parent).isNull()
    state = written(
        parents.select(
            F.col(node).alias("v"),
            F.coalesce(F.col(parent), F.col(node)).alias("a"),
            F.when(top, F.lit(0)).otherwise(F.lit(1)).alias("d"),
            top.alias("done"),
        ),
        "ancestors",
    )
    # ``done`` means that a is a top-level node.
    settled = -1
    while (now := state.filter("done").count()) != settled:
        settled = now
        hop = state.select(F.col("v").alias("a"), F.col("a").alias("a2"), F.col("d").alias("d2"), F.col("done").alias("done2"))
        further = state.join(hop, "a", "left").select(
            "v",
            F.when(F.col("done"), F.col("a")).otherwise(F.col("a2")).alias("a"),
            F.when(F.col("done"), F.col("d")).otherwise(F.col("d") + F.col("d2")).alias("d"),
            (F.col("done") | F.col("done2")).alias("done"),
        )
        further = written(further, "ancestors")
        drop_written(state)
        state = further
    return state.select(
        F.col("v").alias(node),
        F.when(F.col("done"), F.col("a")).alias("root"),
        F.when(F.col("done"), F.col("d")).cast("int").alias("depth"),
    )


def unblock_waves(nodes: DataFrame, edges: DataFrame, node: str = "key", blocker: str = "blocker", blocked: str = "blocked") -> DataFrame:
    """How many rounds of finished work it takes until each node is free.

    ``edges`` between two different nodes count once, others not at all. Returns
    ``node, open_blockers, wave``: wave 0 has no blockers, and every other node
    comes one wave after the last of its blockers. Nodes on a cycle, or behind
    one, have no wave. Each round drops the edges whose blocker is free, so there
    are as many rounds as waves.
    """
    ids = nodes.select(F.col(node).alias("v")).distinct()
    known = edges.select(F.col(blocker).alias("a"), F.col(blocked).alias("b")).filter("a != b").distinct()
    known = known.join(ids.withColumnRenamed("v", "a"), "a", "left_semi").join(ids.withColumnRenamed("v", "b"), "b", "left_semi")
    first = written(known.select("a", "b"), "blocking")
    blockers = first.groupBy(F.col("b").alias("v")).agg(F.count(F.lit(1)).alias("open_blockers"))
    # One folder per wave, read back as one table with the wave as a column.
    waves = scratch_path(nodes.sparkSession, "waves")
    ids.join(blockers, "v", "left_anti").write.parquet(f"{waves}/wave=0")
    left, size, wave = first, first.count(), 0
    while size:
        waiting = left.select(F.col("b").alias("a")).distinct()
        still = written(lookup_join(left, waiting, ["a"]).select("a", "b"), "blocking")
        remaining = still.count()
        if remaining == size:
            break
        wave += 1
        freed = left.select(F.col("b").alias("v")).distinct().join(still.select(F.col("b").alias("v")), "v", "left_anti")
        freed.write.parquet(f"{waves}/wave={wave}")
        if left is not first:
            drop_written(left)
        left, size = still, remaining
    found = nodes.sparkSession.read.schema("v string, wave int").parquet(waves)
    out = ids.join(blockers, "v", "left").join(found, "v", "left")
    return out.select(F.col("v").alias(node), F.coalesce("open_blockers", F.lit(0)).alias("open_blockers"), "wave")


def _on_ways(edges: DataFrame) -> DataFrame:
    """Edges ``a, b`` without those that no cycle can use: something must lead to ``a``, and ``b`` to something.

    Several steps are taken before a result is written, and they go on until nothing changes.
    """
    left, size = edges, edges.count()
    while size:
        fewer = left
        for _ in range(3):
            fewer = fewer.join(fewer.select(F.col("b").alias("a")).distinct(), "a", "left_semi")
            fewer = fewer.join(fewer.select(F.col("a").alias("b")).distinct(), "b", "left_semi").select("a", "b")
        fewer = written(fewer, "ways")
        remaining = fewer.count()
        if left is not edges:
            drop_written(left)
        left = fewer
        if remaining == size:
            break
        size = remaining
    return left


def _spread(edges: DataFrame, marks: DataFrame) -> DataFrame:
    """``v, mark`` with the smallest mark of every node and all that lead to it along ``edges``."""
    marks, before = written(marks, "marks"), None
    while True:
        now = tuple(marks.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("v", "mark"))).first())
        if now == before:
            return marks
        carried = lookup_join(edges.withColumnRenamed("a", "v"), marks, ["v"]).select(F.col("b").alias("v"), "mark")
        further = written(marks.unionByName(carried).groupBy("v").agg(F.min("mark").alias("mark")), "marks")
        drop_written(marks)
        marks, before = further, now


def cycle_sets(nodes: DataFrame, edges: DataFrame, node: str = "key", src: str = "src", dst: str = "dst") -> DataFrame:
    """Sets of nodes that reach one another along directed ``edges``: ``node, cycle, cycle_size``.

    ``cycle`` is the smallest node of the set; a node on no cycle is a set of its
    own. Edges to anything outside ``nodes``, to a node itself and repeated ones
    change nothing.

    Every node learns the smallest node that leads to it. Those that also lead
    back to that one form a set with it. What is left is searched again without
    the edges between nodes that learned different ones. Spreading takes as many
    written steps as the longest shortest way between nodes of a set.
    """
    ids = nodes.select(F.col(node).alias("v")).distinct()
    known = edges.select(F.col(src).alias("a"), F.col(dst).alias("b")).filter("a != b").distinct()
    known = known.join(ids.withColumnRenamed("v", "a"), "a", "left_semi").join(ids.withColumnRenamed("v", "b"), "b", "left_semi")
    left = _on_ways(written(known.select("a", "b"), "ways"))
    found = ids.select("v", F.col("v").alias("cycle")).limit(0)
    while not left.isEmpty():
        reached = _spread(left, left.select(F.col("a").alias("v"), F.col("a").alias("mark")).distinct())
        ends = lookup_join(lookup_join(left.withColumnRenamed("a", "v"), reached, ["v"]).select(F.col("v").alias("a"), F.col("mark").alias("from"), F.col("b").alias("v")), reached, ["v"])
        inside = written(ends.filter(F.col("from") == F.col("mark")).select("a", F.col("v").alias("b"), "mark"), "ways")
        back = _spread(inside.select(F.col("b").alias("a"), F.col("a").alias("b")), reached.filter("v = mark"))
        found = found.unionByName(back.select("v", F.col("mark").alias("cycle")))
        settled = back.select("v")
        rest = inside.join(settled.withColumnRenamed("v", "a"), "a", "left_anti").join(settled.withColumnRenamed("v", "b"), "b", "left_anti")
        left = _on_ways(written(rest.select("a", "b"), "ways"))
    sets = written(ids.join(found, "v", "left").select("v", F.coalesce("cycle", "v").alias("cycle")), "cycles")
    sizes = sets.groupBy("cycle").agg(F.count(F.lit(1)).alias("cycle_size"))
    return lookup_join(sets, sizes, ["cycle"]).select(F.col("v").alias(node), "cycle", "cycle_size")
