"""A Merkle manifest of a dataset: one digest for all rows, and for each row the proof that it belongs.

The rows of a group are the leaves of a tree in which every three neighbours
have one parent, and the groups' top nodes are the leaves of the tree above
them. Trees are built in blocks that tasks hash on their own.

Proofs of neighbouring leaves share most nodes. So the leaves of a block ask
for their missing nodes together: those that none of them can compute. Each
such node is fetched once for the block; what lies between is computed there,
and the single proofs are put together from both.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nestkit.operators.ranking import positions_within_groups
from nestkit.session import written

ARITY = 3
#: Levels that one task computes for a block of leaves at a time.
LEVELS = 6
BLOCK = ARITY**LEVELS
#: The tree of groups, and the one group of rows without a value. Other groups are named ``=value``, so they sort after it.
_TOP, _NO_GROUP = "#", "-"
_STEPS = "array<struct<before: string, after: string>>"


def _hash(digests: list[str]) -> str:
    return hashlib.sha256("".join(digests).encode()).hexdigest()


def row_digest(columns: list[Column]) -> Column:
    """SHA-256 in hex over all columns: ``-`` for NULL, else the value's length in UTF-8 bytes, ``:`` and the value."""
    texts = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]).cast("binary"), 256)


def fold(digest: Column, steps: Column) -> Column:
    """The root that follows from a leaf's digest and its proof."""
    return F.aggregate(steps, digest, lambda d, s: F.sha2(F.concat(s["before"], d, s["after"]).cast("binary"), 256))


def siblings(steps: Column) -> Column:
    """All digests of a proof as one text, from the leaf up and from left to right."""
    return F.array_join(F.transform(steps, lambda s: F.concat(s["before"], s["after"])), "")


def _upper_levels(block: pd.DataFrame) -> pd.DataFrame:
    """The ancestors within a block of one level's nodes."""
    block = block.sort_values("at")
    tree, level, first, digests, found = block["tree"].iloc[0], int(block["level"].iloc[0]), int(block["at"].iloc[0]), block["digest"].tolist(), []
    for up in range(1, LEVELS + 1):
        if first == 0 and len(digests) == 1:  # a lone node on top; behind a full block there may be others
            break
        first //= ARITY
        digests = [_hash(digests[i : i + ARITY]) for i in range(0, len(digests), ARITY)]
        found += [(tree, level + up, first + i, d) for i, d in enumerate(digests)]
    return pd.DataFrame(found, columns=["tree", "level", "at", "digest"])


def tree_nodes(leaves: DataFrame) -> DataFrame:
    """``tree, level, at, digest`` of all nodes over the leaves ``tree, at, digest``, themselves included at level 0."""
    schema = "tree string, level int, at long, digest string"
    newest, level = written(leaves.select("tree", F.lit(0).alias("level"), "at", "digest"), "merkle-nodes"), 0
    nodes = newest
    while not newest.filter((F.col("level") == level) & (F.col("at") > 0)).isEmpty():
        below = newest.filter(F.col("level") == level)
        newest = written(below.groupBy("tree", F.floor(F.col("at") / BLOCK)).applyInPandas(_upper_levels, schema), "merkle-nodes")
        nodes, level = nodes.unionByName(newest), level + LEVELS
    return nodes


def _tops(nodes: DataFrame) -> DataFrame:
    """``tree, height, digest`` of each tree's top node."""
    top = F.max(F.struct("level", "digest")).alias("top")
    return nodes.filter("at = 0").groupBy("tree").agg(top).select("tree", F.col("top.level").alias("height"), F.col("top.digest").alias("digest"))


def _missing_nodes(positions: np.ndarray, height: int) -> Iterator[tuple[int, int]]:
    """``level, at`` of the fewest nodes that leaves at ``positions`` need from outside to compute the top."""
    known = np.unique(positions)
    for level in range(height):
        parents = np.unique(known // ARITY)
        family = (parents[:, None] * ARITY + np.arange(ARITY)).ravel()
        yield from ((level, at) for at in np.setdiff1d(family, known, assume_unique=True).tolist())
        known = parents


def _proofs(leaves: DataFrame, nodes: DataFrame, tops: DataFrame, carried: str) -> DataFrame:
    """Add ``steps`` to ``leaves``: each leaf's way up, then that of its tree in ``tops.steps``.

    ``tops`` has ``tree, height, steps`` and whatever else ``carried`` names as
    columns with types; they come from ``tops`` or ``leaves``.
    """
    leaves = leaves.withColumn("block", F.floor(F.col("at") / BLOCK))
    height = tops.agg(F.coalesce(F.max("height"), F.lit(0))).first()[0]

    def ask(block: pd.DataFrame) -> pd.DataFrame:  # lower trees have no node for what is asked above their top
        found = pd.DataFrame(_missing_nodes(block["at"].to_numpy(), height), columns=["level", "at"])
        return found.assign(tree=block["tree"].iloc[0], block=block["block"].iloc[0])

    asked = leaves.select("tree", "block", "at").groupBy("tree", "block").applyInPandas(ask, "tree string, block long, level int, at long")
    fetched = asked.join(nodes, ["tree", "level", "at"]).groupBy("tree", "block").agg(F.collect_list(F.struct("level", "at", "digest")).alias("nodes"))
    given = leaves.select("tree", "block").distinct().join(fetched, ["tree", "block"], "left").join(tops, "tree")
    given = given.toDF(*given.columns)
    names = [c.split()[0] for c in carried.split(", ")]

    def expand(_, part: pd.DataFrame, given: pd.DataFrame) -> pd.DataFrame:
        if part.empty or given.empty:
            return pd.DataFrame(columns=[*names, "steps"])
        top = given.iloc[0]
        levels: list[dict[int, str]] = [{} for _ in range(top["height"] + 1)]
        levels[0] = dict(zip(part["at"].tolist(), part["digest"]))
        for node in [] if top["nodes"] is None else top["nodes"]:
            levels[node["level"]][node["at"]] = node["digest"]
        for level, upper in zip(levels, levels[1:]):
            for at in {at // ARITY for at in level} - upper.keys():
                upper[at] = _hash([level[i] for i in range(at * ARITY, at * ARITY + ARITY) if i in level])
        above, steps = [{"before": s["before"], "after": s["after"]} for s in top["steps"]], []
        for at in part["at"].tolist():
            way = []
            for level in levels[:-1]:
                first = at - at % ARITY
                before, after = ("".join(level.get(i, "") for i in side) for side in (range(first, at), range(at + 1, first + ARITY)))
                way.append({"before": before, "after": after})
                at //= ARITY
            steps.append(way + above)
        same = {n: part[n] if n in part else [top[n]] * len(part) for n in names}
        return pd.DataFrame({**same, "steps": steps})

    return leaves.groupBy("tree", "block").cogroup(given.groupBy("tree", "block")).applyInPandas(expand, f"{carried}, steps {_STEPS}")


def prove_rows(rows: DataFrame, group: str, order: str, digest: str, wanted: str | None = None) -> DataFrame:
    """Build the manifest of ``rows`` and return the proof of every one, or of those where the column ``wanted`` is true.

    Leaves are the rows' ``digest`` texts (64 hex digits), ascending by ``order``
    (a long) in each ``group``; groups ascend by their UTF-8 bytes, NULL first.
    Returns the columns of ``rows`` but ``group``, with ``subroot`` (the group's
    top), ``root`` and ``steps``, from which :func:`fold` gives the root again.

    A NULL ``order`` comes first; rows that repeat one are leaves of their own,
    ordered by digest. Without rows there is no manifest and no result.
    """
    others = [c for c in rows.columns if c not in (group, digest)]
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(_NO_GROUP)).alias("tree")
    leaves = rows.select(tree, F.col(digest).alias("digest"), F.struct(*others).alias("row"))
    leaves = written(leaves, "merkle-rows").withColumns({"first": F.col(f"row.{order}"), "then": F.col("digest")})  # digests are made once
    leaves = written(positions_within_groups(leaves, ["tree"], ["first", "then"], "at").withColumn("at", F.col("at") - 1), "merkle-leaves")
    nodes = tree_nodes(leaves)
    subroots = written(_tops(nodes), "merkle-tops")
    groups = positions_within_groups(subroots.select(F.lit(_TOP).alias("top"), "tree", "digest"), ["top"], ["tree"], "at")
    groups = written(groups.select(F.col("top").alias("tree"), F.col("at") - 1, F.col("tree").alias("subtree"), "digest").toDF("tree", "at", "subtree", "digest"), "merkle-groups")
    upper = tree_nodes(groups)
    root = _tops(upper).select("tree", "height", F.array().cast(_STEPS).alias("steps"), F.col("digest").alias("root"))
    above = _proofs(groups, upper, root, "subtree string, root string").withColumnRenamed("subtree", "tree")
    tops = written(subroots.withColumnRenamed("digest", "subroot").join(above, "tree"), "merkle-tops")
    if wanted is not None:
        leaves = leaves.filter(F.col(f"row.{wanted}"))
    row_type = leaves.schema["row"].dataType.simpleString()
    found = _proofs(leaves.select("tree", "at", "digest", "row"), nodes, tops, f"row {row_type}, digest string, subroot string, root string")
    return found.select("row.*", F.col("digest").alias(digest), "subroot", "root", "steps")
