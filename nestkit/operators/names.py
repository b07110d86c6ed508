"""Names that are spelled almost alike, found without comparing every pair.

Two names at most two edits apart become equal once up to two characters are
deleted from each. So short names are joined on all that deletions leave of
them. Long names would leave too many; one of three pieces of them survives
two edits unchanged, at most two places from where it was.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EDITS = 2
#: Names up to this length are compared by deletions.
SHORT = 16


def _one_less(name: Column) -> Column:
    places = F.when(F.length(name) > 0, F.sequence(F.lit(1), F.length(name))).otherwise(F.array().cast("array<int>"))
    return F.transform(places, lambda i: F.concat(F.substring(name, F.lit(1), i - 1), F.substring(name, i + 1, F.length(name))))


def _remains(name: Column) -> Column:
    """What is left of a name after deleting none, one or two characters."""
    one = F.array_distinct(_one_less(name))
    return F.transform(F.array_distinct(F.concat(F.array(name), one, F.flatten(F.transform(one, _one_less)))), lambda r: F.concat(F.lit("-"), r))


def _piece_keys(name: Column, length: Column, moves: list[int]) -> Column:
    """The three pieces of a name of ``length``, cut from ``name`` with each of ``moves``; keys say length, piece and text."""
    size = F.floor(length / 3)
    keys = []
    for piece in range(3):
        width = size if piece < 2 else length - 2 * size
        for move in moves:
            start = size * piece + 1 + move
            text = F.when((start >= 1) & (start + width - 1 <= F.length(name)), F.substring(name, start.cast("int"), width.cast("int")))
            keys.append(F.concat(length.cast("string"), F.lit(f":{piece}:"), text))
    return F.array(*keys)


def _keys(name: Column, looked_up: bool) -> Column:
    """Join keys of a name; names ``looked_up`` decide by their own length which keys count."""
    none, length = F.array().cast("array<string>"), F.length(name)
    if looked_up:
        return F.when(length <= SHORT, _remains(name)).otherwise(_piece_keys(name, length, [0]))
    moved = range(-EDITS, EDITS + 1)
    pieces = F.concat(*[F.when(length + d > SHORT, _piece_keys(name, length + d, [*moved])).otherwise(none) for d in moved])
    return F.concat(F.when(length <= SHORT + EDITS, _remains(name)).otherwise(none), pieces)


def near_names(names: DataFrame, known: DataFrame) -> DataFrame:
    """``name, candidate, distance`` for every two texts ``names.name`` and ``known.candidate`` one or two edits apart.

    An edit inserts, deletes or replaces one Unicode code point. NULL matches nothing.
    """
    left = names.select("name").distinct().select("name", F.explode(F.array_distinct(_keys(F.col("name"), True))).alias("key"))
    right = known.select("candidate").distinct().select("candidate", F.explode(F.array_distinct(_keys(F.col("candidate"), False))).alias("key"))
    met = left.join(right, "key").select("name", "candidate").distinct()
    return met.withColumn("distance", F.levenshtein("name", "candidate")).filter(F.col("distance").between(1, EDITS))
