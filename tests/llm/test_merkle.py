"""The manifest equals one that is hashed level by level, and proofs find out what was altered."""

import hashlib

import pytest
from pyspark.sql import functions as F

from nestkit.llm.merkle import ARITY, BLOCK, fold, prove_rows, row_digest, siblings

ROWS = "doc_id long, source string, text string, tree string, wanted boolean"


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def digest(*values):
    return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def levels(leaves):
    out = [leaves]
    while len(out[-1]) > 1:
        out.append([sha("".join(out[-1][i : i + ARITY])) for i in range(0, len(out[-1]), ARITY)])
    return out


def way(tree, at):
    found = ""
    for level in tree[:-1]:
        first = at // ARITY * ARITY
        found += "".join(d for i, d in enumerate(level[first : first + ARITY], first) if i != at)
        at //= ARITY
    return found


def brute_force(rows):
    """``doc_id, leaf, subroot, root, proof`` of every row."""
    groups = {}
    for doc_id, source, text, *_ in rows:
        groups.setdefault(source, []).append((doc_id is not None, doc_id or 0, digest(doc_id, source, text), doc_id))
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = [levels([leaf for *_, leaf, _ in sorted(groups[g])]) for g in names]
    top = levels([t[-1][0] for t in trees])
    return sorted(
        (str(doc_id), leaf, tree[-1][0], top[-1][0], sha(way(tree, at) + way(top, n)))
        for n, (g, tree) in enumerate(zip(names, trees))
        for at, (*_, leaf, doc_id) in enumerate(sorted(groups[g]))
    )


def proofs(spark, rows, wanted=None):
    df = spark.createDataFrame(rows, ROWS)
    leaves = df.select("*", row_digest([F.col("doc_id"), F.col("source"), F.col("text")]).alias("leaf"))
    return prove_rows(leaves, "source", "doc_id", "leaf", wanted)


def many_rows():
    rows = [(i, "hot", f"text {i}\n", "", i % 700 == 0) for i in range(BLOCK * ARITY + 5)]  # more than one block, and a block of few
    rows += [(i, f"s{i % 13}", "é" * (i % 3), "", False) for i in range(10_000, 10_060)]
    rows += [(i, None, None, "", True) for i in range(4)] + [(50_000, "", "", "", True), (50_001, "-", "", "", True)]
    return rows + [(None, "s1", "no id", "", True), (10_001, "s1", "é", "", False), (10_001, "s1", "another", "", False), (60_000, "long", "x" * 300_000, "", True)]


def summary(df):
    return sorted(tuple(r) for r in df.select(F.coalesce(F.col("doc_id").cast("string"), F.lit("None")), "leaf", "subroot", "root", F.sha2(siblings(F.col("steps")).cast("binary"), 256)).collect())


def test_equals_hashing_all_levels(spark):
    rows = many_rows()
    found = proofs(spark, rows).cache()
    assert summary(found) == brute_force(rows)
    assert found.filter(fold(F.col("leaf"), F.col("steps")) != F.col("root")).count() == 0
    assert found.filter(fold(F.sha2(F.col("text").cast("binary"), 256), F.col("steps")) == F.col("root")).count() == 0


def test_some_rows_have_the_same_proofs_as_all(spark):
    rows = many_rows()
    chosen = {digest(*r[:3]) for r in rows if r[4]}
    assert summary(proofs(spark, rows, "wanted")) == [r for r in brute_force(rows) if r[1] in chosen]


@pytest.mark.parametrize("n", [0, 1, 3, 4, 10])
def test_small_datasets(spark, n):
    rows = [(i, "only", "t", "", True) for i in range(n)]
    assert summary(proofs(spark, rows)) == brute_force(rows) if n else proofs(spark, rows).count() == 0
