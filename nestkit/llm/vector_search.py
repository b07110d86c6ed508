"""Nearest vectors by inner product through learned partitions.

A graph links the vectors of a sample to their neighbours. Cutting it into
parts of equal size, with few neighbours apart, gives labels on which a small
classifier learns where a vector belongs. It then assigns every row to one
part, and sends each query to the parts it finds most probable, where all
candidates are scored. Inner products become distances on a sphere through one
more component, so vectors of any length take part.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nestkit.session import written

NEIGHBOURS = 10
#: Most candidates and most queries that one task compares at a time.
BLOCK_ROWS, BLOCK_QUERIES = 20_000, 2_000


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """``vec_id, vector`` as doubles; without NULL, zero and non-finite vectors, and those of an odd length.

    The length that most vectors have counts, the smaller one on a tie.
    """
    v = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("vector")).filter("vector IS NOT NULL")
    unfit = F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    v = v.filter(~unfit & F.exists("vector", lambda x: x != 0))
    sizes = v.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return v.filter(F.size("vector") == (sizes["n"] if sizes else 0))


def _matrix(column: pd.Series) -> np.ndarray:
    return np.stack(column.to_list()).astype(np.float64)


def _on_sphere(x: np.ndarray, longest: float) -> np.ndarray:
    """Unit vectors whose angles to a query, with a last component of 0, follow the inner product."""
    x = x / longest
    rest = np.sqrt(np.maximum(0.0, 1.0 - (x * x).sum(axis=1)))
    return np.column_stack([x, rest])


def _neighbour_graph(points: DataFrame, sample: np.ndarray) -> np.ndarray:
    """For each sampled vector the numbers of its nearest others, found by the executors in blocks."""
    k = min(NEIGHBOURS, len(sample) - 1)

    def nearest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = batch["id"].to_numpy()
            near = sample[rows] @ sample.T
            near[np.arange(len(rows)), rows] = -np.inf
            yield pd.DataFrame({"id": rows, "near": list(np.argpartition(-near, k - 1, axis=1)[:, :k])})

    spark = points.sparkSession
    found = spark.range(len(sample)).repartition(32).mapInPandas(nearest, "id long, near array<long>").toPandas()
    return np.stack(found.sort_values("id")["near"].to_list())


def balanced_parts(near: np.ndarray, depth: int, rng: np.random.Generator) -> np.ndarray:
    """Halve the graph ``depth`` times; every cut is balanced and tries to part few neighbours.

    Each halving orders the nodes by a smooth function on the graph (repeated
    averaging over neighbours, away from the constant), splits at the median,
    and exchanges nodes between the halves as long as that joins neighbours.
    """
    part = np.zeros(len(near), dtype=np.int64)
    a, b = np.repeat(np.arange(len(near)), near.shape[1]), near.ravel()
    for _ in range(depth):
        inside = part[a] == part[b]
        x, y = np.concatenate([a[inside], b[inside]]), np.concatenate([b[inside], a[inside]])
        sizes = np.bincount(part)
        degree = np.bincount(x, minlength=len(near)) + 1.0
        value = rng.standard_normal(len(near))
        for _ in range(60):
            value = (value + np.bincount(x, value[y], len(near))) / degree
            value -= (np.bincount(part, value * degree) / np.bincount(part, degree))[part]
            value /= np.sqrt(np.bincount(part, value * value) / sizes + 1e-300)[part]
        for _ in range(6):
            order = np.lexsort((value, part))
            place = np.empty(len(near), dtype=np.int64)
            place[order] = np.arange(len(near))
            upper = place - (np.cumsum(sizes) - sizes)[part] >= sizes[part] / 2
            value = np.bincount(x, 2.0 * upper[y] - 1, len(near)) / degree + 0.5 * (2.0 * upper - 1)
        part = 2 * part + upper
    return part


class Router:
    """A softmax classifier over one hidden layer, trained on the parts of each vector's neighbours."""

    def __init__(self, points: np.ndarray, near_parts: np.ndarray, part: np.ndarray, rng: np.random.Generator, hidden: int = 128):
        parts = int(part.max()) + 1
        targets = np.zeros((len(points), parts))
        np.add.at(targets, (np.arange(len(points))[:, None], near_parts), 0.5 / near_parts.shape[1])
        targets[np.arange(len(points)), part] += 0.5
        sizes = [points.shape[1], hidden, parts]
        self.weights = [rng.standard_normal((m + 1, n)) * np.sqrt(2 / m) for m, n in zip(sizes, sizes[1:])]
        first, second = ([np.zeros_like(w) for w in self.weights] for _ in range(2))
        step = 0
        for _ in range(30):
            for rows in np.array_split(rng.permutation(len(points)), max(1, len(points) // 256)):
                step += 1
                x = np.column_stack([points[rows], np.ones(len(rows))])
                h = np.column_stack([np.maximum(x @ self.weights[0], 0), np.ones(len(rows))])
                wrong = (self._softmax(h @ self.weights[1]) - targets[rows]) / len(rows)
                back = (wrong @ self.weights[1][:-1].T) * (h[:, :-1] > 0)
                for k, grad in enumerate((x.T @ back, h.T @ wrong)):
                    first[k] = 0.9 * first[k] + 0.1 * grad
                    second[k] = 0.99 * second[k] + 0.01 * grad * grad
                    rate = 0.01 / (1 + step / 2000) / (1 - 0.9**step)
                    self.weights[k] -= rate * first[k] / (np.sqrt(second[k] / (1 - 0.99**step)) + 1e-8)

    @staticmethod
    def _softmax(z: np.ndarray) -> np.ndarray:
        e = np.exp(z - z.max(axis=1, keepdims=True))
        return e / e.sum(axis=1, keepdims=True)

    def probabilities(self, points: np.ndarray) -> np.ndarray:
        h = np.maximum(points @ self.weights[0][:-1] + self.weights[0][-1], 0)
        return self._softmax(h @ self.weights[1][:-1] + self.weights[1][-1])


def share_to_search(router: Router, points: np.ndarray, near: np.ndarray, recall: float) -> float:
    """The share of all rows that queries must search to meet this share of their neighbours.

    ``points`` begins with vectors that the router has not been trained on.
    """
    asked, home = len(near), router.probabilities(points).argmax(axis=1)
    order = np.argsort(-router.probabilities(_as_queries(points[:asked, :-1])), axis=1)
    sizes = np.bincount(home, minlength=order.shape[1])
    before = np.empty(order.shape)
    np.put_along_axis(before, order, (np.cumsum(sizes[order], axis=1) - sizes[order]) / len(points), axis=1)
    return float(np.quantile(np.take_along_axis(before, home[near], axis=1), recall))


def _as_queries(x: np.ndarray) -> np.ndarray:
    return np.column_stack([x / np.sqrt(np.maximum((x * x).sum(axis=1, keepdims=True), 1e-300)), np.zeros(len(x))])


def _best(scores: np.ndarray, k: int) -> np.ndarray:
    """Places of the k largest values, of equal ones the first."""
    if len(scores) > k:
        bound = np.partition(scores, len(scores) - k)[len(scores) - k]
        above = np.flatnonzero(scores > bound)
        chosen = np.concatenate([above, np.flatnonzero(scores == bound)[: k - len(above)]])
    else:
        chosen = np.arange(len(scores))
    return chosen[np.lexsort((chosen, -scores[chosen]))]


def _scores(query: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Inner products, the same for equal vectors wherever they stand."""
    return (rows * query).sum(axis=1)


def nearest_vectors(
    vectors: DataFrame, is_query: str, k: int = 20, recall: float = 0.95, sample_rows: int = 16_384, part_rows: int = 800
) -> DataFrame:
    """For each row that fits the condition ``is_query``, the k others with the largest inner product.

    ``vectors`` has ``vec_id, embedding``. The index is fitted on about
    ``sample_rows`` of them, with parts of about ``part_rows`` rows as far as
    the sample can tell them apart; every row is assigned. An eighth of the
    sample is kept from training and tells how much queries must search to find
    the share ``recall`` of their neighbours: little if the vectors form
    groups, most of the rows if they have no structure. Returns ``query_id, rank, vec_id, score``, nearest first and equal
    scores by vec_id. See ``usable_vectors`` for what takes part; queries
    without any other vector have no row.
    """
    rows = written(usable_vectors(vectors).withColumn("is_query", F.coalesce(F.expr(is_query), F.lit(False))), "vectors")
    norm = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x))
    total, longest = rows.agg(F.count(F.lit(1)), F.max(norm)).first()
    if total < 2:
        return rows.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    rng = np.random.default_rng(1)
    share = min(1.0, 1.2 * sample_rows / total)
    chosen = rows.filter(F.pmod(F.xxhash64("vec_id"), F.lit(1 << 30)) < share * (1 << 30))
    chosen = chosen.orderBy(F.xxhash64("vec_id"), "vec_id").limit(sample_rows).select("vector").toPandas()  # sample_rows at most
    depth = max(0, int(np.log2(max(1, min(total / part_rows, len(chosen) / 64)))))
    router, probed = None, 1.0
    if depth:
        sample = _on_sphere(_matrix(chosen["vector"]), longest)
        near = _neighbour_graph(rows, sample)
        part, held = balanced_parts(near, depth, rng), len(sample) // 8
        router = Router(sample[held:], part[near[held:]], part[held:], rng)
        probed = share_to_search(router, sample, near[:held], recall)
    parts = 1 << depth

    def assign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                likely = router.probabilities(_on_sphere(_matrix(batch["vector"]), longest)) if router else np.ones((len(batch), 1))
                yield batch.assign(part=likely.argmax(axis=1).astype(np.int32))

    row = "vec_id long, vector array<double>, is_query boolean"
    placed = written(rows.mapInPandas(assign, f"{row}, part int"), "parts")
    sizes = np.zeros(parts, dtype=np.int64)
    for r in placed.groupBy("part").count().collect():  # one row per part
        sizes[r["part"]] = r["count"]
    # Neighbouring parts share a cell, which one task compares, and large cells are cut into blocks.
    cell = (np.cumsum(sizes) - sizes) // BLOCK_ROWS
    blocks = -(-np.bincount(cell, sizes).astype(np.int64) // (2 * BLOCK_ROWS))
    queries_per_block = max(1, -(-placed.filter("is_query").count() // BLOCK_QUERIES))

    def route(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if not len(batch):
                continue
            x = _matrix(batch["vector"])
            order = np.argsort(-router.probabilities(_as_queries(x)), axis=1) if router else np.zeros((len(x), 1), dtype=np.int64)
            before = np.cumsum(sizes[order], axis=1) - sizes[order]
            to = [p[(b <= max(k, probed * total)) & (sizes[p] > 0)] for p, b in zip(order, before)]
            cells = [[(int(c), p[cell[p] == c].tolist()) for c in np.unique(cell[p])] for p in to]
            yield batch.assign(to=[[{"cell": c, "block": b, "parts": p} for c, p in found for b in range(blocks[c])] for found in cells])

    sent = placed.filter("is_query").select("vec_id", "vector").mapInPandas(
        route, "vec_id long, vector array<double>, to array<struct<cell: int, block: int, parts: array<int>>>"
    )
    group = F.pmod(F.xxhash64("vec_id"), F.lit(queries_per_block)).cast("int")
    sent = sent.select("vec_id", "vector", group.alias("query_group"), F.explode("to").alias("to")).select("to.*", "query_group", "vec_id", "vector")
    cell_of = F.element_at(F.array(*[F.lit(int(c)) for c in cell]), F.col("part") + 1)
    block_of = F.element_at(F.array(*[F.lit(int(max(1, b))) for b in blocks]), cell_of + 1)
    held = placed.select(cell_of.alias("cell"), "part", F.pmod(F.xxhash64("vec_id"), block_of).cast("int").alias("block"), "vec_id", "vector")
    held = held.withColumn("query_group", F.explode(F.sequence(F.lit(0), F.lit(queries_per_block - 1))))

    def compare(queries: pd.DataFrame, others: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(queries) and len(others):
            others = others.sort_values("vec_id")
            ids, x = others["vec_id"].to_numpy(), _matrix(others["vector"])
            rough = _matrix(queries["vector"]) @ x.T
            part = others["part"].to_numpy()
            for query_id, query, wanted, about in zip(queries["vec_id"], _matrix(queries["vector"]), queries["parts"], rough):
                about[(ids == query_id) | ~np.isin(part, wanted)] = -np.inf
                least = np.partition(about, max(0, len(about) - k))[max(0, len(about) - k)]
                near = np.flatnonzero((about >= least - 1e-9 * (1 + abs(least))) & (about > -np.inf))
                score = _scores(query, x[near])
                best = _best(score, k)
                found.append(pd.DataFrame({"query_id": query_id, "vec_id": ids[near[best]], "score": score[best]}))
        return pd.concat(found) if found else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})

    keys = ["cell", "block", "query_group"]
    found = sent.groupBy(keys).cogroup(held.groupBy(keys)).applyInPandas(compare, "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.select("query_id", rank.alias("rank"), "vec_id", "score").filter(F.col("rank") <= k)
