"""Rank all documents for many queries at once, adding up shared terms only once.

Queries over one corpus share many terms. A plan is mined from them first:
pairs of terms that several queries have become a sum of their own, then pairs
of such sums, and so on. For each document every sum is made once and used by
all queries that contain it, so queries cost little beside what they share.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nestkit.llm.decontaminate import plain_text
from nestkit.llm.words import words
from nestkit.session import written

#: As many terms of queries, repeats included, are scored in one pass over the documents; more take further passes.
TERMS_PER_PASS = 200_000
#: As many sums, over terms and documents, are held at once.
_CELLS = 1 << 22


def shared_sums(queries: list[list[int]], n_terms: int) -> tuple[list[tuple[int, int]], list[list[int]]]:
    """Break up queries, given as distinct terms 0 to ``n_terms - 1``, into sums that they share.

    Returns the two parts of each sum, numbered on from ``n_terms``, and what each
    query adds up in the end. Terms are ordered by the number of queries that have
    them, so terms that occur together stand together.
    """
    common = Counter(t for q in queries for t in q)
    queries = [sorted(q, key=lambda t: (-common[t], t)) for q in queries]
    sums: list[tuple[int, int]] = []
    while True:
        pairs = Counter(p for q in queries for p in zip(q, q[1:]))
        number: dict[tuple[int, int], int] = {}
        for i, q in enumerate(queries):
            left, at = [], 0
            while at < len(q):
                pair, after = tuple(q[at : at + 2]), tuple(q[at + 1 : at + 3])
                if pairs[pair] > 1 and pairs[pair] >= pairs[after]:
                    left.append(number.setdefault(pair, n_terms + len(sums) + len(number)))
                    at += 2
                else:
                    left.append(q[at])
                    at += 1
            queries[i] = left
        if not number:
            return sums, queries
        sums += number


def _term_counts(docs: DataFrame, terms: dict[bytes, int]) -> DataFrame:
    """``doc_id, n, terms, counts``: the length of every document with words, and how often it has which of ``terms``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n, found = [], []
            for text in batch["text"].to_pylist():
                listed = words(text)
                n.append(len(listed))
                found.append(Counter(t for t in map(terms.get, listed) if t is not None))
            terms_found, counts = pa.array([list(c) for c in found], pa.list_(pa.int32())), pa.array([list(c.values()) for c in found], pa.list_(pa.int64()))
            yield pa.RecordBatch.from_pydict({"doc_id": batch["doc_id"], "n": pa.array(n, pa.int64()), "terms": terms_found, "counts": counts})

    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text"))
    return texts.mapInArrow(count, "doc_id long, n long, terms array<int>, counts array<long>").filter("n > 0")


class _Best:
    """The ``k`` highest-scoring documents of each query so far; of equal scores the smaller doc_id, and none last."""

    def __init__(self, n_queries: int, k: int):
        self.k, self.floor = k, np.ones(n_queries, dtype=np.int64)
        self.rows = np.empty((4, 0), dtype=np.int64)  # query, negative score, whether doc_id is missing, doc_id

    def add(self, scores: np.ndarray, doc_ids: np.ndarray, missing: np.ndarray) -> None:
        """Take in ``scores`` of queries by documents."""
        floor = self.floor
        if scores.shape[1] > self.k:
            floor = np.maximum(floor, np.partition(scores, -self.k, axis=1)[:, -self.k])
        query, doc = np.nonzero(scores >= floor[:, None])
        rows = np.concatenate([self.rows, [query, -scores[query, doc], missing[doc], doc_ids[doc]]], axis=1)
        rows = rows[:, np.lexsort(rows[::-1])]
        place = np.arange(rows.shape[1]) - np.searchsorted(rows[0], rows[0])
        self.rows = rows[:, place < self.k]
        last = rows[:, place == self.k - 1]
        self.floor[last[0]] = -last[1]


def _best_in_tasks(counted: DataFrame, weights: np.ndarray, sums: list[tuple[int, int]], queries: list[list[int]], n_docs: int, n_words: int, k: int) -> DataFrame:
    """``number, doc_id, score``: each task's best documents for each query, by its number."""

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best, step = _Best(len(queries), k), max(1, _CELLS // (len(weights) + len(sums)))
        for batch in batches:
            for part in (batch.slice(at, step) for at in range(0, batch.num_rows, step)):
                length = np.array([10 + 90 * n * n_docs // n_words for n in part["n"].to_pylist()])
                doc = np.repeat(np.arange(part.num_rows), part["terms"].value_lengths())
                term, tf = part["terms"].flatten().to_numpy(), part["counts"].flatten().to_numpy()
                added = np.zeros((len(weights) + len(sums), part.num_rows), dtype=np.int64)
                added[term, doc] = weights[term] * (1_000_000_000 * tf // (1000 * tf + 8 * length[doc]))
                for n, (a, b) in enumerate(sums, len(weights)):
                    np.add(added[a], added[b], out=added[n])
                scores = np.array([added[q].sum(axis=0) for q in queries])
                best.add(scores, part["doc_id"].fill_null(0).to_numpy(), part["doc_id"].is_null().to_numpy(zero_copy_only=False))
        number, score, missing, doc_id = best.rows
        yield pa.RecordBatch.from_pydict({"number": number, "doc_id": pa.array(doc_id, mask=missing.astype(bool)), "score": -score})

    return counted.mapInArrow(rank, "number long, doc_id long, score long")


def ranked_documents(docs: DataFrame, items: DataFrame, k: int = 10, terms_per_pass: int = TERMS_PER_PASS) -> DataFrame:
    """The ``k`` documents that best match the words of each item: ``item_id, rank, doc_id, score``.

    A term weighs ``floor(1000 * ln((2N + 2) / (2df + 1)))``, where ``df`` of ``N``
    documents with words have it. It adds its weight times
    ``10**9 * tf div (1000 * tf + 8 * m)`` to the score of a document that has it
    ``tf`` times, with ``m = 10 + 90 * length * N div L`` and ``L`` words in all. Only
    scores above 0 count, and equal ones rank by ascending doc_id, a missing one last.

    Rows of ``items`` with the same item_id are one item with all their terms.
    Rows of ``docs`` that repeat a doc_id each count and rank. NULL and empty
    texts have no terms: such documents match nothing, such items have no row.
    """
    listed = items.select("item_id", F.explode(F.split(plain_text("text"), " ")).alias("term")).filter("term != ''").distinct()
    listed, found = written(listed, "query-terms"), []
    parts = -(-listed.count() // terms_per_pass)
    for part in range(parts):
        chosen = listed.filter(F.pmod(F.xxhash64("item_id"), F.lit(parts)) == part).groupBy("item_id").agg(F.collect_list("term").alias("terms"))
        chosen = chosen.collect()  # terms_per_pass of them, or one item
        terms = {t: n for n, t in enumerate(sorted({t for row in chosen for t in row["terms"]}))}
        counted = written(_term_counts(docs, {t.encode(): n for t, n in terms.items()}), "term-counts")
        n_docs, n_words = counted.agg(F.count(F.lit(1)), F.coalesce(F.sum("n"), F.lit(0))).first()
        df = np.zeros(len(terms), dtype=np.int64)
        for term, n in counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
            df[term] = n
        weights = np.floor(1000 * np.log((2 * n_docs + 2) / (2 * df + 1))).astype(np.int64)
        sums, queries = shared_sums([[terms[t] for t in row["terms"]] for row in chosen], len(terms))
        numbers = docs.sparkSession.createDataFrame([(n, row["item_id"]) for n, row in enumerate(chosen)], f"number long, item_id {items.schema['item_id'].dataType.simpleString()}")
        found.append(_best_in_tasks(counted, weights, sums, queries, n_docs, n_words, k).join(F.broadcast(numbers), "number"))
    best = Window.partitionBy("item_id").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    if not found:
        return listed.select("item_id", F.lit(0).alias("rank"), F.lit(0).cast("long").alias("doc_id"), F.lit(0).cast("long").alias("score"))
    ranked = found[0]
    for more in found[1:]:
        ranked = ranked.unionByName(more)
    return ranked.select("item_id", F.row_number().over(best).alias("rank"), "doc_id", "score").filter(F.col("rank") <= k)
