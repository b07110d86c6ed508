"""Ranked search equals scoring every document for every item."""

import math
import random
import re

from nestkit.llm.ranked_search import ranked_documents, shared_sums

DOCS = "doc_id long, text string, score string"
ITEMS = "item_id long, text string, rank int"


def terms(text):
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lowered)


def brute_force(docs, items, k):
    listed = [(doc_id, terms(text)) for doc_id, text, *_ in docs]
    n_docs, n_words = sum(bool(t) for _, t in listed), sum(len(t) for _, t in listed)
    wanted = {}
    for item, text, *_ in items:
        wanted.setdefault(item, set()).update(terms(text))
    out = []
    for item, query in wanted.items():
        weight = {t: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * sum(t in d for _, d in listed) + 1))) for t in query}
        scores = []
        for doc_id, d in listed:
            m = 10 + 90 * len(d) * n_docs // n_words if d else 0
            scores.append((-sum(w * (10**9 * d.count(t) // (1000 * d.count(t) + 8 * m)) for t, w in weight.items() if t in d), doc_id is None, doc_id or 0))
        best = sorted(s for s in scores if s[0] < 0)[:k]
        out += [(item, n, None if missing else doc_id, -s) for n, (s, missing, doc_id) in enumerate(best, 1)]
    return sorted(out, key=repr)


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def random_texts(seed, n):
    rng = random.Random(seed)
    vocabulary = [f"w{i}" for i in range(60)] + ["Ünder", "STRASSE", "straße", "9"]
    return [rng.choice(" .,-\n").join(rng.choices(vocabulary, [1 / (i + 1) for i in range(len(vocabulary))], k=rng.randint(1, 40))) for _ in range(n)]


def test_equals_scoring_all_documents(spark):
    texts = random_texts(1, 300)
    docs = [(i, t, "x") for i, t in enumerate(texts)] + [(1000 + i, texts[0], "x") for i in range(30)]  # ties
    docs += [(None, texts[0], "x"), (7, texts[7], "x"), (2000, None, "x"), (2001, " .. ", "x"), (2002, "w1 " * 20_000, "x")]
    items = [(i, t, 0) for i, t in enumerate(random_texts(2, 25))] + [(100, texts[0], 0), (100, "w3", 0), (101, None, 0), (102, "unheard of", 0), (None, "w5 w6", 0)]
    docs_df, items_df = spark.createDataFrame(docs, DOCS).repartition(5), spark.createDataFrame(items, ITEMS)
    expected = brute_force(docs, items, 10)
    assert rows(ranked_documents(docs_df, items_df)) == expected
    assert rows(ranked_documents(docs_df, items_df, terms_per_pass=100)) == expected


def test_empty_tables_rank_nothing(spark):
    some_docs, some_items = spark.createDataFrame([(1, "a b", "")], DOCS), spark.createDataFrame([(1, "a b", 0)], ITEMS)
    assert rows(ranked_documents(some_docs, some_items.limit(0))) == []
    assert rows(ranked_documents(some_docs.limit(0), some_items)) == []
    assert ranked_documents(some_docs, some_items.limit(0)).columns == ["item_id", "rank", "doc_id", "score"]


def test_shared_sums_add_up_to_the_queries():
    rng = random.Random(3)
    queries = [sorted(rng.sample(range(40), rng.randint(0, 20))) for _ in range(50)] + [[1, 2, 3, 4]] * 3
    sums, left = shared_sums(queries, 40)

    def expand(node):
        return [node] if node < 40 else [t for part in sums[node - 40] for t in expand(part)]

    assert [sorted(t for node in q for t in expand(node)) for q in left] == queries
    assert len(sums) + sum(map(len, left)) < sum(map(len, queries))
    assert len(left[-1]) == 1  # the repeated query is one sum
