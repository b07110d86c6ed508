"""Operators on texts against brute force, on small rows with odd cases."""

import hashlib
import random
import re
from collections import defaultdict

import numpy as np
import pytest
import xxhash

from nestkit.llm.decontaminate import find_contamination
from nestkit.llm.line_dedup import _shared_values, dedup_lines, plain, shingles
from nestkit.llm.repeats import cut_repeats
from nestkit.llm.simhash import near_duplicate_groups, text_fingerprint
from nestkit.llm.toxicity import Restorer, letter_counts, score_toxicity

ODD_TEXTS = [None, "", "   \n\t ", "One", "É" * 300, "ab " * 3000]


def texts(seed: int, n: int) -> list[tuple]:
    """Made-up documents: near copies, shared passages, and odd rows; the last two rows are equal."""
    rnd = random.Random(seed)
    word = lambda: "".join(rnd.choice("abcdeé") for _ in range(rnd.randrange(2, 8)))
    base = [" ".join(word() for _ in range(90)) for _ in range(5)]
    rows = []
    for _ in range(n):
        words = rnd.choice(base).split()[rnd.randrange(20) :]
        if rnd.random() < 0.6:
            words[rnd.randrange(len(words))] = word()
        rows.append("\n".join([" ".join(words[:30]), " ".join(words[30:])]))
    rows += ODD_TEXTS
    out = [(i, t, "x") for i, t in enumerate(rows)]
    return [*out, out[0]]


def documents(spark, rows):
    """With an extra column whose name an operator uses itself."""
    return spark.createDataFrame(rows, "doc_id long, text string, start string").repartition(4)


def smallest_reachable(nodes, linked):
    parent = {x: x for x in nodes}

    def top(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a in nodes:
        for b in nodes:
            if b < a and linked(a, b):
                x, y = top(a), top(b)
                parent[max(x, y)] = min(x, y)
    return {x: top(x) for x in nodes}


def test_fingerprint_counts_every_shingle():
    def slow(text):
        words = (text or "").encode().lower().split()
        found = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(x, 42) for x in found]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    for _, text, _ in texts(1, 20):
        assert text_fingerprint(text) == slow(text)


def test_simhash_groups_equal_all_pairs(spark):
    rows = texts(2, 60)
    found = {r.doc_id: r for r in near_duplicate_groups(documents(spark, rows)).collect()}
    bits = {i: text_fingerprint(t) for i, t, _ in rows}
    expected = smallest_reachable(sorted(bits), lambda a, b: (bits[a] ^ bits[b]).bit_count() <= 2)
    assert {i: (int(r.fingerprint, 16), r.component_id) for i, r in found.items()} == {i: (bits[i], expected[i]) for i in bits}
    with pytest.raises(ValueError):
        near_duplicate_groups(documents(spark, rows), max_distance=3)


def test_repeats_equal_a_set_of_all_windows(spark):
    rows = texts(3, 50)
    found = {r.doc_id: bytes(r.kept) for r in cut_repeats(documents(spark, rows)).collect()}
    seen, kept = set(), {}
    for doc_id, text, _ in rows[:-1]:
        data = (text or "").encode()
        gone = set()
        for i in range(len(data) - 99):
            if data[i : i + 100] in seen:
                gone.update(range(i, i + 100))
            seen.add(data[i : i + 100])
        kept[doc_id] = bytes(c for i, c in enumerate(data) if i not in gone)
    assert found == kept


def test_decontamination_equals_word_windows(spark):
    rows = texts(4, 40)
    items = [(1, " ".join(rows[0][1].split()[5:30])), (2, rows[0][1].upper()), (10, "one"), (3, None), (4, "!?"), (5, "ab, ab")]
    found = {r.doc_id: r for r in find_contamination(documents(spark, rows), spark.createDataFrame(items, "item_id int, text string")).collect()}
    words = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    windows = defaultdict(set)
    for item, text in items:
        w = words(text)
        for i in range(len(w) - min(13, len(w)) + 1 if w else 0):
            windows[tuple(w[i : i + 13])].add(str(item))
    for doc_id, text, _ in rows:
        w, hit, named = words(text), set(), set()
        for n in {len(x) for x in windows}:
            for i in range(len(w) - n + 1):
                if tuple(w[i : i + n]) in windows:
                    hit.update(range(i, i + n))
                    named |= windows[tuple(w[i : i + n])]
        r = found[doc_id]
        assert (r.n_words, r.n_hit, r.item_ids) == (len(w), len(hit), sorted(named))
        assert r.contaminated == (len(hit) > 0 and 20 * len(hit) >= len(w))


def test_line_dedup_keeps_the_first_of_similar_lines(spark):
    rows = texts(5, 40)
    found = {r.doc_id: r.text for r in dedup_lines(documents(spark, rows)).collect()}
    lines = {(i, n): shingles(plain(x)) for i, t, _ in rows for n, x in enumerate((t or "").split("\n")) if plain(x)}
    first = smallest_reachable(sorted(lines), lambda a, b: len(lines[a] & lines[b]) >= 0.8 * len(lines[a] | lines[b]))
    for doc_id, text, _ in rows:
        kept = None if text is None else "\n".join(x for n, x in enumerate(text.split("\n")) if first.get((doc_id, n), (doc_id, n)) == (doc_id, n))
        assert found[doc_id] == kept


def test_line_dedup_compares_short_lines(spark):
    rows = ["Top\n\nAll rights reserved.\n-", "top\n\nall  rights reserved.\nStop", "-\nread more about this topic here\nTo", "Read more about this topic here!"]
    found = {r.doc_id: r.text for r in dedup_lines(spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")).collect()}
    assert found == {0: rows[0], 1: "\nStop", 2: "read more about this topic here\nTo", 3: ""}


def test_line_dedup_with_repeated_and_missing_ids(spark):
    long = "a line that is long enough to be compared"
    rows = [(1, long), (1, f"x\ny\n{long}"), (1, f"x\ny\n{long}"), (None, f"{long}\nz"), (None, None), (2, long)]
    found = dedup_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((str(r.doc_id), str(r.text)) for r in found) == sorted([("None", f"{long}\nz"), ("None", "None"), ("1", ""), ("1", "x\ny"), ("1", "x\ny"), ("2", "")])


def test_line_dedup_finds_all_similar_lines_of_one_template(spark):
    """Made-up lines of one template; few are similar, and those that are stand anywhere."""
    rnd = random.Random(7)
    word = lambda n: "".join(rnd.choice("abcdefghijklmnopqrstuvwxyz") for _ in range(n))
    template = " ".join(word(6) for _ in range(22))
    lines = [f"{word(13)} {template} {word(13)}" for _ in range(2500)]
    lines += [f"{x[:-6]}{word(6)}" for x in lines[:1500]]
    rnd.shuffle(lines)
    number = {}
    has = np.zeros((len(lines), 1 << 17), dtype=np.float32)
    for i, line in enumerate(lines):
        has[i, [number.setdefault(x, len(number)) for x in shingles(line)]] = 1
    has = has[:, : len(number)]
    both, sizes = has @ has.T, has.sum(axis=1)
    alike = both >= 0.8 * (sizes[:, None] + sizes - both)
    assert 1000 < (alike.sum() - len(lines)) / 2 < 4000
    first = list(range(len(lines)))
    for a, b in np.argwhere(np.triu(alike, 1)).tolist():
        x, y = sorted((first[a], first[b]))
        first = [x if f == y else f for f in first] if x != y else first
    docs = spark.createDataFrame(list(enumerate(lines)), "doc_id long, text string")
    kept = {r.doc_id for r in dedup_lines(docs).filter("n_removed = 0").collect()}
    assert kept == set(first)


def test_disguised_words_are_restored(spark):
    corpus = [(0, "the idiot is stupid and a moron or a loser " * 20)]
    restorer = Restorer(letter_counts(spark.createDataFrame(corpus, "doc_id long, text string")))
    for shown, word in {"an id1ot": "idiot", "m o r o n": "moron", "looooser": "loser", "s-t-u-p-i-d": "stupid"}.items():
        assert word in restorer.restore(shown)


def test_spaced_words_are_restored_wherever_they_stand(spark):
    """Made-up disguises behind quotes and brackets, and of two different letters."""
    corpus = [(0, "the idiot is a poop and an idiot " * 20)]
    restorer = Restorer(letter_counts(spark.createDataFrame(corpus, "doc_id long, text string")))
    for shown, word in {'"i.d.i.o.t"': "idiot", "an (i-d-i-o-t)": "idiot", "such p o o p": "poop", "“i d i o t”": "idiot", "[i*d*i*o*t], so": "idiot"}.items():
        assert word in restorer.restore(shown), shown


def test_toxicity_on_texts_it_has_not_seen(spark):
    """Made-up insults between made-up words; every third text is toxic."""
    rnd = random.Random(6)
    word = lambda: "".join(rnd.choice("aeioubcdlmnrst") for _ in range(6))
    rows = []
    for i in range(400):
        words = [word() for _ in range(30)]
        if i % 3 == 0:
            words[3:5] = ["idiot", "moron"] if i < 300 else ["id1ot", "m0r0n"]
        rows.append((i, " ".join(words), int(i % 3 == 0)))
    rows += [(1000 + i, t, None) for i, t in enumerate(ODD_TEXTS)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    scores = {r.doc_id: r for r in score_toxicity(docs, docs.filter("doc_id < 300")).collect()}
    assert all(scores[i].predicted == toxic for i, _, toxic in rows if 300 <= i < 1000)
    assert all(0 <= r.score <= 1 for r in scores.values()) and scores[1000].predicted == 0


@pytest.mark.parametrize("operator", [near_duplicate_groups, cut_repeats, dedup_lines, lambda d: score_toxicity(d, d.withColumn("toxic", d.doc_id.cast("int")))])
def test_empty_tables_give_no_rows(spark, operator):
    assert operator(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_decontamination_without_items(spark):
    none = spark.createDataFrame([], "item_id int, text string")
    rows = find_contamination(documents(spark, [(1, "a b", "")]), none).collect()
    assert [(r.n_words, r.n_hit, r.contaminated) for r in rows] == [(2, 0, False)]
    assert hashlib.sha256(",".join(rows[0].item_ids).encode()).hexdigest().startswith("e3b0c442")


def test_shared_values_are_found_across_batches(spark):
    """Groups of one to four equal values, with batches of any size between them."""
    rows = [(n, value, 0) for n, value in enumerate([5, 1, 1, 2, 3, 3, 3, 3, 4, 6, 6, 7])]
    bands = spark.createDataFrame(rows, "line long, value long, next long")
    batch = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(batch)
    try:
        for size in ("1", "2", "3", before):
            spark.conf.set(batch, size)
            assert sorted(r.line for r in _shared_values(bands).collect()) == [1, 2, 4, 5, 6, 7, 9, 10]
    finally:
        spark.conf.set(batch, before)
