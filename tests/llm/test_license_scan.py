"""The scan equals looking at every block of every text."""

import math
import random

from nestkit.llm.license_scan import NOTICES, Template, scan_licenses
from nestkit.llm.words import words

DOCS = "doc_id long, text string, matches string"
PHRASES = [Template("mit", "under the mit license", exact=True), Template("twice", "the the cat", exact=True)]


def brute_force(text, templates, containment):
    """All words of ``text`` that stand in a matching block, by template, and the best containment."""
    listed, out = words((text or "").encode()), {}
    for n, template in enumerate(templates):
        sequence = words(template.text.encode())
        wanted = set(sequence)
        least = len(wanted) if template.exact else math.ceil(containment * len(wanted) - 1e-9)
        for at in range(max(1, len(listed) - len(sequence) + 1)):
            block = listed[at : at + len(sequence)]
            if block == sequence if template.exact else wanted and len(wanted & set(block)) >= least:
                covered, best = out.get(n, (set(), 0))
                out[n] = covered | set(range(at, at + len(block))), max(best, len(wanted & set(block)) / len(wanted))
    return out


def random_texts(n):
    rng = random.Random(5)
    for _ in range(n):
        parts = []
        for _ in range(rng.randint(0, 4)):
            notice = rng.choice(NOTICES[:4] + PHRASES).text.split()
            for _ in range(rng.randint(0, 3)):
                notice[rng.randrange(len(notice))] = rng.choice(["changed", "the", "license", "MIT"])
            parts += notice + rng.choices(["the", "of", "software", "cat", "under"], k=rng.randint(0, 12))
        yield " ".join(parts)


def test_equals_comparing_all_blocks(spark):
    templates = PHRASES + NOTICES[:4] + [Template("none", "...")]
    texts = [*random_texts(150), None, "", " \n ", "Under the MIT-License", "the the the cat", "x " * 50_000 + "under the mit license"]
    found = scan_licenses(spark.createDataFrame([(i, t, "") for i, t in enumerate(texts)], DOCS), templates).collect()
    assert len(found) == len(texts)
    for row in found:
        text = texts[row["doc_id"]]
        expected = brute_force(text, templates, 0.8)
        assert row["n_words"] == len(words((text or "").encode()))
        by_label = {}
        for n, (covered, best) in expected.items():
            known, known_best = by_label.get((templates[n].label, templates[n].exact), (set(), 0))
            by_label[templates[n].label, templates[n].exact] = known | covered, max(best, known_best)
        got = {}
        for m in row["matches"]:
            known, best = got.get((m["label"], m["exact"]), (set(), 0))
            got[m["label"], m["exact"]] = known | set(range(m["start"], m["end"])), max(best, m["containment"])
        assert got.keys() == by_label.keys(), text
        for label, (covered, best) in by_label.items():
            assert got[label][0] >= covered and abs(got[label][1] - best) < 1e-9
            if label[1]:
                assert got[label][0] == covered


def test_every_place_of_a_phrase_counts(spark):
    text = "under the mit license. Under The MIT License\nunder the mit licence"
    docs = spark.createDataFrame([(1, text, ""), (1, text, ""), (None, text, "")], DOCS)
    found = scan_licenses(docs, PHRASES).collect()
    assert [[m["start"] for m in r["matches"]] for r in found] == [[0, 4]] * 3
    assert scan_licenses(docs.limit(0), PHRASES).count() == 0


def test_clean_text_has_no_notice(spark):
    text = "The licence of this software was discussed. Permission to use the general terms of the public was granted under conditions."
    (row,) = scan_licenses(spark.createDataFrame([(1, text, "")], DOCS)).collect()
    assert row["matches"] == []
