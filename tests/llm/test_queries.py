"""The columns that ready-made queries derive, recomputed from the tables."""

import os
import zlib

from nestkit.llm import queries
from nestkit.llm.words import words
from test_merkle import digest


def documents(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    return folder, {r.doc_id: r for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}


def test_manifest_finds_lost_line_breaks(spark):
    folder, docs = documents(spark)
    found = queries.documents_manifest(spark, folder).collect()
    assert len(found) == len(docs) and len({r.root for r in found}) == 1
    for r in found:
        d = docs[r.doc_id]
        assert r.leaf == digest(d.doc_id, d.source, d.lang, d.n_chars, d.text)
        altered = zlib.crc32(str(d.doc_id).encode()) % 2 == 0 and "\n" in (d.text or "")
        assert r.verified == (r.folded_root == r.root) == (not altered)
    assert {r.verified for r in found} == {True, False}


def test_license_columns(spark):
    folder, docs = documents(spark)
    phrases = {"mit": "under the mit license", "apache-2": "apache license version 2", "cc-by-nc": "cc by nc"}
    found = queries.document_licenses(spark, folder).collect()
    assert len(found) == len(docs) and any(r.n_base for r in found)
    for r in found:
        listed = [w.decode() for w in words((docs[r.doc_id].text or "").encode())]
        places = [(at, label) for label, p in phrases.items() for at in range(len(listed)) if listed[at : at + len(p.split())] == p.split()]
        starts = [at for at, _ in places]
        assert (r.n_words, r.n_base, r.first_word, r.last_word) == (len(listed), len(places), min(starts, default=None), max(starts, default=None))
        assert r.base_labels == ",".join(sorted({label for _, label in places}))
        assert set(r.base_labels.split(",")) - {""} <= set(r.labels.split(",")) and 0 <= r.score <= 1
