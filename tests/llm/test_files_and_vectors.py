"""Round trips of archives and token files, packing bounds, URL rules and search recall."""

import gzip
import io
import os
import zlib

import numpy as np
import pytest

from nestkit.llm import token_store
from nestkit.llm.packing import best_fit_decreasing, bin_completion, fewest_sequences, pack_sequences
from nestkit.llm.token_store import DamagedBlock, MAGIC, decode_ids, encode_ids, pack_block, read_blocks, store_round_trip
from nestkit.llm.tokens import TextEncoder
from nestkit.llm.url_reputation import judge_urls
from nestkit.llm.vector_search import nearest_vectors
from nestkit.llm.warc import ArchiveError, archive_round_trip, payload_digest, read_records, record

TEXTS = [None, "", "It's  two\n\nlines\tand a tab", "Über <|endoftext|> façade " * 400, " lead", "trail ", "a b　c"]


def tokenizer_file(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.mark.parametrize("name, drops_space", [("byte_bpe_50k.json", False), ("word_bpe_49k.json", True)])
def test_word_by_word_encoding_equals_whole_texts(name, drops_space):
    tokens = TextEncoder(tokenizer_file(name), drops_space)
    # Made up for the test: letters that change when lowered or composed, marks, and punctuation around them.
    letters = np.random.default_rng(5).choice(list("abİΣßé\u0301\u0958's.,!<|>_-12² \n漢"), (500, 30))
    for text in [t or "" for t in TEXTS] * 2 + ["".join(x) for x in letters]:
        assert np.frombuffer(tokens.encode(text), "<u4").tolist() == tokens.tokenizer.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("n, top", [(0, 1), (1, 7), (300, 1), (5000, 50_257), (70_000, 300)])
def test_coder_round_trip(n, top):
    ids = np.random.default_rng(n).zipf(1.3, n) % top
    bits = max(2, -(-int(top).bit_length() // 2) * 2)
    assert (decode_ids(encode_ids(ids, bits), n, bits) == ids).all()


@pytest.mark.parametrize("ids, bits", [([7], 3), ([5] * 3000, 3), ([1 << 31, 3, 1 << 31], 32), (np.repeat(np.arange(24), (1.618 ** np.arange(24)).astype(int)), 5)])
def test_coder_round_trip_of_unusual_trees(ids, bits):
    ids = np.random.default_rng(1).permutation(ids)
    assert (decode_ids(encode_ids(ids, bits), len(ids), bits) == ids).all()


def test_frequent_ids_take_few_steps(monkeypatch):
    steps, take = [], token_store._CHANCE.take

    class Counted:
        def take(self, *args, **options):
            steps.append(1)
            return take(*args, **options)

    monkeypatch.setattr(token_store, "_CHANCE", Counted())
    ids = np.random.default_rng(2).choice([50_000, 1, 2, 3], 256 * 100, p=[0.85, 0.05, 0.05, 0.05])
    encode_ids(ids, 16)
    assert len(steps) < 256 * 2  # a lane holds 256 ids


def test_damaged_blocks_are_noticed():
    block = bytearray(pack_block([1], [np.arange(500, dtype="<u4").tobytes()]))
    assert [i for i, _ in read_blocks(io.BytesIO(MAGIC + block))] == [1]
    block[-1] ^= 1
    for bad in (MAGIC + block, MAGIC + block[:-9], b"other"):
        with pytest.raises(DamagedBlock):
            list(read_blocks(io.BytesIO(bad)))


def test_token_files_hold_every_document_in_order(spark):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string").repartition(3)
    plain = TextEncoder(tokenizer_file("byte_bpe_50k.json"), False).tokenizer
    start = 0
    for row in store_round_trip(docs, tokenizer_file("byte_bpe_50k.json")).orderBy("doc_id").collect():
        ids = plain.encode(TEXTS[row.doc_id] or "", add_special_tokens=False).ids + [0]
        assert (row.start, np.frombuffer(row.ids, "<u4").tolist()) == (start, ids)
        start += len(ids)


def test_packing_meets_the_bound_where_best_fit_does_not():
    counts = np.bincount([6, 6, 5, 5, 4, 4, 3, 3, 2, 2], minlength=11)
    packing = bin_completion(counts, 10)
    assert sum(n for _, n in packing) == fewest_sequences(counts, 10) == 4
    for seed in range(20):
        counts = np.bincount(np.random.default_rng(seed).integers(1, 101, 80), minlength=101)
        best, first = bin_completion(counts, 100), best_fit_decreasing(counts, 100)
        assert fewest_sequences(counts, 100) <= sum(n for _, n in best) <= sum(n for _, n in first)
        assert all(sum(x) <= 100 for x, _ in best)
        assert (sum(n * np.bincount(x, minlength=101) for x, n in best) == counts).all()


def test_sequences_are_gapless(spark):
    docs = spark.createDataFrame([*enumerate(TEXTS), (0, None)], "doc_id long, text string")
    rows = pack_sequences(docs, tokenizer_file("word_bpe_49k.json"), capacity=64).orderBy("sequence_id", "offset").collect()
    tokens = TextEncoder(tokenizer_file("word_bpe_49k.json"), True)
    end, last = 0, None
    for r in rows:
        end = 0 if r.sequence_id != last else end
        assert r.offset == end and 0 < r.length <= 64
        ids = tokens.encode(TEXTS[r.doc_id] or "") + b"\1\0\0\0"
        assert r.start == 64 * r.piece and r.ids_crc32 == zlib.crc32(ids[4 * r.start : 4 * (r.start + r.length)])
        end, last = end + r.length, r.sequence_id
        assert end <= 64


def test_archives_round_trip(spark):
    pages = [(5, "http://a/", "é" * 200_000), (2, None, "same"), (3, "x\r\ny", "same"), (4, "", None), (1, "u", "")]
    found = {r.page_id: r for r in archive_round_trip(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    for page_id, _, html in pages:
        data = (html or "").encode()
        assert (found[page_id].payload_bytes, found[page_id].payload_digest) == (len(data), payload_digest(data))
    assert {i: r.refers_to for i, r in found.items()} == {1: None, 2: None, 3: 2, 4: 1, 5: None}


def test_damaged_archives_are_noticed():
    good = record(1, "u", b"payload")
    assert next(read_records(io.BytesIO(good)))["payload"] == b"payload"
    changed = gzip.compress(gzip.decompress(good).replace(b"payload\r\n\r\n", b"Payload\r\n\r\n"))
    for bad in (good[:-12], changed, b"nothing", gzip.compress(b"HTTP/1.1\r\n\r\n")):
        with pytest.raises(ArchiveError):
            list(read_records(io.BytesIO(bad)))


def test_url_rules_come_before_reputation(spark):
    """Made-up hosts: one whose pages are all bad, one good, one without labels."""
    pages = [(i, "https://bad.site.test/x") for i in range(40)] + [(100 + i, "https://good.site.test/") for i in range(40)]
    pages += [(200, None), (201, "no host"), (202, "HTTP://New.Other.test:80/a?b#c"), (203, "http://bad.site.test/fine/1"), (204, "http://sub.bad.site.test/fine/")]
    outcomes = spark.createDataFrame([(i, int(i < 100)) for i, _ in pages[:80]], "page_id long, bad int")
    rows = judge_urls(spark.createDataFrame(pages, "page_id long, url string"), outcomes, {"site.test/fine/": "allow", "test/a": "block"})
    found = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in rows.collect()}
    assert found[0] == ("bad.site.test", "/x", None, "block") and found[100] == ("good.site.test", "/", None, "allow")
    assert found[200] == found[201] == ("", "", None, "allow")
    assert found[202] == ("new.other.test:80", "/a", None, "allow")
    assert found[203][2:] == found[204][2:] == ("site.test/fine/", "allow")


def test_hosts_without_labels_are_judged_by_their_domain(spark):
    """Made-up domains: all labelled hosts of one are bad, of the other good."""
    pages = [(i, f"https://h{i % 40}.{'bad' if i < 200 else 'good'}.test/") for i in range(400)]
    outcomes = spark.createDataFrame([(i, int(i < 200)) for i, _ in pages], "page_id long, bad int")
    pages += [(500, "https://new.bad.test/"), (501, "https://new.good.test/"), (502, "https://new.other.test/"), (503, "https://new.example/")]
    found = {r.page_id: r for r in judge_urls(spark.createDataFrame(pages, "page_id long, url string"), outcomes, {}).collect()}
    assert len(found) == len(pages) and [found[i].verdict for i in range(500, 504)] == ["block", "allow", "allow", "allow"]
    assert found[500].bad_share > 0.9 and found[501].bad_share < 0.1
    assert abs(found[502].bad_share - 0.5) < 0.1 and abs(found[503].bad_share - 0.5) < 0.1


def test_addresses_share_nothing(spark):
    """Made-up addresses: all labelled ones are bad."""
    pages = [(i, f"http://10.0.{i % 40}.7/") for i in range(400)] + [(500, "http://192.168.3.7:80/"), (501, "http://[::7]/")]
    outcomes = spark.createDataFrame([(i, 1) for i in range(400)] + [(900 + i, 0) for i in range(400)], "page_id long, bad int")
    good = [(900 + i, f"http://h{i % 40}.good.test/") for i in range(400)]
    found = {r.page_id: r.verdict for r in judge_urls(spark.createDataFrame(pages + good, "page_id long, url string"), outcomes, {}).collect()}
    assert found[0] == "block" and found[500] == found[501] == "allow"


def test_archives_of_other_writers():
    """Made-up records as crawlers write them: digests and HTTP lengths are optional."""

    def member(kind, block, *more):
        head = [b"WARC/1.0", b"WARC-Type: " + kind, b"WARC-Record-ID: <urn:uuid:1>", b"Content-Length: %d" % len(block), *more]
        return gzip.compress(b"\r\n".join(head) + b"\r\n\r\n" + block + b"\r\n\r\n")

    http = b"Content-Type: application/http; msgtype=response"
    records = [
        member(b"warcinfo", b"software: a crawler\r\n", b"Content-Type: application/warc-fields"),
        member(b"request", b"GET / HTTP/1.1\r\n\r\n", b"Content-Type: application/http; msgtype=request"),
        member(b"response", b"HTTP/1.1 200 OK\r\nServer: x\r\n\r\n<p>hi</p>", http),
        member(b"revisit", b"HTTP/1.1 304 Not Modified\r\n\r\n", http),
        member(b"metadata", b""),
    ]
    found = list(read_records(io.BytesIO(b"".join(records))))
    assert [r["headers"]["warc-type"] for r in found] == ["warcinfo", "request", "response", "revisit", "metadata"]
    assert found[2]["payload"] == b"<p>hi</p>" and found[2]["payload_bytes"] == 9 and found[2]["payload_digest"] == payload_digest(b"<p>hi</p>")
    assert found[3]["payload_bytes"] is None and found[4]["payload"] == b""
    for damaged in (member(b"response", b"HTTP/1.1 200 OK", http), member(b"resource", b"x", b"WARC-Block-Digest: sha1:AAAA"), gzip.compress(b"WARC/1.0\r\nWARC-Type: metadata\r\n\r\n")):
        with pytest.raises(ArchiveError):
            list(read_records(io.BytesIO(damaged)))


def test_search_finds_the_nearest(spark):
    rng = np.random.default_rng(0)
    x = rng.standard_normal((4000, 8)) * rng.uniform(0.5, 2, (4000, 1))
    x[7] = x[3]
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(5000, None), (5001, [0.0] * 8), (5002, [float("nan")] * 8), (5003, [1.0]), (5004, [None] * 8)]
    found = nearest_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), "vec_id % 100 = 0", k=10).collect()
    by_query = {q: [r.vec_id for r in sorted(found, key=lambda r: r.rank) if r.query_id == q] for q in range(0, 4000, 100)}
    hits = 0
    for q, near in by_query.items():
        scores = x @ x[q]
        scores[q] = -np.inf
        assert len(near) == 10 and near == sorted(near, key=lambda i: (-(x[i] * x[q]).sum(), i))
        hits += len(set(near) & set(np.argsort(-scores)[:10].tolist()))
    assert hits >= 0.9 * 400


def test_search_with_too_few_vectors(spark):
    one = spark.createDataFrame([(1, [1.0])], "vec_id long, embedding array<double>")
    assert nearest_vectors(one, "true").count() == 0
