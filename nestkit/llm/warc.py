"""Write web pages as WARC archives and read archives back record by record.

Each record is a gzip member of its own, so an archive can be cut and joined at
record boundaries. The reader goes through a file from start to end with
bounded memory: it inflates one member after the other, takes as many bytes as
``Content-Length`` says, and checks each digest.
"""

from __future__ import annotations

import base64
import hashlib
import zlib
from collections.abc import Iterator
from typing import BinaryIO

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nestkit.llm.files import full_uri, new_file, opened
from nestkit.operators.skew import lookup_join
from nestkit.session import scratch_path, written

_PAGE_ID = "urn:page:"
_SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_CHUNK = 1 << 18


class ArchiveError(ValueError):
    """A record is cut short, has no valid header, or doesn't match its digest."""


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _head(lines: list[tuple[str, str]], first: str) -> bytes:
    clean = ("".join(" " if c in "\r\n" else c for c in value) for _, value in lines)
    return "".join([first, "\r\n", *(f"{k}: {v}\r\n" for (k, _), v in zip(lines, clean)), "\r\n"]).encode()


def record(page_id: int, url: str | None, payload: bytes, refers_to: int | None = None) -> bytes:
    """One page as a gzip member; a revisit holds the HTTP header without the payload."""
    http = _head([("Content-Type", "text/html; charset=utf-8"), ("Content-Length", str(len(payload)))], "HTTP/1.1 200 OK")
    block = http if refers_to is not None else http + payload
    fields = [
        ("WARC-Type", "response" if refers_to is None else "revisit"),
        ("WARC-Record-ID", f"<{_PAGE_ID}{page_id}>"),
        ("WARC-Target-URI", url or ""),
        ("WARC-Payload-Digest", f"sha1:{payload_digest(payload)}"),
        ("WARC-Block-Digest", f"sha1:{payload_digest(block)}"),
        ("Content-Type", "application/http; msgtype=response"),
        ("Content-Length", str(len(block))),
    ]
    if refers_to is not None:
        fields[2:2] = [("WARC-Refers-To", f"<{_PAGE_ID}{refers_to}>"), ("WARC-Profile", _SAME_PAYLOAD)]
    packer = zlib.compressobj(6, wbits=31)
    return packer.compress(_head(fields, "WARC/1.1") + block + b"\r\n\r\n") + packer.flush()


def _members(stream: BinaryIO) -> Iterator[Iterator[bytes]]:
    """For each gzip member its inflated content in pieces of bounded size."""
    raw = stream.read(_CHUNK)

    def content() -> Iterator[bytes]:
        nonlocal raw
        member = zlib.decompressobj(wbits=31)
        while not member.eof:
            if not raw and not (raw := stream.read(_CHUNK)):
                raise ArchiveError("the archive ends within a record")
            try:
                piece = member.decompress(raw, _CHUNK)
            except zlib.error as e:
                raise ArchiveError(f"not a gzip member: {e}") from e
            raw = member.unused_data if member.eof else member.unconsumed_tail
            if piece:
                yield piece
        raw = raw or stream.read(_CHUNK)

    while raw:
        yield content()


def _fields(head: bytes) -> dict[str, str]:
    lines = head.decode("utf-8", "replace").split("\r\n")[1:]
    return {k.strip().lower(): v.strip() for k, _, v in (x.partition(":") for x in lines)}


def _through_blank_line(held: bytearray, pieces: Iterator[bytes]) -> bytes:
    while (end := held.find(b"\r\n\r\n")) < 0:
        if (piece := next(pieces, None)) is None:
            raise ArchiveError("a record's header has no end")
        held += piece
    head = bytes(held[:end])
    del held[: end + 4]
    return head


def read_records(stream: BinaryIO, keep_payload: bool = True) -> Iterator[dict]:
    """Read an archive's records in order, verifying the SHA-1 digests that they have.

    Yields ``headers``, ``payload_bytes``, ``payload_digest`` (None if a revisit
    names none) and, unless ``keep_payload`` is false, ``payload``. The payload is
    what follows the HTTP header of a response, and the whole block of records of
    other types. A revisit has none; its length is the one its HTTP header gives, if
    any. Raises :class:`ArchiveError` on a damaged record.
    """
    for pieces in _members(stream):
        held = bytearray()
        head = _through_blank_line(held, pieces)
        if not head.startswith(b"WARC/"):
            raise ArchiveError("a record doesn't start with its version")
        headers = _fields(head)
        kind = headers.get("warc-type")
        if not headers.get("content-length", "").isdigit():
            raise ArchiveError("a record doesn't say its length")
        left, block, payload, kept = int(headers["content-length"]), hashlib.sha1(), hashlib.sha1(), []
        http = bytearray() if kind in ("response", "revisit") and headers.get("content-type", "application/http").startswith("application/http") else None
        size, said = 0, None
        while left:
            if not held:
                held += next(pieces, b"")
                if not held:
                    raise ArchiveError("a record is shorter than its length says")
            part = bytes(held[:left])
            del held[: len(part)]
            left -= len(part)
            block.update(part)
            if http is not None:
                http += part
                if (end := http.find(b"\r\n\r\n")) < 0:
                    continue
                said, part, http = _fields(bytes(http[:end])).get("content-length"), bytes(http[end + 4 :]), None
            payload.update(part)
            size += len(part)
            if keep_payload:
                kept.append(part)
        if bytes(held) + b"".join(pieces) != b"\r\n\r\n":
            raise ArchiveError("a record is longer than its length says")
        if http:
            raise ArchiveError("an HTTP header doesn't end")
        found = {"warc-block-digest": block} | ({"warc-payload-digest": payload} if kind != "revisit" else {})
        for name, digest in found.items():
            algorithm, _, expected = headers.get(name, "").partition(":")
            if algorithm == "sha1" and expected != base64.b32encode(digest.digest()).decode():
                raise ArchiveError(f"{headers.get('warc-record-id')} doesn't match its {name}")
        if kind == "revisit":
            size, digest = int(said) if said and said.isdigit() else None, headers.get("warc-payload-digest", "").removeprefix("sha1:") or None
        else:
            digest = base64.b32encode(payload.digest()).decode()
        yield {"headers": headers, "payload_bytes": size, "payload_digest": digest} | ({"payload": b"".join(kept)} if keep_payload else {})


def write_archives(pages: DataFrame, folder: str, least_shared_bytes: int = 0) -> DataFrame:
    """Write ``page_id, url, html`` as WARC files in ``folder``; returns their manifest, ``path, records``.

    Pages with equal payloads of at least ``least_shared_bytes`` are stored
    once, by the page with the smallest id; the others become revisits of it.
    A NULL html is an empty payload and a NULL url an empty target. Rows that
    repeat a page_id with the same payload become responses alike.
    """
    html = F.coalesce("html", F.lit(""))
    payload = F.struct(F.sha1(html.cast("binary")).alias("sha1"), F.octet_length(html).alias("size"))
    named = pages.select("page_id", payload.alias("p")).select("page_id", "p.*").filter(F.col("size") >= least_shared_bytes)
    first = named.groupBy("sha1", "size").agg(F.min("page_id").alias("refers_to"), F.count(F.lit(1)).alias("n")).filter("n > 1")
    revisits = lookup_join(named, first, ["sha1", "size"]).filter("page_id != refers_to").select("page_id", "refers_to").distinct()

    folder = full_uri(pages.sparkSession, folder)

    def archive(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        batches = (b for b in batches if len(b))
        if (batch := next(batches, None)) is None:
            return
        n = 0
        with new_file(folder, ".warc.gz") as (path, out):
            while batch is not None:
                for page_id, url, text, other in zip(batch["page_id"].tolist(), batch["url"], batch["html"], batch["refers_to"]):
                    out.write(record(page_id, url, (text or "").encode(), None if pd.isna(other) else int(other)))
                n += len(batch)
                batch = next(batches, None)
        yield pd.DataFrame({"path": [path], "records": [n]})

    rows = pages.select("page_id", "url", "html").join(revisits, "page_id", "left")
    return written(rows.mapInPandas(archive, "path string, records long"), "manifest")


def read_archives(manifest: DataFrame) -> DataFrame:
    """Read the archives named in ``path``: one row per record, without its payload.

    Returns ``page_id, payload_bytes, payload_digest, record_type, refers_to``.
    """

    def records(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        columns = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
        page = lambda x: None if x is None else int(x.removeprefix(f"<{_PAGE_ID}").rstrip(">"))
        for path in (p for b in batches for p in b["path"]):
            rows = []
            with opened(path) as stream:
                for r in read_records(stream, keep_payload=False):
                    h = r["headers"]
                    rows.append((page(h["warc-record-id"]), r["payload_bytes"], r["payload_digest"], h["warc-type"], page(h.get("warc-refers-to"))))
                    if len(rows) == 10_000:
                        yield pd.DataFrame(rows, columns=columns).astype({"refers_to": "Int64"})
                        rows = []
            yield pd.DataFrame(rows, columns=columns).astype({"refers_to": "Int64"})

    schema = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long"
    files = manifest.sparkSession.sparkContext.defaultParallelism * 4
    return manifest.select("path").repartition(files).mapInPandas(records, schema)


def archive_round_trip(pages: DataFrame, least_shared_bytes: int = 0) -> DataFrame:
    """Archive pages in the session's shared folder and describe them as read back."""
    folder = scratch_path(pages.sparkSession, "warc")
    return read_archives(write_archives(pages, folder, least_shared_bytes))
