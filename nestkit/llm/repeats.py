"""Cut passages that already stand earlier in the corpus, by refining buckets of suffixes.

A suffix array would order every byte's suffix. To find repeats of ``depth``
bytes it is enough to order some: in every window of that length, the place
whose next ``GRAM`` bytes hash lowest stands for it, so equal windows choose
equal places, about one byte in 35. These places start in buckets of equal
grams. A bucket is refined by the identifier of all that its windows cover:
places still together are repeats, and places alone in their bucket are done.
Where a bucket holds different surroundings, as beside an edit, its windows go
through the same step again, first by eights that share a core, then singly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nestkit.session import written

GRAM = 32
_CHUNK, _STEP = 1 << 17, 8
_BASE = 0x9E3779B97F4A7C15
_BYTES = np.random.default_rng(20).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


#: Room for a chunk and the rest of the windows that begin in it.
_UP = _powers(_BASE, _CHUNK + 8192)
_DOWN = _powers(pow(_BASE, -1, 1 << 64), _CHUNK + 8192)


def _sums(data: np.ndarray) -> np.ndarray:
    """Prefix sums from which the hash of any part of ``data`` follows."""
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_BYTES[data] * _UP[: len(data)], out=sums[1:])
    return sums


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def _hashes(sums: np.ndarray, length: int) -> np.ndarray:
    return _mixed((sums[length:] - sums[:-length]) * _DOWN[: len(sums) - length])


def _lowest(keys: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every ``width`` neighbours."""
    size, n = 1, len(keys) - width + 1
    while 2 * size <= width:
        keys = np.minimum(keys[:-size], keys[size:])
        size *= 2
    return np.minimum(keys[:n], keys[width - size : width - size + n])


def _runs(data: np.ndarray, whole: np.ndarray, depth: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Neighbouring windows that chose the same place.

    ``whole`` marks the window starts to consider. Yields, by chunk, the first
    start and the number of windows, and hashes of the gram and of all that
    the windows cover.
    """
    low = np.uint64(2 * _CHUNK - 1)
    for at in range(0, len(data) - depth + 1, _CHUNK):
        part = data[at : at + _CHUNK + depth - 1]
        sums = _sums(part)
        grams = _hashes(sums, GRAM)
        place = _lowest((grams & ~low) | np.arange(len(grams), dtype=np.uint64), depth - GRAM + 1) & low
        starts = np.flatnonzero(whole[at : at + len(place)])
        if len(starts):
            chosen = place[starts].astype(np.int64)
            new = np.flatnonzero((np.diff(chosen, prepend=-1) != 0) | (np.diff(starts, prepend=-2) != 1))
            first, last = starts[new], starts[np.append(new[1:], len(starts)) - 1]
            covered = _mixed((sums[last + depth] - sums[first]) * _DOWN[first])
            yield first + at, last - first + 1, chosen[new] - first, grams[chosen[new]], covered


def _joined(batch: pd.DataFrame, depth: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The batch's texts as one array, with ids, starts, and the windows that lie in one text."""
    texts = [(x or "").encode() for x in batch["text"]]
    sizes = np.array([len(x) for x in texts])
    starts = np.cumsum(sizes) - sizes
    whole = np.ones(int(sizes.sum()), dtype=bool)
    for start, size in zip(starts.tolist(), sizes.tolist()):
        whole[start + max(0, size - depth + 1) : start + size] = False
    return np.frombuffer(b"".join(texts), np.uint8), batch["doc_id"].to_numpy(), starts, whole


def _later(bucket: np.ndarray, doc_id: np.ndarray, start: np.ndarray) -> np.ndarray:
    """Rows whose bucket also holds an earlier place; rows come in order of doc_id and start."""
    _, first, which = np.unique(bucket, return_index=True, return_inverse=True)
    first = first[which]
    return (doc_id != doc_id[first]) | (start != start[first])


def _rows(identifier: np.ndarray, doc_id: np.ndarray, start: np.ndarray, n: np.ndarray, on: np.ndarray, **keys: np.ndarray) -> pd.DataFrame:
    """Rows for the shuffle: of each identifier only the first place, and repeats joined to spans.

    So a passage that half of all documents share sends one row per batch. A
    span packs ``start`` and ``n``, and how far ``on`` the place lies; those of
    repeats are negative, and have buckets of their own that nothing else meets.
    """
    again = _later(identifier, doc_id, start)
    new = {k: x[~again] for k, x in keys.items()} | {"doc_id": doc_id[~again], "span": ((start << 31) | (n << 12) | on)[~again]}
    d, s, e = doc_id[again], start[again], (start + n)[again]
    if not len(d):
        return pd.DataFrame(new)
    cut = np.flatnonzero(np.append(True, (d[1:] != d[:-1]) | (s[1:] != e[:-1])))
    end = e[np.append(cut[1:], len(d)) - 1]
    own = _mixed(d[cut].astype(np.uint64) * np.uint64(_BASE) + s[cut].astype(np.uint64)).view(np.int64)
    old = dict.fromkeys(keys, own) | {"doc_id": d[cut], "span": ~((s[cut] << 31) | (end - s[cut]))}
    return pd.concat([pd.DataFrame(new), pd.DataFrame(old)])


def _refined(rows: DataFrame) -> DataFrame:
    """Mark what also stands earlier, and what shares a bucket with something different."""
    same = Window.partitionBy("bucket", "content").orderBy("doc_id", "span")
    first = F.first(F.struct("doc_id", "span")).over(same)
    rows = rows.withColumn("seen", (F.col("span") < 0) | (first < F.struct("doc_id", "span")))
    bucket = Window.partitionBy("bucket")
    rows = rows.withColumn("open", ~F.col("seen") & (F.min("content").over(bucket) != F.max("content").over(bucket)))
    span = F.when(F.col("span") < 0, F.bitwise_not("span")).otherwise(F.col("span"))
    low = span.bitwiseAND((1 << 31) - 1)
    n = F.when(F.col("span") < 0, low).otherwise(F.shiftright(low, 12))
    return rows.withColumns({"start": F.shiftright(span, 31), "n": n, "on": low.bitwiseAND(4095)})


def _eights(data: np.ndarray, runs: np.ndarray, depth: int) -> tuple[np.ndarray, ...]:
    """Cut runs of windows into groups of up to eight, placed alike around the runs' places.

    The windows of a group share a core; what the eight add to it on either
    side is packed into numbers, the nearest byte lowest. ``data`` has eight
    more bytes on both sides. Returns start, number and place of the windows,
    the core's hash, and both sides.
    """
    start, n, on = runs.T
    lowest, highest = (on - n + 1) // _STEP, on // _STEP
    groups = highest - lowest + 1
    run = np.repeat(np.arange(len(runs)), groups)
    group = (np.cumsum(groups) + lowest - 1)[run] - np.arange(len(run))  # so that starts ascend
    far, near = np.minimum(on[run], group * _STEP + _STEP - 1), np.maximum((on - n + 1)[run], group * _STEP)
    place = (start + on)[run]
    core, end = place - group * _STEP + 8, place - group * _STEP + 8 + depth - _STEP + 1
    sums = _sums(data)
    left, right = np.zeros(len(run), dtype=np.int64), np.zeros(len(run), dtype=np.int64)
    for k in range(_STEP - 1):
        left |= data[core - 1 - k].astype(np.int64) << (8 * k)
        right |= data[end + k].astype(np.int64) << (8 * k)
    hashes = _mixed((sums[end] - sums[core]) * _DOWN[core]).view(np.int64)
    return place - far, far - near + 1, far - group * _STEP, hashes, left, right


def _single_windows(rows: DataFrame) -> DataFrame:
    """The windows of open groups, each with the identifier of its bytes; repeats stay as they are."""
    nearest = lambda side, n: F.col(side).bitwiseAND(F.element_at(F.array(*[F.lit((1 << 8 * k) - 1) for k in range(_STEP)]), n + 1))
    window = lambda k: F.struct(
        F.xxhash64("bucket", F.col("on") - k, nearest("left", (F.col("on") - k).cast("int")), nearest("right", (_STEP - 1 - F.col("on") + k).cast("int"))).alias("content"),
        F.shiftleft(F.col("start") + k, 31).bitwiseOR(F.lit(1 << 12)).alias("span"),
    )
    old = F.array(F.struct(F.xxhash64("doc_id", "start").alias("content"), F.bitwise_not(F.shiftleft("start", 31).bitwiseOR(F.col("n"))).alias("span")))
    parts = F.when(F.col("seen"), old).otherwise(F.transform(F.sequence(F.lit(0).cast("long"), F.col("n") - 1), window))
    found = rows.filter("seen or open").select("doc_id", F.explode(parts).alias("w"))
    return found.select(F.col("w.content").alias("bucket"), F.lit(0).alias("content"), "doc_id", "w.span")


def _spans_by_document(marks: DataFrame) -> DataFrame:
    return marks.groupBy("doc_id").agg(F.collect_list(F.struct("start", "n", "on")).alias("spans"))


def cut_repeats(docs: DataFrame, depth: int = 100) -> DataFrame:
    """Remove every byte covered by a string of ``depth`` bytes that also starts earlier.

    Earlier means in a document with a smaller doc_id, or before in the same
    one; repeats may overlap and are judged on the texts as given. Returns
    ``doc_id, n_bytes``, the removed ``spans`` as an array of ``start, end`` in
    bytes, and the ``kept`` bytes. NULL and short texts keep everything; rows
    that repeat a doc_id count as one document and return a row each.
    """
    if not GRAM < depth < 4000:
        raise ValueError(f"depth must lie between {GRAM} and 4000")

    def places(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            data, ids, starts, whole = _joined(batch.sort_values("doc_id", kind="stable"), depth)
            if found := list(_runs(data, whole, depth)):
                first, n, on, grams, covered = map(np.concatenate, zip(*found))
                doc = np.searchsorted(starts, first, side="right") - 1
                content = covered.view(np.int64)
                yield _rows(content, ids[doc], first - starts[doc], n, on, bucket=grams.view(np.int64), content=content)

    def beside(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            batch = batch[batch["spans"].notna()].sort_values("doc_id", kind="stable")
            for doc_id, text, spans in zip(batch["doc_id"], batch["text"], batch["spans"]):
                data = np.frombuffer(bytes(8) + text.encode() + bytes(8), np.uint8)
                runs = np.array(sorted((x["start"], x["n"], x["on"]) for x in spans))
                for chunk in np.split(runs, np.flatnonzero(np.diff(runs[:, 0] // _CHUNK)) + 1):
                    at = chunk[0, 0] // _CHUNK * _CHUNK
                    start, *others = _eights(data[at : at + _CHUNK + 8100], chunk - [at, 0, 0], depth)
                    found.append((np.full(len(start), doc_id), start + at, *others))
            if found:
                ids, start, n, on, core, left, right = map(np.concatenate, zip(*found))
                content = _mixed(_mixed(core.view(np.uint64) + left.view(np.uint64)) + right.view(np.uint64) * np.uint64(64) + (n * 8 + on).view(np.uint64))
                yield _rows(content, ids, start, n, on, bucket=core, left=left, right=right)

    def without(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, text, spans in zip(batch["doc_id"], batch["text"], batch["spans"]):
                data, at, kept = (text or "").encode(), 0, []
                gone = _united([(s["start"], s["start"] + s["n"] + depth - 1) for s in (spans if spans is not None else ())])
                for start, end in gone:
                    kept.append(data[at:start])
                    at = end
                rows.append((doc_id, len(data), [{"start": a, "end": b} for a, b in gone], b"".join([*kept, data[at:]])))
            yield pd.DataFrame(rows, columns=["doc_id", "n_bytes", "spans", "kept"])

    docs = docs.select("doc_id", "text")
    marks = written(_refined(docs.mapInPandas(places, "bucket long, content long, doc_id long, span long")).filter("seen or open"), "places")
    # Both joins read one shuffle of the texts, which is why the first keeps documents without open places.
    texts = docs.join(_spans_by_document(marks.filter("open")), "doc_id", "left")
    groups = texts.mapInPandas(beside, "bucket long, left long, right long, doc_id long, span long")
    shape = F.when(F.col("span") < 0, F.lit(0)).otherwise(F.col("span").bitwiseAND((1 << 31) - 1))
    groups = _refined(groups.withColumn("content", F.xxhash64("left", "right", shape)))
    near = _refined(_single_windows(groups)).filter("seen")
    seen = marks.filter("seen").select("doc_id", "start", "n", "on").unionByName(near.select("doc_id", "start", "n", "on"))
    schema = "doc_id long, n_bytes long, spans array<struct<start: long, end: long>>, kept binary"
    return docs.join(_spans_by_document(seen), "doc_id", "left").mapInPandas(without, schema)


def _united(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Sorted spans, with those that touch or overlap made one."""
    out: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out
