"""Keep one of all lines that say nearly the same, across all documents.

Lines are compared by their character shingles. MinHash signatures in bands
bring similar lines together, the shingles themselves decide, and connected
lines form one component, of which the first occurrence stays. Only different
lines are compared: copies share an id from the start.

Many lines of one template share a band. A few comparisons each join most of
those that belong together. Where a band's lines are still apart, all of them
are compared block by block, and only what connects them is returned.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nestkit.operators.graph import component_labels
from nestkit.operators.skew import lookup_join
from nestkit.session import written

SHINGLE = 8
BANDS, ROWS = 10, 4
_BATCH_CHARS = 1 << 17
_BLOCK_CHARS = 1 << 19
_NO_ID = -(1 << 63)
_FACTORS = np.random.default_rng(10).integers(1 << 30, 1 << 31, BANDS * ROWS, dtype=np.uint32) * np.uint32(2) + np.uint32(1)


def plain(line: str) -> str:
    """What counts when lines are compared: no case, and one blank for any white space."""
    line = line.lower()
    if line.isprintable() and "  " not in line:  # then single blanks are the only white space
        return line.strip(" ")
    return " ".join(line.split())


def shingles(line: str) -> set[str]:
    return {line[i : i + SHINGLE] for i in range(max(1, len(line) - SHINGLE + 1))}


def _line_id(line: str) -> int:
    return xxhash.xxh3_64_intdigest(line.encode()) - (1 << 63)


def _shingle_hashes(lines: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of the shingles of all lines, one line after the other, and where each line starts."""
    points = np.frombuffer("".join(x.ljust(SHINGLE, "\0") for x in lines).encode("utf-32-le"), "<u4").astype(np.uint64)
    sizes = np.array([max(SHINGLE, len(x)) for x in lines])
    starts = np.cumsum(sizes) - sizes
    hashes, other, width = points, np.empty_like(points), 1
    while width < SHINGLE:  # each step joins the hashes of neighbours to that of twice the length
        joined = np.multiply(hashes[:-width], np.uint64(0x9E3779B97F4A7C15), out=other[: len(hashes) - width])
        joined += hashes[width:]
        joined *= np.uint64(0xD6E8FEB86659FD93)
        hashes = np.right_shift(joined, np.uint64(32), out=hashes[: len(joined)])
        hashes ^= joined
        width *= 2
    inside = np.ones(len(points), dtype=bool)  # shingles that lie in one line
    ends = (starts + sizes)[:-1]
    for k in range(1, SHINGLE):
        inside[ends - k] = False
    return hashes[inside[: len(hashes)]], np.cumsum(sizes - SHINGLE + 1) - (sizes - SHINGLE + 1)


def _shingle_sets(lines: list[str]) -> list[np.ndarray]:
    """The hashes of each line's different shingles, ascending."""
    hashes, starts = _shingle_hashes(lines)
    ends = [*starts[1:].tolist(), len(hashes)]
    for start, end in zip(starts.tolist(), ends):
        hashes[start:end].sort()
    new = np.ones(len(hashes), dtype=bool)
    np.not_equal(hashes[1:], hashes[:-1], out=new[1:])
    new[starts] = True
    hashes, ends = hashes[new], np.cumsum(np.add.reduceat(new, starts, dtype=np.int64)).tolist()
    return [hashes[start:end] for start, end in zip([0, *ends], ends)]


def _shared(p: np.ndarray, q: np.ndarray) -> int:
    """How many shingles two sets have in common."""
    both = np.concatenate((p, q))
    both.sort()
    return int(np.count_nonzero(both[1:] == both[:-1]))


def signatures(lines: list[str]) -> np.ndarray:
    """One row per band with a 64-bit value per line; equal in a band with probability Jaccard ** ROWS."""
    hashes, starts = _shingle_hashes(lines)
    hashes = hashes.astype(np.uint32)
    scaled, bands = np.empty_like(hashes), np.zeros((BANDS, len(lines)), dtype=np.uint64)
    for k, factor in enumerate(_FACTORS):
        band = bands[k // ROWS]
        band ^= np.minimum.reduceat(np.multiply(hashes, factor, out=scaled), starts)
        band *= np.uint64(0xD6E8FEB86659FD93)
        band ^= band >> np.uint64(31)
    return bands.view(np.int64)


def _compared_lines(text: str | None) -> Iterator[tuple[int, str]]:
    for n, line in enumerate((text or "").split("\n")):
        if short := plain(line):
            yield n, short


_BAND_COLUMNS = [f"band_{k}" for k in range(BANDS)]


def _signed_lines(docs: DataFrame) -> DataFrame:
    """``line, doc, version, nth`` and the signature's bands of every line that isn't blank."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, lines, chars = [], {}, 0  # by text: the line's id and its place among the lines to sign

        def signed() -> pa.RecordBatch:
            columns = np.array(found, dtype=np.int64).T
            bands = signatures(list(lines))[:, columns[-1]]
            return pa.record_batch([pa.array(c) for c in (*columns[:-1], *bands)], ["line", "doc", "version", "nth", *_BAND_COLUMNS])

        for batch in batches:
            for doc, version, text in zip(*(c.to_pylist() for c in batch.columns)):
                for nth, line in _compared_lines(text):
                    if (known := lines.get(line)) is None:
                        known = lines[line] = (_line_id(line), len(lines))
                        chars += len(line)
                    found.append((known[0], doc, version, nth, known[1]))
                    if chars > _BATCH_CHARS:
                        yield signed()
                        found, lines, chars = [], {}, 0
        if found:
            yield signed()

    bands = ", ".join(f"{b} long" for b in _BAND_COLUMNS)
    return docs.select("doc", "version", "text").mapInArrow(sign, f"line long, doc long, version long, nth long, {bands}")


def _shared_values(bands: DataFrame) -> DataFrame:
    """The rows of ``bands`` whose ``value`` other rows have too.

    Most values belong to one line alone. Sorted by value only, which Spark does
    fast, rows need no more than a look at their neighbours.
    """
    columns = bands.columns

    def shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = np.zeros((len(columns), 0), dtype=np.int64)  # of the row held back, and whether the one before it is like it
        like = np.zeros(1, dtype=bool)
        for batch in batches:
            rows = np.hstack((rows, np.stack([c.to_numpy() for c in batch.columns])))
            value = rows[columns.index("value")]
            like = np.concatenate((like[-1:], value[1:] == value[:-1]))
            found = rows[:, :-1][:, like[:-1] | like[1:]]
            yield pa.record_batch([pa.array(c) for c in found], columns)
            rows = rows[:, -1:]
        found = rows[:, like[-1:]] if rows.size else rows
        yield pa.record_batch([pa.array(c) for c in found], columns)

    return bands.repartition("value").sortWithinPartitions("value").mapInArrow(shared, bands.schema)


def _neighbours(lines: DataFrame) -> DataFrame:
    """Lines that share a band's ``value`` with others, each with the ``first`` of them and the two before it.

    Lines with the same value are sorted by the next band, so that the most
    similar stand together. The first line has no row of its own.
    """
    after = dict(zip(_BAND_COLUMNS, [*_BAND_COLUMNS[1:], _BAND_COLUMNS[0]]))
    bands = F.inline(F.array(*[F.struct(F.col(b).alias("value"), F.col(n).alias("next")) for b, n in after.items()]))
    met = _shared_values(lines.select("line", bands))
    same = Window.partitionBy("value").orderBy("next", "line")
    met = met.withColumn("first", F.first("line").over(same)).withColumn("near", F.lag("line").over(same)).withColumn("next_near", F.lag("line", 2).over(same))
    return met.filter("near IS NOT NULL").drop("next")


def _pairs(rows: DataFrame) -> DataFrame:
    """Each pair of ``line`` and ``other`` once, as ``a`` and ``b``."""
    return rows.select(F.least("line", "other").alias("a"), F.greatest("line", "other").alias("b")).distinct()


def _texts(docs: DataFrame, first: DataFrame, pairs: DataFrame) -> DataFrame:
    """``line, text`` of all lines in ``pairs``."""
    wanted = pairs.select(F.col("a").alias("line")).unionByName(pairs.select(F.col("b").alias("line"))).distinct()
    places = first.join(wanted, "line").groupBy("first.doc", "first.version").agg(F.collect_list(F.struct("line", "first.nth")).alias("lines"))

    def texts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [(p["line"], plain(parts[p["nth"]])) for text, lines in zip(batch["text"], batch["lines"]) for parts in [text.split("\n")] for p in lines]
            yield pd.DataFrame(rows, columns=["line", "text"])

    return docs.select("doc", "version", "text").join(places, ["doc", "version"]).mapInPandas(texts, "line long, text string").dropDuplicates(["line"])


def _similar(texts: DataFrame, pairs: DataFrame, similarity: float) -> DataFrame:
    """The pairs whose shingle sets have at least this Jaccard similarity."""

    def alike(a: list[int], b: list[int], x: list[str], y: list[str]) -> list[bool]:
        texts = dict(zip(a, x)) | dict(zip(b, y))
        sets = dict(zip(texts, _shingle_sets(list(texts.values()))))
        found = []
        for i, j in zip(a, b):
            p, q = sets[i], sets[j]
            close = min(len(p), len(q)) >= similarity * max(len(p), len(q)) and min(len(texts[i]), len(texts[j])) >= SHINGLE
            both = _shared(p, q) if close else 0
            found.append(close and both >= similarity * (len(p) + len(q) - both))
        return found

    def verify(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            parts = (batch["x"].str.len() + batch["y"].str.len()).cumsum() // (4 * _BATCH_CHARS)
            for _, part in batch.groupby(parts.to_numpy()):
                yield part.loc[alike(*(part[c].tolist() for c in "abxy")), ["a", "b"]]

    x, y = texts.select(F.col("line").alias("a"), F.col("text").alias("x")), texts.select(F.col("line").alias("b"), F.col("text").alias("y"))
    return lookup_join(lookup_join(pairs, x, ["a"]), y, ["b"]).select("a", "b", "x", "y").mapInPandas(verify, "a long, b long")


def _mixed_groups(near: DataFrame, labels: DataFrame, texts: DataFrame) -> DataFrame:
    """``value, line, label, text`` of all lines in groups of a band that hold unconnected lines not compared so far."""
    larger = near.groupBy("value").agg(F.count(F.lit(1)).alias("n"), F.min("first").alias("line")).filter("n > 3")  # of up to four lines all pairs were compared
    members = lookup_join(near.select("value", "line"), larger.select("value"), ["value"]).unionByName(larger.select("value", "line"))
    members = lookup_join(members, labels.withColumnRenamed("node", "line"), ["line"], "left").withColumn("label", F.coalesce("label", "line"))
    mixed = members.groupBy("value").agg(F.min("label").alias("low"), F.max("label").alias("high")).filter("low != high")
    return lookup_join(lookup_join(members, mixed.select("value"), ["value"]), texts, ["line"])


def _in_blocks(members: DataFrame) -> DataFrame:
    """Deal each group into blocks that a task can compare: ``value, seeks, sought`` and the lines of both sides.

    Most lines of a group tend to have one label already. Only the others
    ``seek``, and every line is ``sought``. Each side is cut by the length of its
    texts, and each part of one side meets each part of the other.
    """
    size = F.length("text").cast("long")
    by_label = members.groupBy("value", "label").agg(F.sum(size).alias("chars"))
    groups = by_label.groupBy("value").agg(F.max_by("label", F.struct("chars", "label")).alias("main"), F.sum("chars").alias("all"), F.max("chars").alias("most"))
    parts = [F.ceil(c / _BLOCK_CHARS).alias(n) for c, n in ((F.col("all") - F.col("most"), "seeking_parts"), (F.col("all"), "sought_parts"))]
    rows = lookup_join(members, groups.select("value", "main", *parts), ["value"])

    def dealt(lines: DataFrame, own: str, other: str, seeks: bool) -> DataFrame:
        every = F.explode(F.sequence(F.lit(0).cast("long"), F.col(f"{other}_parts") - 1)).alias(other)
        return lines.select("value", F.pmod(F.xxhash64("line"), f"{own}_parts").alias(own), every, "line", "label", "text", F.lit(seeks).alias("seeks"))

    return dealt(rows.filter("label != main"), "seeking", "sought", True).unionByName(dealt(rows, "sought", "seeking", False))


def _bitmaps(shingle_sets: list[np.ndarray]) -> np.ndarray:
    """Bits that differ between two lines in no more places than their shingles do: the parity of shingles by hash."""
    sizes, bits = [*map(len, shingle_sets)], 64
    while bits < 2 * np.median(sizes):
        bits *= 2
    places = (np.concatenate(shingle_sets) % np.uint64(bits)).astype(np.int64) + np.repeat(np.arange(len(sizes)) * bits, sizes)
    odd = (np.bincount(places, minlength=len(sizes) * bits) & 1).astype(np.uint8)
    return np.packbits(odd.reshape(-1, bits), axis=1).view(np.uint64)


def _links(lines: np.ndarray, labels: np.ndarray, seeks: np.ndarray, texts: np.ndarray, similarity: float) -> list[tuple[int, int]]:
    """The pairs of one block that connect its labels."""
    unlike = (1 - similarity) / (1 + similarity)  # the most that similar lines differ by, as a share of their shingles
    _, rows, same = np.unique(lines, return_index=True, return_inverse=True)  # a line may be on both sides
    known = _shingle_sets(texts[rows].tolist())
    sizes, bits, sets = np.array([*map(len, known)])[same], _bitmaps(known)[same], [known[k] for k in same]
    labels, found = labels.copy(), []
    for x in np.flatnonzero(seeks):
        most = unlike * (sizes + sizes[x]) + 1e-6
        others = np.flatnonzero(~seeks & (labels != labels[x]) & (np.abs(sizes - sizes[x]) <= most))
        apart = np.bitwise_count(bits[others] ^ bits[x]).sum(axis=1)
        near = apart <= most[others]
        for y in others[near][np.argsort(apart[near], kind="stable")]:
            if labels[y] != labels[x]:
                both = _shared(sets[x], sets[y])
                if both >= similarity * (sizes[x] + sizes[y] - both):
                    found.append((lines[x], lines[y]))
                    labels[labels == labels[y]] = labels[x]
    return found


def _missing_links(blocks: DataFrame, similarity: float) -> DataFrame:
    """Pairs ``a, b`` of similar lines that connect all labels which similar lines of a block have.

    All pairs with different labels count. Those whose bitmaps differ too much
    can't be similar; the rest are compared by their shingles, the most similar
    first. A pair that proves similar makes its two labels one, so a block returns
    fewer pairs than it has lines.
    """
    block, columns = ["value", "seeking", "sought"], ["line", "label", "seeks", "text"]

    def link(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        # Blocks are many and mostly small. They arrive one after the other, and the last may go on in the next batch.
        now, held = None, []
        for batch in batches:
            found, keys, rows = [], batch[block].to_numpy(), [batch[c].to_numpy() for c in columns]
            cuts = [0, *(np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1).tolist(), len(keys)]
            for start, end in zip(cuts, cuts[1:]):
                if held and tuple(keys[start]) != now:
                    found += _links(*map(np.concatenate, zip(*held)), similarity)
                    held = []
                now = tuple(keys[start])
                held.append([c[start:end] for c in rows])
            yield pd.DataFrame(found, columns=["a", "b"])
        if held:
            yield pd.DataFrame(_links(*map(np.concatenate, zip(*held)), similarity), columns=["a", "b"])

    return blocks.repartition(*block).sortWithinPartitions(*block).select(*block, *columns).mapInPandas(link, "a long, b long")


def dedup_lines(docs: DataFrame, similarity: float = 0.8) -> DataFrame:
    """Remove lines that nearly repeat an earlier one; earlier is by doc_id, then by place.

    Lines are similar if their sets of 8-character shingles are, without
    regard to case and white space; a shorter line is its own only shingle.
    Blank lines stay. Returns the columns of ``docs`` with the remaining
    ``text``, and ``n_lines`` and ``n_removed``, which replace columns of that
    name. A NULL text stays NULL. Equal rows count as one document and keep the
    same lines; rows with one doc_id and different texts are documents of their
    own. A missing doc_id comes first.
    """
    source = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(_NO_ID)).alias("doc"), F.xxhash64("text").alias("version"), "text")
    signed = written(_signed_lines(source), "line-bands")
    first = F.min(F.struct("doc", "version", "nth")).alias("first")
    lines = written(signed.groupBy("line").agg(first, F.count(F.lit(1)).alias("n"), *[F.max(b).alias(b) for b in _BAND_COLUMNS]), "distinct-lines")
    near = written(_neighbours(lines), "band-neighbours")
    pairs = written(_pairs(near.select("line", F.explode(F.array("first", "near", "next_near")).alias("other")).filter("line != other")), "line-pairs")
    texts = written(_texts(source, lines.select("line", "first"), pairs), "lines")
    labels = component_labels(_similar(texts, pairs, similarity), "a", "b")
    mixed = written(_mixed_groups(near, labels, texts), "mixed-groups")
    if not mixed.isEmpty():
        known = labels.select(F.col("node").alias("a"), F.col("label").alias("b"))
        labels = component_labels(known.unionByName(_missing_links(_in_blocks(mixed), similarity)), "a", "b")
    labels = labels.unionByName(labels.select(F.col("label").alias("node"), "label").distinct())
    members = lines.join(labels, lines["line"] == labels["node"], "left").filter("n > 1 OR label IS NOT NULL")
    members = members.select("line", "first", "n", F.coalesce("label", "line").alias("label"))
    stays = members.groupBy("label").agg(F.min("first").alias("stays"), F.sum("n").alias("all")).filter(F.col("all") > 1)
    repeated = lookup_join(members.select("line", "label"), stays, ["label"]).select("line", "stays")
    gone = lookup_join(signed.select("line", "doc", "version", "nth"), repeated, ["line"]).filter(F.struct("doc", "version", "nth") != F.col("stays"))
    gone = gone.groupBy("doc", "version").agg(F.collect_set("nth").alias("gone"))

    gone = gone.select(F.col("doc").alias("_doc"), F.col("version").alias("_version"), F.col("gone").alias("_gone"))
    same = (F.coalesce(docs["doc_id"].cast("long"), F.lit(_NO_ID)) == gone["_doc"]) & (F.xxhash64(docs["text"]) == gone["_version"])
    parts = F.split(F.coalesce("text", F.lit("")), "\n")
    left = F.array_join(F.filter(parts, lambda _, n: ~F.array_contains("_gone", n)), "\n")
    marked = docs.join(gone, same, "left").withColumns({"n_lines": F.size(parts), "n_removed": F.greatest(F.size("_gone"), F.lit(0))})
    return marked.withColumn("text", F.when(F.col("_gone").isNull(), F.col("text")).otherwise(left)).drop("_doc", "_version", "_gone")
