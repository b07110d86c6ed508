"""Near-duplicate documents by SimHash, found by meeting in the middle.

Two fingerprints that differ in at most ``max_distance`` bits have a value in
common among those within half that distance of each. So every distinct
fingerprint emits its ball of variants, equal variants meet in a shuffle, and
what meets is verified and linked. A variant gathers at most as many distinct
fingerprints as its ball holds, however many documents share one.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nestkit.operators.graph import component_labels
from nestkit.operators.skew import lookup_join
from nestkit.session import written

_SEED = 42
_BLOCK = 255
#: For each byte value its bits as eight bytes of 0 or 1, packed in one number.
_SPREAD = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").view("<u8").ravel()


def _bit_counts(hashes: np.ndarray) -> np.ndarray:
    """How many of the 64-bit values have each bit set; up to 255 are added at once in bytes."""
    lanes = _SPREAD[hashes.view(np.uint8).reshape(-1, 8)]
    starts = np.arange(0, len(lanes), _BLOCK)
    return np.add.reduceat(lanes, starts, axis=0).view(np.uint8).reshape(len(starts), 64).sum(axis=0, dtype=np.int64)


def text_fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """The unsigned SimHash of a text's word shingles; 0 for a text without words.

    Words are separated by ASCII white space and compared without regard to
    the case of A-Z. A text of fewer words than a shingle is one shingle.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = [0, *(ends[:-1] + 1).tolist()]
    ends = ends[shingle_words - 1 :].tolist() or [len(line)]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(line[a:b], _SEED) for a, b in zip(starts, ends)], dtype="<u8")
    return int(np.packbits(2 * _bit_counts(hashes) > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """``doc_id`` and ``simhash``, the fingerprint's 64 bits as a signed long."""

    def hashed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = np.array([text_fingerprint(x, shingle_words) for x in batch["text"]], dtype=np.uint64)
            yield pd.DataFrame({"doc_id": batch["doc_id"], "simhash": found.view(np.int64)})

    return docs.select("doc_id", "text").mapInPandas(hashed, "doc_id long, simhash long")


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 3, max_distance: int = 2) -> DataFrame:
    """Group documents whose fingerprints are linked, directly or through others.

    Returns ``doc_id, fingerprint`` (16 hex digits) and ``component_id``, the
    smallest doc_id of the group. NULL, empty and blank texts have fingerprint
    zero and group like any other; repeated rows each return one row; an empty
    table returns none. ``max_distance`` must be even, so that whatever meets
    in a variant is near enough.
    """
    if max_distance % 2:
        raise ValueError("max_distance must be even")
    prints = written(fingerprints(docs, shingle_words), "fingerprints")
    groups = prints.groupBy("simhash").agg(F.min("doc_id").alias("first_id"))
    flips = [sum(1 << b for b in bits) for n in range(max_distance // 2 + 1) for bits in combinations(range(64), n)]
    flips = F.array(*[F.lit(x - (1 << 64) if x >> 63 else x) for x in flips])
    ball = groups.select("simhash", F.explode(F.transform(flips, lambda x: F.col("simhash").bitwiseXOR(x))).alias("variant"))
    met = ball.withColumn("other", F.min("simhash").over(Window.partitionBy("variant")))
    near = (F.col("simhash") != F.col("other")) & (F.bit_count(F.col("simhash").bitwiseXOR(F.col("other"))) <= max_distance)
    links = met.filter(near).select("simhash", "other").distinct()
    labels = component_labels(links, "simhash", "other")
    linked = groups.join(labels, groups["simhash"] == labels["node"], "left")
    linked = linked.select("simhash", "first_id", F.coalesce("label", "simhash").alias("label"))
    smallest = linked.groupBy("label").agg(F.min("first_id").alias("component_id"))
    members = lookup_join(linked, smallest, ["label"]).select("simhash", "component_id")
    return lookup_join(prints, members, ["simhash"]).select(
        "doc_id", F.lower(F.lpad(F.hex("simhash"), 16, "0")).alias("fingerprint"), "component_id"
    )
