"""Store token ids in compressed files and read them back.

Ids are written bit by bit with a binary range coder. An id's bits are its way
down a Huffman tree of the block's ids, so frequent ids take few. Each bit is
predicted three times: from the bits of the id so far alone (order 0), together
with the id before (order 1), and with the two before (order 2). A small mixer,
learned as it goes, weighs the three. Encoder and decoder adapt alike, so only
the tree is stored. A block starts afresh and carries a checksum: it can be
read, or found damaged, without the others. Within a block many lanes, each a
stretch of the ids, are coded side by side on the same models, which numpy does
at once.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator
from typing import BinaryIO

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nestkit.llm.files import full_uri, new_file, opened
from nestkit.llm.tokens import encoder
from nestkit.session import scratch_path, written

MAGIC = b"NKTOKEN2"
#: Documents, ids, bits per id, length and checksum of what follows: per document its doc_id and number of ids, then the code.
_HEAD = struct.Struct("<IQBQI")
BLOCK_IDS = 1 << 20
#: Log-odds are kept in 2048ths, and mixed in 256ths. Chances are in 65536ths.
_CHANCE = np.clip(65536 / (1 + np.exp(-(np.arange(4096) - 2048) / 256)), 32, 65504).astype(np.int64)
#: How far an error moves the log-odds of each order: rarer contexts learn faster.
_STEP = np.array([[0.02], [0.1], [0.2]], dtype=np.float32) / 32
#: Room for the depths of a tree; one this deep would need more ids than a block can hold.
_DEPTHS = 60


class DamagedBlock(ValueError):
    """A block is cut short or doesn't match its checksum."""


def _depths(counts: np.ndarray) -> np.ndarray:
    """The number of bits of each id in a Huffman tree, from how often each occurs."""
    order = np.argsort(counts, kind="stable")
    leaves, n = counts[order].tolist(), len(counts)
    nodes, parent, leaf, inner = leaves + [0] * (n - 1), [0] * (2 * n - 1), 0, n
    for new in range(n, 2 * n - 1):
        for _ in range(2):  # take the two lightest; leaves and inner nodes are each in order of weight
            if leaf < n and (inner == new or nodes[leaf] <= nodes[inner]):
                light, leaf = leaf, leaf + 1
            else:
                light, inner = inner, inner + 1
            nodes[new] += nodes[light]
            parent[light] = new
    depth = [0] * (2 * n - 1)
    for node in range(2 * n - 3, -1, -1):
        depth[node] = depth[parent[node]] + 1
    out = np.ones(n, dtype=np.int64)  # a single id takes a bit, too
    if n > 1:
        out[order] = depth[:n]
    return out


def _tree(leaves: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The tree with so many leaves at each depth, those of a depth before its inner nodes.

    Returns what follows each node on a 0 and a 1, side by side: the place of
    the next node's pair, or ``~leaf``. The last pair leads to itself. Also
    returns the bits of each leaf, from the highest of 64 downwards.
    """
    after, codes, first, leaf, inner, nodes = [], [], 0, 0, 1, 1
    for depth, k in enumerate(np.trim_zeros(leaves, "b").tolist(), 1):
        first, inner = 2 * first, 2 * inner - k
        codes.append(first + np.arange(k) << 64 - depth)
        after += [~np.arange(leaf, leaf + k), 2 * np.arange(nodes, nodes + inner)]
        first, leaf, nodes = first + k, leaf + k, nodes + inner
    last = 2 * (nodes - inner)  # beside a single leaf, an inner node is left
    return np.concatenate([*after, [last, last]]), np.concatenate(codes)


class _Lanes:
    """Where every lane stands in the tree, with three adaptive predictions of its next bit and their mixture."""

    def __init__(self, after: np.ndarray, sizes: np.ndarray):
        self.after, self.left, self.end = after, int(sizes.sum()), np.cumsum(sizes)
        self.at, self.node = self.end - sizes, np.zeros_like(sizes)
        width = max(16, len(after).bit_length())  # the tables of most blocks fit a processor's cache
        table, leaf = 1 << width, np.arange(len(after), dtype=np.uint64)
        self.seen = np.zeros(3 * table, dtype=np.int16)  # log-odds of a 1 in each context
        self.weights, self.steps = np.full((3, 1), 1 / 8, dtype=np.float32), 0
        self.one_before = (leaf * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - width)).astype(np.int64) + table
        self.two_before = (leaf * np.uint64(0xC2B2AE3D27D4EB4F) >> np.uint64(64 - width)).astype(np.int64) + 3 * table
        self.base = np.repeat(np.arange(3)[:, None] * table, len(sizes), axis=1)
        self.second = np.full(len(sizes), 3 * table)
        self.context = np.empty_like(self.base)

    def predict(self) -> np.ndarray:
        """The chance of a 1, in 65536ths, given the bits so far."""
        np.bitwise_xor(self.base, self.node, out=self.context)
        self.own = self.seen.take(self.context)
        each = self.own * self.weights
        mixed = each[0] + each[1]
        mixed += each[2]
        mixed += 2048
        self.chance = _CHANCE.take(mixed.astype(np.int64), mode="clip")
        return self.chance

    def follow(self, bit: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Learn from the bits, given as 0 or -1, and go on by them.

        Returns the lanes that reached a leaf, the leaves, and their places
        among all ids. Of lanes in one context the last counts.
        """
        wrong = (bit & 65535) - self.chance
        if self.steps % 8 == 0:  # in whole numbers, whose sum is the same on every processor
            self.weights += ((self.own.astype(np.int64) @ wrong) * (2.0**-33 / len(bit))).astype(np.float32)[:, None]
        self.steps += 1
        self.own += (wrong.astype(np.float32) * _STEP).astype(np.int16)
        self.seen[self.context.reshape(-1)] = self.own.reshape(-1)
        self.node = self.after.take(self.node - bit)
        now = np.flatnonzero(self.node < 0)
        leaf, at = ~self.node[now], self.at[now]
        self.left -= len(now)
        self.at[now] = at + 1
        last = self.one_before[leaf]
        self.base[1][now] = last
        self.base[2][now] = last ^ self.second[now]
        self.second[now] = self.two_before[leaf]
        self.node[now] = np.where(at + 1 == self.end[now], len(self.after) - 2, 0)  # a lane that is done waits at the last pair
        return now, leaf, at


def _lanes(n: int) -> int:
    return int(np.clip(n // 256, 1, 4096))


def _narrow(span: np.ndarray, split: np.ndarray, bit: np.ndarray) -> np.ndarray:
    """Cut every span to its part below the split on a 1, else above. Returns the lanes that must move on by 16 bits."""
    span -= split
    span += (split - span) & bit
    now = np.flatnonzero(span < 1 << 32)
    span[now] <<= 16
    return now


def _as_read(moved: list[np.ndarray], digits: list[np.ndarray], low: np.ndarray) -> np.ndarray:
    """The lanes' digits of 16 bits in the order of reading, from those that each step ``moved`` on and what is left.

    A reader is three digits ahead: it begins with three of every lane, and
    takes another whenever the lane moves on.
    """
    lane, lanes = np.concatenate(moved).astype(np.uint16), len(low)
    count = np.bincount(lane, minlength=lanes)
    place = np.empty(len(lane), dtype=np.int64)
    place[np.argsort(lane, kind="stable")] = np.arange(len(lane)) - np.repeat(np.cumsum(count) - count, count)
    table = np.zeros((lanes, count.max() + 3), dtype=np.int64)
    table[lane, place] = np.concatenate(digits)
    table[np.arange(lanes), count] = (low + 0xFFFFFFFF) >> 32  # within the last span, and zeros after it
    for k in range(table.shape[1] - 1, 0, -1):  # what exceeds 16 bits belongs to the digit before
        table[:, k - 1] += table[:, k] >> 16
        table[:, k] &= 0xFFFF
    return np.concatenate([table[:, :3].reshape(-1), table[lane, place + 3]])


def encode_ids(ids: np.ndarray, bits: int) -> bytes:
    """Compress ids below ``2 ** bits``. Their number isn't part of the code."""
    if not len(ids):
        return b""
    which, values = pd.factorize(ids)
    depths = _depths(np.bincount(which))
    order = np.lexsort((values, depths))
    leaves = np.bincount(depths, minlength=_DEPTHS + 1)[1:]
    after, codes = _tree(leaves)
    rank = np.argsort(order)
    ahead = np.append(codes[rank][which], 0)
    ends, lanes = np.cumsum(depths[which]), _lanes(len(ids))
    cuts = np.searchsorted(ends, np.arange(1, lanes) * (ends[-1] / lanes))  # lanes of about as many bits each
    sizes = np.diff(cuts, prepend=0, append=len(ids))
    state = _Lanes(after, sizes)
    low, span, word = np.zeros(lanes, dtype=np.int64), np.full(lanes, 1 << 48), ahead[state.at]
    moved, digits = [], []
    while state.left:
        split = (span >> 16) * state.predict()
        bit = word >> 63
        word += word
        low += split & ~bit
        now = _narrow(span, split, bit)
        moved.append(now)
        digits.append(low[now] >> 32)
        low[now] = (low[now] & 0xFFFFFFFF) << 16
        now, _, at = state.follow(bit)
        word[now] = np.where(state.node[now] == 0, ahead[at + 1], 0)
    head = zlib.compress(leaves.astype("<u4").tobytes() + sizes.astype("<u4").tobytes() + values[order].astype(_id_type(bits)).tobytes())
    return len(head).to_bytes(4, "little") + head + _as_read(moved, digits, low).astype("<u2").tobytes()


def _id_type(bits: int) -> str:
    return "<u2" if bits <= 16 else "<u4"


def decode_ids(code: bytes, n: int, bits: int) -> np.ndarray:
    """The ``n`` ids that ``encode_ids`` compressed."""
    if not n:
        return np.zeros(0, dtype=np.int64)
    start, lanes = 4 + int.from_bytes(code[:4], "little"), _lanes(n)
    head = zlib.decompress(code[4:start])
    leaves, sizes = np.split(np.frombuffer(head, "<u4", _DEPTHS + lanes).astype(np.int64), [_DEPTHS])
    values = np.frombuffer(head, _id_type(bits), offset=4 * (_DEPTHS + lanes)).astype(np.int64)
    data, read = np.frombuffer(code, "<u2", offset=start).astype(np.int64), 3 * lanes
    state = _Lanes(_tree(leaves)[0], sizes)
    value, span = data[:read].reshape(lanes, 3) @ np.array([1 << 32, 1 << 16, 1]), np.full(lanes, 1 << 48)
    out = np.empty(n, dtype=np.int64)
    while state.left:
        split = (span >> 16) * state.predict()
        value -= split
        bit = value >> 63
        value += split & bit
        now = _narrow(span, split, bit)
        value[now] = (value[now] << 16) | data[read : read + len(now)]
        read += len(now)
        _, leaf, at = state.follow(bit)
        out[at] = leaf
    return values[out]


def pack_block(doc_ids: list[int], texts_ids: list[bytes]) -> bytes:
    """One block: a head, the documents' ids and lengths, and the compressed token ids."""
    ids = np.frombuffer(b"".join(texts_ids), "<u4")
    bits = int(ids.max(initial=0)).bit_length()
    sizes = np.array([len(x) // 4 for x in texts_ids], "<i8")
    body = np.array(doc_ids, "<i8").tobytes() + sizes.tobytes() + encode_ids(ids, bits)
    return _HEAD.pack(len(doc_ids), len(ids), bits, len(body), zlib.crc32(body)) + body


def read_blocks(stream: BinaryIO) -> Iterator[tuple[int, bytes]]:
    """``doc_id`` and little-endian 32-bit ids of every document of a file, in its order."""
    if stream.read(len(MAGIC)) != MAGIC:
        raise DamagedBlock("not a file of token ids")
    while head := stream.read(_HEAD.size):
        if len(head) < _HEAD.size:
            raise DamagedBlock("the file ends within a block")
        docs, n, bits, size, checksum = _HEAD.unpack(head)
        body = stream.read(size)
        if len(body) != size or zlib.crc32(body) != checksum:
            raise DamagedBlock("a block is cut short or doesn't match its checksum")
        doc_ids, sizes = np.frombuffer(body, "<i8", 2 * docs).reshape(2, docs)
        ids = decode_ids(body[16 * docs :], n, bits).astype("<u4").tobytes()
        ends = 4 * np.cumsum(sizes)
        for doc_id, start, end in zip(doc_ids.tolist(), (ends - 4 * sizes).tolist(), ends.tolist()):
            yield doc_id, ids[start:end]


def write_tokens(docs: DataFrame, folder: str, tokenizer: str, end_id: int = 0) -> DataFrame:
    """Write the ids of whole texts in ascending doc_id order, each text followed by ``end_id``.

    Returns the files' manifest, ``part, path, n_tokens``; parts follow each
    other in doc_id order. A NULL or empty text is ``end_id`` alone, repeated
    rows are written as often as they occur, and an empty table gives no file.
    """

    folder = full_uri(docs.sparkSession, folder)

    def store(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = ((i, t) for b in batches for i, t in zip(b["doc_id"].tolist(), b["text"]))
        if (row := next(rows, None)) is None:
            return
        tokens, end, total = encoder(tokenizer), np.array([end_id], "<u4").tobytes(), 0
        with new_file(folder, ".tokens") as (path, out):
            out.write(MAGIC)
            doc_ids, ids, held = [], [], 0
            while row is not None:
                doc_ids.append(row[0])
                ids.append(tokens.encode(row[1] or "") + end)
                held += len(ids[-1]) // 4
                row = next(rows, None)
                if held >= BLOCK_IDS or row is None:
                    out.write(pack_block(doc_ids, ids))
                    total += held
                    doc_ids, ids, held = [], [], 0
        yield pd.DataFrame({"part": [TaskContext.get().partitionId()], "path": [path], "n_tokens": [total]})

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    return written(ordered.mapInPandas(store, "part int, path string, n_tokens long"), "token-files")


def read_tokens(manifest: DataFrame) -> DataFrame:
    """``doc_id, start, ids`` of every document: its ids as binary, and how many stand before it in all files."""

    def load(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for path, start in ((p, s) for b in batches for p, s in zip(b["path"], b["start"].tolist())):
            rows, held = [], 0
            with opened(path) as stream:
                for doc_id, ids in read_blocks(stream):
                    rows.append((doc_id, start, ids))
                    start, held = start + len(ids) // 4, held + len(ids)
                    if held > 1 << 24:
                        yield pd.DataFrame(rows, columns=["doc_id", "start", "ids"])
                        rows, held = [], 0
            yield pd.DataFrame(rows, columns=["doc_id", "start", "ids"])

    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row per file
    files = manifest.select("path", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)).alias("start"))
    spread = files.repartition(manifest.sparkSession.sparkContext.defaultParallelism * 4)
    return spread.mapInPandas(load, "doc_id long, start long, ids binary")


def store_round_trip(docs: DataFrame, tokenizer: str, end_id: int = 0) -> DataFrame:
    """Write token files to the session's shared folder and return what they hold."""
    return read_tokens(write_tokens(docs, scratch_path(docs.sparkSession, "tokens"), tokenizer, end_id))
