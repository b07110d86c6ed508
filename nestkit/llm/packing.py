"""Pack documents into as few fixed-length training sequences as possible.

Pieces of equal length are interchangeable, so the packing is solved on the
number of pieces of each length: at most ``capacity`` numbers, whatever the size
of the corpus. Best-fit decreasing gives a first solution; if it needs more
sequences than the lower bound, bin completion tries to beat it. It fills one
sequence at a time around the longest piece left, tries only fillings that no
other filling replaces at no cost, and gives up a branch as soon as its waste
rules out an improvement. Executors then look up each piece's place.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nestkit.llm.tokens import encoder
from nestkit.session import written

#: Sequences with the same contents: the lengths, longest first, and how many there are.
Packing = list[tuple[tuple[int, ...], int]]


def fewest_sequences(counts: np.ndarray, capacity: int) -> int:
    """A lower bound: pieces over half the capacity never share, small ones fill what they leave."""
    sizes = np.arange(capacity + 1)
    n, total = np.cumsum(counts), np.cumsum(counts * sizes)
    half, best = capacity // 2, 0
    for least in range(half + 1):
        alone = n[capacity] - n[capacity - least]
        shared = n[capacity - least] - n[half]
        room = shared * capacity - (total[capacity - least] - total[half])
        small = total[half] - (total[least - 1] if least else 0)
        best = max(best, alone + shared + max(0, -((room - small) // capacity)))
    return int(best)


def best_fit_decreasing(counts: np.ndarray, capacity: int) -> Packing:
    """Put each piece, longest first, where it leaves the least room."""
    by_room: dict[int, Packing] = {}
    rooms: list[int] = []

    def put(filling: tuple[int, ...], times: int, room: int) -> None:
        if room not in by_room:
            by_room[room] = []
            insort(rooms, room)
        by_room[room].append((filling, times))

    for length in range(capacity, 0, -1):
        left = int(counts[length])
        while left and (at := bisect_left(rooms, length)) < len(rooms):
            room = rooms[at]
            filling, times = by_room[room].pop()
            if not by_room[room]:
                del by_room[room], rooms[at]
            fit = min(times, left // (per := min(room // length, left)))
            put(filling + (length,) * per, fit, room - per * length)
            if times > fit:
                put(filling, times - fit, room)
            left -= fit * per
        if left:
            per = capacity // length
            if full := left // per:
                put((length,) * per, full, capacity - per * length)
            if rest := left % per:
                put((length,) * rest, 1, capacity - rest * length)
    return [x for group in by_room.values() for x in group]


def _fillings(room: int, counts: np.ndarray, most_waste: int) -> Iterator[tuple[tuple[int, ...], int]]:
    """Undominated fillings of ``room`` with their waste, those with the longest pieces first.

    A filling is left out if another piece would still fit, or if one of its
    pieces could be exchanged for a longer one that is left.
    """
    lengths = np.flatnonzero(counts[: room + 1])
    lengths = lengths[lengths > 0].tolist()
    stack = [((), room, len(lengths) - 1)]
    while stack:
        chosen, left, top = stack.pop()
        top = min(top, bisect_left(lengths, left + 1) - 1)
        if top >= 0 and (chosen[-1:] == (lengths[top],)) and chosen.count(lengths[top]) >= counts[lengths[top]]:
            top -= 1
        if top >= 0:
            stack.append((chosen, left, top - 1)) if top else None
            stack.append((chosen + (lengths[top],), left - lengths[top], top))
        if left <= most_waste:
            spare = [x for x in lengths[: bisect_left(lengths, left + 1)] if chosen.count(x) < counts[x]]
            swaps = (
                x
                for piece in set(chosen)
                for x in lengths[bisect_left(lengths, piece + 1) : bisect_left(lengths, piece + left + 1)]
                if chosen.count(x) < counts[x]
            )
            if not spare and next(swaps, None) is None:
                yield chosen, left


def bin_completion(counts: np.ndarray, capacity: int, most_steps: int = 20_000) -> Packing:
    """Pack the pieces; ``counts[n]`` is the number of pieces of length n.

    Stops at a packing that meets the lower bound, or after ``most_steps``
    fillings, with the best packing found until then. The search runs on
    counts, so its cost does not depend on the number of pieces.
    """
    best = best_fit_decreasing(counts, capacity)
    used, bound = sum(times for _, times in best), fewest_sequences(counts, capacity)
    total = int((counts * np.arange(capacity + 1)).sum())
    left, path, wasted, steps = counts.copy(), [], 0, 0
    while used > bound and steps < most_steps:
        allowed = (used - 1) * capacity - total - wasted
        if not left.any():
            best, used = [(x, times) for x, times, _, _ in path], sum(times for _, times, _, _ in path)
            options = None
        else:
            longest = int(np.flatnonzero(left)[-1])
            left[longest] -= 1
            options = _fillings(capacity - longest, left.copy(), max(allowed, 0)) if allowed >= 0 else None
            left[longest] += 1
        while True:
            steps += 1
            choice = next(options, None) if options and steps < most_steps else None
            if choice:
                filling, waste = (longest, *choice[0]), choice[1]
                need = {x: filling.count(x) for x in filling}
                times = min(int(left[x]) // n for x, n in need.items())
                if waste:
                    times = min(times, max(1, allowed // waste))
                for x, n in need.items():
                    left[x] -= n * times
                path.append((filling, times, waste * times, options))
                wasted += waste * times
                break
            if not path or steps >= most_steps:
                return best
            filling, times, waste, options = path.pop()
            for x in filling:
                left[x] += times
            wasted -= waste
            longest, allowed = filling[0], (used - 1) * capacity - total - wasted
    return best


def _places(packing: Packing) -> dict[str, np.ndarray]:
    """For runs of equally long pieces: the first rank, its sequence and the offset there."""
    taken: dict[int, int] = {}
    runs, sequence = [], 0
    for filling, times in packing:
        offset = 0
        for length in filling:
            first = taken.get(length, 0)
            runs.append((length, first, sequence - first, offset))
            taken[length] = first + times
            offset += length
        sequence += times
    table = np.array(sorted(runs), dtype=np.int64).reshape(-1, 4)
    return {"key": (table[:, 0] << 44) + table[:, 1], "shift": table[:, 2], "offset": table[:, 3]}


def token_pieces(docs: DataFrame, tokenizer: str, end_id: int, capacity: int) -> DataFrame:
    """Token counts of whole texts, cut every ``capacity`` ids.

    ``tokenizer`` is the file of a tokenizer that ignores white space. Each
    text's ids are followed by ``end_id``; a NULL or empty text is that id
    alone. Returns ``doc_id, piece, start, length, ids_crc32``, and with
    ``task, nth`` each piece's place among those of its length in one task.
    Repeated rows are packed as often as they occur.
    """

    def pieces(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokens, end = encoder(tokenizer, drops_space=True), np.array([end_id], "<u4").tobytes()
        task, seen = TaskContext.get().partitionId(), {}
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"].tolist(), batch["text"].tolist()):
                ids = tokens.encode(text or "") + end
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at : at + 4 * capacity]
                    n = len(part) // 4
                    nth = seen.get(n, 0)
                    seen[n] = nth + 1
                    rows.append((doc_id, piece, at // 4, n, zlib.crc32(part), task, nth))
            yield pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32", "task", "nth"])

    schema = "doc_id long, piece int, start long, length long, ids_crc32 long, task int, nth long"
    return docs.select("doc_id", "text").mapInPandas(pieces, schema)


def pack_sequences(docs: DataFrame, tokenizer: str, end_id: int = 1, capacity: int = 4096) -> DataFrame:
    """Place every document's tokens in sequences of at most ``capacity`` ids.

    Only documents longer than a sequence are cut. Returns ``doc_id, piece,
    start, length, ids_crc32, sequence_id, offset``; an empty table gives none.
    """
    pieces = written(token_pieces(docs, tokenizer, end_id, capacity), "pieces")
    per_task = pieces.groupBy("length", "task").agg(F.count(F.lit(1)).alias("n"))
    before = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    first = per_task.select("length", "task", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first"))
    counts = np.zeros(capacity + 1, dtype=np.int64)
    for row in per_task.groupBy("length").agg(F.sum("n").alias("n")).collect():  # at most one row per length
        counts[row["length"]] = row["n"]
    places = _places(bin_completion(counts, capacity))

    def placed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rank = batch.pop("rank").to_numpy()
            run = np.searchsorted(places["key"], (batch["length"].to_numpy() << 44) + rank, side="right") - 1
            yield batch.assign(sequence_id=rank + places["shift"][run], offset=places["offset"][run])

    columns = "doc_id long, piece int, start long, length long, ids_crc32 long"
    ranked = pieces.join(first, ["length", "task"]).withColumn("rank", F.col("first") + F.col("nth"))
    ranked = ranked.select("doc_id", "piece", "start", "length", "ids_crc32", "rank")
    return ranked.mapInPandas(placed, f"{columns}, sequence_id long, offset long")
