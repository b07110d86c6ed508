"""Keyed-table maintenance: apply batches of requests to a snapshot.

A snapshot ``(id, title, author, genre)`` receives requests
``(seq, op, id, title, author, genre)`` with ``op`` one of ``new``, ``put``,
``edit`` and ``delete``, applied in ``seq`` order:

* ``new`` adds a row with id 1 + the largest id present at that moment (1 if
  none), so a deleted largest id can be reused;
* ``put`` writes the whole row of its id, adding it if absent;
* ``edit`` sets the title of a present id when the new title is neither NULL
  nor empty;
* ``delete`` removes a present id.

NULL title or author on ``new`` and ``put`` become empty strings; requests
with a NULL id other than ``new`` do nothing. Results are new snapshots: the
caller writes them to a new location, never over the one being read.

Per-id work is done with aggregations that combine partially before the
shuffle, so an id receiving a large share of the requests is absorbed
map-side. The ids of ``new`` requests depend on the order of the whole batch;
they come from running totals over blocks of requests (see
:func:`assign_new_ids`).
"""

from __future__ import annotations

import heapq

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nestkit.operators.ranking import consecutive_numbers
from nestkit.session import written

BOOK_COLUMNS = ["id", "title", "author", "genre"]
PRESENCE_OPS = ("new", "put", "delete")

# Requests that one task orders at a time.
BLOCK_REQUESTS = 1_000_000


def _text_or_empty(c: str):
    return F.coalesce(F.col(c), F.lit(""))


def list_by_key(table: DataFrame, key: str = "id") -> DataFrame:
    return table.orderBy(key)


def lookup_by_key(table: DataFrame, keys: DataFrame, key: str = "id") -> DataFrame:
    """One row per requested key with ``found`` and the row's values (NULL when missing)."""
    wanted = keys.select(F.col(key).alias("_want")).filter(F.col("_want").isNotNull()).distinct()
    joined = wanted.join(table, wanted["_want"] == table[key], "left")
    others = [c for c in table.columns if c != key]
    return joined.select(
        F.col("_want").alias(key), table[key].isNotNull().alias("found"), *[table[c] for c in others]
    )


def append_with_ids(table: DataFrame, requests: DataFrame, key: str = "id", order_by: str = "seq") -> DataFrame:
    """Add every ``new`` request with ids counting up from the current largest id.

    The k-th request (in ``order_by`` order) gets the largest id + k, or k
    for an empty table; numbering is distributed (range partitions plus
    per-partition offsets), never a single-partition window.
    """
    news = requests.filter(F.col("op") == "new").select(order_by, "title", "author", "genre")
    numbered = consecutive_numbers(news, order_by, "_k")
    top = table.agg(F.coalesce(F.max(key), F.lit(0))).scalar()
    added = numbered.select(
        (top + F.col("_k")).alias(key), _text_or_empty("title").alias("title"),
        _text_or_empty("author").alias("author"), "genre",
    )
    return table.select(*BOOK_COLUMNS).unionByName(added)


def upsert_by_key(table: DataFrame, requests: DataFrame, key: str = "id", order_by: str = "seq") -> DataFrame:
    """Insert or replace whole rows from ``put`` requests; the last write per id wins."""
    puts = requests.filter((F.col("op") == "put") & F.col(key).isNotNull())
    last = puts.groupBy(key).agg(
        F.max_by(F.struct(_text_or_empty("title").alias("title"), _text_or_empty("author").alias("author"), F.col("genre")), F.col(order_by)).alias("_r")
    ).select(key, "_r.title", "_r.author", "_r.genre")
    kept = table.join(last.select(key), key, "left_anti")
    return kept.select(*BOOK_COLUMNS).unionByName(last)


def update_non_empty(table: DataFrame, requests: DataFrame, key: str = "id", col: str = "title", order_by: str = "seq") -> DataFrame:
    """Set ``col`` of existing rows from ``edit`` requests, ignoring NULL and empty values."""
    edits = requests.filter(
        (F.col("op") == "edit") & F.col(key).isNotNull() & F.col(col).isNotNull() & (F.col(col) != "")
    )
    last = edits.groupBy(F.col(key).alias("_k")).agg(F.max_by(col, order_by).alias("_v"))
    joined = table.join(last, table[key] == last["_k"], "left")
    return joined.select(*[F.coalesce("_v", table[c]).alias(c) if c == col else table[c] for c in table.columns])


def delete_by_key(table: DataFrame, requests: DataFrame, key: str = "id") -> DataFrame:
    """Remove the ids of ``delete`` requests; absent ids change nothing."""
    ids = requests.filter((F.col("op") == "delete") & F.col(key).isNotNull()).select(F.col(key).alias("_d"))
    return table.join(ids, table[key] == ids["_d"], "left_anti")


def absent_deletes(table: DataFrame, requests: DataFrame, key: str = "id") -> DataFrame:
    """Requested delete ids that are not in the table (they change nothing)."""
    ids = requests.filter((F.col("op") == "delete") & F.col(key).isNotNull()).select(key).distinct()
    return ids.join(table.select(key), key, "left_anti")


# --- exact replay -------------------------------------------------------------

def _simulate_new_ids(events: pd.DataFrame) -> pd.DataFrame:
    """Replay one block of events above the floor and assign ids to its ``new`` requests."""
    floor = int(events["floor"].iloc[0])
    events = events.sort_values("k", kind="stable")
    present: set[int] = set()
    heap: list[int] = []
    out = []
    for k, seq, op, x in zip(events["k"].tolist(), events["seq"].tolist(), events["op"].tolist(), events["id"].tolist()):
        if op == "delete":
            present.discard(int(x))
            continue
        if op == "new":
            while heap and -heap[0] not in present:
                heapq.heappop(heap)
            x = max(-heap[0] if heap else 0, floor) + 1
            out.append((k, seq, x))
        if int(x) not in present:
            present.add(int(x))
            heapq.heappush(heap, -int(x))
    return pd.DataFrame(out, columns=["k", "seq", "new_id"], dtype="int64")


def _running_largest(events: DataFrame, start: int, block: int) -> DataFrame:
    """Add ``top``, the largest id present after each event, if no delete lowers it.

    ``start`` is the largest id before the first event. A ``new`` adds one and a
    ``put`` lifts the largest id to its own, so with c requests for new ids so
    far, ``top`` is c plus the greatest of ``start`` and every earlier put's id
    less the c at that put. Both parts are running totals within blocks, carried
    over through a table of one row per block.
    """
    so_far = Window.partitionBy("_b").orderBy("k").rowsBetween(Window.unboundedPreceding, 0)
    inner = events.withColumn("_b", F.floor(F.col("k") / block))
    inner = inner.withColumn("_c", F.sum((F.col("op") == "new").cast("long")).over(so_far))
    inner = inner.withColumn("_r", F.max(F.when(F.col("op") == "put", F.col("id") - F.col("_c"))).over(so_far))
    earlier = Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    blocks = inner.groupBy("_b").agg(F.max("_c").alias("_n"), F.max("_r").alias("_m"))
    blocks = blocks.withColumn("_c0", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
    blocks = blocks.withColumn("_r0", F.max(F.col("_m") - F.col("_c0")).over(earlier)).select("_b", "_c0", "_r0")
    top = F.col("_c0") + F.col("_c") + F.greatest(F.lit(start), F.col("_r0"), F.col("_r") - F.col("_c0"))
    return inner.join(blocks, "_b").select("k", "seq", "op", "id", top.alias("top"))


def assign_new_ids(table: DataFrame, requests: DataFrame, block: int = BLOCK_REQUESTS) -> DataFrame:
    """Fill in the id of every ``new`` request as one-by-one replay would.

    The largest snapshot id that no request deletes is present throughout the
    batch, so only ``new`` requests and requests on ids above that floor can
    move the largest id. Running totals give the largest id after each of them,
    right up to the first request that deletes the very largest id. From there
    ``block`` requests are replayed in order in one task, which needs only the
    present ids that these requests delete and the largest one that they don't;
    then running totals take over again. No task holds more than two blocks.
    """
    deleted = requests.filter((F.col("op") == "delete") & F.col("id").isNotNull()).select("id")
    floor = table.join(deleted, "id", "left_anti").agg(F.coalesce(F.max("id"), F.lit(0))).first()[0]
    moving = requests.filter(
        (F.col("op") == "new") | (F.col("op").isin("put", "delete") & (F.col("id") > floor))
    ).select("seq", "op", "id")
    events = written(consecutive_numbers(moving, "seq", "k"), "id-events")
    snapshot = table.filter(F.col("id") > floor).select(F.lit(0).cast("long").alias("k"), F.lit("put").alias("op"), "id")
    settled = []

    def present_before(k: int) -> DataFrame:
        """Ids above the floor that are present just before event ``k``."""
        seen = snapshot.unionByName(events.filter((F.col("op") != "new") & (F.col("k") < k)).select("k", "op", "id"))
        for part in settled:
            seen = seen.unionByName(part.select("k", F.lit("put").alias("op"), F.col("new_id").alias("id")))
        last = seen.groupBy("id").agg(F.max_by("op", "k").alias("op"))
        return last.filter("op = 'put'").select("id")

    def largest(ids: DataFrame) -> int:
        return max(ids.agg(F.max("id")).first()[0] or floor, floor)

    total, k = events.count(), 1
    while k <= total:
        running = _running_largest(events.filter(F.col("k") >= k), largest(present_before(k)), block)
        running = written(running, "largest-ids")
        hit = running.filter("op = 'delete' AND id = top").agg(F.min("k")).first()[0]
        until = total + 1 if hit is None else hit
        news = running.filter((F.col("op") == "new") & (F.col("k") < until))
        settled.append(news.select("k", "seq", F.col("top").alias("new_id")))
        if hit is None:
            break
        part = events.filter((F.col("k") >= hit) & (F.col("k") < hit + block))
        present = written(present_before(hit), "present-ids")
        part_floor = largest(present.join(part.filter("op = 'delete'").select("id"), "id", "left_anti"))
        above = present.filter(F.col("id") > part_floor).select(
            F.lit(0).cast("long").alias("k"), F.lit(-1).cast("long").alias("seq"), F.lit("snapshot").alias("op"), "id"
        )
        replayed = above.unionByName(part).withColumn("floor", F.lit(part_floor)).groupBy(F.lit(0).alias("_all")).applyInPandas(
            _simulate_new_ids, "k long, seq long, new_id long"
        )
        settled.append(written(replayed, "new-ids"))
        k = hit + block

    ids = events.limit(0).select("seq", F.col("id").alias("new_id"))
    for part in settled:
        ids = ids.unionByName(part.select("seq", "new_id"))
    joined = requests.join(ids, "seq", "left")
    return joined.withColumn("id", F.coalesce("new_id", F.when(F.col("op") != "new", F.col("id")))).drop("new_id")


def _request_rows(resolved: DataFrame) -> DataFrame:
    """Requests that can change something, with NULL text made empty where the rules say so."""
    writes = F.col("op").isin("new", "put")
    return resolved.filter(F.col("id").isNotNull()).select(
        "seq",
        "op",
        "id",
        F.when(writes, _text_or_empty("title")).otherwise(F.col("title")).alias("title"),
        F.when(writes, _text_or_empty("author")).otherwise(F.col("author")).alias("author"),
        "genre",
    )


def apply_changes(table: DataFrame, requests: DataFrame) -> DataFrame:
    """The snapshot after replaying every request in ``seq`` order.

    Per id: the last presence request (new, put or delete) decides whether
    the id survives and gives its row; a usable edit after it, or after the
    snapshot when there is none, sets the title.
    """
    return apply_resolved(table, assign_new_ids(table, requests))


def apply_resolved(table: DataFrame, resolved: DataFrame) -> DataFrame:
    """:func:`apply_changes` for requests whose new ids are assigned; ``table`` may be cut down to their ids."""
    rows = _request_rows(resolved)
    usable_edit = (F.col("op") == "edit") & F.col("title").isNotNull() & (F.col("title") != "")
    presence = F.col("op").isin(*PRESENCE_OPS)
    per_id = rows.groupBy("id").agg(
        F.max_by(
            F.struct("seq", "op", "title", "author", "genre"), F.when(presence, F.col("seq"))
        ).alias("_p"),
        F.max(F.when(presence, F.col("seq"))).alias("_pseq"),
        F.max_by(F.struct("seq", "title"), F.when(usable_edit, F.col("seq"))).alias("_e"),
        F.max(F.when(usable_edit, F.col("seq"))).alias("_eseq"),
    )
    snap = table.select(F.col("id").alias("_sid"), F.col("title").alias("_st"), F.col("author").alias("_sa"), F.col("genre").alias("_sg"))
    j = snap.join(per_id, snap["_sid"] == per_id["id"], "full_outer")
    has_p = F.col("_pseq").isNotNull()
    base_seq = F.when(has_p, F.col("_pseq")).otherwise(F.lit(0))
    edit_after = F.col("_eseq").isNotNull() & (F.col("_eseq") > base_seq)
    present = F.when(has_p, F.col("_p.op") != "delete").otherwise(F.col("_sid").isNotNull())
    base_title = F.when(has_p, F.col("_p.title")).otherwise(F.col("_st"))
    return j.filter(present).select(
        F.coalesce(F.col("id"), F.col("_sid")).alias("id"),
        F.when(edit_after, F.col("_e.title")).otherwise(base_title).alias("title"),
        F.when(has_p, F.col("_p.author")).otherwise(F.col("_sa")).alias("author"),
        F.when(has_p, F.col("_p.genre")).otherwise(F.col("_sg")).alias("genre"),
    )


def _replayed_events(table: DataFrame, requests: DataFrame) -> DataFrame:
    """Every request plus one snapshot event per book, with applied flags.

    ``present_before`` comes from the last presence event before each row
    of the same id (a window per id ordered by ``seq``).
    """
    resolved = assign_new_ids(table, requests)
    snap = table.select(
        F.lit(0).cast("long").alias("seq"), F.lit("snapshot").alias("op"), "id", "title", "author", "genre"
    )
    ev = _request_rows(resolved).unionByName(snap)
    w = Window.partitionBy("id").orderBy("seq")
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    presence = F.when(F.col("op").isin("snapshot", "new", "put"), F.lit(True)).when(F.col("op") == "delete", F.lit(False))
    ev = ev.withColumn("present_before", F.coalesce(F.last(presence, ignorenulls=True).over(before), F.lit(False)))
    usable = F.col("title").isNotNull() & (F.col("title") != "")
    applied = (
        F.when(F.col("op").isin("snapshot", "new", "put"), F.lit(True))
        .when(F.col("op") == "edit", F.col("present_before") & usable)
        .when(F.col("op") == "delete", F.col("present_before"))
        .otherwise(F.lit(False))
    )
    return ev.withColumn("applied", applied)


def unapplied_requests(table: DataFrame, requests: DataFrame) -> DataFrame:
    """Requests that changed nothing, with the reason: ``seq, op, id, reason``."""
    null_id = requests.filter(F.col("id").isNull() & (F.col("op") != "new")).select(
        "seq", "op", "id", F.lit("missing id").alias("reason")
    )
    ev = _replayed_events(table, requests).filter((F.col("op") != "snapshot") & ~F.col("applied"))
    reason = (
        F.when((F.col("op") == "edit") & ~F.col("present_before"), F.lit("absent id"))
        .when(F.col("op") == "edit", F.lit("empty title"))
        .when(F.col("op") == "delete", F.lit("absent id"))
    )
    return ev.select("seq", "op", "id", reason.alias("reason")).unionByName(null_id)


def history(table: DataFrame, requests: DataFrame) -> DataFrame:
    """Every version of every id with the request range it was current.

    Snapshot rows are version 1 from 0; each applied new, put or edit starts
    a version at its ``seq`` and closes the previous one; an applied delete
    closes the current version. ``valid_to`` is NULL for current versions.
    """
    ev = _replayed_events(table, requests).filter("applied")
    w = Window.partitionBy("id").orderBy("seq")
    writes = F.col("op").isin("snapshot", "new", "put")
    carried = F.last(F.when(writes, F.struct("author", "genre")), ignorenulls=True).over(
        w.rowsBetween(Window.unboundedPreceding, 0)
    )
    ev = ev.withColumn("_carry", carried).withColumn("_next", F.lead("seq").over(w))
    versions = ev.filter(F.col("op") != "delete")
    vw = Window.partitionBy("id").orderBy("seq")
    return versions.select(
        "id",
        F.row_number().over(vw).cast("int").alias("version"),
        "title",
        F.col("_carry.author").alias("author"),
        F.col("_carry.genre").alias("genre"),
        F.col("seq").alias("valid_from"),
        F.col("_next").alias("valid_to"),
    )


def snapshot_diff(before: DataFrame, after: DataFrame) -> DataFrame:
    """Ids that only one snapshot has, or whose values differ, with both sides' values.

    ``change`` is ``added``, ``removed`` or ``changed``. Text compares exactly and
    NULL equals only NULL.
    """
    values = [c for c in BOOK_COLUMNS if c != "id"]
    old = before.select("id", F.lit(True).alias("_old"), *[F.col(c).alias(f"old_{c}") for c in values])
    new = after.select("id", F.lit(True).alias("_new"), *[F.col(c).alias(f"new_{c}") for c in values])
    same = F.lit(True)
    for c in values:
        same = same & F.col(f"old_{c}").eqNullSafe(F.col(f"new_{c}"))
    change = F.when(F.col("_old").isNull(), "added").when(F.col("_new").isNull(), "removed").when(~same, "changed")
    both = old.join(new, "id", "full_outer").withColumn("change", change).filter("change IS NOT NULL")
    return both.select("id", "change", *[f"old_{c}" for c in values], *[f"new_{c}" for c in values])
