"""Find benchmark passages in documents with a prefix-filtered set join.

A window of item words can only occur where its rarest word does. So windows
join the corpus on that one word alone, out of all they hold: the rarer it is,
the fewer places are left. A place stays a candidate if the whole window fits
into the document around it, and is then compared word by word. Everything
runs on Spark's own functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nestkit.session import written

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Everything in ASCII but digits and letters parts words; what lies beyond ASCII belongs to them.
_BETWEEN = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
#: As many windows at most are sent to every task at once; more are matched in several passes.
WINDOWS_PER_PASS = 200_000


def plain_text(text: str) -> Column:
    """The words of a text column with A-Z in lower case and one blank between them."""
    plain = F.regexp_replace(F.translate(F.coalesce(F.col(text), F.lit("")), _UPPER, _LOWER), _BETWEEN, " ")
    return F.trim(plain)


def item_windows(items: DataFrame, window: int) -> DataFrame:
    """``item_id, words``: every run of ``window`` words of an item, or all words of a shorter one."""
    worded = items.select("item_id", F.split(plain_text("text"), " ").alias("all")).filter(F.col("all")[0] != "")
    size = F.least(F.size("all"), F.lit(window))
    starts = F.explode(F.sequence(F.lit(1), F.size("all") - size + 1))
    return worded.select("item_id", "all", size.alias("size"), starts.alias("at")).select(
        "item_id", F.slice("all", F.col("at"), F.col("size")).alias("words")
    )


def _in_parts(table: DataFrame, column: str) -> list[DataFrame]:
    """Split a written table so that no part has many more rows than may be broadcast."""
    parts = -(-table.count() // WINDOWS_PER_PASS)
    return [table.filter(F.pmod(F.xxhash64(column), F.lit(parts)) == k) for k in range(parts)]


def _corpus_counts(worded: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """How often the corpus holds each word of ``vocabulary``."""
    found = None
    for part in _in_parts(vocabulary, "word"):
        counts = worded.select(F.explode("words").alias("word")).join(F.broadcast(part), "word").groupBy("word").count()
        found = counts if found is None else found.unionByName(counts)
    return vocabulary.withColumn("count", F.lit(0).cast("long")) if found is None else found


def window_occurrences(worded: DataFrame, windows: DataFrame) -> DataFrame:
    """``doc_id, start, length, window_id`` of each place where ``doc_id, words`` hold a window's words."""
    listed = windows.select("window_id", "words", F.posexplode("words").alias("offset", "word"))
    counts = written(_corpus_counts(worded, written(listed.select("word").distinct(), "vocabulary")), "counts")
    rarity = F.struct(F.coalesce("count", F.lit(0)), "word", "offset")
    rarest = listed.join(counts, "word", "left").groupBy("window_id").agg(F.min(rarity).alias("r"), F.first("words").alias("item_words"))
    prefixes = written(rarest.select("window_id", "item_words", "r.word", "r.offset"), "prefixes")
    found = None
    for part in _in_parts(prefixes, "window_id"):
        start, length = F.col("at") - F.col("offset"), F.size("item_words")
        places = worded.select("doc_id", "words", F.posexplode("words").alias("at", "word")).join(F.broadcast(part), "word")
        fits = places.filter((start >= 0) & (start + length <= F.size("words")))
        equal = fits.filter(F.slice("words", start + 1, length) == F.col("item_words"))
        hits = equal.select("doc_id", start.alias("start"), length.alias("length"), "window_id")
        found = hits if found is None else found.unionByName(hits)
    if found is None:
        return worded.sparkSession.createDataFrame([], "doc_id long, start int, length int, window_id long")
    return found


def find_contamination(docs: DataFrame, items: DataFrame, window: int = 13, one_in: int = 20) -> DataFrame:
    """Judge every document by the share of its words that stand in benchmark passages.

    Returns ``doc_id, n_words, n_hit, item_ids`` (as strings, sorted) and
    ``contaminated``: whether one word in ``one_in``, and at least one at all,
    lies in an occurrence of an item's window. NULL and empty texts
    have no words and match nothing, nor do such items; items that share a
    window are all named; rows that repeat a doc_id return a row each.
    """
    listed = item_windows(items, window).withColumn("window_id", F.xxhash64("words"))
    listed = written(listed, "windows")
    plain = written(docs.select("doc_id", plain_text("text").alias("plain")), "plain")  # read for counts, places and sizes
    worded = plain.select("doc_id", F.split("plain", " ").alias("words"))
    hits = written(window_occurrences(worded, listed.select("window_id", "words").distinct()), "hits")
    end = F.col("start") + F.col("length")
    before = Window.partitionBy("doc_id").orderBy("start", "length").rowsBetween(Window.unboundedPreceding, -1)
    known = F.greatest("start", F.coalesce(F.max(end).over(before), F.lit(0)))
    covered = hits.select("doc_id", F.greatest(end - known, F.lit(0)).alias("n")).groupBy("doc_id").agg(F.sum("n").alias("n_hit"))
    named = hits.select("doc_id", "window_id").distinct().join(listed.select("window_id", F.col("item_id").cast("string").alias("item")), "window_id")
    named = named.groupBy("doc_id").agg(F.sort_array(F.collect_set("item")).alias("item_ids"))
    n_words = F.when(F.col("words")[0] == "", 0).otherwise(F.size("words")).cast("long")
    all_docs = worded.select("doc_id", n_words.alias("n_words")).join(covered, "doc_id", "left").join(named, "doc_id", "left")
    n_hit = F.coalesce("n_hit", F.lit(0).cast("long"))
    return all_docs.select(
        "doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"),
        ((n_hit > 0) & (n_hit * one_in >= F.col("n_words"))).alias("contaminated"),
    )
