"""A stored index of texts, and searches that read only the index.

Postings are sorted by word and cut into files along that order, so a search
for a few words skips the parts of the index that hold others. A word that
most texts have is spread over many files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from nestkit.operators.skew import lookup_join

POSTINGS_PER_FILE = 10_000_000


def text_words(text: Column) -> Column:
    """All runs of Unicode letters and decimal digits, in lower case."""
    return F.transform(F.regexp_extract_all(text, F.lit(r"([\p{L}\p{Nd}]+)"), F.lit(1)), F.lower)


def each_word(texts: DataFrame, order: str, listed: Column) -> DataFrame:
    """One row per word that ``listed`` gives for a text: ``id, length, word``, where ``length`` counts the text's words."""
    # The length is taken before words become rows, or each word would have its whole text split again.
    split = texts.select(F.col(order).alias("id"), listed.alias("words")).select("id", F.size("words").alias("length"), "words")
    return split.select("id", "length", F.explode("words").alias("word"))


def write_index(texts: DataFrame, path: str, order: str, columns: list[str], postings_per_file: int = POSTINGS_PER_FILE) -> None:
    """Index ``texts`` by the words of their text ``columns``, replacing what was at ``path``.

    ``order`` names a unique column that identifies a text. Other columns are stored
    beside the index for results. NULL texts have no words.
    """
    path, listed = path.rstrip("/"), F.concat(*[text_words(F.coalesce(F.col(c), F.lit(""))) for c in columns])
    shown = [c for c in texts.columns if c != order]
    texts.select(F.col(order).alias("id"), F.size(listed).alias("length"), F.struct(*shown).alias("shown")).write.mode("overwrite").parquet(f"{path}/texts")
    postings = each_word(texts, order, listed).groupBy("word", "id").agg(F.count(F.lit(1)).alias("times"), F.first("length").alias("length"))
    files = 1 + texts.sparkSession.read.parquet(f"{path}/texts").agg(F.coalesce(F.sum("length"), F.lit(0))).first()[0] // postings_per_file
    postings.repartitionByRange(files, "word", "id").sortWithinPartitions("word", "id").write.mode("overwrite").parquet(f"{path}/postings")


def search_index(spark: SparkSession, path: str, searches: list[str], max_results: int = 50) -> DataFrame:
    """The texts that best match each of ``searches``: ``search, rank, id, score`` and what is ``shown`` of them.

    A word that ``n`` of ``N`` texts have adds ``ln(1 + (N - n + 0.5) / (n + 0.5)) * 2.2f / (f + 0.3 + 0.9L / A)``
    to the score of one that has it ``f`` times among ``L`` words, where texts have
    ``A`` on average. Repeated words of a search count once. Equal scores rank by id.
    """
    texts, postings = spark.read.parquet(f"{path}/texts"), spark.read.parquet(f"{path}/postings")
    asked = spark.createDataFrame([(s,) for s in dict.fromkeys(searches)], "search string")
    asked = asked.select("search", F.explode(F.array_distinct(text_words(F.col("search")))).alias("word"))
    words = [r["word"] for r in asked.select("word").distinct().collect()]  # known here, so that they are compared with the files' statistics
    hits = postings.filter(F.col("word").isin(words))
    n_texts, n_words = texts.agg(F.count(F.lit(1)), F.coalesce(F.sum("length"), F.lit(0))).first()
    n = F.col("texts")
    weights = hits.groupBy("word").agg(F.count(F.lit(1)).alias("texts")).select("word", F.log(1 + (n_texts - n + 0.5) / (n + 0.5)).alias("weight"))
    weighed = asked.join(weights, "word")
    f, share = F.col("times"), F.col("length") * (n_texts / max(1, n_words))
    scores = hits.join(F.broadcast(weighed), "word").groupBy("search", "id").agg(F.round(F.sum(F.col("weight") * 2.2 * f / (f + 0.3 + 0.9 * share)), 6).alias("score"))
    best = Window.partitionBy("search").orderBy(F.desc("score"), "id")
    top = scores.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= max_results)
    return lookup_join(top, texts.select("id", "shown"), ["id"]).select("search", "rank", "id", "score", "shown")
