"""Ready-made queries over the tables of a folder, each a thin layer over one operator."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nestkit.llm.decontaminate import find_contamination
from nestkit.llm.license_scan import NOTICES, Template, scan_licenses
from nestkit.llm.line_dedup import dedup_lines
from nestkit.llm.merkle import fold, prove_rows, row_digest, siblings
from nestkit.llm.packing import pack_sequences
from nestkit.llm.ranked_search import ranked_documents
from nestkit.llm.repeats import cut_repeats
from nestkit.llm.simhash import near_duplicate_groups
from nestkit.llm.token_store import store_round_trip
from nestkit.llm.toxicity import score_toxicity
from nestkit.llm.url_reputation import judge_urls
from nestkit.llm.vector_search import nearest_vectors
from nestkit.llm.warc import archive_round_trip
from nestkit.sources.tables import table_path

#: What is known about parts of the web before any page is labelled.
URL_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}

#: Wordings that name a licence beyond doubt.
LICENSE_PHRASES = [
    Template("mit", "under the mit license", exact=True),
    Template("apache-2", "apache license version 2", exact=True),
    Template("cc-by-nc", "cc by nc", exact=True),
]


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def held_out(doc_id: str = "doc_id"):
    """The third of all documents whose labels only measure accuracy."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 == 1


def labelled_texts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id, text, toxic`` of the documents from which scores may be learned."""
    known = labels.filter(~held_out()).select("doc_id", "toxic")
    return docs.select("doc_id", "text").join(known, "doc_id")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one."""
    return nearest_vectors(spark.read.parquet(table_path(folder, "embeddings")), "vec_id % 20 = 0", k=20)


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether to crawl each page's URL. A page of low quality counts as a bad outcome for its host."""
    outcomes = spark.read.parquet(table_path(folder, "labels")).select(F.col("doc_id").alias("page_id"), (1 - F.col("quality")).alias("bad"))
    return judge_urls(spark.read.parquet(table_path(folder, "pages")), outcomes, URL_RULES)


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents with nearly the same text."""
    return near_duplicate_groups(spark.read.parquet(table_path(folder, "documents")), shingle_words=3, max_distance=2)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """All pages written to WARC files, as their records say on reading."""
    return archive_round_trip(spark.read.parquet(table_path(folder, "pages")))


def stored_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as token ids in compressed files: where each stands, and a checksum of what was read."""
    stored = store_round_trip(spark.read.parquet(table_path(folder, "documents")), _tokenizer("byte_bpe_50k.json"), end_id=0)
    n = (F.length("ids") / 4).cast("long")
    return stored.select("doc_id", "start", n.alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """How toxic each document is, learned from two thirds of the labels."""
    docs = spark.read.parquet(table_path(folder, "documents"))
    scores = score_toxicity(docs, labelled_texts(docs, spark.read.parquet(table_path(folder, "labels"))), least_score=0.7)
    return scores.select("doc_id", held_out().alias("held_out"), "score", "predicted")


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents hold passages of which benchmark items."""
    found = find_contamination(spark.read.parquet(table_path(folder, "documents")), spark.read.parquet(table_path(folder, "benchmark")), window=13, one_in=20)
    items = F.size("item_ids").cast("long").alias("n_items")
    digest = F.sha2(F.array_join("item_ids", ",").cast("binary"), 256).alias("items_sha256")
    return found.select("doc_id", "n_words", "n_hit", items, digest, "contaminated")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document already stands earlier in the corpus, in passages of 100 bytes or more."""
    cut = cut_repeats(spark.read.parquet(table_path(folder, "documents")), depth=100)
    removed = (F.col("n_bytes") - F.length("kept")).alias("n_removed")
    return cut.select("doc_id", "n_bytes", removed, F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The place of every document in training sequences of 4096 tokens."""
    return pack_sequences(spark.read.parquet(table_path(folder, "documents")), _tokenizer("word_bpe_49k.json"), end_id=1, capacity=4096)


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """All documents without the lines that nearly repeat an earlier one."""
    return dedup_lines(spark.read.parquet(table_path(folder, "documents")).select("doc_id", "text"))


def benchmark_search(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that best match each benchmark item."""
    return ranked_documents(spark.read.parquet(table_path(folder, "documents")), spark.read.parquet(table_path(folder, "benchmark")), k=10)


def documents_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """The digest of all documents, each one's proof, and whether a copy that lost line breaks is found out.

    Half of the documents, by a checksum of their id, are checked without their line breaks.
    """
    docs = spark.read.parquet(table_path(folder, "documents"))
    altered = F.when(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 2 == 0, F.translate("text", "\n", "")).otherwise(F.col("text"))
    kept = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")]
    leaves = docs.select("doc_id", "source", row_digest([*kept, F.col("text")]).alias("leaf"), row_digest([*kept, altered]).alias("seen"))
    proofs = prove_rows(leaves, group="source", order="doc_id", digest="leaf")
    folded = proofs.withColumn("folded_root", fold(F.col("seen"), F.col("steps")))
    proof = F.sha2(siblings(F.col("steps")).cast("binary"), 256).alias("proof_sha256")
    return folded.select("doc_id", "leaf", "subroot", "root", proof, "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Which licences each document names, by certain phrases and by notices that nearly match."""
    found = scan_licenses(spark.read.parquet(table_path(folder, "documents")), LICENSE_PHRASES + NOTICES)
    phrases = F.filter("matches", lambda m: m["exact"])
    starts = F.transform(phrases, lambda m: m["start"].cast("long"))

    def labels(matches):
        return F.array_join(F.array_sort(F.array_distinct(F.transform(matches, lambda m: m["label"]))), ",")

    return found.select(
        "doc_id",
        "n_words",
        F.size(phrases).cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"),
        labels(phrases).alias("base_labels"),
        labels(F.col("matches")).alias("labels"),
        F.coalesce(F.array_max(F.transform("matches", lambda m: m["containment"])), F.lit(0.0)).alias("score"),
    )
