"""The text jobs over a folder of tables: each applies one operator to a whole table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowsmith.llm.decontaminate import find_leaks
from rowsmith.llm.extract import extract_text
from rowsmith.llm.near_duplicates import near_duplicates
from rowsmith.llm.nearest import nearest
from rowsmith.llm.packing import pack_documents
from rowsmith.llm.quality import QUALITY_THRESHOLD, fit_quality, quality_score
from rowsmith.llm.ranked_search import rank_documents
from rowsmith.llm.repeats import remove_repeats
from rowsmith.llm.shards import shard_documents
from rowsmith.llm.tables import prepare, read
from rowsmith.llm.token_counts import count_prefixes, total_tokens
from rowsmith.llm.url_rules import judge_urls
from rowsmith.llm.whitening import whiten


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return near_duplicates(read(spark, tables_dir, "documents"))


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document repeat earlier passages, and a digest of what stays."""
    kept = remove_repeats(read(spark, tables_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(F.coalesce("kept_text", F.lit("")), 256).alias("kept_sha256"))


def _held_out():
    """Documents whose labels are kept for testing: every fifth by a checksum of the id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality score of every document, by a classifier that has not seen the held-out labels."""
    docs = read(spark, tables_dir, "documents")
    model = fit_quality(docs, read(spark, tables_dir, "labels").where(~_held_out()))
    scored = docs.select("doc_id", _held_out().alias("held_out"), quality_score(docs, model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= QUALITY_THRESHOLD).cast("int"))


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The place of every document's token ids in training sequences of 2048."""
    return pack_documents(read(spark, tables_dir, "documents"))


TOKEN_LIMIT = 1024


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The tokens of every document, and whether they exceed a context of 1024."""
    docs = read(spark, tables_dir, "documents")
    # The size goes through as a column of the same row, so no join is needed.
    counted = count_prefixes(docs, keep=["doc_id", F.octet_length(F.coalesce("text", F.lit(""))).cast("long").alias("n_bytes")])
    counts = counted.select("doc_id", "n_bytes", total_tokens(F.col("counts")).alias("n_tokens"))
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def page_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The article of every web page, without what surrounds it."""
    pages = read(spark, tables_dir, "pages")
    prepare(spark)
    return pages.select("page_id", "url", extract_text(F.col("html")).alias("text")).withColumn("n_chars", F.length("text").cast("long"))


URL_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}


def page_url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether the URL rules allow each page, and by which rule."""
    return judge_urls(read(spark, tables_dir, "pages").select("page_id", "url"), URL_RULES).drop("url")


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The shard of every document, one of 16 of nearly equal bytes, and its place there."""
    placed = shard_documents(read(spark, tables_dir, "documents"))
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"), "virtual_slot", "map_version",
    )


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item and how much of it."""
    return find_leaks(read(spark, tables_dir, "documents"), read(spark, tables_dir, "benchmark"))


def _in_256ths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The embeddings without missing or infinite components, each in whole 256ths."""
    usable = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256))
    return read(spark, tables_dir, "embeddings").where(usable).select("vec_id", whole.alias("x"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth one, on components in whole 256ths."""
    vectors = _in_256ths(spark, tables_dir).select("vec_id", F.col("x").cast("array<double>").alias("embedding"))
    return nearest(vectors, F.col("vec_id") % 50 == 0).select("query_id", "rank", "vec_id", F.col("score").cast("long").alias("score"))


def whitened_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding on the four leading principal components, on components in whole 256ths."""
    return whiten(_in_256ths(spark, tables_dir))


def documents_for_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return rank_documents(read(spark, tables_dir, "documents"), read(spark, tables_dir, "benchmark"))
