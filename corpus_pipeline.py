"""From raw documents to packed training sequences, in five stages.

Each stage takes the documents that the one before kept, and is written as a table before the
next one reads it. All but the last return the columns of the documents. Decisions on copies
and benchmark leaks are made for each row by a key of its own, so rows that repeat an id, or
have none, are judged like all others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowsmith.llm.decontaminate import find_leaks
from rowsmith.llm.near_duplicates import near_duplicates
from rowsmith.llm.packing import pack_documents
from rowsmith.llm.quality import QUALITY_THRESHOLD, fit_quality, quality_score
from rowsmith.llm.repeats import remove_repeats
from rowsmith.llm.tables import read, written


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier takes for junk."""
    model = fit_quality(docs, read(spark, sf_dir, "labels"))
    return docs.where(quality_score(docs, model) >= QUALITY_THRESHOLD)


def keyed(docs: DataFrame) -> DataFrame:
    """A written table of the documents, each as a struct `doc` with a `key` of its own."""
    return written(docs.select(F.monotonically_increasing_id().alias("key"), F.struct("*").alias("doc")), "keyed")


def keep_first_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates: that of the smallest id, or one without an id if none has any.

    Of documents without words, one of each id stays.
    """
    rows = keyed(docs)
    groups = near_duplicates(rows.select("key", "doc.text"), id_col="key").select("key", F.expr("if(n_shingles > 0, component_id, null)").alias("component"))
    ids = rows.select("key", F.col("doc.doc_id").alias("doc_id"))
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "key"))["key"].alias("key")
    kept = groups.join(ids, "key").groupBy("component", F.expr("if(component is null, doc_id, null)")).agg(first).select("key")
    return rows.join(kept, "key", "left_semi").select("doc.*")


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that occur earlier in the corpus; drop documents of which nothing is left."""
    cut = remove_repeats(docs).where("n_removed = 0 or n_removed < n_words")
    text = F.when(F.col("n_removed") > 0, F.col("kept_text")).otherwise(F.col("text"))
    return cut.withColumn("text", text).withColumn("n_chars", F.when(F.col("n_removed") > 0, F.length("text")).otherwise(F.col("n_chars"))).select(docs.columns)


def drop_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold an item of the benchmark."""
    rows = keyed(docs)
    leaks = find_leaks(rows.select("key", "doc.text"), read(spark, sf_dir, "benchmark"), id_col="key").select("key").distinct()
    return rows.join(leaks, "key", "left_anti").select("doc.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place the token ids of all documents in training sequences."""
    return pack_documents(docs)


STAGES = [
    ("quality classifier", keep_good),
    ("near duplicates", keep_first_copies),
    ("repeated passages", cut_repeats),
    ("benchmark leaks", drop_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table of a folder."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
