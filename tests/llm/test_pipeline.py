import os

import pytest
from pyspark.sql import functions as F

import corpus_pipeline


@pytest.mark.parametrize("rows", [None, 0])
def test_stages_narrow_the_corpus(spark, data_dir, rows):
    """Every stage keeps the columns and only documents that it was given; an empty table passes too."""
    folder = os.path.join(data_dir, "sf0.001")
    docs = spark.read.parquet(os.path.join(folder, "documents.parquet"))
    docs = docs if rows is None else docs.limit(rows)
    for _, stage in corpus_pipeline.STAGES[:-1]:
        after = corpus_pipeline.written(stage(spark, docs, folder), "stage")
        assert after.columns == docs.columns
        assert after.join(docs, "doc_id", "left_anti").isEmpty()
        assert after.count() == after.select("doc_id").distinct().count() >= 0.6 * docs.count()
        docs = after
    packed = corpus_pipeline.pack_sequences(spark, docs, folder)
    assert packed.select("doc_id").distinct().count() == docs.count()


def test_null_and_repeated_rows(spark, data_dir):
    """Rows without an id or a text, repeated rows and further columns pass every stage."""
    folder = os.path.join(data_dir, "sf0.001")
    docs = spark.read.parquet(os.path.join(folder, "documents.parquet"))
    some = docs.where("doc_id < 40")
    docs = docs.union(some).union(some.withColumn("doc_id", F.lit(None).cast("long"))).union(some.withColumn("text", F.lit(None).cast("string")))
    docs = docs.withColumns({name: F.lit("x") for name in ("id", "row", "kept", "kept_text", "n_words", "score", "item", "share")})
    for _, stage in corpus_pipeline.STAGES[:-1]:
        after = corpus_pipeline.written(stage(spark, docs, folder), "stage")
        assert after.columns == docs.columns and not after.isEmpty()
        docs = after
    packed = corpus_pipeline.pack_sequences(spark, docs, folder)
    assert packed.where("piece = 0").count() == docs.count()


def test_copies_and_leaks_without_an_id_of_their_own(spark, data_dir):
    """One row of each repeated or null-id group stays, and a leak goes whatever its id."""
    folder = os.path.join(data_dir, "sf0.001")
    item = spark.read.parquet(os.path.join(folder, "benchmark.parquet")).first()["text"]
    texts = {name: " ".join(f"{name}{i}" for i in range(40)) for name in "abcd"}
    rows = [(1, "a"), (1, "a"), (2, "b"), (None, "b"), (None, "c"), (None, "c"), (3, "d"), (4, None), (4, None)]
    docs = spark.createDataFrame([(i, texts.get(name)) for i, name in rows], "doc_id long, text string")
    kept = corpus_pipeline.keep_first_copies(spark, docs, folder).collect()
    assert sorted(map(str, kept)) == sorted(map(str, spark.createDataFrame([(1, texts["a"]), (2, texts["b"]), (None, texts["c"]), (3, texts["d"]), (4, None)], docs.schema).collect()))
    docs = spark.createDataFrame([(None, f"Before it. {item}"), (None, texts["a"]), (5, item), (5, texts["b"])], docs.schema)
    assert {r["text"] for r in corpus_pipeline.drop_leaks(spark, docs, folder).collect()} == {texts["a"], texts["b"]}
