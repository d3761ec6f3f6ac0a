from pyspark.sql import functions as F

from rowsmith.operators import sampling


def ids(spark, n, parts):
    return spark.range(n).withColumnRenamed("id", "row_id").repartition(parts)


def test_positions_are_exact_and_independent_of_partitioning(spark):
    one = {r["row_id"]: r["position"] for r in sampling.shuffle_positions(ids(spark, 500, 1), 5).collect()}
    many = {r["row_id"]: r["position"] for r in sampling.shuffle_positions(ids(spark, 500, 9), 5).collect()}
    assert one == many
    assert sorted(one.values()) == list(range(1, 501))
    other = {r["row_id"]: r["position"] for r in sampling.shuffle_positions(ids(spark, 500, 3), 6).collect()}
    assert other != one


def test_holdout_counts_are_exact(spark):
    df = ids(spark, 300, 4).withColumn("label", F.lit(1))
    split = sampling.holdout_split(df, n_dev=100, n_train=150, seed=9)
    counts = {r["split"]: r["count"] for r in split.groupBy("split").count().collect()}
    assert counts == {"dev": 100, "train": 150}
    unseeded = sampling.holdout_split(df, n_dev=100)
    dev = sorted(r["row_id"] for r in unseeded.where("split = 'dev'").collect())
    assert dev == list(range(100))


def test_holdout_with_fewer_rows_than_dev_takes_all(spark):
    split = sampling.holdout_split(ids(spark, 30, 2), n_dev=100)
    assert {r["split"] for r in split.collect()} == {"dev"}


def test_batches_keep_the_short_last_batch(spark):
    b = sampling.assign_batches(ids(spark, 130, 3), batch_size=64)
    sizes = sorted((r["batch"], r["count"]) for r in b.groupBy("batch").count().collect())
    assert sizes == [(0, 64), (1, 64), (2, 2)]


def test_page_numbers_rows_by_position(spark):
    page = sampling.page(ids(spark, 50, 3), start=45, n=10).collect()
    assert [(r["position"], r["row_id"]) for r in sorted(page, key=lambda r: r["position"])] == [(45 + k, 45 + k) for k in range(5)]
    assert sampling.page(ids(spark, 50, 3), start=60, n=5).count() == 0


def test_positions_of_wide_rows(spark):
    rows = spark.range(20_000).select((-F.col("id")).alias("row_id"), F.repeat(F.col("id").cast("string"), 5).alias("text"))
    placed = sampling.with_positions(rows, order=("row_id",))
    assert placed.where("position != row_id + 20000").count() == 0
    assert placed.where("text = repeat(cast(-row_id as string), 5)").count() == 20_000
