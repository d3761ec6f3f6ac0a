"""Preparation, sampling and checkpoint-scoring jobs over a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowsmith.functions.arrays import reshape
from rowsmith.operators import model as ckpt
from rowsmith.functions.cells import parse_cells, parse_number
from rowsmith.operators import neighbours, runlog, sampling, scoring
from rowsmith.operators.flags import bad_label_flag
from rowsmith.operators.parse import well_formed
from rowsmith.plans.cleaning import kept_key, kept_rows, raw_rows
from rowsmith.plans.quality import features_table
from rowsmith.plans.runs import clean as clean_log
from rowsmith.session import materialise, work_path
from rowsmith.sources.tables import read_digit_rows, read_first_available as first_available, read_table, table_path
from rowsmith.spec import DEFAULT_SPEC

def cleaned(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The reject-cleaned rows (row_id, label, features), materialised."""
    return materialise(spark, kept_key(tables_dir), lambda: kept_rows(spark, tables_dir))


def split_rows(spark: SparkSession, tables_dir: str, n_dev: int = 1000, n_train=None, seed=None) -> DataFrame:
    """Cleaned rows with their holdout split, materialised: (row_id, label, features, split)."""
    key = ("splits", tables_dir.rstrip("/"), n_dev, n_train, seed)
    return materialise(spark, key, lambda: sampling.holdout_split(cleaned(spark, tables_dir), n_dev, n_train, seed))


def training_table(spark: SparkSession, tables_dir: str, n_dev: int = 1000, n_train=None, seed=None) -> DataFrame:
    """(row_id, label, x, is_dev): the split rows with pixels divided by 255."""
    rows = split_rows(spark, tables_dir, n_dev, n_train, seed)
    return rows.select(
        "row_id", "label", F.transform("features", lambda v: v / 255.0).alias("x"), (F.col("split") == "dev").alias("is_dev")
    )


def holdout_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the dev and train sets for later training jobs; return (row_id, split)."""
    return split_rows(spark, tables_dir).select("row_id", "split")


def shuffle_rows(spark: SparkSession, tables_dir: str, seed: int = 1) -> DataFrame:
    return sampling.shuffle_positions(cleaned(spark, tables_dir), seed)


def scale_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaned(spark, tables_dir).select(
        "row_id", "label", F.transform("features", lambda v: v / 255.0).alias("x")
    )


def one_hot(rows: DataFrame, num_classes: int | None = 10) -> DataFrame:
    """Dense indicator vectors; with num_classes None the width is the largest label plus one."""
    if num_classes is None:
        num_classes = (rows.agg(F.max("label")).first()[0] or -1) + 1
    c = F.lit(num_classes)
    y = F.transform(F.sequence(F.lit(0), c - 1), lambda k: F.when(k == F.col("label"), 1.0).otherwise(0.0))
    return rows.select("row_id", "label", y.alias("y"))


def one_hot_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return one_hot(cleaned(spark, tables_dir), DEFAULT_SPEC.num_classes)


def dataset_shape(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = split_rows(spark, tables_dir)
    return rows.groupBy("split").agg(
        F.count(F.lit(1)).alias("rows"),
        F.max(F.size("features")).cast("int").alias("width"),
        F.count_distinct("label").alias("classes"),
    )


def page_rows(spark: SparkSession, tables_dir: str, start: int = 0, n: int = 5) -> DataFrame:
    rows = read_digit_rows(spark, tables_dir).select("row_id", "label_text", "cells")
    return sampling.page(rows, start, n).select("position", "row_id", "label_text", "cells")


def assign_batches(spark: SparkSession, tables_dir: str, batch_size: int = 64, seed=None, epoch: int = 0) -> DataFrame:
    train = split_rows(spark, tables_dir).where(F.col("split") == "train")
    return sampling.assign_batches(train, batch_size, seed, epoch)


def reshape_images(spark: SparkSession, tables_dir: str) -> DataFrame:
    return features_table(spark, tables_dir).select("row_id", reshape(F.col("features"), DEFAULT_SPEC.image_shape).alias("image"))


def read_first_available(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read the cleaned upload if one was written there, else the raw line table."""
    candidates = [table_path(tables_dir, "digit_rows_cleaned"), table_path(tables_dir, "digit_rows")]
    return first_available(spark, candidates)


def weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "model_weights")


def all_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every saved parameter: those of finished runs and those kept to continue stopped runs."""
    return weights(spark, tables_dir).unionByName(read_table(spark, tables_dir, "resume_weights"))


def runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "train_runs")


def checkpoint_completeness(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ckpt.checkpoint_completeness(weights(spark, tables_dir), runs(spark, tables_dir))


def weight_norms(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ckpt.weight_norms(weights(spark, tables_dir))


def first_usable(spark: SparkSession, tables_dir: str) -> tuple[int, int] | None:
    row = ckpt.usable_checkpoints(weights(spark, tables_dir), runs(spark, tables_dir)).orderBy("run_id", "epoch").first()
    return (row["run_id"], row["epoch"]) if row else None


def chosen_model(spark: SparkSession, tables_dir: str, run_id=None, epoch=None):
    if run_id is None:
        found = first_usable(spark, tables_dir)
        if found is None:
            raise ValueError("no usable checkpoint in the weights table")
        run_id, epoch = found
    return run_id, epoch, ckpt.load_model(weights(spark, tables_dir), runs(spark, tables_dir), run_id, epoch)


def score_probabilities(spark: SparkSession, tables_dir: str, run_id=None, epoch=None) -> DataFrame:
    _, _, m = chosen_model(spark, tables_dir, run_id, epoch)
    return scoring.score(cleaned(spark, tables_dir), m)


def predict_digits(spark: SparkSession, tables_dir: str, run_id=None, epoch=None) -> DataFrame:
    _, _, m = chosen_model(spark, tables_dir, run_id, epoch)
    return scoring.predict(cleaned(spark, tables_dir), m)


def confusion_matrix(spark: SparkSession, tables_dir: str, run_id=None, epoch=None) -> DataFrame:
    """Per split of the cleaned rows: true label against predicted label under one checkpoint."""
    run_id, epoch, m = chosen_model(spark, tables_dir, run_id, epoch)
    counts = scoring.confusion(split_rows(spark, tables_dir), m)
    return counts.select(
        F.lit(run_id).cast("long").alias("run_id"), F.lit(epoch).cast("int").alias("epoch"),
        "split", "label", "prediction", "rows",
    )


def layer_outputs(spark: SparkSession, tables_dir: str, run_id=None, epoch=None) -> DataFrame:
    _, _, m = chosen_model(spark, tables_dir, run_id, epoch)
    return scoring.layer_outputs(cleaned(spark, tables_dir), m)


def nearest_image_baseline(spark: SparkSession, tables_dir: str, n_dev: int = 1000, n_train=None, seed=None) -> DataFrame:
    """Read each dev row by the most similar train row; also writes the accuracy reached."""
    rows = split_rows(spark, tables_dir, n_dev, n_train, seed)
    dev = rows.where(F.col("split") == "dev")
    found = neighbours.nearest_rows(dev, rows.where(F.col("split") == "train"))
    out = work_path(spark, "nearest_image_baseline")
    dev.select("row_id", "label").join(found, "row_id", "left").select(
        "row_id", "label", "nearest_row_id", "distance", "prediction", (F.col("prediction") == F.col("label")).alias("correct")
    ).write.parquet(out + "/rows")
    read = spark.read.parquet(out + "/rows")
    read.agg(F.count("*").alias("rows"), F.avg(F.col("correct").cast("double")).alias("accuracy")).write.parquet(out + "/accuracy")
    return read


def checkpoint_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dev and train accuracy of every usable checkpoint."""
    return accuracy_of(split_rows(spark, tables_dir), weights(spark, tables_dir), runs(spark, tables_dir))


def accuracy_of(rows: DataFrame, saved: DataFrame, configs: DataFrame) -> DataFrame:
    """Accuracy per usable checkpoint of `saved` and split of `rows`; no parameter reaches the driver."""
    counts = scoring.score_packed(rows, ckpt.packed_models(saved, configs))
    return counts.withColumn("accuracy", F.col("correct") / F.col("rows"))


def checkpoint_loss(spark: SparkSession, tables_dir: str, run_id=None, epoch=None) -> DataFrame:
    run_id, epoch, m = chosen_model(spark, tables_dir, run_id, epoch)
    train = split_rows(spark, tables_dir).where(F.col("split") == "train")
    stats = scoring.split_metrics(train, [m]).collect()
    n = stats[0]["rows"] if stats else 0
    loss_sum = stats[0]["loss_sum"] if stats else None
    import numpy as np

    sq = float(sum(np.sum(w * w) for w, _ in m.params))
    data_loss = (loss_sum / n) if n else None
    penalty = (m.l2 / (2 * n) * sq) if n else None
    loss = (data_loss + penalty) if n else None
    return spark.createDataFrame(
        [(run_id, epoch, n, data_loss, penalty, loss)],
        "run_id bigint, epoch int, m bigint, data_loss double, penalty double, loss double",
    )


def table_gradient(spark: SparkSession, tables_dir: str, run_id=None, epoch=None) -> DataFrame:
    _, _, m = chosen_model(spark, tables_dir, run_id, epoch)
    train = split_rows(spark, tables_dir).where(F.col("split") == "train")
    return scoring.gradient(train, m, m.l2)


def review_predictions(spark: SparkSession, tables_dir: str, run_id=None, epoch=None, start: int = 0, n: int = 100) -> DataFrame:
    _, _, m = chosen_model(spark, tables_dir, run_id, epoch)
    page = sampling.page(cleaned(spark, tables_dir), start, n)
    # The page is bounded by n rows and scored with its own columns passed through.
    scored = scoring.score(page, m, keep=("position", "label", "features"))
    pred = F.array_position("probs", F.array_max("probs")) - 1
    return scored.select(
        "position", "row_id", reshape(F.col("features"), DEFAULT_SPEC.image_shape).alias("image"),
        F.col("label").cast("int").alias("label"), pred.cast("int").alias("prediction"),
        (pred == F.col("label")).alias("correct"),
    )


def label_unlabelled_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write a predicted digit for every intact image whose label is missing or invalid.

    Intact means 784 pixels that all parse to 0..255. The model is the usable checkpoint with
    the best dev accuracy (ties: smallest run, then epoch); without one the job fails.
    """
    saved, configs = all_weights(spark, tables_dir), runs(spark, tables_dir)
    dev = split_rows(spark, tables_dir).where(F.col("split") == "dev")
    best = accuracy_of(dev, saved, configs).orderBy(F.desc("accuracy"), "run_id", "epoch").first()
    if best is None:
        raise ValueError("no usable checkpoint to label rows with")
    m = ckpt.load_model(saved, configs, best["run_id"], best["epoch"])
    raw = raw_rows(spark, tables_dir).where(bad_label_flag(parse_number(F.col("label_text"))))
    images = well_formed(raw).select("row_id", "label_text", parse_cells("cells").alias("features"))
    intact = images.where(F.forall("features", lambda x: F.coalesce(x.between(DEFAULT_SPEC.lo, DEFAULT_SPEC.hi), F.lit(False))))
    top = F.array_max("probs")
    out = work_path(spark, "label_unlabelled_rows")
    scoring.score(intact, m, keep=("label_text",)).select(
        "row_id", "label_text", (F.array_position("probs", top) - 1).cast("int").alias("prediction"), top.alias("score"),
        F.lit(best["run_id"]).cast("long").alias("run_id"), F.lit(best["epoch"]).cast("int").alias("epoch"),
    ).write.parquet(out)
    return spark.read.parquet(out)


def restart_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs that stopped before they were done, with the checkpoint and pass to restart from."""
    configs = runs(spark, tables_dir)
    complete = ckpt.checkpoint_completeness(all_weights(spark, tables_dir), configs).where("complete")
    return runlog.restart_plan(configs, clean_log(spark, tables_dir), complete.select("run_id", "epoch"))
