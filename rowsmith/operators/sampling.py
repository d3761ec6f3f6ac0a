"""Reproducible orders, exact positions, holdout splits, batches and pages.

Ordering. A seeded order is a pure function of (seed, row_id): the key is the
first 60 bits of md5("seed:row_id") with row_id breaking ties. A row's place
therefore depends only on its rank among the rows present, and is the same on
any cluster or partitioning. With no seed, rows keep file order (row_id).

Exact positions (1..n) come from a range-partitioned sort, a count per sorted
partition, and each partition's offset (a running sum over the small table of
partition counts). No step puts all rows in one task.

Exact cut-offs. Taking "the first k rows" needs only the k-th smallest key. An
approximate quantile of the leading numeric key bounds a candidate set a little
larger than k; exact positions are taken over the candidates only. So a holdout
of 1,000 rows never sorts the whole table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

KEY = "_k"
TIE = "row_id"


def seeded_key(seed, *parts) -> Column:
    """Leading 60 bits of md5('seed:part:...') as a non-negative long."""
    text = F.concat_ws(":", F.lit(str(seed)), *[F.col(p) if isinstance(p, str) else p for p in parts])
    return F.conv(F.substring(F.md5(text), 1, 15), 16, 10).cast("long")


def with_order_key(df: DataFrame, seed=None, epoch=None) -> DataFrame:
    """Add the ordering key: row_id with no seed, else the seeded hash (per epoch if given)."""
    if seed is None:
        return df.withColumn(KEY, F.col("row_id"))
    parts = [F.lit(str(epoch)), "row_id"] if epoch is not None else ["row_id"]
    return df.withColumn(KEY, seeded_key(seed, *parts))


def with_positions(df: DataFrame, order=(KEY, TIE), name: str = "position") -> DataFrame:
    """Add exact 1-based positions in the given (unique) order.

    The sorted keys are read twice, to count and to number them, and both reads must see the same
    partitions. Only keys without other columns share one exchange, so the others are joined after.
    """
    if set(df.columns) - set(order):
        return df.join(with_positions(df.select(*order), order, name), list(order))
    spark = df.sparkSession
    parts = max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    sorted_ = df.repartitionByRange(parts, *order).sortWithinPartitions(*order)
    tagged = sorted_.withColumn("_pid", F.spark_partition_id()).withColumn("_mid", F.monotonically_increasing_id())
    counts = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_first"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_pid", "_first", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    return (
        tagged.join(F.broadcast(offsets), "_pid")
        .withColumn(name, (F.col("_offset") + F.col("_mid") - F.col("_first") + 1).cast("long"))
        .drop("_pid", "_mid", "_first", "_offset")
    )


def kth_key(df: DataFrame, k: int, rel_error: float = 1e-4):
    """The exact k-th smallest (key, row_id) as a tuple, or None when fewer than k rows.

    Needs the KEY and row_id columns. Only an approximate quantile and a few counts
    reach the driver.
    """
    if k <= 0:
        return None
    narrow = df.select(KEY, TIE)
    n = narrow.count()
    if k > n:
        return None
    frac = min(1.0, (k + 2.0 * rel_error * n + 1) / n)
    bound = None
    if frac < 1.0:
        bound = narrow.approxQuantile(KEY, [frac], rel_error)[0]
    cand = narrow if bound is None else narrow.where(F.col(KEY) <= bound)
    if bound is not None and cand.count() < k:
        cand = narrow
    row = with_positions(cand).where(F.col("position") == k).select(KEY, TIE).first()
    return (row[KEY], row[TIE])


def key_le(cut) -> Column:
    """(KEY, row_id) <= cut in lexicographic order."""
    key, tie = cut
    return (F.col(KEY) < F.lit(key)) | ((F.col(KEY) == F.lit(key)) & (F.col(TIE) <= F.lit(tie)))


def holdout_split(rows: DataFrame, n_dev: int = 1000, n_train: int | None = None, seed=None) -> DataFrame:
    """Add `split`: the first n_dev rows in order are 'dev', the next n_train (or all) 'train'.

    Rows past the training cap are dropped. Counts are exact; with fewer rows than
    n_dev, dev takes them all. The wide rows are never shuffled: the two cut-off
    keys are found on the narrow key column and applied as a filter.
    """
    keyed = with_order_key(rows, seed)
    cut_dev = kth_key(keyed, n_dev) if n_dev > 0 else ("empty",)
    cut_all = kth_key(keyed, n_dev + n_train) if n_train is not None else None
    if cut_dev is None:
        split = F.lit("dev")
    elif cut_dev == ("empty",):
        split = F.lit("train") if cut_all is None else F.when(key_le(cut_all), F.lit("train"))
    else:
        split = F.when(key_le(cut_dev), F.lit("dev"))
        if n_train is None or cut_all is None:
            split = split.otherwise(F.lit("train"))
        else:
            split = split.when(key_le(cut_all), F.lit("train"))
    return keyed.withColumn("split", split).where(F.col("split").isNotNull()).drop(KEY)


def shuffle_positions(rows: DataFrame, seed) -> DataFrame:
    """(row_id, position): a seeded permutation of the rows, positions 1..n."""
    return with_positions(with_order_key(rows.select("row_id"), seed)).select("row_id", "position")


def assign_batches(rows: DataFrame, batch_size: int = 64, seed=None, epoch: int = 0) -> DataFrame:
    """(row_id, batch): consecutive batches of an order fixed by seed and epoch; the short last batch kept."""
    keyed = with_order_key(rows.select("row_id"), seed, epoch if seed is not None else None)
    pos = with_positions(keyed)
    return pos.select("row_id", F.floor((F.col("position") - 1) / batch_size).cast("long").alias("batch"))


def page(rows: DataFrame, start: int = 0, n: int = 5) -> DataFrame:
    """Rows numbered start..start+n-1 in row_id order (0-based), with their `position`.

    Two exact cut-off keys bound the page, so only the page's rows are numbered.
    """
    keyed = rows.withColumn(KEY, F.col("row_id"))
    if n <= 0:
        return keyed.where(F.lit(False)).withColumn("position", F.lit(0).cast("long")).drop(KEY)
    lo = kth_key(keyed, start) if start > 0 else None
    if start > 0 and lo is None:
        return keyed.where(F.lit(False)).withColumn("position", F.lit(0).cast("long")).drop(KEY)
    hi = kth_key(keyed, start + n)
    cond = F.lit(True)
    if lo is not None:
        cond = cond & ~key_le(lo)
    if hi is not None:
        cond = cond & key_le(hi)
    w = Window.orderBy(KEY, TIE)
    # The page holds at most n rows, so numbering it in one window is bounded.
    return keyed.where(cond).withColumn("position", (F.row_number().over(w) - 1 + start).cast("long")).drop(KEY)
