"""The most similar row of a table for each of a set of query rows, found by comparing them all.

The queries go to every task in blocks of a set size. Each task reads its part of the table as a
stream, keeps one best row for each query, and only those are shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowsmith.functions.descent import features_matrix
from rowsmith.session import ship_package

QUERIES = 4096  # queries in a block: 26 MB for images of 784 pixels
ROWS = 1024  # rows that are compared with a block at once
FOUND_DDL = "row_id bigint, distance double, nearest_row_id bigint, prediction int"


def squared_distances(x: np.ndarray, y: np.ndarray, pairs: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """The distance of each pair (row of x, row of y), some thousand pairs at a time."""
    q, r = pairs
    return np.concatenate([((x[q[k: k + QUERIES]] - y[r[k: k + QUERIES]]) ** 2).sum(axis=1) for k in range(0, len(q), QUERIES)])


def closest(x: np.ndarray, y: np.ndarray, y_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each row of x the distance and place of the closest row of y; ties go to the smallest id.

    A matrix product tells which rows can be closest; its rounding is allowed for, and the
    distances of these rows are then computed from the differences.
    """
    x_squares, y_squares = (x * x).sum(axis=1), (y * y).sum(axis=1)
    rough = x_squares[:, None] + y_squares - 2 * (x @ y.T)
    slack = 1e-10 * (x_squares + y_squares.max())
    q, r = np.nonzero(rough <= (rough.min(axis=1) + slack)[:, None])
    distances = squared_distances(x, y, (q, r))
    order = np.lexsort((y_ids[r], distances, q))
    first = order[np.unique(q[order], return_index=True)[1]]
    return distances[first], r[first]


def _search(shared):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, x = shared.value
        best = None
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS):
                part = batch.slice(start, ROWS)
                row_ids, labels = (part.column(c).to_numpy(zero_copy_only=False) for c in ("row_id", "label"))
                distance, at = closest(x, features_matrix(part.column("features"), x.shape[1]), row_ids)
                new = distance, row_ids[at], labels[at]
                if best is not None:
                    old = (best[0] < distance) | ((best[0] == distance) & (best[1] < new[1]))
                    new = tuple(np.where(old, b, n) for b, n in zip(best, new))
                best = new
        if best is not None:
            columns = [pa.array(ids), pa.array(best[0]), pa.array(best[1].astype(np.int64)), pa.array(best[2].astype(np.int32))]
            yield pa.RecordBatch.from_arrays(columns, names=["row_id", "distance", "nearest_row_id", "prediction"])

    return run


def nearest_rows(queries: DataFrame, rows: DataFrame, block: int = QUERIES) -> DataFrame:
    """(row_id, distance, nearest_row_id, prediction) for each query (row_id, features).

    `rows` holds row_id, label and features. The distance is the sum of squared differences, ties go
    to the smallest row_id, and `prediction` is the label found. Without any rows the result is empty.
    """
    spark = queries.sparkSession
    ship_package(spark)
    blocks = math.ceil(queries.count() / block)
    found = spark.createDataFrame([], FOUND_DDL)
    for k in range(blocks):
        held = queries.where(F.pmod(F.xxhash64("row_id"), F.lit(blocks)) == k).select("row_id", "features").toArrow()
        if held.num_rows:
            x = features_matrix(held.column("features"), len(held.column("features")[0]))
            shared = spark.sparkContext.broadcast((held.column("row_id").to_numpy(), x))
            found = found.unionByName(rows.select("row_id", F.col("label").cast("int").alias("label"), "features").mapInArrow(_search(shared), FOUND_DDL))
    best = found.groupBy("row_id").agg(F.min(F.struct("distance", "nearest_row_id", "prediction")).alias("best"))
    return best.select("row_id", "best.*")
