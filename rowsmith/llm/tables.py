"""Helpers shared by the text jobs: written tables, and rows of one key in sorted batches."""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from rowsmith.session import ensure_checkpoint_dir, ship_package


BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"


def prepare(spark: SparkSession) -> None:
    """Make the package known to Python workers, and keep their batches small.

    Spark sends 10,000 rows at a time, which for long texts takes hundreds of megabytes in
    each worker. A batch size that the application was started with stays.
    """
    ship_package(spark)
    if not spark.sparkContext.getConf().contains(BATCH_ROWS):
        spark.conf.set(BATCH_ROWS, "2000")


def written(df: DataFrame, name: str) -> DataFrame:
    """Write a table under the shared folder in spark.checkpoint.dir and return a scan of it.

    Later steps read the files instead of computing the rows again, also after the
    loss of an executor.
    """
    spark = df.sparkSession
    path = f"{ensure_checkpoint_dir(spark).rstrip('/')}/tables/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def key_runs(batches: Iterator[pa.RecordBatch], key: str, columns: list[str]) -> Iterator[tuple[int, list[list]]]:
    """For each run of equal keys in a sorted partition: the key and its values by column."""
    current, held = None, None
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(key).to_numpy(zero_copy_only=False)
        values = [batch.column(c).to_pylist() for c in columns]
        cuts = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1).tolist(), len(keys)]
        for a, b in zip(cuts[:-1], cuts[1:]):
            if held is not None and keys[a] == current:
                for old, new in zip(held, values):
                    old.extend(new[a:b])
            else:
                if held is not None:
                    yield current, held
                current, held = int(keys[a]), [v[a:b] for v in values]
    if held is not None:
        yield current, held
