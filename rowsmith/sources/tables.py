"""Readers for the project's tables."""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Explicit schema of the raw line table, so a scan never has to infer it.
DIGIT_ROWS_SCHEMA = T.StructType([
    T.StructField("row_id", T.LongType(), False),
    T.StructField("file_id", T.LongType(), False),
    T.StructField("line_no", T.IntegerType(), False),
    T.StructField("writer_id", T.LongType(), True),
    T.StructField("label_text", T.StringType(), True),
    T.StructField("cells", T.ArrayType(T.StringType(), True), False),
    T.StructField("ingested_at", T.TimestampType(), False),
])


def table_path(base: str, name: str) -> str:
    """Location of a named table inside a folder of Parquet tables."""
    return os.path.join(base, f"{name}.parquet")


def read_table(spark: SparkSession, base: str, name: str, schema: T.StructType | None = None) -> DataFrame:
    """Scan one Parquet table; column pruning and filters push down to the scan."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(base, name))


def read_digit_rows(spark: SparkSession, base: str) -> DataFrame:
    """The raw line table, read with its explicit schema."""
    return read_table(spark, base, "digit_rows", DIGIT_ROWS_SCHEMA)


def read_first_available(spark: SparkSession, paths: list[str], reader=None) -> DataFrame:
    """Scan the first candidate location that exists.

    Only a missing path moves on to the next candidate; any other error is raised.
    When none exists, the error lists every candidate.
    """
    reader = reader or (lambda p: spark.read.parquet(p))
    for p in paths:
        try:
            return reader(p)
        except AnalysisException as err:
            if "PATH_NOT_FOUND" in str(getattr(err, "getCondition", lambda: "")() or "") or "PATH_NOT_FOUND" in str(err):
                continue
            raise
    raise FileNotFoundError("none of the candidate inputs exists: " + ", ".join(paths))
