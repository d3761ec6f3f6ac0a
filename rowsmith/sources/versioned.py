"""Keeping a cleaned table current by upserts, without a transactional table format.

Each merge writes a complete new snapshot into a fresh numbered folder and never
touches earlier ones; readers take the highest complete snapshot (the one with a
_SUCCESS marker). A crashed merge leaves an incomplete folder that readers skip,
so the table is always a finished state.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from rowsmith.operators.runlog import clean_log
from rowsmith.session import finished_tables

def snapshots(spark: SparkSession, base: str) -> list[int]:
    """Numbers of the complete snapshots under base, ascending."""
    return sorted(int(path.rsplit("=", 1)[1]) for path in finished_tables(spark, f"{base}/snapshot=*"))


def snapshot_path(base: str, number: int) -> str:
    return os.path.join(base, f"snapshot={number:06d}")


def read_current(spark: SparkSession, base: str) -> DataFrame | None:
    done = snapshots(spark, base)
    return spark.read.parquet(snapshot_path(base, done[-1])) if done else None


def upsert(spark: SparkSession, new_rows: DataFrame, base: str, merge) -> DataFrame:
    """Merge new rows into the current snapshot with `merge(existing_or_None, new_rows)`."""
    current = read_current(spark, base)
    merged = merge(current, new_rows)
    done = snapshots(spark, base)
    number = (done[-1] + 1) if done else 1
    out = snapshot_path(base, number)
    merged.write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out)


def upsert_clean_log(spark: SparkSession, new_log_rows: DataFrame, base: str) -> DataFrame:
    """Upsert raw log rows into the clean log: per (run, epoch) the largest attempt wins.

    The reduction is associative and idempotent, so merging the current clean table
    with any batch of raw rows, late or resent, gives the clean log of everything.
    """

    def merge(current, new_rows):
        fresh = new_rows.select(*current.columns) if current is not None else new_rows
        both = fresh if current is None else current.unionByName(fresh.select(*current.columns))
        return clean_log(both)

    return upsert(spark, new_log_rows, base, merge)
