"""Rows are grouped by narrow keys, and come back unchanged."""

import pytest
from pyspark.sql import functions as F

from rowsmith.functions.arrays import as_bytes, from_bytes
from rowsmith.operators import flags


def shuffled(df) -> str:
    """What the plan groups by, without the scan below."""
    lines = df._jdf.queryExecution().optimizedPlan().toString().splitlines()
    return next(line for line in reversed(lines) if "Aggregate" in line)


@pytest.mark.parametrize("numbers, fits", [([0.0, 255.0, None], True), ([0.5], False), ([-1.0], False), ([256.0], False), ([float("inf")], False), ([1e9], False), ([], False)])
def test_only_whole_pixels_become_bytes(spark, numbers, fits):
    df = spark.createDataFrame([(numbers,)], "x array<double>").select(as_bytes(F.col("x")).alias("small"))
    assert df.select(from_bytes(F.col("small"))).first()[0] == (numbers if fits else None)


def test_kept_rows_are_grouped_by_bytes(spark):
    rows = spark.createDataFrame([(1, 1.0, [1.0, 2.0]), (2, 1.0, [1.0, 2.0]), (3, 2.0, [1.5, 2.0]), (4, 2.0, [None, 2.0])], "row_id long, label double, features array<double>")
    kept = flags.reject_clean(rows)
    assert sorted(tuple(r) for r in kept.collect()) == [(1, 1, [1.0, 2.0]), (3, 2, [1.5, 2.0])]
    assert "small" in shuffled(kept)
