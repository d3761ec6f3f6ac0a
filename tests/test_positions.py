"""Cells of wide rows are counted and changed without a row or an expression for each of them."""

import pytest
from pyspark.sql import functions as F

from rowsmith.functions.cells import parse_cells

INF = float("inf")


def analysed(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def pixels(spark, lists):
    return spark.createDataFrame(list(enumerate(lists)), "row_id long, features array<double>").repartition(3)


@pytest.mark.parametrize("cells", [["2147483647", "0"], ["2147483648", "1"], ["99999999999999999999", "1"]])
def test_long_digits_parse_to_the_nearest_double(spark, cells):
    df = spark.createDataFrame([(cells,)], "cells array<string>")
    assert df.select(parse_cells(F.col("cells"))).first()[0] == [float(c) for c in cells]
