"""Cell text is parsed once for each row, however often a job uses the pixels."""

from pyspark.sql import functions as F

from rowsmith.functions.arrays import reshape
from rowsmith.functions.cells import all_plain_digits, parse_cells


def plan(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_an_image_is_cut_from_parsed_pixels(spark):
    lines = spark.createDataFrame([(1, ["1", " 2", "?", "4"])], "row_id long, cells array<string>")
    images = lines.select(parse_cells("cells").alias("features")).select(reshape(F.col("features"), (2, 2)).alias("image"))
    assert images.first()["image"] == [[1.0, 2.0], [None, 4.0]]
    assert "slice(lambda" in plan(images)


def test_plain_digits_are_found_without_a_step_for_each_cell(spark):
    lines = spark.createDataFrame([(["1", "23"],), (["1", None],), (["1", ""],), (["1", "2\n"],), (["1", "٣"],), ([],)], "cells array<string>")
    found = lines.select(F.coalesce(all_plain_digits("cells"), F.lit(False)).alias("plain"))
    assert [r["plain"] for r in found.collect()] == [True, False, False, False, False, True]
    assert "lambda" not in plan(found)
