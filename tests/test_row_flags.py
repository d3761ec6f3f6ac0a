"""Row flags of missing and out-of-range pixels."""

from pyspark.sql import functions as F

from rowsmith.operators.flags import missing_flag, out_of_range_flag

INF = float("inf")


def test_flags_of_odd_pixel_lists(spark):
    cases = [
        ([0.0, 255.0], False, False), ([None, 1.0], True, False), ([INF, None], True, True), ([INF, 1.0], False, True),
        ([None, -INF], True, True), ([float("nan"), 1.0], False, True), ([None, None], True, False), ([], False, False), (None, False, False),
    ]
    rows = spark.createDataFrame([(i, 1.0, c[0]) for i, c in enumerate(cases)], "i int, label double, features array<double>")
    got = rows.select("i", missing_flag().alias("m"), out_of_range_flag().alias("o")).orderBy("i").collect()
    assert [(r["m"], r["o"]) for r in got] == [c[1:] for c in cases]


def test_range_is_checked_without_an_expression_for_each_pixel(spark):
    rows = spark.createDataFrame([(1.0, [1.0])], "label double, features array<double>")
    plan = rows.select(F.lit(1), out_of_range_flag())._jdf.queryExecution().optimizedPlan().toString()
    assert "lambda" not in plan
