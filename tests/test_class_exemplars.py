"""The first kept row of each class."""

from rowsmith.operators.flags import class_exemplars
from rowsmith.spec import TableSpec


def test_first_rows_are_found_without_sorting_all_pixels(spark):
    rows = [(5, 1, [5.0, 0.0]), (3, 1, [3.0, 1.0]), (4, 2, [4.0, 2.0]), (9, 2, [0.0, 0.0])]
    kept = spark.createDataFrame(rows, "row_id long, label int, features array<double>")
    got = class_exemplars(kept, TableSpec(width=2, image_shape=(1, 2)))
    assert sorted(tuple(r) for r in got.collect()) == [(1, 3, [[3.0, 1.0]]), (2, 4, [[4.0, 2.0]])]
    plan = got._jdf.queryExecution().optimizedPlan().toString()
    assert "Join Inner" in plan and "min(row_id" in plan
