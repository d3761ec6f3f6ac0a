"""Repair of tables with numeric and text columns."""

import pytest

from rowsmith.operators.mixed import mixed_table, repair_mixed, unpacked

# Made-up rows: a repeat (2), rows that differ only in a null or empty text (3, 4), and unusable labels (5, 6).
ROWS = [
    (1, "1", 10.0, "5", "red"), (2, "1", 10.0, "5", "red"), (3, "1", 10.0, "5", None), (4, "1", 10.0, "5", ""),
    (5, "?", 1.0, "1", "blue"), (6, "12", 1.0, "1", "blue"), (7, "2.5", None, "x", "blue "), (8, "3", 900.0, "6", "blue "), (9, "0", 12.0, "8", "Red"),
]
SCHEMA = "row_id long, label string, size double, `a.b` string, colour string"


def test_wide_table_with_text_columns(spark, tmp_path):
    table = mixed_table(spark.createDataFrame(ROWS, SCHEMA), texts=["colour"])
    out = str(tmp_path / "out")
    rows = {r["row_id"]: tuple(r)[1:] for r in unpacked(repair_mixed(table, out), table).collect()}
    # size: mean 188.4; of the sorted 10, 10, 10, 12, 188.4, 900 the quartiles are 10 and 144.3, so the upper fence is 345.75.
    # a.b: the present 5, 5, 5, 6, 8 have the mean 5.8; quartiles 5 and 5.95, so the upper fence is 7.375.
    assert rows == {
        1: (1, 10, 5, "red"), 3: (1, 10, 5, "blue "), 4: (1, 10, 5, "blue "), 7: (2, 188, 6, "blue "), 8: (3, 255, 6, "blue "), 9: (0, 12, 7, "Red"),
    }
    changed = {r["column"]: tuple(r)[1:] for r in spark.read.parquet(out + "/changes").collect()}
    assert changed == {"size": (1, 0, 1), "a.b": (1, 0, 1), "colour": (2, 0, 0)}
    assert tuple(spark.read.parquet(out + "/summary").first()) == (9, 1, 1, 1, 6, 3)


def test_without_label_column_every_column_is_a_feature(spark, tmp_path):
    df = spark.createDataFrame([(1, 3, None), (2, 3, None), (3, 5, "")], "row_id long, n int, t string")
    with pytest.warns(UserWarning, match="every column is taken as a feature"):
        table = mixed_table(df)
    got = unpacked(repair_mixed(table, str(tmp_path / "out")), table)
    assert got.columns == ["row_id", "n", "t"]
    assert sorted(map(tuple, got.collect())) == [(1, 3, "Unknown"), (3, 5, "Unknown")]
    assert tuple(spark.read.parquet(str(tmp_path / "out") + "/summary").first()) == (3, 1, 0, 0, 2, 1)


def test_text_only_and_empty_tables(spark, tmp_path):
    texts = mixed_table(spark.createDataFrame([(1, "4", "a"), (2, "4", None)], "row_id long, label string, t string"))
    assert sorted(map(tuple, unpacked(repair_mixed(texts, str(tmp_path / "texts")), texts).collect())) == [(1, 4, "a"), (2, 4, "a")]
    none = mixed_table(spark.createDataFrame([], SCHEMA), texts=["colour"])
    assert repair_mixed(none, str(tmp_path / "none")).count() == 0
