from pyspark.sql import functions as F

from rowsmith.functions.cells import is_audit_missing, parse_cells, parse_number


def parse_all(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "c string")
    return [r[0] for r in df.select(parse_number(F.col("c"))).collect()]


def test_numbers_parse_after_trimming(spark):
    assert parse_all(spark, [" 7 ", "1e2", "inf", "-Infinity", "3.0", ".5", "+4"]) == [
        7.0, 100.0, float("inf"), float("-inf"), 3.0, 0.5, 4.0,
    ]


def test_other_text_is_missing(spark):
    assert parse_all(spark, ["?", "1d", "1f", "0x1p3", "1,000", "1_000", "NaN", "", " ", "٣", None]) == [None] * 11


def test_only_ascii_blanks_are_trimmed(spark):
    """Every Unicode blank and line separator before and after a number, and between two."""
    trimmed = " \t\n\x0b\f\r"
    others = "\x1c\x1d\x1e\x1f\x85\xa0\u1680\u2000\u2009\u2028\u2029\u202f\u205f\u3000\ufeff\x00"
    for blank in trimmed + others:
        texts = [f"12{blank}", f"{blank}12", f"1.5 {blank}", f"inf{blank}", f"1{blank}2"]
        expected = [12.0, 12.0, 1.5, float("inf"), None] if blank in trimmed else [None] * 5
        assert parse_all(spark, texts) == expected, repr(blank)
        df = spark.createDataFrame([(texts,)], "cells array<string>")
        assert df.select(parse_cells("cells")).first()[0] == expected, repr(blank)


def test_row_fast_path_matches_cell_parser(spark):
    rows = [(["0", "12", "255"],), (["0", " 12", "?"],), (["0", None, "-0"],), (["007", "1", "2"],)]
    df = spark.createDataFrame(rows, "cells array<string>")
    got = [r[0] for r in df.select(parse_cells("cells")).collect()]
    assert got == [[0.0, 12.0, 255.0], [0.0, 12.0, None], [0.0, None, 0.0], [7.0, 1.0, 2.0]]
    # -0 is folded into 0.0 so that equal pixels hash alike.
    assert str(got[2][2]) == "0.0"


def test_missing_tokens_are_exact(spark):
    values = ["", "  ", "NA", "N/A", "n/a", "NaN", "nan", "-NaN", "NULL", "None", "<NA>", "#N/A", "1.#IND", "na", " NA", "?"]
    df = spark.createDataFrame([(v,) for v in values], "c string")
    got = [r[0] for r in df.select(is_audit_missing(F.col("c"))).collect()]
    assert got == [True] * 13 + [False, False, False]
