from conftest import raw_table

from rowsmith.operators import flags, parse
from rowsmith.spec import TableSpec

SPEC = TableSpec(width=2, image_shape=(1, 2))

# Hand-sized rows: (row_id, label_text, [p0, p1]) and the expected outcome.
ROWS = [
    (0, "1", ["10", "20"]),
    (1, "1", ["10", "20"]),
    (2, "2", ["30", "40"]),
    (3, "3", ["30", "40"]),
    (4, None, ["50", "60"]),
    (5, "4", ["50", "60"]),
    (6, "5", ["70", "80"]),
    (7, "11", ["70", "80"]),
    (8, "6", ["", "90"]),
    (9, "7", ["90", "?"]),
    (10, "8", ["256", "0"]),
    (11, "9", ["0", "255"]),
    (12, "9", ["1", "2", "3"]),
]
EXPECTED = {
    1: {"duplicate"},
    2: {"conflict"},
    3: {"conflict"},
    4: {"missing", "bad_label"},
    5: {"duplicate"},
    6: {"conflict"},
    7: {"bad_label", "conflict"},
    8: {"missing"},
    9: {"missing"},
    10: {"out_of_range"},
}


def parsed(spark):
    return parse.parse_digit_rows(raw_table(spark, ROWS, 2), SPEC)


def test_flags_match_hand_computed_reasons(spark):
    got = {
        r["row_id"]: {n for n in flags.FLAG_NAMES if r[n]}
        for r in flags.rejected_with_reasons(parsed(spark), SPEC).collect()
    }
    assert got == EXPECTED


def test_kept_rows_are_the_unflagged_ones(spark):
    kept = flags.reject_clean(parsed(spark), SPEC).collect()
    assert sorted((r["row_id"], r["label"], r["features"]) for r in kept) == [
        (0, 1, [10.0, 20.0]),
        (11, 9, [0.0, 255.0]),
    ]


def test_kept_plus_rejected_is_all_well_formed_rows(spark):
    p = parsed(spark)
    kept = {r["row_id"] for r in flags.reject_clean(p, SPEC).collect()}
    rejected = {r["row_id"] for r in flags.rejected_with_reasons(p, SPEC).collect()}
    assert kept.isdisjoint(rejected)
    assert kept | rejected == set(range(12))


def test_result_ignores_partitioning(spark):
    p = parsed(spark)
    one = sorted(map(tuple, flags.rejected_with_reasons(p.repartition(1), SPEC).collect()))
    many = sorted(map(tuple, flags.rejected_with_reasons(p.repartition(7), SPEC).collect()))
    assert one == many


def test_reject_cleaning_is_idempotent(spark):
    p = parsed(spark)
    kept = flags.reject_clean(p, SPEC)
    again = flags.reject_clean(kept.selectExpr("row_id", "cast(label as double) label", "features"), SPEC)
    assert sorted(r["row_id"] for r in again.collect()) == sorted(r["row_id"] for r in kept.collect())


def test_conflict_groups_and_rows(spark):
    p = parsed(spark)
    groups = {(r["group_row_id"], r["rows"], tuple(r["labels"])) for r in flags.conflicting_fingerprints(p).collect()}
    assert groups == {(2, 2, (2.0, 3.0)), (6, 2, (5.0, 11.0))}
    rows = {r["row_id"] for r in flags.label_conflict_rows(p).collect()}
    assert rows == {2, 3, 6, 7}
    dups = {(r["row_id"], r["first_row_id"]) for r in flags.feature_duplicates(p).collect()}
    assert dups == {(1, 0), (5, 4)}


def test_rejection_by_class_counts(spark):
    got = {r["label"]: r.asDict() for r in flags.rejection_by_class(parsed(spark), SPEC).collect()}
    assert got[None]["rows"] == 1 and got[None]["missing"] == 1 and got[None]["bad_label"] == 1
    assert got[1.0]["rows"] == 2 and got[1.0]["kept"] == 1 and got[1.0]["duplicate"] == 1
    assert sum(r["rows"] for r in got.values()) == 12


def test_rejection_by_writer_matches_per_row_reasons(spark):
    from pyspark.sql import functions as F

    # Writer of each row: row_id mod 3, and no writer for row 11; writer 2 is not enrolled.
    p = parsed(spark).withColumn(
        "writer_id", F.when(F.col("row_id") == 11, None).otherwise(F.col("row_id") % 3).cast("long")
    )
    writers = spark.createDataFrame([(0, "w0"), (1, "w1")], "writer_id long, handle string")
    got = {r["writer_id"]: r.asDict() for r in flags.rejection_by_writer(p, writers, SPEC).collect()}
    for w in (0, 1, 2, None):
        ids = [i for i in range(12) if (None if i == 11 else i % 3) == w]
        assert got[w]["rows"] == len(ids)
        assert got[w]["kept"] == sum(1 for i in ids if i not in EXPECTED)
        for n in flags.FLAG_NAMES:
            assert got[w][n] == sum(1 for i in ids if n in EXPECTED.get(i, set()))
    assert got[0]["handle"] == "w0" and got[2]["handle"] is None
