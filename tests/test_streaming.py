"""The streaming re-clean equals a batch reject clean of everything received, after every increment."""

from conftest import raw_table

from rowsmith.operators import flags, parse
from rowsmith.spec import TableSpec
from rowsmith.streaming import reclean

SPEC = TableSpec(width=2, image_shape=(1, 2))

# Increments of (row_id, label_text, [p0, p1]) in arrival order. Late rows carry
# smaller row ids than rows already received, so they take over groups.
INCREMENTS = [
    [
        (10, "1", ["10", "20"]),
        (11, "2", ["30", "40"]),
        (12, "x", ["50", "60"]),
        (13, "3", ["70", "80"]),
        (14, "4", ["", "90"]),
        (15, "5", ["1", "2", "3"]),
    ],
    [
        (5, "1", ["10", "20"]),
        (16, "3", ["50", "60"]),
        (17, "6", ["70", "80"]),
        (18, "7", ["0", "255"]),
    ],
    [
        (3, "3", ["50", "60"]),
        (19, "2", ["30", "40"]),
        (20, "8", ["256", "0"]),
        (21, "9", ["0", "255"]),
    ],
    [
        (1, "8", ["0", "255"]),
        (2, "2", ["30", "40"]),
        (22, "2", ["30", "40"]),
    ],
]


def as_set(df):
    return {(r["row_id"], r["label"], tuple(r["features"])) for r in df.collect()}


def batch_clean(spark, rows):
    parsed = parse.parse_digit_rows(raw_table(spark, rows, 2), SPEC)
    return as_set(flags.reject_clean(parsed, SPEC))


def test_every_increment_matches_a_full_clean(spark, tmp_path):
    landing = str(tmp_path / "landing")
    table = str(tmp_path / "table")
    received = []
    for step, rows in enumerate(INCREMENTS):
        # Row ids must not repeat across increments, so the ids above are global.
        raw_table(spark, rows, 2).write.mode("append").parquet(landing)
        received += rows
        got = reclean.run_increment(spark, landing, table, spec=SPEC, compact_every=2)
        assert as_set(got) == batch_clean(spark, received), f"increment {step}"


def test_restart_skips_finished_increments(spark, tmp_path):
    landing = str(tmp_path / "landing")
    table = str(tmp_path / "table")
    raw_table(spark, INCREMENTS[0], 2).write.mode("append").parquet(landing)
    reclean.run_increment(spark, landing, table, spec=SPEC)
    # Nothing new has landed: a restart writes no further change folder.
    before = reclean._complete(spark, table + "/changes", reclean._BATCH)
    again = reclean.run_increment(spark, landing, table, spec=SPEC)
    assert reclean._complete(spark, table + "/changes", reclean._BATCH) == before
    assert as_set(again) == batch_clean(spark, INCREMENTS[0])
