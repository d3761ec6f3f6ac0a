"""After every increment of uploads, the table equals a clean of the current versions' lines."""

import datetime

import pytest

from rowsmith.operators import flags, parse
from rowsmith.sources.tables import DIGIT_ROWS_SCHEMA
from rowsmith.spec import TableSpec
from rowsmith.streaming import reuploads

SPEC = TableSpec(width=2, image_shape=(1, 2))

# Made-up lines per file: (row_id, label_text, cells).
LINES = {
    1: [(1, "1", ["10", "20"]), (2, "2", ["30", "40"])],
    2: [(3, "1", ["10", "20"]), (4, "3", ["30", "40"]), (5, "4", ["50", "60"])],
    3: [(6, "5", ["70", "80"]), (7, "x", ["90", "90"]), (8, "5", ["1"])],
    4: [],
    5: [(9, "5", ["70", "80"]), (10, "6", ["0", "255"])],
    6: [(11, "7", ["0", "255"])],
    99: [(12, "8", ["5", "5"])],
}
# (file_id, path, day of upload); paths that differ in case are different files.
UPLOADS = [(1, "a.csv", 1), (2, "b.csv", 2), (3, "A.csv", 3), (4, "a.csv", 4), (5, "b.csv", 5), (6, "b.csv", 5)]


def as_set(df):
    return {(r["row_id"], r["label"], tuple(r["features"])) for r in df.collect()}


def current_files(uploads):
    latest = {}
    for file_id, path, day in uploads:
        latest[path] = max(latest.get(path, (0, 0)), (day, file_id))
    return {file_id for _, file_id in latest.values()}


@pytest.mark.parametrize("cuts", [[1, 5], "backwards"])
def test_table_follows_the_current_versions(spark, tmp_path, cuts):
    day = datetime.datetime(2025, 1, 1)
    raw = spark.createDataFrame(
        [(row_id, f, n, None, label, cells, day) for f, rows in LINES.items() for n, (row_id, label, cells) in enumerate(rows)],
        DIGIT_ROWS_SCHEMA,
    )
    uploads = UPLOADS[::-1] if cuts == "backwards" else UPLOADS
    edges = [0, *([3] if cuts == "backwards" else cuts), len(uploads)]
    landing, table = str(tmp_path / "uploads"), str(tmp_path / "table")
    for lo, hi in zip(edges[:-1], edges[1:]):
        rows = [(f, p, day + datetime.timedelta(days=d)) for f, p, d in uploads[lo:hi]]
        spark.createDataFrame(rows, reuploads.UPLOADS_DDL).coalesce(1).write.mode("append").parquet(landing)
        got = reuploads.run_increment(spark, landing, raw, table, spec=SPEC, compact_every=2)
        live = raw.where(raw.file_id.isin(*current_files(uploads[:hi])))
        assert as_set(got) == as_set(flags.reject_clean(parse.parse_digit_rows(live, SPEC), SPEC))
    assert {r["row_id"]: r["file_id"] for r in got.collect()} == {6: 3, 11: 6}
