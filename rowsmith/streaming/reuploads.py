"""Keep the reject-cleaned digit table current when files are uploaded again.

Upload records (one row per file) arrive as a stream. Files with the same path are versions
of one file; the current one has the latest upload time, on ties the largest file id. The
cleaned table holds what rejecting bad rows over the lines of current versions keeps.

A replaced file takes lines away, which a running minimum or maximum cannot undo. So each
increment finds the pixel fingerprints of all lines that joined or left, and judges only
those groups again, from every current line that they hold. A kept row can leave the table,
and a row that was rejected only because of a replaced line returns.

Under the table's folder an increment writes, each under its batch number: `uploads` (its
upload records), `lines` (their parsed lines, so that none is parsed twice) and `changes` (the
judged groups, in the form that the late-row stream uses). A repeated increment reads only
folders of earlier numbers and overwrites its own, so a restart gives the same table. Judging
reads the fingerprints of all current lines, but pixels only of the touched groups.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rowsmith.operators import flags, parse
from rowsmith.session import ensure_checkpoint_dir
from rowsmith.spec import DEFAULT_SPEC, TableSpec
from rowsmith.streaming import reclean

UPLOADS_DDL = "file_id bigint, path string, uploaded_at timestamp"


def current_versions(uploads: DataFrame) -> DataFrame:
    """(file_id) of the latest upload of every path."""
    latest = uploads.groupBy("path").agg(F.max(F.struct("uploaded_at", "file_id")).alias("v"))
    return latest.select("v.file_id")


def parsed_lines(raw: DataFrame, spec: TableSpec = DEFAULT_SPEC) -> DataFrame:
    """Well-formed lines with the columns that judging a fingerprint group needs."""
    rows = flags.flag_and_fingerprint(parse.parse_digit_rows(raw, spec), spec)
    own_flag = F.col("missing") | F.col("out_of_range") | F.col("bad_label")
    return rows.select("file_id", "row_id", "label", own_flag.alias("own_flag"), F.unhex("fp").alias("fp"), "features")


def judged_groups(lines: DataFrame, changed: DataFrame, current: DataFrame, batch_id: int) -> DataFrame:
    """Change records of all fingerprints that lines of `changed` files have.

    A group without a current line left, with a label conflict or with a flagged first row
    becomes a record that is not kept.
    """
    touched = lines.join(changed, "file_id", "left_semi").select("fp").distinct()
    groups = lines.join(current, "file_id", "left_semi").join(touched, "fp", "left_semi").groupBy("fp").agg(
        F.min("label").alias("lo"),
        F.max("label").alias("hi"),
        F.min(F.struct("row_id", "own_flag", "label", "file_id")).alias("first"),
        F.any_value("features").alias("features"),
    )
    kept = F.coalesce(~flags.is_conflict() & ~F.col("first.own_flag"), F.lit(False))
    return touched.join(groups, "fp", "left").select(
        "fp",
        F.lit(batch_id).cast("long").alias("batch_id"),
        kept.alias("kept"),
        F.col("first.row_id").alias("row_id"),
        F.col("first.file_id").alias("file_id"),
        F.col("first.label").cast("int").alias("label"),
        F.when(kept, F.col("features")).alias("features"),
    )


def _apply_uploads(raw: DataFrame, table_dir: str, compact_every: int, spec: TableSpec):
    def folder(kind: str, batch_id: int) -> str:
        return os.path.join(table_dir, kind, f"batch={batch_id:09d}")

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch.select("file_id", "path", "uploaded_at").write.mode("overwrite").parquet(folder("uploads", batch_id))
        arrived = spark.read.parquet(folder("uploads", batch_id))
        new_lines = raw.join(arrived.select("file_id"), "file_id", "left_semi")
        parsed_lines(new_lines, spec).write.mode("overwrite").parquet(folder("lines", batch_id))

        earlier = [folder("uploads", b) for b in range(batch_id)]
        before = current_versions(spark.read.parquet(*earlier) if earlier else spark.createDataFrame([], UPLOADS_DDL))
        current = current_versions(spark.read.parquet(*earlier, folder("uploads", batch_id)))
        changed = before.join(current, "file_id", "left_anti").union(current.join(before, "file_id", "left_anti"))
        lines = spark.read.parquet(*[folder("lines", b) for b in range(batch_id + 1)])
        judged_groups(lines, changed, current, batch_id).write.mode("overwrite").parquet(folder("changes", batch_id))
        if compact_every and (batch_id + 1) % compact_every == 0:
            reclean.compact(spark, table_dir)

    return write


def start_reuploads(spark: SparkSession, uploads_dir: str, raw: DataFrame, table_dir: str, compact_every: int = 10,
                    spec: TableSpec = DEFAULT_SPEC) -> StreamingQuery:
    """Apply the upload records that have landed in `uploads_dir` since the last finished increment.

    `raw` is the line table; it must hold all lines of a file when its upload record lands.
    """
    ensure_checkpoint_dir(spark)
    return (
        spark.readStream.schema(UPLOADS_DDL).parquet(uploads_dir)
        .writeStream.option("checkpointLocation", os.path.join(table_dir, "_stream_checkpoint"))
        .foreachBatch(_apply_uploads(raw, table_dir, compact_every, spec))
        .trigger(availableNow=True)
        .start()
    )


def run_increment(spark: SparkSession, uploads_dir: str, raw: DataFrame, table_dir: str, **kwargs) -> DataFrame:
    """Apply all landed uploads; return the cleaned table (row_id, file_id, label, features)."""
    start_reuploads(spark, uploads_dir, raw, table_dir, **kwargs).awaitTermination()
    return reclean.read_cleaned(spark, table_dir, ("row_id", "file_id", "label", "features"))
