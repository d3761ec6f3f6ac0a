"""From raw CSV lines to a typed pixel table, with malformed lines set aside."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowsmith.functions.cells import parse_cells, parse_number
from rowsmith.spec import DEFAULT_SPEC, TableSpec


def well_formed(raw: DataFrame, spec: TableSpec = DEFAULT_SPEC) -> DataFrame:
    """Lines that carry exactly the expected number of pixel cells."""
    return raw.where(F.size("cells") == spec.width)


def parse_digit_rows(raw: DataFrame, spec: TableSpec = DEFAULT_SPEC) -> DataFrame:
    """Typed table: numeric label and ordered parsed pixels; unparseable cells are null.

    Malformed lines are left out (see `malformed_lines`). Repeated lines stay, each
    its own row, and row_id keeps the file-order identity.
    """
    return well_formed(raw, spec).select(
        "row_id",
        "file_id",
        "line_no",
        F.col("writer_id").cast("long").alias("writer_id"),
        parse_number(F.col("label_text")).alias("label"),
        parse_cells("cells").alias("features"),
    )


def parsed_features(raw: DataFrame, spec: TableSpec = DEFAULT_SPEC) -> DataFrame:
    """Just (row_id, features) of the well-formed lines: the common input of pixel statistics."""
    return well_formed(raw, spec).select("row_id", parse_cells("cells").alias("features"))


def malformed_lines(raw: DataFrame, spec: TableSpec = DEFAULT_SPEC) -> DataFrame:
    """Lines whose field count is not the expected width, with the reason."""
    n = F.size("cells")
    return raw.where(n != spec.width).select(
        "row_id",
        "file_id",
        "line_no",
        n.cast("int").alias("n_cells"),
        F.when(n < spec.width, "short").otherwise("long").alias("reason"),
    )


def file_ingest_report(files: DataFrame, raw: DataFrame, spec: TableSpec = DEFAULT_SPEC) -> DataFrame:
    """Per uploaded file: lines read against the declared count, malformed lines, re-uploads.

    The per-file line counts are a partial aggregate over the line table, so only one
    small row per file and task is shuffled. A re-upload is a file whose exact path
    was uploaded earlier (earlier time, or same time and smaller id), found with an
    aggregate on path rather than a self-join.
    """
    per_file = raw.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("lines_read"),
        F.count_if(F.size("cells") != spec.width).alias("malformed_lines"),
        F.min("ingested_at").alias("first_ingested_at"),
        F.max("ingested_at").alias("last_ingested_at"),
    )
    first_upload = files.groupBy("path").agg(
        F.min(F.struct("uploaded_at", "file_id")).alias("_first")
    )
    out = (
        files.join(first_upload, "path", "left")
        .join(per_file, "file_id", "left")
        .select(
            "file_id",
            "path",
            F.col("declared_rows").cast("long").alias("declared_rows"),
            F.coalesce("lines_read", F.lit(0)).cast("long").alias("lines_read"),
            F.coalesce("malformed_lines", F.lit(0)).cast("long").alias("malformed_lines"),
            F.coalesce(
                F.col("declared_rows").isNotNull()
                & (F.col("declared_rows") != F.coalesce("lines_read", F.lit(0))),
                F.lit(False),
            ).alias("count_mismatch"),
            (F.col("_first.file_id") != F.col("file_id")).alias("reupload"),
            "first_ingested_at",
            "last_ingested_at",
        )
    )
    return out


def ingest_lag(files: DataFrame, raw: DataFrame) -> DataFrame:
    """Per uploaded file: its lines and the spread of seconds between upload and their ingestion.

    Lines loaded together share an ingest time, so they are counted per (file, time) first
    and the exact median is taken over the times, weighted by their counts.
    """
    times = raw.groupBy("file_id", F.unix_micros("ingested_at").alias("at")).agg(F.count(F.lit(1)).alias("n"))
    per_file = times.groupBy("file_id").agg(
        F.sum("n").alias("lines"),
        F.min("at").alias("first"),
        F.percentile("at", 0.5, F.col("n")).alias("middle"),
        F.max("at").alias("last"),
    )
    uploaded = F.unix_micros("uploaded_at")
    return files.join(per_file, "file_id", "left").select(
        "file_id",
        F.coalesce("lines", F.lit(0)).cast("long").alias("lines"),
        ((F.col("first") - uploaded) / 1e6).alias("min_lag_seconds"),
        ((F.col("middle") - uploaded) / 1e6).alias("median_lag_seconds"),
        ((F.col("last") - uploaded) / 1e6).alias("max_lag_seconds"),
    )
