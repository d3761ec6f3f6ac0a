"""Cleaning jobs over a folder of tables: parse, reject, quarantine, report.

Each public function takes (spark, tables_dir) and returns a DataFrame; jobs that
must leave a table behind write it under the session's shared work folder first
and return a scan of what they wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rowsmith.operators import flags, parse
from rowsmith.session import is_materialised, materialise, spread, work_path
from rowsmith.sources.tables import read_digit_rows, read_table


def raw_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw line table, spread over all cores when its file has few row groups."""
    return spread(read_digit_rows(spark, tables_dir))


def parsed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parse.parse_digit_rows(raw_rows(spark, tables_dir))


def kept_key(tables_dir: str) -> tuple:
    """Names the written reject-cleaned table of a tables folder within an application."""
    return ("kept", tables_dir.rstrip("/"))


def kept_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows the reject cleaning keeps: (row_id, label int, features)."""
    return flags.reject_clean(parsed(spark, tables_dir))


# Columns of the flags table that the cleaning reports read.
FLAG_COLUMNS = ("row_id", "file_id", "writer_id", "label", "missing", "out_of_range", "bad_label", "fp")


def flagged_key(tables_dir: str) -> tuple:
    """Names the written flagged table of a tables folder within an application."""
    return ("flagged", tables_dir.rstrip("/"))


def flagged_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parsed rows with their three row flags and fingerprint, written once per application."""
    return materialise(spark, flagged_key(tables_dir), lambda: flags.flag_and_fingerprint(parsed(spark, tables_dir)))


def flag_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The narrow flags table of every well-formed row: ids, label, row flags, fingerprint.

    Group reports join each row back to its fingerprint group, so they read these
    columns twice; a written table saves parsing the text and hashing the pixels
    twice. When this application already wrote the full flagged table, its narrow
    columns are read from it (the columnar scan skips the pixels); otherwise only
    the narrow columns, a small fraction of the row width, are written.
    """
    if is_materialised(spark, flagged_key(tables_dir)):
        return flagged_rows(spark, tables_dir).select(*FLAG_COLUMNS)
    return materialise(
        spark,
        ("flag_columns", tables_dir.rstrip("/")),
        lambda: flags.flag_and_fingerprint(parsed(spark, tables_dir)).select(*FLAG_COLUMNS),
    )


def parse_digit_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the typed table and the malformed-line quarantine; return the typed table."""
    raw = raw_rows(spark, tables_dir)
    out = work_path(spark, "parsed_digits")
    parse.parse_digit_rows(raw).write.mode("overwrite").parquet(out + "/parsed")
    parse.malformed_lines(raw).write.mode("overwrite").parquet(out + "/malformed")
    return spark.read.parquet(out + "/parsed")


def quarantine_malformed_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parse.malformed_lines(read_digit_rows(spark, tables_dir))


def file_ingest_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parse.file_ingest_report(read_table(spark, tables_dir, "source_files"), read_digit_rows(spark, tables_dir))


def reject_digits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the cleaned table, the quarantine and the row counts; return the cleaned table.

    The raw text is parsed, flagged and fingerprinted once into a written table;
    the cleaned table and the quarantine are both derived from it, the quarantine
    reading only its narrow flag and fingerprint columns. The cleaned table is the
    one later jobs of the application (splits, training, scoring) read.
    """
    out = work_path(spark, "reject_digits")
    rows = flagged_rows(spark, tables_dir)
    kept = materialise(spark, kept_key(tables_dir), lambda: flags.reject_clean(rows))
    flags.rejected_with_reasons(rows).write.mode("overwrite").parquet(out + "/rejected")
    rejected = spark.read.parquet(out + "/rejected")
    cleaned_rows, dropped_rows = kept.count(), rejected.count()
    counts = spark.createDataFrame(
        [(cleaned_rows + dropped_rows, cleaned_rows, dropped_rows)],
        "original_rows bigint, cleaned_rows bigint, dropped_rows bigint",
    )
    counts.write.mode("overwrite").parquet(out + "/counts")
    return kept


def rejected_with_reasons(spark: SparkSession, tables_dir: str) -> DataFrame:
    return flags.rejected_with_reasons(flag_table(spark, tables_dir))


def rejection_by_class(spark: SparkSession, tables_dir: str) -> DataFrame:
    return flags.rejection_by_class(flag_table(spark, tables_dir))


def rejection_by_writer(spark: SparkSession, tables_dir: str) -> DataFrame:
    return flags.rejection_by_writer(flag_table(spark, tables_dir), read_table(spark, tables_dir, "writers"))


def row_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    return flag_table(spark, tables_dir).select("row_id", "missing", "out_of_range", "bad_label")


def label_conflict_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return flags.label_conflict_rows(flag_table(spark, tables_dir))


def conflicting_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    return flags.conflicting_fingerprints(flag_table(spark, tables_dir))


def feature_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return flags.feature_duplicates(flag_table(spark, tables_dir))


def class_exemplars(spark: SparkSession, tables_dir: str) -> DataFrame:
    return flags.class_exemplars(materialise(spark, kept_key(tables_dir), lambda: kept_rows(spark, tables_dir)))


def ingest_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parse.ingest_lag(read_table(spark, tables_dir, "source_files"), read_digit_rows(spark, tables_dir))
