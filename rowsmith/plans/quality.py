"""Audit, repair and per-position statistics jobs over a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowsmith.operators import audit, mixed, parse, repair, stats
from rowsmith.plans.cleaning import flagged_key, flagged_rows, kept_rows, raw_rows
from rowsmith.session import is_materialised, work_path
from rowsmith.sources.tables import read_table
from rowsmith.spec import DEFAULT_SPEC


def well_formed_raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parse.well_formed(raw_rows(spark, tables_dir))


def features_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(row_id, features) of the well-formed lines, pixels parsed.

    When this application has written the flagged table (same rows, same parsing),
    the pixels are read from it instead of parsing the text cells again.
    """
    if is_materialised(spark, flagged_key(tables_dir)):
        return flagged_rows(spark, tables_dir).select("row_id", "features")
    return parse.parsed_features(raw_rows(spark, tables_dir))


def audit_digits(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audit.audit(well_formed_raw(spark, tables_dir))


def missing_cells_by_column(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audit.missing_cells_by_column(well_formed_raw(spark, tables_dir))


def duplicate_row_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audit.duplicate_row_count(raw_rows(spark, tables_dir))


def invalid_label_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audit.invalid_label_counts(raw_rows(spark, tables_dir))


def non_numeric_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audit.non_numeric_columns(well_formed_raw(spark, tables_dir))


def pixel_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audit.pixel_range(well_formed_raw(spark, tables_dir))


def profile_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audit.profile_columns(well_formed_raw(spark, tables_dir))


def dedupe_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return repair.dedupe_rows(raw_rows(spark, tables_dir))


def cleaning_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return repair.cleaning_summary(well_formed_raw(spark, tables_dir))


def repair_digits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the repaired table and the per-step removal counts; return the repaired table."""
    out = work_path(spark, "repair_digits")
    # The one wide shuffle (deduplication) runs once; every later pass scans its output.
    repair.deduped_parsed(well_formed_raw(spark, tables_dir)).write.mode("overwrite").parquet(out + "/deduped")
    deduped = spark.read.parquet(out + "/deduped")
    kept = deduped.where(repair.label_kept()).select("row_id", "label", "features")
    repair.repair_values(kept).write.mode("overwrite").parquet(out + "/repaired")
    repair.summary_counts(deduped.select("label", "copies")).write.mode("overwrite").parquet(out + "/summary")
    return spark.read.parquet(out + "/repaired")


def repair_mixed_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repair the digit lines with their writer's cohort and handedness as text columns.

    Also writes the rows removed by each step and the cells changed in each column.
    """
    writers = read_table(spark, tables_dir, "writers").select("writer_id", F.array("cohort", "handedness").alias("texts"))
    unknown = F.array(F.lit(None), F.lit(None)).cast("array<string>")
    rows = well_formed_raw(spark, tables_dir).join(writers, "writer_id", "left").select(
        "row_id", "label_text", "cells", F.coalesce("texts", unknown).alias("texts")
    )
    pixels = tuple(f"pixel{i}" for i in range(DEFAULT_SPEC.width))
    table = mixed.MixedTable(rows, pixels, ("cohort", "handedness"))
    repaired = mixed.repair_mixed(table, work_path(spark, "repair_mixed_table"))
    return repaired.select("row_id", "label", "features", *[F.col("texts")[i].alias(c) for i, c in enumerate(table.texts)])


def round_pixels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return repair.round_values(well_formed_raw(spark, tables_dir))


def clip_pixels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return features_table(spark, tables_dir).select("row_id", stats.clip("features", 0.0, 255.0).alias("features"))


def impute_pixel_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.impute_means(features_table(spark, tables_dir))


def iqr_fences(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.exact_quartiles(features_table(spark, tables_dir)).select(
        "pos", "present", "q1", "q3", "lower", "upper"
    )


def cap_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.cap_outliers(features_table(spark, tables_dir))


def capped_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.capped_positions(features_table(spark, tables_dir))


def approx_pixel_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.approx_quantiles(features_table(spark, tables_dir))


def cell_statistics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.cell_statistics(features_table(spark, tables_dir))


def pixel_array_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = stats.cell_statistics(kept_rows(spark, tables_dir))
    return s.select("cells", "total", "mean", F.col("std").alias("stddev"), "min_value", "max_value")


def impute_mode_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    from rowsmith.operators.categorical import impute_mode

    return impute_mode(read_table(spark, tables_dir, "writers"), "writer_id", ["cohort", "handedness"])
