"""Reject cleaning: per-row flags, fingerprint groups, conflicts and duplicates.

A row is rejected when it is incomplete (missing), has an out-of-range pixel, has a
missing or invalid label, shares its pixel fingerprint with a different label
(conflict), or repeats an earlier row's pixels outside a conflict group (duplicate).
All flags are computed on the whole well-formed table before anything is removed.

Plan shape. The fingerprint is a 256-bit digest of the parsed pixels, so group
statistics that only need narrow columns shuffle a 64-character key instead of
784 doubles; the cleaner, whose output carries the pixels, groups on them directly. Group statistics are
aggregates (min/max/count), which Spark combines map-side, so a fingerprint that
holds a third of all rows collapses to one row per task before the shuffle. Per-row
flags are joined back on the fingerprint with a narrow row. The group statistics are
written as a table before that join, which lets adaptive execution split a fingerprint
that holds many rows. No window ever holds a whole fingerprint group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowsmith.functions.arrays import as_bytes, from_bytes
from rowsmith.functions.cells import valid_label
from rowsmith.session import written
from rowsmith.spec import DEFAULT_SPEC, TableSpec

FLAG_NAMES = ("missing", "out_of_range", "bad_label", "conflict", "duplicate")


def fingerprint(features="features") -> Column:
    """Order-sensitive 256-bit digest of a parsed pixel list.

    The JSON form keeps positions and writes missing pixels as null, so [1, null]
    and [null, 1] differ. Parsed features never hold -0.0, so equal pixel values
    always give equal text. The result is declared non-null so that joins on it do
    not infer a null filter, which the optimizer would push below a repartition
    and evaluate twice.
    """
    col = F.col(features) if isinstance(features, str) else features
    return F.coalesce(F.sha2(F.to_json(col), 256), F.lit(""))


def fingerprint_of(df: DataFrame) -> Column:
    """The table's stored fingerprint column when it has one, else the digest of its pixels."""
    return F.col("fp") if "fp" in df.columns else fingerprint()


def missing_flag(label="label", features="features") -> Column:
    """Label or any pixel is missing.

    A search for a value that isn't there gives null when a pixel is missing. It is many times
    faster than a look at each pixel, which only rows that hold infinity take.
    """
    found = F.array_contains(features, F.lit(float("inf")))
    pixel = F.when(found, F.exists(features, lambda x: x.isNull())).otherwise(found.isNull() & F.col(features).isNotNull())
    return F.col(label).isNull() | pixel


def out_of_range_flag(features="features", spec: TableSpec = DEFAULT_SPEC) -> Column:
    """Some present pixel lies outside [lo, hi]; missing pixels do not count, infinity does."""
    return F.coalesce((F.array_min(features) < spec.lo) | (F.array_max(features) > spec.hi), F.lit(False))


def bad_label_flag(label="label", spec: TableSpec = DEFAULT_SPEC) -> Column:
    """Label missing or not one of the allowed classes (2.5 and 11 are bad, 3.0 is good)."""
    return ~valid_label(F.col(label) if isinstance(label, str) else label, spec.labels)


ROW_FLAG_NAMES = ("missing", "out_of_range", "bad_label")


def with_row_flags(parsed: DataFrame, spec: TableSpec = DEFAULT_SPEC) -> DataFrame:
    """Add the three per-row flags; each is true or false, never null.

    A table that already carries them (see `flag_and_fingerprint`) passes through.
    """
    if all(n in parsed.columns for n in ROW_FLAG_NAMES):
        return parsed
    return parsed.select(
        "*",
        missing_flag().alias("missing"),
        out_of_range_flag(spec=spec).alias("out_of_range"),
        bad_label_flag(spec=spec).alias("bad_label"),
    )


def flag_and_fingerprint(parsed: DataFrame, spec: TableSpec = DEFAULT_SPEC) -> DataFrame:
    """The parsed rows with their three per-row flags and pixel fingerprint added.

    Jobs that derive several outputs from one cleaning write this once: parsing the
    text cells and hashing 784 values are the costly per-row steps, and every later
    step reads only the narrow columns it needs from the written table.
    """
    flagged = with_row_flags(parsed, spec)
    if "fp" in flagged.columns:
        return flagged
    return flagged.withColumn("fp", fingerprint())


def fingerprint_groups(rows: DataFrame) -> DataFrame:
    """One row per fingerprint: first row id, size, and the range of non-missing labels.

    Takes (fp, row_id, label); `lo` and `hi` ignore missing labels, so the group is a
    conflict group exactly when lo < hi.
    """
    return rows.groupBy("fp").agg(
        F.min("row_id").alias("first_row_id"),
        F.count(F.lit(1)).alias("rows"),
        F.min("label").alias("lo"),
        F.max("label").alias("hi"),
    )


def is_conflict(lo="lo", hi="hi") -> Column:
    return F.coalesce(F.col(lo) < F.col(hi), F.lit(False))


def reject_flags(parsed: DataFrame, spec: TableSpec = DEFAULT_SPEC, carry: tuple[str, ...] = ()) -> DataFrame:
    """All five flags for every well-formed row: (row_id, label, flags..., fp, first_row_id, *carry).

    Only narrow columns cross the shuffle: the pixels are reduced to the three
    per-row flags and the fingerprint before the join; flags and fingerprint
    already present in the input are reused. `carry` names further narrow columns
    of the parsed rows to keep.
    """
    narrow = flag_and_fingerprint(parsed, spec).select(
        "row_id", "label", "missing", "out_of_range", "bad_label", "fp", *carry
    )
    groups = written(fingerprint_groups(narrow), "fingerprint_groups")
    joined = narrow.join(groups, "fp")
    conflict = is_conflict()
    return joined.select(
        "row_id",
        "label",
        "missing",
        "out_of_range",
        "bad_label",
        conflict.alias("conflict"),
        (~conflict & (F.col("row_id") > F.col("first_row_id"))).alias("duplicate"),
        "fp",
        "first_row_id",
        "lo",
        "hi",
        *carry,
    )


def any_flag() -> Column:
    out = F.lit(False)
    for name in FLAG_NAMES:
        out = out | F.col(name)
    return out


def rejected_with_reasons(parsed: DataFrame, spec: TableSpec = DEFAULT_SPEC) -> DataFrame:
    """Quarantine table: every rejected row with each reason that applies."""
    return reject_flags(parsed, spec).where(any_flag()).select("row_id", *FLAG_NAMES)


def reject_clean(parsed: DataFrame, spec: TableSpec = DEFAULT_SPEC) -> DataFrame:
    """Rows with no flag: (row_id, label int, features).

    Only a group's first row can survive (later rows are duplicates or, in a conflict
    group, conflicts), so one aggregate per pixel group decides everything: no join
    back and a single shuffle. The group key is the pixel list itself, which the
    kept rows need anyway, so no digest is computed; whole pixels take a byte each in
    it. Spark normalises -0.0 and NaN in grouping keys and treats missing pixels as
    equal, matching the fingerprint.
    Every aggregation buffer is fixed-width (min, max, min_by), so the plan is a
    hash aggregate with map-side combining: a group holding a third of all rows is
    one partial row per task.
    """
    flagged = with_row_flags(parsed, spec).select(
        "row_id",
        "label",
        "features",
        as_bytes(F.col("features")).alias("small"),
        (F.col("missing") | F.col("out_of_range") | F.col("bad_label")).alias("own_flag"),
    )
    groups = flagged.groupBy("small", F.when(F.col("small").isNull(), F.col("features")).alias("other")).agg(
        F.min("label").alias("lo"),
        F.max("label").alias("hi"),
        F.min("row_id").alias("first_row_id"),
        F.min_by("own_flag", "row_id").alias("first_own_flag"),
        F.min_by("label", "row_id").alias("first_label"),
    )
    return groups.where(~is_conflict() & ~F.col("first_own_flag")).select(
        F.col("first_row_id").alias("row_id"),
        F.col("first_label").cast("int").alias("label"),
        F.coalesce(from_bytes(F.col("small")), "other").alias("features"),
    )


def rejection_by_class(parsed: DataFrame, spec: TableSpec = DEFAULT_SPEC) -> DataFrame:
    """Per parsed label (missing labels form their own group): rows, kept and flag counts."""
    flags = reject_flags(parsed, spec)
    return flags.groupBy("label").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(~any_flag()).alias("kept"),
        *[F.count_if(F.col(n)).alias(n) for n in FLAG_NAMES],
    )


def rejection_by_writer(parsed: DataFrame, writers: DataFrame, spec: TableSpec = DEFAULT_SPEC) -> DataFrame:
    """Per writer: rows received, rows kept, share kept and the count of each reason.

    Flags are counted per writer first (one row per writer and task crosses the
    shuffle), then the small per-writer result is joined to the writers table.
    Rows with no writer form their own group with no handle.
    """
    flags = reject_flags(parsed, spec, carry=("writer_id",))
    per_writer = flags.groupBy("writer_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(~any_flag()).alias("kept"),
        *[F.count_if(F.col(n)).alias(n) for n in FLAG_NAMES],
    )
    names = writers.select("writer_id", "handle")
    return per_writer.join(names, "writer_id", "left").select(
        "writer_id",
        "handle",
        "rows",
        "kept",
        (F.col("kept") / F.col("rows")).alias("kept_share"),
        *FLAG_NAMES,
    )


def label_conflict_rows(parsed: DataFrame) -> DataFrame:
    """Every row of a conflict group, with the group's first row and its distinct labels."""
    narrow = parsed.select("row_id", "label", fingerprint_of(parsed).alias("fp"))
    groups = narrow.groupBy("fp").agg(
        F.min("row_id").alias("group_row_id"),
        F.min("label").alias("lo"),
        F.max("label").alias("hi"),
        F.array_sort(F.collect_set("label")).alias("labels"),
    )
    # collect_set holds one group's distinct labels, a handful of values at most.
    conflicts = written(groups.where(is_conflict()).select("fp", "group_row_id", "labels"), "label_conflicts")
    return narrow.join(conflicts, "fp").select("row_id", "group_row_id", "labels")


def conflicting_fingerprints(parsed: DataFrame) -> DataFrame:
    """One row per conflict group: first row id, size and distinct labels ascending."""
    narrow = parsed.select("row_id", "label", fingerprint_of(parsed).alias("fp"))
    groups = narrow.groupBy("fp").agg(
        F.min("row_id").alias("group_row_id"),
        F.count(F.lit(1)).alias("rows"),
        F.min("label").alias("lo"),
        F.max("label").alias("hi"),
        F.array_sort(F.collect_set("label")).alias("labels"),
    )
    return groups.where(is_conflict()).select("group_row_id", "rows", "labels")


def feature_duplicates(parsed: DataFrame) -> DataFrame:
    """Second and later rows of each non-conflict fingerprint group, with the group's first row."""
    narrow = parsed.select("row_id", "label", fingerprint_of(parsed).alias("fp"))
    groups = fingerprint_groups(narrow).where(~is_conflict() & (F.col("rows") > 1))
    return (
        narrow.join(written(groups.select("fp", "first_row_id"), "repeated_fingerprints"), "fp")
        .where(F.col("row_id") > F.col("first_row_id"))
        .select("row_id", "first_row_id")
    )


def class_exemplars(kept: DataFrame, spec: TableSpec = DEFAULT_SPEC) -> DataFrame:
    """First kept row of each class, its pixels shown as an image grid.

    The first row ids are found without the pixels, which would have to be sorted to be grouped.
    Only the rows with these ids are then grouped with their pixels.
    """
    from rowsmith.functions.arrays import reshape

    ids = kept.groupBy("label").agg(F.min("row_id").alias("row_id"))
    firsts = kept.join(F.broadcast(ids), ["label", "row_id"]).groupBy("label").agg(F.min(F.struct("row_id", "features")).alias("first"))
    return firsts.select(
        "label",
        F.col("first.row_id").alias("row_id"),
        reshape(F.col("first.features"), spec.image_shape).alias("image"),
    )
