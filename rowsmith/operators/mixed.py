"""Repair of labelled tables that have both numeric and text columns.

A table of any width is first brought into one shape: its numeric cells and its text cells as one
array each. The schema, or the caller, decides which column goes where. Every later step then works
on positions of the arrays, so the plan doesn't grow with the number of columns. The steps are those
of `repair`, and missing text gets the commonest value of its column.
"""

from __future__ import annotations

import dataclasses
import warnings

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rowsmith.operators import repair, stats
from rowsmith.session import written
from rowsmith.spec import DEFAULT_SPEC, TableSpec


@dataclasses.dataclass(frozen=True)
class MixedTable:
    """`rows` holds row_id, label_text, cells and texts; the names are those of the arrays' positions."""

    rows: DataFrame
    numbers: tuple[str, ...]
    texts: tuple[str, ...]
    labelled: bool = True


def mixed_table(df: DataFrame, label: str = "label", texts: list[str] | None = None, id_col: str = "row_id") -> MixedTable:
    """Any table with an id column in the shape that `repair_mixed` takes.

    Columns of type string are text columns unless `texts` names others; numbers kept as text can
    so be repaired as numbers. Without the label column every column is a feature, with a warning.
    """
    labelled = label in df.columns
    if not labelled:
        warnings.warn(f"no column {label!r}: every column is taken as a feature", stacklevel=2)
    features = [f for f in df.schema.fields if f.name not in (id_col, label)]
    text = [f.name for f in features if (isinstance(f.dataType, T.StringType) if texts is None else f.name in texts)]
    numbers = [f.name for f in features if f.name not in text]

    def packed(names: list[str]) -> Column:
        return F.array(*[F.col(f"`{c}`").cast("string") for c in names]).cast("array<string>")

    label_text = F.col(f"`{label}`").cast("string") if labelled else F.lit(None).cast("string")
    rows = df.select(F.col(f"`{id_col}`").alias("row_id"), label_text.alias("label_text"), packed(numbers).alias("cells"), packed(text).alias("texts"))
    return MixedTable(rows, tuple(numbers), tuple(text), labelled)


def commonest_texts(rows: DataFrame, width: int, fallback: str = "Unknown") -> list[str]:
    """Per position of `texts`, its most frequent value that is neither null nor empty.

    Ties go to the smallest by code point. Values are counted in long form, so a column may have
    any number of different ones.
    """
    counts = rows.select(F.posexplode("texts").alias("pos", "value")).where("value != ''").groupBy("pos", "value").agg(F.count("*").alias("n"))
    first = counts.groupBy("pos").agg(F.min(F.struct(-F.col("n"), "value"))["value"].alias("value")).collect()
    found = {r["pos"]: r["value"] for r in first}
    return [found.get(i, fallback) for i in range(width)]


def changes(kept: DataFrame, table: MixedTable, counts: DataFrame, fitted: dict) -> DataFrame:
    """Per column that repairing changes: cells filled, and cells capped below and above its fences.

    `counts` is the `value_counts` table of the kept rows.
    """
    columns = ("q1", "q3", "lower", "upper")
    fences = kept.sparkSession.createDataFrame(
        [(i, *(fitted[c][i] for c in columns)) for i in range(len(table.numbers))], "pos int, q1 double, q3 double, lower double, upper double"
    )
    filled = counts.groupBy("pos").agg(F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("n"))), F.lit(0)).alias("filled"))
    numbers = filled.join(stats.outside(counts, fences), "pos", "left").fillna(0, ["below", "above"])
    texts = kept.select(F.posexplode("texts").alias("pos", "value")).groupBy("pos").agg(
        F.count_if(F.coalesce(F.col("value"), F.lit("")) == "").alias("filled"), F.lit(0).cast("long").alias("below"), F.lit(0).cast("long").alias("above")
    )

    def named(part: DataFrame, names: tuple[str, ...]) -> DataFrame:
        name = F.element_at(F.array(*[F.lit(n) for n in names]).cast("array<string>"), F.col("pos") + 1)
        return part.select(name.alias("column"), "filled", "below", "above")

    parts = [named(part, names) for part, names in ((numbers, table.numbers), (texts, table.texts)) if names]
    both = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
    return both.where("filled + below + above > 0")


def repair_mixed(table: MixedTable, out: str, spec: TableSpec = DEFAULT_SPEC, k: float = 1.5) -> DataFrame:
    """Write the repaired table and its reports below `out`; return (row_id, label, features, texts).

    Rows that equal an earlier one in label, numbers and texts go, then those without a label in the
    range of `spec`. `out` also gets `summary`, the rows removed by each step, and `changes`, the cells
    filled and capped in each column. A table without a label column keeps all different rows.
    """
    spec = dataclasses.replace(spec, width=len(table.numbers))
    spark = table.rows.sparkSession
    repair.deduped_parsed(table.rows, ("texts",)).write.parquet(out + "/deduped")
    deduped = spark.read.parquet(out + "/deduped")
    kept = (deduped.where(repair.label_kept(spec)) if table.labelled else deduped).drop("copies")
    counts = written(stats.value_counts(kept), "value_counts")
    fitted = repair.repair_statistics(counts, spec, k) if table.numbers else {}
    fills = commonest_texts(kept, len(table.texts))
    filled = F.transform("texts", lambda t, i: F.when(t != "", t).otherwise(F.element_at(stats.constant_array(fills, "string"), i + 1)))
    repaired = repair.with_repaired_values(kept, fitted, spec) if table.numbers else kept.withColumn("label", F.bround("label").cast("long"))
    repaired.withColumn("texts", filled).write.parquet(out + "/repaired")
    labels = deduped.select("label" if table.labelled else F.lit(float(min(spec.labels))).alias("label"), "copies")
    repair.summary_counts(labels, spec).write.parquet(out + "/summary")
    changes(kept, table, counts, fitted).write.parquet(out + "/changes")
    return spark.read.parquet(out + "/repaired")


def unpacked(repaired: DataFrame, table: MixedTable) -> DataFrame:
    """The repaired rows with one column for each number and text again."""
    numbers = [F.col("features")[i].alias(c) for i, c in enumerate(table.numbers)]
    texts = [F.col("texts")[i].alias(c) for i, c in enumerate(table.texts)]
    return repaired.select("row_id", *(["label"] if table.labelled else []), *numbers, *texts)
