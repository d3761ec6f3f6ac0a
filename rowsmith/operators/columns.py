"""Operators on wide tables read from a headered CSV: one column per field.

`read_csv_table` gives one typed column per CSV field. These operators pick the
label, pack the ordered pixel columns into one array column (the layout every
other operator takes), and apply the column-wise cleaning steps a wide table
needs. All are single projections or filters, so they fuse into the scan's stage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rowsmith.functions.cells import parse_number


def _q(name: str) -> Column:
    return F.col(f"`{name}`")


def label_column(df: DataFrame, label: str | int | None = "label", id_col: str = "row_id") -> str | None:
    """The label's column name, given by name or by position among the non-id columns."""
    cols = [c for c in df.columns if c != id_col]
    if label is None:
        return None
    if isinstance(label, int):
        return cols[label]
    return label if label in cols else None


def pack_features(df: DataFrame, label: str | int | None = "label", id_col: str = "row_id") -> DataFrame:
    """(row_id, label, features): the label apart and every other column, in order, as doubles.

    With no label column, every non-id column is a feature and the label is null.
    Text cells that are not numbers become missing.
    """
    name = label_column(df, label, id_col)
    feats = [c for c in df.columns if c not in (id_col, name)]

    def as_double(c: str) -> Column:
        kind = df.schema[c].dataType
        return _q(c).cast("double") if isinstance(kind, T.NumericType) else parse_number(_q(c))

    lab = as_double(name) if name else F.lit(None).cast("double")
    return df.select(
        _q(id_col).alias("row_id"), lab.alias("label"), F.array(*[as_double(c) for c in feats]).alias("features")
    )


def select_by_kind(df: DataFrame, kind: str, label: str | None = "label", id_col: str = "row_id") -> list[str]:
    """Names of the numeric or non-numeric columns; the label is never a numeric feature."""
    if kind not in ("numeric", "text"):
        raise ValueError("kind must be 'numeric' or 'text'")
    out = []
    for f in df.schema.fields:
        if f.name == id_col:
            continue
        numeric = isinstance(f.dataType, T.NumericType)
        if kind == "numeric" and numeric and f.name != label:
            out.append(f.name)
        if kind == "text" and not numeric:
            out.append(f.name)
    return out


def blank_to_null(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """Empty or white-space-only text cells become missing."""
    targets = set(cols if cols is not None else [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)])
    return df.select(*[
        F.when(~_q(c).rlike(r"^\s*$"), _q(c)).alias(c) if c in targets else _q(c) for c in df.columns
    ])


def coerce_numeric(df: DataFrame, cols: list[str]) -> DataFrame:
    """The named columns as doubles; text that is not a number becomes missing."""
    targets = set(cols)
    return df.select(*[
        (_q(c).cast("double") if isinstance(df.schema[c].dataType, T.NumericType) else parse_number(_q(c))).alias(c)
        if c in targets else _q(c)
        for c in df.columns
    ])


def drop_missing_label(df: DataFrame, label: str = "label") -> DataFrame:
    return df.where(_q(label).isNotNull())


def filter_label_range(df: DataFrame, label: str = "label", lo: float = 0, hi: float = 9) -> DataFrame:
    """Keep labels in the inclusive range [lo, hi]; 2.5 passes, unlike the class-set check."""
    return df.where(_q(label).between(lo, hi))
