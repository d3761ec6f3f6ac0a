"""Filling missing text attributes with the most common value."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def impute_mode(df: DataFrame, id_col: str, columns: list[str], fallback: str = "Unknown") -> DataFrame:
    """Replace null or empty values by the column's most frequent value.

    Ties go to the smallest value by code point; a column with no value takes the
    fallback. Values are kept as they are, so case and trailing blanks matter. The
    mode aggregate holds one counter per distinct value, which for categorical
    columns is small; the one-row result is broadcast back.
    """
    def present(c):
        return F.when(F.col(c) != "", F.col(c))

    fills = df.agg(
        *[F.coalesce(F.mode(present(c), deterministic=True), F.lit(fallback)).alias(f"_fill_{c}") for c in columns]
    )
    fill = fills.first()
    return df.select(
        id_col, *[F.coalesce(present(c), F.lit(fill[f"_fill_{c}"])).alias(c) for c in columns]
    )
