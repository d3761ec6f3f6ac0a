"""rowsmith: audit, clean, split, train on and score labelled digit tables with Spark.

The library is a set of plain functions from DataFrame to DataFrame. Raw CSV lines
(`digit_rows`) are parsed into a typed table, audited, cleaned by rejecting or by
repairing rows, split reproducibly, and used to train and score dense softmax
classifiers whose weights live in a long `(layer, kind, i, j, value)` table.
Training logs are analysed as tables too.
"""

from rowsmith.spec import TableSpec, DEFAULT_SPEC

__all__ = ["TableSpec", "DEFAULT_SPEC"]
