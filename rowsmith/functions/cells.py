"""Column expressions that read raw CSV cell text.

Two notions of "missing" exist on purpose:

* the audit notion: a cell is missing when it is null, blank, or one of the standard
  missing-value tokens (compared exactly, untrimmed), as a CSV reader would null it;
* the cleaning notion: a cell is present only when it parses as a number; anything
  else, '?' or '1,000' included, is missing.

All expressions are built-in Spark functions, so they stay inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Tokens a CSV reader treats as missing values, compared exactly (case kept).
MISSING_TOKENS = (
    "NA", "N/A", "n/a", "NaN", "nan", "-NaN", "-nan", "NULL", "null", "None", "<NA>",
    "#N/A", "#NA", "#N/A N/A", "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN",
)

# Java regex: optional sign, ASCII digits with optional fraction (or a bare fraction),
# optional exponent. They end in \z, because $ also matches before a last line separator.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
INFINITY_PATTERN = r"^(?i)[+-]?inf(inity)?\z"
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
PLAIN_DIGITS_PATTERN = r"^[0-9]{1,15}\z"
WHITESPACE_EDGES = r"^\s+|\s+\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trimmed(c) -> Column:
    """Cell text with white space removed at both ends."""
    return F.regexp_replace(_col(c), WHITESPACE_EDGES, "")


def is_audit_missing(c) -> Column:
    """True when a raw cell counts as a missing value (null, blank or a missing token)."""
    c = _col(c)
    return c.isNull() | c.rlike(r"^\s*\z") | c.isin(*MISSING_TOKENS)


def parses(c) -> Column:
    """True when the trimmed text is an ASCII decimal number or inf/infinity; never null."""
    t = trimmed(c)
    return F.coalesce(t.rlike(DECIMAL_PATTERN) | t.rlike(INFINITY_PATTERN), F.lit(False))


def is_integer_text(c) -> Column:
    """True when the trimmed text is an optionally signed run of ASCII digits."""
    return F.coalesce(trimmed(c).rlike(INTEGER_PATTERN), F.lit(False))


def parse_number(c) -> Column:
    """The cell as a double, or null when it does not parse.

    The regex guard runs before the cast, so ANSI casts never see bad text and
    forms such as '1d', '0x1p3' or '1_000' that some casts accept stay missing.
    """
    raw = _col(c)
    t = trimmed(raw)
    inf = F.when(t.startswith("-"), F.lit(float("-inf"))).otherwise(F.lit(float("inf")))
    return (
        # Plain digit runs, the common case, skip the trim.
        F.when(raw.rlike(PLAIN_DIGITS_PATTERN), raw.try_cast("double"))
        .when(t.rlike(DECIMAL_PATTERN), t.try_cast("double"))
        .when(t.rlike(INFINITY_PATTERN), inf)
        .otherwise(F.lit(None).cast("double"))
    )


def all_plain_digits(c) -> Column:
    """True when every cell of an array<string> is a non-empty run of ASCII digits.

    One pattern is tried on all cells joined, where a missing one shows as a letter. So no
    expression runs for each cell.
    """
    arr = _col(c)
    return F.array_join(arr, "", "x").rlike(r"^[0-9]*+\z") & ~F.array_contains(arr, "")


def parse_cells(c) -> Column:
    """array<string> of raw cells to array<double>, unparseable cells null in place.

    Rows whose cells are all plain digits, nearly every row, take one vectorised
    array cast, by way of int where all cells fit, which is much faster than reading
    doubles; only the other rows run the per-cell parser. Parsed values never
    hold -0.0 (it is folded into 0.0), so equal pixels always compare and hash alike.
    """
    arr = _col(c)
    whole = arr.try_cast("array<int>")
    # The search gives null when some cell is null because it didn't fit.
    numbers = F.when(F.array_contains(whole, -1).isNotNull(), whole.cast("array<double>")).otherwise(arr.cast("array<double>"))
    return F.when(all_plain_digits(arr), numbers).otherwise(
        F.transform(arr, lambda x: parse_number(x) + F.lit(0.0))
    )


def valid_label(label, labels=tuple(range(10))) -> Column:
    """True when a parsed label is one of the allowed class labels; never null."""
    return F.coalesce(_col(label).isin(*[float(v) for v in labels]), F.lit(False))
