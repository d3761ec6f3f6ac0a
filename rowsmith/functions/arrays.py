"""Array-column helpers: row-major reshape and flatten, element-wise sums."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def reshape(col: Column, shape: tuple[int, int]) -> Column:
    """Flat row-major vector to a list of `rows` lists of `cols` values.

    The vector is an element of a list here, so that a costly expression, such as the parsing of
    its text, is computed once and not for each row of the image.
    """
    rows, cols = shape
    images = F.transform(F.array(col), lambda flat: F.transform(
        F.sequence(F.lit(0), F.lit(rows - 1)),
        lambda r: F.slice(flat, r * F.lit(cols) + F.lit(1), F.lit(cols)),
    ))
    return images[0]


def flatten(col: Column) -> Column:
    """Inverse of `reshape`: concatenate the rows in order."""
    return F.flatten(col)


def as_bytes(numbers: Column) -> Column:
    """A list of whole numbers from 0 to 255, or nulls, in a byte each; null for any other list.

    Grouping or shuffling pixels so takes an eighth of the memory. `from_bytes` gives the list back.
    """
    whole = numbers.try_cast("array<smallint>")
    exact = (whole.cast("array<double>") == numbers) & (F.array_min(whole) >= 0) & (F.array_max(whole) <= 255)
    return F.when(exact, F.transform(whole, lambda x: (x - F.lit(128)).cast("tinyint")))


def from_bytes(small: Column) -> Column:
    return F.transform(small, lambda x: x.cast("double") + F.lit(128.0))


def number_texts(numbers: Column) -> Column:
    """The text of each number: without a fraction in a list of whole numbers, which makes it half as long."""
    whole = numbers.try_cast("array<bigint>")
    return F.when(whole.cast("array<double>") == numbers, whole.cast("array<string>")).otherwise(numbers.cast("array<string>"))


def elementwise_sum(col: Column) -> Column:
    """Aggregate: element-wise sum of equal-length double arrays across rows.

    The collected list holds one array per input row of the group; callers use it
    where a group has one row per task or shard, never one per data row.
    """
    arrays = F.collect_list(col)
    return F.aggregate(
        F.slice(arrays, 2, F.greatest(F.size(arrays) - 1, F.lit(0))),
        F.element_at(arrays, 1),
        lambda acc, x: F.zip_with(acc, x, lambda a, b: a + b),
    )
