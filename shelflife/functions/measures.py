"""Sums and ratios that follow the reports' null-handling conventions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def total(column: Column | str, where: Column | None = None) -> Column:
    """Sum `column` over the rows matching `where`, returning 0 if there are no non-null values."""
    column = F.col(column) if isinstance(column, str) else column
    return F.coalesce(
        F.sum(column if where is None else F.when(where, column)), F.lit(0)
    )


def sum_columns(*column_names: str) -> list[Column]:
    """Return a `total` aggregate for each column, aliased to the column's name."""
    return [total(name).alias(name) for name in column_names]


def format_ratio(numerator: str, denominator: str) -> Column:
    """Format `numerator / denominator` to six decimal places, or return null if the denominator is 0.

    Uses decimal division because floating-point error can round an exact tie in the wrong direction.
    """
    ratio = F.try_divide(
        F.col(numerator).cast("decimal(19,0)"), F.col(denominator).cast("decimal(19,0)")
    )
    return ratio.cast("decimal(7,6)").cast("string")
