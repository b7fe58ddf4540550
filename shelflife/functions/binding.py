"""Helpers that prevent repeated evaluation of expensive expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def bind_once(expr: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(expr)`, evaluating `expr` once per row regardless of how often `func` references it."""
    return F.transform(F.array(expr), func)[0]


def evaluate_once(expr: Column) -> Column:
    """Wrap `expr` for use in a `select` so that downstream filters do not recompute it.

    Catalyst's predicate pushdown inlines the projected expression into the filter. Filters on
    generator output are not pushed down.
    """
    return F.explode(F.array(expr))
