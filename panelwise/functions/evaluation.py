"""Helpers to prevent repeated evaluation of an expression."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def once(expr: Column) -> Column:
    """Wrap ``expr`` so that it is evaluated only once per row when added as a column.

    Catalyst inlines a column's expression into every downstream filter and join condition on it.
    For an expression over six brackets, this multiplies both the work and the generated code.
    Generator output is never inlined, so a single-element ``explode`` acts as an optimizer barrier.
    """
    return F.explode(F.array(expr))
