"""Helpers to avoid repeated evaluation of expensive expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def with_pushdown_barrier(expression: Column) -> Column:
    """Wrap an expression in a generator so downstream steps reuse its result instead of re-evaluating it.

    Predicate pushdown inlines a column's definition into the filter, so a document would be parsed
    again for every reference to the column. Spark never inlines the output of a generator.
    """
    return F.explode(F.array(expression))
