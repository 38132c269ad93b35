"""Helpers to avoid repeated evaluation of expensive expressions."""

from pyspark.sql import Column
from pyspark.sql.functions import array, explode


def evaluate_once(expr: Column) -> Column:
    """Wrap ``expr`` in a single-row generator so that it is evaluated only once. Use with ``withColumn``.

    Otherwise, predicate pushdown inlines the expression into every downstream filter that references the column.
    """
    return explode(array(expr))
