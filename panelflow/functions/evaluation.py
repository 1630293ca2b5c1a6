"""Optimizer barrier that prevents repeated evaluation of expensive expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def with_pushdown_barrier(expr: Column) -> Column:
    """Wrap an expression for ``withColumn`` so that filters can use its value without recomputing it.

    Predicate pushdown inlines the expressions a filter depends on, which multiplies the cost of
    parsing or sorting. Spark cannot push the filter below a generator.
    """
    return F.explode(F.array(expr))
