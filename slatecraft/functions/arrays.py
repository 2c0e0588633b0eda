"""Column expressions for id arrays and numeric vectors."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_compact,
    array_remove,
    array_size,
    coalesce,
    col,
    expr,
    lit,
)


def count_non_null(array_col: str) -> Column:
    """Count the non-null elements of an array, returning 0 for a null array."""
    return coalesce(array_size(array_compact(array_col)), lit(0))


def count_occurrences(array_col: str, value_col: str) -> Column:
    """Count the occurrences of a value in an array, returning 0 for a null array."""
    remaining = array_remove(array_col, col(value_col))
    return coalesce(array_size(array_col) - array_size(remaining), lit(0))


def sum_vectors(vector_col: str, width: int) -> Column:
    """Aggregate vectors of length `width` into an element-wise sum in double precision.

    Using one `sum` per element allows hash aggregation with partial sums before the shuffle.
    """
    sum_exprs = ", ".join(f"sum({vector_col}[{i}])" for i in range(width))
    return expr(f"array({sum_exprs})").cast("array<double>")
