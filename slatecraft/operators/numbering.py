"""Consecutive row numbers and dense indices, computed without an unpartitioned window."""

from collections.abc import Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, monotonically_increasing_id, shiftright

from slatecraft.sources.scratch import materialize

# Number of low bits that `monotonically_increasing_id` uses for the row index within a partition.
_ROW_BITS = 33


class NumberedRows(NamedTuple):
    """A DataFrame with a row number column, and its row count."""

    rows: DataFrame
    size: int


class DuplicateKeyError(ValueError):
    """Raised when a lookup table contains a duplicate key."""


def add_row_numbers(
    df: DataFrame, id_col: str, order_by: Sequence[str] = ()
) -> NumberedRows:
    """Add zero-based row numbers as `id_col`, ordered by `order_by` or arbitrarily if it is empty.

    After a range sort, rows are numbered within each partition. The result is materialized so that
    a retry cannot move rows between partitions, then offset by the row counts of the preceding
    partitions. Only one count per partition is collected to the driver.
    """
    ordered = df.orderBy(*order_by) if order_by else df
    with_ids = materialize(ordered.withColumn(id_col, monotonically_increasing_id()))
    partition_id = shiftright(id_col, _ROW_BITS).cast("int")
    counts = dict(with_ids.groupBy(partition_id).count().collect())
    offsets = [
        0,
        *accumulate(counts.get(p, 0) for p in range(max(counts, default=0) + 1)),
    ]
    offset = expr(f"array({', '.join(f'{start}L' for start in offsets)})")[partition_id]
    return NumberedRows(
        with_ids.withColumn(id_col, offset + col(id_col) % 2**_ROW_BITS), offsets[-1]
    )


def build_dense_index(df: DataFrame, key: str) -> DataFrame:
    """Map the distinct values of `key` to a zero-based `<key>_idx`, in ascending order."""
    return add_row_numbers(df.select(key).distinct(), f"{key}_idx", [key]).rows


def build_first_seen_index(df: DataFrame, key: str, position_col: str) -> DataFrame:
    """Map distinct `key` values to a zero-based `<key>_idx`, ordered by minimum `position_col`."""
    first_seen = df.groupBy(key).agg(F.min(position_col).alias(position_col))
    return add_row_numbers(first_seen, f"{key}_idx", [position_col, key]).rows.drop(
        position_col
    )


def require_unique(df: DataFrame, key: str) -> None:
    """Raise `DuplicateKeyError` if `key` has duplicates, which would fan out a lookup join."""
    duplicate = df.groupBy(key).count().filter(col("count") > 1).first()
    if duplicate:
        raise DuplicateKeyError(
            f"{key} {duplicate[key]} occurs {duplicate['count']} times"
        )
