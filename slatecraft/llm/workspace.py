"""Temporary storage and partitioning helpers for multi-step operators."""

from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from math import ceil

from pyspark.sql import DataFrame, GroupedData, SparkSession

from slatecraft.sources.scratch import ScratchTable

_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

MaterializeFn = Callable[[DataFrame], DataFrame]


@contextmanager
def workspace(spark: SparkSession) -> Iterator[MaterializeFn]:
    """Yield a function that materializes DataFrames in shared storage until the context exits.

    Materialized results survive executor loss, so their shuffle files are no longer needed.
    Within the context, Spark deletes those files as soon as each result is written.
    """
    with ExitStack() as stack:
        stack.callback(
            spark.conf.set, _SHUFFLE_CLEANUP_KEY, spark.conf.get(_SHUFFLE_CLEANUP_KEY)
        )
        spark.conf.set(_SHUFFLE_CLEANUP_KEY, "true")
        yield lambda df: stack.enter_context(ScratchTable(df))


def count_required_parts(total: float | None, part_size: float) -> int:
    """Return the number of parts of `part_size` needed to hold `total`, with a minimum of 1."""
    return max(1, ceil((total or 0) / part_size))


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """Hash-partition rows by key across all shuffle partitions.

    The explicit partition count stops adaptive query execution from coalescing partitions that
    are small in bytes but expensive to process.
    """
    return df.repartition(get_shuffle_partitions(df), *keys)


def group_round_robin(df: DataFrame, group_column: str) -> GroupedData:
    """Group by a zero-based integer column, assigning groups to shuffle partitions round-robin."""
    return df.repartitionById(get_shuffle_partitions(df), group_column).groupBy(
        group_column
    )


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the number of shuffle partitions configured for the DataFrame's session."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
