"""Summarize a set of integers as a few ranges for Parquet predicate pushdown."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, shiftright

MAX_RANGES = 32

_CELL_BITS = 12

Range = tuple[int, int]


def compute_covering_ranges(
    df: DataFrame, key: str, max_ranges: int = MAX_RANGES
) -> list[Range]:
    """Return ascending, inclusive ranges that cover all values of `key` and skip the widest gaps.

    Values are grouped into a few thousand buckets, and only the minimum and maximum of each
    non-empty bucket are collected. Gaps under 0.1% of the total span are too small to justify
    another range.
    """
    low, high = df.agg(F.min(key), F.max(key)).first()
    if low is None:
        return []
    bucket = shiftright(key, max(0, (high - low).bit_length() - _CELL_BITS))
    bucket_bounds = df.groupBy(bucket).agg(F.min(key), F.max(key)).dropna()
    _, mins, maxes = zip(*sorted(bucket_bounds.collect()))
    gaps = [
        gap
        for gap in zip(maxes, mins[1:])
        if gap[1] - gap[0] > max(1, (high - low) / 1000)
    ]
    widest_gaps = sorted(
        sorted(gaps, key=lambda gap: gap[0] - gap[1])[: max_ranges - 1]
    )
    bounds = [low, *(bound for gap in widest_gaps for bound in gap), high]
    return list(zip(bounds[::2], bounds[1::2]))


def in_ranges(key: str, ranges: Sequence[Range]) -> Column:
    """Return a predicate, eligible for pushdown, that tests whether `key` is in any of `ranges`."""
    predicates = (f"(`{key}` >= {low}L AND `{key}` <= {high}L)" for low, high in ranges)
    return expr(" OR ".join(predicates) or "false")
