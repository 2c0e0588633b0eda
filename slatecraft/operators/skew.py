"""Hot key detection and salting for skewed data.

Plain lookup joins rely on adaptive query execution (AQE), which splits skewed partitions only if
both sides come directly from a shuffle. This is why aggregates are materialized before being
joined on their grouping key. However, AQE measures compressed bytes, so it misses skew from many
identical rows or from small rows that are expensive to process. Use these helpers in those cases.
"""

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    element_at,
    explode,
    lit,
    map_from_arrays,
    pmod,
    sequence,
    spark_partition_id,
    when,
)

from slatecraft.session import run_concurrently

# Lower bound on the hot key threshold, since keys with fewer rows are not worth splitting.
MIN_ROWS_PER_TASK = 20_000

# Key counts are estimated from a sample with about this many rows of the smallest possible hot key.
_SAMPLED_ROWS_PER_KEY = 100
# Keep splits much smaller than a task, so that several landing in one partition adds little skew.
_SPLITS_PER_TASK = 8


def find_hot_keys(df: DataFrame, key: str) -> dict:
    """Map each key that exceeds the average row count per task to its number of splits.

    By definition there are fewer hot keys than shuffle partitions, so all can be collected.
    """
    n_tasks = _n_tasks(df)
    fraction = min(1.0, _SAMPLED_ROWS_PER_KEY / MIN_ROWS_PER_TASK)
    counts = df.select(key).dropna().sample(fraction, seed=0).rollup(key).count()
    top_counts = dict(counts.orderBy(desc("count")).take(n_tasks + 1))
    threshold = max(top_counts.pop(None, 0) / n_tasks, fraction * MIN_ROWS_PER_TASK)
    return {
        k: math.ceil(_SPLITS_PER_TASK * n / threshold)
        for k, n in top_counts.items()
        if n > threshold
    }


def n_parts(key: str, hot_keys: Mapping) -> Column:
    """Return the number of splits for each row's key from `hot_keys`, defaulting to 1."""
    if not hot_keys:
        return lit(1)
    splits = map_from_arrays(lit(list(hot_keys)), lit(list(hot_keys.values())))
    return when(col(key).isin(list(hot_keys)), element_at(splits, col(key))).otherwise(
        1
    )


def with_tie_break(df: DataFrame) -> DataFrame:
    """Add `tie_break`, a final sort key that lets a range sort spread ties across partitions."""
    return df.withColumn("tie_break", spark_partition_id())


class SaltedJoin:
    """Salted equi-join with `right` that handles hot keys on the left, or on `either_side`.

    A hot key's rows are split into salt buckets according to their count, and each pair of left
    and right buckets is joined as a separate tile. Without hot keys this is a plain join. Salting
    does not affect the result, so the left input only needs a key distribution similar to
    `reference_left`, which is used to detect the left side's hot keys.
    """

    def __init__(
        self,
        reference_left: DataFrame,
        right: DataFrame,
        key: str,
        either_side: bool = False,
    ):
        self._right, self._key = right, key
        hot_key_queries = [
            lambda: find_hot_keys(reference_left, key),
            lambda: find_hot_keys(right, key) if either_side else {},
        ]
        self._hot_left, self._hot_right = run_concurrently(
            right.sparkSession, hot_key_queries
        )

    def inner(self, left: DataFrame) -> DataFrame:
        """Inner join `left` with the right side."""
        return self._join(left, self._right, "inner")

    def left_outer(self, left: DataFrame) -> DataFrame:
        """Left outer join, adding a `matched` column that is true on a match and null otherwise."""
        joined = self._join(left, self._right.withColumn("matched", lit(True)), "left")
        # A key that is hot on the right always has matches, but not necessarily in every tile.
        is_replicated = coalesce(col(self._key).isin(list(self._hot_right)), lit(False))
        return joined.filter(~is_replicated | col("matched"))

    def tiled(self, left: DataFrame, right: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Salt both sides for the shuffle, replicating each row once per `_tile` it belongs to."""
        n_left, n_right = (
            n_parts(self._key, hot_keys) for hot_keys in self._grid(left)
        )

        def add_salt(
            df: DataFrame, n_own: Column, n_other: Column, is_left: bool
        ) -> DataFrame:
            # The partition ID spreads identical rows and, unlike a random salt, is stable on retry.
            salt = pmod(F.hash(*df.columns).cast("long") + spark_partition_id(), n_own)
            salted = df.withColumn("_part", salt).withColumn(
                "_tile", explode(sequence(lit(0), n_other - 1))
            )
            row, column = ("_part", "_tile") if is_left else ("_tile", "_part")
            return salted.withColumn("_tile", col(row) * n_right + col(column)).drop(
                "_part"
            )

        return add_salt(left, n_left, n_right, True), add_salt(
            right, n_right, n_left, False
        )

    def _join(self, left: DataFrame, right: DataFrame, how: str) -> DataFrame:
        if not self._hot_left and not self._hot_right:
            return left.join(right, self._key, how)
        left, right = self.tiled(left, right)
        return left.join(right, [self._key, "_tile"], how).drop("_tile")

    def _grid(self, left: DataFrame) -> tuple[dict, dict]:
        """Return the number of splits per hot key for the left and right sides.

        A key that is hot on both sides causes heavy replication. In that case, hot keys are
        recomputed from the actual left input, and the key's tile count is capped at what is needed
        to keep all tasks busy.
        """
        left_splits = dict(self._hot_left)
        right_splits = dict(self._hot_right)
        if left_splits.keys() & right_splits.keys():
            left_splits = find_hot_keys(left, self._key)
        for key in left_splits.keys() & right_splits.keys():
            excess_ratio = max(
                1,
                left_splits[key]
                * right_splits[key]
                / (_SPLITS_PER_TASK * _n_tasks(left)),
            )
            for splits in (left_splits, right_splits):
                splits[key] = math.ceil(splits[key] / math.sqrt(excess_ratio))
        return left_splits, right_splits


def _n_tasks(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
