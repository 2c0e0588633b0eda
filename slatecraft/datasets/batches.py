"""Batch model inputs: shuffled batches for training and one row per list for validation."""

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    any_value,
    col,
    collect_list,
    explode,
    expr,
    lit,
    sequence,
    sort_array,
    struct,
    xxhash64,
)

from slatecraft.datasets.store import fill_null_history
from slatecraft.operators.numbering import add_row_numbers


def build_training_batches(
    train: DataFrame,
    history_size: int,
    pad_idx: int,
    batch_size: int | None = None,
    seed: int = 0,
) -> DataFrame:
    """Shuffle training rows into batches numbered from 0. Only the last batch may be partial.

    The batch size defaults to the square root of the row count. Rows are ordered by a seeded
    hash of their values and copy number, so the order is independent of input partitioning and
    duplicate rows are not clustered together.
    """
    columns = ["timestamp", "user_idx", "item_idx", "target", "user_history"]
    hashed = (
        train.withColumn("user_history", fill_null_history(history_size, pad_idx))
        .groupBy(*columns)
        .count()
        .select(*columns, explode(sequence(lit(1), "count")).alias("copy"))
        .select(*columns, xxhash64(lit(seed), "copy", *columns).alias("lot"))
    )
    numbered, n_rows = add_row_numbers(hashed, "position", ["lot", *columns])
    size = batch_size or max(1, math.isqrt(n_rows))
    return numbered.select(
        expr(f"position div {size}").alias("batch_no"),
        lit(size).cast("bigint").alias("batch_size"),
        *columns,
    )


def build_validation_batches(validation: DataFrame) -> DataFrame:
    """Return one row per validation list, with ascending `item_idxs` and matching `targets`."""
    entries = sort_array(collect_list(struct("item_idx", "target")))
    return (
        validation.groupBy("timestamp", "user_idx")
        .agg(entries.alias("entries"), any_value("user_history").alias("user_history"))
        .select(
            "timestamp",
            "user_idx",
            col("entries.item_idx").alias("item_idxs"),
            col("entries.target").alias("targets"),
            "user_history",
        )
    )
