"""Compute each user's top-k items without materializing the user-item cross join.

Each task scores batches of user vectors against one block of item vectors and emits `k` rows per
user. The catalogue is counted first and broadcast if it fits in one block. Otherwise, users and
items are partitioned into blocks, each tile (user block, item block) is ranked separately, and the
per-tile results are merged.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from slatecraft.functions.numeric import sigmoid
from slatecraft.models.arrow import to_matrix
from slatecraft.models.model import Model
from slatecraft.models.scorers import Scorer, compute_indexed_logits
from slatecraft.operators.ranking import select_top_k
from slatecraft.session import run_concurrently

LIST_LENGTH = 10

FLOATS_PER_ITEM_BLOCK = 4_000_000
USERS_PER_TASK = 50_000
_MAX_LOGITS_IN_MEMORY = 1_000_000

_RANKED_SCHEMA = "user bigint, rank int, item bigint, logit double"
RANKED_ARROW_SCHEMA = pa.schema(
    {"user": pa.int64(), "rank": pa.int32(), "item": pa.int64(), "logit": pa.float64()}
)


def find_top_k_items(
    model: Model,
    k: int = LIST_LENGTH,
    seen: DataFrame | None = None,
    numbers_per_block: int = FLOATS_PER_ITEM_BLOCK,
    users_per_task: int = USERS_PER_TASK,
    rank: Callable | None = None,
) -> DataFrame:
    """Return the exact top `k` items per user as `user`, `rank`, `item` and `logit`.

    Ties are broken by lowest item id. The (`user`, `item`) pairs in `seen` are excluded. `rank`
    overrides the default exact ranking function applied to user batches and one item block.
    """
    users, items = model.users, model.candidates
    spark = users.sparkSession
    n_users, n_items = run_concurrently(spark, [users.count, items.count])
    item_blocks = max(1, math.ceil(n_items * model.width / numbers_per_block))
    user_blocks = max(
        math.ceil(spark.sparkContext.defaultParallelism / item_blocks),
        math.ceil(n_users / users_per_task),
    )

    items = items.withColumn("item_block", _hash_to_block("item", item_blocks))
    users = users.repartition(user_blocks, "user").withColumn(
        "item_block", _explode_block_ids(item_blocks)
    )
    if seen is not None:
        users = users.join(
            _group_seen_by_block(seen, items), ["user", "item_block"], "left"
        )

    rank = rank or partial(_rank_block, scorer=model.scorer, width=model.width, k=k)
    if item_blocks == 1:
        catalogue = spark.sparkContext.broadcast(items.toArrow())
        return users.mapInArrow(
            lambda batches: rank(batches, catalogue.value), _RANKED_SCHEMA
        )
    tile_top_k = _rank_in_tiles(users, items, rank, user_blocks, item_blocks)
    return select_top_k(tile_top_k, k, [desc("logit"), "item"], per=["user"])


def as_recommendations(ranked: DataFrame) -> DataFrame:
    """Map `find_top_k_items` output to raw log column names, with click probability as `score`."""
    return ranked.select(
        col("user").alias("user_id"),
        "rank",
        col("item").alias("series_id"),
        sigmoid("logit").alias("score"),
    )


def side_by_side(recommendations: DataFrame, k: int = LIST_LENGTH) -> DataFrame:
    """Pivot recommendations to one row per user, with columns `item_top1` to `item_top<k>`."""
    rank_columns = (
        F.max(when(col("rank") == rank, col("series_id"))).alias(f"item_top{rank}")
        for rank in range(1, k + 1)
    )
    return recommendations.groupBy("user_id").agg(*rank_columns)


def coverage(model: Model, ranked: DataFrame) -> DataFrame:
    """Return each candidate's user count and mean rank in `find_top_k_items` output.

    The mean rank is null for items that are never recommended.
    """
    item_stats = ranked.groupBy("item").agg(count("*").alias("n_users"), avg("rank"))
    return (
        model.candidates.select("item")
        .join(item_stats, "item", "left")
        .fillna(0, ["n_users"])
        .toDF("series_id", "n_users", "mean_rank")
    )


def _rank_in_tiles(
    users: DataFrame,
    items: DataFrame,
    rank: Callable,
    user_blocks: int,
    item_blocks: int,
) -> DataFrame:
    """Rank every (user block, item block) combination in a separate task."""

    def rank_tile(tile_users: pa.Table, tile_items: pa.Table) -> pa.Table:
        return pa.Table.from_batches(
            rank(tile_users.to_batches(), tile_items), RANKED_ARROW_SCHEMA
        )

    def group_by_tile(df: DataFrame) -> GroupedData:
        tiled = df.withColumn(
            "tile", col("user_block") * item_blocks + col("item_block")
        )
        return tiled.repartitionById(user_blocks * item_blocks, "tile").groupBy("tile")

    users = users.withColumn("user_block", _hash_to_block("user", user_blocks))
    items = items.repartition(user_blocks, "item").withColumn(
        "user_block", _explode_block_ids(user_blocks)
    )
    return (
        group_by_tile(users)
        .cogroup(group_by_tile(items))
        .applyInArrow(rank_tile, _RANKED_SCHEMA)
    )


def _hash_to_block(key: str, n_blocks: int) -> Column:
    return pmod(xxhash64(key), n_blocks).cast("int")


def _explode_block_ids(n_blocks: int) -> Column:
    return explode(sequence(lit(0), lit(n_blocks - 1)))


def _group_seen_by_block(seen: DataFrame, items: DataFrame) -> DataFrame:
    """Group seen items by user and item block, so each list is bounded by the block size."""
    return (
        seen.select("user", "item")
        .distinct()
        .join(items.drop("vec"), "item")
        .groupBy("user", "item_block")
        .agg(collect_list("item").alias("seen"))
    )


def _rank_block(
    batches: Iterable[pa.RecordBatch],
    block: pa.Table,
    scorer: Scorer,
    width: int,
    k: int,
) -> Iterator[pa.RecordBatch]:
    """Yield the top `k` items in one block for each user in `batches`.

    A fast approximate pass scores all pairs. Those above or within rounding error of a user's
    k-th best logit are rescored in double precision, and only these scores determine the ranking.
    """
    if not block.num_rows:
        return
    block = block.sort_by("item")
    item_ids = block["item"].to_numpy()
    items = to_matrix(block["vec"], width)
    approx_score = scorer.screen(items)
    kth = max(len(items) - k, 0)

    for batch in _slice_batches(batches, max(1, _MAX_LOGITS_IN_MEMORY // len(items))):
        users = to_matrix(batch["vec"], width)
        seen_idx = _get_seen_indices(batch, item_ids)
        approx_logits, error = approx_score(users)
        approx_logits[seen_idx] = -np.inf
        thresholds = np.partition(approx_logits, kth)[:, kth] - 2 * error.astype(
            np.float64
        )
        # Negate the comparison to keep pairs whose approximate logit overflowed to NaN.
        is_candidate = ~(approx_logits < thresholds[:, None])
        is_candidate[seen_idx] = False
        rows, columns = np.divmod(np.flatnonzero(is_candidate), len(items))

        logits = compute_indexed_logits(scorer, users, rows[:, None], items, columns)
        ranks = np.arange(len(rows)) - rows.searchsorted(rows) + 1
        top_idx = np.lexsort([columns, -logits, rows])[ranks <= k]
        user_ids = batch["user"].to_numpy()[rows[top_idx]]
        ranked = [
            user_ids,
            ranks[ranks <= k],
            item_ids[columns[top_idx]],
            logits[top_idx],
        ]
        yield pa.record_batch(ranked, schema=RANKED_ARROW_SCHEMA)


def _slice_batches(
    batches: Iterable[pa.RecordBatch], size: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, size):
            yield batch.slice(start, size)


def _get_seen_indices(
    users: pa.RecordBatch, item_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    if "seen" not in users.schema.names:
        return np.empty(0, int), np.empty(0, int)
    lengths = pc.list_value_length(users["seen"]).fill_null(0)
    return np.arange(len(lengths)).repeat(lengths), item_ids.searchsorted(
        users["seen"].flatten()
    )
