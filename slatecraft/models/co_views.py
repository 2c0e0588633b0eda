"""Recommending without a trained model, from how many viewers two movies share."""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    floor,
    greatest,
    inline,
    least,
    lit,
    pmod,
    sqrt,
    stack,
    struct,
    xxhash64,
)

from slatecraft.functions.codes import is_movie, is_view
from slatecraft.operators.ranking import top_rows
from slatecraft.operators.skew import SaltedJoin
from slatecraft.sources.scratch import materialize

N_NEIGHBOURS = 50
SIMILARITY_SCALE = 1_000_000
TILE_SIDE = 256
PAIRS_PER_TASK = 20_000_000
VIEWS_PER_TASK = 200_000
# The votes of this many views are added up at a time. A user with more is spread over tasks.
VIEWS_AT_ONCE = 2048


def viewed_movies(interactions: DataFrame) -> DataFrame:
    """The distinct (`user_id`, `series_id`) of all movie views."""
    return (
        interactions.filter(is_movie() & is_view())
        .select("user_id", "series_id")
        .distinct()
    )


def nearest_movies(
    viewed: DataFrame, n_neighbours: int = N_NEIGHBOURS, tile_side: int = TILE_SIDE
) -> DataFrame:
    """For each `series_id`, the `rank`, `neighbour` and `similarity` of its most similar movies.

    The similarity is the cosine of the two sets of viewers, in whole millionths. Only movies that
    share a viewer are neighbours, and a tie goes to the lower id.
    """
    viewers = materialize(viewed.groupBy("series_id").count())
    shared = (
        _shared_viewers(viewed, tile_side)
        .join(viewers.toDF("low", "n_low"), "low")
        .join(viewers.toDF("high", "n_high"), "high")
    )
    root = sqrt(col("n_low").cast("double") * col("n_high"))
    similarity = floor(float(SIMILARITY_SCALE) * col("count") / root).alias(
        "similarity"
    )
    ends = stack(lit(2), "low", "high", "high", "low").alias("series_id", "neighbour")
    order = [desc("similarity"), "neighbour"]
    best = top_rows(
        shared.select(ends, similarity), n_neighbours, order, per=["series_id"]
    )
    return best.select("series_id", "rank", "neighbour", "similarity")


def recommend_neighbours(
    viewed: DataFrame, neighbours: DataFrame, k: int, views_at_once: int = VIEWS_AT_ONCE
) -> DataFrame:
    """Each user's `k` best unseen movies among the `nearest_movies` of those that they viewed.

    A movie's `score` sums its similarity to the `n_sources` viewed movies that list it.

    Every view votes for all neighbours of its movie, so votes are far too many to shuffle. Users
    are dealt into groups instead, and a group's task gets each list that it needs once.
    """
    entry = struct("neighbour", "similarity")
    lists = materialize(
        neighbours.groupBy("series_id").agg(collect_list(entry).alias("neighbours"))
    )
    sizes = viewed.groupBy("user_id").count()
    heavy = materialize(sizes.filter(col("count") > views_at_once).select("user_id"))
    spread = _vote_across_tasks(viewed.join(heavy, "user_id", "left_semi"), lists, k)

    cores = viewed.sparkSession.sparkContext.defaultParallelism
    n_groups = max(cores, math.ceil(viewed.count() / VIEWS_PER_TASK))
    group = pmod(xxhash64("user_id"), lit(n_groups)).cast("int")
    light = viewed.filter(col("series_id").isNotNull()).join(
        heavy, "user_id", "left_anti"
    )
    views = light.select(
        group.alias("group"), "user_id", col("series_id").alias("viewed")
    )
    needed = light.select(group.alias("to_group"), "series_id").distinct()
    routed = needed.join(lists.hint("shuffle_hash"), "series_id")
    grouped = (
        views.repartitionById(n_groups, "group")
        .groupBy("group")
        .cogroup(routed.repartitionById(n_groups, "to_group").groupBy("to_group"))
        .applyInArrow(
            lambda own, used: _vote_in_task(own, used, k, views_at_once), spread.schema
        )
    )
    return grouped.unionByName(spread)


def _vote_in_task(
    views: pa.Table, lists: pa.Table, k: int, views_at_once: int
) -> pa.Table:
    """The best movies of some users, from all their views and the lists of the viewed movies."""
    views = views.sort_by("user_id")
    users = views["user_id"].combine_chunks().dictionary_encode(null_encoding="encode")
    viewers = users.indices.to_numpy().astype(np.int64)
    neighbours, similarities = map(
        np.asarray, pc.list_flatten(lists["neighbours"]).flatten()
    )
    movies, places = np.unique(
        np.append(views["viewed"], neighbours), return_inverse=True
    )
    viewed, listed = np.split(places, [len(views)])

    starts, lengths = np.zeros((2, len(movies)), np.int64)
    with_list = movies.searchsorted(lists["series_id"])
    lengths[with_list] = pc.list_value_length(lists["neighbours"])
    starts[with_list] = np.cumsum(lengths[with_list]) - lengths[with_list]

    best = []
    cuts = np.unique(viewers.searchsorted(viewers[::views_at_once]))[1:]
    # A cell is a user and a movie in one number, which sorts by both.
    for rows, seen in zip(
        np.split(viewers * len(movies), cuts), np.split(viewed, cuts)
    ):
        n = lengths[seen]
        votes = np.repeat(starts[seen] - (np.cumsum(n) - n), n) + np.arange(n.sum())
        cells, of_vote, n_sources = np.unique(
            np.repeat(rows, n) + listed[votes], return_inverse=True, return_counts=True
        )
        scores = np.zeros_like(cells)
        np.add.at(scores, of_vote, similarities[votes])
        user, movie = np.divmod(cells, len(movies))
        unseen = np.flatnonzero(
            ~np.isin(cells, np.unique(rows + seen), assume_unique=True)
        )
        order = unseen[np.lexsort([-scores[unseen], user[unseen]])]
        rank = np.arange(1, len(order) + 1) - user[order].searchsorted(user[order])
        top = order[rank <= k]
        best.append(
            (user[top], rank[rank <= k], movie[top], scores[top], n_sources[top])
        )

    user, rank, movie, scores, n_sources = map(np.concatenate, zip(*best))
    columns = [
        users.dictionary.take(user),
        rank.astype(np.int32),
        movies[movie],
        scores,
        n_sources,
    ]
    return pa.table(columns, ["user_id", "rank", "series_id", "score", "n_sources"])


def _vote_across_tasks(viewed: DataFrame, lists: DataFrame, k: int) -> DataFrame:
    """The best movies of users with any number of views, at the price of shuffling their votes."""
    reached = SaltedJoin(viewed, lists, "series_id").inner(viewed)
    votes = reached.select(
        "user_id", inline("neighbours").alias("series_id", "similarity")
    )
    # A viewed movie adds a row without a similarity, which rules it out without another join.
    candidates = (
        votes.unionByName(viewed, allowMissingColumns=True)
        .groupBy("user_id", "series_id")
        .agg(
            F.sum("similarity").alias("score"),
            count("similarity").alias("n_sources"),
            bool_or(col("similarity").isNull()).alias("is_seen"),
        )
        .filter(~col("is_seen"))
    )
    best = top_rows(candidates, k, [desc("score"), "series_id"], per=["user_id"])
    return best.select("user_id", "rank", "series_id", "score", "n_sources")


def _shared_viewers(viewed: DataFrame, tile_side: int) -> DataFrame:
    """The `count` of common viewers of each two movies, `low` and `high`, that have any.

    A user's movies are cut into parts of about `tile_side`, and each two parts meet in a tile. So
    a user who viewed everything is spread over all tasks. Only the parts are shuffled; a task adds
    up the pairs of its tiles as it goes through them.
    """
    sizes = materialize(viewed.groupBy("user_id").count())
    (n_pairs,) = sizes.agg(F.sum(F.pow("count", 2) / 2)).first()
    cores = viewed.sparkSession.sparkContext.defaultParallelism
    n_tasks = max(cores, math.ceil((n_pairs or 0) / PAIRS_PER_TASK))

    n_parts = coalesce(ceil(col("count") / tile_side), lit(1))
    parts = materialize(
        viewed.join(sizes.filter(col("count") > tile_side), "user_id", "left")
        .groupBy("user_id", pmod(xxhash64("series_id"), n_parts).alias("part"))
        .agg(collect_list("series_id").alias("movies"))
    )
    tiles = parts.join(parts.toDF("user_id", "other_part", "others"), "user_id")
    return (
        tiles.filter(col("part") <= col("other_part"))
        .repartition(n_tasks, "user_id", "part", "other_part")
        .select("part", "other_part", "others", explode("movies").alias("a"))
        .select("part", "other_part", "a", explode("others").alias("b"))
        .filter((col("part") < col("other_part")) | (col("a") < col("b")))
        .groupBy(least("a", "b").alias("low"), greatest("a", "b").alias("high"))
        .count()
    )
