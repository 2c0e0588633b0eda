"""Exact top-k search by inner product, with the candidates grouped by length.

Candidates are sorted by length and cut into shards. All queries search the shard of the longest
vectors first, which gives each a floor for its scores. A query then goes only to the shards that
are long enough to reach its floor, and a shard that no query can use is never shuffled. One task
searches one shard for one block of queries, and gives `k` rows per query.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    desc,
    explode,
    floor,
    lit,
    pmod,
    sequence,
    size,
    sqrt,
    transform,
    when,
    xxhash64,
)

from slatecraft.llm.batches import flat_lists
from slatecraft.llm.norm_buckets import NO_THRESHOLD, BucketSearch, Vectors
from slatecraft.llm.workspace import parts_for, spread, workspace
from slatecraft.operators.numbering import number_rows
from slatecraft.operators.ranking import top_rows
from slatecraft.sources.scratch import materialize

SHARD_SIZE = 16_384
BLOCK_SIZE = 2048

# The product of two vectors below this length fits a 64-bit integer.
MAX_LENGTH = 2**31


def quantize(vector: Column | str, scale: int) -> Column:
    """Each component x as floor(scale * x); null where that is not finite or is too large."""

    def component(x: Column) -> Column:
        scaled = x.cast("double") * scale
        return when(F.abs(scaled) < MAX_LENGTH, floor(scaled))

    return transform(vector, component)


def top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    shard_size: int = SHARD_SIZE,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Each query's `k` best candidates, or all if fewer: `query_id`, `rank`, `vec_id`, `score`.

    Both tables have a `vec_id` and an integer `vector`; other columns are ignored. A query never
    finds its own id. Ranks count from 1, and a tie goes to the smaller id.

    A row takes no part if its id, its vector or a component is null, or if the vector is so long
    (`MAX_LENGTH`) that a score could overflow. A vector with fewer components than another is
    padded with zeros. Of rows that share an id, the one with the least vector stands for all.
    If either table is empty, so is the result.
    """
    if k < 1:
        raise ValueError("k must be 1 at least")
    with workspace(queries.sparkSession) as store:
        asking = store(_usable(queries).withColumnRenamed("vec_id", "query_id"))
        measured = store(_usable(candidates).withColumn("shortness", -col("length")))
        numbered = number_rows(measured, "place", ["shortness", "vec_id"]).rows
        shards = numbered.withColumn("shard", (col("place") / shard_size).cast("int"))
        longest = (
            shards.groupBy("shard").agg(F.max("length")).orderBy("shard").collect()
        )
        n_blocks = parts_for(asking.count(), block_size)

        def ranked(found: DataFrame) -> DataFrame:
            best = top_rows(found, k, [desc("score"), "vec_id"], per=["query_id"])
            return best.select("query_id", "rank", "vec_id", "score")

        at_first = asking.withColumns({"shard": lit(0), "floor": lit(NO_THRESHOLD)})
        seeds = store(
            ranked(_search(at_first, shards.filter("shard = 0"), k, n_blocks))
        )
        floors = seeds.filter(col("rank") == k).select(
            "query_id", col("score").alias("floor")
        )

        def is_in_reach(length: Column) -> Column:
            return length * col("length") * (1 + 1e-9) >= col("floor")

        lengths = lit([length for _, length in longest]).cast("array<double>")
        going_on = store(
            asking.join(floors, "query_id", "left")
            .withColumn("floor", coalesce("floor", lit(NO_THRESHOLD)))
            .withColumn("last_shard", size(F.filter(lengths, is_in_reach)) - 1)
            .filter(col("last_shard") > 0)
        )
        last_needed = going_on.agg(F.max("last_shard")).first()[0] or 0
        visits = going_on.withColumn("shard", explode(sequence(lit(1), "last_shard")))
        rest = _search(
            visits, shards.filter(col("shard").between(1, last_needed)), k, n_blocks
        )
        return materialize(ranked(seeds.drop("rank").unionByName(rest)))


def _usable(rows: DataFrame) -> DataFrame:
    """One `vector` and its `length` for each `vec_id`. A null component makes the length null."""
    squares = aggregate("vector", lit(0.0), lambda total, x: total + F.pow(x, 2))
    measured = rows.select(
        col("vec_id").cast("long"),
        col("vector").cast("array<long>"),
        sqrt(squares).alias("length"),
    )
    sound = measured.filter(col("vec_id").isNotNull() & (col("length") < MAX_LENGTH))
    return top_rows(sound, 1, ["vector"], per=["vec_id"]).drop("rank")


def _search(visits: DataFrame, shards: DataFrame, k: int, n_blocks: int) -> DataFrame:
    """For each visit of a query to a shard, its best `k` there that reach its floor."""

    def search(queries: pa.Table, candidates: pa.Table) -> pa.Table:
        asking, offered = _as_vectors((queries, "query_id"), (candidates, "vec_id"))
        best = BucketSearch(asking, queries["floor"].to_numpy(), k)
        best.search(offered)
        columns = [asking.ids[best.rows], best.ids, best.scores]
        return pa.table(columns, ["query_id", "vec_id", "score"])

    own_block = pmod(xxhash64("query_id"), lit(n_blocks)).cast("int").alias("block")
    each_block = explode(sequence(lit(0), lit(n_blocks - 1))).alias("block")
    left, right = (
        spread(rows, "shard", "block").groupBy("shard", "block")
        for rows in (
            visits.select("shard", own_block, "query_id", "vector", "floor"),
            shards.select("shard", each_block, "vec_id", "vector"),
        )
    )
    return left.cogroup(right).applyInArrow(
        search, "query_id long, vec_id long, score long"
    )


def _as_vectors(*tables: tuple[pa.Table, str]) -> list[Vectors]:
    """The `vector`s and named ids of some tables, all padded to one width."""
    flat = [flat_lists(table["vector"]) for table, _ in tables]
    width = max(np.diff(offsets).max(initial=1) for _, offsets in flat)
    vectors = []
    for (table, id_column), (values, offsets) in zip(tables, flat):
        matrix = np.zeros((len(table), width), np.int64)
        matrix[np.arange(width) < np.diff(offsets)[:, None]] = values
        vectors.append(Vectors.of(table[id_column].to_numpy(), matrix))
    return vectors
