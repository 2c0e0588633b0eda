"""An LSH forest over MinHash signatures (Bawa, Condie and Ganesan, 2005), kept as sorted orders.

Each tree reads the signature from another starting point and sorts the documents by what it
reads, so that those with the longest common prefix are neighbours. A *region* is the documents
of one tree that agree on the first `min_depth` labels. In a sparse region that much makes two
documents candidates. In a *crowded* one the depth grows until few enough neighbours are left.
"""

from dataclasses import dataclass
from math import ceil, log

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_position,
    coalesce,
    col,
    collect_list,
    concat,
    desc,
    explode,
    get,
    lit,
    pmod,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from slatecraft.llm.batches import offsets_of
from slatecraft.llm.text import odd_multipliers
from slatecraft.llm.workspace import Store
from slatecraft.operators.ranking import top_rows


@dataclass(frozen=True)
class Forest:
    """The shape of a forest. A region of more than `leaf_size` documents is crowded."""

    n_trees: int
    min_depth: int = 5
    max_depth: int = 17
    leaf_size: int = 8
    n_nearest: int = 6
    rows_per_salt: int = 500

    @classmethod
    def for_similarity(cls, percent: int, miss_chance: float = 1e-6) -> "Forest":
        """With so many trees that a pair just this similar shares no region only by that chance."""
        missed_by_one_tree = max(1 - (percent / 100) ** cls.min_depth, miss_chance)
        return cls(ceil(log(miss_chance) / log(missed_by_one_tree)))

    def signatures(self, sets: list[np.ndarray]) -> np.ndarray:
        """A row of labels for each set of hashes: 16 bits of its least under each permutation."""
        sizes = np.array([len(hashes) for hashes in sets], np.int64)
        labels = np.zeros((self.n_trees * self.min_depth, len(sets)), np.int16)
        if sizes.any():
            values = (np.concatenate(sets) >> 32).astype(np.uint32)
            starts = offsets_of(sizes)[:-1][sizes > 0]
            permuted = np.empty_like(values)
            for row, multiplier in zip(
                labels, odd_multipliers(len(labels)).astype(np.uint32)
            ):
                np.multiply(values, multiplier, out=permuted)
                row[sizes > 0] = np.minimum.reduceat(permuted, starts).astype(np.int16)
        return labels.T

    def neighbours(self, signed: DataFrame, store: Store) -> DataFrame:
        """A row for each document (`doc_id`, `size`, `signature`) and region that it shares.

        It tells whether the region is `crowded`, and the document's `partners` among the next
        ones in the tree's order. Those are fewer than `leaf_size`, so a large group never gives
        all its pairs. A large region is salted over many tasks, in each tree differently.
        """
        entries = self._entries(signed)
        shared = store(entries.groupBy("region").count().filter(col("count") > 1))
        n_salts = F.ceil(col("count") / self.rows_per_salt)
        salt = pmod(xxhash64("region", "doc_id"), n_salts)
        # As one key, region and salt get a shuffle of their own instead of that of the join.
        order = Window.partitionBy(xxhash64("region", salt)).orderBy("path", "doc_id")
        following = collect_list(struct("doc_id", "size", "path"))
        placed = entries.join(shared.hint("shuffle_hash"), "region").withColumn(
            "next", following.over(order.rowsBetween(1, self.leaf_size))
        )
        measured = placed.withColumn(
            "next", transform("next", self._with_common_prefix)
        )

        # Descend until the leaf is small enough, but keep the next document in any case.
        crowded = col("count") > self.leaf_size
        too_far = coalesce(
            get("next", self.leaf_size - 1)["depth"], lit(self.min_depth)
        )
        depth = when(crowded, too_far + 1).otherwise(self.min_depth)
        leaf = F.filter(
            "next", lambda other, place: (other["depth"] >= depth) | (place == 0)
        )
        return measured.select(
            "doc_id", "size", crowded.alias("crowded"), leaf.alias("partners")
        )

    def partners(self, neighbours: DataFrame) -> DataFrame:
        """Each document's `doc_id` and `size` with each `partner` that it should be compared to.

        These are all its `neighbours` in sparse regions. From crowded ones, they are the
        `n_nearest` with the longest common prefixes, summed over the trees.
        """
        pairs = neighbours.select("*", explode("partners").alias("partner"))
        columns = [
            "doc_id",
            "size",
            col("partner").dropFields("depth").alias("partner"),
        ]
        closeness = (
            pairs.filter("crowded")
            .groupBy(columns)
            .agg(F.sum("partner.depth").alias("sum"))
        )
        nearest = top_rows(
            closeness, self.n_nearest, [desc("sum"), "partner"], per=["doc_id"]
        )
        return (
            pairs.filter("not crowded")
            .select(columns)
            .union(nearest.drop("sum", "rank"))
        )

    def _entries(self, signed: DataFrame) -> DataFrame:
        """Each document in each tree: its `region`, and the `path` of labels below that."""
        trees = signed.withColumns(
            {
                "signature": concat(
                    "signature", F.slice("signature", 1, self.max_depth)
                ),
                "tree": explode(sequence(lit(0), lit(self.n_trees - 1))),
            }
        )
        first = col("tree") * self.min_depth + 1
        region = xxhash64("tree", F.slice("signature", first, self.min_depth))
        path = F.slice(
            "signature", first + self.min_depth, self.max_depth - self.min_depth
        )
        return trees.select(
            "doc_id", "size", region.alias("region"), path.alias("path")
        )

    def _with_common_prefix(self, other: Column) -> Column:
        agrees = array_append(
            zip_with("path", other["path"], lambda x, y: x == y), False
        )
        depth = self.min_depth + array_position(agrees, False) - 1
        return other.dropFields("path").withField("depth", depth)
