"""Exact prefix filtering to recover matches an LSH forest misses when it splits large buckets.

Shingles are globally ordered by ascending frequency. The first shingle shared by two matching sets
must appear early enough in both for the rest to reach the required overlap (Xiao et al., 2008).
Passages common to many documents sort last, so they generate no candidates.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    floor,
    lit,
    max_by,
    row_number,
    size,
    struct,
    when,
)

from slatecraft.llm.batches import make_arrow_udf
from slatecraft.llm.components import with_component
from slatecraft.llm.shingles import SimilaritySettings
from slatecraft.llm.workspace import MaterializeFn


class PrefixIndex:
    """An inverted index of the prefix shingles of texts (`doc_id`, `text_key`, `text`).

    A posting's `reach` is the size of the largest set that could match through that shingle.
    """

    def __init__(
        self,
        texts: DataFrame,
        similarity: SimilaritySettings,
        materialize: MaterializeFn,
    ):
        self._similarity = similarity
        self._store = materialize

        def compute_shingles(batch: pa.Array) -> pa.Array:
            shingle_sets = [
                hashes.view(np.int64) for hashes in similarity.shingle_sets(batch)
            ]
            return pa.array(shingle_sets, pa.list_(pa.int64()))

        shingles = make_arrow_udf(compute_shingles, "array<long>")("text")
        shingle_sets = materialize(
            texts.select("doc_id", "text_key", shingles.alias("shingles"))
        )
        sized = shingle_sets.withColumn("size", size("shingles").cast("long"))
        exploded = sized.select(
            "doc_id", "text_key", "size", explode("shingles").alias("shingle")
        )
        shared = materialize(
            exploded.groupBy("shingle").count().filter(col("count") > 1)
        )
        frequency_window = Window.partitionBy("text_key").orderBy(
            desc("count"), "shingle"
        )
        max_overlap = row_number().over(frequency_window).cast("long")
        max_size = floor(
            max_overlap * (100 + similarity.percent) / similarity.percent
        ) - col("size")
        self._postings = materialize(
            exploded.join(shared, "shingle")
            .select("shingle", "doc_id", "size", max_size.alias("reach"))
            .filter(100 * col("reach") >= similarity.percent * col("size"))
        )

    def pairs_with_hubs(self) -> DataFrame:
        """Pair each posting with its shingle's hub, the set with the highest `reach` / `size`.

        These candidates link edited copies to their original, even if no two copies match.
        """
        centrality = struct(col("reach") / col("size"), "doc_id")
        hub = max_by(struct("doc_id", "size", "reach"), centrality).alias("partner")
        hubs = self._store(self._postings.groupBy("shingle").agg(hub))
        return self._within_reach(self._postings.join(hubs, "shingle"))

    def pairs_across(self, components: DataFrame) -> DataFrame:
        """Return candidate pairs covering every match between different connected components.

        Postings in a shingle's largest component are never joined to each other, so an already
        connected group generates no pairs. The smaller of two matching sets always has
        `reach >= size`, so the partner side of the join is restricted to those postings.
        """
        postings = self._store(with_component(self._postings, components))
        is_eligible_partner = col("reach") >= col("size")
        largest_components = self._store(
            postings.filter(is_eligible_partner)
            .groupBy("shingle", "component")
            .count()
            .groupBy("shingle")
            .agg(max_by("component", "count").alias("largest"))
        )
        flagged = postings.join(largest_components, "shingle").withColumn(
            "inside", col("component") == col("largest")
        )
        partners = flagged.filter(is_eligible_partner).select(
            "shingle",
            "inside",
            struct("doc_id", "size", "reach", "component").alias("partner"),
        )
        join_keys = when(col("inside"), lit([False])).otherwise(lit([False, True]))
        pairs = flagged.withColumn("inside", explode(join_keys)).join(
            partners, ["shingle", "inside"]
        )
        return self._within_reach(
            pairs.filter(col("component") != col("partner.component"))
        )

    def _within_reach(self, pairs: DataFrame) -> DataFrame:
        partner = col("partner")
        size_filter = (col("size") <= partner["reach"]) & (
            partner["size"] <= col("reach")
        )
        return self._similarity.candidates(pairs.filter(size_filter), partner)
