"""Near-duplicate document clustering using MinHash and an LSH forest.

1. Sketch every text in one pass and deduplicate identical shingle sets, however many there are.
2. Generate candidate pairs from neighbours in each tree's sort order.
3. Verify candidates on their full shingle sets and merge the edges into connected components.
4. In dense buckets, where the forest only checks close neighbours, use an exact prefix filter
   to find any edges still missing between components.
"""

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, first, struct

from slatecraft.llm.batches import make_arrow_udf, to_list_array
from slatecraft.llm.components import connected_components, with_component
from slatecraft.llm.lsh_forest import Forest
from slatecraft.llm.prefix_filter import PrefixIndex
from slatecraft.llm.shingles import SimilaritySettings, confirm
from slatecraft.llm.text import as_text, text_key
from slatecraft.llm.workspace import MaterializeFn, workspace
from slatecraft.sources.scratch import materialize


def find_near_duplicates(
    docs: DataFrame,
    similarity: SimilaritySettings = SimilaritySettings(),
    forest: Forest | None = None,
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` and `kept` per row, ignoring other columns.

    `component_id` is the minimum id in the connected component, and that document is kept. The
    similarity threshold is inclusive. There are no false positives, and the default forest misses
    a matching pair with probability at most 1e-6. Text is never truncated.

    Null text and text without words have no shingles or edges. Rows with a null id also have no
    edges: they get a null component and are kept. Rows sharing an id count as one document with
    all of their texts, and each row is returned. Empty input gives empty output.
    """
    forest = forest or Forest.for_similarity(similarity.percent)
    docs = docs.select(col("doc_id").cast("long"), as_text("text").alias("text"))
    with workspace(docs.sparkSession) as checkpoint:
        sketches = checkpoint(_compute_sketches(docs, similarity, forest))
        unique_sketches, duplicate_edges = _deduplicate_sketches(sketches, checkpoint)
        neighbours = checkpoint(forest.neighbours(unique_sketches, checkpoint))
        candidate_docs = checkpoint(
            neighbours.groupBy("doc_id").agg(F.max("crowded").alias("crowded"))
        )
        texts = docs.join(candidate_docs, "doc_id").withColumn("text_key", text_key())
        texts = checkpoint(texts.dropDuplicates(["text_key"]))
        prefix_index = PrefixIndex(texts.filter("crowded"), similarity, checkpoint)

        candidate_pairs = similarity.candidates(
            forest.partners(neighbours), col("partner")
        )
        verified_edges = confirm(
            candidate_pairs.union(prefix_index.pairs_with_hubs()),
            texts,
            similarity,
            checkpoint,
        )
        components = connected_components(
            duplicate_edges.union(verified_edges), checkpoint
        )
        missing_edges = confirm(
            prefix_index.pairs_across(components), texts, similarity, checkpoint
        )
        if not missing_edges.isEmpty():
            components = connected_components(
                missing_edges.union(components), checkpoint
            )

        return materialize(
            with_component(sketches, components).select(
                "doc_id",
                col("size").alias("n_shingles"),
                col("component").alias("component_id"),
                col("component").eqNullSafe(col("doc_id")).alias("kept"),
            )
        )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilaritySettings = SimilaritySettings()
) -> DataFrame:
    """Keep the row with the minimum id in each near-duplicate cluster, preserving all columns.

    Ties on id are broken by text in ascending order. All rows with a null id are kept.
    """
    clusters = find_near_duplicates(docs, similarity)
    keyed_rows = docs.filter(col("doc_id").isNotNull()).select(
        "doc_id", struct("*").alias("row")
    )
    row_number = F.row_number().over(
        Window.partitionBy("doc_id").orderBy(asc_nulls_last("row.text"))
    )
    first_per_id = keyed_rows.withColumn("place", row_number).filter(col("place") == 1)
    deduplicated = first_per_id.join(
        clusters.filter("kept").select("doc_id").distinct(), "doc_id", "left_semi"
    )
    return deduplicated.select("row.*").union(docs.filter(col("doc_id").isNull()))


def _compute_sketches(
    docs: DataFrame, similarity: SimilaritySettings, forest: Forest
) -> DataFrame:
    """Compute the `size`, 128-bit `digest` and MinHash `signature` of each row's shingle set."""

    def sketch_batch(texts: pa.Array) -> pa.Array:
        shingle_sets = list(similarity.shingle_sets(texts))
        signatures = forest.signatures(shingle_sets)
        fields = [
            pa.array(map(len, shingle_sets), pa.int64()),
            pa.array(map(xxhash.xxh3_128_digest, shingle_sets), pa.binary()),
            to_list_array(
                signatures.ravel(),
                np.arange(len(shingle_sets) + 1) * signatures.shape[1],
            ),
        ]
        return pa.StructArray.from_arrays(fields, ["size", "digest", "signature"])

    sketch_col = make_arrow_udf(
        sketch_batch, "size long, digest binary, signature array<short>"
    )("text")
    return docs.select("doc_id", sketch_col.alias("sketch")).select(
        "doc_id", "sketch.*"
    )


def _deduplicate_sketches(
    sketches: DataFrame, checkpoint: MaterializeFn
) -> tuple[DataFrame, DataFrame]:
    """Return the minimum-id sketch per distinct shingle set, and edges to it from its duplicates."""
    valid_sketches = sketches.filter((col("size") > 0) & col("doc_id").isNotNull())
    shared_columns = [first(name).alias(name) for name in ("size", "signature")]
    unique_sketches = checkpoint(
        valid_sketches.groupBy("digest").agg(
            F.min("doc_id").alias("doc_id"), *shared_columns
        )
    )
    doc_digests = valid_sketches.select("digest", col("doc_id").alias("a"))
    edges = doc_digests.join(
        unique_sketches.select("digest", col("doc_id").alias("b")), "digest"
    )
    return unique_sketches, checkpoint(
        edges.filter(col("a") != col("b")).select("a", "b")
    )
