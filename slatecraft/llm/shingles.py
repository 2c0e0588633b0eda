"""Word shingle sets and exact Jaccard verification of candidate pairs."""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import product
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    xxhash64,
)

from slatecraft.llm.batches import is_run_start, iter_slices
from slatecraft.llm.text import Words
from slatecraft.llm.workspace import MaterializeFn, count_required_parts, spread

SHINGLES_PER_TILE = 2_000_000


@dataclass(frozen=True)
class SimilaritySettings:
    """Shingle size in words (`width`) and minimum Jaccard similarity for a match (`percent`)."""

    width: int = 5
    percent: int = 80

    def __post_init__(self):
        if self.width < 1 or not 0 < self.percent <= 100:
            raise ValueError("width must be 1 at least, and percent from 1 to 100")

    def shingle_sets(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield each text's distinct shingles as sorted 64-bit hashes, after lowercasing A-Z.

        A text with fewer than `width` words has one shingle; a text with no words has none.
        """
        for text_slice in iter_slices(texts):
            words = Words(texts[text_slice], lower_case=True)
            hashes = words.window_hashes(self.width)
            offsets = words.offsets.tolist()
            for start, end in zip(offsets, offsets[1:]):
                shingles = np.sort(
                    hashes[start:end][: max(1, end - start - self.width + 1)]
                )
                yield shingles[is_run_start(shingles)]

    def links(self, left: np.ndarray, right: np.ndarray) -> bool:
        """Return whether two shingle sets meet the Jaccard threshold. Empty sets never match."""
        if not len(left) or not len(right):
            return False
        n_shared = np.count_nonzero(
            right.take(right.searchsorted(left), mode="clip") == left
        )
        return 100 * n_shared >= self.percent * (len(left) + len(right) - n_shared)

    def candidates(self, rows: DataFrame, other_doc: Column) -> DataFrame:
        """Build candidate pairs (`a`, `b`, `weight`) from each row and the `other_doc` struct.

        Both must have `doc_id` and `size`. Pairs whose sizes alone rule out a match are dropped.
        The weight is the sum of the two sizes.
        """
        ids = (col("doc_id"), other_doc["doc_id"])
        sizes = (col("size"), other_doc["size"])
        passes_size_filter = 100 * least(*sizes) >= self.percent * greatest(*sizes)
        return rows.filter(passes_size_filter & (ids[0] != ids[1])).select(
            least(*ids).alias("a"),
            greatest(*ids).alias("b"),
            (sizes[0] + sizes[1]).alias("weight"),
        )


def confirm(
    candidates: DataFrame,
    texts: DataFrame,
    similarity: SimilaritySettings,
    materialize: MaterializeFn,
) -> DataFrame:
    """Materialize and return the pairs (`a`, `b`) whose `texts` meet the similarity threshold.

    Pairs are bucketed into tiles of bounded weight by hashing both document ids. Each text is
    shuffled to a tile only once, regardless of how many of its pairs are in that tile. Tiles that
    are skewed because one text appears in many pairs are salted.
    """
    pairs = materialize(candidates.distinct())
    n_pairs, total_weight = pairs.agg(count("*"), F.sum("weight")).first()
    if not n_pairs:
        return pairs.select("a", "b")
    n_tiles = count_required_parts(total_weight, SHINGLES_PER_TILE)
    grid_size = isqrt(n_tiles - 1) + 1
    tile_row, tile_col = (pmod(xxhash64(id_col), lit(grid_size)) for id_col in "ab")
    pairs = pairs.select("a", "b", (tile_row * grid_size + tile_col).alias("tile"))
    n_salts = ceil(count("*") / (2 * n_pairs / n_tiles)).alias("n_salts")
    skewed_tiles = materialize(
        pairs.groupBy("tile").agg(n_salts).filter(col("n_salts") > 1)
    )
    salt = pmod(xxhash64("a", "b"), coalesce("n_salts", lit(1)))
    salted_tile = (col("tile") + grid_size**2 * salt).alias("tile")
    pairs = materialize(
        pairs.join(skewed_tiles, "tile", "left").select("a", "b", salted_tile)
    )
    tile_docs = pairs.select(
        "tile", explode(array("a", "b")).alias("doc_id")
    ).distinct()
    tile_docs = tile_docs.join(texts.select("doc_id", "text"), "doc_id")

    def filter_similar_pairs(tile_pairs: pa.Table, docs: pa.Table) -> pa.Table:
        sets_by_id: dict[int, list[np.ndarray]] = {}
        shingle_sets = similarity.shingle_sets(docs["text"].combine_chunks())
        for doc_id, shingles in zip(docs["doc_id"].to_pylist(), shingle_sets):
            sets_by_id.setdefault(doc_id, []).append(shingles)
        is_similar = [
            any(
                similarity.links(*set_pair)
                for set_pair in product(sets_by_id[a], sets_by_id[b])
            )
            for a, b in zip(tile_pairs["a"].to_pylist(), tile_pairs["b"].to_pylist())
        ]
        return tile_pairs.select(["a", "b"]).filter(is_similar)

    # The two sides of a cogroup must not share a column, so rename the grouping key on one side.
    tile_docs = tile_docs.withColumnRenamed("tile", "of_tile")
    pairs_by_tile = spread(pairs, "tile").groupBy("tile")
    cogrouped = pairs_by_tile.cogroup(spread(tile_docs, "of_tile").groupBy("of_tile"))
    return materialize(cogrouped.applyInArrow(filter_similar_pairs, "a long, b long"))
