"""Cross-document substring deduplication using relative Lempel-Ziv parsing.

The corpus serves as its own reference and is hash-partitioned by id into blocks of bounded size.
A block directory routes each document segment to the blocks that may contain a match, where it
is parsed greedily against documents with smaller ids. The long factors are the duplicate spans.
Only reference segments with a candidate match are shuffled to their block.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    lit,
    octet_length,
    pmod,
    sort_array,
    stack,
    struct,
    when,
    xxhash64,
)

from slatecraft.llm.batches import (
    to_binary_array,
    make_arrow_udf,
    lengths_to_offsets,
    find_run_starts,
    iter_slices,
)
from slatecraft.llm.block_directory import WORDS_PER_SEGMENT, find_candidate_matches
from slatecraft.llm.relative_lz import FACTOR_COLUMNS, factorize_block
from slatecraft.llm.text import Words, as_text, text_key
from slatecraft.llm.workspace import group_round_robin, count_required_parts, workspace
from slatecraft.sources.scratch import materialize

WINDOW = 13
BLOCK_BYTES = 4 * 2**20

_EXCERPTS_SCHEMA = "block int, is_reference boolean, doc_id long, text_key string, start long, text string"
_FACTORS_SCHEMA = (
    "text_key string, start long, end long, source_doc_id long, source_start long"
)


def remove_repeated_passages(
    docs: DataFrame, window: int = WINDOW, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Remove from `text` every `window`-word sequence found in a document with a smaller id.

    Words are compared without normalization against the original input, not the deduplicated
    output. Whitespace following a removed passage is also removed; all other text is preserved.
    Adds `n_words` (before removal), `n_removed` and `spans`. Each span holds the `start` and `end`
    word offsets of a duplicate, and the `source_doc_id` and `source_start` of an earlier
    occurrence. Spans may overlap. If a passage has several sources, any one may be reported.

    Texts are searched in full regardless of length. Null texts, texts shorter than the window and
    repeats within a single text are left unchanged. Rows with the same id are not deduplicated
    against each other, and all are returned. Rows with a null id are neither modified nor used as
    sources. Empty input yields empty output. The added columns overwrite input columns of the
    same name.
    """
    if window < 1:
        raise ValueError("window must be 1 at least")
    spans_by_key = _hint_shuffle_hash(_find_spans(docs, window, block_bytes))
    keyed_docs = docs.withColumn("spans", text_key())
    joined = keyed_docs.join(
        spans_by_key, keyed_docs["spans"] == spans_by_key["text_key"], "left"
    )
    with_spans = joined.drop(keyed_docs["spans"], spans_by_key["text_key"])

    remove_spans_udf = make_arrow_udf(
        _remove_spans, "text string, n_words long, n_removed long"
    )
    result = col("n_words")
    return with_spans.withColumn(
        "n_words", remove_spans_udf(as_text("text"), "spans")
    ).withColumns(
        {
            "text": when(col("text").isNotNull(), result["text"]),
            "n_words": result["n_words"],
            "n_removed": result["n_removed"],
            "spans": coalesce("spans", array()),
        }
    )


def _find_spans(docs: DataFrame, window: int, block_bytes: int) -> DataFrame:
    """Return the sorted duplicate `spans` for each `text_key` that has at least one."""
    docs = docs.select(
        col("doc_id").cast("long"), as_text("text").alias("text")
    ).dropna()
    with workspace(docs.sparkSession) as materialize_temp:
        n_blocks = count_required_parts(
            docs.agg(F.sum(octet_length("text"))).first()[0], block_bytes
        )
        candidates = find_candidate_matches(docs, window, n_blocks).distinct()
        block = pmod(xxhash64("source"), lit(n_blocks)).cast("int").alias("block")
        match_sides = stack(
            lit(2),
            "doc_id",
            lit(False),
            "stretch",
            "source",
            lit(True),
            "source_stretch",
        )
        segments = candidates.select(
            block, match_sides.alias("doc_id", "is_reference", "stretch")
        )
        segment_list = sort_array(
            collect_set(struct("block", "is_reference", "stretch"))
        )
        doc_segments = materialize_temp(
            segments.groupBy("doc_id").agg(segment_list.alias("stretches"))
        )

        candidate_docs = docs.join(
            _hint_shuffle_hash(doc_segments), "doc_id"
        ).withColumn("text_key", text_key())
        excerpts = candidate_docs.mapInArrow(
            partial(_extract_excerpts, window=window), _EXCERPTS_SCHEMA
        )
        blocks = group_round_robin(excerpts, "block")
        factors = blocks.applyInArrow(
            lambda rows: factorize_block(rows, window), _FACTORS_SCHEMA
        )
        spans = sort_array(collect_set(struct(*FACTOR_COLUMNS[1:])))
        return materialize(factors.groupBy("text_key").agg(spans.alias("spans")))


def _hint_shuffle_hash(df: DataFrame) -> DataFrame:
    """Request a shuffle hash join for a DataFrame of per-document arrays.

    The arrays are far larger in memory than on disk, which makes a broadcast unsafe. A hash join
    also avoids sorting the texts.
    """
    return df.hint("shuffle_hash")


def _iter_deduplicated_slices(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Deduplicate each batch by `text_key` and yield it in slices.

    Excerpts from duplicate rows would otherwise all be sent to the same block.
    """
    for batch in batches:
        deduplicated = batch.take(
            pc.index_in(pc.unique(batch["text_key"]), batch["text_key"])
        )
        yield from (
            deduplicated[row_slice] for row_slice in iter_slices(deduplicated["text"])
        )


def _extract_excerpts(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    """Extract the text of each run of consecutive segments routed to the same block.

    Each excerpt is extended to include the whole of its last window.
    """
    for docs in _iter_deduplicated_slices(batches):
        words = Words(docs["text"])
        doc_indices = pc.list_parent_indices(docs["stretches"]).to_numpy()
        blocks, is_reference, segments = map(
            np.array, docs["stretches"].flatten().flatten()
        )
        run_starts = find_run_starts(
            doc_indices, blocks, is_reference, segments - np.arange(len(segments))
        )
        n_windows = np.diff(run_starts, append=len(segments)) * WORDS_PER_SEGMENT
        doc_indices = doc_indices[run_starts]
        starts_in_doc = segments[run_starts].astype(np.int64) * WORDS_PER_SEGMENT
        starts = words.offsets[doc_indices] + starts_in_doc
        ends = np.minimum(
            starts + n_windows + window - 1, words.offsets[doc_indices + 1]
        )
        byte_ranges = zip(words.starts[starts], words.ends[ends - 1])
        yield pa.record_batch(
            {
                "block": blocks[run_starts],
                "is_reference": is_reference[run_starts],
                "doc_id": docs["doc_id"].take(doc_indices),
                "text_key": docs["text_key"].take(doc_indices),
                "start": starts_in_doc,
                "text": pa.array(
                    [words.data[i:j].tobytes() for i, j in byte_ranges], pa.string()
                ),
            }
        )


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    words = Words(texts)
    base_offsets = words.offsets[pc.list_parent_indices(spans).to_numpy()]
    coverage_deltas = np.zeros(len(words.starts) + 1, np.int64)
    for boundary, delta in (("start", 1), ("end", -1)):
        np.add.at(
            coverage_deltas,
            base_offsets + spans.flatten().field(boundary).to_numpy(),
            delta,
        )
    is_removed = np.cumsum(coverage_deltas[:-1]) > 0

    # Remove each word with its trailing whitespace, up to the next word or the end of its text.
    removed_indices = np.flatnonzero(is_removed)
    next_starts = np.append(words.starts, len(words.data))[removed_indices + 1]
    text_ends = words.byte_offsets[words.owners()[removed_indices] + 1]
    starts = words.starts[removed_indices]
    ends = np.minimum(next_starts, text_ends)
    lengths = np.diff(
        np.column_stack([starts, ends]).ravel(), prepend=0, append=len(words.data)
    )
    keep_mask = np.repeat(np.arange(len(lengths)) % 2 == 0, lengths)
    n_removed_before = removed_indices.searchsorted(words.offsets)
    offsets = words.byte_offsets - lengths_to_offsets(ends - starts)[n_removed_before]
    cleaned_texts = to_binary_array(words.data[keep_mask], offsets).cast(pa.string())
    fields = [cleaned_texts, np.diff(words.offsets), np.diff(n_removed_before)]
    return pa.StructArray.from_arrays(fields, ["text", "n_words", "n_removed"])
