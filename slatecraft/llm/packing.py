"""Pack documents into fixed-length sequences using best-fit decreasing on a length histogram.

The plan is built from chunk counts per length, so its size depends on the capacity rather than
the corpus size. Each chunk is then assigned a slot by its rank among chunks of the same length.
"""

from bisect import bisect_left, insort
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    concat,
    floor,
    lit,
    monotonically_increasing_id,
    row_number,
    sort_array,
    spark_partition_id,
    struct,
    when,
)

from slatecraft.llm.batches import to_binary_array, lengths_to_offsets, iter_slices
from slatecraft.llm.chunks import BYTES_PER_BATCH
from slatecraft.llm.text import as_text
from slatecraft.llm.tokenizing import encode_documents, load_tokenizer
from slatecraft.sources.scratch import materialize

CAPACITY = 4096
MAX_BROADCAST_RUNS = 500_000


class SlotRun(NamedTuple):
    """Slots for a rank range of equal-length chunks, spread evenly over consecutive sequences."""

    length: int
    first_rank: int
    n_pieces: int
    first_sequence: int
    per_sequence: int
    first_offset: int


def split_into_chunks(
    docs: DataFrame, tokenizer_path: str, end_id: int, capacity: int = CAPACITY
) -> DataFrame:
    """Tokenize each text, append `end_id`, and split it into chunks of up to `capacity` tokens.

    Each output row has `doc_id`, `piece` (zero-based chunk index), `start` (token offset in the
    document), `length` and `ids` (little-endian uint32). A null or empty text yields one chunk
    containing only `end_id`. Duplicate rows and rows with null ids are chunked independently.
    Other columns are ignored.
    """
    encoder = load_tokenizer(docs.sparkSession, tokenizer_path)

    def chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sub_batches = (
            batch[span]
            for batch in batches
            for span in iter_slices(batch["text"], BYTES_PER_BATCH)
        )
        for rows in sub_batches:
            ids, offsets = encode_documents(encoder.get(), rows["text"], end_id)
            n_chunks = -(-np.diff(offsets) // capacity)
            row_indices = np.repeat(np.arange(len(rows)), n_chunks)
            chunk_indices = (
                np.arange(len(row_indices)) - lengths_to_offsets(n_chunks)[row_indices]
            )
            bounds = np.append(
                offsets[row_indices] + chunk_indices * capacity, len(ids)
            )
            yield pa.record_batch(
                {
                    "doc_id": rows["doc_id"].take(row_indices),
                    "piece": chunk_indices.astype(np.int32),
                    "start": chunk_indices * capacity,
                    "length": np.diff(bounds),
                    "ids": to_binary_array(ids, bounds).cast(pa.binary()),
                }
            )

    texts = docs.select(col("doc_id").cast("long"), as_text("text").alias("text"))
    return texts.mapInArrow(
        chunk_batches, "doc_id long, piece int, start long, length long, ids binary"
    )


def plan_best_fit(histogram: Mapping[int, int], capacity: int) -> list[SlotRun]:
    """Assign chunks in descending length order, each to the fullest sequence it fits in.

    Consecutive sequences with the same layout form a group (free space, first sequence, count),
    which is filled in a single step. Each distinct length adds at most three groups.
    """
    groups: list[tuple[int, int, int]] = [(capacity, 0, sum(histogram.values()))]
    plan = []
    for length in sorted(histogram, reverse=True):
        rank = 0
        while n_remaining := histogram[length] - rank:
            free, first, count = groups.pop(bisect_left(groups, (length,)))
            # The best fit for one chunk remains the best for the next, as long as it fits.
            per_seq = min(free // length, n_remaining)
            n_filled = min(count, n_remaining // per_seq)
            plan.append(
                SlotRun(
                    length, rank, n_filled * per_seq, first, per_seq, capacity - free
                )
            )
            rank += n_filled * per_seq
            insort(groups, (free - per_seq * length, first, n_filled))
            if n_filled < count:
                insort(groups, (free, first + n_filled, count - n_filled))
    return plan


def pack_chunks(chunks: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Pack rows by `length`, adding a `sequence_id` and an `offset`, both zero-based and gapless.

    Every row gets its own slot, including duplicates. Rows of equal length are assigned in input
    partition order, which is stable across retries. Existing `sequence_id` and `offset` columns
    are overwritten, and empty input gives empty output. Raises `ValueError` if any length is null
    or outside the range 1 to `capacity`.
    """
    partition_id = spark_partition_id().alias("lane")
    row_id = monotonically_increasing_id().alias("place")
    staged = materialize(
        chunks.select("length", partition_id, row_id, struct("*").alias("row"))
    )
    counts = materialize(staged.groupBy("length", "lane").count())
    valid_length = when(col("length").between(1, capacity), col("length"))
    histogram = dict(counts.groupBy(valid_length).agg(F.sum("count")).collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have no length from 1 to {capacity}"
        )

    # Rank chunks within each input partition (`lane`) and add the counts from earlier partitions,
    # so a skewed length is not ranked by a single task. The partition count grows with the corpus,
    # so the offsets are never broadcast; the join and the ranking window share one shuffle.
    offset_window = Window.partitionBy("length").orderBy("lane")
    offsets = counts.withColumn(
        "before", F.sum("count").over(offset_window) - col("count")
    )
    local_rank = row_number().over(
        Window.partitionBy("length", "lane").orderBy("place")
    )
    rank = col("before") + local_rank - 1
    ranked = staged.join(offsets.hint("shuffle_hash"), ["length", "lane"]).withColumn(
        "rank", rank
    )

    runs = np.array(plan_best_fit(histogram, capacity), np.int64).reshape(
        -1, len(SlotRun._fields)
    )
    plan = chunks.sparkSession.createDataFrame(
        pa.table(list(runs.T.copy()), SlotRun._fields)
    )
    slot = col("rank") - col("first_rank")
    joined = ranked.join(
        broadcast(plan) if len(runs) <= MAX_BROADCAST_RUNS else plan, "length"
    )
    sequence_id = col("first_sequence") + floor(slot / col("per_sequence"))
    offset = col("first_offset") + slot % col("per_sequence") * col("length")
    row = col("row").withField("sequence_id", sequence_id).withField("offset", offset)
    in_run = slot.between(0, col("n_pieces") - 1)
    return joined.filter(in_run).select(row.alias("row")).select("row.*")


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per `sequence_id` with its `ids` and its chunks' `doc_ids` and `offsets`."""
    chunks = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    return packed.groupBy("sequence_id").agg(
        aggregate(chunks["ids"], lit(b""), lambda acc, ids: concat(acc, ids)).alias(
            "ids"
        ),
        chunks["doc_id"].alias("doc_ids"),
        chunks["offset"].alias("offsets"),
    )
