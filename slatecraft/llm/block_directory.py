"""Find the candidate references to parse each document segment against.

Parsing every document against every reference block would take quadratic time, and a block that
shares no window with a document cannot produce a long factor. Instead, windows are grouped by hash
once, and each document *segment* (the `stretch` column) is matched to segments of earlier
documents that share a hash with it.

Segments are matched to the nearest such document rather than the first. This detects duplicates
equally well and ensures that at most two documents look up a given window in any one reference,
however common the window is. Duplicates within a batch are resolved before the shuffle.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from slatecraft.llm.batches import (
    to_binary_array,
    is_run_start,
    get_string_buffers,
    find_run_starts,
    iter_slices,
)
from slatecraft.llm.text import Words, splitmix64
from slatecraft.llm.workspace import group_round_robin

WORDS_PER_SEGMENT = 64

_LOCATION_FIELDS = [("doc_id", "<i8"), ("stretch", "<i4")]
_ENTRY_DTYPE = np.dtype([("hash", "<i8"), *_LOCATION_FIELDS])
_CANDIDATE_DTYPE = np.dtype(
    [*_LOCATION_FIELDS, ("source", "<i8"), ("source_stretch", "<i4")]
)


def find_candidate_matches(docs: DataFrame, window: int, n_buckets: int) -> DataFrame:
    """Return candidates (`doc_id`, `stretch`, `source`, `source_stretch`) for non-null rows.

    If a window starts in a segment and also occurs in a document with a smaller id, it starts in
    one of that segment's sources. The result may contain duplicates.
    """

    def map_to_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in iter_slices(batch["text"]):
                candidates, entries = _resolve_entries(
                    _entries(batch[row_slice], window)
                )
                # Entries are sorted by hash, so each equal-width hash bucket is a contiguous run.
                yield _pack_records(
                    entries, ((entries["hash"] >> 32) + 2**31) * n_buckets >> 32, False
                )
                arbitrary_bucket = (
                    splitmix64(candidates["doc_id"][:1]) % n_buckets
                ).astype(np.int64)
                yield _pack_records(
                    candidates, arbitrary_bucket.repeat(len(candidates)), True
                )

    def reduce_bucket(bucket: pa.Table) -> pa.Table:
        resolved, _ = _resolve_entries(
            _unpack_records(bucket.filter(pc.invert(bucket["settled"])), _ENTRY_DTYPE)
        )
        candidates = np.concatenate(
            [
                resolved,
                _unpack_records(bucket.filter(bucket["settled"]), _CANDIDATE_DTYPE),
            ]
        )
        return pa.table(
            {name: candidates[name].copy() for name in _CANDIDATE_DTYPE.names}
        )

    packed = docs.mapInArrow(
        map_to_buckets, "bucket int, settled boolean, records binary"
    )
    schema = "doc_id long, stretch int, source long, source_stretch int"
    return group_round_robin(packed, "bucket").applyInArrow(reduce_bucket, schema)


def _entries(docs: pa.RecordBatch, window: int) -> np.ndarray:
    words = Words(docs["text"])
    window_starts = np.flatnonzero(words.room() >= window)
    doc_indices = words.owners()[window_starts]
    entries = np.empty(len(window_starts), _ENTRY_DTYPE)
    entries["hash"] = words.window_hashes(window)[window_starts].view(np.int64)
    entries["doc_id"] = docs["doc_id"].to_numpy()[doc_indices]
    entries["stretch"] = (
        window_starts - words.offsets[doc_indices]
    ) // WORDS_PER_SEGMENT
    return entries


def _resolve_entries(entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Match each entry to one with the same hash and a smaller document id, where one exists.

    Return the candidate matches and the unresolved entries, the latter sorted by hash.
    """
    entries = entries.take(np.argsort(entries["hash"]))
    is_hash_start = is_run_start(entries["hash"])
    is_unresolved = is_hash_start & np.roll(is_hash_start, -1)
    duplicate_indices = np.flatnonzero(~is_unresolved)
    entries[duplicate_indices] = duplicates = _sort_records(
        entries.take(duplicate_indices)
    )

    is_doc_start = is_run_start(duplicates["hash"], duplicates["doc_id"])
    doc_starts = np.flatnonzero(is_doc_start)[np.cumsum(is_doc_start) - 1]
    is_earliest = is_hash_start[duplicate_indices[doc_starts]]
    is_unresolved[duplicate_indices] = is_earliest & _is_first_occurrence(duplicates)
    targets = duplicates.compress(~is_earliest)
    sources = duplicates.take(doc_starts[~is_earliest] - 1)
    candidates = np.empty(len(targets), _CANDIDATE_DTYPE)
    candidates["doc_id"], candidates["stretch"] = targets["doc_id"], targets["stretch"]
    candidates["source"], candidates["source_stretch"] = (
        sources["doc_id"],
        sources["stretch"],
    )
    candidates = _sort_records(candidates)
    return candidates.compress(_is_first_occurrence(candidates)), entries.compress(
        is_unresolved
    )


def _sort_records(records: np.ndarray) -> np.ndarray:
    return records.take(
        np.lexsort([records[name] for name in reversed(records.dtype.names)])
    )


def _is_first_occurrence(sorted_records: np.ndarray) -> np.ndarray:
    return is_run_start(*(sorted_records[name] for name in sorted_records.dtype.names))


def _iter_byte_planes(offsets: np.ndarray, width: int) -> Iterator[np.ndarray]:
    """For each byte position, yield that byte's index in the packed buffer for every record.

    A packed run stores all first bytes, then all second bytes, and so on. This makes the high
    bytes of document ids and segment indices contiguous, so they compress well in the shuffle.
    """
    lengths = np.diff(offsets)
    indices = np.repeat(offsets[:-1] * (width - 1), lengths) + np.arange(offsets[-1])
    strides = np.repeat(lengths, lengths)
    for _ in range(width):
        yield indices
        indices += strides


def _pack_records(
    records: np.ndarray, buckets: np.ndarray, is_resolved: bool
) -> pa.RecordBatch:
    """Serialize each run of records with the same bucket into a single row."""
    run_starts = find_run_starts(buckets)
    offsets = np.append(run_starts, len(records))
    data = np.empty(records.nbytes, np.uint8)
    for byte, indices in enumerate(_iter_byte_planes(offsets, records.itemsize)):
        data[indices] = records.view(np.uint8)[byte :: records.itemsize]
    packed = to_binary_array(data, offsets * records.itemsize).cast(pa.binary())
    columns = [
        buckets[run_starts].astype(np.int32),
        np.full(len(run_starts), is_resolved),
        packed,
    ]
    return pa.record_batch(columns, ["bucket", "settled", "records"])


def _unpack_records(table: pa.Table, dtype: np.dtype) -> np.ndarray:
    data, byte_offsets = get_string_buffers(table["records"].combine_chunks())
    records = np.empty(len(data), np.uint8)
    for byte, indices in enumerate(
        _iter_byte_planes(byte_offsets // dtype.itemsize, dtype.itemsize)
    ):
        records[byte :: dtype.itemsize] = data.take(indices)
    return records.view(dtype)
