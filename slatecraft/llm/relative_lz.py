"""Word-level relative Lempel-Ziv factorization of texts against a block of reference documents."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from slatecraft.llm.batches import is_run_start
from slatecraft.llm.text import Words

FACTOR_COLUMNS = ("text_key", "start", "end", "source_doc_id", "source_start")

_INITIAL_STRIDE = 128


def factorize_block(rows: pa.Table, window: int) -> pa.Table:
    """Return the factors of at least `window` words that match references with smaller ids.

    Each input row is a document excerpt with `doc_id`, `text_key`, `start` (word offset in the
    document), `text` and `is_reference`. Only non-reference rows are factorized.
    """
    rows = rows.sort_by(
        [(name, "ascending") for name in ("doc_id", "text_key", "start")]
    )
    words = Words(rows["text"].combine_chunks())
    row_indices = words.owners()
    doc_ids = rows["doc_id"].to_numpy()
    is_reference = rows["is_reference"].to_numpy()
    parser = _RelativeLzParser(
        words, doc_ids[row_indices], is_reference[row_indices], window
    )
    pos, length, source = np.array(list(parser.factors()), np.int64).reshape(-1, 3).T
    doc_offsets = rows["start"].to_numpy() - words.offsets[:-1]
    start = pos + doc_offsets[row_indices[pos]]
    source_columns = (
        doc_ids[row_indices[source]],
        source + doc_offsets[row_indices[source]],
    )
    columns = [
        rows["text_key"].take(row_indices[pos]),
        start,
        start + length,
        *source_columns,
    ]
    return pa.table(columns, FACTOR_COLUMNS)


class _RelativeLzParser:
    """Indexes the references by window hash and parses the remaining text against them.

    The index stores the first position of each window in each reference, sorted by hash and id.
    """

    def __init__(
        self, words: Words, doc_ids: np.ndarray, is_reference: np.ndarray, window: int
    ):
        self._window, self._doc_ids = window, doc_ids
        self._codes = words.codes()
        self._room = words.room()
        self._hashes = words.window_hashes(window)
        positions = np.flatnonzero(is_reference & (self._room >= window))
        positions = positions[np.argsort(self._hashes[positions], kind="stable")]
        self._places = positions[
            is_run_start(self._hashes[positions], doc_ids[positions])
        ]
        self._index = self._hashes[self._places]
        self._to_parse = np.flatnonzero(~is_reference & (self._room >= window))

    def factors(self) -> Iterator[tuple[int, int, int]]:
        """Yield (position, length, source) for each factor of at least one window, left to right.

        Greedy parsing alone would miss a repeated window that starts in one factor and extends
        past its end, so the last window crossing each boundary starts the next factor.
        """
        starts, cursor = self._possible_starts(), 0
        while cursor < len(starts):
            pos = starts[cursor]
            length, source = self._longest_match(pos)
            yield pos, length, source
            cursor = starts.searchsorted(pos + length, "right") - 1
            if starts[cursor] + self._window <= pos + length:
                cursor += 1

    def _possible_starts(self) -> np.ndarray:
        """Return the positions whose window exactly matches one in an earlier reference."""
        if not len(self._index):
            return self._places
        positions = self._to_parse
        earliest = self._places.take(
            self._index.searchsorted(self._hashes[positions]), mode="clip"
        )
        is_match = self._doc_ids[earliest] < self._doc_ids[positions]
        for offset in range(self._window):
            is_match &= (
                self._codes[earliest + offset] == self._codes[positions + offset]
            )
        return positions[is_match]

    def _longest_match(self, pos: int) -> tuple[int, int]:
        """Find the longest match in earlier references, doubling the stride on each iteration."""
        low, high = (
            self._index.searchsorted(self._hashes[pos], side)
            for side in ("left", "right")
        )
        sources = self._places[low:high]
        sources = sources[self._doc_ids[sources] < self._doc_ids[pos]]
        length, stride = 0, _INITIAL_STRIDE
        while True:
            offsets = np.arange(length, min(length + stride, self._room[pos]))
            ref_codes = self._codes.take(sources[:, None] + offsets, mode="clip")
            is_match = (ref_codes == self._codes[pos + offsets]) & (
                offsets < self._room[sources, None]
            )
            extensions = np.logical_and.accumulate(is_match, axis=1).sum(axis=1)
            max_extension = extensions.max()
            sources = sources[extensions == max_extension]
            length = length + max_extension
            if max_extension < stride:
                return length, sources[0]
            stride *= 2
