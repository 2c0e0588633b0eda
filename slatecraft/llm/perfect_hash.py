"""Minimal perfect hashing by hypergraph peeling (Botelho, Pagh and Ziviani, 2007).

Each key hashes to three cells. Each cell holds a 2-bit value, assigned so that the sum modulo 3
selects a cell unique to that key. A key's slot is the number of assigned cells before its own.
A lookup takes five reads, and storage is about four bits per key.
"""

from itertools import count
from typing import NamedTuple

import numpy as np

from slatecraft.llm.batches import lengths_to_offsets
from slatecraft.llm.text import splitmix64

_CELLS_PER_KEY = 1.3
_CELLS_PER_WORD = 32
_UNASSIGNED = 3
_LOW_BITS_MASK = 0x5555555555555555


class PerfectHash(NamedTuple):
    """Cells packed into 64-bit `words`, with `ranks` counting assigned cells before each word."""

    seed: int
    words: np.ndarray
    ranks: np.ndarray

    @classmethod
    def build(cls, keys: np.ndarray) -> "PerfectHash":
        """Build a hash function that maps n distinct integer keys one-to-one onto 0 to n - 1."""
        if len(np.unique(keys)) < len(keys):
            raise ValueError("keys must be distinct")
        n_words = int(len(keys) * _CELLS_PER_KEY) // _CELLS_PER_WORD + 2
        for seed in count():
            layers = _peel(_hash_to_cells(keys, seed, n_words))
            if layers is not None:
                break
        values = np.full(n_words * _CELLS_PER_WORD, _UNASSIGNED)
        for cells, pivot in reversed(layers):
            values[cells[np.arange(len(pivot)), pivot]] = (
                pivot - values[cells].sum(axis=1)
            ) % 3
        values = values.reshape(n_words, _CELLS_PER_WORD)
        words = np.bitwise_or.reduce(values << 2 * np.arange(_CELLS_PER_WORD), axis=1)
        ranks = lengths_to_offsets((values != _UNASSIGNED).sum(axis=1))[:-1]
        return cls(seed, words.astype("<u8"), ranks.astype("<u4"))

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Return the slot of each key. Unknown keys map to an arbitrary value from 0 to n."""
        word, offset = np.divmod(
            _hash_to_cells(keys, self.seed, len(self.words)), _CELLS_PER_WORD
        )
        shift = (2 * offset).astype(np.uint64)
        pivot = np.arange(len(keys)), (
            (self.words[word] >> shift & 3).sum(axis=1) % 3
        ).astype(int)
        lower_bits = self.words[word[pivot]] & ((1 << shift[pivot]) - 1)
        n_unassigned = np.bitwise_count(lower_bits & lower_bits >> 1 & _LOW_BITS_MASK)
        return self.ranks[word[pivot]] + offset[pivot] - n_unassigned


def _hash_to_cells(keys: np.ndarray, seed: int, n_words: int) -> np.ndarray:
    """Hash each key to one cell in each of the table's three segments."""
    segment_size = n_words * _CELLS_PER_WORD // 3
    cells = [
        splitmix64(keys, 3 * seed + i) % segment_size + i * segment_size
        for i in range(3)
    ]
    return np.column_stack(cells).astype(np.int64)


def _peel(cells: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]] | None:
    """Iteratively remove keys with a degree-1 cell. Return the layers, or None if keys remain."""
    layers = []
    while len(cells):
        is_degree_one = np.bincount(cells.ravel())[cells] == 1
        is_peelable = is_degree_one.any(axis=1)
        if not is_peelable.any():
            return None
        layers.append((cells[is_peelable], is_degree_one[is_peelable].argmax(axis=1)))
        cells = cells[~is_peelable]
    return layers
