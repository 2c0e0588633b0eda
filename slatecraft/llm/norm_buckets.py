"""Task-local top-k inner product search using norm buckets (Teflioudi et al., 2015).

Buckets are scanned in descending norm order. A query's *threshold* is its k-th best score so far.
Dividing it by the query norm and the bucket's maximum norm gives the *local threshold*, the
minimum cosine similarity a vector in that bucket needs. Above 1, the query terminates early. If it
is high, coordinate-based pruning eliminates most of the bucket; otherwise only norm-based pruning
is worthwhile. The remaining candidates are verified with exact inner products.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from slatecraft.llm.batches import iter_runs

NO_THRESHOLD = -(2**63)
BUCKET_SIZE = 512
LENGTH_RATIO = 0.9
N_FOCUS_COORDINATES = 8

# Upper bounds are padded by this fraction of the norm product, well above any rounding error.
_BOUND_TOLERANCE = 1e-6
# Above this fraction of unpruned pairs, a dense matrix product is faster than gathering them.
_DENSITY_THRESHOLD = 0.02


class Vectors(NamedTuple):
    """Integer vectors stored as matrix rows, with their ids and L2 norms (`lengths`)."""

    ids: np.ndarray
    matrix: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, ids: np.ndarray, matrix: np.ndarray) -> "Vectors":
        """Create an instance from a matrix, computing the norm of each row."""
        return cls(ids, matrix, np.linalg.norm(matrix, axis=1))

    def take(self, rows) -> "Vectors":
        """Return the vectors at the given row indices."""
        return Vectors(*(values[rows] for values in self))

    def directions(self) -> np.ndarray:
        """Return the vectors normalized to unit length. Zero vectors stay zero."""
        return self.matrix / np.maximum(self.lengths, 1)[:, None]


class BucketSearch:
    """Tracks the top `k` matches for a block of queries, ignoring scores below `min_scores`."""

    def __init__(self, queries: Vectors, min_scores: np.ndarray, k: int):
        self._queries = queries
        self._thresholds = min_scores.copy()
        self._k = k
        directions = queries.directions()
        self._focus = np.argsort(-np.abs(directions), axis=1)[:, :N_FOCUS_COORDINATES]
        self._on_focus = np.take_along_axis(directions, self._focus, axis=1)
        self._off_focus = _residual_norm(np.square(self._on_focus).sum(axis=1))
        self.rows = self.ids = self.scores = np.empty(0, np.int64)
        self.n_verified = 0

    def search(self, candidates: Vectors) -> None:
        """Search the candidates, updating results in `rows` (query indices), `ids` and `scores`."""
        for bucket in _bucket_by_norm(candidates):
            upper_bounds = self._queries.lengths * bucket.lengths[0]
            is_active = self._thresholds <= upper_bounds * (1 + _BOUND_TOLERANCE)
            if not is_active.any():
                break
            # Coordinate pruning only helps if the residual alone cannot meet the local threshold.
            use_coordinates = (
                self._thresholds / np.maximum(upper_bounds, 1) > self._off_focus
            )
            for rows, prune in (
                (
                    np.flatnonzero(is_active & use_coordinates),
                    self._prune_by_coordinates,
                ),
                (np.flatnonzero(is_active & ~use_coordinates), self._prune_by_length),
            ):
                if len(rows):
                    self._verify(rows, bucket, prune(rows, bucket))

    def _prune_by_length(
        self, rows: np.ndarray, bucket: Vectors, cosine_bounds=1.0
    ) -> np.ndarray:
        """Return a mask of pairs that could meet their thresholds, given cosine upper bounds."""
        norm_products = np.outer(self._queries.lengths[rows], bucket.lengths)
        return (
            norm_products * (cosine_bounds + _BOUND_TOLERANCE)
            >= self._thresholds[rows, None]
        )

    def _prune_by_coordinates(self, rows: np.ndarray, bucket: Vectors) -> np.ndarray:
        """Prune with cosine bounds from each query's largest coordinates and the residual norms."""
        by_coordinate = np.ascontiguousarray(bucket.directions().T)
        partial_dot = sum_sq = 0.0
        for coordinates, weights in zip(self._focus[rows].T, self._on_focus[rows].T):
            values = by_coordinate[coordinates]
            partial_dot = partial_dot + weights[:, None] * values
            sum_sq = sum_sq + values * values
        cosine_bounds = partial_dot + self._off_focus[rows, None] * _residual_norm(
            sum_sq
        )
        return self._prune_by_length(rows, bucket, cosine_bounds)

    def _verify(
        self, rows: np.ndarray, bucket: Vectors, is_candidate: np.ndarray
    ) -> None:
        queries = self._queries.take(rows)
        is_candidate &= queries.ids[:, None] != bucket.ids
        self.n_verified += np.count_nonzero(is_candidate)
        # float64 is faster than int64, and exact as long as no sum can exceed 2**53.
        dtype = (
            np.float64
            if queries.lengths.max() * bucket.lengths[0] < 2**52
            else np.int64
        )
        if is_candidate.mean() > _DENSITY_THRESHOLD:
            dots = (
                queries.matrix.astype(dtype) @ bucket.matrix.astype(dtype).T
            ).astype(np.int64)
            left, right = np.nonzero(
                is_candidate & (dots >= self._thresholds[rows, None])
            )
            scores = dots[left, right]
        else:
            left, right = np.nonzero(is_candidate)
            scores = np.einsum("ij,ij->i", queries.matrix[left], bucket.matrix[right])
        is_match = scores >= self._thresholds[rows[left]]
        self._merge(rows[left[is_match]], bucket.ids[right[is_match]], scores[is_match])

    def _merge(self, *matches: np.ndarray) -> None:
        rows, ids, scores = map(
            np.concatenate, zip((self.rows, self.ids, self.scores), matches)
        )
        order = np.lexsort((ids, -scores, rows))
        ranks = np.arange(len(order)) - rows[order].searchsorted(rows[order])
        top_k = order[ranks < self._k]
        kth = order[ranks == self._k - 1]
        self._thresholds[rows[kth]] = scores[kth]
        self.rows, self.ids, self.scores = rows[top_k], ids[top_k], scores[top_k]


def _bucket_by_norm(vectors: Vectors) -> Iterator[Vectors]:
    """Yield buckets whose norms are within a factor of `LENGTH_RATIO`, largest norms first."""
    vectors = vectors.take(np.argsort(-vectors.lengths))
    for band in iter_runs(
        np.log(np.maximum(vectors.lengths, 0.5)) // np.log(LENGTH_RATIO)
    ):
        for start in range(band.start, band.stop, BUCKET_SIZE):
            yield vectors.take(slice(start, min(start + BUCKET_SIZE, band.stop)))


def _residual_norm(sum_sq):
    """Return a unit vector's norm after excluding coordinates whose squares sum to `sum_sq`."""
    return np.sqrt(np.maximum(1 - sum_sq, 0))
