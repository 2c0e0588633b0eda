"""Approximate top-k dot-product recommendations using adaptive cluster probing.

Each task clusters its block of items. For a given user, a cluster's logits are distributed around
the centroid's logit, with a standard deviation estimated from the cluster's spread. This gives the
expected number of items per cluster that exceed the user's current k-th best logit. Clusters are
probed in priority order until the expected number of misses is low enough. Logits are exact, and
no pair is scored twice.
"""

import math
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from slatecraft.models.arrow import to_matrix
from slatecraft.models.model import Model
from slatecraft.models.recommend import (
    LIST_LENGTH,
    RANKED_ARROW_SCHEMA,
    find_top_k_items,
)
from slatecraft.models.scorers import DotProductScorer

MISS_RATE = 0.04

_CLUSTERS_PER_ROOT = 2
_CLUSTERING_PASSES = 6
# With this slope, the logistic function approximates the normal CDF but has heavier tails.
_LOGISTIC_SLOPE = 1.9


def approximate_top_k_items(
    model: Model, k: int = LIST_LENGTH, miss_rate: float = MISS_RATE, seed: int = 0
) -> DataFrame:
    """Approximate `find_top_k_items`; about `miss_rate` of rows may be outside the true top `k`.

    Poorly clustered vectors require probing more clusters, in the worst case all of them.
    """
    if not isinstance(model.scorer, DotProductScorer):
        raise ValueError("only a dot-product model can be searched by clusters")
    rank_fn = partial(
        _rank_block, width=model.width, k=k, miss_rate=miss_rate, seed=seed
    )
    return find_top_k_items(model, k, rank=rank_fn)


class ClusterIndex:
    """A k-means index over item vectors. `n_scored` counts the pairs scored by `top`."""

    def __init__(self, items: np.ndarray, seed: int = 0):
        n_clusters = min(len(items), _CLUSTERS_PER_ROOT * math.isqrt(len(items)))
        centroids = np.random.default_rng(seed).choice(items, n_clusters, replace=False)
        for _ in range(_CLUSTERING_PASSES):
            labels = np.argmax(
                items @ centroids.T - np.square(centroids).sum(axis=1) / 2, axis=1
            )
            members = [
                np.flatnonzero(labels == cluster) for cluster in np.unique(labels)
            ]
            centroids = np.array([items[rows].mean(axis=0) for rows in members])
        residuals = [
            items[rows] - centroid for rows, centroid in zip(members, centroids)
        ]
        scatter = sum(residual.T @ residual for residual in residuals)
        self._items = items
        self._members = members
        self.centres = centroids
        self._sizes = np.array([len(rows) for rows in members])
        self._radii = np.sqrt(
            [np.square(residual).sum(axis=1).mean() for residual in residuals]
        )
        self._shape = scatter / (np.trace(scatter) or 1)
        self.n_scored = 0

    def top(
        self, users: np.ndarray, k: int, miss_rate: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return row indices and logits of each user's approximate top `k` items, best first."""
        k = min(k, len(self._items))
        rows = np.zeros((len(users), k), int)
        logits = np.full((len(users), k), -np.inf)
        means = users @ self.centres.T
        user_scales = np.sqrt(np.abs(np.einsum("ui,ui->u", users @ self._shape, users)))
        stddevs = np.outer(user_scales, self._radii) + np.finfo(np.float32).tiny
        is_unprobed = np.ones(means.shape, bool)
        n_probes = 1
        priority = means + stddevs
        active_users = np.arange(len(users))
        while len(active_users):
            probe_mask = np.zeros(priority.shape, bool)
            np.put_along_axis(
                probe_mask, np.argsort(-priority, axis=1)[:, :n_probes], True, axis=1
            )
            probe_mask &= is_unprobed[active_users]
            is_unprobed[active_users] &= ~probe_mask
            for cluster in np.flatnonzero(probe_mask.any(axis=0)):
                self._score(
                    cluster, active_users[probe_mask[:, cluster]], users, rows, logits
                )

            kth = logits[active_users].min(axis=1, keepdims=True)
            z_scores = (means[active_users] - kth) / stddevs[active_users]
            tail_probs = (1 + np.tanh(_LOGISTIC_SLOPE / 2 * z_scores)) / 2
            expected_misses = self._sizes * tail_probs * is_unprobed[active_users]
            priority = np.where(
                np.isinf(kth),
                means[active_users] + stddevs[active_users],
                expected_misses,
            )
            priority[~is_unprobed[active_users]] = -np.inf
            needs_probe = (expected_misses.sum(axis=1) > miss_rate * k) | np.isinf(
                kth[:, 0]
            )
            needs_probe &= is_unprobed[active_users].any(axis=1)
            priority = priority[needs_probe]
            active_users = active_users[needs_probe]
            n_probes += 1 + n_probes // 4
        order = np.lexsort([rows, -logits])
        return np.take_along_axis(rows, order, axis=1), np.take_along_axis(
            logits, order, axis=1
        )

    def _score(
        self,
        cluster: int,
        user_idx: np.ndarray,
        users: np.ndarray,
        rows: np.ndarray,
        logits: np.ndarray,
    ) -> None:
        """Score a cluster's items for the selected users and update their top k in place."""
        members, k = self._members[cluster], rows.shape[1]
        all_logits = np.hstack(
            [logits[user_idx], users[user_idx] @ self._items[members].T]
        )
        all_rows = np.hstack(
            [rows[user_idx], np.broadcast_to(members, (len(user_idx), len(members)))]
        )
        top_idx = np.argpartition(all_logits, -k, axis=1)[:, -k:]
        rows[user_idx] = np.take_along_axis(all_rows, top_idx, axis=1)
        logits[user_idx] = np.take_along_axis(all_logits, top_idx, axis=1)
        self.n_scored += len(user_idx) * len(members)


def _rank_block(
    batches: Iterable[pa.RecordBatch],
    block: pa.Table,
    width: int,
    k: int,
    miss_rate: float,
    seed: int,
) -> Iterator[pa.RecordBatch]:
    if not block.num_rows:
        return
    block = block.sort_by("item")
    item_ids = block["item"].to_numpy()
    index = ClusterIndex(to_matrix(block["vec"], width), seed)
    for batch in batches:
        rows, logits = index.top(to_matrix(batch["vec"], width), k, miss_rate)
        user_idx, ranks = np.indices(rows.shape).reshape(2, -1)
        ranked = [
            batch["user"].take(user_idx),
            ranks + 1,
            item_ids[rows.ravel()],
            logits.ravel(),
        ]
        yield pa.record_batch(ranked, schema=RANKED_ARROW_SCHEMA)
