"""Brute-force reference implementations of logic that is hard to express in SQL."""

import math
from collections import defaultdict
from statistics import mean

import numpy as np
import pyarrow.parquet as pq


def read_rows(folder: str, table: str) -> list[dict]:
    return pq.read_table(f"{folder}/{table}.parquet").to_pylist()


def read_vectors(folder: str, table: str) -> dict[int, np.ndarray]:
    return {
        key: np.array(vec)
        for key, vec in (row.values() for row in read_rows(folder, table))
    }


def sigmoid(logit):
    return 1 / (1 + np.exp(-logit))


def dot_logits(user: np.ndarray, items: np.ndarray) -> np.ndarray:
    return np.einsum("i,ri->r", user, items)


def load_network_scorer(folder: str):
    """Load the saved MLP as a function mapping a user vector and an item matrix to logits."""
    layers = defaultdict(list)
    for row in sorted(
        read_rows(folder, "mlp_weights"), key=lambda r: (r["layer"], r["unit"])
    ):
        layers[row["layer"]].append([*row["weights"], row["bias"]])
    matrices = [np.array(units) for units in layers.values()]

    def compute_logits(user: np.ndarray, items: np.ndarray) -> np.ndarray:
        activations = np.hstack([np.tile(user, (len(items), 1)), items])
        for matrix in matrices:
            pre_activations = (
                np.einsum("ri,ui->ru", activations, matrix[:, :-1]) + matrix[:, -1]
            )
            activations = pre_activations.clip(min=0)
        return pre_activations[:, 0]

    return compute_logits


def top_k_recommendations(
    users: dict, items: dict, logits_fn, k: int = 10, seen=()
) -> list[dict]:
    """Return each user's top `k` unseen items by scoring and sorting all items."""
    rows = []
    item_matrix = np.array(list(items.values()))
    for user, vec in users.items():
        ranked = sorted(zip(-logits_fn(vec, item_matrix), items))
        unseen = [
            (neg_logit, item) for neg_logit, item in ranked if (user, item) not in seen
        ]
        rows += [
            {
                "user_id": user,
                "rank": np.int32(rank),
                "series_id": item,
                "score": sigmoid(-neg_logit),
            }
            for rank, (neg_logit, item) in enumerate(unseen[:k], start=1)
        ]
    return rows


def auroc(rows: list[tuple[float, int]]) -> float:
    """Compute AUROC for one list of (score, target) over all positive-negative pairs."""
    pair_scores = [
        (a > b) + (a == b) / 2
        for a, target_a in rows
        if target_a
        for b, target_b in rows
        if not target_b
    ]
    return mean(pair_scores) if pair_scores else 0.0


def ndcg(rows: list[tuple[float, int]]) -> float:
    """Compute NDCG for one list of (score, target)."""
    ranked = sorted(rows, reverse=True)
    discounts = [1 / math.log2(position + 2) for position in range(len(rows))]
    gains = [
        mean(
            discount
            for discount, (other_score, _) in zip(discounts, ranked)
            if other_score == score
        )
        for score, target in rows
        if target
    ]
    return sum(gains) / sum(discounts[: len(gains)])


def mean_auroc(scored_rows) -> float:
    """Compute the mean AUROC over scored validation lists with at least one click."""
    lists = defaultdict(list)
    for row in scored_rows:
        lists[row.timestamp, row.user_idx].append((row.score, row.target))
    return mean(
        auroc(rows) for rows in lists.values() if any(target for _, target in rows)
    )
