"""The two ways to turn a user vector and an item vector into a logit, for use inside tasks.

Both offer the same two methods:
  pair_logits: row by row in double precision, adding up in the same order wherever a row lies in
    its batch, so that equal pairs get exactly equal logits.
  screen: for some items, a function from users to all their logits in single precision, which is
    much faster, and to a bound on how far each user's logits can be off.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np

# Items scored at a time for one user; chosen so that the activations stay in the CPU cache.
_ITEMS_PER_PASS = 480
# Pairs pass the network in blocks of one fixed shape, since a product's shape picks its routine.
_PAIRS_PER_BLOCK = 192
_MAX_PAIRS_IN_MEMORY = 16 * _PAIRS_PER_BLOCK

ApproxScoreFn = Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]]


def _rounding_error_bound(magnitude: np.ndarray, n_terms: int) -> np.ndarray:
    """The worst error of a single-precision sum of products whose sizes add up to `magnitude`.

    It is infinite if the sum may overflow, and allows for products too small to represent.
    """
    single = np.finfo(np.float32)
    return (n_terms + 4) * (np.float32(2 * magnitude) * (single.eps / 4) + single.tiny)


class DotProductScorer:
    """Matrix factorisation: the logit is the dot product."""

    def pair_logits(self, users: np.ndarray, items: np.ndarray) -> np.ndarray:
        return np.einsum("ri,ri->r", users, items)

    def screen(self, items: np.ndarray) -> ApproxScoreFn:
        columns = items.T.astype(np.float32)
        largest = np.abs(items).max(axis=0)
        return lambda users: (
            users.astype(np.float32) @ columns,
            _rounding_error_bound(np.abs(users) @ largest, len(largest)),
        )


@dataclass(frozen=True)
class Network:
    """Dense layers on the user vector followed by the item vector, all but the last rectified.

    `widths` runs from the input to the single output. `values` holds, layer by layer, the
    weights of each unit and then the biases.
    """

    widths: tuple[int, ...]
    values: np.ndarray

    @classmethod
    def from_layers(cls, layers: Sequence[tuple[np.ndarray, np.ndarray]]) -> "Network":
        """Build a network from (units by inputs) weight matrices and their biases."""
        shapes = [weights.shape[::-1] for weights, _ in layers]
        widths = (*(n_in for n_in, _ in shapes), 1)
        if not layers or shapes != list(pairwise(widths)):
            raise ValueError(f"layers of the shapes {shapes} do not lead to one logit")
        return cls(
            widths, np.concatenate([part.ravel() for layer in layers for part in layer])
        )

    @classmethod
    def random(cls, widths: Sequence[int], seed: int, prior: float = 0.0) -> "Network":
        """An untrained network with Glorot-uniform weights, whose logit for zeros is `prior`."""
        rng = np.random.default_rng(seed)
        layers = []
        for n_in, n_out in pairwise(widths):
            bound = np.sqrt(6 / (n_in + n_out))
            layers.append((rng.uniform(-bound, bound, (n_out, n_in)), np.zeros(n_out)))
        network = cls.from_layers(layers)
        network.values[-1] = prior
        return network

    def layers(self) -> list[tuple[np.ndarray, np.ndarray]]:
        """Each layer's weights and biases, as views of `values`."""
        layers, start = [], 0
        for n_in, n_out in pairwise(self.widths):
            end = start + n_in * n_out
            layers.append(
                (self.values[start:end].reshape(n_out, n_in), self.values[end:][:n_out])
            )
            start = end + n_out
        return layers

    def pair_logits(self, users: np.ndarray, items: np.ndarray) -> np.ndarray:
        pairs = np.pad(
            np.hstack([users, items]), [(0, -len(users) % _PAIRS_PER_BLOCK), (0, 0)]
        )
        active = pairs.reshape(-1, _PAIRS_PER_BLOCK, self.widths[0])
        for weights, bias in self.layers():
            sums = active @ weights.T + bias
            active = np.maximum(sums, 0)
        return sums.ravel()[: len(users)]

    def screen(self, items: np.ndarray) -> ApproxScoreFn:
        # The first layer is a user's part plus an item's part, so each is computed only once.
        # As relu(x + c) = max(x, -c) + c, all that no item affects is then carried along as one
        # vector c, and a pair costs one maximum and one product per layer.
        (first, first_bias), *later = self.layers()
        for_users, for_items = np.hsplit(first, 2)
        item_parts = for_items @ items.T
        largest = np.abs(item_parts).max(axis=1)
        passes = [
            slice(i, i + _ITEMS_PER_PASS) for i in range(0, len(items), _ITEMS_PER_PASS)
        ]
        starts = [item_parts[:, some].astype(np.float32) for some in passes]

        def screen_users(users: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            carried = users @ for_users.T + first_bias
            size = largest
            steps = []
            error = np.broadcast_to(_rounding_error_bound(size, 0), carried.shape)
            for weights, bias in later:
                steps.append(
                    (
                        weights.astype(np.float32),
                        -carried[:, :, None].astype(np.float32),
                    )
                )
                size = np.maximum(size + error, np.abs(carried)) @ np.abs(weights.T)
                error = error @ np.abs(weights.T) + _rounding_error_bound(
                    size, weights.shape[1]
                )
                carried = carried @ weights.T + bias

            logits = np.empty((len(users), len(items)))
            for some, start in zip(passes, starts):
                for user in range(len(users)):
                    sums = start
                    for weights, floors in steps:
                        sums = weights @ np.maximum(sums, floors[user])
                    logits[user, some] = sums
            return logits + carried, error[:, 0]

        return screen_users


Scorer = DotProductScorer | Network


def mean_pool_rows(vectors: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """For each line of `rows`, the mean of those rows of `vectors`."""
    means = vectors.take(rows[:, 0], axis=0)
    for column in rows.T[1:]:
        means += vectors.take(column, axis=0)
    means /= rows.shape[1]
    return means


def compute_indexed_logits(
    scorer: Scorer,
    users: np.ndarray,
    user_rows: np.ndarray,
    items: np.ndarray,
    item_rows: np.ndarray,
) -> np.ndarray:
    """`pair_logits` of the mean of some rows of `users` with one row of `items`, for many pairs."""
    logits = np.empty(len(item_rows))
    for start in range(0, len(logits), _MAX_PAIRS_IN_MEMORY):
        some = slice(start, start + _MAX_PAIRS_IN_MEMORY)
        means = mean_pool_rows(users, user_rows[some])
        logits[some] = scorer.pair_logits(means, items[item_rows[some]])
    return logits
