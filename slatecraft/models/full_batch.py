"""Continue training a saved network with full-batch Adam.

Most vectors belong to users whose examples are in a single shard, and shuffling them with their
moments on every step of every trial would dominate the shuffle volume. Each pass over the shards
therefore aggregates only the gradients of shared parameters: items, users that span multiple
shards, and the network. Only the network rows are collected. Each task uses the aggregated
gradients to replay earlier steps for its own users. Steps are grouped into short *rounds* that end
by materializing all vectors, so the total cost is linear in the number of steps.
"""

import math
from collections.abc import Iterator, Sequence
from contextlib import ExitStack, contextmanager
from dataclasses import replace
from functools import partial
from itertools import batched
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from slatecraft.functions.arrays import sum_vectors
from slatecraft.models.arrow import to_lists, to_matrix
from slatecraft.models.descent import click_errors, sums_by_slot
from slatecraft.models.model import Model
from slatecraft.models.scorers import Network, compute_indexed_logits
from slatecraft.models.shards import ITEM, USER, Shard, Shards, select_part
from slatecraft.operators.reshape import union_with_label
from slatecraft.sources.scratch import ScratchTable

PAIRS_PER_SHARD = 1_000_000
STEPS_PER_ROUND = 3
MAX_CONCURRENT_TRIALS = 4

_NETWORK = "network"
# Chosen so that the activations stay in the CPU cache.
_PAIRS_PER_BATCH = 1024

_GRADIENTS_SCHEMA = (
    "part string, id bigint, slope array<double>, trial bigint, step bigint"
)
# Each row holds a vector, a pair's logit, or a shard's contribution to the loss.
_ROUND_RESULTS_SCHEMA = (
    "part string, id bigint, vec array<double>, moments array<double>,"
    " user bigint, item bigint, logit double, loss double, trial bigint"
)


class OptimizerSettings(NamedTuple):
    """Adam learning rates and the L2 weight decay coefficient for the network."""

    weight_decay: float
    vector_rate: float
    network_rate: float


class TrialResult(NamedTuple):
    """A trained model, its mean log loss, and the `logit` of each requested (`user`, `item`)."""

    model: Model
    loss: float
    logits: DataFrame


class _Adam(NamedTuple):
    """Adam optimizer state: parameters, first and second moments, and step count."""

    values: np.ndarray
    mean: np.ndarray | float = 0.0
    square: np.ndarray | float = 0.0
    steps: int = 0

    def after(self, gradient: np.ndarray, rate: float) -> "_Adam":
        steps = self.steps + 1
        mean = 0.9 * self.mean + 0.1 * gradient
        square = 0.999 * self.square + 0.001 * gradient * gradient
        update = mean / (1 - 0.9**steps) / (np.sqrt(square / (1 - 0.999**steps)) + 1e-8)
        return _Adam(self.values - rate * update, mean, square, steps)


class _TrainingState(NamedTuple):
    """Vector rows and network optimizer state at the start or end of a round."""

    rows: DataFrame
    network: _Adam


class _RoundHistory(NamedTuple):
    """Each trial's settings and network snapshots since `first_step` of the current round."""

    n_examples: int
    first_step: int
    points: Sequence[OptimizerSettings]
    networks: list[list[Network]]


def shard_pairs(pairs: DataFrame) -> Shards:
    """Shard pairs for `continue_training`, with the same number of shards per core.

    Shards are large because each one receives a copy of its item vectors.
    """
    cores = pairs.sparkSession.sparkContext.defaultParallelism
    shards_per_core = max(1, math.ceil(pairs.count() / PAIRS_PER_SHARD / cores))
    return Shards(pairs, PAIRS_PER_SHARD, shards_per_core * cores)


def continue_training(
    model: Model,
    shards: Shards,
    n_examples: int,
    steps: int,
    points: Sequence[OptimizerSettings],
) -> Iterator[TrialResult]:
    """Yield the result of training for `steps` steps with each configuration in `points`.

    Training uses double precision and no dropout. The shards hold `compute_click_statistics`
    output for pairs known to the model, with `n_examples` impressions in total. Pairs with an
    `n_shown` of 0 are only scored. Vectors without examples are unchanged. A result's DataFrames
    are valid only until the iterator advances.
    """
    parts = {USER: model.users.toDF("id", "vec"), ITEM: model.items.toDF("id", "vec")}
    start = _TrainingState(union_with_label(parts, "part"), _Adam(model.scorer.values))
    run_round = partial(_run_round, shards, model.scorer.widths, n_examples, steps)
    with ScratchTable(shards.unused(start.rows)) as unused:
        for settings_batch in batched(points, MAX_CONCURRENT_TRIALS):
            with run_round(start, settings_batch) as states:
                for settings, state in zip(settings_batch, states):
                    checkpoint = None
                    while state.network.steps < steps:
                        with run_round(state, [settings]) as (state,):
                            checkpoint = ScratchTable(state.rows, replacing=checkpoint)
                        state = state._replace(rows=checkpoint.rows)
                    yield _build_trial_result(model, state, unused)
                    if checkpoint:
                        checkpoint.drop()


def _build_trial_result(
    model: Model, state: _TrainingState, unused: DataFrame
) -> TrialResult:
    vectors = state.rows.select(unused.columns).unionByName(unused)
    users = select_part(vectors, USER)
    items = select_part(vectors, ITEM)
    network = Network(model.scorer.widths, state.network.values)
    return TrialResult(
        replace(model, users=users, items=items, scorer=network),
        state.rows.agg(F.sum("loss")).first()[0],
        state.rows.filter(col("logit").isNotNull()).select(USER, ITEM, "logit"),
    )


@contextmanager
def _run_round(
    shards: Shards,
    widths: tuple[int, ...],
    n_examples: int,
    steps: int,
    start: _TrainingState,
    points: Sequence[OptimizerSettings],
) -> Iterator[list[_TrainingState]]:
    """Run one round from `start`, capped at `steps` total steps, and yield each trial's state."""
    width = widths[0] // 2
    first_step = start.network.steps
    last_step = min(steps, first_step + STEPS_PER_ROUND)
    optimizers = [start.network] * len(points)
    initial = Network(widths, start.network.values)
    history = _RoundHistory(n_examples, first_step, points, [[initial] for _ in points])

    vectors = start.rows.select(
        "part", "id", "vec", *(["moments"] if first_step else [])
    )
    vector_window = Window.partitionBy("part", "id")
    flag_columns = {
        "is_common": (col("part") == ITEM) | (count("*").over(vector_window) > 1),
        "is_first_copy": col("to_shard") == F.min("to_shard").over(vector_window),
    }
    with ExitStack() as stack:
        inputs = shards.route(vectors).withColumns(flag_columns).persist()
        stack.callback(inputs.unpersist)
        for _ in range(first_step, last_step):
            grads = shards.visit(
                inputs, partial(_compute_shard_gradients, history), _GRADIENTS_SCHEMA
            )
            grouped = grads.groupBy("part", "id", "trial", "step")
            aggregated = grouped.agg(sum_vectors("slope", width).alias("slope"))
            grad_sums = stack.enter_context(ScratchTable(aggregated))
            inputs = inputs.unionByName(
                shards.route(grad_sums), allowMissingColumns=True
            )
            network_rows = sorted(grad_sums.filter(col("part") == _NETWORK).collect())
            for trial, (settings, adam) in enumerate(zip(points, optimizers)):
                padded = np.ravel(
                    [row.slope for row in network_rows if row.trial in (trial, None)]
                )
                gradient = (
                    padded[: adam.values.size] + settings.weight_decay * adam.values
                )
                optimizers[trial] = adam.after(gradient, settings.network_rate)
                history.networks[trial].append(
                    Network(widths, optimizers[trial].values)
                )

        results = shards.visit(
            inputs,
            partial(_compute_shard_results, history, last_step < steps),
            _ROUND_RESULTS_SCHEMA,
        )
        stack.callback(results.persist().unpersist)
        yield [
            _TrainingState(results.filter(col("trial") == i), adam)
            for i, adam in enumerate(optimizers)
        ]


def _compute_shard_gradients(
    course: _RoundHistory, packed: pa.Table, given: pa.Table
) -> pa.Table:
    """Compute one shard's contribution to each trial's next gradient for the shared parameters.

    The first gradient of a round is the same for all trials and has a null `trial`.
    """
    task = _ShardTask(course, packed, given)
    tables = []
    step = len(course.networks[0]) - 1
    for trial in range(len(course.points)) if step else [None]:
        vectors = task.retrace(trial).values if step else task.start.values
        grad_vectors, grad_network = task.gradient(
            vectors, course.networks[trial or 0][-1]
        )
        keys = task.shard.keys.filter(task.is_common)
        shared = keys.append_column("slope", to_lists(grad_vectors[task.is_common]))
        tables.append(
            _concat_with_constants(
                [shared, _gradient_to_rows(grad_network, task.width)],
                trial=trial,
                step=step,
            )
        )
    return pa.concat_tables(tables)


def _compute_shard_results(
    course: _RoundHistory, with_moments: bool, packed: pa.Table, given: pa.Table
) -> pa.Table:
    """Return one shard's vectors, requested logits and loss per trial at the end of a round."""
    task = _ShardTask(course, packed, given)
    tables = []
    is_requested = task.shard.column("n_shown") == 0
    is_owned = task.is_first_copy
    requested = task.shard.examples.filter(is_requested)
    slots = task.shard.slots[is_requested]
    for trial, (*_, network) in enumerate(course.networks):
        vectors, mean, square, _ = task.retrace(trial)
        moments = np.hstack([mean, square]) if with_moments else vectors[:, :0]
        logits = compute_indexed_logits(
            network, vectors, slots[:, :1], vectors, slots[:, 1]
        )
        owned = task.shard.keys.filter(is_owned).append_column(
            "vec", to_lists(vectors[is_owned])
        )
        outputs = [
            owned.append_column("moments", to_lists(moments[is_owned])),
            requested.select([USER, ITEM]).append_column("logit", [logits]),
            pa.table({"loss": [task.loss(vectors, network)]}),
        ]
        tables.append(_concat_with_constants(outputs, trial=trial))
    return pa.concat_tables(tables)


class _ShardTask:
    """A shard's state at the start of a round, plus the aggregated gradients of each step since.

    The first layer is the sum of a user projection and an item projection, so it is computed per
    vector, not per pair.
    """

    def __init__(self, course: _RoundHistory, packed: pa.Table, given: pa.Table):
        given = given.sort_by([("part", "ascending"), ("id", "ascending")])
        vector_rows = given.filter(given["vec"].is_valid())
        self._course = course
        self._sums = given.filter(given["vec"].is_null())
        self.width = course.networks[0][0].widths[0] // 2
        self.shard = shard = Shard(packed, vector_rows, self.width)
        self.is_common = vector_rows["is_common"].to_numpy()
        self.is_first_copy = vector_rows["is_first_copy"].to_numpy()
        self.start = _Adam(shard.vectors.astype(np.float64))
        if course.first_step:
            moments = np.hsplit(to_matrix(vector_rows["moments"], 2 * self.width), 2)
            self.start = _Adam(self.start.values, *moments, course.first_step)

        self._n_items = pc.sum(pc.equal(vector_rows["part"], ITEM)).as_py()
        user_order = np.lexsort(shard.slots.T[::-1])
        train_rows = user_order[shard.column("n_shown")[user_order] > 0]
        self._users, self._items = np.ascontiguousarray(shard.slots[train_rows].T)
        self._rates = shard.column("ctr")[train_rows]
        self._shares = shard.column("n_shown")[train_rows] / course.n_examples
        self._first_gradient = None

    def retrace(self, trial: int) -> _Adam:
        """Replay a trial's steps in this round and return the Adam state of the shard's vectors."""
        adam = self.start
        trial_sums = self._sums.filter(
            (pc.field("trial") == trial) | pc.field("trial").is_null()
        )
        for step, network in enumerate(self._course.networks[trial][:-1]):
            gradient = None if step else self._first_gradient
            if gradient is None:
                gradient, _ = self.gradient(adam.values, network, users_only=True)
                step_sums = trial_sums["slope"].filter(
                    pc.equal(trial_sums["step"], step)
                )
                gradient[self.is_common] = to_matrix(step_sums, self.width)
            if not step:
                self._first_gradient = gradient
            adam = adam.after(gradient, self._course.points[trial].vector_rate)
        return adam

    def loss(self, vectors: np.ndarray, network: Network) -> float:
        """Return the shard's contribution to the mean log loss."""
        return math.fsum(
            self._shares[batch]
            @ (np.logaddexp(0, logits) - logits * self._rates[batch])
            for batch, logits, _ in self._forward(vectors, network)
        )

    def gradient(
        self, vectors: np.ndarray, network: Network, users_only: bool = False
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the gradients of `loss` with respect to the vectors and the network.

        With `users_only`, only the user vector gradients are valid.
        """
        grad_network = Network(network.widths, np.zeros_like(network.values))
        ((w1, _), (grad_w1, grad_b1)), *layers = zip(
            network.layers(), grad_network.layers()
        )
        grad_proj = np.zeros((len(vectors), len(w1)))
        for batch, logits, activations in self._forward(vectors, network):
            delta = (click_errors(logits, self._rates[batch]) * self._shares[batch])[
                :, None
            ]
            for ((weights, _), (grad_w, grad_b)), inputs in zip(
                layers[::-1], activations[::-1]
            ):
                if not users_only:
                    grad_w += delta.T @ inputs
                    grad_b += delta.sum(axis=0)
                delta = delta.dot(weights)
                delta *= inputs > 0
            users, offsets = np.unique(self._users[batch], return_index=True)
            grad_proj[users] += np.add.reduceat(delta, offsets)
            if not users_only:
                items, sums = sums_by_slot(
                    self._items[batch], delta, np.arange(len(delta))
                )
                grad_proj[items] += sums

        items, users = np.split(vectors, [self._n_items])
        grad_item_proj, grad_user_proj = np.split(grad_proj, [self._n_items])
        if not users_only:
            grad_w1 += np.hstack([grad_user_proj.T @ users, grad_item_proj.T @ items])
            grad_b1 += grad_item_proj.sum(axis=0)
        w1_user, w1_item = np.hsplit(w1, 2)
        return (
            np.vstack([grad_item_proj @ w1_item, grad_user_proj @ w1_user]),
            grad_network.values,
        )

    def _forward(
        self, vectors: np.ndarray, network: Network
    ) -> Iterator[tuple[slice, np.ndarray, list[np.ndarray]]]:
        """Yield the slice, logits and hidden-layer activations for each batch of pairs."""
        (w1, b1), *layers = network.layers()
        w1_user, w1_item = np.hsplit(w1, 2)
        items, users = np.split(vectors, [self._n_items])
        projections = np.vstack([items @ w1_item.T + b1, users @ w1_user.T])
        for start in range(0, len(self._users), _PAIRS_PER_BATCH):
            batch = slice(start, start + _PAIRS_PER_BATCH)
            activations = []
            outputs = projections.take(self._users[batch], axis=0)
            outputs += projections.take(self._items[batch], axis=0)
            for weights, bias in layers:
                activations.append(np.maximum(outputs, 0, out=outputs))
                outputs = outputs @ weights.T
                outputs += bias
            yield batch, outputs[:, 0], activations


def _concat_with_constants(tables: list[pa.Table], **constants: int | None) -> pa.Table:
    """Concatenate tables, filling missing columns with nulls, and append constant columns."""
    result = pa.concat_tables(tables, promote_options="permissive")
    for name, value in constants.items():
        result = result.append_column(
            name, pa.repeat(pa.scalar(value, pa.int64()), len(result))
        )
    return result


def _gradient_to_rows(values: np.ndarray, width: int) -> pa.Table:
    """Split a network gradient into (`part`, `id`, `slope`) rows, zero-padding the last one."""
    n_rows = math.ceil(len(values) / width)
    chunks = to_lists(
        np.pad(values, (0, n_rows * width - len(values))).reshape(n_rows, width)
    )
    return pa.table(
        {"part": [_NETWORK] * n_rows, "id": np.arange(n_rows), "slope": chunks}
    )
