"""Fold new users and items into a dot-product model without retraining it.

With the known vectors held fixed, each new entity is a small, independent logistic regression,
solved with Newton's method. Its examples are split into parts of bounded size. An entity with one
part is solved in a single task; for the others, the loss terms are aggregated across parts at
each iteration.
"""

from collections.abc import Iterator
from dataclasses import replace
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    ceil,
    col,
    collect_list,
    count,
    lit,
    pmod,
    struct,
    xxhash64,
)

from slatecraft.datasets.preparation import compute_click_statistics
from slatecraft.models.arrow import to_matrix
from slatecraft.models.descent import click_errors
from slatecraft.models.model import Model
from slatecraft.models.shards import ITEM, USER
from slatecraft.operators.reshape import union_with_label
from slatecraft.operators.skew import SaltedJoin
from slatecraft.sources.scratch import ScratchTable, materialize

PAIRS_PER_PART = 4096

# The L2 penalty makes the cost 1-strongly convex, so the gradient norm is an upper bound on the
# distance to the optimum.
TOLERANCE = 1e-5

_KEY_COLUMNS = ["entity", "id"]
_SOLVER_STATE_SCHEMA = "entity string, id bigint, vec array<double>, cost double, best array<double>, is_done boolean"
_VECTOR_TYPE = pa.list_(pa.float64())
_SOLVER_STATE_TYPE = pa.struct(
    {
        "entity": pa.string(),
        "id": pa.int64(),
        "vec": _VECTOR_TYPE,
        "cost": pa.float64(),
        "best": _VECTOR_TYPE,
        "is_done": pa.bool_(),
    }
)


class _Search(NamedTuple):
    """Newton solver state: the next vector to evaluate, and the best one so far with its cost."""

    vec: np.ndarray
    cost: float = np.inf
    best: np.ndarray | None = None
    is_done: bool = False

    def step(self, terms: np.ndarray) -> "_Search":
        """Take a Newton step, given the summed output of `_compute_loss_terms` at `vec`.

        If the previous step increased the cost, backtrack by halving it.
        """
        vec, width = np.asarray(self.vec), len(self.vec)
        cost = terms[0] + vec @ vec / 2
        gradient = terms[1 : 1 + width] + vec
        if not np.isfinite(terms).all():
            raise ValueError("the stored vectors must be finite")
        hessian = terms[1 + width :].reshape(width, width) + np.eye(width)
        delta = np.linalg.solve(hessian, gradient)
        # With many examples, rounding error keeps the gradient from vanishing; the step still does.
        if (
            np.linalg.norm(gradient) <= TOLERANCE
            or np.linalg.norm(delta) <= TOLERANCE**2
        ):
            return _Search(vec, cost, vec, is_done=True)
        if cost > self.cost * (1 + 1e-12):
            return self._replace(vec=(vec + self.best) / 2)
        return _Search(vec - delta, cost, vec)


def fold_in(
    model: Model, examples: DataFrame, pairs_per_part: int = PAIRS_PER_PART
) -> tuple[Model, DataFrame]:
    """Fit vectors for new users and items and add them to the model.

    Each new entity is fitted only on labelled rows that pair it with a known user or item, so new
    entities never affect each other. Its vector minimises the cost: the summed log loss plus half
    the vector's squared L2 norm.

    Returns the extended model and a report of each new entity's `entity`, `id`, `n_examples`,
    `vec` and `cost`.
    """
    non_padding = examples.filter(col(ITEM) != model.padding)
    with (
        ScratchTable(compute_click_statistics(non_padding, [USER, ITEM])) as pairs,
        ScratchTable(_join_known_vectors(pairs, model)) as training_pairs,
    ):
        n_parts = ceil(count("*") / pairs_per_part).alias("n_parts")
        new_entities = materialize(
            training_pairs.groupBy(_KEY_COLUMNS).agg(
                F.sum("n_shown").alias("n_examples"), n_parts
            )
        )
        # Group by a single struct to force a separate shuffle after the join.
        part_key = struct(
            *_KEY_COLUMNS,
            "n_parts",
            pmod(xxhash64("other"), col("n_parts")).alias("no"),
        )
        grouped = training_pairs.join(new_entities, _KEY_COLUMNS).groupBy(
            part_key.alias("part")
        )
        packed = grouped.agg(
            collect_list(struct("vec", "n_shown", "ctr")).alias("pairs")
        )
        with ScratchTable(packed.select("part.*", "pairs")) as parts:
            solve = partial(_solve_locally, width=model.width)
            local_solutions = parts.filter("n_parts = 1").mapInArrow(
                solve, _SOLVER_STATE_SCHEMA
            )
            distributed_solutions = _solve_distributed(
                parts.filter("n_parts > 1"), model.width
            )
            solutions = local_solutions.union(distributed_solutions).join(
                new_entities, _KEY_COLUMNS
            )
            report = materialize(
                solutions.select(*_KEY_COLUMNS, "n_examples", "vec", "cost")
            )

    def append_new_vectors(existing: DataFrame, entity: str) -> DataFrame:
        return existing.union(
            report.filter(col("entity") == entity).select("id", "vec")
        )

    users = append_new_vectors(model.users, USER)
    items = append_new_vectors(model.items, ITEM)
    return replace(model, users=users, items=items), report


def _join_known_vectors(pairs: DataFrame, model: Model) -> DataFrame:
    """Return pairs with exactly one new side (`entity`, `id`) and the `other` side's `vec`."""
    known_vectors = {USER: model.users, ITEM: model.items}

    def get_new_pairs(side: str, other_side: str) -> DataFrame:
        new_pairs = pairs.join(known_vectors[side], side, "left_anti")
        joined = SaltedJoin(pairs, known_vectors[other_side], other_side).inner(
            new_pairs
        )
        return joined.withColumnsRenamed({side: "id", other_side: "other"})

    return union_with_label(
        {USER: get_new_pairs(USER, ITEM), ITEM: get_new_pairs(ITEM, USER)}, "entity"
    )


def _compute_loss_terms(pairs: pa.StructArray, vec: np.ndarray) -> np.ndarray:
    """Return the summed log loss, gradient and flattened Hessian at `vec` as a single array."""
    features = to_matrix(pairs.field("vec"), len(vec))
    counts, ctrs = (pairs.field(name).to_numpy() for name in ("n_shown", "ctr"))
    logits = features @ vec
    probs = click_errors(logits, 0)
    loss = counts @ (np.logaddexp(0, logits) - logits * ctrs)
    hessian = (features.T * (counts * probs * (1 - probs))) @ features
    return np.concatenate(
        [[loss], (counts * (probs - ctrs)) @ features, hessian.ravel()]
    )


def _solve_locally(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        solutions = []
        for entity, entity_id, pairs in zip(
            batch["entity"], batch["id"], batch["pairs"]
        ):
            state = _Search(np.zeros(width))
            while not state.is_done:
                state = state.step(_compute_loss_terms(pairs.values, state.vec))
            solutions.append((entity.as_py(), entity_id.as_py(), *state))
        yield pa.RecordBatch.from_struct_array(pa.array(solutions, _SOLVER_STATE_TYPE))


def _solve_distributed(parts: DataFrame, width: int) -> DataFrame:
    """Run Newton iterations for all multi-part entities in parallel until they all converge."""
    initial_state = {
        "vec": array_repeat(lit(0.0), width),
        "cost": lit(float("inf")),
        "best": lit(None).cast("array<double>"),
        "is_done": lit(False),
    }
    states = ScratchTable(
        parts.select(_KEY_COLUMNS).distinct().withColumns(initial_state)
    )
    while not (unconverged := states.rows.filter("not is_done")).isEmpty():
        schema = f"{_SOLVER_STATE_SCHEMA}, terms array<double>"
        terms = parts.join(unconverged, _KEY_COLUMNS).mapInArrow(
            _sum_loss_terms, schema
        )
        updated = terms.groupBy(_KEY_COLUMNS).applyInArrow(
            _apply_newton_step, _SOLVER_STATE_SCHEMA
        )
        states = ScratchTable(
            updated.union(states.rows.filter("is_done")), replacing=states
        )
    return states.rows


def _sum_loss_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sum the loss terms over each entity's parts within a batch, yielding one row per entity."""
    for batch in batches:
        sums, row_indices = {}, {}
        for i, key in enumerate(
            zip(*(batch[name].to_pylist() for name in _KEY_COLUMNS))
        ):
            terms = _compute_loss_terms(
                batch["pairs"][i].values, batch["vec"][i].values.to_numpy()
            )
            sums[key], row_indices[key] = sums.get(key, 0) + terms, i
        states = batch.select(_SOLVER_STATE_TYPE.names).take(list(row_indices.values()))
        yield states.append_column("terms", pa.array(sums.values(), _VECTOR_TYPE))


def _apply_newton_step(sums: pa.Table) -> pa.Table:
    entity, entity_id, *fields = (
        sums.select(_SOLVER_STATE_TYPE.names)[:1].to_pylist()[0].values()
    )
    state = _Search(*fields).step(
        to_matrix(sums["terms"], len(sums["terms"][0])).sum(axis=0)
    )
    return pa.Table.from_struct_array(
        pa.array([(entity, entity_id, *state)], _SOLVER_STATE_TYPE)
    )
