"""Fine-tune a stored dot-product model on new examples with full-batch gradient descent."""

from dataclasses import replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from slatecraft.datasets.preparation import compute_click_statistics
from slatecraft.functions.numeric import log_loss, weighted_mean
from slatecraft.models.descent import click_errors
from slatecraft.models.model import Model
from slatecraft.models.scorers import DotProductScorer
from slatecraft.models.shards import (
    ITEM,
    USER,
    Shard,
    Shards,
    select_part,
    weighted_vectors,
)
from slatecraft.operators.reshape import union_with_label
from slatecraft.sources.scratch import ScratchTable, materialize


def fine_tune(
    model: Model, examples: DataFrame, steps: int, rate: float
) -> tuple[Model, DataFrame]:
    """Train in double precision on the labelled rows whose `user` and `item` are in the model.

    Each step updates all vectors simultaneously, by the learning rate `rate` times the mean
    gradient over each vector's examples. Vectors without examples are unchanged. Returns the new
    model and a per-user report of `n_examples` and mean log loss (`loss_before`, `loss_after`).
    """
    # These per-pair counts are sufficient statistics for the loss and gradient.
    pair_stats = (
        compute_click_statistics(examples, [USER, ITEM])
        .join(model.users, USER, "left_semi")
        .join(model.items, ITEM, "left_semi")
    )

    def compute_user_losses(
        shards: Shards, vectors: DataFrame, loss_column: str
    ) -> DataFrame:
        scored = shards.score(
            vectors, model.width, DotProductScorer(), USER, "n_shown", "ctr"
        )
        loss = weighted_mean(log_loss(col("logit"), col("ctr")), col("n_shown"))
        return scored.groupBy(col(USER).alias("user_id")).agg(
            F.sum("n_shown").alias("n_examples"), loss.alias(loss_column)
        )

    vectors_by_part = {
        USER: model.users.toDF("id", "vec"),
        ITEM: model.items.toDF("id", "vec"),
    }
    tuned = initial = union_with_label(vectors_by_part, "part").withColumn(
        "vec", col("vec").cast("array<double>")
    )
    with ScratchTable(pair_stats.drop("n_clicks")) as stored_stats, Shards(
        stored_stats
    ) as shards:
        checkpoint = None
        for _ in range(steps):
            updated = shards.mix(
                tuned, model.width, partial(_compute_shard_update, rate=rate)
            )
            checkpoint = ScratchTable(updated, replacing=checkpoint)
            tuned = checkpoint.rows
        losses_after = compute_user_losses(shards, tuned, "loss_after").drop(
            "n_examples"
        )
        report = materialize(
            compute_user_losses(shards, initial, "loss_before").join(
                losses_after, "user_id"
            )
        )
    merged = tuned.unionByName(initial.join(tuned, ["part", "id"], "left_anti"))
    return (
        replace(
            model, users=select_part(merged, USER), items=select_part(merged, ITEM)
        ),
        report,
    )


def _compute_shard_update(shard: Shard, rate: float) -> pa.Table:
    """Apply one gradient step using a single shard's examples.

    The weighted mean of the per-shard results is exactly the full-batch update.
    """
    user_slots, item_slots = np.ascontiguousarray(shard.slots.T)
    counts = shard.column("n_shown")
    weights = shard.uses(counts)
    # Process one dimension at a time to avoid copying the vectors for every example.
    components = np.ascontiguousarray(shard.vectors.T)
    logits = sum(
        component[user_slots] * component[item_slots] for component in components
    )
    errors = counts * click_errors(logits, shard.column("ctr"))
    for component in components:
        gradient = np.bincount(user_slots, errors * component[item_slots], len(weights))
        gradient += np.bincount(
            item_slots, errors * component[user_slots], len(weights)
        )
        component -= rate * gradient / weights
    return weighted_vectors(shard.keys, components.T, weights)
