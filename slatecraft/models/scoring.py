"""Score (user, item) pairs by joining them to their vectors and applying the scorer."""

from dataclasses import replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    arrow_udf,
    coalesce,
    col,
    count,
    explode,
    lit,
    zip_with,
)

from slatecraft.datasets.store import Datasets
from slatecraft.functions.arrays import sum_vectors
from slatecraft.models.arrow import to_matrix
from slatecraft.models.model import Model
from slatecraft.models.scorers import Scorer
from slatecraft.operators.skew import SaltedJoin
from slatecraft.sources.scratch import materialize


def logit(scorer: Scorer, width: int, user_vec: str, item_vec: str) -> Column:
    """Compute the logit of two vector columns in double precision; null if either is null.

    Even a plain dot product is faster through Arrow than in Spark's interpreted array functions.
    """

    @arrow_udf("double")
    def pair_logit(users: pa.Array, items: pa.Array) -> pa.Array:
        is_valid = pc.and_(users.is_valid(), items.is_valid()).to_numpy(
            zero_copy_only=False
        )
        logits = np.zeros(len(is_valid))
        logits[is_valid] = scorer.pair_logits(
            to_matrix(users.filter(is_valid), width),
            to_matrix(items.filter(is_valid), width),
        )
        return pa.array(logits, mask=~is_valid)

    return pair_logit(user_vec, item_vec)


def compute_history_vectors(histories: DataFrame, model: Model) -> DataFrame:
    """Mean-pool the item vectors of each `user`'s `user_history` into `vec`.

    Histories must use the model's item ids. Entries without a vector fall back to the padding
    vector, or to zeros if there is none. The result is materialized because both scoring and
    recommendation read it more than once.
    """
    padding = model.items.filter(col("item") == model.padding).select("vec").scalar()
    zeros = array_repeat(lit(0).cast("float"), model.width)
    # Most entries are padding, so exclude them from the join and add them back by count.
    entries = histories.select("user", explode("user_history").alias("item"))
    vector_sums = (
        entries.filter(col("item") != model.padding)
        .join(model.candidates, "item")
        .groupBy("user")
        .agg(
            sum_vectors("vec", model.width).alias("total"), count("*").alias("n_known")
        )
    )
    size = F.size("user_history")
    n_padded = size - coalesce("n_known", lit(0))
    mean = zip_with(
        coalesce("total", zeros), "filler", lambda x, pad: (x + n_padded * pad) / size
    )
    return materialize(
        histories.join(vector_sums, "user", "left")
        .withColumn("filler", coalesce(padding, zeros).cast("array<double>"))
        .select("user", mean.alias("vec"))
    )


def join_vectors(pairs: DataFrame, vectors: DataFrame, output_col: str) -> DataFrame:
    """Left join (key, `vec`) rows to `pairs` as `output_col`, which is null for unmatched keys."""
    join_key = vectors.columns[0]
    return pairs.join(vectors.toDF(join_key, output_col), join_key, "left")


def score_pairs(pairs: DataFrame, model: Model) -> DataFrame:
    """Add the `logit` of each row's `user` and `item`; null if either has no vector."""
    # Pairs are cheap to shuffle but costly to score, so size-based skew detection misses hot users.
    with_users = SaltedJoin(
        pairs, model.users.toDF("user", "user_vec"), "user"
    ).left_outer(pairs)
    return join_vectors(with_users, model.candidates, "item_vec").select(
        *pairs.columns,
        logit(model.scorer, model.width, "user_vec", "item_vec").alias("logit")
    )


def score_validation(
    validation: DataFrame, model: Model, datasets: Datasets
) -> DataFrame:
    """Add a `logit` column to validation rows using a model keyed by dense indices."""
    if model.users is None:
        validation_users = datasets.validation.select("user_idx").distinct()
        matched = datasets.last_user_histories.join(
            validation_users, "user_idx", "left_semi"
        )
        histories = matched.withColumnRenamed("user_idx", "user")
        model = replace(model, users=compute_history_vectors(histories, model))
    pairs = validation.withColumns({"user": col("user_idx"), "item": col("item_idx")})
    return score_pairs(pairs, model).drop("user", "item")
