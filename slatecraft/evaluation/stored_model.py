"""Judging a model that was trained earlier on today's validation lists."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    desc,
    floor,
    least,
    lit,
    try_divide,
)

from slatecraft.datasets.lists import unfold
from slatecraft.datasets.preparation import Preparation
from slatecraft.evaluation.metrics import mean_metrics
from slatecraft.functions.numeric import sigmoid
from slatecraft.models.model import Model
from slatecraft.models.recommend import LIST_LENGTH, best_items
from slatecraft.models.scorers import DotProduct
from slatecraft.models.scoring import attach_vector, history_vectors, logit
from slatecraft.models.settings import Variant
from slatecraft.operators.ranking import top_rows
from slatecraft.operators.reshape import complete, one_row_each
from slatecraft.operators.skew import SaltedJoin
from slatecraft.sources.scratch import materialize


def score_variants(shown: DataFrame, prepared: Preparation, model: Model) -> DataFrame:
    """Add a `<variant>_logit` for all four variants to validation rows with `user` and `item`.

    The model needs both user vectors and a network. Its padding vector is no title, so a shown
    item with that id gets null logits, like any other that the model lacks.
    """
    later_users = prepared.later_pieces.select("user").distinct()
    histories = prepared.last_histories.join(later_users, "user", "left_semi")
    means = history_vectors(histories, model.by_index(prepared)).toDF(
        "user", "history_vec"
    )
    users = materialize(attach_vector(means, model.users, "user_vec"))
    with_users = SaltedJoin(unfold(prepared.later_pieces), users, "user").inner(shown)
    scored = attach_vector(with_users, model.candidates, "item_vec")
    logits = [
        logit(
            model.scorer if variant.uses_network else DotProduct(),
            model.width,
            "history_vec" if variant.uses_history else "user_vec",
            "item_vec",
        ).alias(f"{variant}_logit")
        for variant in Variant
    ]
    return scored.select(*shown.columns, *logits)


def variant_metrics(scored: DataFrame) -> DataFrame:
    """Log loss, AUROC and NDCG of `score_variants`, on the clicked lists each can score whole."""
    report = mean_metrics(_row_per_variant(scored), ["model"]).drop("overall_loss")
    names = [variant.value for variant in Variant]
    return complete(report, {"model": names}, ["n_lists", "n_rows", "n_skipped"])


def calibration(scored: DataFrame, bins: int = 10) -> DataFrame:
    """Per variant and band of predicted probability, the mean prediction and the real click rate.

    AUROC and NDCG judge only the order of scores. This shows if they can be read as chances.
    """
    probability = sigmoid("score")
    band = least(floor(probability * bins), lit(bins - 1)).cast("int")
    return (
        _row_per_variant(scored)
        .filter(col("score").isNotNull())
        .groupBy("model", band.alias("bin"))
        .agg(
            count("*").alias("n_rows"),
            avg(probability).alias("mean_prediction"),
            avg("target").alias("ctr"),
        )
    )


def _row_per_variant(scored: DataFrame) -> DataFrame:
    logits = {variant.value: col(f"{variant}_logit") for variant in Variant}
    return scored.select("list_id", "target", one_row_each(logits, "model", "score"))


def hit_rates(prepared: Preparation, model: Model, k: int = LIST_LENGTH) -> DataFrame:
    """The share of validation clicks caught by the model's top `k` and by the most clicked items.

    A case is a distinct clicked (user, item) whose user the model knows. Only those users are
    ranked.
    """
    cases = materialize(
        prepared.validation_pieces.filter(col("n_clicks") > 0)
        .select("user", col("clicked").alias("item"))
        .distinct()
        .join(model.users, "user", "left_semi")
    )
    clickers = cases.select("user").distinct()
    tested = replace(model, users=model.users.join(clickers, "user", "left_semi"))
    personal = best_items(tested, k).select("user", "item", col("rank").alias("mf"))
    popular = top_rows(prepared.item_statistics, k, [desc("n_clicks"), "item"])
    strategies = ("mf", "popular")
    return (
        cases.join(personal, ["user", "item"], "left")
        .join(popular.select("item", col("rank").alias("popular")), "item", "left")
        .agg(
            count_distinct("user").alias("n_users"),
            count("*").alias("n_cases"),
            *(count(strategy).alias(strategy) for strategy in strategies),
        )
        .unpivot(["n_users", "n_cases"], list(strategies), "strategy", "n_hits")
        .select("strategy", "n_users", "n_cases", "n_hits")
        .withColumn("hit_rate", try_divide("n_hits", "n_cases"))
    )
