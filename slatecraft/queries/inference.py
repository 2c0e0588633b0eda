"""Queries that generate recommendations and score requests with the stored model."""

from pyspark.sql import DataFrame, SparkSession

from slatecraft.datasets.lists import views
from slatecraft.functions.numeric import sigmoid
from slatecraft.models.model import load_model
from slatecraft.models.probing import approximate_top_k_items
from slatecraft.models.recommend import (
    as_recommendations,
    find_top_k_items,
    coverage,
    side_by_side,
)
from slatecraft.models.scoring import score_pairs
from slatecraft.models.settings import Variant
from slatecraft.plans import inference
from slatecraft.queries.preparation import publish_processed_datasets
from slatecraft.sources.csv_export import parse_triples
from slatecraft.sources.scratch import scratch_path
from slatecraft.sources.tables import read_published, read_table


def recommend_mf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's top 10 items by the dot product of the stored embeddings."""
    return _recommend(spark, data_dir, Variant.MF)


def recommend_mlp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's top 10 items as scored by the stored MLP."""
    return _recommend(spark, data_dir, Variant.MLP)


def recommend_mf_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's top 10 by MF score, using the mean embedding of their latest history."""
    return _recommend(spark, data_dir, Variant.MF_HISTORY)


def recommend_mlp_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's top 10 by MLP score, using the mean embedding of their latest history."""
    return _recommend(spark, data_dir, Variant.MLP_HISTORY)


def recommendations_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the top 10 MF recommendations to one row per user and one column per rank."""
    model = load_model(spark, data_dir, Variant.MF)
    # Add a null-rank row per user so that users with no candidates stay in the output.
    ranked = find_top_k_items(model).unionByName(
        model.users.select("user"), allowMissingColumns=True
    )
    return side_by_side(as_recommendations(ranked))


def recommend_unseen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's top 10 series by MF score, excluding those already viewed."""
    seen = views(read_table(spark, data_dir, "interactions")).withColumnRenamed(
        "clicked", "item"
    )
    return as_recommendations(
        find_top_k_items(load_model(spark, data_dir, Variant.MF), seen=seen)
    )


def approx_recommend_mf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate each user's MF top 10 by probing the best-matching item clusters."""
    return as_recommendations(
        approximate_top_k_items(load_model(spark, data_dir, Variant.MF))
    )


def co_view_recommender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's top 10 unseen movies by co-view similarity to those they viewed."""
    version = inference.recommend_by_co_views(
        spark, data_dir, scratch_path(spark, "co-views")
    )
    return read_published(spark, version, "recommendations")


def recommendation_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the user count and mean rank of each series in the top 10 MF recommendations."""
    model = load_model(spark, data_dir, Variant.MF)
    return coverage(model, find_top_k_items(model))


def score_triples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the label and the stored MLP's click probability for each valid example line."""
    examples = parse_triples(read_table(spark, data_dir, "triple_lines")).filter(
        "is_valid"
    )
    scored = score_pairs(
        examples.drop("is_valid"), load_model(spark, data_dir, Variant.MLP)
    )
    return scored.withColumn("prediction", sigmoid("logit")).drop("logit")


def answer_score_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored MLP's click probability per user-item pair in each valid logged request."""
    output_dir = scratch_path(spark, "answers")
    version = inference.answer_requests(
        spark, data_dir, data_dir, output_dir, Variant.MLP
    )
    return read_published(spark, version, "predictions")


def _recommend(spark: SparkSession, data_dir: str, variant: Variant) -> DataFrame:
    datasets_dir = (
        publish_processed_datasets(spark, data_dir) if variant.uses_history else None
    )
    output_dir = scratch_path(spark, "recommendations")
    version = inference.recommend(spark, data_dir, output_dir, variant, datasets_dir)
    return read_published(spark, version, "recommendations")
