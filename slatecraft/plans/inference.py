"""Batch inference jobs."""

from dataclasses import replace

from pyspark.sql import SparkSession

from slatecraft.datasets.store import read_datasets
from slatecraft.models import co_views, requests
from slatecraft.models.model import Model, load_model
from slatecraft.models.recommend import (
    LIST_LENGTH,
    as_recommendations,
    find_top_k_items,
    side_by_side,
)
from slatecraft.models.scoring import compute_history_vectors
from slatecraft.sources import versions
from slatecraft.sources.scratch import ScratchTable, materialize
from slatecraft.sources.tables import read_table, write_tables

N_REPORTED_USERS = 100


def load_for_inference(
    spark: SparkSession,
    model_dir: str,
    variant: str | None = None,
    datasets_dir: str | None = None,
) -> Model:
    """Load a model with an embedding for each user. Fails on an unknown variant.

    History variants derive user embeddings from the latest histories and mappers in `datasets_dir`.
    """
    model = load_model(spark, model_dir, variant)
    if model.users is not None:
        return model
    if datasets_dir is None:
        raise ValueError(
            "a history model needs datasets_dir for the users' last histories"
        )
    datasets = read_datasets(spark, datasets_dir)
    histories = datasets.last_user_histories.join(datasets.user_mapper, "user_idx")
    return replace(
        model,
        users=materialize(compute_history_vectors(histories, model.by_index(datasets))),
    )


def recommend(
    spark: SparkSession,
    model_dir: str,
    output_dir: str,
    variant: str | None = None,
    datasets_dir: str | None = None,
    k: int = LIST_LENGTH,
) -> str:
    """Publish the top `k` recommendations for every user, and the first_users report.

    The report shows recommendations for the 100 lowest user IDs, with one column per rank.
    """
    model = load_for_inference(spark, model_dir, variant, datasets_dir)
    with versions.publish(spark, output_dir) as version:
        tables = {"recommendations": as_recommendations(find_top_k_items(model, k))}
        recommendations = write_tables(spark, version, tables)["recommendations"]
        preview = recommendations.orderBy("user_id", "rank").limit(N_REPORTED_USERS * k)
        report = side_by_side(preview, k).orderBy("user_id").limit(N_REPORTED_USERS)
        write_tables(spark, version, {"first_users": report})
    return version


def recommend_by_co_views(
    spark: SparkSession,
    logs_dir: str,
    output_dir: str,
    n_neighbours: int = co_views.N_NEIGHBOURS,
    k: int = LIST_LENGTH,
) -> str:
    """Publish each movie's nearest neighbours by co-views, and recommendations based on them."""
    logs_dir = versions.find_current_version(spark, logs_dir) or logs_dir
    with (
        ScratchTable(
            co_views.get_viewed_movies(read_table(spark, logs_dir, "interactions"))
        ) as views,
        versions.publish(spark, output_dir) as version,
    ):
        tables = {"neighbours": co_views.find_nearest_movies(views, n_neighbours)}
        neighbours = write_tables(spark, version, tables)["neighbours"]
        recommendations = co_views.recommend_neighbours(views, neighbours, k)
        write_tables(spark, version, {"recommendations": recommendations})
    return version


def answer_requests(
    spark: SparkSession,
    requests_dir: str,
    model_dir: str,
    output_dir: str,
    variant: str | None = None,
    datasets_dir: str | None = None,
) -> str:
    """Score the score_requests table and publish predictions, rejected requests and JSON responses.

    Requests are deduplicated before scoring.
    """
    model = load_for_inference(spark, model_dir, variant, datasets_dir)
    raw_requests = read_table(spark, requests_dir, "score_requests")
    unique_requests = raw_requests.select("request_id", "body").distinct()
    with (
        ScratchTable(requests.parse_requests(unique_requests)) as parsed,
        versions.publish(spark, output_dir) as version,
    ):
        tables = {
            "predictions": requests.predictions(parsed, model),
            "rejected": requests.get_rejected_requests(parsed),
        }
        predictions = write_tables(spark, version, tables)["predictions"]
        requests.responses(predictions).write.json(f"{version}/responses.json")
    return version
