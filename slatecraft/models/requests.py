"""Parse and score requests whose `body` is the JSON array [[user_id, series_id], ...]."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    posexplode,
    sort_array,
    struct,
    when,
)

from slatecraft.functions.numeric import sigmoid
from slatecraft.functions.text import parse_id_pairs
from slatecraft.models.model import Model
from slatecraft.models.scoring import score_pairs

PREDICTION_SCHEMA = "request_id bigint, position int, user_id bigint, series_id bigint, prediction double"
REJECTED_SCHEMA = "request_id bigint, body string"


def parse_requests(requests: DataFrame) -> DataFrame:
    """Parse each request's `body` into `pairs`, retaining the body only if it is invalid.

    A valid body is a non-empty array of integer pairs.
    """
    parsed = requests.withColumn("pairs", parse_id_pairs(col("body")))
    invalid_body = when(col("pairs").isNull(), col("body"))
    return parsed.select("request_id", "pairs", invalid_body.alias("body"))


def get_rejected_requests(parsed: DataFrame) -> DataFrame:
    """Return the invalid requests from `parse_requests` output, with their bodies."""
    return parsed.filter(col("pairs").isNull()).select("request_id", "body")


def predictions(parsed: DataFrame, model: Model) -> DataFrame:
    """Predict the click probability of each pair from `parse_requests`; null for unknown ids."""
    pairs = parsed.select(
        "request_id", posexplode("pairs").alias("position", "pair")
    ).select(
        "request_id",
        "position",
        col("pair")[0].alias("user"),
        col("pair")[1].alias("item"),
    )
    return score_pairs(pairs, model).select(
        "request_id",
        "position",
        col("user").alias("user_id"),
        col("item").alias("series_id"),
        sigmoid("logit").alias("prediction"),
    )


def responses(scored_pairs: DataFrame) -> DataFrame:
    """Aggregate predictions into one array per request, in the original pair order.

    Each array is bounded by the number of pairs in the request body.
    """
    ordered = sort_array(collect_list(struct("position", "prediction")))
    return scored_pairs.groupBy("request_id").agg(
        ordered["prediction"].alias("prediction")
    )
