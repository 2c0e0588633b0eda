"""Streaming queries that process all available files of a table and return the result."""

from pyspark.sql import DataFrame, SparkSession

from slatecraft.models.settings import Variant
from slatecraft.plans.streams import stream_events, stream_requests
from slatecraft.sources.scratch import scratch_path


def labelled_lists_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally build the labelled rows of all lists from streamed movie views."""
    return _run_stream_to_completion(spark, "labelled_lists", data_dir)


def user_item_labels_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally compute one click label per user-item pair from streamed views."""
    return _run_stream_to_completion(spark, "user_item_labels", data_dir)


def item_ctr_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally compute impressions, clicks and CTR per item from streamed movie views."""
    return _run_stream_to_completion(spark, "item_ctr", data_dir)


def user_histories_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each user's latest movie view and the previous ten from streamed views."""
    return _run_stream_to_completion(spark, "user_histories", data_dir)


def daily_stats_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally compute the daily activity report from streamed events."""
    return _run_stream_to_completion(spark, "daily_stats", data_dir)


def score_requests_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score streamed requests with the saved MLP model."""
    output_dir = scratch_path(spark, "answers")
    return stream_requests(spark, data_dir, data_dir, output_dir, Variant.MLP).result()


def _run_stream_to_completion(
    spark: SparkSession, result_name: str, data_dir: str
) -> DataFrame:
    return stream_events(
        spark, result_name, data_dir, scratch_path(spark, result_name)
    ).result()
