"""Queries for weighted signals and the popularity rankings derived from them."""

from pyspark.sql import DataFrame, SparkSession

from slatecraft.analysis import popularity, signals
from slatecraft.sources.tables import read_raw_logs


def signal_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert movie events and their slates to signals weighted by engagement and recency."""
    return signals.build_signal_table(read_raw_logs(spark, data_dir))


def signal_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row count, row share and distinct users and items per signal type and overall."""
    return signals.signal_summary(signal_table(spark, data_dir))


def signal_weight_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return 50-bin histograms of final signal weights for impressions, interactions and both."""
    return signals.signal_weight_histograms(signal_table(spark, data_dir))


def item_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all popularity metrics for each series."""
    return popularity.build_item_scorecard(_compute_item_measures(spark, data_dir))


def top_by_vision_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten movies by weighted mean watched fraction (minimum 30 views)."""
    return popularity.top_by_vision_mean(_compute_item_measures(spark, data_dir))


def top_by_vision_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten movies by total watched fraction."""
    return popularity.top_by_vision_sum(_compute_item_measures(spark, data_dir))


def top_by_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten movies by weighted mean rating (minimum 10 ratings)."""
    return popularity.top_by_rating(_compute_item_measures(spark, data_dir))


def top_by_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten movies by purchase count and the top ten by non-purchase signal count."""
    return popularity.top_by_purchases(_compute_item_measures(spark, data_dir))


def top_by_signal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten movies by positive signal count."""
    return popularity.top_by_signal(_compute_item_measures(spark, data_dir))


def top_by_ctr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten items by weighted CTR (the weighted share of positive signals)."""
    return popularity.top_by_ctr(_compute_item_measures(spark, data_dir))


def top_by_ctr_impressed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten items by weighted CTR among those with at least one negative signal."""
    return popularity.top_by_ctr_impressed(_compute_item_measures(spark, data_dir))


def _compute_item_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    return popularity.compute_item_metrics(signal_table(spark, data_dir))
