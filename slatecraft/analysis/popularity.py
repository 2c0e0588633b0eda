"""Popularity metrics per series and the rankings derived from them."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, desc, when

from slatecraft.functions.codes import MISSING
from slatecraft.functions.numeric import weighted_mean
from slatecraft.operators.ranking import select_top_k
from slatecraft.operators.reshape import unpivot_cases


def compute_item_metrics(signals: DataFrame) -> DataFrame:
    """Compute all popularity metrics per series in a single aggregation of the signal table.

    Watch ratios and ratings are included only when present and their time weight is positive.
    Spark prunes any metrics that are not used downstream.
    """
    recency = col("time_weight")

    def valid_or_null(field: str) -> Column:
        return when((col(field) != MISSING) & (recency > 0), col(field))

    watch_ratio = valid_or_null("vision_factor")
    rating = valid_or_null("explicit_rating")
    return signals.groupBy("series_id").agg(
        count("*").alias("n_actions"),
        F.sum("signal").alias("n_positive"),
        count_if(col("interaction_type") == "purchases").alias("n_purchases"),
        avg("signal").alias("ctr"),
        weighted_mean(col("signal"), col("final_signal_weight")).alias("weighted_ctr"),
        count(watch_ratio).alias("n_vision"),
        F.sum(watch_ratio).alias("sum_vision_factor"),
        avg(watch_ratio).alias("mean_vision_factor"),
        weighted_mean(watch_ratio, recency).alias("weighted_mean_vision_factor"),
        count(rating).alias("n_ratings"),
        avg(rating).alias("mean_rating"),
        weighted_mean(rating, recency).alias("weighted_mean_rating"),
    )


def build_item_scorecard(measures: DataFrame) -> DataFrame:
    """Return the counts, CTRs and weighted means from `compute_item_metrics` output."""
    return measures.drop("sum_vision_factor", "mean_vision_factor", "mean_rating")


def _top_k_by_metric(
    measures: DataFrame,
    k: int,
    metric: str,
    extra_cols: Mapping[str, str],
    decimals: int = 9,
) -> DataFrame:
    """Return the top `k` series by `metric`, rounding so summation order cannot break ties."""
    order = [F.round(metric, decimals).desc_nulls_last(), "series_id"]
    columns = (col(source_col).alias(name) for name, source_col in extra_cols.items())
    return select_top_k(measures, k, order).select(
        "rank", "series_id", *columns, metric
    )


def top_by_vision_mean(
    measures: DataFrame, k: int = 10, min_count: int = 30
) -> DataFrame:
    """Return the top `k` series by recency-weighted mean watch ratio."""
    eligible = measures.filter(col("n_vision") >= min_count)
    extra_cols = {"n": "n_vision", "mean_vision_factor": "mean_vision_factor"}
    return _top_k_by_metric(eligible, k, "weighted_mean_vision_factor", extra_cols)


def top_by_vision_sum(measures: DataFrame, k: int = 10) -> DataFrame:
    """Return the top `k` series by summed watch ratio."""
    eligible = measures.filter(col("n_vision") > 0)
    return _top_k_by_metric(
        eligible, k, "sum_vision_factor", {"n": "n_vision"}, decimals=4
    )


def top_by_rating(measures: DataFrame, k: int = 10, min_count: int = 10) -> DataFrame:
    """Return the top `k` series by recency-weighted mean rating."""
    eligible = measures.filter(col("n_ratings") >= min_count)
    extra_cols = {"n": "n_ratings", "mean_rating": "mean_rating"}
    return _top_k_by_metric(eligible, k, "weighted_mean_rating", extra_cols)


def top_by_purchases(measures: DataFrame, k: int = 10) -> DataFrame:
    """Return the top `k` series by purchase count and, separately, by non-purchase signal count."""
    count_exprs = {
        "purchases": col("n_purchases"),
        "not_purchases": col("n_actions") - col("n_purchases"),
    }
    counts = measures.select(
        "series_id", unpivot_cases(count_exprs, "basis", "n")
    ).filter(col("n") > 0)
    ranked = select_top_k(counts, k, [desc("n"), "series_id"], per=["basis"])
    return ranked.select("basis", "rank", "series_id", "n")


def top_by_signal(measures: DataFrame, k: int = 10) -> DataFrame:
    """Return the top `k` series by positive signal count."""
    return _top_k_by_metric(measures, k, "n_positive", {}).withColumnRenamed(
        "n_positive", "n_interactions"
    )


def top_by_ctr(measures: DataFrame, k: int = 10) -> DataFrame:
    """Return the top `k` series by weighted CTR (the weighted share of positive signals)."""
    return _top_k_by_metric(
        measures, k, "weighted_ctr", {"n_actions": "n_actions", "ctr": "ctr"}
    )


def top_by_ctr_impressed(measures: DataFrame, k: int = 10) -> DataFrame:
    """Apply `top_by_ctr` to the series with at least one negative signal."""
    return top_by_ctr(measures.filter(col("n_positive") < col("n_actions")), k)
