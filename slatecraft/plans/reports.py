"""Jobs that publish named report tables."""

from collections.abc import Callable
from contextlib import ExitStack
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from slatecraft.analysis import activity, events, popularity, signals, slates
from slatecraft.datasets.preparation import compute_click_statistics
from slatecraft.datasets.store import read_datasets
from slatecraft.evaluation.baselines import baseline_metrics, get_top_and_bottom_items
from slatecraft.session import run_concurrently
from slatecraft.sources.scratch import ScratchTable, materialize
from slatecraft.sources.tables import RawLogs, publish_tables, read_raw_logs


class UnclickedListError(ValueError):
    """Raised in strict mode when a validation list has no clicks."""


def evaluate_baselines(
    spark: SparkSession, datasets_dir: str, output_dir: str, strict: bool = False
) -> str:
    """Publish baseline_metrics, most_clicked_items and least_clicked_items.

    Validation lists with no clicks are excluded and counted, or fail the job in strict mode.
    """
    datasets = read_datasets(spark, datasets_dir)
    if strict:
        list_stats = compute_click_statistics(datasets.validation, ["list_id"])
        if unclicked := list_stats.filter(col("n_clicks") == 0).first():
            raise UnclickedListError(
                f"validation list {unclicked.list_id} has no click"
            )
    item_stats = materialize(compute_click_statistics(datasets.train, ["item_idx"]))
    ranked_items = get_top_and_bottom_items(item_stats)
    reports = {
        "baseline_metrics": baseline_metrics(datasets.validation, item_stats),
        "most_clicked_items": ranked_items.filter(col("side") == "top").drop("side"),
        "least_clicked_items": ranked_items.filter(col("side") == "bottom").drop(
            "side"
        ),
    }
    return publish_tables(spark, output_dir, reports)


def explore(spark: SparkSession, logs_dir: str, output_dir: str) -> str:
    """Publish the full exploratory analysis of the raw logs as 21 reports.

    Events are aggregated once by ID and day, once by feedback type and once into signals. All
    event reports except the duplicate profile are derived from these materialized aggregates.
    """
    logs = read_raw_logs(spark, logs_dir)
    with ExitStack() as stack:

        def write_scratch(df: DataFrame) -> DataFrame:
            return stack.enter_context(ScratchTable(df))

        return publish_tables(
            spark, output_dir, _build_exploration_reports(logs, write_scratch)
        )


def _build_exploration_reports(
    logs: RawLogs, write_scratch: Callable[[DataFrame], DataFrame]
) -> dict[str, DataFrame]:
    interactions, impressions = logs
    spark = interactions.sparkSession

    def aggregate_activity() -> tuple[DataFrame, DataFrame, DataFrame]:
        by_day = write_scratch(activity.daily_counts(interactions))
        by_id = write_scratch(activity.aggregate_daily_counts(by_day))
        return by_day, by_id, write_scratch(activity.daily_stats(by_day, by_id))

    def aggregate_signals() -> tuple[DataFrame, DataFrame, DataFrame]:
        by_feedback = write_scratch(events.aggregate_event_counts(interactions))
        exploded = signals.explode_signals(
            write_scratch(signals.build_signal_chunks(logs, by_feedback))
        )
        return (
            by_feedback,
            exploded,
            write_scratch(popularity.compute_item_metrics(exploded)),
        )

    (daily_counts, totals, daily_stats), (event_counts, signals_df, item_metrics) = (
        run_concurrently(spark, [aggregate_activity, aggregate_signals])
    )
    activity_counts = activity.unpivot_activity_counts(totals)
    builders = {
        "item_type_counts": partial(events.item_type_counts, event_counts),
        "duplicate_profile": partial(events.duplicate_profile, interactions),
        "interaction_type_profile": partial(
            activity.interaction_type_profile, totals, event_counts
        ),
        "activity_histograms": partial(activity.activity_histograms, activity_counts),
        "most_active_side_by_side": partial(
            activity.most_active_side_by_side, activity_counts
        ),
        "feedback_consistency": partial(events.feedback_consistency, event_counts),
        "feedback_value_counts": partial(events.feedback_value_counts, event_counts),
        "vision_factor_histogram": partial(
            events.vision_factor_histogram, event_counts
        ),
        "daily_stats": lambda: daily_stats,
        "activity_extremes_by_day": partial(
            activity.activity_extremes_by_day, totals, daily_counts, days=daily_stats
        ),
        "slate_row_positions": partial(slates.row_positions, impressions),
        "slate_length_histogram": partial(slates.length_histogram, impressions),
        "signal_summary": partial(signals.signal_summary, signals_df),
        "signal_weight_histograms": partial(
            signals.signal_weight_histograms, signals_df
        ),
        "top_by_vision_mean": partial(popularity.top_by_vision_mean, item_metrics),
        "top_by_vision_sum": partial(popularity.top_by_vision_sum, item_metrics),
        "top_by_rating": partial(popularity.top_by_rating, item_metrics),
        "top_by_purchases": partial(popularity.top_by_purchases, item_metrics),
        "top_by_signal": partial(popularity.top_by_signal, item_metrics),
        "top_by_ctr": partial(popularity.top_by_ctr, item_metrics),
        "top_by_ctr_impressed": partial(popularity.top_by_ctr_impressed, item_metrics),
    }
    return dict(zip(builders, run_concurrently(spark, builders.values())))
