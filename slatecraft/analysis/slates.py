"""Slate log profiling and data quality checks for the event-to-slate join."""

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    posexplode,
    when,
)

from slatecraft.analysis.events import value_counts
from slatecraft.datasets.lists import (
    get_movie_views,
    deduplicate_views,
    build_slate_join,
    slates,
)
from slatecraft.datasets.preparation import compute_click_statistics
from slatecraft.functions.arrays import count_non_null, count_occurrences
from slatecraft.functions.codes import has_slate_id, click_label, is_movie, is_view
from slatecraft.functions.time import utc_date, utc_timestamp
from slatecraft.operators.histogram import compute_histogram
from slatecraft.operators.reshape import union_with_label
from slatecraft.operators.splits import drop_overlapping_keys, split_by_date
from slatecraft.sources.scratch import materialize
from slatecraft.sources.tables import RawLogs


def row_positions(impressions: DataFrame) -> DataFrame:
    """Count logged slates by their row position on the screen."""
    return value_counts(impressions, "row_position")


def length_histogram(impressions: DataFrame, bins: int = 20) -> DataFrame:
    """Compute a histogram of the reported slate lengths."""
    return compute_histogram(impressions, "recommendation_list_length", bins)


def audit_slate_join(logs: RawLogs) -> DataFrame:
    """Count events that reference a slate, by day and join outcome.

    'no_slate' and 'empty_slate' drop the event, 'not_shown' produces a list with no click, and
    'repeated_slate' and 'shown_repeatedly' cause row fan-out. All other events are 'ok'.
    """
    events = (
        logs.interactions.filter(has_slate_id())
        .groupBy(
            "recommendation_id",
            "series_id",
            utc_date("utc_ts_milliseconds").alias("date"),
        )
        .agg(count("*").alias("n_events"))
    )
    # `items` is only used for slates logged exactly once, so `any_value` is safe.
    unique_slates = materialize(
        slates(logs.impressions)
        .groupBy("recommendation_id")
        .agg(count("*").alias("n_logged"), any_value("items").alias("items"))
    )
    times_shown = count_occurrences("items", "series_id")
    status = (
        when(col("n_logged").isNull(), "no_slate")
        .when(col("n_logged") > 1, "repeated_slate")
        .when(count_non_null("items") == 0, "empty_slate")
        .when(times_shown == 0, "not_shown")
        .when(times_shown > 1, "shown_repeatedly")
        .otherwise("ok")
    )
    return (
        events.join(unique_slates, "recommendation_id", "left")
        .groupBy("date", status.alias("status"))
        .agg(
            F.sum("n_events").alias("n_events"),
            count_distinct("recommendation_id").alias("n_slates"),
        )
    )


def compute_ctr_by_position(logs: RawLogs) -> DataFrame:
    """Compute click statistics per 1-based position (`place`) over the slates of movie views.

    The drop-off in CTR indicates position bias: how much of an item's CTR is due to placement.
    """
    views = deduplicate_views(get_movie_views(logs.interactions)).filter(has_slate_id())
    entries = (
        build_slate_join(logs)
        .inner(views)
        .select("*", posexplode("items").alias("i", "item"))
    )
    labelled = entries.filter(col("item").isNotNull()).select(
        (col("i") + 1).alias("place"), click_label("item", "clicked").alias("target")
    )
    return compute_click_statistics(labelled, ["place"])


def build_exposure_matrix(logs: RawLogs, unlinked_slates: DataFrame) -> DataFrame:
    """Count impressions per user and series, for slates with and without linked events."""
    viewers = (
        logs.interactions.filter(has_slate_id())
        .select("recommendation_id", "user_id")
        .distinct()
    )
    sources = {
        "linked": build_slate_join(logs).inner(viewers),
        "unlinked": unlinked_slates.withColumnRenamed(
            "recommended_series_list", "items"
        ),
    }
    is_linked = col("source") == "linked"
    return (
        union_with_label(sources, "source")
        .withColumn("series_id", explode("items"))
        .filter(col("series_id").isNotNull())
        .groupBy("user_id", "series_id")
        .agg(
            count_if(is_linked).alias("n_linked"),
            count_if(~is_linked).alias("n_unlinked"),
            count("*").alias("n_total"),
        )
    )


def split_views_without_overlap(
    interactions: DataFrame, split_date: dt.date
) -> DataFrame:
    """Split slate-attributed movie views by date, dropping slates that appear in both splits."""
    views = interactions.filter(is_movie() & is_view() & has_slate_id())
    split_views = views.withColumn(
        "timestamp", utc_timestamp("utc_ts_milliseconds")
    ).select(
        split_by_date(split_date).alias("split"),
        "timestamp",
        "recommendation_id",
        "user_id",
        "series_id",
    )
    return drop_overlapping_keys(split_views, "recommendation_id")
