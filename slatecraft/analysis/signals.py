"""Derive weighted positive and negative signals from movie events and their slates."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    explode_outer,
    expr,
    lit,
    sqrt,
    try_divide,
    when,
)

from slatecraft.analysis.activity import count_events_by_scope, compute_scope_reach
from slatecraft.analysis.events import with_unit_counts
from slatecraft.datasets.lists import build_slate_join
from slatecraft.functions.codes import (
    INTERACTION_TYPES,
    MISSING,
    has_slate_id,
    decode,
    is_movie,
    fill_missing,
)
from slatecraft.functions.time import MS_PER_DAY, utc_timestamp
from slatecraft.operators.histogram import compute_histogram
from slatecraft.session import run_concurrently
from slatecraft.sources.tables import RawLogs

IMPRESSION = "impressions"
SIGNAL_TYPES = (*INTERACTION_TYPES.values(), IMPRESSION)

MIN_POSITIVE_RATING = 3
RATED_WEIGHT = 1.0
DEFAULT_WEIGHT = 0.5


def build_signal_table(logs: RawLogs) -> DataFrame:
    """Build the signal table for all movie events. See `explode_signals`."""
    return explode_signals(
        build_signal_chunks(logs, with_unit_counts(logs.interactions))
    )


def build_signal_chunks(logs: RawLogs, tally: DataFrame) -> DataFrame:
    """Return movie events with their recency weights and unexploded slate `items` arrays.

    The time range for recency comes from `tally`, which holds counts of the same events.
    """
    movies = logs.interactions.filter(is_movie())
    movie_counts = tally.filter(is_movie())
    tasks = [
        lambda: _with_recency_weight(movies, movie_counts),
        lambda: build_slate_join(logs),
    ]
    events, slate_join = run_concurrently(movies.sparkSession, tasks)
    # Most events have no slate and share the join key -1, so they bypass the join to avoid skew.
    joined = slate_join.left_outer(events.filter(has_slate_id()))
    return joined.unionByName(events.filter(~has_slate_id()), allowMissingColumns=True)


def explode_signals(chunks: DataFrame) -> DataFrame:
    """Explode `build_signal_chunks` output to one row per movie event and slate entry.

    The event's own series is a positive `signal` unless it got a low rating. All other slate
    entries become negative signals of type 'impressions'. `interaction_weight` measures
    engagement, `time_weight` measures recency, and `final_signal_weight` is their mean.
    """
    entries = chunks.withColumn("entry", explode_outer("items"))

    is_event_item = ~has_slate_id() | col("entry").eqNullSafe(col("series_id"))
    rating = col("explicit_rating")
    is_low_rating = col("interaction_type").eqNullSafe("ratings") & (
        rating < MIN_POSITIVE_RATING
    )
    watch_ratio = when(is_event_item, col("vision_factor")).otherwise(MISSING)
    engagement = (
        when(rating != MISSING, RATED_WEIGHT)
        .when(watch_ratio != MISSING, watch_ratio)
        .otherwise(DEFAULT_WEIGHT)
    )
    return entries.select(
        "timestamp",
        "user_id",
        coalesce("entry", "series_id").alias("series_id"),
        "recommendation_id",
        when(is_event_item, col("interaction_type"))
        .otherwise(IMPRESSION)
        .alias("interaction_type"),
        watch_ratio.alias("vision_factor"),
        "explicit_rating",
        (is_event_item & ~is_low_rating).cast("int").alias("signal"),
        engagement.alias("interaction_weight"),
        "days_ago",
        "time_weight",
        ((engagement + col("time_weight")) / 2).alias("final_signal_weight"),
    )


def _with_recency_weight(events: DataFrame, tally: DataFrame) -> DataFrame:
    """Map events to signal columns, with a weight that decays from 1 to 0 on the oldest day."""
    ts_col = "utc_ts_milliseconds"
    earliest, latest = tally.agg(F.min("earliest"), F.max("latest")).fillna(0).first()
    span_days = lit((latest - earliest) // MS_PER_DAY)
    days_ago = expr(f"({latest}L - {ts_col}) div {MS_PER_DAY}")
    optional_cols = ("recommendation_id", "vision_factor", "explicit_rating")
    return events.select(
        utc_timestamp(ts_col).alias("timestamp"),
        "user_id",
        "series_id",
        decode("interaction_type", INTERACTION_TYPES).alias("interaction_type"),
        *(fill_missing(field).alias(field) for field in optional_cols),
        days_ago.alias("days_ago"),
        sqrt(try_divide(span_days - days_ago, span_days)).alias("time_weight"),
    )


def signal_summary(signals: DataFrame) -> DataFrame:
    """Summarize rows, share, users and items per observed signal type, plus a 'total' row."""
    is_total = col("scope") == "total"
    n_known_type: Column = sum(col(f"{name}.n_rows") for name in SIGNAL_TYPES)
    return (
        compute_scope_reach(
            count_events_by_scope(signals, {name: name for name in SIGNAL_TYPES})
        )
        .filter(is_total | (col("n_rows") > 0))
        .select(
            col("scope").alias("interaction_type"),
            "n_rows",
            when(~is_total, try_divide("n_rows", n_known_type)).alias("share"),
            "n_users",
            "n_items",
        )
    )


def signal_weight_histograms(signals: DataFrame, bins: int = 50) -> DataFrame:
    """Compute histograms of final weights for impressions, interactions and all signals."""
    scope = when(col("interaction_type") == IMPRESSION, IMPRESSION).otherwise(
        "interactions"
    )
    scoped = signals.withColumn("scope", explode(array(scope, lit("total"))))
    return compute_histogram(scoped, "final_signal_weight", bins, per=["scope"])
