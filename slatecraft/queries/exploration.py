"""Queries that profile the event log and the slate log."""

from pyspark.sql import DataFrame, SparkSession

from slatecraft.analysis import activity, events, sketches, slates
from slatecraft.plans.reports import explore
from slatecraft.sources.scratch import materialize, scratch_path
from slatecraft.sources.tables import read_raw_logs, read_table, list_published_tables


def exploration_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the full exploratory analysis and list the published tables."""
    return list_published_tables(
        spark, explore(spark, data_dir, scratch_path(spark, "exploration"))
    )


def decoded_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return movie events in time order, with decoded timestamps, dates and type names."""
    return events.decode_movie_events(read_table(spark, data_dir, "interactions"))


def item_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events by item type."""
    return events.item_type_counts(_read_event_counts(spark, data_dir))


def duplicate_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile duplicate movie events by full row and at two coarser grains."""
    return events.duplicate_profile(read_table(spark, data_dir, "interactions"))


def feedback_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that view events coincide with watch ratios and rating events with rating values."""
    return events.feedback_consistency(_read_event_counts(spark, data_dir))


def feedback_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count movie events by watch ratio and by rating value."""
    return events.feedback_value_counts(_read_event_counts(spark, data_dir))


def vision_factor_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 20-bin histogram of movie watch ratios (`vision_factor`)."""
    return events.vision_factor_histogram(_read_event_counts(spark, data_dir))


def interaction_type_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the volume, reach and field completeness of movie events by interaction type."""
    interactions = read_table(spark, data_dir, "interactions")
    total_counts = activity.count_movie_events(interactions)
    return activity.interaction_type_profile(
        total_counts, events.with_unit_counts(interactions)
    )


def daily_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily counts of active and new users and movies, and of events by type."""
    return activity.daily_stats(
        activity.daily_counts(read_table(spark, data_dir, "interactions"))
    )


def activity_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events per user and per movie, in total and by interaction type."""
    total_counts = activity.count_movie_events(
        read_table(spark, data_dir, "interactions")
    )
    return activity.unpivot_activity_counts(total_counts)


def activity_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 20-bin histograms of event counts per user and per movie."""
    return activity.activity_histograms(activity_counts(spark, data_dir))


def most_active_side_by_side(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most active users and movies, overall and by interaction type."""
    return activity.most_active_side_by_side(activity_counts(spark, data_dir))


def activity_day_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the user-by-day and movie-by-day matrices of event counts."""
    return activity.build_daily_activity_matrix(
        read_table(spark, data_dir, "interactions")
    )


def activity_extremes_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily event counts for the ten most and ten least active users and movies."""
    daily_counts = materialize(
        activity.daily_counts(read_table(spark, data_dir, "interactions"))
    )
    return activity.activity_extremes_by_day(
        activity.aggregate_daily_counts(daily_counts), daily_counts
    )


def approx_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct user and movie counts by day and interaction type, and overall."""
    return sketches.approximate_reach(read_table(spark, data_dir, "interactions"))


def approx_most_active(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the heavy hitters: users and movies with at least 0.5% of movie events."""
    return sketches.approximate_most_active(read_table(spark, data_dir, "interactions"))


def slate_row_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count slates by row position on the screen."""
    return slates.row_positions(read_table(spark, data_dir, "impressions"))


def slate_length_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 20-bin histogram of slate lengths."""
    return slates.length_histogram(read_table(spark, data_dir, "impressions"))


def slate_link_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the event-slate join by day for dropped, mislabelled or duplicated training rows."""
    return slates.audit_slate_join(read_raw_logs(spark, data_dir))


def ctr_by_slate_place(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the click-through rate by position within a slate."""
    return slates.compute_ctr_by_position(read_raw_logs(spark, data_dir))


def exposure_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count impressions per user and series, with and without linked events."""
    unlinked_impressions = read_table(spark, data_dir, "impressions_unlinked")
    return slates.build_exposure_matrix(
        read_raw_logs(spark, data_dir), unlinked_impressions
    )


def _read_event_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return events.with_unit_counts(read_table(spark, data_dir, "interactions"))
