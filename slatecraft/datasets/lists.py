"""Build ranking lists, each pairing a movie view with the items shown in its slate.

A slate id may appear in several impression rows, and a list includes the items from all of them.
Those rows are never merged. Each remains a *chunk* of the list, with its items in an array, and
filters and joins operate on chunks. Only the final step explodes them to one row per shown item.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode_outer,
    lit,
    monotonically_increasing_id,
    struct,
)

from slatecraft.functions.arrays import count_non_null, count_occurrences
from slatecraft.functions.codes import (
    MISSING,
    has_slate_id,
    click_label,
    is_movie,
    is_view,
)
from slatecraft.functions.time import utc_timestamp
from slatecraft.operators.history import HistorySpec
from slatecraft.operators.numbering import add_row_numbers
from slatecraft.operators.skew import SaltedJoin, find_hot_keys
from slatecraft.sources.scratch import materialize
from slatecraft.sources.tables import RawLogs

HISTORY_SIZE = 10


def views(interactions: DataFrame) -> DataFrame:
    """Select view events as `user`, `ms`, `recommendation_id` (-1 if missing) and `clicked`."""
    return interactions.filter(is_view()).select(
        col("user_id").alias("user"),
        col("utc_ts_milliseconds").alias("ms"),
        coalesce("recommendation_id", lit(MISSING)).alias("recommendation_id"),
        col("series_id").alias("clicked"),
    )


def get_movie_views(interactions: DataFrame) -> DataFrame:
    """Return movie view events with the same schema as `views`."""
    return views(interactions.filter(is_movie()))


def deduplicate_views(views_df: DataFrame) -> DataFrame:
    """Keep one view per user and millisecond, choosing the lowest slate id, then series id."""
    min_view = F.min(struct("recommendation_id", "clicked"))
    return (
        views_df.groupBy("user", "ms")
        .agg(min_view.alias("view"))
        .select("user", "ms", "view.*")
    )


def slates(impressions: DataFrame) -> DataFrame:
    """Select `recommendation_id` and `items` from impressions that have a slate id."""
    valid_df = impressions.filter(has_slate_id())
    return valid_df.select(
        "recommendation_id", col("recommended_series_list").alias("items")
    )


def build_slate_join(logs: RawLogs) -> SaltedJoin:
    """Build the salted join that adds slate `items` to events from these logs."""
    events = logs.interactions.filter(has_slate_id())
    return SaltedJoin(
        events, slates(logs.impressions), "recommendation_id", either_side=True
    )


def explode_items(chunks: DataFrame, keep_gaps: bool = False) -> DataFrame:
    """Explode `items` to one row per `item`, with `target` set to 1 for the `clicked` item.

    With `keep_gaps`, null entries are kept and an empty slate produces one null item.
    """
    exploded = chunks.withColumn("item", explode_outer("items")).drop("items")
    if not keep_gaps:
        exploded = exploded.filter(col("item").isNotNull())
    return exploded.withColumn("target", click_label("item", "clicked"))


def _lists(interactions: DataFrame, slate_join: SaltedJoin) -> DataFrame:
    """Return one row per list with its view event and counts of non-null and clicked items."""
    movie_views = deduplicate_views(get_movie_views(interactions)).filter(
        has_slate_id()
    )
    # Leave the slate id out of the grouping keys, or a hot slate's lists would stay in one task.
    return (
        slate_join.inner(movie_views)
        .groupBy("user", "ms")
        .agg(
            F.min("recommendation_id").alias("recommendation_id"),
            F.min("clicked").alias("clicked"),
            F.sum(count_non_null("items")).alias("n_rows"),
            F.sum(count_occurrences("items", "clicked")).alias("n_clicks"),
        )
        .withColumn("timestamp", utc_timestamp("ms"))
    )


def labelled_lists(logs: RawLogs) -> DataFrame:
    """Return one labelled row per list entry, with consecutive list ids starting at 0."""
    slate_join = build_slate_join(logs)
    lists = _lists(logs.interactions, slate_join).drop("ms", "n_rows", "n_clicks")
    rows = explode_items(
        slate_join.inner(add_row_numbers(lists, "list_id").rows), keep_gaps=True
    )
    return rows.select("timestamp", "list_id", "user", "item", "target")


def build_list_chunks(logs: RawLogs) -> DataFrame:
    """Build all list chunks and materialize them, since every downstream step reads them.

    Each chunk has its own `items`, plus its list's `list_id`, `user`, `ms`, `timestamp` and
    `clicked` series. `n_rows` and `n_clicks` count the non-null and clicked items across the
    whole list.
    """
    slate_join = build_slate_join(logs)
    # Sort so that the generated ids are deterministic across task retries.
    lists = _lists(logs.interactions, slate_join).sortWithinPartitions("ms", "user")
    lists_with_ids = lists.withColumn("list_id", monotonically_increasing_id())
    return materialize(slate_join.inner(lists_with_ids).drop("recommendation_id"))


def build_view_histories(
    interactions: DataFrame, size: int = HISTORY_SIZE
) -> DataFrame:
    """Return every movie view, with or without a slate, and the user's preceding movie views."""
    movie_views = get_movie_views(interactions)
    spec = HistorySpec("user", ("ms",), "clicked", size, padding=MISSING)
    return spec.attach(
        deduplicate_views(movie_views), find_hot_keys(movie_views, "user")
    ).select(
        col("user").alias("user_id"),
        utc_timestamp("ms").alias("timestamp"),
        col("clicked").alias("series_id"),
        "user_history",
    )
