"""Streaming jobs that aggregate events by user and by day."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_repeat,
    col,
    collect_list,
    collect_set,
    concat,
    current_timestamp,
    desc,
    explode,
    inline,
    lit,
    sort_array,
    struct,
    when,
)

from slatecraft.analysis.activity import (
    ENTITY_COLUMNS,
    explode_by_entity,
    aggregate_daily_metrics,
    get_movie_events,
)
from slatecraft.datasets.lists import HISTORY_SIZE, get_movie_views, deduplicate_views
from slatecraft.functions.codes import INTERACTION_TYPES, MISSING
from slatecraft.functions.time import utc_timestamp
from slatecraft.operators.ranking import select_top_k
from slatecraft.operators.reshape import union_with_label
from slatecraft.streaming.job import (
    BATCH_TIME_COL,
    IS_NEW_COL,
    StreamJob,
    aggregate_with_state,
)
from slatecraft.streaming.table import make_sum_merge


class UserHistoriesStream(StreamJob):
    """Maintains each user's latest movie view and the `size` views before it.

    Only a user's latest `size + 1` views are ever needed. The table stores them in one row per
    user, with timestamps, so that late-arriving views can be inserted in order.
    """

    def __init__(self, spark: SparkSession, folder: str, size: int = HISTORY_SIZE):
        super().__init__(spark, folder)
        self._size = size
        self._users = self.table(
            "users",
            "user_id bigint,"
            " views array<struct<ms bigint, recommendation_id bigint, clicked bigint>>",
            lambda df: self._latest(
                df.select(df.user_id.alias("user"), inline("views"))
            ),
        )

    def _latest(self, views: DataFrame) -> DataFrame:
        latest_views = select_top_k(
            deduplicate_views(views), self._size + 1, [desc("ms")], per=["user"]
        )
        history = sort_array(collect_list(struct("ms", "recommendation_id", "clicked")))
        return latest_views.groupBy(col("user").alias("user_id")).agg(
            history.alias("views")
        )

    def store(self, batch: DataFrame, batch_id: int) -> None:
        self._users.upsert(self._latest(get_movie_views(batch)), batch_id)

    def result(self) -> DataFrame:
        padded_history = concat(array_repeat(lit(MISSING), self._size), "views.clicked")
        return (
            self._users.read()
            .withColumn("latest", array_max("views"))
            .select(
                "user_id",
                utc_timestamp("latest.ms").alias("timestamp"),
                col("latest.clicked").alias("series_id"),
                F.slice(padded_history, -self._size - 1, self._size).alias(
                    "user_history"
                ),
            )
        )


class DailyStatsStream(StreamJob):
    """Maintains exact daily activity metrics, correcting past days for late-arriving rows.

    The state store tracks the active days of each user and movie, so the cost of a batch does not
    grow with history. Each batch produces per-day deltas. If a late row moves an id's first-seen
    date earlier, the delta is +1 for the new date and -1 for the previous one.
    """

    has_state = True

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._days = self.table(
            "days",
            "date date, n_users bigint, n_items bigint, n_actions bigint, n_views bigint,"
            " n_details bigint, n_ratings bigint, n_purchases bigint, n_new_users bigint,"
            " n_new_items bigint",
            make_sum_merge(["date"]),
        )

    def select(self, stream: DataFrame) -> DataFrame:
        """Emit rows tagged by `change`: an 'event', or an id's new 'active_day' or 'first_day'.

        A `collect_set` aggregation makes each task sort its entire input. Active days need no set,
        so they are aggregated separately, and first-seen dates use one narrow row per event.
        """
        events = get_movie_events(stream)
        dated_events = events.filter(col("date").isNotNull())
        active_days = aggregate_with_state(
            explode_by_entity(dated_events, "date"), ("entity", "id", "date")
        )
        first_seen = {
            entity: _get_first_seen_updates(dated_events, id_col)
            for entity, id_col in ENTITY_COLUMNS.items()
        }
        changes = {
            "event": events.select("date", "interaction_type"),
            "active_day": active_days.filter(IS_NEW_COL).drop(IS_NEW_COL),
            "first_day": union_with_label(first_seen, "entity"),
        }
        return union_with_label(changes, "change")

    def store(self, batch: DataFrame, batch_id: int) -> None:
        events, active_days, first_seen = (
            batch.filter(col("change") == kind)
            for kind in ("event", "active_day", "first_day")
        )
        deltas = _event_counts(events).unionByName(
            _compute_activity_deltas(active_days, first_seen), allowMissingColumns=True
        )
        self._days.upsert(
            aggregate_daily_metrics(deltas, col("active"), col("new")), batch_id
        )

    def result(self) -> DataFrame:
        return self._days.read()


def _event_counts(events: DataFrame) -> DataFrame:
    """Return each event's count deltas, tagged as 'user' because the report sums those rows."""
    event_type = col("interaction_type")
    counts = [
        (event_type == code).cast("int").alias(name)
        for code, name in INTERACTION_TYPES.items()
    ]
    return events.select(
        lit("user").alias("entity"), "date", lit(1).alias("total"), *counts
    )


def _get_first_seen_updates(events: DataFrame, id_col: str) -> DataFrame:
    """Return each `id` in `id_col` whose earliest `date` so far arrived in the current batch.

    For previously seen ids, `dates` holds all active days, bounded by one entry per calendar day.
    """
    id_state = aggregate_with_state(
        events.select(col(id_col).alias("id"), "date"),
        ("id",),
        F.min(struct("date", BATCH_TIME_COL)).alias("first"),
        collect_set("date").alias("dates"),
    )
    is_current_batch = col("first")[BATCH_TIME_COL] == current_timestamp()
    dates = when(~col(IS_NEW_COL), col("dates")).alias("dates")
    return id_state.filter(is_current_batch).select("id", "first.date", dates)


def _compute_activity_deltas(
    active_days: DataFrame, first_seen: DataFrame
) -> DataFrame:
    """Compute a batch's deltas to the `active` and `new` id counts of each `entity` and `date`."""

    def to_deltas(df: DataFrame, active: int = 0, new: int = 0) -> DataFrame:
        return df.select(
            "entity", "date", lit(active).alias("active"), lit(new).alias("new")
        )

    increments = to_deltas(active_days, active=1).union(to_deltas(first_seen, new=1))
    backdated = first_seen.filter(col("dates").isNotNull())
    # Avoid shuffling the batch's active days unless a first-seen date moved earlier.
    if backdated.isEmpty():
        return increments
    previous_first_seen = (
        backdated.select("entity", "id", explode("dates").alias("date"))
        .subtract(active_days.select("entity", "id", "date"))
        .groupBy("entity", "id")
        .agg(F.min("date").alias("date"))
    )
    return increments.union(to_deltas(previous_first_seen, new=-1))
