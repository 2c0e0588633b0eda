"""How activity is spread over users, movies, kinds of event and days.

Users and movies are handled in one plan: each event counts once for the `entity` 'user' and once
for 'item', under that entity's `id`. A `scope` is 'total' or the name of one kind of event.
Everything starts from a count that is combined before the shuffle, so a dominant id costs no more
than any other. `overall` and `daily` stand for the results of `overall_counts` and `daily_counts`.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_position,
    array_repeat,
    broadcast,
    col,
    collect_list,
    concat,
    count,
    count_if,
    desc,
    explode,
    lit,
    sort_array,
    struct,
    try_divide,
    when,
)

from slatecraft.analysis.events import tallied
from slatecraft.functions.codes import INTERACTION_TYPES, decode, is_movie, is_present
from slatecraft.functions.numeric import total
from slatecraft.functions.time import utc_date
from slatecraft.operators.histogram import histogram
from slatecraft.operators.ranking import extreme_rows, top_rows
from slatecraft.operators.reshape import one_row_each
from slatecraft.sources.scratch import materialize

ENTITY_COLUMNS = {"user": "user_id", "item": "series_id"}
SCOPES = ("total", *INTERACTION_TYPES.values())


def by_entity(events: DataFrame, *kept: str) -> DataFrame:
    """Each event twice: with the `entity` and `id` of its user, and of its item."""
    ids = [col(column).alias(entity) for entity, column in ENTITY_COLUMNS.items()]
    return events.unpivot(list(kept), ids, "entity", "id")


def movie_events(interactions: DataFrame) -> DataFrame:
    """The movie events with their UTC `date`."""
    return interactions.filter(is_movie()).withColumn(
        "date", utc_date("utc_ts_milliseconds")
    )


def scope_counts(
    events: DataFrame, kinds: Mapping[object, str], *per: str
) -> DataFrame:
    """One row per entity and id with its `total` of events and a count for each named kind."""
    kind = col("interaction_type")
    return (
        by_entity(events, "interaction_type", *per)
        .groupBy("entity", "id", *per)
        .agg(
            count("*").alias("total"),
            *(count_if(kind == value).alias(name) for value, name in kinds.items()),
        )
    )


def overall_counts(interactions: DataFrame) -> DataFrame:
    """The `scope_counts` of all movie events."""
    return scope_counts(movie_events(interactions), INTERACTION_TYPES)


def over_all_days(daily: DataFrame) -> DataFrame:
    """The `overall_counts`, added up from `daily_counts`, with each id's `first_day`."""
    sums = (F.sum(scope).alias(scope) for scope in SCOPES)
    return daily.groupBy("entity", "id").agg(*sums, F.min("date").alias("first_day"))


def scope_reach(counts: DataFrame) -> DataFrame:
    """Exact `n_rows`, `n_users` and `n_items` of every scope in some `scope_counts`.

    Each row also holds the figures of all scopes, as one struct column per scope.
    """
    scopes = counts.drop("entity", "id").columns
    is_user = col("entity") == "user"
    figures = [
        struct(
            total(when(is_user, col(scope))).alias("n_rows"),
            count_if(is_user & (col(scope) > 0)).alias("n_users"),
            count_if(~is_user & (col(scope) > 0)).alias("n_items"),
        ).alias(scope)
        for scope in scopes
    ]
    return (
        counts.agg(*figures)
        .select(
            "*", one_row_each({scope: col(scope) for scope in scopes}, "scope", "own")
        )
        .select("scope", "own.*", *scopes)
    )


def interaction_type_profile(overall: DataFrame, tally: DataFrame) -> DataFrame:
    """Per kind of movie event: volume, reach, and how often it has a slate, share or rating."""
    reach = scope_reach(overall.select("entity", "id", *SCOPES)).select(
        col("scope").alias("interaction_type"),
        "n_rows",
        try_divide("n_rows", "total.n_rows").alias("share"),
        "n_users",
        "n_items",
        (100 * try_divide("n_users", "total.n_users")).alias("users_pct"),
        (100 * try_divide("n_items", "total.n_items")).alias("items_pct"),
    )
    filled = (
        tally.filter(is_movie())
        .groupBy("interaction_type")
        .agg(
            tallied(is_present("recommendation_id")).alias("n_from_slate"),
            tallied(is_present("vision_factor")).alias("n_with_vision"),
            tallied(is_present("explicit_rating")).alias("n_with_rating"),
        )
        .withColumn("interaction_type", decode("interaction_type", INTERACTION_TYPES))
    )
    return reach.join(filled, "interaction_type")


def activity_counts(overall: DataFrame) -> DataFrame:
    """The number of movie events, `n`, of every entity, id and scope that has any."""
    return overall.unpivot(["entity", "id"], list(SCOPES), "scope", "n").filter(
        col("n") > 0
    )


def activity_histograms(counts: DataFrame, bins: int = 20) -> DataFrame:
    """The distribution of `activity_counts` over ids, per entity and scope."""
    return histogram(counts, "n", bins, per=["entity", "scope"])


def most_active_side_by_side(counts: DataFrame, k: int = 10) -> DataFrame:
    """The `k` ids with the highest `activity_counts`, with a pair of columns for each scope."""
    leaders = top_rows(counts, k, [desc("n"), "id"], per=["entity", "scope"])
    cells = [
        F.max(when(col("scope") == scope, col(field))).alias(f"{scope}_{field}")
        for scope in SCOPES
        for field in ("id", "n")
    ]
    return leaders.groupBy("entity", "rank").agg(*cells)


def daily_counts(interactions: DataFrame) -> DataFrame:
    """The `scope_counts` of the movie events per `date`: at most one row a day for any id."""
    return scope_counts(movie_events(interactions), INTERACTION_TYPES, "date")


def daily_figures(counts: DataFrame, active: Column, new: Column) -> DataFrame:
    """Add up `daily_counts` per date. Each row adds `active` and `new` to its entity's figures."""
    is_user = col("entity") == "user"
    kinds = [
        F.sum(when(is_user & (col(name) > 0), col(name))).alias(f"n_{name}")
        for name in INTERACTION_TYPES.values()
    ]
    return counts.groupBy("date").agg(
        total(when(is_user, active)).alias("n_users"),
        total(when(~is_user, active)).alias("n_items"),
        total(when(is_user, col("total"))).alias("n_actions"),
        *kinds,
        total(when(is_user, new)).alias("n_new_users"),
        total(when(~is_user, new)).alias("n_new_items"),
    )


def daily_stats(daily: DataFrame, all_days: DataFrame | None = None) -> DataFrame:
    """Per day the active and first-seen users and movies, and the events of each kind.

    A stored result of `over_all_days`, given as `all_days`, spares sorting `daily` by id.
    """
    if all_days is None:
        first_day = F.min("date").over(Window.partitionBy("entity", "id"))
        counts = daily.withColumn("is_new", col("date") == first_day)
        return daily_figures(counts, active=lit(1), new=col("is_new").cast("int"))
    firsts = all_days.select(
        "entity", col("first_day").alias("date"), lit(1).alias("new")
    )
    counts = daily.withColumn("active", lit(1)).unionByName(
        firsts.filter(col("date").isNotNull()), allowMissingColumns=True
    )
    return daily_figures(counts, col("active"), col("new"))


def _active_days(rows: DataFrame) -> Column:
    """The sorted dates of some rows, as one array, which the calendar keeps small."""
    days = rows.select("date").distinct()
    return days.agg(sort_array(collect_list("date"))).scalar()


def activity_day_matrix(interactions: DataFrame) -> DataFrame:
    """Per entity and id its `total` and its `daily_counts` over all active days."""

    def with_zeros(counts: Column, size: Column) -> Column:
        return concat(counts, array_repeat(lit(0), (size - F.size(counts)).cast("int")))

    filled = aggregate(
        "cells",
        array().cast("array<bigint>"),
        lambda counts, cell: array_append(
            with_zeros(counts, cell["place"] - 1), cell["total"]
        ),
        lambda counts: with_zeros(counts, col("n_days")),
    )
    return (
        daily_counts(interactions)
        .withColumn("days", _active_days(movie_events(interactions)))
        .withColumn("place", array_position("days", col("date")))
        .groupBy("entity", "id")
        .agg(
            F.sum("total").alias("total"),
            F.max(F.size("days")).alias("n_days"),
            sort_array(collect_list(struct("place", "total"))).alias("cells"),
        )
        .select("entity", "id", "total", filled.alias("daily_counts"))
    )


def activity_extremes_by_day(
    overall: DataFrame, daily: DataFrame, k: int = 10, days: DataFrame | None = None
) -> DataFrame:
    """The events on every active day of the `k` most and `k` least active ids of each entity.

    A smaller table with the same dates as `daily`, given as `days`, spares one scan of it.
    """
    totals = overall.select("entity", "id", "total")
    extremes = extreme_rows(totals, k, "total", "id", ("most", "least"), per=["entity"])
    # `chosen` has at most 4 * k rows. It is stored, or each use would rank all ids anew.
    chosen = materialize(extremes.drop("total"))
    active = daily.join(broadcast(chosen), ["entity", "id"])
    every_day = chosen.withColumn(
        "days", _active_days(daily if days is None else days)
    ).select(*chosen.columns, explode("days").alias("date"))
    return (
        active.select(*chosen.columns, "date", col("total").alias("n"))
        .unionByName(every_day.withColumn("n", lit(0)))
        .groupBy("entity", "side", "rank", "date", "id")
        .agg(F.sum("n").alias("n"))
    )
