"""Event log profiling: contents, duplicates and feedback values."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    lit,
    struct,
    when,
)

from slatecraft.functions.codes import (
    INTERACTION_TYPES,
    ITEM_TYPES,
    MISSING,
    RATING,
    VIEW,
    decode,
    is_movie,
    is_present,
)
from slatecraft.functions.numeric import total
from slatecraft.functions.time import utc_date, utc_timestamp
from slatecraft.operators.histogram import compute_histogram
from slatecraft.operators.reshape import unpivot_cases, union_with_label
from slatecraft.operators.skew import with_tie_break
from slatecraft.sources.tables import RawLogs

# Maps each feedback field to the event type expected to populate it.
FEEDBACK_FIELDS = {"vision_factor": VIEW, "explicit_rating": RATING}


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Profile each column's position, type, and row, null and -1 counts, in one scan per table."""

    def profile_table(df: DataFrame) -> DataFrame:
        column_stats = [
            struct(
                lit(name).alias("column_name"),
                lit(position).alias("position"),
                lit(dtype).alias("data_type"),
                count("*").alias("n_rows"),
                count_if(col(name).isNull()).alias("n_null"),
                count_if(
                    lit(False) if dtype.startswith("array") else col(name) == MISSING
                ).alias("n_minus_one"),
            )
            for position, (name, dtype) in enumerate(df.dtypes, start=1)
        ]
        return df.agg(array(*column_stats).alias("columns")).select(inline("columns"))

    return union_with_label(
        {name: profile_table(df) for name, df in tables.items()}, "table_name"
    )


def compute_summary_counts(logs: RawLogs) -> DataFrame:
    """Return one row with distinct counts of `users`, `items`, `series` and `recommendations`."""
    n_slates = logs.impressions.agg(count_distinct("recommendation_id"))
    return logs.interactions.agg(
        count_distinct("user_id").alias("users"),
        count_distinct("item_id").alias("items"),
        count_distinct("series_id").alias("series"),
    ).withColumn("recommendations", n_slates.scalar())


def decode_movie_events(interactions: DataFrame) -> DataFrame:
    """Return movie events sorted by time, with a timestamp, a date and decoded type names."""
    ts_col = "utc_ts_milliseconds"
    return (
        with_tie_break(interactions.filter(is_movie()))
        .orderBy(ts_col, "tie_break")
        .select(
            utc_timestamp(ts_col).alias("timestamp"),
            utc_date(ts_col).alias("date"),
            "*",
        )
        .withColumn("item_type", decode("item_type", ITEM_TYPES))
        .withColumn("interaction_type", decode("interaction_type", INTERACTION_TYPES))
        .drop(ts_col, "tie_break")
    )


def value_counts(df: DataFrame, column: str) -> DataFrame:
    """Return the row count `n` for each non-null value of a column."""
    return df.filter(col(column).isNotNull()).groupBy(column).agg(count("*").alias("n"))


def aggregate_event_counts(interactions: DataFrame) -> DataFrame:
    """Count events (`n`) by item type, event type, feedback values and slate presence.

    All slate ids collapse to one value. Reports with a `tally` parameter accept either this
    aggregate, which is small enough to reuse, or `with_unit_counts` output, which allows column
    pruning per report. `earliest` and `latest` bound each row's event times in milliseconds.
    """
    ts_col = "utc_ts_milliseconds"
    slate_marker = when(is_present("recommendation_id"), 0).alias("recommendation_id")
    grouped = interactions.groupBy(
        "item_type", "interaction_type", *FEEDBACK_FIELDS, slate_marker
    )
    time_bounds = F.min(ts_col).alias("earliest"), F.max(ts_col).alias("latest")
    return grouped.agg(count("*").alias("n"), *time_bounds)


def with_unit_counts(interactions: DataFrame) -> DataFrame:
    """Add `n` = 1, `earliest` and `latest` so that raw events can be passed as a `tally`."""
    ts_col = col("utc_ts_milliseconds")
    return interactions.withColumns({"n": lit(1), "earliest": ts_col, "latest": ts_col})


def count_events_where(condition: Column) -> Column:
    """Return an aggregate expression that sums event counts `n` over rows matching `condition`."""
    return total(when(condition, col("n")))


def item_type_counts(tally: DataFrame) -> DataFrame:
    """Count events per known item type."""
    counts = tally.groupBy("item_type").agg(F.sum("n").alias("n"))
    return counts.withColumn("item_type", decode("item_type", ITEM_TYPES)).dropna()


def duplicate_profile(interactions: DataFrame) -> DataFrame:
    """Count distinct movie events by full row, (user, item, type) and (user, item, type, day).

    Each grain is rolled up from the previous, finer one, so the full log is shuffled only once.
    """
    event_type = col("interaction_type")
    grain = ["user_id", "series_id", "interaction_type"]
    return (
        interactions.filter(is_movie())
        .withColumn(
            "interaction_type", when(event_type.isin(*INTERACTION_TYPES), event_type)
        )
        .groupBy(*interactions.columns)
        .agg(count("*").alias("n_rows"))
        .groupBy(*grain)
        .agg(
            F.sum("n_rows").alias("n_rows"),
            count("*").alias("n_distinct_rows"),
            count_distinct(utc_date("utc_ts_milliseconds")).alias("n_days"),
        )
        .agg(
            total("n_rows").alias("n_rows"),
            total("n_distinct_rows").alias("n_distinct_rows"),
            count("*").alias("n_user_item_type"),
            total("n_days").alias("n_user_item_type_day"),
        )
    )


def feedback_consistency(tally: DataFrame) -> DataFrame:
    """Count the movie events where each feedback field is expected, is populated, and is both."""
    checks = []
    for field, code in FEEDBACK_FIELDS.items():
        is_expected = col("interaction_type") == code
        checks.append(
            struct(
                lit(field).alias("field"),
                count_events_where(is_expected).alias("n_events"),
                count_events_where(is_present(field)).alias("n_values"),
                count_events_where(is_expected & is_present(field)).alias("n_both"),
            )
        )
    return (
        tally.filter(is_movie())
        .agg(array(*checks).alias("checks"))
        .select(inline("checks"))
        .withColumn("counts_agree", col("n_events") == col("n_values"))
    )


def feedback_value_counts(tally: DataFrame) -> DataFrame:
    """Compute each feedback value's count and its share of the field's values, excluding -1."""
    fields = unpivot_cases(
        {field: col(field) for field in FEEDBACK_FIELDS}, "field", "value"
    )
    counts = (
        tally.filter(is_movie())
        .select(fields, "n")
        .dropna()
        .groupBy("field", "value")
        .agg(F.sum("n").alias("n"))
    )
    n_present = when(col("value") != MISSING, col("n"))
    totals = counts.groupBy("field").agg(F.sum(n_present).alias("n_total"))
    return counts.join(totals, "field").select(
        "field", "value", "n", (n_present / col("n_total")).alias("share")
    )


def vision_factor_histogram(tally: DataFrame, bins: int = 20) -> DataFrame:
    """Compute a histogram of the watch ratio (`vision_factor`) for movie events that have one."""
    watched = tally.filter(is_movie() & is_present("vision_factor"))
    return compute_histogram(watched, "vision_factor", bins, times=col("n"))
