"""Per-user history features: the items from the events immediately preceding each event."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    desc,
    flatten,
    inline,
    lag,
    lit,
    reverse,
    sort_array,
    spark_partition_id,
    struct,
)

from slatecraft.operators.ranking import select_top_k
from slatecraft.sources.scratch import materialize


@dataclass(frozen=True)
class HistorySpec:
    """The last `size` values of `item` for each `user`, oldest first, left-padded with `padding`.

    The `order` columns must sort a user's events without ties; the first is in epoch milliseconds.
    """

    user: str
    order: tuple[str, ...]
    item: str
    size: int
    padding: int

    def attach(self, events: DataFrame, hot_keys: Mapping | None = None) -> DataFrame:
        """Add `user_history` to every event. An event is never part of its own history.

        Events of users in `hot_keys` (from `find_hot_keys`) are range-partitioned into segments of
        similar row count, even if they are clustered in time. Segments are processed in parallel,
        each with the preceding `size` events as lookback, so the result matches that of a single
        window per user.
        """
        if not hot_keys:
            return events.withColumn("user_history", self._preceding(self.user))
        is_hot = coalesce(col(self.user).isin(list(hot_keys)), lit(False))
        hot_df = events.filter(is_hot).repartitionByRange(
            sum(hot_keys.values()), self.user, *self.order
        )
        # Materialize because range boundaries are sampled and both consumers need the same ones.
        segmented = materialize(hot_df.withColumn("_segment", spark_partition_id()))
        lookback = self._lead_in(segmented).withColumn("_lead_in", lit(True))
        return (
            events.filter(~is_hot)
            .unionByName(segmented, allowMissingColumns=True)
            .unionByName(lookback, allowMissingColumns=True)
            .withColumn("user_history", self._preceding(self.user, "_segment"))
            .filter(col("_lead_in").isNull())
            .drop("_segment", "_lead_in")
        )

    def _preceding(self, *partition_cols: str) -> Column:
        window = Window.partitionBy(*partition_cols).orderBy(*self.order)
        offsets = range(self.size, 0, -1)
        return array(
            *(lag(self.item, offset, self.padding).over(window) for offset in offsets)
        )

    def _lead_in(self, segmented: DataFrame) -> DataFrame:
        """Return the `size` events preceding each segment, from the tails of earlier segments."""
        segment_keys = [self.user, "_segment"]
        newest_first = [desc(column) for column in self.order]
        tails = (
            select_top_k(segmented, self.size, newest_first, per=segment_keys)
            .groupBy(*segment_keys)
            .agg(
                sort_array(collect_list(struct(*self.order, self.item))).alias("events")
            )
        )
        window = (
            Window.partitionBy(self.user)
            .orderBy("_segment")
            .rowsBetween(-self.size, -1)
        )
        prior_events = reverse(flatten(collect_list("events").over(window)))
        return tails.withColumn("events", F.slice(prior_events, 1, self.size)).select(
            *segment_keys, inline("events")
        )
