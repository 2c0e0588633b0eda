"""Streaming jobs that join incoming views to a static impressions table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from slatecraft.datasets.lists import (
    get_movie_views,
    deduplicate_views,
    build_slate_join,
    explode_items,
)
from slatecraft.datasets.pointwise import labels_in_ms, merge_labels, with_timestamp
from slatecraft.datasets.preparation import compute_click_statistics
from slatecraft.functions.codes import has_slate_id
from slatecraft.functions.time import utc_timestamp
from slatecraft.operators.ranges import compute_covering_ranges, in_ranges
from slatecraft.sources.tables import RawLogs
from slatecraft.streaming.job import StreamJob
from slatecraft.streaming.table import BATCH_ID_COL, make_sum_merge


class SlateStreamJob(StreamJob):
    """Base class for jobs that join events to slates. Reading results needs no `impressions`."""

    def __init__(
        self, spark: SparkSession, folder: str, impressions: DataFrame | None = None
    ):
        super().__init__(spark, folder)
        self._impressions = impressions

    def logs(self, batch: DataFrame) -> RawLogs:
        """Return the batch with impressions filtered to a few narrow ranges covering its slate ids.

        If ids increase over time, the scan can skip most impressions, even with late-arriving rows.
        """
        slate_id_col = "recommendation_id"
        ranges = compute_covering_ranges(batch.filter(has_slate_id()), slate_id_col)
        return RawLogs(batch, self._impressions.filter(in_ranges(slate_id_col, ranges)))


class LabelledListsStream(SlateStreamJob):
    """Maintains the labelled rows of every list.

    A user's views in the same millisecond are deduplicated to the lowest `(recommendation_id,
    clicked)`, even if that view has no slate or arrives last. The table therefore also stores
    unmatched views, and its merge keeps only the lowest view's rows.
    """

    def __init__(
        self, spark: SparkSession, folder: str, impressions: DataFrame | None = None
    ):
        super().__init__(spark, folder, impressions)
        self._lists = self.table(
            "lists",
            "user bigint, ms bigint, recommendation_id bigint, clicked bigint,"
            " items array<bigint>, matched boolean",
            _keep_lowest_view,
        )

    def store(self, batch: DataFrame, batch_id: int) -> None:
        views = deduplicate_views(get_movie_views(batch))
        slate_join = build_slate_join(self.logs(batch))
        joined = slate_join.left_outer(views.filter(has_slate_id()))
        without_slate = views.filter(~has_slate_id())
        self._lists.upsert(
            joined.unionByName(without_slate, allowMissingColumns=True), batch_id
        )

    def result(self) -> DataFrame:
        chunks = (
            self._lists.read()
            .filter("matched")
            .withColumn("timestamp", utc_timestamp("ms"))
        )
        return explode_items(chunks, keep_gaps=True).select(
            "timestamp", "user", "item", "target"
        )


def _keep_lowest_view(lists: DataFrame) -> DataFrame:
    """Keep the lowest view's chunks per user and millisecond, from the first batch containing it.

    A window would sort all of a list's chunks in one task. This join has more keys than the
    grouping, so both sides are shuffled and Spark can split a skewed list across tasks.
    """
    min_view = F.min(struct("recommendation_id", "clicked", BATCH_ID_COL))
    lowest_views = (
        lists.groupBy("user", "ms")
        .agg(min_view.alias("view"))
        .select("user", "ms", "view.*")
    )
    return lists.join(lowest_views, lowest_views.columns, "left_semi")


class UserItemLabelsStream(SlateStreamJob):
    """Maintains one label per user and item. Labels never decrease, so no extra state is needed."""

    def __init__(
        self, spark: SparkSession, folder: str, impressions: DataFrame | None = None
    ):
        super().__init__(spark, folder, impressions)
        self._labels = self.table(
            "labels", "user bigint, item bigint, target int, ms bigint", merge_labels
        )

    def store(self, batch: DataFrame, batch_id: int) -> None:
        self._labels.upsert(labels_in_ms(self.logs(batch)), batch_id)

    def result(self) -> DataFrame:
        return with_timestamp(self._labels.read())


class ItemCtrStream(SlateStreamJob):
    """Maintains impressions, clicks and click-through rate per item from deduplicated views."""

    once_per = ("user", "ms", "recommendation_id", "clicked")

    def __init__(
        self, spark: SparkSession, folder: str, impressions: DataFrame | None = None
    ):
        super().__init__(spark, folder, impressions)
        self._items = self.table(
            "items",
            "item bigint, n_shown bigint, n_clicks bigint",
            make_sum_merge(["item"]),
        )

    def select(self, stream: DataFrame) -> DataFrame:
        return get_movie_views(stream.filter(has_slate_id()))

    def store(self, batch: DataFrame, batch_id: int) -> None:
        shown_items = explode_items(build_slate_join(self.logs(batch)).inner(batch))
        self._items.upsert(
            compute_click_statistics(shown_items, ["item"]).drop("ctr"), batch_id
        )

    def result(self) -> DataFrame:
        return self._items.read().withColumn("ctr", col("n_clicks") / col("n_shown"))
