"""From lists to model-ready train and validation rows."""

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, explode, greatest, least, lit, sequence

from slatecraft.datasets.lists import HISTORY_SIZE, list_pieces, unfold
from slatecraft.operators.history import History
from slatecraft.operators.numbering import Numbered, dense_index, number_rows
from slatecraft.operators.ranking import top_rows
from slatecraft.operators.skew import SaltedJoin, hot_keys
from slatecraft.operators.splits import is_before
from slatecraft.session import run_together
from slatecraft.sources.schemas import SCHEMAS
from slatecraft.sources.scratch import materialize
from slatecraft.sources.tables import RawLogs


@dataclass(frozen=True)
class PreparationSettings:
    """The shortest list to keep, the first day of validation and the length of histories."""

    list_size: int = 5
    split_date: dt.date = dt.date(2019, 4, 9)
    history_size: int = HISTORY_SIZE

    def __post_init__(self) -> None:
        if self.list_size < 1 or self.history_size < 1:
            raise ValueError("list_size and history_size must be at least 1")


def times_in_train() -> Column:
    """How often each row of a list is a train row: once per click, or once if it has none."""
    return greatest("n_clicks", lit(1))


def click_statistics(
    rows: DataFrame, per: Sequence[str], times: Column | int = 1
) -> DataFrame:
    """`n_shown`, `n_clicks` and `ctr` of groups of labelled rows that each count `times`."""
    return (
        rows.groupBy(*per)
        .agg(
            F.sum(lit(times)).alias("n_shown"),
            F.sum(col("target") * times).alias("n_clicks"),
        )
        .withColumn("ctr", col("n_clicks") / col("n_shown"))
    )


class Preparation:
    """The stages of data preparation. Each is built when first asked for.

    Stages named `*_pieces` hold pieces of lists; see `slatecraft.datasets.lists`.
    """

    def __init__(
        self, logs: RawLogs, settings: PreparationSettings = PreparationSettings()
    ):
        self.settings = settings
        self.all_pieces = list_pieces(logs)
        self.long_pieces = self.all_pieces.filter(col("n_rows") >= settings.list_size)
        self.train_pieces = self.long_pieces.filter(is_before(settings.split_date))
        self.later_pieces = self.long_pieces.filter(~is_before(settings.split_date))

    @cached_property
    def _indices(self) -> tuple[DataFrame, Numbered]:
        items = click_statistics(unfold(self.train_pieces), ["item"], times_in_train())
        numberings = [
            lambda: dense_index(self.train_pieces, "user"),
            lambda: number_rows(items, "item_idx", ["item"]),
        ]
        return tuple(run_together(items.sparkSession, numberings))

    @property
    def user_mapper(self) -> DataFrame:
        """Every train `user` and their `user_idx`, from 0 by ascending id."""
        return self._indices[0]

    @property
    def item_statistics(self) -> DataFrame:
        """The item mapper together with each item's `click_statistics` in the train rows."""
        return self._indices[1].rows

    @property
    def item_mapper(self) -> DataFrame:
        """Every `item` shown in train and its `item_idx`, from 0 by ascending id."""
        return self.item_statistics.select("item", "item_idx")

    @property
    def padding(self) -> int:
        """The index that fills short histories: the first one that no item has."""
        return self._indices[1].size

    @cached_property
    def warm_user_pieces(self) -> DataFrame:
        """The later lists whose user occurs in train."""
        return self.later_pieces.join(self.user_mapper, "user", "left_semi")

    @cached_property
    def warm_pieces(self) -> DataFrame:
        """The later lists whose user and items all occur in train."""
        return self._without_cold_items(self.warm_user_pieces)

    @cached_property
    def validation_pieces(self) -> DataFrame:
        """The warm lists of users with a train click, with `user_idx` and `user_history`."""
        return self._without_cold_items(self.later_pieces).join(
            self.last_histories, "user"
        )

    @cached_property
    def last_histories(self) -> DataFrame:
        """`user`, `user_idx` and the `user_history` just before their latest clicked train list."""
        enough = self.settings.history_size + 1
        latest = top_rows(self._clicked_lists, enough, [desc("ms")], per=["user"])
        # Further clicks of one list would only repeat its item beyond the reach of any history.
        latest = latest.withColumn("n_clicks", least("n_clicks", lit(enough)))
        return materialize(
            self._history.attach(_one_row_per_click(latest))
            .filter((col("rank") == 1) & (col("click_no") == 1))
            .join(self.user_mapper, "user")
            .select("user", "user_idx", "user_history")
        )

    @cached_property
    def history_pieces(self) -> DataFrame:
        """The train pieces with `user_idx`, once per click of their list with its `user_history`.

        Pieces of a list without a click appear once, with a null history.
        """
        hot = hot_keys(self.train_pieces, "user")
        histories = self._history.attach(_one_row_per_click(self._clicked_lists), hot)
        pieces = self.train_pieces.join(self.user_mapper, "user")
        by_list = histories.select("list_id", "user_history")
        if not hot:
            return pieces.join(by_list, "list_id", "left")
        # Only a hot user can have a hot list, one whose slate was logged a great many times.
        return (
            SaltedJoin(self.train_pieces, by_list, "list_id")
            .left_outer(pieces)
            .drop("matched")
        )

    def rows(self, pieces: DataFrame) -> DataFrame:
        """Unfold pieces into labelled rows that have an `item_idx` beside all they carry."""
        return unfold(pieces).join(self.item_mapper, "item")

    @property
    def train(self) -> DataFrame:
        """The train dataset."""
        return self.rows(self.history_pieces).select(*SCHEMAS["train"])

    @property
    def validation(self) -> DataFrame:
        """The validation dataset."""
        return self.rows(self.validation_pieces).select(*SCHEMAS["validation"])

    @property
    def _history(self) -> History:
        size = self.settings.history_size
        return History("user", ("ms", "click_no"), "item_idx", size, self.padding)

    @property
    def _clicked_lists(self) -> DataFrame:
        return (
            self.train_pieces.filter(col("n_clicks") > 0)
            .select("list_id", "user", "ms", "n_clicks", col("clicked").alias("item"))
            .distinct()
            .join(self.item_mapper, "item")
        )

    @cached_property
    def _cold_lists(self) -> DataFrame:
        """The ids of the later lists that show an item which train lacks, each once."""
        cold = unfold(self.later_pieces).join(self.item_mapper, "item", "left_anti")
        return materialize(cold.select("list_id").distinct())

    def _without_cold_items(self, pieces: DataFrame) -> DataFrame:
        return pieces.join(self._cold_lists, "list_id", "left_anti")


def _one_row_per_click(lists: DataFrame) -> DataFrame:
    return lists.withColumn("click_no", explode(sequence(lit(1), "n_clicks")))
