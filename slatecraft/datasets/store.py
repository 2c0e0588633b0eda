"""Read and write the five published datasets used for baselines, training and inference."""

import math
from dataclasses import asdict, dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_repeat, coalesce, lit

from slatecraft.datasets.preparation import Preparation
from slatecraft.operators.numbering import require_unique
from slatecraft.operators.skew import with_tie_break
from slatecraft.session import run_concurrently
from slatecraft.sources import files, versions
from slatecraft.sources.schemas import SCHEMAS
from slatecraft.sources.tables import read_tables, write_tables

DATASET_NAMES = (
    "train",
    "validation",
    "user_mapper",
    "item_mapper",
    "last_user_histories",
)

CHUNKS_PER_FILE = 1_000_000


@dataclass(frozen=True)
class Datasets:
    """Output of a data preparation run, including its history length and padding index."""

    train: DataFrame
    validation: DataFrame
    user_mapper: DataFrame
    item_mapper: DataFrame
    last_user_histories: DataFrame
    history_size: int
    padding: int


def fill_null_history(size: int, padding: int) -> Column:
    """Return `user_history`, replacing a null history with an array of padding values."""
    return coalesce("user_history", array_repeat(lit(padding).cast("bigint"), size))


def write_datasets(spark: SparkSession, prepared: Preparation, base_dir: str) -> str:
    """Publish the five datasets as a new version under `base_dir` and return its path.

    Nothing is published if either mapper contains duplicate ids.
    """
    users = prepared.user_mapper
    items = prepared.item_mapper

    def write_train(version_dir: str) -> None:
        df = _explode_sorted_by_time(
            prepared, prepared.history_pieces, prepared.train_pieces.count()
        )
        write_tables(spark, version_dir, {"train": df})

    def write_validation(version_dir: str) -> None:
        df = _explode_sorted_by_time(
            prepared, prepared.validation_pieces, prepared.later_pieces.count()
        )
        histories = prepared.last_histories.drop("user")
        write_tables(
            spark, version_dir, {"validation": df, "last_user_histories": histories}
        )

    def write_mappers(version_dir: str) -> None:
        require_unique(users, "user")
        require_unique(items, "item")
        write_tables(spark, version_dir, {"user_mapper": users, "item_mapper": items})

    with versions.publish(spark, base_dir) as version_dir:
        writers = (write_train, write_validation, write_mappers)
        run_concurrently(spark, [partial(writer, version_dir) for writer in writers])
        settings = {**asdict(prepared.settings), "padding": prepared.padding}
        files.write_json(spark, f"{version_dir}/settings.json", settings)
    return version_dir


def _explode_sorted_by_time(
    prepared: Preparation, chunks: DataFrame, n_chunks: int
) -> DataFrame:
    """Explode approximately `n_chunks` chunks into dataset rows sorted by timestamp.

    Range-partitioning the chunks by time first avoids shuffling the exploded rows, provided the
    item mapper is small enough to broadcast. Partitions are sized by chunk count, since a chunk's
    compressed size is a poor estimate of how many rows it produces.
    """
    parallelism = chunks.sparkSession.sparkContext.defaultParallelism
    n_partitions = max(parallelism, math.ceil(n_chunks / CHUNKS_PER_FILE))
    sort_cols = ("timestamp", "tie_break")
    exploded = prepared.rows(
        with_tie_break(chunks).repartitionByRange(n_partitions, *sort_cols)
    )
    return exploded.orderBy(*sort_cols).select(*SCHEMAS["train"])


def read_datasets(spark: SparkSession, base_dir: str) -> Datasets:
    """Read the current version of the five datasets."""
    version_dir = versions.get_current_version(spark, base_dir)
    settings = files.read_json(spark, f"{version_dir}/settings.json")
    tables = read_tables(spark, version_dir, *DATASET_NAMES)
    return Datasets(*tables, settings["history_size"], settings["padding"])
