"""Data preparation queries that turn raw logs into train and validation lists."""

from pyspark.sql import DataFrame, SparkSession

from slatecraft.analysis.slates import split_views_without_overlap
from slatecraft.datasets import batches, funnel, lists
from slatecraft.datasets.preparation import Preparation, PreparationSettings
from slatecraft.operators.reshape import union_with_label
from slatecraft.plans.data import process
from slatecraft.sources.scratch import scratch_path
from slatecraft.sources.tables import read_raw_logs, read_splits, read_table


def prepare(spark: SparkSession, data_dir: str) -> Preparation:
    """Create the data preparation pipeline with default settings."""
    return Preparation(read_raw_logs(spark, data_dir))


def publish_processed_datasets(spark: SparkSession, data_dir: str) -> str:
    """Publish the five processed datasets to a scratch directory and return its path."""
    return process(spark, data_dir, scratch_path(spark, "datasets"))


def labelled_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per slate item for each movie view, with a click label."""
    return lists.labelled_lists(read_raw_logs(spark, data_dir))


def warm_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split lists by date, dropping short lists and validation lists with unseen users or items."""
    preparation = prepare(spark, data_dir)
    splits_df = union_with_label(
        {"train": preparation.train_pieces, "validation": preparation.warm_pieces},
        "split",
    )
    return lists.explode_items(splits_df).select(
        "split", "timestamp", "user", "item", "target"
    )


def id_mappers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each user and item ID in the train split to a dense index."""
    preparation = prepare(spark, data_dir)
    mappers = {"user": preparation.user_mapper, "item": preparation.item_mapper}
    return union_with_label(
        {name: df.toDF("id", "idx") for name, df in mappers.items()}, "entity"
    )


def last_user_histories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's click history as of their latest click in the train split."""
    return prepare(spark, data_dir).last_histories.drop("user")


def process_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the five processed datasets and read back the train and validation splits."""
    return read_splits(
        spark, publish_processed_datasets(spark, data_dir), "train", "validation"
    )


def preparation_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows, lists, users, items and clicks remaining after each preparation stage."""
    return funnel.compute_preparation_funnel(prepare(spark, data_dir))


def training_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return train rows with complete histories, randomly assigned to numbered batches."""
    preparation = prepare(spark, data_dir)
    history_size = preparation.settings.history_size
    return batches.build_training_batches(
        preparation.train, history_size, preparation.padding
    )


def list_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each validation list into one row of aligned arrays."""
    return batches.build_validation_batches(prepare(spark, data_dir).validation)


def view_histories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each movie view with the user's previous ten viewed movies."""
    return lists.build_view_histories(read_table(spark, data_dir, "interactions"))


def drop_overlapping_slates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split slate-driven movie views by date, dropping slates in both splits to avoid leakage."""
    interactions = read_table(spark, data_dir, "interactions")
    return split_views_without_overlap(interactions, PreparationSettings().split_date)
