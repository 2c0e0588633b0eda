"""Queries that build datasets from labelled user-item pairs."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from slatecraft.datasets import pointwise
from slatecraft.datasets.pairwise import PairwiseData
from slatecraft.plans import data
from slatecraft.queries.loading import stage_export
from slatecraft.session import run_concurrently
from slatecraft.sources import csv_export
from slatecraft.sources.scratch import scratch_path
from slatecraft.sources.tables import read_published, read_raw_logs, read_splits


def user_item_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an ever-clicked label and the latest impression time per user and shown item."""
    return pointwise.user_item_labels(read_raw_logs(spark, data_dir))


def pointwise_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the labels by date into indexed train and validation sets."""
    version = data.build_pointwise(spark, data_dir, scratch_path(spark, "pointwise"))
    return read_splits(spark, version, "train", "validation")


def csv_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the labels from the CSV export by row position into train, validation and test sets."""
    exports = (csv_export.INTERACTIONS, csv_export.IMPRESSIONS)
    paths = run_concurrently(
        spark, [partial(stage_export, spark, data_dir, e) for e in exports]
    )
    version = data.build_from_csv(spark, *paths, scratch_path(spark, "from-csv"))
    return read_splits(spark, version, "train", "validation", "test")


def bpr_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build BPR triples from all pairs of a user's negative (unclicked) and positive items."""
    version = data.build_pairwise(spark, data_dir, scratch_path(spark, "pairwise"))
    return read_published(spark, version, "train")


def bpr_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the labelled validation set, using the same indices as the BPR triples."""
    return PairwiseData(user_item_labels(spark, data_dir)).validation()


def bpr_sampled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Uniformly sample up to 1000 triples per user so heavy users do not dominate training."""
    return PairwiseData(user_item_labels(spark, data_dir)).sampled_triples()
