"""Jobs that ingest the logs and build datasets from them."""

import datetime as dt
from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from slatecraft.analysis.events import compute_summary_counts
from slatecraft.datasets.pairwise import PairwiseData
from slatecraft.datasets.pointwise import (
    LABEL_SPLIT_DATE,
    labels_in_ms,
    split_labels_by_date,
    split_labels_by_position,
    user_item_labels,
)
from slatecraft.datasets.preparation import Preparation, PreparationSettings
from slatecraft.datasets.store import write_datasets
from slatecraft.session import run_concurrently
from slatecraft.sources import csv_export, files, versions
from slatecraft.sources.importing import ImportResult, LogFolder, import_folder
from slatecraft.sources.schemas import SchemaError
from slatecraft.sources.tables import (
    RawLogs,
    publish_tables,
    read_raw_logs,
    write_tables,
)


def ingest(spark: SparkSession, source_dir: str, output_dir: str) -> str:
    """Copy both raw logs to `output_dir`, unless it already has a published version."""
    return versions.find_current_version(spark, output_dir) or publish_tables(
        spark, output_dir, read_raw_logs(spark, source_dir)._asdict()
    )


def import_logs(
    spark: SparkSession,
    output_dir: str,
    events: Sequence[LogFolder] = (),
    slates: Sequence[LogFolder] = (),
    strict: bool = False,
) -> str:
    """Merge folders of heterogeneous Parquet and CSV files into one typed log and publish it.

    Columns are matched by name, and integers may have any width. Each row of interactions and
    impressions records its folder name in source_table. Skipped files and records are listed in
    unusable_files and rejected. In strict mode, either fails the job and nothing is published.
    """
    if not events or not slates:
        raise ValueError("name one folder of events and one of slates at least")

    def load(folder: LogFolder, table: str) -> ImportResult:
        source = lit(folder.name).alias("source_table")
        return ImportResult(
            *(df.select(source, "*") for df in import_folder(spark, folder, table))
        )

    loaders = [partial(load, folder, "interactions") for folder in events]
    loaders += [partial(load, folder, "impressions") for folder in slates]
    valid_dfs, rejected_dfs, unusable_file_dfs = zip(*run_concurrently(spark, loaders))
    dfs_by_table = {
        "interactions": valid_dfs[: len(events)],
        "impressions": valid_dfs[len(events) :],
        "rejected": rejected_dfs,
        "unusable_files": unusable_file_dfs,
    }
    tables = {name: reduce(DataFrame.union, dfs) for name, dfs in dfs_by_table.items()}
    if strict and (bad_file := tables["unusable_files"].first()):
        raise SchemaError(f"in {bad_file.path}: {bad_file.fault}")
    if strict and (row := tables["rejected"].first()):
        raise csv_export.RejectedRecordError(
            f"{row.source_table}: bad {row.fault} in {row.record}"
        )
    return publish_tables(spark, output_dir, tables)


def process(
    spark: SparkSession,
    logs_dir: str,
    output_dir: str,
    settings: PreparationSettings = PreparationSettings(),
) -> str:
    """Publish train, validation, user_mapper, item_mapper and last_user_histories."""
    return write_datasets(
        spark, Preparation(read_raw_logs(spark, logs_dir), settings), output_dir
    )


def build_pointwise(
    spark: SparkSession,
    logs_dir: str,
    output_dir: str,
    split_date: dt.date = LABEL_SPLIT_DATE,
) -> str:
    """Publish train, validation and test with one label per user-item pair, sorted by timestamp.

    The test set is a copy of the validation set.
    """
    labels = split_labels_by_date(
        user_item_labels(read_raw_logs(spark, logs_dir)), split_date
    )
    train, validation = (
        _select_split(labels, name) for name in ("train", "validation")
    )
    return _publish_with_test_copy(
        spark, output_dir, train, validation, "timestamp", "user_idx"
    )


def build_pairwise(
    spark: SparkSession,
    logs_dir: str,
    output_dir: str,
    split_date: dt.date = LABEL_SPLIT_DATE,
    sample_per_user: int | None = None,
) -> str:
    """Publish (user, negative, positive) training triples, with validation and test labels.

    The test set is a copy of the validation set. A user's triples are the cross product of their
    unclicked and clicked items. All are written unless `sample_per_user` is set.
    """
    data = PairwiseData(user_item_labels(read_raw_logs(spark, logs_dir)), split_date)
    train = (
        data.triples()
        if sample_per_user is None
        else data.sampled_triples(sample_per_user)
    )
    return _publish_with_test_copy(spark, output_dir, train, data.validation())


def build_from_csv(
    spark: SparkSession,
    interactions_path: str,
    impressions_path: str,
    output_dir: str,
    train_end: int | None = None,
    validation_end: int | None = None,
    strict: bool = False,
) -> str:
    """Publish train, validation and test from the CSV export, split chronologically by position.

    Malformed records are quarantined in `<output_dir>/rejected`, or fail the job in strict mode.
    """

    def read(path: str, spec: csv_export.ExportSpec) -> DataFrame:
        rejected_dir = f"{output_dir}/rejected/{spec.table}"
        return csv_export.read_export(spark, path, spec, rejected_dir, strict)

    readers = [
        lambda: read(interactions_path, csv_export.INTERACTIONS),
        lambda: read(impressions_path, csv_export.IMPRESSIONS),
    ]
    labels = labels_in_ms(RawLogs(*run_concurrently(spark, readers)))
    split_labels = split_labels_by_position(labels, train_end, validation_end)
    tables = {
        name: _select_split(split_labels, name)
        for name in ("train", "validation", "test")
    }
    return publish_tables(spark, output_dir, tables)


def describe(spark: SparkSession, logs_dir: str, output_dir: str) -> str:
    """Publish the numbers of users, items, series and slates as the flat object metadata.json."""
    counts = compute_summary_counts(read_raw_logs(spark, logs_dir)).first()
    with versions.publish(spark, output_dir) as version:
        files.write_json(spark, f"{version}/metadata.json", counts.asDict())
    return version


def read_metadata(spark: SparkSession, base_dir: str) -> DataFrame:
    """The current metadata.json of a folder as (`key`, `value`) rows."""
    df = spark.read.json(
        f"{versions.get_current_version(spark, base_dir)}/metadata.json", multiLine=True
    )
    return df.unpivot([], df.columns, "key", "value")


def _publish_with_test_copy(
    spark: SparkSession,
    output_dir: str,
    train: DataFrame,
    validation: DataFrame,
    *order_by: str,
) -> str:
    """Publish train and validation, plus a test set copied from the written validation table."""
    with versions.publish(spark, output_dir) as version:

        def write(name: str, df: DataFrame) -> DataFrame:
            ordered = df.orderBy(*order_by) if order_by else df
            return write_tables(spark, version, {name: ordered})[name]

        writers = [
            lambda: write("train", train),
            lambda: write("test", write("validation", validation)),
        ]
        run_concurrently(spark, writers)
    return version


def _select_split(df: DataFrame, split: str) -> DataFrame:
    return df.filter(col("split") == split).drop("split")
