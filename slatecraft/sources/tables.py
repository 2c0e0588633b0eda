"""Parquet table I/O. Table `name` is stored at `<folder>/name.parquet`, as a file or directory."""

from collections.abc import Mapping, Sequence
from functools import partial
from typing import Any, NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, regexp_extract
from pyspark.sql.types import StructType

from slatecraft.operators.reshape import fill_missing_combinations, union_with_label
from slatecraft.session import run_concurrently
from slatecraft.sources import files, layouts, schemas, versions


class RawLogs(NamedTuple):
    """Raw user interactions and the slate impressions that led to them."""

    interactions: DataFrame
    impressions: DataFrame


def table_path(folder: str, name: str) -> str:
    """Return the path of table `name` in `folder`."""
    return f"{folder}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table with its declared schema. Fails on a missing or mistyped column in any file."""
    path = table_path(folder, name)
    # Checking one footer is enough for a single file or a version published in a single write.
    if not files.is_file(spark, path) and not versions.is_finished(spark, folder):
        layouts.validate_parquet_schemas(spark, path, name)
    return schemas.enforce_schema(spark.read.parquet(path), name)


def read_tables(spark: SparkSession, folder: str, *names: str) -> list[DataFrame]:
    """Read multiple tables from a folder, listing their files concurrently."""
    return run_concurrently(
        spark, [partial(read_table, spark, folder, name) for name in names]
    )


def read_raw_logs(spark: SparkSession, folder: str) -> RawLogs:
    """Read both raw logs from a folder, using its current version if it is versioned."""
    folder = versions.find_current_version(spark, folder) or folder
    return RawLogs(*read_tables(spark, folder, *RawLogs._fields))


def create_small_table(
    spark: SparkSession, rows: Sequence[Mapping[str, Any]], schema: str
) -> DataFrame:
    """Create a single-partition DataFrame from a few rows. Field order must match the schema."""
    table = pa.Table.from_pylist(list(rows)) if rows else []
    return spark.createDataFrame(table, schema).coalesce(1)


def write_tables(
    spark: SparkSession, folder: str, tables: Mapping[str, DataFrame]
) -> dict[str, DataFrame]:
    """Write new tables concurrently and return DataFrames backed by the written files."""

    def write_and_reload(name: str) -> DataFrame:
        tables[name].write.parquet(table_path(folder, name))
        return spark.read.schema(tables[name].schema).parquet(table_path(folder, name))

    return dict(
        zip(
            tables,
            run_concurrently(
                spark, [partial(write_and_reload, name) for name in tables]
            ),
        )
    )


def publish_tables(
    spark: SparkSession, folder: str, tables: Mapping[str, DataFrame]
) -> str:
    """Publish datasets or reports as a new version of `folder` and return the version path."""
    with versions.publish(spark, folder) as version_path:
        write_tables(spark, version_path, tables)
    return version_path


def read_published(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a dataset or report from the current version of an output folder."""
    return spark.read.parquet(
        table_path(versions.get_current_version(spark, folder), name)
    )


def read_splits(spark: SparkSession, folder: str, *names: str) -> DataFrame:
    """Read and union published datasets, adding each dataset's name as the `split` column."""
    version_path = versions.get_current_version(spark, folder)
    read_tasks = [
        partial(spark.read.parquet, table_path(version_path, name)) for name in names
    ]
    return union_with_label(
        dict(zip(names, run_concurrently(spark, read_tasks))), "split"
    )


def list_published_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Return the `title` and `n_rows` of each table in the current version of an output folder."""
    version_path = versions.get_current_version(spark, folder)
    names = [
        name
        for name in files.child_names(spark, version_path)
        if name.endswith(".parquet")
    ]
    titles = [name.removesuffix(".parquet") for name in names]
    # An empty read schema lets one scan count rows from the footers, even if table schemas differ.
    df = spark.read.schema(StructType()).parquet(
        *(table_path(version_path, t) for t in titles)
    )
    title = regexp_extract("_metadata.file_path", r"([^/]+)\.parquet/[^/]+$", 1)
    row_counts = df.groupBy(title.alias("title")).agg(count("*").alias("n_rows"))
    return fill_missing_combinations(row_counts, {"title": titles}, ["n_rows"])
