"""Queries that load and profile the raw data."""

from pyspark.sql import DataFrame, SparkSession

from slatecraft.analysis.events import profile_columns, value_counts
from slatecraft.operators.reshape import union_with_label
from slatecraft.plans import data
from slatecraft.sources import csv_export
from slatecraft.sources.scratch import scratch_path
from slatecraft.sources.tables import read_raw_logs, read_table, read_tables


def ingest_raw_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy both raw logs to a scratch directory and return the union of the copied rows."""
    ingested_dir = data.ingest(spark, data_dir, scratch_path(spark, "raw"))
    return union_with_label(
        read_raw_logs(spark, ingested_dir)._asdict(), "source_table"
    )


def raw_table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the schemas, row counts and missing values of the three raw tables."""
    table_names = ("interactions", "impressions", "impressions_unlinked")
    return profile_columns(
        dict(zip(table_names, read_tables(spark, data_dir, *table_names)))
    )


def dataset_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write summary counts to a JSON file and read them back as key-value rows."""
    version = data.describe(spark, data_dir, scratch_path(spark, "metadata"))
    return data.read_metadata(spark, version)


def stage_export(
    spark: SparkSession, data_dir: str, export: csv_export.ExportSpec
) -> str:
    """Write a table of exported text fields as gzipped CSV files and return their directory."""
    path = scratch_path(spark, export.table)
    csv_export.write_export(read_table(spark, data_dir, export.table), path)
    return path


def read_interactions_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read valid records from the interactions CSV export into typed columns."""
    return _read_staged_export(spark, data_dir, csv_export.INTERACTIONS)


def read_impressions_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read valid records from the impressions CSV export, parsing each slate into an ID array."""
    return _read_staged_export(spark, data_dir, csv_export.IMPRESSIONS)


def csv_fault_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rejected records in each CSV export, grouped by the first invalid field."""
    scans = {
        export.table: csv_export.scan_export(
            spark, stage_export(spark, data_dir, export), export
        )
        for export in (csv_export.INTERACTIONS, csv_export.IMPRESSIONS)
    }
    return union_with_label(
        {name: value_counts(df, "fault") for name, df in scans.items()}, "table_name"
    )


def read_triple_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each 'user,item,target' line as typed values, or flagged as invalid."""
    return csv_export.parse_triples(read_table(spark, data_dir, "triple_lines"))


def _read_staged_export(
    spark: SparkSession, data_dir: str, export: csv_export.ExportSpec
) -> DataFrame:
    path = stage_export(spark, data_dir, export)
    return csv_export.read_export(spark, path, export, scratch_path(spark, "rejected"))
