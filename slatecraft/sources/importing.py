"""Ingestion of raw log files that differ in format, column order and integer width."""

from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    exists,
    explode,
    lit,
    struct,
    to_json,
    when,
)

from slatecraft.sources import csv_export, files, layouts, schemas
from slatecraft.sources.scratch import materialize

_EXPORTS = {
    "interactions": csv_export.INTERACTIONS,
    "impressions": csv_export.IMPRESSIONS,
}
# Spark reads unsigned 64-bit integers as decimal(20,0).
_SIGNED_BITS = {
    "tinyint": 8,
    "smallint": 16,
    "int": 32,
    "bigint": 64,
    "decimal(20,0)": 65,
}


class LogFolder(NamedTuple):
    """An arbitrarily named log directory whose files share one `format`: parquet or csv."""

    format: str
    path: str

    @classmethod
    def parse(cls, text: str) -> "LogFolder":
        """Parse a `format:path` string."""
        file_format, _, path = text.partition(":")
        return cls(file_format, path)

    @property
    def name(self) -> str:
        """The final path component."""
        return self.path.rstrip("/").rpartition("/")[2]


class ImportResult(NamedTuple):
    """The valid `rows`, `rejected` records and errors for `unusable` files from an import."""

    rows: DataFrame
    rejected: DataFrame
    unusable: DataFrame


def import_folder(spark: SparkSession, folder: LogFolder, table: str) -> ImportResult:
    """Read a directory as the `interactions` or `impressions` table, matching columns by name.

    Extra columns are ignored. A file is skipped if it has a missing column or a type mismatch
    other than integer width. Values are never altered: a record is rejected if it is malformed
    or if one of its integers overflows the declared type.
    """
    spec = _EXPORTS[table]
    if folder.format == "parquet":
        inspection_df = layouts.inspect_file_schemas(
            spark, folder.path, table, any_integers=True
        )
    elif folder.format == "csv":
        inspection_df = layouts.inspect_file_schemas(
            spark, folder.path, spec.table, layouts.csv_layout
        )
    else:
        raise ValueError(f"{folder.format!r} is neither parquet nor csv")
    inspection_df = materialize(inspection_df)

    def scan_group(file_schema: layouts.FileSchema, paths: list[str]) -> DataFrame:
        if folder.format == "csv":
            return csv_export.scan_files(
                spark, paths, [name for name, _ in file_schema], spec
            )
        stored_types = schemas.SCHEMAS[table] | dict(file_schema)
        ddl = ", ".join(
            f"{name} {stored_types[name]}" for name in schemas.SCHEMAS[table]
        )
        reader = spark.read.schema(ddl).option("basePath", folder.path)
        null_error_cols = dict.fromkeys(["fault", "record"], lit(None).cast("string"))
        return reader.parquet(*map(files.literal, paths)).withColumns(null_error_cols)

    schema_groups = layouts.group_paths_by_schema(inspection_df)
    scans = [
        _cast_to_declared_types(scan_group(file_schema, paths), table)
        for file_schema, paths in schema_groups
    ]
    error_cols_ddl = "fault string, record string, is_rejected boolean"
    empty_df = spark.read.schema(
        f"{schemas.get_schema_ddl(table)}, {error_cols_ddl}"
    ).parquet()
    records_df = reduce(DataFrame.union, scans, empty_df)
    if folder.format == "csv":
        records_df = materialize(records_df)
    return ImportResult(
        records_df.filter(col("fault").isNull()).drop("fault", "record", "is_rejected"),
        records_df.filter("is_rejected").select("fault", "record"),
        inspection_df.select("path", explode("faults").alias("fault")),
    )


def _cast_to_declared_types(df: DataFrame, table: str) -> DataFrame:
    """Cast columns to their declared types and set `fault` on records that overflow.

    `is_rejected` is true when `fault` is set. It uses simple comparisons so that filters on it
    are pushed down and skip Parquet row groups whose min/max statistics are within range.
    """
    actual_types = dict(df.dtypes)
    declared_types = schemas.SCHEMAS[table]
    overflows = {
        name: _is_out_of_range(name, actual_types[name], dtype)
        for name, dtype in declared_types.items()
    }
    rejection_reason = coalesce(
        "fault", *(when(overflow, name) for name, overflow in overflows.items())
    )
    raw_record = when(
        rejection_reason.isNotNull(),
        coalesce("record", to_json(struct(*declared_types))),
    )
    return df.select(
        *(
            col(name).try_cast(dtype).alias(name)
            for name, dtype in declared_types.items()
        ),
        rejection_reason.alias("fault"),
        raw_record.alias("record"),
        reduce(or_, overflows.values(), col("fault").isNotNull()).alias("is_rejected"),
    )


def _is_out_of_range(column: str, actual_type: str, declared_type: str) -> Column:
    """Check whether an integer, or any array element, overflows its declared type."""
    actual_bits, declared_bits = (
        _SIGNED_BITS.get(dtype.removeprefix("array<").removesuffix(">"), 0)
        for dtype in (actual_type, declared_type)
    )
    if actual_bits <= declared_bits:
        return lit(False)
    limit = 2 ** (declared_bits - 1)

    def overflows(value: Column) -> Column:
        return ~value.between(-limit, limit - 1)

    return (
        exists(column, overflows)
        if actual_type.startswith("array")
        else overflows(col(column))
    )
