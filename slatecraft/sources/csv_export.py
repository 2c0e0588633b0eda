"""I/O for gzipped CSV log exports and headerless files of labelled examples."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, get, size, split, struct, to_json, when

from slatecraft.functions.text import (
    is_blank,
    parse_decimal,
    parse_id_list,
    parse_integer,
)
from slatecraft.sources import files, layouts, schemas
from slatecraft.sources.scratch import materialize
from slatecraft.sources.tables import publish_tables

_CSV_OPTIONS = {"header": True, "escape": '"'}
_CORRUPT_RECORD_COL = "_malformed"


class RejectedRecordError(ValueError):
    """Raised when a malformed record is found in strict mode."""


@dataclass(frozen=True)
class ExportSpec:
    """Parsing rules for an exported table. Fields not in `parsers` are parsed as integers."""

    table: str
    required: tuple[str, ...]
    parsers: Mapping[str, Callable[[Column], Column]]


INTERACTIONS = ExportSpec(
    "interactions_csv",
    required=("utc_ts_milliseconds", "user_id", "item_id", "series_id"),
    parsers={"vision_factor": parse_decimal, "explicit_rating": parse_decimal},
)
IMPRESSIONS = ExportSpec(
    "impressions_csv",
    required=("recommendation_id",),
    parsers={"recommended_series_list": parse_id_list},
)


def write_export(df: DataFrame, path: str, mode: str = "error") -> None:
    """Write string columns as gzipped CSV files with a header, preserving whitespace."""
    df.write.csv(
        path,
        mode,
        compression="gzip",
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
        **_CSV_OPTIONS,
    )


def scan_export(spark: SparkSession, path: str, spec: ExportSpec) -> DataFrame:
    """Read CSV files into typed columns, plus `fault` and `record` for malformed records.

    `fault` names the first field that fails validation, and `record` holds the raw values.
    Quoted fields may span lines. Columns are matched by name per file, and extra columns are
    ignored. Raises `SchemaError` if a file is missing a column.
    """
    inspection_df = materialize(
        layouts.inspect_file_schemas(spark, path, spec.table, layouts.csv_layout)
    )
    layouts.raise_on_schema_errors(inspection_df, spec.table)
    schema_groups = layouts.group_paths_by_schema(inspection_df) or [
        (schemas.SCHEMAS[spec.table].items(), [])
    ]
    scans = (
        scan_files(spark, paths, [name for name, _ in file_schema], spec)
        for file_schema, paths in schema_groups
    )
    return reduce(DataFrame.union, scans)


def scan_files(
    spark: SparkSession, paths: Sequence[str], header: Sequence[str], spec: ExportSpec
) -> DataFrame:
    """Read CSV files known to share `header`. See `scan_export` for the output columns."""
    fields = list(schemas.SCHEMAS[spec.table])
    fields_by_index = {header.index(name): name for name in fields}
    column_names = [
        *(fields_by_index.get(i, f"_extra_{i}") for i in range(len(header))),
        _CORRUPT_RECORD_COL,
    ]
    raw_df = spark.read.format("csv").load(
        list(map(files.literal, paths)),
        schema=", ".join(f"{name} string" for name in column_names),
        columnNameOfCorruptRecord=_CORRUPT_RECORD_COL,
        multiLine=True,
        **_CSV_OPTIONS,
    )
    parsed_df = raw_df.select(
        struct("*").alias("text"),
        *(
            spec.parsers.get(name, parse_integer)(col(name)).alias(name)
            for name in fields
        ),
    )

    def is_invalid_field(name: str) -> Column:
        is_null = col(name).isNull()
        return (
            is_null if name in spec.required else is_null & ~is_blank(col("text")[name])
        )

    rejection_reason = coalesce(
        when(col("text")[_CORRUPT_RECORD_COL].isNotNull(), "number of fields"),
        *(when(is_invalid_field(name), name) for name in fields),
    )
    raw_record = when(col("fault").isNotNull(), to_json("text"))
    return parsed_df.withColumn("fault", rejection_reason).select(
        *fields, "fault", raw_record.alias("record")
    )


def read_export(
    spark: SparkSession,
    path: str,
    spec: ExportSpec,
    rejected_dir: str,
    strict: bool = False,
) -> DataFrame:
    """Return an export's valid records and publish malformed ones to the `rejected` table.

    Gzip is not splittable, so the files are parsed once and materialized as Parquet.
    In strict mode, a malformed record raises `RejectedRecordError` instead.
    """
    parsed_df = materialize(scan_export(spark, path, spec))
    rejected_df = parsed_df.filter(col("fault").isNotNull()).select("fault", "record")
    if strict and (first_rejected := rejected_df.first()):
        raise RejectedRecordError(
            f"{path}: bad {first_rejected.fault} in {first_rejected.record}"
        )
    publish_tables(spark, rejected_dir, {"rejected": rejected_df})
    return parsed_df.filter(col("fault").isNull()).drop("fault", "record")


def parse_triples(lines_df: DataFrame) -> DataFrame:
    """Replace the column `line`, 'user,item,target', by `is_valid` and the three values.

    A valid line has two integers and a decimal; the values of any other line are null.
    """
    passthrough_cols = [column for column in lines_df.columns if column != "line"]
    parsers = {"user": parse_integer, "item": parse_integer, "target": parse_decimal}
    parsed_df = lines_df.withColumn("fields", split("line", ",")).withColumns(
        {
            name: parse(get("fields", i))
            for i, (name, parse) in enumerate(parsers.items())
        }
    )
    is_valid = size("fields") == len(parsers)
    for name in parsers:
        is_valid &= col(name).isNotNull()
    return parsed_df.withColumn("is_valid", is_valid).select(
        *passthrough_cols,
        "is_valid",
        *(when(col("is_valid"), col(name)).alias(name) for name in parsers),
    )


def read_triples(spark: SparkSession, path: str) -> DataFrame:
    """Read text files of 'user,item,target' lines; see `parse_triples`."""
    return parse_triples(spark.read.text(path, lineSep="\n").toDF("line"))
