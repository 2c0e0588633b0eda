"""Per-file schema inspection and validation.

Spark infers a table's schema from one file and reads columns missing from other files as null.
To detect this, tasks inspect every file, parsing only its Parquet footer or CSV header.
"""

import csv
from collections.abc import Callable, Iterator, Sequence
from functools import partial
from urllib.parse import quote

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, count, size, sort_array, struct

from slatecraft.sources import files, schemas

FileSchema = Sequence[tuple[str, str]]

_INSPECTION_SCHEMA = (
    "path string, layout array<struct<name string, kind string>>, faults array<string>"
)
_FILE_SCHEMA_ARROW_TYPE = pa.list_(
    pa.struct({"name": pa.string(), "kind": pa.string()})
)
_HEADER_BYTES = 2**16

# Spark equivalents for the Parquet types that Arrow names differently.
_ARROW_TO_SPARK_TYPES = {
    "int8": "tinyint",
    "int16": "smallint",
    "int32": "int",
    "int64": "bigint",
    "uint8": "smallint",
    "uint16": "int",
    "uint32": "bigint",
    "uint64": "decimal(20,0)",
    "large_string": "string",
    "string_view": "string",
    "timestamp[ms]": "timestamp_ntz",
    "timestamp[us]": "timestamp_ntz",
}
_CODECS = {"gz": "gzip", "bz2": "bz2", "zst": "zstd"}


def parquet_layout(path: str, file: pa.NativeFile) -> FileSchema:
    """Read the column names and types from a Parquet footer."""
    return [(field.name, _to_spark_type(field.type)) for field in pq.read_schema(file)]


def csv_layout(path: str, file: pa.NativeFile) -> FileSchema:
    """Read the column names from a CSV header, typing each column as string."""
    codec = _CODECS.get(path.rpartition(".")[2])
    header_bytes = (pa.CompressedInputStream(file, codec) if codec else file).read(
        _HEADER_BYTES
    )
    lines = header_bytes.decode("utf-8-sig", errors="replace").splitlines()
    return [(name.strip(), "string") for name in next(csv.reader(lines[:1]), [])]


def inspect_file_schemas(
    spark: SparkSession,
    folder: str | list[str],
    table: str,
    read_layout: Callable[[str, pa.NativeFile], FileSchema] = parquet_layout,
    any_integers: bool = False,
) -> DataFrame:
    """Return each file's `path`, schema (`layout`) and validation errors (`faults`).

    `folder` is a directory or a list of paths. See `schemas.faults` for the validation rules.
    """
    listing_df = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(folder)
    )
    # If Arrow cannot access the file system, Spark has to load the full file contents.
    files_df = listing_df.select(
        "path", *([] if _arrow_can_open(spark, folder) else ["content"])
    )
    inspect_batches = partial(
        _inspect_file_batches,
        table=table,
        read_layout=read_layout,
        any_integers=any_integers,
    )
    return files_df.mapInArrow(inspect_batches, _INSPECTION_SCHEMA)


def validate_parquet_schemas(
    spark: SparkSession, folder: str | list[str], table: str
) -> None:
    """Raise `SchemaError` naming the file and column if any Parquet file violates the schema."""
    raise_on_schema_errors(inspect_file_schemas(spark, folder, table), table)


def raise_on_schema_errors(inspection_df: DataFrame, table: str) -> None:
    """Raise `SchemaError` for the first invalid file found by `inspect_file_schemas`, if any."""
    invalid_df = inspection_df.filter(size("faults") > 0)
    n_invalid, first_invalid = invalid_df.agg(
        count("*"), F.min(struct("path", "faults"))
    ).first()
    if n_invalid:
        suffix = f" and {n_invalid - 1} more" if n_invalid > 1 else ""
        raise schemas.SchemaError(
            f"{table}, in {first_invalid.path}{suffix}: {'; '.join(first_invalid.faults)}"
        )


def group_paths_by_schema(
    inspection_df: DataFrame,
) -> list[tuple[FileSchema, list[str]]]:
    """Group the paths of valid files by schema.

    Collecting is acceptable because Spark's readers hold the same paths on the driver anyway.
    """
    valid_df = inspection_df.filter(size("faults") == 0)
    return sorted(
        valid_df.groupBy("layout").agg(sort_array(collect_list("path"))).collect()
    )


def _inspect_file_batches(
    batches: Iterator[pa.RecordBatch],
    table: str,
    read_layout: Callable,
    any_integers: bool,
) -> Iterator[pa.RecordBatch]:
    for row in (batch[i : i + 1] for batch in batches for i in range(len(batch))):
        path = row["path"][0].as_py()
        with _open_input_file(row) as file:
            try:
                file_schema = read_layout(path, file)
            except (pa.ArrowInvalid, OSError, csv.Error) as exc:
                file_schema, errors = [], [f"the file is unreadable: {exc}"]
            else:
                # Partition columns are encoded in the directory names.
                declared_cols = schemas.SCHEMAS[table].items()
                partition_cols = {
                    name: dtype for name, dtype in declared_cols if f"/{name}=" in path
                }
                errors = schemas.faults(
                    partition_cols | dict(file_schema), table, any_integers
                )
        result_arrays = pa.array([file_schema], _FILE_SCHEMA_ARROW_TYPE), pa.array(
            [errors], pa.list_(pa.string())
        )
        yield pa.record_batch(
            [row["path"], *result_arrays], ["path", "layout", "faults"]
        )


def _open_input_file(row: pa.RecordBatch) -> pa.NativeFile:
    if "content" in row.column_names:
        return pa.BufferReader(row["content"][0].as_buffer())
    fs, path = _resolve_arrow_path(row["path"][0].as_py())
    return fs.open_input_file(path)


def _resolve_arrow_path(path: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(quote(path.replace("s3a://", "s3://", 1), safe=":/@"))


def _arrow_can_open(spark: SparkSession, paths: str | Sequence[str]) -> bool:
    fs, hadoop_path = files.locate(spark, paths if isinstance(paths, str) else paths[0])
    try:
        _resolve_arrow_path(fs.makeQualified(hadoop_path).toString())
    except (pa.ArrowException, OSError):
        return False
    return True


def _to_spark_type(dtype: pa.DataType) -> str:
    if (
        pa.types.is_list(dtype)
        or pa.types.is_large_list(dtype)
        or pa.types.is_fixed_size_list(dtype)
    ):
        return f"array<{_to_spark_type(dtype.value_type)}>"
    if pa.types.is_dictionary(dtype):
        return _to_spark_type(dtype.value_type)
    return _ARROW_TO_SPARK_TYPES.get(str(dtype), str(dtype))
