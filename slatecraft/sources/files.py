"""File utilities for any Hadoop-compatible file system, such as local disk, HDFS or S3."""

import json
import re
from typing import Any

from pyspark.sql import SparkSession
from pyspark.sql.functions import bit_xor, count, xxhash64


def locate(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """Return the Hadoop `FileSystem` and `Path` objects for a path."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def literal(path: str) -> str:
    """Escape glob characters so that Spark readers treat the path literally."""
    return re.sub(r"([][{}*?\\])", r"\\\1", path)


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at the path."""
    fs, hadoop_path = locate(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether the path is a file."""
    fs, hadoop_path = locate(spark, path)
    return fs.isFile(hadoop_path)


def child_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names of a directory, or an empty list if it does not exist."""
    fs, hadoop_path = locate(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a small text file. Fails if the file already exists."""
    fs, hadoop_path = locate(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def write_json(spark: SparkSession, path: str, value: Any) -> None:
    """Create a small JSON file, such as a model's settings."""
    write_text(spark, path, json.dumps(value, indent=2, default=str) + "\n")


def read_json(spark: SparkSession, path: str) -> Any:
    """Read a small JSON file."""
    fs, hadoop_path = locate(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return json.loads(stream.readAllBytes())
    finally:
        stream.close()


def compute_listing_digest(spark: SparkSession, path: str) -> str:
    """Return a digest that changes when a file under the path is added, removed or rewritten.

    Only file paths, sizes and modification times are hashed. File contents are not read.
    """
    listing_df = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    )
    n_files, digest = listing_df.agg(
        count("*"), bit_xor(xxhash64("path", "length", "modificationTime"))
    ).first()
    return f"{n_files}:{digest}"
