"""Versioned output folders with atomic publishing.

A job writes to a new numbered version (`<folder>/v000001`, `<folder>/v000002`, ...) and commits it
by writing a marker file last. Readers use the latest committed version. As a result, a rerun
replaces all of a job's tables atomically, partial output is never read, and no files are deleted
during a read. Cleanup of old versions is left to the storage system's retention policy.
"""

import re
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from slatecraft.sources import files

FINISHED_MARKER = "_FINISHED"


def _numbers(spark: SparkSession, folder: str) -> list[int]:
    names = files.child_names(spark, folder)
    return sorted(int(name[1:]) for name in names if re.fullmatch(r"v\d{6,}", name))


def _path(folder: str, version_number: int) -> str:
    return f"{folder}/v{version_number:06d}"


@contextmanager
def publish(spark: SparkSession, folder: str) -> Iterator[str]:
    """Yield the path of a new version and commit it if the block exits without an error."""
    version_path = _path(folder, max(_numbers(spark, folder), default=0) + 1)
    yield version_path
    files.write_text(spark, f"{version_path}/{FINISHED_MARKER}", "")


def is_finished(spark: SparkSession, version_path: str) -> bool:
    """Return whether the path is a committed version."""
    return files.exists(spark, f"{version_path}/{FINISHED_MARKER}")


def find_current_version(spark: SparkSession, folder: str) -> str | None:
    """Return the latest committed version's path, or None. A version path resolves to itself."""
    candidates = [_path(folder, number) for number in reversed(_numbers(spark, folder))]
    for version_path in [*candidates, folder]:
        if is_finished(spark, version_path):
            return version_path
    return None


def get_current_version(spark: SparkSession, folder: str) -> str:
    """Return the latest committed version's path, or raise FileNotFoundError if there is none."""
    version_path = find_current_version(spark, folder)
    if version_path is None:
        raise FileNotFoundError(f"{folder} holds no finished output")
    return version_path
