"""Intermediate tables in the cluster's shared checkpoint directory.

A materialized table truncates lineage, survives executor loss, prevents non-deterministic values
from being recomputed, and gives the optimizer accurate size statistics.
"""

import tempfile
import threading
import uuid
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from slatecraft.sources import files

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_app_scratch_dirs: dict[tuple[str, str | None], str] = {}
_scratch_dir_lock = threading.Lock()


def _create_app_scratch_dir(spark: SparkSession, shared_dir: str | None) -> str:
    """Create a per-application scratch directory that is deleted on exit."""
    if shared_dir:
        scratch_dir = f"{shared_dir.rstrip('/')}/slatecraft-{uuid.uuid4().hex}"
    elif spark.sparkContext.master.startswith("local"):
        scratch_dir = Path(tempfile.mkdtemp(prefix="slatecraft-")).as_uri()
    else:
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    fs, hadoop_path = files.locate(spark, scratch_dir)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return scratch_dir


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path that all executors can access until the application exits."""
    shared_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    cache_key = (spark.sparkContext.applicationId, shared_dir)
    with _scratch_dir_lock:
        if cache_key not in _app_scratch_dirs:
            _app_scratch_dirs[cache_key] = _create_app_scratch_dir(spark, shared_dir)
    return f"{_app_scratch_dirs[cache_key]}/{prefix}-{uuid.uuid4().hex}"


def enable_checkpoints(spark: SparkSession) -> None:
    """Set a checkpoint directory, if unset, so Spark's iterative algorithms can truncate lineage."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(scratch_path(spark, "checkpoints"))


class ScratchTable:
    """A DataFrame materialized to scratch storage that can be dropped before the session ends.

    As a context manager, it returns the DataFrame and drops the table on exit. A table passed as
    `replacing`, such as the previous iteration's state, is dropped after the new one is written.
    """

    def __init__(
        self,
        rows: DataFrame,
        read_with: SparkSession | None = None,
        replacing: "ScratchTable | None" = None,
    ):
        spark = read_with or rows.sparkSession
        self._path = scratch_path(spark, "table")
        rows.write.parquet(self._path)
        self.rows = spark.read.schema(rows.schema).parquet(self._path)
        if replacing:
            replacing.drop()

    def __enter__(self) -> DataFrame:
        return self.rows

    def __exit__(self, *_) -> None:
        self.drop()

    def drop(self) -> None:
        """Delete this table's files."""
        fs, hadoop_path = files.locate(self.rows.sparkSession, self._path)
        fs.delete(hadoop_path, True)


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly write a DataFrame to scratch storage and read it back."""
    return ScratchTable(rows).rows
