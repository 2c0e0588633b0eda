"""Base class for streaming jobs, providing a file source, checkpointing and upsert tables."""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from typing import ClassVar
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp, first
from pyspark.sql.streaming import StreamingQuery

from slatecraft.sources import files, layouts, schemas
from slatecraft.sources.scratch import ScratchTable
from slatecraft.streaming.table import MergeFn, StreamTable

FILES_PER_BATCH = 1000
IS_NEW_COL = "_is_new"
BATCH_TIME_COL = "_batch_time"

_FILE_COL = "_file"


class StreamJob(ABC):
    """Incrementally updates a result in `folder` as Parquet files arrive in the `source` table.

    Progress and state are checkpointed in the same folder, so a restarted job resumes where it
    stopped. Jobs do not set a watermark: late rows are never dropped, and the result does not
    depend on how rows are ordered or split across files.
    """

    source: ClassVar[str] = "interactions"
    # Deduplication key. If set, `store` receives only the first row per key across all batches.
    once_per: ClassVar[tuple[str, ...]] = ()
    # Whether `select` is stateful, i.e. uses `aggregate_with_state`.
    has_state: ClassVar[bool] = False

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder

    def __str__(self) -> str:
        return self.folder

    def select(self, stream: DataFrame) -> DataFrame:
        """Select the source rows and columns that the job needs."""
        return stream

    @abstractmethod
    def store(self, batch: DataFrame, batch_id: int) -> None:
        """Write one micro-batch of `select` output. The last batch may be replayed on restart."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the result for all input processed so far."""

    def start(
        self,
        path: str,
        trigger_interval: str | None = None,
        files_per_batch: int = FILES_PER_BATCH,
    ) -> StreamingQuery:
        """Stream `path` at `trigger_interval` (e.g. '5 minutes'), or until caught up if unset.

        A file with a missing or mistyped column fails the stream before its batch is stored.
        """
        is_single_file = files.is_file(self.spark, path)
        if is_single_file:
            schemas.enforce_schema(self.spark.read.parquet(path), self.source)
            # The file source requires a directory or glob, so convert the file path to a glob.
            path = f"{path[:-1]}[{path[-1]}]"
        stream = (
            self.spark.readStream.schema(schemas.get_schema_ddl(self.source))
            .option("maxFilesPerTrigger", files_per_batch)
            # By default, a file that is a week older than the newest one would be skipped.
            .option("maxFileAge", "36500d")
            .parquet(path)
        )
        df = self.select(stream)
        if self.once_per:
            df = _deduplicate_stream(df, self.once_per)
        if not is_single_file:
            # Add a marker row per file for schema validation, as `select` may drop all its rows.
            first_rows = stream.filter("_metadata.row_index = 0")
            file_markers = first_rows.select(
                col("_metadata.file_path").alias(_FILE_COL)
            )
            df = df.unionByName(file_markers, allowMissingColumns=True)
        batch_fn = (
            self._store_from_state
            if self.once_per or self.has_state
            else self._check_and_store
        )
        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        return (
            df.writeStream.foreachBatch(batch_fn)
            .outputMode("update")
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .trigger(**trigger)
            .start()
        )

    def table(
        self, name: str, schema: str, merge: MergeFn | None = None
    ) -> StreamTable:
        """Return the table `name` in this job's output folder."""
        return StreamTable(self.spark, f"{self.folder}/{name}", schema, merge)

    def _store_from_state(self, batch: DataFrame, batch_id: int) -> None:
        # Stateful streams run without AQE, which handles skewed joins. Materializing the batch and
        # reading it in the job's own session restores AQE and updates the state only once.
        with ScratchTable(batch, read_with=self.spark) as materialized_batch:
            self._check_and_store(materialized_batch, batch_id)

    def _check_and_store(self, batch: DataFrame, batch_id: int) -> None:
        if _FILE_COL in batch.columns:
            uris = batch.select(_FILE_COL).dropna().collect()
            if paths := [files.literal(unquote(uri)) for (uri,) in uris]:
                layouts.validate_parquet_schemas(self.spark, paths, self.source)
            batch = batch.filter(col(_FILE_COL).isNull()).drop(_FILE_COL)
        self.store(batch, batch_id)


def aggregate_with_state(
    stream: DataFrame, key_cols: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return the current batch's keys with `aggregates` computed over all batches so far.

    `IS_NEW_COL` flags keys not seen in an earlier batch. Only the batch's keys are looked up in
    the state store, regardless of its size. Aggregates may reference each row's `BATCH_TIME_COL`.
    """
    timestamped = stream.withColumn(BATCH_TIME_COL, current_timestamp())
    is_new = (F.min(BATCH_TIME_COL) == F.max(BATCH_TIME_COL)).alias(IS_NEW_COL)
    return timestamped.groupBy(*key_cols).agg(is_new, *aggregates)


def _deduplicate_stream(stream: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Emit one row per key, in the batch where the key first appears.

    Streaming `dropDuplicates` would shuffle every duplicate, whereas an aggregation combines them
    map-side.
    """
    first_values = (
        first(name).alias(name) for name in stream.columns if name not in key_cols
    )
    return (
        aggregate_with_state(stream, key_cols, *first_values)
        .filter(IS_NEW_COL)
        .select(stream.columns)
    )
