"""A merge-on-read Parquet table for streaming upserts.

Parquet files are immutable, and rewriting a large table for every micro-batch would cost far more
than the batch itself. Instead, each batch writes its changed rows as a segment, and reads merge
segments by key. To limit the segment count, every four segments covering the same number of
batches are compacted into one. After n batches, a row has been written about log4(n) times, and a
read opens at most three segments per compaction level.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from slatecraft.sources import files, versions
from slatecraft.sources.tables import publish_tables, table_path

BATCH_ID_COL = "batch_id"

# Upper bound when searching for the longest segment: over a century at one batch per second.
_MAX_BATCHES = 2**32

MergeFn = Callable[[DataFrame], DataFrame]


def make_sum_merge(key_cols: Sequence[str]) -> MergeFn:
    """Return a merge function that groups by `key_cols` and sums the other data columns."""

    def merge(changes: DataFrame) -> DataFrame:
        measure_cols = changes.drop(*key_cols, BATCH_ID_COL).columns
        return changes.groupBy(*key_cols).agg(
            *(F.sum(name).alias(name) for name in measure_cols)
        )

    return merge


@dataclass(frozen=True)
class StreamTable:
    """A merge-on-read table stored in `folder`.

    `merge` combines rows from multiple batches, tagged with `batch_id`, into the table's rows.
    Rows within a batch must already be merged. If `merge` is None, batches are appended.
    Batch ids must be consecutive from 0. Compaction merges `fan_in` segments at a time.
    """

    spark: SparkSession
    folder: str
    schema: str
    merge: MergeFn | None = None
    fan_in: int = 4

    def upsert(self, changes: DataFrame, batch_id: int) -> None:
        """Write a batch's changes idempotently: a replayed batch replaces its earlier attempt."""
        end = batch_id + 1
        self._publish(changes, end, 1)
        max_length = self._lengths(end)[0]
        if max_length > 1:
            segments = [self._finished(end, 1), *self._runs(end - max_length, batch_id)]
            self._publish(self._merged(segments), end, max_length)

    def read(
        self, before: int | None = None, keys: DataFrame | None = None
    ) -> DataFrame:
        """Read the latest snapshot, or the one `before` a batch, optionally filtered to `keys`."""
        return self._merged(
            self._runs(0, self._n_batches() if before is None else before), keys
        )

    def _merged(
        self, segments: Sequence[str], keys: DataFrame | None = None
    ) -> DataFrame:
        df = self.spark.read.schema(f"{self.schema}, {BATCH_ID_COL} bigint").parquet(
            *segments
        )
        if keys is not None and segments:
            df = df.join(keys, keys.columns, "left_semi")
        return (self.merge(df) if self.merge and len(segments) > 1 else df).drop(
            BATCH_ID_COL
        )

    def _runs(self, start: int, end: int) -> list[str]:
        """Return the paths of the fewest committed segments covering batches `[start, end)`."""
        segments = []
        while end > start:
            for length in self._lengths(end):
                if segment := self._finished(end, length):
                    break
            else:
                raise FileNotFoundError(f"{self.folder} lacks batch {end - 1}")
            segments.append(segment)
            end -= length
        return segments

    def _lengths(self, end: int) -> list[int]:
        """Return the possible lengths of a segment ending at `end` (exclusive), longest first."""
        lengths = [1]
        while end % (lengths[0] * self.fan_in) == 0:
            lengths.insert(0, lengths[0] * self.fan_in)
        return lengths

    def _n_batches(self) -> int:
        """Count stored batches by probing segments, longest first, to avoid listing the table."""
        end = 0
        for level in reversed(range(math.ceil(math.log(_MAX_BATCHES, self.fan_in)))):
            length = self.fan_in**level
            while self._finished(end + length, length):
                end += length
        return end

    def _publish(self, df: DataFrame, end: int, length: int) -> None:
        segment_df = df.withColumn(BATCH_ID_COL, lit(end - 1).cast("bigint"))
        publish_tables(self.spark, self._path(end, length), {"rows": segment_df})

    def _finished(self, end: int, length: int) -> str | None:
        if not files.exists(self.spark, self._path(end, length)):
            return None
        version_path = versions.find_current_version(
            self.spark, self._path(end, length)
        )
        return version_path and table_path(version_path, "rows")

    def _path(self, end: int, length: int) -> str:
        return f"{self.folder}/{end - length}-{end - 1}"
