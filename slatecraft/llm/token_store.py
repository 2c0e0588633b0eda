"""Write a corpus as raw token ids with a perfect-hash index, and read it back with Spark.

In addition to the files described in `token_files`, a store contains `catalog.parquet`, which
lists every document's location. The store must be on a filesystem that PyArrow can access from
all executors, such as HDFS, S3 or NFS.
"""

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, min_by

from slatecraft.llm.batches import (
    SLICE_SIZE,
    to_binary_array,
    lengths_to_offsets,
    iter_runs,
    iter_slices,
)
from slatecraft.llm.chunks import BYTES_PER_BATCH
from slatecraft.llm.text import as_text
from slatecraft.llm.token_files import LOCATION_COLUMNS, SETTINGS_FILE, TokenFiles
from slatecraft.llm.tokenizing import (
    ID_TYPE,
    encode_documents,
    read_max_token_id,
    load_tokenizer,
)
from slatecraft.llm.workspace import (
    get_shuffle_partitions,
    count_required_parts,
    spread,
    workspace,
)
from slatecraft.operators.skew import with_tie_break
from slatecraft.sources import files, versions
from slatecraft.sources.tables import table_path, write_tables

SHARD_TOKENS = 2**27
KEYS_PER_PART = 100_000

# Shard id = partition id * _SHARDS_PER_TASK + number of shards the task has already written.
_SHARDS_PER_TASK = 10**6


def write_token_store(
    docs: DataFrame,
    store_dir: str,
    tokenizer_path: str,
    end_id: int,
    shard_tokens: int = SHARD_TOKENS,
    keys_per_part: int = KEYS_PER_PART,
) -> str:
    """Tokenize and publish all texts in ascending `doc_id` order; return the new version's URI.

    Token ids use 16 bits if the vocabulary fits, otherwise 32. Each document ends with `end_id`,
    so a null or empty text is stored as that token alone. A shard rolls over soon after reaching
    `shard_tokens`, but a document is never split across shards, regardless of its length.

    Every row is stored. Rows with the same `doc_id` are stored contiguously, and the index points
    to the first. Rows with a null `doc_id` come last and are not indexed. Empty input produces an
    empty store. Other columns are ignored.
    """
    spark = docs.sparkSession
    id_type = "<u2" if max(end_id, read_max_token_id(tokenizer_path)) < 2**16 else "<u4"
    with versions.publish(spark, store_dir) as version, workspace(spark) as materialize:
        uri = _get_qualified_uri(spark, version)
        unindexed_files = TokenFiles(uri, id_type, n_parts=0)
        written_docs = materialize(
            _write_shards(docs, unindexed_files, tokenizer_path, end_id, shard_tokens)
        )

        shard_sizes = written_docs.groupBy("shard").agg(F.sum("n_tokens").alias("size"))
        shard_start = F.sum("size").over(Window.orderBy("shard")) - col("size")
        shard_offsets = materialize(
            shard_sizes.select("shard", shard_start.alias("before"))
        )
        doc_start = col("before") + col("offset")
        locations = written_docs.join(shard_offsets, "shard").withColumn(
            "start", doc_start
        )
        tables = write_tables(
            spark, version, {"catalog": locations.select("doc_id", *LOCATION_COLUMNS)}
        )

        n_parts = max(
            count_required_parts(written_docs.count(), keys_per_part),
            get_shuffle_partitions(docs),
        )
        settings = {"id_type": id_type, "n_parts": n_parts}
        _write_index(tables["catalog"], TokenFiles(uri, **settings))
        files.write_json(spark, f"{version}/{SETTINGS_FILE}", settings)
    return uri


class TokenStore:
    """Spark reader for the current version of a token store.

    Read methods return `doc_id`, `start` (the document's global token offset), `n_tokens` and
    `ids` (little-endian unsigned 32-bit integers).
    """

    def __init__(self, spark: SparkSession, store_dir: str):
        version = versions.get_current_version(spark, store_dir)
        self.files = TokenFiles.open(_get_qualified_uri(spark, version))
        self.catalog = spark.read.parquet(table_path(version, "catalog"))

    def fetch(self, keys: DataFrame) -> DataFrame:
        """Fetch the document for each distinct `doc_id` via the index, skipping missing keys."""
        return self._read(self._locate(keys))

    def read_all(self) -> DataFrame:
        """Read every stored row via the index, falling back to the catalog for unindexed rows."""
        indexed_docs = _deduplicate_catalog(self.catalog)
        unindexed_docs = self.catalog.join(
            indexed_docs.select("start"), "start", "left_anti"
        )
        return self._read(self._locate(indexed_docs).unionByName(unindexed_docs))

    def _locate(self, keys: DataFrame) -> DataFrame:
        token_files = self.files

        def lookup_locations(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in filter(len, batches):
                doc_ids = batch["doc_id"].to_numpy()
                partitions = batch["part"].to_numpy()
                for run in iter_runs(partitions):
                    found_keys, slots = token_files.locate(
                        partitions[run.start], doc_ids[run]
                    )
                    columns = [
                        found_keys,
                        *(slots[name].copy() for name in LOCATION_COLUMNS),
                    ]
                    yield pa.record_batch(columns, ["doc_id", *LOCATION_COLUMNS])

        distinct_keys = keys.select(col("doc_id").cast("long")).dropna().distinct()
        partitioned_keys = spread(
            distinct_keys.withColumn("part", token_files.part_of("doc_id")), "part"
        )
        return partitioned_keys.sortWithinPartitions("part").mapInArrow(
            lookup_locations, self.catalog.schema
        )

    def _read(self, locations: DataFrame) -> DataFrame:
        token_files = self.files

        def read_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in filter(len, batches):
                shards, offsets, _, sizes = (
                    batch[name].to_numpy() for name in LOCATION_COLUMNS
                )
                batch_offsets = lengths_to_offsets(sizes)[:-1]
                # Combine adjacent documents in a shard into a single read of bounded size.
                for run in iter_runs(
                    shards, offsets - batch_offsets, batch_offsets // SLICE_SIZE
                ):
                    ids = token_files.read_ids(
                        shards[run.start], offsets[run.start], sizes[run].sum()
                    )
                    packed_ids = to_binary_array(
                        ids.astype(ID_TYPE), lengths_to_offsets(sizes[run])
                    )
                    metadata = batch[run].select(["doc_id", "start", "n_tokens"])
                    yield metadata.append_column("ids", packed_ids.cast(pa.binary()))

        sorted_locations = spread(locations, "shard").sortWithinPartitions("start")
        return sorted_locations.mapInArrow(
            read_tokens, "doc_id long, start long, n_tokens long, ids binary"
        )


def _get_qualified_uri(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = files.locate(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def _write_shards(
    docs: DataFrame,
    target: TokenFiles,
    tokenizer_path: str,
    end_id: int,
    shard_tokens: int,
) -> DataFrame:
    """Return a lazy DataFrame of document locations that writes the shards when evaluated."""
    encoder = load_tokenizer(docs.sparkSession, tokenizer_path)

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        shard = TaskContext.get().partitionId() * _SHARDS_PER_TASK
        n_written = 0
        for batch in batches:
            for row_slice in iter_slices(
                batch["text"], min(BYTES_PER_BATCH, shard_tokens)
            ):
                if n_written >= shard_tokens:
                    shard, n_written = shard + 1, 0
                ids, offsets = encode_documents(
                    encoder.get(), batch["text"][row_slice], end_id
                )
                yield shard, batch["doc_id"][row_slice], ids, n_written + offsets
                n_written += len(ids)

    def write_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard, encoded_slices in groupby(
            encode_batches(batches), key=lambda item: item[0]
        ):
            with target.writing(target.shard_name(shard)) as file:
                for _, doc_ids, ids, offsets in encoded_slices:
                    file.write(ids.astype(target.id_type).tobytes())
                    shards = np.full(len(doc_ids), shard)
                    columns = [doc_ids, shards, offsets[:-1], np.diff(offsets)]
                    yield pa.record_batch(
                        columns, ["doc_id", "shard", "offset", "n_tokens"]
                    )

    texts = with_tie_break(
        docs.select(col("doc_id").cast("long"), as_text("text").alias("text"))
    )
    sort_key = asc_nulls_last("doc_id")
    # Rows are totally ordered within each partition, so a retried task writes identical files.
    sorted_texts = texts.repartitionByRange(sort_key, "tie_break").sortWithinPartitions(
        sort_key, "text"
    )
    return sorted_texts.mapInArrow(
        write_batches, "doc_id long, shard long, offset long, n_tokens long"
    )


def _deduplicate_catalog(catalog: DataFrame) -> DataFrame:
    first_location = [min_by(name, "start").alias(name) for name in LOCATION_COLUMNS]
    return (
        catalog.filter(col("doc_id").isNotNull()).groupBy("doc_id").agg(*first_location)
    )


def _write_index(catalog: DataFrame, target: TokenFiles) -> None:
    def write_partition(locations: pa.Table) -> pa.Table:
        target.write_index(locations["part"][0].as_py(), locations.drop_null())
        return locations.select(["part"])[:1]

    entries = _deduplicate_catalog(catalog).withColumn("part", target.part_of("doc_id"))
    # Add a placeholder row per index partition so that empty partitions still get a file.
    placeholders = catalog.sparkSession.range(target.n_parts).toDF("part")
    partitions = spread(
        entries.unionByName(placeholders, allowMissingColumns=True), "part"
    ).groupBy("part")
    partitions.applyInArrow(write_partition, "part long").count()
