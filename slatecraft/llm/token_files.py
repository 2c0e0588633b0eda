"""Token store file format and I/O, for use in a single Spark task or training process.

    store.json            token id dtype and number of index partitions
    shards/<n>.ids        raw little-endian token ids, with documents in ascending key order
    index/<part>.mph      header, minimal perfect hash of the partition's keys, one slot per key

Each slot holds a key fingerprint and the document's location. A lookup therefore reads one slot
and one range of one shard, regardless of the size of the store.
"""

import json
import struct
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import xxhash
from pyarrow.fs import FileSystem
from pyspark.sql import Column
from pyspark.sql.functions import lit, pmod, xxhash64

from slatecraft.llm.perfect_hash import PerfectHash
from slatecraft.llm.text import splitmix64

SETTINGS_FILE = "store.json"

# `offset` is a document's token offset within its shard; `start` is its global token offset.
LOCATION_COLUMNS = ("shard", "offset", "start", "n_tokens")

_SLOT_DTYPE = np.dtype(
    [("fingerprint", "<u8"), *((name, "<i8") for name in LOCATION_COLUMNS)]
)
_HEADER_FORMAT = "<8sqqq"
_MAGIC = b"TOKMPH01"
_SPARK_HASH_SEED = 42


def compute_fingerprints(keys: np.ndarray) -> np.ndarray:
    """Compute collision-free key fingerprints, so a missing key never matches a stored one."""
    return splitmix64(keys, seed=-2)


@dataclass(frozen=True)
class TokenFiles:
    """A completed version of a token store, at a URI that PyArrow can open."""

    uri: str
    id_type: str
    n_parts: int
    _hashes: dict = field(default_factory=dict, repr=False, compare=False)

    @classmethod
    def open(cls, uri: str) -> "TokenFiles":
        """Open a version by the URI returned when it was written. No Spark session is required."""
        fs, path = FileSystem.from_uri(f"{uri}/{SETTINGS_FILE}")
        with fs.open_input_stream(path) as stream:
            return cls(uri, **json.loads(stream.read()))

    def get(self, doc_id: int) -> np.ndarray | None:
        """Look up a document's token ids in constant time. Return None if it is not found."""
        key = np.array([doc_id], "<i8")
        signed_hash = np.uint64(xxhash.xxh64_intdigest(key, _SPARK_HASH_SEED)).view(
            np.int64
        )
        _, slots = self.locate(int(signed_hash) % self.n_parts, key)
        return (
            self.read_ids(*slots[["shard", "offset", "n_tokens"]][0])
            if len(slots)
            else None
        )

    def part_of(self, key_col: str) -> Column:
        """Return the index partition for a key column. Must match the computation in `get`."""
        return pmod(xxhash64(key_col), lit(self.n_parts))

    def locate(self, partition: int, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Look up `keys` in one index partition and return the keys found and their slots."""
        with self._reading(self._index_name(partition)) as file:
            if partition not in self._hashes:
                self._hashes[partition] = _read_perfect_hash(file)
            perfect_hash, n_keys, slots_offset = self._hashes[partition]
            if not n_keys:
                return keys[:0], np.empty(0, _SLOT_DTYPE)
            slot_indices = np.minimum(perfect_hash.slots(keys), n_keys - 1)
            first_slot = slot_indices.min()
            n_slots = np.ptp(slot_indices) + 1
            data = file.read_at(
                n_slots * _SLOT_DTYPE.itemsize,
                slots_offset + first_slot * _SLOT_DTYPE.itemsize,
            )
        slots = np.frombuffer(data, _SLOT_DTYPE)[slot_indices - first_slot]
        is_stored = slots["fingerprint"] == compute_fingerprints(keys)
        return keys[is_stored], slots[is_stored]

    def read_ids(self, shard: int, offset: int, n_tokens: int) -> np.ndarray:
        """Read a range of token ids from a shard. Raises if the file is too short."""
        bytes_per_id = np.dtype(self.id_type).itemsize
        with self._reading(self.shard_name(shard)) as file:
            data = file.read_at(n_tokens * bytes_per_id, offset * bytes_per_id)
        return np.frombuffer(data, self.id_type, n_tokens)

    def write_index(self, partition: int, locations: pa.Table) -> None:
        """Write one index partition from distinct `doc_id`s and their `LOCATION_COLUMNS`."""
        keys = locations["doc_id"].to_numpy()
        perfect_hash = PerfectHash.build(keys)
        slots = np.empty(len(keys), _SLOT_DTYPE)
        slot_indices = perfect_hash.slots(keys)
        slots["fingerprint"][slot_indices] = compute_fingerprints(keys)
        for name in LOCATION_COLUMNS:
            slots[name][slot_indices] = locations[name].to_numpy()
        with self.writing(self._index_name(partition)) as file:
            file.write(
                struct.pack(
                    _HEADER_FORMAT,
                    _MAGIC,
                    len(keys),
                    perfect_hash.seed,
                    len(perfect_hash.words),
                )
            )
            for array in (perfect_hash.words, perfect_hash.ranks, slots):
                file.write(array.tobytes())

    @contextmanager
    def writing(self, name: str) -> Iterator[pa.NativeFile]:
        """Write to a temporary file and rename it on success, so that task retries are safe."""
        fs, root = FileSystem.from_uri(self.uri)
        parent_dir = f"{root}/{name.rpartition('/')[0]}"
        temp_path = f"{parent_dir}/.draft-{uuid.uuid4().hex}"
        fs.create_dir(parent_dir)
        with fs.open_output_stream(temp_path) as file:
            yield file
        fs.move(temp_path, f"{root}/{name}")

    @staticmethod
    def shard_name(shard: int) -> str:
        """Return a shard's relative path. Sorting shards by name puts documents in key order."""
        return f"shards/{shard:016d}.ids"

    @staticmethod
    def _index_name(partition: int) -> str:
        return f"index/{partition:08d}.mph"

    def _reading(self, name: str) -> pa.NativeFile:
        fs, root = FileSystem.from_uri(self.uri)
        return fs.open_input_file(f"{root}/{name}")


def _read_perfect_hash(file: pa.NativeFile) -> tuple[PerfectHash, int, int]:
    """Return an index partition's perfect hash, its key count and the byte offset of its slots."""
    magic, n_keys, seed, n_words = struct.unpack(
        _HEADER_FORMAT, file.read(struct.calcsize(_HEADER_FORMAT))
    )
    if magic != _MAGIC:
        raise ValueError("not an index of a token store")
    words, ranks = (
        np.frombuffer(file.read(n_words * size), f"<u{size}") for size in (8, 4)
    )
    return PerfectHash(seed, words, ranks), n_keys, file.tell()
