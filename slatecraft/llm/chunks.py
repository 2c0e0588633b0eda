"""Chunked text encoding, with a cache to avoid re-encoding repeated chunks.

Tokenizers that pre-tokenize text into words never emit a token that spans a word and the
whitespace or punctuation after it. Text can therefore be split at those boundaries and the token
ids of its chunks concatenated. Most chunks repeat, so they only need a cache lookup.
"""

import string
import unicodedata
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from slatecraft.llm.batches import (
    to_binary_array,
    flatten_lists,
    to_list_array,
    get_string_buffers,
)

MAX_CACHED_CHUNKS = 1_000_000

# Recommended batch size in bytes of text, to amortize the full cache scan on each call.
BYTES_PER_BATCH = 2**22

# Maps an array of strings to one list of 32-bit token ids per string.
EncodeFn = Callable[[pa.Array], pa.Array]

# Edge cases that detect tokenizers whose output depends on context across chunk boundaries.
_PROBE_TEXT = "It's 12345 cafés, don't. A.b (x):\n\n\tfoo_bar  baz!\r\n  «y» \xa0 z...\n-1 'sl\nI'LL \n"
_SOLID, _LETTER = 1, 2


class ChunkedEncoder:
    """Wraps `encode` with a chunk-level cache.

    `encode_chunks` is an optional faster encoder for chunks and must produce the same ids. Falls
    back to encoding whole texts if chunking changes the tokenizer's output on a probe text.
    """

    def __init__(
        self,
        encode: EncodeFn,
        encode_chunks: EncodeFn | None = None,
        capacity: int = MAX_CACHED_CHUNKS,
    ):
        self._encode = encode
        self._encode_chunks = encode_chunks or encode
        self._capacity = capacity
        self._known = self._known_ids = pa.array([], pa.large_binary())
        self._cuts_after, self._kind_ending_in = _build_boundary_tables()
        probe = pa.array([_PROBE_TEXT])
        self.is_chunked = self._encode_chunked(probe).equals(encode(probe))

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return the token ids of each non-null text."""
        return self._encode_chunked(texts) if self.is_chunked else self._encode(texts)

    def _encode_chunked(self, texts: pa.Array) -> pa.Array:
        data, text_offsets = get_string_buffers(texts)
        boundaries = self._cuts(data, text_offsets)
        ids, id_offsets = get_string_buffers(
            self._look_up(to_binary_array(data, boundaries))
        )
        return to_list_array(
            ids.view(np.int32),
            id_offsets[np.searchsorted(boundaries, text_offsets)] // 4,
        )

    def _cuts(self, data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
        required_classes = np.frombuffer(
            data.tobytes().translate(self._cuts_after), np.uint8
        )
        positions = np.flatnonzero(required_classes[2:] > 0) + 2
        preceding_classes = self._kind_ending_in[
            data[positions - 2], data[positions - 1]
        ]
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[positions] = preceding_classes >= required_classes[positions]
        is_boundary[text_offsets] = True
        return np.flatnonzero(is_boundary)

    def _look_up(self, chunks: pa.Array) -> pa.Array:
        """Return each chunk's token ids as packed int32 bytes, encoding any cache misses."""
        # The cache is copied as it grows, and the allocator would otherwise retain the old copies.
        pa.default_memory_pool().release_unused()
        dict_encoded = pc.dictionary_encode(chunks)
        # Build the hash table on the distinct chunks (the smaller side) and probe with the cache.
        dict_indices = pc.index_in(self._known, dict_encoded.dictionary)
        cache_indices = np.full(len(dict_encoded.dictionary), -1)
        cache_indices[dict_indices.drop_null()] = np.flatnonzero(
            dict_indices.is_valid()
        )
        new_chunks = dict_encoded.dictionary.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._known) + np.arange(len(new_chunks))
        new_ids = to_binary_array(
            *flatten_lists(self._encode_chunks(new_chunks.cast(pa.large_string())))
        )
        all_chunks = pa.concat_arrays([self._known, new_chunks])
        all_ids = pa.concat_arrays([self._known_ids, new_ids])
        # Frequent chunks tend to appear early, so evict the newest entries when the cache is full.
        cache_size = (
            len(all_ids) if len(all_ids) <= self._capacity else self._capacity * 3 // 4
        )
        self._known, self._known_ids = all_chunks[:cache_size], all_ids[:cache_size]
        return all_ids.take(cache_indices).take(dict_encoded.indices)


def _build_boundary_tables() -> tuple[np.ndarray, np.ndarray]:
    """Build the two lookup tables used to detect chunk boundaries.

    The first maps a byte to the character class that must precede it to start a chunk. The second
    maps the two bytes before a position to the class of the character that ends there.

    Characters longer than two bytes are classified by their last two. They never count as letters,
    nor as non-whitespace (`_SOLID`) if a whitespace character has the same suffix, so ambiguous
    positions are not split.
    """
    required_class_by_byte = np.zeros(256, np.uint8)
    required_class_by_byte[list(string.whitespace.encode())] = _SOLID
    required_class_by_byte[list(string.punctuation.encode())] = _LETTER
    class_by_suffix = np.full((256, 256), _SOLID, np.uint8)
    letters = [
        (c, _LETTER)
        for c in map(chr, range(0x800))
        if _is_letter_after_normalization(c)
    ]
    whitespace = [(c, 0) for c in map(chr, range(0x3001)) if c.isspace()]
    for character, char_class in letters + whitespace:
        *leading_bytes, last_byte = character.encode()
        class_by_suffix[
            leading_bytes[-1] if leading_bytes else slice(None), last_byte
        ] = char_class
    return required_class_by_byte, class_by_suffix


def _is_letter_after_normalization(character: str) -> bool:
    return (character + unicodedata.normalize("NFKC", character).lower()).isalpha()
