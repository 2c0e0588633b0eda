"""Word splitting and hashing utilities for Spark columns and in-task arrays."""

from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    lit,
    make_valid_utf8,
    regexp_extract_all,
    xxhash64,
)

from slatecraft.llm.batches import (
    to_binary_array,
    lengths_to_offsets,
    get_string_buffers,
)

WORD_CHARACTER = r"[^\x20\x09-\x0D]"


def as_text(column: Column | str) -> Column:
    """Replace nulls with empty strings and invalid UTF-8 sequences with U+FFFD."""
    return make_valid_utf8(coalesce(column, lit("")))


def split_words(column: Column | str) -> Column:
    """Split a text column on ASCII whitespace into an array of words."""
    return regexp_extract_all(coalesce(column, lit("")), lit(f"{WORD_CHARACTER}+"), 0)


def text_key() -> Column:
    """Build a composite key from `doc_id` and a hash of `text`."""
    doc_id = col("doc_id").cast("long")
    return concat_ws(":", doc_id, xxhash64(as_text("text")))


def is_blank(data: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the ASCII whitespace bytes."""
    return (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))


def splitmix64(values: np.ndarray, seed: int = 0) -> np.ndarray:
    """Hash 64-bit integers to uint64 with the bijective SplitMix64 mixing function."""
    mixed = values.astype(np.uint64) + np.uint64(
        (seed + 1) * 0x9E3779B97F4A7C15 % 2**64
    )
    mixed = (mixed ^ (mixed >> 30)) * 0xBF58476D1CE4E5B9
    mixed = (mixed ^ (mixed >> 27)) * 0x94D049BB133111EB
    return mixed ^ (mixed >> 31)


def odd_multipliers(count: int) -> np.ndarray:
    """Return the first `count` values of a fixed pseudorandom sequence of odd 64-bit integers."""
    return splitmix64(np.arange(count)) | 1


class Words:
    """The words of a batch of non-null texts, indexed consecutively across the batch.

    Text `i` contains words `offsets[i]` to `offsets[i + 1]` (exclusive). The bytes of word `j` are
    `data[starts[j]:ends[j]]`.
    """

    def __init__(self, texts: pa.Array, lower_case: bool = False):
        data, self.byte_offsets = get_string_buffers(texts)
        if lower_case:
            data = data | (
                ((data >= ord("A")) & (data <= ord("Z"))).view(np.uint8) << 5
            )
        is_word_byte = ~is_blank(data)
        continues_word = np.zeros(len(data) + 1, bool)
        continues_word[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
        continues_word[self.byte_offsets] = False
        self.data = data
        self.starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
        self.ends = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1
        self.offsets = np.searchsorted(self.starts, self.byte_offsets)

    @cached_property
    def _coded(self) -> pa.DictionaryArray:
        word_bytes = self.data[~is_blank(self.data)]
        return pc.dictionary_encode(
            to_binary_array(word_bytes, lengths_to_offsets(self.ends - self.starts))
        )

    def codes(self) -> np.ndarray:
        """Return each word's dictionary code, which identifies its value within this batch."""
        return self._coded.indices.to_numpy()

    def owners(self) -> np.ndarray:
        """Return the index of the text that contains each word."""
        return np.repeat(np.arange(len(self.offsets) - 1), np.diff(self.offsets))

    def room(self) -> np.ndarray:
        """Return the number of words from each word (inclusive) to the end of its text."""
        return np.repeat(self.offsets[1:], np.diff(self.offsets)) - np.arange(
            len(self.starts)
        )

    def window_hashes(self, width: int) -> np.ndarray:
        """Return a 64-bit hash of the `width`-word window starting at each word.

        Windows are truncated at the end of their text. Unlike `codes`, these hashes are comparable
        across tasks.
        """
        vocabulary = self._coded.dictionary.to_numpy(zero_copy_only=False)
        word_hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64)[
            self.codes()
        ]
        n_remaining = self.room()
        hashes = np.zeros_like(word_hashes)
        for position, multiplier in enumerate(odd_multipliers(width)):
            terms = word_hashes[position:] * multiplier
            hashes[: len(terms)] += terms * (n_remaining[: len(terms)] > position)
        return hashes
