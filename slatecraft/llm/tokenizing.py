"""Tokenization inside Spark tasks using the `tokenizers` library."""

import os
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from slatecraft.llm.batches import (
    WorkerSingleton,
    flatten_lists,
    to_list_array,
    lengths_to_offsets,
    get_string_buffers,
    iter_slices,
)
from slatecraft.llm.chunks import ChunkedEncoder

# Binary columns store token ids as little-endian unsigned 32-bit integers.
ID_TYPE = "<u4"

# A space or newline, then letters whose byte length is unchanged by lowercasing or NFC.
_PLAIN_WORD_PATTERN = r"^[ \n][A-Za-zÀ-ÖØ-öø-ÿ]+$"
_BYTES_PER_CALL = 8192


def resolve_vocabulary_path(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in `directory`, which defaults to $TOKENIZER_DIR."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def load_tokenizer(spark: SparkSession, path: str) -> WorkerSingleton[ChunkedEncoder]:
    """Read a tokenizer's JSON file and ship it to the executors, which need no local copy.

    No special tokens are added. Special-token strings in the input are encoded as ordinary text,
    so a document cannot inject an end-of-document token.
    """
    return WorkerSingleton(
        spark, _build_encoder, Path(path).read_text(encoding="utf-8")
    )


def _build_encoder(definition: str) -> ChunkedEncoder:
    backend = _LibraryEncoder(definition)
    return ChunkedEncoder(backend.encode, backend.encode_chunks)


class _LibraryEncoder:
    """Adapter that applies a `tokenizers.Tokenizer` to Arrow arrays."""

    def __init__(self, definition: str):
        # Disable tokenizer parallelism by default, since Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = tokenizer = Tokenizer.from_str(definition)
        tokenizer.encode_special_tokens = True
        tokenizer.no_truncation()
        tokenizer.no_padding()
        suffix = getattr(tokenizer.model, "end_of_word_suffix", None) or ""
        widths = {
            i: len(token.removesuffix(suffix))
            for token, i in tokenizer.get_vocab().items()
        }
        self._widths = np.array([widths.get(i, 0) for i in range(max(widths) + 1)])

    def encode(self, texts: pa.Array) -> pa.Array:
        encodings = self._tokenizer.encode_batch_fast(
            texts.to_pylist(), add_special_tokens=False
        )
        return pa.array([encoding.ids for encoding in encodings], pa.list_(pa.int32()))

    def encode_chunks(self, chunks: pa.Array) -> pa.Array:
        is_word = np.asarray(pc.match_substring_regex(chunks, _PLAIN_WORD_PATTERN))
        groups = (chunks.filter(~is_word), self.encode), (
            chunks.filter(is_word),
            self._encode_words,
        )
        ids = [
            encode(group[chunk_slice])
            for group, encode in groups
            for chunk_slice in iter_slices(group, _BYTES_PER_CALL)
        ]
        return pa.concat_arrays(ids).take(
            np.argsort(np.argsort(is_word, kind="stable"))
        )

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Encode plain words as one concatenated string, then split the token ids by word.

        This halves the time spent in the tokenizer. Byte-level tokens have one character per byte,
        so token widths give the word boundaries, with or without each word's leading whitespace.
        Falls back to encoding each word separately if the boundaries do not align.
        """
        data, offsets = get_string_buffers(words)
        ids, _ = flatten_lists(self.encode(pa.array([data.tobytes()], pa.string())))
        token_bounds = lengths_to_offsets(self._widths[ids])
        for word_bounds in (offsets, offsets - np.arange(len(offsets))):
            id_offsets = token_bounds.searchsorted(word_bounds)
            if id_offsets[-1] == len(ids) and np.array_equal(
                token_bounds[id_offsets], word_bounds
            ):
                return to_list_array(ids, id_offsets)
        return self.encode(words)


def read_max_token_id(path: str) -> int:
    """Return the highest token id in a tokenizer's JSON file."""
    return max(Tokenizer.from_file(path).get_vocab().values())


def encode_documents(
    encoder: ChunkedEncoder, texts: pa.Array, end_id: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated token ids, with `end_id` after each text, and per-text offsets."""
    ids, offsets = flatten_lists(encoder.encode(texts))
    return np.insert(ids, offsets[1:], end_id).astype(ID_TYPE), offsets + np.arange(
        len(offsets)
    )
