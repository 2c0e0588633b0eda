"""Byte-level BPE on Spark, with transducer-based encoding and streaming decoding."""

import base64
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, SparkSession

from slatecraft.llm.batches import (
    WorkerSingleton,
    to_binary_array,
    make_arrow_udf,
    flatten_lists,
    get_string_buffers,
)
from slatecraft.llm.chunks import ChunkedEncoder
from slatecraft.llm.text import as_text
from slatecraft.llm.tokenizing import ID_TYPE
from slatecraft.llm.transducer import MergeTransducer, compile_merges
from slatecraft.llm.utf8 import Utf8Stream

# Standard pre-tokenization pattern: contractions, words, numbers, punctuation and whitespace.
SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

# Code point ranges of letters and digits that `regex` supports but Unicode 16 does not. tiktoken
# uses Unicode 16 with these rank files, so it treats them as unassigned and splits them as symbols.
_AFTER_UNICODE_16 = """
    558 58B-58C 88F C5C CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D
    107BB-107BF 10940-10959 10EC5-10EC7 10ED9-10EEE 11B0A 11DB0-11DDB 11DE0-11DE9 11DF1 1246F
    12475-1247F 12550-12686 16EA0-16EB8 16EBB-16ED3 16FF2-16FF6 187F8-187FF 18CD6-18CDA
    18D09-18D20 18D80-18DF2 18E00-19191 191A0-191D2 1B123-1B128 1B168 1D6A6 1DF1F-1DF24
    1DF2B-1DF81 1DF90-1DF96 1DFCD-1DFFF 1E6C0-1E6DE 1E6E0-1E6E2 1E6E4-1E6E5 1E6E7-1E6ED
    1E6F0-1E6F4 1E6FE-1E6FF 2B73A-2B73F 2B81E 2CEA2-2CEAD 323B0-33479 3D000-3FC3F
""".split()
_UNASSIGNED = 0xFFFF

_ID_BATCH_SIZE = 4096


def read_ranks(path: str) -> dict[bytes, int]:
    """Read a rank file with one base64-encoded token and its rank per line."""
    lines = filter(None, map(bytes.split, Path(path).read_bytes().splitlines()))
    return {base64.b64decode(token): int(rank) for token, rank in lines}


class BytePairCodec:
    """Column functions that encode and decode text using a vocabulary without special tokens.

    Rows are processed independently with no shuffle, so duplicates are preserved, empty input
    gives empty output and other columns are unchanged. Runs in linear time without truncation.
    """

    def __init__(
        self, spark: SparkSession, ranks: Mapping[bytes, int], pattern=SPLIT_PATTERN
    ):
        ranks = dict(ranks)
        self._encoder = WorkerSingleton(
            spark, build_encoder, ranks, compile_merges(ranks), pattern
        )
        self._decoder = WorkerSingleton(spark, Decoder, ranks)

    def encode(self, text: Column | str) -> Column:
        """Encode text as token ids, tokenizing each pattern match separately.

        Merges of equal rank are applied leftmost first. Null or empty text gives an empty array.
        """
        encoder = self._encoder
        encode_udf = make_arrow_udf(
            lambda texts: encoder.get().encode(texts), "array<int>"
        )
        return encode_udf(as_text(text))

    def decode(self, ids: Column | str) -> Column:
        """Decode token ids to text. A null array gives an empty string.

        Null ids, unknown ids and invalid UTF-8 sequences are replaced with U+FFFD.
        """
        decoder = self._decoder
        return make_arrow_udf(
            lambda id_lists: decoder.get().decode(id_lists), "string"
        )(ids)

    def round_trip(self, text: Column | str) -> Column:
        """Return a struct of token `ids`, packed as little-endian int32, and their `decoded` text.

        Unlike chaining `encode` and `decode`, this needs only one Python worker per task.
        """
        encoder, decoder = self._encoder, self._decoder

        def encode_and_decode(texts: pa.Array) -> pa.Array:
            ids = encoder.get().encode(texts)
            values, offsets = flatten_lists(ids)
            packed = to_binary_array(values.astype(ID_TYPE), offsets).cast(pa.binary())
            decoded = decoder.get().decode(ids)
            return pa.StructArray.from_arrays([packed, decoded], ["ids", "decoded"])

        return make_arrow_udf(encode_and_decode, "ids binary, decoded string")(
            as_text(text)
        )


def build_encoder(
    ranks: Mapping[bytes, int], merges: Mapping[tuple[int, int], int], pattern: str
) -> ChunkedEncoder:
    """Build an encoder that applies the merge transducer to each pattern match."""
    encode_piece = MergeTransducer(ranks, merges).encode
    pretokenize = _build_pretokenizer(pattern)

    def encode(text: str) -> list[int]:
        return [
            token
            for piece in pretokenize(text)
            for token in encode_piece(piece.encode())
        ]

    return ChunkedEncoder(
        lambda texts: pa.array(map(encode, texts.to_pylist()), pa.list_(pa.int32()))
    )


def _build_pretokenizer(pattern: str) -> Callable[[str], list[str]]:
    """Build a function that splits text into pattern matches using Unicode 16 character classes."""
    compiled = regex.compile(pattern)
    ranges = (
        [int(bound, 16) for bound in span.split("-")] for span in _AFTER_UNICODE_16
    )
    char_map = {
        code: _UNASSIGNED
        for bounds in ranges
        for code in range(bounds[0], bounds[-1] + 1)
    }

    def pretokenize(text: str) -> list[str]:
        if text.isascii():
            return compiled.findall(text)
        return [
            text[slice(*match.span())]
            for match in compiled.finditer(text.translate(char_map))
        ]

    return pretokenize


class Decoder:
    """Incremental token decoder that handles UTF-8 characters split across tokens."""

    def __init__(self, ranks: Mapping[bytes, int]):
        id_to_token = {rank: token for token, rank in ranks.items()}
        self._unknown = max(id_to_token) + 1
        replacement = "�".encode()
        tokens = [
            id_to_token.get(rank, replacement) for rank in range(self._unknown + 1)
        ]
        self._tokens = pa.array(tokens, pa.large_binary())

    def stream(self, id_batches: Iterable[Sequence[int]]) -> Iterator[str]:
        """Yield the characters completed by each batch of ids, then flush any buffered bytes."""
        utf8_stream = Utf8Stream()
        for batch in id_batches:
            data, _ = self._bytes_of(pa.array(batch, pa.int64()))
            yield utf8_stream.feed(data.tobytes())
        yield utf8_stream.finish()

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of token ids to a string."""
        data, token_offsets = self._bytes_of(pc.list_flatten(id_lists))
        utf8_stream, texts, end = Utf8Stream(), [], 0
        for length in pc.list_value_length(id_lists).fill_null(0).to_pylist():
            start, end = end, end + length
            offsets = token_offsets[[*range(start, end, _ID_BATCH_SIZE), end]].tolist()
            parts = [
                utf8_stream.feed(data[i:j].tobytes())
                for i, j in zip(offsets, offsets[1:])
            ]
            texts.append("".join(parts) + utf8_stream.finish())
        return pa.array(texts, pa.string())

    def _bytes_of(self, ids: pa.Array):
        in_range = pc.and_(pc.greater_equal(ids, 0), pc.less(ids, self._unknown))
        indices = pc.if_else(in_range, ids, self._unknown).fill_null(self._unknown)
        return get_string_buffers(self._tokens.take(indices))
