import hashlib
import random
import struct

import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from slatecraft.llm.bpe import (
    SPLIT_PATTERN,
    BytePairCodec,
    Decoder,
    build_encoder,
    read_ranks,
)
from slatecraft.llm.queries import bpe_round_trip, read_corpus_table
from slatecraft.llm.tokenizing import resolve_vocabulary_path
from slatecraft.llm.transducer import MergeTransducer, compile_merges
from slatecraft.llm.utf8 import Utf8Stream

BYTE_RANKS = {bytes([byte]): byte for byte in range(256)}
EDGE_CASE_CHARS = "ast lvre'é.!…1²\n\t\r\x0b\x1c\x1f\x85\xa0  　日😀́"


@pytest.fixture(scope="module")
def ranks():
    return read_ranks(resolve_vocabulary_path("byte_bpe_multi_50k.tiktoken"))


@pytest.fixture(scope="module")
def merges(ranks):
    return compile_merges(ranks)


@pytest.fixture(scope="module")
def encoder(ranks, merges):
    return build_encoder(ranks, merges, SPLIT_PATTERN)


@pytest.fixture(scope="module")
def expected_ids(ranks):
    return tiktoken_encoder(ranks)


def tiktoken_encoder(ranks):
    options = {"pat_str": SPLIT_PATTERN, "mergeable_ranks": ranks, "special_tokens": {}}
    return tiktoken.Encoding("test", **options).encode_ordinary


@settings(deadline=None, max_examples=500)
@given(
    st.lists(
        st.text(EDGE_CASE_CHARS) | st.text(st.characters(exclude_categories=["Cs"]))
    )
)
def test_token_ids_match_tiktoken(encoder, expected_ids, texts):
    assert encoder.encode(pa.array(texts, pa.string())).to_pylist() == [
        *map(expected_ids, texts)
    ]


def test_pretokenization_matches_tiktoken_for_all_letters_and_digits(
    encoder, expected_ids
):
    characters = regex.findall(r"[\p{L}\p{N}\s]", "".join(map(chr, range(0x110000))))
    # A contraction is a single token after a letter or digit, but is split after anything else.
    texts = [f"{character}'s" for character in characters]
    encoded = encoder.encode(pa.array(texts)).to_pylist()
    assert not sum(ids != expected_ids(text) for text, ids in zip(texts, encoded))


@pytest.mark.parametrize("seed", range(20))
def test_transducer_matches_tiktoken_with_tied_merges_and_small_cache(seed):
    rng, ranks = random.Random(seed), dict(BYTE_RANKS)
    for _ in range(40):
        text = "".join(rng.choices("aab", k=40))
        tokens, (left, right, *_) = list(ranks), tiktoken_encoder(ranks)(text)
        ranks.setdefault(tokens[left] + tokens[right], len(ranks))
    transducer = MergeTransducer(ranks, compile_merges(ranks), max_transitions=25)
    texts = ["".join(rng.choices("aab", k=length)) for length in range(120)]
    assert [transducer.encode(t.encode()) for t in texts] == [
        *map(tiktoken_encoder(ranks), texts)
    ]


@pytest.mark.parametrize("unit", [b"a", b"ha", b"international", b" ", "語".encode()])
def test_transducer_lookahead_is_bounded(ranks, merges, unit):
    transducer = MergeTransducer(ranks, merges)
    tokens = list(ranks)
    state, n_pending_bytes = None, 0
    for byte in unit * 2000:
        state, emitted = transducer.step(state, byte)
        n_pending_bytes += 1 - sum(len(tokens[token]) for token in emitted)
        assert n_pending_bytes <= 64


def test_compile_merges_rejects_invalid_vocabulary():
    with pytest.raises(ValueError, match="every byte"):
        compile_merges({b"a": 0})
    with pytest.raises(ValueError, match="not a merge"):
        compile_merges({**BYTE_RANKS, b"abc": 256})


@given(
    st.lists(
        st.lists(st.sampled_from(b"a\x80\x90\xa0\xbf\xc0\xc3\xe0\xe2\xed\xf0\xf4\xff"))
    )
)
def test_utf8_stream_output_is_independent_of_chunk_boundaries(chunks):
    stream = Utf8Stream()
    chunks = list(map(bytes, chunks))
    text = "".join(map(stream.feed, chunks)) + stream.finish()
    assert text == b"".join(chunks).decode(errors="replace")


def test_streaming_decoder_buffers_incomplete_characters():
    blocks = [[byte] for byte in "a€".encode()] + [[0xE2]]
    assert list(Decoder(BYTE_RANKS).stream(blocks)) == ["a", "", "", "€", "", "�"]


def test_encode_returns_empty_array_for_null_text(spark):
    df = spark.createDataFrame([(None,), ("",), ("a é",)], "text string")
    encoded = df.select(BytePairCodec(spark, BYTE_RANKS).encode("text")).collect()
    assert encoded == [([],), ([],), (list("a é".encode()),)]


def test_null_and_unknown_ids_decode_to_replacement_character(spark):
    df = spark.createDataFrame(
        [(None,), ([],), ([97, None, -1, 999, 0xC3],)], "ids array<int>"
    )
    decoded = df.select(BytePairCodec(spark, BYTE_RANKS).decode("ids")).collect()
    assert decoded == [("",), ("",), ("a" + "�" * 4,)]


@pytest.mark.parametrize("folder", ["small_dir", "odd_corpus"])
def test_round_trip_preserves_documents(spark, request, expected_ids, folder):
    def build_expected_row(doc):
        ids = expected_ids(doc.text or "")
        payloads = struct.pack(f"<{len(ids)}I", *ids), (doc.text or "").encode()
        return (
            doc.doc_id,
            len(ids),
            *(hashlib.sha256(data).hexdigest() for data in payloads),
        )

    data_dir = request.getfixturevalue(folder)
    docs = read_corpus_table(spark, data_dir).collect()
    assert set(bpe_round_trip(spark, data_dir).collect()) == set(
        map(build_expected_row, docs)
    )
