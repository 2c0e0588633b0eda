import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit
from tokenizers import Tokenizer
from tokenizers.models import WordPiece
from tokenizers.pre_tokenizers import Whitespace

from slatecraft.llm.batches import iter_slices
from slatecraft.llm.chunks import ChunkedEncoder
from slatecraft.llm.text import Words, as_text
from slatecraft.llm.tokenizing import load_tokenizer, resolve_vocabulary_path
from tests.llm.brute_force import whole_text_encoder
from tests.llm.made_up import generate_prose

VOCABULARIES = ["byte_bpe_50k.json", "word_bpe_49k.json"]


@pytest.mark.parametrize("name", VOCABULARIES)
def test_chunked_encoding_matches_whole_text_encoding(spark, name):
    encoder = load_tokenizer(spark, resolve_vocabulary_path(name)).get()
    assert encoder.is_chunked

    @settings(deadline=None, max_examples=500)
    @given(st.lists(st.text("asΣİ l'é.=<!…1\n\t\x1c\x85\xa0 日̸́ʹ") | st.text()))
    @example(["İ<"])
    @example([" ".join(f"{chr(code)}a\nB{chr(code)}" for code in range(0x250))])
    def assert_ids_match(texts):
        ids = encoder.encode(pa.array(texts, pa.string())).to_pylist()
        assert ids == list(map(whole_text_encoder(name), texts))

    assert_ids_match()


def make_batch_encoder(encode):
    return lambda texts: pa.array(map(encode, texts.to_pylist()), pa.list_(pa.int32()))


def test_non_byte_level_tokenizer_splits_words_correctly(spark, tmp_path):
    tokenizer = Tokenizer(
        WordPiece({"?": 0, "ab": 1, "##ab": 2, "é": 3}, unk_token="?")
    )
    tokenizer.pre_tokenizer = Whitespace()
    tokenizer.save(f"{tmp_path}/pieces.json")
    encoder = load_tokenizer(spark, f"{tmp_path}/pieces.json").get()
    assert encoder.encode(pa.array(["ab abab xyz é ab"])).to_pylist() == [
        [1, 1, 2, 0, 3, 1]
    ]


def test_cache_overflow_does_not_affect_token_ids():
    encode = whole_text_encoder(VOCABULARIES[0])
    encoder = ChunkedEncoder(make_batch_encoder(encode), capacity=20)
    for text in (generate_prose(100, seed) for seed in range(5)):
        assert encoder.encode(pa.array([text])).to_pylist() == [encode(text)]


def test_context_dependent_tokenizer_falls_back_to_whole_text_encoding():
    encoder = ChunkedEncoder(make_batch_encoder(lambda text: [len(text)]))
    assert encoder.encode(pa.array(["three whole words"])).to_pylist() == [[17]]


def test_as_text_converts_null_to_empty_and_replaces_invalid_utf8(spark):
    values = [lit(value).cast("string") for value in (None, b"a\xff")]
    assert spark.range(1).select(*map(as_text, values)).first() == ("", "a\ufffd")


@given(st.lists(st.text("aB é\n\x0b\x1c\xa0")), st.integers(1, 9))
def test_batch_slicing_preserves_all_words(texts, size):
    column, actual = pa.array(texts, pa.string()), []
    for batch_slice in iter_slices(column, size):
        words = Words(column[batch_slice], lower_case=True)
        word_bytes = [
            words.data[i:j].tobytes() for i, j in zip(words.starts, words.ends)
        ]
        actual += [word_bytes[i:j] for i, j in zip(words.offsets, words.offsets[1:])]
    assert actual == [text.encode().lower().split() for text in texts]
