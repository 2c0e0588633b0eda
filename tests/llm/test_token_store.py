import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from slatecraft.llm.perfect_hash import PerfectHash
from slatecraft.llm.queries import read_corpus_table, token_store_round_trip
from slatecraft.llm.token_files import TokenFiles
from slatecraft.llm.token_store import TokenStore, write_token_store
from slatecraft.llm.tokenizing import resolve_vocabulary_path
from tests.llm.brute_force import as_bytes, checksum, whole_text_encoder
from tests.llm.made_up import EDGE_CASE_TEXTS, documents, generate_prose

VOCABULARY = "byte_bpe_50k.json"


def encode_with_end_token(text, end_id=0):
    return [*whole_text_encoder(VOCABULARY)(text), end_id]


@given(st.sets(st.integers(-(2**63), 2**63 - 1)))
def test_hash_is_minimal_and_perfect(keys):
    keys = np.array(list(keys), np.int64)
    assert sorted(PerfectHash.build(keys).slots(keys)) == list(range(len(keys)))


def test_large_hash_uses_under_four_bits_per_key_and_duplicate_keys_raise():
    keys = np.arange(200_000)
    perfect_hash = PerfectHash.build(keys)
    assert np.array_equal(np.sort(perfect_hash.slots(keys)), keys)
    assert 8 * (perfect_hash.words.nbytes + perfect_hash.ranks.nbytes) < 4 * len(keys)
    with pytest.raises(ValueError, match="distinct"):
        PerfectHash.build(np.array([1, 1]))


@pytest.mark.parametrize("end_id, id_type", [(0, "<u2"), (70_000, "<u4")])
def test_sharded_store_round_trips_and_detects_truncation(
    spark, like_a_cluster, tmp_path, end_id, id_type
):
    texts = [*EDGE_CASE_TEXTS, *(generate_prose(30, seed) for seed in range(40))]
    keys = [(i - 20) * 2**57 for i in range(len(texts))]
    store_dir = tmp_path / "with space"
    docs_df = documents(spark, texts, keys)
    uri = write_token_store(
        docs_df, str(store_dir), resolve_vocabulary_path(VOCABULARY), end_id, 300, 1
    )

    shards = sorted(store_dir.glob("v000001/shards/*"))
    payload = np.concatenate([np.fromfile(shard, id_type) for shard in shards])
    assert len(shards) > 4 and payload.tolist() == [
        i for t in texts for i in encode_with_end_token(t, end_id)
    ]

    reader = TokenFiles.open(uri)
    assert [reader.get(key).tolist() for key in keys] == [
        encode_with_end_token(text, end_id) for text in texts
    ]
    assert all(reader.get(missing_key) is None for missing_key in range(1, 300))

    lookup_df = spark.createDataFrame(
        [(keys[30],), (keys[30],), (5,), (None,)], "doc_id long"
    )
    fetched = (
        TokenStore(spark, str(store_dir))
        .fetch(lookup_df)
        .select("doc_id", "ids")
        .collect()
    )
    assert fetched == [(keys[30], as_bytes(encode_with_end_token(texts[30], end_id)))]

    shards[-1].write_bytes(shards[-1].read_bytes()[:-2])
    with pytest.raises(ValueError):
        reader.get(keys[-1])


@pytest.mark.parametrize("folder", ["small_dir", "odd_corpus"])
def test_documents_are_stored_in_doc_id_order(spark, request, like_a_cluster, folder):
    data_dir = request.getfixturevalue(folder)
    expected = []
    start = 0
    docs = read_corpus_table(spark, data_dir).collect()
    for doc in sorted(
        docs, key=lambda doc: (doc.doc_id is None, doc.doc_id, doc.text or "")
    ):
        ids = encode_with_end_token(doc.text)
        expected.append((doc.doc_id, start, len(ids), checksum(ids)))
        start += len(ids)
    rows = token_store_round_trip(spark, data_dir).collect()
    assert sorted(rows, key=lambda row: row.start) == expected
