from collections import Counter, defaultdict

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit, when

from slatecraft.llm.packing import (
    assemble_sequences,
    split_into_chunks,
    pack_chunks,
    plan_best_fit,
)
from slatecraft.llm.queries import packed_sequences, read_corpus_table
from slatecraft.llm.tokenizing import resolve_vocabulary_path
from tests.llm.brute_force import as_bytes, best_fit_loads, checksum, whole_text_encoder
from tests.llm.made_up import documents

VOCABULARY = "word_bpe_49k.json"


def sequence_lengths(slots):
    """Return sorted sequence lengths, asserting (sequence, offset, length) slots are contiguous."""
    lengths = defaultdict(int)
    for sequence_id, offset, length in sorted(slots):
        assert offset == lengths[sequence_id]
        lengths[sequence_id] += length
    assert list(lengths) == list(range(len(lengths)))
    return sorted(lengths.values())


@given(st.dictionaries(st.integers(1, 30), st.integers(1, 25)))
def test_packing_plan_matches_reference_best_fit(histogram):
    slots = [
        (
            first_sequence + slot // chunks_per_sequence,
            offset + slot % chunks_per_sequence * length,
            length,
        )
        for length, _, n_chunks, first_sequence, chunks_per_sequence, offset in plan_best_fit(
            histogram, 30
        )
        for slot in range(n_chunks)
    ]
    assert Counter(length for *_, length in slots) == histogram
    assert sequence_lengths(slots) == best_fit_loads(Counter(histogram).elements(), 30)


def test_packing_plan_size_is_bounded_for_large_corpus():
    histogram = {length: 10**13 // (length + 50) for length in range(1, 4097)}
    assert len(plan_best_fit(histogram, 4096)) < 20_000


def test_pack_chunks_handles_skewed_lengths_across_partitions(spark, like_a_cluster):
    length = when(col("id") % 3 > 0, 7).otherwise(col("id") % 50 + 1).alias("length")
    conflicting_cols = (lit("mine").alias(name) for name in ("rank", "offset"))
    chunks_df = spark.range(0, 900, 1, 6).select(length, *conflicting_cols)
    rows = pack_chunks(chunks_df, 50).collect()
    assert len(rows) == 900 and {row.rank for row in rows} == {"mine"}
    slots = [(row.sequence_id, row.offset, row.length) for row in rows]
    assert sequence_lengths(slots) == best_fit_loads([row.length for row in rows], 50)


def test_pack_chunks_rejects_invalid_lengths(spark):
    with pytest.raises(ValueError, match="3 pieces"):
        pack_chunks(
            spark.createDataFrame([(None,), (0,), (10,), (11,)], "length int"), 10
        )


@pytest.mark.parametrize("folder", ["small_dir", "odd_corpus", "empty_corpus"])
def test_every_token_is_packed_exactly_once(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    expected = Counter()
    for doc in read_corpus_table(spark, data_dir).collect():
        ids = [*whole_text_encoder(VOCABULARY)(doc.text), 1]
        for chunk_index, start in enumerate(range(0, len(ids), 4096)):
            chunk = ids[start : start + 4096]
            expected[doc.doc_id, chunk_index, start, len(chunk), checksum(chunk)] += 1
    rows = packed_sequences(spark, data_dir).collect()
    assert Counter(row[:5] for row in rows) == expected
    slots = [(row.sequence_id, row.offset, row.length) for row in rows]
    assert sequence_lengths(slots) == best_fit_loads([row.length for row in rows], 4096)


def test_assemble_sequences_concatenates_chunks(spark):
    docs_df = documents(spark, ["a b c", "a b c d e f", None])
    packed_df = pack_chunks(
        split_into_chunks(
            docs_df, resolve_vocabulary_path(VOCABULARY), end_id=1, capacity=4
        ),
        4,
    )
    a, b, c, d, e, f = whole_text_encoder(VOCABULARY)("a b c d e f")
    assert sorted(
        assemble_sequences(packed_df).select("doc_ids", "offsets", "ids").collect()
    ) == [
        ([0], [0], as_bytes([a, b, c, 1])),
        ([1], [0], as_bytes([a, b, c, d])),
        ([1, 2], [0, 3], as_bytes([e, f, 1, 1])),
    ]


def test_chunks_are_shuffled_once_and_only_packing_plan_is_broadcast(spark, capsys):
    pack_chunks(
        spark.range(1000).selectExpr("id % 50 + 1 AS length"), capacity=64
    ).explain()
    plan = capsys.readouterr().out
    assert plan.count("BroadcastExchange") == 1
    assert "Exchange" not in plan[: plan.index("ShuffledHashJoin")]
