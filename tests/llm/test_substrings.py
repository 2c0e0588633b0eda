import random
from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from slatecraft.llm.block_directory import find_candidate_matches
from slatecraft.llm.relative_lz import factorize_block
from slatecraft.llm.substrings import remove_repeated_passages
from tests.llm.brute_force import remove_duplicate_spans
from tests.llm.made_up import EDGE_CASE_TEXTS, documents, words


def factors(references, text, window):
    rows = [
        {
            "doc_id": i,
            "text_key": "",
            "start": 0,
            "text": doc_text,
            "is_reference": i < len(references),
        }
        for i, doc_text in enumerate([*references, text])
    ]
    factor_table = factorize_block(pa.Table.from_pylist(rows[::-1]), window)
    return [tuple(factor.values())[1:] for factor in factor_table.to_pylist()]


def test_factorization_selects_longest_match():
    text = words(1000, seed=0)
    references = [" ".join(["x", *text[:n], "y"]) for n in (20, 700, 300)]
    assert factors(references, " ".join(text), window=13) == [(0, 700, 1, 1)]


def test_finds_window_spanning_factor_boundary():
    assert factors(["a b c d", "c d e"], "a b c d e f", window=3) == [
        (0, 4, 0, 0),
        (2, 5, 1, 0),
    ]


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.text("ab", max_size=30).map(" ".join), min_size=1), st.integers(1, 6)
)
def test_factors_cover_exactly_the_repeated_windows(texts, window):
    matches = factors(texts[:-1], texts[-1], window)
    removed_positions = {i for start, end, *_ in matches for i in range(start, end)}
    remaining_words = [
        word
        for i, word in enumerate(texts[-1].encode().split())
        if i not in removed_positions
    ]
    assert remaining_words == remove_duplicate_spans(texts, window)[-1]


@pytest.mark.parametrize("partitions", [1, 7])
def test_substring_dedup_matches_brute_force_across_blocks(
    spark, like_a_cluster, partitions
):
    rng = random.Random(0)
    word_lists = [words(3000, seed=0)]
    for seed in range(1, 80):
        text = words(rng.randrange(90), seed, vocabulary=rng.choice([2, 1000]))
        for source in rng.choices(word_lists, k=3):
            start = rng.randrange(len(source))
            text += source[start : start + rng.choice([12, 13, 14, 64, 300])]
        word_lists.append(text)
    rng.shuffle(word_lists)
    texts = [
        *EDGE_CASE_TEXTS,
        *map(" ".join, word_lists),
        *EDGE_CASE_TEXTS,
        "again " * 13,
    ]
    docs_df = documents(spark, texts, partitions=partitions)
    rows = (
        remove_repeated_passages(docs_df, block_bytes=5000).orderBy("doc_id").collect()
    )

    for row, text, expected_words in zip(
        rows, texts, remove_duplicate_spans(texts, 13), strict=True
    ):
        input_words = (text or "").encode().split()
        assert (row.text or "").encode().split() == expected_words
        assert (row.n_words, row.n_removed) == (
            len(input_words),
            len(input_words) - len(expected_words),
        )
        assert row.n_removed or (row.text, row.spans) == (text, [])
        for start, end, source, source_start in row.spans:
            assert source < row.doc_id
            assert (
                input_words[start:end]
                == texts[source].encode().split()[source_start:][: end - start]
            )


def test_substring_dedup_preserves_whitespace_and_other_columns(spark):
    docs_df = documents(
        spark, ["é b c", " x\n\né  b\tc y\n", "É b c"], ids=[-5, 2**62, 7]
    )
    conflicting_cols_df = docs_df.withColumns(
        dict.fromkeys(["spans", "n_words", "text_key"], lit("mine"))
    )
    cleaned_df = remove_repeated_passages(conflicting_cols_df, window=3).orderBy(
        "doc_id"
    )
    assert cleaned_df.select("text", "n_words", "text_key").collect() == [
        ("é b c", 3, "mine"),
        ("É b c", 3, "mine"),
        (" x\n\ny\n", 5, "mine"),
    ]


def test_shared_passage_does_not_skew_candidates_to_one_source(spark):
    texts = [" ".join(words(20, seed=0) + words(20, seed)) for seed in range(1, 601)]
    candidates = (
        find_candidate_matches(documents(spark, texts, partitions=8), 13, n_buckets=5)
        .distinct()
        .collect()
    )
    assert {candidate.doc_id for candidate in candidates} == set(range(1, 600))
    assert max(Counter(candidate.source for candidate in candidates).values()) <= 2
