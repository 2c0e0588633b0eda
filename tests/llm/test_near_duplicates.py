import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit

from slatecraft.llm import near_duplicates, shingles
from slatecraft.llm.components import connected_components
from slatecraft.llm.lsh_forest import Forest
from slatecraft.llm.near_duplicates import drop_near_duplicates, find_near_duplicates
from slatecraft.llm.prefix_filter import PrefixIndex
from slatecraft.llm.shingles import SimilaritySettings
from slatecraft.llm.text import text_key
from slatecraft.llm.workspace import workspace
from tests.llm import brute_force
from tests.llm.made_up import documents, words


def generate_near_duplicates(count, seed):
    """Generate texts by replacing up to four words in a previously generated text.

    Some pairs fall just below the similarity threshold.
    """
    rng = random.Random(seed)
    texts = [words(120, seed)]
    while len(texts) < count:
        text = list(rng.choice(texts))
        for _ in range(rng.randint(0, 4)):
            text[rng.randrange(len(text))] = f"new{rng.random()}"
        texts.append(text)
    rng.shuffle(texts)
    return [" ".join(text) for text in texts]


def find_duplicate_groups(spark, texts, *args):
    groups_df = find_near_duplicates(documents(spark, texts), *args)
    return dict(groups_df.select("doc_id", "component_id").collect())


def test_groups_match_brute_force_with_salting_and_many_tiles(
    spark, like_a_cluster, monkeypatch
):
    monkeypatch.setattr(shingles, "SHINGLES_PER_TILE", 20_000)
    words_a = words(104, seed=7)
    words_b = words(104, seed=8)
    passage = words(60, seed=9)
    threshold_cases = [words_a, words_a[:84], words_b, words_b[:83]]
    shared_passage_cases = [
        passage + words(seed % 20, seed) for seed in range(100, 160)
    ]
    texts = generate_near_duplicates(200, 0) + [
        *map(" ".join, threshold_cases + shared_passage_cases)
    ]
    actual = find_duplicate_groups(
        spark,
        texts,
        SimilaritySettings(percent=80),
        Forest(n_trees=35, rows_per_salt=30),
    )
    assert actual == brute_force.near_duplicate_groups(texts, 80)
    assert [actual[i] for i in range(200, 204)] == [200, 200, 202, 203]


def test_prefix_filter_finds_all_similar_pairs_across_components(spark):
    texts = generate_near_duplicates(120, seed=1)
    similarity = SimilaritySettings()
    shingle_sets = list(similarity.shingle_sets(pa.array(texts)))
    components_df = spark.range(0, 120, 2).select(
        col("id").alias("node"), lit(0).alias("component")
    )
    with workspace(spark) as store:
        keyed_df = documents(spark, texts).withColumn("text_key", text_key())
        pairs = (
            PrefixIndex(keyed_df, similarity, store)
            .pairs_across(components_df)
            .select("a", "b")
            .collect()
        )
    cross_component_pairs = {
        (a, b) for b in range(120) for a in range(b) if a % 2 or b % 2
    }
    assert (
        {
            (a, b)
            for a, b in cross_component_pairs
            if similarity.links(shingle_sets[a], shingle_sets[b])
        }
        <= set(pairs)
        <= cross_component_pairs
    )


def test_large_duplicate_cluster_generates_few_candidate_pairs(spark, monkeypatch):
    rng = random.Random(0)
    original = words(200, seed=0)
    pair_counts = []

    def make_variant(variant_id):
        positions = rng.sample(range(5, 195, 5), 3)
        return [
            f"new{variant_id}" if i in positions else word
            for i, word in enumerate(original)
        ]

    def confirm_spy(candidates, *args):
        pair_counts.append(candidates.distinct().count())
        return shingles.confirm(candidates, *args)

    monkeypatch.setattr(near_duplicates, "confirm", confirm_spy)
    texts = [
        " ".join(text) for text in [*map(make_variant, range(1500)), *[original] * 1500]
    ]
    assert set(
        find_duplicate_groups(spark, texts, SimilaritySettings(percent=85)).values()
    ) == {0}
    assert pair_counts[0] < 50 * 1500 and pair_counts[1] == 0


def test_signature_collision_rate_approximates_jaccard_similarity():
    texts = [words(1004, seed) for seed in range(200)]
    paired_texts = [" ".join(text[:n]) for n in (1004, 854) for text in texts]
    forest = Forest.for_similarity(85)
    signatures = forest.signatures(
        list(SimilaritySettings().shingle_sets(pa.array(paired_texts)))
    )
    collisions = signatures[:200] == signatures[200:]
    assert collisions.mean() == pytest.approx(0.85, abs=0.01)
    in_same_bucket = collisions.reshape(200, forest.n_trees, forest.min_depth).all(
        axis=2
    )
    assert in_same_bucket.mean() == pytest.approx(0.85**forest.min_depth, abs=0.03)


def test_connected_components_handles_path_and_star_graphs_across_tasks(spark):
    rng = random.Random(0)
    edges = [(i, i + 1) for i in range(-100, 200)] + [(i, 999) for i in range(700, 999)]
    edges += [(rng.randrange(300, 700), rng.randrange(300, 700)) for _ in range(200)]
    with workspace(spark) as store:
        edges_df = store(spark.createDataFrame(edges, "a long, b long"))
        actual = dict(
            connected_components(edges_df, store, edges_per_task=150).collect()
        )
    assert actual == brute_force.components(
        {node for edge in edges for node in edge}, edges
    )


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    text_a, text_b = (" ".join(words(50, seed)) for seed in (1, 2))
    rows = [
        (5, text_a),
        (3, text_a.upper()),
        (3, text_a.upper()),
        (None, text_a),
        (7, None),
        (8, ""),
        (9, text_b),
    ]
    docs_df = spark.createDataFrame(rows, "doc_id long, text string")
    conflicting_cols_df = docs_df.withColumns(
        dict.fromkeys(["kept", "row", "place"], lit("mine"))
    )
    deduplicated = drop_near_duplicates(conflicting_cols_df).orderBy("doc_id").collect()
    assert deduplicated == [(*rows[i], "mine", "mine", "mine") for i in (3, 1, 4, 5, 6)]
