import numpy as np
import pytest
from pyspark.sql.functions import lit

from slatecraft.llm.norm_buckets import NO_THRESHOLD, BucketSearch, Vectors
from slatecraft.llm.vector_search import quantize, top_inner_products


def brute_force_top_k(vectors, query_ids, k):
    """Return the top-k (query, rank, id, score) tuples for each query.

    Scores every pair with Python's arbitrary-precision integers to avoid overflow.
    """
    results = []
    for query_id in query_ids:
        scores = {
            i: sum(x * y for x, y in zip(vectors[query_id], v))
            for i, v in vectors.items()
        }
        top_ids = sorted(scores.keys() - {query_id}, key=lambda i: (-scores[i], i))[:k]
        results += [(query_id, rank, i, scores[i]) for rank, i in enumerate(top_ids, 1)]
    return results


def generate_matrix(kind, n=3000):
    rng = np.random.default_rng(0)
    directions = rng.normal(size=(n, 12))
    directions /= np.linalg.norm(directions, axis=1, keepdims=True)
    scales = {
        "one length": 1000,
        "skewed lengths": 100 * rng.lognormal(sigma=1.5, size=(n, 1)),
        "many ties": 1.8,
        "beyond doubles": 2**30,
    }
    return (directions * scales[kind]).astype(np.int64)


@pytest.mark.parametrize(
    "kind, share_verified",
    [
        ("one length", 0.3),
        ("skewed lengths", 0.05),
        ("many ties", 1),
        ("beyond doubles", 0.3),
    ],
)
def test_pruning_skips_inner_products_without_changing_results(kind, share_verified):
    vectors = Vectors.of(np.arange(3000), generate_matrix(kind))
    search = BucketSearch(vectors.take(slice(40)), np.full(40, NO_THRESHOLD), k=5)
    search.search(vectors)
    expected = brute_force_top_k(dict(enumerate(vectors.matrix.tolist())), range(40), 5)
    actual = list(zip(search.rows, search.ids, search.scores))
    assert actual == [
        (query_id, neighbor_id, score) for query_id, _, neighbor_id, score in expected
    ]
    assert search.n_verified <= share_verified * 40 * 3000


@pytest.mark.parametrize("kind", ["skewed lengths", "many ties"])
def test_top_k_matches_brute_force_across_shards_and_blocks(
    spark, like_a_cluster, kind
):
    vectors = dict(enumerate(generate_matrix(kind, 400).tolist()))
    vectors_df = spark.createDataFrame(
        list(vectors.items()), "vec_id long, vector array<long>"
    )
    result_df = top_inner_products(
        vectors_df.filter("vec_id < 30"), vectors_df, 5, shard_size=40, block_size=8
    )
    assert sorted(result_df.collect()) == brute_force_top_k(vectors, range(30), 5)


def test_handles_edge_case_vectors_and_fewer_than_k_candidates(spark):
    valid_vectors = {1: [3, -4], 2: [-3, 4], 3: [5], 4: [], 5: [1, 1, 9]}
    ignored_rows = [
        (1, [7, 7]),
        (1, [3, -4]),
        (6, None),
        (7, [1, None]),
        (None, [1, 1]),
        (8, [2**40]),
    ]
    vectors_df = spark.createDataFrame(
        [*valid_vectors.items(), *ignored_rows], "vec_id long, vector array<long>"
    )
    result_df = top_inner_products(vectors_df, vectors_df, 9, shard_size=2)
    assert sorted(result_df.collect()) == brute_force_top_k(
        valid_vectors, valid_vectors, 9
    )


def test_quantize_rounds_down(spark):
    vector = lit([0.999, -0.001, float("nan"), float("-inf"), 1e30])
    assert spark.range(1).select(quantize(vector, 256)).first()[0] == [
        255,
        -1,
        None,
        None,
        None,
    ]
