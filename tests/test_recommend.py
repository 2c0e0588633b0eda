import json
from collections import defaultdict
from dataclasses import replace
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest

from slatecraft.models import co_views
from slatecraft.models.model import Model, load_model, save_model
from slatecraft.models.probing import MISS_RATE, ClusterIndex
from slatecraft.models.recommend import as_recommendations, find_top_k_items
from slatecraft.models.scorers import DotProductScorer, Network
from slatecraft.plans.inference import answer_requests, recommend
from slatecraft.queries import inference, inference_sql
from slatecraft.queries.preparation_sql import preparation_ctes
from slatecraft.sources.tables import read_published, read_table
from tests import brute_force, made_up
from tests.comparing import assert_same_rows, run_sql


def expected_recommendations(data_dir, variant, seen=()):
    if variant.endswith("history"):
        ctes = f"{preparation_ctes()}, {inference_sql.MODEL}, {inference_sql.HISTORY_USERS}"
        mean_vectors = run_sql(
            f"WITH {ctes} SELECT * FROM history_users", data_dir
        ).to_pylist()
        users = {row["user_id"]: np.array(row["user_vec"]) for row in mean_vectors}
    else:
        users = brute_force.read_vectors(data_dir, "user_factors")
    items = brute_force.read_vectors(data_dir, "item_factors")
    items.pop(-1, None)
    scorer = (
        brute_force.load_network_scorer(data_dir)
        if "mlp" in variant
        else brute_force.dot_logits
    )
    return pa.Table.from_pylist(
        brute_force.top_k_recommendations(users, items, scorer, seen=seen)
    )


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
@pytest.mark.parametrize("variant", ["mlp", "mlp_history"])
def test_mlp_recommendations_match_brute_force(spark, request, folder, variant):
    data_dir = request.getfixturevalue(folder)
    actual = getattr(inference, f"recommend_{variant}")(spark, data_dir)
    assert_same_rows(actual, expected_recommendations(data_dir, variant))


@pytest.mark.parametrize("variant", ["mf", "mlp"])
def test_tiled_top_k_matches_broadcast_top_k(
    spark, odd_dir, like_a_cluster, monkeypatch, variant
):
    model = load_model(spark, odd_dir, variant)
    all_items_seen = [
        (9, item) for item in brute_force.read_vectors(odd_dir, "item_factors")
    ]
    most_items_seen = [(8, item) for _, item in all_items_seen[4:]]
    seen = [(1, 2), (1, 2), (1, 555), (4, 0), *all_items_seen, *most_items_seen]
    seen_df = spark.createDataFrame(seen, ["user", "item"])
    broadcast_rows = sorted(find_top_k_items(model, seen=seen_df).collect())

    monkeypatch.delattr(type(spark.sparkContext), "broadcast")
    tiled_df = find_top_k_items(
        model, seen=seen_df, numbers_per_block=64 * 7, users_per_task=60
    )
    assert sorted(tiled_df.collect()) == broadcast_rows
    assert_same_rows(
        as_recommendations(tiled_df),
        expected_recommendations(odd_dir, variant, set(seen)),
    )


@pytest.mark.parametrize("n_items", [0, 3])
def test_recommends_with_few_items_and_no_padding_vector(spark, tmp_path, n_items):
    tables = made_up.generate_edge_case_tables()
    tables["item_factors"] = tables["item_factors"][1 : 1 + n_items]
    data_dir = made_up.write_tables(tmp_path, tables)
    for name in ("recommend_mf", "recommend_mf_history", "recommendations_wide"):
        expected = run_sql(getattr(inference_sql, name.upper()), data_dir)
        assert_same_rows(getattr(inference, name)(spark, data_dir), expected)


def test_pair_logits_are_independent_of_batch_size():
    rng = np.random.default_rng(0)
    user, item = rng.normal(size=(2, 64))
    for scorer in (DotProductScorer(), Network.random((128, 64, 32, 16, 1), seed=0)):
        batches = [
            (np.tile(user, (n, 1)), np.tile(item, (n, 1))) for n in (1, 7, 193, 1000)
        ]
        assert (
            len({logit for batch in batches for logit in scorer.pair_logits(*batch)})
            == 1
        )


@pytest.mark.filterwarnings("ignore::RuntimeWarning")
@pytest.mark.parametrize("scale", [1e-30, 1.0, 1e15, 1e37])
@pytest.mark.parametrize("widths", [None, (128, 1), (128, 64, 32, 16, 1)])
def test_screening_stays_within_error_bound(widths, scale):
    rng = np.random.default_rng(0)
    scorer = (
        Network.random(widths, seed=0, prior=-2.0) if widths else DotProductScorer()
    )
    users = rng.normal(0, scale, (20, 64))
    items = rng.normal(0, scale, (700, 64))
    approx, error_bound = scorer.screen(items)(users)
    exact = scorer.pair_logits(
        users.repeat(700, axis=0), np.tile(items, (20, 1))
    ).reshape(20, 700)
    assert not (np.abs(approx - exact) > error_bound[:, None]).any()
    assert np.isfinite(approx[np.isfinite(error_bound)]).all()


def test_ranking_resolves_differences_below_single_precision(spark):
    rng = np.random.default_rng(0)
    users = dict(enumerate(rng.normal(size=(5, 64))))
    items = dict(enumerate(rng.normal(size=64) + rng.normal(0, 1e-9, (200, 64))))
    users_df, items_df = (
        spark.createDataFrame(
            pa.table({key: list(vectors), "vec": list(vectors.values())})
        )
        for key, vectors in (("user", users), ("item", items))
    )
    actual = as_recommendations(
        find_top_k_items(Model(users_df, items_df, DotProductScorer(), 64))
    )
    expected = brute_force.top_k_recommendations(users, items, brute_force.dot_logits)
    assert_same_rows(actual, pa.Table.from_pylist(expected))


def test_report_contains_100_lowest_user_ids(spark, odd_dir, tmp_path):
    report = read_published(
        spark, recommend(spark, odd_dir, str(tmp_path), "mf"), "first_users"
    )
    sql = f"{inference_sql.RECOMMENDATIONS_WIDE} ORDER BY user_id LIMIT 100"
    assert_same_rows(report, run_sql(sql, odd_dir))


def test_rejects_unknown_variant_and_missing_histories(spark, odd_dir, tmp_path):
    with pytest.raises(ValueError, match="forest"):
        recommend(spark, odd_dir, str(tmp_path), "forest")
    with pytest.raises(ValueError, match="datasets_dir"):
        recommend(spark, odd_dir, str(tmp_path), "mf_history")


def test_rejects_incompatible_layer_shapes():
    with pytest.raises(ValueError, match="one logit"):
        Network.from_layers(
            [(np.ones((3, 4)), np.ones(3)), (np.ones((1, 2)), np.ones(1))]
        )


def test_wide_network_can_be_saved_and_loaded(spark, odd_dir, tmp_path):
    model = replace(
        load_model(spark, odd_dir, "mf"), scorer=Network.random((128, 5000, 1), seed=0)
    )
    model_dir = save_model(model, str(tmp_path), {"variant": "mlp"})
    assert load_model(spark, model_dir).scorer.widths == (128, 5000, 1)


@pytest.mark.parametrize("folder", ["small_dir", "sample_dir", "odd_dir"])
def test_approximate_top_k_is_complete_and_sorted_with_high_recall(
    spark, request, folder
):
    data_dir = request.getfixturevalue(folder)
    actual = sorted(inference.approx_recommend_mf(spark, data_dir).collect())
    exact = run_sql(inference_sql.RECOMMEND_MF, data_dir).to_pylist()
    assert [row[:2] for row in actual] == sorted(
        (row["user_id"], row["rank"]) for row in exact
    )
    assert actual == sorted(actual, key=lambda row: (row.user_id, -row.score))
    assert len({(row.user_id, row.series_id) for row in actual}) == len(actual)

    users, items = (
        brute_force.read_vectors(data_dir, f"{entity}_factors")
        for entity in ("user", "item")
    )
    true_scores = [
        brute_force.sigmoid(users[r.user_id] @ items[r.series_id]) for r in actual
    ]
    assert [row.score for row in actual] == pytest.approx(true_scores)
    cutoff_scores = {row["user_id"]: row["score"] for row in exact if row["rank"] == 10}
    assert (
        np.mean([row.score >= cutoff_scores[row.user_id] - 1e-12 for row in actual])
        > 0.95
    )


@pytest.mark.parametrize(
    ("tastes", "share_of_pairs"),
    [("stored", 0.15), ("200 groups", 0.15), ("unrelated", 1)],
)
def test_cluster_index_prunes_pairs_for_clustered_embeddings(
    sample_dir, tastes, share_of_pairs
):
    rng = np.random.default_rng(0)
    centroids = rng.normal(size=(200, 64)) * (2 if tastes == "200 groups" else 0)
    users, items = (
        rng.choice(centroids, n) + rng.normal(size=(n, 64)) for n in (500, 3000)
    )
    if tastes == "stored":
        factors = (
            brute_force.read_vectors(sample_dir, f"{entity}_factors")
            for entity in ("user", "item")
        )
        users, items = (np.array(list(vectors.values())) for vectors in factors)
    index = ClusterIndex(items)
    _, logits = index.top(users, 10, MISS_RATE)
    assert np.mean(logits >= np.sort(users @ items.T)[:, [-10]] - 1e-9) > 0.95
    assert index.n_scored / len(users) + len(index.centres) < share_of_pairs * len(
        items
    )


def test_cluster_index_returns_all_items_when_fewer_than_k():
    index = ClusterIndex(np.array([[1.0], [3.0], [3.0]]))
    indices, logits = index.top(np.array([[1.0], [0.0]]), 10, 1)
    assert indices.tolist() == [[1, 2, 0], [0, 1, 2]] and logits.tolist() == [
        [3, 3, 1],
        [0, 0, 0],
    ]


def test_neighbours_are_independent_of_heavy_viewer_tiling(
    spark, odd_dir, like_a_cluster
):
    views_df = co_views.get_viewed_movies(read_table(spark, odd_dir, "interactions"))
    assert_same_rows(
        co_views.find_nearest_movies(views_df, 3, 2),
        co_views.find_nearest_movies(views_df, 3),
    )


def test_only_heavy_viewers_use_salted_join(spark, like_a_cluster, monkeypatch):
    rng = np.random.default_rng(0)
    views = {
        (user, int(movie))
        for user in [None, *range(80)]
        for movie in rng.integers(0, 40, 4)
    }
    views |= {(-1, movie) for movie in range(25)} | {(3, None), (99, 99)}
    views_df = spark.createDataFrame(list(views), "user_id bigint, series_id bigint")
    neighbours = [
        (m, (m + step) % 40, int(rng.integers(0, 3)))
        for m in range(38)
        for step in (1, 2, 7)
    ]
    neighbours_df = spark.createDataFrame(
        neighbours, ["series_id", "neighbour", "similarity"]
    )
    salted_join = co_views.SaltedJoin
    shuffled_users = set()

    def spy_salted_join(left, *args):
        shuffled_users.update(row.user_id for row in left.collect())
        return salted_join(left, *args)

    monkeypatch.setattr(co_views, "SaltedJoin", spy_salted_join)
    actual = co_views.recommend_neighbours(
        views_df, neighbours_df, 5, views_at_once=9
    ).collect()
    assert shuffled_users == {-1}

    expected = set()
    for user in {user for user, _ in views}:
        votes = defaultdict(list)
        for movie, neighbour, similarity in neighbours:
            if (user, movie) in views and (user, neighbour) not in views:
                votes[neighbour].append(similarity)
        top_k = sorted(votes, key=lambda movie: (-sum(votes[movie]), movie))[:5]
        expected |= {
            (user, rank, m, sum(votes[m]), len(votes[m]))
            for rank, m in enumerate(top_k, 1)
        }
    assert len(actual) == len(expected) and set(actual) == expected


def test_each_request_gets_one_response_or_is_rejected(spark, odd_dir, tmp_path):
    version = answer_requests(spark, odd_dir, odd_dir, str(tmp_path), "mlp")
    expected = defaultdict(list)
    for row in (
        read_published(spark, version, "predictions").orderBy("position").collect()
    ):
        expected[row.request_id].append(row.prediction)
    part_files = Path(version, "responses.json").glob("part-*")
    responses = [
        json.loads(line)
        for path in part_files
        for line in path.read_text().splitlines()
    ]
    assert sorted((r["request_id"], r["prediction"]) for r in responses) == sorted(
        expected.items()
    )

    bodies = {
        r["request_id"]: r["body"]
        for r in brute_force.read_rows(odd_dir, "score_requests")
    }
    expected_rejected = [
        (key, body) for key, body in sorted(bodies.items()) if key not in expected
    ]
    assert (
        sorted(read_published(spark, version, "rejected").collect())
        == expected_rejected
    )
