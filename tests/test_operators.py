import random
from collections import defaultdict
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, when, xxhash64
from slatecraft.functions.time import MS_PER_HOUR
from slatecraft.operators.histogram import compute_histogram
from slatecraft.operators.history import HistorySpec
from slatecraft.operators.numbering import (
    DuplicateKeyError,
    add_row_numbers,
    require_unique,
)
from slatecraft.operators.ranking import select_top_and_bottom_k
from slatecraft.operators.skew import SaltedJoin, find_hot_keys
from tests.comparing import assert_same_rows

pytestmark = pytest.mark.usefixtures("like_a_cluster")


def test_row_numbers_follow_sort_order_across_partitions(spark):
    numbered_df, n_rows = add_row_numbers(
        spark.range(5000).select(xxhash64("id").alias("k")), "n", ["k"]
    )
    assert len(numbered_df.inputFiles()) > 1
    assert [row.n for row in sorted(numbered_df.collect())] == list(
        range(n_rows)
    ) and n_rows == 5000


def test_require_unique_rejects_duplicate_keys(spark):
    require_unique(spark.range(3), "id")
    with pytest.raises(DuplicateKeyError, match="id 2 occurs 2 times"):
        require_unique(spark.range(3).union(spark.range(2, 4)), "id")


def test_top_and_bottom_k_break_ties_by_lowest_id(spark):
    df = spark.createDataFrame([(1, 5), (2, 5), (3, 0), (4, 0)], ["id", "n"])
    actual = (
        select_top_and_bottom_k(df, 3, "n", "id", ("high", "low"))
        .orderBy("side", "rank")
        .collect()
    )
    assert [row.id for row in actual] == [1, 2, 3, 3, 4, 1]


def test_only_hot_keys_are_split_in_proportion_to_row_count(spark, hot_above):
    hot_above(100)
    key = (
        when(col("id") < 1000, -1).when(col("id") < 1200, -2).otherwise(col("id") % 20)
    )
    assert find_hot_keys(spark.range(2400).select(key.alias("key")), "key") == {
        -1: 80,
        -2: 16,
    }
    assert find_hot_keys(spark.range(0), "id") == {}


def test_salting_balances_partitions_with_over_1000_hot_keys(spark, monkeypatch):
    monkeypatch.setattr("slatecraft.operators.skew.MIN_ROWS_PER_TASK", 10)
    monkeypatch.setattr("slatecraft.operators.skew._n_tasks", lambda _: 6000)
    left_df = spark.range(120_000).withColumn("key", col("id") % 1200)
    right_df = spark.range(1200)
    salted_df, _ = SaltedJoin(left_df, right_df.toDF("key"), "key").tiled(
        left_df, right_df.toDF("key")
    )
    partition_id = pmod(F.hash("key", "_tile"), lit(6000))
    assert salted_df.groupBy(partition_id).count().agg(F.max("count")).first()[0] < 70


def test_replication_is_bounded_when_key_is_hot_on_both_sides(spark):
    skewed_df = spark.range(40_000).select(lit(1).alias("key"))
    salted_join = SaltedJoin(skewed_df, skewed_df, "key", either_side=True)
    assert [df.count() for df in salted_join.tiled(skewed_df, skewed_df)] == [
        6 * 40_000
    ] * 2
    assert salted_join.tiled(skewed_df.distinct(), skewed_df)[1].count() == 40_000


@pytest.mark.parametrize("either_side", [False, True])
def test_salted_join_matches_unsalted_join(spark, hot_above, either_side):
    def make_join_input(value_col, key_counts):
        rows = [(key, n % 3) for key, count in key_counts.items() for n in range(count)]
        return spark.createDataFrame(rows, f"key string, {value_col} int")

    hot_above(10)
    left_df = make_join_input(
        "a",
        {"left": 50, "right": 2, "both": 20, "alone": 30, "cold": 2, None: 15, "x": 1},
    )
    right_df = make_join_input(
        "b", {"left": 2, "right": 50, "both": 20, "unused": 30, "cold": 2, None: 15}
    )
    salted_join = SaltedJoin(left_df, right_df, "key", either_side)
    assert_same_rows(salted_join.inner(left_df), left_df.join(right_df, "key"))
    assert_same_rows(
        salted_join.left_outer(left_df).drop("matched"),
        left_df.join(right_df, "key", "left"),
    )


@pytest.mark.parametrize(
    "max_rows", [1, 100, 10_000], ids=["all hot", "one hot", "none hot"]
)
@pytest.mark.parametrize("size", [1, 10])
def test_user_histories_match_python_reference(spark, hot_above, size, max_rows):
    hot_above(max_rows)
    rng = random.Random(1)
    hours = [-1, 0, 0, 0, 0, 7, 7, *range(10, 200)]
    event_keys = {
        (
            rng.choice([0, rng.randrange(30)]),
            rng.choice(hours[: rng.choice([7, 200])]),
            n % 400,
        )
        for n in range(900)
    }
    events = sorted(
        (user, hour * MS_PER_HOUR + n, rng.randrange(9)) for user, hour, n in event_keys
    )
    items_by_user = defaultdict(lambda: [-1] * size)
    expected = []
    for user, timestamp, item in events:
        expected.append((user, timestamp, item, items_by_user[user][-size:]))
        items_by_user[user].append(item)

    events_df = spark.createDataFrame(
        rng.sample(events, len(events)), ["user", "ms", "item"]
    )
    history_spec = HistorySpec("user", ("ms",), "item", size, padding=-1)
    hot_keys = (
        dict.fromkeys(range(30), 3)
        if max_rows == 1
        else find_hot_keys(events_df, "user")
    )
    assert sorted(history_spec.attach(events_df, hot_keys).collect()) == expected


def test_histograms_match_numpy(spark):
    values = {
        "spread": np.random.default_rng(0).normal(size=500).tolist(),
        None: [3.0, 3.0],
    }
    rows = [(name, x) for name, xs in values.items() for x in xs] + [
        ("no values", None)
    ]
    histogram_df = compute_histogram(
        spark.createDataFrame(rows, "name string, v double"), "v", 20, ["name"]
    )
    actual = sorted(histogram_df.collect(), key=lambda row: row.bin)
    assert len(actual) == 40
    for name, xs in values.items():
        counts, edges = np.histogram(xs, 20)
        assert [row.n for row in actual if row.name == name] == counts.tolist()
        assert [row.bin_start for row in actual if row.name == name] == pytest.approx(
            edges[:-1]
        )


def make_labels(spark, label_counts):
    """Build labels for each user, with negative item indices from 0 and positives from 10000."""
    rows = [
        (user, item + 10_000 * target, target, *counts)
        for user, counts in enumerate(label_counts)
        for target in (0, 1)
        for item in range(counts[target])
    ]
    return spark.createDataFrame(
        rows, ["user_idx", "item_idx", "target", "n_neg", "n_pos"]
    )


def expected_pairs(label_counts):
    return [
        (user, neg, pos + 10_000, n_neg * n_pos)
        for user, (n_neg, n_pos) in enumerate(label_counts)
        for neg, pos in product(range(n_neg), range(n_pos))
    ]
