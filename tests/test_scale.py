"""Check the query plan properties needed to handle large and skewed data."""

import re
from collections import Counter
from dataclasses import replace
from types import SimpleNamespace

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array_max, col, expr, lit, spark_partition_id, when

from slatecraft.analysis.events import decode_movie_events
from slatecraft.analysis.signals import build_signal_table
from slatecraft.analysis.slates import build_exposure_matrix
from slatecraft.datasets.lists import (
    labelled_lists,
    build_slate_join,
    build_view_histories,
)
from slatecraft.datasets.preparation import Preparation
from slatecraft.evaluation.stored_model import score_variants
from slatecraft.models.model import Model, load_model
from slatecraft.models.scorers import DotProductScorer
from slatecraft.models.scoring import score_pairs, score_validation
from slatecraft.operators.histogram import compute_histogram
from slatecraft.queries import exploration
from slatecraft.sources.scratch import materialize
from slatecraft.sources.tables import RawLogs
from slatecraft.streaming.labels import ItemCtrStream, LabelledListsStream
from tests.comparing import assert_same_rows
from tests.made_up import event, ms, write_file

N_EVENTS = 60_000


@pytest.fixture(scope="module")
def lopsided(spark):
    """Return skewed logs where one user, one series and one slate each have a third of the events."""
    events = spark.range(N_EVENTS, numPartitions=8).selectExpr(
        f"{ms('2019-01-07')} + id * 140000 AS utc_ts_milliseconds",
        "if(id % 3 = 0, 7, pmod(xxhash64(id, 1), 20000)) AS user_id",
        "if(id div 3 % 3 = 0, 7, pmod(xxhash64(id, 2), 500)) AS series_id",
        "if(id div 9 % 3 = 0, 7, pmod(xxhash64(id, 3), 5000)) AS recommendation_id",
        "0 AS item_type",
        "0 AS interaction_type",
        "0.5D AS vision_factor",
        "-1D AS explicit_rating",
    )
    slates = spark.range(5000, numPartitions=8).selectExpr(
        "id AS recommendation_id",
        "array_append(sequence(id % 500, id % 500 + 4), 7L) AS recommended_series_list",
    )
    return RawLogs(materialize(events), materialize(slates))


@pytest.fixture
def as_if_huge(like_a_cluster, configure):
    configure(
        {
            "spark.sql.shuffle.partitions": "48",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        }
    )


def get_final_plan(df, capsys):
    df.toArrow()
    df.explain()
    return capsys.readouterr().out.rsplit("== Initial Plan ==", 1)[0]


def largest_share(df, group_col):
    group_sizes = Counter(value for (value,) in df.select(group_col).collect())
    return max(group_sizes.values()) / group_sizes.total()


def add_duplicate_rows(df, source_df):
    literals = [
        lit(value).cast(dtype)
        for value, (_, dtype) in zip(source_df.first(), df.dtypes)
    ]
    return df.union(df.sparkSession.range(30_000, numPartitions=32).select(*literals))


@pytest.mark.parametrize("copied", RawLogs._fields)
def test_join_distributes_duplicates_across_partitions(
    lopsided, like_a_cluster, hot_above, copied
):
    hot_above(1000)
    df = getattr(lopsided, copied)
    logs = lopsided._replace(
        **{copied: add_duplicate_rows(df, df.filter("recommendation_id = 9"))}
    )
    joined_df = (
        build_slate_join(logs)
        .inner(logs.interactions)
        .withColumn("task", spark_partition_id())
    )
    assert largest_share(joined_df.filter("recommendation_id = 9"), "task") < 0.5


def test_sort_distributes_duplicates_across_partitions(lopsided, as_if_huge):
    events = decode_movie_events(
        add_duplicate_rows(lopsided.interactions, lopsided.interactions)
    )
    assert largest_share(events, spark_partition_id()) < 0.1


def test_scoring_salts_hot_user_and_splits_hot_item_partition(
    spark, odd_dir, lopsided, as_if_huge, hot_above, capsys
):
    events = lopsided.interactions
    pairs = events.selectExpr("user_id user", "series_id item", "utc_ts_milliseconds")
    model = load_model(spark, odd_dir, "mf")
    hot_above(10 * N_EVENTS)
    unsalted_df = score_pairs(pairs, model)
    assert get_final_plan(unsalted_df, capsys).count("skew=true") == 2
    hot_above(1000)
    salted_df = score_pairs(pairs, model)
    assert get_final_plan(salted_df, capsys).count("skew=true") == 1
    assert_same_rows(salted_df, unsalted_df)


@pytest.mark.parametrize(
    "squeeze", [1, 140_000], ids=["over months", "within a minute"]
)
def test_hot_user_histories_are_distributed_across_partitions(
    lopsided, as_if_huge, hot_above, squeeze
):
    hot_above(1000)
    event_time = expr(f"utc_ts_milliseconds div {squeeze}")
    histories = build_view_histories(
        lopsided.interactions.withColumn("utc_ts_milliseconds", event_time)
    )
    partition_id = when(array_max("user_history").isNotNull(), spark_partition_id())
    assert largest_share(histories, partition_id) < 0.05


def test_semi_and_anti_joins_have_unique_right_side_keys(
    spark, odd_dir, lopsided, monkeypatch
):
    df_class = type(lopsided.impressions)
    join = type(lopsided.impressions).join
    max_key_counts = []

    def spy_join(left, right, on=None, how=None):
        if how in ("left_semi", "left_anti"):
            max_key_counts.append(
                right.groupBy(on).count().agg(F.max("count")).first()[0]
            )
        return join(left, right, on, how)

    is_late = col("utc_ts_milliseconds") > ms("2019-04-14")
    slate_id = when(is_late, -7).otherwise(col("recommendation_id"))
    cold_slate = spark.range(1).selectExpr("-7L", "sequence(1000L, 1100L)")
    events = lopsided.interactions.withColumn("recommendation_id", slate_id)
    prepared = Preparation(RawLogs(events, lopsided.impressions.union(cold_slate)))
    model = load_model(spark, odd_dir, "mlp")

    monkeypatch.setattr(df_class, "join", spy_join)
    score_variants(prepared.rows(prepared.validation_pieces), prepared, model)
    histories = prepared.last_histories.drop("user")
    datasets = SimpleNamespace(
        validation=prepared.validation, last_user_histories=histories
    )
    score_validation(prepared.validation, replace(model, users=None), datasets)
    assert len(max_key_counts) >= 3 and set(max_key_counts) == {1}


def test_model_maps_to_raw_ids_without_broadcast(spark, capsys):
    ids, entities = spark.range(100), ("user", "item")
    mappers = {
        f"{e}_mapper": ids.selectExpr(f"id * 7 AS {e}", f"id AS {e}_idx")
        for e in entities
    }
    users, items = (
        ids.selectExpr(f"id AS {entity}", "array(1F) AS vec") for entity in entities
    )
    model = Model(users, items, DotProductScorer(), 1).by_raw_id(
        SimpleNamespace(**mappers)
    )
    for vectors in (model.users, model.items):
        assert "Broadcast" not in get_final_plan(vectors, capsys)
        assert sorted(row[0] for row in vectors.collect()) == list(range(0, 700, 7))


def test_stream_deduplicates_before_shuffle(spark, lopsided, tmp_path, capsys):
    write_file(
        tmp_path / "in" / "copies.parquet", "interactions", [event(0, 1, 7, 7)] * 30_000
    )
    query = ItemCtrStream(spark, f"{tmp_path}/out", lopsided.impressions).start(
        f"{tmp_path}/in"
    )
    query.awaitTermination()
    (state,) = query.lastProgress["stateOperators"]
    query.explain()
    plan = capsys.readouterr().out
    assert state["numRowsTotal"] == 1 and "Arrow" not in plan
    assert re.search(r"Exchange hashpartitioning.*\n.*HashAggregate.*partial_min", plan)


def test_scan_uses_predicate_pushdown_and_column_pruning(
    spark, sample_dir, configure, capsys
):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    plan = get_final_plan(exploration.activity_counts(spark, sample_dir), capsys)
    assert "EqualTo(item_type,0)" in plan
    (schema,) = re.findall(r"ReadSchema: struct<(.*)>", plan)
    columns = re.findall(r"(\w+):", schema)
    assert columns == ["user_id", "series_id", "item_type", "interaction_type"]


@pytest.mark.parametrize(
    "query",
    [
        exploration.daily_stats,
        exploration.duplicate_profile,
        exploration.feedback_value_counts,
    ],
)
def test_reports_scan_log_once(spark, sample_dir, capsys, query):
    plan = get_final_plan(query(spark, sample_dir), capsys)
    assert plan.count("FileScan") == 1
    assert not re.search("Cartesian|NestedLoop", plan)


@pytest.mark.parametrize("per", [[], ["parity"]])
def test_histogram_evaluates_input_once(spark, capsys, per):
    n_rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            n_rows_read.add(batch.num_rows)
            yield batch

    df = (
        spark.range(100)
        .mapInArrow(count_rows, "id bigint")
        .withColumn("parity", col("id") % 2)
    )
    plan = get_final_plan(compute_histogram(df, "id", 5, per), capsys)
    assert n_rows_read.value == 100
    assert not re.search("Cartesian|NestedLoop", plan)


def test_top_k_limit_is_applied_before_shuffle(spark, sample_dir, capsys):
    plan = get_final_plan(
        exploration.most_active_side_by_side(spark, sample_dir), capsys
    )
    assert re.search(r"WindowGroupLimit .* 10, Partial", plan)


def test_stream_merges_large_list_across_partitions(
    spark, as_if_huge, hot_above, tmp_path
):
    hot_above(1000)
    slates = spark.range(N_EVENTS, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 7, id) AS recommendation_id",
        "array(xxhash64(id), xxhash64(id, 1)) AS recommended_series_list",
    )
    events = spark.range(N_EVENTS, numPartitions=8).selectExpr(
        f"{ms('2019-01-07')} + id AS utc_ts_milliseconds",
        "id AS user_id",
        "id AS series_id",
        "id AS recommendation_id",
        "0 AS item_type",
        "0 AS interaction_type",
    )
    job = LabelledListsStream(spark, str(tmp_path), materialize(slates))
    for batch_id in (0, 1):
        job.store(events, batch_id)
    assert job.result().count() == 2 * N_EVENTS
    assert largest_share(job.result(), spark_partition_id()) < 0.2
