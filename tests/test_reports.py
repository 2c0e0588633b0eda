import pytest
from pyspark.sql.functions import col

from slatecraft.analysis.sketches import approximate_most_active, approximate_reach
from slatecraft.plans import reports
from slatecraft.queries import exploration, exploration_sql, signals, signals_sql
from slatecraft.queries.evaluation_sql import POPULARITY_EXTREMES
from slatecraft.queries.preparation import publish_processed_datasets
from slatecraft.sources.scratch import ScratchTable
from slatecraft.sources.tables import (
    read_published,
    read_raw_logs,
    read_table,
    list_published_tables,
)
from tests.comparing import assert_same_rows, run_sql
from tests.made_up import event, make_slate, write_tables


@pytest.mark.parametrize("folder", ["odd_dir", "empty_dir"])
def test_exploration_reports_match_reference_sql(spark, tmp_path, request, folder):
    data_dir = request.getfixturevalue(folder)
    reports.explore(spark, data_dir, str(tmp_path))
    row_counts = dict(list_published_tables(spark, str(tmp_path)).collect())
    assert len(row_counts) == 21
    statements = {**vars(exploration_sql), **vars(signals_sql)}
    for title, n_rows in row_counts.items():
        expected = run_sql(statements[title.upper()], data_dir)
        assert n_rows == expected.num_rows
        assert_same_rows(read_published(spark, str(tmp_path), title), expected)


def test_exploration_scans_events_at_most_six_times(spark, odd_dir, monkeypatch):
    logs = read_raw_logs(spark, odd_dir)
    n_scans = spark.sparkContext.accumulator(0)

    def count_scans(batches):
        n_scans.add(1)
        yield from batches

    tracked_df = logs.interactions.coalesce(1).mapInArrow(
        count_scans, logs.interactions.schema
    )
    monkeypatch.setattr(
        reports, "read_raw_logs", lambda *_: logs._replace(interactions=tracked_df)
    )
    summary_df = exploration.exploration_report(spark, odd_dir)
    assert summary_df.columns == ["title", "n_rows"] and summary_df.count() == 21
    assert n_scans.value <= 6


def test_exploration_scans_daily_counts_by_id_three_times(spark, odd_dir, monkeypatch):
    n_scans = spark.sparkContext.accumulator(0)

    def count_scans(batches):
        n_scans.add(1)
        yield from batches

    def spy_enter(table):
        if {"id", "date"} <= set(table.rows.columns):
            return table.rows.coalesce(1).mapInArrow(count_scans, table.rows.schema)
        return table.rows

    monkeypatch.setattr(ScratchTable, "__enter__", spy_enter)
    assert exploration.exploration_report(spark, odd_dir).count() == 21
    assert n_scans.value == 3


def test_shared_aggregates_match_standalone_queries_with_nulls_and_duplicates(
    spark, tmp_path
):
    events = [
        event(None, 1, 10),
        event(None, 2, 20, 1),
        event("2019-01-03", 2, None),
        event("2019-01-05", None, 20, 1, vision_factor=0.4),
        event("2019-01-09", None, None, interaction_type=None),
        event("2018-06-01", 2, 30, item_type=3),
        event("2019-06-01", 2, 30, item_type=None),
    ]
    tables = {
        "interactions": events + events[2:4],
        "impressions": [make_slate(1, [20, None, 40])] * 2,
    }
    data_dir = write_tables(tmp_path / "in", tables)
    version = reports.explore(spark, data_dir, f"{tmp_path}/out")
    for query in (
        exploration.daily_stats,
        exploration.activity_extremes_by_day,
        signals.signal_weight_histograms,
        signals.top_by_ctr,
    ):
        assert_same_rows(
            read_published(spark, version, query.__name__), query(spark, data_dir)
        )


def test_baseline_reports_and_strict_mode(spark, odd_dir, tmp_path):
    datasets_dir = publish_processed_datasets(spark, odd_dir)
    with pytest.raises(reports.UnclickedListError):
        reports.evaluate_baselines(spark, datasets_dir, str(tmp_path), strict=True)
    version = reports.evaluate_baselines(spark, datasets_dir, str(tmp_path))
    for side, title in (
        ("top", "most_clicked_items"),
        ("bottom", "least_clicked_items"),
    ):
        sql = (
            f"SELECT * EXCLUDE side FROM ({POPULARITY_EXTREMES}) WHERE side = '{side}'"
        )
        assert_same_rows(read_published(spark, version, title), run_sql(sql, odd_dir))


def test_decoded_events_are_sorted_by_timestamp(spark, odd_dir, like_a_cluster):
    timestamps = [
        row.timestamp
        for row in exploration.decoded_interactions(spark, odd_dir).collect()
    ]
    assert timestamps == sorted(timestamps)


def test_single_day_log_has_null_time_weights(spark, tmp_path):
    events = [event("2019-01-01 01:00", 1, 10, 1), event("2019-01-02 00:59", 2, 10)]
    data_dir = write_tables(
        tmp_path, {"interactions": events, "impressions": [make_slate(1, [10, 20])]}
    )
    rows = signals.signal_table(spark, data_dir).collect()
    assert [(row.time_weight, row.final_signal_weight) for row in rows] == [
        (None, None)
    ] * 3
    assert signals.top_by_ctr_impressed(spark, data_dir).collect() == [
        (1, 20, 1, 0.0, None)
    ]
    assert signals.signal_weight_histograms(spark, data_dir).isEmpty()


@pytest.fixture(params=["odd_dir", "empty_dir", "more ids than a sketch holds"])
def events(spark, request, like_a_cluster):
    if request.param.endswith("_dir"):
        return read_table(spark, request.getfixturevalue(request.param), "interactions")
    return spark.range(600_000, numPartitions=8).selectExpr(
        "id * 1000 AS utc_ts_milliseconds",
        "bigint(pow(1e9, pmod(xxhash64(id), 1000003) / 1000003)) AS user_id",
        "if(id % 3 = 0, 7, id) AS series_id",
        "0 AS item_type",
        "int(id % 5) AS interaction_type",
    )


def test_estimated_reach_is_within_five_percent(spark, events):
    exact_df = spark.sql(
        """
        SELECT period, scope, count(*), count(DISTINCT user_id), count(DISTINCT series_id)
        FROM {events}
        LATERAL VIEW explode(array(
            'all', string(date_from_unix_date(int(utc_ts_milliseconds div 86400000))))) AS period
        LATERAL VIEW explode(array(
            'total', get(array('views', 'details', 'ratings', 'purchases'), interaction_type))
        ) AS scope
        WHERE item_type = 0 AND scope IS NOT NULL GROUP BY period, scope
        """,
        events=events,
    )
    estimates = sorted(approximate_reach(events).collect())
    for estimate, expected in zip(estimates, sorted(exact_df.collect()), strict=True):
        assert estimate[:3] == expected[:3]
        assert estimate[3:] == pytest.approx(expected[3:], rel=0.05, abs=2)


def test_finds_heavy_hitters_with_counts_within_tolerance(events):
    movie_events = events.filter(col("item_type") == 0)
    n_events = movie_events.count()
    heavy_hitters = approximate_most_active(events).collect()
    for entity, column in (("user", "user_id"), ("item", "series_id")):
        counts_df = (
            movie_events.groupBy(column)
            .count()
            .filter(col("count") >= 0.004 * n_events)
        )
        exact_counts = dict(counts_df.collect())
        approx_counts = {row.id: row.n for row in heavy_hitters if row.entity == entity}
        assert {key for key, n in exact_counts.items() if n >= 0.005 * n_events} <= set(
            approx_counts
        )
        assert all(
            abs(n - exact_counts[key]) <= 0.001 * n_events
            for key, n in approx_counts.items()
        )
