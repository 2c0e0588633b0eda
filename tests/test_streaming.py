import os
import random
import re
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from slatecraft.operators.ranges import compute_covering_ranges, in_ranges
from slatecraft.plans.streams import read_stream_result, stream_events, stream_requests
from slatecraft.queries import streams_sql
from slatecraft.sources import files
from slatecraft.sources.scratch import materialize
from slatecraft.sources.versions import FINISHED_MARKER
from slatecraft.streaming.activity import DailyStatsStream
from slatecraft.streaming.labels import ItemCtrStream
from slatecraft.streaming.table import StreamTable, make_sum_merge
from tests.comparing import assert_same_rows, run_sql
from tests.made_up import (
    event,
    generate_edge_case_tables,
    make_slate,
    write_file,
    write_tables,
)

RESULT_NAMES = (
    "labelled_lists user_item_labels item_ctr user_histories daily_stats score_requests"
)


def process_available_files(spark, result, base_dir):
    data_dir = f"{base_dir}/in"
    output_dir = f"{base_dir}/out"
    if result == "score_requests":
        return stream_requests(
            spark, data_dir, data_dir, output_dir, "mlp", files_per_batch=1
        )
    return stream_events(spark, result, data_dir, output_dir, files_per_batch=1)


def write_input_file(base_dir, table, file_id, rows):
    path = base_dir / "in" / f"{table}.parquet" / f"{file_id}.parquet"
    write_file(path, table, rows)
    return path


@pytest.mark.parametrize("result", RESULT_NAMES.split())
def test_stream_handles_out_of_order_input_restart_and_crash(
    spark, tmp_path, monkeypatch, result
):
    source = "score_requests" if result == "score_requests" else "interactions"
    tables = generate_edge_case_tables()
    rows = tables.pop(source)
    random.Random(3).shuffle(rows)
    data_dir = write_tables(tmp_path / "in", tables)
    sql = getattr(streams_sql, f"{result.upper()}_STREAM")

    for file_id in (0, 1):
        write_input_file(tmp_path, source, file_id, rows[file_id::4])
    assert_same_rows(
        process_available_files(spark, result, tmp_path).result(),
        run_sql(sql, data_dir),
    )

    original_upsert = StreamTable.upsert

    def upsert_then_crash(*args):
        original_upsert(*args)
        raise InterruptedError

    write_input_file(tmp_path, source, 2, rows[2::4])
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(StreamTable, "upsert", upsert_then_crash)
        process_available_files(spark, result, tmp_path)

    backdated_times = (1e9, 1e9)
    os.utime(write_input_file(tmp_path, source, 3, rows[3::4]), backdated_times)
    job = process_available_files(spark, result, tmp_path)
    assert_same_rows(read_stream_result(spark, job.folder), run_sql(sql, data_dir))
    if result == "score_requests":
        n_processed = (
            job.result().select("request_id").distinct().count()
            + job.rejected().count()
        )
        assert n_processed == len({row["request_id"] for row in rows})


def test_late_view_without_slate_retracts_labelled_list(spark, tmp_path):
    write_tables(tmp_path / "in", {"impressions": [make_slate(1, [10, 20])]})
    write_input_file(
        tmp_path, "interactions", 0, [event("2019-01-01", user=1, series=10, slate=1)]
    )
    assert (
        process_available_files(spark, "labelled_lists", tmp_path).result().count() == 2
    )
    write_input_file(
        tmp_path,
        "interactions",
        1,
        [event("2019-01-01", user=1, series=30, slate=None)],
    )
    assert (
        process_available_files(spark, "labelled_lists", tmp_path).result().count() == 0
    )


def test_late_event_updates_first_seen_date(spark, tmp_path):
    write_input_file(
        tmp_path, "interactions", 0, [event("2019-01-05", user=1, series=10)]
    )
    process_available_files(spark, "daily_stats", tmp_path)
    write_input_file(
        tmp_path, "interactions", 1, [event("2019-01-02", user=1, series=20)]
    )
    daily_stats = sorted(
        process_available_files(spark, "daily_stats", tmp_path).result().collect()
    )
    assert [(d.date.day, d.n_new_users, d.n_new_items) for d in daily_stats] == [
        (2, 1, 1),
        (5, 0, 1),
    ]


def test_daily_stats_processes_batch_without_reading_stored_table(
    spark, tmp_path, monkeypatch
):
    batches = [(5, 5, 7), (7,), (2, 3, 5, 9), (3, 4)]
    for file_id, days in enumerate(batches):
        events = [event(f"2019-01-0{day}", user=1, series=10) for day in days]
        mtime = 1e9 + file_id
        os.utime(
            write_input_file(tmp_path, "interactions", file_id, events), (mtime, mtime)
        )
    with monkeypatch.context() as patch:
        patch.delattr(StreamTable, "read")
        job = process_available_files(spark, "daily_stats", tmp_path)
    actual = {
        d.date.day: (d.n_actions, d.n_users, d.n_new_users)
        for d in job.result().collect()
    }
    n_actions = {2: 1, 3: 2, 4: 1, 5: 3, 7: 2, 9: 1}
    assert actual == {day: (n, 1, int(day == 2)) for day, n in n_actions.items()}


def test_daily_stats_set_aggregation_groups_by_id_only(spark, tmp_path, capsys):
    path = write_input_file(
        tmp_path, "interactions", 0, [event("2019-01-05", user=1, series=10)]
    )
    query = DailyStatsStream(spark, f"{tmp_path}/out").start(str(path.parent))
    query.awaitTermination()
    query.explain()
    plan = capsys.readouterr().out
    grouping_keys = re.findall(r"(?:ObjectHash|Sort)Aggregate\(keys?=\[(.*?)\]", plan)
    assert {re.sub(r"#\w+", "", keys) for keys in grouping_keys} == {"id"}


def test_daily_stats_handles_nulls_duplicates_and_empty_batch(spark, tmp_path):
    batches = [
        [event("2019-01-05", None, 10), event(None, 1, None), event(None, 2, 20)],
        [],
        [event("2019-01-05", None, 10), event("2019-01-06", 1, None)] * 2,
        [
            event("2019-01-03", None, None),
            event("2019-01-04", None, 10),
            event(None, 1, 10),
        ],
    ]
    for file_id, events in enumerate(batches):
        mtime = 1e9 + file_id
        os.utime(
            write_input_file(tmp_path, "interactions", file_id, events), (mtime, mtime)
        )
    actual = {
        d.date
        and d.date.day: (
            d.n_actions,
            d.n_users,
            d.n_items,
            d.n_new_users,
            d.n_new_items,
        )
        for d in process_available_files(spark, "daily_stats", tmp_path)
        .result()
        .collect()
    }
    assert actual == {
        None: (3, 0, 0, 0, 0),
        3: (1, 1, 1, 1, 1),
        4: (1, 1, 1, 0, 1),
        5: (3, 1, 1, 0, 0),
        6: (2, 1, 1, 1, 0),
    }


def test_read_uses_fewest_committed_batch_ranges(spark, tmp_path):
    table = StreamTable(
        spark, str(tmp_path), "id bigint, n bigint", make_sum_merge(["id"]), fan_in=2
    )
    assert table.read().collect() == []
    for batch_id in (0, 1, 2, 3, 3, 4, 5):
        table.upsert(spark.range(2).selectExpr("id", f"{10**batch_id}L n"), batch_id)
    (tmp_path / "4-5" / "v000001" / FINISHED_MARKER).unlink()
    (tmp_path / "6-6" / "v000001").mkdir(parents=True)

    assert dict(table.read().collect()) == {0: 111111, 1: 111111}
    assert dict(table.read(before=3).collect()) == {0: 111, 1: 111}
    assert {path.split("/")[-4] for path in table.read().inputFiles()} == {
        "0-3",
        "4-4",
        "5-5",
    }


def test_compaction_limits_write_and_read_amplification(spark, tmp_path, monkeypatch):
    table = StreamTable(
        spark, str(tmp_path), "id bigint, n bigint", make_sum_merge(["id"])
    )
    for batch_id in range(66):
        table.upsert(
            spark.range(batch_id, batch_id + 1, 1, 1).selectExpr("id", "1L n"), batch_id
        )
    n_rows_written = sum(
        pq.read_metadata(path).num_rows for path in tmp_path.rglob("part-*")
    )
    assert n_rows_written <= 3.5 * 66

    listed_dirs, child_names = [], files.child_names
    monkeypatch.setattr(
        files, "child_names", lambda *a: listed_dirs.append(a[1]) or child_names(*a)
    )
    assert table.read().count() == 66
    assert {Path(directory).name for directory in listed_dirs} == {
        "0-63",
        "64-64",
        "65-65",
    }


def test_late_row_does_not_widen_slate_scan(spark, tmp_path):
    slates = materialize(spark.range(100_000).toDF("recommendation_id"))
    job = ItemCtrStream(spark, str(tmp_path), slates)
    batch_df = (
        spark.range(90_000, 91_000).union(spark.range(-1, 1)).toDF("recommendation_id")
    )
    pruned_slates = job.logs(batch_df).impressions
    assert pruned_slates.count() == 1001
    assert (
        "PushedFilters: [Or("
        in pruned_slates._jdf.queryExecution().executedPlan().toString()
    )
    assert job.logs(batch_df.limit(0)).impressions.isEmpty()


def test_ranges_cover_sparse_and_extreme_values(spark):
    values = [-(2**63), 2**63 - 1, *(n * 2**56 for n in range(-100, 100))]
    df = spark.createDataFrame([(value,) for value in [*values, None]], "id long")
    ranges = compute_covering_ranges(df, "id", max_ranges=5)
    assert len(ranges) == 5 and df.filter(in_ranges("id", ranges)).count() == len(
        values
    )


@pytest.mark.parametrize("result", RESULT_NAMES.split())
def test_missing_column_fails_stream_before_write(spark, tmp_path, result):
    source, column = "interactions", "item_type"
    if result == "score_requests":
        source, column = result, "body"
    tables = generate_edge_case_tables()
    path = write_input_file(tmp_path, source, "a b", tables.pop(source))
    pq.write_table(pq.read_table(path).drop(column), path)
    write_tables(tmp_path / "in", tables)
    with pytest.raises(
        StreamingQueryException, match=f"a b.parquet: {column} is missing"
    ):
        process_available_files(spark, result, tmp_path)
    assert read_stream_result(spark, f"{tmp_path}/out").isEmpty()


def test_rejects_unknown_result_name(spark, odd_dir, tmp_path):
    with pytest.raises(ValueError, match="daily_stats"):
        stream_events(spark, "weekly_stats", odd_dir, str(tmp_path))
