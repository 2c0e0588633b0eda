"""Tests for per-file schema validation and importing files with mixed schemas and formats."""

import gzip
import json

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from slatecraft.plans import data
from slatecraft.queries import exploration, labels, loading, preparation, signals
from slatecraft.sources import csv_export, versions
from slatecraft.sources.importing import LogFolder, import_folder
from slatecraft.sources.schemas import SchemaError
from slatecraft.sources.tables import read_published, read_raw_logs, read_table
from tests.made_up import event, make_slate, write_file, write_tables


def cast_columns(table, **dtypes):
    for name, dtype in dtypes.items():
        table = table.drop(name).append_column(name, table[name].cast(dtype))
    return table


SCHEMA_ERROR_CASES = {
    "item_type is missing": lambda table: table.drop("item_type"),
    "user_id is int, not bigint": lambda table: cast_columns(table, user_id=pa.int32()),
    "user_id is string, not bigint": lambda table: cast_columns(
        table, user_id=pa.string()
    ),
}


def write_three_event_files(output_dir, transform_index=None, transform=None):
    for index in range(3):
        path = output_dir / f"{index}.parquet"
        write_file(
            path, "interactions", [event("2019-01-01", user=index, series=10, slate=1)]
        )
        if index == transform_index:
            pq.write_table(transform(pq.read_table(path)), path)


@pytest.mark.parametrize("changed", range(3))
@pytest.mark.parametrize("fault", SCHEMA_ERROR_CASES)
def test_schema_error_identifies_file_and_column(spark, tmp_path, changed, fault):
    write_three_event_files(
        tmp_path / "interactions.parquet", changed, SCHEMA_ERROR_CASES[fault]
    )
    with pytest.raises(SchemaError, match=f"/{changed}.parquet: {fault}"):
        read_table(spark, str(tmp_path), "interactions")


def test_jobs_fail_without_publishing_on_schema_error(spark, tmp_path):
    data_dir = write_tables(tmp_path / "in", {"impressions": [make_slate(1, [10, 20])]})
    write_three_event_files(
        tmp_path / "in" / "interactions.parquet",
        1,
        SCHEMA_ERROR_CASES["item_type is missing"],
    )
    queries = [
        loading.ingest_raw_logs,
        preparation.process_data,
        labels.pointwise_dataset,
        labels.bpr_dataset,
        signals.signal_table,
        exploration.exploration_report,
        lambda *args: data.ingest(*args, f"{tmp_path}/copy"),
    ]
    for query in queries:
        with pytest.raises(SchemaError, match="item_type is missing"):
            query(spark, data_dir)
    assert not (tmp_path / "copy").exists()


def test_schema_is_validated_on_hadoop_only_filesystem(spark, tmp_path):
    write_three_event_files(
        tmp_path / "interactions.parquet", 2, SCHEMA_ERROR_CASES["item_type is missing"]
    )
    hadoop_conf = spark.sparkContext._jsc.hadoopConfiguration()
    hadoop_conf.set("fs.viewfs.mounttable.logs.link./mounted", tmp_path.as_uri())
    with pytest.raises(
        SchemaError, match="viewfs://logs/.*/2.parquet: item_type is missing"
    ):
        read_table(spark, "viewfs://logs/mounted", "interactions")


def test_partition_column_is_not_reported_missing(spark, odd_dir, tmp_path):
    events_df = read_table(spark, odd_dir, "interactions")
    events_df.write.partitionBy("item_type").parquet(
        f"{tmp_path}/100% odd/interactions.parquet"
    )
    assert (
        read_table(spark, f"{tmp_path}/100% odd", "interactions").count()
        == events_df.count()
    )


@pytest.fixture
def folders(tmp_path):
    """Create synthetic log folders that include deliberately invalid files and records."""
    write_three_event_files(
        tmp_path / "clicks", 1, SCHEMA_ERROR_CASES["user_id is int, not bigint"]
    )
    (tmp_path / "clicks" / "broken.parquet").write_text("not Parquet at all")

    slates = {
        "note": ["extra"] * 3,
        "recommended_series_list": pa.array(
            [[7, None, 5], None, []], pa.list_(pa.int16())
        ),
        "recommendation_list_length": pa.array([3, None, 0], pa.uint8()),
        "row_position": pa.array([1, 2**31, 0], pa.int64()),
        "recommendation_id": pa.array([1, 2, 2**63], pa.uint64()),
    }
    (tmp_path / "shown").mkdir()
    pq.write_table(pa.table(slates), tmp_path / "shown" / "a[1].parquet")
    pq.write_table(
        cast_columns(pa.table(slates), row_position=pa.float64()),
        tmp_path / "shown" / "b",
    )

    (tmp_path / "export").mkdir()
    header = "recommended_series_list,x,row_position,recommendation_id,recommendation_list_length"
    csv_text = f"{header}\n[4 3],y,0,8,2\n[1],y,{2**31},9,1\n[1],y,0,ten,1\n"
    (tmp_path / "export" / "a.csv.gz").write_bytes(gzip.compress(csv_text.encode()))
    (tmp_path / "export" / "b.csv").write_text(
        csv_text.replace("recommendation_id", "id")
    )
    formats = {"clicks": "parquet", "shown": "parquet", "export": "csv"}
    event_folder, *slate_folders = (
        LogFolder(fmt, f"{tmp_path}/{name}") for name, fmt in formats.items()
    )
    return [event_folder], slate_folders


def test_import_merges_mixed_schemas_and_reports_invalid_input(
    spark, folders, tmp_path
):
    version_dir = data.import_logs(spark, f"{tmp_path}/out", *folders)
    events_df, slates_df = read_raw_logs(spark, f"{tmp_path}/out")
    assert sorted(row.user_id for row in events_df.collect()) == [0, 1, 2]
    assert sorted(slates_df.collect()) == [(1, 1, 3, [7, None, 5]), (8, 0, 2, [4, 3])]
    rejected_df = read_published(spark, version_dir, "rejected").select(
        "source_table", "fault"
    )
    assert sorted(rejected_df.collect()) == [
        (folder, column)
        for folder in ("export", "shown")
        for column in ("recommendation_id", "row_position")
    ]
    unusable_files = read_published(spark, version_dir, "unusable_files").collect()
    assert sorted(
        (row.path.rpartition("/")[2], row.fault.split(":")[0]) for row in unusable_files
    ) == [
        ("b", "row_position is double, not int"),
        ("b.csv", "recommendation_id is missing"),
        ("broken.parquet", "the file is unreadable"),
    ]


def write_slates(path, rows, id_type=pa.int64(), position=pa.int32(), entry=pa.int64()):
    """Write (slate ID, row position, items) rows to Parquet using the given integer types."""
    dtypes = {
        "recommendation_id": id_type,
        "row_position": position,
        "recommendation_list_length": position,
        "recommended_series_list": pa.list_(entry),
    }
    slates = [
        make_slate(slate_id, items, row_position=row_position)
        for slate_id, row_position, items in rows
    ]
    pq.write_table(
        pa.Table.from_pylist(slates, pa.schema(dtypes)), path, row_group_size=10
    )


def test_rejected_records_scan_skips_valid_row_groups(spark, tmp_path):
    valid_rows = [(i, i, [1, 2]) for i in range(100)]
    write_slates(tmp_path / "narrow", valid_rows, position=pa.int16(), entry=pa.int32())
    write_slates(
        tmp_path / "wide", [*valid_rows, (100, 2**31, [])], position=pa.int64()
    )
    rejected_df = import_folder(
        spark, LogFolder("parquet", str(tmp_path)), "impressions"
    ).rejected
    assert [row.fault for row in rejected_df.collect()] == ["row_position"]
    scans = rejected_df._jdf.queryExecution().executedPlan().collectLeaves()
    rows_per_scan = [
        scans.apply(i).metrics().apply("numOutputRows").value()
        for i in range(scans.size())
    ]
    assert sum(rows_per_scan) == 1


def test_import_accepts_boundary_integers_and_rejects_overflow(spark, tmp_path):
    signed = [(1, -(2**31), None), (1, 2**31 - 1, [None]), (None, None, [])] * 2
    unsigned = [(2**63 - 1, 2**31 - 1, [None, 2**63 - 1]), (None, None, None)]
    below_min = (2, -(2**31) - 1, [])
    above_max = (3, 2**31, [])
    out_of_range = [
        (4, 2**32 - 1, None),
        (5, None, [None, 2**63]),
        (2**64 - 1, 2**31, []),
    ]
    write_slates(
        tmp_path / "a", [*signed, below_min, above_max, above_max], position=pa.int64()
    )
    write_slates(
        tmp_path / "b", unsigned + out_of_range, pa.uint64(), pa.uint32(), pa.uint64()
    )
    write_slates(tmp_path / "c", [(6, 2**31, [])], position=pa.uint32())
    write_slates(tmp_path / "empty", [], position=pa.int64())

    valid_df, rejected_df, _ = import_folder(
        spark, LogFolder("parquet", str(tmp_path)), "impressions"
    )
    valid_rows = map(tuple, valid_df.drop("recommendation_list_length").collect())
    assert sorted(valid_rows, key=repr) == sorted(signed + unsigned, key=repr)
    errors = [
        (json.loads(record)["recommendation_id"], column)
        for column, record in rejected_df.collect()
    ]
    assert sorted(errors) == [
        *((slate_id, "row_position") for slate_id in (2, 3, 3, 4)),
        (5, "recommended_series_list"),
        (6, "row_position"),
        (2**64 - 1, "recommendation_id"),
    ]


def test_strict_import_fails_without_publishing(spark, folders, tmp_path):
    with pytest.raises(SchemaError):
        data.import_logs(spark, f"{tmp_path}/out", *folders, strict=True)
    assert versions.find_current_version(spark, f"{tmp_path}/out") is None


def test_csv_export_with_missing_column_raises_schema_error(spark, folders, tmp_path):
    with pytest.raises(SchemaError, match="b.csv: recommendation_id is missing"):
        csv_export.scan_export(spark, f"{tmp_path}/export", csv_export.IMPRESSIONS)
