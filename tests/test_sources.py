import gzip
import json
from pathlib import Path
from types import SimpleNamespace
from unittest.mock import Mock

import pytest
from pyspark.sql.functions import col, lit

from slatecraft.plans import data
from slatecraft.queries.loading import stage_export
from slatecraft.sources import csv_export, versions
from slatecraft.sources.schemas import SchemaError
from slatecraft.sources.scratch import ScratchTable, scratch_path
from slatecraft.sources.tables import read_published, read_raw_logs, read_table
from tests.comparing import assert_same_rows
from tests.made_up import event, write_tables


def test_schema_error_lists_missing_and_mistyped_columns(spark, odd_dir, tmp_path):
    events = read_table(spark, odd_dir, "interactions")
    invalid_df = events.drop("series_id").withColumn(
        "user_id", col("user_id").cast("string")
    )
    invalid_df.write.parquet(f"{tmp_path}/interactions.parquet")
    with pytest.raises(
        SchemaError, match="user_id is string, not bigint; series_id is missing"
    ):
        read_table(spark, str(tmp_path), "interactions")


def test_read_table_ignores_extra_columns_and_column_order(spark, odd_dir, tmp_path):
    slates = read_table(spark, odd_dir, "impressions")
    extended_df = slates.select(lit(1).alias("extra"), *reversed(slates.columns))
    extended_df.write.parquet(f"{tmp_path}/impressions.parquet")
    assert_same_rows(read_table(spark, str(tmp_path), "impressions"), slates)


def test_readers_see_only_latest_committed_version(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        versions.get_current_version(spark, str(tmp_path))
    with versions.publish(spark, str(tmp_path)) as first_version:
        pass
    with pytest.raises(InterruptedError), versions.publish(
        spark, str(tmp_path)
    ) as aborted_version:
        spark.range(1).write.parquet(f"{aborted_version}/half.parquet")
        raise InterruptedError
    assert versions.get_current_version(spark, str(tmp_path)) == first_version
    with versions.publish(spark, str(tmp_path)) as third_version:
        pass
    assert (
        versions.get_current_version(spark, str(tmp_path))
        == third_version
        != aborted_version
    )
    assert versions.get_current_version(spark, first_version) == first_version


def test_ingest_ignores_partial_version_and_reuses_committed_version(
    spark, odd_dir, small_dir, tmp_path
):
    write_tables(
        tmp_path / "v000001", {"interactions": [event(0, 1, 1)], "impressions": []}
    )
    version = data.ingest(spark, odd_dir, str(tmp_path))
    mtimes = {path: path.stat().st_mtime_ns for path in tmp_path.rglob("*")}
    assert data.ingest(spark, small_dir, str(tmp_path)) == version
    assert {path: path.stat().st_mtime_ns for path in tmp_path.rglob("*")} == mtimes
    for actual, expected in zip(
        read_raw_logs(spark, str(tmp_path)), read_raw_logs(spark, odd_dir)
    ):
        assert_same_rows(actual, expected)


def test_metadata_is_flat_json_object(spark, odd_dir, tmp_path):
    version = data.describe(spark, odd_dir, str(tmp_path))
    metadata = json.loads(Path(version, "metadata.json").read_text())
    assert metadata == dict(data.read_metadata(spark, str(tmp_path)).collect())


@pytest.mark.parametrize("export", [csv_export.INTERACTIONS, csv_export.IMPRESSIONS])
def test_every_record_is_returned_or_rejected(spark, odd_dir, tmp_path, export):
    path = stage_export(spark, odd_dir, export)
    valid_df = csv_export.read_export(spark, path, export, str(tmp_path))
    rejected_df = read_published(spark, str(tmp_path), "rejected")
    assert (
        valid_df.count() + rejected_df.count()
        == read_table(spark, odd_dir, export.table).count()
    )
    with pytest.raises(csv_export.RejectedRecordError):
        csv_export.read_export(spark, path, export, str(tmp_path), strict=True)


def test_reads_external_csv_and_rejects_malformed_records(spark, tmp_path):
    # Synthetic records; the last three are intentionally malformed.
    lines = [
        "recommendation_id,row_position,recommendation_list_length,recommended_series_list",
        '1,0,3,"[ 4025 27412\n   717]"',
        "2,,0,",
        "3,0,1,[5],extra",
        "4,0",
        '5,0,2,"[1, 2]"',
    ]
    (tmp_path / "slates.csv.gz").write_bytes(gzip.compress("\r\n".join(lines).encode()))
    valid_df = csv_export.read_export(
        spark, f"{tmp_path}/slates.csv.gz", csv_export.IMPRESSIONS, f"{tmp_path}/aside"
    )
    assert sorted(valid_df.collect()) == [
        (1, 0, 3, [4025, 27412, 717]),
        (2, None, 0, []),
    ]
    rejected_df = read_published(spark, f"{tmp_path}/aside", "rejected")
    rejection_reasons = sorted(row.fault for row in rejected_df.collect())
    assert rejection_reasons == [
        "number of fields",
        "number of fields",
        "recommended_series_list",
    ]


def test_reads_triples_from_text_files(spark, tmp_path):
    (tmp_path / "examples.txt").write_bytes(b"1,2,1\r\n3, 4, 0.0\nuser,item,target\n")
    assert csv_export.read_triples(spark, str(tmp_path)).collect() == [
        (True, 1, 2, 1.0),
        (True, 3, 4, 0.0),
        (False, None, None, None),
    ]


def test_scratch_table_uses_checkpoint_dir_and_is_deleted_on_exit(spark):
    with ScratchTable(spark.range(3, numPartitions=1)) as df:
        part_file = Path(df.inputFiles()[0].removeprefix("file://"))
        assert part_file.exists() and part_file.is_relative_to(
            spark.conf.get("spark.checkpoint.dir")
        )
    assert not part_file.parent.exists()


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(
        master="yarn", applicationId="app", getCheckpointDir=lambda: None
    )
    session = Mock(conf={}, sparkContext=context)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_path(session, "table")
    context.getCheckpointDir = lambda: "hdfs:///set/by/hand"
    assert scratch_path(session, "table").startswith("hdfs:///set/by/hand/")
