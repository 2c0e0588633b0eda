"""Streaming jobs over file sources. Rerunning a job with the same output directory resumes it."""

from pyspark.sql import DataFrame, SparkSession

from slatecraft.plans.inference import load_for_inference
from slatecraft.sources import files
from slatecraft.sources.tables import read_table, table_path
from slatecraft.streaming.activity import DailyStatsStream, UserHistoriesStream
from slatecraft.streaming.job import FILES_PER_BATCH, StreamJob
from slatecraft.streaming.labels import (
    ItemCtrStream,
    LabelledListsStream,
    UserItemLabelsStream,
)
from slatecraft.streaming.scoring import ScoreRequestsStream

_EVENT_JOBS = {"daily_stats": DailyStatsStream, "user_histories": UserHistoriesStream}
_EVENT_AND_SLATE_JOBS = {
    "labelled_lists": LabelledListsStream,
    "user_item_labels": UserItemLabelsStream,
    "item_ctr": ItemCtrStream,
}
_JOBS = {**_EVENT_JOBS, **_EVENT_AND_SLATE_JOBS, "score_requests": ScoreRequestsStream}


def stream_events(
    spark: SparkSession,
    result: str,
    logs_dir: str,
    output_dir: str,
    every: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> StreamJob:
    """Incrementally update a result table as new interaction files arrive.

    `result` is daily_stats, user_histories, labelled_lists, user_item_labels or item_ctr. If
    `every` sets a trigger interval, such as '5 minutes', the job runs until stopped. Otherwise it
    exits after processing the available files.
    """
    if result in _EVENT_JOBS:
        job = _EVENT_JOBS[result](spark, output_dir)
    elif result in _EVENT_AND_SLATE_JOBS:
        impressions = read_table(spark, logs_dir, "impressions")
        job = _EVENT_AND_SLATE_JOBS[result](spark, output_dir, impressions)
    else:
        raise ValueError(
            f"{result!r} is none of {[*_EVENT_JOBS, *_EVENT_AND_SLATE_JOBS]}"
        )
    _register_output_dir(spark, output_dir, result)
    job.start(
        table_path(logs_dir, job.source), every, files_per_batch
    ).awaitTermination()
    return job


def stream_requests(
    spark: SparkSession,
    requests_dir: str,
    model_dir: str,
    output_dir: str,
    variant: str | None = None,
    datasets_dir: str | None = None,
    every: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> ScoreRequestsStream:
    """Score new score_requests files as they arrive, and quarantine invalid requests.

    If `every` sets a trigger interval, the job runs until stopped. Otherwise it exits after
    processing the available files.
    """
    model = load_for_inference(spark, model_dir, variant, datasets_dir)
    job = ScoreRequestsStream(spark, output_dir, model)
    _register_output_dir(spark, output_dir, "score_requests")
    job.start(
        table_path(requests_dir, job.source), every, files_per_batch
    ).awaitTermination()
    return job


def read_stream_result(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the current result of a running or stopped streaming job from its output directory.

    Use this rather than a plain Parquet reader, which would return duplicate keys across batches.
    """
    result = files.read_json(spark, f"{output_dir}/stream.json")["result"]
    return _JOBS[result](spark, output_dir).result()


def _register_output_dir(spark: SparkSession, output_dir: str, result: str) -> None:
    """Record which result `output_dir` stores. Fails if it is registered to a different result."""
    path = f"{output_dir}/stream.json"
    if not files.exists(spark, path):
        files.write_json(spark, path, {"result": result})
    elif (existing_result := files.read_json(spark, path)["result"]) != result:
        raise ValueError(f"{output_dir} holds {existing_result}, not {result}")
