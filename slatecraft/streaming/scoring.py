"""Streaming inference for score requests, without a model server."""

from pyspark.sql import DataFrame, SparkSession

from slatecraft.models import requests
from slatecraft.models.model import Model
from slatecraft.sources.scratch import ScratchTable
from slatecraft.streaming.job import StreamJob


class ScoreRequestsStream(StreamJob):
    """Scores all valid requests, deduplicated by `request_id`.

    A model is not required to read the results.
    """

    source = "score_requests"
    once_per = ("request_id",)

    def __init__(self, spark: SparkSession, folder: str, model: Model | None = None):
        super().__init__(spark, folder)
        self._model = model
        self._predictions = self.table("predictions", requests.PREDICTION_SCHEMA)
        self._rejected = self.table("rejected", requests.REJECTED_SCHEMA)

    def select(self, stream: DataFrame) -> DataFrame:
        return stream.select("request_id", "body")

    def store(self, batch: DataFrame, batch_id: int) -> None:
        with ScratchTable(requests.parse_requests(batch)) as parsed:
            self._predictions.upsert(
                requests.predictions(parsed, self._model), batch_id
            )
            self._rejected.upsert(requests.get_rejected_requests(parsed), batch_id)

    def result(self) -> DataFrame:
        return self._predictions.read()

    def rejected(self) -> DataFrame:
        """Return the requests rejected so far, including their bodies."""
        return self._rejected.read()
