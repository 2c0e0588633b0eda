"""From the raw logs to top-10 lists in one call that can be stopped and run again."""

import hashlib
import logging
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import SparkSession

from slatecraft.datasets.preparation import PreparationSettings
from slatecraft.models.recommend import LIST_LENGTH
from slatecraft.models.settings import TrainingSettings, Variant, default_settings
from slatecraft.plans.data import process
from slatecraft.plans.inference import recommend
from slatecraft.plans.reports import evaluate_baselines
from slatecraft.plans.training import train
from slatecraft.session import run_concurrently
from slatecraft.sources import files, versions
from slatecraft.sources.tables import RawLogs, table_path

log = logging.getLogger(__name__)


class Outputs(NamedTuple):
    """Where each step published its results."""

    datasets: str
    baselines: str
    model: str
    recommendations: str


def run_all(
    spark: SparkSession,
    logs_dir: str,
    output_dir: str,
    preparation: PreparationSettings = PreparationSettings(),
    training: TrainingSettings = default_settings(Variant.MLP),
    k: int = LIST_LENGTH,
) -> Outputs:
    """Prepare the data, evaluate the baselines, train a model and recommend with it.

    A step's folder is named after a digest of its arguments, which include the folders of the
    steps that it reads. So a step that finished with the same input and settings is skipped, and
    a change reruns just the steps that it reaches.
    """

    def step(job: Callable[..., str], *input_state: str, **arguments) -> str:
        digest = hashlib.sha256(repr((input_state, arguments)).encode()).hexdigest()[
            :16
        ]
        folder = f"{output_dir}/{job.__name__}/{digest}"
        if finished := versions.find_current_version(spark, folder):
            log.info("%s is up to date in %s", job.__name__, finished)
            return finished
        return job(spark, output_dir=folder, **arguments)

    logs = [
        files.compute_listing_digest(spark, table_path(logs_dir, name))
        for name in RawLogs._fields
    ]
    datasets = step(process, *logs, logs_dir=logs_dir, settings=preparation)
    on_datasets = [
        lambda: step(evaluate_baselines, datasets_dir=datasets),
        lambda: step(train, datasets_dir=datasets, settings=training),
    ]
    baselines, model = run_concurrently(spark, on_datasets)
    lists = step(recommend, model_dir=model, datasets_dir=datasets, k=k)
    return Outputs(datasets, baselines, model, lists)
