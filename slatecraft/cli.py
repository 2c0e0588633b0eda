"""Run a job from the command line. Prints where its results were published."""

import argparse
import datetime as dt
import inspect
import json
import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import fields, replace

from pyspark.sql import SparkSession

from slatecraft.datasets.preparation import PreparationSettings
from slatecraft.functions.time import parse_day
from slatecraft.models.als import AlsSettings
from slatecraft.models.settings import TrainingSettings, Variant, default_settings
from slatecraft.plans import data, inference, reports, streams, training, workflow
from slatecraft.session import build_session
from slatecraft.sources.importing import LogFolder

JOBS: dict[str, Callable] = {
    "ingest": data.ingest,
    "import": data.import_logs,
    "describe": data.describe,
    "explore": reports.explore,
    "process": data.process,
    "pointwise": data.build_pointwise,
    "pairwise": data.build_pairwise,
    "from-csv": data.build_from_csv,
    "baselines": reports.evaluate_baselines,
    "train": training.train,
    "train-als": training.train_als,
    "train-pairwise": training.train_pairwise,
    "tune": training.tune,
    "compare": training.compare,
    "fine-tune": training.fine_tune,
    "search-further": training.search_further_training,
    "add-newcomers": training.add_newcomers,
    "co-views": inference.recommend_by_co_views,
    "recommend": inference.recommend,
    "answer": inference.answer_requests,
    "run-all": workflow.run_all,
    "stream-events": streams.stream_events,
    "stream-requests": streams.stream_requests,
}

# Parameters of these types are expanded into one CLI option per dataclass field.
_SETTINGS = (PreparationSettings, AlsSettings, TrainingSettings)

_OPTION_TYPES: dict[object, dict] = {
    bool: {"action": "store_true"},
    int: {"type": int},
    int | None: {"type": int},
    float: {"type": float},
    str | None: {},
    Variant: {"choices": [variant.value for variant in Variant]},
    dt.date: {"type": parse_day, "metavar": "YYYY/MM/DD"},
    Sequence[float]: {"type": float, "nargs": "+"},
    Sequence[LogFolder]: {
        "type": LogFolder.parse,
        "nargs": "+",
        "metavar": "FORMAT:FOLDER",
    },
    Mapping[str, Sequence[float]]: {
        "type": json.loads,
        "metavar": "JSON",
        "help": 'the values to try for each setting, such as {"dropout": [0, 0.2]}',
    },
}


def _get_job_parameters(job: Callable) -> list[inspect.Parameter]:
    return [
        p for name, p in inspect.signature(job).parameters.items() if name != "spark"
    ]


def _format_flag(name: str) -> str:
    return f"--{name.replace('_', '-')}"


def _override_settings(settings, args: Mapping[str, object]):
    """Apply CLI overrides to a job's settings. A different variant starts from its own defaults."""
    overrides = {
        field.name: args[field.name] for field in fields(settings) if field.name in args
    }
    if (variant := overrides.pop("variant", None)) and variant != settings.variant:
        settings = default_settings(variant)
    return replace(settings, **overrides)


def build_parser() -> argparse.ArgumentParser:
    """Build one subcommand per job, with required parameters as positionals and others as flags."""
    parser = argparse.ArgumentParser(prog="slatecraft", description=__doc__)
    commands = parser.add_subparsers(dest="job", required=True, metavar="job")
    for name, job in JOBS.items():
        doc = inspect.getdoc(job)
        command = commands.add_parser(
            name,
            help=doc.splitlines()[0],
            description=doc,
            argument_default=argparse.SUPPRESS,
        )
        for parameter in _get_job_parameters(job):
            param_type = parameter.annotation
            if parameter.default is parameter.empty:
                command.add_argument(parameter.name)
            elif param_type in _SETTINGS:
                group = command.add_argument_group(
                    parameter.name, inspect.getdoc(param_type)
                )
                for field in fields(param_type):
                    group.add_argument(
                        _format_flag(field.name), **_OPTION_TYPES[field.type]
                    )
            elif param_type in _OPTION_TYPES:
                command.add_argument(
                    _format_flag(parameter.name), **_OPTION_TYPES[param_type]
                )
    return parser


def run_job(spark: SparkSession, options: argparse.Namespace) -> object:
    """Run the selected job with the parsed options and return its result."""
    args, job = vars(options), JOBS[options.job]
    job_kwargs = {}
    for parameter in _get_job_parameters(job):
        if parameter.annotation in _SETTINGS:
            job_kwargs[parameter.name] = _override_settings(parameter.default, args)
        elif parameter.name in args:
            job_kwargs[parameter.name] = args[parameter.name]
    return job(spark, **job_kwargs)


def main(argv: Sequence[str] | None = None) -> None:
    options = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("slatecraft").setLevel(logging.INFO)
    with build_session() as spark:
        print(run_job(spark, options))


if __name__ == "__main__":
    main()
