import datetime as dt
from dataclasses import replace
from functools import wraps

import pytest

from slatecraft import cli
from slatecraft.datasets.preparation import PreparationSettings
from slatecraft.datasets.store import read_datasets
from slatecraft.models.settings import PAIRWISE_SETTINGS, default_settings


def run_cli(spark, command):
    return cli.run_job(spark, cli.build_parser().parse_args(command.split()))


@pytest.mark.parametrize("job", cli.JOBS)
def test_every_job_prints_help(capsys, job):
    with pytest.raises(SystemExit, match="0"):
        cli.main([job, "--help"])
    assert "output_dir" in capsys.readouterr().out


def test_options_are_parsed_into_settings(monkeypatch):
    stub_job = wraps(cli.JOBS["run-all"])(lambda _spark, **kwargs: kwargs)
    monkeypatch.setitem(cli.JOBS, "run-all", stub_job)
    command = "run-all in out --split-date 2019/04/02 --variant mf_history --max-epochs 3 --k 5"
    assert run_cli(None, command) == {
        "logs_dir": "in",
        "output_dir": "out",
        "preparation": PreparationSettings(split_date=dt.date(2019, 4, 2)),
        "training": default_settings("mf_history", max_epochs=3),
        "k": 5,
    }


def test_job_reads_upstream_job_output(spark, small_dir, tmp_path):
    run_cli(spark, f"ingest {small_dir} {tmp_path}/raw")
    run_cli(spark, f"process {tmp_path}/raw {tmp_path}/datasets --history-size 3")
    assert (
        len(
            read_datasets(spark, f"{tmp_path}/datasets").validation.first().user_history
        )
        == 3
    )


@pytest.mark.parametrize(
    ("line", "name", "expected"),
    [
        ('tune in out --grid {"dropout":[0,0.2]}', "grid", {"dropout": [0, 0.2]}),
        (
            "search-further in model out --weight-decays 0 0.5",
            "weight_decays",
            [0, 0.5],
        ),
        (
            "import out --events csv:s3a://bucket/a",
            "events",
            [("csv", "s3a://bucket/a")],
        ),
        (
            "train-pairwise in out --seed 4",
            "settings",
            replace(PAIRWISE_SETTINGS, seed=4),
        ),
    ],
)
def test_parses_search_spaces_source_paths_and_job_defaults(
    monkeypatch, line, name, expected
):
    job = line.split()[0]
    monkeypatch.setitem(
        cli.JOBS, job, wraps(cli.JOBS[job])(lambda _spark, **kwargs: kwargs)
    )
    assert run_cli(None, line)[name] == expected
