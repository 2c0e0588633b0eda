from pathlib import Path

import pyarrow as pa
import pytest

from slatecraft.datasets.preparation import PreparationSettings
from slatecraft.models.settings import default_settings
from slatecraft.plans.workflow import run_all
from slatecraft.queries.preparation_sql import ID_MAPPERS
from tests import made_up

FAST_TRAINING_SETTINGS = default_settings("mf", max_epochs=1, width=4)


def changed(before, after):
    return [step for step, old, new in zip(before._fields, before, after) if old != new]


def test_reruns_only_incomplete_or_invalidated_steps(spark, tmp_path, monkeypatch):
    logs_dir = made_up.write_tables(
        tmp_path / "logs", made_up.generate_edge_case_tables()
    )
    work_dir = tmp_path / "work"

    def run(**overrides):
        return run_all(
            spark,
            logs_dir,
            str(work_dir),
            **{"training": FAST_TRAINING_SETTINGS, **overrides}
        )

    def interrupt(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr("slatecraft.plans.inference.side_by_side", interrupt)
        run()
    initial_versions = run()
    assert [Path(version).name for version in initial_versions] == ["v000001"] * 3 + [
        "v000002"
    ]

    written_paths = set(work_dir.rglob("*"))
    assert run() == initial_versions and set(work_dir.rglob("*")) == written_paths
    assert changed(initial_versions, run(k=3)) == ["recommendations"]
    history_settings = default_settings("mf_history", max_epochs=1, width=4)
    assert changed(initial_versions, run(training=history_settings)) == [
        "model",
        "recommendations",
    ]
    assert (
        len(
            changed(initial_versions, run(preparation=PreparationSettings(list_size=6)))
        )
        == 4
    )
    late_file = Path(logs_dir, "interactions.parquet", "late.parquet")
    made_up.write_file(late_file, "interactions", [made_up.event(0, 1, 1)])
    assert len(changed(initial_versions, run())) == 4
