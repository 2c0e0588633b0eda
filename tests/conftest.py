import os

import pytest

from slatecraft.session import build_session
from tests import made_up

# Force cluster-scale query plans on small data: no broadcast joins or partition coalescing.
CLUSTER_PLAN_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "4",
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        # Use a zone with daylight saving to expose results that depend on the session time zone.
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def configure(spark):
    """Override session settings for the duration of a test."""
    original_settings = {}

    def override_settings(settings):
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield override_settings
    for key, value in original_settings.items():
        spark.conf.set(key, value)


@pytest.fixture
def like_a_cluster(configure):
    configure(CLUSTER_PLAN_SETTINGS)


@pytest.fixture
def hot_above(monkeypatch):
    """Lower the hot-key row threshold and simulate a cluster with many tasks."""

    def set_threshold(n_rows):
        monkeypatch.setattr("slatecraft.operators.skew.MIN_ROWS_PER_TASK", n_rows)
        monkeypatch.setattr("slatecraft.operators.skew._n_tasks", lambda _: 24)

    return set_threshold


def sample_folder(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(f"set TEST_DATA_DIR to the folder that holds {name}", pytrace=False)
    return f"{os.environ['TEST_DATA_DIR']}/{name}"


@pytest.fixture(scope="session")
def small_dir():
    return sample_folder("sf0.001")


@pytest.fixture(scope="session")
def sample_dir():
    return sample_folder("sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return made_up.write_tables(
        tmp_path_factory.mktemp("odd"), made_up.generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    """Return a directory with empty log tables and populated model tables."""
    model_tables = ("user_factors", "item_factors", "mlp_weights")
    tables = {
        name: rows if name in model_tables else []
        for name, rows in made_up.generate_edge_case_tables().items()
    }
    return made_up.write_tables(tmp_path_factory.mktemp("empty"), tables)
