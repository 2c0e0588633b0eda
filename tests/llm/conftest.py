import pytest

from tests.llm import made_up


@pytest.fixture(scope="session")
def odd_corpus(tmp_path_factory):
    return made_up.write_corpus(tmp_path_factory.mktemp("odd_corpus"))


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory):
    return made_up.write_corpus(tmp_path_factory.mktemp("empty_corpus"), empty=True)
