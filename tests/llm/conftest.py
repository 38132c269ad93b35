import pytest

from tests.helpers import sample_dir


@pytest.fixture(scope="session")
def corpus_dir() -> str:
    return sample_dir("sf0.01")
