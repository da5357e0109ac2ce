"""Small corpus fixtures for the corpus operator tests."""

from pathlib import Path

import pytest

from tests.llm.corpus import odd_corpus, write_corpus


@pytest.fixture(scope="session")
def odd_corpus_dir(spark, tmp_path_factory: pytest.TempPathFactory) -> Path:
    return write_corpus(tmp_path_factory.mktemp("odd-corpus"), **odd_corpus())


@pytest.fixture(scope="session")
def empty_corpus_dir(spark, tmp_path_factory: pytest.TempPathFactory) -> Path:
    return write_corpus(tmp_path_factory.mktemp("empty-corpus"))


@pytest.fixture(params=["sample", "odd"])
def corpus_dir(request, data_dir: Path, odd_corpus_dir: Path) -> Path:
    return data_dir / "sf0.01" if request.param == "sample" else odd_corpus_dir
