import pytest

from tests.llm.corpora import EDGE_CASE_TEXTS, write_corpus, read_stored_rows


@pytest.fixture(scope="session")
def corpus(small_dir) -> list[tuple]:
    """Return realistic documents followed by edge-case documents."""
    return read_stored_rows(small_dir) + list(enumerate(EDGE_CASE_TEXTS, 1_000_000))


@pytest.fixture(scope="session")
def corpus_dir(corpus, small_dir, tmp_path_factory) -> str:
    labels = read_stored_rows(small_dir, "labels", 3)
    benchmark = read_stored_rows(small_dir, "benchmark")
    return write_corpus(tmp_path_factory.mktemp("corpus"), corpus, labels, benchmark)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_corpus(tmp_path_factory.mktemp("no_corpus"), [])
