import os
from pathlib import Path

import pytest

from tests.llm.support import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_BENCHMARK,
    EDGE_CASE_DOCUMENTS,
    EDGE_CASE_LABELS,
    EDGE_CASE_PAGES,
    write_corpus,
)


@pytest.fixture(autouse=True)
def few_partitions(configure):
    configure("spark.sql.shuffle.partitions", 3)


@pytest.fixture(scope="session")
def corpus_dir():
    """Return the data directory for about a thousand documents, with their labels, benchmark and pages."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd_corpus_dir(tmp_path_factory):
    """Write a corpus with nulls in every column, empty and very long texts, duplicate rows and IDs, and column name collisions."""
    tables = {
        "documents": EDGE_CASE_DOCUMENTS,
        "labels": EDGE_CASE_LABELS,
        "benchmark": EDGE_CASE_BENCHMARK,
        "pages": EDGE_CASE_PAGES,
    }
    return write_corpus(
        tmp_path_factory.mktemp("odd-corpus"), CONFLICTING_COLUMNS, **tables
    )


@pytest.fixture(scope="session")
def empty_corpus_dir(tmp_path_factory):
    return write_corpus(tmp_path_factory.mktemp("empty-corpus"))


@pytest.fixture(params=["corpus_dir", "odd_corpus_dir", "empty_corpus_dir"])
def any_corpus_dir(request):
    return request.getfixturevalue(request.param)
