"""Corpus fixtures for testing the text operators against brute-force implementations."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.llm.corpora import Corpus, odd_corpus
from tests.support import LARGE_DATA_CONF, get_sample_folder, settings


def pytest_configure(config):
    config.addinivalue_line(
        "markers", "query(job): the corpus job whose rows the test checks"
    )


@pytest.fixture(scope="session")
def odd(tmp_path_factory):
    """Return a small corpus of edge cases."""
    return odd_corpus(tmp_path_factory.mktemp("odd_corpus"))


@pytest.fixture(scope="session", params=["sample", "odd", "empty"])
def corpus(request, odd, tmp_path_factory):
    """Return a corpus, parametrized over the sample, edge-case and empty datasets."""
    if request.param == "empty":
        return Corpus.write(tmp_path_factory.mktemp("empty_corpus"), [], [])
    return odd if request.param == "odd" else Corpus.read(get_sample_folder("sf0.001"))


@pytest.fixture(scope="session")
def corpus_results(request, spark, corpus, odd):
    """Run the selected tests' jobs on a corpus and return futures by job. Jobs mostly wait, so run them concurrently."""
    jobs = dict.fromkeys(
        marker.kwargs["job"]
        for test in request.session.items
        for marker in test.iter_markers("query")
    )

    def run_job(job):
        return job(spark, corpus.folder).toArrow()

    with settings(spark, LARGE_DATA_CONF if corpus is odd else {}), ThreadPoolExecutor(
        4
    ) as pool:
        return {job: pool.submit(run_job, job) for job in jobs}


@pytest.fixture
def rows(request, corpus_results):
    """Return the output of the job in the test's ``query`` marker as an Arrow table."""
    return corpus_results[
        request.node.get_closest_marker("query").kwargs["job"]
    ].result()
