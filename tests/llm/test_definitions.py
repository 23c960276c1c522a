"""Check that corpus jobs with exact results match their reference SQL definitions."""

import pytest

from punchloom.definitions import has_definition
from punchloom.llm import jobs
from tests.llm.corpus import EDGE_CASE_DOCS, read_stored_rows, write_corpus
from tests.support import assert_matches_definition

EXACT_JOBS = {job.__name__: job for job in jobs.JOBS if has_definition(job.__name__)}


@pytest.fixture(scope="module")
def data_dir(sample_dir, tmp_path_factory) -> str:
    """Write the sample corpus with edge cases added to its documents, pages and benchmark."""
    benchmark_texts = [
        text for (text,) in read_stored_rows(sample_dir, "benchmark", "text")
    ]
    edge_case_pages = [(page_id, None, html) for page_id, html in EDGE_CASE_DOCS]
    return write_corpus(
        tmp_path_factory.mktemp("corpus"),
        documents=read_stored_rows(sample_dir, "documents", "doc_id", "text", "source")
        + EDGE_CASE_DOCS,
        pages=read_stored_rows(sample_dir, "pages", "page_id", "url", "html")
        + edge_case_pages,
        benchmark=list(
            enumerate(
                [
                    *benchmark_texts,
                    benchmark_texts[0],
                    None,
                    "?",
                    "Delivered, twice",
                    "É",
                ]
            )
        ),
    )


@pytest.mark.together
@pytest.mark.parametrize("name", EXACT_JOBS)
def test_job_matches_sql_definition(spark, data_dir, name):
    assert_matches_definition(EXACT_JOBS[name](spark, data_dir), name, data_dir)
