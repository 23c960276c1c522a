import zlib

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from punchloom.llm import jobs
from punchloom.sources.workspace import run_stage
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    documents,
    prose,
    read_stored_rows,
    write_corpus,
)
from tests.support import assert_same_rows, collect_tuples


@pytest.fixture(scope="module")
def empty_dir(tmp_path_factory) -> str:
    return write_corpus(tmp_path_factory.mktemp("empty"))


@pytest.mark.together
@pytest.mark.parametrize(
    "job", [*jobs.JOBS, corpus_pipeline.run], ids=lambda job: job.__name__
)
def test_empty_input_returns_no_rows(spark, empty_dir, job):
    assert job(spark, empty_dir).collect() == []


def test_removes_toxic_duplicate_and_contaminated_documents(spark, tmp_path):
    clean = [(n, prose(100, n)) for n in range(40)] + [(40, prose(50_000, "long"))]
    # The abusive text is synthetic test data.
    toxic = [(n, f"{prose(100, n)} you stupid moron") for n in range(100, 110)]
    duplicates = [(200, clean[0][1].replace(" ", "\n")), (201, f"{clean[1][1]} again")]
    benchmark_text = prose(20, "item")
    data_dir = write_corpus(
        tmp_path,
        documents=[
            *clean,
            *toxic,
            *duplicates,
            (202, f"{prose(80, 202)} {benchmark_text}"),
            *EDGE_CASE_DOCS,
        ],
        labels=[(0, 1, 0), (1, None, None), (100, 1, 1)],
        benchmark=[(1, benchmark_text)],
    )

    mixed_rows = corpus_pipeline.run(spark, data_dir).collect()

    # With a single source, every retained document appears once or twice.
    first_copies = [row[:2] for row in mixed_rows if row.copy_number == 1]
    expected = [*clean, EDGE_CASE_DOCS[0], *EDGE_CASE_DOCS[2:4], *EDGE_CASE_DOCS[5:8]]
    assert sorted(first_copies, key=str) == sorted(expected, key=str)
    assert {row.copy_number for row in mixed_rows} == {1, 2}


def test_conflicting_columns_pass_through_every_stage(spark, empty_dir):
    extra_cols = (
        "target",
        "rate",
        "copies",
        "tile",
        "host",
        "words",
        "token",
        "sieve_passed",
    )
    rows = [
        (1, prose(100, 1)),
        (2, prose(100, 1)),
        (3, f"{prose(100, 1)} again"),
        (4, prose(9, 4)),
    ]
    docs = input_df = documents(spark, rows).select(
        "*", *(F.lit(name).alias(name) for name in extra_cols)
    )
    for _, stage in corpus_pipeline.STAGES:
        assert docs.columns == input_df.columns
        docs = run_stage(stage, spark, docs, empty_dir)
    first_copies = docs.filter("copy_number = 1").drop("copy_number")
    assert_same_rows(
        collect_tuples(first_copies),
        collect_tuples(input_df.filter("doc_id IN (1, 4)")),
    )


@pytest.mark.together
@pytest.mark.parametrize(
    ("job", "fold", "folds"),
    [(jobs.toxicity_scores, 2, 4), (jobs.quality_scores, 0, 5)],
)
def test_held_out_labels_do_not_leak_into_scores(
    spark, sample_dir, tmp_path_factory, job, fold, folds
):
    labels = [
        (
            n,
            *(
                1 - label if zlib.crc32(b"%d" % n) % folds == fold else label
                for label in doc_labels
            ),
        )
        for n, *doc_labels in read_stored_rows(
            sample_dir, "labels", "doc_id", "quality", "toxic"
        )
    ]
    texts = read_stored_rows(sample_dir, "documents", "doc_id", "text")
    flipped_dir = write_corpus(
        tmp_path_factory.mktemp("flipped"), documents=texts, labels=labels
    )
    before, after = (
        job(spark, path).select("doc_id", "score") for path in (sample_dir, flipped_dir)
    )
    assert dict(collect_tuples(after)) == pytest.approx(dict(collect_tuples(before)))
