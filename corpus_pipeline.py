"""Build a training mix from raw documents: filter, deduplicate, decontaminate and mix.

Each stage takes a Spark session, the previous stage's output and the table directory. All but the
last only filter rows, leaving the schema and values unchanged. Each stage's output is checkpointed
to shared storage before the next stage reads it, so losing an executor recomputes at most one
stage's tasks.

Null and empty texts are never flagged as toxic, near duplicates or contaminated, but they count as
exact duplicates of each other, so one is kept. Duplicate rows are reduced to one. Null ids sort
last, and a null source is treated as a separate source. Extra columns pass through, except for
``copy_number``, which the last stage overwrites. Texts are never truncated. Empty input produces
empty output.
"""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from punchloom.llm.decontamination import drop_contaminated
from punchloom.llm.exact_dedup import drop_exact_duplicates
from punchloom.llm.jaccard_join import JaccardJoin
from punchloom.llm.jobs import THRESHOLD, TRAINING_MIX, read_table, toxicity_model
from punchloom.llm.mixing import mix_sources
from punchloom.llm.toxicity import drop_toxic
from punchloom.sources.workspace import run_stage

_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


@contextmanager
def _limit_arrow_batch_size(spark: SparkSession) -> Iterator[None]:
    """Temporarily cap the size of Arrow batches sent to Python, as they use off-heap memory."""
    previous_limit = spark.conf.get(_BATCH_BYTES, None)
    spark.conf.set(_BATCH_BYTES, "2MB")
    try:
        yield
    finally:
        if previous_limit is None:
            spark.conf.unset(_BATCH_BYTES)
        else:
            spark.conf.set(_BATCH_BYTES, previous_limit)


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a classifier trained on the documents and labels in ``sf_dir``."""
    with _limit_arrow_batch_size(spark):
        return drop_toxic(docs, toxicity_model(spark, sf_dir), THRESHOLD)


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate on whitespace-normalized text, keeping the lowest id."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest id per cluster linked by 80% Jaccard similarity on five-word shingles."""
    with _limit_arrow_batch_size(spark):
        return JaccardJoin(docs).deduplicated()


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents containing a word 10-gram from a benchmark item, or an entire shorter item."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample and downsample documents to the target source weights, numbering the copies."""
    return mix_sources(docs, **TRAINING_MIX)


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_exact_copies),
    ("jaccard_join", remove_near_copies),
    ("decontamination", remove_benchmark_leaks),
    ("source_mix", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = run_stage(stage, spark, docs, sf_dir)
    return docs
