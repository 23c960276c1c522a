"""Jobs that run the corpus operators on a directory of Parquet tables, with production settings.

The tables are ``documents`` (doc_id, text, source), ``labels`` (doc_id, quality, toxic),
``benchmark`` (item_id, text) and ``pages`` (page_id, url, html).
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from punchloom.functions.columns import named
from punchloom.llm.decontamination import find_contamination
from punchloom.llm.exact_dedup import exact_duplicates
from punchloom.llm.fill_in_middle import fill_in_middle, restore_original_text
from punchloom.llm.html_extraction import extract_main_text
from punchloom.llm.jaccard_join import JaccardJoin
from punchloom.llm.line_dedup import dedup_lines
from punchloom.llm.mixing import cyclic_weights, plan_mix, word_count
from punchloom.llm.quality import train_quality_model
from punchloom.llm.ranked_search import ranked_search
from punchloom.llm.secret_scan import PATTERN_KINDS, find_secrets
from punchloom.llm.shingles import Similarity
from punchloom.llm.token_counts import count_tokens
from punchloom.llm.toxicity import ToxicityModel, train_toxicity_model
from punchloom.llm.training import in_fold
from punchloom.llm.vocabularies import Vocabulary
from punchloom.llm.warc import (
    PAGE_ID_FIELD,
    quarantine_gaps,
    scan_archives,
    write_archives,
)
from punchloom.operators.skew import join_summary
from punchloom.sources.tables import parquet_path
from punchloom.sources.workspace import materialize, new_checkpoint_path

# Source weights cycle through 5, 2, 1. The budget is 1.5x the corpus, at most two epochs per source.
TRAINING_MIX = {
    "weighting": cyclic_weights((5, 2, 1)),
    "total_ratio": 1.5,
    "max_repeats": 2,
    "draws": 32,
}
# Minimum score at which a classifier predicts label 1.
THRESHOLD = 0.3
# The fold held out from each classifier's training labels, as (fold index, number of folds).
_TOXICITY_FOLD, _QUALITY_FOLD = (2, 4), (0, 5)


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(parquet_path(data_dir, table))


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the one retained among its exact duplicates, ignoring whitespace."""
    decisions = exact_duplicates(read_table(spark, data_dir, "documents"))
    return decisions.withColumn("text_sha256", F.lower(F.hex("digest"))).drop("digest")


def decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's contaminated words and matching benchmark items by 10-gram overlap."""
    documents, benchmark = (
        read_table(spark, data_dir, t) for t in ("documents", "benchmark")
    )
    item_ids_csv = "array_join(sort_array(CAST(item_ids AS array<string>)), ',')"
    return find_contamination(documents, benchmark).select(
        *("doc_id", "n_words", "n_hit"),
        *named(
            n_items="bigint(size(item_ids))",
            items_sha256=f"sha2({item_ids_csv}, 256)",
            contaminated="n_hit > 0",
        ),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the word count each document contributes to the training mix and its source's target."""
    documents = read_table(spark, data_dir, "documents")
    sizes = materialize(
        documents.select("doc_id", "source", word_count("text").alias("words"))
    )
    return plan_mix(sizes, size=F.col("words"), **TRAINING_MIX).select(
        "doc_id",
        "size",
        "source_size",
        "target",
        *named(taken="size * copies"),
        "source",
        "copies",
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that duplicate an earlier line in the corpus, exactly or within two edits."""
    cleaned = dedup_lines(read_table(spark, data_dir, "documents"))
    return cleaned.withColumn("n_removed", F.size("removed_lines"))


def jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at 85% Jaccard similarity of four-word shingles."""
    similarity = Similarity(shingle_words=4, min_percent=85)
    return JaccardJoin(read_table(spark, data_dir, "documents"), similarity).groups()


def toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train the toxicity classifier on all documents and the labels outside the held-out fold."""
    labels = read_table(spark, data_dir, "labels").filter(
        ~in_fold("doc_id", *_TOXICITY_FOLD)
    )
    return train_toxicity_model(read_table(spark, data_dir, "documents"), labels)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's probability of being toxic, holding out a quarter of the labels."""
    score = toxicity_model(spark, data_dir).score("text")
    return _predictions(read_table(spark, data_dir, "documents"), score, _TOXICITY_FOLD)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's probability of being high quality, holding out a fifth of the labels."""
    documents = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels").filter(
        ~in_fold("doc_id", *_QUALITY_FOLD)
    )
    score = train_quality_model(documents, labels).score("text")
    return _predictions(documents, score, _QUALITY_FOLD)


def _predictions(
    documents: DataFrame, score: Column, fold: tuple[int, int]
) -> DataFrame:
    held_out = in_fold("doc_id", *fold)
    scored = documents.select(
        "doc_id", held_out.alias("held_out"), score.alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))


def html_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    extracted = extract_main_text(read_table(spark, data_dir, "pages"))
    return extracted.select(
        "page_id", "url", "text", *named(n_chars="bigint(length(text))")
    )


def warc_round_trip(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Write the pages to WARC files under ``store``, read them back and return each page's record.

    Raises ``OSError`` if the counts differ; ``<store>/gaps`` lists the corrupt byte ranges.
    """
    store = store or new_checkpoint_path(spark, "warc")
    pages = read_table(spark, data_dir, "pages")
    write_archives(pages, f"{store}/archives")
    scanned = scan_archives(spark, f"{store}/archives")
    scanned = scanned.withColumn(
        "page_id", F.col("headers")[PAGE_ID_FIELD].cast("long")
    )
    records = quarantine_gaps(
        materialize(scanned.drop("headers", "payload")), f"{store}/gaps"
    )
    if (num_read := records.count()) != (num_written := pages.count()):
        raise OSError(
            f"{num_read} of {num_written} pages were read back; see {store}/gaps"
        )
    responses = records.filter("record_type = 'response'").select(
        *named(
            refers_to="record_id",
            response_page="page_id",
            response_bytes="payload_bytes",
        )
    )
    # Point response records at themselves so the join key is never null.
    records = records.withColumn("refers_to", F.coalesce("refers_to", "record_id"))
    return join_summary(records, responses.distinct(), ["refers_to"], "left").select(
        "page_id",
        *named(payload_bytes="response_bytes"),
        *("payload_digest", "record_type"),
        *named(refers_to="if(record_type = 'revisit', response_page, NULL)"),
    )


def token_counts(
    spark: SparkSession,
    data_dir: str,
    tokenizer: str = "byte_bpe_50k.tiktoken",
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Return each document's token count and the distribution of tokens across its lines."""
    vocabulary = Vocabulary.load(tokenizer, tokenizer_dir)
    counted = count_tokens(read_table(spark, data_dir, "documents"), vocabulary)
    return counted.select("doc_id", "token_counts.*")


def infilling_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fill-in-the-middle split, with hashes of the output and restored text."""
    examples = fill_in_middle(read_table(spark, data_dir, "documents"))
    return examples.select("doc_id", "example.*").select(
        *("doc_id", *named(n="units"), "form", "prefix_chars", "middle_chars"),
        F.sha2("text", 256).alias("output_sha256"),
        F.sha2(restore_original_text("text", "form"), 256).alias("restored_sha256"),
    )


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the spans of likely secrets and of confirmed keys and tokens in each document."""

    def format_spans(spans: str) -> str:
        return f"array_join(transform({spans}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"

    counts = {
        f"n_{kind}": f"bigint(size(filter(secrets, s -> s.kind = '{kind}')))"
        for kind in PATTERN_KINDS
    }
    return find_secrets(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *named(
            **counts,
            base_sha256=f"sha2({format_spans('filter(secrets, s -> NOT s.confirmed)')}, 256)",
            spans=format_spans("secrets"),
            n_confirmed="bigint(size(filter(secrets, s -> s.confirmed)))",
        ),
    )


def benchmark_search(spark: SparkSession, data_dir: str, top: int = 50) -> DataFrame:
    """Return the top documents for each benchmark item, ranked by BM25."""
    documents, benchmark = (
        read_table(spark, data_dir, t) for t in ("documents", "benchmark")
    )
    return ranked_search(documents, benchmark, top)


JOBS = (
    html_extraction,
    warc_round_trip,
    toxicity_scores,
    quality_scores,
    exact_dedup,
    jaccard_join,
    line_dedup,
    secret_scan,
    decontamination,
    benchmark_search,
    token_counts,
    source_mix,
    infilling_examples,
)
