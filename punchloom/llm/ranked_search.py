"""Rank a corpus against a set of queries with BM25, scoring identical bags of words only once.

A document's score depends only on its query term frequencies and its length, so:

1. Each text is read once and reduced to a *bag* of term counts over the query vocabulary.
2. Corpus statistics are aggregated from the bags of all documents.
3. Documents with the same bag and length factor form an equivalence class. They are grouped by a
   hash and, to rule out collisions, by the bag itself. Members tie on every query, so only the
   ``top`` lowest ids in a class can be returned. Each task keeps only those before the shuffle.
4. Each class is scored once, and each task emits only its top classes per query.
5. Those classes are exploded into members by ascending id and ranked across all tasks.

No text is shuffled and no posting lists are joined. Queries are broadcast in blocks with a bounded
number of terms. There can be any number of blocks, and each requires one pass over the corpus.
Scores are integers, so they do not depend on summation order.

Terms are runs of digits, letters and non-ASCII characters, with A-Z lowercased. A null or empty
document or query has no terms and never matches. Texts are never truncated. Ties are broken by
ascending id, nulls last. Duplicate document rows are counted and ranked separately. Query rows with
the same id, including null, are merged into one query with all their terms. Other columns are
ignored, regardless of their names. The result is empty if there are no documents or no queries.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from punchloom.functions.columns import expr_columns, named
from punchloom.llm.batches import byte_slices, group_into_lists
from punchloom.llm.documents import tokenize_words
from punchloom.sources.workspace import materialize, run_stage

# Translation table for UTF-8 bytes: lowercases term bytes and replaces all others with spaces.
_TERM_TRANSLATION_TABLE = bytes(
    byte if byte > 0x7F or chr(byte).isalnum() else ord(" ") for byte in range(256)
).lower()


@dataclass(frozen=True)
class BM25:
    """Fixed-point BM25 scaled by 10^9, with k1 in tenths and b in percent.

    ``k1_tenths`` controls term frequency saturation, and ``b_percent`` controls document length
    normalization.
    """

    k1_tenths: int = 20
    b_percent: int = 50

    def __post_init__(self) -> None:
        if self.k1_tenths < 0 or not 0 <= self.b_percent <= 100:
            raise ValueError(
                "k1_tenths must not be negative, and b_percent within 0 to 100"
            )

    @staticmethod
    def weight(doc_freq: int, documents: int) -> int:
        """Return the IDF, in thousandths, of a term found in ``doc_freq`` out of ``documents``."""
        return math.floor(1000 * math.log((2 * documents + 2) / (2 * doc_freq + 1)))

    def length_factor(self, length_col: str, documents: int, total_length: int) -> str:
        """Return SQL for the percentage that scales k1. The product may exceed 64 bits."""
        scaled_length_sql = (
            f"CAST({length_col} AS DECIMAL(12)) * {self.b_percent * documents}"
        )
        return (
            f"100 - {self.b_percent} + ({scaled_length_sql}) div {max(total_length, 1)}"
        )

    def saturation(
        self, term_freqs: np.ndarray, length_factors: np.ndarray
    ) -> np.ndarray:
        """Return the saturated term frequencies, in millionths, that multiply each term's IDF."""
        term_freqs = term_freqs.astype(np.int64)
        return (
            1_000_000_000
            * term_freqs
            // (1000 * term_freqs + self.k1_tenths * length_factors)
        )


@dataclass(frozen=True)
class _QueryBlock:
    """A block of queries: surrogate keys (``numbers``) and ``terms`` as ``vocabulary`` indices."""

    numbers: list[int]
    terms: list[np.ndarray]
    vocabulary: list[bytes]


def ranked_search(
    docs: DataFrame,
    queries: DataFrame,
    top: int = 50,
    scoring: BM25 = BM25(),
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    query_id_col: str = "item_id",
    query_text_col: str = "text",
    block_terms: int = 1_000_000,
) -> DataFrame:
    """Return the ``top`` documents with a positive score for each query.

    The output columns are the query id, ``rank``, document id and ``score``. Query terms are
    deduplicated. Ranks are unique and start at 1. Each query block holds at most ``block_terms``
    terms or a single query; the block size does not affect the results.
    """
    if top < 1 or block_terms < 1:
        raise ValueError("top and block_terms must be positive")
    doc_id = F.col(id_col)
    text = F.col(text_col).cast("string").cast("binary")
    doc_key = F.struct(doc_id.isNull().alias("unnamed"), doc_id.alias("id"))
    documents = docs.select(doc_key.alias("member"), text.alias("text"))
    prepared_queries = materialize(
        _prepare_queries(
            queries.select(query_id_col, query_text_col).toDF("id", "text")
        )
    )

    blocks = _iter_query_blocks(prepared_queries, block_terms)
    block_results = (
        run_stage(_search_block, documents, block, top, scoring) for block in blocks
    )
    return (
        reduce(DataFrame.union, block_results)
        .join(prepared_queries, "query")
        .select(
            F.col("id").alias(query_id_col),
            "rank",
            F.col("member.id").alias(id_col),
            "score",
        )
    )


def _prepare_queries(queries: DataFrame) -> DataFrame:
    """Return each query's ``id``, distinct ``terms`` and a surrogate key, ``query``."""
    return (
        queries.select("id", F.explode(tokenize_words("text")).alias("term"))
        .groupBy("id")
        .agg(*named(terms="collect_set(term)"))
        .withColumn("query", F.monotonically_increasing_id())
    )


def _iter_query_blocks(
    prepared_queries: DataFrame, block_terms: int
) -> Iterator[_QueryBlock]:
    """Stream the queries to the driver in blocks. Always yields at least one block."""
    query_keys, term_ids, vocab_index, num_terms = [], [], {}, 0
    for query_key, query_terms in prepared_queries.select(
        "query", "terms"
    ).toLocalIterator():
        if num_terms and num_terms + len(query_terms) > block_terms:
            yield _QueryBlock(query_keys, term_ids, list(vocab_index))
            query_keys, term_ids, vocab_index, num_terms = [], [], {}, 0
        query_keys.append(query_key)
        term_ids.append(
            np.array(
                [
                    vocab_index.setdefault(term.encode(), len(vocab_index))
                    for term in query_terms
                ]
            )
        )
        num_terms += len(query_terms)
    yield _QueryBlock(query_keys, term_ids, list(vocab_index))


def _search_block(
    documents: DataFrame, block: _QueryBlock, top: int, scoring: BM25
) -> DataFrame:
    bags = materialize(_document_term_counts(documents, block.vocabulary))
    num_docs, total_length = bags.selectExpr(
        "count_if(length > 0)", "coalesce(sum(length), 0)"
    ).first()
    idf_weights = np.zeros(len(block.vocabulary), np.int64)
    for term_id, doc_freq in (
        bags.select(F.explode("terms")).groupBy("col").count().collect()
    ):
        idf_weights[term_id] = scoring.weight(doc_freq, num_docs)

    factor_sql = scoring.length_factor("length", num_docs, total_length)
    classes = _classes(
        bags.filter("size(terms) > 0").withColumns(expr_columns(factor=factor_sql)), top
    )
    rank_sql = "row_number() OVER (PARTITION BY query ORDER BY score DESC, member)"
    return (
        _top_candidate_classes(classes, block, idf_weights, top, scoring)
        .selectExpr("query", "score", "explode(members) AS member")
        .withColumns(expr_columns(rank=rank_sql))
        .filter(f"rank <= {top}")
    )


def _document_term_counts(documents: DataFrame, vocabulary: list[bytes]) -> DataFrame:
    """Return each ``member``'s ``length`` in terms, sorted vocabulary ``terms`` and ``counts``."""
    broadcast_vocabulary = documents.sparkSession.sparkContext.broadcast(vocabulary)

    @F.arrow_udf("length long, terms array<int>, counts array<int>")
    def vectorize(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        terms = pa.array(broadcast_vocabulary.value, pa.binary())
        # Each lookup rebuilds the vocabulary index, so scale the slice size to amortize that cost.
        max_slice_bytes = max(4 << 20, 4 * terms.nbytes)
        for texts in batches:
            yield pa.concat_arrays(
                [
                    _count_terms(texts[rows], terms)
                    for rows in byte_slices(texts, max_slice_bytes)
                ]
            )

    return documents.select("member", vectorize("text").alias("bag")).select(
        "member", "bag.*"
    )


def _count_terms(texts: pa.Array, vocabulary: pa.Array) -> pa.StructArray:
    normalized = [
        (text or b"").translate(_TERM_TRANSLATION_TABLE).strip() or None
        for text in texts.to_pylist()
    ]
    words = pc.ascii_split_whitespace(
        pa.array(normalized, pa.binary()).view(pa.string())
    )
    term_ids = pc.index_in(pc.list_flatten(words).view(pa.binary()), vocabulary)
    rows = pc.list_parent_indices(words).filter(term_ids.is_valid()).to_numpy()
    postings, counts = np.unique(
        rows << 32 | term_ids.drop_null().to_numpy(), return_counts=True
    )
    list_arrays = (
        group_into_lists(pa.array(column.astype(np.int32)), postings >> 32, len(texts))
        for column in (postings & 0xFFFFFFFF, counts)
    )
    doc_lengths = pc.list_value_length(words).fill_null(0).cast(pa.int64())
    return pa.StructArray.from_arrays(
        [doc_lengths, *list_arrays], ["length", "terms", "counts"]
    )


def _classes(bags: DataFrame, top: int) -> DataFrame:
    """Group by bag and length ``factor``, keeping the ``top`` lowest ``members`` in order."""
    # The hash resolves almost all sort comparisons; the other columns guard against collisions.
    group_cols = ["bag_hash", "factor", "terms", "counts"]
    row_number_sql = (
        f"row_number() OVER (PARTITION BY {', '.join(group_cols)} ORDER BY member)"
    )
    return (
        bags.withColumn("bag_hash", F.xxhash64(*group_cols[1:]))
        .withColumns(expr_columns(place=row_number_sql))
        .filter(f"place <= {top}")
        .groupBy(group_cols)
        .agg(*named(members="sort_array(collect_list(member))"))
        .drop("bag_hash")
    )


def _top_candidate_classes(
    classes: DataFrame,
    block: _QueryBlock,
    idf_weights: np.ndarray,
    top: int,
    scoring: BM25,
) -> DataFrame:
    """Return ``query``, ``score`` and ``members`` for classes that may contain a top result.

    When classes are ranked by score and then by lowest member, each class has a document that
    outranks every member of the later classes. The ``top`` classes per batch are therefore enough.
    """
    broadcast_queries = classes.sparkSession.sparkContext.broadcast(
        (block.numbers, block.terms, idf_weights)
    )

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        query_keys, query_terms, idf_weights = broadcast_queries.value
        # Per-query pruning threshold, raised once `top` classes in this task reach a higher score.
        min_scores = np.ones(len(query_terms), np.int64)
        for batch in batches:
            batch = batch.take(
                pc.sort_indices(pc.list_element(batch["members"], 0).field("id"))
            )
            postings = _Postings(batch, idf_weights, scoring)
            candidates = []
            for query_index, term_ids in enumerate(query_terms):
                scores = postings.scores(term_ids)
                rows = _top_k_rows(scores, min_scores[query_index], top)
                if rows.size == top:
                    min_scores[query_index] = scores[rows[-1]]
                candidates.append(
                    np.stack(
                        [
                            np.full_like(rows, query_keys[query_index]),
                            scores[rows],
                            rows,
                        ]
                    )
                )
            query, score, rows = np.concatenate(candidates, axis=1)
            members = batch["members"].take(rows)
            yield pa.record_batch({"query": query, "score": score, "members": members})

    return classes.mapInArrow(
        score_partition, classes.selectExpr("0L query", "0L score", "members").schema
    )


class _Postings:
    """Inverted index over a batch of classes, mapping terms to rows and score contributions."""

    def __init__(self, classes: pa.RecordBatch, idf_weights: np.ndarray, scoring: BM25):
        term_ids, term_freqs = (
            classes[name].flatten().to_numpy() for name in ("terms", "counts")
        )
        rows = classes["terms"].value_parent_indices().to_numpy()
        term_scores = idf_weights[term_ids] * scoring.saturation(
            term_freqs, classes["factor"].to_numpy()[rows]
        )
        term_order = np.argsort(term_ids)
        self._rows = rows[term_order]
        self._shares = term_scores[term_order]
        self._size = classes.num_rows
        self._starts = np.append(
            0, np.cumsum(np.bincount(term_ids, minlength=len(idf_weights)))
        )

    def scores(self, term_ids: np.ndarray) -> np.ndarray:
        scores = np.zeros(self._size, np.int64)
        for start, end in zip(
            self._starts[term_ids].tolist(), self._starts[term_ids + 1].tolist()
        ):
            if start < end:
                scores[self._rows[start:end]] += self._shares[start:end]
        return scores


def _top_k_rows(scores: np.ndarray, min_score: int, top: int) -> np.ndarray:
    """Return indices of the ``top`` scores >= ``min_score``, by descending score, then index."""
    rows = np.flatnonzero(scores >= min_score)
    if rows.size > top:
        rows = rows[scores[rows] >= np.partition(scores[rows], -top)[-top]]
    return rows[np.argsort(-scores[rows], kind="stable")[:top]]
