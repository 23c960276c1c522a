"""Block a corpus into neighbourhoods: small groups of near-duplicate candidates.

There are no false negatives: any two matching documents share a neighbourhood. This relies on the
extended prefix filter of Wang et al., "Can We Beat the Prefix Filtering?" (2012), in two steps.

1. Shingle frequencies are estimated with a fixed number of hashed counters. Each document keeps a
   prefix of its rarest shingles by these approximate counts, which excludes common passages. The
   prefix is long enough for matching documents to share several shingles in it.
2. The prefix shingles are counted exactly. One shared shingle is enough to form a candidate pair,
   so each document drops its most frequent ones, leaving most documents with no shared shingles.

A positional filter then bounds the overlap, as in Xiao et al., "Efficient Similarity Joins for Near
Duplicate Detection" (2008). The smaller of two matching documents must share shingles within a much
shorter prefix, and only those shingles make it a *host* of a neighbourhood. Pages that share a
template but have too much unique text are grouped by the template's shingles, but none of them is a
host there, so they are never compared.
"""

from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from punchloom.functions.columns import expr_columns, named
from punchloom.llm.shingles import Similarity
from punchloom.operators.skew import join_summary

# Only the approximate counts are broadcast: 8 MB regardless of corpus size.
_NUM_SHARDS = 256
_NUM_COUNTERS = 1 << 20

_SUMMARY_TYPE = pa.struct(
    {
        "size": pa.int64(),
        "band": pa.int32(),
        "spare": pa.int32(),
        "host_prefix": pa.int32(),
        "host_spare": pa.int32(),
        "set_hash": pa.binary(),
        "prefix": pa.list_(pa.int64()),
    }
)


def summarize_sets(documents: DataFrame, similarity: Similarity) -> DataFrame:
    """Compute the shingle set's ``size``, size ``band``, ``set_hash`` and ``prefix`` by ``origin``.

    ``spare`` is the number of shared prefix shingles that can be dropped without missing a match.
    For matches of equal or greater size, the first ``host_prefix`` shingles are sufficient, and
    ``host_spare`` of them can be dropped. An empty set has a null hash.
    """
    texts = documents.select("origin", F.col("text").cast("binary"))
    broadcast_counts = documents.sparkSession.sparkContext.broadcast(
        _approx_shingle_counts(texts, similarity)
    )
    band_limits = similarity.band_limits()

    def get_prefix_extension(size: int) -> int:
        return max(similarity.least_overlap(size) - 1, 0) // 10

    def summarize_text(text: bytes | None) -> tuple:
        shingles = similarity.shingles(text).view(np.int64)
        size = shingles.size
        min_overlap = similarity.least_overlap(shingles.size)
        frequency_order = np.argsort(
            broadcast_counts.value[shingles & _NUM_COUNTERS - 1], kind="stable"
        )
        prefix = shingles[
            frequency_order[: size - min_overlap + 1 + get_prefix_extension(size)]
        ]
        set_hash = xxhash.xxh3_128_digest(shingles) if size else None
        host_fields = size - similarity.needed_overlap(
            2 * size
        ) + 1 + get_prefix_extension(size), get_prefix_extension(size)
        # Any match has at least `min_overlap` shingles, a lower bound for its prefix extension.
        return (
            size,
            bisect_left(band_limits, size),
            get_prefix_extension(min_overlap),
            *host_fields,
            set_hash,
            prefix,
        )

    @F.arrow_udf(from_arrow_type(_SUMMARY_TYPE))
    def summarize_batch(batch: pa.Array) -> pa.Array:
        return pa.array([summarize_text(text.as_py()) for text in batch], _SUMMARY_TYPE)

    return texts.select("origin", summarize_batch("text").alias("set")).select(
        "origin", "set.*"
    )


def _approx_shingle_counts(texts: DataFrame, similarity: Similarity) -> np.ndarray:
    """Approximate shingle document frequencies by counting occurrences per hash bucket."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counters = np.zeros(_NUM_COUNTERS, np.int64)
        for batch in batches:
            for text in batch["text"]:
                shingles = similarity.shingles(text.as_py()).view(np.int64)
                np.add.at(counters, shingles & _NUM_COUNTERS - 1, 1)
        if counters.any():
            shards = [shard.tobytes() for shard in np.split(counters, _NUM_SHARDS)]
            yield pa.record_batch({"shard": np.arange(_NUM_SHARDS), "counters": shards})

    def merge_shard_counts(
        key: tuple, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        buffers = (
            buffer for batch in batches for buffer in batch["counters"].to_pylist()
        )
        total = sum(np.frombuffer(buffer, np.int64) for buffer in buffers)
        yield pa.record_batch({"shard": [key[0]], "counters": [total.tobytes()]})

    schema = "shard long, counters binary"
    partial_counts = texts.select("text").mapInArrow(count_partition, schema)
    totals = np.zeros((_NUM_SHARDS, _NUM_COUNTERS // _NUM_SHARDS), np.int64)
    for row in (
        partial_counts.groupBy("shard")
        .applyInArrow(merge_shard_counts, schema)
        .collect()
    ):
        totals[row.shard] = np.frombuffer(row.counters, np.int64)
    return totals.ravel()


def assign_neighbourhoods(set_summaries: DataFrame) -> DataFrame:
    """Return each ``node``'s neighbourhoods, identified by ``leader``, with a ``host`` flag.

    ``set_summaries`` describes distinct shingle sets, keyed by ``node``. Each shingle maps to the
    lowest node id containing it, so the many shingles of a near-duplicate group collapse into a few
    neighbourhoods. Each row also has ``size``, ``band`` and ``room``, an upper bound on the node's
    overlap with any match.
    """

    def build_leaders_sql(postings_col: str, spare_col: str) -> str:
        return f"array_distinct(slice({postings_col}.leader, 1, greatest(size({postings_col}) - {spare_col}, 0)))"

    postings = set_summaries.selectExpr(
        "node", "posexplode(prefix) AS (position, shingle)"
    )
    shingle_stats = postings.groupBy("shingle").agg(
        *named(holders="count(*)", leader="min(node)")
    )
    return (
        join_summary(postings, shingle_stats.where("holders > 1"), ["shingle"])
        .groupBy("node")
        .agg(
            *named(
                shared="sort_array(collect_list(struct(holders, shingle, leader, position)))"
            )
        )
        .join(
            set_summaries.select(
                "node", "size", "band", "spare", "host_prefix", "host_spare"
            ),
            "node",
        )
        .where("size(shared) > spare")
        .withColumns(
            expr_columns(
                # The first `spare + 1` shingles shared by a matching pair lie in both prefixes.
                room="spare + size - get(sort_array(shared.position), spare)",
                early="filter(shared, posting -> posting.position < host_prefix)",
            )
        )
        .withColumns(expr_columns(hosted=build_leaders_sql("early", "host_spare")))
        .withColumns(
            expr_columns(
                visited=f"array_except({build_leaders_sql('shared', 'spare')}, hosted)"
            )
        )
        .selectExpr("*", "stack(2, true, hosted, false, visited) AS (host, leaders)")
        .selectExpr(
            "node", "size", "band", "room", "host", "explode(leaders) AS leader"
        )
    )
