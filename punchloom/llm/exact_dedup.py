"""Exact deduplication: group by a 128-bit hash, then compare bytes to rule out collisions.

Only hashes are shuffled for the whole corpus. Text is shuffled only for documents that share a
hash, and is deduplicated map-side first, so a text with a billion copies costs one row per task.

Texts are hashed and compared in full, regardless of length. A null text is treated as empty, and a
null id sorts last. Rows with the same id and text get identical results and count towards
``group_size``; :func:`drop_exact_duplicates` keeps one of them. Other columns are ignored or passed
through, regardless of name. Empty input produces an empty result.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from punchloom.functions.columns import named
from punchloom.llm.documents import (
    with_document_key,
    select_representatives,
    with_representative,
)
from punchloom.operators.sieve import BloomFilter
from punchloom.sources.workspace import materialize

TextFunction = Callable[[Column], Column]

_HASH_BYTES = 16


def collapse_white_space(text: Column) -> Column:
    """Replace each run of ASCII whitespace with a single space, without trimming."""
    # The pattern skips single spaces, which account for most runs and need no replacement.
    return F.regexp_replace(text, r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")


def sha256(content: Column) -> Column:
    return F.unhex(F.sha2(content, 256))


def exact_duplicates(
    docs: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    normalize: TextFunction = collapse_white_space,
    digest: TextFunction = sha256,
) -> DataFrame:
    """Return the id, ``keep_id``, ``group_size``, ``kept`` and ``digest`` for each input row.

    Texts are duplicates if they are byte-identical after ``normalize``; the smallest id is kept.
    ``digest`` hashes the normalized bytes, and its first 128 bits are the grouping key.
    """
    members = _members(with_document_key(docs, id_col, text_col), normalize, digest)
    return members.select(
        F.col("origin.id").alias(id_col),
        *named(keep_id="keeper.id", group_size="group_size", kept="origin = keeper"),
        "digest",
    )


def drop_exact_duplicates(
    docs: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    normalize: TextFunction = collapse_white_space,
    digest: TextFunction = sha256,
) -> DataFrame:
    """Deduplicate ``docs``, keeping one unchanged row per :func:`exact_duplicates` group."""
    keyed_docs = with_document_key(docs, id_col, text_col)
    return select_representatives(keyed_docs, _members(keyed_docs, normalize, digest))


def _members(
    keyed_docs: DataFrame, normalize: TextFunction, digest: TextFunction
) -> DataFrame:
    content = normalize(F.coalesce("text", F.lit(""))).cast("binary")
    hashed_docs = (
        keyed_docs.select("origin", content.alias("content"))
        .withColumn("digest", digest(F.col("content")))
        .withColumn("hash", F.substring("digest", 1, _HASH_BYTES))
    )
    by_hash = materialize(
        with_representative(materialize(hashed_docs.drop("content")), ["hash"])
    )

    candidates = BloomFilter(by_hash.filter("group_size > 1"), "origin").passing(
        hashed_docs
    )
    distinct_counts = (
        candidates.select("hash", "content").distinct().groupBy("hash").count()
    )
    collisions = materialize(distinct_counts.filter("count > 1").select("hash"))
    if collisions.isEmpty():
        return by_hash
    by_bytes = with_representative(
        candidates.join(collisions, "hash", "semi"), ["hash", "content"]
    )
    return by_hash.join(collisions, "hash", "anti").unionByName(
        by_bytes.drop("content")
    )
