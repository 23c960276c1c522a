"""Helpers for document keys, word tokenization and deduplication of input rows."""

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from punchloom.functions.columns import named
from punchloom.operators.sieve import BloomFilter
from punchloom.operators.skew import join_summary

# ASCII control characters, space and punctuation. Java regexes look up explicitly listed characters
# in a bit table, which is many times faster than testing them against ranges.
_SEPARATORS = "".join(
    f"\\x{code:02X}" for code in range(128) if not chr(code).isalnum()
)


def tokenize_words(text: Column | str) -> Column:
    """Split ``text`` into runs of digits, letters and non-ASCII characters, lower-casing A-Z."""
    lowered = F.translate(text, ascii_uppercase, ascii_lowercase)
    return F.regexp_extract_all(lowered, F.lit(f"[^{_SEPARATORS}]+"), 0)


def with_document_key(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Project each row to ``origin``, ``text`` and ``row``.

    ``origin`` is a document key that works even if ``id`` is null or not unique. It sorts by id,
    nulls last, and then by text hash; rows with the same id and text share a key. ``row`` nests the
    input columns in a struct so that their names cannot collide with internal columns.
    """
    doc_id = F.col(id_col)
    text = F.col(text_col).cast("string")
    doc_key = F.struct(
        doc_id.isNull().alias("unnamed"),
        doc_id.alias("id"),
        F.xxhash64(text).alias("text_hash"),
    )
    return docs.select(
        doc_key.alias("origin"), text.alias("text"), F.struct("*").alias("row")
    )


def with_representative(members: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add ``keeper`` (the minimum ``origin``) and ``group_size``, grouping by ``keys``."""
    groups = members.groupBy(*keys).agg(
        *named(keeper="min(origin)", group_size="count(*)")
    )
    return join_summary(members, groups, keys)


def select_representatives(keyed_docs: DataFrame, members: DataFrame) -> DataFrame:
    """Return one input row per ``keeper`` in ``members``. Unique documents bypass the shuffle."""
    duplicates = members.filter("group_size > 1")
    bloom_filter = BloomFilter(duplicates, "origin")
    rows = keyed_docs.select("origin", "row")
    deduplicated = (
        bloom_filter.passing(rows)
        .dropDuplicates(["origin"])
        .join(
            duplicates.filter("origin != keeper").select("origin").distinct(),
            "origin",
            "anti",
        )
    )
    return bloom_filter.stopped(rows).unionByName(deduplicated).select("row.*")
