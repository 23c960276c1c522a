"""Bloom filter joins of wide rows to a table with few keys. Rejected rows skip the shuffle."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from punchloom.functions.columns import named

# Maximum number of rows (64-bit words) in a Bloom filter, regardless of key count: an 8 MB bitset.
SIEVE_WORDS = 1 << 20


def bloom_position_sql(key: str, num_words: int) -> tuple[str, str]:
    """Return SQL for the word index and bitmask of ``key``. ``num_words`` must be a power of 2."""
    key_hash = f"xxhash64({key})"
    mask = " | ".join(
        f"shiftleft(1L, int(({key_hash} >> {offset}) & 63))" for offset in (32, 40, 48)
    )
    return f"({key_hash} & {num_words - 1})", f"({mask})"


class BloomFilter:
    """A Bloom filter over the column ``key`` of ``keys``, broadcast as a table of 64-bit words.

    There are no false negatives and few false positives. The false positive rate rises beyond
    roughly ten million keys, which affects only performance because an exact join always follows.
    """

    def __init__(self, keys: DataFrame, key: str):
        self._word, mask = bloom_position_sql(key, SIEVE_WORDS)
        self._passes = f"({mask} & ~coalesce(sieve_bits, 0L)) = 0"
        self._words = keys.groupBy(*named(sieve_word=self._word)).agg(
            *named(sieve_bits=f"bit_or({mask})")
        )

    def flagged(self, rows: DataFrame, flag_col: str) -> DataFrame:
        """Add the boolean column ``flag_col``, which is true for rows that may match a key."""
        probed = rows.join(
            F.broadcast(self._words), F.expr(f"sieve_word = {self._word}"), "left"
        )
        return probed.withColumn(flag_col, F.expr(self._passes)).drop(
            "sieve_word", "sieve_bits"
        )

    def passing(self, rows: DataFrame) -> DataFrame:
        return (
            self.flagged(rows, "sieve_passed")
            .filter("sieve_passed")
            .drop("sieve_passed")
        )

    def stopped(self, rows: DataFrame) -> DataFrame:
        """Return the rows that definitely do not match any key."""
        return (
            self.flagged(rows, "sieve_passed")
            .filter("NOT sieve_passed")
            .drop("sieve_passed")
        )


def sparse_join(
    rows: DataFrame, table: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Perform an inner, semi, left or anti join, shuffling only the rows that may match.

    ``table`` is scanned twice, and so is ``rows`` in a left or anti join.
    """
    bloom_filter = BloomFilter(table, key)
    joined = bloom_filter.passing(rows).join(table, key, how)
    if how in ("inner", "semi"):
        return joined
    return joined.unionByName(bloom_filter.stopped(rows), allowMissingColumns=True)
