"""Detect benchmark contamination in a corpus with a prefix-filtered set join.

Each benchmark item is split into sliding windows of words, and each window into shingles. A
document span of the same length matches a window if enough shingles match at the same offsets.
If ``m`` shingles may be missing, at least one of any ``m + 1`` must be present, so the join uses
only that prefix of each window's shingles, ordered by ascending corpus frequency. Each prefix match
locates a candidate span, which is bounds-checked and then verified word by word. Hashes are used
only for candidate generation.

The corpus is scanned twice: once to count words and shingles, and once to probe. The only corpus
text shuffled is the context around each prefix match. The benchmark may be of any size, and texts
are never truncated. Only built-in Spark functions are used.

Words are runs of digits, letters and non-ASCII characters, with A-Z lower-cased. A null text has
no words, in both the corpus and the benchmark. An item with a null id still produces hits but is
omitted from ``item_ids``. Duplicate documents get identical results and duplicate items count once.
Other columns are ignored or passed through, regardless of name. With an empty benchmark every
document is clean, and an empty corpus produces an empty result.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from punchloom.functions.columns import expr_columns, named
from punchloom.llm.documents import with_document_key, tokenize_words
from punchloom.operators.sieve import BloomFilter, sparse_join
from punchloom.operators.skew import join_summary
from punchloom.sources.workspace import materialize


@dataclass(frozen=True)
class OverlapConfig:
    """Criteria for matching a benchmark passage.

    An item shorter than ``window_words`` forms a single window, and one shorter than
    ``shingle_words`` a single shingle. With ``min_percent`` below 100, a window also matches with
    some words replaced, as long as at least that percentage of its shingles match.
    """

    window_words: int = 10
    shingle_words: int = 3
    min_percent: int = 100

    def __post_init__(self) -> None:
        if (
            min(self.window_words, self.shingle_words) < 1
            or not 0 < self.min_percent <= 100
        ):
            raise ValueError(
                "lengths must be positive, and min_percent within 1 to 100"
            )


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    config: OverlapConfig = OverlapConfig(),
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the id, ``n_words``, ``n_hit``, ``item_ids`` and ``spans`` for each input row.

    ``benchmark`` must have ``item_id`` and ``text`` columns. A word is a hit if it falls within
    any window match. ``spans`` lists the runs of hits as half-open word ranges ``[start, end)``,
    and ``item_ids`` lists the sorted ids of items with at least one matching window.
    """
    keyed_docs = with_document_key(docs, id_col, text_col)
    windows = materialize(_benchmark_windows(benchmark, config))
    matches, doc_lengths = _find_occurrences(keyed_docs, windows, config)
    matches = materialize(matches)
    items = (
        matches.select("origin", "window")
        .distinct()
        .join(windows, "window")
        .groupBy("origin")
        .agg(*named(item_ids="sort_array(collect_set(item_id))"))
    )
    return doc_lengths.join(
        _merge_hit_spans(matches).join(items, "origin"), "origin", "left"
    ).select(
        F.col("origin.id").alias(id_col),
        *named(
            n_words="coalesce(n_words, 0L)",
            n_hit="coalesce(n_hit, 0L)",
            item_ids="coalesce(item_ids, array())",
            spans="coalesce(spans, array())",
        ),
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    config: OverlapConfig = OverlapConfig(),
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the rows of ``docs``, unchanged, that match no window of ``benchmark``."""
    keyed_docs = with_document_key(docs, id_col, text_col)
    matches, _ = _find_occurrences(
        keyed_docs, _benchmark_windows(benchmark, config), config
    )
    contaminated_keys = materialize(matches.select("origin").distinct())
    return sparse_join(keyed_docs, contaminated_keys, "origin", "anti").select("row.*")


def _shingle_hash(words: str, start: str, width: int) -> str:
    """Build SQL that hashes ``width`` words from the 0-based ``start``; fewer if the array ends."""
    return f"xxhash64({', '.join(f'get({words}, {start} + {offset})' for offset in range(width))})"


def _benchmark_windows(benchmark: DataFrame, config: OverlapConfig) -> DataFrame:
    starts_expr = f"sequence(1, greatest(size(words) - {config.window_words - 1}, 1))"
    return (
        benchmark.select("item_id", tokenize_words("text").alias("words"))
        .filter("size(words) > 0")
        .select("*", *named(start=f"explode({starts_expr})"))
        .select("item_id", *named(window=f"slice(words, start, {config.window_words})"))
        .distinct()
    )


def _find_occurrences(
    keyed_docs: DataFrame, windows: DataFrame, config: OverlapConfig
) -> tuple[DataFrame, DataFrame]:
    """Return the ``origin``, 0-based word ``start`` and ``window`` of every match.

    The second DataFrame holds the ``origin`` and ``n_words`` of every document.
    """
    shingles = materialize(_window_shingles(windows, config))
    widths = [row.width for row in shingles.select("width").distinct().collect()]
    tokens = _corpus_tokens(keyed_docs, widths or [config.shingle_words])
    frequencies, doc_lengths = _token_counts_and_lengths(tokens, shingles)
    prefixes = materialize(
        _prefix_shingles(join_summary(shingles, frequencies, ["token"], "left"))
    )

    radius = config.window_words - 1
    context_cols = named(
        n_words="size(words)",
        context_start=f"greatest(position - {radius}, 0)",
        context=f"slice(words, greatest(position - {radius}, 0) + 1, {2 * radius + 1})",
    )
    probes = BloomFilter(prefixes, "token").passing(tokens)
    in_bounds = (
        "size(window) <= n_words AND start >= 0 AND start + size(window) <= n_words"
    )
    num_matching_shingles = """size(filter(sequence(1, size(window) - width + 1),
        at -> slice(window, at, width) = slice(context, start - context_start + at, width)))"""
    matches = (
        probes.select("origin", "token", "position", *context_cols)
        .join(prefixes, "token")
        .withColumns(expr_columns(start="position - offset"))
        # With plain predicates, Spark would infer an IsNotNull filter that re-tokenizes every text.
        .filter(
            f"CASE WHEN {in_bounds} THEN {num_matching_shingles} ELSE 0 END - needed >= 0"
        )
        .select("origin", "start", "window")
    )
    return matches, doc_lengths


def _token_counts_and_lengths(
    tokens: DataFrame, shingles: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Compute each benchmark token's corpus frequency and each document's length in one pass."""
    # A document's first token carries its length, plus a unique id so duplicate rows stay separate.
    length = "struct(origin, array_size(words) AS n_words, monotonically_increasing_id() AS number)"
    counts = materialize(
        BloomFilter(shingles, "token")
        .flagged(tokens, "wanted")
        .filter("wanted OR is_first")
        .select(
            *named(
                token="if(wanted, token, NULL)", length=f"if(is_first, {length}, NULL)"
            )
        )
        .groupBy("token", "length")
        .count()
    )
    frequencies = counts.groupBy("token").agg(*named(count="sum(count)"))
    return frequencies, counts.filter("length IS NOT NULL").select(
        "length.origin", "length.n_words"
    )


def _window_shingles(windows: DataFrame, config: OverlapConfig) -> DataFrame:
    """Return the ``token`` at each ``offset`` of each distinct window and the matches ``needed``."""
    return (
        windows.select("window")
        .distinct()
        .withColumns(expr_columns(width=f"least(size(window), {config.shingle_words})"))
        .withColumns(
            expr_columns(
                needed=f"((size(window) - width + 1) * {config.min_percent} + 99) div 100"
            )
        )
        .select("*", *named(offset="explode(sequence(0, size(window) - width))"))
        .withColumns(
            expr_columns(token=_shingle_hash("window", "offset", config.shingle_words))
        )
    )


def _corpus_tokens(keyed_docs: DataFrame, widths: list[int]) -> DataFrame:
    """Return a shingle hash, ``token``, for each word ``position`` and benchmark shingle width."""
    # An inner explode would add an empty-array filter that tokenizes every text a second time.
    positions = keyed_docs.select(
        "origin", tokenize_words("text").alias("words")
    ).selectExpr("*", "posexplode_outer(words) AS (position, word)")
    hashes = ", ".join(_shingle_hash("words", "position", width) for width in widths)
    multi_width_exprs = [f"posexplode(array({hashes})) AS (variant, token)"]
    token_exprs = (
        multi_width_exprs if len(widths) > 1 else ["0 AS variant", f"{hashes} AS token"]
    )
    is_first = expr_columns(is_first="coalesce(position, 0) = 0 AND variant = 0")
    return positions.selectExpr(
        "origin", "words", "position", *token_exprs
    ).withColumns(is_first)


def _prefix_shingles(shingle_counts: DataFrame) -> DataFrame:
    """Select the ``m + 1`` rarest shingles of each window, where ``m`` may be missing."""
    sort_expr = "sort_array(collect_list(struct(coalesce(count, 0) AS frequency, token, offset)))"
    return (
        shingle_counts.groupBy("window", "width", "needed")
        .agg(*named(shingles=sort_expr))
        .selectExpr("*", "inline(slice(shingles, 1, int(size(shingles) - needed + 1)))")
        .drop("shingles", "frequency")
    )


def _merge_hit_spans(matches: DataFrame) -> DataFrame:
    """Compute ``n_hit`` and ``spans`` per document. Array sizes are bounded by its word count."""
    return (
        matches.selectExpr(
            "origin", "explode(sequence(start, start + size(window) - 1)) AS word"
        )
        .groupBy("origin")
        .agg(*named(hit="sort_array(collect_set(word))"))
        .select(
            "origin",
            *named(
                n_hit="size(hit)",
                spans="""zip_with(
                    filter(hit, (word, i) -> NOT get(hit, i - 1) <=> word - 1),
                    filter(hit, (word, i) -> NOT get(hit, i + 1) <=> word + 1),
                    (first, last) -> named_struct('start', first, 'end', last + 1))""",
            ),
        )
    )
