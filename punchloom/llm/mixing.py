"""Mix sources to target weights by upsampling and downsampling their documents.

Token counts are aggregated per source to derive a target and a sampling ``rate``. Each document is
emitted ``floor(rate)`` times, plus once more if a hash of its id falls below the fractional part of
the rate. The result is deterministic, independent of partitioning, and meets each target in
expectation. To handle both one huge source and millions of small ones, rates are broadcast for a
bounded number of sources, those with the most documents, and only the remaining sources need a
shuffle join. Only built-in Spark functions are used.

A null text or size counts as zero tokens. Null is treated as a separate source. A source with no
tokens or no positive weight has rate 0. Rows with the same id share a random draw, as do rows with
a null id and the same size. Input columns are passed through unless an output column of the same
name replaces them. Empty input produces empty output. Long texts are counted in full and never
split, so a single document can push its source over the target.
"""

from collections.abc import Callable, Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from punchloom.functions.columns import ascending, expr_columns, named
from punchloom.sources.workspace import materialize

# Adds a ``weight`` column to a DataFrame of ``source``, ``source_size`` and ``source_rows``.
Weighting = Callable[[DataFrame], DataFrame]

# Maximum number of sources whose rates are broadcast. Each remaining source holds at most
# 1 / BROADCAST_SOURCES of the documents.
BROADCAST_SOURCES = 100_000

_PLAN_COLUMNS = ("size", "source_size", "target", "rate", "copies")


def word_count(text: Column | str) -> Column:
    """Count the words in ``text``, delimited by ASCII whitespace."""
    return F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+"))


def named_weights(
    weights: Mapping[str | None, float], default: float = 0.0
) -> Weighting:
    """Return a weighting that looks up each source in ``weights``, falling back to ``default``."""
    weight = F.when(F.lit(False), None)
    for source, value in weights.items():
        weight = weight.when(F.col("source").eqNullSafe(source), float(value))
    return lambda sources: sources.withColumn(
        "weight", weight.otherwise(float(default))
    )


def cyclic_weights(cycle: Sequence[float]) -> Weighting:
    """Assign the weights in ``cycle`` round-robin to sources in code point order, nulls last."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        weights = F.array(*(F.lit(float(weight)) for weight in cycle))
        cycle_index = (F.col("rank") % len(cycle)).cast("int")
        return (
            _with_source_index(sources)
            .withColumn("weight", weights[cycle_index])
            .drop("rank")
        )

    return assign_weights


def _with_source_index(sources: DataFrame) -> DataFrame:
    """Add a zero-based source ``rank``, collecting only one summary row per sorted partition."""
    position_cols = named(
        row_id="monotonically_increasing_id()", part="spark_partition_id()"
    )
    sorted_df = materialize(
        sources.orderBy(ascending("source")).select("*", *position_cols)
    )
    partition_stats = sorted_df.groupBy("part").agg(
        *named(first_id="min(row_id)", rows="count(*)")
    )
    partition_stats = sorted(partition_stats.collect())
    start_ranks = accumulate((stats.rows for stats in partition_stats), initial=0)
    offsets = F.map_from_arrays(
        F.lit([stats.part for stats in partition_stats]).cast("array<int>"),
        F.lit(
            [
                start - stats.first_id
                for stats, start in zip(partition_stats, start_ranks)
            ]
        ).cast("array<long>"),
    )
    return sorted_df.select(
        *sources.columns, (F.col("row_id") + offsets[F.col("part")]).alias("rank")
    )


def source_targets(
    weighted_sources: DataFrame, total_ratio: float, max_repeats: float
) -> DataFrame:
    """Add ``target`` and ``rate`` to a DataFrame with ``source_size`` and ``weight`` columns.

    A budget of ``total_ratio`` times the total token count is allocated by weight. Each target is
    capped at ``max_repeats`` times the source size, and the excess is redistributed among the
    uncapped sources until no target exceeds its cap.
    """
    if total_ratio < 0 or max_repeats <= 0:
        raise ValueError(
            "total_ratio must not be negative, and max_repeats must be positive"
        )
    weight = F.greatest("weight", F.lit(0.0))
    max_target = F.col("source_size") * float(max_repeats)
    tokens_per_weight, prev_num_capped = 0.0, -1
    while True:
        is_capped = max_target <= weight * tokens_per_weight
        total_tokens, num_capped, capped_tokens, uncapped_weight = weighted_sources.agg(
            F.sum("source_size"),
            F.count_if(is_capped),
            F.sum(F.when(is_capped, F.col("source_size")).otherwise(0)),
            F.sum(F.when(~is_capped, weight)),
        ).first()
        if num_capped == prev_num_capped or not uncapped_weight:
            break
        tokens_per_weight = max(
            tokens_per_weight,
            (total_ratio * total_tokens - max_repeats * capped_tokens)
            / uncapped_weight,
        )
        prev_num_capped = num_capped
    targets = weighted_sources.withColumn(
        "target", F.least(max_target, weight * tokens_per_weight)
    )
    return targets.withColumns(
        expr_columns(rate="coalesce(try_divide(target, source_size), 0D)")
    )


def plan_mix(
    docs: DataFrame,
    weighting: Weighting,
    *,
    total_ratio: float = 1.0,
    max_repeats: float = 4.0,
    size: Column | None = None,
    id_col: str = "doc_id",
    source_col: str = "source",
    seed: int = 0,
    draws: int = 1,
) -> DataFrame:
    """Add ``size``, ``copies`` and the per-source ``source_size``, ``target`` and ``rate`` columns.

    ``size`` is a document's token count and defaults to the word count of the ``text`` column.

    A single random draw can leave a source far from its target if it has few documents or skewed
    document sizes. With multiple ``draws``, each source uses the draw closest to its target, at the
    cost of materializing the sizes and scanning them. This selection biases the sampling
    probability of any document that makes up a large share of its source.
    """
    sized_docs = _with_size_and_seed(docs, size, id_col, source_col, seed)
    plan = _build_plan(sized_docs, weighting, total_ratio, max_repeats, draws)
    return _unpack_rows(plan, docs, _PLAN_COLUMNS)


def mix_sources(
    docs: DataFrame,
    weighting: Weighting,
    *,
    total_ratio: float = 1.0,
    max_repeats: float = 4.0,
    size: Column | None = None,
    id_col: str = "doc_id",
    source_col: str = "source",
    seed: int = 0,
    draws: int = 1,
) -> DataFrame:
    """Resample ``docs`` according to :func:`plan_mix`, adding a one-based ``copy_number``."""
    sized_docs = _with_size_and_seed(docs, size, id_col, source_col, seed)
    plan = _build_plan(sized_docs, weighting, total_ratio, max_repeats, draws)
    copy_cols = named(copy_number="explode(sequence(1, copies))")
    return _unpack_rows(
        plan.filter("copies > 0").select("row", *copy_cols), docs, ["copy_number"]
    )


def _with_size_and_seed(
    docs: DataFrame, size: Column | None, id_col: str, source_col: str, seed: int
) -> DataFrame:
    """Return each ``row`` as a struct, with ``source``, ``size`` and a random seed (``ticket``)."""
    token_count = F.greatest(
        (word_count("text") if size is None else size).cast("long"), F.lit(0)
    )
    return docs.select(
        F.struct("*").alias("row"),
        F.col(source_col).alias("source"),
        token_count.alias("size"),
        F.xxhash64(F.lit(seed), id_col, F.when(F.isnull(id_col), -token_count)).alias(
            "ticket"
        ),
    )


def _build_plan(
    sized_docs: DataFrame,
    weighting: Weighting,
    total_ratio: float,
    max_repeats: float,
    draws: int,
) -> DataFrame:
    if draws < 1:
        raise ValueError("draws must be positive")
    sizes = materialize(sized_docs.drop("row")) if draws > 1 else sized_docs
    source_aggs = named(source_size="sum(size)", source_rows="count(*)")
    sources = materialize(sizes.groupBy("source").agg(*source_aggs))
    num_sources, num_rows = sources.agg(F.count("*"), F.sum("source_rows")).first()
    row_threshold = (
        num_rows // BROADCAST_SOURCES if num_sources > BROADCAST_SOURCES else 0
    )
    rates = source_targets(weighting(sources), total_ratio, max_repeats)
    if draws > 1:
        rates = materialize(
            _select_best_draws(_join_sampling_rates(sizes, rates, row_threshold), draws)
        )
    else:
        rates = rates.withColumn("draw", F.lit(0))
    return _join_sampling_rates(sized_docs, rates, row_threshold).withColumns(
        expr_columns(copies=_copy_count_sql("draw"))
    )


def _join_sampling_rates(
    sized_docs: DataFrame, rates: DataFrame, row_threshold: int
) -> DataFrame:
    """Join rates by source, shuffling only sources with at most ``row_threshold`` rows."""
    rates = rates.withColumnRenamed("source", "rated")
    join_condition = F.expr("source <=> rated")
    is_large = F.col("source_rows") > row_threshold
    broadcast_rates = F.broadcast(rates.filter(is_large))
    if not row_threshold:
        return sized_docs.join(broadcast_rates, join_condition)
    small_source_docs = sized_docs.join(broadcast_rates, join_condition, "anti").join(
        rates.filter(~is_large), join_condition
    )
    return sized_docs.join(broadcast_rates, join_condition).unionByName(
        small_source_docs
    )


def _copy_count_sql(draw: str | int) -> str:
    # The upper 53 bits of a hash make a uniform double in [0, 1).
    uniform_sql = f"shiftrightunsigned(xxhash64(ticket, {draw}), 11) / {1 << 53}"
    return f"(int(floor(rate)) + int({uniform_sql} < rate - floor(rate)))"


def _select_best_draws(sizes_with_rates: DataFrame, draws: int) -> DataFrame:
    """Select the ``draw`` closest to each source's target, breaking ties by lowest draw index."""
    errors_sql = ", ".join(
        f"struct(abs(sum(size * {_copy_count_sql(draw)}) - target) AS miss, {draw} AS draw)"
        for draw in range(draws)
    )
    by_source = sizes_with_rates.groupBy(
        "source", "source_size", "source_rows", "target", "rate"
    )
    return by_source.agg(*named(draw=f"array_min(array({errors_sql})).draw"))


def _unpack_rows(plan: DataFrame, docs: DataFrame, added: Sequence[str]) -> DataFrame:
    passthrough_cols = [name for name in docs.columns if name.lower() not in added]
    return plan.select(
        *(F.col("row")[name].alias(name) for name in passthrough_cols), *added
    )
