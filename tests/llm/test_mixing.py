import math
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import cycle

import pytest
import xxhash
from pyspark.sql import functions as F

from punchloom.llm import jobs, mixing
from punchloom.llm.mixing import cyclic_weights, mix_sources, named_weights, plan_mix
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_DOCS,
    documents,
    prose,
    read_stored_rows,
    write_corpus,
)
from tests.support import assert_same_rows, collect_tuples


def test_targets_are_capped_redistributed_and_approximately_met(spark, tmp_path):
    # In code point order, the source weights are 5, 2, 1, 5, 2. Of the 150,000-word budget, "B" and
    # "é" are capped at 2,000 and 0. That leaves 29,600 per unit of weight, so "a" also hits its
    # cap; the remainder is split 1:2.
    sizes = {"B": 1_000, "a": 20_000, "z": 39_000, "é": 0, None: 40_000}
    targets = {"B": 2_000, "a": 40_000, "z": 36_000, "é": 0, None: 72_000}
    texts = [
        ("w\tw\n" * 5, source)
        for source, size in sizes.items()
        for _ in range(size // 10)
    ]
    rows = [
        (n, *row)
        for n, row in enumerate([*texts, (None, "é"), (" ", "é"), (None, "a")])
    ]

    sampled_sizes = defaultdict(int)
    result = jobs.source_mix(spark, write_corpus(tmp_path, documents=rows)).collect()
    for row in result:
        assert (row.source_size, row.target) == (sizes[row.source], targets[row.source])
        rate = row.target / max(row.source_size, 1)
        assert row.taken in (row.size * math.floor(rate), row.size * math.ceil(rate))
        sampled_sizes[row.source] += row.taken
    assert len(result) == len(rows)
    assert sampled_sizes == pytest.approx(targets, rel=0.02)


def test_job_matches_reference_redistribution_and_sampling(spark, sample_dir):
    def spark_hash(*fields: tuple[int, int]) -> int:
        state = 42
        for value, width in fields:
            state = xxhash.xxh64_intdigest(value.to_bytes(width, "little"), state)
        return state

    rows = read_stored_rows(sample_dir, "documents", "doc_id", "text", "source")
    doc_sizes, sizes = defaultdict(dict), Counter()
    for doc_id, text, source in rows:
        doc_sizes[source][doc_id] = len(text.encode().split())
        sizes[source] += doc_sizes[source][doc_id]
    weights, targets = dict(zip(sorted(sizes), cycle((5, 2, 1)))), {}
    while weights:
        words_per_weight = (
            Fraction(3, 2) * sizes.total() - sum(targets.values())
        ) / sum(weights.values())
        capped = {
            s: 2 * sizes[s]
            for s in weights
            if words_per_weight * weights[s] > 2 * sizes[s]
        }
        targets |= capped or {
            source: words_per_weight * weight for source, weight in weights.items()
        }
        weights = {
            source: weights[source] for source in weights.keys() - targets.keys()
        }

    def sample_source(source: str, trial: int) -> dict[int, int]:
        base_copies, fraction = divmod(Fraction(targets[source], sizes[source]), 1)
        hashes = {
            n: spark_hash((spark_hash((0, 4), (n, 8)), 8), (trial, 4))
            for n in doc_sizes[source]
        }
        return {
            n: doc_sizes[source][n] * (base_copies + (hashes[n] < fraction * 2**64))
            for n in hashes
        }

    sampled_sizes = {}
    for source, target in targets.items():
        samples = (
            sample_source(source, trial) for trial in range(jobs.TRAINING_MIX["draws"])
        )
        sampled_sizes |= min(
            samples, key=lambda sample: abs(sum(sample.values()) - target)
        )
    result = jobs.source_mix(spark, sample_dir).select("doc_id", "target", "taken")
    assert_same_rows(
        collect_tuples(result),
        [(n, float(targets[s]), sampled_sizes[n]) for n, _, s in rows],
    )


def test_output_columns_overwrite_conflicting_input_columns(spark):
    output_cols = ("target", "rate", "copies", "copy_number")
    docs = documents(spark, [(1, "a b", "web")]).withColumns(
        dict.fromkeys(output_cols, F.lit("old"))
    )
    weights = named_weights({"web": 1})
    assert collect_tuples(
        plan_mix(docs, weights, total_ratio=2).select(*output_cols)
    ) == [(4, 2, 2, "old")]
    mixed_df = mix_sources(docs, weights, total_ratio=2).select(*output_cols)
    assert collect_tuples(mixed_df) == [
        ("old", "old", "old", 1),
        ("old", "old", "old", 2),
    ]


def test_small_sources_with_uneven_document_sizes_approximate_targets(
    spark, sample_dir
):
    totals_df = (
        jobs.source_mix(spark, sample_dir).groupBy("source", "target").sum("taken")
    )
    for _, target, sampled_size in totals_df.collect():
        assert sampled_size == pytest.approx(target, rel=0.05)


def test_rows_with_null_ids_are_sampled_independently(spark):
    docs = spark.range(1, 2001).selectExpr(
        "bigint(NULL) AS doc_id", "'web' AS source", "id"
    )
    plan = plan_mix(docs, named_weights({"web": 1}), total_ratio=0.5, size=F.col("id"))
    assert plan.filter("copies = 1").count() == pytest.approx(1000, rel=0.1)


@pytest.mark.parametrize("draws", [1, 8])
def test_output_matches_plan_regardless_of_partitioning(spark, draws):
    rows = [*EDGE_CASE_DOCS, (1, prose(100_000, 1), "book"), (2, "left out", "spam")]
    rows += [(n, prose(300, n), "web") for n in range(10, 210)]
    docs = documents(spark, rows)
    weights = named_weights({"web": 1, "book": 2, None: 1})

    plan = plan_mix(docs, weights, total_ratio=1.5, draws=draws).collect()
    mixed_df = mix_sources(docs.repartition(5), weights, total_ratio=1.5, draws=draws)

    copies = defaultdict(set)
    for row in plan:
        copies[row.source].add(row.copies)
    assert (copies["spam"], copies["web"], copies[None]) == ({0}, {1, 2}, {4})
    assert mixed_df.columns == [*docs.columns, "copy_number"]
    expected = [
        (*row[:3], *CONFLICTING_COLUMNS, n + 1)
        for row in plan
        for n in range(row.copies)
    ]
    assert_same_rows(collect_tuples(mixed_df), expected)


@pytest.mark.parametrize("draws", [1, 4])
def test_skewed_source_stays_distributed_across_partitions(
    spark, configure, monkeypatch, draws
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    source_expr = "CASE WHEN id % 3 = 0 THEN 'huge' WHEN id > 9 THEN string(id % 500) END AS source"
    docs = spark.range(0, 3000, numPartitions=6).selectExpr(
        "id AS doc_id", source_expr, "'a b' AS text"
    )

    def build_plan():
        return plan_mix(docs, cyclic_weights((5, 2, 1)), total_ratio=1.5, draws=draws)

    full_broadcast_rows = collect_tuples(build_plan())
    monkeypatch.setattr(mixing, "BROADCAST_SOURCES", 10)
    rows = build_plan().withColumn("task", F.spark_partition_id()).collect()

    assert_same_rows([row[:-1] for row in rows], full_broadcast_rows)
    assert len(rows) == 3000
    assert len({row.task for row in rows if row.source == "huge"}) == 6
