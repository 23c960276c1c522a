import math
import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from punchloom.llm import ranked_search as search
from punchloom.llm.ranked_search import BM25, ranked_search
from tests.llm.corpus import EDGE_CASE_DOCS, documents, prose
from tests.support import assert_same_rows, make_local_df, collect_tuples

QUERIES = [
    *((n, prose(6, -n)) for n in range(12)),
    (20, "RED red green"),
    (21, "blue"),
    (21, "delivered"),
    (22, "É É"),
    (23, "nowhere"),
    (24, None),
    (25, "?!"),
    (None, "a text, twice"),
]


def corpus() -> list[tuple]:
    """Build prose documents plus short texts with duplicate bags of words and tied distinct bags."""
    rng = random.Random(6)
    vocabulary = ["red", "Green", "blue", "other", "else"]
    texts = [prose(rng.randrange(80), n) for n in range(150)] + [prose(120_000, "long")]
    texts += [
        "-".join(rng.choices(vocabulary, k=rng.randint(1, 4))) for _ in range(600)
    ]
    rng.shuffle(texts)
    return [*enumerate(texts), *EDGE_CASE_DOCS]


def brute_force_ranking(rows: list[tuple], top: int, scoring: BM25) -> list[tuple]:
    def tokenize(text: str | None) -> list[bytes]:
        return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())

    bags = [
        (doc_id, Counter(tokenize(text))) for doc_id, text in rows if tokenize(text)
    ]
    num_docs = len(bags)
    total_terms = sum(bag.total() for _, bag in bags)
    doc_freq = Counter(term for _, bag in bags for term in bag)
    terms_by_query = defaultdict(set)
    for item_id, text in QUERIES:
        terms_by_query[item_id].update(tokenize(text))

    def compute_bm25(bag: Counter, query_terms: set) -> int:
        length_factor = (
            100
            - scoring.b_percent
            + scoring.b_percent * bag.total() * num_docs // total_terms
        )
        return sum(
            math.floor(1000 * math.log((2 * num_docs + 2) / (2 * doc_freq[term] + 1)))
            * (
                10**9
                * bag[term]
                // (1000 * bag[term] + scoring.k1_tenths * length_factor)
            )
            for term in query_terms & bag.keys()
        )

    ranking = []
    for item_id, query_terms in terms_by_query.items():
        hits = [
            (doc_id, score)
            for doc_id, bag in bags
            if (score := compute_bm25(bag, query_terms))
        ]
        hits.sort(key=lambda hit: (-hit[1], hit[0] is None, hit[0] or 0))
        ranking += [(item_id, rank, *hit) for rank, hit in enumerate(hits[:top], 1)]
    return ranking


def queries(spark):
    return make_local_df(
        spark, QUERIES, "item_id long, text string, query int, terms int, id int"
    )


@pytest.mark.parametrize(
    ("top", "scoring", "block_terms"),
    [(50, BM25(), 1000), (3, BM25(12, 75), 30), (2000, BM25(0, 100), 1000)],
    ids=["one block", "several blocks", "every match"],
)
def test_rankings_match_brute_force(spark, configure, top, scoring, block_terms):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "40"})
    rows = corpus()
    result = ranked_search(
        documents(spark, rows), queries(spark), top, scoring, block_terms=block_terms
    )
    assert_same_rows(collect_tuples(result), brute_force_ranking(rows, top, scoring))


def test_hash_collisions_do_not_merge_distinct_bags_of_words(spark, monkeypatch):
    monkeypatch.setattr(F, "xxhash64", lambda *columns: F.col("factor") % 2)
    rows = corpus()
    result = ranked_search(documents(spark, rows), queries(spark), 5)
    assert_same_rows(collect_tuples(result), brute_force_ranking(rows, 5, BM25()))


def test_large_equivalence_class_is_limited_before_shuffle(spark):
    bags_df = spark.range(0, 30_000, numPartitions=3).selectExpr(
        "id AS member",
        "100L AS factor",
        "array(4) AS terms",
        "array(int(id % 2) + 1) AS counts",
    )
    classes_df = search._classes(bags_df, 3)
    assert sorted(row.members for row in classes_df.collect()) == [[0, 2, 4], [1, 3, 5]]
    plan = (
        classes_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("Initial Plan")[0]
    )
    assert plan.count("Exchange") == 1
    assert re.search(r"WindowGroupLimit .* Partial", plan.partition("Exchange")[2])


def test_supports_string_ids_and_empty_inputs(spark):
    docs = make_local_df(
        spark, [("b", "x y"), ("a", "y x"), ("c", "z")], "url string, body string"
    )
    queries_df = make_local_df(spark, [("first", "X")], "name string, words string")
    column_args = {
        "id_col": "url",
        "text_col": "body",
        "query_id_col": "name",
        "query_text_col": "words",
    }

    result = ranked_search(docs, queries_df, **column_args)

    assert result.columns == ["name", "rank", "url", "score"]
    assert_same_rows(
        collect_tuples(result.drop("score")), [("first", 1, "a"), ("first", 2, "b")]
    )
    assert ranked_search(docs.limit(0), queries_df, **column_args).isEmpty()
    assert ranked_search(docs, queries_df.limit(0), **column_args).isEmpty()


def test_length_factor_does_not_overflow_on_large_corpus(spark):
    doc_length = 2_000_000_000
    num_docs = 10**11
    total_terms = 7 * 10**13
    (factor,) = spark.sql(
        f"SELECT {BM25().length_factor(str(doc_length), num_docs, total_terms)}"
    ).first()
    assert factor == 50 + 50 * doc_length * num_docs // total_terms
