"""Test ball-tree search against a brute-force reference."""

from __future__ import annotations

import math

import duckdb
import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from spendmill.llm import queries
from spendmill.llm.ball_tree import HIGHEST, LOWEST, EMPTY_SCORE, TopKSearch, build_tree
from spendmill.llm.queries_sql import NEAREST_EMBEDDINGS_SQL
from spendmill.llm.search import quantize, find_top_inner_products
from tests.compare import assert_matches_sql, rows_of
from tests.llm.corpus import make_df, sample_dir, with_extra_columns

EMBEDDINGS_SCHEMA = pa.schema(
    {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32())}
)


def brute_force_knn(vectors: dict[int, list[int]], query_ids, k: int) -> list[tuple]:
    def score(left: int, right: int) -> int:
        return min(
            max(sum(a * b for a, b in zip(vectors[left], vectors[right])), LOWEST),
            HIGHEST,
        )

    def find_top_k(query: int) -> list[tuple]:
        return sorted(
            (-score(query, vec_id), vec_id) for vec_id in vectors if vec_id != query
        )[:k]

    return [
        (q, rank, n, -s)
        for q in sorted(query_ids)
        for rank, (s, n) in enumerate(find_top_k(q), 1)
    ]


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.integers(-3, 3), min_size=3, max_size=3), min_size=1, max_size=40
    ),
    st.sampled_from([1, 2**27 + 1, 2**40]),
)
def test_single_tree_search_is_exact_with_ties_and_large_components(rows, scale):
    ids = np.arange(len(rows))
    vectors = np.array(rows) * scale
    search = TopKSearch(ids, vectors, np.full(len(ids), LOWEST), 3).run(
        build_tree(ids, vectors, 2)
    )
    actual = [
        (query, rank + 1, search.ids[query, rank], search.scores[query, rank])
        for query, rank in zip(*np.nonzero(search.scores != EMPTY_SCORE))
    ]
    assert actual == brute_force_knn(dict(enumerate(vectors.tolist())), ids, 3)


def test_bounds_prune_distant_nodes_and_duplicates_and_min_score_prunes_more():
    rng = np.random.default_rng(0)
    vectors = np.repeat(rng.integers(-200, 200, (16, 8)), 512, axis=0)
    ids = np.arange(len(vectors))
    tree = build_tree(ids, vectors, 32)
    query_ids = ids[::512]

    def count_comparisons(min_score: int) -> int:
        return (
            TopKSearch(query_ids, vectors[query_ids], np.full(16, min_score), 5)
            .run(tree)
            .compared
        )

    assert (
        count_comparisons(10**7)
        == 0
        < count_comparisons(LOWEST)
        < 0.1 * len(query_ids) * len(ids)
    )


def test_search_is_exact_across_multiple_shards_blocks_and_rounds(spark):
    points = np.random.default_rng(1).normal(size=(300, 6)).astype(np.float32)
    points[::3] = points[0]
    vectors = quantize(make_df(spark, EMBEDDINGS_SCHEMA, enumerate(points.tolist())))
    actual = find_top_inner_products(
        vectors.filter("vec_id % 7 = 0"), vectors, 5, 150, 60, leaf_size=4
    )
    quantized = dict(
        enumerate(np.floor(256 * points.astype(float)).astype(int).tolist())
    )
    assert rows_of(actual) == brute_force_knn(quantized, range(0, 300, 7), 5)


def test_search_handles_edge_case_vectors_and_empty_input(spark):
    rows = [
        (0, [1.0, -0.001]),
        (1, [2.0]),
        (1, [1.0]),
        (1, [1.0]),
        (2, []),
        (3, [0.5] * 50_000),
    ]
    rows += [
        (4, None),
        (5, [1.0, None]),
        (6, [math.nan]),
        (7, [-math.inf]),
        (None, [9.0]),
    ]
    vectors = quantize(
        with_extra_columns(
            make_df(spark, EMBEDDINGS_SCHEMA, rows), "vector", "score", "shard"
        )
    )
    valid = {0: [256, -1], 1: [256], 2: [], 3: [128] * 50_000}
    assert rows_of(find_top_inner_products(vectors, vectors, 5)) == brute_force_knn(
        valid, valid, 5
    )
    empty_df = quantize(make_df(spark, EMBEDDINGS_SCHEMA, []))
    assert find_top_inner_products(vectors, empty_df, 5).isEmpty()
    assert find_top_inner_products(empty_df, vectors, 5).isEmpty()


def test_sample_neighbours_match_reference_sql(spark):
    connection = duckdb.connect()
    connection.read_parquet(f"{sample_dir()}/embeddings.parquet").create_view(
        "embeddings"
    )
    actual = queries.nearest_embeddings(spark, sample_dir()).toArrow()
    assert_matches_sql(actual, connection, NEAREST_EMBEDDINGS_SQL)
