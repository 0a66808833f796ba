"""Exact top-k maximum inner product search, with one ball tree per candidate shard.

Each query searches the shards in rounds that grow eightfold. Its kth best score after a round is
passed to all shards of the next as a lower bound for pruning tree nodes. A task holds one shard
and one block of queries, and neither side is ever broadcast.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    floor,
    lit,
    pmod,
    sequence,
    transform,
    xxhash64,
)

from spendmill.llm.ball_tree import LOWEST, EMPTY_SCORE, TopKSearch, build_tree
from spendmill.operators.groups import top_per_group
from spendmill.session import materialize, repartition_for_parallelism

_WAVE_GROWTH_FACTOR = 8
_RESULT_SCHEMA = "query_id long, vec_id long, score long"


def quantize(embeddings: DataFrame, scale: int = 256) -> DataFrame:
    """Quantize each ``embedding`` with ``floor(scale * x)``, returning ``vec_id`` and ``vector``.

    Integer scores are exact, so ties are reproducible across machines. Rows are dropped if the id
    or embedding is null, or a component is null or non-finite. Ids are deduplicated by keeping the
    lexicographically smallest vector. Other columns are ignored.
    """
    all_finite = (
        "forall(embedding, x -> coalesce(abs(double(x)) < double('inf'), false))"
    )
    valid = embeddings.select("vec_id", "embedding").filter(
        f"vec_id IS NOT NULL AND {all_finite}"
    )
    vector = transform("embedding", lambda x: floor(x.cast("double") * scale))
    quantized = valid.select(col("vec_id").cast("long"), vector.alias("vector"))
    return materialize(quantized.groupBy("vec_id").agg(F.min("vector").alias("vector")))


def find_top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    elements_per_shard: int = 1 << 21,
    elements_per_block: int = 1 << 19,
    leaf_size: int = 256,
) -> DataFrame:
    """Return each query's top ``k`` candidates as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs must come from ``quantize``. A shard holds about ``elements_per_shard`` vector
    elements and a query block about ``elements_per_block``; neither affects the result.

    A query never matches the candidate with its own id. Ties go to the smaller id. A query with
    fewer than ``k`` candidates returns them all, so an empty input produces no rows. Shorter
    vectors are zero-padded. Scores are clamped to the range of a long.
    """
    n_queries, n_candidates, dim = _get_input_dimensions(queries, candidates)
    parallelism = candidates.sparkSession.sparkContext.defaultParallelism
    min_shards_for_memory = math.ceil(n_candidates * dim / elements_per_shard)
    n_shards = max(
        min_shards_for_memory, min(parallelism, n_candidates // leaf_size), 1
    )
    sharded = candidates.select(
        "vec_id", "vector", _hash_bucket("vec_id", n_shards).alias("shard")
    )
    query_vectors = queries.selectExpr("vec_id AS query_id", "vector AS query")

    def search(block: pa.Table, shard: pa.Table) -> pa.Table:
        return _search_shard(block, shard, k, dim, leaf_size)

    top_k, n_searched = None, 0
    while n_searched < n_shards:
        round_size = min(
            max(n_searched * (_WAVE_GROWTH_FACTOR - 1), 1), n_shards - n_searched
        )
        n_blocks = max(
            math.ceil(n_queries * round_size / n_shards * dim / elements_per_block), 1
        )
        probes = _with_score_lower_bounds(query_vectors, top_k, k).withColumn(
            "step", _explode_range(n_searched, round_size)
        )
        probes = probes.withColumns(
            {
                "shard": (_hash_bucket("query_id", n_shards) + col("step")) % n_shards,
                "block": _hash_bucket(xxhash64("query_id"), n_blocks),
            }
        )
        replicated = sharded.withColumn("block", _explode_range(0, n_blocks))
        left, right = (
            repartition_for_parallelism(df, "shard", "block").groupBy("shard", "block")
            for df in (probes, replicated)
        )
        matches = left.cogroup(right).applyInArrow(search, _RESULT_SCHEMA)
        if top_k is not None:
            matches = matches.unionByName(top_k.drop("position"))
        top_k = materialize(
            top_per_group(matches, ["query_id"], [desc("score"), "vec_id"], k)
        )
        n_searched += round_size
    return top_k.select("query_id", col("position").alias("rank"), "vec_id", "score")


def _get_input_dimensions(
    queries: DataFrame, candidates: DataFrame
) -> tuple[int, int, int]:
    """Return the query count, candidate count and maximum vector length (at least 1)."""
    lengths = queries.selectExpr("true AS asks", "size(vector) AS length").union(
        candidates.selectExpr("false", "size(vector)")
    )
    aggregates = ["count_if(asks)", "count_if(NOT asks)", "greatest(max(length), 1)"]
    return tuple(lengths.selectExpr(*aggregates).first())


def _hash_bucket(key: Column | str, n_buckets: int) -> Column:
    return pmod(xxhash64(key), lit(n_buckets)).cast("int")


def _explode_range(start: int, count: int) -> Column:
    return explode(sequence(lit(start), lit(start + count - 1)))


def _with_score_lower_bounds(
    queries: DataFrame, top_k: DataFrame | None, k: int
) -> DataFrame:
    if top_k is None:
        return queries.withColumn("floor", lit(None).cast("long"))
    kth_scores = top_k.filter(col("position") == k).select(
        "query_id", col("score").alias("floor")
    )
    return queries.join(kth_scores, "query_id", "left")


def _search_shard(
    block: pa.Table, shard: pa.Table, k: int, dim: int, leaf_size: int
) -> pa.Table:
    query_ids = block["query_id"].to_numpy()
    lower_bounds = block["floor"].fill_null(LOWEST).to_numpy()
    search = TopKSearch(query_ids, _to_matrix(block["query"], dim), lower_bounds, k)
    if len(block) and len(shard):
        vectors = _to_matrix(shard["vector"], dim)
        search.run(build_tree(shard["vec_id"].to_numpy(), vectors, leaf_size))
    has_match = search.scores != EMPTY_SCORE
    matched_query_ids = np.repeat(query_ids, has_match.sum(axis=1))
    return pa.table(
        {
            "query_id": matched_query_ids,
            "vec_id": search.ids[has_match],
            "score": search.scores[has_match],
        }
    )


def _to_matrix(vectors: pa.ChunkedArray, dim: int) -> np.ndarray:
    matrix = np.zeros((len(vectors), dim), np.int64)
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix[np.arange(dim) < lengths[:, None]] = pc.list_flatten(vectors).to_numpy()
    return matrix
