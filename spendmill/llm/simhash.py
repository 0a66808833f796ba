"""Near-duplicate detection using SimHash fingerprints (Charikar, 2002) and BK-trees.

Fingerprints are deduplicated before searching. Those within a small Hamming distance agree on whole
blocks of bits (Manku et al., 2007), so each is assigned to a few buckets, with one BK-tree per
bucket. Buckets are hash-partitioned into cells, and oversized cells are split into shards. Each
shard searches its own trees locally. Only the trees of oversized cells are sent to the other shards
of their cell: by broadcast if their measured size is within a threshold, and by shuffle otherwise.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import combinations, count, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    lit,
    pmod,
    size,
    struct,
    xxhash64,
)

from spendmill.llm.batches import map_each_text
from spendmill.llm.bk_trees import BKForest, build_forest, find_spanning_edges
from spendmill.llm.rows import (
    document_key,
    restore_original_columns,
    nest_original_columns,
)
from spendmill.operators.components import find_connected_components
from spendmill.operators.groups import join_aggregates, top_per_group, with_group_totals
from spendmill.session import materialize, repartition_for_parallelism, get_parallelism

SEED = 42
BROADCAST_BYTES = 8 << 20

_SHINGLES_PER_BATCH = 1 << 15
# Blocks are chosen so that at most about this many unrelated fingerprints share a bucket.
_BUCKET_SIZE = 64
_NODE_BYTES = 8 * len(BKForest._fields)
_PROBE_COLUMNS = ["buckets AS in_buckets", "fingerprints AS probes"]
_FOREST_SCHEMA = "cell long, shard int, shards int, " + ", ".join(
    f"{name} array<long>" for name in BKForest._fields
)


def fingerprint(text: str, shingle_words: int = 3) -> int:
    """Compute a signed 64-bit SimHash: the bits set in over half of the shingles' XXH64 hashes.

    Words are split on ASCII whitespace and only A to Z are lowercased. A text with fewer than
    ``shingle_words`` words is a single shingle, and a text with no words returns 0.
    """
    words = text.encode().lower().split()
    width = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, offset, None) for offset in range(width)))
    )
    hashes = map(xxhash.xxh64_digest, shingles, repeat(SEED))
    bit_counts = np.zeros(64, np.int64)
    while digests := b"".join(islice(hashes, _SHINGLES_PER_BATCH)):
        bits = np.unpackbits(np.frombuffer(digests, np.uint8)).reshape(-1, 64)
        bit_counts += bits.sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(words) - width + 1), signed=True
    )


def find_near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    shard_size: int = 8192,
) -> DataFrame:
    """Cluster near-duplicates, returning ``doc_id``, ``fingerprint`` and ``component_id``.

    Fingerprints are connected if their Hamming distance is at most ``max_distance``. The component
    id is the smallest document id in the connected component. A task holds two shards of about
    ``shard_size`` fingerprints; this setting does not affect the result.

    Texts are never truncated. Null and empty texts have fingerprint 0, which matches like any
    other. Each input row, including duplicates, produces one output row. Rows with null ids are
    clustered normally, but the component id is null only if every id in the group is null. Other
    columns are ignored.
    """
    fingerprints = _compute_fingerprints(documents, shingle_words)
    groups = _cluster_fingerprints(fingerprints, max_distance, shard_size)
    components = with_group_totals(
        groups, ["root"], F.min("first.key.doc_id").alias("component_id")
    )
    joined = join_aggregates(
        fingerprints, components.select("fingerprint", "component_id"), ["fingerprint"]
    )
    return joined.select("key.doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    shard_size: int = 8192,
) -> DataFrame:
    """Keep the row with the smallest id in each group from ``find_near_duplicate_groups``.

    Exactly one row per group is returned, unchanged, even with null or duplicate ids; the text
    hash breaks ties.
    """
    fingerprints = _compute_fingerprints(documents, shingle_words)
    groups = _cluster_fingerprints(fingerprints, max_distance, shard_size)
    canonical_keys = (
        groups.groupBy("root").agg(F.min("first").alias("first")).select("first.key")
    )
    # Match the key types exactly so the join reuses the window's shuffle of the texts.
    key = document_key().cast(canonical_keys.schema["key"].dataType).alias("key")
    keyed = nest_original_columns(documents, "doc_id", "text").select("row", key)
    deduplicated = top_per_group(keyed, ["key"], ["key.doc_id"], 1)
    return restore_original_columns(deduplicated.join(canonical_keys, "key"))


def compute_bucket_masks(n_fingerprints: int, max_distance: int) -> list[int]:
    """Return signed bit masks; fingerprints within ``max_distance`` agree on at least one."""
    bits_needed = math.log2(max(n_fingerprints / _BUCKET_SIZE, 1))
    n_blocks = next(
        n for n in count(max_distance + 1) if 64 * (1 - max_distance / n) >= bits_needed
    )
    block_masks = [
        sum(1 << bit for bit in range(block, 64, n_blocks)) for block in range(n_blocks)
    ]
    bucket_masks = (
        sum(subset) for subset in combinations(block_masks, n_blocks - max_distance)
    )
    return [int.from_bytes(mask.to_bytes(8), signed=True) for mask in bucket_masks]


def build_fingerprint_edges(
    unique_fingerprints: DataFrame,
    max_distance: int,
    shard_size: int,
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Build (``node``, ``other``) edges that transitively connect near-duplicate fingerprints."""
    n_fingerprints = unique_fingerprints.count()
    masks = compute_bucket_masks(n_fingerprints, max_distance)
    n_cells = max(
        math.ceil(2 * n_fingerprints * len(masks) / shard_size),
        get_parallelism(unique_fingerprints.sparkSession),
    )
    bucket_keys = (
        xxhash64(lit(mask), col("fingerprint").bitwiseAND(mask)) for mask in masks
    )
    bucketed = unique_fingerprints.select(
        "fingerprint", explode(array(*bucket_keys)).alias("bucket")
    )
    n_shards = ceil(F.count("*") / shard_size).cast("int").alias("shards")
    with_shard_counts = with_group_totals(
        bucketed.withColumn("cell", pmod("bucket", n_cells)), ["cell"], n_shards
    )
    sharded = with_shard_counts.withColumn(
        "shard", pmod(F.hash("fingerprint"), "shards")
    )
    forests = materialize(
        sharded.groupBy("cell", "shard").applyInArrow(
            _build_shard_forest, _FOREST_SCHEMA
        )
    )

    def find_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in zip(*batch.columns)):
            *forest, buckets, fingerprints = (field.values.to_numpy() for field in row)
            edges = find_spanning_edges(
                BKForest(*forest), buckets, fingerprints, max_distance
            )
            yield pa.record_batch(list(edges), ["node", "other"])

    intra_shard = forests.selectExpr(*BKForest._fields, *_PROBE_COLUMNS)
    cross_shard = _join_shard_pairs(forests.filter("shards > 1"), broadcast_bytes)
    return intra_shard.unionByName(cross_shard).mapInArrow(
        find_edges, "node long, other long"
    )


def _join_shard_pairs(sharded_forests: DataFrame, broadcast_bytes: int) -> DataFrame:
    """Join each shard's fingerprints, as probes, to the trees of earlier shards in its cell."""
    join_keys = ["cell", "shard"]
    trees = sharded_forests.filter("shard < shards - 1").select(
        *join_keys, *BKForest._fields
    )
    earlier_shards = "explode(sequence(0, shard - 1)) AS shard"
    probes = sharded_forests.filter("shard > 0").selectExpr(
        "cell", earlier_shards, *_PROBE_COLUMNS
    )
    n_nodes = trees.agg(F.sum(size("edges"))).first()[0] or 0
    if n_nodes * _NODE_BYTES <= broadcast_bytes:
        return (
            repartition_for_parallelism(probes)
            .join(broadcast(trees), join_keys)
            .drop(*join_keys)
        )
    return repartition_for_parallelism(
        probes.join(trees.hint("merge"), join_keys).drop(*join_keys)
    )


def _compute_fingerprints(documents: DataFrame, shingle_words: int) -> DataFrame:
    simhash = map_each_text(
        lambda text: fingerprint(text, shingle_words), pa.int64(), "text"
    )
    return materialize(
        documents.select(document_key().alias("key"), simhash.alias("fingerprint"))
    )


def _cluster_fingerprints(
    fingerprints: DataFrame, max_distance: int, shard_size: int
) -> DataFrame:
    """Return each distinct ``fingerprint`` with its ``first`` document and component ``root``."""
    sort_key = struct(col("key.doc_id").isNull().alias("unnamed"), "key")
    unique_fingerprints = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min(sort_key).alias("first"))
    )
    roots = find_connected_components(
        build_fingerprint_edges(unique_fingerprints, max_distance, shard_size), []
    )
    with_roots = unique_fingerprints.join(
        roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    return with_roots.withColumn("root", coalesce("root", "fingerprint"))


def _build_shard_forest(shard: pa.Table) -> pa.Table:
    forest = build_forest(shard["bucket"].to_numpy(), shard["fingerprint"].to_numpy())
    shard_metadata = {name: shard[name][:1] for name in ("cell", "shard", "shards")}
    return pa.table(
        shard_metadata | {name: [values] for name, values in forest._asdict().items()}
    )
