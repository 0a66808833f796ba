"""Test SimHash fingerprints, BK-trees and near-duplicate groups against brute-force references."""

from __future__ import annotations

import re
from random import Random

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st

from spendmill.llm import queries, simhash
from spendmill.llm.bk_trees import build_forest, hamming_distance, query_radius
from spendmill.operators.components import find_connected_components
from tests.compare import rows_of
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    make_df,
    generate_text,
    sample_dir,
    read_sample_rows,
    with_extra_columns,
)


def reference_simhash(text: str) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text)
    )
    starts = range(max(len(words) - 2, 1) if words else 0)
    hashes = [
        xxhash.xxh64(" ".join(words[n : n + 3]).encode(), 42).intdigest()
        for n in starts
    ]
    return sum(
        1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)
    )


def reference_component_ids(fingerprints: list[int]) -> list[int]:
    values = np.array([value % 2**64 for value in fingerprints], np.uint64)
    adjacency = np.bitwise_count(values[:, None] ^ values) <= 3
    labels = np.arange(len(fingerprints))
    while (
        labels != (new_labels := np.where(adjacency, labels, len(labels)).min(axis=1))
    ).any():
        labels = new_labels
    return labels.tolist()


def generate_similar_fingerprints(seed: int, count: int) -> list[int]:
    """Generate distinct signed fingerprints by flipping a few bits of earlier ones."""
    rng = Random(seed)
    fingerprints = [Random(seed).getrandbits(64)]
    while len(fingerprints) < count:
        flip_mask = sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 5)))
        fingerprints.append(rng.choice(fingerprints) ^ flip_mask)
    return sorted({value - 2**63 for value in fingerprints})


@settings(deadline=None, database=None)
@given(st.text("aAbÉé😀 \t\n\v\x1c\xa0", max_size=30))
def test_fingerprints_match_reference(text):
    assert simhash.fingerprint(text) % 2**64 == reference_simhash(text)


@pytest.mark.parametrize("radius", [0, 3, 64])
def test_radius_query_returns_exact_neighbours_in_probe_bucket(radius):
    values = np.array(generate_similar_fingerprints(radius, 400))
    forest = build_forest(values[::2] % 3, values[::2])
    probes = values[::3]
    batches = query_radius(forest, probes % 4, probes, radius)
    actual = sorted(pair for batch in batches for pair in zip(*batch))
    in_radius = hamming_distance(probes[:, None], forest.fingerprints) <= radius
    assert actual == list(
        zip(*np.nonzero(in_radius & (probes[:, None] % 4 == forest.buckets)))
    )


@pytest.mark.parametrize("count", [0, 10**8, 10**11])
def test_similar_fingerprints_share_a_bucket_at_any_corpus_size(count):
    masks = simhash.compute_bucket_masks(count, 3)
    rng = Random(0)
    for _ in range(2000):
        flip_mask = sum(1 << bit for bit in rng.sample(range(64), 3))
        assert any(not flip_mask & mask for mask in masks)
    assert all(count >> (mask % 2**64).bit_count() < 500 for mask in masks)


@pytest.mark.parametrize(("bound", "is_broadcast"), [(1 << 20, True), (1 << 10, False)])
def test_sharding_skewed_cell_preserves_components_with_or_without_broadcast(
    spark, capsys, bound, is_broadcast
):
    values = generate_similar_fingerprints(1, 1200)
    fingerprints_df = spark.createDataFrame(pa.table({"fingerprint": values}))
    edges = simhash.build_fingerprint_edges(
        fingerprints_df, 3, shard_size=16, broadcast_bytes=bound
    )
    edges.explain()
    assert ("BroadcastExchange" in capsys.readouterr().out) == is_broadcast
    expected = [
        (values[n], values[r])
        for n, r in enumerate(reference_component_ids(values))
        if n != r
    ]
    assert rows_of(find_connected_components(edges, [])) == expected


def test_deduplication_groups_edge_case_rows_and_keeps_one_per_group(spark):
    long_text = generate_text(0, 100_000)
    rows = [
        (None, None),
        (5, ""),
        (6, " \n"),
        (None, generate_text(1)),
        (None, generate_text(1).upper()),
    ]
    rows += [
        (2, long_text + " more"),
        (3, long_text),
        (4, generate_text(2)),
        (4, generate_text(2)),
        (4, generate_text(3)),
    ]
    input_df = with_extra_columns(
        make_df(spark, DOCUMENTS_SCHEMA, rows), "key", "fingerprint", "position", "root"
    )
    groups = simhash.find_near_duplicate_groups(input_df)
    assert rows_of(groups, "doc_id", "component_id") == [
        *[(None, None), (None, None), (None, 5), (2, 2), (3, 2)],
        *[(4, 4), (4, 4), (4, 4), (5, 5), (6, 5)],
    ]
    assert groups.filter(
        "doc_id = 3"
    ).first().fingerprint % 2**64 == reference_simhash(long_text)
    deduplicated = simhash.drop_near_duplicates(input_df)
    assert deduplicated.columns == input_df.columns
    assert rows_of(deduplicated, "doc_id", "key") == [
        (n, "mine") for n in (None, 2, 4, 4, 5)
    ]


def test_empty_input_produces_no_groups(spark):
    assert simhash.find_near_duplicate_groups(
        make_df(spark, DOCUMENTS_SCHEMA, [])
    ).isEmpty()


def test_sample_groups_match_brute_force(spark):
    rows = read_sample_rows("documents")
    fingerprints = [reference_simhash(row["text"] or "") for row in rows]
    expected = [
        (row["doc_id"], f"{value:016x}", rows[root]["doc_id"])
        for row, value, root in zip(
            rows, fingerprints, reference_component_ids(fingerprints)
        )
    ]
    assert rows_of(queries.near_duplicates(spark, sample_dir())) == expected
