"""Test source mixing targets against exact fractions, and the invariants of pivotal rounding."""

from __future__ import annotations

from collections import defaultdict
from fractions import Fraction
from itertools import cycle

import numpy as np
import pytest

from spendmill.llm import queries
from spendmill.llm.mixing import (
    apply_mix,
    assign_cyclic_weights,
    explode_mix_plan,
    pivotal_rounding,
    plan_mix,
    round_against_remainder,
)
from tests.compare import rows_of
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    make_df,
    generate_text,
    sample_dir,
    read_sample_rows,
    with_extra_columns,
)


def compute_exact_targets(sizes: dict[str | None, int]) -> dict[str | None, Fraction]:
    weights = dict(
        zip(sorted(sizes, key=lambda name: (name is None, name)), cycle([3, 1, 2]))
    )
    budget, targets = Fraction(3, 2) * sum(sizes.values()), {}
    while True:
        shares = {
            name: budget * weight / sum(weights.values())
            for name, weight in weights.items()
        }
        if not (capped := [name for name in shares if shares[name] > 2 * sizes[name]]):
            return targets | shares
        for name in capped:
            targets[name] = 2 * sizes[name]
            budget -= targets[name]
            del weights[name]


def assert_on_target(plan_rows) -> None:
    by_source = defaultdict(list)
    for row in plan_rows:
        by_source[row.source].append(row)
    sizes = {name: sum(row.size for row in rows) for name, rows in by_source.items()}
    for name, target in compute_exact_targets(sizes).items():
        rows = by_source[name]
        assert (
            abs(sum(row.taken for row in rows) - target)
            <= max(r.size for r in rows) / 2 + 1e-6
        )
        for row in rows:
            assert (row.source_size, row.target) == (
                sizes[name],
                pytest.approx(float(target)),
            )
            assert row.taken == row.size * row.copies <= 2 * row.size
            assert abs(row.copies - target / max(sizes[name], 1)) < 1


def test_pivotal_rounding_preserves_total_and_expected_values():
    rng = np.random.default_rng(0)
    probs = rng.uniform(size=12)
    sizes = [0, 1, 1, 900, *rng.integers(1, 50, 8)]
    trials = np.array(
        [pivotal_rounding(probs, sizes, rng.uniform(size=12)) for _ in range(8000)]
    )
    assert (((trials > 0) & (trials < 1)).sum(axis=1) <= 1).all()
    assert trials @ sizes == pytest.approx(probs @ sizes)
    assert trials.mean(axis=0) == pytest.approx(probs, abs=0.025)


def test_round_against_remainder_preserves_total_and_expected_values():
    rng = np.random.default_rng(0)
    sizes = [200, 90, 40]
    trials = [
        round_against_remainder(0.4, sizes, 1000, rng.uniform(size=3))
        for _ in range(8000)
    ]
    probs = np.array([[*rounded, remainder_prob] for rounded, remainder_prob in trials])
    assert np.isin(probs[:, :3], [0, 1]).all()
    assert probs @ [*sizes, 670] == pytest.approx(400)
    assert probs.mean(axis=0) == pytest.approx(0.4, abs=0.025)


@pytest.mark.parametrize("draw", [0.0, 0.5, 0.999])
def test_oversized_document_rounds_to_nearest_regardless_of_draw(draw):
    assert round_against_remainder(0.1, [600], 1000, [draw]) == (
        [0],
        pytest.approx(0.25),
    )
    assert round_against_remainder(0.9, [600], 1000, [draw]) == (
        [1],
        pytest.approx(0.75),
    )
    assert round_against_remainder(0.3, [900], 1000, [draw]) == ([0], 1)
    assert round_against_remainder(0.7, [1000], 1000, [draw])[0] == [1]


def test_source_meets_target_with_skewed_document_sizes(spark):
    sizes = [3000, 1700, 900] + [1 + n % 30 for n in range(400)]
    rows = [(n, generate_text(n, size), None, None) for n, size in enumerate(sizes)]
    corpus = make_df(spark, DOCUMENTS_SCHEMA, rows)
    plan = plan_mix(
        corpus, assign_cyclic_weights(corpus, [1]), total_share=1.4
    ).collect()
    assert sum(row.taken for row in plan) == pytest.approx(1.4 * sum(sizes), abs=15)


def test_multilevel_rounding_of_skewed_source_is_independent_of_partitioning(spark):
    sources = ["hot"] * 8 + ["Z", "é", "\U0001f600", "\uffee", None]
    rows = [
        (n, generate_text(n, 1 + n % 40), None, sources[n % 13]) for n in range(800)
    ]
    rows += [
        (800, None, None, "void"),
        (801, " \t", None, "void"),
        (802, "", None, "hot"),
    ]
    corpus = make_df(spark, DOCUMENTS_SCHEMA, rows)
    weights = assign_cyclic_weights(corpus, [3, 1, 2])
    plan = plan_mix(corpus, weights, 1.5, fan_in=8)
    assert_on_target(plan.collect())
    repartitioned_plan = plan_mix(corpus.repartition(7), weights, 1.5, fan_in=8)
    assert rows_of(plan, "doc_id", "copies") == rows_of(
        repartitioned_plan, "doc_id", "copies"
    )


def test_apply_mix_replicates_edge_case_rows_and_preserves_input_columns(spark):
    rows = [(1, "a b", None, "s")] * 3 + [
        (None, "c", None, "s"),
        (None, "d e f", None, "s"),
    ]
    rows += [
        (1, generate_text(0, 300_000), None, "s"),
        (2, "left out", None, "unweighted"),
    ]
    input_df = with_extra_columns(
        make_df(spark, DOCUMENTS_SCHEMA, rows), "key", "copies", "size", "weight"
    )
    weights = spark.createDataFrame(
        [("s", 1.0), ("unweighted", None)], ["source", "weight"]
    )
    plan = plan_mix(input_df, weights, total_share=5)
    assert rows_of(plan, "size", "occurrences", "taken") == [
        (1, 1, 2),
        (2, 1, 0),
        (2, 3, 12),
        (3, 1, 6),
        (300_000, 1, 600_000),
    ]
    weighted_df = input_df.filter("source = 's'")
    assert rows_of(apply_mix(input_df, plan)) == rows_of(weighted_df.union(weighted_df))


def test_explode_mix_plan_emits_one_row_per_occurrence_within_copy_limit(spark):
    rows = (
        [(1, "a b", None, "s")] * 7
        + [(2, "c", None, "s")] * 3
        + [(3, "d e f", None, "s")]
    )
    corpus = make_df(spark, DOCUMENTS_SCHEMA, rows + [(None, None, None, "s")] * 2)
    exploded = explode_mix_plan(
        plan_mix(corpus, assign_cyclic_weights(corpus, [1]), 2), rows_at_once=3
    )
    expected = [(None, 0, 0)] * 2 + [(1, 2, 4)] * 7 + [(2, 1, 2)] * 3 + [(3, 3, 6)]
    assert rows_of(exploded, "doc_id", "size", "taken") == expected


def test_empty_input_produces_empty_mix(spark):
    empty_df = make_df(spark, DOCUMENTS_SCHEMA, [])
    plan = queries.mix_plan(empty_df)
    assert apply_mix(empty_df, plan).isEmpty() and explode_mix_plan(plan).isEmpty()


def test_sample_mix_meets_source_targets(spark):
    plan = queries.source_mix(spark, sample_dir()).orderBy("doc_id").collect()
    sizes = [
        len((row["text"] or "").encode().split())
        for row in read_sample_rows("documents")
    ]
    assert [row.size for row in plan] == sizes
    assert_on_target(plan)
