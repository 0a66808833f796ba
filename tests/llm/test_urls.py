"""Tests for URL rule matching and for the gradient-boosted classifier on held-out URLs."""

from __future__ import annotations

import math
import re
from collections import Counter
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from spendmill.llm import queries, urls
from spendmill.llm.boosting import BoostingParams, fit_trees
from tests.compare import rows_of
from tests.llm.corpus import (
    PAGES_SCHEMA,
    make_df,
    generate_text,
    sample_dir,
    read_sample_rows,
    with_extra_columns,
)

LABELLED_URLS_SCHEMA = pa.schema({"url": pa.string(), "blocked": pa.bool_()})


def made_up_url(seed: int) -> tuple[str, bool]:
    """Generate a synthetic (url, blocked) pair.

    Blocked URLs have a random hex host, an .xyz suffix, or a deep path with many query parameters.
    """
    rng = Random(seed)
    host = generate_text(seed, 1)
    suffix = rng.choice(["com", "org"])
    path = "news"
    kind = seed % 6
    num_params = rng.randrange(3)
    if kind == 0:
        host = f"{rng.getrandbits(24):06x}"
    elif kind == 1:
        suffix = "xyz"
    elif kind in (2, 3):
        path, num_params = "a/b/c/d" if kind == 2 else path, 6
    query = "&".join(f"p{n}=1" for n in range(num_params))
    return f"https://{host}.{suffix}/{path}/{seed}?{query}", kind < 3


@pytest.fixture(scope="module")
def model(spark):
    return urls.fit_url_model(
        make_df(spark, LABELLED_URLS_SCHEMA, map(made_up_url, range(900))), 600
    )


def test_model_generalises_to_held_out_urls(spark, model):
    holdout_df = make_df(
        spark, LABELLED_URLS_SCHEMA, map(made_up_url, range(900, 1500))
    )
    predictions = rows_of(urls.classify_urls(holdout_df, model), "verdict", "blocked")
    assert (
        np.mean(
            [(verdict == urls.BLOCK) == blocked for verdict, blocked in predictions]
        )
        > 0.97
    )


def test_boosting_outperforms_single_tree_on_circular_boundary(spark):
    points = np.random.default_rng(0).uniform(-1, 1, (3000, 2))
    labels = (points**2).sum(axis=1) < 0.5
    holdout_df = spark.createDataFrame(
        pa.table([*points[2000:].T, labels[2000:]], ["x", "y", "real"])
    )

    def compute_accuracy(num_trees: int) -> float:
        ensemble = fit_trees(
            "xy", points[:2000], labels[:2000] * 1.0, BoostingParams(num_trees, depth=2)
        )
        return (
            holdout_df.filter((ensemble.probability() > 0.5) == holdout_df.real).count()
            / 1000
        )

    assert compute_accuracy(1) < 0.8 and compute_accuracy(60) > 0.95


def test_parses_host_and_path_and_applies_longest_matching_rule(spark, model):
    cases = [
        (
            "http://A.Example.ORG/es/x?q=/#f",
            "a.example.org",
            "/es/x",
            "example.org/es/",
            "block",
        ),
        (
            "http://example.org/en/12",
            "example.org",
            "/en/12",
            "example.org/en/1",
            "block",
        ),
        ("http://example.org/ES/", "example.org", "/ES/", "org/", "allow"),
        ("http://myexample.org/es/", "myexample.org", "/es/", "org/", "allow"),
        ("x://É.com/de/?u=http://b.org/", "É.com", "/de/", "com/de/", "block"),
        ("://com/fr/\n1", "com", "/fr/\n1", "com/fr/", "allow"),
        ("http://example.org?/es/", "example.org", "", None),
        ("http://example.org:80/es/", "example.org:80", "/es/", None),
        ("example.org/es/", "", "", None),
        ("", "", "", None),
        (None, "", "", None),
    ]
    pages_df = make_df(
        spark, PAGES_SCHEMA, [(n, case[0]) for n, case in enumerate(cases)]
    )
    classified_df = urls.classify_urls(pages_df, model, queries.URL_RULES).drop("html")
    for row, case in zip(rows_of(classified_df), cases, strict=True):
        assert row[1 : len(case) + 1] == case
        if case[3] is None:
            assert row[5] == (urls.BLOCK if row[6] >= 0.5 else urls.ALLOW)


def test_computes_url_features(spark, model):
    url = "http://a-1.xyz/é😀/2?x=1&y"
    features = urls.add_url_features(
        make_df(spark, LABELLED_URLS_SCHEMA, [(url,)]), model.suffixes
    ).first()
    char_probs = [count / len(url) for count in Counter(url).values()]
    assert features.url_entropy == pytest.approx(
        -sum(p * math.log2(p) for p in char_probs)
    )
    assert (features.url_length, features.path_depth, features.n_parameters) == (
        25,
        2,
        2,
    )
    assert (features.digit_ratio, features.host_hyphens) == (3 / 25, 1)
    assert features.suffix_frequency == pytest.approx(1 / 6)
    assert features.suffix_risk == pytest.approx(150 * 0.5 / 170)


def test_preserves_extra_columns_with_long_urls_duplicates_and_null_ids(spark, model):
    rows = [
        (None, "http://a.com/" + "é9/" * 100_000),
        (1, "http://a.com/"),
        (1, "http://a.com/"),
    ]
    pages_df = with_extra_columns(
        make_df(spark, PAGES_SCHEMA, rows), "HOST", "suffix", "url_length"
    )
    classified_df = urls.classify_urls(pages_df, model).selectExpr(
        "host", "length(path)", "suffix", "row"
    )
    assert rows_of(classified_df) == [
        ("a.com", size, "mine", "mine") for size in (1, 1, 300_001)
    ]


def test_untrained_model_allows_urls_handles_empty_input_and_rejects_invalid_rules(
    spark,
):
    untrained_model = urls.fit_url_model(
        make_df(spark, LABELLED_URLS_SCHEMA, [(None, True), ("http://a.com/", None)])
    )
    pages_df = make_df(spark, PAGES_SCHEMA, [(1, "http://a.com/")])
    assert rows_of(urls.classify_urls(pages_df, untrained_model), "verdict") == [
        (urls.ALLOW,)
    ]
    assert urls.classify_urls(pages_df.limit(0), untrained_model).isEmpty()
    with pytest.raises(ValueError):
        urls.classify_urls(pages_df, untrained_model, {"com/": "maybe"})


def test_sample_query_avoids_python_udfs_and_model_blocks_only_unwanted_hosts(
    spark, capsys
):
    verdicts_df = queries.url_verdicts(spark, sample_dir())
    verdicts_df.explain()
    assert not re.search("Python|Arrow|Pandas", capsys.readouterr().out)
    rows = verdicts_df.collect()
    assert len(rows) == len(read_sample_rows("pages"))
    for row in (row for row in rows if row.rule is None):
        unwanted_words = set(row.host.replace("-", ".").split(".")) & set(
            urls.UNWANTED_HOST_WORDS
        )
        assert (row.verdict == urls.BLOCK) == bool(unwanted_words)
