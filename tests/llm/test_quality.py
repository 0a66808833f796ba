"""Test text statistics against a reference implementation, and learned rules on held-out data."""

from __future__ import annotations

import re
from collections import Counter
from random import Random

import numpy as np
import pyarrow as pa

from spendmill.llm import queries
from spendmill.llm.decision_lists import learn_decision_list
from spendmill.llm.quality import (
    fit_quality_rules,
    apply_quality_rules,
    compute_text_statistics,
)
from tests.compare import rows_of
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    LABELS_SCHEMA,
    documents,
    make_df,
    generate_text,
    sample_dir,
    read_sample_rows,
    with_extra_columns,
)

BASE_METRIC_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def reference_quality_metrics(text: str) -> tuple:
    word_regex = r"[^\x20\x09-\x0D]+"
    words = re.findall(word_regex, text)
    lines = text.split("\n")
    ngrams = [tuple(words[n : n + 5]) for n in range(len(words) - 4)]
    counts = Counter(ngrams)
    n_repeat_words = len(
        {n + k for n, ngram in enumerate(ngrams) if counts[ngram] > 1 for k in range(5)}
    )
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text)),
        sum(
            bool(re.search(word_regex, line)) and line in lines[:n]
            for n, line in enumerate(lines)
        ),
        n_repeat_words,
        len(words) < 10 or 100 * n_repeat_words > 20 * len(words),
    )


def test_text_statistics_match_reference(spark):
    parts = ["a ", "a ", "a ", "b ", "é😀", "\n", "\n", "\r", "\xa0", "\x1c", "<#"]
    texts = ["".join(Random(n).choices(parts, k=n % 60)) for n in range(300)]
    texts += [
        f"a b c d e {generate_text(0, n_words)} a b c d e"
        for n_words in (39, 40, 200_000)
    ]
    actual = rows_of(
        compute_text_statistics(documents(spark, texts)), "doc_id", *BASE_METRIC_COLUMNS
    )
    assert actual == [
        (n, *reference_quality_metrics(text)) for n, text in enumerate(texts)
    ]


def test_learns_conjunctions_from_noisy_labels_and_no_rules_from_pure_noise(spark):
    rng = np.random.default_rng(0)
    train, held_out = (
        {name: rng.uniform(size=4000) for name in "xyzw"} for _ in range(2)
    )

    def compute_labels(features: dict) -> np.ndarray:
        return (features["x"] > 0.6) & (features["y"] <= 0.4) | (features["z"] > 0.9)

    label_noise = rng.uniform(size=4000) < 0.03
    rules = learn_decision_list(train, compute_labels(train) ^ label_noise)
    assert sum(map(len, rules.rules)) <= 6
    held_out_df = spark.createDataFrame(
        pa.table(held_out | {"bad": compute_labels(held_out)})
    )
    assert (
        held_out_df.filter(rules.first_rule().isNotNull() != held_out_df.bad).count()
        < 40
    )
    assert learn_decision_list(train, label_noise).rules == ()


def test_edge_case_rows_are_classified_without_usable_labels(spark):
    rows = [(None, None), (1, ""), (2, generate_text(0)), (2, generate_text(0))]
    input_df = with_extra_columns(
        make_df(spark, DOCUMENTS_SCHEMA, rows),
        "kept",
        "n_words",
        "counts",
        "label",
        "words",
    )
    statistics = compute_text_statistics(input_df)
    rules = fit_quality_rules(
        statistics, make_df(spark, LABELS_SCHEMA, [(None, 0), (2, None)])
    )
    assert rows_of(
        apply_quality_rules(statistics, rules), "doc_id", "n_words", "kept", "words"
    ) == [
        (None, 0, False, "mine"),
        (1, 0, False, "mine"),
        *[(2, 60, True, "mine")] * 2,
    ]
    assert apply_quality_rules(
        compute_text_statistics(documents(spark, [])), rules
    ).isEmpty()


def test_rules_generalize_to_held_out_sample_labels(spark):
    statistics = compute_text_statistics(queries.read_documents(spark, sample_dir()))
    labels = spark.read.parquet(f"{sample_dir()}/labels.parquet")
    rules = fit_quality_rules(statistics, labels.filter("doc_id % 2 = 0"))
    held_out_df = apply_quality_rules(statistics, rules).join(
        labels.filter("doc_id % 2 = 1"), "doc_id"
    )
    confusion_matrix = Counter(
        rows_of(held_out_df.filter("NOT base_failed"), "quality", "kept")
    )
    assert confusion_matrix[1, False] <= 0.01 * confusion_matrix[1, True]
    assert confusion_matrix[0, True] <= 0.2 * confusion_matrix[0, False]


def test_sample_statistics_match_reference(spark):
    verdicts = queries.quality_verdicts(spark, sample_dir()).toArrow()
    expected = [
        (r["doc_id"], *reference_quality_metrics(r["text"] or ""))
        for r in read_sample_rows("documents")
    ]
    assert rows_of(verdicts, "doc_id", *BASE_METRIC_COLUMNS) == expected
    assert (True, True) not in rows_of(verdicts, "base_failed", "kept")
