"""Text quality filtering with fixed thresholds and rules learned from labelled statistics."""

from __future__ import annotations

from collections import Counter
from itertools import islice
from string import ascii_uppercase, digits, punctuation

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, xxhash64

from spendmill.llm.batches import map_each_text
from spendmill.llm.decision_lists import (
    CoveringParams,
    DecisionList,
    learn_decision_list,
)
from spendmill.llm.rows import (
    labelled_sample,
    restore_original_columns,
    nest_original_columns,
)

WINDOW_WORDS = 5
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
# Maps each output column to the characters it counts.
CHARACTER_COUNTS = {
    "n_symbols": "#*$%&|<>",
    "n_capitals": ascii_uppercase,
    "n_digits": digits,
    "n_punctuation": punctuation,
    "n_sentence_marks": ".!?",
}
STATISTICS = [
    "n_words",
    "word_chars",
    "n_distinct_words",
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
    *CHARACTER_COUNTS,
]
# Features available to rules, as (numerator, denominator): a raw count or a ratio of two counts.
FEATURES = {
    "words": ("n_words", "1"),
    "mean_word_length": ("word_chars", "n_words"),
    "distinct_word_share": ("n_distinct_words", "n_words"),
    "repeat_word_share": ("n_repeat_words", "n_words"),
    "words_per_line": ("n_words", "n_lines"),
    "dup_line_share": ("n_dup_lines", "n_lines"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "sentence_marks_per_word": ("n_sentence_marks", "n_words"),
    "capital_share": ("n_capitals", "word_chars"),
    "digit_share": ("n_digits", "word_chars"),
    "punctuation_share": ("n_punctuation", "word_chars"),
}

_STATISTICS_TYPE = pa.struct(dict.fromkeys(STATISTICS, pa.int64()))
_WHITE_SPACE = list(b" \t\n\v\f\r")
_CHARACTER_CLASSES = np.array(
    [
        [chr(code) in chars for code in range(256)]
        for chars in CHARACTER_COUNTS.values()
    ],
    int,
)


def compute_text_statistics(documents: DataFrame) -> DataFrame:
    """Add the ``STATISTICS`` of ``text`` and a ``base_failed`` flag for short or repetitive texts.

    Words are split on ASCII whitespace, and blank lines are ignored. ``n_dup_lines`` counts
    duplicates of an earlier line. ``n_repeat_words`` counts words covered by a repeated 5-gram.

    Texts are never truncated. Null and empty texts have all-zero counts and are flagged. Every
    input row, including duplicates, produces one output row. Other columns are preserved,
    including nulls, unless their name collides with an added column.
    """
    counts = map_each_text(_compute_text_counts, _STATISTICS_TYPE, "text").alias(
        "counts"
    )
    stats_df = (
        nest_original_columns(documents, "text")
        .select("row", counts)
        .select("row", "counts.*")
    )
    fail_condition = f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words"
    return restore_original_columns(
        stats_df.withColumn("base_failed", expr(fail_condition)),
        *STATISTICS,
        "base_failed",
    )


def fit_quality_rules(
    stats_df: DataFrame,
    labels: DataFrame,
    max_examples: int = 50_000,
    covering_params: CoveringParams = CoveringParams(),
) -> DecisionList:
    """Learn rules that reject texts labelled ``quality`` 0 that pass the fixed thresholds.

    Uses at most ``max_examples`` deduplicated, labelled rows from ``compute_text_statistics``.
    No rules are learned unless both classes are present.
    """
    features_df = _with_features(
        stats_df.filter("NOT base_failed").select("doc_id", *STATISTICS)
    )
    sample_df = labelled_sample(features_df, labels, "quality", max_examples).select(
        "label", *FEATURES
    )
    table = (
        sample_df.distinct()
        .orderBy(xxhash64(*sample_df.columns))
        .limit(max_examples)
        .toArrow()
    )
    features = {name: table[name].to_numpy() for name in FEATURES}
    return learn_decision_list(
        features, table["label"].to_numpy() == 0, covering_params
    )


def apply_quality_rules(stats_df: DataFrame, rules: DecisionList) -> DataFrame:
    """Add a ``kept`` flag and the first rejecting ``rule`` to ``compute_text_statistics`` output.

    Other columns are preserved unless their name collides with an added column.
    """
    features_df = _with_features(
        nest_original_columns(stats_df, *STATISTICS, "base_failed")
    )
    with_rule_df = features_df.withColumn("rule", rules.first_rule())
    flagged_df = with_rule_df.withColumn(
        "kept", expr("NOT base_failed AND rule IS NULL")
    )
    return restore_original_columns(flagged_df, "kept", "rule")


def _with_features(stats_df: DataFrame) -> DataFrame:
    ratios = {
        name: f"{num} / greatest({denom}, 1)" for name, (num, denom) in FEATURES.items()
    }
    return stats_df.withColumns({name: expr(ratio) for name, ratio in ratios.items()})


def _compute_text_counts(text: str) -> tuple[int, ...]:
    data = text.encode()
    words = data.split()
    lines = [line for line in data.split(b"\n") if line.strip()]
    byte_counts = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
    return (
        len(words),
        len(text) - int(byte_counts[_WHITE_SPACE].sum()),
        len(set(words)),
        len(lines),
        len(lines) - len(set(lines)),
        _count_repeated_words(words),
        *(_CHARACTER_CLASSES @ byte_counts).tolist(),
    )


def _count_repeated_words(words: list[bytes]) -> int:
    def iter_ngrams():
        return zip(*(islice(words, offset, None) for offset in range(WINDOW_WORDS)))

    ngram_counts = Counter(iter_ngrams())
    if len(ngram_counts) > len(words) - WINDOW_WORDS:
        return 0
    is_repeated = (
        np.fromiter(map(ngram_counts.__getitem__, iter_ngrams()), np.int64) > 1
    )
    return int(
        np.count_nonzero(np.convolve(is_repeated, np.ones(WINDOW_WORDS, np.int8)))
    )
