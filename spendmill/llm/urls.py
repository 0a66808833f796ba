"""URL classification by explicit rules, falling back to boosted trees on lexical features.

Features, suffix statistics, rules and trees are all column expressions, so executors run no Python.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase, digits

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_overlap,
    avg,
    coalesce,
    col,
    concat,
    count,
    expr,
    lit,
    regexp_extract,
    split,
    translate,
    when,
)

from spendmill.llm.boosting import BoostedTrees, BoostingParams, fit_trees
from spendmill.llm.rows import (
    bounded_sample,
    restore_original_columns,
    nest_original_columns,
)
from spendmill.operators.groups import join_aggregates
from spendmill.session import materialize

ALLOW, BLOCK = "allow", "block"
# Hostname keywords that indicate gambling, pornography, drugs, piracy, tracking or spam.
UNWANTED_HOST_WORDS = (
    "ads adult bet bets betting casino escort pills poker porn spam tracker viagra warez xxx"
).split()

_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)(?:\?([^#]*))?"
# Pseudo-count for smoothing each suffix's block rate toward the overall rate.
_PRIOR_URLS = 20


def _char_count_sql(column: str, characters: str) -> str:
    return f"(length({column}) - length(translate({column}, '{characters}', '')))"


def _entropy_sql(column: str) -> str:
    chars = f"array_remove(array_distinct(split({column}, '')), '')"
    frequencies = (
        f"transform({chars}, c -> 1 - length(replace({column}, c)) / length({column}))"
    )
    return f"aggregate({frequencies}, 0D, (bits, share) -> bits - share * log2(share))"


FEATURES = {
    "url_length": "length(url)",
    "host_length": "length(host)",
    "path_length": "length(path)",
    "host_depth": _char_count_sql("host", "."),
    "path_depth": _char_count_sql("path", "/"),
    "host_hyphens": _char_count_sql("host", "-"),
    "digit_ratio": f"{_char_count_sql('url', digits)} / greatest(length(url), 1)",
    "host_digit_ratio": f"{_char_count_sql('host', digits)} / greatest(length(host), 1)",
    "url_entropy": _entropy_sql("url"),
    "host_entropy": _entropy_sql("host"),
    "n_parameters": "regexp_count(parameters, '[^&;]+')",
    "suffix_length": "length(suffix)",
    "suffix_frequency": "coalesce(suffix_share, 0D)",
    "suffix_risk": "coalesce(suffix_lift, 0D)",
}


@dataclass(frozen=True)
class UrlModel:
    """Boosted trees, plus the share of labelled URLs and excess block rate per host ``suffix``."""

    trees: BoostedTrees
    suffixes: DataFrame


def label_by_host_words(
    urls: DataFrame, keywords: Sequence[str] = UNWANTED_HOST_WORDS
) -> DataFrame:
    """Return weak labels for unlabelled data: ``url``, and ``blocked`` if its host has a keyword.

    The keywords are not model features, so the trees learn the lexical patterns of such URLs.
    """
    host_tokens = split(_extract_host(), "[^a-z]+")
    is_blocked = arrays_overlap(host_tokens, lit(list(keywords)).cast("array<string>"))
    return urls.select("url", is_blocked.alias("blocked"))


def fit_url_model(
    labelled: DataFrame,
    max_examples: int = 50_000,
    boosting: BoostingParams = BoostingParams(),
) -> UrlModel:
    """Fit a URL classifier on the ``url`` and ``blocked`` columns.

    Suffix statistics use all labelled URLs; the trees train on at most ``max_examples``. URLs are
    deduplicated and count as blocked if any duplicate is. Rows with a null in either column are
    dropped. With no training examples, the model allows everything.
    """
    valid_labels = labelled.select("url", col("blocked").cast("int")).dropna()
    deduped = materialize(
        valid_labels.groupBy("url").agg(F.max("blocked").alias("blocked"))
    )
    n_urls, base_rate = deduped.agg(
        count("*"), coalesce(avg("blocked"), lit(0.0))
    ).first()
    share = count("*") / max(n_urls, 1)
    lift = (F.sum("blocked") - base_rate * count("*")) / (count("*") + _PRIOR_URLS)
    by_suffix = _with_url_parts(deduped).groupBy("suffix")
    suffix_stats = materialize(
        by_suffix.agg(share.alias("suffix_share"), lift.alias("suffix_lift"))
    )
    sample = add_url_features(bounded_sample(deduped, max_examples), suffix_stats)
    examples = sorted(sample.select("blocked", *FEATURES).collect())
    matrix = np.array(examples, dtype=float).reshape(-1, 1 + len(FEATURES))
    return UrlModel(
        fit_trees(list(FEATURES), matrix[:, 1:], matrix[:, 0], boosting), suffix_stats
    )


def add_url_features(urls: DataFrame, suffix_stats: DataFrame) -> DataFrame:
    """Add ``host``, ``path`` and ``FEATURES``. Unseen suffixes get zero frequency and risk."""
    joined = join_aggregates(_with_url_parts(urls), suffix_stats, ["suffix"], "left")
    return joined.withColumns({name: expr(sql) for name, sql in FEATURES.items()})


def classify_urls(
    pages: DataFrame,
    model: UrlModel,
    rules: Mapping[str, str] | None = None,
    threshold: float = 0.5,
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict`` and ``block_probability`` for each ``url``.

    ``rules`` maps a host and path prefix, like ``example.org/shop/``, to ``ALLOW`` or ``BLOCK``.
    Rules also match subdomains. The longest match takes precedence, with ties broken by the longer
    host. If no rule matches, a URL is blocked when its probability is at least ``threshold``.

    A null URL is treated as empty. Empty URLs and URLs without ``://`` get an empty host and path.
    URLs are never truncated. Returns one row per input row, including duplicates. Other columns
    are preserved unless their names collide with an added column.
    """
    rules = rules or {}
    if invalid_verdicts := set(rules.values()) - {ALLOW, BLOCK}:
        raise ValueError(f"A rule must allow or block, not {sorted(invalid_verdicts)}")
    scored = add_url_features(
        nest_original_columns(pages, "url"), model.suffixes
    ).withColumns(
        {
            "rule": _longest_matching_rule(list(rules)),
            "block_probability": model.trees.probability(),
        }
    )
    block_rules = [rule for rule, verdict in rules.items() if verdict == BLOCK]
    rule = col("rule")
    blocked_by_model = col("block_probability") >= threshold
    is_blocked = when(rule.isNull(), blocked_by_model).otherwise(rule.isin(block_rules))
    classified = scored.withColumn("verdict", when(is_blocked, BLOCK).otherwise(ALLOW))
    return restore_original_columns(
        classified, "host", "path", "rule", "verdict", "block_probability"
    )


def _extract_url_part(group: int) -> Column:
    return regexp_extract(coalesce("url", lit("")), _URL_PARTS_PATTERN, group)


def _extract_host() -> Column:
    return translate(_extract_url_part(1), ascii_uppercase, ascii_lowercase)


def _with_url_parts(urls: DataFrame) -> DataFrame:
    parts = {
        "host": _extract_host(),
        "path": _extract_url_part(2),
        "parameters": _extract_url_part(3),
    }
    parsed = urls.withColumns({**parts, "url": coalesce("url", lit(""))})
    return parsed.withColumn(
        "suffix", expr("split_part(split_part(host, '.', -1), ':', 1)")
    )


def _longest_matching_rule(rules: Sequence[str]) -> Column:
    def matches(rule: str) -> Column:
        host, slash, path = rule.partition("/")
        host_matches = concat(lit("."), "host").endswith(f".{host.lower()}")
        return host_matches & col("path").startswith(slash + path)

    ranked = sorted(
        rules, key=lambda rule: (len(rule), len(rule.partition("/")[0])), reverse=True
    )
    return coalesce(
        *(when(matches(rule), rule) for rule in ranked), lit(None).cast("string")
    )
