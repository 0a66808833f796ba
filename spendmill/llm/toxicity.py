"""Lexicon-based toxicity scoring with fuzzy, context-aware matching.

The lexicon is learned from labelled documents in any language. A document's score depends only
on its text.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    count,
    exp,
    explode,
    lit,
    lower,
    regexp_extract_all,
    xxhash64,
)

from spendmill.llm.batches import map_text_batches
from spendmill.llm.lexicon import (
    FINDINGS_TYPE,
    WORD_PATTERN,
    ContextParams,
    Lexicon,
    Term,
)
from spendmill.llm.rows import (
    labelled_sample,
    restore_original_columns,
    nest_original_columns,
)
from spendmill.session import materialize

# Model features: intercept, total abuse, maximum window abuse, and an abuse-length interaction.
_FEATURE_EXPRS = [
    "1D",
    "log1p(abuse)",
    "log1p(coalesce(array_max(hits.window_abuse), 0D))",
    "least(abuse, 1D) * log((n_words + 100) / 400)",
]
# Under the prior, a single unquoted term makes a text toxic, but a single quoted term does not.
PRIOR_COEFFICIENTS = (-3.0, 3.0, 3.0, 0.0)

# Priors: vocabulary words per abusive term, and the toxic share of documents containing a term.
_WORDS_PER_TERM, _TERM_PRECISION = 300, 0.9
_MIN_WEIGHT, _MIN_BLAME = 0.3, 0.1


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon and the logistic regression coefficients that convert its hits to a score."""

    lexicon: Lexicon
    coefficients: tuple[float, ...] = PRIOR_COEFFICIENTS


def allowed_edits(word: str) -> int:
    """Return the maximum edit distance for a fuzzy match against a term."""
    return (len(word) >= 4) + (len(word) >= 9)


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    known_terms: Sequence[str] = (),
    max_examples: int = 50_000,
    context: ContextParams = ContextParams(),
) -> ToxicityModel:
    """Learn toxic terms from the labels, add the known terms, and fit the scoring coefficients.

    ``labels`` has ``doc_id`` and ``toxic``. At most ``max_examples`` labelled documents are used,
    deduplicated by text. Without labels, the lexicon contains only ``known_terms``.
    """
    sample = labelled_sample(
        documents.select("doc_id", "text"), labels, "toxic", max_examples
    )
    examples = materialize(sample.groupBy("text").agg(F.max("label").alias("label")))
    word_counts = materialize(
        examples.select(_distinct_words(), "label")
        .groupBy("word")
        .agg(F.sum("label").alias("toxic"), F.sum(1 - col("label")).alias("clean"))
    )
    n_toxic, n_clean = word_counts.agg(F.sum("toxic"), F.sum("clean")).first()
    base_rate = ((n_toxic or 0) + 1) / ((n_toxic or 0) + (n_clean or 0) + 10)

    weights = _learn_toxic_terms(examples, word_counts, base_rate)
    weights |= {word.lower(): 1.0 for word in known_terms}
    terms = tuple(
        Term(word, weight, allowed_edits(word)) for word, weight in weights.items()
    )
    lexicon = _suppress_false_fuzzy_matches(
        Lexicon(terms, context=context), word_counts, base_rate
    )
    return ToxicityModel(lexicon, _calibrate(_with_hits(examples, lexicon)))


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score`` (0 to 1), ``predicted`` (1 if score >= 0.5) and the lexicon ``hits``.

    Texts are never truncated. Null text is treated as empty and has no hits. Returns one row per
    input row, including duplicates. Other columns are preserved, including nulls, unless their
    names collide with an added column.
    """
    summands = (
        f"{coef!r}D * {expr}" for coef, expr in zip(model.coefficients, _FEATURE_EXPRS)
    )
    scored = (
        _with_hits(nest_original_columns(documents, "text"), model.lexicon)
        .withColumn("score", F.expr(f"1 / (1 + exp(-({' + '.join(summands)})))"))
        .withColumn("predicted", F.expr("int(score >= 0.5)"))
    )
    return restore_original_columns(scored, "score", "predicted", "hits")


def drop_toxic(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Filter out rows that ``score_toxicity`` predicts as toxic, leaving the rest unchanged."""
    return restore_original_columns(
        score_toxicity(nest_original_columns(documents, "text"), model).filter(
            "predicted = 0"
        )
    )


def _distinct_words() -> Column:
    words = regexp_extract_all(lower("text"), lit(WORD_PATTERN), 0)
    return explode(array_distinct(words)).alias("word")


def _with_hits(texts: DataFrame, lexicon: Lexicon) -> DataFrame:
    scanned = texts.withColumn(
        "found", map_text_batches(lexicon.scan, FINDINGS_TYPE, "text")
    )
    total_abuse_sql = (
        "aggregate(found.hits, 0D, (total, hit) -> total + hit.abuse) AS abuse"
    )
    return scanned.selectExpr("*", "found.n_words", "found.hits", total_abuse_sql)


def _learn_toxic_terms(
    examples: DataFrame, word_counts: DataFrame, base_rate: float
) -> dict[str, float]:
    """Map each word that explains toxic labels to its probability of being abusive.

    Words that only co-occur with abusive terms, e.g. in near-duplicates of one toxic text, are
    excluded. Each label is attributed to the text's words in proportion to their toxic document
    frequency, so such words always get a small attribution (``blame``).
    """
    if base_rate >= _TERM_PRECISION:
        return {}
    log_odds = (
        col("toxic") * math.log(_TERM_PRECISION / base_rate)
        + col("clean") * math.log((1 - _TERM_PRECISION) / (1 - base_rate))
        - math.log(_WORDS_PER_TERM)
    )
    weighted_words = word_counts.withColumn("weight", 1 / (1 + exp(-log_odds)))
    candidates = weighted_words.filter(col("weight") >= _MIN_WEIGHT)
    toxic_texts = examples.filter("label = 1").select(
        xxhash64("text").alias("example"), "text"
    )
    attributions = (
        toxic_texts.select("example", _distinct_words())
        .join(candidates, "word")
        .withColumn(
            "blame", col("toxic") / F.sum("toxic").over(Window.partitionBy("example"))
        )
    )
    terms = (
        attributions.filter(col("blame") >= _MIN_BLAME)
        .drop("example", "blame")
        .distinct()
    )
    return {
        row.word: row.weight for row in terms.orderBy(log_odds.desc(), "word").collect()
    }


def _suppress_false_fuzzy_matches(
    lexicon: Lexicon, word_counts: DataFrame, base_rate: float
) -> Lexicon:
    """Prevent benign words from being fuzzy-matched as misspelled terms.

    Fuzzy matches seen in at least as many clean texts as toxic ones are allowlisted. Singletons are
    a proxy for unseen variants: the lower their toxic rate, the less a new misspelling is trusted.
    """
    scanned = _with_hits(word_counts.withColumn("text", col("word")), lexicon)
    hits = scanned.selectExpr("word", "toxic", "clean", "inline(hits)")
    fuzzy_matches = materialize(
        hits.filter("edits > 0").select("word", "toxic", "clean", "term")
    )
    toxic_rate = (F.sum("toxic") + 1) / (count("*") + 1)
    singletons_by_term = fuzzy_matches.filter("toxic + clean = 1").groupBy("term")
    lifts = dict(
        singletons_by_term.agg((toxic_rate - base_rate) / (1 - base_rate)).collect()
    )

    def adjust_trust(term: Term) -> Term:
        return term._replace(trust=term.trust * max(lifts.get(term.word, 1.0), 0.0))

    # An ambiguous misspelling matches the first term, so sort to stop weak terms shadowing others.
    terms = tuple(
        sorted(map(adjust_trust, lexicon.terms), key=lambda t: -t.weight * t.trust)
    )
    allowlist = fuzzy_matches.filter("clean >= toxic").select("word")
    return Lexicon(
        terms, frozenset(row.word for row in allowlist.collect()), lexicon.context
    )


def _calibrate(examples: DataFrame) -> tuple[float, ...]:
    """Fit logistic regression by Newton's method, L2-regularized toward ``PRIOR_COEFFICIENTS``."""
    rounded_exprs = (
        f"round({expr}, 2) AS signal_{i}" for i, expr in enumerate(_FEATURE_EXPRS)
    )
    features_df = examples.selectExpr(*rounded_exprs, "label")
    grouped_rows = sorted(features_df.groupBy(features_df.columns).count().collect())
    matrix = np.array(grouped_rows, dtype=float).reshape(-1, len(_FEATURE_EXPRS) + 2)
    features = matrix[:, :-2]
    labels = matrix[:, -2]
    counts = matrix[:, -1]
    prior = np.array(PRIOR_COEFFICIENTS)

    def loss(coefs: np.ndarray) -> float:
        log_odds = features @ coefs
        log_loss = counts @ (np.logaddexp(0, log_odds) - labels * log_odds)
        return log_loss + ((coefs - prior) ** 2).sum() / 2

    coefs, step = prior, np.ones_like(prior)
    while np.abs(step).max() > 1e-6:
        probs = np.exp(-np.logaddexp(0, -features @ coefs))
        gradient = features.T @ (counts * (probs - labels)) + coefs - prior
        hessian = (features.T * (counts * probs * (1 - probs))) @ features + np.eye(
            len(prior)
        )
        step = np.linalg.solve(hessian, gradient)
        while loss(coefs - step) > loss(coefs):
            step /= 2
        coefs = coefs - step
    return tuple(coefs.tolist())
