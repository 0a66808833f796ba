"""Detect and redact secrets using regex patterns and assignments to sensitive names."""

from __future__ import annotations

import re
from codecs import BOM_UTF32_BE

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_join,
    array_prepend,
    coalesce,
    concat,
    decode,
    encode,
    get,
    least,
    lit,
    size,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)

from spendmill.functions.cells import evaluate_once
from spendmill.llm.assignments import find_sensitive_literals
from spendmill.llm.batches import map_text_batches
from spendmill.llm.rows import restore_original_columns, nest_original_columns

# Patterns always reported as secrets, as (regex, minimum length of the capture group).
SECRET_PATTERNS = {
    "assign": (
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    "access": (r"(AKIA[A-Z0-9]+)", 20),
    "hex": (r"([0-9a-f]{24,})", 24),
}
NAMED_KIND = "named"
SECRET_KINDS = [*SECRET_PATTERNS, NAMED_KIND]
# Vocabulary for scoring names: the confidence that each word indicates a secret, qualifiers that
# make a key definitely secret, and suffixes that indicate metadata about a secret.
SENSITIVE_WORDS = {
    "apikey": 1.0,
    "credential": 1.0,
    "passphrase": 1.0,
    "passwd": 1.0,
    "password": 1.0,
    "secret": 1.0,
    "pass": 0.9,
    "pwd": 0.9,
    "token": 0.9,
    "auth": 0.8,
    "authorization": 0.8,
    "bearer": 0.8,
    "key": 0.6,
    "salt": 0.6,
}
KEY_QUALIFIERS = frozenset(
    "access api encryption license master private signing".split()
)
METADATA_WORDS = frozenset(
    "count dir endpoint env field file header hint id label length name path policy prompt size "
    "timeout ttl type uri url".split()
)
# Placeholder values that are not real secrets.
PLACEHOLDER = (
    r"(?i)^(?:none|null|nil|true|false|undefined|required|optional|string|changeme|example.*"
    r"|your[ _-].*|<.*>|\[.*\]|\{.*\}|%.*[%s]|[x*.#_-]+)$"
)
REDACTION_MARKER = "[REDACTED]"

_NAME_WORD = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+")
_PREFILTER_PATTERN = r"[:=(]|</|#define|AKIA|[0-9a-f]{24}"
_COMPILED_PATTERNS = [
    (re.compile(pattern, re.ASCII), min_length)
    for pattern, min_length in SECRET_PATTERNS.values()
]
_MATCH_TYPE = pa.struct(
    {
        "start": pa.int64(),
        "kind": pa.int32(),
        "end": pa.int64(),
        "match_start": pa.int64(),
    }
)
_ASSIGNMENT_TYPE = pa.struct(
    {
        "name": pa.string(),
        "sensitivity": pa.float64(),
        "start": pa.int64(),
        "end": pa.int64(),
        "literal": pa.string(),
        "quoted": pa.bool_(),
        "value_length": pa.int64(),
    }
)
_LEX_RESULT_TYPE = pa.struct(
    {"matches": pa.list_(_MATCH_TYPE), "pairs": pa.list_(_ASSIGNMENT_TYPE)}
)


def find_secrets(documents: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Add a ``secrets`` array of spans in ``text``, sorted by start, then ``SECRET_KINDS`` order.

    Each span has a ``kind``, a ``start`` and exclusive ``end`` in code points, the ``name`` it is
    assigned to (if detected by name) and a ``score``. Matches of ``SECRET_PATTERNS`` score 1. A
    literal scores its name's sensitivity times a heuristic score for its value. It is reported as
    ``NAMED_KIND`` if it scores at least ``threshold``, unless a pattern matches the same span.
    ``match_start`` is the start of the full match: the keyword for an ``assign`` match (not itself
    part of the secret), and ``start`` otherwise.

    Texts are never truncated; null and empty texts have no spans. Each input row, including
    duplicates, produces one output row. Other columns are preserved, nulls included, except that
    an existing ``secrets`` column is replaced.
    """
    lexed = nest_original_columns(documents, "text").withColumn(
        "lexed", map_text_batches(_lex_batch, _LEX_RESULT_TYPE, "text")
    )

    def to_sortable_span(
        span: Column,
        kind: Column,
        name: Column,
        score: Column,
        match_start_field="start",
    ) -> Column:
        fields = {"start": span["start"], "kind": kind, "end": span["end"]}
        fields |= {
            "doubt": 1 - score,
            "name": name,
            "match_start": span[match_start_field],
        }
        return struct(*(column.alias(field) for field, column in fields.items()))

    def is_not_duplicate(span: Column, index: Column) -> Column:
        previous = get("spans", index - 1)
        same_range = previous["start"].eqNullSafe(span["start"]) & previous[
            "end"
        ].eqNullSafe(span["end"])
        return span["name"].isNull() | ~same_range

    def to_output_span(span: Column) -> Column:
        kind = get(lit(SECRET_KINDS), span["kind"])
        score = 1 - span["doubt"]
        other_fields = (span[field].alias(field) for field in ("start", "end", "name"))
        match_start = span["match_start"].alias("match_start")
        return struct(
            kind.alias("kind"), *other_fields, score.alias("score"), match_start
        )

    null_name = lit(None).cast("string")
    named_kind_index = lit(SECRET_KINDS.index(NAMED_KIND))
    pattern_spans = transform(
        "lexed.matches",
        lambda m: to_sortable_span(m, m["kind"], null_name, lit(1.0), "match_start"),
    )
    named_spans = transform(
        "lexed.pairs",
        lambda p: to_sortable_span(
            p, named_kind_index, p["name"], _score_assignment(p)
        ),
    )
    likely_secrets = F.filter(named_spans, lambda span: span["doubt"] <= 1 - threshold)
    with_spans = lexed.withColumn(
        "spans", sort_array(concat(pattern_spans, likely_secrets))
    )
    secrets = transform(F.filter("spans", is_not_duplicate), to_output_span)
    return restore_original_columns(
        with_spans.withColumn("secrets", secrets), "secrets"
    )


def redact_secrets(
    documents: DataFrame, threshold: float = 0.5, marker: str = REDACTION_MARKER
) -> DataFrame:
    """Replace the ``find_secrets`` spans in ``text`` with ``marker``, merging overlapping spans.

    All rows and other columns are preserved. Texts without secrets, including nulls, are unchanged.
    """
    scanned = find_secrets(nest_original_columns(documents, "text"), threshold)
    # With starts and ends sorted independently, each gap runs from an end to the next start.
    gap_starts = array_prepend(sort_array("secrets.end"), lit(0).cast("long"))
    gap_ends = array_append("secrets.start", F.length("text").cast("long"))

    def join_gaps(utf32_text: Column) -> Column:
        """Join the text between spans with ``marker``.

        UTF-32 can be sliced without scanning from the start. Each slice needs a byte-order mark.
        """

        def decode_gap(start: Column, end: Column) -> Column:
            with_bom = concat(
                lit(BOM_UTF32_BE), utf32_text.substr(4 * start + 1, 4 * (end - start))
            )
            return when(start <= end, decode(with_bom, "UTF-32"))

        return array_join(zip_with(gap_starts, gap_ends, decode_gap), marker)

    redacted = when(
        size("secrets") > 0, evaluate_once(encode("text", "UTF-32"), join_gaps)
    )
    return restore_original_columns(
        scanned.withColumn("text", coalesce(redacted, "text")), "text"
    )


def name_sensitivity(name: str) -> float:
    """Score from 0 to 1 how strongly a name (``dbPassword``, ``SIGNING_KEY``) suggests a secret."""
    words = [word.lower() for word in _NAME_WORD.findall(name)]
    if not words or words[-1] in METADATA_WORDS or "public" in words:
        return 0.0
    if "key" in words and KEY_QUALIFIERS.intersection(words):
        return 1.0
    singular_words = (word.removesuffix("s") for word in words)
    return max(SENSITIVE_WORDS.get(word, 0.0) for word in (*words, *singular_words))


def _score_assignment(assignment: Column) -> Column:
    """Score an assignment as its name's sensitivity times a heuristic score for its value.

    Quoted, long and mixed-character values score higher than plain words and identifiers.
    """
    literal = assignment["literal"]
    length = assignment["value_length"]
    signals = [
        (assignment["quoted"], 0.35),
        (literal.rlike(r"[^\p{L}\s_.,:!?-]") & literal.rlike(r"\p{L}"), 0.4),
        (length >= 16, 0.05),
        (literal.contains(" "), -0.2),
    ]
    value_score = sum(
        (when(signal, weight).otherwise(0.0) for signal, weight in signals), lit(0.25)
    )
    is_candidate = (length >= 6) & ~literal.rlike(PLACEHOLDER)
    return when(
        is_candidate, assignment["sensitivity"] * least(value_score, lit(1.0))
    ).otherwise(0.0)


def _lex_batch(texts: list[str]) -> list[tuple[list, list]]:
    prefilter_mask = pc.match_substring_regex(
        pa.array(texts, pa.string()), _PREFILTER_PATTERN
    ).to_pylist()
    return [
        _lex_text(text) if should_scan else ([], [])
        for text, should_scan in zip(texts, prefilter_mask)
    ]


def _lex_text(text: str) -> tuple[list, list]:
    matches = [
        (match.start(1), kind_index, match.end(1), match.start())
        for kind_index, (pattern, min_length) in enumerate(_COMPILED_PATTERNS)
        for match in pattern.finditer(text)
        if len(match[1]) >= min_length
    ]
    return matches, list(find_sensitive_literals(text, name_sensitivity))
