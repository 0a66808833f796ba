"""Column helpers for text cells and the JSON payloads used to transfer and archive them."""

from __future__ import annotations

import operator
from collections.abc import Callable, Iterable, Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_position,
    array_size,
    coalesce,
    concat,
    contains,
    from_json,
    get,
    lit,
    lower,
    map_from_arrays,
    map_keys,
    map_values,
    nvl,
    octet_length,
    regexp_like,
    regexp_replace,
    repeat,
    replace,
    reverse,
    size,
    struct,
    to_json,
    transform,
    when,
)

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

_FRACTION = r"-?(?:0|[1-9]\d*+)\.\d++(?![eE])"
_JSON_STRING = r'"(?:[^"\\]++|\\.)*+"'
# Skips entire JSON strings so that digits inside them are never matched as numeric values.
_UP_TO_FRACTION = (
    rf'\G((?:{_JSON_STRING}|[^":]++|:(?!\s*+{_FRACTION}))*+:\s*+)({_FRACTION})'
)


def is_non_empty(text: Column | str) -> Column:
    """Return whether the text is neither null nor empty. Whitespace counts as non-empty."""
    return coalesce(text, lit("")) != ""


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once.

    A separate column does not guarantee this: Spark may inline its expression into a filter, or
    into a lambda body, where it is re-evaluated for every element.
    """
    return transform(array(value), func)[0]


def find_column_indices(
    header_row: Column | str, headers: Column | Sequence[str]
) -> Column:
    """Return the index of the first occurrence of each header, or -1 if it is missing."""
    if not isinstance(headers, Column):
        headers = lit(list(headers)).cast("array<string>")
    return transform(
        headers, lambda header: array_position(header_row, header).cast("int") - 1
    )


def get_cells_at(row: Column, indices: Column | str) -> Column:
    """Return a row's cells at the indices from ``find_column_indices``; missing cells are null."""
    return evaluate_once(
        row, lambda cells: transform(indices, lambda index: get(cells, index))
    )


def contains_any(text: Column | str, words: Iterable[str]) -> Column:
    """Return whether the text contains any of ``words``, ignoring case; false for null."""
    lowered = lower(coalesce(text, lit("")))
    return reduce(
        operator.or_, (lowered.contains(word.lower()) for word in words), lit(False)
    )


def parse_json(text: Column | str, data_type: str) -> Column:
    """Parse JSON as ``data_type``, returning null unless the text is exactly one such value.

    ``from_json`` ignores trailing content and accepts an object as a single-element array, so the
    text is parsed as the first element of a wrapper array padded with nulls. Input that closes
    the wrapper early loses the padding, and cannot forge it because the nulls outnumber its commas.
    Fractional numbers are quoted first, because they would otherwise be parsed as doubles and
    lose precision.
    """
    has_fraction = regexp_like(text, lit(rf":\s*+{_FRACTION}"))
    quoted = when(has_fraction, regexp_replace(text, _UP_TO_FRACTION, '$1"$2"'))
    comma_count = octet_length(text) - octet_length(replace(text, lit(",")))
    null_count = when(contains(text, lit("]")), comma_count + 1).otherwise(1)
    padded = concat(
        lit("["), nvl(quoted, text), repeat(lit(",null"), null_count), lit("]")
    )
    parsed = from_json(padded, f"array<{data_type}>", _STRICT_JSON_OPTIONS)
    return evaluate_once(
        parsed, lambda values: when(array_size(values) == null_count + 1, values[0])
    )


def payload_cells(payload: Column | str) -> Column:
    """Parse an archived JSON payload into a header-to-cell map; null if it is not a JSON object.

    Duplicate headers keep their last value, following the usual JSON convention.
    """

    def deduplicate_keys(cells: Column) -> Column:
        headers = reverse(map_keys(cells))
        values = reverse(map_values(cells))
        distinct_headers = array_distinct(headers)
        last_values = transform(
            distinct_headers, lambda header: values[array_position(headers, header) - 1]
        )
        has_duplicates = size(distinct_headers) < size(cells)
        return when(
            has_duplicates, map_from_arrays(distinct_headers, last_values)
        ).otherwise(cells)

    return evaluate_once(parse_json(payload, "map<string,string>"), deduplicate_keys)


def payload_values(payload: Column | str, headers: Sequence[str]) -> Column:
    """Return a payload's values for ``headers`` as an array, avoiding the cost of map lookups."""

    def build_schema(names: Iterable[str]) -> str:
        return f"struct<{', '.join(f'`{name}`: string' for name in names)}>"

    # Field lookup is case-insensitive, so use positional aliases for headers differing only in case.
    aliases = [f"cell_{index}" for index in range(len(headers))]
    cells = parse_json(payload, build_schema(headers)).cast(build_schema(aliases))
    return evaluate_once(
        cells, lambda parsed: array(*(parsed[alias] for alias in aliases))
    )


def json_object(*fields: Column | str) -> Column:
    """Serialise named columns to a JSON object, including null fields."""
    return to_json(struct(*fields), {"ignoreNullFields": "false", "timeZone": "UTC"})
