"""Extract the main text of web pages by comparing pages from the same host."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    length,
    lit,
    lower,
    make_valid_utf8,
    nullif,
    pmod,
    regexp_extract,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema

from spendmill.llm.batches import SLICE_BYTES, slices
from spendmill.llm.dom import parse
from spendmill.llm.wrappers import extract_articles
from spendmill.session import repartition_for_parallelism

# The target slice size is at least the page count divided by this, which caps the hosts to split.
MAX_SPLIT_HOSTS = 100_000
MAX_BATCH_CHARS = 8 << 20

_HOST = r"://(?:[^/?#@]*@)?([^/?#:]+)"
_ROW_OVERHEAD = 100


def extract_main_text(pages: DataFrame, cohort_size: int = 64) -> DataFrame:
    """Return each page's ``page_id``, ``url``, ``text`` extracted from ``html``, and ``n_chars``.

    Each host's pages are split into cohorts of about ``cohort_size``, and wrapper induction runs
    on all pages of each cohort. Pages are therefore shuffled and parsed only once, and large hosts
    are spread across tasks.

    The text has one line per block. It is empty for null or empty HTML and for boilerplate-only
    pages. Pages are never truncated. A page with no host, or the only page of its host, has no
    template and is extracted from its markup alone. Duplicates count once towards the template,
    but every input row produces one output row, even if the row or its id is duplicated. Other
    columns are ignored.
    """
    host = nullif(lower(regexp_extract("url", _HOST, 1)), lit(""))
    keyed_df = pages.select(
        "page_id",
        *(make_valid_utf8(name).alias(name) for name in ("url", "html")),
        xxhash64(host).alias("site"),
        host.isNull().alias("alone"),
        xxhash64("page_id", "url", "html").alias("turn"),
    )
    slice_size = max(cohort_size, math.ceil(pages.count() / MAX_SPLIT_HOSTS))
    slice_counts_df = keyed_df.groupBy("site").agg(
        ceil(count("*") / slice_size).alias("slices")
    )
    joined_df = keyed_df.join(
        broadcast(slice_counts_df.filter("slices > 1")), "site", "left"
    )
    salted_df = joined_df.withColumn("slice", pmod("turn", "slices"))
    sorted_df = repartition_for_parallelism(
        salted_df, "site", "slice"
    ).sortWithinPartitions("site", "slice", "turn")
    output_schema = keyed_df.select(
        "page_id", "url", col("html").alias("text")
    ).schema.toNullable()
    arrow_schema = to_arrow_schema(output_schema)

    def extract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        chunks = (
            batch[row_slice] for batch in batches for row_slice in slices(batch["html"])
        )
        rows = (row for chunk in chunks for row in chunk.to_pylist())
        buffer, buffer_size = [], 0
        for (_, _, has_no_host), group in groupby(
            rows, itemgetter("site", "slice", "alone")
        ):
            for cohort in (
                ([row] for row in group)
                if has_no_host
                else _batch_pages(group, cohort_size)
            ):
                texts = extract_articles(
                    [parse(row.pop("html") or "") for row in cohort]
                )
                buffer += [row | {"text": text} for row, text in zip(cohort, texts)]
                buffer_size += sum(len(text) + _ROW_OVERHEAD for text in texts)
                if buffer_size > SLICE_BYTES:
                    yield pa.RecordBatch.from_pylist(buffer, arrow_schema)
                    buffer, buffer_size = [], 0
        yield pa.RecordBatch.from_pylist(buffer, arrow_schema)

    extracted_df = sorted_df.drop("slices", "turn").mapInArrow(
        extract_partition, output_schema
    )
    return extracted_df.withColumn("n_chars", length("text").cast("long"))


def _batch_pages(pages: Iterable[dict], cohort_size: int) -> Iterator[list[dict]]:
    """Yield batches bounded by page count and total length, avoiding a single-page final batch."""
    buffer, buffered_chars = [], 0
    for page in pages:
        buffer.append(page)
        buffered_chars += len(page["html"] or "")
        if len(buffer) >= 2 * cohort_size or (
            buffered_chars >= 2 * MAX_BATCH_CHARS and len(buffer) > 1
        ):
            cohort, buffer = buffer[: len(buffer) // 2], buffer[len(buffer) // 2 :]
            buffered_chars = sum(len(page["html"] or "") for page in buffer)
            yield cohort
    yield buffer
