"""Builders for small test corpora. All texts, URLs and pages in these tests are synthetic."""

from __future__ import annotations

import os
from collections.abc import Iterable
from itertools import product
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
LABELS_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "quality": pa.int32(), "toxic": pa.int32()}
)
PAGES_SCHEMA = pa.schema(
    {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()}
)

_VOCABULARY = [
    "".join(parts) for parts in product("ba de ki mo nu ra se to".split(), repeat=3)
]


def generate_text(seed: int, num_words: int = 60) -> str:
    return " ".join(Random(seed).choices(_VOCABULARY, k=num_words))


def make_arrow_table(schema: pa.Schema, rows: Iterable[tuple]) -> pa.Table:
    """Build an Arrow table, padding rows shorter than the schema with nulls."""
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def make_df(spark: SparkSession, schema: pa.Schema, rows: Iterable[tuple]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(schema, rows))


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    return make_df(spark, DOCUMENTS_SCHEMA, enumerate(texts))


def with_extra_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add string columns with the given names and the edge-case names ``row`` and ``a.b``."""
    return df.select("*", *(lit("mine").alias(name) for name in ("row", "a.b", *names)))


def sample_dir(scale: str = "sf0.01") -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def read_sample_rows(table_name: str, scale: str = "sf0.01") -> list[dict]:
    table = pq.read_table(f"{sample_dir(scale)}/{table_name}.parquet")
    return table.sort_by(table.column_names[0]).to_pylist()
