"""Helpers for preserving input columns across an operator and drawing bounded training samples."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, pmod, struct, xxhash64

from spendmill.session import materialize

WORD = r"[^\x20\x09-\x0D]+"

_DRAW_RESOLUTION = 1 << 52


def nest_original_columns(df: DataFrame, *required_columns: str) -> DataFrame:
    """Nest all columns in a ``row`` struct so they cannot collide with intermediate columns.

    The ``required_columns`` also remain at the top level.
    """
    return df.select(struct("*").alias("row"), *required_columns)


def restore_original_columns(df: DataFrame, *added_columns: str) -> DataFrame:
    """Undo ``nest_original_columns``.

    The ``added_columns`` are appended, or replace original columns of the same name.
    """
    row = col("row")
    for name in added_columns:
        row = row.withField(name, col(name))
    return df.select(row.alias("row")).select("row.*")


def document_key() -> Column:
    """Return a non-null composite key that distinguishes documents with duplicate or null ids."""
    return struct("doc_id", xxhash64("text").alias("text_hash"))


def uniform_draw(*columns: Column | str) -> Column:
    """Hash ``columns`` to a deterministic pseudorandom number in [0, 1)."""
    return pmod(xxhash64(*columns), lit(_DRAW_RESOLUTION)) / _DRAW_RESOLUTION


def bounded_sample(df: DataFrame, limit: int) -> DataFrame:
    """Sample at most ``limit`` rows, independently of partitioning. Expects distinct rows."""
    sample_key = uniform_draw(*df.columns)
    # Prefilter so that only about ``limit`` rows reach the final sort.
    fraction = (1.1 * limit + 100) / max(df.count(), 1)
    return df.filter(sample_key < fraction).orderBy(sample_key).limit(limit)


def labelled_sample(
    df: DataFrame, labels: DataFrame, label_column: str, limit: int
) -> DataFrame:
    """Sample the rows of at most ``limit`` labelled ids, adding a binary ``label`` column.

    Null ids and labels are dropped. Conflicting labels for an id resolve to the maximum.
    """
    binary_labels = labels.select(
        "doc_id", (col(label_column).cast("int") > 0).cast("int").alias("label")
    )
    unique_labels = (
        binary_labels.dropna().groupBy("doc_id").agg(F.max("label").alias("label"))
    )
    matched_labels = materialize(
        unique_labels.join(df.select("doc_id").distinct(), "doc_id", "left_semi")
    )
    return df.join(broadcast(bounded_sample(matched_labels, limit)), "doc_id")
