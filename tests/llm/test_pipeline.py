"""Test the pipeline on a synthetic corpus with known cases. The insults and password are fake."""

from __future__ import annotations

from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import expr

import corpus_pipeline
from spendmill.session import materialize
from tests.compare import rows_of
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    LABELS_SCHEMA,
    make_df,
    generate_text,
    make_arrow_table,
    with_extra_columns,
)

TOXIC_DOC_IDS = range(0, 200, 8)
COPY, NEAR_COPY, SECRET, LONG = 200, 201, 202, 203


@pytest.fixture
def data_dir(tmp_path) -> str:
    labels = [(n, 1, int(n in TOXIC_DOC_IDS)) for n in range(150)]
    pq.write_table(make_arrow_table(LABELS_SCHEMA, labels), tmp_path / "labels.parquet")
    pq.write_table(
        make_arrow_table(DOCUMENTS_SCHEMA, []), tmp_path / "documents.parquet"
    )
    return str(tmp_path)


def test_each_stage_transforms_previous_stage_output(spark, data_dir):
    texts = {
        n: generate_text(n) + " numbskull dolt" * (n in TOXIC_DOC_IDS)
        for n in range(200)
    }
    texts |= {
        COPY: texts[1],
        NEAR_COPY: generate_text(-5, 30_000) + " more",
        LONG: generate_text(-5, 30_000),
    }
    texts[SECRET] = "use password=made-up-1 here"
    rows = [
        (n, text, "en", ["a", "b", None][n % 3], len(text)) for n, text in texts.items()
    ]
    rows += [rows[2], (None, None), (300, ""), (None, generate_text(777))]
    docs = with_extra_columns(
        make_df(spark, DOCUMENTS_SCHEMA, rows),
        "score",
        "key",
        "secrets",
        "copies",
        "ids",
    )
    # Deliberately corrupt one document with an invalid UTF-8 byte.
    docs = docs.withColumn("text", expr("if(doc_id = 5, text || string(X'FF'), text)"))
    columns, stage_outputs = docs.columns, []
    for _, stage in corpus_pipeline.STAGES:
        assert docs.columns == columns
        stage_outputs.append(docs := materialize(stage(spark, docs, data_dir)))
    non_toxic, deduplicated, redacted, mixed, packed = stage_outputs

    def count_ids(df) -> Counter:
        return Counter(doc_id for (doc_id,) in rows_of(df, "doc_id"))

    assert count_ids(non_toxic) == Counter(
        row[0] for row in rows if row[0] not in TOXIC_DOC_IDS
    )
    assert count_ids(non_toxic) - count_ids(deduplicated) == Counter(
        [COPY, LONG, 2, None]
    )
    assert count_ids(redacted) == count_ids(deduplicated)
    changed_rows = rows_of(
        redacted.exceptAll(deduplicated), "doc_id", "text", "n_chars"
    )
    assert changed_rows == [(SECRET, "use password=[REDACTED] here", 28)]
    assert (
        set(count_ids(mixed).values()) == {1, 2} and mixed.subtract(redacted).isEmpty()
    )
    assert count_ids(packed.filter("piece = 0")) == count_ids(mixed)


def test_empty_input_produces_no_sequences(spark, data_dir):
    corpus_pipeline.main([data_dir, f"{data_dir}/sequences"])
    assert spark.read.parquet(f"{data_dir}/sequences").isEmpty()
