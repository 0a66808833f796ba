"""Test that operator output is unchanged when every input task fails midway and is retried."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from random import Random

import pyarrow as pa
import pytest
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from spendmill.llm import (
    mixing,
    quality,
    queries,
    search,
    simhash,
    toxicity,
    urls,
    warc,
)
from spendmill.llm.extraction import extract_main_text
from spendmill.llm.packing import Packer, assemble_sequences, pack_documents
from spendmill.llm.secret_scan import redact_secrets
from spendmill.session import run_concurrently, new_scratch_path
from tests.compare import rows_of
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    LABELS_SCHEMA,
    PAGES_SCHEMA,
    make_df,
    generate_text,
)

ROWS = range(120)


@pytest.fixture
def assert_recovers(spark, tmp_path) -> Callable[[Callable, DataFrame], None]:
    """Return a helper that compares an operator's output with and without task failures."""
    failure_marker = tmp_path / "failed"

    def fail_first_attempt(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if TaskContext.get().attemptNumber() == 0:
                yield batch[: len(batch) // 2]
                failure_marker.touch()
                raise RuntimeError("This task fails on purpose.")
            yield batch

    def assert_same_output(
        operator: Callable[[DataFrame], DataFrame], df: DataFrame
    ) -> None:
        failing_df = df.mapInArrow(fail_first_attempt, df.schema)
        expected, actual = run_concurrently(
            spark, lambda: rows_of(operator(df)), lambda: rows_of(operator(failing_df))
        )
        assert failure_marker.exists()
        assert expected and actual == expected

    return assert_same_output


def make_labels(documents: DataFrame) -> DataFrame:
    labels = [(n, int(n % 7 > 0), int(n % 6 == 0)) for n in ROWS]
    return make_df(documents.sparkSession, LABELS_SCHEMA, labels)


def civil(documents: DataFrame) -> DataFrame:
    return toxicity.drop_toxic(
        documents, toxicity.fit_toxicity(documents, make_labels(documents))
    )


def judged(documents: DataFrame) -> DataFrame:
    statistics = quality.compute_text_statistics(documents)
    rules = quality.fit_quality_rules(statistics, make_labels(documents))
    return quality.apply_quality_rules(statistics, rules)


def mixed(documents: DataFrame) -> DataFrame:
    return mixing.apply_mix(documents, queries.mix_plan(documents))


def packed(documents: DataFrame) -> DataFrame:
    pieces = pack_documents(documents, queries.tokenizer_file(), Packer(capacity=512))
    return assemble_sequences(pieces).drop("sequence_id")


def filtered(pages: DataFrame) -> DataFrame:
    return urls.classify_urls(
        pages, urls.fit_url_model(urls.label_by_host_words(pages))
    )


def archived(pages: DataFrame) -> DataFrame:
    archive_dir = new_scratch_path(pages.sparkSession, "archives")
    warc.write_warc(pages, archive_dir, archive_bytes=4096)
    return warc.read_warc(pages.sparkSession, archive_dir).select(
        "page_id", "refers_to", "payload"
    )


@pytest.mark.parametrize(
    "operator",
    [civil, judged, simhash.drop_near_duplicates, redact_secrets, mixed, packed],
)
def test_document_operators_recover_from_task_failures(
    spark, assert_recovers, operator
):
    def make_text(n: int) -> str:
        # The insults and the password are synthetic test data.
        suffix = " numbskull dolt" * (n % 6 == 0) + " password=made-up-1" * (n % 5 == 0)
        return generate_text(n % 30) + suffix + " #|#|#|#|" * (n % 7 == 0)

    rows = [(n, make_text(n), "en", ["a", "b", "c", None][n % 4]) for n in ROWS]
    assert_recovers(operator, make_df(spark, DOCUMENTS_SCHEMA, rows))


@pytest.mark.parametrize("operator", [filtered, extract_main_text, archived])
def test_page_operators_recover_from_task_failures(spark, assert_recovers, operator):
    hosts = ["news.example", "casino-77.example"]
    rows = [
        (n, f"http://{hosts[n % 2]}/{n}", f"<div>Home</div><p>{generate_text(n % 50)}")
        for n in ROWS
    ]
    assert_recovers(operator, make_df(spark, PAGES_SCHEMA, rows))


def test_vector_search_recovers_from_task_failures(spark, assert_recovers):
    def find_nearest_neighbours(embeddings: DataFrame) -> DataFrame:
        vectors = search.quantize(embeddings)
        return search.find_top_inner_products(
            vectors.filter(col("vec_id") % 10 == 0), vectors, 3
        )

    schema = pa.schema({"vec_id": pa.int64(), "embedding": pa.list_(pa.float32())})
    rng = Random(0)
    rows = [(n, [rng.uniform(-1, 1) for _ in range(4)]) for n in ROWS]
    assert_recovers(find_nearest_neighbours, make_df(spark, schema, rows))
