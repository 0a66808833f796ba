"""Queries that run the corpus operators with default settings on the tables in a data directory.

The tables are ``documents`` (doc_id, text, source and more), ``labels`` (doc_id, quality, toxic),
``pages`` (page_id, url, html) and ``embeddings`` (vec_id, embedding).
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    col,
    concat_ws,
    crc32,
    expr,
    lit,
    sha2,
    size,
    sort_array,
    struct,
    transform,
)

from spendmill.llm import (
    mixing,
    quality,
    search,
    secret_scan,
    simhash,
    toxicity,
    urls,
    warc,
)
from spendmill.llm.extraction import extract_main_text
from spendmill.llm.packing import Packer, pack
from spendmill.llm.tokens import tokenize_into_pieces
from spendmill.session import materialize, new_scratch_path

URL_RULES = {
    "org/": urls.ALLOW,
    "example.org/es/": urls.BLOCK,
    "example.org/en/1": urls.BLOCK,
    "com/fr/": urls.ALLOW,
    "com/de/": urls.BLOCK,
}
SOURCE_WEIGHTS = (3, 1, 2)
MIX_SHARE = 1.5
MAX_REPEATS = 2
SHINGLE_WORDS, MAX_BIT_DISTANCE = 3, 3
QUERY_ID_STEP, NEIGHBOURS = 50, 5
TOKENIZER_NAME = "byte_bpe_50k.json"
SEQUENCE_LENGTH = 2048


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table, repartitioning if at least half of the cores would be idle."""
    df = spark.read.parquet(f"{data_dir}/documents.parquet")
    parallelism = spark.sparkContext.defaultParallelism
    return (
        df
        if df.rdd.getNumPartitions() * 2 > parallelism
        else df.repartition(parallelism)
    )


def is_held_out() -> Column:
    """Return a predicate on ``doc_id`` that selects the toxicity model's 20% test split."""
    return expr("crc32(binary(string(doc_id))) % 5 = 0")


def toxicity_model(documents: DataFrame, data_dir: str) -> toxicity.ToxicityModel:
    """Fit a toxicity model on the training split of the labels table."""
    labels = documents.sparkSession.read.parquet(f"{data_dir}/labels.parquet")
    return toxicity.fit_toxicity(documents, labels.filter(~is_held_out()))


def mix_plan(documents: DataFrame) -> DataFrame:
    """Plan a data mix with ``SOURCE_WEIGHTS`` assigned to the sources round-robin."""
    weights = mixing.assign_cyclic_weights(documents, SOURCE_WEIGHTS)
    return mixing.plan_mix(documents, weights, MIX_SHARE, MAX_REPEATS)


def tokenizer_file(tokenizer_dir: str | None = None) -> str:
    """Return the default tokenizer's path in ``tokenizer_dir``, or else in ``$TOKENIZER_DIR``."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_NAME)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page's URL by rule, falling back to a model of unwanted hosts."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet").select("page_id", "url")
    model = urls.fit_url_model(urls.label_by_host_words(pages))
    return urls.classify_urls(pages, model, URL_RULES).drop("url")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity and flag the documents held out of training."""
    documents = read_documents(spark, data_dir).select("doc_id", "text")
    scored = toxicity.score_toxicity(documents, toxicity_model(documents, data_dir))
    held_out = is_held_out().alias("held_out")
    n_hits = size("hits").alias("n_hits")
    return scored.select("doc_id", held_out, "score", "predicted", n_hits)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how many words each document contributes to the mix, without merging duplicates."""
    return mixing.explode_mix_plan(mix_plan(read_documents(spark, data_dir)))


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's secret spans, with counts and a digest of the pattern matches.

    Each span covers the full match, so an assignment starts at its keyword.
    """
    documents = read_documents(spark, data_dir).select("doc_id", "text")

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def to_sortable_entry(span: Column) -> Column:
        kind = span["kind"]
        start = span["match_start"]
        end = span["end"]
        kind_order = array_position(lit(secret_scan.SECRET_KINDS), kind).alias("place")
        text = concat_ws(":", kind, start, end).alias("text")
        return struct(start.alias("start"), kind_order, end.alias("end"), text)

    def format_spans(spans: Column) -> Column:
        return array_join(sort_array(transform(spans, to_sortable_entry))["text"], ",")

    return secret_scan.find_secrets(documents).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in secret_scan.SECRET_PATTERNS
        ),
        sha2(format_spans(filter_by_kind(*secret_scan.SECRET_PATTERNS)), 256).alias(
            "base_sha256"
        ),
        format_spans(col("secrets")).alias("spans"),
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top five neighbours by inner product for each ``vec_id`` divisible by 50."""
    vectors = search.quantize(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
    queries = vectors.filter(col("vec_id") % QUERY_ID_STEP == 0)
    return search.find_top_inner_products(queries, vectors, NEIGHBOURS)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    return extract_main_text(spark.read.parquet(f"{data_dir}/pages.parquet"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and the smallest id in its near-duplicate group."""
    documents = read_documents(spark, data_dir)
    groups = simhash.find_near_duplicate_groups(
        documents, SHINGLE_WORDS, MAX_BIT_DISTANCE
    )
    return groups.withColumn(
        "fingerprint", expr("lpad(lower(hex(fingerprint)), 16, '0')")
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece in the packed training sequences."""
    pieces = tokenize_into_pieces(
        read_documents(spark, data_dir), tokenizer_file(), SEQUENCE_LENGTH
    )
    checksummed = pieces.withColumn("ids_crc32", crc32("ids")).drop("ids")
    return pack(checksummed, Packer(SEQUENCE_LENGTH))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep or reject each document by its text statistics, reporting any rejecting learned rule."""
    documents = read_documents(spark, data_dir).select("doc_id", "text")
    statistics = materialize(quality.compute_text_statistics(documents).drop("text"))
    rules = quality.fit_quality_rules(
        statistics, spark.read.parquet(f"{data_dir}/labels.parquet")
    )
    count_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    classified = quality.apply_quality_rules(statistics, rules)
    return classified.select("doc_id", *count_columns, "base_failed", "kept", "rule")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives, read them back and return the record metadata."""
    archive_dir = new_scratch_path(spark, "archives")
    warc.write_warc(spark.read.parquet(f"{data_dir}/pages.parquet"), archive_dir)
    metadata_columns = [
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
    ]
    return warc.read_warc(spark, archive_dir).select(*metadata_columns)
