"""Pipeline that converts raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output and the data directory. All stages
except the last return the ``documents`` schema and pass extra columns through unchanged; the last
ignores them. Every stage reads the full text and returns an empty result for empty input.
"""

from __future__ import annotations

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32, expr

from spendmill.llm import queries
from spendmill.llm.mixing import apply_mix
from spendmill.llm.packing import Packer, assemble_sequences, pack_documents
from spendmill.llm.rows import restore_original_columns, nest_original_columns
from spendmill.llm.secret_scan import redact_secrets
from spendmill.llm.simhash import drop_near_duplicates
from spendmill.llm.toxicity import drop_toxic
from spendmill.session import build_session, materialize


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic rows using a model trained on the labels in ``sf_dir``. Null text counts as empty."""
    return drop_toxic(docs, queries.toxicity_model(docs, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per cluster of exact or near duplicates. Null and empty texts form one cluster."""
    return drop_near_duplicates(docs, queries.SHINGLE_WORDS, queries.MAX_BIT_DISTANCE)


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and recompute ``n_chars`` for redacted rows. Other rows are unchanged."""
    redacted = redact_secrets(nest_original_columns(docs, "text"))
    n_chars = expr("if(text <=> row.text, row.n_chars, length(text))")
    return restore_original_columns(
        redacted.withColumn("n_chars", n_chars), "text", "n_chars"
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source, including null, to its target share, preserving ids."""
    return apply_mix(docs, queries.mix_plan(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack every row, including duplicates. Null text yields only the EOS token."""
    packed = pack_documents(
        docs, queries.tokenizer_file(), Packer(queries.SEQUENCE_LENGTH)
    )
    return packed.withColumn("ids_crc32", crc32("ids"))


STAGES = [
    ("toxicity", remove_toxic),
    ("simhash_near_dedup", remove_near_duplicates),
    ("secret_scan", hide_secrets),
    ("source_mixing", mix_sources),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` in ``sf_dir``, materializing each stage's output."""
    docs = queries.read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def main(argv: list[str] | None = None) -> None:
    """Run the pipeline on a data folder and write one Parquet row per training sequence."""
    parser = ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "data", help="a folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("out", help="a folder that does not exist yet")
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session()
    assemble_sequences(run(spark, args.data)).write.parquet(args.out)


if __name__ == "__main__":
    main()
