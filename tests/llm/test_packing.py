"""Test token pieces against the reference tokenizer, and sequence counts against lower bounds."""

from __future__ import annotations

import math
import os
import zlib
from collections import defaultdict
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, expr, lit, when

from spendmill.llm import queries
from spendmill.llm.packing import (
    Packer,
    assemble_sequences,
    best_fit_decreasing,
    pack,
    pack_documents,
)
from spendmill.llm.tokens import ID_TYPE, Encoder, load_tokenizer, tokenize_into_pieces
from tests.compare import rows_of
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    make_df,
    generate_text,
    sample_dir,
    read_sample_rows,
    with_extra_columns,
)


def tokenizer_file(name: str = queries.TOKENIZER_NAME) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def ids_of():
    tokenizer, _ = load_tokenizer(tokenizer_file())
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]


def check_sequence_lengths(packed, capacity: int) -> list[int]:
    """Assert that pieces are contiguous and within capacity, and return sorted sequence lengths."""
    sequence_lengths = defaultdict(int)
    for sequence_id, offset, length in rows_of(
        packed, "sequence_id", "offset", "length"
    ):
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length or 0
    assert all(num_tokens <= capacity for num_tokens in sequence_lengths.values())
    return sorted(sequence_lengths.values())


@pytest.mark.parametrize("name", [queries.TOKENIZER_NAME, "word_bpe_49k.json"])
def test_per_word_encoding_matches_full_text_tokenization(name):
    tokenizer, token_bytes = load_tokenizer(tokenizer_file(name))
    encoder = Encoder(tokenizer, token_bytes)
    parts = [
        *"a' 1.é\n\t\xa0\x85\u2003\u3000ж語😀\0",
        " ",
        "  ",
        "the",
        "'s",
        "<|endoftext|>",
    ]

    @settings(deadline=None, database=None, max_examples=300)
    @given(st.lists(st.lists(st.sampled_from(parts)).map("".join), min_size=1))
    def assert_matches_tokenizer(texts):
        ids, ends = encoder.encode(pa.array(["skipped", *texts])[1:])
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert [text_ids.tolist() for text_ids in np.split(ids, ends[:-1])] == expected

    assert_matches_tokenizer()


def test_best_fit_decreasing_picks_fullest_bin_that_fits():
    bin_ids, offsets = best_fit_decreasing(np.array([1, 8, 5, 4, 2]), 10)
    assert (bin_ids.tolist(), offsets.tolist()) == ([2, 1, 2, 2, 1], [9, 0, 0, 5, 8])


def test_tree_merge_combines_underfilled_bins_across_partitions(spark):
    pieces = spark.range(0, 27, 1, 27).withColumn("length", lit(10))
    assert check_sequence_lengths(pack(pieces, Packer(270, fan_in=3)), 270) == [270]


def test_small_window_and_open_bin_limit_preserve_all_pieces(spark):
    lengths = [
        Random(n).choice([60, 60, Random(-n).randint(1, 100)]) for n in range(45_000)
    ]
    pieces = spark.createDataFrame(pa.table({"id": range(45_000), "length": lengths}))
    packed = pack(
        pieces.repartition(2), Packer(100, max_open=4, window_bytes=1)
    ).toArrow()
    assert rows_of(packed, "id", "length") == list(enumerate(lengths))
    assert len(check_sequence_lengths(packed, 100)) <= 1.03 * sum(
        length > 50 for length in lengths
    )


@pytest.mark.parametrize("lengths", [(1100, 900), (900, 1100)])
def test_distant_pieces_in_a_partition_share_sequences(spark, lengths):
    length = when(col("id") < 20_000, lengths[0]).otherwise(lengths[1])
    pieces = spark.range(0, 40_000, 1, 1).withColumn("length", length)
    packed = pack(pieces, Packer(window_bytes=1)).toArrow()
    assert rows_of(packed, "id", "length") == [
        (n, lengths[n // 20_000]) for n in range(40_000)
    ]
    assert len(check_sequence_lengths(packed, 2048)) == 20_000


def test_bins_closed_early_in_tree_merge_add_no_extra_sequences(spark):
    length = expr("if(id < 900, 1030 + id % 500, 450)")
    pieces = spark.range(0, 8_100, 1, 27).filter("id < 900 OR id % 300 = 0")
    packed = pack(pieces.withColumn("length", length), Packer(fan_in=9))
    assert len(check_sequence_lengths(packed, 2048)) == 900


def test_null_lengths_count_as_zero_and_oversized_pieces_raise(spark):
    pieces = spark.createDataFrame([(None,), (0,), (7,), (7,)], "length int")
    packed = pack(with_extra_columns(pieces, "offset", "node", "is_open"), Packer(14))
    assert (
        sum(check_sequence_lengths(packed, 14)) == 14
        and rows_of(packed, "node") == [("mine",)] * 4
    )
    with pytest.raises(Exception, match="0 to 6 tokens"):
        pack(pieces, Packer(6))


def test_edge_case_documents_round_trip_through_packing(spark, ids_of):
    rows = [
        (None, None),
        (1, ""),
        (2, "é😀 twice"),
        (2, "é😀 twice"),
        (3, generate_text(0, 50_000)),
    ]
    rows += [(4, " a" * 63), (5, " a" * 64)]
    input_df = with_extra_columns(
        make_df(spark, DOCUMENTS_SCHEMA, rows), "length", "ids", "piece"
    )
    packed = pack_documents(input_df, tokenizer_file(), Packer(64))
    sequences = dict(rows_of(assemble_sequences(packed), "sequence_id", "ids"))
    actual = defaultdict(list)
    expected = defaultdict(list)
    for row in packed.orderBy("piece").collect():
        token_ids = np.frombuffer(sequences[row.sequence_id], ID_TYPE)
        actual[row.doc_id] += token_ids[row.offset : row.offset + row.length].tolist()
    for doc_id, text in rows:
        expected[doc_id] += ids_of(text)
    assert actual == expected
    piece_spans = rows_of(
        packed.filter("doc_id > 3"), "doc_id", "piece", "start", "length"
    )
    assert piece_spans == [(4, 0, 0, 64), (5, 0, 0, 1), (5, 1, 1, 64)]


def test_empty_input_produces_no_sequences(spark):
    assert pack(
        tokenize_into_pieces(make_df(spark, DOCUMENTS_SCHEMA, []), tokenizer_file())
    ).isEmpty()


def test_sample_packing_is_lossless_and_near_optimal(spark, ids_of):
    expected = []
    for row in read_sample_rows("documents"):
        ids = np.array(ids_of(row["text"]), ID_TYPE)
        for piece, end in enumerate(reversed(range(len(ids), 0, -2048))):
            start = max(end - 2048, 0)
            expected.append(
                (row["doc_id"], piece, start, end - start, zlib.crc32(ids[start:end]))
            )
    packed = queries.packed_pieces(spark, sample_dir()).toArrow()
    assert (
        rows_of(packed, "doc_id", "piece", "start", "length", "ids_crc32") == expected
    )
    sequence_lengths = check_sequence_lengths(packed, 2048)
    assert len(sequence_lengths) <= 1.01 * math.ceil(sum(sequence_lengths) / 2048)
