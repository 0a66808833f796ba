"""Tokenize documents and split the token ids into pieces that fit a training sequence."""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from spendmill.llm.batches import slices

ID_TYPE = np.dtype("<u4")

_TEXT_BYTES_PER_BATCH = 4 << 20
_WORD_CACHE_BYTES = 8 << 20
_WORDS_PER_CALL = 256
# Byte-level pre-tokenizer settings under which a word never merges with the following space.
_BYTE_LEVEL_CONFIG = {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}


def tokenize_into_pieces(
    documents: DataFrame,
    tokenizer_file: str,
    max_length: int = 2048,
    eos_token_id: int = 0,
) -> DataFrame:
    """Tokenize each ``text``, append ``eos_token_id`` and split into pieces up to ``max_length``.

    Each output row has ``doc_id``, ``piece`` (zero-based), ``start`` (token offset in the
    document), ``length`` and ``ids`` as little-endian 32-bit integers. Only a document's first
    piece can be shorter than ``max_length``, so the EOS token is never split off from its text.

    A null or empty text produces one piece containing only the EOS token. Texts are never
    truncated. Each row, including duplicates, gets its own pieces regardless of its id. Other
    columns are ignored. ``tokenizer_file`` is read on the driver and broadcast, so executors do
    not need the file.
    """
    tokenize_batches = make_piece_tokenizer(
        documents.sparkSession, tokenizer_file, max_length, eos_token_id
    )
    return sanitize_texts(documents).mapInArrow(
        tokenize_batches, piece_schema(documents)
    )


def sanitize_texts(documents: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, replacing invalid UTF-8 bytes with U+FFFD."""
    return documents.selectExpr("doc_id", "make_valid_utf8(text) AS text")


def piece_schema(documents: DataFrame) -> StructType:
    """Return the output schema of ``tokenize_into_pieces``."""
    piece_fields = StructType.fromDDL("piece int, start long, length long, ids binary")
    return StructType([documents.select("doc_id").schema[0], *piece_fields])


def make_piece_tokenizer(
    spark: SparkSession, tokenizer_file: str, max_length: int, eos_token_id: int
) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Build the function that ``tokenize_into_pieces`` maps over batches of ids and texts."""
    broadcast_tokenizer = spark.sparkContext.broadcast(load_tokenizer(tokenizer_file))

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(*broadcast_tokenizer.value)
        for batch in batches:
            for row_slice in slices(batch["text"], _TEXT_BYTES_PER_BATCH):
                ids, end_offsets = encoder.encode(batch["text"][row_slice])
                ids_with_eos = np.insert(ids, end_offsets, eos_token_id)
                end_offsets = end_offsets + np.arange(1, len(end_offsets) + 1)
                yield _split_into_pieces(
                    batch["doc_id"][row_slice], ids_with_eos, end_offsets, max_length
                )

    return tokenize_batches


def load_tokenizer(path: str) -> tuple[Tokenizer, np.ndarray | None]:
    """Load a tokenizer and the byte length of each token, indexed by id.

    The lengths are ``None`` unless the tokenizer is byte-level and encodes words independently.
    """
    config_json = Path(path).read_text("utf-8")
    tokenizer = Tokenizer.from_str(config_json)
    config = json.loads(config_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    added_tokens = config["added_tokens"]
    if (
        config["normalizer"]
        or not _BYTE_LEVEL_CONFIG.items() <= (config["pre_tokenizer"] or {}).items()
        or any(
            token["lstrip"] or token["rstrip"] or " " in token["content"]
            for token in added_tokens
        )
    ):
        return tokenizer, None
    byte_lengths = {
        token_id: len(token) for token, token_id in config["model"]["vocab"].items()
    }
    byte_lengths |= {
        token["id"]: len(token["content"].encode()) for token in added_tokens
    }
    return tokenizer, np.bincount(
        list(byte_lengths), list(byte_lengths.values())
    ).astype(np.int32)


class Encoder:
    """Text encoder built from the result of ``load_tokenizer``.

    When ``token_bytes`` is given, encodings are cached so that most words are tokenized only once.
    """

    def __init__(self, tokenizer: Tokenizer, token_bytes: np.ndarray | None) -> None:
        self._tokenizer = tokenizer
        self._token_bytes = token_bytes
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], pa.list_(pa.uint32()))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and each text's end offset."""
        texts = texts.fill_null("").cast(pa.string())
        if self._token_bytes is None:
            ids_per_text = self._encode_each(texts)
            return np.concatenate(ids_per_text), np.cumsum(
                [len(ids) for ids in ids_per_text]
            )
        data, text_offsets = _to_bytes_and_offsets(texts)
        is_boundary = _word_boundaries(data)
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary).astype(np.int32)
        words = _to_arrow_array(data, word_offsets).dictionary_encode()
        encoded = self._look_up(words.dictionary).take(words.indices)
        end_offsets = encoded.offsets.to_numpy()[
            np.searchsorted(word_offsets, text_offsets[1:])
        ]
        return encoded.values.to_numpy(), end_offsets.astype(np.int64)

    def _look_up(self, words: pa.Array) -> pa.ListArray:
        """Return the token ids of distinct ``words``, encoding any cache misses.

        The cache keeps the first words seen, which tend to include the common ones.
        """
        positions = pc.index_in(self._words, words)
        is_new = np.ones(len(words), bool)
        is_new[cached_positions := positions.drop_null().to_numpy()] = False
        cached_ids = self._ids.filter(positions.is_valid())
        new_words = words.filter(is_new)
        new_ids = self._encode_words(new_words)
        if self._words.nbytes < _WORD_CACHE_BYTES:
            self._words = pa.concat_arrays([self._words, new_words])
            self._ids = pa.concat_arrays([self._ids, new_ids])
        order = np.argsort(np.concatenate([cached_positions, np.flatnonzero(is_new)]))
        return pa.concat_arrays([cached_ids, new_ids]).take(order)

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        """Encode many words per call, then split the ids by word using token byte lengths."""
        data, byte_offsets = _to_bytes_and_offsets(words)
        is_chunk_boundary = ~_word_boundaries(data)[byte_offsets]
        is_chunk_boundary[::_WORDS_PER_CALL] = True
        ids_per_chunk = self._encode_each(
            _to_arrow_array(data, byte_offsets[is_chunk_boundary])
        )
        ids = np.concatenate([np.empty(0, ID_TYPE), *ids_per_chunk])
        token_offsets = np.searchsorted(
            np.cumsum(self._token_bytes[ids]), byte_offsets, "right"
        )
        return pa.ListArray.from_arrays(token_offsets.astype(np.int32), ids)

    def _encode_each(self, texts: pa.Array) -> list[np.ndarray]:
        encode = partial(self._tokenizer.encode_batch_fast, add_special_tokens=False)
        return [np.array(encode([text.as_py()])[0].ids, ID_TYPE) for text in texts]


def _to_bytes_and_offsets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int32, len(texts) + 1, 4 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def _to_arrow_array(
    data: np.ndarray, offsets: np.ndarray, data_type: pa.DataType = pa.string()
) -> pa.Array:
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int32, copy=False)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(data_type, len(offsets) - 1, buffers)


def _word_boundaries(data: np.ndarray) -> np.ndarray:
    """Return a mask of UTF-8 byte offsets where a space follows a known non-whitespace character.

    The known characters are visible ASCII and U+00C0 to U+07FF.
    """
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = (data[:-1] > 0x20) & (data[:-1] < 0x7F)
    is_boundary[2:-1] |= (data[:-2] >= 0xC3) & (data[:-2] <= 0xDF)
    is_boundary[:-1] &= data == 0x20
    return is_boundary


def _split_into_pieces(
    doc_ids: pa.Array, token_ids: np.ndarray, end_offsets: np.ndarray, max_length: int
) -> pa.RecordBatch:
    doc_lengths = np.diff(end_offsets, prepend=0)
    piece_counts = -(-doc_lengths // max_length)
    doc_indices = np.repeat(np.arange(len(doc_lengths)), piece_counts)
    piece_indices = (
        np.arange(len(doc_indices))
        - (np.cumsum(piece_counts) - piece_counts)[doc_indices]
    )
    stops = (
        doc_lengths[doc_indices]
        - (piece_counts[doc_indices] - 1 - piece_indices) * max_length
    )
    starts = np.maximum(stops - max_length, 0)
    byte_offsets = np.concatenate([[0], np.cumsum(stops - starts)]) * ID_TYPE.itemsize
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_indices),
            "piece": piece_indices.astype(np.int32),
            "start": starts,
            "length": stops - starts,
            "ids": _to_arrow_array(token_ids.view(np.uint8), byte_offsets, pa.binary()),
        }
    )
