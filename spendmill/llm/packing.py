"""Bin-pack pieces into fixed-capacity sequences, using best fit at each level of a merge tree.

Each partition is packed locally, so most pieces are never shuffled. Nearly full bins are closed.
Open bins move up the tree as indivisible items, and each level repacks those of several nodes.
"""

from __future__ import annotations

import math
from bisect import bisect_left, insort
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import chain
from tempfile import SpooledTemporaryFile

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    lit,
    raise_error,
    sort_array,
    struct,
    when,
)
from pyspark.sql.types import StructType

from spendmill.llm.rows import restore_original_columns, nest_original_columns
from spendmill.llm.tokens import make_piece_tokenizer, piece_schema, sanitize_texts
from spendmill.session import materialize

_PLACEMENT_COLUMNS = {
    "sequence_id": "long",
    "offset": "long",
    "node": "long",
    "is_open": "boolean",
}
# A sequence id has the partition id in its high bits and the partition's row index in its low bits.
_ROW_BITS = 33


@dataclass(frozen=True)
class Packer:
    """Configurable best-fit bin packer.

    Each partition is packed as a whole, using only the row lengths. Meanwhile, rows are buffered
    in memory up to ``window_bytes`` and spill to a temporary file beyond that.

    A bin is closed once its fill ratio reaches ``nearly_full``. Each node forwards its ``max_open``
    emptiest bins, which bounds the input to a parent of ``fan_in`` nodes. Best fit leaves at most
    one bin per node that is half full or less, so a parent merges at most ``fan_in`` bins into
    others. As long as ``max_open`` exceeds that number summed over all levels, any item that fits
    a closed bin also fits an open one.
    """

    capacity: int = 2048
    nearly_full: float = 0.99
    fan_in: int = 32
    max_open: int = 128
    window_bytes: int = 16 << 20

    def merge(self, table: pa.Table) -> pa.Table:
        """Repack the bins in ``table`` as items. A merged bin takes the id of its first item."""
        sequence_ids, item_indices = np.unique(
            table["sequence_id"].to_numpy(), return_inverse=True
        )
        sizes = np.bincount(item_indices, table["length"].to_numpy()).astype(np.int64)
        bin_ids, offsets, is_open = self._place(sizes)
        placements = {
            "sequence_id": sequence_ids[bin_ids[item_indices]],
            "offset": table["offset"].to_numpy() + offsets[item_indices],
            "is_open": is_open[item_indices],
        }
        columns = [placements.get(name, table[name]) for name in table.column_names]
        return pa.table(columns, schema=table.schema)

    def pack_partition(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Pack a partition of any size by ``length``, treating each row as a separate item."""
        if (first_batch := next(batches, None)) is None:
            return
        partition_id = TaskContext.get().partitionId()
        lengths = []
        options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
        with SpooledTemporaryFile(self.window_bytes) as spill_file:
            with pa.ipc.new_stream(
                spill_file, first_batch.schema, options=options
            ) as writer:
                for batch in chain([first_batch], batches):
                    writer.write_batch(batch)
                    # Copy, because a view would keep the whole batch in memory.
                    lengths.append(batch["length"].to_numpy().copy())
            bin_ids, offsets, is_open = self._place(np.concatenate(lengths))
            placements = [
                (partition_id << _ROW_BITS) + bin_ids,
                offsets,
                np.full_like(bin_ids, partition_id),
                is_open,
            ]
            spill_file.seek(0)
            for batch in pa.ipc.open_stream(spill_file):
                batch_placements = [column[: len(batch)] for column in placements]
                placements = [column[len(batch) :] for column in placements]
                yield pa.record_batch(
                    batch.columns + batch_placements,
                    [*batch.column_names, *_PLACEMENT_COLUMNS],
                )

    def _place(self, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Run ``best_fit_decreasing`` and flag items whose bin stays open for the next level."""
        bin_ids, offsets = best_fit_decreasing(sizes, self.capacity)
        loads = np.bincount(bin_ids, sizes, len(sizes))
        underfull = np.flatnonzero(
            (loads > 0) & (loads < self.nearly_full * self.capacity)
        )
        open_bins = underfull[
            np.argsort(loads[underfull], kind="stable")[: self.max_open]
        ]
        return bin_ids, offsets, np.isin(bin_ids, open_bins)


def best_fit_decreasing(
    sizes: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Assign each item, largest first, to the fullest bin that can hold it.

    Returns each item's bin id (the index of the bin's first item) and its offset within the bin.
    """
    bin_ids = np.arange(len(sizes))
    offsets = np.zeros(len(sizes), np.int64)
    free_spaces: list[int] = []
    bins_by_free_space: dict[int, list[int]] = {}
    order = np.argsort(-sizes, kind="stable")
    for item, size in zip(order.tolist(), sizes[order].tolist()):
        bin_id, free_space = item, capacity
        if (index := bisect_left(free_spaces, size)) < len(free_spaces):
            free_space = free_spaces[index]
            bin_id = bins_by_free_space[free_space].pop()
            bin_ids[item], offsets[item] = bin_id, capacity - free_space
            if not bins_by_free_space[free_space]:
                del bins_by_free_space[free_space], free_spaces[index]
        if free_space - size not in bins_by_free_space:
            insort(free_spaces, free_space - size)
        bins_by_free_space.setdefault(free_space - size, []).append(bin_id)
    return bin_ids, offsets


def pack(pieces: DataFrame, packer: Packer = Packer()) -> DataFrame:
    """Pack rows contiguously by ``length``, adding a ``sequence_id`` and an ``offset`` within it.

    Every row, including duplicates, is placed once, and rows of equal length are placed in input
    order. A null length counts as zero, and a negative length or one above the capacity raises an
    error. Other columns are preserved, including nulls, unless their name collides with an added
    column. Each level is materialized to shared storage, so task retries cannot place a piece twice.
    """
    length = coalesce(col("length").cast("long"), lit(0))
    length_error = raise_error(f"A piece must have 0 to {packer.capacity} tokens")
    validated_length = when(length.between(0, packer.capacity), length).otherwise(
        length_error
    )
    nested_df = nest_original_columns(pieces, "length").withColumn(
        "length", validated_length
    )
    packed_df = nested_df.mapInArrow(
        lambda batches: packer.pack_partition(batches),
        _with_placement_fields(nested_df.schema),
    )
    return restore_original_columns(
        _tree_merge(packed_df, packer), "sequence_id", "offset"
    )


def pack_documents(
    documents: DataFrame,
    tokenizer_file: str,
    packer: Packer = Packer(),
    eos_token_id: int = 0,
) -> DataFrame:
    """Apply ``tokenize_into_pieces`` and ``pack``, fused into one Python process per task."""
    tokenize = make_piece_tokenizer(
        documents.sparkSession, tokenizer_file, packer.capacity, eos_token_id
    )
    packed_df = sanitize_texts(documents).mapInArrow(
        lambda batches: packer.pack_partition(tokenize(batches)),
        _with_placement_fields(piece_schema(documents)),
    )
    return _tree_merge(packed_df, packer)


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Aggregate packed token pieces into ``ids``, ``doc_ids`` and ``offsets`` for each sequence."""
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    grouped_df = packed_df.groupBy("sequence_id").agg(sorted_pieces.alias("parts"))
    return grouped_df.selectExpr(
        "sequence_id",
        "aggregate(parts, X'', (ids, part) -> concat(ids, part.ids)) AS ids",
        "parts.doc_id AS doc_ids",
        "parts.offset AS offsets",
    )


def _with_placement_fields(schema: StructType) -> StructType:
    placement_schema = StructType.fromDDL(
        ", ".join(f"{name} {dtype}" for name, dtype in _PLACEMENT_COLUMNS.items())
    )
    return StructType([*schema.toNullable(), *placement_schema])


def _tree_merge(packed_df: DataFrame, packer: Packer) -> DataFrame:
    def merge_bins(table: pa.Table) -> pa.Table:
        return packer.merge(table)

    level_df, closed_dfs = materialize(packed_df), []
    n_nodes = (level_df.agg(F.max("node")).first()[0] or 0) + 1
    while n_nodes > 1:
        closed_dfs.append(level_df.filter("NOT is_open"))
        n_nodes = math.ceil(n_nodes / packer.fan_in)
        open_df = level_df.filter("is_open").withColumn("node", col("node") % n_nodes)
        level_df = materialize(
            open_df.groupBy("node").applyInArrow(merge_bins, packed_df.schema)
        )
    return reduce(DataFrame.unionByName, closed_dfs, level_df).drop("node", "is_open")
