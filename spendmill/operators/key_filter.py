"""Bloom filter for pruning rows before a shuffle when the join keys are too many to broadcast."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

# Each key sets one bit per word of its block. At this load the false positive rate is under 1%.
_WORDS, _KEYS_PER_BLOCK = 8, 48
# Caps the filter at 32 MB. Exceeding its capacity only raises the false positive rate.
MAX_BLOCKS = 500_000


@dataclass(frozen=True)
class KeyFilter:
    """A size-bounded Bloom filter over ``keys``, whose approximate row count is ``count``.

    It has no false negatives but some false positives, so it must be followed by an exact join.
    Rows with equal keys are either all kept or all dropped. Matching is null-safe.
    """

    keys: DataFrame
    count: int

    @classmethod
    def of(cls, keys: DataFrame) -> KeyFilter:
        """Build a filter sized by counting ``keys``. Use when the count is cheap."""
        return cls(keys, keys.count())

    def __call__(self, df: DataFrame) -> DataFrame:
        """Return the rows that may match one of the keys, without shuffling ``df``."""
        key_sql = ", ".join(
            f"CAST({name} AS {dtype})" for name, dtype in self.keys.dtypes
        )
        hash_sql = f"xxhash64({key_sql}) AS _hash"
        block_id = expr(
            f"pmod(_hash, {min(self.count // _KEYS_PER_BLOCK + 1, MAX_BLOCKS)})"
        )
        masks = {
            f"_word_{i}": f"shiftleft(1L, int(shiftright(_hash, {58 - 6 * i}) & 63))"
            for i in range(_WORDS)
        }
        # Shuffle raw hashes: they are smaller than the sparse blocks from partial aggregation.
        hashes = (
            self.keys.selectExpr(hash_sql)
            .withColumn("_block", block_id)
            .repartition("_block")
        )
        word_aggs = (expr(f"bit_or({mask}) AS {word}") for word, mask in masks.items())
        blocks = broadcast(hashes.groupBy("_block").agg(*word_aggs))
        probe_df = df.selectExpr("*", hash_sql).withColumn("_block", block_id)
        # This predicate keeps the outer join from being optimized into an inner join. Spark would
        # push a later semi join, along with its shuffle, below an inner join.
        all_set = " AND ".join(
            f"(coalesce({word}, 0L) & {mask}) != 0" for word, mask in masks.items()
        )
        return (
            probe_df.join(blocks, "_block", "left")
            .filter(all_set)
            .selectExpr(*df.columns)
        )
