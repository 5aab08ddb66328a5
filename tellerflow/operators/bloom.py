"""A Bloom filter stored as a table, so that its size is not limited by any one machine.

It is a split-block filter (Putze, Sanders and Singler, 2007): a key hashes to one block of eight
64-bit words and sets one bit in each. Building is a grouped ``bit_or``, and probing is one join.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tellerflow.schemas import LONG, build_schema
from tellerflow.sources.folders import Folder, empty_dataframe

# About three bytes per key, for a false positive rate of roughly 0.02%.
KEYS_PER_BLOCK = 24

_WORD_COLUMNS = [f"word_{i}" for i in range(8)]
_BLOCKS_SCHEMA = build_schema(block=LONG, **dict.fromkeys(_WORD_COLUMNS, LONG))


def _masks(key_col: str) -> dict[str, Column]:
    """Return a single-bit mask for each word, each derived from six bits of the key's hash."""
    key_hash = F.xxhash64(F.lit("bits"), key_col)
    one = F.lit(1).cast("long")
    return {
        word: F.call_function(
            "shiftleft", one, F.shiftright(key_hash, 6 * i).bitwiseAND(63).cast("int")
        )
        for i, word in enumerate(_WORD_COLUMNS)
    }


@dataclass(frozen=True)
class BloomTable:
    """A sparse Bloom filter of ``block_count`` blocks. ``blocks`` stores only the non-empty ones."""

    blocks: DataFrame
    block_count: int

    @classmethod
    def build(
        cls, df: DataFrame, key_col: str, capacity: int | None = None
    ) -> BloomTable:
        """Build a filter from the keys in ``df``, sized for ``capacity`` keys (default: the row count)."""
        capacity = df.count() if capacity is None else capacity
        return cls(
            empty_dataframe(df.sparkSession, _BLOCKS_SCHEMA),
            capacity // KEYS_PER_BLOCK + 1,
        ).including(df, key_col)

    @classmethod
    def load(cls, folder: Folder) -> BloomTable:
        saved = folder.read(build_schema(_BLOCKS_SCHEMA, block_count=LONG))
        first_row = saved.select("block_count").first()
        return cls(saved.drop("block_count"), first_row[0] if first_row else 1)

    def save(self, folder: Folder) -> None:
        self.blocks.withColumn(
            "block_count", F.lit(self.block_count).cast("long")
        ).write.parquet(folder.path)

    def including(self, df: DataFrame, key_col: str) -> BloomTable:
        """Return a new filter that also contains the keys in ``df``."""
        new_blocks = df.select(
            self._block(key_col).alias("block"),
            *(mask.alias(word) for word, mask in _masks(key_col).items()),
        )
        merged = (
            self.blocks.unionByName(new_blocks)
            .groupBy("block")
            .agg(*(F.bit_or(word).alias(word) for word in _WORD_COLUMNS))
        )
        return BloomTable(merged, self.block_count)

    def probe(self, df: DataFrame, key_col: str, output_col: str) -> DataFrame:
        """Add the boolean ``output_col``: true if the key may be in the filter, false if it definitely is not."""
        all_bits_set = reduce(
            and_,
            (
                F.col(word).bitwiseAND(mask) != 0
                for word, mask in _masks(key_col).items()
            ),
        )
        joined = df.join(self.blocks, self._block(key_col) == F.col("block"), "left")
        return joined.select(
            *df.columns, F.coalesce(all_bits_set, F.lit(False)).alias(output_col)
        )

    def _block(self, key_col: str) -> Column:
        return F.pmod(F.xxhash64(key_col), F.lit(self.block_count))
