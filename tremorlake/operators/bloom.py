"""A distributed Bloom filter, stored as a table so it scales with the data and need not fit on one node.

This is a split-block filter (Putze, Sanders and Singler, 2007): each key hashes to one row of eight 64-bit
words and sets one bit in each. At 32 keys per row (two bytes per key), the false positive rate is
about 1 in 800. It rises to 1 in 30 if the number of keys doubles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tremorlake.operators.joins import lookup_join

KEYS_PER_BLOCK = 32
_WORD_COLUMNS = [f"word_{index}" for index in range(8)]


def required_blocks(num_keys: int) -> int:
    return num_keys // KEYS_PER_BLOCK + 1


def _block_index(key: str, num_blocks: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(num_blocks)).alias("block")


def _bit_masks(key: str) -> dict[str, str]:
    return {
        word: f"shiftleft(1L, CAST(shiftright(xxhash64(`{key}`, 1), {6 * index}) & 63 AS int))"
        for index, word in enumerate(_WORD_COLUMNS)
    }


def build_bloom_filter(
    df: DataFrame, key: str, num_blocks: int, onto: DataFrame | None = None
) -> DataFrame:
    """Build a filter of the non-null keys, merged with the filter `onto` if given. Block counts must match."""
    masks_df = df.where(F.col(key).isNotNull()).select(
        _block_index(key, num_blocks),
        *[F.expr(f"{mask} AS {word}") for word, mask in _bit_masks(key).items()],
    )
    if onto is not None:
        masks_df = masks_df.unionByName(onto.select(masks_df.columns))
    return masks_df.groupBy("block").agg(
        *[F.expr(f"bit_or({word}) AS {word}") for word in _WORD_COLUMNS]
    )


def might_contain(
    df: DataFrame, key: str, bloom_df: DataFrame, num_blocks: int, flag_column: str
) -> DataFrame:
    """Add `flag_column`, which is false only for keys that are definitely not in the filter."""
    all_bits_set = " AND ".join(
        f"({word} & {mask}) != 0" for word, mask in _bit_masks(key).items()
    )
    return lookup_join(
        df.select("*", _block_index(key, num_blocks)), bloom_df, ["block"]
    ).select(*df.columns, F.expr(f"coalesce({all_bits_set}, false)").alias(flag_column))
