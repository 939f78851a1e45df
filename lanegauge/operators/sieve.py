"""Bloom filter joins that avoid shuffling a large table when few of its rows match.

The other side's keys are aggregated into a fixed-size Bloom filter, which is safe to broadcast
regardless of key count. The filter is only an optimization: an exact join determines the result,
and a saturated filter just passes more false positives to that join.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    bitwise_not,
    broadcast,
    call_function,
    lit,
    shiftrightunsigned,
    struct,
    xxhash64,
)

# The filter is a table of at most 2 ** 20 64-bit words. With five million keys, the false positive
# rate is about 1%.
_SLOT_BITS = 20
_BITS_PER_KEY = 4

Key = Sequence[Column | str]


def bloom_semi_join(df: DataFrame, keys_df: DataFrame, on: Key) -> DataFrame:
    """Return the rows whose key is in ``keys_df``, plus false positives, without shuffling ``df``.

    ``on`` must have the same types on both sides. Matching is null-safe.
    """
    return _apply_bloom_filter(df, keys_df, on, "left_semi")


def bloom_anti_join(df: DataFrame, keys_df: DataFrame, on: Key) -> DataFrame:
    """Return the rows that ``bloom_semi_join`` filters out."""
    return _apply_bloom_filter(df, keys_df, on, "left_anti")


def null_safe_anti_join(
    df: DataFrame, keys_df: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Anti-join with null-safe equality. Materialize ``keys_df`` first: it is read three times."""
    excluded_keys_df = keys_df.select(struct(*on).alias("key"))
    candidates_df = bloom_semi_join(df, keys_df, on)
    join_key = struct(*(candidates_df[name] for name in on))
    false_positives_df = candidates_df.join(
        excluded_keys_df, join_key == excluded_keys_df["key"], "left_anti"
    )
    return bloom_anti_join(df, keys_df, on).union(false_positives_df)


def _apply_bloom_filter(
    df: DataFrame, keys_df: DataFrame, on: Key, how: str
) -> DataFrame:
    key_hash = xxhash64(*on)
    slot = shiftrightunsigned(key_hash, 64 - _SLOT_BITS)
    mask = reduce(
        Column.bitwiseOR, (_bit_mask(key_hash, i) for i in range(_BITS_PER_KEY))
    )
    bloom_df = keys_df.groupBy(slot.alias("_slot")).agg(bit_or(mask).alias("_word"))
    all_bits_set = mask.bitwiseAND(bitwise_not(bloom_df["_word"])) == 0
    return df.join(broadcast(bloom_df), (slot == bloom_df["_slot"]) & all_bits_set, how)


def _bit_mask(key_hash: Column, hash_index: int) -> Column:
    bit_position = (
        shiftrightunsigned(key_hash, 6 * hash_index).bitwiseAND(63).cast("int")
    )
    return call_function("shiftleft", lit(1).cast("bigint"), bit_position)
