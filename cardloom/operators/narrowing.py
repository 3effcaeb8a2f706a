"""Scan-time prefilters that drop most of the rows a downstream join would not match.

Both filters allow false positives but no false negatives. The data they send to tasks has a fixed
size limit; above it, they pass all rows through and leave the filtering to the join.
"""

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    lit,
    pmod,
    shiftrightunsigned,
    xxhash64,
)

MAX_LISTED_IDS = 10_000
MAX_BLOCKS = 2**20
# Keys per 64-bit block, giving false positive rates of about 0.5% and 17% respectively.
_USUAL_LOAD, _MOST_LOAD = 4, 16
# Offsets of the hash slices that select a key's bits within its block.
_HASH_BIT_OFFSETS = (40, 46, 52, 58)


def bloom_filter_by_keys(
    df: DataFrame,
    keys: DataFrame,
    on: Sequence[str],
    num_keys: int,
    max_blocks: int = MAX_BLOCKS,
) -> DataFrame:
    """Return the rows whose ``on`` columns may match one of the ``num_keys`` rows of ``keys``.

    Matching is null-safe. The keys are aggregated into a blocked Bloom filter, a table of two numeric
    columns and at most ``max_blocks`` rows. This avoids shuffling wide rows when the key set is too
    large to broadcast.
    """
    return split_by_keys(df, keys, on, num_keys, max_blocks)[0]


def split_by_keys(
    df: DataFrame,
    keys: DataFrame,
    on: Sequence[str],
    num_keys: int,
    max_blocks: int = MAX_BLOCKS,
) -> tuple[DataFrame, DataFrame]:
    """Split rows into possible matches (see ``bloom_filter_by_keys``) and definite non-matches."""
    if df.select(*on).dtypes != keys.select(*on).dtypes:
        raise ValueError(
            f"{list(on)} must have the same types on both sides, to hash alike"
        )
    if num_keys > _MOST_LOAD * max_blocks:
        return df, df.limit(0)
    key_hash = xxhash64(*on)
    block = pmod(
        key_hash, lit(min(math.ceil(max(num_keys, 1) / _USUAL_LOAD), max_blocks))
    )
    mask = reduce(
        lambda acc, bit: acc.bitwiseOR(bit),
        (_bit_mask(key_hash, offset) for offset in _HASH_BIT_OFFSETS),
    )
    blocks = keys.groupBy(block.alias("_block")).agg(bit_or(mask).alias("_bits"))
    might_contain = (block == blocks["_block"]) & (
        blocks["_bits"].bitwiseAND(mask) == mask
    )
    return tuple(
        df.join(broadcast(blocks), might_contain, how)
        for how in ("left_semi", "left_anti")
    )


def prefilter_by_array_ids(
    df: DataFrame, array_col: str, ids: DataFrame, max_ids: int = MAX_LISTED_IDS
) -> DataFrame:
    """Return the rows whose ``array_col`` may contain a value from the single-column table ``ids``.

    Arrays are tested without a shuffle against the hashes of at most ``max_ids`` ids. With more ids
    than that, all rows are returned.
    """
    hashes = ids.select(xxhash64(ids[0].cast("string"))).take(max_ids + 1)
    if len(hashes) > max_ids:
        return df
    hash_literals = ", ".join(f"{id_hash}L" for (id_hash,) in hashes) or "NULL"
    return df.where(
        f"exists(`{array_col}`, listed -> xxhash64(string(listed)) IN ({hash_literals}))"
    )


def _bit_mask(key_hash: Column, offset: int) -> Column:
    bit_index = shiftrightunsigned(key_hash, offset).bitwiseAND(63).cast("int")
    return call_function("shiftleft", lit(1).cast("long"), bit_index)
