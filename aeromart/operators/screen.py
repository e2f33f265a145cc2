"""Reduce shuffle size by prefiltering rows whose join key cannot match another table.

When the key set is too large to broadcast, a Bloom filter of bounded size is broadcast instead.
Its false positive rate grows as it fills up, but it never produces false negatives.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    shiftrightunsigned,
    xxhash64,
)

from aeromart.sources.scratch import materialize
from aeromart.sources.sizes import is_broadcastable

MAX_WORDS = 1 << 20
KEYS_PER_WORD = 2
BITS_PER_KEY = 4


def prefilter_by_keys(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows with a null-safe match on all columns of `keys`, plus a few false positives.

    `rows` is not shuffled. `keys` is evaluated twice.
    """
    key_filter, might_match = _build_key_filter(keys)
    return rows.join(key_filter, might_match, "semi")


def semi_join(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Semi join `rows` on all columns of `keys`, keeping most unmatched rows out of the shuffle."""
    if is_broadcastable(keys):
        return rows.join(broadcast(keys), keys.columns, "semi")
    return prefilter_by_keys(rows, keys).join(keys, keys.columns, "semi")


def anti_join(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Anti join `rows` on all columns of `keys`, keeping most unmatched rows out of the shuffle."""
    if is_broadcastable(keys):
        return rows.join(broadcast(keys), keys.columns, "anti")
    key_filter, might_match = _build_key_filter(keys)
    false_positives = rows.join(key_filter, might_match, "semi").join(
        keys, keys.columns, "anti"
    )
    return false_positives.unionByName(rows.join(key_filter, might_match, "anti"))


def _build_key_filter(keys: DataFrame) -> tuple[DataFrame, Column]:
    """Return a broadcast filter table and the join condition that selects possible matches."""
    digest = xxhash64(*(col(field.name).cast(field.dataType) for field in keys.schema))
    if is_broadcastable(keys):
        return broadcast(keys.select(digest.alias("_digest"))), digest == col("_digest")
    word = pmod(digest, min(keys.count() // KEYS_PER_WORD + 1, MAX_WORDS))
    bit_offsets = (
        shiftrightunsigned(digest, 58 - 6 * n) % 64 for n in range(BITS_PER_KEY)
    )
    one = lit(1).cast("long")
    bits = (
        call_function("shiftleft", one, offset.cast("int")) for offset in bit_offsets
    )
    mask = reduce(lambda acc, bit: acc.bitwiseOR(bit), bits)
    bloom = materialize(
        keys.groupBy(word.alias("_word")).agg(bit_or(mask).alias("_bits"))
    )
    return broadcast(bloom), (word == col("_word")) & (
        col("_bits").bitwiseAND(mask) == mask
    )
