"""A blocked Bloom filter built and probed with DataFrame operations.

The filter is split into blocks of 512 bits (eight 64-bit words). A key's block is
chosen by one hash and its k bits inside the block by k further hashes, so one probe
touches one block: probing is an equi-join on the block number followed by bit tests
in the JVM, with no per-key explode and no regrouping. (Blocked Bloom filters: Putze,
Sanders and Singler, "Cache-, Hash- and Space-Efficient Bloom Filters", 2007.)

The filter is sized from the number of keys for a target false-positive rate; its
size is about 10 bits per key at 1%, so it is far smaller than the key set. When the
filter fits under `broadcast_limit_bytes` it is broadcast to the probing side;
otherwise the block join is an ordinary shuffle join on the block number.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORDS_PER_BLOCK = 8
BITS_PER_BLOCK = 64 * WORDS_PER_BLOCK


def _hash(key: Column, salt: int) -> Column:
    return F.xxhash64(F.lit(salt), key)


def _block(key: Column, blocks: int) -> Column:
    return F.pmod(_hash(key, 0x5EED), F.lit(blocks))


def _bit(key: Column, i: int) -> Column:
    """Position (0..511) of the key's i-th bit inside its block."""
    return F.pmod(_hash(key, 1000 + i), F.lit(BITS_PER_BLOCK))


def plan_size(n_keys: int, fpp: float) -> tuple[int, int]:
    """(blocks, hashes) for n keys. Blocking raises the false-positive rate a little
    over a classic filter of the same size, so the classic size is doubled."""
    n = max(n_keys, 1)
    bits = math.ceil(-n * math.log(fpp) / (math.log(2) ** 2)) * 2
    hashes = max(1, round(bits / n * math.log(2) / 2))
    return max(1, math.ceil(bits / BITS_PER_BLOCK)), min(hashes, 16)


def build(keys: DataFrame, key: str, blocks: int, hashes: int) -> DataFrame:
    """(block, words): the filter's non-empty blocks, each as 8 64-bit words."""
    k = F.col(key)
    bits = keys.select(
        _block(k, blocks).alias("block"),
        F.explode(F.array(*[_bit(k, i) for i in range(hashes)])).alias("bit"),
    ).distinct()
    word_rows = bits.groupBy("block", F.floor(F.col("bit") / 64).alias("w")).agg(
        F.bit_or(F.call_function("shiftleft", F.lit(1).cast("bigint"), (F.col("bit") % 64).cast("int"))).alias("bits")
    )
    return word_rows.groupBy("block").agg(
        F.map_from_entries(F.collect_list(F.struct(F.col("w").cast("int"), F.col("bits")))).alias("words")
    )


def probe(df: DataFrame, key: str, blocks_df: DataFrame, blocks: int, hashes: int, broadcast: bool) -> DataFrame:
    """Rows of `df` whose key may be in the filter (no false negatives)."""
    k = F.col(key)
    side = F.broadcast(blocks_df) if broadcast else blocks_df
    probed = df.withColumn("_block", _block(k, blocks)).join(side.withColumnRenamed("block", "_block"), "_block")
    cond = F.lit(True)
    for i in range(hashes):
        pos = _bit(k, i)
        word = F.coalesce(F.try_element_at(F.col("words"), F.floor(pos / 64).cast("int")), F.lit(0).cast("bigint"))
        cond = cond & (F.call_function("shiftright", word, (pos % 64).cast("int")).bitwiseAND(F.lit(1)) == 1)
    return probed.filter(k.isNotNull() & cond).drop("_block", "words")


def bloom_semi_join(
    df: DataFrame, key: str, keys: DataFrame, keys_col: str, fpp: float = 0.005, broadcast_limit_bytes: int = 64 << 20
) -> DataFrame:
    """Rows of `df` whose `key` probably occurs in `keys`.`keys_col`: every true match is
    kept, and about `fpp` of the non-matching rows pass."""
    distinct_keys = keys.select(F.col(keys_col).alias("_k")).filter(F.col("_k").isNotNull()).distinct()
    n = distinct_keys.count()
    blocks, hashes = plan_size(n, fpp)
    filt = build(distinct_keys, "_k", blocks, hashes)
    size_bytes = blocks * WORDS_PER_BLOCK * 8
    return probe(df, key, filt, blocks, hashes, broadcast=size_bytes <= broadcast_limit_bytes)
