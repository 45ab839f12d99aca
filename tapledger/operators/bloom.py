"""A Bloom filter stored as a DataFrame, so that no single machine has to build or hold it.

Each key sets a few bits within one 64-bit word. The filter has one row per word, uses about four bytes per key,
and has a false positive rate of about 1 in 250. Filters with the same ``word_count`` can be merged with ``bit_or``.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapledger.operators.grouping import global_aggregate
from tapledger.sources.scratch import stage

BLOOM_FILTER_SCHEMA = "word bigint, bits bigint, word_count bigint"

_KEYS_PER_WORD = 4
_BITS_PER_KEY = 6

# Maximum number of words in a broadcast filter, regardless of how many keys it holds.
_BROADCAST_WORDS = 1 << 19


def build_bloom_filter(df: DataFrame, key: str) -> DataFrame:
    """Build a Bloom filter over column ``key``, with schema ``BLOOM_FILTER_SCHEMA``."""
    key_count = df.agg(F.approx_count_distinct(key)).first()[0]
    word_count = F.lit(max(1, math.ceil(key_count / _KEYS_PER_WORD))).cast("bigint")
    return _build_filter_words(df, key, word_count).withColumn("word_count", word_count)


def with_membership(
    df: DataFrame, key: str, bloom_filter: DataFrame, output_col: str
) -> DataFrame:
    """Add ``output_col`` to rows with distinct keys: false if the key is definitely not in the filter, else true."""
    word_count = F.coalesce(
        global_aggregate(bloom_filter, F.max("word_count")), F.lit(1)
    )
    probed = df.withColumns(
        {"word": _word(key, word_count), "mask": _bit_mask(key)}
    ).join(bloom_filter, "word", "left")
    return probed.selectExpr(*df.columns, f"(bits & mask) <=> mask AS {output_col}")


def split_duplicate_candidates(
    df: DataFrame, key: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows with a definitely unique ``key`` and possible duplicates, shuffling only key hashes.

    Duplicate keys are broadcast as a Bloom filter of bounded size. Above two million of them, more unique rows become
    false positives, but no duplicate is ever missed. ``df`` is read three times, so stage it if it is expensive.
    """
    hashed = df.withColumn("_hash", F.xxhash64(*key))
    bloom_filter, might_contain = _broadcast_filter(
        hashed.groupBy("_hash").count().filter("count > 1"), "repeated-keys"
    )
    unique_rows, candidates = (
        hashed.join(bloom_filter, might_contain, how).drop("_hash")
        for how in ("left_anti", "left_semi")
    )
    return unique_rows, candidates


def bloom_semi_join(df: DataFrame, keys_df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the rows of ``df`` whose ``key`` is in ``keys_df``, plus a few false positives.

    Only the key hashes of ``keys_df`` are shuffled. The join key must have the same types on both sides.
    The false positive rate grows above two million keys.
    """
    bloom_filter, might_contain = _broadcast_filter(
        keys_df.select(F.xxhash64(*key).alias("_hash")), "wanted-keys"
    )
    return (
        df.withColumn("_hash", F.xxhash64(*key))
        .join(bloom_filter, might_contain, "left_semi")
        .drop("_hash")
    )


def _broadcast_filter(hashes: DataFrame, stage_name: str) -> tuple[DataFrame, Column]:
    """Return a broadcast Bloom filter over ``_hash`` and the join condition that tests a ``_hash`` for membership."""
    word_count = F.lit(_BROADCAST_WORDS)
    bloom_filter = F.broadcast(
        stage(_build_filter_words(hashes, "_hash", word_count), stage_name).toDF(
            "_word", "_bits"
        )
    )
    return bloom_filter, (_word("_hash", word_count) == F.col("_word")) & (
        _bit_mask("_hash").bitwiseAND(F.expr("~_bits")) == 0
    )


def _build_filter_words(df: DataFrame, key: str, word_count: Column) -> DataFrame:
    return df.groupBy(_word(key, word_count).alias("word")).agg(
        F.bit_or(_bit_mask(key)).alias("bits")
    )


def _word(key: str, word_count: Column) -> Column:
    return F.pmod(F.xxhash64(key), word_count)


def _bit_mask(key: str) -> Column:
    # Each 6-bit slice of a second hash selects one bit position in the word.
    bits = (
        f"shiftleft(1L, CAST(shiftright(xxhash64(1, {key}), {6 * i}) & 63 AS int))"
        for i in range(_BITS_PER_KEY)
    )
    return F.expr(" | ".join(bits))
