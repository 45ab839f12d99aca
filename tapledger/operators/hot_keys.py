"""Detect hot keys and compute the range boundaries at which to split them.

A key is *hot* if its row count exceeds both the target rows per task and half an average shuffle partition.
Hot keys are detected in a small random sample. The sample only affects partitioning, so neither
sampling error nor a hash collision can change a result.
"""

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tapledger.operators.frequent import estimate_frequent_values
from tapledger.sources.sizing import (
    is_small,
    shuffle_partitions,
    target_partition_bytes,
)

# A high estimate of the size of a shuffled row, used to convert the session's bytes per task into rows per task.
_ROW_BYTES = 512

# Number of rows sampled from each task's worth of input.
_SAMPLES_PER_TASK = 128

# Minimum share of all rows for a key to count as hot, which bounds the number of hot keys.
_MIN_HOT_SHARE = 1e-4

# Splits are hash partitioned, so several per task are needed to balance the load.
_SPLITS_PER_TASK = 8
_MAX_SPLITS = 1 << 14
_SAMPLES_PER_SPLIT = 8

_PRECISE_TIMESTAMP_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}


class HotKeySplits(NamedTuple):
    """A hot key predicate and a split index (``piece``) that is non-decreasing in each key's sort order.

    Both depend only on the row, so every consumer and every task retry uses the same split boundaries.
    """

    is_hot: Column
    piece: Column


def build_hot_key_predicate(df: DataFrame, key: Sequence[str]) -> Column | None:
    """Return a predicate matching the hot keys of ``df``, or None if there are none.

    Unless ``df`` is small, this reads its key columns once.
    """
    if is_small(df):
        return None
    hot_key_counts = _count_hot_key_samples(_sample_keys(df, key))
    return F.xxhash64(*key).isin(*hot_key_counts) if hot_key_counts else None


def split_hot_keys(
    df: DataFrame,
    key: Sequence[str],
    order_by: Sequence[str],
    coarse_splits: bool = False,
) -> HotKeySplits | None:
    """Split the hot keys of ``df`` into similarly sized ranges of ``order_by``; return None if no key is hot.

    ``coarse_splits`` creates only as many splits as are needed for each to fit in a task. Unless ``df`` is small,
    this reads its key and ordering columns once.
    """
    if is_small(df):
        return None
    spark = df.sparkSession
    split_count = min(_SPLITS_PER_TASK * shuffle_partitions(spark), _MAX_SPLITS)
    sample = (
        _sample_keys(df, key, order_by)
        .repartition(spark.sparkContext.defaultParallelism)
        .persist()
    )
    try:
        hot_key_counts = _count_hot_key_samples(sample)
        if not hot_key_counts:
            return None
        if coarse_splits:
            split_count = min(
                split_count,
                math.ceil(sum(hot_key_counts.values()) / _samples_per_task(spark)),
            )
        boundaries = _compute_range_boundaries(
            sample.filter(F.col("key_hash").isin(*hot_key_counts)),
            sum(hot_key_counts.values()),
            split_count,
        )
    finally:
        sample.unpersist()
    key_hash = F.xxhash64(*key)
    return HotKeySplits(
        key_hash.isin(*hot_key_counts),
        find_range_index(
            boundaries, split_count, F.struct(key_hash.alias("key_hash"), *order_by)
        ),
    )


def _rows_per_task(spark: SparkSession) -> int:
    return max(1, target_partition_bytes(spark) // _ROW_BYTES)


def _samples_per_task(spark: SparkSession) -> int:
    return min(_SAMPLES_PER_TASK, _rows_per_task(spark))


def _sample_keys(
    df: DataFrame, key: Sequence[str], order_by: Sequence[str] = ()
) -> DataFrame:
    fraction = min(1.0, _SAMPLES_PER_TASK / _rows_per_task(df.sparkSession))
    return df.sample(fraction, seed=1).select(
        F.xxhash64(*key).alias("key_hash"), *order_by
    )


def _count_hot_key_samples(sample: DataFrame) -> dict[int, int]:
    """Return the estimated number of sampled rows for each hot key hash."""
    spark = sample.sparkSession
    min_share = max(0.5 / shuffle_partitions(spark), _MIN_HOT_SHARE)
    frequent = estimate_frequent_values(
        sample, F.col("key_hash"), min_share, max_error=min_share / 4
    )
    return dict(frequent.filter(F.col("estimate") > _samples_per_task(spark)).collect())


def _compute_range_boundaries(
    sample: DataFrame, sample_size: int, max_boundaries: int
) -> Column:
    """Return a constant array of at most ``max_boundaries`` evenly spaced rows of ``sample``, in ascending order."""
    boundaries = (
        # Downsample to a fixed number of rows per split, so the sample fits in one row regardless of input size.
        sample.sample(
            min(1.0, max_boundaries * _SAMPLES_PER_SPLIT / sample_size), seed=2
        )
        .selectExpr("sort_array(collect_list(struct(*))) AS draws")
        .selectExpr(
            f"filter(draws, (draw, i) -> i * {max_boundaries}L % size(draws) < {max_boundaries}) AS borders"
        )
    )
    # Pass the array as a single JSON literal to avoid one JVM call per element.
    boundaries_json = boundaries.select(
        F.to_json("borders", _PRECISE_TIMESTAMP_OPTIONS)
    ).first()[0]
    return F.from_json(
        F.lit(boundaries_json),
        boundaries.schema["borders"].dataType,
        _PRECISE_TIMESTAMP_OPTIONS,
    )


def find_range_index(
    boundaries: Column, max_boundaries: int, sort_key: Column
) -> Column:
    """Count the ascending ``boundaries`` (at most ``max_boundaries``) at or before ``sort_key``, by binary search."""
    steps = F.lit([1 << bit for bit in reversed(range(max_boundaries.bit_length()))])

    def binary_search(value: Column) -> Column:
        def advance(index: Column, step: Column) -> Column:
            return F.when(
                F.try_element_at(boundaries, index + step) <= value, index + step
            ).otherwise(index)

        return F.aggregate(steps, F.lit(0), advance)

    # Bind the sort key to a lambda argument so that it is evaluated once instead of at every step.
    return F.transform(F.array(sort_key), binary_search)[0]
