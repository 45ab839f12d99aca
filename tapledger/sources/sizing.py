"""Query plan optimizations based on a DataFrame's input size. None of them affects results.

All thresholds derive from one Spark setting, ``spark.sql.adaptive.advisoryPartitionSizeInBytes``,
the target amount of data per task.
"""

import math
import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tapledger.sources.scratch import stage

# Ratio of shuffle size to compressed Parquet size for the same rows.
_PARQUET_EXPANSION_FACTOR = 4

# Memory required per 64-bit key in a broadcast hash table.
_BROADCAST_KEY_BYTES = 64


def target_partition_bytes(spark: SparkSession) -> int:
    """Return the session's advisory shuffle partition size in bytes."""
    setting = spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    number, unit = re.fullmatch(r"(\d+)([kmgtp]?)b?", setting.strip().lower()).groups()
    return int(number) * 1024 ** ("", "k", "m", "g", "t", "p").index(unit)


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the number of shuffle partitions before AQE coalesces them."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_source_bytes(df: DataFrame) -> int:
    """Estimate the size of the source tables of ``df`` from file listings. Unknown sizes count as very large."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    tables = {
        leaf.semanticHash(): leaf for leaf in map(leaves.apply, range(leaves.size()))
    }
    return sum(int(str(leaf.stats().sizeInBytes())) for leaf in tables.values())


def estimate_task_count(df: DataFrame) -> int:
    """Estimate the number of tasks needed to shuffle all source data of ``df``, without triggering a job."""
    return math.ceil(
        estimate_source_bytes(df)
        * _PARQUET_EXPANSION_FACTOR
        / target_partition_bytes(df.sparkSession)
    )


def is_small(df: DataFrame) -> bool:
    """Return whether all source data of ``df`` would fit in a single task."""
    return estimate_task_count(df) <= 1


def stage_for_reuse(
    df: DataFrame, prefix: str, joined_to: DataFrame | None = None
) -> DataFrame:
    """Stage ``df`` for multiple consumers, unless recomputing it is cheaper.

    A large ``joined_to`` table forces staging, as hot key detection and key prefiltering add scans of ``df``.
    """
    return (
        df
        if is_small(df) and (joined_to is None or is_small(joined_to))
        else stage(df, prefix)
    )


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition across all cores if only one or two tasks would read ``df``. Use before expensive per-row work.

    Larger tables already have enough partitions and are not shuffled.
    """
    spark = df.sparkSession
    if estimate_source_bytes(df) > 2 * target_partition_bytes(spark):
        return df
    return df.repartition(
        min(spark.sparkContext.defaultParallelism, shuffle_partitions(spark))
    )


def prefilter_by_keys(
    df: DataFrame, keys_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Drop rows that would not match in a later join with ``keys_df``, if possible without shuffling ``df``.

    This prevents a micro-batch from shuffling the full history. The distinct join key hashes are counted
    and broadcast only if they fit in one task; otherwise ``df`` is returned unchanged. The filtered result
    is staged, so the history is scanned once and downstream steps are planned with its actual size.
    """
    target_bytes = target_partition_bytes(df.sparkSession)
    if is_small(df) or estimate_source_bytes(keys_df) > min(
        estimate_source_bytes(df) / 4, 4 * target_bytes
    ):
        return df
    key_hashes = (
        with_common_key_types(keys_df, df, key)
        .select(F.xxhash64(*key).alias("_wanted"))
        .distinct()
    )
    if key_hashes.count() * _BROADCAST_KEY_BYTES > target_bytes:
        return df
    join_condition = F.xxhash64(*_common_key_casts(df, keys_df, key).values()) == F.col(
        "_wanted"
    )
    return stage(
        df.join(F.broadcast(key_hashes), join_condition, "left_semi"), "narrowed"
    )


def with_common_key_types(
    df: DataFrame, other_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Widen the ``key`` columns of ``df`` to their common types with ``other_df``, so equal keys get equal hashes."""
    dtypes = dict(df.dtypes)
    other_dtypes = dict(other_df.dtypes)
    if all(dtypes[name] == other_dtypes[name] for name in key):
        return df
    return df.withColumns(_common_key_casts(df, other_df, key))


def _common_key_casts(
    df: DataFrame, other_df: DataFrame, key: Sequence[str]
) -> dict[str, Column]:
    union_df = df.select(*key).union(other_df.select(*key))
    return {
        field.name: F.col(field.name).cast(field.dataType) for field in union_df.schema
    }
