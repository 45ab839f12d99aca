"""Skew-safe aggregations and joins, for data in which one key holds a large share of all rows."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapledger.operators.hot_keys import build_hot_key_predicate
from tapledger.sources.sizing import shuffle_partitions, with_common_key_types


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def first_per_key(
    df: DataFrame, key: Sequence[str], order_by: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Return the first row per key, ordered by ``order_by``, with ``extra_aggs`` computed over all the key's rows.

    Partial aggregation ensures that each task shuffles at most one row per key.
    """
    value_columns = [name for name in df.columns if name not in key]
    first_row = F.expr(
        f"min_by(struct({', '.join(value_columns)}), struct({', '.join(order_by)})) AS _first"
    )
    grouped = df.groupBy(*key).agg(first_row, *extra_aggs)
    return grouped.selectExpr(
        *("_first.*" if name == "_first" else name for name in grouped.columns)
    )


def salted_join(
    facts: DataFrame, dimension: DataFrame, key: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join many ``facts`` per key to a few ``dimension`` rows; ``how`` is inner or one of the left joins.

    Fact rows with hot keys are salted across all tasks, and only those keys' dimension rows are replicated.
    Spark's own skew handling is not enough: it skips joins where one side was just grouped by the join key,
    and it measures compressed size, which is small for a hot key. Large ``facts`` are read twice, and should
    include an id so that duplicate rows get different salts. Mismatched key types are cast to the wider type.
    """
    facts, dimension = with_common_key_types(
        facts, dimension, key
    ), with_common_key_types(dimension, facts, key)
    is_hot = build_hot_key_predicate(facts, key)
    if is_hot is None:
        return facts.join(dimension, list(key), how)
    salt_count = F.when(is_hot, shuffle_partitions(facts.sparkSession)).otherwise(1)
    # The salt is deterministic, so a retried task sends each row to the same partition.
    salted = facts.withColumn("_salt", F.pmod(F.hash(*facts.columns), salt_count))
    replicated = dimension.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), salt_count - 1))
    )
    return salted.join(replicated, [*key, "_salt"], how).drop("_salt")


def global_aggregate(df: DataFrame, aggregate: Column) -> Column:
    """Return an aggregate over all of ``df`` as a scalar subquery, for use in expressions on any DataFrame."""
    return df.agg(aggregate).scalar()
