"""Ordered window functions that stay exact and parallel under heavy data skew.

A SQL window sends each group to one task. That is fine for an ordinary device, but does not scale to a
carrier gateway or a test phone with a third of all rows. :func:`scan` splits such hot keys into range
partitions, evaluates the window within each partition and then merges in the carry-over from the other
partitions. Every row goes through a single shuffle, whether or not its key is hot.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tapledger.operators.hot_keys import HotKeySplits, split_hot_keys


@dataclass(frozen=True)
class ScanSpec:
    """A window aggregate over the preceding or following rows of a group, excluding the current row."""

    value: Column
    summed: bool
    ahead: bool


def previous_non_null(column: Column) -> ScanSpec:
    """Build a spec for the nearest non-null value of ``column`` in the preceding rows."""
    return ScanSpec(column, summed=False, ahead=False)


def next_non_null(column: Column) -> ScanSpec:
    """Build a spec for the nearest non-null value of ``column`` in the following rows."""
    return ScanSpec(column, summed=False, ahead=True)


def sum_before(column: Column) -> ScanSpec:
    """Build a spec for the sum of ``column`` over the preceding rows, or 0 if there are none."""
    return ScanSpec(column, summed=True, ahead=False)


def sum_following(column: Column) -> ScanSpec:
    """Build a spec for the sum of ``column`` over the following rows, or 0 if there are none."""
    return ScanSpec(column, summed=True, ahead=True)


def scan(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    *,
    long_pieces: bool = False,
    **specs: ScanSpec,
) -> DataFrame:
    """Add one window column per spec, partitioned by ``group_cols`` and ordered by ``order_cols``.

    The sort is ascending, nulls first. ``order_cols`` should be unique within a group, because tied rows cannot
    be split across partitions. Large inputs are read more than once, so stage them first if costly to compute.

    With ``long_pieces``, tasks are less balanced but hold a few long, contiguous ranges of ``order_cols``. Rows
    ordered by time can then be written to date partitions without another shuffle.
    """
    df = df.withColumns({name: spec.value for name, spec in specs.items()})
    splits = split_hot_keys(df, group_cols, order_cols, long_pieces)
    return (
        _scan_with_window(df, group_cols, order_cols, specs)
        if splits is None
        else _scan_partitioned(df, group_cols, order_cols, specs, splits)
    )


def _scan_with_window(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    specs: Mapping[str, ScanSpec],
) -> DataFrame:
    def build_window_column(name: str, spec: ScanSpec) -> Column:
        # Spark recomputes an unbounded-following frame for every row, so look ahead by reversing
        # the sort order instead.
        direction = F.desc if spec.ahead else F.asc
        window = (
            Window.partitionBy(*group_cols)
            .orderBy(*map(direction, order_cols))
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        if spec.summed:
            return F.coalesce(F.sum(name).over(window), F.lit(0))
        return F.last(name, ignorenulls=True).over(window)

    return df.withColumns(
        {name: build_window_column(name, spec) for name, spec in specs.items()}
    )


def _scan_partitioned(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    specs: Mapping[str, ScanSpec],
    splits: HotKeySplits,
) -> DataFrame:
    partitioned = df.withColumn("_piece", F.when(splits.is_hot, splits.piece))
    partition_key = [*group_cols, "_piece"]
    summaries = (
        partitioned.filter(splits.is_hot)
        .groupBy("_piece", *group_cols)
        .agg(
            *(
                _partition_summary(name, spec, order_cols)
                for name, spec in specs.items()
            )
        )
    )
    carry_over = _scan_with_window(summaries, group_cols, ["_piece"], specs).select(
        F.struct(*partition_key).alias("_piece_key"), F.struct(*specs).alias("_carried")
    )
    # Safe to broadcast: one row per partition of a hot key, and both split points and hot keys are capped.
    joined = _scan_with_window(partitioned, partition_key, order_cols, specs).join(
        F.broadcast(carry_over), F.struct(*partition_key) == F.col("_piece_key"), "left"
    )
    merged_columns = {name: _apply_carry(name, spec) for name, spec in specs.items()}
    return joined.withColumns(merged_columns).drop("_piece", "_piece_key", "_carried")


def _partition_summary(name: str, spec: ScanSpec, order_cols: Sequence[str]) -> Column:
    """Aggregate a partition into the value carried over to the group's other partitions."""
    if spec.summed:
        return F.sum(name).alias(name)
    boundary_agg = F.min_by if spec.ahead else F.max_by
    return boundary_agg(
        name, F.when(F.col(name).isNotNull(), F.struct(*order_cols))
    ).alias(name)


def _apply_carry(name: str, spec: ScanSpec) -> Column:
    local_value = F.col(name)
    carry_over = F.col(f"_carried.{name}")
    return (
        local_value + F.coalesce(carry_over, F.lit(0))
        if spec.summed
        else F.coalesce(local_value, carry_over)
    )
