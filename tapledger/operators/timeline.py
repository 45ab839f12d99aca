"""As-of and time range joins that avoid materializing row pairs.

An ordinary range join produces every pair within a key, which is quadratic for a shared IP address. These
operators union both sides into one timeline per key and compute the result with a single :func:`scan`, so
their cost is that of sorting the rows.

``facts`` must have the join key columns, a timestamp ``ts``, a bigint tiebreaker ``tie`` for equal
timestamps, and a non-null payload ``fact`` of any type that is joined to the other side.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapledger.operators.grouping import union_by_name
from tapledger.operators.scan import next_non_null, previous_non_null, scan, sum_before

# At equal timestamps, range starts sort before facts and range ends after them, so both bounds are inclusive.
_OPENS, _FACT, _CLOSES = -1, 0, 1
_SORT_COLUMNS = ("_at", "_side", "_tie")


def join_latest_fact(
    probes: DataFrame, facts: DataFrame, key: Sequence[str], as_of: Column
) -> DataFrame:
    """As-of join: add ``latest`` to each probe, holding the key's last fact at or before ``as_of``, or null."""
    probe_markers = probes.withColumns(
        {"_at": as_of, "_side": F.lit(_CLOSES), "_tie": F.xxhash64(*probes.columns)}
    )
    scanned = scan(
        union_by_name(probe_markers, _fact_markers(facts, key)),
        key,
        _SORT_COLUMNS,
        latest=previous_non_null(F.col("fact")),
    )
    return scanned.filter(F.col("_side") == _CLOSES).select(*probes.columns, "latest")


def summarize_facts_in_range(
    probes: DataFrame, facts: DataFrame, key: Sequence[str], start: Column, end: Column
) -> DataFrame:
    """Summarize the facts matching each probe's key from ``start`` to ``end``. ``probes`` must be distinct.

    Adds ``fact_count`` and the ``earliest`` and ``latest`` facts, which are null if the range has no facts.
    """
    side = F.col("_side")
    scanned = scan(
        union_by_name(_range_markers(probes, start, end), _fact_markers(facts, key)),
        key,
        _SORT_COLUMNS,
        facts_before=sum_before((side == _FACT).cast("int")),
        earliest=next_non_null(F.col("fact")),
        latest=previous_non_null(F.col("fact")),
    )
    fact_count = F.sum(side * F.col("facts_before"))
    return (
        scanned.filter(side != _FACT)
        .groupBy(*probes.columns)
        .agg(
            fact_count.alias("fact_count"),
            F.when(fact_count > 0, F.min_by("earliest", side)).alias("earliest"),
            F.when(fact_count > 0, F.max_by("latest", side)).alias("latest"),
        )
    )


def sum_covering_ranges(
    facts: DataFrame,
    ranges: DataFrame,
    key: Sequence[str],
    start: Column,
    end: Column,
    **weights: Column,
) -> DataFrame:
    """For each ``fact``, sum each weight over the ``ranges`` that share its key and contain its timestamp.

    A weight is added to a running total at the range start and subtracted at the range end. Use integers
    or decimals so that the two cancel exactly.
    """
    deltas = _range_markers(ranges, start, end).select(
        *key,
        *_SORT_COLUMNS,
        *(
            F.when(F.col("_side") == _OPENS, w).otherwise(-w).alias(name)
            for name, w in weights.items()
        ),
    )
    running_totals = {name: sum_before(F.col(name)) for name in weights}
    scanned = scan(
        union_by_name(deltas, _fact_markers(facts, key)),
        key,
        _SORT_COLUMNS,
        **running_totals,
    )
    return scanned.filter(F.col("_side") == _FACT).select("fact", *weights)


def _fact_markers(facts: DataFrame, key: Sequence[str]) -> DataFrame:
    return facts.selectExpr(
        *key, "ts AS _at", f"{_FACT} AS _side", "tie AS _tie", "fact"
    )


def _range_markers(ranges: DataFrame, start: Column, end: Column) -> DataFrame:
    endpoints = ranges.withColumn("_side", F.explode(F.lit([_OPENS, _CLOSES])))
    endpoint_ts = F.when(F.col("_side") == _OPENS, start).otherwise(end)
    return endpoints.withColumns(
        {"_at": endpoint_ts, "_tie": F.xxhash64(*ranges.columns)}
    )
