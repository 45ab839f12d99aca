"""Reconcile stored statistics against the logs to detect lost or double-counted increments."""

from pyspark.sql import DataFrame, SparkSession

from tapledger.functions.measures import as_money, total
from tapledger.operators.grouping import union_by_name
from tapledger.operators.recount import recompute_statistic
from tapledger.operators.statistics import BASE_STATS, PAY, RETENTION_STATS, Statistic
from tapledger.sources.tables import Tables


def reconcile_base_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return plan days whose stored launch, activation or registration counts differ from the log row counts."""
    tables = Tables(spark, data_dir)
    return _find_counter_mismatches(
        BASE_STATS,
        tables,
        launches="launch_count",
        activations="active_count",
        regs="reg_count",
    )


def reconcile_retention_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cohort days whose stored retention differs from the number of cohort devices that launched that day."""
    return _find_counter_mismatches(
        RETENTION_STATS, Tables(spark, data_dir), count="retention_count"
    )


def reconcile_pay_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cohort days whose stored revenue or payment count differs from the pay log."""
    mismatches = _find_counter_mismatches(
        PAY, Tables(spark, data_dir), amount="pay_amount", count="pay_count"
    )
    return mismatches.withColumns(
        {name: as_money(name) for name in ("stored_amount", "logged_amount")}
    )


def _find_counter_mismatches(
    statistic: Statistic, tables: Tables, **counters: str
) -> DataFrame:
    """Return the keys from either side where ``stored_<name>`` and ``logged_<name>`` differ for any given counter."""
    sides = {
        "stored": tables.read(statistic.name),
        "logged": recompute_statistic(statistic, tables),
    }
    counter_dfs = (
        df.selectExpr(
            *statistic.key,
            *(f"{counter} AS {side}_{name}" for name, counter in counters.items()),
        )
        for side, df in sides.items()
    )
    totals = [
        total(f"{side}_{name}").alias(f"{side}_{name}")
        for name in counters
        for side in sides
    ]
    mismatch_condition = " OR ".join(
        f"stored_{name} != logged_{name}" for name in counters
    )
    return (
        union_by_name(*counter_dfs)
        .groupBy(*statistic.key)
        .agg(*totals)
        .filter(mismatch_condition)
    )
