"""Incremental jobs, one per topic or output table. See :mod:`tapledger.plans.jobs.intake` for rerun behavior."""

from pyspark.sql import DataFrame, SparkSession

from tapledger.domain import ANDROID, IOS
from tapledger.operators.devices import compute_final_states, upsert_cache
from tapledger.operators.enrichment import filter_accepted
from tapledger.operators.logs import to_log_rows
from tapledger.operators.statistics import (
    BASE_STATS,
    PAY,
    RETENTION_STATS,
    Statistic,
    tally_log_rows,
)
from tapledger.plans.jobs.intake import ingest_events
from tapledger.session import run_concurrently
from tapledger.sources.ledger import Ledger
from tapledger.sources.schemas import select_platform_logs
from tapledger.sources.tables import Tables, publish


def launch_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Activate and attribute new devices, log every launch, and update the cache and the base statistics.

    Returns the full updated base statistics table.
    """
    tables = Tables(spark, data_dir)
    ledger = ingest_events(tables, output_dir, ["launch"])
    base_stats, _ = run_concurrently(
        spark,
        lambda: _update_logs_and_base_stats(tables, ledger, "launch"),
        lambda: _publish_cache(tables, ledger),
    )
    return base_stats


def registration_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Log each registration under its device's plan, and return the full updated base statistics table."""
    tables = Tables(spark, data_dir)
    return _update_logs_and_base_stats(
        tables, ingest_events(tables, output_dir, ["reg"]), "reg"
    )


def retention_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count each device's first launch on each day after activation, and return the full updated retention table."""
    tables = Tables(spark, data_dir)
    ledger = ingest_events(tables, output_dir, ["launch"])
    return _publish_statistic(
        tables,
        ledger,
        RETENTION_STATS,
        RETENTION_STATS.tally_events(_read_accepted_events(ledger)),
    )


def payment_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Log each payment under its device's plan, and return the full updated pay statistics table."""
    tables = Tables(spark, data_dir)
    ledger = ingest_events(tables, output_dir, ["pay"])
    pay_stats, _ = run_concurrently(
        spark,
        lambda: _publish_statistic(
            tables, ledger, PAY, PAY.tally_events(_read_accepted_events(ledger))
        ),
        lambda: _append_to_logs(ledger, "kind = 'pay'"),
    )
    return pay_stats


def upsert_device_cache(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the state of each device that launched into the cache, and return the full cache.

    ``outcome`` indicates whether an entry was ``inserted``, ``updated`` or ``kept`` byte for byte.
    """
    tables = Tables(spark, data_dir)
    return _publish_cache(tables, ingest_events(tables, output_dir, ["launch"]))


def write_android_logs(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append Android events to the four logs, and return the rows that this run added."""
    return _write_platform_logs(Tables(spark, data_dir), output_dir, ANDROID)


def write_ios_logs(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append iOS events to the four logs, and return the rows that this run added."""
    return _write_platform_logs(Tables(spark, data_dir), output_dir, IOS)


def _write_platform_logs(tables: Tables, output_dir: str | None, os: int) -> DataFrame:
    return select_platform_logs(
        _append_to_logs(ingest_events(tables, output_dir), f"os = {os}"), os
    )


def _read_accepted_events(ledger: Ledger) -> DataFrame:
    return filter_accepted(ledger.handled.read())


def _append_to_logs(ledger: Ledger, condition: str) -> DataFrame:
    return ledger.logs.append_missing(
        to_log_rows(_read_accepted_events(ledger).filter(condition)),
        ["log_kind", "event_id"],
    )


def _update_logs_and_base_stats(tables: Tables, ledger: Ledger, kind: str) -> DataFrame:
    # Count from the logs so that the launch and registration jobs do not overwrite each other's increments.
    _append_to_logs(ledger, f"kind = '{kind}'")
    return _publish_statistic(
        tables, ledger, BASE_STATS, tally_log_rows(ledger.logs.read())
    )


def _publish_statistic(
    tables: Tables, ledger: Ledger, statistic: Statistic, increments: DataFrame
) -> DataFrame:
    updated_stats = statistic.upsert(tables.counters(statistic.name), increments)
    return publish(updated_stats, ledger.folder, statistic.name).select(
        statistic.columns
    )


def _publish_cache(tables: Tables, ledger: Ledger) -> DataFrame:
    cache = upsert_cache(
        tables.read("device_cache"), compute_final_states(_read_accepted_events(ledger))
    )
    return publish(cache, ledger.folder, "device_cache")
