"""Recompute the aggregates of the three statistics from the logs, independently of the stored counters."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapledger.functions.times import day_number, utc_date
from tapledger.operators.devices import (
    logged_activations,
    parse_cache,
    filter_since_activation,
)
from tapledger.operators.grouping import first_per_key, global_aggregate, union_by_name
from tapledger.operators.statistics import (
    BASE_STATS,
    PAY,
    RETENTION_STATS,
    Statistic,
    tally_log_rows,
)
from tapledger.sources.tables import Tables

_SOURCE_COLUMNS = ("appid", "plan_id", "channel_id")


def recompute_statistic(statistic: Statistic, tables: Tables) -> DataFrame:
    """Recompute ``statistic`` from every log row, including duplicates, for auditing.

    Base statistics count each row under its own plan. Retention and revenue are attributed to the cohort of
    the device's logged activation, so they exclude devices without one.
    """
    if statistic is BASE_STATS:
        return _aggregate_activity(tables.log("launch", "active", "reg"))
    cohorts = logged_activations(tables, *_SOURCE_COLUMNS)
    if statistic is RETENTION_STATS:
        return _aggregate_retention(tables.device_log("launch").drop("appid"), cohorts)
    return _aggregate_payments(tables.device_log("pay").drop("appid"), cohorts)


def repair_aggregates(statistic: Statistic, tables: Tables) -> DataFrame:
    """Return one aggregate row per key: recomputed where the logs cover it, and otherwise as stored.

    Replayed rows and repeated activations of a device are deduplicated. A device with no logged activation takes
    its cohort from its cache entry. A stored key is left unchanged if its day or cohort predates the activation
    log, since the logs are then incomplete for it. Any other key is recomputed, as 0 if no log rows match.
    """
    if statistic is BASE_STATS:
        # Rows without a device key cannot be identified as duplicate activations, so key them by log id.
        fallback_key = F.when(F.col("device_key").isNull(), F.col("log_id"))
        activations = drop_replayed_rows(tables.log("active")).withColumn(
            "nameless", fallback_key
        )
        first_activations = first_per_key(
            activations, ["device_key", "nameless"], ["ts", "log_id"]
        )
        recomputed = _aggregate_activity(
            union_by_name(
                drop_replayed_rows(tables.log("launch", "reg")), first_activations
            )
        )
    elif statistic is RETENTION_STATS:
        recomputed = _aggregate_retention(
            tables.device_log("launch"), _build_cohorts(tables)
        )
    else:
        recomputed = _aggregate_payments(
            drop_replayed_rows(tables.device_log("pay")), _build_cohorts(tables)
        )

    (date_col,) = (name for name, type_ in statistic.key.items() if type_ == "date")
    is_covered_by_logs = F.col(date_col) >= global_aggregate(
        tables.read("active_log"), F.min(utc_date("active_time"))
    )
    stored = statistic.add_up(statistic.tally_stored(tables.counters(statistic.name)))
    fallback_counters = {
        name: F.when(is_covered_by_logs, 0).otherwise(F.col(name))
        for name in statistic.counters
    }
    versions = union_by_name(
        stored.withColumns(
            {**fallback_counters, "choice": F.when(is_covered_by_logs, 3).otherwise(1)}
        ),
        statistic.add_up(recomputed).withColumn("choice", F.lit(2)),
    )
    return first_per_key(versions, list(statistic.key), ["choice"]).drop("choice")


def drop_replayed_rows(log_rows: DataFrame) -> DataFrame:
    """Deduplicate log rows that differ only in ``log_id``, keeping the lowest id."""
    return log_rows.groupBy(*log_rows.drop("log_id").columns).agg(
        F.min("log_id").alias("log_id")
    )


def _build_cohorts(tables: Tables) -> DataFrame:
    logged = logged_activations(tables, "plan_id", "channel_id").withColumn(
        "is_cached", F.lit(False)
    )
    cached = (
        parse_cache(tables.read("device_cache"))
        .filter("cached IS NOT NULL")
        .selectExpr(
            "device_key",
            "cached.active_ts AS ts",
            "cached.plan_id",
            "cached.channel_id",
            "true AS is_cached",
        )
    )
    return first_per_key(union_by_name(logged, cached), ["device_key"], ["is_cached"])


def _aggregate_activity(log_rows: DataFrame) -> DataFrame:
    return tally_log_rows(
        log_rows.withColumnsRenamed({"ts": "log_time", "log_id": "event_id"})
    )


def _aggregate_retention(launches: DataFrame, cohorts: DataFrame) -> DataFrame:
    """Aggregate retention by cohort, taking ``appid`` from whichever input has it."""
    min_aggs = (
        F.min(name).alias(name)
        for name in ("ts", "log_id", "appid")
        if name in launches.columns
    )
    daily_launches = launches.groupBy("device_key", utc_date("ts").alias("day")).agg(
        *min_aggs
    )
    # With one launch per device and day, every launch after the activation day counts towards retention.
    cohort_launches = daily_launches.join(
        cohorts.withColumnRenamed("ts", "active_ts"), "device_key"
    )
    return RETENTION_STATS.tally_events(
        _as_events(
            cohort_launches.withColumn("prev_launch_ts", F.col("active_ts")), "launch"
        )
    )


def _aggregate_payments(payments: DataFrame, cohorts: DataFrame) -> DataFrame:
    """Aggregate payments by cohort, taking ``appid`` from whichever input has it."""
    payment_columns = (
        name
        for name in ("log_id", "device_key", "ts", "amount", "appid")
        if name in payments.columns
    )
    return PAY.tally_events(
        _as_events(
            filter_since_activation(payments.select(*payment_columns), cohorts), "pay"
        )
    )


def _as_events(log_rows: DataFrame, kind: str) -> DataFrame:
    event_columns = {
        "kind": F.lit(kind),
        "event_id": F.col("log_id"),
        "day_number": day_number("ts", "active_ts"),
    }
    return log_rows.withColumns(event_columns)
