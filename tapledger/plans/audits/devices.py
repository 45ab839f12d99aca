"""Per-device consistency checks across the event logs and the device cache."""

from pyspark.sql import DataFrame, SparkSession

from tapledger.domain import LOG_KINDS
from tapledger.operators.devices import (
    get_last_logged_launches,
    logged_activations,
    parse_cache,
)
from tapledger.operators.grouping import salted_join, union_by_name
from tapledger.sources.tables import Tables

# The cache stores whole seconds, so timestamps are compared at that precision.
_CACHE_PROBLEM_SQL = """
    CASE
        WHEN has_entry IS NULL THEN 'not_cached'
        WHEN cached IS NULL THEN 'unreadable'
        WHEN ts IS NULL THEN 'not_logged'
        WHEN unix_seconds(cached.active_ts) != unix_seconds(ts)
            OR cached.plan_id != plan_id OR cached.channel_id != channel_id THEN 'activation_differs'
        WHEN unix_seconds(cached.last_launch_ts) IS DISTINCT FROM unix_seconds(last_launch_ts) THEN 'launch_differs'
    END
"""

_LOG_PROBLEM_SQL = """
    CASE
        WHEN log_kind = 'active' AND log_id != activation.log_id THEN 'repeat_activation'
        WHEN activation IS NULL THEN 'no_activation'
        WHEN ts < activation.ts THEN 'before_activation'
        WHEN plan_id != activation.plan_id OR channel_id != activation.channel_id THEN 'plan_differs'
    END
"""


def activations_without_launch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return activated devices missing from the launch log. Every activation should also be logged as a launch."""
    tables = Tables(spark, data_dir)
    launched_devices = tables.device_log("launch").select("device_key").distinct()
    activations = logged_activations(tables, "log_id", "appid", "os", "plan_id")
    return activations.join(launched_devices, "device_key", "left_anti").selectExpr(
        "device_key", "log_id", "appid", "os", "ts AS active_time", "plan_id"
    )


def audit_device_cache(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return devices whose cache entry is missing, is unparseable, has no logged activation, or differs from the logs."""
    tables = Tables(spark, data_dir)
    cache_entries = parse_cache(tables.read("device_cache")).selectExpr(
        "*", "true AS has_entry"
    )
    return (
        cache_entries.join(
            logged_activations(tables, "plan_id", "channel_id"), "device_key", "full"
        )
        .join(get_last_logged_launches(tables), "device_key", "left")
        .selectExpr(
            "device_key",
            f"{_CACHE_PROBLEM_SQL} AS problem",
            "cached.last_launch_ts AS cached_launch_ts",
            "last_launch_ts AS logged_launch_ts",
        )
        .filter("problem IS NOT NULL")
    )


def audit_event_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return log rows that have no device key or are inconsistent with the device's activation.

    This covers duplicate activations, events with no activation, events that precede the activation,
    and events whose plan or channel differs from the activation's.
    """
    tables = Tables(spark, data_dir)
    activations = logged_activations(
        tables, "log_id", "plan_id", "channel_id"
    ).selectExpr("device_key", "struct(log_id, ts, plan_id, channel_id) AS activation")
    logs = tables.log(*LOG_KINDS).select(
        "log_kind", "log_id", "device_key", "ts", "plan_id", "channel_id"
    )
    audited_rows = salted_join(
        logs.filter("device_key IS NOT NULL"), activations, ["device_key"], "left"
    ).selectExpr(
        "log_kind",
        "log_id",
        "device_key",
        f"{_LOG_PROBLEM_SQL} AS problem",
        "plan_id",
        "activation.plan_id AS activation_plan_id",
    )
    # Rows with a null join key bypass the join to avoid skew.
    null_key_rows = logs.filter("device_key IS NULL").selectExpr(
        "log_kind", "log_id", "'no_device' AS problem", "plan_id"
    )
    return union_by_name(audited_rows.filter("problem IS NOT NULL"), null_key_rows)
