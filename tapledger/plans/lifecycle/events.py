"""Compute the effect of archived messages on device state and statistics, without updating either."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapledger.functions.measures import as_money, total
from tapledger.functions.times import utc_date
from tapledger.operators.attribution import DEFAULT_RULE
from tapledger.operators.devices import load_stored_states
from tapledger.operators.enrichment import (
    filter_accepted,
    enrich,
    filter_rejected,
    with_rejection_reason,
)
from tapledger.operators.grouping import salted_join, union_by_name
from tapledger.operators.messages import decode_events, with_arrival_timestamps
from tapledger.operators.statistics import BASE_STATS
from tapledger.plans.lifecycle.devices import classify
from tapledger.session import run_concurrently
from tapledger.sources.ledger import Ledger
from tapledger.sources.scratch import resolve_output_folder, stage, staging_scope
from tapledger.sources.tables import Tables


def enrich_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return events at or after their device's activation, with the device's plan, channel and previous launch."""
    return filter_accepted(
        enrich(*_load_enrichment_inputs(Tables(spark, data_dir)))
    ).select(
        *("event_id", "device_key", "appid", "os", "kind", "ts", "amount"),
        *(
            "active_ts",
            "prev_launch_ts",
            "plan_id",
            "channel_id",
            "is_new",
            "day_number",
        ),
    )


def unattributed_events(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine the valid events that :func:`enrich_events` excludes, and return all quarantined events."""
    quarantine = Ledger(
        spark, resolve_output_folder(spark, output_dir, "unattributed")
    ).unattributed
    with staging_scope(spark):
        quarantine.append_missing(
            events_without_activation(Tables(spark, data_dir)), ["event_id"]
        )
    return quarantine.read().select(
        "event_id", "device_key", "kind", "ts", "amount", "active_ts", "reason"
    )


def events_without_activation(tables: Tables) -> DataFrame:
    """Return events whose device was not yet activated at event time. Requires neither click data nor a sort."""
    events = stage(decode_events(tables.messages()), "events")
    devices = classify(events, load_stored_states(tables)).select(
        "device_key", "active_ts"
    )
    return filter_rejected(
        with_rejection_reason(salted_join(events, devices, ["device_key"]))
    )


def base_stats_change_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the base statistics increments as a change set for a bulk upsert: one update or insert per key."""
    tables = Tables(spark, data_dir)
    increments = BASE_STATS.add_up(
        BASE_STATS.tally_events(
            filter_accepted(enrich(*_load_enrichment_inputs(tables)))
        )
    )
    stored_keys = (
        tables.read(BASE_STATS.name)
        .selectExpr(*BASE_STATS.key, "true AS is_stored")
        .distinct()
    )
    return increments.join(stored_keys, list(BASE_STATS.key), "left").selectExpr(
        *BASE_STATS.key,
        "IF(is_stored, 'update', 'insert') AS change_type",
        "IF(is_stored, NULL, channel_id) AS channel_id",
        "launch_count AS launch_delta",
        "active_count AS active_delta",
        "reg_count AS reg_delta",
    )


def late_data_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the deltas that restate live statistics from arrival time to event time (the device's clock).

    Enrichment runs once for each timestamp, since a late-arriving launch can also shift an activation and
    therefore change the plan attributed to all of the device's events.
    """
    events, stored_states, clicks = _load_enrichment_inputs(Tables(spark, data_dir))
    signed_events = union_by_name(
        filter_accepted(enrich(events, stored_states, clicks)).withColumn(
            "sign", F.lit(1)
        ),
        filter_accepted(
            enrich(with_arrival_timestamps(events), stored_states, clicks)
        ).withColumn("sign", F.lit(-1)),
    )
    delta_exprs = {
        "launch_delta": "IF(kind = 'launch', sign, 0)",
        "active_delta": "sign * is_new",
        "reg_delta": "IF(kind = 'reg', sign, 0)",
        "pay_count_delta": "IF(kind = 'pay', sign, 0)",
        "pay_amount_delta": "sign * amount",
    }
    return (
        signed_events.groupBy(
            F.col("appid").alias("app_id"), "plan_id", utc_date("ts").alias("stat_date")
        )
        .agg(*(total(F.expr(expr)).alias(name) for name, expr in delta_exprs.items()))
        .filter(" OR ".join(f"{name} != 0" for name in delta_exprs))
        .withColumn("pay_amount_delta", as_money("pay_amount_delta"))
    )


def _load_enrichment_inputs(tables: Tables) -> tuple[DataFrame, DataFrame, DataFrame]:
    columns = (
        "event_id",
        "device_key",
        "appid",
        "kind",
        "ts",
        "arrived_at",
        "amount",
        *DEFAULT_RULE.request_columns,
    )
    events, stored_states = run_concurrently(
        tables.spark,
        lambda: stage(decode_events(tables.messages(), *columns), "events"),
        lambda: stage(load_stored_states(tables), "known-devices"),
    )
    return events, stored_states, tables.clicks()
