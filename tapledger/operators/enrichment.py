"""Lifecycle enrichment: activate new devices and propagate each device's plan to its events."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapledger.functions.times import day_number
from tapledger.operators.attribution import DEFAULT_RULE, MatchRule, attribute
from tapledger.operators.devices import STATE_FIELDS, find_new_activations_prefiltered
from tapledger.operators.grouping import union_by_name
from tapledger.operators.scan import previous_non_null, scan
from tapledger.sources.sizing import prefilter_by_keys, stage_for_reuse


def enrich(
    events: DataFrame,
    known_devices: DataFrame,
    clicks: DataFrame,
    rule: MatchRule = DEFAULT_RULE,
) -> DataFrame:
    """Add each event's activation, plan, channel and previous launch.

    A device in ``known_devices`` keeps its stored state. Any other device is activated by its earliest launch
    (``is_new`` 1) and attributed to ``clicks``. No event is dropped: one without an activation at or before its
    timestamp gets a ``reason``, which :func:`filter_accepted` and :func:`filter_rejected` use to split the result.
    ``events`` and ``known_devices`` are read several times, so stage them if they are expensive.
    """
    known_devices = prefilter_by_keys(known_devices, events, ["device_key"])
    launches = events.selectExpr(
        "device_key", "kind", "ts", "event_id", *rule.request_columns
    )
    activations = stage_for_reuse(
        find_new_activations_prefiltered(launches, known_devices),
        "activations",
        joined_to=clicks,
    )
    new_states = attribute(activations, clicks, "device_key", rule).selectExpr(
        "device_key",
        "ts AS active_ts",
        "plan_id",
        "channel_id",
        "event_id AS active_event_id",
    )
    states = union_by_name(
        known_devices.selectExpr("device_key", *STATE_FIELDS),
        stage_for_reuse(new_states, "activated"),
    )
    return with_rejection_reason(_inherit_device_state(events, states))


def with_rejection_reason(events: DataFrame) -> DataFrame:
    """Add a rejection ``reason``, set when an event has no ``active_ts`` or precedes it, and null otherwise."""
    reason_sql = "CASE WHEN active_ts IS NULL THEN 'no_activation' WHEN ts < active_ts THEN 'before_activation' END"
    return events.withColumn("reason", F.expr(reason_sql))


def filter_accepted(enriched: DataFrame) -> DataFrame:
    """Return the enriched events at or after their device's activation."""
    return enriched.filter("reason IS NULL")


def filter_rejected(enriched: DataFrame) -> DataFrame:
    """Return the enriched events that have no activation or precede it."""
    return enriched.filter("reason IS NOT NULL")


def _inherit_device_state(events: DataFrame, states: DataFrame) -> DataFrame:
    # A state row has a null timestamp, so it sorts first in its device's timeline. One scan then forward-fills both
    # the state and the previous launch onto every event; a join plus a window would shuffle the events twice.
    state_rows = states.selectExpr(
        "device_key", f"struct({', '.join(STATE_FIELDS)}, active_event_id) AS state"
    )
    timeline = scan(
        union_by_name(events, state_rows),
        ["device_key"],
        ["ts", "event_id"],
        state=previous_non_null(F.col("state")),
        launched_before=previous_non_null(F.expr("IF(kind = 'launch', ts, NULL)")),
    )
    events_with_state = timeline.filter("event_id IS NOT NULL").withColumn(
        "day_number", day_number("ts", "state.active_ts")
    )
    return events_with_state.selectExpr(
        *events.columns,
        "state.active_ts",
        "greatest(state.active_ts, state.last_launch_ts, launched_before) AS prev_launch_ts",
        "state.plan_id",
        "state.channel_id",
        "CAST(event_id <=> state.active_event_id AS int) AS is_new",
        "day_number",
    )
