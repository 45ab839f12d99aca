"""Attribution of new devices and of payments without an activation, read from the archived messages."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapledger.functions.times import seconds_between
from tapledger.operators.attribution import (
    DEFAULT_RULE,
    MatchRule,
    attribute,
    attribute_to_first,
    winning_clicks,
)
from tapledger.operators.devices import find_new_activations, load_stored_states
from tapledger.operators.logs import to_log_rows, to_stored_log_schema
from tapledger.operators.messages import decode_events
from tapledger.plans.lifecycle.events import events_without_activation
from tapledger.sources.ledger import Ledger
from tapledger.sources.scratch import resolve_output_folder, stage
from tapledger.sources.tables import Tables

_ATTRIBUTION_COLUMNS = ("match_key", "click_id", "plan_id", "channel_id")
_ATTRIBUTED_ACTIVATION_COLUMNS = (
    "device_key",
    "appid",
    "os",
    "event_id",
    "ts AS active_ts",
    *_ATTRIBUTION_COLUMNS,
)


def attribute_activations(
    spark: SparkSession, data_dir: str, lookback_days: float = 7
) -> DataFrame:
    """Attribute each new device's first launch to the last click on its highest-priority matching key, or to organic."""
    tables = Tables(spark, data_dir)
    rule = MatchRule(lookback=timedelta(days=lookback_days))
    return attribute(
        _stage_new_activations(tables), tables.clicks(), "device_key", rule
    ).selectExpr(*_ATTRIBUTED_ACTIVATION_COLUMNS)


def attribute_without_lookback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute new devices against the full click history and report the age of the winning click."""
    tables = Tables(spark, data_dir)
    attributed = attribute(
        _stage_new_activations(tables),
        tables.clicks(),
        "device_key",
        MatchRule(lookback=None),
    )
    with_click_age = attributed.withColumn(
        "click_age_seconds", seconds_between("click_ts", "ts")
    )
    return with_click_age.selectExpr(
        *_ATTRIBUTED_ACTIVATION_COLUMNS, "click_age_seconds"
    )


def attribute_first_click(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute new devices to the first click in the lookback window, to see which plans reach users first."""
    tables = Tables(spark, data_dir)
    attributed = attribute_to_first(
        _stage_new_activations(tables), tables.clicks(), "device_key"
    )
    return attributed.selectExpr(*_ATTRIBUTED_ACTIVATION_COLUMNS, "candidate_count")


def attribute_within_app(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute new devices only to ads for the same app; ``changed`` flags a different winning click."""
    return _compare_with_default_rule(Tables(spark, data_dir), MatchRule(same_app=True))


def attribute_cleaned_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute new devices after normalizing both sides' match keys; ``changed`` flags a different winning click.

    Raw identifiers are hashed, digests lowercased, unexpanded macros ignored, and proxy chains reduced
    to their first IP address. This shows the credit that channels lose by reporting malformed values.
    """
    return _compare_with_default_rule(
        Tables(spark, data_dir), MatchRule(clean_values=True)
    )


def attribute_unknown_payments(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Attribute revenue from payments without an activation by matching each payment directly to clicks.

    A payment creates no device state. The payments are also appended to ``rescued_payments``, which has
    the same schema as the pay log.
    """
    tables = Tables(spark, data_dir)
    payments = stage(
        events_without_activation(tables).filter("kind = 'pay'"), "unknown-payments"
    )
    attributed = stage(
        attribute(payments, tables.clicks(), "event_id"), "credited-payments"
    )
    log_rows = to_stored_log_schema(
        to_log_rows(attributed.withColumn("is_new", F.lit(0))), "pay"
    )
    Ledger(
        spark, resolve_output_folder(spark, output_dir, "rescued")
    ).rescued_payments.append_missing(log_rows, ["log_id"])
    return attributed.select(
        "event_id", "device_key", "appid", "os", "ts", "amount", *_ATTRIBUTION_COLUMNS
    )


def _compare_with_default_rule(tables: Tables, rule: MatchRule) -> DataFrame:
    activations = _stage_new_activations(tables)
    clicks = tables.clicks()
    baseline = winning_clicks(activations, clicks, "device_key").selectExpr(
        "device_key", "click.click_id AS usual_id"
    )
    attributed = attribute(activations, clicks, "device_key", rule).join(
        baseline, "device_key", "left"
    )
    return attributed.selectExpr(
        *_ATTRIBUTED_ACTIVATION_COLUMNS, "click_id IS DISTINCT FROM usual_id AS changed"
    )


def _stage_new_activations(tables: Tables) -> DataFrame:
    columns = (
        "device_key",
        "appid",
        "event_id",
        "kind",
        "ts",
        *DEFAULT_RULE.request_columns,
    )
    return stage(
        find_new_activations(
            decode_events(tables.messages(), *columns), load_stored_states(tables)
        ),
        "activations",
    )
