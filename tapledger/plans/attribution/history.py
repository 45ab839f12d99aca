"""Attribution of historical events from the stored logs."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapledger.functions.measures import as_money
from tapledger.functions.times import SECONDS_PER_DAY, seconds_between, shift_timestamp
from tapledger.operators.attribution import DEFAULT_RULE, attribute
from tapledger.operators.devices import logged_activations
from tapledger.operators.scan import previous_non_null, scan
from tapledger.sources.scratch import stage
from tapledger.sources.sizing import stage_for_reuse
from tapledger.sources.tables import Tables


def past_activations(tables: Tables, *extra_cols: str) -> DataFrame:
    """Return logged activations as attribution requests keyed by ``device_key``, with any ``extra_cols``."""
    activations = logged_activations(tables, *DEFAULT_RULE.request_columns, *extra_cols)
    return stage_for_reuse(activations, "activations", joined_to=tables.clicks())


def reattribute_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find devices whose plan or channel would change with the current click tables, and the revenue affected."""
    tables = Tables(spark, data_dir)
    activations = past_activations(tables, "plan_id", "channel_id").withColumnsRenamed(
        {"plan_id": "old_plan_id", "channel_id": "old_channel_id"}
    )
    reattributed = attribute(activations, tables.clicks(), "device_key").filter(
        "plan_id != old_plan_id OR channel_id != old_channel_id"
    )
    revenue = (
        tables.device_log("pay")
        .groupBy("device_key")
        .agg(F.sum("amount").alias("revenue"))
    )
    return reattributed.join(revenue, "device_key", "left").select(
        "device_key",
        "old_plan_id",
        "old_channel_id",
        F.col("plan_id").alias("new_plan_id"),
        F.col("channel_id").alias("new_channel_id"),
        "match_key",
        "click_id",
        as_money("revenue").alias("moved_amount"),
    )


def reengagement_attribution(
    spark: SparkSession, data_dir: str, dormant_days: float = 7
) -> DataFrame:
    """Attribute each launch after more than ``dormant_days`` of inactivity to the click that preceded it."""
    tables = Tables(spark, data_dir)
    launches = tables.device_log("launch").selectExpr(
        "log_id",
        "device_key",
        "ts",
        "plan_id AS logged_plan_id",
        *DEFAULT_RULE.request_columns
    )
    with_prev_ts = scan(
        launches,
        ["device_key"],
        ["ts", "log_id"],
        prev_ts=previous_non_null(F.col("ts")),
    )
    reengagements = stage(
        with_prev_ts.filter(
            F.col("ts") > shift_timestamp("prev_ts", timedelta(days=dormant_days))
        ),
        "comebacks",
    )
    return attribute(reengagements, tables.clicks(), "log_id").select(
        "log_id",
        "device_key",
        F.col("ts").alias("launch_time"),
        "logged_plan_id",
        F.floor(seconds_between("prev_ts", "ts") / SECONDS_PER_DAY)
        .cast("int")
        .alias("idle_days"),
        "match_key",
        "click_id",
        "plan_id",
        "channel_id",
    )
