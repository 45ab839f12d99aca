"""Detect suspicious bursts of activations and repeated clicks."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapledger.domain import ORGANIC_ID
from tapledger.functions.identifiers import is_usable, coalesce_organic
from tapledger.functions.measures import safe_divide
from tapledger.functions.times import shift_timestamp, utc_date
from tapledger.operators.devices import logged_activations
from tapledger.operators.scan import previous_non_null, scan
from tapledger.operators.timeline import sum_covering_ranges
from tapledger.sources.sizing import stage_for_reuse
from tapledger.sources.tables import Tables

_SOURCE_KEY = ("appid", "plan_id", "external_ip")


def activation_bursts(
    spark: SparkSession, data_dir: str, minutes: float = 60, min_size: int = 5
) -> DataFrame:
    """Return paid activations whose rolling count over ``minutes`` per app, plan and IP is at least ``min_size``."""
    paid_activations = logged_activations(
        Tables(spark, data_dir), *_SOURCE_KEY, "log_id"
    ).filter(is_usable("external_ip") & (F.col("plan_id") != ORGANIC_ID))
    activations = stage_for_reuse(paid_activations, "activations")
    facts = activations.selectExpr(
        *_SOURCE_KEY,
        "ts",
        "log_id AS tie",
        f"struct(device_key, {', '.join(_SOURCE_KEY)}, ts AS active_time) AS fact",
    )
    # Each activation starts a time window and adds 1 to the burst size of every activation in that window.
    window_end = shift_timestamp("ts", timedelta(minutes=minutes))
    bursts = sum_covering_ranges(
        facts, activations, _SOURCE_KEY, F.col("ts"), window_end, burst_size=F.lit(1)
    )
    return bursts.filter(F.col("burst_size") >= min_size).select("fact.*", "burst_size")


def repeated_clicks(
    spark: SparkSession, data_dir: str, seconds: float = 60
) -> DataFrame:
    """Count clicks that duplicate an earlier click within ``seconds``, per platform, channel and day."""
    clicks = Tables(spark, data_dir).clicks()
    key_columns = clicks.drop("click_id", "click_ts").columns
    with_prev_ts = scan(
        clicks,
        key_columns,
        ["click_ts", "click_id"],
        prev_ts=previous_non_null(F.col("click_ts")),
    )
    is_repeat = F.col("click_ts") <= shift_timestamp(
        "prev_ts", timedelta(seconds=seconds)
    )
    return (
        with_prev_ts.groupBy(
            "os",
            coalesce_organic("channel_id").alias("channel_id"),
            utc_date("click_ts").alias("click_date"),
        )
        .agg(
            F.count("*").alias("click_count"),
            F.count_if(is_repeat).alias("repeat_count"),
        )
        .withColumn("repeat_share", safe_divide("repeat_count", "click_count"))
    )
