"""Estimate audience size and overlap using distinct-count sketches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapledger.functions.identifiers import advertising_id
from tapledger.functions.times import utc_date
from tapledger.operators.frequent import merge_group
from tapledger.sources.parquet import read_table, write_table
from tapledger.sources.scratch import resolve_output_folder, stage
from tapledger.sources.tables import Tables

DAILY_SKETCHES_SCHEMA = (
    "appid string, channel_id string, day date, launch_count bigint, devices binary"
)

# 2^14 HyperLogLog registers give a standard error of 0.8%.
_HLL_BITS = 14

# The theta sketch is exact up to 2^17 distinct users and has a standard error of 0.3% above that.
_THETA_BITS = 17


def approx_active_devices(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate daily, weekly and monthly active devices per app and channel.

    Daily sketches are written to ``device_sketches`` and then merged for each period.
    """
    path = f"{resolve_output_folder(spark, output_dir, 'sketches')}/device_sketches"
    launches = Tables(spark, data_dir).device_log("launch")
    daily_sketches = launches.groupBy(
        "appid", "channel_id", utc_date("ts").alias("day")
    ).agg(
        F.count("*").alias("launch_count"),
        F.hll_sketch_agg("device_key", _HLL_BITS).alias("devices"),
    )
    write_table(daily_sketches, path)
    return estimate_devices_per_period(read_table(spark, path, DAILY_SKETCHES_SCHEMA))


def estimate_devices_per_period(daily_sketches: DataFrame) -> DataFrame:
    """Roll up ``DAILY_SKETCHES_SCHEMA`` rows by day, week and month without reading the launch log."""
    period_starts_sql = (
        "map('day', day, 'week', trunc(day, 'week'), 'month', trunc(day, 'month'))"
    )
    periods = daily_sketches.selectExpr(
        "*", f"explode({period_starts_sql}) AS (period_type, period_start)"
    )
    return periods.groupBy("appid", "channel_id", "period_type", "period_start").agg(
        F.sum("launch_count").alias("launch_count"),
        F.hll_sketch_estimate(F.hll_union_agg("devices")).alias("approx_devices"),
    )


def approx_channel_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the individual and shared reach, in distinct users, of each pair of channels.

    Clicks are first aggregated to one sketch per channel, which keeps the pairwise join small.
    """
    clicks = (
        Tables(spark, data_dir)
        .clicks()
        .select("channel_id", F.concat("os", advertising_id()).alias("person"))
    )
    partial_sketches = (
        clicks.dropna()
        .select("*", merge_group())
        .groupBy("channel_id", "merge_group")
        .agg(F.theta_sketch_agg("person", _THETA_BITS).alias("persons"))
    )
    merged = partial_sketches.groupBy("channel_id").agg(
        F.theta_union_agg("persons", _THETA_BITS).alias("persons")
    )
    sketches = stage(merged, "channel-sketches")
    pairs = (
        sketches.agg(F.collect_list("channel_id").alias("channels"))
        .selectExpr("explode(channels) AS channel_a", "channels")
        .selectExpr(
            "channel_a",
            "explode(filter(channels, other -> other > channel_a)) AS channel_b",
        )
    )
    for side in "ab":
        pairs = pairs.join(
            sketches.toDF(f"channel_{side}", f"persons_{side}"), f"channel_{side}"
        )
    return pairs.select(
        "channel_a",
        "channel_b",
        F.theta_sketch_estimate("persons_a").alias("reach_a"),
        F.theta_sketch_estimate("persons_b").alias("reach_b"),
        F.theta_sketch_estimate(F.theta_intersection("persons_a", "persons_b")).alias(
            "shared_reach"
        ),
    )
