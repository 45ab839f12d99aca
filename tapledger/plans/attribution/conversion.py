"""How often and how fast clicks turn into activations."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapledger.functions.identifiers import coalesce_organic
from tapledger.functions.measures import safe_divide
from tapledger.functions.times import SECONDS_PER_DAY, seconds_between
from tapledger.operators.attribution import winning_clicks
from tapledger.operators.grouping import global_aggregate
from tapledger.operators.quantiles import exact_percentiles
from tapledger.plans.attribution.history import past_activations
from tapledger.sources.scratch import stage
from tapledger.sources.tables import Tables

# Nobody downloads, installs and opens an app faster than this.
_CLICK_INJECTION_SECONDS = 10


def click_conversion_by_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per platform, plan and channel, how many clicks won a logged activation.

    Clicks after the latest activation are left out, since they have had no chance yet.
    """
    tables = Tables(spark, data_dir)
    activations = past_activations(tables)
    clicks = tables.clicks()
    offered = (
        clicks.filter(F.col("click_ts") <= global_aggregate(activations, F.max("ts")))
        .groupBy(
            "os",
            coalesce_organic("plan_id").alias("plan_id"),
            coalesce_organic("channel_id").alias("channel_id"),
        )
        .agg(F.count("*").alias("click_count"))
    )
    won = (
        winning_clicks(activations, clicks, "device_key")
        .groupBy("os", "click.plan_id", "click.channel_id")
        .agg(
            F.count_distinct("click.click_id").alias("winning_clicks"),
            F.count("*").alias("activations"),
        )
    )
    plans = offered.join(won, ["os", "plan_id", "channel_id"], "left").fillna(0)
    return plans.withColumn(
        "conversion_rate", safe_divide("winning_clicks", "click_count")
    )


def click_to_activation_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per platform and channel, the time from the winning click to the activation.

    Many delays under ten seconds point to click injection, and many over a day to click spam.
    """
    tables = Tables(spark, data_dir)
    winners = winning_clicks(past_activations(tables), tables.clicks(), "device_key")
    delay = seconds_between("click.click_ts", "ts")
    delays = stage(
        winners.select("os", "click.channel_id", delay.alias("delay")), "delays"
    )
    channel = ["os", "channel_id"]
    counts = delays.groupBy(*channel).agg(
        F.count("*").alias("activations"),
        F.count_if(F.col("delay") < _CLICK_INJECTION_SECONDS).alias("under_10s_count"),
        F.count_if(F.col("delay") > SECONDS_PER_DAY).alias("over_1d_count"),
    )
    return counts.join(
        exact_percentiles(delays, channel, "delay", p50_seconds=50, p90_seconds=90),
        channel,
    )
