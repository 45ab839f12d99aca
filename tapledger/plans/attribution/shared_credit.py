"""Multi-touch attribution and channel overlap, which also account for non-winning clicks."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tapledger.functions.measures import total
from tapledger.operators.attribution import (
    DEFAULT_RULE,
    find_candidate_ranges,
    build_click_facts,
    join_latest_click_in_window,
    build_request_probes,
    select_highest_priority,
)
from tapledger.operators.grouping import salted_join, union_by_name
from tapledger.operators.timeline import sum_covering_ranges
from tapledger.plans.attribution.history import past_activations
from tapledger.sources.scratch import stage
from tapledger.sources.sizing import stage_for_reuse
from tapledger.sources.tables import Tables

# Shares are added to and subtracted from a running total, which only stays exact with fixed-point arithmetic.
_SHARE_TYPE = "decimal(28,24)"


def multi_touch_credit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute linear credit per plan, splitting each activation equally among the candidates on its winning key.

    Each activation is modeled as a time range on its match key, weighted by 1 / candidate count. A click's
    credit is the total weight of the ranges containing it, so click-activation pairs are never materialized.
    """
    tables = Tables(spark, data_dir)
    rule = DEFAULT_RULE
    clicks = tables.clicks()
    candidates = find_candidate_ranges(
        past_activations(tables), clicks, "device_key", rule
    ).selectExpr("device_key", "ts", *rule.join_key, "fact_count", "latest.plan_id")
    ranges = stage(select_highest_priority(candidates, "device_key"), "touch-ranges")
    click_credits = sum_covering_ranges(
        build_click_facts(clicks, ranges, rule),
        ranges,
        rule.join_key,
        rule.window_start(),
        F.col("ts"),
        touches=F.lit(1),
        credit=(1 / F.col("fact_count")).cast(_SHARE_TYPE),
    )
    linear_credits = click_credits.filter("touches > 0").select(
        "fact.plan_id", "touches", "credit"
    )
    last_click_credits = ranges.selectExpr("plan_id", "1 AS wins")
    return (
        union_by_name(linear_credits, last_click_credits)
        .groupBy("plan_id")
        .agg(
            F.sum("touches").alias("touch_count"),
            F.sum("credit").cast("double").alias("linear_credit"),
            total("wins").alias("last_click_count"),
        )
    )


def contested_activations(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each pair of winning and competing channels, count the activations where both had a candidate click.

    Competing channels also claim these activations, which explains why they report higher totals.
    ``rival_later_count`` counts those where the competing click was more recent and lost on key priority alone.
    """
    tables = Tables(spark, data_dir)
    rule = DEFAULT_RULE
    probes = build_request_probes(past_activations(tables), "device_key", rule)
    facts = build_click_facts(tables.clicks(), probes, rule).withColumn(
        "channel_id", F.col("fact.channel_id")
    )

    # Do one as-of lookup per channel with clicks on the key value, regardless of its click count.
    channel_key = [*rule.join_key, "channel_id"]
    channel_probes = stage_for_reuse(
        salted_join(probes, facts.select(*channel_key).distinct(), rule.join_key),
        "channel-probes",
    )
    channel_candidates = (
        join_latest_click_in_window(channel_probes, facts, channel_key, rule)
        .groupBy("device_key", "channel_id")
        .agg(
            F.expr(
                "max(struct(-priority AS strength, click.click_ts, click.click_id, channel_id)) AS best"
            ),
            F.max("click.click_ts").alias("last_click_ts"),
        )
    )
    losing_candidates = channel_candidates.withColumn(
        "winner", F.max("best").over(Window.partitionBy("device_key"))
    ).filter("channel_id != winner.channel_id")
    return losing_candidates.groupBy(
        F.col("winner.channel_id").alias("winner_channel_id"),
        F.col("channel_id").alias("rival_channel_id"),
    ).agg(
        F.count("*").alias("activations"),
        F.count_if(F.expr("last_click_ts > winner.click_ts")).alias(
            "rival_later_count"
        ),
    )
