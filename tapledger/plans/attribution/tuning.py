"""Reports for tuning the lookback window and match key priority."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tapledger.functions.identifiers import is_usable, coalesce_organic
from tapledger.functions.times import shift_timestamp
from tapledger.operators.attribution import (
    DEFAULT_RULE,
    MatchRule,
    find_latest_candidates,
)
from tapledger.plans.attribution.history import past_activations
from tapledger.sources.tables import Tables


def lookback_comparison(
    spark: SparkSession, data_dir: str, windows: Sequence[int] = (1, 3, 7, 14, 30)
) -> DataFrame:
    """Count each channel's activations per lookback in ``windows`` (days), and how many differ from the default.

    A key's latest click is the same in every window that contains it, so only the widest window is matched.
    """
    tables = Tables(spark, data_dir)
    activations = past_activations(tables)
    lookbacks = {days: timedelta(days=days) for days in windows}
    widest_rule = MatchRule(lookback=max(DEFAULT_RULE.lookback, *lookbacks.values()))

    def select_winning_click(lookback: timedelta) -> Column:
        return F.min_by(
            "click",
            F.when(
                F.col("click.click_ts") >= shift_timestamp("ts", -lookback),
                F.col("priority"),
            ),
        )

    winning_clicks = (
        find_latest_candidates(activations, tables.clicks(), "device_key", widest_rule)
        .groupBy("device_key")
        .agg(
            select_winning_click(DEFAULT_RULE.lookback).alias("usual"),
            *(
                select_winning_click(lookback).alias(f"within_{days}")
                for days, lookback in lookbacks.items()
            ),
        )
    )
    clicks_by_lookback = F.array(
        *(
            F.struct(
                F.lit(days).alias("lookback_days"),
                F.col(f"within_{days}").alias("click"),
            )
            for days in lookbacks
        )
    )
    return (
        activations.join(winning_clicks, "device_key", "left")
        .select("usual", F.inline(clicks_by_lookback))
        .groupBy(
            "lookback_days", coalesce_organic("click.channel_id").alias("channel_id")
        )
        .agg(
            F.count("*").alias("activations"),
            F.count_if(F.expr("click.click_id IS DISTINCT FROM usual.click_id")).alias(
                "changed_count"
            ),
        )
    )


def match_key_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each match key's contribution to attribution.

    Per platform, counts the activations where the key is usable, has a candidate, determines the winner,
    is the only key with a candidate, and would have selected the winning click on its own.
    """
    tables = Tables(spark, data_dir)
    activations = past_activations(tables)
    # At most one match per key, highest priority first.
    matches = (
        find_latest_candidates(activations, tables.clicks(), "device_key")
        .groupBy("device_key")
        .agg(
            F.expr("sort_array(collect_list(struct(priority, click.click_id))) AS hits")
        )
    )
    activation_keys = (
        activations.join(matches, "device_key", "left")
        .select(
            "os",
            "hits",
            F.posexplode(DEFAULT_RULE.key_values()).alias("priority", "key_value"),
        )
        .withColumn(
            "click_id", F.expr("try_element_at(map_from_entries(hits), priority)")
        )
    )
    return activation_keys.groupBy(
        "os", DEFAULT_RULE.key_name().alias("match_key")
    ).agg(
        F.count("*").alias("activations"),
        F.count_if(is_usable("key_value")).alias("usable_count"),
        F.count("click_id").alias("candidate_count"),
        F.count_if(F.expr("priority = hits[0].priority")).alias("won_count"),
        F.count_if(F.expr("priority = hits[0].priority AND size(hits) = 1")).alias(
            "only_count"
        ),
        F.count_if(F.expr("click_id = hits[0].click_id")).alias("agree_count"),
    )
