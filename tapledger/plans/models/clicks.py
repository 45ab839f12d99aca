"""Rating clicks before their installs come in."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapledger.domain import IOS
from tapledger.functions.identifiers import is_usable, coalesce_organic
from tapledger.functions.times import SECONDS_PER_DAY, seconds_between
from tapledger.operators.attribution import DEFAULT_RULE, winning_clicks
from tapledger.operators.grouping import salted_join, global_aggregate
from tapledger.operators.learning import fit_logistic_regression
from tapledger.operators.scan import previous_non_null, scan
from tapledger.plans.attribution.history import past_activations
from tapledger.plans.models.splits import split_by_age, mask_open_outcome
from tapledger.sources.scratch import stage
from tapledger.sources.tables import Tables

# A channel's win rate is shrunk towards the overall rate with the weight of this many clicks.
_PRIOR_CLICKS = 20

_FEATURES = (
    "channel_lift",
    f"os = {IOS}",
    "usable_keys",
    f"IF(os = {IOS}, usable_keys, 0)",
    "quiet_seconds IS NOT NULL",
    "quiet_seconds <= 60",
    f"quiet_seconds <= {SECONDS_PER_DAY}",
)


def predict_click_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each click by the chance that it wins an activation.

    The model sees the channel's record, how many match keys the click carries, and how long its address
    had been quiet. It learns from clicks over 14 days before the end of the activation log; those over 7
    days old are held out as ``test``, and younger ones may still win.
    """
    clicks = stage(_label_clicks(Tables(spark, data_dir)), "labelled-clicks")
    train = clicks.filter("split = 'train'")
    channels = stage(
        train.groupBy("channel_id").agg(
            F.count("*").alias("n"), F.sum("won").alias("wins")
        ),
        "channels",
    )
    usual = global_aggregate(channels, F.expr("(sum(wins) + 1) / (sum(n) + 2)"))
    lift = F.log((F.col("wins") / usual + _PRIOR_CLICKS) / (F.col("n") + _PRIOR_CLICKS))
    rated = salted_join(
        clicks,
        channels.select("channel_id", lift.alias("channel_lift")),
        ["channel_id"],
        "left",
    )
    score = fit_logistic_regression(
        rated.filter("split = 'train'"), _FEATURES, F.col("won") == 1
    )
    return rated.select(
        "os",
        "click_id",
        "split",
        mask_open_outcome(F.col("won")).alias("won"),
        score.alias("score"),
    )


def _label_clicks(tables: Tables) -> DataFrame:
    clicks = tables.clicks()
    described = clicks.select(
        "os",
        "click_id",
        "click_ts",
        "external_ip",
        coalesce_organic("channel_id").alias("channel_id"),
        F.size(F.filter(DEFAULT_RULE.key_values(), is_usable)).alias("usable_keys"),
    )
    in_order = scan(
        described,
        ["external_ip", "os"],
        ["click_ts", "click_id"],
        prev_ts=previous_non_null(F.col("click_ts")),
    )
    winners = winning_clicks(past_activations(tables), clicks, "device_key")
    labels = winners.selectExpr("os", "click.click_id", "1 AS won").distinct()
    log_end = global_aggregate(tables.log("active"), F.max("ts"))
    return in_order.join(labels, ["os", "click_id"], "left").select(
        "os",
        "click_id",
        "channel_id",
        "usable_keys",
        F.when(is_usable("external_ip"), seconds_between("prev_ts", "click_ts")).alias(
            "quiet_seconds"
        ),
        split_by_age("click_ts", log_end, train_days=14, test_days=7).alias("split"),
        F.zeroifnull("won").alias("won"),
    )
