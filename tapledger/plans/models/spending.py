"""Predict a device's future spending from its first days of activity, so plans can be evaluated early."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapledger.domain import IOS, ORGANIC_ID, TOPICS
from tapledger.functions.measures import as_money
from tapledger.functions.times import seconds_between, shift_timestamp, utc_date
from tapledger.operators.devices import logged_activations
from tapledger.operators.grouping import salted_join, global_aggregate
from tapledger.operators.learning import fit_logistic_regression
from tapledger.plans.models.splits import split_by_age, mask_open_outcome
from tapledger.sources.scratch import stage
from tapledger.sources.sizing import stage_for_reuse
from tapledger.sources.tables import Tables

_FEATURES = (
    "log1p(launches)",
    "log1p(launch_days)",
    "greatest(seconds_to_last_launch, 0)",
    "registrations > 0",
    "early_revenue > 0",
    "log1p(early_revenue)",
    f"os = {IOS}",
    f"plan_id = '{ORGANIC_ID}'",
)


def predict_payer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each activated device pays on days 2 to 14, based on its first 24 hours.

    The model is trained on devices activated over 28 days before the end of the launch log. Other devices
    over 14 days old are held out as ``test``; for newer ones ``paid`` is not known yet.
    """
    devices = _summarize_early_activity(
        Tables(spark, data_dir), observed_days=1, horizon_days=14, train_days=28
    )
    is_payer = F.col("later_revenue") > 0
    score = fit_logistic_regression(
        devices.filter("split = 'train'"), _FEATURES, is_payer
    )
    return devices.select(
        "device_key",
        "split",
        mask_open_outcome(is_payer.cast("int")).alias("paid"),
        score.alias("score"),
    )


def predict_device_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each activated device's revenue on days 8 to 30, based on its first week.

    The prediction is the probability of paying multiplied by a power of first-week revenue, calibrated to
    sum to the actual total over the training devices: those activated over 37 days before the
    end of the launch log. Other devices over 30 days old are held out as ``test``.
    """
    devices = _summarize_early_activity(
        Tables(spark, data_dir), observed_days=7, horizon_days=30, train_days=37
    )
    train = devices.filter("split = 'train'")
    is_payer = F.col("later_revenue") > 0
    log_early_revenue = F.log1p(F.zeroifnull("early_revenue"))
    slope = (
        train.filter(is_payer)
        .agg(F.regr_slope(F.log("later_revenue"), log_early_revenue))
        .first()[0]
    )
    # Clamp to [0, 1]: later revenue should neither fall as early revenue rises nor grow faster. Other slopes are noise.
    elasticity = min(max(slope or 0.0, 0.0), 1.0)
    raw_prediction = fit_logistic_regression(train, _FEATURES, is_payer) * F.exp(
        log_early_revenue * elasticity
    )
    scale = train.agg(
        F.try_divide(F.sum("later_revenue").cast("double"), F.sum(raw_prediction))
    ).first()[0]
    return devices.select(
        "device_key",
        "split",
        mask_open_outcome(as_money("later_revenue")).alias("later_revenue"),
        (raw_prediction * (scale or 0.0)).alias("predicted_revenue"),
    )


def _summarize_early_activity(
    tables: Tables, observed_days: int, horizon_days: int, train_days: int
) -> DataFrame:
    """Aggregate each activated device's first ``observed_days`` of activity and ``later_revenue`` up to the horizon."""
    activations = stage_for_reuse(
        logged_activations(tables, "os", "plan_id"), "activations"
    )
    events = tables.device_log(*TOPICS).filter("log_kind != 'pay' OR amount > 0")
    activity = (
        salted_join(
            events.select("log_id", "device_key", "log_kind", "ts", "amount"),
            activations.selectExpr("device_key", "ts AS active_ts"),
            ["device_key"],
        )
        .filter(
            F.col("ts") <= shift_timestamp("active_ts", timedelta(days=horizon_days))
        )
        .withColumns(
            {
                "is_early": F.col("ts")
                <= shift_timestamp("active_ts", timedelta(days=observed_days)),
                "day": utc_date("ts"),
                "age": seconds_between("active_ts", "ts"),
            }
        )
        .groupBy("device_key")
        .agg(
            F.expr("count_if(is_early AND log_kind = 'launch') AS launches"),
            F.expr(
                "count(DISTINCT IF(is_early AND log_kind = 'launch', day, NULL)) AS launch_days"
            ),
            F.expr(
                "max(age) FILTER (WHERE is_early AND log_kind = 'launch') AS seconds_to_last_launch"
            ),
            F.expr("count_if(is_early AND log_kind = 'reg') AS registrations"),
            F.expr("sum(amount) FILTER (WHERE is_early) AS early_revenue"),
            F.expr("sum(amount) FILTER (WHERE NOT is_early) AS later_revenue"),
        )
    )
    log_end = global_aggregate(tables.log("launch"), F.max("ts"))
    devices = activations.join(activity, "device_key", "left").withColumns(
        {
            "split": split_by_age("ts", log_end, train_days, horizon_days),
            "later_revenue": F.zeroifnull("later_revenue"),
        }
    )
    return stage(devices, "early-life")
