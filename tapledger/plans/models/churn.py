"""Churn prediction for recently active devices."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapledger.functions.times import SECONDS_PER_DAY, seconds_between, shift_timestamp
from tapledger.operators.grouping import global_aggregate
from tapledger.operators.learning import fit_logistic_regression
from tapledger.sources.scratch import stage
from tapledger.sources.tables import Tables

_WEEK = timedelta(days=7)
_RECENT_DAYS = 14

_FEATURES = (
    "idle_days",
    "log1p(idle_days)",
    "log1p(known_days)",
    "log1p(launches)",
    "log1p(launches_last_week)",
    "log1p(launches_recently)",
)


def predict_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score devices active in the two weeks up to a cutoff by the probability of no launch in the next week.

    The cutoff is one week before the end of the launch log, so ``churned`` holds the observed outcome.
    The model is trained on a snapshot from one week earlier and uses no data after the cutoff.
    """
    launches = Tables(spark, data_dir).device_log("launch").select("device_key", "ts")
    train = stage(_build_churn_snapshot(launches, weeks_back=2), "churn-examples")
    score = fit_logistic_regression(train, _FEATURES, F.col("churned") == 1)
    return _build_churn_snapshot(launches, weeks_back=1).select(
        "device_key", "last_launch_time", "churned", score.alias("score")
    )


def _build_churn_snapshot(launches: DataFrame, weeks_back: int) -> DataFrame:
    """Build features and next-week churn labels for recently active devices, ``weeks_back`` weeks before log end."""
    cutoff = F.col("cutoff")
    return (
        launches.withColumn(
            "cutoff",
            global_aggregate(
                launches, shift_timestamp(F.max("ts"), -weeks_back * _WEEK)
            ),
        )
        .filter(F.col("ts") <= shift_timestamp(cutoff, _WEEK))
        .withColumn(
            "days_ago",
            F.when(
                F.col("ts") <= cutoff, seconds_between("ts", cutoff) / SECONDS_PER_DAY
            ),
        )
        .groupBy("device_key")
        .agg(
            F.expr("max(ts) FILTER (WHERE ts <= cutoff) AS last_launch_time"),
            F.expr("min(days_ago) AS idle_days"),
            F.expr("max(days_ago) AS known_days"),
            F.expr("count(days_ago) AS launches"),
            F.expr(f"count_if(days_ago < {_WEEK.days}) AS launches_last_week"),
            F.expr(f"count_if(days_ago < {_RECENT_DAYS}) AS launches_recently"),
            F.expr("CAST(bool_and(ts <= cutoff) AS int) AS churned"),
        )
        .filter(F.col("idle_days") < _RECENT_DAYS)
    )
