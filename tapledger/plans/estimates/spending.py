"""Estimate the distribution of spend across paying devices."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapledger.functions.measures import sum_money
from tapledger.sources.tables import Tables

# The relative rank error of percentile_approx is at most 1 / _ACCURACY.
_ACCURACY = 1000


def approx_payer_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of net spend per payer, by app and platform."""
    payments = Tables(spark, data_dir).device_log("pay")
    payers = (
        payments.groupBy("appid", "os", "device_key")
        .agg(sum_money("amount").alias("value"))
        .filter("value > 0")
    )
    return (
        payers.groupBy("appid", "os")
        .agg(
            F.count("*").alias("payer_count"),
            F.percentile_approx("value", [0.5, 0.9, 0.99], _ACCURACY).alias("at"),
        )
        .selectExpr(
            "appid", "os", "payer_count", "at[0] AS p50", "at[1] AS p90", "at[2] AS p99"
        )
    )
