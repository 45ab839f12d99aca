"""Retention and lifetime value (LTV) reports by activation cohort."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tapledger.functions.measures import as_money, safe_divide, total
from tapledger.functions.times import utc_date, week_start
from tapledger.operators.devices import get_last_logged_launches, logged_activations
from tapledger.operators.grouping import global_aggregate
from tapledger.operators.statistics import BASE_STATS, PAY, RETENTION_STATS
from tapledger.sources.tables import Tables


def retention_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stored N-day retention as a share of the plan's daily cohort, or null if the cohort size is unknown."""
    tables = Tables(spark, data_dir)
    retained = (
        tables.read(RETENTION_STATS.name)
        .groupBy(*RETENTION_STATS.key)
        .agg(total("retention_count").alias("retained"))
    )
    cohorts = _with_cohort_size(retained, tables, "active_day")
    return cohorts.withColumn("retention_rate", safe_divide("retained", "cohort_size"))


def ltv_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each daily cohort's LTV (cumulative revenue per activated device) for each day with a payment."""
    tables = Tables(spark, data_dir)
    cumulative_window = Window.partitionBy("app_id", "plan_id", "active_date").orderBy(
        "pay_days"
    )
    revenue = (
        tables.read(PAY.name)
        .groupBy(*PAY.key)
        .agg(total("pay_amount").alias("day_amount"))
        .withColumn("cumulative_amount", F.sum("day_amount").over(cumulative_window))
    )
    return _with_cohort_size(revenue, tables, "active_date").withColumns(
        {
            "day_amount": as_money("day_amount"),
            "cumulative_amount": as_money("cumulative_amount"),
            "ltv": safe_divide("cumulative_amount", "cohort_size"),
        }
    )


def rolling_retention(
    spark: SparkSession, data_dir: str, days: Sequence[int] = (2, 7, 14, 30)
) -> DataFrame:
    """Compute the share of devices that launched on or after each of ``days``, per weekly cohort and channel.

    A device is eligible for day N only once the launch log covers that day, counting activation as day 1.
    """
    tables = Tables(spark, data_dir)
    log_end = utc_date(global_aggregate(tables.device_log("launch"), F.max("ts")))
    device_days = (
        logged_activations(tables, "appid", "channel_id")
        .join(get_last_logged_launches(tables), "device_key", "left")
        .withColumns(
            {
                "active_day": utc_date("ts"),
                "last_launch_day": utc_date("last_launch_ts"),
            }
        )
        .withColumn("day_number", F.explode(F.lit(sorted(set(days)))))
        .withColumn("day", F.expr("date_add(active_day, day_number - 1)"))
    )
    return (
        device_days.filter(F.col("day") <= log_end)
        .groupBy(
            "appid",
            "channel_id",
            week_start("active_day").alias("cohort_week"),
            "day_number",
        )
        .agg(
            F.count("*").alias("eligible_count"),
            F.count_if(F.expr("last_launch_day >= day")).alias("retained_count"),
        )
        .withColumn("retention_rate", safe_divide("retained_count", "eligible_count"))
    )


def _with_cohort_size(df: DataFrame, tables: Tables, cohort_col: str) -> DataFrame:
    sizes = (
        tables.read(BASE_STATS.name)
        .groupBy(*BASE_STATS.key)
        .agg(F.sum("active_count").alias("cohort_size"))
    )
    joined = df.join(
        sizes.withColumnRenamed("stat_date", cohort_col),
        ["app_id", "plan_id", cohort_col],
        "left",
    )
    return joined.fillna({"cohort_size": 0})
