"""Revenue and payer reports computed from the event logs."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tapledger.functions.measures import as_money, safe_divide
from tapledger.functions.times import utc_date
from tapledger.sources.sizing import stage_for_reuse
from tapledger.sources.tables import Tables


def daily_monetization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each app's daily revenue net of refunds, payer and first-time payer counts, and revenue per device."""
    tables = Tables(spark, data_dir)
    activity_date = utc_date("ts").alias("activity_date")
    daily_active = (
        tables.device_log("launch")
        .groupBy("appid", activity_date)
        .agg(F.count_distinct("device_key").alias("active_count"))
    )
    daily_device_payments = (
        tables.device_log("pay")
        .groupBy("appid", "device_key", activity_date)
        .agg(
            F.sum("amount").alias("amount"),
            F.bool_or(F.col("amount") > 0).alias("paid"),
        )
    )
    first_payment_date = F.min(F.when(F.col("paid"), F.col("activity_date"))).over(
        Window.partitionBy("device_key")
    )
    daily_payments = (
        daily_device_payments.withColumn(
            "paid_first", F.col("activity_date") == first_payment_date
        )
        .groupBy("appid", "activity_date")
        .agg(
            F.count_if("paid").alias("payer_count"),
            F.count_if("paid_first").alias("first_payer_count"),
            F.sum("amount").alias("revenue"),
        )
    )
    daily_metrics = daily_active.join(
        daily_payments, ["appid", "activity_date"], "full"
    ).fillna(0)
    return daily_metrics.withColumns(
        {
            "revenue": as_money("revenue"),
            "revenue_per_active": safe_divide("revenue", "active_count"),
            "revenue_per_payer": safe_divide("revenue", "payer_count"),
        }
    )


def top_payers(spark: SparkSession, data_dir: str, top: int = 10) -> DataFrame:
    """Return each app's ``top`` highest-spending devices, with their plan and share of the app's payer revenue."""
    device_totals = (
        Tables(spark, data_dir)
        .device_log("pay")
        .groupBy("appid", "device_key")
        .agg(
            F.min_by("plan_id", F.struct("ts", "log_id")).alias("plan_id"),
            F.count("*").alias("pay_count"),
            F.sum("amount").alias("revenue"),
        )
    )
    payers = stage_for_reuse(device_totals.filter("revenue > 0"), "payers")
    # Spark applies the rank limit in each task before the shuffle, so a large app does not become a hot key.
    rank = F.row_number().over(
        Window.partitionBy("appid").orderBy(F.desc("revenue"), "device_key")
    )
    top_ranked_payers = payers.withColumn("payer_rank", rank).filter(
        F.col("payer_rank") <= top
    )
    app_totals = payers.groupBy("appid").agg(F.sum("revenue").alias("app_revenue"))
    return top_ranked_payers.join(app_totals, "appid").select(
        "appid",
        "payer_rank",
        "device_key",
        "plan_id",
        "pay_count",
        as_money("revenue").alias("revenue"),
        safe_divide("revenue", "app_revenue").alias("revenue_share"),
    )
