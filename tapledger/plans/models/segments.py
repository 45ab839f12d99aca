"""Audience segmentation for campaigns."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapledger.functions.measures import as_money
from tapledger.functions.times import utc_date
from tapledger.operators.grouping import global_aggregate
from tapledger.operators.learning import fit_kmeans_segments
from tapledger.sources.scratch import stage
from tapledger.sources.tables import Tables

_FEATURES = {
    "recency": "log1p(idle_days)",
    "frequency": "log1p(launch_days)",
    "spending": "log1p(revenue)",
}


def segment_devices(
    spark: SparkSession, data_dir: str, segment_count: int = 5
) -> DataFrame:
    """Cluster the devices in the launch log by recency, frequency and monetary value (RFM) using k-means."""
    tables = Tables(spark, data_dir)
    launches = tables.device_log("launch").withColumn("day", utc_date("ts"))
    usage = launches.groupBy("device_key").agg(
        F.max("day").alias("last_day"), F.count_distinct("day").alias("launch_days")
    )
    spending = (
        tables.device_log("pay").groupBy("device_key").agg(F.sum("amount").alias("net"))
    )
    devices = usage.join(spending, "device_key", "left").select(
        "device_key",
        F.datediff(global_aggregate(launches, F.max("day")), "last_day").alias(
            "idle_days"
        ),
        "launch_days",
        F.greatest("net", F.lit(0)).alias("revenue"),
    )
    devices = stage(devices, "device-habits")
    segment = fit_kmeans_segments(devices, _FEATURES, segment_count)
    return devices.withColumns({"revenue": as_money("revenue"), "segment": segment})
