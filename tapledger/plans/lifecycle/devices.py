"""Load known devices from the stored tables and classify the devices in incoming messages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapledger.operators.devices import load_stored_states
from tapledger.operators.messages import decode_events
from tapledger.sources.tables import Tables


def known_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each known device's state from its cache entry if readable, falling back to the logs."""
    return load_stored_states(Tables(spark, data_dir))


def classify_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each device in the messages as known (``cache`` or ``logs``), ``new``, or ``unknown``.

    A device with no stored state is new if it launches, and unknown if it only registers or pays.
    """
    tables = Tables(spark, data_dir)
    return classify(
        decode_events(tables.messages(), "device_key", "kind", "ts"),
        load_stored_states(tables),
    )


def classify(events: DataFrame, stored_states: DataFrame) -> DataFrame:
    """Return the status, activation time and event counts of each device in ``events``."""
    is_launch = F.col("kind") == "launch"
    device_activity = events.groupBy("device_key").agg(
        F.min(F.when(is_launch, F.col("ts"))).alias("first_launch_ts"),
        F.count("*").alias("event_count"),
        F.count_if(is_launch).alias("launch_count"),
    )
    return device_activity.join(stored_states, "device_key", "left").selectExpr(
        "device_key",
        "coalesce(found_in, IF(launch_count > 0, 'new', 'unknown')) AS status",
        "coalesce(active_ts, first_launch_ts) AS active_ts",
        "event_count",
        "launch_count",
    )
